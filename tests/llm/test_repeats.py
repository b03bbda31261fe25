"""Removal of repeated lines, passages, byte strings and benchmark items, against plain loops over the same texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelstar.llm import contamination, lines, passages, spans
from tests.llm.corpus import WORD, bag, sentences, table, texts

order = lambda i: (i is None, i or 0)


def test_passages_equal_a_plain_search(spark):
    width, low = 13, {}
    words = [(i, WORD.findall(t or "")) for i, t in texts()]
    for i, w in words:
        for k in range(len(w) - width + 1):
            window = tuple(w[k : k + width])
            low[window] = min(low.get(window, order(i)), order(i))
    expected = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - width + 1) if low[tuple(w[k : k + width])] < order(i) for j in range(width)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert bag(passages.remove_passages(table(spark)).collect()) == bag(expected)


def test_byte_strings_equal_a_plain_search(spark):
    length, seen = 200, {}
    data = [(i, (t or "").encode()) for i, t in texts()]
    for _, b in data:
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytearray(kept)))
    assert bag(spans.remove_repeated_spans(table(spark)).collect()) == bag(expected)


def test_lines_equal_a_plain_search(spark):
    seen, expected = [], {}
    for i, t in sorted(set(texts()), key=lambda r: (order(r[0]), repr(r[1]))):
        for line in (t or "").split("\n"):
            words = set(WORD.findall(line.lower()))
            if words:
                late = any(len(words & s) >= 0.8 * len(words | s) for s in seen)
                expected[i] = expected.get(i, 0) + late
                seen.append(words)
    found = {r.doc_id: r.n_removed for r in lines.line_report(table(spark)).where("doc_id is not null and doc_id <> 50").collect()}
    assert found == {i: expected.get(i, 0) for i in found}
    assert sum(found.values()) > 10


def test_settled_near_copies_are_not_compared_again(spark):
    words = sentences(3, 1, 30)[0].split()
    copies = [(i, " ".join(words[:i] + ["changed"] + words[i + 1 :])) for i in range(30)]
    found = lines._lines(table(spark, copies))
    heads = lines._heads(found, lines._rarity(table(spark, copies)), 0.8).cache()
    late = heads.where("spot.doc_id > 0").select("id")
    assert lines._pairs(heads, late.limit(0), 0.8).count() == 30 * 29 / 2
    assert lines._pairs(heads, late, 0.8).count() == 0


def test_lines_have_the_same_words_whatever_white_space_parts_them(spark):
    texts = ["Two words", "  two   WORDS two ", "two\twords", "\x0btwo\f \rwords\t", "İki ΣΑΣ\u00a0x  y", "one"]
    found = spark.createDataFrame([(t,) for t in texts], "line string").select("line", lines._names(F.col("line")).alias("names"))
    hashed = {w: spark.range(1).select(F.xxhash64(F.lit(w))).first()[0] for t in texts for w in WORD.findall(t.lower())}
    assert {r.line: sorted(r.names) for r in found.collect()} == {t: sorted({hashed[w] for w in WORD.findall(t.lower())}) for t in texts}


def test_words_of_a_line_are_sorted_by_compiled_code(spark):
    documents = table(spark)
    heads = lines._heads(lines._lines(documents), lines._rarity(documents), 0.8)
    plan = heads._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "transform(array(" not in plan  # Spark interprets all that a function over an array holds


def test_cleaned_documents_keep_their_columns(spark):
    documents = table(spark, [(1, "a b c\nd e f"), (2, "a b c\n\nnew line"), (3, "d e f"), (4, None)])
    cleaned = lines.drop_repeated_lines(documents)
    assert cleaned.columns == documents.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: "a b c\nd e f", 2: "\nnew line", 3: "", 4: None}


def _holds(words: list[str], item: list[str]) -> bool:
    """Whether four fifths of the item's shingles of five words, or of all its words if fewer, are among the words."""
    width = min(5, len(item))
    grams = lambda w: {tuple(w[k : k + width]) for k in range(len(w) - width + 1)}
    return len(grams(item) & grams(words)) >= 0.8 * len(grams(item))


def test_contained_items_equal_a_plain_search(spark):
    items = [(1, sentences(1, 40, 20)[4]), (2, sentences(9, 1, 30)[0]), (3, "too short"), (4, None), (1, sentences(1, 40, 20)[4])]
    items += [(5, " Other"), (6, "row OF the same"), (7, " \n"), (8, "")]
    words = lambda t: WORD.findall((t or "").lower())
    expected = {(i, n) for i, t in texts() for n, item in items if words(item) and _holds(words(t), words(item))}
    assert {n for _, n in expected} >= {1, 5, 6}
    found = contamination.contained_items(table(spark), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected != set()
    clean = contamination.drop_contaminated(table(spark), spark.createDataFrame(items, "item_id long, text string"))
    hit = lambda t: any(words(item) and _holds(words(t), words(item)) for _, item in items)
    assert clean.count() == sum(not hit(t) for _, t in texts())


@pytest.mark.parametrize("job", [lines.line_report, passages.remove_passages, spans.remove_repeated_spans])
def test_an_empty_table_gives_no_rows(spark, job):
    assert job(table(spark, [])).count() == 0
