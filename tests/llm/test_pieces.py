"""Piece encoding against an exhaustive search, exact round trips, and the rules that build on it."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pydoc_data.topics import topics
from pyspark.sql import functions as F

from reelstar.llm import fertility, pieces
from reelstar.llm.jobs import piece_file
from reelstar.llm.passages import remove_passages
from reelstar.llm.spans import remove_repeated_spans
from tests.llm.corpus import WORD, bag, table, texts


@pytest.fixture(scope="module")
def model():
    return pieces.load_pieces(piece_file())


def test_pieces_have_the_best_score(spark, model):
    spell = lambda i: bytes(model.letters[model.places[i] : model.places[i + 1]])
    vocabulary = {spell(i): model.scores[i] for i in range(len(model.scores)) if spell(i) and not model.is_byte[i]}
    spare = model.scores.min() - 10
    short = [(i, t) for i, t in texts() if len(t or "") < 500]
    found = pieces.encode_texts(table(spark, short).withColumn("doc_id", F.col("text")), model).collect()
    for row in found:
        data = (" " + row.doc_id if row.doc_id else "").encode()
        best = [0.0] + [-1e18] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - 48), end):
                score = vocabulary.get(data[start:end], spare if end - start == 1 else -1e18)
                best[end] = max(best[end], best[start] + score)
        assert sum(spare if model.is_byte[i] else model.scores[i] for i in row.token_ids) == pytest.approx(best[-1])


def test_decoding_gives_back_every_text(spark, model):
    decoded = pieces.decode_texts(pieces.encode_texts(table(spark), model), model)
    assert bag((r.doc_id, r.text) for r in decoded.collect()) == bag((i, t or "") for i, t in texts())


def test_one_pass_decodes_what_it_encodes(spark, model):
    two = pieces.decode_texts(pieces.encode_texts(table(spark), model), model)
    assert bag(pieces.encode_texts(table(spark), model, decoded=True).collect()) == bag(two.collect())


def test_long_words_that_mirror_each_other_stay_apart(spark, model):
    """Words in which a and b take turns as in the Thue-Morse sequence, whose polynomial hashes are equal."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    mirror = word.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"{word} {mirror}"), (2, f"{word}\n{mirror}"), (3, " ".join([word, *"cdefghijklmn"])), (4, " ".join([mirror, *"cdefghijklmn"]))]
    assert bag((r.doc_id, r.text) for r in pieces.encode_texts(table(spark, rows), model, decoded=True).collect()) == bag(rows)
    assert {r.n_dup_lines for r in fertility.apply_fertility_rules(table(spark, rows), model).collect()} == {0}
    assert {r.n_removed for r in remove_passages(table(spark, rows)).collect()} == {0}
    assert {r.n_removed for r in remove_repeated_spans(table(spark, [(1, word[:1024]), (2, mirror[:1024])]), 1024).collect()} == {0}


def test_counts_equal_a_plain_count(spark, model):
    expected = []
    for i, t in texts():
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeats = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in t or "")
        failed = len(words) < 10 or 100 * len(repeats) > 20 * len(words)
        expected.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeats), failed))
    found = fertility.apply_fertility_rules(table(spark), model)
    assert bag(found.select("doc_id", *fertility.COUNTS, "base_failed").collect()) == bag(expected)
    assert not found.where("base_failed and kept").count()


def test_noise_is_rejected_and_prose_kept(spark, model):
    draw = random.Random(4)
    common = "the people of this town said that it was a number on their long list and we found more water near old houses".split()
    prose = [(i, " ".join(draw.choices(common, k=120))) for i in range(60)]
    noise = [(1000, " ".join(f"tHe$%{k} pEoPlE&&#{k} oF**{k}" for k in range(50)))]
    verdict = {r.doc_id: r.kept for r in fertility.apply_fertility_rules(table(spark, prose + noise), model).where("not base_failed").collect()}
    assert not verdict.pop(1000)
    assert len(verdict) > 50 and all(verdict.values())


def test_long_natural_texts_are_kept_among_short_ones(spark, model):
    words = " ".join(topics[k] for k in sorted(topics)).split(" ")
    cut = lambda size: [" ".join(words[i : i + size]) for i in range(0, len(words) - size, size)]
    short, long = list(enumerate(cut(150))), list(enumerate(cut(8000), 10_000))
    # A long text of few different words in random order, made up for the test.
    few = (20_000, " ".join(random.Random(5).choices(sorted({w for w in words if w.isalpha()})[::150], k=8000)))
    found = fertility.apply_fertility_rules(table(spark, [*short, *long, few]), model).where("not base_failed")
    verdict = {r.doc_id: r.kept for r in found.collect()}
    assert not verdict.pop(few[0])
    kept = [k for i, k in verdict.items() if i >= 10_000]
    assert len(kept) > 3 and all(kept)
