"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelstar.llm.spelling import running_words, spelling_variants
from tests.llm.corpus import bag, table, texts


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def misspelt() -> list[str]:
    """Occurrences of words and slips of the pen, made up for the test; doubled letters and accents are among them."""
    draw = random.Random(3)
    words = ["gardens"] * 700 + ["gardent"] * 130 + ["gardett"] * 26 + ["garzett"] * 5
    for base, n in (("ballooon", 700), ("éclairsé", 300), ("aaaaaaa", 260), ("abababab", 150), ("planetary", 90)):
        words += [base] * n
        for _ in range(40):
            i, letter = draw.randrange(len(base)), draw.choice("abloné")
            slip = draw.choice([base[:i] + base[i + 1 :], base[:i] + letter + base[i:], base[:i] + letter + base[i + 1 :]])
            words += [slip] * draw.choice([2, 5, 6, 30, 31])
    return words


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = misspelt()
    n = {w: c for w, c in Counter(words).items() if len(w) >= 6 and c >= 5}
    expected, form = [], {}
    for w in n:
        others = [v for v in n if near(v, w)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
        expected.append([w, form[w], w, n[w], len(others), n[form[w]] if form[w] else None])
    for row in expected:
        while form[row[2]]:
            row[2] = form[row[2]]
    found = spelling_variants(spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(5))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert bag(found.collect()) == bag(expected)
    assert any(form[form[w]] for w in n if form[w])


def test_running_words_are_whole_runs_of_letters(spark):
    lower = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
    rows = [*texts(), (900, "ÉTÉétés Naïve-Reading x_longer1words ABCDEF")]
    expected = [(i, w.translate(lower)) for i, t in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6]
    assert bag(running_words(table(spark, rows)).collect()) == bag(expected)


def test_an_empty_table_gives_no_rows(spark):
    assert spelling_variants(running_words(table(spark, []))).count() == 0
