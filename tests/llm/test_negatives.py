"""Hard negatives against plain sorting of all scores."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from reelstar.llm.negatives import hard_negatives, products
from tests.llm.corpus import bag

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def vectors(many: int, sides: int = 9) -> list[tuple]:
    """Random vectors with equal and repeated ones, and rows that must take no part."""
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(4)), [float(np.float32(x)) for x in draw.normal(size=sides)], "n") for i in range(many)]
    rows += [(many + i, i % 4, rows[7][2], "copy") for i in range(30)]
    odd = [(None, 1, [1.0] * sides), (5000, None, [1.0] * sides), (5100, 1, None), (5200, 1, [math.nan] * sides), (5300, 2, [math.inf] + [0.0] * (sides - 1)), (5400, 2, [None] + [0.0] * (sides - 1))]
    return [*rows, rows[20], rows[20], *((*r, "odd") for r in odd)]


def expected(rows: list[tuple]) -> list[tuple]:
    whole = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if i is not None and label is not None and whole(v)}
    found = []
    for anchor in (i for i in kept if i % 20 == 0):
        label, vector = kept[anchor]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in kept.items()}
        order = sorted(kept, key=lambda i: (-score[i], i))
        for positive in [i for i in order if i != anchor and kept[i][0] == label][:5]:
            s = score[positive]
            fit = [i for i in order if kept[i][0] != label and 30 * s <= 100 * score[i] <= 90 * s]
            found += [(anchor, positive, k + 1, i, s, score[i]) for k, i in enumerate(fit[:10])]
    return found


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    rows = vectors(400)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert bag(hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()) == bag(expected(rows))
    for name, size in (("ROWS", 60), ("ANCHORS", 7), ("SLICE", 16)):  # many tiles
        monkeypatch.setattr(f"reelstar.llm.negatives.{name}", size)
    assert bag(hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()) == bag(expected(rows))


def test_rows_can_be_counted_without_their_columns(spark):
    found = hard_negatives(spark.createDataFrame(vectors(100), SCHEMA), F.col("vec_id") % 20 == 0)
    assert found.count() == len(found.collect()) == found.select("rank").count() > 0


def test_products_are_exact(spark):
    draw = np.random.default_rng(1)
    for m, k, n in ((1, 1, 1), (70, 100, 257), (130, 64, 40), (65, 0, 3)):
        a, b = draw.integers(-(1 << 27), 1 << 27, (m, k)), draw.integers(-(1 << 27), 1 << 27, (n, k))
        assert (products(a, b) == a @ b.T).all()


def test_an_empty_table_gives_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
