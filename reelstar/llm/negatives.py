"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Anchors and rows are dealt into tiles, and every tile of anchors meets every tile of rows once.  Scores are
exact integer inner products, computed by Strassen's recursion on 64-bit tiles.  A tile pair returns only
the best rows of each anchor; such lists merge into the best of all rows, in any order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.session import checkpoint_root

#: Rows of a tile of anchors, of a tile of rows, and of the part of it that is multiplied at once.
ANCHORS, ROWS, SLICE = 1024, 8192, 2048
#: Sides up to this length are multiplied directly.
LEAF = 32
LOWEST = np.iinfo(np.int64).min
NEAR = ["anchor_id", "positive_id", "positive_score"]
FAR = [*NEAR, "negative_id", "negative_score"]


def _strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    m, k, n = (side // 2 for side in (*a.shape, len(b)))
    if min(m, k, n) * 2 <= LEAF or a.shape[0] % 2 or a.shape[1] % 2 or len(b) % 2:
        return a @ b.T
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:n, :k], b[n:, :k], b[:n, k:], b[n:, k:]  # quarters of the transpose
    p1, p2, p3 = _strassen(a11 + a22, b11 + b22), _strassen(a21 + a22, b11), _strassen(a11, b12 - b22)
    p4, p5 = _strassen(a22, b21 - b11), _strassen(a11 + a12, b22)
    p6, p7 = _strassen(a21 - a11, b11 + b12), _strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``; missing components count as zero."""
    width = max(a.shape[1], b.shape[1], 1)
    halvings = max(0, int(np.ceil(np.log2(max(1, min(len(a), len(b), width)) / LEAF))))
    full = lambda side: -(-side >> halvings) << halvings
    padded = [np.pad(x, ((0, full(len(x)) - len(x)), (0, full(width) - x.shape[1]))) for x in (a, b)]
    return _strassen(*padded)[: len(a), : len(b)]


def leaders(group: np.ndarray, score: np.ndarray, name: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, best first, equal scores by the smallest name."""
    order = np.lexsort((name, ~score, group))
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < count]


def row_leaders(scores: np.ndarray, names: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest scores of each row of a matrix; ``LOWEST`` marks pairs that don't count."""
    place = max(0, scores.shape[1] - count)
    least = np.partition(scores, place, axis=1)[:, place, None]
    row, column = np.nonzero((scores >= least) & (scores != LOWEST))
    best = leaders(row, scores[row, column], names[column], count)
    return row[best], column[best]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    result[np.arange(result.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return result


def _slices(anchors: pa.Table, rows: pa.Table):
    """Ids, labels and scores of the rows, some at a time."""
    queries = _matrix(anchors["vector"])
    for low in range(0, len(rows), SLICE):
        part = rows.slice(low, SLICE)
        yield part["vec_id"].to_numpy(), part["label"].to_numpy(), products(queries, _matrix(part["vector"]))


def _positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    found = [np.zeros((0, 3), np.int64)]
    for names, kinds, scores in _slices(anchors, rows):
        fit = (labels[:, None] == kinds) & (ids[:, None] != names)
        row, column = row_leaders(np.where(fit, scores, LOWEST), names, count)
        found.append(np.stack([row, names[column], scores[row, column]], axis=1))
    row, name, score = np.concatenate(found).T
    best = leaders(row, score, name, count)
    return pa.table([ids[row[best]], name[best], score[best]], NEAR)


def _negatives(anchors: pa.Table, rows: pa.Table, count: int, window: tuple[int, int]) -> pa.Table:
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives, scored = (_matrix(anchors[c]) for c in ("positive_ids", "positive_scores"))
    held = anchors["positive_ids"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    hundreds, rest = np.divmod(scored, 100)
    low, high = -(-window[0] * rest // 100) + window[0] * hundreds, window[1] * rest // 100 + window[1] * hundreds
    found = [np.zeros((0, 4), np.int64)]
    for names, kinds, scores in _slices(anchors, rows):
        other = labels[:, None] != kinds
        for k in range(positives.shape[1]):
            fit = other & (scores >= low[:, k, None]) & (scores <= high[:, k, None]) & (held > k)[:, None]
            row, column = row_leaders(np.where(fit, scores, LOWEST), names, count)
            found.append(np.stack([row, np.full(len(row), k), names[column], scores[row, column]], axis=1))
    row, k, name, score = np.concatenate(found).T
    best = leaders(row * max(1, positives.shape[1]) + k, score, name, count)
    row, k = row[best], k[best]
    return pa.table([ids[row], positives[row, k], scored[row, k], name[best], score[best]], FAR)


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the components times ``scale`` rounded down, of rows that are complete.

    Rows with a null id, label, vector or component, or one that is no finite number, take no part.  Of
    several rows with one id, the greatest by label and vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    best = rows.groupBy(F.col("vec_id").cast("long")).agg(F.max(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
    return best.select("vec_id", "row.*")


def hard_negatives(
    embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
    window: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchor`` says which rows of ``embeddings`` (``vec_id``, ``label``, ``embedding``) are anchors.  An
    anchor's positives are the best other rows of its label.  For each of them the best ``negatives`` rows of
    other labels are returned whose score lies within ``window``, in percent of the positive's score.  Equal
    scores go by the smallest id.  Scores must fit 64 bits.  See ``usable_vectors`` for rows left out.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = usable_vectors(embeddings, scale).checkpoint()
    asked = rows.where(anchor)
    tiles, panels = (max(1, -(-frame.count() // size)) for frame, size in ((rows, ROWS), (asked, ANCHORS)))
    dealt = lambda many, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(many))
    every = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(many - 1).cast("long")))
    spread = rows.withColumn("tile", dealt(tiles, "row")).withColumn("panel", every(panels))

    def met(anchors: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], columns: list[str]) -> DataFrame:
        # Both sides come from one table; without columns of its own, one would lose those that a query doesn't return.
        own = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
        queries = own.withColumn("panel", dealt(panels, "anchor")).withColumn("tile", every(tiles))
        none = pa.table([pa.array([], pa.int64())] * len(columns), columns)
        both = lambda a, r: function(a, r) if len(a) and len(r) else none
        tiled = queries.groupBy("panel", "tile").cogroup(spread.groupBy("panel", "tile"))
        return tiled.applyInArrow(both, ", ".join(f"{c} long" for c in columns))

    def ranked(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = met(asked, lambda a, r: _positives(a, r, positives), NEAR)
    entries = F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score")))
    held = ranked(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(entries.alias("p"))
    paired = asked.join(held, "vec_id").select("*", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    far = met(paired.drop("p").checkpoint(), lambda a, r: _negatives(a, r, negatives, window), FAR)
    best = ranked(far, ["anchor_id", "positive_id"], "negative", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
