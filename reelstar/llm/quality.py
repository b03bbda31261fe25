"""Text quality by regularised quadratic discriminant analysis.

A text is described by a dozen statistics, log-transformed so that each class is roughly normal.  Each
class keeps its own mean and covariance, the latter shrunk towards a diagonal one; a score compares the
two log densities, computed from Mahalanobis distances with Cholesky factors that are made once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.blocks import Block, map_blocks, span_hashes, words_of
from reelstar.session import checkpoint_root

#: Shares of all bytes: capitals, digits, marks that end or part sentences, other ASCII marks, line ends.
KINDS = {
    "capitals": range(65, 91), "digits": range(48, 58), "stops": b".,;:'\"()-?!",
    "marks": [i for i in range(33, 127) if not chr(i).isalnum() and i not in b".,;:'\"()-?!"], "lines": b"\n",
}
STATISTICS = ("words", "word_size", "long_words", "short_words", "distinct", "repeated", *KINDS)


@dataclass(frozen=True)
class QualityModel:
    """For the low and the high class: mean, Cholesky factor of the inverse covariance, log density constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray


def statistics_of(block: Block) -> np.ndarray:
    """Rows by statistics, transformed."""
    words, texts = words_of(block), len(block.sizes)
    size, row = words.ends - words.starts, words.document
    name = span_hashes(block.data, words.starts, words.ends)
    per_word = lambda flags: np.bincount(row, flags, texts) / np.maximum(words.counts, 1)
    order = np.lexsort((name, row))
    first = np.ones(len(order), bool)
    first[1:] = (name[order][1:] != name[order][:-1]) | (row[order][1:] != row[order][:-1])
    again = np.zeros(len(name), bool)
    again[1:] = (name[1:] == name[:-1]) & (row[1:] == row[:-1])
    sums = lambda kind: np.diff(np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(kind))[block.data])])[block.offsets])
    shares = [sums(kind) / np.maximum(block.sizes, 1) for kind in KINDS.values()]
    plain = [words.counts, per_word(size), per_word(size > 12), per_word(size < 4), np.bincount(row, first[np.argsort(order)], texts) / np.maximum(words.counts, 1), per_word(again)]
    return np.log(np.stack([*plain, *shares], axis=1) + 0.01)


def text_statistics(documents: DataFrame, keep: str = "doc_id") -> DataFrame:
    """``keep`` and ``statistics``, an array in the order of ``STATISTICS``, for every whole text."""

    def described(block: Block) -> pa.RecordBatch:
        values = statistics_of(block)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(STATISTICS), pa.int32()), pa.array(values.ravel()))
        return pa.RecordBatch.from_arrays([block.rows[keep], lists], [keep, "statistics"])

    return map_blocks(documents.select(keep, "text"), described, "statistics array<double>", (keep,))


def learn_quality(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel | None:
    """Fit both classes on all labelled rows; only sums over rows reach the driver.  None without both classes."""
    marked = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    x, places = F.col("statistics"), range(len(STATISTICS))
    sums = [F.sum(x[i]).alias(f"s{i}") for i in places] + [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in places for j in places if i <= j]
    found = {r["quality"]: r for r in statistics.join(marked, "doc_id").groupBy("quality").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    if not {0, 1} <= set(found):
        return None
    means, factors, constants = [], [], []
    for label in (0, 1):
        row = found[label]
        mean = np.array([row[f"s{i}"] for i in places]) / row["n"]
        square = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in places] for i in places]) / row["n"]
        covariance = square - np.outer(mean, mean)
        target = np.diag(np.maximum(np.diag(covariance), 1e-3))
        inverse = np.linalg.inv((1 - shrinkage) * covariance + shrinkage * target)
        factor = np.linalg.cholesky(inverse)
        means.append(mean)
        factors.append(factor)
        constants.append(np.log(np.diag(factor)).sum() + np.log(row["n"]))
    return QualityModel(np.array(means), np.array(factors), np.array(constants))


def score_quality(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a text is of the high class; 0.5 without a model."""

    def scored(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            densities = np.zeros((2, len(x))) if model is None else [
                c - 0.5 * (((x - m) @ f) ** 2).sum(axis=1) for m, f, c in zip(model.means, model.factors, model.constants)
            ]
            score = 1 / (1 + np.exp(-np.clip(densities[1] - densities[0], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(scored, f"doc_id {kind}, score double")


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` and score every text of ``documents``, reading the texts once."""
    checkpoint_root(documents.sparkSession)
    statistics = text_statistics(documents).checkpoint()
    return score_quality(statistics, learn_quality(statistics, labels))
