"""Toxicity scores from averaged subword embeddings.

A text is a bag of character n-grams taken inside its words, so a misspelling shares most of its
n-grams with the word it disguises.  Their embeddings are averaged, weighted by rarity, and go into a
linear softmax; embeddings and softmax are trained together by gradient steps in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.blocks import Block, letters_of, map_blocks, mixed
from reelstar.llm.folds import bounded_sample

BUCKETS = 1 << 17
#: An n-gram has three to five letters; a word's first and last ones also count with its edge.
SIZES = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """By n-gram bucket: its rarity, and its embedding's push towards the toxic class."""

    rarity: np.ndarray
    push: np.ndarray
    bias: float


def subwords(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram in the lower-cased texts."""
    letters, row = letters_of(block)
    letters = np.append(letters, np.zeros(SIZES[-1], np.uint8))
    count = len(row)
    code, alive, buckets, rows = np.zeros(count, np.uint64), np.ones(count, bool), [], []
    for k in range(SIZES[-1]):
        code = code * np.uint64(1099511628211) + letters[k : k + count] + np.uint64(1)
        if k > 1:
            alive &= letters[k - 1 : k - 1 + count] > 0
        if k + 1 in SIZES:
            here = np.flatnonzero(alive)
            buckets.append((mixed(code[here]) >> np.uint64(47)).astype(np.int64))
            rows.append(row[here])
    return np.concatenate(buckets), np.concatenate(rows)


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, per_class: int = 3000, dimensions: int = 8, passes: int = 8, seed: int = 7,
) -> ToxicityModel:
    """Train on ``labels.toxic``, from at most ``per_class`` texts of either class.

    The classes' true shares come from all labels, so a score of 0.5 means an even chance.  Without
    labels of both classes every score is the share of toxic labels.
    """
    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = {int(r[0]): r[1] for r in marked.groupBy("toxic").count().collect()}
    prior = np.log((share.get(1, 0) + 0.5) / (share.get(0, 0) + 0.5))
    if len(share) < 2:
        return ToxicityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), float(prior))
    chosen = bounded_sample(marked.where("toxic = 1"), "doc_id", per_class).union(
        bounded_sample(marked.where("toxic = 0"), "doc_id", per_class)
    )

    def bags(block: Block) -> pa.RecordBatch:
        bucket, row = subwords(block)
        pairs, n = np.unique(row * BUCKETS + bucket, return_counts=True)
        cut = np.searchsorted(pairs, np.arange(len(block.sizes) + 1) * BUCKETS)
        lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(x, pa.int32())) for x in (pairs % BUCKETS, n)]
        return pa.RecordBatch.from_arrays([block.rows["toxic"], *lists], ["toxic", "buckets", "n"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    rows = map_blocks(texts, bags, "toxic int, buckets array<int>, n array<int>", lower=True).toArrow()
    truth = rows["toxic"].to_numpy()
    texts = [(b.values.to_numpy(), n.values.to_numpy()) for b, n in zip(rows["buckets"], rows["n"])]
    seen = np.bincount(np.concatenate([b for b, _ in texts]), minlength=BUCKETS) if texts else np.zeros(BUCKETS)
    rarity = np.log((len(texts) + 1) / (seen + 1)).astype(np.float32)
    push, bias = train(texts, truth, rarity, dimensions, passes, np.random.default_rng(seed))
    drawn = np.log(max(1, truth.sum()) / max(1, (truth == 0).sum()))
    return ToxicityModel(rarity, push * rarity, float(bias + prior - drawn))


def train(texts, truth, rarity, dimensions, passes, random) -> tuple[np.ndarray, float]:
    """Gradient steps, a text at a time, on the embeddings and on the softmax over their average."""
    embeddings = random.normal(0, 0.05, (BUCKETS, dimensions)).astype(np.float32)
    softmax, bias = random.normal(0, 0.3, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    order = np.arange(len(texts))
    for turn in range(passes):
        random.shuffle(order)
        step = np.float32(1 - turn / passes)
        for i in order:
            buckets, n = texts[i]
            if not len(buckets):
                continue
            weight = rarity[buckets] * n / np.sqrt(max(1e-6, (rarity[buckets] ** 2 * n).sum()))
            average = weight @ embeddings[buckets]
            odds = average @ softmax + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[truth[i]] -= 1
            embeddings[buckets] -= step * np.outer(weight, softmax @ error)
            softmax -= np.float32(0.1) * step * np.outer(average, error)
            bias -= np.float32(0.1) * step * error
    return embeddings @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: str = "doc_id") -> DataFrame:
    """``keep`` and ``score``, the chance that the whole text is toxic; an empty text gets the model's bias alone."""

    def scored(block: Block) -> pa.RecordBatch:
        bucket, row = subwords(block)
        texts = len(block.sizes)
        push = np.bincount(row, model.push[bucket], texts)
        size = np.sqrt(np.maximum(np.bincount(row, model.rarity[bucket] ** 2, texts), 1e-6))
        score = 1 / (1 + np.exp(-np.clip(push / size + model.bias, -30, 30)))
        return pa.RecordBatch.from_arrays([block.rows[keep], pa.array(score)], [keep, "score"])

    return map_blocks(documents.select(keep, "text"), scored, "score double", (keep,), lower=True)
