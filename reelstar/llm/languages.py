"""Language identification for texts that may mix languages.

Each language is a distribution over letter trigrams (hashed to a fixed number of buckets).  A text is
a mixture of them: expectation-maximisation estimates how much of it each language wrote.  Its set of
languages grows from the single best one for as long as a further language raises the likelihood by
more than a penalty for the added parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.blocks import Block, letters_of, map_blocks

BUCKETS = 4096
UNKNOWN = "und"
RESULT = "lang_pred string, score double, languages array<string>, shares array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram distributions by language, smoothed so that none is zero."""

    names: tuple[str, ...]
    grams: np.ndarray


def trigram_counts(block: Block) -> np.ndarray:
    """Rows by buckets: each letter counts once, with the byte before and after it."""
    letters, row = letters_of(block)
    middle = np.flatnonzero(letters)
    after = np.append(letters, 0)[middle + 1].astype(np.uint32)
    after[row[np.minimum(middle + 1, len(row) - 1)] != row[middle]] = 0
    code = (letters[middle - 1].astype(np.uint32) << 16) | (letters[middle].astype(np.uint32) << 8) | after
    bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
    texts = len(block.sizes)
    return np.bincount(row[middle] * BUCKETS + bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS).astype(np.float32)


def learn_languages(documents: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``, from about ``per_language`` texts of a language, or all if fewer.

    The texts are drawn by a hash of ``doc_id``, for all languages in one pass.
    """
    known = documents.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*(F.lit(v) for name in names for v in (name, min(1.0, per_language / sizes[name]))))
    number = F.create_map(*(F.lit(v) for i, name in enumerate(names) for v in (name, i)))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def counted(block: Block) -> pa.RecordBatch:
        counts, language = trigram_counts(block), block.rows["language"].to_numpy()
        totals = np.zeros((len(names), BUCKETS))
        np.add.at(totals, language, counts)
        spoken, bucket = np.nonzero(totals)
        return pa.RecordBatch.from_arrays([pa.array(spoken), pa.array(bucket), pa.array(totals[spoken, bucket])], ["language", "bucket", "n"])

    texts = known.where(drawn).select(number[F.col("lang")].alias("language"), "text")
    grams = np.ones((len(names), BUCKETS))
    found = map_blocks(texts, counted, "language long, bucket long, n double", lower=True)
    for language, bucket, n in found.groupBy("language", "bucket").agg(F.sum("n")).collect():  # a row per language and bucket at most
        grams[language, bucket] += n
    return LanguageModel(tuple(names), (grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture(counts: np.ndarray, grams: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log likelihood; runs until no share moves by 0.002."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    while True:
        likely = shares @ grams
        new = shares * ((counts / likely) @ grams.T) / total
        new /= np.maximum(new.sum(axis=1, keepdims=True), 1e-9)
        if len(new) == 0 or np.abs(new - shares).max() < 0.002:
            return shares, (counts * np.log(likely)).sum(axis=1)
        shares = new


def language_shares(counts: np.ndarray, grams: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of each text's chosen languages, zero for the others."""
    texts, languages = len(counts), len(grams)
    alone = counts @ np.log(grams).T
    chosen = np.zeros((texts, languages), np.float32)
    chosen[np.arange(texts), alone.argmax(axis=1)] = 1
    best, likelihood = chosen.copy(), alone.max(axis=1)
    if languages == 1:
        return best
    order = mixture(counts, grams, np.ones_like(chosen))[0]
    cost = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
    open_rows = np.arange(texts)
    while len(open_rows) and chosen[open_rows[0]].sum() < languages:
        wider = chosen[open_rows]
        wider[np.arange(len(open_rows)), np.where(wider > 0, -1, order[open_rows]).argmax(axis=1)] = 1
        shares, reached = mixture(counts[open_rows], grams, wider)
        better = reached - cost[open_rows] > likelihood[open_rows]
        open_rows, wider = open_rows[better], wider[better]
        chosen[open_rows], best[open_rows], likelihood[open_rows] = wider, shares[better], reached[better]
    return best


def identify_languages(documents: DataFrame, model: LanguageModel, keep: str = "doc_id", penalty: float = 10.0) -> DataFrame:
    """Languages of every whole text: ``keep``, then ``lang_pred`` (the largest share), its share as
    ``score``, and all chosen ``languages`` with their ``shares``, largest first.

    A null text and a text without a letter get ``und``, score 0 and no languages, as does every text
    under a model that has seen no language.
    """

    def identified(block: Block) -> pa.RecordBatch:
        spoken = block.rows["spoken"].to_numpy(zero_copy_only=False) & bool(model.names)
        shares = np.zeros((len(spoken), max(1, len(model.names))), np.float32)
        if spoken.any():
            shares[spoken] = language_shares(trigram_counts(block)[spoken], model.grams, penalty)
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, axis=1)
        several = [[(model.names[k], float(v)) for k, v in zip(o, s) if v > 0] for o, s in zip(order, ranked)]
        return pa.RecordBatch.from_arrays(
            [
                block.rows[keep],
                pa.array([x[0][0] if x else UNKNOWN for x in several]),
                pa.array(np.minimum(ranked[:, 0], 1).astype(np.float64)),
                pa.array([[k for k, _ in x] for x in several], pa.list_(pa.string())),
                pa.array([[v for _, v in x] for x in several], pa.list_(pa.float64())),
            ],
            [keep, "lang_pred", "score", "languages", "shares"],
        )

    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken")
    return map_blocks(documents.select(F.col(keep), "text", spoken), identified, RESULT, (keep,), lower=True, rows=256)


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language was found, with all their columns; a missing ``lang`` is filled in."""
    found = identify_languages(documents.select(F.struct("*").alias("row"), "text"), model, keep="row").where(F.col("lang_pred") != UNKNOWN)
    lang = F.coalesce("row.lang", "lang_pred")
    return found.select(*(lang.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in documents.columns))
