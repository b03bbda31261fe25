"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import contamination, fertility, languages, licences, lines, passages, pieces, quality, simhash, spans, toxicity
from reelstar.llm.folds import in_fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_file(folder: str | None = None) -> str:
    """The SentencePiece vocabulary with byte fallback, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _predicted(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    documents, held_out = _table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = languages.learn_languages(documents.where(~held_out).select("doc_id", "text", "lang"))
    found = languages.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labels."""
    documents, held_out = _table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return _predicted(toxicity.score_toxicity(documents, model), held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of high quality, learned from two thirds of the labels."""
    held_out = in_fold("doc_id", 3, 1)
    scores = quality.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return _predicted(scores, held_out)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the group of near copies it is in."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, with a digest of the text that they decode to."""
    model = pieces.load_pieces(piece_file())
    decoded = pieces.encode_texts(_table(spark, folder, "documents"), model, decoded=True)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.sha2("text", 256).alias("text_sha256"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether its tokens fit its language."""
    return fertility.apply_fertility_rules(_table(spark, folder, "documents"), pieces.load_pieces(piece_file()))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that remain of every document when passages of earlier documents are removed, as counts and a digest."""
    found = passages.remove_passages(_table(spark, folder, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that remain of every document when strings found elsewhere are removed, as counts and a digest."""
    found = spans.remove_repeated_spans(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document nearly repeat an earlier line, and which."""
    return lines.line_report(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that was found."""
    return contamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("key")


#: Notices that are always reported, whatever else a text says about its licence.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document: how often and where the base ones stand, all labels, and a grade."""
    found = licences.licence_notices(_table(spark, folder, "documents"))
    base = F.filter("notices", lambda n: n["source"].isin(*BASE_NOTICES))
    named = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        named(F.col("base")).alias("base_labels"), named(F.col("notices")).alias("labels"), "score",
    )
