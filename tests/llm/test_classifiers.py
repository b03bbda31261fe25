"""Held-out accuracy of the three classifiers, and their results on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstar.llm import jobs, languages, quality, toxicity
from tests.llm.corpus import table, texts


def held_out_accuracy(scores, truth, column) -> float:
    joined = scores.where("held_out").join(truth.select("doc_id", column), "doc_id")
    return joined.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]


def test_held_out_languages(spark, tables):
    found = jobs.document_languages(spark, tables("sf0.01")).where("held_out")
    truth = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_held_out_toxicity_and_quality(spark, tables):
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    assert held_out_accuracy(jobs.document_toxicity(spark, tables("sf0.1")), labels, "toxic") > 0.95
    assert held_out_accuracy(jobs.document_quality(spark, tables("sf0.1")), labels, "quality") > 0.95


def test_a_mixed_text_gets_both_languages(spark):
    one, two = "ab ba abba baab " * 30, "xy yx xyyx yxxy " * 30
    rows = spark.createDataFrame([(1, one, "a"), (2, two, "x"), (3, one + two, None), (4, "12 !", None), (5, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_languages(rows, languages.learn_languages(rows)).collect()}
    assert (found[1].languages, found[2].languages, sorted(found[3].languages)) == (["a"], ["x"], ["a", "x"])
    assert found[3].shares[0] == pytest.approx(0.5, abs=0.05)
    assert (found[4].lang_pred, found[5].lang_pred, found[5].score) == ("und", "und", 0)


def test_odd_rows_and_missing_labels_get_scores(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(table(spark), toxicity.learn_toxicity(table(spark), none))
    assert scored.where("score between 0 and 1").count() == len(texts())
    assert quality.classify_quality(table(spark), none).where("score = 0.5").count() == len(texts())
    assert languages.keep_identified(table(spark), languages.learn_languages(table(spark))).columns == table(spark).columns
