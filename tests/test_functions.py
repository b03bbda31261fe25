"""Band boundaries, calendar and clock parts, and exact rounded means."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from reelstar.functions.bands import age_category, duration_score, income_score, rating_score
from reelstar.functions.numeric import exact_mean_2


def _one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_duration_bands(spark):
    got = _one_column(spark, [None, -1, 0, 30, 31, 90, 91], "bigint", duration_score)
    assert got == ["unknown", "unknown", "short", "short", "medium", "medium", "long"]


def test_income_bands(spark):
    got = _one_column(spark, [None, -1, 0, 500000, 500001, 5000000, 5000001, 3000000000], "bigint", income_score)
    assert got == ["unknown", "unknown", "poor", "poor", "good", "good", "great", "great"]


def test_rating_bands(spark):
    values = [None, Decimal("-0.1"), Decimal("10.1"), Decimal("0.0"), Decimal("2.5"), Decimal("2.6"),
              Decimal("5.0"), Decimal("5.1"), Decimal("7.5"), Decimal("7.6"), Decimal("10.0")]
    got = _one_column(spark, values, "decimal(3,1)", rating_score)
    assert got == ["unknown", "unknown", "unknown", "bad", "bad", "average", "average", "good", "good", "great", "great"]


def test_age_bands_ignore_birthdays(spark):
    births = [None, date(2030, 6, 1), date(1995, 12, 31), date(1994, 1, 1), date(1960, 5, 5), date(1959, 12, 31)]
    got = _one_column(spark, births, "date", lambda c: age_category(c, F.lit(date(2025, 1, 1))))
    assert got == ["unknown", "young", "young", "middle-aged", "middle-aged", "senior"]


def test_exact_mean_rounds_once(spark):
    # 4,999 ratings of 5.1 and 94,982 of 5.0: the mean is 5.00499..., which rounds to 5.00
    df = spark.createDataFrame([(Decimal("5.1"), 4999), (Decimal("5.0"), 94982)], "r decimal(3,1), n int")
    rows = df.select("r", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_"))
    got = rows.agg(exact_mean_2(F.col("r"), 1, 5).alias("m")).first()[0]
    assert got == Decimal("5.00")


def test_exact_mean_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x bigint")
    assert df.agg(exact_mean_2(F.col("x"), 0)).first()[0] == Decimal("1.50")
    neg = spark.createDataFrame([(-1,), (-2,), (-2,)], "x bigint")
    assert neg.agg(exact_mean_2(F.col("x"), 0)).first()[0] == Decimal("-1.67")
    empty = spark.createDataFrame([(None,)], "x bigint")
    assert empty.agg(exact_mean_2(F.col("x"), 0)).first()[0] is None
