"""Repeatable splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves ``fold`` modulo ``folds``; rows without a key count as in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most ``bound`` rows, the same for the same keys, spread over the whole table."""
    return rows.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(bound)
