"""Comparing a delivery with stored tables, column by column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cells(frame: DataFrame, table: str, stored: int, delivered: int) -> DataFrame:
    """Every value of every column as text, with how often it counts on either side."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in frame.columns))
    counts = F.lit(stored).cast("bigint").alias("stored"), F.lit(delivered).cast("bigint").alias("delivered")
    return frame.select(F.lit(table).alias("table_name"), F.inline(cells), *counts)


def column_profile(stored: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of each column on both sides, and delivered values that no stored row has.

    Both sides hold the same tables with equal column types.  Values are counted before they are shuffled, so a
    value that fills most of a column is as cheap as any other.  A table without rows has zeros.
    """
    parts = []
    for table, frame in stored.items():
        columns = frame.sparkSession.createDataFrame([(table, c) for c in frame.columns], "table_name string, column_name string")
        none = F.lit(0).cast("bigint")
        parts.append(columns.select("*", F.lit(None).cast("string").alias("value"), none.alias("stored"), none.alias("delivered")))
        parts.append(_cells(frame, table, 1, 0))
        parts.append(_cells(delivered[table].select(*frame.columns), table, 0, 1))
    values = reduce(DataFrame.union, parts).groupBy("table_name", "column_name", "value").agg(
        F.sum("stored").alias("stored"), F.sum("delivered").alias("delivered")
    )
    missing, held, sent = F.col("value").isNull(), F.col("stored") > 0, F.col("delivered") > 0
    return values.groupBy("table_name", "column_name").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("delivered").alias("delivered_rows"),
        F.sum(F.when(missing, F.col("stored")).otherwise(0)).alias("stored_nulls"),
        F.sum(F.when(missing, F.col("delivered")).otherwise(0)).alias("delivered_nulls"),
        F.count_if(~missing & held).alias("stored_values"),
        F.count_if(~missing & sent).alias("delivered_values"),
        F.count_if(~missing & sent & ~held).alias("new_values"),
    )
