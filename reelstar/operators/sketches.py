"""Quantiles from small stored summaries that merge, so that a window is answered without its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a summary.  Ranks are then off by about a quarter of a percent, however many summaries are merged.
SIZE = 2000


def summarise(rows: DataFrame, group: Column, name: str, value: str) -> DataFrame:
    """``name``, the number ``n`` of rows, and a ``sketch`` of the whole numbers in ``value``, for each group."""
    return rows.groupBy(group.alias(name)).agg(F.count(value).alias("n"), F.kll_sketch_agg_bigint(value, SIZE).alias("sketch"))


def merged_quantiles(summaries: DataFrame, by: str, ranks: dict[str, float]) -> DataFrame:
    """``by``, ``n`` and one column per rank, over all summaries that share ``by``; the values occur in the rows."""
    merged = summaries.groupBy(by).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(by, "n", *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()))
