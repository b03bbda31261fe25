"""Top-k and ordered reports.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those reach the final merge, so no full sort or
shuffle of the input happens.  Reports always pass a complete tie-break so the
k rows are unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_weighted(df: DataFrame, weight: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a bag given as distinct rows with a multiplicity column.

    Each distinct row stands for ``weight`` identical rows.  The first k bag
    rows lie within the first k distinct rows, so only those are expanded.
    """
    best = df.orderBy(*order).limit(k)
    expanded = best.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col(weight).cast("bigint"), F.lit(k).cast("bigint"))))
    ).drop("_copy", weight)
    return expanded.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank",
                    salt_buckets: int = 64, salt_on: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered 1..k.

    A plain window over a group puts the whole group in one task, and one
    group may hold a large share of all rows.  Rows are first spread over
    ``salt_buckets`` sub-groups by a hash of ``salt_on`` (default: all
    columns), each sub-group keeps its own k best, and the final window ranks
    at most ``k * salt_buckets`` candidates per group.
    """
    salt = F.pmod(F.xxhash64(salt_on if salt_on is not None else F.struct(*df.columns)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).where(F.col(rank_name) <= k)


def numbered(report: DataFrame) -> DataFrame:
    """An ordered report with the ``position`` of each row, from 1, in front.

    Reports are as small as their groups or their k, so one task numbers them.
    """
    place = report.withColumn("_place", F.monotonically_increasing_id())  # rises along the order
    position = F.row_number().over(Window.orderBy("_place")).alias("position")
    return place.select(position, *report.columns)
