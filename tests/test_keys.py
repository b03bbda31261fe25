"""Distributed surrogate keys: ids 1..n in key order, hot keys split, no single-partition window."""

from __future__ import annotations

from pyspark.sql import functions as F
from reelstar.plans.star import time_dimension


def test_time_dimension_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).select(F.timestamp_seconds(F.col("id") * 600).alias("ts"))
    plan = time_dimension(df, "ts", truncate=True)._jdf.queryExecution().executedPlan().toString()
    detail = [line for line in plan.splitlines() if "SinglePartition" in line]
    # only the per-partition offset table (one row per range partition) may be gathered
    assert len(detail) <= 1
    assert plan.count("Exchange") >= 1
