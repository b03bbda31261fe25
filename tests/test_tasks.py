"""Work on large tables gives each task a bounded share of the rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from reelstar import session
from reelstar.plans import jobs, network
from reelstar.sources.parts import parts_of, read_parts, write_parts
from reelstar.sources.tables import STAGING

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture()
def seen(spark, monkeypatch):
    """Partitions that shuffles start with, noted by each call of a watched function."""
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    found = []

    def watch(module, name):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: found.append(spark.conf.get(PARTITIONS, None)) or real(*args))

    return watch, found


def _credits(spark):
    return spark.createDataFrame([(f"m{i // 2}", f"p{i}", "actor") for i in range(40)], "movie_id string, name_id string, category string")


def test_components_start_with_partitions_for_their_rows(spark, seen):
    watch, found = seen
    watch(network, "connected_components")
    credits = _credits(spark)
    sizes = {r.component_size for r in network.collaboration_components(credits, credits).collect()}
    assert (found, sizes) == (["40"], {2})
    assert spark.conf.get(PARTITIONS, None) is None


def test_merged_credits_start_with_partitions_for_their_rows(spark, seen, scratch):
    watch, found = seen
    watch(jobs, "publish")
    credits = _credits(spark)
    for table in STAGING:
        rows = credits.select(*table.column_names) if table.name.endswith("mapping") else spark.createDataFrame([], table.schema())
        rows.write.parquet(f"{scratch}/{table.name}.parquet")
    assert jobs.merged_credits(spark, scratch).count() == 80
    assert found[-1] == "40"


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(400_000).select(F.lit("one").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    with session.small_tasks(rows):
        write_parts(rows, "id", parts_of(rows.limit(1), "id"), f"{scratch}/table")
    assert len(glob.glob(f"{scratch}/table/*/part=*/*.parquet")) > 1
    stored = read_parts(spark, f"{scratch}/table", "id string, value string")
    assert (stored.count(), stored.distinct().count()) == (400_000, 400_000)
