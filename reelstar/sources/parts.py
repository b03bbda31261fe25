"""Stored tables in parts, by a hash of their key, of which a change rewrites only those that it touches.

Each change writes a version folder with a ``part=<n>`` folder for every part that it touched, empty ones too.
Readers take each part from the newest finished version that has it, so a change that is stopped has no effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import folders_in, make_folder
from reelstar.sources.warehouse import version_folders

PARTS = 64


def part_of(key: str) -> Column:
    """The part that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def parts_of(keys: DataFrame, key: str) -> list[int]:
    """The parts that hold some of ``keys``: at most ``PARTS`` numbers."""
    return sorted(r[0] for r in keys.select(part_of(key)).distinct().collect())


def write_parts(rows: DataFrame, key: str, touched: list[int], path: str) -> None:
    """Replace the ``touched`` parts of the table in the folder ``path`` by ``rows``, which must all belong there."""
    if not touched:
        return
    spark = rows.sparkSession
    known = version_folders(spark, path)
    number = int(known[-1].rsplit("v=", 1)[1].split("-")[0]) + 1 if known else 1
    version = f"{path}/v={number:014d}-{uuid.uuid4().hex[:8]}"
    for part in touched:
        make_folder(spark, f"{version}/part={part}")
    rows.withColumn("part", part_of(key)).hint("rebalance", "part").write.partitionBy("part").mode("append").parquet(version)


def read_parts(spark: SparkSession, path: str, schema: str, only: list[int] | None = None) -> DataFrame:
    """The current rows of a table, or of ``only`` some of its parts."""
    newest = {}
    for version in version_folders(spark, path):
        newest |= {int(f[len("part="):]): f"{version}/{f}" for f in folders_in(spark, version) if f.startswith("part=")}
    paths = [folder for part, folder in newest.items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
