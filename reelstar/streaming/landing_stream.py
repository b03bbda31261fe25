"""Ingesting delivered files as they land, file by file, with Structured Streaming.

The landing area is a folder that receives one Parquet file per delivered
file, rows ``(file_name, line_no, line, arrived_at)``.  A file source reads
it in arrival order, whole files up to ``BATCH_BYTES`` per micro-batch, so that
many small files cost no more than a few large ones.  Each batch is judged by
the same rules as the batch loads: valid lines are appended to six staging logs
and rejected lines to a quarantine, each written as ``batch_id=<n>`` folders, so a replayed batch rewrites only its
own output.  The query's checkpoint records which files were consumed, so
a stopped and restarted ingest neither loses nor reads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.session import path_exists
from reelstar.sources import landing
from reelstar.sources.tables import STAGING
from reelstar.streaming.feeds import stream_source

#: Size of the files read in one micro-batch; one file at least.
BATCH_BYTES = 64 << 20

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])


def ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the ingest of a landing folder.

    ``max_files_per_trigger`` limits a batch by its number of files instead of their size.

    Output: ``<out_dir>/staging/<kind>/batch_id=<n>`` with typed rows plus
    ``file_name`` and ``line_no``, and ``<out_dir>/quarantine/batch_id=<n>``.
    Returns the streaming query.
    """
    source = stream_source(spark, landing_dir, LANDING_SCHEMA, max_files_per_trigger, BATCH_BYTES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = landing.judge_lines(batch).persist()
        for spec in STAGING:
            rows = landing.typed_rows(judged, spec.kind)
            rows.write.mode("overwrite").parquet(f"{out_dir}/staging/{spec.kind}/batch_id={batch_id}")
        landing.rejected_lines(judged).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        judged.unpersist()

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def staged_rows(spark: SparkSession, out_dir: str, kind: str) -> DataFrame | None:
    path = f"{out_dir}/staging/{kind}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def ingest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per kind: valid and rejected lines ingested so far, each (file_name, line_no) once."""
    kinds = spark.createDataFrame([(s.kind,) for s in STAGING], "kind string")
    loaded = None
    for spec in STAGING:
        rows = staged_rows(spark, out_dir, spec.kind)
        if rows is None:
            continue
        part = rows.select("file_name", "line_no").distinct().agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(spec.kind).alias("kind"), "rows_loaded"
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    summary = kinds
    if loaded is not None:
        summary = summary.join(loaded, "kind", "left")
    else:
        summary = summary.withColumn("rows_loaded", F.lit(0))
    q = f"{out_dir}/quarantine"
    if path_exists(spark, q):
        rejected = spark.read.parquet(q).select("kind", "file_name", "line_no").distinct().groupBy("kind").agg(
            F.count(F.lit(1)).alias("rows_rejected")
        )
        summary = summary.join(rejected, "kind", "left")
    else:
        summary = summary.withColumn("rows_rejected", F.lit(0))
    return summary.select(
        "kind",
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )
