"""Ingesting files that arrive in chunks, in any order, with Structured Streaming.

Every micro-batch stores its new chunks and looks whether files are now complete.  Only complete files are cut
into records, judged and written.  What a batch has to know of earlier ones is small: which chunks of open files
lie where, and which files are done.  Each batch writes its own ``batch_id=<n>`` folders and reads only those of
earlier batches, so a batch that is run again after a stop rewrites exactly what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.session import path_exists
from reelstar.sources import landing
from reelstar.sources.records import chunk_records
from reelstar.sources.tables import STAGING
from reelstar.streaming.feeds import stream_source

CHUNK_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("chunk_no", T.LongType()),
    T.StructField("chunk_count", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])
OPEN = "file_name string, chunk_no long, chunk_count long, stored long"
RECORDS = "file_name string, line_no long, kind string, line string, arrived_at timestamp_ntz, fields array<string>, reason string"


def _earlier(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """What batches before ``before`` wrote to a log."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id") < before).drop("batch_id")


def ingest_chunks(spark: SparkSession, delivery: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest all chunks that lie at ``delivery``, going on where the run before it ended.

    Output below ``out_dir``: typed rows in ``staging/<kind>``, rejected records in ``quarantine``, and every
    record with its fields as text in ``records``.  A file without one of its chunks gives no rows yet.
    """
    source = stream_source(spark, delivery, CHUNK_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, number: int) -> None:
        def store(frame: DataFrame, log: str) -> DataFrame:
            path = f"{out_dir}/{log}/batch_id={number}"
            frame.write.mode("overwrite").parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        new = store(batch.dropDuplicates(["file_name", "chunk_no"]), "chunks")
        done = _earlier(spark, f"{out_dir}/done", "file_name string", number)
        last = f"{out_dir}/open/batch_id={number - 1}"
        waiting = spark.read.schema(OPEN).parquet(last) if path_exists(spark, last) else spark.createDataFrame([], OPEN)
        placed = new.select("file_name", "chunk_no", "chunk_count", F.lit(number).cast("long").alias("stored"))
        known = waiting.unionByName(placed.join(done, "file_name", "left_anti"))
        known = known.groupBy("file_name", "chunk_no").agg(F.max("chunk_count").alias("chunk_count"), F.min("stored").alias("stored"))
        full = known.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.max("chunk_count").alias("all")).where("n = all")
        complete = store(full.select("file_name"), "done")
        store(known.join(complete, "file_name", "left_anti"), "open")
        places = known.join(complete, "file_name", "left_semi").select("file_name", "chunk_no", F.col("stored").alias("batch_id"))
        chunks = spark.read.schema(T.StructType([*CHUNK_SCHEMA, T.StructField("batch_id", T.LongType())])).parquet(f"{out_dir}/chunks")
        records = chunk_records(chunks.join(places, ["file_name", "chunk_no", "batch_id"]))
        judged = store(landing.judge_distinct(records), "records")
        for spec in STAGING:
            store(landing.typed_rows(judged, spec.kind), f"staging/{spec.kind}")
        store(landing.rejected_lines(judged), "quarantine")

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer.trigger(availableNow=True).start().awaitTermination()


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per record so far: ``file_name``, ``record_no``, ``reason`` (null if it loaded) and ``field_values``."""
    records = _earlier(spark, f"{out_dir}/records", RECORDS, 1 << 62)
    values = F.when(F.col("reason").isNull(), F.col("fields"))
    return records.select("file_name", F.col("line_no").alias("record_no"), "reason", values.alias("field_values"))
