"""Records of delimited files whose quoted fields may hold line breaks, found without reading a file in one piece.

A file is handled as chunks: its splits as Spark reads them, or the pieces in which it was delivered.  A line
feed ends a record if an even number of quotes stands before it in the file.  So each chunk only tells how many
quotes it has, and how many records it would end either way; running sums over these few numbers say whether a
chunk begins within quotes, and the number of its first record.  Chunks then cut themselves.  Only what stands
before the first and behind the last record end of a chunk moves, to be joined with its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Stands in for line feeds that end no record while a chunk is cut; the mark itself is written as two characters.
MARK = "\x1a"


def _segments(content: Column) -> Column:
    """The text between quotes: of a chunk that begins outside quotes, every second segment is quoted."""
    return F.split(content, '"', -1)


def _line_feeds(segments: Column, odd: int) -> Column:
    """Line feeds in the segments with an odd or an even number."""
    chosen = F.filter(segments, lambda _, i: i % 2 == odd)
    return F.aggregate(chosen, F.lit(0).cast("long"), lambda n, s: n + F.length(s) - F.length(F.replace(s, F.lit("\n"), F.lit(""))))


def _cut(content: Column, quoted: Column) -> Column:
    """A chunk's text between record ends; ``quoted`` says whether it begins within quotes."""
    escaped = F.replace(content, F.lit(MARK), F.lit(f"{MARK}0"))
    inside = lambda i: (i % 2 == 1) != quoted
    hidden = F.transform(_segments(escaped), lambda s, i: F.when(inside(i), F.replace(s, F.lit("\n"), F.lit(f"{MARK}1"))).otherwise(s))
    plain = lambda s: F.replace(F.replace(s, F.lit(f"{MARK}1"), F.lit("\n")), F.lit(f"{MARK}0"), F.lit(MARK))
    return F.transform(F.split(F.array_join(hidden, '"'), "\n", -1), plain)


def chunk_records(chunks: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` (of the record, from 1), ``line`` (its text) and ``arrived_at`` (of its last chunk).

    ``chunks`` has ``file_name``, ``chunk_no``, ``content`` and ``arrived_at``; a file's text is its chunks in the
    order of ``chunk_no``.  The text's end also ends a record, unless nothing is left.
    """
    segments = _segments(F.col("content"))
    sizes = chunks.select(
        "file_name", "chunk_no", (F.size(segments) - 1).alias("quotes"), _line_feeds(segments, 0).alias("even"), _line_feeds(segments, 1).alias("odd")
    )
    before = Window.partitionBy("file_name").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)  # a row per chunk
    quoted = sizes.withColumn("quoted", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    ends = F.when(F.col("quoted"), F.col("odd")).otherwise(F.col("even"))
    placed = quoted.select("file_name", "chunk_no", "quoted", F.coalesce(F.sum(ends).over(before), F.lit(0)).alias("first"))
    cut = chunks.join(placed, ["file_name", "chunk_no"]).select(
        "file_name", "chunk_no", "arrived_at", "first", _cut(F.col("content"), F.col("quoted")).alias("parts")
    )
    parts = cut.select("file_name", "chunk_no", "arrived_at", "first", (F.size("parts") - 1).alias("last"), F.posexplode("parts").alias("i", "line"))
    numbered = parts.withColumn("line_no", (F.col("first") + F.col("i") + 1).cast("long"))
    whole = numbered.where("i > 0 and i < last").select("file_name", "line_no", "line", "arrived_at")
    pieces = F.array_sort(F.collect_list(F.struct("chunk_no", "line")))
    joined = numbered.where("i = 0 or i = last").groupBy("file_name", "line_no").agg(
        F.array_join(F.transform(pieces, lambda p: p["line"]), "").alias("line"), F.max("arrived_at").alias("arrived_at"), F.max(F.col("i") < F.col("last")).alias("ended")
    )
    return whole.unionByName(joined.where("ended or line <> ''").drop("ended"))


def file_chunks(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The files at ``path`` as chunks, each a run of lines of one split, named ``<kind>/<file>``.

    A last line without a line feed gets one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"), "value"
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            rows = pa.Table.from_batches([batch]).group_by(["file", "block"], use_threads=False).aggregate([("value", "list")])
            for file, block, values in zip(*(rows[c].to_pylist() for c in ("file", "block", "value_list"))):
                number += 1  # splits are read one after the other, each from its start
                yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "number": number, "content": "\n".join(values) + "\n"}])

    chunks = lines.mapInArrow(packed, "file string, block long, number long, content string")
    return chunks.select(
        F.concat(F.lit(f"{kind}/"), F.substring_index("file", "/", -1)).alias("file_name"),
        F.struct("block", "number").alias("chunk_no"), "content", F.current_timestamp().cast("timestamp_ntz").alias("arrived_at"),
    )
