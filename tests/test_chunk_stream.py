"""Chunked deliveries give the records of the whole files, whatever arrives when, and across restarts."""

from __future__ import annotations

from reelstar.plans import jobs
from reelstar.streaming.chunk_stream import ingest_chunks, ingested_records
from tests.helpers import rows_of, same_bag
from tests.test_landing import decode, judge, split_outside_quotes
from tests.test_records import plain_records


def expected_records(rows) -> list[tuple]:
    """Records of the complete files among delivered chunks."""
    files: dict = {}
    for r in rows:
        files.setdefault(r.file_name, {})[r.chunk_no] = r
    found = []
    for name, chunks in files.items():
        if len(chunks) == next(iter(chunks.values())).chunk_count:
            for i, record in enumerate(plain_records("".join(chunks[k].content for k in sorted(chunks)))):
                reason, _ = judge(record, name.split("/")[0])
                fields = None if reason else [decode(f) for f in split_outside_quotes(record.removesuffix("\r"))]
                found.append((name, i + 1, reason, fields))
    return found


def test_arrival_order_and_restarts_change_nothing(spark, tables, scratch):
    path = f"{tables('sf0.1')}/delivery_chunks.parquet"
    chunks = spark.read.parquet(path)
    expected = expected_records(chunks.collect())
    assert {r[2] for r in expected} >= {None, "field_count", "type"} and any("\n" in (f or "") for r in expected for f in r[3] or [])
    assert same_bag(rows_of(jobs.chunked_delivery_ingest(spark, tables("sf0.1"))), expected)
    feed, out, checkpoint = (f"{scratch}/{name}" for name in ("feed", "out", "checkpoint"))
    for part in range(3):  # the last part comes after a stop, with copies of what came before
        delivered = chunks.where(f"pmod(hash(file_name, chunk_no), 3) = {part} or {part} = 2 and chunk_no = 1")
        delivered.coalesce(1).write.mode("append").parquet(feed)
        if part:
            ingest_chunks(spark, feed, out, checkpoint, max_files_per_trigger=1)
    assert same_bag(rows_of(ingested_records(spark, out)), expected)
    staged = sum(spark.read.parquet(f"{out}/staging/{kind}").count() for kind in ("movie", "names", "ratings", "genre", "director_mapping", "role_mapping"))
    assert staged == sum(r[2] is None for r in expected)
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(r[2] is not None for r in expected)
