"""Streaming jobs give the batch answer whatever the micro-batching, and survive a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstar.streaming import feeds, feeds_sql, landing_stream
from reelstar.sources import landing
from tests.helpers import duckdb_over, rows_of, same_bag, sql_rows


def _split_feed(spark, folder, target, parts=3):
    """Write the feed as ``parts`` files cut at snapshot-id quantiles."""
    feed = spark.read.parquet(f"{folder}/rating_snapshots.parquet")
    cuts = feed.approxQuantile("snapshot_id", [i / parts for i in range(1, parts)], 0)
    edges = [None, *cuts, None]
    paths = []
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("snapshot_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("snapshot_id") <= edges[i + 1])
        path = f"{target}/part-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


JOBS = {
    "latest": (lambda feed, sink, ckpt, ratings: feeds.track_latest_ratings(feed, ratings, sink, ckpt), feeds.current_ratings, feeds_sql.LATEST_RATINGS_SQL),
    "hourly": (lambda feed, sink, ckpt, _: feeds.track_hourly_windows(feed, sink, ckpt), feeds.hourly_snapshot_counts, feeds_sql.HOURLY_SNAPSHOT_COUNTS_SQL),
    "weekly": (lambda feed, sink, ckpt, _: feeds.track_weekly_charts(feed, sink, ckpt), feeds.weekly_vote_chart, feeds_sql.WEEKLY_VOTE_CHART_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_current_after_every_batch_in_any_order(spark, tables, scratch, name):
    """Part by part, newest first, with a restart before each; the stored result is that of the rows so far."""
    track, read, sql = JOBS[name]
    folder, feed, sink = tables("odd"), f"{scratch}/feed", f"{scratch}/sink"
    snapshots = spark.read.parquet(f"{folder}/rating_snapshots.parquet").withColumn("month", F.month("ingested_at")).cache()
    con = duckdb_over(folder)
    for month in (12, 10, 11):
        snapshots.where(f"month = {month} or month = 12 and snapshot_id % 9 = 0").drop("month").coalesce(1).write.mode("append").parquet(feed)
        track(feeds.read_feed(spark, feed, 1), sink, f"{scratch}/ckpt", spark.read.parquet(f"{folder}/ratings.parquet"))
        con.execute(f"CREATE OR REPLACE VIEW rating_snapshots AS SELECT DISTINCT * FROM read_parquet('{feed}/*.parquet')")
        _, want = sql_rows(con, sql)
        assert want and same_bag(rows_of(read(spark, sink)), want)


def test_hourly_windows_close_once(spark, tables, scratch):
    snapshots = spark.read.parquet(f"{tables('odd')}/rating_snapshots.parquet")
    for month in (10, 11, 12):
        snapshots.where(F.month("ingested_at") == month).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        feeds.track_hourly_windows(feeds.read_feed(spark, f"{scratch}/feed"), f"{scratch}/sink", f"{scratch}/ckpt")
    closed = spark.read.parquet(f"{scratch}/sink/closed")
    times = closed.groupBy("window_start").agg(F.countDistinct("batch_id").alias("n"))
    assert times.count() > 100 and not times.where("n > 1").count()
    assert spark.read.parquet(f"{scratch}/sink/late").count() == 0


def test_daily_votes_in_one_batch_equal_many(spark, tables, scratch):
    folder = tables("odd")
    one = rows_of(feeds.replay_daily_votes(spark, f"{folder}/rating_snapshots.parquet"))
    parts = _split_feed(spark, folder, f"{scratch}/parts", parts=4)
    many_dir = f"{scratch}/many"
    os.makedirs(many_dir)
    for n, path in enumerate(parts):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(many_dir, f"{n}-{name}"))
    many = rows_of(feeds.replay_daily_votes(spark, many_dir, max_files_per_trigger=1))
    _, want = sql_rows(duckdb_over(folder), feeds_sql.DAILY_VOTE_GROWTH_SQL)
    assert same_bag(one, want)
    assert same_bag(many, want)


def test_landing_ingest_equals_batch_loads(spark, tables, scratch):
    folder = tables("sf0.001")
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    land = f"{scratch}/landing"
    lines.write.partitionBy("file_name").parquet(f"{scratch}/by_file")
    os.makedirs(land)
    n = 0
    for root, _, files in os.walk(f"{scratch}/by_file"):
        for name in files:
            if name.endswith(".parquet"):
                kind_file = os.path.basename(root)[len("file_name="):]
                part = spark.read.parquet(os.path.join(root, name)).withColumn(
                    "file_name", F.lit(kind_file.replace("%2F", "/")))
                part.coalesce(1).write.parquet(f"{scratch}/staged/{n}")
                for f in os.listdir(f"{scratch}/staged/{n}"):
                    if f.endswith(".parquet"):
                        os.rename(f"{scratch}/staged/{n}/{f}", f"{land}/{n:04d}.parquet")
                n += 1
    out = f"{scratch}/out"
    landing_stream.ingest(spark, land, out, f"{scratch}/ckpt", max_files_per_trigger=2)
    summary = {r.kind: (r.rows_loaded, r.rows_rejected) for r in landing_stream.ingest_summary(spark, out).collect()}
    rejected = {r.kind: r["count"] for r in landing.rejects(lines).groupBy("kind").count().collect()}
    for kind, (loaded, bad) in summary.items():
        assert loaded == landing.load_kind(lines, kind).count()
        assert bad == rejected.get(kind, 0)


def test_small_landed_files_share_a_batch(spark, scratch, monkeypatch):
    # made-up delivery: nine files of one line each, one of them with a field too many
    rows = [(f"genre/genre-{i:03}.csv", 1, "Drama;tt1;x" if i == 4 else f"tt{i};Drama") for i in range(9)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    lines = lines.withColumn("arrived_at", F.lit("2026-12-01 00:00:00").cast("timestamp_ntz")).withColumn("part", F.col("file_name"))
    lines.repartition("part").write.partitionBy("part").parquet(f"{scratch}/landing")
    ingested = lambda out: {r.kind: (r.rows_loaded, r.rows_rejected) for r in landing_stream.ingest_summary(spark, out).collect()}["genre"]
    landing_stream.ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    assert len([n for n in os.listdir(f"{scratch}/out/quarantine") if n.startswith("batch_id=")]) == 1
    assert ingested(f"{scratch}/out") == (8, 1)
    monkeypatch.setattr(landing_stream, "BATCH_BYTES", 4000)  # a file or a few at a time
    landing_stream.ingest(spark, f"{scratch}/landing", f"{scratch}/small", f"{scratch}/other")
    assert len([n for n in os.listdir(f"{scratch}/small/quarantine") if n.startswith("batch_id=")]) > 1
    assert ingested(f"{scratch}/small") == (8, 1)
