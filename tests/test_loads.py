"""Loads store what they judge, the star outlives its staging rows, and merges follow their inputs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from reelstar.plans import etl, jobs
from reelstar.plans.loads import load_lines
from reelstar.session import path_exists
from reelstar.sources.warehouse import read_published, table_path
from reelstar.streaming import feeds
from tests.helpers import rows_of, same_bag

LINES = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz"


def delivery(spark, *lines):
    """Delivered lines made up for a test, from (file name, line number, text)."""
    return spark.createDataFrame([(*line, datetime(2026, 1, 1)) for line in lines], LINES)


def test_a_load_fills_staging_quarantine_and_report(spark):
    lines = delivery(
        spark, ("genre/a", 1, "m1;Drama"), ("genre/a", 1, "m1;Drama"), ("genre/a", 2, "m1;Drama"), ("genre/a", 3, ";Drama"),
        ("ratings/b", 1, "m1;7.5;10;8.0"), ("ratings/b", 2, "m1;7.5;ten;8.0"), ("other/c", 1, "x"), ("genre", 1, "m2;Drama"),
    )
    load = load_lines(lines, "load_case")
    assert rows_of(load.rows["genre"].orderBy("line_no")) == [("genre/a", 1, "m1", "Drama"), ("genre/a", 2, "m1", "Drama")]
    assert read_published(spark, "load_case", "genre").count() == 2
    assert read_published(spark, "load_case", "ratings").count() == 1
    assert read_published(spark, "load_case", "movie").count() == 0
    bad = {(r.file_name, r.line_no): r.reason for r in read_published(spark, "load_case", "quarantine").collect()}
    assert bad == {("genre/a", 3): "required", ("ratings/b", 2): "type", ("other/c", 1): "unknown_file", ("genre", 1): "unknown_file"}
    report = {r.file_name: (r.lines, r.loaded, r.rejected, r.repeated_lines) for r in load.report.collect()}
    assert report == {"genre/a": (3, 2, 1, 1), "ratings/b": (2, 1, 1, 0), "other/c": (1, 0, 1, 0), "genre": (1, 0, 1, 0)}
    load_lines(lines, "load_case")
    assert read_published(spark, "load_case", "genre").count() == 4
    load.retire()
    assert read_published(spark, "load_case", "genre").count() == 2
    assert load.quarantine.count() == 4


def test_null_tokens_match_whole_fields(spark):
    known_for = ["NULL", "null", '"\\N"', "NULL ", '""', ""]
    lines = delivery(spark, ("names/a", 9, 'n1;"NULL";;;x'), *(("names/a", i, f"n1;Ann;null;;{text}") for i, text in enumerate(known_for)))
    load = load_lines(lines, "token_case", null_tokens=("\\N", "NULL", "null"))
    assert {r.line_no: r.known_for_movies for r in load.rows["names"].collect()} == {0: None, 1: None, 2: None, 3: "NULL ", 4: "", 5: None}
    assert [(r.line_no, r.reason) for r in load.quarantine.collect()] == [(9, "required")]
    own = load_lines(lines, "own_token_case", null_tokens=("NULL",))
    assert {r.line_no: r.known_for_movies for r in own.rows["names"].where("line_no < 6").collect()} == {}
    assert {r.line_no: r.reason for r in own.quarantine.collect()} == dict.fromkeys(range(6), "type") | {9: "required"}


def test_nothing_delivered_loads_nothing(spark):
    load = load_lines(delivery(spark, ("genre/a", 1, "m1;Drama")).limit(0), "load_nothing")
    assert all(rows.count() == 0 for rows in load.rows.values()) and load.report.count() == 0


def test_full_refresh_leaves_the_star_and_no_staging(spark, tables):
    lines = spark.read.parquet(f"{tables('sf0.001')}/landing_lines.parquet")
    counts = {r.table_name: r.row_count for r in etl.refresh_from_lines(lines, "refresh_case").collect()}
    again = {r.table_name: r.row_count for r in etl.refresh_from_lines(lines, "refresh_case").collect()}
    stored = {name: df.count() for name, df in etl.published_star(spark, "refresh_case").items()}
    assert counts == again == stored and counts["fact_movie"] > 0
    for name in ("movie", "person", "ratings", "director_mapping", "genre", "role_mapping"):
        staging = table_path(spark, "refresh_case", name)
        assert path_exists(spark, staging) and not os.listdir(staging)


def test_merge_follows_a_changed_delivery(spark, scratch):
    names = ["movie_id", "title", "yearr", "date_published", "duration", "country", "worldwide_gross_income", "languages",
             "production_company"]
    kinds = ["string", "string", "bigint", "date", "bigint", "string", "bigint", "string", "string"]
    schema = ", ".join(map(" ".join, zip(names, kinds)))
    old = [(m, "Old", 2000, datetime(2000, 1, 1).date(), 90, None, None, None, None) for m in ("m1", "m1", "m2")]
    spark.createDataFrame(old, schema).write.parquet(f"{scratch}/movie.parquet")
    text = "{};New;2001;2001-01-01;95;;;;"
    merged = []
    for ids in (["m1", "m3"], ["m1", "m3"], ["m2"]):
        lines = delivery(spark, *(("movie/a", i, text.format(m)) for i, m in enumerate(ids)))
        lines.write.mode("overwrite").parquet(f"{scratch}/landing_lines.parquet")
        merged.append(sorted((r.movie_id, r.title) for r in jobs.movie_upsert(spark, scratch).collect()))
    assert merged[0] == merged[1] == [("m1", "New"), ("m2", "Old"), ("m3", "New")]
    assert merged[2] == [("m1", "Old"), ("m2", "New")]


@pytest.mark.parametrize("report", [jobs.genre_income_vs_rating, jobs.top_directors, jobs.longest_movies])
def test_weighted_reports_equal_those_over_the_stored_fact(spark, tables, report):
    folder = tables("sf0.001")
    jobs.star_schema_build(spark, folder)
    stored = etl.report_frames(etl.published_star(spark, jobs.NAMESPACE))[report.__name__]
    assert rows_of(report(spark, folder)) == rows_of(stored)


@pytest.mark.parametrize("replay", [feeds.replay_hourly, feeds.replay_late_arrivals])
def test_feed_reports_do_not_depend_on_the_session_time_zone(spark, tables, replay):
    found = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(rows_of(replay(spark, f"{tables('sf0.001')}/rating_snapshots.parquet")))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] and same_bag(found[0], found[1]) and same_bag(found[0], found[2])
