"""Watched time, recommendations, merged credits, stored reports and delivery profiles against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from reelstar.operators.profile import column_profile
from reelstar.plans import audience, etl, jobs
from reelstar.sources.tables import read_staging, read_table

VIEWINGS = "viewing_id long, viewer_id long, movie_id string, started_at timestamp_ntz, ended_at timestamp_ntz"


def test_watched_time_counts_overlaps_once_and_ignores_cuts(spark):
    at = lambda minutes: datetime(2026, 7, 1, 23, 0) + timedelta(minutes=minutes)
    spans = [(0, 30), (10, 20), (25, 90), (90, 100), (3000, 3001), (5, 5), (7, 2), (8, None)]  # made up, one across midnight
    rows = [(i, 1, "m", at(a), None if b is None else at(b)) for i, (a, b) in enumerate(spans)]
    halves = [(100, 1, "m", at(25), at(70)), (101, 1, "m", at(70), at(90))]
    for table in (rows, rows * 2, rows[:2] + halves + rows[3:]):
        found = audience.audience_by_age_group(
            spark.createDataFrame(table, VIEWINGS), spark.createDataFrame([], "viewer_id long, date_of_birth date"), "2027-01-01"
        )
        assert [tuple(r) for r in found.collect()] == [("m", "unknown", 1, 101 * 60)]


def _hits(picks: dict, later: dict) -> float:
    return sum(bool(later[v] & set(picks[v])) for v in later) / len(later)


def test_recommendations_are_new_complete_and_beat_popularity(spark, tables):
    folder = tables("sf0.1")
    picks = defaultdict(list)
    for r in sorted(jobs.movie_recommendations(spark, folder).collect()):
        picks[r.viewer_id].append(r.movie_id)
        assert r.position == len(picks[r.viewer_id])
    start, seen, later = datetime.fromisoformat(jobs.HOLDOUT_START), defaultdict(set), defaultdict(set)
    for r in read_table(spark, folder, "viewings").select("viewer_id", "movie_id", "started_at").collect():
        (seen if r.started_at < start else later)[r.viewer_id].add(r.movie_id)
    known = Counter(m for films in seen.values() for m in films)
    assert picks.keys() == seen.keys()
    for v, films in picks.items():
        assert len(set(films)) == len(films) == 10 and not seen[v] & set(films) and known.keys() >= set(films)
    later = {v: films - seen[v] for v, films in later.items() if v in seen and films - seen[v]}
    chart = sorted(known, key=lambda m: (-known[m], m))
    popular = {v: [m for m in chart[: 10 + len(seen[v])] if m not in seen[v]][:10] for v in later}
    assert len(later) >= 1000 and _hits(picks, later) >= 1.3 * _hits(popular, later)


def test_viewers_who_have_seen_nearly_all_get_the_rest(spark):
    films = [f"m{i:02}" for i in range(14)]
    history = spark.createDataFrame([(1, m) for m in films[:8]] + [(2, m) for m in films[4:]], "viewer_id long, movie_id string")
    genre = spark.createDataFrame([("Drama", m) for m in films[::2]] + [("drama ", "m00"), ("War", "gone")], "genre string, movie_id string")
    found = audience.recommend(history, *audience.fit_tastes(history, genre)).collect()
    assert {(r.viewer_id, r.movie_id) for r in found} == {(1, m) for m in films[8:]} | {(2, m) for m in films[:4]}


def test_merged_credits_equal_plain_lookups(spark, tables):
    folder = tables("odd")
    low = {r.name_id: r.cluster for r in jobs.person_duplicate_clusters(spark, folder).collect()}
    united = defaultdict(set)
    for r in read_table(spark, folder, "role_mapping").collect():
        united[r.movie_id, low.get(r.name_id, r.name_id), r.category].add(r.name_id)
    for r in read_table(spark, folder, "director_mapping").collect():
        united[r.movie_id, low.get(r.name_id, r.name_id), "director"].add(r.name_id)
    found = {tuple(r)[:3]: r.merged_ids for r in jobs.merged_credits(spark, folder).collect()}
    assert found == {key: len(ids) for key, ids in united.items()} and low


def test_stored_reports_hold_the_rows_of_the_reports_in_order(spark, tables):
    folder = tables("sf0.001")
    found = defaultdict(list)
    for r in sorted(jobs.dashboard_refresh_rows(spark, folder).collect(), key=lambda r: (r.report_name, r.position)):
        found[r.report_name].append(r.row_values)
        assert r.position == len(found[r.report_name])
    for name in etl.REPORTS:
        dated = {"as_of": jobs.REPORT_DATE} if name not in ("top_production_companies", "movies_per_year") else {}
        report = getattr(jobs, name)(spark, folder, **dated)
        assert found[name] == [list(r) for r in report.select(*(F.col(c).cast("string") for c in report.columns)).collect()]


def test_delivery_profile_equals_plain_sets(spark, tables):
    stored = read_staging(spark, tables("odd")).tables()
    delivered = etl.delivered_staging(read_table(spark, tables("odd"), "landing_lines")).tables()
    expected = set()
    for name in stored:
        a, b = stored[name].collect(), delivered[name].collect()
        for i, column in enumerate(stored[name].columns):
            x, y = ([r[i] for r in rows] for rows in (a, b))
            known, sent = set(x) - {None}, set(y) - {None}
            expected.add((name, column, len(x), len(y), x.count(None), y.count(None), len(known), len(sent), len(sent - known)))
    assert {tuple(r) for r in jobs.delivery_profile(spark, tables("odd")).collect()} == expected
    empty = column_profile({"t": spark.createDataFrame([], "a int")}, {"t": spark.createDataFrame([], "a int")})
    assert [tuple(r) for r in empty.collect()] == [("t", "a", 0, 0, 0, 0, 0, 0, 0)]
