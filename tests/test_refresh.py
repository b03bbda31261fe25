"""A refresh by touched ids gives the star of a full rebuild, row by row, and writes only touched parts."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from reelstar.plans import etl, refresh
from reelstar.session import folders_in
from reelstar.sources.tables import STAGING, Staging, read_staging, read_table
from reelstar.sources.warehouse import table_path, version_folders

AS_OF = "2027-01-01"


def assert_equals_rebuild(spark, merged, namespace):
    full = etl.publish_star(merged, f"{namespace}_full", AS_OF)
    current = refresh.current_star(spark, namespace, AS_OF)
    assert etl.star_changes(full, current).count() == 0
    assert current["fact_movie"].count() > 0


def test_refreshes_equal_a_full_rebuild(spark, tables):
    folder = tables("odd")
    staging, lines = read_staging(spark, folder), read_table(spark, folder, "landing_lines")
    counts = {r.table_name: r.row_count for r in etl.refresh_star_after_delivery(spark, staging, lines, "refresh_star", AS_OF).collect()}
    merged = etl.publish_staging(etl.merged_staging(staging, lines), "refresh_merged")
    assert_equals_rebuild(spark, merged, "refresh_star")
    assert counts == {n: df.count() for n, df in refresh.current_star(spark, "refresh_star", AS_OF).items()}

    movie, director = staging.director_mapping.join(staging.ratings, "movie_id").join(staging.genre, "movie_id").select("movie_id", "name_id").first()
    # A small delivery made up for the test: one movie gets a new date, another rating and one more director.
    text = [("movie/x", f"{movie};New;1950;1950-01-01;95;;;;"), ("ratings/x", f"{movie};7.5;10;8.0"), ("names/x", f"{director};New Name;170;1990-01-01;")]
    small = spark.createDataFrame([(f, 1, line, datetime(2027, 1, 1)) for f, line in text], lines.schema)
    again = etl.publish_staging(etl.merged_staging(merged, small), "refresh_again")
    refresh.refresh_star(again, etl.delivered_staging(small), "refresh_star")
    assert_equals_rebuild(spark, again, "refresh_star")
    written = [folders_in(spark, version_folders(spark, table_path(spark, "refresh_star", name))[-1]) for name in ("movies", "people")]
    assert [len(parts) for parts in written] == [1, 1]


def _made_up(spark, days, ratings):
    """Staging with one director and two genres for every movie; ``days`` has the movies' days in January 1990."""
    rows = {
        "movie": [(m, m, 1990, date(1990, 1, day) if day else None, 90, None, 5, "x", None) for m, day in days.items()],
        "person": [("p1", "One", 170, None, None), ("p2", "Two", None, date(1950, 1, 1), None)],
        "ratings": [(m, Decimal("7.5"), 10, Decimal("8.0")) for m in ratings],
        "director_mapping": [(m, f"p{1 + i % 2}") for i, m in enumerate(days)],
        "genre": [(g, m) for m in days for g in ("Drama", "Crime")],
        "role_mapping": [("m0", "p1", "actor"), ("m0", "p2", "actor")],
    }
    return Staging(**{t.name: spark.createDataFrame(rows[t.name], ", ".join(f"{c.name} {c.type}" for c in t.columns)) for t in STAGING})


def test_changes_of_a_compact_star_equal_those_of_its_rows(spark):
    days = {f"m{i}": 9 for i in range(12)} | {"m12": None, "m13": 20, "m14": 20}
    later = {m: day for m, day in days.items() if m != "m3"} | {"m5": 2, "m15": 9}
    stars = (_made_up(spark, days, days), _made_up(spark, later, [*later, "m13"]))
    whole = [etl.publish_star(s, f"changes_whole_{i}", AS_OF) for i, s in enumerate(stars)]
    compact = [etl.publish_compact_star(s, f"changes_compact_{i}", AS_OF) for i, s in enumerate(stars)]
    rows = lambda pair: Counter((r.table_name, *r.row_values, r.change, r.copies_before, r.copies_after) for r in etl.star_changes(*pair).collect())
    expected = rows(whole)
    assert rows(compact) == expected
    assert {key[-3] for key in expected if key[0] == "fact_movie"} == {"added", "removed", "changed"}
    assert whole[0]["fact_movie"].count() == 2 * (12 * 12 + 2 * 2)
    assert compact[0]["fact_ranges"].count() == 2 * (12 + 2)
