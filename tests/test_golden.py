"""A seven-movie catalogue from delimited files through the whole job, with every expected row.

The files below are made up for the test.  They exercise quoting, NULL
tokens, band boundaries, shared release days, a movie without genre, people
without roles and two people with one name.
"""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest

from reelstar.plans import dashboard, etl
from reelstar.sources.delimited import LoadError, load_file, load_landing_folder
from reelstar.sources.warehouse import read_published

AS_OF = "2025-01-01"

FILES = {
    "moviee.csv": "\n".join([
        "m1;Alpha;2017;2017-01-01;30;US;500000;English;Acme",
        'm2;"Beta; Part ""II""";2017;2017-01-01;31;US;500001;English, French;Acme',
        "m3;Gamma;2018;2018-12-31;90;\\N;5000000;\\N;\\N",
        "m4;Delta;2019;2019-06-15;91;IN;5000001;Hindi;NULL",
        "m5;Epsilon;2018;2019-06-15;200;SK;\\N;Slovak;Bolt",
        "m6;Zeta;2019;2019-06-15;-1;US;-5;English;Bolt",
        "m7;Eta;2020;2020-02-29;100;US;3000000000;English;Bolt",
    ]) + "\n",
    "namess.csv": """n1;Ann Lee;170;1995-12-31;m1,m2
n2;Bo Kim;180;1994-01-01;m3
n3;Bo Kim;;1960-05-05;
n4;Cy Roe;175;1959-12-31;m5
n5;Di Fox;;;
n6;Ed Poe;182;1970-07-07;m6
""",
    "ratingss.csv": """m1;2.5;100;3.0
m2;2.6;200;3.0
m3;5.0;300;5.0
m4;7.6;400;8.0
m5;7.5;500;7.0
m6;10.1;600;10.0
m7;5.1;700;5.0
""",
    "director_mappingg.csv": "m1;n1\nm2;n1\nm3;n2\nm4;n3\nm5;n4\nm6;n6\n",
    "genree.csv": "m1;Drama\nm1;Comedy\nm2;Drama\nm2;Drama\nm3;Comedy\nm4;Action\nm5;Horror\nm6;Action\nm9;Drama\n",
    "role_mappingg.csv": "m1;n1;actor\nm2;n1;actor\nm3;n1;actress\nm1;n2;actor\nm4;n3;actor\nm5;n4;actor\nm2;n5;actress\n",
}


@pytest.fixture()
def landing(scratch):
    for name, text in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return scratch


def test_delimited_values(spark, landing):
    staging, rejects = load_landing_folder(spark, landing)
    assert rejects.count() == 0
    movies = {r.movie_id: r for r in staging.movie.collect()}
    assert movies["m2"].title == 'Beta; Part "II"'
    assert movies["m3"].country is None and movies["m3"].production_company is None
    assert movies["m4"].production_company == "NULL"
    assert movies["m7"].worldwide_gross_income == 3000000000
    people = {r.name_id: r for r in staging.person.collect()}
    assert people["n3"].height is None and people["n5"].date_of_birth is None
    assert staging.genre.columns == ["genre", "movie_id"]


def test_bad_lines_fail_a_strict_load(spark, scratch):
    path = os.path.join(scratch, "ratingss.csv")
    with open(path, "w") as fh:
        fh.write("m1;2.5;100;3.0\nm2;2.6;$ 100;3.0\nm3;5.0;12.5;5.0\nm4;7.6;400\n")
    with pytest.raises(LoadError):
        load_file(spark, path, "ratings", on_error="fail")
    rows, bad = load_file(spark, path, "ratings", on_error="quarantine")
    assert rows.count() == 1
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(2, "type"), (3, "type"), (4, "field_count")]


def test_star_tables_and_reports(spark, landing):
    staging, _ = load_landing_folder(spark, landing)
    counts = etl.build_star_schema(spark, staging, "golden_star", AS_OF)
    assert dict((r.table_name, r.row_count) for r in counts.collect()) == {
        "dim_movie": 7, "dim_person": 8, "dim_date": 4, "dim_time": 7, "fact_movie": 19,
    }
    star = etl.published_star(spark, "golden_star")
    dates = [tuple(r) for r in star["dim_date"].orderBy("dim_date_id").collect()]
    assert dates == [
        (1, date(2017, 1, 1), 1, 1, 52, 1, 1, 2017, "Monday", "January"),
        (2, date(2018, 12, 31), 31, 2, 1, 12, 4, 2018, "Tuesday", "December"),
        (3, date(2019, 6, 15), 15, 7, 24, 6, 2, 2019, "Sunday", "June"),
        (4, date(2020, 2, 29), 29, 7, 9, 2, 1, 2020, "Sunday", "February"),
    ]
    times = [(r.dim_time_id, r.timestamp, r.hour, r.ampm) for r in star["dim_time"].orderBy("dim_time_id").collect()]
    assert [t[1] for t in times] == [date(2017, 1, 1)] * 2 + [date(2018, 12, 31)] + [date(2019, 6, 15)] * 3 + [
        date(2020, 2, 29)]
    assert {(t[2], t[3]) for t in times} == {(12, "AM")}
    fact_bands = {r.fact_movie_id: (r.n, r.rating_score) for r in
                  star["fact_movie"].groupBy("fact_movie_id", "rating_score").count().withColumnRenamed("count", "n").collect()}
    assert fact_bands == {"m1": (8, "bad"), "m2": (4, "average"), "m3": (1, "average"), "m4": (3, "great"),
                          "m5": (3, "good")}

    reports = {name: [tuple(r) for r in df.collect()] for name, df in etl.report_frames(star).items()}
    assert reports["top_production_companies"] == [("Acme", 3), ("Bolt", 2), ("NULL", 1), (None, 1)]
    assert reports["people_by_age"] == [("young", 4), ("middle-aged", 2), ("senior", 1), ("unknown", 1)]
    assert reports["movies_per_year"] == [(2017, 3), (2018, 1), (2019, 3)]
    assert reports["genre_income_vs_rating"] == [
        ("Horror", None, Decimal("7.50")), ("Action", Decimal("5000001.00"), Decimal("7.60")),
        ("Comedy", Decimal("1000000.00"), Decimal("2.78")), ("Drama", Decimal("500000.33"), Decimal("2.53")),
    ]
    assert reports["top_directors"] == [
        ("Cy Roe", Decimal("7.50"), 3), ("Bo Kim", Decimal("6.95"), 4), ("Ann Lee", Decimal("2.53"), 48),
    ]
    assert reports["longest_movies"] == (
        [("Epsilon", 200, Decimal("7.5"))] * 3 + [("Delta", 91, Decimal("7.6"))] * 3
        + [("Gamma", 90, Decimal("5.0"))] + [('Beta; Part "II"', 31, Decimal("2.6"))] * 3
    )


def test_rebuild_is_identical_and_survives_retired_staging(spark, landing):
    staging, _ = load_landing_folder(spark, landing)
    etl.build_star_schema(spark, staging, "golden_rerun", AS_OF)
    first = {n: sorted(map(tuple, read_published(spark, "golden_rerun", n).collect()), key=str)
             for n in etl.STAR_TABLES}
    etl.build_star_schema(spark, staging, "golden_rerun", AS_OF)
    second = {n: sorted(map(tuple, read_published(spark, "golden_rerun", n).collect()), key=str)
              for n in etl.STAR_TABLES}
    assert first == second
    assert not spark.catalog.tableExists("golden_rerun_staging.movie")
    assert spark.catalog.tableExists("golden_rerun.fact_movie")


def test_dashboard_reports_match_plain_joins(spark, landing):
    staging, _ = load_landing_folder(spark, landing)
    etl.build_star_schema(spark, staging, "golden_plain", AS_OF)
    star = etl.published_star(spark, "golden_plain")
    joined = star["fact_movie"].join(star["dim_movie"], star["fact_movie"].fact_movie_id == star["dim_movie"].dim_movie_id)
    assert joined.count() == 27
    q5 = star["fact_movie"].join(star["dim_person"], star["fact_movie"].person_id == star["dim_person"].dim_person_id)
    assert q5.where("name = 'Ann Lee'").count() == 48
    assert dashboard.top_directors(star["fact_movie"], star["dim_person"]).count() == 3
