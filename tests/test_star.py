"""The star schema and its reports against counts made by hand from the same tables."""

from __future__ import annotations

from calendar import day_name, month_name
from collections import Counter

import pytest

from reelstar.plans import jobs


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_multiply_as_promised(spark, tables, scale):
    folder = tables(scale)
    movies = set(rows(spark, folder, "movie"))
    labels = Counter(r.movie_id for r in set(rows(spark, folder, "genre")))
    assert jobs.dim_movie(spark, folder).count() == sum(labels[m.movie_id] for m in movies)
    films = Counter(r.dim_movie_id for r in jobs.dim_movie(spark, folder).collect())
    people = Counter(r.starred_movie_id for r in jobs.dim_person(spark, folder).collect())
    facts = Counter(r.fact_movie_id for r in jobs.fact_movie(spark, folder).collect())
    ratings = {r.movie_id for r in rows(spark, folder, "ratings")}
    assert set(facts) <= {m for m in ratings if films[m] and people[m]}
    assert all(facts[m] % people[m] == 0 for m in facts)


def test_keys_number_the_sorted_rows(spark, tables):
    dates = sorted(jobs.dim_date(spark, tables("sf0.001")).collect(), key=lambda r: r.dim_date_id)
    assert [r.dim_date_id for r in dates] == list(range(1, len(dates) + 1))
    known = [r.date for r in dates if r.date is not None]
    assert known == sorted(set(known)) and all(r.date for r in dates[: len(known)])


def test_reports_count_dimension_rows(spark, tables):
    folder = tables("sf0.001")
    films, people = jobs.dim_movie(spark, folder).collect(), jobs.dim_person(spark, folder).collect()
    companies = Counter(r.production_company for r in films)
    best = sorted(companies.items(), key=lambda c: (-c[1], c[0] is None, c[0]))[:10]
    assert [tuple(r) for r in jobs.top_production_companies(spark, folder).collect()] == best
    ages = Counter(r.age_category for r in people)
    assert {r[0]: r[1] for r in jobs.people_by_age(spark, folder).collect()} == ages
    years = Counter(r.date_published.year for r in films if r.date_published)
    assert [tuple(r) for r in jobs.movies_per_year(spark, folder).collect()] == sorted(years.items())


def test_event_dimensions_equal_python_dates(spark, tables):
    times = [r.ts for r in rows(spark, tables("odd"), "events")]
    days = sorted({t.date() for t in times if t})
    found = [tuple(r) for r in jobs.calendar_dimension_events(spark, tables("odd")).where("date is not null").orderBy("date").collect()]
    number = lambda d: d.isoweekday() % 7 + 1  # Sunday is 1, and 1 is labelled Monday
    assert found == [
        (i + 1, d, d.day, number(d), d.isocalendar().week, d.month, (d.month + 2) // 3, d.year, day_name[number(d) - 1], month_name[d.month])
        for i, d in enumerate(days)
    ]
    hours = sorted(t.replace(minute=0, second=0, microsecond=0) for t in times if t)
    found = [tuple(r) for r in jobs.clock_dimension_events(spark, tables("odd")).where("timestamp is not null").orderBy("dim_time_id").collect()]
    assert found == [(i + 1, t, int(t.strftime("%I")), t.strftime("%p")) for i, t in enumerate(hours)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekdays_and_multiplicities_count_star_rows(spark, tables, scale):
    folder = tables(scale)
    films = jobs.dim_movie(spark, folder).collect()
    weekday = lambda r: r.date_published.isoweekday() % 7 + 1
    dated = [r for r in films if r.date_published]
    per_day = Counter(map(weekday, dated))
    found = {r.day_of_week: (r.day_of_week_name, r.movie_rows, r.movies) for r in jobs.releases_by_weekday(spark, folder).collect()}
    assert found == {d: (day_name[d - 1], n, len({r.dim_movie_id for r in dated if weekday(r) == d})) for d, n in per_day.items()}
    genres, facts = Counter(r.dim_movie_id for r in films), Counter(r.fact_movie_id for r in jobs.fact_movie(spark, folder).collect())
    people, ratings = Counter(r.starred_movie_id for r in jobs.dim_person(spark, folder).collect()), Counter(r.movie_id for r in rows(spark, folder, "ratings"))
    found = {r.movie_id: tuple(r)[1:] for r in jobs.fact_row_multiplicity(spark, folder).collect()}
    assert found == {m: (n, genres[m], people[m], facts[m]) for m, n in ratings.items()}
