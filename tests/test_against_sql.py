"""Every job that has reference SQL gives the same rows as that SQL, on small and on odd tables."""

from __future__ import annotations

import pytest

from reelstar.plans import audience_sql, catalog_sql, jobs
from reelstar.streaming import feeds_sql
from tests.helpers import duckdb_over, rows_of, same_bag, sql_rows

CASES = {
    "ratings_range_audit": (jobs.ratings_range_audit, catalog_sql.RATINGS_RANGE_AUDIT_SQL),
    "primary_key_audit": (jobs.primary_key_audit, catalog_sql.PRIMARY_KEY_AUDIT_SQL),
    "foreign_key_audit": (jobs.foreign_key_audit, catalog_sql.FOREIGN_KEY_AUDIT_SQL),
    "staging_constraint_audit": (jobs.staging_constraint_audit, catalog_sql.STAGING_CONSTRAINT_AUDIT_SQL),
    "year_date_mismatch": (jobs.year_date_mismatch, catalog_sql.YEAR_DATE_MISMATCH_SQL),
    "person_name_collisions": (jobs.person_name_collisions, catalog_sql.PERSON_NAME_COLLISIONS_SQL),
    "movie_band_distribution": (jobs.movie_band_distribution, catalog_sql.MOVIE_BAND_DISTRIBUTION_SQL),
    "rating_band_distribution": (jobs.rating_band_distribution, catalog_sql.RATING_BAND_DISTRIBUTION_SQL),
    "releases_by_month": (jobs.releases_by_month, catalog_sql.RELEASES_BY_MONTH_SQL),
    "language_breakdown": (jobs.language_breakdown, catalog_sql.LANGUAGE_BREAKDOWN_SQL),
    "movies_per_country": (jobs.movies_per_country, catalog_sql.MOVIES_PER_COUNTRY_SQL),
    "company_year_income_rollup": (jobs.company_year_income_rollup, catalog_sql.COMPANY_YEAR_INCOME_ROLLUP_SQL),
    "company_top_grossers": (jobs.company_top_grossers, catalog_sql.COMPANY_TOP_GROSSERS_SQL),
    "top_production_companies_distinct": (
        jobs.top_production_companies_distinct, catalog_sql.TOP_PRODUCTION_COMPANIES_DISTINCT_SQL),
    "movies_per_year_distinct": (jobs.movies_per_year_distinct, catalog_sql.MOVIES_PER_YEAR_DISTINCT_SQL),
    "duration_rating_correlation": (jobs.duration_rating_correlation, catalog_sql.DURATION_RATING_CORRELATION_SQL),
    "approx_heavy_companies": (jobs.approx_heavy_companies, catalog_sql.HEAVY_COMPANIES_SQL),
    "genre_pair_cooccurrence": (jobs.genre_pair_cooccurrence, catalog_sql.GENRE_PAIR_COOCCURRENCE_SQL),
    "vote_weighted_genre_rating": (jobs.vote_weighted_genre_rating, catalog_sql.VOTE_WEIGHTED_GENRE_RATING_SQL),
    "genre_year_trend": (jobs.genre_year_trend, catalog_sql.GENRE_YEAR_TREND_SQL),
    "top_movies_per_genre": (jobs.top_movies_per_genre, catalog_sql.TOP_MOVIES_PER_GENRE_SQL),
    "genre_income_rating_correlation": (
        jobs.genre_income_rating_correlation, catalog_sql.GENRE_INCOME_RATING_CORRELATION_SQL),
    "prolific_people": (jobs.prolific_people, catalog_sql.PROLIFIC_PEOPLE_SQL),
    "cast_size_distribution": (jobs.cast_size_distribution, catalog_sql.CAST_SIZE_DISTRIBUTION_SQL),
    "director_genre_share": (jobs.director_genre_share, catalog_sql.DIRECTOR_GENRE_SHARE_SQL),
    "director_actor_overlap": (jobs.director_actor_overlap, catalog_sql.DIRECTOR_ACTOR_OVERLAP_SQL),
    "director_age_at_release": (jobs.director_age_at_release, catalog_sql.DIRECTOR_AGE_AT_RELEASE_SQL),
    "known_for_movies_explode": (jobs.known_for_movies_explode, catalog_sql.KNOWN_FOR_MOVIES_EXPLODE_SQL),
    "people_by_age_distinct": (jobs.people_by_age_distinct, catalog_sql.PEOPLE_BY_AGE_DISTINCT_SQL),
    "top_directors_distinct": (jobs.top_directors_distinct, catalog_sql.TOP_DIRECTORS_DISTINCT_SQL),
    "audience_by_age_group": (jobs.audience_by_age_group, audience_sql.AUDIENCE_BY_AGE_GROUP_SQL),
    "rating_snapshot_dedup": (jobs.rating_snapshot_dedup, feeds_sql.SNAPSHOT_DEDUP_SQL),
    "rating_latest_upsert": (jobs.rating_latest_upsert, feeds_sql.LATEST_RATINGS_SQL),
    "daily_vote_growth": (jobs.daily_vote_growth, feeds_sql.DAILY_VOTE_GROWTH_SQL),
    "late_snapshot_report": (jobs.late_snapshot_report, feeds_sql.LATE_SNAPSHOT_REPORT_SQL),
    "weekly_vote_chart": (jobs.weekly_vote_chart, feeds_sql.WEEKLY_VOTE_CHART_SQL),
    "hourly_snapshot_counts": (jobs.hourly_snapshot_counts, feeds_sql.HOURLY_SNAPSHOT_COUNTS_SQL),
}

ORDERED = {"language_breakdown"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name, scale):
    folder = tables(scale)
    job, sql = CASES[name]
    got = job(spark, folder)
    cols, want = sql_rows(duckdb_over(folder), sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    rows = rows_of(got)
    if name in ORDERED:
        assert rows == want
    else:
        assert same_bag(rows, want)
