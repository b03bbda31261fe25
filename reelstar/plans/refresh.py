"""Keeping the star current after deliveries, by recomputing only the rows of touched ids.

The star is stored so that a row depends on few ids.  Age bands change with the calendar, and the ids of dates
and times shift whenever an earlier movie comes in; both are worked out when the star is read.  A delivery then
touches the movies and people that it names, and the ratings of movies whose rows or directors it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.bands import age_category
from reelstar.plans import star
from reelstar.session import checkpoint_root
from reelstar.sources.parts import PARTS, parts_of, read_parts, write_parts
from reelstar.sources.tables import Staging
from reelstar.sources.warehouse import publish, read_published, table_path

MOVIES = (
    "dim_movie_id string, title string, yearr bigint, duration bigint, country string, worldwide_gross_income bigint, languages string, "
    "production_company string, date_published date, genre string, duration_score string, income_score string"
)
PEOPLE = (
    "dim_person_id string, name string, height bigint, date_of_birth date, known_for_movies string, category string, starred_movie_id string"
)
RATINGS = "dim_movie_id string, date_published date, avg_rating decimal(3,1), total_votes bigint, median_rating decimal(3,1), person_id string"


def _publish_calendar(movie: DataFrame, namespace: str) -> None:
    """The date and time dimensions, which have few different values and are numbered across all movies."""
    publish(star.dim_date(movie), namespace, "dim_date")
    publish(star.dim_time(movie), namespace, "dim_time")


def store_star(staging: Staging, namespace: str) -> None:
    """Build the whole star from staging and store it for later refreshes."""
    s, spark, whole = staging, staging.movie.sparkSession, list(range(PARTS))
    write_parts(star.dim_movie(s.movie, s.genre), "dim_movie_id", whole, table_path(spark, namespace, "movies"))
    write_parts(star.dim_person(s.person, s.role_mapping, s.director_mapping).drop("age_category"), "dim_person_id", whole, table_path(spark, namespace, "people"))
    movies, people = read_parts(spark, table_path(spark, namespace, "movies"), MOVIES), read_parts(spark, table_path(spark, namespace, "people"), PEOPLE)
    write_parts(star.directed_ratings(s.ratings, movies, people), "dim_movie_id", whole, table_path(spark, namespace, "ratings"))
    _publish_calendar(s.movie, namespace)


def _replace(rows: DataFrame, ids: DataFrame, key: str, path: str, schema: str) -> None:
    """Put ``rows`` in the place of all stored rows of ``ids``."""
    touched = parts_of(ids, key)
    kept = read_parts(ids.sparkSession, path, schema, touched).join(ids, key, "left_anti")
    write_parts(kept.unionByName(rows), key, touched, path)


def _ids(frames: list[DataFrame], column: str, name: str) -> DataFrame:
    return reduce(DataFrame.union, [f.select(F.col(column).alias(name)) for f in frames]).where(F.col(name).isNotNull()).distinct()


def refresh_star(merged: Staging, delivered: Staging, namespace: str) -> None:
    """Bring the stored star up to staging tables into which ``delivered`` was merged."""
    spark, d = merged.movie.sparkSession, delivered
    checkpoint_root(spark)
    of = lambda frame, ids, key: frame.join(ids.withColumnRenamed(ids.columns[0], key), key, "left_semi")
    movie_ids = _ids([d.movie, d.genre], "movie_id", "dim_movie_id").checkpoint()
    rows = star.dim_movie(of(merged.movie, movie_ids, "movie_id"), of(merged.genre, movie_ids, "movie_id"))
    _replace(rows, movie_ids, "dim_movie_id", table_path(spark, namespace, "movies"), MOVIES)
    person_ids = _ids([d.person, d.role_mapping, d.director_mapping], "name_id", "dim_person_id").checkpoint()
    people = star.dim_person(*(of(f, person_ids, "name_id") for f in (merged.person, merged.role_mapping, merged.director_mapping)))
    _replace(people.drop("age_category"), person_ids, "dim_person_id", table_path(spark, namespace, "people"), PEOPLE)
    directed = of(merged.director_mapping, person_ids, "name_id")
    rated = _ids([d.movie, d.genre, d.ratings, directed], "movie_id", "dim_movie_id").checkpoint()
    movies = read_parts(spark, table_path(spark, namespace, "movies"), MOVIES, parts_of(rated, "dim_movie_id"))
    directors = of(read_parts(spark, table_path(spark, namespace, "people"), PEOPLE), rated, "starred_movie_id")
    _replace(star.directed_ratings(of(merged.ratings, rated, "movie_id"), movies, directors), rated, "dim_movie_id", table_path(spark, namespace, "ratings"), RATINGS)
    _publish_calendar(merged.movie, namespace)


def current_star(spark: SparkSession, namespace: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """The five star tables as stored, with age bands at ``as_of`` (default today)."""
    dates, times = read_published(spark, namespace, "dim_date"), read_published(spark, namespace, "dim_time")
    day = None if as_of is None else F.to_date(F.lit(as_of))
    people = read_parts(spark, table_path(spark, namespace, "people"), PEOPLE).withColumn("age_category", age_category("date_of_birth", day))
    return {
        "dim_movie": read_parts(spark, table_path(spark, namespace, "movies"), MOVIES), "dim_person": people, "dim_date": dates, "dim_time": times,
        "fact_movie": star.number_fact(read_parts(spark, table_path(spark, namespace, "ratings"), RATINGS), dates, times),
    }
