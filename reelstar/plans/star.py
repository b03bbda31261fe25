"""The film star schema: four dimensions around the ratings fact table.

The dimensions keep the catalogue's established row semantics, which are not
one row per entity:

* ``dim_movie`` has one row per movie row and genre, so its id repeats;
* ``dim_person`` has one row per person row, role category and directed movie
  (NULL when the person directed nothing); the role's own movie is not used;
* ``dim_date`` has one row per distinct publication date;
* ``dim_time`` has one row per movie row, numbered by publication hour.

The fact joins each rating to every movie-genre row, every person row that
directed the movie, the date row and every same-day time row, so a rated movie
yields ``genres x persons x same-day movies`` rows.

Plans avoid the costly parts of a literal translation: inputs are reduced to
the columns and distinct values the output depends on before joining, ids are
assigned without a single-partition window, and the fact's same-day time rows
are generated from each date's contiguous id range rather than joined row by
row, so a busy release date does not become one skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.bands import age_category, duration_score, income_score, rating_score
from reelstar.functions.calendar import am_pm, calendar_parts, hour_12
from reelstar.operators.keys import expand_ranges, key_ranges, number_distinct
from reelstar.sources.tables import MOVIE, PERSON

#: Time rows generated at once for a fact row.
TIME_CHUNK = 10_000

DIM_MOVIE_COLUMNS = [
    "dim_movie_id", "title", "yearr", "duration", "country", "worldwide_gross_income",
    "languages", "production_company", "date_published", "genre", "duration_score", "income_score",
]
DIM_PERSON_COLUMNS = [
    "dim_person_id", "name", "height", "date_of_birth", "known_for_movies", "category",
    "starred_movie_id", "age_category",
]
DIM_DATE_COLUMNS = [
    "dim_date_id", "date", "day", "day_of_week", "week", "month", "quarter", "year",
    "day_of_week_name", "month_name",
]
DIM_TIME_COLUMNS = ["dim_time_id", "timestamp", "hour", "ampm"]
FACT_MOVIE_COLUMNS = [
    "fact_movie_id", "avg_rating", "total_votes", "median_rating", "person_id", "dim_dateId",
    "dim_timeId", "dim_movie_id", "rating_score",
]


def dim_movie(movie: DataFrame, genre: DataFrame) -> DataFrame:
    """Each distinct movie row joined to each distinct genre label of its id, with bands.

    Distinct inputs joined on the id give distinct outputs, because the bands
    are functions of the movie columns; so the output needs no final distinct.
    """
    movies = movie.select(*MOVIE.column_names).distinct()
    genres = genre.select("movie_id", "genre").distinct()
    joined = movies.join(genres, "movie_id", "inner")
    return joined.select(
        F.col("movie_id").alias("dim_movie_id"),
        "title", "yearr", "duration", "country", "worldwide_gross_income", "languages",
        "production_company", "date_published", "genre",
        duration_score("duration").alias("duration_score"),
        income_score("worldwide_gross_income").alias("income_score"),
    )


def dim_person(person: DataFrame, role_mapping: DataFrame, director_mapping: DataFrame,
               as_of: str | None = None) -> DataFrame:
    """People with a role, each role category and each directed movie, with an age band.

    Only ``category`` of a role and ``movie_id`` of a direction reach the
    output, so both mappings are reduced to distinct pairs per person first;
    the role table shrinks from one row per credit to a few per person, and
    the busiest person id is combined map-side.  People who directed nothing
    are added apart, because an inner join can split a busy id on both sides
    where an outer join cannot.
    """
    people = person.select(*PERSON.column_names).distinct()
    categories = role_mapping.select("name_id", "category").distinct()
    directed = director_mapping.select("name_id", F.col("movie_id").alias("starred_movie_id")).distinct()
    credited = people.join(categories, "name_id", "inner")
    idle = credited.join(directed, "name_id", "left_anti").withColumn("starred_movie_id", F.lit(None).cast("string"))
    joined = credited.join(directed, "name_id", "inner").unionByName(idle)
    as_of_col = None if as_of is None else F.to_date(F.lit(as_of))
    return joined.select(
        F.col("name_id").alias("dim_person_id"),
        "name", "height", "date_of_birth", "known_for_movies", "category", "starred_movie_id",
        age_category("date_of_birth", as_of_col).alias("age_category"),
    )


def date_dimension(dates: DataFrame, date_col: str) -> DataFrame:
    """Calendar attributes for each distinct date of a column, numbered in date order, NULL last."""
    d = dates.select(F.col(date_col).cast("date").alias("date"))
    numbered = number_distinct(d, "date", "dim_date_id")
    parts = calendar_parts(F.col("date"))
    return numbered.select(
        F.col("dim_date_id").cast("bigint"), "date", *[c.alias(n) for n, c in parts.items()]
    )


def time_dimension(times: DataFrame, time_col: str, truncate: bool = False) -> DataFrame:
    """One numbered row per input row, ordered by the hour of ``time_col``, NULL last.

    Rows of one hour get consecutive ids.  Every output column is a function
    of the (truncated) time, so rows are generated from each hour's id range.
    With ``truncate`` the stored timestamp is the truncated hour; otherwise
    the value itself (a date stands for its midnight).
    """
    col = F.col(time_col)
    key = F.date_trunc("hour", col.cast("timestamp_ntz")) if truncate else col
    keyed = times.select(key.alias("timestamp"))
    ranges = key_ranges(keyed, "timestamp")
    rows = expand_ranges(ranges, "dim_time_id")
    return rows.select(
        F.col("dim_time_id").cast("bigint"),
        "timestamp",
        hour_12(F.col("timestamp")).alias("hour"),
        am_pm(F.col("timestamp")).alias("ampm"),
    )


def dim_date(movie: DataFrame) -> DataFrame:
    """Date dimension over the publication dates of all movie rows."""
    return date_dimension(movie, "date_published")


def dim_time(movie: DataFrame) -> DataFrame:
    """Time dimension: one row per movie row, publication time on a 12-hour clock."""
    return time_dimension(movie, "date_published")


def date_time_ranges(dim_date_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Per date: its ``dim_date_id`` and the id range of its same-day ``dim_time`` rows.

    One row per distinct date, so it is as small as the date dimension.
    """
    times = dim_time_df.groupBy(F.col("timestamp").alias("date")).agg(
        F.min("dim_time_id").alias("first_time_id"), F.count(F.lit(1)).alias("time_rows")
    )
    return (
        dim_date_df.where(F.col("date").isNotNull())
        .select("date", "dim_date_id")
        .join(times, "date", "inner")
    )


def directed_ratings(ratings: DataFrame, dim_movie_df: DataFrame, dim_person_df: DataFrame) -> DataFrame:
    """Ratings joined to dated movie-genre rows and directing person rows."""
    movie_rows = dim_movie_df.select("dim_movie_id", "date_published").where(F.col("date_published").isNotNull())
    persons = dim_person_df.select(
        F.col("starred_movie_id").alias("dim_movie_id"), F.col("dim_person_id").alias("person_id")
    )
    rated = ratings.select(
        F.col("movie_id").alias("dim_movie_id"), "avg_rating", "total_votes", "median_rating"
    )
    return rated.join(movie_rows, "dim_movie_id").join(persons, "dim_movie_id")


def _dated(rows: DataFrame, per_date: DataFrame) -> DataFrame:
    """Directed ratings with the row of their publication date.

    ``per_date`` has one row per calendar date: four-digit years hold under four million dates, so it can
    always be broadcast, and the big side is never shuffled by date.
    """
    return rows.join(F.broadcast(per_date), "date_published").withColumn("fact_movie_id", F.col("dim_movie_id"))


def fact_movie(ratings: DataFrame, dim_movie_df: DataFrame, dim_person_df: DataFrame,
               dim_date_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Ratings joined to movie-genre rows, directing person rows, and date and time rows."""
    return number_fact(directed_ratings(ratings, dim_movie_df, dim_person_df), dim_date_df, dim_time_df)


def fact_ranges(rows: DataFrame, dim_date_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """The fact with one row for all same-day time rows of a directed rating, whose ids go from ``first`` to ``last``."""
    per_date = date_time_ranges(dim_date_df, dim_time_df).withColumnRenamed("date", "date_published")
    return _dated(rows, per_date).select(
        "fact_movie_id", "avg_rating", "total_votes", "median_rating", "person_id",
        F.col("dim_date_id").alias("dim_dateId"),
        "dim_movie_id",
        rating_score("avg_rating").alias("rating_score"),
        F.col("first_time_id").alias("first"), (F.col("first_time_id") + F.col("time_rows") - 1).alias("last"),
    )


def expand_fact(ranges: DataFrame) -> DataFrame:
    """One row per time row from rows with id ranges, in chunks; columns that a fact does not have come last."""
    chunks = ranges.withColumn("start", F.explode(F.sequence("first", "last", F.lit(TIME_CHUNK).cast("bigint"))))
    time_id = F.explode(F.sequence("start", F.least(F.col("start") + TIME_CHUNK - 1, "last"))).alias("dim_timeId")
    more = [c for c in ranges.columns if c not in (*FACT_MOVIE_COLUMNS, "first", "last")]
    return chunks.select(*(time_id if c == "dim_timeId" else c for c in FACT_MOVIE_COLUMNS), *more)


def number_fact(rows: DataFrame, dim_date_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Fact rows from directed ratings: one per same-day time row.

    Same-day time rows hold consecutive ids, so the time join becomes a join
    with one row per date followed by generating the id range, in chunks: a
    busy day is spread over the tasks of its movies and never held as one array.
    """
    return expand_fact(fact_ranges(rows, dim_date_df, dim_time_df))


def weighted_fact(ratings: DataFrame, dim_movie_df: DataFrame, dim_person_df: DataFrame, movie: DataFrame) -> DataFrame:
    """The fact for counts and means: each row stands for ``time_rows`` fact rows that differ only in their time row."""
    per_date = movie.where(F.col("date_published").isNotNull()).groupBy("date_published").agg(
        F.count(F.lit(1)).alias("time_rows")
    )
    return _dated(directed_ratings(ratings, dim_movie_df, dim_person_df), per_date)


def build_star(movie: DataFrame, person: DataFrame, ratings: DataFrame, director_mapping: DataFrame,
               genre: DataFrame, role_mapping: DataFrame, as_of: str | None = None) -> dict[str, DataFrame]:
    """All five star tables from the staging tables (unwritten; see ``plans.etl`` to publish)."""
    dm = dim_movie(movie, genre)
    dp = dim_person(person, role_mapping, director_mapping, as_of)
    dd = dim_date(movie)
    dt = dim_time(movie)
    fm = fact_movie(ratings, dm, dp, dd, dt)
    return {"dim_movie": dm, "dim_person": dp, "dim_date": dd, "dim_time": dt, "fact_movie": fm}


def releases_by_weekday(dim_movie_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """dim_movie rows and distinct movies per weekday of publication, with the dimension's labels."""
    joined = dim_movie_df.select("dim_movie_id", F.col("date_published").alias("date")).join(
        dim_date_df.select("date", "day_of_week", "day_of_week_name"), "date"
    )
    return joined.groupBy("day_of_week", "day_of_week_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("movie_rows"),
        F.countDistinct("dim_movie_id").cast("bigint").alias("movies"),
    ).select("day_of_week", "day_of_week_name", "movie_rows", "movies")


def fact_row_multiplicity(ratings: DataFrame, dim_movie_df: DataFrame, dim_person_df: DataFrame,
                          dim_time_df: DataFrame) -> DataFrame:
    """Per rated movie: its ratings rows, dim_movie rows, directing dim_person rows and fact rows.

    Fact rows are computed from the factors, without building the fact:
    ratings rows x person rows x (sum over its dated dim_movie rows of the
    movie rows published that day).
    """
    per_day = dim_time_df.groupBy(F.col("timestamp").alias("date_published")).agg(F.count(F.lit(1)).alias("_t"))
    movie_rows = dim_movie_df.select(F.col("dim_movie_id").alias("movie_id"), "date_published")
    per_movie = movie_rows.join(per_day, "date_published", "left").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("genre_rows"),
        F.sum(F.when(F.col("date_published").isNotNull(), F.col("_t")).otherwise(0)).alias("_same_day"),
    )
    persons = dim_person_df.where(F.col("starred_movie_id").isNotNull()).groupBy(
        F.col("starred_movie_id").alias("movie_id")
    ).agg(F.count(F.lit(1)).alias("person_rows"))
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_rows"))
    j = rated.join(per_movie, "movie_id", "left").join(persons, "movie_id", "left")
    g = F.coalesce(F.col("genre_rows"), F.lit(0))
    p = F.coalesce(F.col("person_rows"), F.lit(0))
    same_day = F.coalesce(F.col("_same_day"), F.lit(0))
    return j.select(
        "movie_id",
        F.col("rating_rows").cast("bigint"),
        g.cast("bigint").alias("genre_rows"),
        p.cast("bigint").alias("person_rows"),
        (F.col("rating_rows") * p * same_day).cast("bigint").alias("fact_rows"),
    )
