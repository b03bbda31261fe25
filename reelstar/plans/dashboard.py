"""The six dashboard reports over the star schema.

Each report keeps the catalogue's established meaning: counts are of dimension
or joined rows, not of distinct movies or people, and joins from the fact back
to a dimension keep every copy.  Where that multiplication would be large the
report aggregates first and joins small per-key totals, weighting sums by row
multiplicities; the results equal the row-by-row joins exactly.

Ties beyond the report's own order are broken by the group key, ascending
with NULL last, so every top-k is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.numeric import rounded_mean
from reelstar.operators.topk import top_k, top_k_weighted

WIDE = "decimal(38,0)"


def top_production_companies(dim_movie: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` production companies with the most ``dim_movie`` rows; NULL is a company."""
    counts = dim_movie.groupBy("production_company").agg(F.count(F.lit(1)).alias("movie_count"))
    return top_k(counts, [F.col("movie_count").desc(), F.col("production_company").asc_nulls_last()], k)


def people_by_age(dim_person: DataFrame) -> DataFrame:
    """``dim_person`` rows per age band, largest first."""
    counts = dim_person.groupBy("age_category").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("age_category").asc_nulls_last())


def movies_per_year(dim_movie: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``dim_movie`` rows per publication year (of the joined date row), oldest first.

    The movie rows are counted per date before the join, so the join has one
    row per date on each side.
    """
    per_date = dim_movie.where(F.col("date_published").isNotNull()).groupBy(
        F.col("date_published").alias("date")
    ).agg(F.count(F.lit(1)).alias("rows"))
    joined = per_date.join(dim_date.select("date", "year"), "date")
    return (
        joined.groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.sum("rows").cast("bigint").alias("movie_count"))
        .orderBy(F.col("year").asc_nulls_last())
    )


def _weight(fact: DataFrame) -> Column:
    """How many fact rows a row stands for: its ``time_rows`` in a weighted fact, else one."""
    return (F.col("time_rows") if "time_rows" in fact.columns else F.lit(1)).cast(WIDE)


def _fact_totals(fact: DataFrame, key: Column) -> DataFrame:
    """Fact rows, rating sum (tenths) and non-NULL rating count per key."""
    rated = F.when(F.col("avg_rating").isNotNull(), _weight(fact)).otherwise(F.lit(0).cast(WIDE))
    return fact.groupBy(key).agg(
        F.sum(_weight(fact)).cast(WIDE).alias("fact_rows"),
        F.sum(((F.col("avg_rating") * 10).cast(WIDE) * _weight(fact)).cast(WIDE)).cast(WIDE).alias("rating_tenths"),
        F.sum(rated).cast(WIDE).alias("rating_n"),
    )


def genre_income_vs_rating(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Rounded mean income and rating per genre over fact rows joined to movie rows.

    Joined rows for a movie are (its dim_movie rows) x (its fact rows), so the
    fact is reduced to per-movie totals and each dim_movie row weights them.
    """
    per_movie = _fact_totals(fact, F.col("fact_movie_id").alias("movie_id"))
    movies = dim_movie.select(F.col("dim_movie_id").alias("movie_id"), "genre", "worldwide_gross_income")
    joined = movies.join(per_movie, "movie_id")
    income = F.col("worldwide_gross_income").cast(WIDE)
    has_income = F.col("worldwide_gross_income").isNotNull()
    agg = joined.groupBy("genre").agg(
        F.sum(F.when(has_income, (income * F.col("fact_rows")).cast(WIDE))).cast(WIDE).alias("income_sum"),
        F.sum(F.when(has_income, F.col("fact_rows"))).cast(WIDE).alias("income_n"),
        F.sum("rating_tenths").cast(WIDE).alias("rating_sum"),
        F.sum("rating_n").cast(WIDE).alias("rating_n"),
    )
    out = agg.select(
        "genre",
        rounded_mean(F.col("income_sum"), F.col("income_n"), scale=0, precision=38).alias("avg_income"),
        rounded_mean(F.col("rating_sum"), F.col("rating_n"), scale=1, precision=5).alias("avg_rating"),
    )
    return out.orderBy(F.col("avg_income").desc_nulls_first(), F.col("genre").asc_nulls_last())


def top_directors(fact: DataFrame, dim_person: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` person names with the highest rounded mean rating over their joined fact rows.

    Every fact row of a person id meets every dim_person row of that id, and
    names merge different ids, so totals per id are weighted by the id's row
    count per name.
    """
    per_person = _fact_totals(fact, F.col("person_id"))
    names = dim_person.groupBy(F.col("dim_person_id").alias("person_id"), "name").agg(
        F.count(F.lit(1)).cast(WIDE).alias("copies")
    )
    joined = names.join(per_person, "person_id")
    agg = joined.groupBy(F.col("name").alias("director_name")).agg(
        F.sum((F.col("rating_tenths") * F.col("copies")).cast(WIDE)).cast(WIDE).alias("rating_sum"),
        F.sum((F.col("rating_n") * F.col("copies")).cast(WIDE)).cast(WIDE).alias("rating_n"),
        F.sum((F.col("fact_rows") * F.col("copies")).cast(WIDE)).cast("bigint").alias("movie_count"),
    )
    out = agg.select(
        "director_name",
        rounded_mean(F.col("rating_sum"), F.col("rating_n"), scale=1, precision=5).alias("avg_rating"),
        "movie_count",
    )
    return top_k(out, [F.col("avg_rating").desc_nulls_last(), F.col("director_name").asc_nulls_last()], k)


def longest_movies(dim_movie: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` joined movie-fact rows with the longest duration, duplicates kept.

    Joined rows are grouped into distinct (title, duration, rating) rows with
    a multiplicity, and only the best k are expanded back into copies.
    """
    ratings = fact.where(F.col("avg_rating").isNotNull()).groupBy(
        F.col("fact_movie_id").alias("movie_id"), "avg_rating"
    ).agg(F.sum(_weight(fact)).cast("bigint").alias("fact_rows"))
    movies = dim_movie.where(F.col("duration").isNotNull()).groupBy(
        F.col("dim_movie_id").alias("movie_id"), "title", "duration"
    ).agg(F.count(F.lit(1)).alias("movie_rows"))
    joined = movies.join(ratings, "movie_id")
    bag = joined.groupBy("title", "duration", "avg_rating").agg(
        F.sum(F.col("fact_rows") * F.col("movie_rows")).alias("copies")
    )
    order = [F.col("duration").desc(), F.col("title").asc_nulls_last(), F.col("avg_rating").asc()]
    return top_k_weighted(bag, "copies", order, k).select("title", "duration", "avg_rating")
