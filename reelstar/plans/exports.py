"""The catalogue for other systems: one nested document per movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.text import list_items
from reelstar.operators.history import latest_per_key
from reelstar.plans.network import genre_label_normalization
from reelstar.sources.tables import Staging

PEOPLE = "array<struct<name_id:string,name:string>>"


def _greatest(frame: DataFrame, key: str) -> DataFrame:
    """One row per id: the greatest, column by column in table order."""
    columns = [c for c in frame.columns if c != key]
    return latest_per_key(frame, [key], columns, columns)


def movie_documents(staging: Staging) -> DataFrame:
    """One row per movie id, with its lists of countries, languages, genres, directors and cast, and its rating.

    Lists hold a value once, sorted, and are empty if there is nothing.  Labels of a genre that differ in case,
    spaces or dashes become one.  The order of input rows does not matter.
    """
    s = staging
    names = _greatest(s.person, "name_id").select("name_id", "name")
    labels = s.genre.select(F.col("genre").alias("raw_genre"), "movie_id").join(genre_label_normalization(s.genre), "raw_genre")

    def gathered(rows: DataFrame, value: Column, name: str) -> DataFrame:
        return rows.groupBy("movie_id").agg(F.sort_array(F.collect_set(value)).alias(name))

    def people(credits: DataFrame, name: str) -> DataFrame:
        return gathered(credits.select("movie_id", "name_id").distinct().join(names, "name_id", "left"), F.struct("name_id", "name"), name)

    rated = _greatest(s.ratings, "movie_id").select("movie_id", "avg_rating", "total_votes")
    documents = _greatest(s.movie, "movie_id")
    for part in (gathered(labels, F.col("genre"), "genres"), people(s.director_mapping, "directors"), people(s.role_mapping, "cast_members"), rated):
        documents = documents.join(part, "movie_id", "left")
    listed = lambda column, kind="array<string>": F.coalesce(F.col(column), F.array().cast(kind)).alias(column)
    return documents.select(
        "movie_id", "title", "yearr", "date_published", "duration", "worldwide_gross_income", "production_company",
        list_items("country").alias("countries"), list_items("languages").alias("languages"), listed("genres"),
        listed("directors", PEOPLE), listed("cast_members", PEOPLE), "avg_rating", "total_votes",
    )
