"""What viewers watch: time per film and age group, and further films to recommend.

A viewing is a time during which a viewer had a film on.  Viewings of one viewer and film may overlap or follow
one another after a pause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.bands import age_category
from reelstar.functions.text import label_key
from reelstar.operators.topk import top_k_per_group

#: Stands for all films, whatever their genre.
ANY_GENRE = "*"
#: How much a watched film tells of a taste for whatever is popular, next to one for its genres.
GENERAL_PART = 0.1


def watched_time(viewings: DataFrame) -> DataFrame:
    """``movie_id``, ``viewer_id`` and how long the viewer had the film on (``watched``, an interval), overlaps counted once.

    Viewings are cut at midnight and merged day by day, so many viewings of one film by one viewer are spread out.
    Viewings without an end after their start are ignored, and repeated ones change nothing.
    """
    start, end = (F.col(c).cast("timestamp_ntz").alias(name) for c, name in (("started_at", "start"), ("ended_at", "end")))
    spans = viewings.select("movie_id", "viewer_id", start, end).where(F.col("end") > F.col("start"))
    days = spans.select("*", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"))
    midnight, next_midnight = (F.date_add("day", n).cast("timestamp_ntz") for n in (0, 1))
    pieces = days.select("movie_id", "viewer_id", "day", F.greatest("start", midnight).alias("start"), F.least("end", next_midnight).alias("end"))
    before = Window.partitionBy("movie_id", "viewer_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("end") - F.greatest(F.col("start"), F.max("end").over(before)), F.make_dt_interval())
    return pieces.select("movie_id", "viewer_id", added.alias("watched")).groupBy("movie_id", "viewer_id").agg(F.sum("watched").alias("watched"))


def _whole_seconds(interval: Column) -> Column:
    units = (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    return sum(F.floor(F.extract(F.lit(unit), interval)).cast("bigint") * seconds for unit, seconds in units)


def audience_by_age_group(viewings: DataFrame, viewers: DataFrame, as_of: str) -> DataFrame:
    """Viewers and watched seconds per film and age band; viewers without a row or birth date are ``unknown``."""
    births = viewers.groupBy("viewer_id").agg(F.min("date_of_birth").alias("date_of_birth"))
    joined = watched_time(viewings).join(births, "viewer_id", "left")
    groups = joined.groupBy("movie_id", age_category("date_of_birth", as_of).alias("age_category"))
    totals = groups.agg(F.count(F.lit(1)).alias("viewers"), F.sum("watched").alias("watched"))
    return totals.select("movie_id", "age_category", "viewers", _whole_seconds(F.col("watched")).alias("watched_seconds"))


def watched_before(viewings: DataFrame, before: str) -> DataFrame:
    """Distinct ``viewer_id`` and ``movie_id`` of viewings that started before a time (UTC)."""
    return viewings.where(F.col("started_at").cast("timestamp_ntz") < F.lit(before).cast("timestamp_ntz")).select("viewer_id", "movie_id").distinct()


def _genres(history: DataFrame, genre: DataFrame) -> DataFrame:
    """``movie_id``, ``genre`` and ``part`` for every film watched: an equal part of it for each of its genres, and ``ANY_GENRE``."""
    labels = genre.select("genre").distinct().select("genre", label_key(F.col("genre")).alias("label"))
    named = genre.join(F.broadcast(labels), "genre").groupBy("movie_id").agg(F.collect_set("label").alias("labels"))
    films = history.select("movie_id").distinct().join(named, "movie_id", "left")
    entry = lambda label, part: F.struct(label.alias("genre"), part.cast("double").alias("part"))
    own = F.transform(F.coalesce("labels", F.array().cast("array<string>")), lambda label: entry(label, 1 / F.size("labels")))
    return films.select("movie_id", F.inline(F.array_append(own, entry(F.lit(ANY_GENRE), F.lit(GENERAL_PART)))))


def fit_tastes(history: DataFrame, genre: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """What viewers like, and what is liked: ``tastes`` and ``charts``.

    ``tastes`` has per viewer and genre the ``taste`` (films watched, each shared out among its genres) and how many
    films of the genre the viewer has ``seen``.  ``charts`` ranks each genre's films by viewers, with each film's
    ``share`` of the genre's views, as far down as the busiest viewer needs to find ``k`` new ones.
    """
    genres = _genres(history, genre)
    tastes = history.join(genres, "movie_id").groupBy("viewer_id", "genre").agg(
        F.sum("part").alias("taste"), F.count(F.lit(1)).alias("seen")
    )
    depth = (tastes.agg(F.max("seen")).first()[0] or 0) + k
    views = history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views")).join(genres, "movie_id").select("genre", "movie_id", "views")
    totals = views.groupBy("genre").agg(F.sum("views").alias("total"))
    ranked = top_k_per_group(views, ["genre"], [F.col("views").desc(), F.col("movie_id")], depth, "place")
    return tastes, ranked.join(F.broadcast(totals), "genre").select("genre", "place", "movie_id", (F.col("views") / F.col("total")).alias("share"))


def recommend(history: DataFrame, tastes: DataFrame, charts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films new to each viewer that best fit their taste, by ``position``; ties by smallest id.

    A viewer who has seen n films of a genre needs its first n + k at most.  The general chart is among those
    looked up, so nobody gets fewer than ``k`` unless fewer new films exist.
    """
    places = F.explode(F.sequence(F.lit(1), (F.col("seen") + k).cast("int"))).alias("place")
    wanted = tastes.select("viewer_id", "genre", "taste", places).join(charts, ["genre", "place"])
    scores = wanted.groupBy("viewer_id", "movie_id").agg(F.sum(F.col("taste") * F.col("share")).alias("score"))
    new = scores.join(history, ["viewer_id", "movie_id"], "left_anti")
    best = Window.partitionBy("viewer_id").orderBy(F.col("score").desc(), "movie_id")
    return new.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select("viewer_id", "position", "movie_id")
