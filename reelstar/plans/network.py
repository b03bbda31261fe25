"""People networks and catalogue clean-up: co-credits, duplicate people, label variants, similar titles.

The co-credit graph links two people credited (acting or directing) on one
movie.  It is handled as the bipartite person-movie table, never as a list of
person pairs, because one movie or one placeholder person can account for a
large share of all credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.text import collapse_spaces, label_key, person_name_key
from reelstar.operators.graph import connected_components, hop_distances, memberships, pagerank
from reelstar.operators.similarity import similar_pairs
from reelstar.session import small_tasks

PLACEHOLDER = "nm000000000000"  # the person id that stands for uncredited people


def credit_edges(role_mapping: DataFrame, director_mapping: DataFrame) -> DataFrame:
    """Distinct (person, movie) credits over both mappings, as (node, group)."""
    credits = role_mapping.select("movie_id", "name_id").unionByName(director_mapping.select("movie_id", "name_id"))
    return memberships(credits, "name_id", "movie_id")


def collaboration_components(role_mapping: DataFrame, director_mapping: DataFrame) -> DataFrame:
    """Connected component (smallest reachable id) and its size for every credited person."""
    with small_tasks(role_mapping, director_mapping):
        cc = connected_components(credit_edges(role_mapping, director_mapping))
    return cc.select(F.col("node").alias("name_id"), "component", "component_size")


def degrees_from_person(role_mapping: DataFrame, director_mapping: DataFrame, source: str = PLACEHOLDER) -> DataFrame:
    """Co-credit distance from ``source`` to every reachable person."""
    with small_tasks(role_mapping, director_mapping):
        d = hop_distances(credit_edges(role_mapping, director_mapping), source)
    return d.select(F.col("node").alias("name_id"), "distance")


def person_pagerank(role_mapping: DataFrame, director_mapping: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of the co-credit graph weighted by shared movies."""
    pr = pagerank(credit_edges(role_mapping, director_mapping))
    return pr.select(F.col("node").alias("name_id"), F.col("rank").cast("double"))


def person_duplicate_clusters(person: DataFrame) -> DataFrame:
    """Person ids that share a normalised name and birth date, grouped into clusters of two or more."""
    keyed = person.where(F.col("name").isNotNull() & F.col("date_of_birth").isNotNull()).select(
        "name_id", F.concat_ws("|", person_name_key(F.col("name")), F.col("date_of_birth").cast("string")).alias("key")
    )
    with small_tasks(person):
        cc = connected_components(memberships(keyed, "name_id", "key"))
    return cc.where(F.col("component_size") >= 2).select(
        F.col("node").alias("name_id"), F.col("component").alias("cluster"), F.col("component_size").alias("size")
    )


def surviving_ids(person: DataFrame) -> DataFrame:
    """``name_id`` and ``surviving_id``, the smallest id of its cluster, for every id that is merged into another."""
    clusters = person_duplicate_clusters(person)
    return clusters.where(F.col("name_id") != F.col("cluster")).select("name_id", F.col("cluster").alias("surviving_id"))


def merged_credits(role_mapping: DataFrame, director_mapping: DataFrame, survivors: DataFrame) -> DataFrame:
    """Distinct acting and directing credits of surviving ids, with how many original ids each unites.

    Equal credits are brought together before the join, and the join meets at most one survivor per id.
    """
    directed = director_mapping.select("movie_id", "name_id", F.lit("director").alias("category"))
    credits = role_mapping.select("movie_id", "name_id", "category").unionByName(directed).distinct()
    name = F.coalesce("surviving_id", "name_id").alias("name_id")
    moved = credits.join(survivors, "name_id", "left").select("movie_id", name, "category")
    return moved.groupBy("movie_id", "name_id", "category").agg(F.count(F.lit(1)).alias("merged_ids"))


def genre_label_normalization(genre: DataFrame) -> DataFrame:
    """Each raw genre label with its row count and the canonical label of its normal form.

    The canonical label of a form is its raw label with the most rows, ties by
    the smallest label; labels are few, so the key is computed once per label.
    """
    labels = genre.groupBy(F.col("genre").alias("raw_genre")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keyed = labels.withColumn("_form", label_key(F.col("raw_genre")))
    best = Window.partitionBy("_form").orderBy(F.col("rows").desc(), F.col("raw_genre").asc())
    canon = keyed.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
        "_form", F.col("raw_genre").alias("genre")
    )
    return keyed.join(canon, "_form").select("raw_genre", "genre", "rows")


def similar_titles(movie: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different normalised titles with 3-gram Jaccard similarity at least ``threshold``.

    Titles equal after case-folding, trimming and collapsing white space are
    one title, shown by their smallest raw form.
    """
    titles = movie.where(F.col("title").isNotNull()).select("title").distinct()
    forms = titles.groupBy(collapse_spaces(F.col("title")).alias("norm")).agg(F.min("title").alias("shown"))
    pairs = similar_pairs(forms, "norm", "norm", threshold=threshold)
    shown = forms.select("norm", "shown").hint("merge")  # all titles are too many to send to every executor
    named = (
        pairs.join(shown.select(F.col("norm").alias("a"), F.col("shown").alias("ta")), "a")
        .join(shown.select(F.col("norm").alias("b"), F.col("shown").alias("tb")), "b")
    )
    return named.select(
        F.least("ta", "tb").alias("title_a"), F.greatest("ta", "tb").alias("title_b"), "similarity"
    )
