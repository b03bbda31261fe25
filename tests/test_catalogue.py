"""Catalogue jobs without reference SQL, against plain searches over the same rows and the models' fixed holdout."""

from __future__ import annotations

import math
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from reelstar.operators import audit
from reelstar.plans import etl, jobs
from reelstar.sources.tables import read_staging


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_estimated_people_per_genre(spark, tables):
    folder = tables("sf0.1")
    s = read_staging(spark, folder)
    credits = s.role_mapping.select("movie_id", "name_id").union(s.director_mapping.select("movie_id", "name_id"))
    exact = {r.genre: r.n for r in s.genre.join(credits, "movie_id").select("genre", "name_id").distinct()
             .groupBy("genre").count().withColumnRenamed("count", "n").collect()}
    found = {r.genre: r.people_estimate for r in jobs.approx_distinct_people_per_genre(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[g] - n) <= 0.05 * n for g, n in exact.items())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_vote_quartiles_lie_near_their_ranks(spark, tables, scale):
    folder = tables(scale)
    dates = defaultdict(set)
    for m in rows(spark, folder, "movie"):
        dates[m.movie_id].add(m.date_published)
    votes = defaultdict(list)
    for r in set(rows(spark, folder, "ratings")):
        for day in dates[r.movie_id] - {None}:
            votes[day.year].append(r.total_votes)
    found = {r.year: r for r in jobs.approx_vote_quantiles_by_year(spark, folder).collect()}
    assert {y: r.rows for y, r in found.items()} == {y: len(v) for y, v in votes.items()}
    for year, r in found.items():
        n, ranked = len(votes[year]), sorted(votes[year])
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(ranked) if v == value]
            assert ranks and min(abs(i - share * n) for i in ranks) <= max(1, 0.01 * n)


def name_form(text):
    return " ".join("".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).casefold().split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_of_one_name_and_birthday_are_one_cluster(spark, tables, scale):
    groups = defaultdict(set)
    for p in rows(spark, tables(scale), "person"):
        if p.name is not None and p.date_of_birth is not None:
            groups[name_form(p.name), p.date_of_birth].add(p.name_id)
    cluster = {i: {i} for ids in groups.values() for i in ids}
    for ids in groups.values():
        merged = set().union(*(cluster[i] for i in ids))
        for i in merged:
            cluster[i] = merged
    want = {(i, min(c), len(c)) for i, c in cluster.items() if len(c) > 1}
    assert {tuple(r) for r in jobs.person_duplicate_clusters(spark, tables(scale)).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_genre_labels_take_their_commonest_spelling(spark, tables, scale):
    dashes = {ord(c): "-" for c in "\u2010\u2011\u2012\u2013\u2014\u2015\u2212"}
    form = lambda text: " ".join(unicodedata.normalize("NFKC", text).translate(dashes).split()).casefold()
    counts = Counter(r.genre for r in rows(spark, tables(scale), "genre"))
    best = {}
    for label in sorted(counts, key=lambda g: (-counts[g], g)):
        best.setdefault(form(label), label)
    want = {(g, best[form(g)], n) for g, n in counts.items()}
    assert {tuple(r) for r in jobs.genre_label_normalization(spark, tables(scale)).collect()} == want


def test_orphans_are_counted_without_a_join(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), ("B",), (None,), ("c",)], "ref string")
    parent = spark.createDataFrame([("a",), ("a",), (None,), ("c",), ("d",)], "id string")
    found = audit.orphans(child, "ref", parent, "id", "child.ref")
    assert {tuple(r) for r in found.collect()} == {("child.ref", "b", 2), ("child.ref", "B", 1)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_similar_titles_are_found(spark, tables):
    titles = {" ".join(r.title.split()).casefold() for r in rows(spark, tables("sf0.001"), "movie") if r.title is not None}
    made_up = ["The Longest Road Home From Town", "the longest road  home from towns", "Stra\u00dfe der Nacht", "STRASSE DER NACHT", "No"]
    movies = spark.createDataFrame([(t,) for t in [*sorted(titles), *made_up]], "title string")
    forms = titles | {" ".join(t.split()).casefold() for t in made_up}
    grams = {t: {t[i:i + 3] for i in range(len(t) - 2)} for t in forms}
    want = {
        (a, b): len(grams[a] & grams[b]) / len(grams[a] | grams[b]) for a in forms for b in forms
        if a < b and grams[a] and grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    }
    form = lambda t: " ".join(t.split()).casefold()
    found = {tuple(sorted((form(r.title_a), form(r.title_b)))): r.similarity
             for r in jobs.network.similar_titles(movies).collect()}
    assert want and found == pytest.approx(want)


def test_similar_titles_are_not_copied_to_every_executor(spark, tables):
    plan = jobs.similar_titles(spark, tables("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_merged_delivery_gives_the_star_of_a_full_rebuild(spark, tables):
    folder = tables("sf0.001")
    found = {r.table_name: r.row_count for r in jobs.star_incremental_refresh(spark, folder).collect()}
    merged = etl.merged_staging(read_staging(spark, folder), spark.read.parquet(f"{folder}/landing_lines.parquet"))
    assert found == {r.table_name: r.row_count for r in etl.build_star_schema(spark, merged, "rebuilt_case").collect()}


def test_rating_model_beats_the_mean_on_its_holdout(spark, tables):
    folder = tables("sf0.1")
    labels = {r.movie_id: r.label for r in jobs.models.rating_labels(read_staging(spark, folder).ratings).collect()}
    found = {r.movie_id: r.predicted_rating for r in jobs.rating_predictor(spark, folder).collect()}
    mean = statistics.mean(v for m, v in labels.items() if m in found and not m.endswith("0"))
    held = [m for m in labels if m in found and m.endswith("0")]
    error = lambda guess: math.sqrt(statistics.mean((guess(m) - labels[m]) ** 2 for m in held))
    assert len(held) > 100 and error(found.get) <= 0.9 * error(lambda m: mean)


def test_income_model_beats_the_median_on_its_holdout(spark, tables):
    folder = tables("sf0.1")
    labels = {r.movie_id: r.label for r in jobs.models.income_labels(read_staging(spark, folder).movie).collect()}
    found = {r.movie_id: r.income_estimate for r in jobs.income_imputation(spark, folder).collect()}
    median = statistics.median(v for m, v in labels.items() if not m.endswith("0"))
    held = [m for m in labels if m.endswith("0")]
    assert len(held) > 100 and min(found.values()) > 0
    model = statistics.mean(abs(math.log10(found[m]) - labels[m]) for m in held)
    assert model <= 0.95 * statistics.mean(abs(median - labels[m]) for m in held)
