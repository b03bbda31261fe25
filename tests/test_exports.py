"""Movie documents and rolling quartiles against plain Python over the same rows."""

from __future__ import annotations

from datetime import timedelta

from reelstar.operators.sketches import merged_quantiles, summarise
from reelstar.plans import exports, jobs
from reelstar.sources.tables import Staging, read_staging, read_table
from pyspark.sql import functions as F

low = lambda row: tuple((v is not None, v) if v is not None else (False,) for v in row)


def greatest(rows, key):
    best: dict = {}
    for r in rows:
        if r[key] not in best or low(r) > low(best[r[key]]):
            best[r[key]] = r
    return best


def test_documents_equal_plain_lookups(spark, tables):
    staging = read_staging(spark, tables("odd"))
    rows = {name: frame.collect() for name, frame in staging.tables().items()}
    labels = {r.raw_genre: r.genre for r in jobs.genre_label_normalization(spark, tables("odd")).collect()}
    movies, names, ratings = (greatest(rows[t], k) for t, k in (("movie", "movie_id"), ("person", "name_id"), ("ratings", "movie_id")))
    lists: dict = {}
    for table, value in (("genre", lambda r: labels[r.genre]), ("director_mapping", lambda r: r.name_id), ("role_mapping", lambda r: r.name_id)):
        for r in rows[table]:
            lists.setdefault((table, r.movie_id), set()).add(value(r))
    items = lambda text: sorted({p.strip() for p in (text or "").split(",")} - {""})
    people = lambda table, m: [(i, names[i].name if i in names else None) for i in sorted(lists.get((table, m), ()))]
    shuffled = Staging(**{n: f.repartition(5).orderBy(F.rand(1)) for n, f in staging.tables().items()})
    found = exports.movie_documents(shuffled).collect()
    assert len(found) == len(movies)
    for r in found:
        m, rating = movies[r.movie_id], ratings.get(r.movie_id)
        plain = ("title", "yearr", "date_published", "duration", "worldwide_gross_income", "production_company")
        assert [r[c] for c in plain] == [m[c] for c in plain]
        assert (r.countries, r.languages, r.genres) == (items(m.country), items(m.languages), sorted(lists.get(("genre", r.movie_id), ())))
        assert [tuple(p) for p in r.directors] == people("director_mapping", r.movie_id)
        assert [tuple(p) for p in r.cast_members] == people("role_mapping", r.movie_id)
        assert (r.avg_rating, r.total_votes) == ((rating.avg_rating, rating.total_votes) if rating else (None, None))


def assert_near(value, values, rank):
    """``value`` stands within a hundredth of all places, or one, of its rank."""
    places = [i + 1 for i, v in enumerate(values) if v == value]
    wanted, slack = rank * len(values), max(1, 0.01 * len(values))
    assert places and places[0] - slack <= wanted <= places[-1] + slack


def test_quartiles_of_the_last_days(spark, tables):
    snapshots = read_table(spark, tables("sf0.01"), "rating_snapshots").dropDuplicates(["snapshot_id"]).collect()
    found = jobs.rolling_vote_quartiles(spark, tables("sf0.01")).collect()
    assert {r.day for r in found} == {s.ingested_at.date() for s in snapshots}
    for r in found:
        values = sorted(s.total_votes for s in snapshots if r.day - timedelta(days=27) <= s.ingested_at.date() <= r.day)
        assert r.snapshots == len(values) and r.p25 <= r.p50 <= r.p75
        for value, rank in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert_near(value, values, rank)


def test_merged_summaries_stay_exact_enough(spark):
    rows = spark.range(300_000).select((F.col("id") % 97).alias("load"), (F.hash("id") % 1_000_000).cast("long").alias("value"))
    summaries = summarise(rows, F.col("load"), "load", "value").withColumn("all", F.lit(1))
    values = sorted(r.value for r in rows.collect())
    found = merged_quantiles(summaries, "all", {"a": 0.1, "b": 0.5, "c": 0.99}).first()
    for value, rank in ((found.a, 0.1), (found.b, 0.5), (found.c, 0.99)):
        assert_near(value, values, rank)
