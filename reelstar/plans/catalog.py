"""Catalogue analytics over the staging tables.

Unlike the dashboard, these reports count each movie or person once where the
question is about movies or people: inputs are reduced to the distinct pairs
a question depends on before they are joined, so repeated rows never multiply
a join.  All are built-in aggregations, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.bands import AGE_BANDS, age_category, band, duration_score, income_score, rating_score
from reelstar.functions.calendar import month_name
from reelstar.functions.numeric import exact_mean_2
from reelstar.functions.text import split_list
from reelstar.operators.sketches import merged_quantiles, summarise
from reelstar.operators.topk import top_k, top_k_per_group

PLACEHOLDER = "nm000000000000"  # the person id that stands for uncredited people


def _pearson(x, y, n) -> F.Column:
    """Pearson correlation, NULL for fewer than 2 rows or a zero variance."""
    return F.when((n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y))


# ---- audits of single tables -------------------------------------------------------------

def ratings_range_audit(ratings: DataFrame) -> DataFrame:
    """Distinct ratings rows outside the rating scale, naming each broken check."""
    r = ratings.distinct()
    bad_avg = (F.col("avg_rating") < 0) | (F.col("avg_rating") > 10)
    bad_median = (F.col("median_rating") < 0) | (F.col("median_rating") > 10)
    bad_votes = F.col("total_votes") < 1
    problem = F.concat_ws(
        ",",
        F.when(bad_avg, F.lit("avg_rating")),
        F.when(bad_median, F.lit("median_rating")),
        F.when(bad_votes, F.lit("total_votes")),
    )
    return r.where(bad_avg | bad_median | bad_votes).select(
        "movie_id", "avg_rating", "total_votes", "median_rating", problem.alias("problem")
    )


def year_date_mismatch(movie: DataFrame) -> DataFrame:
    """Distinct (movie, yearr, date) whose stated year differs from the publication year."""
    d = movie.select("movie_id", "yearr", "date_published").distinct()
    pub_year = F.year("date_published").cast("bigint")
    return d.where(
        F.col("yearr").isNotNull() & F.col("date_published").isNotNull() & (F.col("yearr") != pub_year)
    ).select("movie_id", "yearr", "date_published", (F.col("yearr") - pub_year).alias("difference"))


def person_name_collisions(person: DataFrame) -> DataFrame:
    """Names held by more than one person id."""
    ids = person.where(F.col("name").isNotNull()).select("name", "name_id").distinct()
    agg = ids.groupBy("name").agg(
        F.count(F.lit(1)).alias("people"), F.min("name_id").alias("min_name_id"), F.max("name_id").alias("max_name_id")
    )
    return agg.where(F.col("people") > 1).select("name", F.col("people").cast("bigint"), "min_name_id", "max_name_id")


# ---- movies ------------------------------------------------------------------------------

def movie_band_distribution(movie: DataFrame) -> DataFrame:
    """Distinct movies per (duration band, income band)."""
    banded = movie.select(
        "movie_id",
        duration_score("duration").alias("duration_score"),
        income_score("worldwide_gross_income").alias("income_score"),
    ).distinct()
    return banded.groupBy("duration_score", "income_score").agg(F.count(F.lit(1)).cast("bigint").alias("movies"))


def rating_band_distribution(ratings: DataFrame) -> DataFrame:
    """Rated movies and their votes per rating band, over distinct ratings rows."""
    r = ratings.distinct().withColumn("rating_score", rating_score("avg_rating"))
    return r.groupBy("rating_score").agg(
        F.countDistinct("movie_id").cast("bigint").alias("movies"),
        F.sum("total_votes").cast("bigint").alias("votes"),
    )


def releases_by_month(movie: DataFrame) -> DataFrame:
    """Distinct movies published per calendar month."""
    d = movie.where(F.col("date_published").isNotNull()).select(
        F.year("date_published").cast("int").alias("year"),
        F.month("date_published").cast("int").alias("month"),
        "movie_id",
    ).distinct()
    agg = d.groupBy("year", "month").agg(F.count(F.lit(1)).cast("bigint").alias("movies"))
    return agg.select("year", "month", month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"), "movies")


def language_breakdown(movie: DataFrame) -> DataFrame:
    """Distinct movies and movie rows per spoken language."""
    rows = movie.where(F.col("languages").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(split_list(F.col("languages")))).alias("language")
    )
    agg = rows.groupBy("language").agg(
        F.countDistinct("movie_id").cast("bigint").alias("movies"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return agg.orderBy(F.col("movies").desc(), F.col("language").asc())


def movies_per_country(movie: DataFrame) -> DataFrame:
    """Distinct movies per producing country with the exact mean income of their distinct rows."""
    rows = movie.where(F.col("country").isNotNull()).distinct().select(
        "movie_id", "worldwide_gross_income",
        F.explode(F.array_distinct(split_list(F.col("country")))).alias("country"),
    )
    return rows.groupBy("country").agg(
        F.countDistinct("movie_id").cast("bigint").alias("movies"),
        exact_mean_2(F.col("worldwide_gross_income"), 0, 38).alias("avg_income"),
    )


def company_year_income_rollup(movie: DataFrame) -> DataFrame:
    """Income and movies by (company, year), per company, and in total, as one rollup."""
    m = movie.distinct().withColumn("year", F.year("date_published").cast("int"))
    agg = m.rollup("production_company", "year").agg(
        F.grouping_id().alias("_g"),
        F.countDistinct("movie_id").cast("bigint").alias("movies"),
        F.sum(F.col("worldwide_gross_income").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_income"),
    )
    level = F.when(F.col("_g") == 0, "company_year").when(F.col("_g") == 1, "company").otherwise("total")
    return agg.select(level.alias("level"), "production_company", "year", "movies", "total_income")


def company_top_grossers(movie: DataFrame) -> DataFrame:
    """Per company, the movie it owes most income to and that movie's share of the total."""
    t = movie.where(
        F.col("production_company").isNotNull() & (F.col("worldwide_gross_income") > 0)
    ).select("production_company", "movie_id", F.col("worldwide_gross_income").alias("income")).distinct()
    agg = t.groupBy("production_company").agg(
        F.min(F.struct((-F.col("income")).alias("neg"), F.col("movie_id").alias("id"))).alias("_best"),
        F.sum(F.col("income").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_income"),
        F.countDistinct("movie_id").cast("bigint").alias("movies"),
    )
    income = (-F.col("_best.neg")).cast("bigint")
    return agg.select(
        "production_company", F.col("_best.id").alias("movie_id"), income.alias("income"), "total_income",
        (income.cast("double") / F.col("total_income").cast("double")).alias("share"), "movies",
    )


def top_production_companies_distinct(movie: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most distinct movies."""
    pairs = movie.select("production_company", "movie_id").distinct()
    counts = pairs.groupBy("production_company").agg(F.count(F.lit(1)).cast("bigint").alias("movie_count"))
    return top_k(counts, [F.col("movie_count").desc(), F.col("production_company").asc_nulls_last()], k)


def movies_per_year_distinct(movie: DataFrame, genre: DataFrame) -> DataFrame:
    """Distinct movies with a genre per publication year."""
    with_genre = movie.join(genre.select("movie_id").distinct(), "movie_id", "left_semi")
    d = with_genre.where(F.col("date_published").isNotNull()).select(
        F.year("date_published").cast("int").alias("year"), "movie_id"
    ).distinct()
    return d.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("movie_count")).orderBy("year")


def duration_rating_correlation(movie: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pearson correlation of duration and mean rating, overall and per duration band."""
    d = movie.where(F.col("duration") > 0).select("movie_id", "duration").distinct()
    r = ratings.select("movie_id", "avg_rating").distinct()
    j = d.join(r, "movie_id").select(
        F.col("duration").cast("double").alias("x"), F.col("avg_rating").cast("double").alias("y"),
        band(F.col("duration"), ((1, 30, "short"), (31, 90, "medium"), (91, None, "long"))).alias("band"),
    )
    both = j.withColumn("band", F.explode(F.array(F.col("band"), F.lit("all"))))
    return both.groupBy("band").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        _pearson(F.col("x"), F.col("y"), F.count(F.lit(1))).alias("correlation"),
    )


def year_vote_quantiles(movie: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of total votes per publication year, with exact row counts."""
    m = movie.where(F.col("date_published").isNotNull()).select("movie_id", "date_published").distinct()
    j = ratings.distinct().join(m, "movie_id").withColumn("year", F.year("date_published").cast("int"))
    q = F.percentile_approx("total_votes", [0.25, 0.5, 0.75], accuracy)
    agg = j.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
    return agg.select(
        "year", "rows", F.col("_q")[0].cast("bigint").alias("p25"),
        F.col("_q")[1].cast("bigint").alias("p50"), F.col("_q")[2].cast("bigint").alias("p75"),
    )


def heavy_companies(movie: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies holding at least ``share`` of the distinct (movie, company) pairs.

    Counts per company are exact (a partial-then-final aggregate), which meets
    any estimate tolerance; only companies at or above the share are kept.
    """
    pairs = movie.where(F.col("production_company").isNotNull()).select("movie_id", "production_company").distinct()
    counts = pairs.groupBy("production_company").agg(F.count(F.lit(1)).alias("c"))
    total = pairs.count()
    return counts.where(F.col("c") >= F.lit(total * share)).select(
        "production_company", F.col("c").cast("double").alias("movies_estimate")
    )


# ---- genres ------------------------------------------------------------------------------

def _genre_pairs(genre: DataFrame) -> DataFrame:
    return genre.select("movie_id", "genre").distinct()


def genre_pair_cooccurrence(genre: DataFrame) -> DataFrame:
    """Movies shared by each pair of different genre labels.

    Movies are first grouped by their set of labels, so pairs are generated
    once per distinct label set (weighted by its movie count), not per movie.
    """
    sets = _genre_pairs(genre).groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("labels"))
    weighted = sets.where(F.size("labels") > 1).groupBy("labels").agg(F.count(F.lit(1)).alias("movies"))
    idx = weighted.select("labels", "movies", F.posexplode("labels").alias("i", "genre_a"))
    pairs = idx.select(
        "genre_a", "movies", F.explode(F.slice("labels", F.col("i") + 2, F.size("labels"))).alias("genre_b")
    )
    return pairs.groupBy("genre_a", "genre_b").agg(F.sum("movies").cast("bigint").alias("movies"))


def vote_weighted_genre_rating(genre: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre, the vote-weighted mean rating over distinct rated movies."""
    j = _genre_pairs(genre).join(ratings.distinct(), "movie_id")
    agg = j.groupBy("genre").agg(
        F.countDistinct("movie_id").cast("bigint").alias("movies"),
        F.sum("total_votes").cast("bigint").alias("votes"),
        F.sum(F.col("avg_rating").cast("decimal(38,1)") * F.col("total_votes")).alias("_wsum"),
    )
    return agg.select(
        "genre", "movies", "votes",
        F.when(F.col("votes") != 0, F.col("_wsum").cast("double") / F.col("votes").cast("double")).alias("weighted_rating"),
    )


def genre_year_trend(genre: DataFrame, movie: DataFrame) -> DataFrame:
    """Movies per genre and year, with the previous calendar year's count and the change."""
    m = movie.where(F.col("date_published").isNotNull()).select(
        "movie_id", F.year("date_published").cast("int").alias("year")
    ).distinct()
    counts = _genre_pairs(genre).join(m, "movie_id").groupBy("genre", "year").agg(
        F.countDistinct("movie_id").cast("bigint").alias("movies")
    )
    prev = counts.select("genre", (F.col("year") + 1).alias("year"), F.col("movies").alias("prev_movies"))
    j = counts.join(prev, ["genre", "year"], "left").withColumn("prev_movies", F.coalesce("prev_movies", F.lit(0)).cast("bigint"))
    return j.select("genre", "year", "movies", "prev_movies", (F.col("movies") - F.col("prev_movies")).alias("change"))


def top_movies_per_genre(genre: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best rated movies of each genre, by rating, then votes, then id."""
    best = ratings.groupBy("movie_id").agg(
        F.max(F.struct("avg_rating", "total_votes")).alias("_r")
    ).select("movie_id", F.col("_r.avg_rating").alias("avg_rating"), F.col("_r.total_votes").alias("total_votes"))
    j = _genre_pairs(genre).join(best, "movie_id")
    order = [F.col("avg_rating").desc(), F.col("total_votes").desc(), F.col("movie_id").asc()]
    ranked = top_k_per_group(j, ["genre"], order, k, salt_on=F.col("movie_id"))
    return ranked.select("genre", "rank", "movie_id", "avg_rating", "total_votes")


def genre_income_rating_correlation(genre: DataFrame, movie: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre, Pearson correlation of log10 income and mean rating over distinct movies."""
    inc = movie.where(F.col("worldwide_gross_income") > 0).select("movie_id", "worldwide_gross_income").distinct()
    r = ratings.select("movie_id", "avg_rating").distinct()
    j = _genre_pairs(genre).join(inc, "movie_id").join(r, "movie_id").select(
        "genre", F.log10(F.col("worldwide_gross_income").cast("double")).alias("x"),
        F.col("avg_rating").cast("double").alias("y"),
    )
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        _pearson(F.col("x"), F.col("y"), F.count(F.lit(1))).alias("correlation"),
    )


def people_per_genre_estimate(genre: DataFrame, role_mapping: DataFrame, director_mapping: DataFrame,
                              precision: int = 14) -> DataFrame:
    """Estimated distinct people credited on each genre's movies.

    The sketch counts small sets exactly and is within about one percent beyond, at ``2 ** precision`` registers.
    """
    credits = role_mapping.select("movie_id", "name_id").unionByName(director_mapping.select("movie_id", "name_id"))
    credits = credits.distinct()
    j = _genre_pairs(genre).join(credits, "movie_id")
    return j.groupBy("genre").agg(F.hll_sketch_estimate(F.hll_sketch_agg("name_id", precision)).cast("double").alias("people_estimate"))


# ---- people ------------------------------------------------------------------------------

def _credits(role_mapping: DataFrame, director_mapping: DataFrame) -> DataFrame:
    """Distinct (name_id, movie_id, acted, directed) flags over both mappings."""
    roles = role_mapping.select("name_id", "movie_id", F.lit(1).alias("acted"), F.lit(0).alias("directed"))
    directs = director_mapping.select("name_id", "movie_id", F.lit(0).alias("acted"), F.lit(1).alias("directed"))
    return roles.unionByName(directs).groupBy("name_id", "movie_id").agg(
        F.max("acted").alias("acted"), F.max("directed").alias("directed")
    )


def _smallest_name(person: DataFrame) -> DataFrame:
    return person.groupBy("name_id").agg(F.min("name").alias("name"))


def prolific_people(role_mapping: DataFrame, director_mapping: DataFrame, person: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` people credited on the most distinct movies, acting or directing."""
    per = _credits(role_mapping, director_mapping).groupBy("name_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.sum("acted").cast("bigint").alias("acted_movies"),
        F.sum("directed").cast("bigint").alias("directed_movies"),
    )
    best = top_k(per, [F.col("movies").desc(), F.col("name_id").asc()], k)
    return best.join(_smallest_name(person), "name_id", "left").select(
        "name_id", "name", "movies", "acted_movies", "directed_movies"
    ).orderBy(F.col("movies").desc(), F.col("name_id").asc())


def cast_size_distribution(role_mapping: DataFrame) -> DataFrame:
    """Movies per cast size (distinct credited people), and how many credit the placeholder."""
    per_movie = role_mapping.select("movie_id", "name_id").distinct().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cast_size"),
        F.max(F.when(F.col("name_id") == PLACEHOLDER, 1).otherwise(0)).alias("_ph"),
    )
    return per_movie.groupBy(F.col("cast_size").cast("bigint").alias("cast_size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"), F.sum("_ph").cast("bigint").alias("placeholder_movies")
    )


def director_genre_share(director_mapping: DataFrame, genre: DataFrame) -> DataFrame:
    """For each director, movies and share of their genre-carrying movies per genre."""
    d = director_mapping.select("name_id", "movie_id").distinct()
    j = d.join(_genre_pairs(genre), "movie_id")
    per = j.groupBy("name_id", "genre").agg(F.count(F.lit(1)).cast("bigint").alias("movies"))
    directed = j.select("name_id", "movie_id").distinct().groupBy("name_id").agg(F.count(F.lit(1)).alias("directed"))
    return per.join(directed, "name_id").select(
        "name_id", "genre", "movies", (F.col("movies") / F.col("directed")).cast("double").alias("share")
    )


def director_actor_overlap(director_mapping: DataFrame, role_mapping: DataFrame) -> DataFrame:
    """Per directed movie: its distinct directors and how many of them act anywhere."""
    d = director_mapping.select("movie_id", "name_id").distinct()
    actors = role_mapping.select("name_id").distinct().withColumn("_acts", F.lit(1))
    j = d.join(actors, "name_id", "left")
    return j.groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("directors"),
        F.count("_acts").cast("bigint").alias("acting_directors"),
    )


def director_age_at_release(director_mapping: DataFrame, person: DataFrame, movie: DataFrame) -> DataFrame:
    """Each director's year-only age when each of their movies came out, with the age band."""
    d = director_mapping.select("name_id", "movie_id").distinct()
    p = person.where(F.col("date_of_birth").isNotNull()).select("name_id", "date_of_birth").distinct()
    m = movie.where(F.col("date_published").isNotNull()).select("movie_id", "date_published").distinct()
    j = d.join(p, "name_id").join(m, "movie_id")
    ages = j.select(
        "name_id", "movie_id",
        (F.year("date_published") - F.year("date_of_birth")).cast("int").alias("age_years"),
    ).distinct()
    return ages.select(
        "name_id", "movie_id", "age_years",
        band(F.col("age_years"), AGE_BANDS).alias("age_category"),
    )


def known_for_movies_explode(person: DataFrame, movie: DataFrame) -> DataFrame:
    """(person, movie) pairs from the known-for lists, flagging ids with no movie row."""
    pairs = person.where(F.col("known_for_movies").isNotNull()).select(
        "name_id", F.explode(split_list(F.col("known_for_movies"))).alias("movie_id")
    ).distinct()
    ids = movie.select("movie_id").distinct().withColumn("known", F.lit(True))
    return pairs.join(ids, "movie_id", "left").select(
        "name_id", "movie_id", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def people_by_age_distinct(person: DataFrame, role_mapping: DataFrame, as_of: str | None = None) -> DataFrame:
    """Distinct credited people per age band."""
    credited = person.join(role_mapping.select("name_id").distinct(), "name_id", "left_semi")
    as_of_col = None if as_of is None else F.to_date(F.lit(as_of))
    banded = credited.select("name_id", age_category("date_of_birth", as_of_col).alias("age_category")).distinct()
    agg = banded.groupBy("age_category").agg(F.count(F.lit(1)).cast("bigint").alias("people"))
    return agg.orderBy(F.col("people").desc(), F.col("age_category").asc())


def top_directors_distinct(director_mapping: DataFrame, person: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Top directors (kept apart by id) by exact mean rating over their distinct rated movies."""
    d = director_mapping.select("movie_id", "name_id").distinct()
    r = ratings.select("movie_id", "avg_rating").distinct()
    j = d.join(r, "movie_id")
    agg = j.groupBy("name_id").agg(
        exact_mean_2(F.col("avg_rating"), 1, 5).alias("avg_rating"),
        F.countDistinct("movie_id").cast("bigint").alias("movie_count"),
    )
    order = [F.col("avg_rating").desc_nulls_last(), F.col("movie_count").desc(), F.col("name_id").asc()]
    best = top_k(agg, order, k)
    return best.join(_smallest_name(person), "name_id", "left").select(
        "name_id", F.col("name").alias("director_name"), "avg_rating", "movie_count"
    ).orderBy(*order)


def daily_vote_summaries(snapshots: DataFrame) -> DataFrame:
    """One small summary of the vote counts per UTC day of arrival, each snapshot counted once."""
    return summarise(snapshots.dropDuplicates(["snapshot_id"]), F.col("ingested_at").cast("date"), "day", "total_votes")


def rolling_vote_quartiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Vote quartiles of the last ``days`` days for every day with a summary, from the summaries alone."""
    reached = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "n", "sketch")
    known = reached.join(summaries.select("day"), "day", "left_semi")
    return merged_quantiles(known, "day", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).withColumnRenamed("n", "snapshots")
