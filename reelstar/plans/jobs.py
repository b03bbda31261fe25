"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every function here reads the tables it needs from ``tables_dir``
(``<tables_dir>/<table>.parquet``), runs one job of the catalogue and returns
its result as a DataFrame.  Jobs whose purpose is to store a table write it
into the ``film_star`` namespace below the session's warehouse folder and
return a reader of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators import audit, profile
from reelstar.plans import audience, catalog, changes, dashboard, etl, exports, models, network, star
from reelstar.plans.loads import load_lines, new_load_id
from reelstar.sources import landing
from reelstar.sources.tables import read_staging, read_table
from reelstar.session import run_folder, small_tasks
from reelstar.streaming import chunk_stream, feeds
from reelstar.sources.warehouse import append, ensure_namespace, publish, replace, table_path

NAMESPACE = "film_star"
LOAD_NAMESPACE = "film_staging"
REPORT_DATE = "2027-01-01"  # when ages are taken in jobs whose results are compared between runs


def _star(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> dict[str, DataFrame]:
    s = read_staging(spark, tables_dir)
    return star.build_star(s.movie, s.person, s.ratings, s.director_mapping, s.genre, s.role_mapping, as_of)


# ---- star tables -------------------------------------------------------------------------

def dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the movie dimension."""
    s = read_staging(spark, tables_dir)
    return publish(star.dim_movie(s.movie, s.genre), NAMESPACE, "dim_movie")


def dim_person(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Build and publish the person dimension, age bands as of ``as_of`` (default today)."""
    s = read_staging(spark, tables_dir)
    return publish(star.dim_person(s.person, s.role_mapping, s.director_mapping, as_of), NAMESPACE, "dim_person")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the date dimension of all publication dates."""
    return publish(star.dim_date(read_table(spark, tables_dir, "movie")), NAMESPACE, "dim_date")


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the time dimension, one row per movie row."""
    return publish(star.dim_time(read_table(spark, tables_dir, "movie")), NAMESPACE, "dim_time")


def fact_movie(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Build the dimensions, then build and publish the fact table."""
    t = _star(spark, tables_dir, as_of)
    return publish(t["fact_movie"], NAMESPACE, "fact_movie")


# ---- dashboard ---------------------------------------------------------------------------

def top_production_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staging(spark, tables_dir)
    return dashboard.top_production_companies(star.dim_movie(s.movie, s.genre))


def people_by_age(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    s = read_staging(spark, tables_dir)
    return dashboard.people_by_age(star.dim_person(s.person, s.role_mapping, s.director_mapping, as_of))


def movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staging(spark, tables_dir)
    return dashboard.movies_per_year(star.dim_movie(s.movie, s.genre), star.dim_date(s.movie))


def _weighted_fact(spark: SparkSession, tables_dir: str, as_of: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact with its same-day rows counted instead of generated, ``dim_movie`` and ``dim_person``."""
    s = read_staging(spark, tables_dir)
    movies, people = star.dim_movie(s.movie, s.genre), star.dim_person(s.person, s.role_mapping, s.director_mapping, as_of)
    return star.weighted_fact(s.ratings, movies, people, s.movie), movies, people


def genre_income_vs_rating(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    fact, movies, _ = _weighted_fact(spark, tables_dir, as_of)
    return dashboard.genre_income_vs_rating(fact, movies)


def top_directors(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    fact, _, people = _weighted_fact(spark, tables_dir, as_of)
    return dashboard.top_directors(fact, people)


def longest_movies(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    fact, movies, _ = _weighted_fact(spark, tables_dir, as_of)
    return dashboard.longest_movies(movies, fact)


# ---- delivered files ---------------------------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def _load(spark: SparkSession, tables_dir: str, kind: str, null_tokens: tuple[str, ...] | None = None) -> DataFrame:
    """Load the delivered files of one kind into staging and quarantine; the rows that were added."""
    lines = _landing(spark, tables_dir).where(F.col("file_name").startswith(f"{kind}/"))
    return load_lines(lines, LOAD_NAMESPACE, (kind,), null_tokens).rows[kind]


def load_movie_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "movie")


def load_movie_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered movie files where the texts ``NULL`` and ``null`` also stand for missing values."""
    return _load(spark, tables_dir, "movie", ("\\N", "NULL", "null"))


def load_names_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "names")


def load_ratings_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "ratings")


def load_director_mapping_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "director_mapping")


def load_genre_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "genre")


def load_role_mapping_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "role_mapping")


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every delivered line that does not load in the quarantine."""
    return append(landing.rejects(_landing(spark, tables_dir)), LOAD_NAMESPACE, "quarantine", new_load_id())[0]


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report of the delivered files."""
    return append(landing.file_report(_landing(spark, tables_dir)), LOAD_NAMESPACE, "load_report", new_load_id())[0]


def chunked_delivery_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a delivery that arrived in chunks; every record with its fields, or the reason why it was rejected."""
    root = run_folder(spark, "chunked-delivery")
    chunk_stream.ingest_chunks(spark, f"{tables_dir.rstrip('/')}/delivery_chunks.parquet", f"{root}/out", f"{root}/checkpoint")
    return chunk_stream.ingested_records(spark, f"{root}/out")


# ---- audits ------------------------------------------------------------------------------

def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.primary_key_audit(read_staging(spark, tables_dir).tables())


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.foreign_key_audit(read_staging(spark, tables_dir).tables())


def staging_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.staging_constraint_audit(read_staging(spark, tables_dir).tables())


def ratings_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.ratings_range_audit(read_table(spark, tables_dir, "ratings"))


# ---- catalogue analytics -----------------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    s = read_staging(spark, tables_dir).tables()
    return [s[n] for n in names]


def year_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.year_date_mismatch(*_t(spark, tables_dir, "movie"))


def person_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.person_name_collisions(*_t(spark, tables_dir, "person"))


def movie_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.movie_band_distribution(*_t(spark, tables_dir, "movie"))


def rating_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.rating_band_distribution(*_t(spark, tables_dir, "ratings"))


def releases_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.releases_by_month(*_t(spark, tables_dir, "movie"))


def language_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.language_breakdown(*_t(spark, tables_dir, "movie"))


def movies_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.movies_per_country(*_t(spark, tables_dir, "movie"))


def company_year_income_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.company_year_income_rollup(*_t(spark, tables_dir, "movie"))


def company_top_grossers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.company_top_grossers(*_t(spark, tables_dir, "movie"))


def top_production_companies_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.top_production_companies_distinct(*_t(spark, tables_dir, "movie"))


def movies_per_year_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.movies_per_year_distinct(*_t(spark, tables_dir, "movie", "genre"))


def duration_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.duration_rating_correlation(*_t(spark, tables_dir, "movie", "ratings"))


def approx_vote_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.year_vote_quantiles(*_t(spark, tables_dir, "movie", "ratings"))


def approx_heavy_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.heavy_companies(*_t(spark, tables_dir, "movie"))


def genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.genre_pair_cooccurrence(*_t(spark, tables_dir, "genre"))


def vote_weighted_genre_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.vote_weighted_genre_rating(*_t(spark, tables_dir, "genre", "ratings"))


def genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.genre_year_trend(*_t(spark, tables_dir, "genre", "movie"))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.top_movies_per_genre(*_t(spark, tables_dir, "genre", "ratings"))


def genre_income_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.genre_income_rating_correlation(*_t(spark, tables_dir, "genre", "movie", "ratings"))


def approx_distinct_people_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.people_per_genre_estimate(*_t(spark, tables_dir, "genre", "role_mapping", "director_mapping"))


def prolific_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.prolific_people(*_t(spark, tables_dir, "role_mapping", "director_mapping", "person"))


def cast_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.cast_size_distribution(*_t(spark, tables_dir, "role_mapping"))


def director_genre_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.director_genre_share(*_t(spark, tables_dir, "director_mapping", "genre"))


def director_actor_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.director_actor_overlap(*_t(spark, tables_dir, "director_mapping", "role_mapping"))


def director_age_at_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.director_age_at_release(*_t(spark, tables_dir, "director_mapping", "person", "movie"))


def known_for_movies_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.known_for_movies_explode(*_t(spark, tables_dir, "person", "movie"))


def people_by_age_distinct(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    person, role = _t(spark, tables_dir, "person", "role_mapping")
    return catalog.people_by_age_distinct(person, role, as_of)


def top_directors_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.top_directors_distinct(*_t(spark, tables_dir, "director_mapping", "person", "ratings"))


# ---- dimension builders on other tables ---------------------------------------------------

def calendar_dimension_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over the calendar dates of event timestamps."""
    events = read_table(spark, tables_dir, "events")
    return star.date_dimension(events.select(F.to_date("ts").alias("d")), "d")


def clock_dimension_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension over event timestamps, each stored as its hour."""
    events = read_table(spark, tables_dir, "events")
    return star.time_dimension(events, "ts", truncate=True)


def releases_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staging(spark, tables_dir)
    return star.releases_by_weekday(star.dim_movie(s.movie, s.genre), star.dim_date(s.movie))


def fact_row_multiplicity(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    s = read_staging(spark, tables_dir)
    return star.fact_row_multiplicity(
        s.ratings, star.dim_movie(s.movie, s.genre),
        star.dim_person(s.person, s.role_mapping, s.director_mapping, as_of), star.dim_time(s.movie),
    )


def movie_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue as one nested document per movie, replacing the earlier export."""
    return publish(exports.movie_documents(read_staging(spark, tables_dir)), "film_export", "movie_documents")


# ---- networks and clean-up ---------------------------------------------------------------

def collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.collaboration_components(*_t(spark, tables_dir, "role_mapping", "director_mapping"))


def degrees_from_person(spark: SparkSession, tables_dir: str, source: str = network.PLACEHOLDER) -> DataFrame:
    role, director = _t(spark, tables_dir, "role_mapping", "director_mapping")
    return network.degrees_from_person(role, director, source)


def person_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.person_pagerank(*_t(spark, tables_dir, "role_mapping", "director_mapping"))


def person_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.person_duplicate_clusters(*_t(spark, tables_dir, "person"))


def merged_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store which person ids are merged into which, then every credit under its surviving id."""
    person, role, director = _t(spark, tables_dir, "person", "role_mapping", "director_mapping")
    survivors = publish(network.surviving_ids(person), MERGED_NAMESPACE, "merged_ids")
    with small_tasks(role, director):
        return publish(network.merged_credits(role, director, survivors), MERGED_NAMESPACE, "credits")


def genre_label_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.genre_label_normalization(*_t(spark, tables_dir, "genre"))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.similar_titles(*_t(spark, tables_dir, "movie"))


# ---- merges and history ------------------------------------------------------------------

HISTORY_NAMESPACE = "film_history"
MERGED_NAMESPACE = "film_merged"
AS_OF_TIME = "2026-01-01 00:00:00"


def movie_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered movie rows into ``movie`` and make the result the current merged table."""
    merged = changes.movie_upsert(read_table(spark, tables_dir, "movie"), _landing(spark, tables_dir))
    return replace(lambda _: merged, spark, MERGED_NAMESPACE, "movie")


def person_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered names rows into ``person`` and make the result the current merged table."""
    merged = changes.person_upsert(read_table(spark, tables_dir, "person"), _landing(spark, tables_dir))
    return replace(lambda _: merged, spark, MERGED_NAMESPACE, "person")


def movie_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    movie, revisions = read_table(spark, tables_dir, "movie"), read_table(spark, tables_dir, "movie_revisions")
    return publish(changes.movie_scd2_history(movie, revisions), HISTORY_NAMESPACE, "movie_history")


def movie_as_of(spark: SparkSession, tables_dir: str, at: str = AS_OF_TIME) -> DataFrame:
    movie, revisions = read_table(spark, tables_dir, "movie"), read_table(spark, tables_dir, "movie_revisions")
    return changes.movie_as_of(changes.movie_scd2_history(movie, revisions), at)


def person_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    person = read_table(spark, tables_dir, "person")
    return publish(changes.person_scd2_history(person, _landing(spark, tables_dir)), HISTORY_NAMESPACE, "person_history")


def fact_movie_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both histories, then the fact table over their versions."""
    movies, people = movie_scd2_history(spark, tables_dir), person_scd2_history(spark, tables_dir)
    snapshots, pairs = (read_table(spark, tables_dir, name) for name in ("rating_snapshots", "director_mapping"))
    return publish(changes.fact_movie_history(snapshots, pairs, movies, people), HISTORY_NAMESPACE, "fact_movie_history")


# ---- whole jobs --------------------------------------------------------------------------

def etl_full_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Delivered files to the published star in namespace ``film_dw``."""
    return etl.refresh_from_lines(_landing(spark, tables_dir), "film_dw", as_of)


def star_schema_build(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Staging tables of a folder to the published star in namespace ``film_star``."""
    return etl.build_star_schema(spark, read_staging(spark, tables_dir), NAMESPACE, as_of)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Star build plus the six stored dashboard reports in namespace ``film_dashboard``."""
    return etl.refresh_dashboard(spark, read_staging(spark, tables_dir), "film_dashboard", as_of)


def dashboard_refresh_rows(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Refresh the dashboard, then read back every row of the stored reports."""
    dashboard_refresh(spark, tables_dir, as_of)
    return etl.stored_report_rows(spark, "film_dashboard")


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the valid rows of a delivery with the stored tables, column by column, before merging it."""
    delivered = etl.delivered_staging(_landing(spark, tables_dir))
    return profile.column_profile(read_staging(spark, tables_dir).tables(), delivered.tables())


def star_incremental_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Merge the delivery into staging and refresh the star in namespace ``film_star_current``."""
    return etl.refresh_star_after_delivery(
        spark, read_staging(spark, tables_dir), _landing(spark, tables_dir), "film_star_current", as_of
    )


def star_incremental_changes(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Which star rows the delivery adds, removes or changes."""
    before = read_staging(spark, tables_dir)
    after = etl.publish_staging(etl.merged_staging(before, _landing(spark, tables_dir)), "film_changes_staging")
    return etl.star_changes(*(etl.publish_compact_star(s, f"film_changes_{name}", as_of) for s, name in ((before, "before"), (after, "after"))))


# ---- models ------------------------------------------------------------------------------

MODEL_NAMESPACE = "film_models"


def rating_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the rating model, store it, and score every movie."""
    movie, genre, ratings = _t(spark, tables_dir, "movie", "genre", "ratings")
    ensure_namespace(spark, MODEL_NAMESPACE)
    path = table_path(spark, MODEL_NAMESPACE, "rating_predictor")
    return publish(models.rating_predictor(movie, genre, ratings, path), MODEL_NAMESPACE, "rating_predictions")


def income_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the income model, store it, and estimate missing and holdout incomes."""
    movie, genre, ratings = _t(spark, tables_dir, "movie", "genre", "ratings")
    ensure_namespace(spark, MODEL_NAMESPACE)
    path = table_path(spark, MODEL_NAMESPACE, "income_model")
    return publish(models.income_imputation(movie, genre, ratings, path), MODEL_NAMESPACE, "income_estimates")


# ---- audience ----------------------------------------------------------------------------

HOLDOUT_START = "2026-12-01 00:00:00"


def audience_by_age_group(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    return audience.audience_by_age_group(read_table(spark, tables_dir, "viewings"), read_table(spark, tables_dir, "viewers"), as_of)


def movie_recommendations(spark: SparkSession, tables_dir: str, before: str = HOLDOUT_START) -> DataFrame:
    """Learn tastes from viewings before a time, store them, and store ten further films for every viewer."""
    viewings, genre = (read_table(spark, tables_dir, name) for name in ("viewings", "genre"))
    history = audience.watched_before(viewings, before)
    tastes, charts = audience.fit_tastes(history, genre)
    tastes, charts = publish(tastes, MODEL_NAMESPACE, "viewer_tastes"), publish(charts, MODEL_NAMESPACE, "genre_charts")
    return publish(audience.recommend(history, tastes, charts), MODEL_NAMESPACE, "recommendations")


# ---- rating snapshot feed (streaming) ----------------------------------------------------

def _feed(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/rating_snapshots.parquet"


def rating_snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.replay_dedup(spark, _feed(tables_dir))


def rating_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.replay_latest_ratings(spark, _feed(tables_dir), read_table(spark, tables_dir, "ratings"))


def rolling_vote_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary per day of the feed, then answer the window of every day from them."""
    summaries = catalog.daily_vote_summaries(read_table(spark, tables_dir, "rating_snapshots"))
    return catalog.rolling_vote_quartiles(publish(summaries, "film_summaries", "daily_votes"))


def daily_vote_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.replay_daily_votes(spark, _feed(tables_dir))


def late_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.replay_late_arrivals(spark, _feed(tables_dir))


def weekly_vote_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.replay_weekly_charts(spark, _feed(tables_dir))


def hourly_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.replay_hourly(spark, _feed(tables_dir))
