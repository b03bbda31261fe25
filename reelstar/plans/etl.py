"""The ETL job: delivered files to staging, staging to the published star, star to the dashboard.

``run_etl`` is the whole refresh.  It reads the delivered files with the
declared schemas, quarantines rejected lines, writes the six staging tables,
builds the four dimensions and the fact from the *written* staging tables,
publishes the five star tables (each replacing its earlier version), and only
after all five writes have finished deletes the staging rows it wrote.  A
rerun, or a run restarted after a stop, publishes identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators.bags import bag_changes, range_changes
from reelstar.operators.topk import numbered
from reelstar.plans import changes, dashboard, refresh, star
from reelstar.plans.loads import load_lines
from reelstar.session import small_tasks
from reelstar.sources import landing
from reelstar.sources.delimited import delivered_records
from reelstar.sources.tables import STAGING, Staging
from reelstar.sources.warehouse import publish, read_published

STAR_TABLES = ("dim_movie", "dim_person", "dim_date", "dim_time", "fact_movie")
REPORTS = (
    "top_production_companies", "people_by_age", "movies_per_year",
    "genre_income_vs_rating", "top_directors", "longest_movies",
)


def _counts(spark: SparkSession, name_col: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, row_count bigint")


def publish_staging(staging: Staging, namespace: str) -> Staging:
    """Write the six staging tables into the namespace and return readers of them."""
    written = {name: publish(df, namespace, name) for name, df in staging.tables().items()}
    return Staging(**written)


def _publish_dimensions(staging: Staging, namespace: str, as_of: str | None) -> dict[str, DataFrame]:
    s = staging
    return {
        "dim_movie": publish(star.dim_movie(s.movie, s.genre), namespace, "dim_movie"),
        "dim_person": publish(star.dim_person(s.person, s.role_mapping, s.director_mapping, as_of), namespace, "dim_person"),
        "dim_date": publish(star.dim_date(s.movie), namespace, "dim_date"),
        "dim_time": publish(star.dim_time(s.movie), namespace, "dim_time"),
    }


def publish_star(staging: Staging, namespace: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """Build and publish the five star tables, each from the published tables before it.

    The dimensions are written first and the fact is built from the written
    dimensions, so the fact's joins read stored, consistent dimension tables.
    """
    out = _publish_dimensions(staging, namespace, as_of)
    fact = star.fact_movie(staging.ratings, out["dim_movie"], out["dim_person"], out["dim_date"], out["dim_time"])
    out["fact_movie"] = publish(fact, namespace, "fact_movie")
    return out


def publish_compact_star(staging: Staging, namespace: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """:func:`publish_star` with ``fact_ranges`` for the fact: one row for all same-day time rows of a directed rating.

    The fact grows with the movies times the movies of a day, its ranges with the movies only.
    """
    out = _publish_dimensions(staging, namespace, as_of)
    rated = star.directed_ratings(staging.ratings, out["dim_movie"], out["dim_person"])
    out["fact_ranges"] = publish(star.fact_ranges(rated, out["dim_date"], out["dim_time"]), namespace, "fact_ranges")
    return out


def star_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return _counts(spark, "table_name", [(name, tables[name].count()) for name in STAR_TABLES])


def run_etl(spark: SparkSession, landing_dir: str, namespace: str, as_of: str | None = None) -> DataFrame:
    """Full refresh from the six files of a landing folder to the published star; returns rows per star table."""
    return refresh_from_lines(delivered_records(spark, landing_dir), namespace, as_of)


def refresh_from_lines(lines: DataFrame, namespace: str, as_of: str | None = None) -> DataFrame:
    """Full refresh from delivered lines ``(file_name, line_no, line, arrived_at)``; returns rows per star table.

    Rejected lines go to ``<namespace>.quarantine`` and a report per file to ``<namespace>.load_report``.
    """
    load = load_lines(lines, namespace)
    tables = publish_star(load.staging(), namespace, as_of)
    load.retire()
    return star_counts(lines.sparkSession, tables)


def build_star_schema(spark: SparkSession, staging: Staging, namespace: str, as_of: str | None = None) -> DataFrame:
    """Publish the star from already loaded staging tables; rows per table.

    The star does not depend on staging afterwards: whoever loaded it can retire it (``warehouse.retire``).
    """
    return star_counts(spark, publish_star(staging, namespace, as_of))


def report_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six dashboard reports over published star tables."""
    dm, dp, dd, fm = tables["dim_movie"], tables["dim_person"], tables["dim_date"], tables["fact_movie"]
    return {
        "top_production_companies": dashboard.top_production_companies(dm),
        "people_by_age": dashboard.people_by_age(dp),
        "movies_per_year": dashboard.movies_per_year(dm, dd),
        "genre_income_vs_rating": dashboard.genre_income_vs_rating(fm, dm),
        "top_directors": dashboard.top_directors(fm, dp),
        "longest_movies": dashboard.longest_movies(dm, fm),
    }


def refresh_dashboard(spark: SparkSession, staging: Staging, namespace: str, as_of: str | None = None) -> DataFrame:
    """Build the star, then store each report, with the ``position`` of its rows, in its own table; rows per report.

    The reports need counts and means only, so they use a fact whose same-day rows are counted, not the stored one.
    """
    tables = publish_star(staging, namespace, as_of)
    fact = star.weighted_fact(staging.ratings, tables["dim_movie"], tables["dim_person"], staging.movie)
    reports = report_frames(tables | {"fact_movie": fact})
    stored = {name: publish(numbered(df), namespace, f"report_{name}", partitions=1) for name, df in reports.items()}
    return _counts(spark, "report_name", [(name, df.count()) for name, df in stored.items()])


def stored_report_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """``report_name``, ``position`` and ``row_values`` (the columns as text) of every row of the stored reports."""
    frames = []
    for name in REPORTS:
        report = read_published(spark, namespace, f"report_{name}")
        values = F.array(*(F.col(c).cast("string") for c in report.columns if c != "position"))
        frames.append(report.select(F.lit(name).alias("report_name"), "position", values.alias("row_values")))
    return reduce(DataFrame.unionByName, frames)


def delivered_staging(landing_lines: DataFrame) -> Staging:
    """The valid rows of a delivery, as staging tables."""
    return Staging(**{s.name: landing.staging_rows(landing_lines, s.kind) for s in STAGING})


def merged_staging(staging: Staging, landing_lines: DataFrame) -> Staging:
    """Staging after a delivery: movie and person merged by id, the mappings and ratings appended."""
    new = delivered_staging(landing_lines)
    return Staging(
        movie=changes.movie_upsert(staging.movie, landing_lines),
        person=changes.person_upsert(staging.person, landing_lines),
        ratings=staging.ratings.unionByName(new.ratings),
        director_mapping=staging.director_mapping.unionByName(new.director_mapping),
        genre=staging.genre.unionByName(new.genre),
        role_mapping=staging.role_mapping.unionByName(new.role_mapping),
    )


def refresh_star_after_delivery(spark: SparkSession, staging: Staging, landing_lines: DataFrame, namespace: str,
                                as_of: str | None = None) -> DataFrame:
    """Store the star of ``staging``, merge a delivery, and refresh the rows that it touches; returns rows per table."""
    with small_tasks(*staging.tables().values()):
        refresh.store_star(staging, namespace)
        merged = publish_staging(merged_staging(staging, landing_lines), f"{namespace}_staging")
        delivered = publish_staging(delivered_staging(landing_lines), f"{namespace}_delivered")
        refresh.refresh_star(merged, delivered, namespace)
    return star_counts(spark, refresh.current_star(spark, namespace, as_of))


#: What a row of each star table is about.
STAR_ENTITIES = {
    "dim_movie": "dim_movie_id", "dim_person": "dim_person_id", "dim_date": "date", "dim_time": "timestamp", "fact_movie": "fact_movie_id",
}


def star_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Star rows whose number of copies differs, their columns as text in table order.

    Applying them to ``before`` gives ``after``.  A row that only got another surrogate id has changed.  Facts given
    as ``fact_ranges`` are compared as such; only rows that differ are generated.
    """
    found = {name: bag_changes(before[name], after[name], entity) for name, entity in STAR_ENTITIES.items() if name in before}
    if "fact_ranges" in before:
        found["fact_movie"] = star.expand_fact(range_changes(before["fact_ranges"], after["fact_ranges"], STAR_ENTITIES["fact_movie"]))
    verdict = ["change", "copies_before", "copies_after"]
    values = lambda rows: F.array(*(F.col(c).cast("string") for c in rows.columns if c not in verdict)).alias("row_values")
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), values(rows), *verdict) for name, rows in found.items()])


def published_star(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Readers of the five published star tables."""
    return {name: read_published(spark, namespace, name) for name in STAR_TABLES}
