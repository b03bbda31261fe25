"""The six staging tables of the film catalogue and how to read stored tables.

Each :class:`TableSpec` records what the source declares for a staging table:
column types in file order and in table order, NOT NULL columns, text length
limits, the primary key and the foreign keys.  Loads, audits and the star build
all read these specs, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # "string", "bigint", "date" or "decimal(3,1)"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str  # staging table name, as stored
    kind: str  # name of the delivered file kind
    columns: tuple[Column, ...]  # in table order
    file_order: tuple[str, ...]  # column names in the order the file holds them
    primary_key: tuple[str, ...]
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)  # (column, parent, parent column)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _spark_type(c.type), not c.required) for c in self.columns])


def _spark_type(name: str) -> T.DataType:
    if name == "string":
        return T.StringType()
    if name == "bigint":
        return T.LongType()
    if name == "date":
        return T.DateType()
    if name.startswith("decimal"):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    raise ValueError(name)


# Declared types, NOT NULL rules and lengths of the six staging tables.
MOVIE = TableSpec(
    name="movie",
    kind="movie",
    columns=(
        Column("movie_id", "string", True, 20),
        Column("title", "string", True, 256),
        Column("yearr", "bigint", True),
        Column("date_published", "date", True),
        Column("duration", "bigint", True),
        Column("country", "string", False, 256),
        Column("worldwide_gross_income", "bigint"),
        Column("languages", "string", False, 256),
        Column("production_company", "string", False, 256),
    ),
    file_order=("movie_id", "title", "yearr", "date_published", "duration", "country",
                "worldwide_gross_income", "languages", "production_company"),
    primary_key=("movie_id",),
)

PERSON = TableSpec(
    name="person",
    kind="names",
    columns=(
        Column("name_id", "string", True, 20),
        Column("name", "string", True, 48),
        Column("height", "bigint"),
        Column("date_of_birth", "date"),
        Column("known_for_movies", "string"),
    ),
    file_order=("name_id", "name", "height", "date_of_birth", "known_for_movies"),
    primary_key=("name_id",),
)

RATINGS = TableSpec(
    name="ratings",
    kind="ratings",
    columns=(
        Column("movie_id", "string", True, 20),
        Column("avg_rating", "decimal(3,1)", True),
        Column("total_votes", "bigint", True),
        Column("median_rating", "decimal(3,1)", True),
    ),
    file_order=("movie_id", "avg_rating", "total_votes", "median_rating"),
    primary_key=("movie_id",),
)

DIRECTOR_MAPPING = TableSpec(
    name="director_mapping",
    kind="director_mapping",
    columns=(
        Column("movie_id", "string", True, 20),
        Column("name_id", "string", True, 20),
    ),
    file_order=("movie_id", "name_id"),
    primary_key=("movie_id", "name_id"),
    foreign_keys=(("movie_id", "movie", "movie_id"), ("name_id", "person", "name_id")),
)

# The table puts genre first; the delivered file holds movie_id first.
GENRE = TableSpec(
    name="genre",
    kind="genre",
    columns=(
        Column("genre", "string", True, 50),
        Column("movie_id", "string", True, 20),
    ),
    file_order=("movie_id", "genre"),
    primary_key=("genre",),
    foreign_keys=(("movie_id", "movie", "movie_id"),),
)

ROLE_MAPPING = TableSpec(
    name="role_mapping",
    kind="role_mapping",
    columns=(
        Column("movie_id", "string", True, 20),
        Column("name_id", "string", True, 20),
        Column("category", "string", True, 20),
    ),
    file_order=("movie_id", "name_id", "category"),
    primary_key=("movie_id", "name_id"),
    foreign_keys=(("movie_id", "movie", "movie_id"), ("name_id", "person", "name_id")),
)

STAGING: tuple[TableSpec, ...] = (MOVIE, PERSON, RATINGS, DIRECTOR_MAPPING, GENRE, ROLE_MAPPING)
BY_KIND: dict[str, TableSpec] = {s.kind: s for s in STAGING}
BY_NAME: dict[str, TableSpec] = {s.name: s for s in STAGING}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Staging:
    """The six staging tables as DataFrames, in table column order."""

    movie: DataFrame
    person: DataFrame
    ratings: DataFrame
    director_mapping: DataFrame
    genre: DataFrame
    role_mapping: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {s.name: getattr(self, s.name) for s in STAGING}


def read_staging(spark: SparkSession, tables_dir: str) -> Staging:
    """Read the six stored staging tables of a folder."""
    frames = {s.name: read_table(spark, tables_dir, s.name).select(*s.column_names) for s in STAGING}
    return Staging(**frames)
