"""Loading headerless ``;``-separated files from a landing folder into typed staging tables.

Files are cut into records (see :mod:`reelstar.sources.records`), so large files are read in parallel and
quoted fields may hold line breaks, and parsed with the same rules as delivered lines (see
:mod:`reelstar.sources.landing`): ``"`` quoting with ``""`` for a quote,
``\\N`` or an unquoted empty field for NULL, the texts ``NULL`` and ``null``
kept as text, declared types, NOT NULL rules and length limits.

``on_error="fail"`` makes one bad record fail the load before anything is
written, as a strict warehouse load does; ``"quarantine"`` loads the good
records and returns the bad ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelstar.sources import landing
from reelstar.sources.records import chunk_records, file_chunks
from reelstar.sources.tables import BY_KIND, STAGING, Staging

# The delivered file of each staging table, relative to the landing folder.
FILE_NAMES = {
    "movie": "moviee.csv",
    "names": "namess.csv",
    "ratings": "ratingss.csv",
    "director_mapping": "director_mappingg.csv",
    "genre": "genree.csv",
    "role_mapping": "role_mappingg.csv",
}


class LoadError(ValueError):
    """A strict load met lines that break the file's rules."""


def read_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Records of delivered files of one kind, as lines ``(file_name, line_no, line, arrived_at)`` numbered from 1."""
    return chunk_records(file_chunks(spark, path, kind))


def delivered_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The records of all six files of a landing folder."""
    frames = [read_records(spark, f"{landing_dir.rstrip('/')}/{FILE_NAMES[s.kind]}", s.kind) for s in STAGING]
    return reduce(DataFrame.unionByName, frames)


def load_file(spark: SparkSession, path: str, kind: str, on_error: str = "fail",
              null_tokens: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one delivered file (table column order) and its rejected records.

    ``null_tokens`` replace ``\\N`` as the texts that stand for NULL in this load.
    """
    judged = landing.judge_distinct(read_records(spark, path, kind), null_tokens)
    rejected = landing.rejected_lines(judged)
    if on_error == "fail":
        bad = rejected.limit(5).collect()
        if bad:
            raise LoadError(f"{path}: " + "; ".join(f"record {r.line_no}: {r.reason}" for r in bad))
    rows = landing.typed_rows(judged, kind).select(*BY_KIND[kind].column_names)
    return rows, rejected


def load_landing_folder(spark: SparkSession, landing_dir: str, on_error: str = "fail") -> tuple[Staging, DataFrame]:
    """The six staging tables from a landing folder, and all rejected lines."""
    frames, rejects = {}, None
    for spec in STAGING:
        rows, bad = load_file(spark, f"{landing_dir.rstrip('/')}/{FILE_NAMES[spec.kind]}", spec.kind, on_error)
        frames[spec.name] = rows.select(*BY_KIND[spec.kind].column_names)
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return Staging(**frames), rejects
