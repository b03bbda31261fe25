"""Publishing tables into a namespace, adding loads to them, and reading them back.

A namespace is a catalog database whose tables are Parquet folders below
``<root>/<namespace>.db/``.  Publishing replaces a table whole: each run writes a
new version folder, readers take the newest finished one, and the catalog entry
is pointed at it.  So a run that is stopped leaves the earlier table as it was, and
queries that still read it go on.  Earlier versions stay until someone clears them.

``replace`` handles a table whose new contents are computed from its old
contents (a merge).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstar.session import path_exists, warehouse_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def table_path(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> str:
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/{_check(namespace)}.db/{_check(name)}"


def ensure_namespace(spark: SparkSession, namespace: str, root: str | None = None) -> None:
    base = (root or warehouse_root(spark)).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check(namespace)} LOCATION '{base}/{namespace}.db'")


def _register(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
    spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet LOCATION '{path}'")


def publish(df: DataFrame, namespace: str, name: str, root: str | None = None,
            partitions: int | None = None) -> DataFrame:
    """Write ``df`` as table ``namespace.name``, replacing an earlier version; return a reader."""
    out = df.coalesce(partitions) if partitions else df
    return replace(lambda _: out, df.sparkSession, namespace, name, root)


def retire(spark: SparkSession, namespace: str, names: list[str]) -> None:
    """Drop tables from the catalog, missing ones too; their files stay for whoever still reads them."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {_check(namespace)}.{_check(name)}")


def read_published(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> DataFrame:
    """Read a published table, or all parts of an appended one (by folder, so it works from any session)."""
    current = read_current(spark, namespace, name, root)
    return spark.read.parquet(table_path(spark, namespace, name, root)) if current is None else current


def version_folders(spark: SparkSession, path: str) -> list[str]:
    """Finished version folders of a versioned table, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    return [f"{path}/{n}" for n in names if n.startswith("v=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]


def read_current(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> DataFrame | None:
    """The newest finished version of a versioned table, or ``None`` if it has none."""
    versions = version_folders(spark, table_path(spark, namespace, name, root))
    return spark.read.parquet(versions[-1]) if versions else None


def replace(df_builder, spark: SparkSession, namespace: str, name: str, root: str | None = None) -> DataFrame:
    """Replace a versioned table with ``df_builder(current)``, where ``current`` reads the table.

    ``df_builder`` receives the newest finished version (or ``None``) and
    returns the new contents, which are written to a new version folder
    ``v=<number>-<id>``, numbered one above the newest.  Readers take the newest folder holding ``_SUCCESS``,
    so a run stopped mid-write leaves the previous version current, and
    nothing is ever overwritten in place.
    """
    ensure_namespace(spark, namespace, root)
    path = table_path(spark, namespace, name, root)
    versions = version_folders(spark, path)
    current = spark.read.parquet(versions[-1]) if versions else None
    number = int(versions[-1].rsplit("v=", 1)[1].split("-")[0]) + 1 if versions else 1
    version = f"{path}/v={number:014d}-{uuid.uuid4().hex[:8]}"
    df_builder(current).write.mode("errorifexists").parquet(version)
    _register(spark, namespace, name, version)
    return spark.read.parquet(version)


def append(df: DataFrame, namespace: str, name: str, load_id: str) -> tuple[DataFrame, str]:
    """Add ``df`` to table ``namespace.name`` as the part ``load_id``; return a reader of that part and its folder.

    ``read_published`` reads all parts, with their ``load_id``.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    part = f"{table_path(spark, namespace, name)}/load_id={_check(load_id)}"
    df.write.mode("errorifexists").parquet(part)
    return spark.read.schema(df.schema).parquet(part), part
