"""Key and constraint audits that report problems without failing a load.

The source declares primary keys, foreign keys, NOT NULL rules and text
lengths but loads data that breaks them.  These operators turn each rule into
a report: duplicate key values, orphan references, and rule-breaking row
counts.  All are single aggregations, so they scale with the tables and combine
map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.sources.tables import STAGING, TableSpec


def duplicate_keys(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows: ``(table_name, key_value, occurrences)``.

    A composite key is shown as its parts joined by ``|``.
    """
    key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if len(keys) > 1 else F.col(keys[0]).cast("string")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), key_value.alias("key_value"), F.col("occurrences").cast("bigint")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, fk_name: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, and the child rows holding each.

    Values of both tables are counted together, so a task holds one sum per value instead of the sorted sides of a join.
    """
    held = child.where(F.col(column).isNotNull()).select(F.col(column).alias("orphan_value"), F.lit(1).alias("held"))
    known = parent.select(F.col(parent_column).alias("orphan_value"), F.lit(0).alias("held"))
    values = held.unionByName(known).groupBy("orphan_value").agg(F.sum("held").alias("orphan_rows"), F.min("held").alias("least"))
    return values.where("least = 1").select(
        F.lit(fk_name).alias("fk"), "orphan_value", F.col("orphan_rows").cast("bigint")
    )


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking each declared NOT NULL and length rule, in one pass over the table.

    Output: ``(table_name, column_name, rule, rows)`` for rules with at least one breaking row.
    """
    checks = []
    for c in spec.columns:
        if c.required:
            checks.append((c.name, "not_null", F.col(c.name).isNull()))
        if c.max_length is not None:
            checks.append((c.name, "length", F.length(F.col(c.name)) > c.max_length))
    aggs = [F.sum(F.when(cond, 1).otherwise(0)).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)]
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{name}', '{rule}', _{i}" for i, (name, rule, _) in enumerate(checks))
    rows = totals.selectExpr(f"stack({len(checks)}, {stack}) AS (column_name, rule, rows)")
    return rows.where(F.col("rows") > 0).select(
        F.lit(spec.name).alias("table_name"), "column_name", "rule", F.col("rows").cast("bigint")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate key values of every staging table under its declared key."""
    return union_all([duplicate_keys(tables[s.name], list(s.primary_key), s.name) for s in STAGING])


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan values of every declared foreign key, named ``child.column``."""
    frames = []
    for s in STAGING:
        for column, parent, parent_column in s.foreign_keys:
            frames.append(orphans(tables[s.name], column, tables[parent], parent_column, f"{s.name}.{column}"))
    return union_all(frames)


def staging_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL and length violations of every staging table."""
    return union_all([constraint_violations(tables[s.name], s) for s in STAGING])
