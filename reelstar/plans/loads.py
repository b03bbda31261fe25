"""Loading a delivery: typed rows to the staging tables, bad lines to quarantine, and a report per file.

Every load adds its own part to each table, so loads never overwrite one another and a load that stopped
half-way can simply be run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import remove_made, run_folder
from reelstar.sources import landing
from reelstar.sources.tables import BY_KIND, STAGING, Staging
from reelstar.sources.warehouse import append


@dataclass(frozen=True)
class Load:
    """Readers of what one load stored, and the folders of its staging rows."""

    rows: dict[str, DataFrame]  # by kind, with file_name and line_no
    quarantine: DataFrame
    report: DataFrame
    staging_folders: tuple[str, ...]

    def staging(self) -> Staging:
        """The loaded rows as the six staging tables."""
        return Staging(**{s.name: self.rows[s.kind].select(*s.column_names) for s in STAGING})

    def retire(self) -> None:
        """Delete the staging rows of this load; quarantine and report stay."""
        for folder in self.staging_folders:
            remove_made(self.report.sparkSession, folder)


def new_load_id() -> str:
    return f"load_{uuid.uuid4().hex}"


def load_lines(landing_lines: DataFrame, namespace: str, kinds: tuple[str, ...] = landing.KINDS,
               null_tokens: tuple[str, ...] | None = None) -> Load:
    """Judge delivered lines once, then store their valid rows, rejected lines and file report.

    The judged lines are stored by outcome first, so each staging table is written from its own lines only.
    """
    spark, load_id = landing_lines.sparkSession, new_load_id()
    folder = run_folder(spark, "judged")
    outcome = F.when(F.col("reason").isNull(), F.col("kind")).otherwise("rejected").alias("outcome")
    lines = landing.judge_lines(landing_lines, null_tokens).select("*", outcome)
    lines.write.partitionBy("outcome").parquet(folder)
    judged = spark.read.schema(lines.schema).parquet(folder)
    rows, folders = {}, []
    for kind in kinds:
        valid = landing.typed_rows(judged.where(F.col("outcome") == kind), kind)
        rows[kind], part = append(valid, namespace, BY_KIND[kind].name, load_id)
        folders.append(part)
    bad, _ = append(landing.rejected_lines(judged.where(F.col("outcome") == "rejected")), namespace, "quarantine", load_id)
    report, _ = append(landing.judged_report(judged), namespace, "load_report", load_id)
    remove_made(spark, folder)
    return Load(rows, bad, report, tuple(folders))
