"""Session helpers: a local session for development and the shared scratch folder.

On a cluster the session comes from the environment and ``spark.checkpoint.dir``
names a shared, fault-tolerant folder.  Jobs that cut lineage or keep state write
below that folder; they never fall back to a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows of the inputs for each partition that a shuffle starts with, in work of :func:`small_tasks`.
TASK_ROWS = 250_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "reelstar") -> SparkSession:
    """A local session configured like the production one (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.ui.retainedExecutions", "50")
    )
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is missing (a bare local session) a fresh folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="reelstar-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """What runs in this block gives a task a bounded share of the rows, however many ``inputs`` hold.

    Ids and repeated values compress so well that a shuffle partition of Spark's usual 64 MB takes gigabytes once a
    task sorts or groups it.  Only what is written or checkpointed within the block counts.
    """
    conf = inputs[0].sparkSession.conf
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    usual = int(conf.get(first, None) or conf.get("spark.sql.shuffle.partitions"))
    wanted = {
        first: str(max(usual, sum(i.count() for i in inputs) // TASK_ROWS)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    before = {name: conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/reelstar/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run, such as one named by :func:`run_folder`."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, and those above it."""
    files, target = _file_system(spark, path)
    files.mkdirs(target)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``, sorted."""
    files, target = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(target) if entry.isDirectory())


def warehouse_root(spark: SparkSession) -> str:
    """Root for published namespaces: the session's SQL warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
