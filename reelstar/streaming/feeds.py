"""Structured Streaming jobs over the rating snapshot feed.

The feed arrives in ingestion order.  Each job is a streaming query whose
stateful part (deduplication, per-key aggregation) is kept by Spark's state
store in the query's checkpoint folder, and whose output is written by
``foreachBatch`` into ``<sink>/batch_id=<n>``.  A micro-batch replayed after a
failure rewrites its own folder, so the sink is exactly-once; a restarted
query resumes from its checkpoint.

Aggregations run in update mode: each batch emits the new state of every key
it touched.  The current table is therefore the row of the latest batch per
key (:func:`latest_state`), which is the final state whatever the batching.
Deduplication keeps every key it has seen, so late and out-of-order
copies are recognised.

Feed timestamps are UTC wall-clock values without zone and are never turned
into local time, so the session time zone does not matter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.operators.history import latest_per_key
from reelstar.session import path_exists, run_folder
from reelstar.sources.parts import PARTS, parts_of, read_parts, write_parts

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("avg_rating", T.DecimalType(3, 1)),
    T.StructField("total_votes", T.LongType()),
    T.StructField("median_rating", T.DecimalType(3, 1)),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Snapshots observed more than this before their ingestion are too late for the hourly windows.
LATE_LIMIT_HOURS = 48


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file source over a folder, or over one file of a folder.

    The file source watches folders; a single file is read as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The snapshot feed at ``path`` (a Parquet file or a folder of files) as a stream."""
    return stream_source(spark, path, SNAPSHOT_SCHEMA, max_files_per_trigger)


def delay_seconds(delay: Column) -> Column:
    """Whole seconds of a day-time interval, rounded down."""
    part = lambda unit: F.extract(F.lit(unit), delay)
    return F.floor(part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("bigint")


def distinct_snapshots(feed: DataFrame) -> DataFrame:
    """The feed with redelivered snapshots dropped.

    Every snapshot id seen stays in state, so a copy is recognised however late or out of order it arrives.
    """
    return feed.dropDuplicates(["snapshot_id"])


def run_stream(df: DataFrame, sink: str, checkpoint: str, mode: str = "update",
               prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run a streaming query over all available input, writing each batch to ``<sink>/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, sink: str, ddl: str) -> DataFrame:
    """Everything written to a sink, or an empty frame of ``ddl`` when nothing was."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], f"{ddl}, batch_id bigint")
    return spark.read.parquet(sink)


def latest_state(log: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (update-mode output is the full new state)."""
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    best = log.groupBy(*key).agg(F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in cols])).alias("_s"))
    return best.select(*key, *[F.col(f"_s.{c}").alias(c) for c in cols])


# ---- jobs --------------------------------------------------------------------------------

def dedup_snapshots(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each snapshot once to the sink."""
    run_stream(distinct_snapshots(feed), sink, checkpoint, mode="append")


def stored_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA.fields)
    return read_log(spark, sink, ddl).select(*SNAPSHOT_COLUMNS)


def run_batches(df: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None]) -> None:
    """Hand all available input to ``merge``, batch by batch; a batch may come again after a stop."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer.trigger(availableNow=True).start().awaitTermination()


RATING_VALUES = ["observed_at", "snapshot_id", "avg_rating", "total_votes", "median_rating"]
STORED_RATINGS = (
    "movie_id string, observed_at timestamp_ntz, snapshot_id bigint, avg_rating decimal(3,1), total_votes bigint, median_rating decimal(3,1)"
)


def track_latest_ratings(feed: DataFrame, ratings: DataFrame, table: str, checkpoint: str) -> None:
    """Merge every batch into the stored ratings table, which begins as ``ratings`` with exact repeats removed.

    A fed movie has the snapshot greatest by (observed_at, snapshot_id), so a batch that comes again changes
    nothing.  Each merge rewrites only the parts of the table that hold its movies.
    """
    spark = feed.sparkSession
    if not path_exists(spark, table):
        unseen = {"observed_at": F.lit(None).cast("timestamp_ntz"), "snapshot_id": F.lit(None).cast("bigint")}
        rows = ratings.withColumns(unseen).select("movie_id", *RATING_VALUES).distinct()
        write_parts(rows, "movie_id", list(range(PARTS)), table)

    def merge(batch: DataFrame, _: int) -> None:
        new = latest_per_key(batch, ["movie_id"], RATING_VALUES[:2], RATING_VALUES)
        touched = parts_of(new, "movie_id")
        stored = read_parts(spark, table, STORED_RATINGS, touched)
        seen = stored.where("observed_at is not null").join(new, "movie_id", "left_semi").unionByName(new)
        latest = latest_per_key(seen, ["movie_id"], RATING_VALUES[:2], RATING_VALUES)
        write_parts(stored.join(new, "movie_id", "left_anti").unionByName(latest), "movie_id", touched, table)

    run_batches(feed, checkpoint, merge)


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The stored ratings table as it is now."""
    return read_parts(spark, table, STORED_RATINGS).select("movie_id", "avg_rating", "total_votes", "median_rating")


def track_daily_votes(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Per movie and UTC observation day: snapshots and the day's last vote count."""
    per_day = distinct_snapshots(feed).groupBy("movie_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max(F.struct("observed_at", "snapshot_id", "total_votes")).alias("_last"),
    ).select("movie_id", "day", "snapshots", F.col("_last.total_votes").alias("votes_end"))
    run_stream(per_day, sink, checkpoint)


def daily_vote_growth(spark: SparkSession, sink: str) -> DataFrame:
    """Votes gained per movie and day, against the movie's previous day with a snapshot."""
    log = read_log(spark, sink, "movie_id string, day date, snapshots bigint, votes_end bigint")
    state = latest_state(log, ["movie_id", "day"])
    w = Window.partitionBy("movie_id").orderBy("day")
    return state.select(
        "movie_id", "day", F.col("snapshots").cast("bigint"), F.col("votes_end").cast("bigint"),
        (F.col("votes_end") - F.lag("votes_end").over(w)).cast("bigint").alias("votes_gained"),
    )


def track_late_arrivals(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Per UTC ingestion day: snapshots, those more than a day late, and the worst delay."""
    d = distinct_snapshots(feed).withColumn("_delay", F.col("ingested_at") - F.col("observed_at"))
    per_day = d.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.when(F.col("_delay") > F.make_dt_interval(days=F.lit(1)), 1).otherwise(0)).alias("late_snapshots"),
        F.max(delay_seconds(F.col("_delay"))).alias("max_delay_seconds"),
    )
    run_stream(per_day, sink, checkpoint)


def late_snapshot_report(spark: SparkSession, sink: str) -> DataFrame:
    log = read_log(spark, sink, "day date, snapshots bigint, late_snapshots bigint, max_delay_seconds bigint")
    state = latest_state(log, ["day"])
    return state.select(
        "day", F.col("snapshots").cast("bigint"), F.col("late_snapshots").cast("bigint"),
        F.col("max_delay_seconds").cast("bigint"),
    )


HOURLY = "window_start timestamp_ntz, movie_id string, snapshots bigint, max_votes bigint"


def track_hourly_windows(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Hourly observation windows of snapshots that arrive at most 48 hours late; others are ignored.

    The feed's latest ingestion time is its clock.  Once it stands 48 hours past a window's end, the window can
    no longer change and is emitted, in the ``closed`` log of that batch only.  If the feed is out of order,
    rows of closed windows still turn up; they are kept aside in the ``late`` log.  What is open goes from batch to batch.
    Windows are kept by movie, so that their movies can be counted whatever comes late.
    """
    spark = feed.sparkSession
    limit = F.make_dt_interval(hours=F.lit(LATE_LIMIT_HOURS))
    on_time = distinct_snapshots(feed.where(F.col("ingested_at") - F.col("observed_at") <= limit))

    def merge(batch: DataFrame, number: int) -> None:
        def log(name: str, batch_id: int = number) -> str:
            return f"{sink}/{name}/batch_id={batch_id}"

        def earlier(name: str, ddl: str) -> DataFrame:
            path = log(name, number - 1)
            return spark.read.schema(ddl).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ddl)

        before = earlier("clock", "clock timestamp_ntz").first()
        batch.agg(F.greatest(F.max("ingested_at"), F.lit(before and before[0]).cast("timestamp_ntz")).alias("clock")).write.mode("overwrite").parquet(log("clock"))
        now = spark.read.parquet(log("clock")).first()[0]
        closed_at = lambda clock: F.coalesce(F.col("window_start") + F.make_dt_interval(hours=F.lit(LATE_LIMIT_HOURS + 1)) <= F.lit(clock).cast("timestamp_ntz"), F.lit(False))
        hour = F.window("observed_at", "1 hour").start
        new = batch.groupBy(hour.alias("window_start"), "movie_id").agg(F.count(F.lit(1)).alias("snapshots"), F.max("total_votes").alias("max_votes"))
        late = closed_at(before and before[0])
        new.where(late).write.mode("overwrite").parquet(log("late"))
        both = earlier("open", HOURLY).unionByName(new.where(~late)).groupBy("window_start", "movie_id").agg(
            F.sum("snapshots").alias("snapshots"), F.max("max_votes").alias("max_votes")
        )
        closing = F.when(closed_at(now), "closed").otherwise("open")
        for name in ("closed", "open"):
            both.where(closing == name).write.mode("overwrite").parquet(log(name))

    run_batches(on_time, checkpoint, merge)


def hourly_snapshot_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Every window so far: the closed ones with what came late, and those still open after the last batch."""
    newest = read_log(spark, f"{sink}/clock", "clock timestamp_ntz").agg(F.max("batch_id")).first()[0]
    closed, late, still_open = (read_log(spark, f"{sink}/{name}", HOURLY) for name in ("closed", "late", "open"))
    rows = reduce(DataFrame.unionByName, [closed, late, still_open.where(F.col("batch_id") == newest)])
    return rows.groupBy("window_start").agg(
        F.sum("snapshots").alias("snapshots"), F.countDistinct("movie_id").alias("movies"), F.max("max_votes").alias("max_votes")
    )


WEEKLY = "movie_id string, week_start date, observed_at timestamp_ntz, snapshot_id bigint, total_votes bigint, votes_gained bigint"
CHART_LENGTH = 10


def track_weekly_charts(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Each week's movies that gained the most votes, corrected whenever a batch changes an earlier week.

    ``weeks`` holds each movie's last snapshot of every week and the votes gained since its week before.  A batch
    rewrites the parts that hold its movies, then charts the weeks in which a gain changed.
    """
    spark, table = feed.sparkSession, f"{sink}/weeks"
    last = ["observed_at", "snapshot_id", "total_votes"]

    def merge(batch: DataFrame, number: int) -> None:
        week = F.trunc(F.col("observed_at").cast("date"), "week").alias("week_start")
        new = latest_per_key(batch.select("movie_id", week, *last), ["movie_id", "week_start"], last[:2], last)
        touched = parts_of(new, "movie_id")
        stored = read_parts(spark, table, WEEKLY, touched)
        both = latest_per_key(stored.drop("votes_gained").unionByName(new), ["movie_id", "week_start"], last[:2], last)
        gained = F.col("total_votes") - F.lag("total_votes").over(Window.partitionBy("movie_id").orderBy("week_start"))
        write_parts(both.withColumn("votes_gained", gained), "movie_id", touched, table)
        own, later = new.select("movie_id", "week_start"), read_parts(spark, table, WEEKLY, touched).select("movie_id", F.col("week_start").alias("later"))
        following = own.join(later, "movie_id").where("later > week_start").groupBy("movie_id", "week_start").agg(F.min("later").alias("week_start_"))
        weeks = own.select("week_start").union(following.select("week_start_")).distinct()  # as many rows as weeks at most
        order = Window.partitionBy("week_start").orderBy(F.desc("votes_gained"), "movie_id")
        ranked = read_parts(spark, table, WEEKLY).where("votes_gained is not null").join(weeks, "week_start", "left_semi")
        chart = ranked.withColumn("position", F.row_number().over(order)).where(F.col("position") <= CHART_LENGTH)
        chart.select("week_start", "position", "movie_id", "votes_gained").write.mode("overwrite").parquet(f"{sink}/charts/batch_id={number}")

    run_batches(feed, checkpoint, merge)


def weekly_vote_chart(spark: SparkSession, sink: str) -> DataFrame:
    """The newest chart of every week, with each movie's position in the chart of the calendar week before."""
    log = read_log(spark, f"{sink}/charts", "week_start date, position int, movie_id string, votes_gained bigint")
    newest = log.groupBy("week_start").agg(F.max("batch_id").alias("batch_id"))
    charts = log.join(newest, ["week_start", "batch_id"]).drop("batch_id")
    before = charts.select(F.date_add("week_start", 7).alias("week_start"), "movie_id", F.col("position").alias("previous_position"))
    return charts.join(before, ["week_start", "movie_id"], "left").select("week_start", "position", "movie_id", "votes_gained", "previous_position")


# ---- runners over a stored feed ----------------------------------------------------------

def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = run_folder(spark, purpose)
    return f"{root}/sink", f"{root}/checkpoint"


def replay_dedup(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "snapshot-dedup")
    dedup_snapshots(read_feed(spark, feed_path, max_files_per_trigger), sink, ckpt)
    return stored_snapshots(spark, sink)


def replay_latest_ratings(spark: SparkSession, feed_path: str, ratings: DataFrame,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    table, ckpt = _folders(spark, "latest-ratings")
    track_latest_ratings(read_feed(spark, feed_path, max_files_per_trigger), ratings, table, ckpt)
    return current_ratings(spark, table)


def replay_weekly_charts(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "weekly-charts")
    track_weekly_charts(read_feed(spark, feed_path, max_files_per_trigger), sink, ckpt)
    return weekly_vote_chart(spark, sink)


def replay_daily_votes(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "daily-votes")
    track_daily_votes(read_feed(spark, feed_path, max_files_per_trigger), sink, ckpt)
    return daily_vote_growth(spark, sink)


def replay_late_arrivals(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "late-arrivals")
    track_late_arrivals(read_feed(spark, feed_path, max_files_per_trigger), sink, ckpt)
    return late_snapshot_report(spark, sink)


def replay_hourly(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "hourly-windows")
    track_hourly_windows(read_feed(spark, feed_path, max_files_per_trigger), sink, ckpt)
    return hourly_snapshot_counts(spark, sink)
