"""Joining events with the version of a row that was in force at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Events and versions of one key that are compared in one go; a key with more is cut into slices of time.
SLICE_ROWS = 10_000


def _hours(time: Column) -> Column:
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def _slices(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """For busy keys: the hours from ``low`` to ``high`` of their events, and how many ``slices`` to cut them into."""
    both = events.select(key, _hours(F.col(at)).alias("hour")).unionByName(versions.select(key, F.lit(None).cast("long").alias("hour")))
    found = both.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("hour").alias("low"), F.max("hour").alias("high"))
    slices = F.least(F.ceil(F.col("n") / SLICE_ROWS), F.col("high") - F.col("low") + 1)
    return found.where((F.col("n") > SLICE_ROWS) & F.col("low").isNotNull()).select(key, "low", "high", slices.cast("long").alias("slices"))


def in_force(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Each event with the columns of the version of its ``key`` that was in force at the time ``at``.

    A version is in force from ``valid_from`` (null: always before) until just before ``valid_to`` (null: for
    good).  Events without such a version drop out.  The events of a busy key are dealt over slices of its
    time, and a version goes to the slices that it reaches into, so neither side of a key lands whole in one task.
    """
    busy = _slices(events, versions, key, at)
    end = F.coalesce(F.col("slices"), F.lit(1)) - 1

    def part(time: str) -> Column:
        place = F.floor((_hours(F.col(time)) - F.col("low")) * F.col("slices") / (F.col("high") - F.col("low") + 1))
        return F.greatest(F.lit(0), F.least(end, F.coalesce(place, F.lit(0))))

    first = F.when(F.col("valid_from").isNull(), 0).otherwise(part("valid_from"))
    last = F.when(F.col("valid_to").isNull(), end).otherwise(part("valid_to"))
    own = events.join(busy, key, "left").withColumn("slice", part(at)).drop("low", "high", "slices")
    reached = versions.join(busy, key, "left").withColumn("slice", F.explode(F.sequence(first, last))).drop("low", "high", "slices")
    joined = own.join(reached, [key, "slice"])
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(at))
    return joined.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))).drop("slice", "valid_from", "valid_to")
