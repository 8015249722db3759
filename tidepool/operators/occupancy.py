"""How many intervals hold at the same time, hour by hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import HOUR_MS, floor_ms
from tidepool.operators.scan import bucketed_scan

HOUR_US = HOUR_MS * 1000


def hourly_levels(df: DataFrame, keys: Sequence[str], start_us: Column, end_us: Column) -> DataFrame:
    """Peak and average number of half-open intervals ``[start, end)`` per key and hour.

    Returns ``keys``, ``hour_us``, ``peak``, ``peak_us`` (the earliest moment of the
    hour at which the peak holds) and ``average`` over the hour, for the hours in
    which any interval holds.  An interval that ends when another begins is not
    counted with it.  ``keys`` must not be null; empty intervals don't count.

    Arrivals and departures are added up in time order.  Every hour is scanned on its
    own and takes over the level that the hours before it leave, so a busy key is
    spread over its hours.
    """
    keys = list(keys)
    spans = df.select(*keys, start_us.cast("long").alias("_from"), end_us.cast("long").alias("_to")).where("_from < _to")
    # Whoever stays on into an hour is an event there without a change.
    hours = F.sequence(floor_ms(F.col("_from"), HOUR_US) + HOUR_US, floor_ms(F.col("_to") - 1, HOUR_US), F.lit(HOUR_US))
    stays = F.when(floor_ms(F.col("_from"), HOUR_US) < floor_ms(F.col("_to") - 1, HOUR_US),
                   F.transform(hours, lambda h: F.struct(h.alias("at"), F.lit(0).cast("long").alias("change"))))
    changes = F.array(F.struct(F.col("_from").alias("at"), F.lit(1).cast("long").alias("change")),
                      F.struct(F.col("_to").alias("at"), F.lit(-1).cast("long").alias("change")))
    none = F.array().cast("array<struct<at: bigint, change: bigint>>")
    moments = spans.select(*keys, F.inline(F.concat(changes, F.coalesce(stays, none)))) \
        .groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    hour = floor_ms(F.col("at"), HOUR_US)
    levels = bucketed_scan(moments, keys, ["at"], hour, F.col("change"), "level").withColumn("hour_us", hour)
    following = F.lead("at").over(Window.partitionBy(*keys, "hour_us").orderBy("at"))
    lasting = F.coalesce(following, F.col("hour_us") + HOUR_US) - F.col("at")
    held = levels.withColumn("_time", F.col("level") * lasting)
    return held.groupBy(*keys, "hour_us").agg(
        F.max("level").alias("peak"), F.max_by("at", F.struct("level", -F.col("at"))).alias("peak_us"),
        (F.sum("_time") / F.lit(float(HOUR_US))).alias("average")).where("peak > 0")
