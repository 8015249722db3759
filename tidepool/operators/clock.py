"""What a clock shows next: the first tick at or after given moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import bucketed_scan


def next_ticks(moments: DataFrame, at: Column, ticks: DataFrame, tick: Column,
               range_us: int = 3_600_000_000) -> DataFrame:
    """``at, tick``: each distinct moment and the first tick that is not earlier.

    Both are microseconds.  Moments that no tick follows are left out.  Time is cut into
    ranges of ``range_us`` and scanned backwards, each range in its own task.
    """
    both = moments.select(at.alias("at"), F.lit(True).alias("asked"), F.lit(None).cast("long").alias("tick")) \
        .union(ticks.select(tick, F.lit(False), tick)).where(F.col("at").isNotNull()) \
        .groupBy((-F.col("at")).alias("back")).agg(F.max("asked").alias("asked"), F.max("tick").alias("tick"))
    found = bucketed_scan(both, [], ["back"], F.floor(F.col("back") / range_us), -F.col("tick"), "next", how="max")
    return found.where(F.col("asked") & F.col("next").isNotNull()).select((-F.col("back")).alias("at"), (-F.col("next")).alias("tick"))
