"""Watermarks and late rows on tables.

A bounded-out-of-orderness watermark trails the largest event time seen so
far by a fixed delay.  A row is late when its window has ended at or before
the watermark in force when it arrives.  On a table this is an ordered
prefix maximum over the whole input, computed with :func:`bucketed_scan`:
each range of arrival order is scanned in its own task and a per-range
maximum (one row per range) supplies the carry-in, so no single task sees
all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import floor_ms
from tidepool.operators.scan import bucketed_scan


def trace_watermark(df: DataFrame, order: Sequence[str | Column], bucket: Column,
                    event_ms: str, delay_ms: int, window_ms: int,
                    frame: str = "before", earlier_ms: int | None = None) -> DataFrame:
    """Add ``watermark_ms``, ``window_start_ms``, ``window_end_ms`` and ``late``.

    ``watermark_ms`` is the largest ``event_ms`` among rows strictly earlier in
    ``order`` minus ``delay_ms`` (null for the first row).  ``late`` is true
    when the row's epoch-aligned window of ``window_ms`` ends at or before it.
    ``bucket`` must not decrease along ``order``; use ``range_before`` as
    ``frame`` when ``order`` is one integral column whose ties are not earlier.
    ``earlier_ms`` is the largest event time before all of these rows, if any.
    """
    out = bucketed_scan(df, [], order, bucket, F.col(event_ms), "_wm_max", how="max",
                        frame=frame)
    if earlier_ms is not None:
        out = out.withColumn("_wm_max", F.greatest("_wm_max", F.lit(earlier_ms).cast("long")))
    start = floor_ms(F.col(event_ms), window_ms)
    return out.withColumn("watermark_ms", F.try_subtract("_wm_max", F.lit(delay_ms))) \
        .withColumn("window_start_ms", start) \
        .withColumn("window_end_ms", F.try_add(start, F.lit(window_ms))) \
        .withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"),
                                       F.lit(False))) \
        .drop("_wm_max")
