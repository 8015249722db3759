"""Ordered prefix aggregates (running sums, counts and maxima) that do not put a
whole key into one task.

A plain ``sum().over(Window.partitionBy(key).orderBy(seq))`` sends every row of
a key to a single task; one hot key then holds the job.  Here each key is cut
into ranges of its order column (``bucket``), every ``(key, bucket)`` range is
scanned on its own, and a small table of per-range totals, scanned per key,
supplies the carry-in of earlier ranges.  The carry table has one row per
non-empty range, so its size is bounded by the number of ranges, not by rows.

The input is shuffled once by ``(key, bucket)`` for the scan; the range
totals are a second, map-side-combined aggregate of the input, so their
shuffle carries one row per task and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FRAMES = ("rows", "before", "range", "range_before")


def bucketed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, value: Column, output: str, how: str = "sum",
                  frame: str = "rows", distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Add ``output``: the ``how`` (``sum`` or ``max``) of ``value`` over earlier rows of each key.

    * ``keys`` -- grouping columns; they must not be null.
    * ``order`` -- order of rows within a key.
    * ``bucket`` -- a long that never decreases along ``order`` within a key,
      e.g. ``seq div 100000`` or the minute of arrival.  Rows that tie in
      ``order`` must share a bucket.
    * ``frame`` -- ``rows``: this row and all before it; ``before``: strictly
      earlier rows; ``range``: rows whose single ``order`` value is at most this
      one's (ties included); ``range_before``: rows whose integral ``order``
      value is smaller.
    * ``distinct_on`` -- optional columns identifying copies of a row; copies are
      dropped inside the same shuffle.  Copies must agree on keys and bucket.

    The result is null when no row is in the frame (or all values are null).
    """
    if frame not in _FRAMES:
        raise ValueError(f"frame must be one of {_FRAMES}")
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    parts = [*keys, "_scan_bucket"]

    src = df.withColumn("_scan_bucket", bucket.cast("long")).withColumn("_scan_value", value)
    d = src.repartition(*parts)
    if distinct_on:
        d = d.dropDuplicates([*parts, *distinct_on])

    w = Window.partitionBy(*parts).orderBy(*order)
    spec = {
        "rows": w.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "before": w.rowsBetween(Window.unboundedPreceding, -1),
        "range": w.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "range_before": w.rangeBetween(Window.unboundedPreceding, -1),
    }[frame]
    local = d.withColumn("_scan_local", agg("_scan_value").over(spec))

    # Range totals come straight from the input with map-side partial
    # aggregation, so only one small row per task and range is shuffled for
    # them.  Copies only matter to a sum; a max is the same with or without them.
    counted = d if (distinct_on and how == "sum") else src
    totals = counted.groupBy(*parts).agg(agg("_scan_value").alias("_scan_total"))
    earlier = Window.partitionBy(*keys).orderBy("_scan_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(*parts, agg("_scan_total").over(earlier).alias("_scan_carry"))

    out = local.join(carry, parts, "left")
    if how == "sum":
        combined = F.when(F.col("_scan_local").isNull() & F.col("_scan_carry").isNull(), None) \
            .otherwise(F.coalesce("_scan_local", F.lit(0)) + F.coalesce("_scan_carry", F.lit(0)))
    else:
        combined = F.greatest("_scan_local", "_scan_carry")
    return out.withColumn(output, combined).drop(
        "_scan_bucket", "_scan_value", "_scan_local", "_scan_carry")
