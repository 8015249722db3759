"""Tumbling windows, epoch aligned, for tables and streams alike.

``F.window`` is used rather than arithmetic so the same code runs on a
streaming DataFrame with a watermark in append mode.  Aggregation is the
ordinary two-phase hash aggregate: partial sums per map task, then one small
shuffle of partial results by ``(key, window)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.render import window_label
from tidepool.functions.time import ts_to_ms


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                       *aggs: Column) -> DataFrame:
    """Aggregate per key and ``[start, start + size)`` window of ``time_col``.

    Returns ``keys``, ``window_start``, ``window_end`` and the aggregates.  Only
    windows holding rows appear.
    """
    win = F.window(F.col(time_col), size)
    out = df.groupBy(*keys, win.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_w")])


def tumbling_sum(df: DataFrame, keys: Sequence[str], time_col: str, value: str,
                 size: str = "5 seconds", output: str = "total") -> DataFrame:
    """64-bit sum of non-null ``value`` per key and window; null values are ignored."""
    rows = df.where(F.col(value).isNotNull())
    return tumbling_aggregate(rows, keys, time_col, size,
                              F.sum(F.col(value).cast("long")).alias(output))


def tumbling_count(df: DataFrame, keys: Sequence[str], time_col: str,
                   size: str = "5 seconds", label: bool = True) -> DataFrame:
    """Rows per key and window, with the window report ``label`` line."""
    out = tumbling_aggregate(df, keys, time_col, size, F.count(F.lit(1)).alias("n"))
    if label:
        out = out.withColumn("label", window_label(ts_to_ms(F.col("window_start")),
                                                   ts_to_ms(F.col("window_end")), F.col("n")))
    return out
