"""Count windows: per key, consecutive groups of ``size`` rows in arrival order.

Each full group emits its count and integer mean; a key's incomplete last
group emits nothing and stays pending.  On tables the position of a row
within its key comes from :func:`bucketed_scan`, so a hot key is numbered
by many tasks; groups that straddle two ranges are merged by a hash
aggregate keyed on ``(key, group)``, which holds at most ``size`` rows each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import bucketed_scan


def row_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, output: str = "position") -> DataFrame:
    """1-based position of each row within its key, in ``order`` (which must be unique)."""
    return bucketed_scan(df, keys, order, bucket, F.lit(1).cast("long"), output,
                         how="sum", frame="rows")


def count_window_average(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                         bucket: Column, value: str, size: int = 2) -> DataFrame:
    """One row per full group: ``keys``, ``bucket`` (0-based group), ``n`` and ``avg``.

    ``avg`` is the sum divided by ``n``, truncated toward zero.  Rows with a
    null ``value`` are skipped before counting.
    """
    rows = df.where(F.col(value).isNotNull())
    pos = row_positions(rows, keys, order, bucket, "_cw_pos")
    grouped = pos.groupBy(*keys, F.expr(f"(_cw_pos - 1) div {int(size)}").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("decimal(20,0)")).alias("_cw_sum"))
    return grouped.where(F.col("n") == size).select(
        *keys, "bucket", "n", F.expr("_cw_sum div n").alias("avg"))


def count_window_tails(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                       size: int = 2) -> DataFrame:
    """The rows still pending per key at end of input, when ``size`` is 2: the
    last row of each key with an odd number of non-null values.

    A plain aggregate: partial counts and ``max_by`` per map task, merged per key.
    """
    if size != 2:
        raise ValueError("tails are reported for pairs only")
    rows = df.where(F.col(value).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_ct_n"), F.max(seq).alias(seq),
        F.max_by(value, seq).alias(value))
    return agg.where(F.col("_ct_n") % 2 == 1).select(
        *keys, seq, value, F.lit(1).cast("long").alias("pending_count"))
