"""Gap sessions and overlap groups that stay parallel when one key is hot.

Both operators cut each key's time line into fixed buckets, work inside each
``(key, bucket)`` with an ordinary window, and then stitch bucket boundaries
using one summary row per bucket.  A key holding a third of all rows is thus
spread over as many tasks as it has buckets, and the stitching works on
summaries whose size is bounded by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_ms
from tidepool.session import checkpoint_root, small_tasks

_U = Window.unboundedPreceding


def _bucket_of(ms: Column, bucket_ms: int) -> Column:
    return (floor_ms(ms, bucket_ms) / F.lit(bucket_ms)).cast("long")


SESSION_ID = ["session_range", "session_no"]


def sessionize(df: DataFrame, keys: Sequence[str], time_ms: Column, value: Column,
               gap_ms: int, bucket_ms: int = 600_000,
               distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Gap sessions per key, aggregated.

    Rows of a key, in time order, belong to one session while each follows the
    previous one by at most ``gap_ms``; a larger step starts a new session
    (a step of exactly ``gap_ms`` merges).  Returns one row per session:
    ``keys``, ``first_ms``, ``last_ms``, ``total`` (sum of ``value``) and ``n``.

    ``keys`` must not be null.  ``distinct_on`` names columns identifying
    copies of an input row (e.g. a message's topic, partition and offset);
    copies are removed inside the session shuffle.  ``bucket_ms`` sets how
    finely a key's time line is split across tasks; results do not depend on it.
    The sessions are checkpointed, so they can be read again at no cost.
    """
    parts = _session_parts(df, keys, time_ms, value, gap_ms, bucket_ms, distinct_on)
    sessions = parts.groupBy(*keys, *SESSION_ID).agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.sum("total").alias("total"), F.sum("n").alias("n")).drop(*SESSION_ID)
    with small_tasks(df.sparkSession):
        return sessions.checkpoint()


def session_parts(df: DataFrame, keys: Sequence[str], time_ms: Column, value: Column,
                  gap_ms: int, bucket_ms: int = 600_000,
                  distinct_on: Sequence[str] | None = None) -> DataFrame:
    """The sessions of :func:`sessionize`, cut where a range of ``bucket_ms`` ends.

    Columns are those of a session, and ``SESSION_ID``, which together with
    ``keys`` tells to which session a part belongs.  As ranges are aligned to
    the epoch, every part lies within one hour and one day if ``bucket_ms``
    divides an hour.  The parts are checkpointed.
    """
    parts = _session_parts(df, keys, time_ms, value, gap_ms, bucket_ms, distinct_on)
    with small_tasks(df.sparkSession):
        return parts.checkpoint()


def _session_parts(df: DataFrame, keys: Sequence[str], time_ms: Column, value: Column, gap_ms: int,
                   bucket_ms: int, distinct_on: Sequence[str] | None) -> DataFrame:
    keys = list(keys)
    parts = [*keys, "_s_b"]
    d = df.select(*keys, *(distinct_on or []), time_ms.alias("_s_t"), value.alias("_s_v"))
    d = d.where(F.col("_s_t").isNotNull()).withColumn("_s_b", _bucket_of(F.col("_s_t"), bucket_ms))
    d = d.repartition(*parts)
    if distinct_on:
        d = d.dropDuplicates([*parts, *distinct_on])

    # Local sessions inside each (key, bucket).
    w = Window.partitionBy(*parts).orderBy("_s_t")
    d = d.withColumn("_s_prev", F.lag("_s_t").over(w))
    starts = F.when(F.col("_s_prev").isNull() | (F.col("_s_t") - F.col("_s_prev") > gap_ms), 1) \
        .otherwise(0)
    d = d.withColumn("_s_new", starts)
    d = d.withColumn("_s_sid", F.sum("_s_new").over(w.rowsBetween(_U, Window.currentRow)))
    partials = d.groupBy(*parts, "_s_sid").agg(
        F.min("_s_t").alias("_s_first"), F.max("_s_t").alias("_s_last"),
        F.sum(F.col("_s_v").cast("decimal(20,0)")).alias("_s_total"), F.count(F.lit(1)).alias("_s_n"))
    # Both the stitching summary and the final merge read the partial sessions.
    # Checkpointing them to the shared checkpoint folder computes the input
    # scan, parse and shuffle once, and cuts the lineage at this point.
    checkpoint_root(df.sparkSession)
    with small_tasks(df.sparkSession):
        partials = partials.checkpoint()

    # Stitch: the first local session of a bucket continues the last session of
    # the previous non-empty bucket when the step between them is <= gap.
    per_bucket = partials.groupBy(*parts).agg(
        F.min("_s_first").alias("_s_bfirst"), F.max("_s_last").alias("_s_blast"),
        F.max("_s_sid").alias("_s_nsid"))
    wk = Window.partitionBy(*keys).orderBy("_s_b")
    per_bucket = per_bucket.withColumn(
        "_s_cont", F.coalesce(F.col("_s_bfirst") - F.lag("_s_blast").over(wk) <= gap_ms,
                              F.lit(False)))
    # Id of the session holding the bucket's last local session, when it starts here.
    own = F.when((F.col("_s_nsid") > 1) | ~F.col("_s_cont"),
                 F.struct(F.col("_s_b").alias("b"), F.col("_s_nsid").alias("sid")))
    per_bucket = per_bucket.withColumn(
        "_s_inherit", F.last(own, ignorenulls=True).over(wk.rowsBetween(_U, -1)))

    joined = partials.join(per_bucket.select(*parts, "_s_cont", "_s_inherit"), parts)
    carried = (F.col("_s_sid") == 1) & F.col("_s_cont")
    return joined.select(
        *keys, F.when(carried, F.col("_s_inherit.b")).otherwise(F.col("_s_b")).alias(SESSION_ID[0]),
        F.when(carried, F.col("_s_inherit.sid")).otherwise(F.col("_s_sid")).alias(SESSION_ID[1]),
        F.col("_s_first").alias("first_ms"), F.col("_s_last").alias("last_ms"),
        F.col("_s_total").alias("total"), F.col("_s_n").alias("n"))


def merge_sessions(sessions: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Join sessions of a key whose bounds lie within ``gap_us`` of each other.

    Rows hold ``keys``, ``first_us``, ``last_us``, ``total`` and ``n``, and so does the
    result.  Joining sessions of parts of the readings gives those of all of them.
    """
    reach = F.col("last_us") + F.lit(gap_us + 1)  # a step of exactly the gap still joins
    return overlap_groups(sessions, keys, F.col("first_us"), reach, "_m_group", bucket_ms=3_600_000_000) \
        .groupBy(*keys, "_m_group").agg(
            F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
            F.sum("total").cast("decimal(30,0)").alias("total"), F.sum("n").cast("long").alias("n")).drop("_m_group")


def overlap_groups(df: DataFrame, keys: Sequence[str], start_ms: Column, end_ms: Column,
                   output: str = "group_start", bucket_ms: int = 3_600_000) -> DataFrame:
    """Label each half-open interval ``[start, end)`` with its overlap group.

    Within a key, intervals that overlap, directly or through a chain of
    overlapping intervals, form one group; touching intervals do not overlap.
    ``output`` is the smallest start in the group, so ``(keys, output)``
    identifies it.  ``keys`` must not be null.

    Intervals are bucketed by start.  The carry into a bucket is the largest
    end of all earlier buckets, so a long interval reaching far ahead still
    joins every later interval it overlaps.
    """
    keys = list(keys)
    parts = [*keys, "_o_b"]
    d = df.withColumn("_o_s", start_ms).withColumn("_o_e", end_ms) \
        .withColumn("_o_b", _bucket_of(F.col("_o_s"), bucket_ms))

    wk = Window.partitionBy(*keys).orderBy("_o_b")
    reach = d.groupBy(*parts).agg(F.max("_o_e").alias("_o_bmax")) \
        .select(*parts, F.max("_o_bmax").over(wk.rowsBetween(_U, -1)).alias("_o_carry"))
    d = d.join(reach, parts, "left")

    w = Window.partitionBy(*parts).orderBy("_o_s", "_o_e")
    prior = F.greatest(F.col("_o_carry"), F.max("_o_e").over(w.rowsBetween(_U, -1)))
    d = d.withColumn("_o_new", prior.isNull() | (F.col("_o_s") >= prior))
    d = d.withColumn("_o_local", F.max(F.when(F.col("_o_new"), F.col("_o_s")))
                     .over(w.rowsBetween(_U, Window.currentRow)))

    last_start = d.groupBy(*parts).agg(F.max("_o_local").alias("_o_lb")) \
        .select(*parts, F.max("_o_lb").over(wk.rowsBetween(_U, -1)).alias("_o_inherit"))
    d = d.join(last_start, parts, "left")
    return d.withColumn(output, F.coalesce("_o_local", "_o_inherit")).drop(
        "_o_s", "_o_e", "_o_b", "_o_carry", "_o_new", "_o_local", "_o_inherit")
