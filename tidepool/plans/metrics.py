"""Queries over keyed metric tuples (``metric_samples``: seq, arrival, key, value).

The metric job sums values per key in 5 s tumbling windows of arrival time
and hands each total to a sink.  Sums are 64-bit, so values near 2^31 do not
wrap.  Keys match exactly: case and trailing spaces make different keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_ms, interval_ms
from tidepool.operators.clock import next_ticks
from tidepool.operators.scan import bucketed_scan
from tidepool.operators.windows import tumbling_sum
from tidepool.sources.tables import read_table

WINDOW = "5 seconds"
# Each key's samples are numbered in ranges of this many seq values, one task per range.
SEQ_RANGE = 100_000


def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def metric_sample_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact key: rows, rows with a null value, and whether the key looks unnormalized."""
    samples = metric_samples(spark, tables_dir)
    agg = samples.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    return agg.withColumn("suspect_key", F.col("key") != F.lower(F.trim(F.col("key"))))


def keyed_window_sum(spark: SparkSession, tables_dir: str, window: str = WINDOW) -> DataFrame:
    """64-bit sum of non-null values per key and arrival window."""
    return tumbling_sum(metric_samples(spark, tables_dir), ["key"], "arrival", "value", window)


def live_keyed_window_sum(spark: SparkSession, tables_dir: str, window: str = WINDOW) -> DataFrame:
    """The window sums as a clock closes them: with ``closed_at``, and only for closed windows.

    Recorded times stand in for the clock, which moves with every sample and heartbeat.
    A window closes at the first of them at or after its end; windows that none follows
    are still open.
    """
    samples = metric_samples(spark, tables_dir)
    ticks = samples.select(F.col("arrival").alias("at")).union(read_table(spark, tables_dir, "heartbeats").select("beat_at"))
    sums = keyed_window_sum(spark, tables_dir, window).withColumn("at", F.unix_micros("window_end"))
    closed = next_ticks(sums, F.col("at"), ticks, F.unix_micros("at"))
    return sums.join(closed, "at").select("key", "window_start", "window_end", "total", F.timestamp_micros("tick").alias("closed_at"))


def running_metric_sum(spark: SparkSession, tables_dir: str, seq_range: int = SEQ_RANGE) -> DataFrame:
    """Running 64-bit total per key in seq order, one row per non-null sample."""
    samples = metric_samples(spark, tables_dir).where(F.col("value").isNotNull()) \
        .select("seq", "key", "value")
    out = bucketed_scan(samples, ["key"], ["seq"], (F.col("seq") / seq_range).cast("long"),
                        F.col("value").cast("long"), "running_total")
    return out.select("seq", "key", "value", "running_total")


def metric_silences(spark: SparkSession, tables_dir: str, factor: int = 5, time_range: str = "10 minutes") -> DataFrame:
    """Pauses of a key longer than ``factor`` times its average pause, and who reported meanwhile.

    A silence that lasts to the latest sample or heartbeat has no ``resumed_at``.
    ``others`` counts samples of other keys after ``silent_from``, up to and including the
    end of the pause; with 0 the whole feed was silent.  A key with one sample has no
    average pause and gives no rows.  Time lines are scanned in stretches of
    ``time_range``, so neither a busy key nor the whole feed passes through one task.
    """
    stretch = floor_ms(F.col("us"), interval_ms(time_range) * 1000)
    moments = metric_samples(spark, tables_dir).groupBy("key", F.unix_micros("arrival").alias("us")) \
        .agg(F.count(F.lit(1)).alias("n")).checkpoint()
    beats = read_table(spark, tables_dir, "heartbeats").select(F.unix_micros(F.max("beat_at")))
    clock_end = F.greatest(moments.select(F.max("us")).scalar(), beats.scalar())

    usual = moments.groupBy("key").agg(F.max("us").alias("last"), (F.max("us") - F.min("us")).alias("span"),
                                       (F.sum("n") - 1).alias("pauses")).where("pauses > 0")
    ended = bucketed_scan(moments, ["key"], ["us"], stretch, F.col("us"), "since", how="max", frame="before") \
        .where("since IS NOT NULL").select("key", "since", F.col("us").alias("until"), F.lit(True).alias("ended"), F.col("n").alias("own"))
    lasting = usual.select("key", F.col("last").alias("since"), clock_end.alias("until"), F.lit(False), F.lit(0).cast("long"))
    # Compared as products of whole numbers, which are exact.
    silent = (F.col("until") - F.col("since")).cast("decimal(19,0)") * F.col("pauses").cast("decimal(18,0)") \
        > F.col("span").cast("decimal(19,0)") * factor
    silences = ended.union(lasting).join(usual, "key").where(silent)

    feed = bucketed_scan(moments.groupBy("us").agg(F.sum("n").alias("n")), [], ["us"], stretch, F.col("n"), "seen")
    at_start = feed.select(F.col("us").alias("since"), F.col("seen").alias("before"))
    at_end = feed.select(F.col("us").alias("until"), "seen")
    # Only a silence that lasts to a heartbeat ends at a moment without samples.
    seen = F.coalesce("seen", moments.select(F.sum("n")).scalar())
    return silences.join(at_start, "since").join(at_end, "until", "left").select(
        "key", F.timestamp_micros("since").alias("silent_from"),
        F.when(F.col("ended"), F.timestamp_micros("until")).alias("resumed_at"),
        (seen - F.col("before") - F.col("own")).alias("others"))


# ---------------------------------------------------------------- reference SQL

METRIC_SAMPLE_CHECKS_SQL = """
SELECT key, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       key <> lower(trim(key)) AS suspect_key
FROM metric_samples GROUP BY key
"""

KEYED_WINDOW_SUM_SQL = """
WITH w AS (
  SELECT key, (epoch_us(arrival) // 5000000) * 5000000 AS start_us, value
  FROM metric_samples WHERE value IS NOT NULL
)
SELECT key, to_timestamp(0) + to_microseconds(start_us) AS window_start,
  to_timestamp(0) + to_microseconds(start_us + 5000000) AS window_end,
  CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY key, start_us
"""

RUNNING_METRIC_SUM_SQL = """
SELECT seq, key, value,
  CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM metric_samples WHERE value IS NOT NULL
"""

LIVE_KEYED_WINDOW_SUM_SQL = """
WITH sums AS (
  SELECT key, epoch_us(arrival) // 5000000 AS w, CAST(sum(value) AS BIGINT) AS total
  FROM metric_samples WHERE value IS NOT NULL GROUP BY ALL
), ticks AS (
  SELECT epoch_us(arrival) AS us FROM metric_samples UNION SELECT epoch_us(beat_at) FROM heartbeats
)
SELECT key, to_timestamp(0) + to_microseconds(w * 5000000) AS window_start,
  to_timestamp(0) + to_microseconds((w + 1) * 5000000) AS window_end, total,
  to_timestamp(0) + to_microseconds(us) AS closed_at
FROM (SELECT *, (w + 1) * 5000000 AS until FROM sums) ASOF JOIN ticks ON ticks.us >= until
"""

METRIC_SILENCES_SQL = """
WITH s AS (
  SELECT key, epoch_us(arrival) AS us FROM metric_samples
), clock AS (
  SELECT max(us) AS clock_end FROM (SELECT us FROM s UNION ALL SELECT epoch_us(beat_at) FROM heartbeats)
), usual AS (
  SELECT key, count(*) - 1 AS pauses, max(us) - min(us) AS span FROM s GROUP BY key HAVING count(*) > 1
), p AS (
  SELECT key, us AS since, lead(us) OVER (PARTITION BY key ORDER BY us) AS resumed FROM s
), silences AS (
  SELECT key, since, resumed, coalesce(resumed, clock_end) AS until FROM p JOIN usual USING (key), clock
  WHERE CAST(coalesce(resumed, clock_end) - since AS HUGEINT) * pauses > 5 * CAST(span AS HUGEINT)
)
SELECT x.key, to_timestamp(0) + to_microseconds(since) AS silent_from, to_timestamp(0) + to_microseconds(resumed) AS resumed_at,
  count(s.key) AS others
FROM silences x LEFT JOIN s ON s.key <> x.key AND s.us > since AND s.us <= until GROUP BY x.key, since, resumed
"""
