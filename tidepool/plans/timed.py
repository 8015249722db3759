"""Queries over ``millis,value`` lines read from a socket feed (``timed_lines``).

The event-time job sums values per 5 s window of event time under a
bounded-out-of-orderness watermark of 1 s: a line whose window has already
closed when it arrives is late and dropped.  On a table, arrival order is
``(arrival, seq)`` and the watermark in force for a line is the largest
event time among strictly earlier parsed lines minus the delay.  Late lines
are reported as a side output instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.fields import field, split_fields, strict_int, strict_long
from tidepool.functions.time import interval_ms
from tidepool.operators.lateness import trace_watermark
from tidepool.operators.rows import fail_on_reason, keep_rows
from tidepool.sources.tables import read_table

WINDOW = "5 seconds"
DELAY = "1 second"
# Arrival order is cut into ranges of this length; each range is scanned by one task.
ARRIVAL_RANGE = "1 minute"

# Largest magnitude of epoch milliseconds that still fits a microsecond timestamp.
_MAX_TS_MS = 9_223_372_036_854_775


def timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timed_lines")


def parse_timed_lines(df: DataFrame) -> DataFrame:
    """Add ``ts_ms``, ``event_time``, ``value`` and ``reason`` from the ``line`` column.

    Fields split on commas with trailing empty ones dropped; the first must be a
    64-bit integer and the second a 32-bit one, later fields are ignored.
    ``reason`` is ``missing_field``, ``bad_time`` or ``bad_value`` (first that applies).
    """
    fields = split_fields(F.col("line"), ",")
    ts = strict_long(field(fields, 0))
    value = strict_int(field(fields, 1))
    reason = (F.when(F.size(fields) < 2, F.lit("missing_field"))
              .when(ts.isNull(), F.lit("bad_time")).when(value.isNull(), F.lit("bad_value")))
    ok = F.col("reason").isNull()
    return df.withColumn("reason", reason) \
        .withColumn("ts_ms", F.when(ok, ts)) \
        .withColumn("value", F.when(ok, value)) \
        .withColumn("event_time", F.when(F.col("ts_ms").between(-_MAX_TS_MS, _MAX_TS_MS),
                                         F.timestamp_millis(F.col("ts_ms"))))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = timed_lines(spark, tables_dir).select("seq", "arrival", F.col("value").alias("line"))
    return parse_timed_lines(raw)


def timed_line_parse(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Parsed lines: seq, arrival, ts_ms, event_time, value.

    ``on_error`` is ``drop`` (skip malformed lines) or ``fail`` (stop at the first).
    """
    lines = _lines(spark, tables_dir)
    if on_error == "fail":
        lines = fail_on_reason(lines, F.col("reason"), F.col("seq"))
    return keep_rows(lines, F.col("reason").isNull()) \
        .select("seq", "arrival", "ts_ms", "event_time", "value")


def timed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse: seq, line, reason."""
    return keep_rows(_lines(spark, tables_dir), F.col("reason").isNotNull()) \
        .select("seq", "line", "reason")


def traced(spark: SparkSession, tables_dir: str, window: str = WINDOW, delay: str = DELAY,
           arrival_range: str = ARRIVAL_RANGE) -> DataFrame:
    """Parsed lines with the watermark in force at their arrival and their lateness."""
    parsed = timed_line_parse(spark, tables_dir)
    arrival_ms = F.unix_millis(F.col("arrival"))
    bucket = F.floor(arrival_ms / F.lit(interval_ms(arrival_range)))
    return trace_watermark(parsed, ["arrival", "seq"], bucket, "ts_ms",
                           interval_ms(delay), interval_ms(window))


def watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, ts_ms, the watermark in force when the line arrived, and whether it is late."""
    return traced(spark, tables_dir).select("seq", "ts_ms", "watermark_ms", "late")


def shown_windows(df: DataFrame) -> DataFrame:
    """Rows whose window a timestamp can hold; event times are any 64-bit number of milliseconds."""
    return df.where(F.col("window_start_ms").between(-_MAX_TS_MS, _MAX_TS_MS) & F.col("window_end_ms").between(-_MAX_TS_MS, _MAX_TS_MS))


def late_timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the event-time sum drops as late, as their own output."""
    return shown_windows(traced(spark, tables_dir)).where(F.col("late")).select(
        "seq", "ts_ms", "value", F.timestamp_millis("window_start_ms").alias("window_start"),
        "watermark_ms")


def windowed_sum(spark: SparkSession, tables_dir: str, window: str = WINDOW,
                 delay: str = DELAY, arrival_range: str = ARRIVAL_RANGE) -> DataFrame:
    """Sum and count of kept (not late) values per event-time window."""
    kept = traced(spark, tables_dir, window=window, delay=delay, arrival_range=arrival_range) \
        .where(~F.col("late"))
    kept = shown_windows(kept)
    size = interval_ms(window)
    agg = kept.groupBy("window_start_ms").agg(
        F.sum(F.col("value").cast("long")).alias("total"), F.count(F.lit(1)).alias("kept"))
    return agg.select(F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis(F.col("window_start_ms") + size).alias("window_end"),
                      "total", "kept")


def event_time_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global sum per 5 s event-time window with late lines dropped (1 s delay)."""
    return windowed_sum(spark, tables_dir).drop("kept")


def event_time_sum_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-time sum with one-minute windows, also counting kept lines."""
    return windowed_sum(spark, tables_dir, window="1 minute")


# ---------------------------------------------------------------- reference SQL

# Largest magnitude of epoch milliseconds that a timestamp can hold.
_SHOWN = "start_ms BETWEEN -9223372036854775 AND 9223372036854775 - {size}"

_PARSED_SQL = r"""
WITH t AS (
  SELECT seq, arrival, value AS line, string_split(regexp_replace(value, ',+$', ''), ',') AS fl
  FROM timed_lines
), p AS (
  SELECT seq, arrival, line, fl,
    CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+') THEN try_cast(fl[1] AS BIGINT) END AS ts_ms,
    CASE WHEN regexp_full_match(fl[2], '[+-]?[0-9]+') THEN try_cast(fl[2] AS INTEGER) END AS value
  FROM t
), parsed AS (
  SELECT seq, arrival, ts_ms, value FROM p
  WHERE len(fl) >= 2 AND ts_ms IS NOT NULL AND value IS NOT NULL
)
"""

TIMED_LINE_PARSE_SQL = _PARSED_SQL + """
SELECT seq, arrival, ts_ms, to_timestamp(0) + to_microseconds(ts_ms * 1000) AS event_time, value
FROM parsed
"""

TIMED_LINE_QUARANTINE_SQL = _PARSED_SQL + """
SELECT seq, line,
  CASE WHEN len(fl) < 2 THEN 'missing_field' WHEN ts_ms IS NULL THEN 'bad_time' ELSE 'bad_value' END AS reason
FROM p WHERE len(fl) < 2 OR ts_ms IS NULL OR value IS NULL
"""


def _traced_sql(window_ms: int) -> str:
    return _PARSED_SQL + f"""
, w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 1000 AS watermark_ms,
         ts_ms - ((ts_ms % {window_ms}) + {window_ms}) % {window_ms} AS start_ms
  FROM parsed
), traced AS (
  SELECT *, coalesce(start_ms + {window_ms} <= watermark_ms, false) AS late FROM w
)
"""


WATERMARK_TRACE_SQL = _traced_sql(5000) + "SELECT seq, ts_ms, watermark_ms, late FROM traced"

LATE_TIMED_LINES_SQL = _traced_sql(5000) + """
SELECT seq, ts_ms, value, to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start, watermark_ms
FROM traced WHERE late
"""

EVENT_TIME_SUM_SQL = _traced_sql(5000) + """
SELECT to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start,
  to_timestamp(0) + to_microseconds((start_ms + 5000) * 1000) AS window_end,
  CAST(sum(value) AS BIGINT) AS total
FROM traced WHERE NOT late GROUP BY start_ms
"""

EVENT_TIME_SUM_STREAM_SQL = _traced_sql(5000) + f"""
SELECT to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start,
  to_timestamp(0) + to_microseconds((start_ms + 5000) * 1000) AS window_end,
  CAST(sum(value) FILTER (NOT late) AS BIGINT) AS total, count(*) FILTER (late) AS dropped
FROM traced WHERE {_SHOWN.format(size=5000)} GROUP BY start_ms
"""

EVENT_TIME_SUM_WIDE_SQL = _traced_sql(60000) + """
SELECT to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start,
  to_timestamp(0) + to_microseconds((start_ms + 60000) * 1000) AS window_end,
  CAST(sum(value) AS BIGINT) AS total, count(*) AS kept
FROM traced WHERE NOT late GROUP BY start_ms
"""
