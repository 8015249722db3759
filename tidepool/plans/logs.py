"""Queries over log files landed from a watched directory (``log_lines``).

The log job counts lines per level field in 5 s tumbling windows of file
arrival and writes one report line per window.  Around it: what the watch
reads, the line parser and its quarantine, and hourly level reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import hour_start
from tidepool.operators.rows import fail_on_reason, keep_rows
from tidepool.operators.scan import bucketed_scan
from tidepool.operators.windows import tumbling_count
from tidepool.sources.logs import LINE_ID, parse_log_line, scanned_lines, visible
from tidepool.sources.tables import read_table

WINDOW = "5 seconds"


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def log_directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every visible file once: file_path, file_modified, line_no, line."""
    return scanned_lines(log_lines(spark, tables_dir)).select(
        *LINE_ID, F.col("value").alias("line"))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Parse before de-duplicating so the shuffle carries the narrow parsed columns only.
    lines = log_lines(spark, tables_dir).where(visible(F.col("file_path")))
    return parse_log_line(lines, F.col("value"))


def log_line_parse(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Parsed lines: file_path, file_modified, line_no, ts_ms, key.

    ``on_error`` is ``drop`` (skip malformed lines) or ``fail`` (stop at the first).
    """
    parsed = _parsed(spark, tables_dir)
    if on_error == "fail":
        parsed = fail_on_reason(parsed, F.col("reason"),
                                F.concat_ws(":", F.col("file_path"), F.col("line_no")))
    ok = keep_rows(parsed, F.col("reason").isNull())
    return ok.select(*LINE_ID, "ts_ms", "key").dropDuplicates(LINE_ID)


def log_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, with ``missing_field`` or ``bad_time``."""
    bad = keep_rows(_parsed(spark, tables_dir), F.col("reason").isNotNull())
    return bad.select(*LINE_ID, F.col("value").alias("line"), "reason").dropDuplicates(LINE_ID)


def log_window_count(spark: SparkSession, tables_dir: str, window: str = WINDOW) -> DataFrame:
    """Lines per level key and window of file arrival, with the window report label."""
    parsed = log_line_parse(spark, tables_dir)
    return tumbling_count(parsed, ["key"], "file_modified", window).select(
        "key", "window_start", "window_end", "n", "label")


def log_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that differ only in their numbers, counted per level key.

    The message is what follows the second space of a line, to the letter; every run of
    ASCII digits in it becomes ``#``.
    """
    parsed = parse_log_line(scanned_lines(read_table(spark, tables_dir, "log_lines")), F.col("value"))
    message = F.regexp_extract("value", r"(?s)\A[^ ]* [^ ]* (.*)\z", 1)
    rows = keep_rows(parsed, F.col("reason").isNull()).select(
        "key", F.regexp_replace(message, "[0-9]+", "#").alias("template"), "file_path", "file_modified", "ts_ms")
    # Lines of a file are counted first, which leaves little to tell files apart by.
    per_file = rows.groupBy("key", "template", "file_path", "file_modified").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    return per_file.groupBy("key", "template").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))


def log_file_copies(spark: SparkSession, tables_dir: str, lines_per_range: int = 100_000) -> DataFrame:
    """For every file, how many of its first lines an earlier file begins with too.

    Finds rotated, grown and renamed copies, whose lines would count twice.  Lines are
    compared to the letter and in order; files go by time of change, then path.
    ``copy_of`` is the earliest file that begins with the ``repeated`` lines, or null.

    Every beginning of a file gets a digest: a running sum of 95-bit hashes, each of a line
    and its place.  Equal beginnings then meet in one aggregate, so files are never
    compared in pairs, and a long file is summed in ranges of its lines.
    """
    file = ["file_path", "file_modified"]
    stretch = (F.col("line_no") / lines_per_range).cast("long")
    lines = scanned_lines(log_lines(spark, tables_dir)).select(*LINE_ID, "value")
    placed = bucketed_scan(lines, file, ["line_no"], stretch, F.lit(1).cast("long"), "place")
    high = F.xxhash64(F.lit(1), "place", "value").cast("decimal(19,0)") * F.lit(2**32).cast("decimal(10,0)")
    low = F.xxhash64(F.lit(2), "place", "value").bitwiseAND(F.lit(2**32 - 1)).cast("decimal(10,0)")
    hashed = placed.select(*LINE_ID, "place", (high + low).cast("decimal(30,0)").alias("hash"))
    beginnings = bucketed_scan(hashed, file, ["line_no"], stretch, F.col("hash"), "digest") \
        .select(F.struct("file_modified", "file_path").alias("file"), "place", "digest").checkpoint()

    shared = beginnings.groupBy("place", "digest").agg(F.min("file").alias("first"), F.count(F.lit(1)).alias("files")).where("files > 1")
    copies = beginnings.join(shared, ["place", "digest"]).where("first < file") \
        .groupBy("file").agg(F.max("place").alias("repeated"), F.max_by("first", "place").alias("first"))
    return beginnings.groupBy("file").agg(F.count(F.lit(1)).alias("lines")).join(copies, "file", "left").select(
        "file.file_path", "file.file_modified", "lines", F.coalesce("repeated", F.lit(0).cast("long")).alias("repeated"),
        F.col("first.file_path").alias("copy_of"), F.col("first.file_modified").alias("copy_of_modified"))


def log_level_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per level key and hour of arrival, with the key's share of the hour.

    The share divides by an hourly total from a window over the aggregated
    rows (one per key and hour), not over lines.
    """
    parsed = log_line_parse(spark, tables_dir)
    per_key = parsed.groupBy("key", hour_start(F.col("file_modified")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    hour_total = F.sum("n").over(Window.partitionBy("hour"))
    return per_key.select("key", "hour", "n", (F.col("n") / hour_total).alias("share"))


def log_top_keys_hourly(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` level keys of each hour by lines, ties by key."""
    hourly = log_level_hourly(spark, tables_dir)
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("n"), "key"))
    return hourly.select("hour", rank.cast("int").alias("rank"), "key", "n") \
        .where(F.col("rank") <= top)


def log_line_lag_report(spark: SparkSession, tables_dir: str, late_after_ms: int = 60_000) -> DataFrame:
    """Per log folder (host): how far each line's millis field trails its file's arrival.

    lag_ms = arrival in ms minus the line's millis.  Reports lines, the
    smallest, average and largest lag, and lines later than ``late_after_ms``
    -- the figures that size the watermark delay of the log windows.
    """
    parsed = log_line_parse(spark, tables_dir)
    host = F.element_at(F.split(F.col("file_path"), "/"), -2)
    lag = F.unix_millis(F.col("file_modified")) - F.col("ts_ms")
    rows = parsed.select(host.alias("host"), lag.alias("lag_ms"))
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"), F.min("lag_ms").alias("min_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > late_after_ms, 1)).alias("late_lines"))


# ---------------------------------------------------------------- reference SQL

_PARSED_SQL = r"""
WITH f AS (
  SELECT DISTINCT ON (file_path, file_modified, line_no) * FROM log_lines
  WHERE NOT regexp_matches(file_path, '(^|/)[._]')
), s AS (
  SELECT *, string_split(regexp_replace(value, ' +$', ''), ' ') AS fl FROM f
), p AS (
  SELECT file_path, file_modified, line_no, value, fl,
    CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+') THEN try_cast(fl[1] AS BIGINT) END AS ts_ms,
    fl[2] AS key
  FROM s
), parsed AS (
  SELECT file_path, file_modified, line_no, ts_ms, key FROM p WHERE len(fl) >= 2 AND ts_ms IS NOT NULL
)
"""

LOG_DIRECTORY_SCAN_SQL = r"""
SELECT DISTINCT ON (file_path, file_modified, line_no) file_path, file_modified, line_no, value AS line
FROM log_lines WHERE NOT regexp_matches(file_path, '(^|/)[._]')
"""

LOG_LINE_PARSE_SQL = _PARSED_SQL + "SELECT * FROM parsed"

LOG_LINE_QUARANTINE_SQL = _PARSED_SQL + """
SELECT file_path, file_modified, line_no, value AS line,
  CASE WHEN len(fl) < 2 THEN 'missing_field' ELSE 'bad_time' END AS reason
FROM p WHERE len(fl) < 2 OR ts_ms IS NULL
"""

LOG_WINDOW_COUNT_SQL = _PARSED_SQL + """
, w AS (
  SELECT key, (epoch_us(file_modified) // 5000000) * 5000 AS start_ms FROM parsed
)
SELECT key, to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start,
  to_timestamp(0) + to_microseconds((start_ms + 5000) * 1000) AS window_end, count(*) AS n,
  'Window: TimeWindow{start=' || start_ms || ', end=' || (start_ms + 5000) || '}count: ' || count(*) AS label
FROM w GROUP BY key, start_ms
"""

LOG_LEVEL_HOURLY_SQL = _PARSED_SQL + """
, h AS (
  SELECT key, to_timestamp(0) + to_microseconds((epoch_us(file_modified) // 3600000000) * 3600000000) AS hour,
         count(*) AS n
  FROM parsed GROUP BY ALL
)
SELECT key, hour, n, n / sum(n) OVER (PARTITION BY hour) AS share FROM h
"""

LOG_TOP_KEYS_HOURLY_SQL = _PARSED_SQL + """
, h AS (
  SELECT key, to_timestamp(0) + to_microseconds((epoch_us(file_modified) // 3600000000) * 3600000000) AS hour,
         count(*) AS n
  FROM parsed GROUP BY ALL
), r AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, key) AS INTEGER) AS rank, key, n
  FROM h
)
SELECT * FROM r WHERE rank <= 3
"""

LOG_LINE_LAG_REPORT_SQL = _PARSED_SQL + """
, l AS (
  SELECT string_split(file_path, '/')[-2] AS host,
         epoch_us(file_modified) // 1000 - ts_ms AS lag_ms
  FROM parsed
)
SELECT host, count(*) AS lines, min(lag_ms) AS min_lag_ms, avg(lag_ms) AS avg_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (WHERE lag_ms > 60000) AS late_lines
FROM l GROUP BY host
"""

LOG_MESSAGE_TEMPLATES_SQL = _PARSED_SQL + """
, t AS (
  SELECT parsed.*, regexp_replace(regexp_extract(value, '(?s)^[^ ]* [^ ]* (.*)$', 1), '[0-9]+', '#', 'g') AS template
  FROM parsed JOIN f USING (file_path, file_modified, line_no)
)
SELECT key, template, count(*) AS lines, count(DISTINCT (file_path, file_modified)) AS files, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM t GROUP BY ALL
"""

LOG_FILE_COPIES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (file_path, file_modified, line_no) file_path, file_modified, line_no, value
  FROM log_lines WHERE NOT regexp_matches(file_path, '(^|/)[._]')
), n AS (
  SELECT {'m': file_modified, 'p': file_path} AS file, value,
    row_number() OVER (PARTITION BY file_path, file_modified ORDER BY line_no) AS place FROM l
), same AS (
  SELECT b.file AS file, a.file AS earlier, a.place,
    row_number() OVER (PARTITION BY a.file, b.file ORDER BY a.place) AS nth
  FROM n a JOIN n b ON a.place = b.place AND a.value = b.value AND a.file < b.file
), common AS (
  SELECT file, earlier, max(place) AS repeated FROM same WHERE nth = place GROUP BY ALL
), best AS (
  SELECT file, repeated, earlier FROM common
  QUALIFY row_number() OVER (PARTITION BY file ORDER BY repeated DESC, earlier) = 1
)
SELECT file.p AS file_path, file.m AS file_modified, lines, coalesce(repeated, 0) AS repeated,
  earlier.p AS copy_of, earlier.m AS copy_of_modified
FROM (SELECT file, count(*) AS lines FROM n GROUP BY file) LEFT JOIN best USING (file)
"""
