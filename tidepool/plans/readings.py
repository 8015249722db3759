"""Queries over the sensor topic as landed (``reading_messages``).

The session-alert job reads messages, keeps intense readings, sessionizes
them per user and location, keeps sessions of two or more readings and
indexes one search document per rendered summary.  Around it sit the decode
and quarantine steps, replay de-duplication, the raw-line tap, index
maintenance, and reports on skew, retries, disorder and offsets.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in plain SQL over the tables,
as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.render import document_body, tuple_text, valid_document_id
from tidepool.functions.time import HOUR_MS, floor_ms, hour_start, interval_ms
from tidepool.operators.clock import next_ticks
from tidepool.operators.components import connected_components
from tidepool.operators.index import documents, id_rejects, upsert_index
from tidepool.operators.occupancy import hourly_levels
from tidepool.operators.rows import keep_rows
from tidepool.operators.scan import bucketed_scan
from tidepool.operators.sessions import SESSION_ID, overlap_groups, session_parts, sessionize
from tidepool.session import checkpoint_root, small_tasks
from tidepool.sources.messages import (MESSAGE_ID, distinct_messages, malformed_readings,
                                       message_text, parse_readings, readings)
from tidepool.sources.tables import read_table

# Defaults of the session-alert job: readings above 5, a 5 s gap, sessions of 2+.
THRESHOLD = 5
SESSION_GAP = "5 seconds"
MIN_READINGS = 2


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_messages")


# ---------------------------------------------------------------- decoding

def reading_decode(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Every valid reading once per message: partition, offset, arrival, user, location, intensity.

    Replays are dropped first and the survivors parsed after the shuffle: the
    shuffle carries about the same bytes either way, and each message is then
    parsed once, spread over all reduce tasks.
    """
    msgs = messages(spark, tables_dir).select(*MESSAGE_ID, "timestamp", "value")
    rows = readings(distinct_messages(msgs), on_error=on_error)
    return rows.select("partition", "offset", "arrival", "user_id", "location", "intensity")


def reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not readings, with the first failing rule as ``reason``.

    The filter runs before the de-duplication, so only malformed messages are shuffled.
    """
    bad = malformed_readings(messages(spark, tables_dir))
    return bad.dropDuplicates(MESSAGE_ID).select("partition", "offset", "raw", "reason")


def reading_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic landed once: one row per (topic, partition, offset), all columns kept."""
    return distinct_messages(messages(spark, tables_dir))


def raw_reading_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message text once per offset, malformed or not, for the line sink."""
    msgs = messages(spark, tables_dir).where(F.col("value").isNotNull())
    return msgs.select(*MESSAGE_ID, "value").dropDuplicates(MESSAGE_ID) \
        .select("partition", "offset", message_text(F.col("value")).alias("line"))


def threshold_filter(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Decoded readings with intensity strictly above ``threshold``; filtered before the de-dup."""
    rows = keep_rows(readings(messages(spark, tables_dir)), F.col("intensity") > threshold)
    return rows.dropDuplicates(MESSAGE_ID).select(
        "partition", "offset", "arrival", "user_id", "location", "intensity")


def location_integer_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact location: readings and their integer mean (truncated toward zero)."""
    dec = reading_decode(spark, tables_dir)
    agg = dec.groupBy("location").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum(F.col("intensity").cast("decimal(20,0)")).alias("_sum"))
    return agg.select("location", "n", F.expr("_sum div n").alias("avg_intensity"))


# ---------------------------------------------------------------- sessions

def alert_sessions(rows: DataFrame, time_col: str = "arrival", threshold: int = THRESHOLD,
                   gap: str = SESSION_GAP, min_readings: int = MIN_READINGS,
                   keys: tuple[str, ...] = ("user_id", "location"),
                   distinct_on: list[str] | None = None,
                   bucket: str = "10 minutes") -> DataFrame:
    """Sessions of readings above ``threshold`` per key, with at least ``min_readings``.

    ``rows`` holds ``keys``, ``intensity`` and the timestamp ``time_col``.
    Readings at or below the threshold are removed first, so they never extend
    or bridge a session.  Returns ``keys``, ``session_start``, ``session_end``
    (last reading plus the gap), ``avg_intensity`` (truncated mean) and ``n``.
    """
    gap_us = interval_ms(gap) * 1000
    intense = keep_rows(rows, F.col("intensity") > threshold)
    sess = sessionize(intense, list(keys), F.unix_micros(F.col(time_col)), F.col("intensity"),
                      gap_us, bucket_ms=interval_ms(bucket) * 1000, distinct_on=distinct_on)
    return sess.where(F.col("n") >= min_readings).select(
        *keys,
        F.timestamp_micros(F.col("first_ms")).alias("session_start"),
        F.timestamp_micros(F.col("last_ms") + gap_us).alias("session_end"),
        F.expr("total div n").alias("avg_intensity"),
        F.col("n").cast("long").alias("n"),
    )


def summary_text(user: Column, location: Column, avg: Column, n: Column) -> Column:
    """The session summary ``(user,location,avg,n)`` that documents are keyed on."""
    return tuple_text(user, location, avg, n)


def session_summaries(spark: SparkSession, tables_dir: str, gap: str = SESSION_GAP,
                      threshold: int = THRESHOLD, bucket: str = "10 minutes") -> DataFrame:
    """Alert sessions with their bounds, before rendering and de-duplication.

    Replayed copies of a message are dropped inside the session shuffle;
    producer retries (new offsets) count again.
    """
    rows = readings(messages(spark, tables_dir))
    return alert_sessions(rows, threshold=threshold, gap=gap, distinct_on=MESSAGE_ID,
                          bucket=bucket)


def session_alerts(spark: SparkSession, tables_dir: str, gap: str = SESSION_GAP,
                   threshold: int = THRESHOLD) -> DataFrame:
    """One search document per distinct session summary text."""
    sess = session_summaries(spark, tables_dir, gap=gap, threshold=threshold)
    return documents(sess, summary_text(F.col("user_id"), F.col("location"),
                                        F.col("avg_intensity"), F.col("n")))


def live_session_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session documents as a clock closes their sessions, with the last time each was written.

    Recorded times stand in for the clock, which moves with every message, readable or
    not, and every heartbeat.  A session closes at the first of them later than its end;
    sessions that none follows are still open.
    """
    ticks = messages(spark, tables_dir).select(F.col("timestamp").alias("at")) \
        .union(read_table(spark, tables_dir, "heartbeats").select("beat_at"))
    sess = session_summaries(spark, tables_dir).select(
        summary_text(F.col("user_id"), F.col("location"), F.col("avg_intensity"), F.col("n")).alias("id"),
        (F.unix_micros("session_end") + 1).alias("at")).where(valid_document_id(F.col("id")))
    written = sess.join(next_ticks(sess, F.col("at"), ticks, F.unix_micros("at")), "at") \
        .groupBy("id").agg(F.max("tick").alias("tick"))
    return written.select("id", document_body(F.col("id")).alias("body"), F.timestamp_micros("tick").alias("written_at"))


def session_documents_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per session: id carries the bounds, body the summary text."""
    sess = session_summaries(spark, tables_dir)
    ident = tuple_text(F.col("user_id"), F.col("location"),
                       F.unix_millis("session_start"), F.unix_millis("session_end"))
    body = summary_text(F.col("user_id"), F.col("location"), F.col("avg_intensity"), F.col("n"))
    return documents(sess, ident, body_text=body, valid_ids_only=False)


def alerts_per_location_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, their readings and distinct users per location and hour of session start."""
    sess = session_summaries(spark, tables_dir)
    return sess.groupBy("location", hour_start(F.col("session_start")).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("readings"),
        F.count_distinct("user_id").alias("users"))


def user_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: sessions, readings in them, distinct locations, longest session in ms."""
    sess = session_summaries(spark, tables_dir)
    length = F.unix_millis("session_end") - F.unix_millis("session_start")
    return sess.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("readings"),
        F.count_distinct("location").alias("locations"), F.max(length).alias("longest_ms"))


def co_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users linked through sessions that overlapped at the same location.

    Overlapping sessions per location are grouped with :func:`overlap_groups`
    (no pairs are formed); each group links its users to its smallest user,
    and connected components over those links give ``group_id``.
    """
    sess = session_summaries(spark, tables_dir).select("user_id", "location", "session_start", "session_end")
    grouped = overlap_groups(sess, ["location"], F.unix_micros("session_start"),
                             F.unix_micros("session_end"), output="group_start")
    with small_tasks(spark):
        grouped = grouped.checkpoint()
    roots = grouped.groupBy("location", "group_start").agg(F.min("user_id").alias("root"))
    edges = grouped.join(roots, ["location", "group_start"]) \
        .select(F.col("user_id").alias("src"), F.col("root").alias("dst")) \
        .where(F.col("src") != F.col("dst"))
    comps = connected_components(sess.select(F.col("user_id").alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("group_id"), "group_size")


def location_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most users at once, since when, and the average, per location and hour.

    A user is at a location from ``session_start`` up to ``session_end`` of an alert
    session.  Hours in which nobody is there give no row.
    """
    sess = session_summaries(spark, tables_dir)
    levels = hourly_levels(sess, ["location"], F.unix_micros("session_start"), F.unix_micros("session_end"))
    return levels.select("location", F.timestamp_micros("hour_us").alias("hour"), "peak",
                         F.timestamp_micros("peak_us").alias("peak_at"), F.col("average").alias("avg_users"))


def location_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users go from one location to another, and each next location's share.

    A move is two neighbouring alert sessions of a user at different locations, however
    much time lies between them.  The session before comes from a scan in ranges of the
    user's time line, so a busy user is spread over many tasks.
    """
    sess = session_summaries(spark, tables_dir).select("user_id", "location", F.unix_micros("session_start").alias("us"))
    hour = floor_ms(F.col("us"), HOUR_MS * 1000)
    before = bucketed_scan(sess, ["user_id"], ["us", "location"], hour, F.struct("us", "location"), "before", how="max", frame="before")
    pairs = before.where(F.col("before.location") != F.col("location")).groupBy(
        F.col("before.location").alias("from_location"), F.col("location").alias("to_location"), "user_id").count() \
        .groupBy("from_location", "to_location").agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("users"))
    leaving = pairs.groupBy("from_location").agg(F.sum("moves").alias("_all"))
    return pairs.join(leaving, "from_location").select("from_location", "to_location", "moves", "users", (F.col("moves") / F.col("_all")).alias("share"))


def reading_outcomes(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD,
                     gap: str = SESSION_GAP, min_readings: int = MIN_READINGS) -> DataFrame:
    """What became of every delivered message, counted per day of its own timestamp.

    ``outcome`` is ``replay`` (a copy of a message that counts already), ``malformed``,
    ``weak`` (not above ``threshold``), ``lone`` (its session has fewer than
    ``min_readings``), ``id_too_long`` (the summary of its session can't be a document
    id) or ``alert``.  The counts add up to the rows of the topic.
    """
    msgs = messages(spark, tables_dir).select(*MESSAGE_ID, "timestamp", "value")
    day = F.to_date("timestamp").alias("day")
    once = msgs.groupBy(*MESSAGE_ID).agg(F.first("timestamp").alias("timestamp"), F.first("value").alias("value"),
                                         F.count(F.lit(1)).alias("copies"))
    judged = parse_readings(once, message_text(F.col("value")))
    verdict = F.when(F.col("reason").isNotNull(), "malformed").when(F.col("intensity") <= threshold, "weak")
    found = F.array(F.struct(F.lit("replay").alias("outcome"), (F.col("copies") - 1).alias("messages")),
                    F.struct(verdict.alias("outcome"), F.lit(1).cast("long").alias("messages")))
    left_out = keep_rows(judged.select(day, F.inline(found)), F.col("outcome").isNotNull() & (F.col("messages") > 0))

    gap_us = interval_ms(gap) * 1000
    intense = keep_rows(readings(msgs), F.col("intensity") > threshold)
    keys = ["user_id", "location", *SESSION_ID]
    parts = session_parts(intense, keys[:2], F.unix_micros("arrival"), F.col("intensity"), gap_us,
                          bucket_ms=interval_ms("10 minutes") * 1000, distinct_on=MESSAGE_ID)
    text = summary_text(F.col("user_id"), F.col("location"), F.expr("_total div _n"), F.col("_n"))
    outcome = F.when(F.col("_n") < min_readings, "lone").when(valid_document_id(text), "alert").otherwise("id_too_long")
    sess = parts.groupBy(*keys).agg(F.sum("total").alias("_total"), F.sum("n").cast("long").alias("_n")) \
        .select(*keys, outcome.alias("outcome"))
    kept = parts.join(sess, keys).select(F.to_date(F.timestamp_micros("first_ms")).alias("day"), "outcome",
                                         F.col("n").alias("messages"))
    return left_out.union(kept).groupBy("day", "outcome").agg(F.sum("messages").cast("long").alias("messages"))


def unusual_readings(spark: SparkSession, tables_dir: str, share: int = 99, hours: int = 24) -> DataFrame:
    """Readings above what was usual at their location, with that limit as ``usual_max``.

    The limit holds for a location and hour.  It is the smallest intensity that at least
    ``share`` percent of the readings there in the ``hours`` before did not exceed; equal
    readings each count.  Without such readings there is no limit and nothing is unusual.
    Readings are first counted per hour and intensity, so a day of a busy location weighs
    as much as it has different intensities.
    """
    hour_us = HOUR_MS * 1000
    rows = reading_decode(spark, tables_dir).withColumn("_hour", floor_ms(F.unix_micros("arrival"), hour_us)).checkpoint()
    counts = rows.groupBy("location", "_hour", "intensity").agg(F.count(F.lit(1)).alias("n"))
    following = F.explode(F.sequence(F.col("_hour") + hour_us, F.col("_hour") + hours * hour_us, F.lit(hour_us)))
    day = counts.select("location", "intensity", "n", following.alias("_hour")) \
        .join(rows.select("location", "_hour").distinct(), ["location", "_hour"], "left_semi") \
        .groupBy("location", "_hour", "intensity").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("location", "_hour")
    ranked = day.withColumn("_upto", F.sum("n").over(whole.orderBy("intensity"))).withColumn("_all", F.sum("n").over(whole))
    limits = ranked.where(F.col("_upto") * 100 >= F.col("_all") * share) \
        .groupBy("location", "_hour").agg(F.min("intensity").alias("usual_max"))
    return rows.join(limits, ["location", "_hour"]).where("intensity > usual_max").select(
        "partition", "offset", "arrival", "user_id", "location", "intensity", "usual_max")


# Upper bounds (ms) of the gap classes in the session gap profile; the last class is open.
GAP_CLASSES_MS = [1_000, 5_000, 60_000, 3_600_000]


def session_gap_profile(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD,
                        time_range: str = "10 minutes") -> DataFrame:
    """Gaps between consecutive intense readings of a user at a location, per location.

    For every reading above ``threshold`` after the first of its (user,
    location), the gap to the previous one; counted per location in the
    classes up to 1 s, 5 s, 1 min, 1 h and above, with the share within the
    session gap (5 s).  The previous reading comes from a bucketed scan, so a
    hot user is spread over many tasks.
    """
    rows = keep_rows(readings(messages(spark, tables_dir)), F.col("intensity") > threshold) \
        .select(*MESSAGE_ID, "user_id", "location", F.unix_millis("arrival").alias("ms"))
    range_ms = interval_ms(time_range)
    prev = bucketed_scan(rows, ["user_id", "location"], ["ms", "topic", "partition", "offset"],
                         F.floor(F.col("ms") / range_ms), F.col("ms"), "prev_ms", how="max",
                         frame="before", distinct_on=MESSAGE_ID)
    gaps = prev.where(F.col("prev_ms").isNotNull()) \
        .select("location", (F.col("ms") - F.col("prev_ms")).alias("gap"))
    bounds = GAP_CLASSES_MS
    return gaps.groupBy("location").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count(F.when(F.col("gap") <= bounds[0], 1)).alias("up_to_1s"),
        F.count(F.when((F.col("gap") > bounds[0]) & (F.col("gap") <= bounds[1]), 1)).alias("up_to_5s"),
        F.count(F.when((F.col("gap") > bounds[1]) & (F.col("gap") <= bounds[2]), 1)).alias("up_to_1min"),
        F.count(F.when((F.col("gap") > bounds[2]) & (F.col("gap") <= bounds[3]), 1)).alias("up_to_1h"),
        F.count(F.when(F.col("gap") > bounds[3], 1)).alias("over_1h"),
    ).withColumn("within_gap_share", (F.col("up_to_1s") + F.col("up_to_5s")) / F.col("gaps"))


# ---------------------------------------------------------------- index

def index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null message text as a document keyed by itself; repeats collapse.

    Replays need no separate de-duplication: equal texts collapse anyway.
    """
    msgs = messages(spark, tables_dir).where(F.col("value").isNotNull())
    return documents(msgs, message_text(F.col("value")))


def index_id_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose text is empty or longer than 512 UTF-8 bytes, once per offset."""
    msgs = messages(spark, tables_dir).where(F.col("value").isNotNull())
    rejects = id_rejects(msgs.select(*MESSAGE_ID, "value"), message_text(F.col("value")))
    return rejects.dropDuplicates(MESSAGE_ID).select("partition", "offset", "id_bytes", "reason")


def index_upsert(spark: SparkSession, tables_dir: str, written_at: Column | None = None) -> DataFrame:
    """The search index after merging in the session-alert documents."""
    index = read_table(spark, tables_dir, "search_docs")
    return upsert_index(index, session_alerts(spark, tables_dir), written_at)


# ---------------------------------------------------------------- reports

def top_users_by_readings(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` users by decoded readings, ties by user id, with their share."""
    per_user = reading_decode(spark, tables_dir).groupBy("user_id") \
        .agg(F.count(F.lit(1)).alias("readings"))
    total = per_user.select(F.sum("readings")).scalar()
    best = per_user.orderBy(F.desc("readings"), "user_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("readings"), "user_id"))
    return best.select(rank.cast("int").alias("rank"), "user_id", "readings",
                       (F.col("readings") / total).alias("share"))


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same key and text sent under more than one offset of a partition."""
    msgs = messages(spark, tables_dir).where(F.col("value").isNotNull())
    groups = msgs.groupBy("partition", "key", "value").agg(
        F.count_distinct("topic", "offset").alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
    return groups.where(F.col("copies") > 1).select(
        "partition", "key", message_text(F.col("value")).alias("value"), "copies",
        "first_offset", "last_offset", "first_arrival", "last_arrival")


def late_message_report(spark: SparkSession, tables_dir: str,
                        offsets_per_range: int = 100_000) -> DataFrame:
    """Messages whose timestamp is behind the largest timestamp of lower offsets.

    A copy of a message changes no maximum, so only late messages are rid of copies.
    """
    msgs = messages(spark, tables_dir).select(
        *MESSAGE_ID, F.unix_millis("timestamp").alias("ts_ms"))
    scanned = bucketed_scan(msgs, ["topic", "partition"], ["offset"],
                            (F.col("offset") / offsets_per_range).cast("long"),
                            F.col("ts_ms"), "_before", how="max", frame="before")
    late = scanned.where(F.col("_before") > F.col("ts_ms"))
    checkpoint_root(spark)
    with small_tasks(spark):
        late = late.checkpoint()
    return late.dropDuplicates(MESSAGE_ID).select(
        "partition", "offset", (F.col("_before") - F.col("ts_ms")).alias("lag_ms"))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: distinct offsets, range, gaps, replayed rows and time span."""
    msgs = messages(spark, tables_dir)
    per_offset = msgs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"))
    per_part = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.sum("copies").alias("_rows"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))
    return per_part.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("_rows") - F.col("messages")).alias("replayed"), "first_ts", "last_ts")


# ---------------------------------------------------------------- sketches

def approx_distinct_users_per_location(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per location.

    Replays do not change a distinct count, so no de-duplication is needed.
    """
    rows = readings(messages(spark, tables_dir))
    return rows.groupBy("location").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_intensity_quantiles(spark: SparkSession, tables_dir: str,
                               size: int = 1_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of intensity per location.

    Both are readings of the location.  The sketch keeps about ``size`` of its readings as
    64-bit integers; with 1,000 their ranks are off by about 0.3 %.
    """
    dec = reading_decode(spark, tables_dir)
    sketch = F.kll_sketch_agg_bigint("intensity", size)
    return dec.groupBy("location").agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q")).select(
        "location", "n", F.kll_sketch_get_quantile_bigint("_q", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_bigint("_q", F.lit(0.95)).alias("p95"))


def approx_distinct_texts_hourly(spark: SparkSession, tables_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct message texts (value bytes) per hour of arrival."""
    msgs = messages(spark, tables_dir).where(F.col("value").isNotNull())
    hour = F.timestamp_millis(floor_ms(F.unix_millis("timestamp"), HOUR_MS))
    return msgs.groupBy(hour.alias("hour")).agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("texts_estimate"))


# ---------------------------------------------------------------- reference SQL

# Decoded readings, shared by the SQL below: one row per message that parses.
_DECODED_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_messages
), t AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival,
         coalesce(try(decode(value)), replace(decode(value, 'replace'), '?', chr(65533))) AS txt
  FROM m
), f AS (
  SELECT *, string_split(regexp_replace(txt, ',+$', ''), ',') AS fl FROM t
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+') THEN try_cast(fl[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(fl[3], '[+-]?[0-9]+') THEN try_cast(fl[3] AS BIGINT) END AS i
  FROM f
), decoded AS (
  SELECT "partition", "offset", arrival, u AS user_id, fl[2] AS location, i AS intensity
  FROM p WHERE txt IS NOT NULL AND len(fl) >= 3 AND u IS NOT NULL AND i IS NOT NULL
)
"""

READING_DECODE_SQL = _DECODED_SQL + "SELECT * FROM decoded"

THRESHOLD_FILTER_SQL = _DECODED_SQL + "SELECT * FROM decoded WHERE intensity > 5"

LOCATION_INTEGER_MEAN_SQL = _DECODED_SQL + """
SELECT location, count(*) AS n, CAST(sum(intensity) AS BIGINT) // count(*) AS avg_intensity
FROM decoded GROUP BY location
"""

READING_QUARANTINE_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_messages
), t AS (
  SELECT "partition", "offset", value,
         coalesce(try(decode(value)), replace(decode(value, 'replace'), '?', chr(65533))) AS txt
  FROM m
), f AS (
  SELECT *, string_split(regexp_replace(txt, ',+$', ''), ',') AS fl FROM t
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+') THEN try_cast(fl[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(fl[3], '[+-]?[0-9]+') THEN try_cast(fl[3] AS BIGINT) END AS i
  FROM f
)
SELECT "partition", "offset", txt AS raw,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN len(fl) < 3 THEN 'missing_field'
       WHEN u IS NULL THEN 'bad_user'
       ELSE 'bad_intensity' END AS reason
FROM p WHERE value IS NULL OR len(fl) < 3 OR u IS NULL OR i IS NULL
"""

READING_REPLAY_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_messages
"""

RAW_READING_TAP_SQL = r"""
SELECT DISTINCT ON ("partition", "offset", topic) "partition", "offset",
  coalesce(try(decode(value)), replace(decode(value, 'replace'), '?', chr(65533))) AS line
FROM reading_messages WHERE value IS NOT NULL
"""

_SESSIONS_SQL = _DECODED_SQL + """
, s AS (
  SELECT user_id, location, epoch_us(arrival) AS us, intensity FROM decoded WHERE intensity > 5
), g AS (
  SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY user_id, location ORDER BY us) <= 5000000
                 THEN 0 ELSE 1 END AS new_session FROM s
), q AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id, location ORDER BY us
                                   ROWS UNBOUNDED PRECEDING) AS sid FROM g
), sessions AS (
  SELECT user_id, location, min(us) AS first_us, max(us) AS last_us,
         CAST(sum(intensity) AS BIGINT) AS total, count(*) AS n
  FROM q GROUP BY user_id, location, sid HAVING count(*) > 1
)
"""

_SESSION_ROWS_SQL = """
SELECT user_id, location,
  to_timestamp(0) + to_microseconds(first_us) AS session_start,
  to_timestamp(0) + to_microseconds(last_us + 5000000) AS session_end,
  total // n AS avg_intensity, n
FROM sessions
"""

SESSION_SUMMARIES_SQL = _SESSIONS_SQL + _SESSION_ROWS_SQL

SESSION_ALERTS_SQL = _SESSIONS_SQL + """
, docs AS (
  SELECT DISTINCT '(' || user_id || ',' || location || ',' || (total // n) || ',' || n || ')' AS id
  FROM sessions
)
SELECT id, json_object('data', id) AS body FROM docs WHERE octet_length(encode(id)) <= 512
"""

SESSION_DOCUMENTS_PER_SESSION_SQL = _SESSIONS_SQL + """
SELECT '(' || user_id || ',' || location || ',' || (first_us // 1000) || ','
           || ((last_us + 5000000) // 1000) || ')' AS id,
       json_object('data', '(' || user_id || ',' || location || ',' || (total // n) || ',' || n || ')') AS body
FROM sessions
"""

ALERTS_PER_LOCATION_HOURLY_SQL = _SESSIONS_SQL + """
SELECT location, to_timestamp(0) + to_microseconds((first_us // 3600000000) * 3600000000) AS hour,
       count(*) AS sessions, sum(n) AS readings, count(DISTINCT user_id) AS users
FROM sessions GROUP BY ALL
"""

USER_SESSION_STATS_SQL = _SESSIONS_SQL + """
SELECT user_id, count(*) AS sessions, sum(n) AS readings, count(DISTINCT location) AS locations,
       max((last_us + 5000000) // 1000 - first_us // 1000) AS longest_ms
FROM sessions GROUP BY user_id
"""

INDEX_STREAM_SQL = r"""
WITH t AS (
  SELECT coalesce(try(decode(value)), replace(decode(value, 'replace'), '?', chr(65533))) AS id
  FROM reading_messages WHERE value IS NOT NULL
)
SELECT DISTINCT id, json_object('data', id) AS body FROM t
WHERE octet_length(encode(id)) BETWEEN 1 AND 512
"""

INDEX_ID_REJECTS_SQL = r"""
WITH t AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset",
    CAST(octet_length(encode(coalesce(try(decode(value)),
         replace(decode(value, 'replace'), '?', chr(65533))))) AS INTEGER) AS id_bytes
  FROM reading_messages WHERE value IS NOT NULL
)
SELECT "partition", "offset", id_bytes,
  CASE WHEN id_bytes = 0 THEN 'empty_id' ELSE 'id_too_long' END AS reason
FROM t WHERE id_bytes = 0 OR id_bytes > 512
"""

TOP_USERS_BY_READINGS_SQL = _DECODED_SQL + """
, per_user AS (SELECT user_id, count(*) AS readings FROM decoded GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, user_id) AS INTEGER) AS rank, user_id, readings,
       readings / (SELECT sum(readings) FROM per_user) AS share
FROM per_user ORDER BY readings DESC, user_id LIMIT 10
"""

PRODUCER_RETRY_REPORT_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_messages WHERE value IS NOT NULL
)
SELECT "partition", key,
  coalesce(try(decode(value)), replace(decode(value, 'replace'), '?', chr(65533))) AS value,
  count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
  min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM m GROUP BY "partition", key, m.value HAVING count(*) > 1
"""

LATE_MESSAGE_REPORT_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         epoch_us("timestamp") // 1000 AS ms FROM reading_messages
), w AS (
  SELECT *, max(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m
)
SELECT "partition", "offset", before - ms AS lag_ms FROM w WHERE before > ms
"""

PARTITION_OFFSET_SUMMARY_SQL = """
WITH o AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS t0,
         max("timestamp") AS t1
  FROM reading_messages GROUP BY ALL
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
  max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
  CAST(sum(copies) AS BIGINT) - count(*) AS replayed, min(t0) AS first_ts, max(t1) AS last_ts
FROM o GROUP BY topic, "partition"
"""



def index_upsert_sql(written_at: str) -> str:
    """The merged index, with touched rows stamped ``written_at`` (a timestamp literal)."""
    return _SESSIONS_SQL + f"""
, ids AS (
  SELECT DISTINCT '(' || user_id || ',' || location || ',' || (total // n) || ',' || n || ')' AS id
  FROM sessions
), new_docs AS (
  SELECT id, json_object('data', id) AS body FROM ids WHERE octet_length(encode(id)) <= 512
)
SELECT coalesce(o.doc_id, n.id) AS doc_id, coalesce(n.body, o.body) AS body,
  CASE WHEN n.id IS NULL THEN o.version ELSE coalesce(o.version, 0) + 1 END AS version,
  CASE WHEN n.id IS NULL THEN o.indexed_at ELSE TIMESTAMPTZ '{written_at}' END AS indexed_at
FROM search_docs o FULL OUTER JOIN new_docs n ON o.doc_id = n.id
"""

SESSION_GAP_PROFILE_SQL = _DECODED_SQL + """
, s AS (
  SELECT location, epoch_us(arrival) // 1000 AS ms,
         lag(epoch_us(arrival) // 1000) OVER (PARTITION BY user_id, location
                                              ORDER BY epoch_us(arrival) // 1000, "partition", "offset") AS prev_ms
  FROM decoded WHERE intensity > 5
), g AS (SELECT location, ms - prev_ms AS gap FROM s WHERE prev_ms IS NOT NULL)
SELECT location, count(*) AS gaps,
  count(*) FILTER (WHERE gap <= 1000) AS up_to_1s,
  count(*) FILTER (WHERE gap > 1000 AND gap <= 5000) AS up_to_5s,
  count(*) FILTER (WHERE gap > 5000 AND gap <= 60000) AS up_to_1min,
  count(*) FILTER (WHERE gap > 60000 AND gap <= 3600000) AS up_to_1h,
  count(*) FILTER (WHERE gap > 3600000) AS over_1h,
  (count(*) FILTER (WHERE gap <= 5000)) / count(*) AS within_gap_share
FROM g GROUP BY location
"""

# Users linked by overlapping sessions at a location, grouped by reachability.
# (Pairwise overlaps are fine for a cross-check at small scale; the query itself
# never forms pairs.)
CO_LOCATION_GROUPS_SQL = _SESSIONS_SQL.replace("WITH m AS", "WITH RECURSIVE m AS", 1) + """
, spans AS (SELECT user_id, location, first_us AS s, last_us + 5000000 AS e FROM sessions)
, links AS (
  SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM spans a JOIN spans b
    ON a.location = b.location AND a.s < b.e AND b.s < a.e AND a.user_id <> b.user_id
), users AS (SELECT DISTINCT user_id FROM spans)
, reach(user_id, label) AS (
  SELECT user_id, user_id FROM users
  UNION
  SELECT l.dst, r.label FROM reach r JOIN links l ON r.user_id = l.src
), groups AS (SELECT user_id, min(label) AS group_id FROM reach GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

LOCATION_OCCUPANCY_SQL = _SESSIONS_SQL + """
, x AS (
  SELECT location, first_us AS a, last_us + 5000000 AS b FROM sessions
), hours AS (
  SELECT DISTINCT location, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM x
), moments AS (
  SELECT location, h, h * 3600000000 AS moment FROM hours UNION SELECT location, a // 3600000000, a FROM x
), levels AS (
  SELECT m.location, h, moment, count(*) AS level
  FROM moments m JOIN x ON x.location = m.location AND a <= moment AND moment < b GROUP BY ALL
), peaks AS (
  SELECT location, h, max(level) AS peak, arg_max(moment, (level, -moment)) AS moment FROM levels GROUP BY ALL
), spent AS (
  SELECT hours.location, h, sum(least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) AS us
  FROM hours JOIN x ON x.location = hours.location AND a < (h + 1) * 3600000000 AND b > h * 3600000000 GROUP BY ALL
)
SELECT location, to_timestamp(0) + to_microseconds(h * 3600000000) AS hour, peak,
  to_timestamp(0) + to_microseconds(moment) AS peak_at, us / 3600000000.0 AS avg_users
FROM peaks JOIN spent USING (location, h)
"""

READING_OUTCOMES_SQL = _DECODED_SQL + """
, s AS (
  SELECT user_id, location, epoch_us(arrival) AS us, intensity FROM decoded WHERE intensity > 5
), g AS (
  SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY user_id, location ORDER BY us) <= 5000000
                 THEN 0 ELSE 1 END AS new_session FROM s
), q AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id, location ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM g
), r AS (
  SELECT *, count(*) OVER w AS n, CAST(sum(intensity) OVER w AS BIGINT) AS total
  FROM q WINDOW w AS (PARTITION BY user_id, location, sid)
), outcomes AS (
  SELECT us, CASE WHEN n = 1 THEN 'lone'
    WHEN octet_length(encode('(' || user_id || ',' || location || ',' || (total // n) || ',' || n || ')')) > 512 THEN 'id_too_long'
    ELSE 'alert' END AS outcome FROM r
  UNION ALL SELECT epoch_us(arrival), 'weak' FROM decoded WHERE intensity <= 5
  UNION ALL SELECT epoch_us(arrival), 'malformed' FROM p
  WHERE NOT coalesce(txt IS NOT NULL AND len(fl) >= 3 AND u IS NOT NULL AND i IS NOT NULL, false)
  UNION ALL SELECT epoch_us("timestamp"), 'replay' FROM (
    SELECT "timestamp", row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy FROM reading_messages) WHERE copy > 1
)
SELECT CAST(to_timestamp(0) + to_microseconds(us) AS DATE) AS day, outcome, count(*) AS messages FROM outcomes GROUP BY ALL
"""

LIVE_SESSION_ALERTS_SQL = _SESSIONS_SQL + """
, ticks AS (
  SELECT epoch_us("timestamp") AS us FROM reading_messages UNION SELECT epoch_us(beat_at) FROM heartbeats
), closed AS (
  SELECT '(' || user_id || ',' || location || ',' || (total // n) || ',' || n || ')' AS id, us
  FROM (SELECT *, last_us + 5000000 AS until FROM sessions) ASOF JOIN ticks ON ticks.us > until
)
SELECT id, CAST(to_json({'data': id}) AS VARCHAR) AS body, to_timestamp(0) + to_microseconds(max(us)) AS written_at
FROM closed WHERE octet_length(encode(id)) <= 512 GROUP BY id
"""

LOCATION_MOVES_SQL = _SESSIONS_SQL + """
, steps AS (
  SELECT user_id, lag(location) OVER (PARTITION BY user_id ORDER BY first_us, encode(location)) AS from_location, location AS to_location
  FROM sessions
), pairs AS (
  SELECT from_location, to_location, count(*) AS moves, count(DISTINCT user_id) AS users
  FROM steps WHERE from_location <> to_location GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_location) AS share FROM pairs
"""

UNUSUAL_READINGS_SQL = _DECODED_SQL + """
, r AS (
  SELECT *, epoch_us(arrival) // 3600000000 AS h FROM decoded
), limits AS (
  SELECT t.location, t.h, list_sort(list(r.intensity))[(99 * count(*) + 99) // 100] AS usual_max
  FROM (SELECT DISTINCT location, h FROM r) t JOIN r ON r.location = t.location AND r.h BETWEEN t.h - 24 AND t.h - 1
  GROUP BY ALL
)
SELECT "partition", "offset", arrival, user_id, location, intensity, usual_max
FROM r JOIN limits USING (location, h) WHERE intensity > usual_max
"""
