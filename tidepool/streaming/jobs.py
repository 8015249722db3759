"""Structured Streaming forms of the jobs.

Each ``*_plan`` function turns a streaming DataFrame into the job's output
stream; each ``run_*`` function runs it once with ``availableNow`` into a
folder holding the checkpoint and an idempotent keyed sink, and can be called
again on the same folder to resume from the checkpoint (offsets, files read,
window and session state, pending count-window values).  On a live source,
start the same plans with a processing-time trigger instead.

Windows and sessions are emitted in append mode once the watermark passes
their end.  Finite replays write an :class:`EndOfInput` marker after the
data so the last windows close too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidepool.functions.render import document_body, valid_document_id, window_label
from tidepool.functions.text import tokens
from tidepool.plans.readings import SESSION_GAP, THRESHOLD, summary_text
from tidepool.session import run_folder
from tidepool.sinks.lines import LineSink
from tidepool.sinks.upsert import UpsertSink
from tidepool.sources.logs import LINE_ID, parse_log_line, visible, watch_directory
from tidepool.sources.messages import message_text, readings
from tidepool.streaming.alerts import run_session_alerts, session_alerts_stream, split_messages
from tidepool.streaming.runner import BatchSink, fan_out, run_available, start
from tidepool.streaming.sources import EndOfInput, table_stream
from tidepool.streaming.state import PairAverages, RunningTotals

# ---------------------------------------------------------------- word counts

def word_totals_plan(lines: DataFrame, text: str = "value") -> DataFrame:
    """Running totals per word; in update mode each batch emits the changed words."""
    toks = lines.select(F.explode(tokens(F.col(text))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_word_count(spark: SparkSession, lines: DataFrame, folder: str) -> UpsertSink:
    sink = UpsertSink(f"{folder}/totals", ["word"])
    run_available(word_totals_plan(lines), folder, sink, "update")
    return sink


def word_count_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Word totals kept by a stream over the text lines; the latest total per word."""
    folder = folder or run_folder(spark, "word-count")
    sink = run_word_count(spark, table_stream(spark, tables_dir, "text_lines"), folder)
    return sink.latest(spark, "word string, n long")


def run_word_count_running(spark: SparkSession, lines: DataFrame, folder: str, text: str = "value") -> UpsertSink:
    """One row per word occurrence with the word's count so far.

    Lines must arrive in seq order across micro-batches; within a line,
    occurrences are ordered by position.
    """
    words = lines.select("seq", F.posexplode(tokens(F.col(text))).alias("position", "word"))
    sink = UpsertSink(f"{folder}/occurrences", ["seq", "position"])
    run_available(words, folder, RunningTotals(folder, "word string", ["seq", "position"], F.lit(1), "n", sink), "append")
    return sink


def word_count_running_stream(spark: SparkSession, tables_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Per-occurrence running word counts from a stream over the text lines."""
    folder = folder or run_folder(spark, "running-words")
    sink = run_word_count_running(spark, table_stream(spark, tables_dir, "text_lines"), folder)
    return sink.latest(spark, "seq long, position int, word string, n long")


# ---------------------------------------------------------------- count windows

def run_count_window_average(spark: SparkSession, values: DataFrame, folder: str) -> UpsertSink:
    """Averages of every two non-null values per key; values must arrive in seq order across micro-batches."""
    sink = UpsertSink(f"{folder}/pairs", ["key", "bucket"])
    rows = values.where(F.col("value").isNotNull()).select("seq", "key", "value")
    positions = RunningTotals(folder, "key long", ["seq"], F.lit(1), "position", PairAverages(folder, sink))
    run_available(rows, folder, positions, "append")
    return sink


def count_window_average_stream(spark: SparkSession, tables_dir: str,
                                folder: str | None = None) -> DataFrame:
    """Pair averages per key from a stream, the unpaired value kept in state."""
    folder = folder or run_folder(spark, "count-window")
    sink = run_count_window_average(spark, table_stream(spark, tables_dir, "keyed_values"), folder)
    return sink.latest(spark, "key long, bucket long, n long, avg long")


# ---------------------------------------------------------------- running totals

_RUNNING_SCHEMA = "seq long, key string, value int, running_total long"


def run_running_sum(spark: SparkSession, samples: DataFrame, folder: str) -> UpsertSink:
    """Per-sample running total per key; samples with a null value give no row."""
    rows = samples.where(F.col("value").isNotNull()).select("seq", "key", "value")
    sink = UpsertSink(f"{folder}/running", ["seq"])
    run_available(rows, folder, RunningTotals(folder, "key string", ["seq"], F.col("value"), "running_total", sink), "append")
    return sink


def running_metric_sum_stream(spark: SparkSession, tables_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Running totals per metric key, one per sample, kept in state across batches."""
    folder = folder or run_folder(spark, "running-sum")
    sink = run_running_sum(spark, table_stream(spark, tables_dir, "metric_samples"), folder)
    return sink.latest(spark, _RUNNING_SCHEMA)


# ---------------------------------------------------------------- keyed windows

_SAMPLE_SCHEMA = StructType([StructField("arrival", TimestampType()),
                             StructField("key", StringType()), StructField("value", IntegerType())])


def keyed_window_sum_plan(samples: DataFrame, marker: DataFrame | None = None,
                          window: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per key and arrival window, the 64-bit total, emitted when the window closes."""
    rows = samples.select("arrival", "key", "value")
    if marker is not None:
        rows = rows.unionByName(marker)
    agg = rows.withWatermark("arrival", delay) \
        .groupBy("key", F.window("arrival", window).alias("w")) \
        .agg(F.sum(F.col("value").cast("long")).alias("total"), F.count("value").alias("_values"))
    return agg.where(F.col("_values") > 0).select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")


def run_keyed_window_sum(spark: SparkSession, samples: DataFrame, folder: str,
                         end_of_input: bool = False, on_totals: BatchSink | None = None) -> UpsertSink:
    """Run the keyed window sums; ``on_totals`` receives each batch of closed windows."""
    marker = EndOfInput(f"{folder}/end", _SAMPLE_SCHEMA, "arrival")
    sink = UpsertSink(f"{folder}/windows", ["key", "window_start"])
    plan = keyed_window_sum_plan(samples, marker.stream(spark))
    run_available(plan, folder, fan_out(sink, on_totals), "append")
    if end_of_input:
        marker.mark(spark)
        run_available(plan, folder, fan_out(sink, on_totals), "append")
        marker.finish(spark)
    return sink


def keyed_window_sum_stream(spark: SparkSession, tables_dir: str,
                            folder: str | None = None) -> DataFrame:
    """Keyed 5 s arrival-window sums emitted as windows close, over the whole run."""
    folder = folder or run_folder(spark, "keyed-window")
    sink = run_keyed_window_sum(spark, table_stream(spark, tables_dir, "metric_samples"), folder,
                                end_of_input=True)
    return sink.latest(spark, "key string, window_start timestamp, window_end timestamp, total long")


def heartbeats(spark: SparkSession, time_col: str, rows_per_second: int = 1) -> DataFrame:
    """A stream that only tells the time, to be united with one that may fall silent."""
    return spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load() \
        .select(F.col("timestamp").alias(time_col))


def live_window_sum_plan(spark: SparkSession, samples: DataFrame, window: str = "5 seconds",
                         heartbeat_rows_per_second: int = 1) -> DataFrame:
    """Keyed sums in wall-clock windows, closing on time even when input stops.

    Rows are stamped with the processing time of their micro-batch.  A
    ``rate`` stream of heartbeat rows (null key and value) keeps the watermark
    moving while no data arrives, so the last window is emitted once the wall
    clock passes its end; heartbeat-only windows are dropped by the count check.
    """
    stamped = samples.select("key", "value").withColumn("arrival", F.current_timestamp())
    beats = heartbeats(spark, "arrival", heartbeat_rows_per_second)
    return keyed_window_sum_plan(stamped.unionByName(beats, allowMissingColumns=True), window=window)


def run_live_window_sum(spark: SparkSession, samples: DataFrame, folder: str, on_totals: BatchSink | None = None,
                        every: str = "1 second", window: str = "5 seconds") -> StreamingQuery:
    """Keep summing samples in windows of the machine's clock until the query is stopped.

    Heartbeats close windows when samples stop.  Each total goes to ``windows`` below
    ``folder`` (an :class:`UpsertSink` by key and start) and to ``on_totals`` as its window
    closes.  A new run on the folder goes on with the windows that were open.
    """
    sink = UpsertSink(f"{folder}/windows", ["key", "window_start"])
    return start(live_window_sum_plan(spark, samples, window), folder, fan_out(sink, on_totals), "append", "live-windows", every)


# ---------------------------------------------------------------- log windows

_LOG_SCHEMA = StructType([StructField("file_path", StringType()),
                          StructField("file_modified", TimestampType()),
                          StructField("line_no", IntegerType()), StructField("key", StringType())])


def log_window_count_plan(lines: DataFrame, marker: DataFrame | None = None,
                          window: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Lines per level key and window of file arrival, each line of each file once.

    Landed lines carry ``line_no`` and repeated listings are dropped by
    ``(file_path, file_modified, line_no)``; a directory watch never reads a
    file twice and has no line numbers, so it needs no de-duplication.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("int"))
        dedup = False
    else:
        dedup = True
    parsed = parse_log_line(lines.where(visible(F.col("file_path"))), F.col("value")) \
        .where(F.col("reason").isNull()).select(*LINE_ID, "key")
    if marker is not None:
        parsed = parsed.unionByName(marker)
    # Without a time limit, as lines of the newest file may still be coming in.
    rows = (parsed.dropDuplicates(LINE_ID) if dedup else parsed).withWatermark("file_modified", delay)
    agg = rows.groupBy("key", F.window("file_modified", window).alias("w")) \
        .agg(F.count("key").alias("n"))
    return agg.where(F.col("n") > 0).select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n",
        window_label(F.unix_millis(F.col("w.start")), F.unix_millis(F.col("w.end")),
                     F.col("n")).alias("label"))


def run_log_window_count(spark: SparkSession, lines: DataFrame, folder: str,
                         end_of_input: bool = False) -> UpsertSink:
    """Window counts keyed by level and start; ``labels`` has one text line per closed window."""
    marker = EndOfInput(f"{folder}/end", _LOG_SCHEMA, "file_modified")
    sink = UpsertSink(f"{folder}/windows", ["key", "window_start"])
    write = fan_out(sink, LineSink(f"{folder}/labels", "label"))
    plan = log_window_count_plan(lines, marker.stream(spark))
    run_available(plan, folder, write, "append")
    if end_of_input:
        marker.mark(spark)
        run_available(plan, folder, write, "append")
        marker.finish(spark)
    return sink


def log_window_count_stream(spark: SparkSession, tables_dir: str,
                            folder: str | None = None) -> DataFrame:
    """Level counts per 5 s window of file arrival from a stream of landed log lines."""
    folder = folder or run_folder(spark, "log-window")
    sink = run_log_window_count(spark, table_stream(spark, tables_dir, "log_lines"), folder,
                                end_of_input=True)
    return sink.latest(spark, "key string, window_start timestamp, window_end timestamp, "
                              "n long, label string")


def run_log_directory(spark: SparkSession, path: str, folder: str, window: str = "5 seconds",
                      delay: str = "0 seconds", end_of_input: bool = False,
                      every: str | None = None) -> UpsertSink | list[StreamingQuery]:
    """Watch a log directory: window counts, their labels as text lines, and quarantine.

    Lines are counted in the window of the clock time at which they are read, so a
    file that is listed after a newer one still counts.

    Outputs under ``folder``: ``windows`` (keyed by key and window start),
    ``labels`` (one text line per closed window) and ``quarantine`` (lines
    that do not parse, with the reason).  Files read are remembered in the
    checkpoint, so a restart reads only new files.

    With ``every`` the watch looks for new files that often and keeps running; it then
    returns its queries, to be stopped by the caller.
    """
    marker = EndOfInput(f"{folder}/end", _LOG_SCHEMA, "file_modified")
    lines = watch_directory(spark, path)
    sink = UpsertSink(f"{folder}/windows", ["key", "window_start"])
    labels = LineSink(f"{folder}/labels", "label")
    bad = parse_log_line(lines.where(visible(F.col("file_path"))), F.col("value")) \
        .where(F.col("reason").isNotNull()).select("file_path", "file_modified", "value", "reason")
    trigger = {"processingTime": every} if every else {"availableNow": True}
    quarantine = bad.writeStream.format("parquet").option("path", f"{folder}/quarantine") \
        .option("checkpointLocation", f"{folder}/checkpoint/quarantine").trigger(**trigger).start()
    read_now = lines.withColumn("file_modified", F.current_timestamp())
    ends = marker.stream(spark)
    if every:  # heartbeats close the last windows when no file comes
        ends = ends.unionByName(heartbeats(spark, "file_modified"), allowMissingColumns=True)
    plan = log_window_count_plan(read_now, ends, window=window, delay=delay)
    if every:
        return [quarantine, start(plan, folder, fan_out(sink, labels), "append", "windows", every)]
    quarantine.awaitTermination()
    run_available(plan, folder, fan_out(sink, labels), "append", "windows")
    if end_of_input:
        marker.mark(spark)
        run_available(plan, folder, fan_out(sink, labels), "append", "windows")
        marker.finish(spark)
    return sink


# ---------------------------------------------------------------- session alerts

def live_session_documents_plan(spark: SparkSession, messages: DataFrame, gap: str = SESSION_GAP,
                                threshold: int = THRESHOLD, min_readings: int = 2,
                                heartbeat_rows_per_second: int = 1) -> DataFrame:
    """Session documents in processing time: readings are placed by the wall clock.

    Each reading is stamped with the processing time of its micro-batch, and a
    ``rate`` heartbeat (rows with null keys, which form no document) keeps the
    watermark moving, so a session closes once the wall clock is a gap past
    its last reading even when no more messages arrive.
    """
    rows = readings(messages).where(F.col("intensity") > threshold) \
        .select("user_id", "location", "intensity").withColumn("arrival", F.current_timestamp())
    beats = heartbeats(spark, "arrival", heartbeat_rows_per_second)
    sess = rows.unionByName(beats, allowMissingColumns=True).withWatermark("arrival", "0 seconds") \
        .groupBy("user_id", "location", F.session_window("arrival", gap)) \
        .agg(F.count("intensity").alias("n"), F.sum(F.col("intensity").cast("decimal(20,0)")).alias("total"))
    sess = sess.where(F.col("n") >= min_readings)
    text = summary_text(F.col("user_id"), F.col("location"), F.expr("total div n"), F.col("n"))
    return sess.select(text.alias("id"), document_body(text).alias("body")) \
        .where(valid_document_id(F.col("id")))


def run_live_session_alerts(spark: SparkSession, messages: DataFrame, folder: str, index_writer: BatchSink | None = None,
                            every: str = "1 second", gap: str = SESSION_GAP) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep indexing sessions of the machine's clock until both queries are stopped.

    Heartbeats close sessions when messages stop.  Outputs below ``folder`` are
    ``documents`` (an :class:`UpsertSink` by id) and ``quarantine`` (malformed messages, by
    message id).  A new run on the folder goes on with the sessions that were open.
    """
    documents = fan_out(UpsertSink(f"{folder}/documents", ["id"]), index_writer)
    return (start(live_session_documents_plan(spark, messages, gap), folder, documents, "append", "live-sessions", every),
            start(messages, folder, split_messages(folder, tap=False, quarantine=True), "append", "live-quarantine", every))


# ---------------------------------------------------------------- raw index

def index_documents_plan(messages: DataFrame) -> DataFrame:
    """Every message text as a document keyed by itself; stateless, the sink collapses ids."""
    text = message_text(F.col("value"))
    return messages.where(F.col("value").isNotNull()) \
        .select(text.alias("id"), document_body(text).alias("body")) \
        .where(valid_document_id(F.col("id")))


def run_index_stream(spark: SparkSession, messages: DataFrame, folder: str,
                     index_writer: BatchSink | None = None) -> UpsertSink:
    sink = UpsertSink(f"{folder}/documents", ["id"])
    run_available(index_documents_plan(messages), folder, fan_out(sink, index_writer), "append")
    return sink


def index_stream_live(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every message indexed under its own text by a stream; the final index."""
    folder = folder or run_folder(spark, "index-stream")
    sink = run_index_stream(spark, table_stream(spark, tables_dir, "reading_messages"), folder)
    return sink.latest(spark, "id string, body string")


__all__ = [
    "run_word_count_running", "word_count_running_stream", "live_session_documents_plan", "live_window_sum_plan", "run_live_session_alerts", "run_live_window_sum", "run_log_directory", "run_running_sum", "running_metric_sum_stream",
    "count_window_average_stream", "index_stream_live", "keyed_window_sum_stream",
    "log_window_count_stream", "run_available", "run_count_window_average", "run_index_stream",
    "run_keyed_window_sum", "run_log_window_count", "run_session_alerts", "run_word_count",
    "session_alerts_stream", "word_count_stream",
]
