"""Stream forms equal table forms, over many micro-batches of the odd tables.

Tables are staged chunk by chunk in arrival order, several files each, and read one
chunk per micro-batch, so pairs, windows and sessions span batch boundaries; the job is
run once per chunk from its checkpoint, i.e. stopped and resumed each time.
"""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.plans import counts, logs, metrics, readings, words
from tidepool.session import run_folder
from tidepool.sinks.bulk_index import BulkIndexWriter, FileTransport, bulk_bodies
from tidepool.sinks.upsert import UpsertSink
from tidepool.sources.messages import MESSAGE_ID
from tidepool.sources.tables import read_table
from tidepool.streaming import jobs
from tidepool.streaming.replay import chunk_by_range, offset_chunks, seq_chunks, write_chunk
from tidepool.streaming.sources import folder_stream

CHUNKS = 5


def rows_of(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def replay(spark, staged, folder, run_once):
    staged = staged.repartition(3).checkpoint()
    schema = staged.drop("_chunk").schema
    for chunk in range(CHUNKS):
        write_chunk(staged, f"{folder}/input", chunk)
        run_once(folder_stream(spark, f"{folder}/input", schema),
                 chunk == CHUNKS - 1)


def time_chunks(df, column):
    us = F.unix_micros(F.col(column))
    low = df.select(F.min(us)).scalar()
    high = df.select(F.max(us)).scalar()
    return df.withColumn("_chunk", chunk_by_range(us, F.lit(low), F.lit(high), CHUNKS))


def test_every_partition_writes_its_part_of_a_chunk(spark):
    folder = run_folder(spark, "t-chunk")
    write_chunk(spark.range(0, 100, 1, 4).withColumn("_chunk", F.lit(0)), folder, 0)
    assert spark.read.parquet(folder).select(F.input_file_name()).distinct().count() == 4


def test_word_counts_over_batches(spark, odd):
    folder = run_folder(spark, "t-words")
    holder = {}
    replay(spark, seq_chunks(read_table(spark, odd, "text_lines"), "seq", CHUNKS), folder,
           lambda s, last: holder.update(sink=jobs.run_word_count(spark, s, folder)))
    got = holder["sink"].latest(spark, "word string, n long")
    want = words.word_count_totals(spark, odd)
    assert rows_of(got, ["word", "n"]) == rows_of(want, ["word", "n"])


def test_count_windows_over_batches(spark, odd):
    folder = run_folder(spark, "t-pairs")
    holder = {}
    replay(spark, seq_chunks(read_table(spark, odd, "keyed_values"), "seq", CHUNKS), folder,
           lambda s, last: holder.update(sink=jobs.run_count_window_average(spark, s, folder)))
    cols = ["key", "bucket", "n", "avg"]
    got = holder["sink"].latest(spark, "key long, bucket long, n long, avg long")
    assert rows_of(got, cols) == rows_of(counts.count_window_average(spark, odd), cols)


def test_keyed_windows_over_batches(spark, odd):
    folder = run_folder(spark, "t-windows")
    holder = {}
    seen = []

    def run_once(stream, last):
        holder["sink"] = jobs.run_keyed_window_sum(
            spark, stream, folder, end_of_input=last,
            on_totals=lambda batch, _: seen.extend(r.total for r in batch.collect()))

    replay(spark, time_chunks(read_table(spark, odd, "metric_samples"), "arrival"), folder, run_once)
    cols = ["key", "window_start", "window_end", "total"]
    want = rows_of(metrics.keyed_window_sum(spark, odd), cols)
    got = holder["sink"].latest(spark, "key string, window_start timestamp, "
                                       "window_end timestamp, total long")
    assert rows_of(got, cols) == want
    assert sorted(seen) == sorted(t for (_, _, _, t) in want.elements())


def test_log_windows_over_batches(spark, odd):
    folder = run_folder(spark, "t-logs")
    holder = {}
    replay(spark, time_chunks(read_table(spark, odd, "log_lines"), "file_modified"), folder,
           lambda s, last: holder.update(
               sink=jobs.run_log_window_count(spark, s, folder, end_of_input=last)))
    cols = ["key", "window_start", "window_end", "n", "label"]
    got = holder["sink"].latest(spark, "key string, window_start timestamp, window_end timestamp, "
                                       "n long, label string")
    assert rows_of(got, cols) == rows_of(logs.log_window_count(spark, odd), cols)
    labels = Counter(r.value for r in spark.read.text(f"{folder}/labels").collect())
    assert labels == Counter(r.label for r in got.collect())


def test_session_alerts_over_batches(spark, odd):
    folder = run_folder(spark, "t-sessions")
    holder = {}
    msgs = offset_chunks(read_table(spark, odd, "reading_messages"), ["topic", "partition"],
                         "offset", CHUNKS)
    replay(spark, msgs, folder, lambda s, last: holder.update(
        sink=jobs.run_session_alerts(spark, s, folder, end_of_input=last)))
    got = holder["sink"].latest(spark, "id string, body string")
    assert rows_of(got, ["id", "body"]) == rows_of(readings.session_alerts(spark, odd), ["id", "body"])
    tap = UpsertSink(f"{folder}/raw_lines", MESSAGE_ID).latest(spark)
    want_tap = readings.raw_reading_tap(spark, odd)
    assert rows_of(tap, ["partition", "offset", "line"]) == rows_of(want_tap, ["partition", "offset", "line"])
    bad = UpsertSink(f"{folder}/quarantine", MESSAGE_ID).latest(spark)
    assert bad.count() == readings.reading_quarantine(spark, odd).count()


def test_raw_lines_keep_messages_that_come_days_late(spark):
    # Made-up messages; the second file is two days older than the first.
    folder = run_folder(spark, "t-late-tap")
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    for offset, day in enumerate((4, 2, 2)):
        row = (None, bytearray(b"1,a,9"), "t", 0, min(offset, 1), datetime(2026, 3, day), 0)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/input")
        source = folder_stream(spark, f"{folder}/input", spark.createDataFrame([], schema).schema)
        jobs.run_session_alerts(spark, source, folder)
    lines = UpsertSink(f"{folder}/raw_lines", MESSAGE_ID).latest(spark)
    assert rows_of(lines, ["offset", "line"]) == Counter([(0, "1,a,9"), (1, "1,a,9")])


def test_index_stream_over_batches(spark, odd):
    folder = run_folder(spark, "t-index")
    holder = {}
    msgs = offset_chunks(read_table(spark, odd, "reading_messages"), ["topic", "partition"],
                         "offset", CHUNKS)
    replay(spark, msgs, folder, lambda s, last: holder.update(
        sink=jobs.run_index_stream(spark, s, folder)))
    got = holder["sink"].latest(spark, "id string, body string")
    assert rows_of(got, ["id", "body"]) == rows_of(readings.index_stream(spark, odd), ["id", "body"])


def test_upsert_sink_replayed_batch_is_idempotent(spark):
    folder = run_folder(spark, "t-upsert")
    sink = UpsertSink(folder, ["id"])
    first = spark.createDataFrame([("a", "1"), ("b", "1")], "id string, body string")
    sink(first, 0)
    sink(first, 0)
    sink(spark.createDataFrame([("a", "2")], "id string, body string"), 1)
    got = {r.id: r.body for r in sink.latest(spark).collect()}
    assert got == {"a": "2", "b": "1"}


def test_bulk_index_writer_builds_requests(spark, tmp_path):
    docs = spark.createDataFrame([("(1,a,7,2)", '{"data":"(1,a,7,2)"}'),
                                  ("(1,b,8,2)", '{"data":"(1,b,8,2)"}'),
                                  ("(1,a,7,2)", '{"data":"(1,a,7,2)"}')], "id string, body string")
    out = str(tmp_path / "bulk")
    BulkIndexWriter(FileTransport(out), "alerts", batch_size=1).write(docs)
    bodies = [open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out)]
    assert len(bodies) == 2
    assert all(b.count("\n") == 2 and '"_index": "alerts"' in b for b in bodies)
    assert list(bulk_bodies([("x", "{}"), ("y", "{}"), ("z", "{}")], "i", 2))[1].count("\n") == 2


@pytest.mark.parametrize("name", ["word_count_stream", "count_window_average_stream",
                                  "keyed_window_sum_stream", "log_window_count_stream",
                                  "session_alerts_stream", "index_stream_live"])
def test_single_batch_stream_equals_table(spark, odd, name):
    batch = {"word_count_stream": words.word_count_totals,
             "count_window_average_stream": counts.count_window_average,
             "keyed_window_sum_stream": metrics.keyed_window_sum,
             "log_window_count_stream": logs.log_window_count,
             "session_alerts_stream": readings.session_alerts,
             "index_stream_live": readings.index_stream}[name](spark, odd)
    got = getattr(jobs, name)(spark, odd)
    assert rows_of(got, batch.columns) == rows_of(batch, batch.columns)


def test_running_sums_over_batches(spark, odd):
    folder = run_folder(spark, "t-running")
    holder = {}
    replay(spark, seq_chunks(read_table(spark, odd, "metric_samples"), "seq", CHUNKS), folder,
           lambda s, last: holder.update(sink=jobs.run_running_sum(spark, s, folder)))
    cols = ["seq", "key", "value", "running_total"]
    got = holder["sink"].latest(spark, "seq long, key string, value int, running_total long")
    assert rows_of(got, cols) == rows_of(metrics.running_metric_sum(spark, odd), cols)


def test_live_windows_close_without_new_input(spark, tmp_path):
    # Made-up samples; the windows are placed by the wall clock at processing time.
    folder = run_folder(spark, "t-live")
    rows = spark.createDataFrame([(0, None, "pump-a", 2), (1, None, "pump-a", 3), (2, None, "pump-b", 4)],
                                 "seq long, arrival timestamp, key string, value int")
    rows.write.parquet(f"{folder}/input")
    source = folder_stream(spark, f"{folder}/input", rows.schema)
    plan = jobs.live_window_sum_plan(spark, source, window="1 second", heartbeat_rows_per_second=5)
    query = plan.writeStream.outputMode("append").format("memory").queryName("live_windows") \
        .option("checkpointLocation", f"{folder}/ck").trigger(processingTime="200 milliseconds").start()
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.table("live_windows").count() < 2:
            time.sleep(0.5)
    finally:
        query.stop()
    got = {r.key: r.total for r in spark.table("live_windows").collect()}
    assert got == {"pump-a": 5, "pump-b": 4}


def test_live_sessions_close_on_the_wall_clock(spark):
    # Made-up messages in the topic's record shape; all arrive in one micro-batch,
    # so each user's readings fall into one processing-time session.
    folder = run_folder(spark, "t-live-sessions")
    rows = [(None, bytearray(b"1,a,9"), "t", 0, 0, None, 0), (None, bytearray(b"1,a,7"), "t", 0, 1, None, 0),
            (None, bytearray(b"2,a,9"), "t", 0, 2, None, 0), (None, bytearray(b"2,a,1"), "t", 0, 3, None, 0)]
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/input")
    source = folder_stream(spark, f"{folder}/input", spark.createDataFrame([], schema).schema)
    plan = jobs.live_session_documents_plan(spark, source, gap="1 second", heartbeat_rows_per_second=5)
    query = plan.writeStream.outputMode("append").format("memory").queryName("live_sessions") \
        .option("checkpointLocation", f"{folder}/ck").trigger(processingTime="200 milliseconds").start()
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.table("live_sessions").count() < 1:
            time.sleep(0.5)
        time.sleep(1.5)
    finally:
        query.stop()
    assert [r.id for r in spark.table("live_sessions").collect()] == ["(1,a,8,2)"]


def test_log_lines_count_when_the_newest_file_is_read_in_parts(spark):
    # Made-up log lines of one file, read in two runs, with the first line listed twice.
    folder = run_folder(spark, "t-log-parts")
    schema = "file_path string, file_modified timestamp, line_no int, value string"
    lines = [("/logs/a.log", datetime(2026, 3, 2), n, f"{n} INFO x") for n in (1, 2)]
    for part, last in ((lines[:1], False), (lines, True)):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/input")
        source = folder_stream(spark, f"{folder}/input", spark.createDataFrame([], schema).schema)
        sink = jobs.run_log_window_count(spark, source, folder, end_of_input=last)
    assert [(r.key, r.n) for r in sink.latest(spark).collect()] == [("INFO", 2)]


def test_line_sink_passes_lines_through(spark, tmp_path):
    from tidepool.sinks.lines import write_lines
    lines = spark.createDataFrame([("uno",), ("dos",), ("tres",)], "value string")
    out = str(tmp_path / "lines")
    write_lines(lines, "value", out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["dos", "tres", "uno"]


def test_stream_over_empty_input_gives_empty_result(spark):
    folder = run_folder(spark, "t-empty")
    schema = "seq long, source string, value string"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/input")
    source = folder_stream(spark, f"{folder}/input", spark.createDataFrame([], schema).schema)
    sink = jobs.run_word_count(spark, source, folder)
    assert sink.latest(spark, "word string, n long").count() == 0


def test_running_word_counts_over_batches(spark, odd):
    folder = run_folder(spark, "t-running-words")
    holder = {}
    replay(spark, seq_chunks(read_table(spark, odd, "text_lines"), "seq", CHUNKS), folder,
           lambda s, last: holder.update(sink=jobs.run_word_count_running(spark, s, folder)))
    cols = ["seq", "position", "word", "n"]
    got = holder["sink"].latest(spark, "seq long, position int, word string, n long")
    assert rows_of(got, cols) == rows_of(words.word_count_running(spark, odd), cols)
