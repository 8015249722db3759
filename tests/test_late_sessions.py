"""Alert sessions and the shared index on a stream, with readings that come late.

All messages are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tidepool.plans import readings
from tidepool.session import run_folder
from tidepool.sinks.changes import ChangeLog
from tidepool.sinks.upsert import UpsertSink
from tidepool.sources.messages import MESSAGE_ID
from tidepool.streaming import alerts
from tidepool.streaming.sources import folder_stream

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
START = dt.datetime(2026, 3, 4)


def message(offset, text, second):
    return (None, text if text is None else bytearray(text, "utf-8"), "t", 0, offset, START + dt.timedelta(seconds=second), 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def test_late_readings_change_closed_sessions(spark):
    sent = []
    index = alerts.AlertIndex(run_folder(spark, "t-late"), index_writer=lambda docs, n: sent.append({r.id: r.body for r in docs.collect()}))

    def documents():
        return {r.id for r in index.latest(spark).collect()}

    index(frame(spark, [message(0, "1,a,8", 0), message(1, "1,a,8", 4), message(2, "2,b,9", 0)]), 0)
    assert documents() == set()  # nothing has closed yet
    index(frame(spark, [message(3, "3,c,1", 200_000), message(4, "1,a,7", 12)]), 1)
    assert documents() == {"(1,a,8,2)"}
    # Days late: one reading joins a session to a lone reading, another makes a pair of a lone one.
    late = frame(spark, [message(5, "1,a,10", 8), message(6, "2,b,9", 5)])
    for _ in range(2):  # a replayed batch changes nothing more
        index(late, 2)
        assert documents() == {"(1,a,8,4)", "(2,b,9,2)"}
    assert sent[-1] == {"(1,a,8,2)": None, "(1,a,8,4)": '{"data":"(1,a,8,4)"}', "(2,b,9,2)": '{"data":"(2,b,9,2)"}'}


def test_any_cut_gives_the_sessions_of_the_table(spark, tmp_path):
    rng = random.Random(8)
    rows = [message(i, f"{rng.choice([1, 1, 1, 2])},{rng.choice('ab')},{rng.randrange(4, 12)}", rng.randrange(0, 900)) for i in range(250)]
    frame(spark, rows).write.parquet(f"{tmp_path}/reading_messages.parquet")
    rng.shuffle(rows)
    index = alerts.AlertIndex(run_folder(spark, "t-cuts"))
    for n, (a, b) in enumerate([(0, 100), (100, 101), (101, 250)]):
        index(frame(spark, rows[a:b]), n)
        index.close(spark)  # more input opens the sessions again
    want = {r.id for r in readings.session_alerts(spark, str(tmp_path)).collect()}
    assert {r.id for r in index.latest(spark).collect()} == want and len(want) > 10


def test_both_jobs_share_one_read_and_one_index(spark):
    folder = run_folder(spark, "t-shared")
    rows = [message(0, "1,a,8", 0), message(1, "1,a,8", 3), message(2, "(1,a,8,2)", 4), message(3, "", 5), message(4, None, 5),
            message(5, "x" * 600, 6), message(6, "1,a,8", 50), message(7, "1,a,8", 51)]
    for part, last in ((rows[:5], False), (rows[3:], True)):  # two messages come again after the restart
        frame(spark, part).write.mode("append").parquet(f"{folder}/input")
        source = folder_stream(spark, f"{folder}/input", frame(spark, []).schema)
        index, texts = alerts.run_shared_index(spark, source, folder, end_of_input=last)
        assert index.query.lastProgress.numInputRows == len(part)
    old = spark.createDataFrame([("1,a,8", "old", 3, START), ("other", "kept", 2, START)], "doc_id string, body string, version long, indexed_at timestamp")
    got = alerts.apply_writes(old, texts.texts.counts(spark).union(index.documents.counts(spark))).collect()
    # Four messages with one text; one message and two sessions with the other.
    assert {r.doc_id: (r.body, r.version) for r in got} == {
        "1,a,8": ('{"data":"1,a,8"}', 7), "(1,a,8,2)": ('{"data":"(1,a,8,2)"}', 3), "other": ("kept", 2)}
    assert {r.doc_id: r.indexed_at > START for r in got} == {"1,a,8": True, "(1,a,8,2)": True, "other": False}
    rejected = UpsertSink(f"{folder}/rejected", MESSAGE_ID).latest(spark)
    assert {(r.offset, r.reason) for r in rejected.collect()} == {(3, "empty_id"), (5, "id_too_long")}


def test_batches_of_a_stream_are_handled_adaptively(spark):
    folder = run_folder(spark, "t-adaptive")
    frame(spark, [message(0, "1,a,8", 0), message(1, "1,a,8", 1), message(2, "2,a,1", 60)]).write.parquet(f"{folder}/input")
    seen = []

    def note(docs, batch_id):
        seen.append((docs.sparkSession.conf.get("spark.sql.adaptive.enabled"), [r.id for r in docs.collect()]))

    alerts.run_session_alerts(spark, folder_stream(spark, f"{folder}/input", frame(spark, []).schema), folder, index_writer=note)
    assert seen == [("true", ["(1,a,8,2)"])]


def test_running_job_takes_in_new_messages(spark):
    folder = run_folder(spark, "t-running-alerts")
    frame(spark, [message(0, "1,a,8", 0), message(1, "1,a,8", 1)]).write.parquet(f"{folder}/input")
    index = alerts.run_session_alerts(spark, folder_stream(spark, f"{folder}/input", frame(spark, []).schema), folder, every="1 second")
    try:
        index.query.processAllAvailable()
        assert index.latest(spark).isEmpty()
        frame(spark, [message(2, "2,a,1", 60)]).write.mode("append").parquet(f"{folder}/input")
        index.query.processAllAvailable()
        assert [r.id for r in index.latest(spark).collect()] == ["(1,a,8,2)"]
    finally:
        index.query.stop()


def test_counts_start_from_the_last_merge(spark):
    log = ChangeLog(run_folder(spark, "t-changes"), "id string", merge_every=2)
    for n in range(6):
        changes = [("a", 1), ("b", 1 if n % 2 == 0 else -1), (None, 1)]
        for _ in range(2):
            log(spark.createDataFrame(changes, "id string, change long"), n)
    assert {r.id: r["count"] for r in log.counts(spark).collect()} == {"a": 6, None: 6}
    assert {r.id: r["count"] for r in log.counts(spark, before=3).collect()} == {"a": 3, "b": 1, None: 3}
    assert Counter(r.change for r in log.batch(spark, 5).collect()) == {1: 2, -1: 1}
