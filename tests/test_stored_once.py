"""Rows that come again are handed on once, without state in memory."""

from __future__ import annotations

import datetime as dt

from tidepool.session import run_folder
from tidepool.sinks.once import StoredOnce
from tidepool.streaming import alerts
from tidepool.streaming.sources import folder_stream


def test_rows_are_handed_on_once(spark):
    seen = []
    sink = StoredOnce(run_folder(spark, "t-once"), ["n", "part"], None, lambda rows, n: seen.append((n, sorted(r.text for r in rows.collect()))))
    batches = [[(1, "a", "one"), (1, "a", "one"), (1, "b", "two"), (None, "a", "none")],
               [(1, "b", "two"), (None, "a", "none"), (2, "a", "three")], [(2, "a", "three")]]
    for batch_id in (0, 1, 1, 2, 0):  # a batch that is replayed gives the same rows again
        sink(spark.createDataFrame(batches[batch_id], "n long, part string, text string"), batch_id)
    first = (0, ["none", "one", "two"])
    assert seen == [first, (1, ["three"]), (1, ["three"]), (2, []), first]


def test_session_job_keeps_no_message_ids_as_stream_state(spark):
    folder = run_folder(spark, "t-stateless")
    # Made-up messages, the last of which is delivered twice.
    messages = spark.createDataFrame([(bytearray(b"1,a,8"), "t", 0, n, dt.datetime(2026, 3, 4, 0, 0, n)) for n in (0, 1, 2, 2)],
                                     "value binary, topic string, partition int, offset long, timestamp timestamp")
    messages.write.parquet(f"{folder}/input")
    index = alerts.run_session_alerts(spark, folder_stream(spark, f"{folder}/input", messages.schema), folder)
    assert index.query.lastProgress.stateOperators == []
    assert sorted(r.offset for r in spark.read.parquet(f"{folder}/messages").collect()) == [0, 1, 2]
