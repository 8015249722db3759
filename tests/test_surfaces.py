"""Index merge, failure mode, directory watch and plan shapes."""

from __future__ import annotations

import gzip
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.plans import logs, metrics, readings, timed, words
from tidepool.session import run_folder
from tidepool.sources.logs import parse_log_line, watch_directory
from tidepool.sources.messages import readings as decode_readings

WRITTEN_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_index_upsert_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    df = readings.index_upsert(spark, folder, written_at=F.lit(WRITTEN_AT))
    assert_same_rows(df, con, readings.index_upsert_sql("2026-04-01 00:00:00+00"))


def test_index_upsert_twice_keeps_bodies(spark, odd):
    once = readings.index_upsert(spark, odd, written_at=F.lit(WRITTEN_AT))
    from tidepool.operators.index import upsert_index
    twice = upsert_index(once, readings.session_alerts(spark, odd), F.lit(WRITTEN_AT))
    a = {r.doc_id: (r.body, r.version) for r in once.collect()}
    b = {r.doc_id: (r.body, r.version) for r in twice.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][0] == b[k][0] for k in a)
    new_ids = {r.id for r in readings.session_alerts(spark, odd).collect()}
    assert all(b[k][1] == a[k][1] + (1 if k in new_ids else 0) for k in a)


def test_decode_fail_mode_raises(spark, odd):
    msgs = readings.messages(spark, odd)
    with pytest.raises(Exception, match="malformed input"):
        decode_readings(msgs, on_error="fail").count()
    with pytest.raises(Exception, match="malformed input"):
        logs.log_line_parse(spark, odd, on_error="fail").count()
    with pytest.raises(Exception, match="malformed input"):
        timed.timed_line_parse(spark, odd, on_error="fail").count()
    clean = msgs.where(F.col("value").isNotNull()).limit(0)
    assert decode_readings(clean, on_error="fail").count() == 0


def test_directory_watch_reads_each_visible_file_once(spark, tmp_path):
    # Made-up log files for the test, including hidden, temporary and compressed ones.
    root = tmp_path / "logs"
    (root / "node-1").mkdir(parents=True)
    (root / "_temporary").mkdir()
    (root / "node-1" / "app.log").write_text("1000 INFO started\n2000 WARN  slow\nbad line\n")
    (root / "node-1" / ".app.log.swp").write_text("3000 INFO hidden\n")
    (root / "_temporary" / "part.log").write_text("4000 INFO temp\n")
    with gzip.open(root / "node-1" / "old.log.gz", "wt") as out:
        out.write("5000 ERROR disk\n")
    folder = run_folder(spark, "t-watch")
    stream = watch_directory(spark, str(root))
    parsed = parse_log_line(stream, F.col("value")).select("file_path", "value", "ts_ms", "key", "reason")
    query = parsed.writeStream.format("parquet").option("path", f"{folder}/out") \
        .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    first = {(os.path.basename(r.file_path), r.value, r.key, r.reason)
             for r in spark.read.parquet(f"{folder}/out").collect()}
    assert first == {("app.log", "1000 INFO started", "INFO", None),
                     ("app.log", "2000 WARN  slow", "WARN", None),
                     ("app.log", "bad line", None, "bad_time"),
                     ("old.log.gz", "5000 ERROR disk", "ERROR", None)}
    time.sleep(1.1)
    (root / "node-1" / "app.log.1").write_text("6000 INFO rotated\n")
    query = parsed.writeStream.format("parquet").option("path", f"{folder}/out") \
        .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(f"{folder}/out").count() == 5


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [readings.session_alerts, readings.reading_decode,
                                   logs.log_window_count, timed.event_time_sum,
                                   metrics.running_metric_sum, words.word_count_running])
def test_table_plans_stay_in_the_jvm(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas",
                        "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(metrics.keyed_window_sum(spark, sf0001))
    assert "PushedFilters: [IsNotNull(value)" in plan
    assert "ReadSchema: struct<arrival:timestamp,key:string,value:int>" in plan
    plan = _plan(readings.index_stream(spark, sf0001))
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_merge_landed_keeps_each_message_once(spark, odd):
    from tidepool.sources.messages import MESSAGE_ID, distinct_messages, merge_landed
    msgs = readings.messages(spark, odd)
    landed = distinct_messages(msgs.where(F.col("offset") % 2 == 0))
    merged = merge_landed(landed, msgs)
    assert merged.count() == msgs.select(*MESSAGE_ID).distinct().count()
    assert merged.groupBy(*MESSAGE_ID).count().where("count > 1").count() == 0


def test_log_directory_job_writes_labels_and_quarantine(spark, tmp_path):
    from tidepool.streaming.jobs import run_log_directory
    # Made-up log files for the test.
    root = tmp_path / "logs"
    root.mkdir()
    (root / "a.log").write_text("1000 INFO up\n1001 INFO ok\nnot-a-number INFO\n")
    (root / ".b.log").write_text("1000 INFO hidden\n")
    folder = run_folder(spark, "t-logjob")
    sink = run_log_directory(spark, str(root), folder, end_of_input=True)
    windows = sink.latest(spark).collect()
    assert [(r.key, r.n) for r in windows] == [("INFO", 2)]
    labels = [r.value for r in spark.read.text(f"{folder}/labels").collect()]
    assert len(labels) == 1 and labels[0].endswith("}count: 2")
    bad = spark.read.parquet(f"{folder}/quarantine").collect()
    assert [(r.value, r.reason) for r in bad] == [("not-a-number INFO", "bad_time")]


def test_log_directory_job_counts_a_file_older_than_the_last_one(spark, tmp_path):
    from tidepool.streaming.jobs import run_log_directory
    # Made-up log files for the test.
    root = tmp_path / "late-logs"
    root.mkdir()
    folder = run_folder(spark, "t-latelog")
    for name, modified in (("new.log", 1_772_500_000), ("old.log", 1_772_400_000)):
        (root / name).write_text("1000 INFO up\n")
        os.utime(root / name, (modified, modified))
        sink = run_log_directory(spark, str(root), folder, end_of_input=name == "old.log")
    assert sum(r.n for r in sink.latest(spark).collect()) == 2


def test_log_watch_keeps_taking_in_files(spark, tmp_path):
    from tidepool.sinks.upsert import UpsertSink
    from tidepool.streaming.jobs import run_log_directory
    # Made-up log files; both come while the watch is running, and no later one closes the last window.
    root = tmp_path / "watched"
    root.mkdir()
    folder = run_folder(spark, "t-watch")
    windows = UpsertSink(f"{folder}/windows", ["key", "window_start"])
    schema = "key string, window_start timestamp, window_end timestamp, n long, label string"
    queries = run_log_directory(spark, str(root), folder, window="1 second", every="1 second")
    try:
        for n in (1, 2):
            (root / f"{n}.log").write_text("1000 INFO up\n")
            for _ in range(60):
                if sum(r.n for r in windows.latest(spark, schema).collect()) == n:
                    break
                queries[1].awaitTermination(0.5)
        assert sum(r.n for r in windows.latest(spark, schema).collect()) == 2
    finally:
        for query in queries:
            query.stop()


def test_command_line_lists_and_runs(spark, sf0001, tmp_path, capsys):
    from tidepool.__main__ import TABLE_QUERIES, main
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(TABLE_QUERIES) and any(l.startswith("session_alerts:") for l in listed)
    out = str(tmp_path / "alerts")
    assert main(["run", "session_alerts", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == readings.session_alerts(spark, sf0001).count()


def test_topic_options():
    from tidepool.sources.messages import topic_options
    opts = topic_options("broker-1:9092,broker-2:9092", "sensor-readings", group_id_prefix="alerts",
                         maxOffsetsPerTrigger=100000)
    assert opts == {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
                    "subscribe": "sensor-readings", "startingOffsets": "latest",
                    "groupIdPrefix": "alerts", "maxOffsetsPerTrigger": "100000"}
    with pytest.raises(ValueError):
        topic_options("", "t")


def test_shuffles_freed_restores_the_setting(spark):
    from tidepool.session import FREE_SHUFFLES, shuffles_freed
    before = spark.conf.get(FREE_SHUFFLES, None)
    with pytest.raises(ValueError), shuffles_freed(spark):
        assert spark.conf.get(FREE_SHUFFLES) == "true"
        assert spark.range(100).groupBy((F.col("id") % 7).alias("k")).count().checkpoint().count() == 7
        raise ValueError
    assert spark.conf.get(FREE_SHUFFLES, None) == before
