"""Event-time sums line by line, and windows and sessions that a clock closes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.operators.clock import next_ticks
from tidepool.plans import metrics, readings, timed
from tidepool.session import run_folder
from tidepool.sources.tables import read_table
from tidepool.streaming import event_time, jobs
from tidepool.streaming.sources import folder_stream

LINE = "seq long, arrival timestamp, value string"
START = dt.datetime(2026, 3, 2)


def test_next_ticks(spark):
    moments, ticks = [5, 5, 10, 11, -7, 40], [10, 10, 0, 12, 39, None]
    for size in (3, 1_000_000):
        got = next_ticks(spark.createDataFrame([(m,) for m in moments], "m long"), F.col("m"),
                         spark.createDataFrame([(t,) for t in ticks], "t long"), F.col("t"), range_us=size)
        assert sorted(map(tuple, got.collect())) == [(-7, 0), (5, 10), (10, 10), (11, 12)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(metrics.live_keyed_window_sum, metrics.LIVE_KEYED_WINDOW_SUM_SQL),
                                       (readings.live_session_alerts, readings.LIVE_SESSION_ALERTS_SQL),
                                       (event_time.event_time_sum_stream, timed.EVENT_TIME_SUM_STREAM_SQL)])
def test_replays_match_sql(spark, request, tables, query, sql):
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    assert_same_rows(query(spark, request.getfixturevalue(tables)), con, sql)


def test_clock_closes_windows_by_hand(spark, tmp_path):
    # Made-up samples; more heartbeats close windows sooner, or at all, and change no total.
    def at(second):
        return START + dt.timedelta(seconds=second)

    samples = [(0, at(1), "p", 2), (1, at(4), "p", 3), (2, at(7), "q", None), (3, at(8), "p", 4)]
    for n, (beats, want) in enumerate([([6], [(0, 5, 6)]), ([5, 6, 30], [(0, 5, 5), (5, 4, 30)]), ([], [(0, 5, 7)])]):
        folder = f"{tmp_path}/{n}"
        spark.createDataFrame(samples, "seq long, arrival timestamp, key string, value int").write.parquet(f"{folder}/metric_samples.parquet")
        spark.createDataFrame([(i, at(b)) for i, b in enumerate(beats)], "seq long, beat_at timestamp").write.parquet(f"{folder}/heartbeats.parquet")
        got = metrics.live_keyed_window_sum(spark, folder).collect()
        assert sorted(((r.window_start - START).seconds, r.total, (r.closed_at - START).seconds) for r in got) == want


def line_frame(spark, lines, first=0):
    rows = [(first + i, START + dt.timedelta(seconds=first + i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE).coalesce(1)


@pytest.mark.parametrize("cuts", [[0, 3, 4, 9], [0, 9]])
def test_event_time_sums_do_not_depend_on_cuts(spark, cuts):
    # Made-up socket lines; values are powers of two so a sum shows which lines it holds.
    lines = ["1000,1", "6000,2", "2000,4", "bad", "3000,8", "9000,16", "9500,32", "5500,64", "20000,128"]
    folder, closed, dropped = run_folder(spark, "t-event-time"), [], 0
    for a, b in zip(cuts, cuts[1:]):
        line_frame(spark, lines[a:b], a).write.mode("append").parquet(f"{folder}/input")
        source = folder_stream(spark, f"{folder}/input", line_frame(spark, ["1,1"]).schema)
        sums, late = event_time.run_event_time_sum(spark, source, folder, on_totals=lambda df, n: closed.extend(
            (r.window_start.second, r.total) for r in df.collect()))
        dropped += late
    got = {r.window_start.second: (r.total, r.dropped) for r in sums.latest(spark).collect()}
    assert got == {0: (1, 2), 5: (114, 0), 20: (128, 0)}
    assert sorted(closed) == [(0, 1), (5, 114)] and dropped == 2
    assert [r.value for r in sums.read(spark, "late", "seq long, value int").orderBy("seq").collect()] == [4, 8]
    assert [r.line for r in sums.read(spark, "quarantine", "seq long, line string, reason string").collect()] == ["bad"]


def test_times_beyond_any_timestamp(spark, tmp_path):
    lines = ["-9223372036854775808,1", "1000,2", "9223372036854775807,6", "2000,3"]
    line_frame(spark, lines).write.parquet(f"{tmp_path}/timed_lines.parquet")
    assert [(r.window_start.second, r.total) for r in timed.event_time_sum(spark, str(tmp_path)).collect()] == [(0, 2)]
    assert [r.value for r in timed.late_timed_lines(spark, str(tmp_path)).collect()] == [3]
    got = event_time.event_time_sum_stream(spark, str(tmp_path)).collect()
    assert [(r.window_start.second, r.total, r.dropped) for r in got] == [(0, 2, 1)]


def test_running_window_sum_closes_without_input_and_resumes(spark):
    # Made-up samples, placed by the machine's clock.
    folder, seen = run_folder(spark, "t-live-run"), []
    schema = "seq long, arrival timestamp, key string, value int"
    for n in range(2):
        spark.createDataFrame([(n, START, "p", 2 + n)], schema).coalesce(1).write.mode("append").parquet(f"{folder}/input")
        source = folder_stream(spark, f"{folder}/input", spark.createDataFrame([], schema).schema)
        query = jobs.run_live_window_sum(spark, source, folder, window="1 second",
                                         on_totals=lambda df, _: seen.extend(r.total for r in df.collect()))
        try:
            for _ in range(60):
                if len(seen) > n:
                    break
                query.awaitTermination(0.5)
        finally:
            query.stop()
    assert Counter(seen) == {2: 1, 3: 1}
