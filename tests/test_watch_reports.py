"""Reports that watch the feeds: unusual readings, silent keys and log files read twice."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tidepool.plans import logs, metrics, readings

START = dt.datetime(2026, 3, 2)


def after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(readings.unusual_readings, readings.UNUSUAL_READINGS_SQL),
                                       (metrics.metric_silences, metrics.METRIC_SILENCES_SQL),
                                       (logs.log_file_copies, logs.LOG_FILE_COPIES_SQL)])
def test_watch_reports_match_sql(spark, request, tables, query, sql):
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    assert assert_same_rows(query(spark, request.getfixturevalue(tables)), con, sql) > 0


def write_readings(spark, folder, rows):
    """Made-up readings of user 1: seconds after the start, location and intensity."""
    rows = [(None, bytearray(f"1,{place},{value}", "utf-8"), "t", 0, i, after(at), 0) for i, (at, place, value) in enumerate(rows)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .write.parquet(f"{folder}/reading_messages.parquet")


@pytest.mark.parametrize("shift", [0, -50, 2**62])
def test_limit_is_the_99th_of_a_hundred(spark, tmp_path, shift):
    day = [(i, "a", i + shift) for i in range(1, 101)]
    asked = [(3600, "a", 99 + shift), (3601, "a", 100 + shift), (3602, "b", 900 + shift), (25 * 3600 - 1, "a", 200 + shift), (49 * 3600, "a", 999 + shift)]
    write_readings(spark, tmp_path, day + asked)
    got = {(r.offset, r.usual_max - shift) for r in readings.unusual_readings(spark, str(tmp_path)).collect()}
    # The 24 hours before the last reading's hour start a second after the reading before it.
    assert got == {(101, 99), (103, 100)}


def test_silences_by_hand(spark, tmp_path):
    # Made-up samples: p reports each second and rests from 9 to 60; q rests for good; r reports once.
    times = [("p", s) for s in [*range(10), *range(60, 70)]] + [("q", s) for s in range(5)] + [("r", 30), ("r ", 60), ("p", 60)]
    spark.createDataFrame([(i, after(s), key, None) for i, (key, s) in enumerate(times)], "seq long, arrival timestamp, key string, value int") \
        .write.parquet(f"{tmp_path}/metric_samples.parquet")
    spark.createDataFrame([(0, after(100))], "seq long, beat_at timestamp").write.parquet(f"{tmp_path}/heartbeats.parquet")
    got = {tuple(r) for r in metrics.metric_silences(spark, str(tmp_path)).collect()}
    # p pauses for 3.45 s on average, q for 1 s; p's last pause of 31 s counts as well.
    assert got == {("p", after(9), after(60), 2), ("p", after(69), None, 0), ("q", after(4), None, 18)}


@pytest.mark.parametrize("lines_per_range", [100_000, 2])
def test_copied_files_by_hand(spark, tmp_path, lines_per_range):
    files = {  # made up
        ("/l/a", 0): ["1 A x", "2 A y", "bad"], ("/l/b", 5): ["1 A x", "2 A y", "bad", "3 A z"], ("/l/c", 5): ["1 A x", "2 A y", "bad", "3 A z"],
        ("/l/d", 9): ["2 A y", "1 A x", "bad"], ("/l/a", 9): ["1 A x", "2 A y ", "bad"], ("/l/.e", 0): ["2 A y"]}
    rows = [(path, after(at), 3 * i + at, line) for (path, at), lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame([*rows, rows[0]], "file_path string, file_modified timestamp, line_no int, value string") \
        .write.parquet(f"{tmp_path}/log_lines.parquet")
    got = {(r.file_path, r.file_modified): tuple(r)[2:] for r in logs.log_file_copies(spark, str(tmp_path), lines_per_range).collect()}
    assert got == {
        ("/l/a", after(0)): (3, 0, None, None), ("/l/b", after(5)): (4, 3, "/l/a", after(0)), ("/l/c", after(5)): (4, 4, "/l/b", after(5)),
        ("/l/d", after(9)): (3, 0, None, None), ("/l/a", after(9)): (3, 1, "/l/a", after(0))}
