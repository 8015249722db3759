"""Tuning reports built on the same operators: log lag per host and session gaps."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.operators.occupancy import hourly_levels
from tidepool.plans import logs, readings


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_log_line_lag_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    assert_same_rows(logs.log_line_lag_report(spark, folder), con, logs.LOG_LINE_LAG_REPORT_SQL)


@pytest.mark.parametrize("tables,time_range", [("sf001", "10 minutes"), ("odd", "10 minutes"),
                                               ("odd", "2 seconds")])
def test_session_gap_profile(spark, request, tables, time_range):
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    df = readings.session_gap_profile(spark, folder, time_range=time_range)
    assert_same_rows(df, con, readings.SESSION_GAP_PROFILE_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_co_location_groups_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    assert_same_rows(readings.co_location_groups(spark, folder), con, readings.CO_LOCATION_GROUPS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(readings.location_occupancy, readings.LOCATION_OCCUPANCY_SQL),
                                       (readings.location_moves, readings.LOCATION_MOVES_SQL),
                                       (logs.log_message_templates, logs.LOG_MESSAGE_TEMPLATES_SQL),
                                       (readings.reading_outcomes, readings.READING_OUTCOMES_SQL)])
def test_session_reports_match_sql(spark, request, tables, query, sql):
    con = request.getfixturevalue("duck_sf001" if tables == "sf001" else "duck_odd")
    assert_same_rows(query(spark, request.getfixturevalue(tables)), con, sql)


def test_outcomes_account_for_every_message(spark, odd):
    counts = {r.outcome: r.n for r in readings.reading_outcomes(spark, odd).groupBy("outcome").agg(F.sum("messages").alias("n")).collect()}
    assert sum(counts.values()) == readings.messages(spark, odd).count()
    in_sessions = readings.session_summaries(spark, odd).agg(F.sum("n")).first()[0]
    assert counts["alert"] + counts.get("id_too_long", 0) == in_sessions


def test_outcomes_of_a_session_across_midnight(spark, tmp_path):
    # Made-up messages: a session over midnight, a lone reading, a weak one, a malformed one and two replays.
    def message(offset, text, hour, minute, second, day=2):
        return (None, text and bytearray(text, "utf-8"), "t", 0, offset, dt.datetime(2026, 3, day, hour, minute, second), 0)

    rows = [message(0, "1,a,9", 23, 59, 57), message(1, "1,a,9", 0, 0, 1, 3), message(2, "1,a,9", 12, 0, 0), message(3, "1,a,5", 12, 0, 1),
            message(4, None, 12, 0, 2), message(5, f"2,{'x' * 600},7", 1, 0, 0), message(6, f"2,{'x' * 600},7", 1, 0, 5)]
    rows += [rows[1], rows[4]]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .write.parquet(f"{tmp_path}/reading_messages.parquet")
    got = {(r.day.day, r.outcome): r.messages for r in readings.reading_outcomes(spark, str(tmp_path)).collect()}
    assert got == {(2, "alert"): 1, (3, "alert"): 1, (2, "lone"): 1, (2, "weak"): 1, (2, "malformed"): 1,
                   (2, "id_too_long"): 2, (3, "replay"): 1, (2, "replay"): 1}


def test_hourly_levels_match_counting(spark):
    rng, hour = random.Random(5), 3_600_000_000
    rows = [("a", s := rng.randrange(0, 5 * 60) * hour // 60, s + rng.choice([0, 1, 7, 60, 61, 200]) * hour // 60) for _ in range(120)]
    rows += [("b", -hour - 5, -hour + 5), ("c", 0, hour), ("c", hour, 2 * hour)]
    got = {(r.key, r.hour_us): (r.peak, r.peak_us, round(r.average, 9)) for r in hourly_levels(
        spark.createDataFrame(rows, "key string, a long, b long"), ["key"], F.col("a"), F.col("b")).collect()}
    want = {}
    for key in "abc":
        mine = [(a, b) for k, a, b in rows if k == key]
        for h in range(-3 * hour, 12 * hour, hour):
            spent = sum(max(0, min(b, h + hour) - max(a, h)) for a, b in mine)
            moments = {h} | {a for a, _ in mine if h <= a < h + hour}
            level = {m: sum(a <= m < b for a, b in mine) for m in moments}
            if spent:
                peak = max(level.values())
                want[key, h] = (peak, min(m for m in moments if level[m] == peak), round(spent / hour, 9))
    assert got == want


def test_moves_by_hand(spark, tmp_path):
    # Made-up readings, two for each stay: user 1 goes a, b, b, a and user 2 goes b, a.
    stays = [(1, "a", 0), (1, "b", 5_000), (1, "b", 9_000), (1, "a", 90_000), (2, "b", 0), (2, "a", 10)]
    rows = [(None, bytearray(f"{u},{place},9", "utf-8"), "t", 0, 2 * i + k, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s + k), 0)
            for i, (u, place, s) in enumerate(stays) for k in (0, 1)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .write.parquet(f"{tmp_path}/reading_messages.parquet")
    got = {(r.from_location, r.to_location): (r.moves, r.users, r.share) for r in readings.location_moves(spark, str(tmp_path)).collect()}
    assert got == {("a", "b"): (1, 1, 1.0), ("b", "a"): (2, 2, 1.0)}


def test_message_templates_by_hand(spark, tmp_path):
    lines = ["5 INFO took 12 ms", "3 INFO took 7 ms", "9 WARN", "8 INFO took  7 ms ", "x INFO took 1 ms"]  # made up
    rows = [("/l/a.log", dt.datetime(2026, 3, 2), i, line) for i, line in enumerate(lines)] + [("/l/b.log", dt.datetime(2026, 3, 2), 0, lines[0])]
    spark.createDataFrame([*rows, rows[0]], "file_path string, file_modified timestamp, line_no int, value string") \
        .write.parquet(f"{tmp_path}/log_lines.parquet")
    assert {tuple(r) for r in logs.log_message_templates(spark, str(tmp_path)).collect()} == {
        ("INFO", "took # ms", 3, 2, 3, 5), ("WARN", "", 1, 1, 9, 9), ("INFO", "took  # ms ", 1, 1, 8, 8)}
