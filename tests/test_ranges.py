"""Bucketed operators give the same rows whatever the range size.

The default ranges put a whole key into one range at test scale, so here the
ranges are made tiny (a few seq values, seconds of time) to force many
ranges per key and exercise the carry-in and stitching across them.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.plans import counts, metrics, readings, timed, words


@pytest.mark.parametrize("seq_range", [1, 7, 250])
def test_running_metric_sum_ranges(spark, sf001, duck_sf001, seq_range):
    df = metrics.running_metric_sum(spark, sf001, seq_range=seq_range)
    assert_same_rows(df, duck_sf001, metrics.RUNNING_METRIC_SUM_SQL)


@pytest.mark.parametrize("seq_range", [1, 13])
def test_count_window_average_ranges(spark, odd, duck_odd, seq_range):
    df = counts.count_window_average(spark, odd, seq_range=seq_range)
    assert_same_rows(df, duck_odd, counts.COUNT_WINDOW_AVERAGE_SQL)


@pytest.mark.parametrize("seq_range", [1, 5])
def test_word_count_running_ranges(spark, odd, duck_odd, seq_range):
    df = words.word_count_running(spark, odd, seq_range=seq_range)
    assert_same_rows(df, duck_odd, words.WORD_COUNT_RUNNING_SQL)


@pytest.mark.parametrize("per_range", [1, 50])
def test_late_message_report_ranges(spark, odd, duck_odd, per_range):
    df = readings.late_message_report(spark, odd, offsets_per_range=per_range)
    assert_same_rows(df, duck_odd, readings.LATE_MESSAGE_REPORT_SQL)


@pytest.mark.parametrize("arrival_range", ["1 second", "7 seconds"])
def test_watermark_ranges(spark, odd, duck_odd, arrival_range):
    df = timed.traced(spark, odd, arrival_range=arrival_range) \
        .select("seq", "ts_ms", "watermark_ms", "late")
    assert_same_rows(df, duck_odd, timed.WATERMARK_TRACE_SQL)
    sums = timed.windowed_sum(spark, odd, arrival_range=arrival_range).drop("kept")
    assert_same_rows(sums, duck_odd, timed.EVENT_TIME_SUM_SQL)


@pytest.mark.parametrize("bucket", ["1 second", "3 seconds", "1 minute"])
def test_session_buckets(spark, odd, duck_odd, bucket):
    df = readings.session_summaries(spark, odd, bucket=bucket)
    assert_same_rows(df, duck_odd, readings.SESSION_SUMMARIES_SQL)


def test_sessions_do_not_depend_on_bucket_at_scale(spark, sf001):
    a = readings.session_summaries(spark, sf001, bucket="2 seconds")
    b = readings.session_summaries(spark, sf001, bucket="1 day")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("n") > 2).count() > 0
