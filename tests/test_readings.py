"""Sensor-topic queries against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidepool.plans import readings as R

CASES = [
    (R.reading_decode, R.READING_DECODE_SQL),
    (R.reading_quarantine, R.READING_QUARANTINE_SQL),
    (R.reading_replay_dedup, R.READING_REPLAY_DEDUP_SQL),
    (R.raw_reading_tap, R.RAW_READING_TAP_SQL),
    (R.threshold_filter, R.THRESHOLD_FILTER_SQL),
    (R.location_integer_mean, R.LOCATION_INTEGER_MEAN_SQL),
    (R.session_summaries, R.SESSION_SUMMARIES_SQL),
    (R.session_alerts, R.SESSION_ALERTS_SQL),
    (R.session_documents_per_session, R.SESSION_DOCUMENTS_PER_SESSION_SQL),
    (R.alerts_per_location_hourly, R.ALERTS_PER_LOCATION_HOURLY_SQL),
    (R.user_session_stats, R.USER_SESSION_STATS_SQL),
    (R.index_stream, R.INDEX_STREAM_SQL),
    (R.index_id_rejects, R.INDEX_ID_REJECTS_SQL),
    (R.top_users_by_readings, R.TOP_USERS_BY_READINGS_SQL),
    (R.producer_retry_report, R.PRODUCER_RETRY_REPORT_SQL),
    (R.late_message_report, R.LATE_MESSAGE_REPORT_SQL),
    (R.partition_offset_summary, R.PARTITION_OFFSET_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)
