"""Log, socket-line, metric, count-window and word queries against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidepool.plans import counts, logs, metrics, timed, words

CASES = [
    (logs.log_directory_scan, logs.LOG_DIRECTORY_SCAN_SQL),
    (logs.log_line_parse, logs.LOG_LINE_PARSE_SQL),
    (logs.log_line_quarantine, logs.LOG_LINE_QUARANTINE_SQL),
    (logs.log_window_count, logs.LOG_WINDOW_COUNT_SQL),
    (logs.log_level_hourly, logs.LOG_LEVEL_HOURLY_SQL),
    (logs.log_top_keys_hourly, logs.LOG_TOP_KEYS_HOURLY_SQL),
    (timed.timed_line_parse, timed.TIMED_LINE_PARSE_SQL),
    (timed.timed_line_quarantine, timed.TIMED_LINE_QUARANTINE_SQL),
    (timed.watermark_trace, timed.WATERMARK_TRACE_SQL),
    (timed.late_timed_lines, timed.LATE_TIMED_LINES_SQL),
    (timed.event_time_sum, timed.EVENT_TIME_SUM_SQL),
    (timed.event_time_sum_wide, timed.EVENT_TIME_SUM_WIDE_SQL),
    (metrics.metric_sample_checks, metrics.METRIC_SAMPLE_CHECKS_SQL),
    (metrics.keyed_window_sum, metrics.KEYED_WINDOW_SUM_SQL),
    (metrics.running_metric_sum, metrics.RUNNING_METRIC_SUM_SQL),
    (counts.count_window_average, counts.COUNT_WINDOW_AVERAGE_SQL),
    (counts.count_window_tails, counts.COUNT_WINDOW_TAILS_SQL),
    (words.text_line_tokens, words.TEXT_LINE_TOKENS_SQL),
    (words.word_count_totals, words.WORD_COUNT_TOTALS_SQL),
    (words.word_count_by_source, words.WORD_COUNT_BY_SOURCE_SQL),
    (words.documents_word_count, words.DOCUMENTS_WORD_COUNT_SQL),
    (words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)
