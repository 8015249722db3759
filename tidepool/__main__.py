"""Run one query over a folder of landed tables and write its rows.

    python -m tidepool list
    python -m tidepool run session_alerts /data/landed /data/out/session_alerts

The output is written as Parquet (overwriting ``out``).  Submit with
``spark-submit -m tidepool ...`` or run where a Spark session can be built.
"""

from __future__ import annotations

import argparse
import sys

from tidepool.plans import counts, logs, metrics, readings, timed, words
from tidepool.session import build_session

TABLE_QUERIES = {
    fn.__name__: fn for fn in [
        readings.reading_decode, readings.reading_quarantine, readings.reading_replay_dedup,
        readings.raw_reading_tap, readings.threshold_filter, readings.location_integer_mean,
        readings.session_summaries, readings.session_alerts, readings.session_documents_per_session,
        readings.alerts_per_location_hourly, readings.user_session_stats,
        readings.co_location_groups, readings.session_gap_profile, readings.index_stream,
        readings.index_id_rejects, readings.index_upsert, readings.top_users_by_readings,
        readings.producer_retry_report, readings.late_message_report,
        readings.partition_offset_summary, readings.approx_distinct_users_per_location,
        readings.approx_intensity_quantiles, readings.approx_distinct_texts_hourly,
        logs.log_directory_scan, logs.log_line_parse, logs.log_line_quarantine,
        logs.log_window_count, logs.log_level_hourly, logs.log_top_keys_hourly,
        logs.log_line_lag_report, timed.timed_line_parse, timed.timed_line_quarantine,
        timed.watermark_trace, timed.late_timed_lines, timed.event_time_sum,
        timed.event_time_sum_wide, metrics.metric_sample_checks, metrics.keyed_window_sum,
        metrics.running_metric_sum, counts.count_window_average, counts.count_window_tails,
        words.text_line_tokens, words.word_count_totals, words.word_count_by_source,
        words.word_count_running, words.top_words, words.approx_top_words,
        words.documents_word_count,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(TABLE_QUERIES))
    run.add_argument("tables_dir")
    run.add_argument("out")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(TABLE_QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    TABLE_QUERIES[args.query](spark, args.tables_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
