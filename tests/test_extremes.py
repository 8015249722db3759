"""The largest and smallest 64-bit values, long texts, and stream runs that go on later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_goldens import at
from tidepool.operators.count_windows import count_window_average
from tidepool.operators.index import documents
from tidepool.operators.lateness import trace_watermark
from tidepool.plans import readings
from tidepool.plans.readings import alert_sessions
from tidepool.plans.timed import parse_timed_lines
from tidepool.session import run_folder
from tidepool.streaming import jobs
from tidepool.streaming.sources import folder_stream
from tidepool.streaming.state import PairAverages

MOST, LEAST = 2**63 - 1, -2**63


def test_session_mean_of_two_largest_values(spark):
    rows = spark.createDataFrame([(1, "a", MOST, at(0)), (1, "a", MOST - 2, at(1000))],
                                 "user_id long, location string, intensity long, arrival timestamp")
    assert [r.avg_intensity for r in alert_sessions(rows).collect()] == [MOST - 1]


def test_count_window_mean_of_extremes(spark):
    rows = spark.createDataFrame([(1, 1, MOST), (2, 1, MOST), (3, 1, LEAST), (4, 1, LEAST + 1)], "seq long, key long, value long")
    got = count_window_average(rows, ["key"], ["seq"], F.col("seq"), "value").orderBy("bucket").collect()
    assert [r.avg for r in got] == [MOST, LEAST + 1]


def test_stream_pair_mean_truncates_toward_zero_without_overflow(spark):
    a, b = [MOST, LEAST, -3, -1, 5, LEAST], [MOST, LEAST + 1, 0, 0, -2, MOST]
    got = {}
    pairs = PairAverages(run_folder(spark, "t-extreme-pairs"), lambda df, _: got.update({r.bucket: r.avg for r in df.collect()}))
    pairs(spark.createDataFrame([(1, v, 2 * i + k) for i, two in enumerate(zip(a, b)) for k, v in enumerate(two, 1)],
                                "key long, value long, position long"), 0)
    assert got == {i: abs(x + y) // 2 * (1 if x + y >= 0 else -1) for i, (x, y) in enumerate(zip(a, b))}


def test_quantiles_are_readings_beyond_what_doubles_hold(spark, tmp_path):
    rows = [(b"1,a,9007199254740993", "t", 0, i, None) for i in range(5)]  # made-up readings of 2**53 + 1
    spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp") \
        .write.parquet(f"{tmp_path}/reading_messages.parquet")
    row = readings.approx_intensity_quantiles(spark, str(tmp_path)).first()
    assert (row.n, row.p50, row.p95) == (5, 2**53 + 1, 2**53 + 1)


def test_timed_lines_with_extreme_times(spark):
    lines = spark.createDataFrame([(1, f"{LEAST},1"), (2, f"{MOST},6")], "seq long, line string")
    parsed = parse_timed_lines(lines)
    assert [(r.ts_ms, r.reason) for r in parsed.orderBy("seq").collect()] == [(LEAST, None), (MOST, None)]
    traced = trace_watermark(parsed, ["seq"], F.lit(0), "ts_ms", 1000, 5000).orderBy("seq").collect()
    assert [r.late for r in traced] == [False, False]


def test_documents_keep_long_ids_when_asked(spark):
    texts = spark.createDataFrame([("x" * 600,), ("y",)], "t string")
    assert documents(texts, F.col("t")).count() == 1
    assert documents(texts, F.col("t"), valid_ids_only=False).count() == 2


def test_keyed_sums_go_on_after_a_default_run(spark, tmp_path):
    schema = "seq long, arrival timestamp, key string, value int"
    source, folder = str(tmp_path / "in"), str(tmp_path / "job")

    def add(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def run(**options):
        stream = folder_stream(spark, source, spark.read.parquet(source).schema)
        return jobs.run_keyed_window_sum(spark, stream, folder, **options)

    add((1, at(1_000), "a", 1), (2, at(2_000), "a", 2))
    run()
    add((3, at(11_000), "a", 5), (4, at(21_000), "a", 7))
    sink = run(end_of_input=True)
    got = sink.latest(spark, "key string, window_start timestamp, window_end timestamp, total long")
    assert sorted(r.total for r in got.collect()) == [3, 5, 7]
    with pytest.raises(RuntimeError, match="new folder"):
        run()
