"""Small hand-built inputs with known outputs, including the edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidepool.functions.render import window_label
from tidepool.operators.count_windows import count_window_average, count_window_tails
from tidepool.operators.index import documents
from tidepool.operators.lateness import trace_watermark
from tidepool.operators.scan import bucketed_scan
from tidepool.operators.windows import tumbling_count, tumbling_sum
from tidepool.plans.readings import alert_sessions, summary_text
from tidepool.plans.timed import parse_timed_lines
from tidepool.plans.words import line_tokens, word_totals
from tidepool.sources.logs import parse_log_line
from tidepool.sources.messages import parse_readings

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def ms_of(ts: datetime) -> int:
    """Epoch milliseconds of a collected timestamp (naive ones are UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - EPOCH) // timedelta(milliseconds=1)


def test_word_count_totals_and_running(spark):
    lines = spark.createDataFrame([(0, "Hola"), (1, "Hola Mundo"), (2, None), (3, "")],
                                  "seq long, value string")
    totals = {r.word: r.n for r in word_totals(lines).collect()}
    assert totals == {"hola": 2, "mundo": 1}
    toks = line_tokens(lines, keep=("seq",))
    running = bucketed_scan(toks, ["word"], ["seq", "position"], F.col("seq"),
                            F.lit(1).cast("long"), "n")
    got = sorted((r.seq, r.position, r.word, r.n) for r in running.collect())
    assert got == [(0, 0, "hola", 1), (1, 0, "hola", 2), (1, 1, "mundo", 1)]


def test_tokens_split_accented_letters(spark):
    lines = spark.createDataFrame([("¡Ubicación, UBICACIÓN! a_b 3x",)], "value string")
    words = [r.word for r in line_tokens(lines).orderBy("position").collect()]
    assert words == ["ubicaci", "n", "ubicaci", "n", "a_b", "3x"]


def test_count_window_average_pairs_and_truncation(spark):
    rows = [(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])] + [(10, 2, -3), (11, 2, -4)] \
        + [(12, 3, None), (13, 3, 9)]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    out = count_window_average(df, ["key"], ["seq"], F.col("seq"), "value")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 0, 2, 4), (1, 1, 2, 5), (2, 0, 2, -3)]
    tails = sorted(tuple(r) for r in count_window_tails(df, ["key"], "seq", "value").collect())
    assert tails == [(1, 4, 2, 1), (3, 13, 9, 1)]


def test_keyed_tumbling_sum(spark):
    rows = [(at(0), "K0", 3), (at(2000), "K1", 10), (at(4999), "K0", 4), (at(5000), "K0", 1),
            (at(16000), "K2", 6), (at(16500), "K2", None)]
    df = spark.createDataFrame(rows, "arrival timestamp, key string, value int")
    out = tumbling_sum(df, ["key"], "arrival", "value", "5 seconds")
    got = sorted((r.key, ms_of(r.window_start), r.total)
                 for r in out.collect())
    assert got == [("K0", 0, 7), ("K0", 5000, 1), ("K1", 0, 10), ("K2", 15000, 6)]


def test_log_window_labels(spark):
    rows = [(at(100), "1 INFO started"), (at(200), "2 ERROR disk full"), (at(4999), "3 INFO ok"),
            (at(5000), "4 INFO ok")]
    df = parse_log_line(spark.createDataFrame(rows, "file_modified timestamp, value string"),
                        F.col("value"))
    out = tumbling_count(df, ["key"], "file_modified", "5 seconds")
    got = sorted((r.key, r.label) for r in out.collect())
    assert got == [("ERROR", "Window: TimeWindow{start=0, end=5000}count: 1"),
                   ("INFO", "Window: TimeWindow{start=0, end=5000}count: 2"),
                   ("INFO", "Window: TimeWindow{start=5000, end=10000}count: 1")]


def test_window_label_text(spark):
    row = spark.range(1).select(window_label(F.lit(0), F.lit(5000), F.lit(3)).alias("s")).first()
    assert row.s == "Window: TimeWindow{start=0, end=5000}count: 3"


def _readings(spark):
    rows = [(0, "1,a,6"), (1000, "1,a,9"), (1000, "2,a,8"), (2000, "1,b,7"), (4000, "2,a,5"),
            (7000, "1,b,10"), (8000, "2,a,8"), (20000, "1,a,7"), (21000, "1,a,8")]
    df = spark.createDataFrame([(at(ms), line) for ms, line in rows], "arrival timestamp, line string")
    return parse_readings(df, F.col("line")).where(F.col("reason").isNull())


def test_session_alerts_and_documents(spark):
    sess = alert_sessions(_readings(spark))
    got = sorted((r.user_id, r.location, ms_of(r.session_start),
                  ms_of(r.session_end), r.avg_intensity, r.n)
                 for r in sess.collect())
    assert got == [(1, "a", 0, 6000, 7, 2), (1, "a", 20000, 26000, 7, 2), (1, "b", 2000, 12000, 8, 2)]
    docs = documents(sess, summary_text(F.col("user_id"), F.col("location"),
                                        F.col("avg_intensity"), F.col("n")))
    got_docs = sorted((r.id, r.body) for r in docs.collect())
    assert got_docs == [("(1,a,7,2)", '{"data":"(1,a,7,2)"}'), ("(1,b,8,2)", '{"data":"(1,b,8,2)"}')]


def test_session_buckets_smaller_than_gap(spark):
    sess = alert_sessions(_readings(spark), bucket="1 second")
    assert sess.count() == 3


def test_index_collapses_repeated_lines(spark):
    lines = [r.line for r in _readings(spark).select("line").collect()]
    df = spark.createDataFrame([(x,) for x in lines + ["2,a,8", "", "x" * 513]], "line string")
    assert documents(df, F.col("line")).count() == 8


def test_reading_parser_edge_cases(spark):
    cases = {"1,a,7,z": (1, "a", 7, None), "1,,7": (1, "", 7, None), "+1, a,007": (1, " a", 7, None),
             "1,a,": (None, None, None, "missing_field"), "1,a, 7": (None, None, None, "bad_intensity"),
             "1,a,7.0": (None, None, None, "bad_intensity"),
             "1,a,9223372036854775808": (None, None, None, "bad_intensity"),
             "x,a,7": (None, None, None, "bad_user"), "": (None, None, None, "missing_field"),
             "1,a,7\n": (None, None, None, "bad_intensity")}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "line string")
    got = {r.line: (r.user_id, r.location, r.intensity, r.reason)
           for r in parse_readings(df, F.col("line")).collect()}
    for line, want in cases.items():
        assert got[line] == want, line
    assert got[None][3] == "null_value"


def test_log_and_timed_parser_edge_cases(spark):
    logs = spark.createDataFrame([("1000  a",), ("x a",), ("1000",), ("1000 INFO\tx y",),
                                  ("   ",), (" 1000 INFO",)], "value string")
    got = {r.value: (r.ts_ms, r.key, r.reason) for r in parse_log_line(logs, F.col("value")).collect()}
    assert got["1000  a"] == (1000, "", None)
    assert got["x a"] == (None, None, "bad_time")
    assert got["1000"][2] == "missing_field"
    assert got["1000 INFO\tx y"] == (1000, "INFO\tx", None)
    assert got["   "][2] == "missing_field"
    assert got[" 1000 INFO"][2] == "bad_time"
    timed = spark.createDataFrame([("1000,",), ("1000,,x",), ("1000,5,z",), ("1000,4294967296",)],
                                  "line string")
    got = {r.line: (r.ts_ms, r.value, r.reason) for r in parse_timed_lines(timed).collect()}
    assert got["1000,"][2] == "missing_field"
    assert got["1000,,x"][2] == "bad_value"
    assert got["1000,5,z"] == (1000, 5, None)
    assert got["1000,4294967296"][2] == "bad_value"


def test_late_rows_per_record_rule(spark):
    rows = [(0, 1000, 1), (1, 6000, 2), (2, 2000, 4), (3, 3000, 8), (4, 9000, 16), (5, 9500, 32),
            (6, 5500, 64), (7, 20000, 128)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long, value long")
    traced = trace_watermark(df, ["seq"], F.col("seq"), "ts_ms", 1000, 5000)
    late = sorted(r.seq for r in traced.where("late").collect())
    assert late == [2, 3]
    kept = traced.where(~F.col("late")).groupBy("window_start_ms").agg(F.sum("value").alias("t"))
    assert sorted(tuple(r) for r in kept.collect()) == [(0, 1), (5000, 114), (20000, 128)]


def test_watermark_boundary(spark):
    df = spark.createDataFrame([(0, 1000), (1, 5999), (2, 1500), (3, 6000), (4, 1200)],
                               "seq long, ts_ms long")
    traced = trace_watermark(df, ["seq"], F.col("seq"), "ts_ms", 1000, 5000)
    late = {r.seq: r.late for r in traced.collect()}
    assert late[2] is False and late[4] is True
