"""Properties: sessions and ordered scans equal simple Python models whatever
the range size and the partitioning of the input."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.scan import bucketed_scan
from tidepool.operators.sessions import sessionize

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 200),
                          st.integers(-50, 50)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_sessions(rows, gap):
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    out = []
    for k, items in by_key.items():
        items.sort()
        start, last, total, n = items[0][0], items[0][0], items[0][1], 1
        for t, v in items[1:]:
            if t - last > gap:
                out.append((k, start, last, total, n))
                start, total, n = t, 0, 0
            last, total, n = t, total + v, n + 1
        out.append((k, start, last, total, n))
    return sorted(out)


@SETTINGS
@given(rows=ROWS, gap=st.integers(0, 20), bucket=st.integers(1, 50), parts=st.integers(1, 5))
def test_sessions_match_model(spark, rows, gap, bucket, parts):
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(parts)
    got = sessionize(df, ["k"], F.col("t"), F.col("v"), gap, bucket_ms=bucket)
    assert sorted(tuple(r) for r in got.select("k", "first_ms", "last_ms", "total", "n").collect()) \
        == model_sessions(rows, gap)


@SETTINGS
@given(rows=ROWS, bucket=st.integers(1, 50), parts=st.integers(1, 5))
def test_running_sums_match_model(spark, rows, bucket, parts):
    indexed = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "i long, k string, t long, v long").repartition(parts)
    bucket_col = F.floor(F.col("t") / bucket)
    got = bucketed_scan(df, ["k"], ["t", "i"], bucket_col, F.col("v"), "s")
    before = bucketed_scan(df, ["k"], ["t", "i"], bucket_col, F.col("t"), "m", how="max",
                           frame="before")
    want, want_max = {}, {}
    for i, k, t, v in indexed:
        earlier = [(t2, i2, v2) for i2, k2, t2, v2 in indexed if k2 == k and (t2, i2) <= (t, i)]
        want[i] = sum(v2 for _, _, v2 in earlier)
        strictly = [t2 for t2, i2, _ in earlier if (t2, i2) < (t, i)]
        want_max[i] = max(strictly) if strictly else None
    assert {r.i: r.s for r in got.collect()} == want
    assert {r.i: r.m for r in before.collect()} == want_max


# Small made-up keyed values: a hot key, negatives and nulls.
VALUES = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]),
                            st.one_of(st.none(), st.integers(-9, 9))), min_size=1, max_size=40)
STREAM_SETTINGS = settings(max_examples=4, deadline=None,
                           suppress_health_check=[HealthCheck.function_scoped_fixture])


@STREAM_SETTINGS
@given(values=VALUES, cuts=st.lists(st.integers(1, 39), max_size=3, unique=True))
def test_stream_state_does_not_depend_on_batch_cuts(spark, values, cuts):
    from tidepool.session import run_folder
    from tidepool.streaming import jobs
    from tidepool.streaming.sources import folder_stream
    rows = [(i, f"k{k}", k, v) for i, (k, v) in enumerate(values)]
    bounds = sorted({c for c in cuts if c < len(rows)}) + [len(rows)]
    folder = run_folder(spark, "p-cuts")
    schema = "seq long, key string, key_id long, value int"
    empty = spark.createDataFrame([], schema).schema
    start = 0
    for end in bounds:
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append") \
            .parquet(f"{folder}/input")
        start = end
        stream = folder_stream(spark, f"{folder}/input", empty, max_files_per_trigger=1)
        pairs = jobs.run_count_window_average(
            spark, stream.select("seq", F.col("key_id").alias("key"), F.col("value").cast("long")),
            f"{folder}/pairs")
        running = jobs.run_running_sum(spark, stream.select("seq", "key", "value"), f"{folder}/running")
    want_pairs, want_running, pending, count, total = [], {}, {}, defaultdict(int), defaultdict(int)
    for seq, key, key_id, v in rows:
        if v is None:
            continue
        total[key] += v
        want_running[seq] = total[key]
        if key_id in pending:
            s = pending.pop(key_id) + v
            want_pairs.append((key_id, count[key_id], 2, int(s / 2)))
            count[key_id] += 1
        else:
            pending[key_id] = v
    got_pairs = sorted(tuple(r) for r in pairs.latest(spark, "key long, bucket long, n long, avg long")
                       .select("key", "bucket", "n", "avg").collect())
    got_running = {r.seq: r.running_total for r in
                   running.latest(spark, "seq long, key string, value int, running_total long").collect()}
    assert got_pairs == sorted(want_pairs)
    assert got_running == want_running
