"""Overlap groups, connected components and the approximate queries, checked
against brute-force answers computed in plain Python from the same rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators.components import connected_components
from tidepool.operators.frequent_items import heavy_hitters
from tidepool.operators.sessions import overlap_groups
from tidepool.plans import readings, words


def _brute_groups(intervals):
    """Group ids (smallest start) by pairwise overlap and union-find, per key."""
    parent = list(range(len(intervals)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, (ki, si, ei) in enumerate(intervals):
        for j, (kj, sj, ej) in enumerate(intervals):
            if i < j and ki == kj and si < ej and sj < ei:
                parent[find(i)] = find(j)
    starts = defaultdict(list)
    for i, (_, s, _) in enumerate(intervals):
        starts[find(i)].append(s)
    return [min(starts[find(i)]) for i in range(len(intervals))]


@pytest.mark.parametrize("bucket_ms", [1, 7, 50, 10_000])
def test_overlap_groups_match_brute_force(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    intervals = []
    for _ in range(300):
        key = rng.choice("abc")
        start = rng.randint(0, 400)
        length = rng.choice([0, 1, 2, 5, 10, 30, 150])
        intervals.append((key, start, start + length))
    df = spark.createDataFrame([(i, k, s, e) for i, (k, s, e) in enumerate(intervals)],
                               "id long, k string, s long, e long")
    out = overlap_groups(df, ["k"], F.col("s"), F.col("e"), bucket_ms=bucket_ms)
    got = {r.id: r.group_start for r in out.collect()}
    want = _brute_groups(intervals)
    assert [got[i] for i in range(len(intervals))] == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 199), rng.randint(0, 199)) for _ in range(150)]
    chain = [(i, i + 1) for i in range(300, 340)]
    edges += chain
    vertices = sorted({v for e in edges for v in e} | {500, 501})
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp_members = defaultdict(list)
    for v in vertices:
        comp_members[find(v)].append(v)
    want = {v: min(comp_members[find(v)]) for v in vertices}
    vdf = spark.createDataFrame([(v,) for v in vertices], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(vdf, edf).collect()}
    assert got == want


def test_co_location_groups_match_brute_force(spark, sf001):
    sess = readings.session_summaries(spark, sf001).collect()
    by_loc = defaultdict(list)
    for r in sess:
        by_loc[r.location].append(r)
    users = sorted({r.user_id for r in sess})
    parent = {u: u for u in users}

    def find(u):
        while parent[u] != u:
            u = parent[u]
        return u

    for rows in by_loc.values():
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if a.session_start < b.session_end and b.session_start < a.session_end:
                    ra, rb = find(a.user_id), find(b.user_id)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for u in users:
        members[find(u)].append(u)
    want = {u: (min(members[find(u)]), len(members[find(u)])) for u in users}
    got = {r.user_id: (r.group_id, r.group_size)
           for r in readings.co_location_groups(spark, sf001).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    items = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    total = len(items)
    exact = Counter(items)
    got = {r.item: r.n_estimate for r in heavy_hitters(df, "item", 0.001, 0.0005).collect()}
    for word, n in exact.items():
        if n > 0.001 * total:
            assert word in got, word
        if n < 0.0005 * total:
            assert word not in got, word
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + 0.0005 * total


def test_approx_top_words_bounds(spark, sf001):
    exact = {r.word: r.n for r in words.word_count_totals(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in words.approx_top_words(spark, sf001).collect()}
    assert got
    for word, n in exact.items():
        if n > 0.001 * total:
            assert word in got
        if n < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + 0.0005 * total


def test_approx_distinct_users_within_tolerance(spark, sf001):
    dec = readings.reading_decode(spark, sf001)
    exact = {r.location: r.u for r in dec.groupBy("location")
             .agg(F.count_distinct("user_id").alias("u")).collect()}
    got = {r.location: r.users_estimate
           for r in readings.approx_distinct_users_per_location(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[k] >= 1 for k in exact)


def test_approx_distinct_texts_within_tolerance(spark, sf001):
    msgs = readings.messages(spark, sf001).where(F.col("value").isNotNull())
    hour = F.date_trunc("hour", F.col("timestamp"))
    exact = {r.h: r.c for r in msgs.groupBy(hour.alias("h"))
             .agg(F.count_distinct("value").alias("c")).collect()}
    got = {r.hour: r.texts_estimate for r in readings.approx_distinct_texts_hourly(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_within_rank_tolerance(spark, odd):
    dec = readings.reading_decode(spark, odd).select("location", "intensity").collect()
    values = defaultdict(list)
    for r in dec:
        values[r.location].append(r.intensity)
    got = {r.location: r for r in readings.approx_intensity_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for loc, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[loc]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (loc, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (loc, q)
