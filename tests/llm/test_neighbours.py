"""Nearest vectors against brute force, with unusable and repeated vectors."""

from __future__ import annotations

import numpy as np

from tidepool.llm.neighbours import nearest_vectors


def test_nearest_vectors_match_brute_force(spark):
    made = np.random.default_rng(1).normal(size=(600, 20)).astype(np.float32)
    made[1:40] = made[0]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, []), (904, [None] * 20), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    for query in range(0, 600, 50):
        near = np.round(unit @ unit[query], 12)
        best = [i for i in np.lexsort([np.arange(600), -near]) if i != query][:5]
        assert [got[query, rank] for rank in range(1, 6)] == best
    assert len(got) == 60


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, i / 10]) for i in range(12)]
    vectors = spark.createDataFrame(rows + [rows[1]] * 7, "vec_id long, embedding array<float>").coalesce(1)
    got = nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]
