"""Nearest vectors against scoring every pair."""

import numpy as np
import pytest

from logtally.llm import nearest as module
from logtally.llm.nearest import nearest, nearest_embeddings


def expected(vectors, queries, k):
    out = []
    for query_id, q in queries:
        scores = sorted((-int(np.floor(np.float64(v) * 1024).astype(np.int64) @ np.floor(np.float64(q) * 1024).astype(np.int64)), i) for i, v in vectors if i != query_id and len(v) == len(q))
        out += [(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 50])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(module, "QUERY_BLOCK", block // 5)
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(0, 0.2, 8).astype(np.float32).tolist()) for i in range(300)]
    good += [(300 + i, good[0][1]) for i in range(60)] + [(400, [0.5, 0.25]), (401, [0.1, -3.0]), (402, [1000.0] * 8), (403, [0.0] * 8)]
    bad = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] + [0.0] * 7), (None, [0.1] * 8), (504, [])]
    vectors = spark.createDataFrame(good + bad, "vec_id bigint, vector array<float>")
    queries = vectors.where("vec_id % 50 = 0 OR vec_id IS NULL")
    got = sorted(tuple(r) for r in nearest(vectors, queries, 7).collect())
    assert got == expected(good, [g for g in good if g[0] % 50 == 0], 7)
    again = queries.union(queries.where("vec_id = 50")).union(spark.createDataFrame([(50, [9.0] * 8)], queries.schema))
    assert sorted(tuple(r) for r in nearest(vectors, again, 7).collect()) == got
    assert nearest(vectors.limit(0), queries).count() == 0
    assert nearest(vectors, queries.limit(0)).count() == 0


def test_query_over_the_tables(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = [tuple(r) for r in rows]
    got = sorted(tuple(r) for r in nearest_embeddings(spark, f"{data_root}/sf0.01").collect())
    assert got == expected(vectors, [v for v in vectors if v[0] % 100 == 0], 10)
