"""Operators against brute-force answers computed in plain Python."""

import random

from pyspark.sql import functions as F

from logtally.operators import relational as R


def _rows(spark, n=500, seed=3):
    rnd = random.Random(seed)
    # one hot key holds about a third of the rows
    data = [("hot" if rnd.random() < 0.33 else f"k{rnd.randrange(40)}", rnd.randrange(20), f"v{i}") for i in range(n)]
    data += [(None, 1, "null-key"), ("k1", None, "null-score")]
    return data, spark.createDataFrame(data, "key string, score int, val string").repartition(7)


def test_rank_all_matches_sorted_order(spark):
    data, df = _rows(spark)
    ranked = R.rank_all(df, [F.desc_nulls_last("score"), F.asc("val")])
    got = sorted((r.rank, r.val) for r in ranked.collect())
    expect = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
    assert [v for _, v in got] == [r[2] for r in expect]
    assert [k for k, _ in got] == list(range(1, len(data) + 1))


def test_rank_within_groups(spark):
    data, df = _rows(spark)
    ranked = {(r.key, r.val): r.rank for r in R.rank_within(df, ["key"], [F.desc_nulls_last("score"), F.asc("val")]).collect()}
    groups = {}
    for k, s, v in data:
        groups.setdefault(k, []).append((s, v))
    for k, members in groups.items():
        order = sorted(members, key=lambda m: (m[0] is None, -(m[0] or 0), m[1]))
        for pos, (_, v) in enumerate(order, 1):
            assert ranked[(k, v)] == pos


def test_top_k_per_group_and_best(spark):
    data, df = _rows(spark)
    top = R.top_k_per_group(df, ["key"], [F.desc_nulls_last("score"), F.asc("val")], 3)
    got = {}
    for r in top.collect():
        got.setdefault(r.key, []).append((r.rank, r.val))
    for k in {d[0] for d in data}:
        members = sorted([(s, v) for kk, s, v in data if kk == k], key=lambda m: (m[0] is None, -(m[0] or 0), m[1]))
        assert [v for _, v in sorted(got[k])] == [v for _, v in members[:3]]
    best = R.best_per_group(df, ["key"], [F.desc_nulls_last("score"), F.asc("val")])
    assert best.count() == len({d[0] for d in data})


def test_latest_per_key_prefers_later_and_nonnull(spark):
    rows = [
        ("a", 1, None, "x"),
        ("a", 1, 5.0, "y"),
        ("a", 0, 9.0, "z"),
        ("b", 2, None, "p"),
        ("b", 2, None, "p"),
    ]
    df = spark.createDataFrame(rows, "k string, t int, score double, payload string")
    got = {r.k: (r.t, r.score, r.payload) for r in R.latest_per_key(df, ["k"], ["t", "score"], ["payload"]).collect()}
    assert got == {"a": (1, 5.0, "y"), "b": (2, None, "p")}


def test_cogroup_counts_and_ratio(spark):
    left = spark.createDataFrame([("x",), ("x",), ("y",)], "item string")
    right = spark.createDataFrame([("y",), ("z",)], "item string")
    counts = R.cogroup_counts({"a": left, "b": right}, "item")
    rated = {r.item: (r.a, r.b, r.rate) for r in R.with_ratio(counts, "b", "a").collect()}
    assert rated == {"x": (2, 0, 0.0), "y": (1, 1, 1.0), "z": (0, 1, float("inf"))}


def test_top_k_plans_bounded(spark):
    _, df = _rows(spark)
    plan = R.top_k(df, [F.desc("score"), F.asc("val")], 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_heavy_hitters_match_brute_force(spark):
    from logtally.operators.sketches import heavy_hitters

    rnd = random.Random(11)
    # made-up values: one holds about a third of the rows, a few sit near the
    # 5% threshold and a long tail of single values fills the rest
    data = ["hot"] * 700 + ["near"] * 120 + ["below"] * 99 + [f"w{rnd.randrange(5)}" for _ in range(300)]
    data += [f"tail{i}" for i in range(900)] + [None] * 50
    rnd.shuffle(data)
    df = spark.createDataFrame([(v,) for v in data], "v string").repartition(6)
    got = {r.v: r.n for r in heavy_hitters(df, "v", 0.05, "n").collect()}
    values = [v for v in data if v is not None]
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    expect = {v: float(c) for v, c in counts.items() if c >= 0.05 * len(values)}
    assert got == expect
    assert "near" in got and "below" not in got


def test_with_next_matches_sorted_groups(spark):
    data, df = _rows(spark)
    got = {r.val: r.next_val for r in R.with_next(df, ["key"], [F.asc_nulls_first("score"), F.asc("val")], ["val"]).collect()}
    groups = {}
    for k, s, v in data:
        groups.setdefault(k, []).append((s is not None, s or 0, v))
    expect = {}
    for members in groups.values():
        order = [v for _, _, v in sorted(members)]
        for a, b in zip(order, order[1:] + [None]):
            expect[a] = b
    assert got == expect
