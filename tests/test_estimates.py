"""Estimates and samples within their stated bounds, learned models above
their quality floors, and frequent item sets against brute force."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from logtally.plans import clickstream as C
from logtally.plans import corpus as K
from logtally.plans import platforms as P
from logtally.plans import reviews as RV
from logtally.functions import text as T


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_words_within_five_percent(spark, base):
    lines = spark.read.parquet(f"{base}/text_lines.parquet")
    stop = T.stop_words_from(spark.read.parquet(f"{base}/stop_words.parquet"))
    est = {r.corpus: r.approx_words for r in K.distinct_words_estimate(lines, stop).collect()}
    exact = {r.corpus: r.n for r in K.word_counts(lines, stop, by=["corpus"]).groupBy("corpus").agg(F.count("*").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for c in exact:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]


def test_daily_users_within_five_percent(spark, base):
    rec = spark.read.parquet(f"{base}/device_log.parquet")
    est = {(r.day, r.platform): r.est_users for r in P.daily_users_estimate(rec).collect()}
    exact = {(r.day, r.platform): r.users for r in P.daily_users(rec).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_item_sessions_within_five_percent(spark, base):
    clicks = spark.read.parquet(f"{base}/click_log.parquet")
    est = {r.item_id: r.est_sessions for r in C.item_session_estimates(clicks).collect()}
    exact = {
        r.item_id: r.n
        for r in clicks.where("item_id is not null").groupBy("item_id").agg(F.count_distinct("session_id").alias("n")).collect()
    }
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantiles_rank_error(spark, base):
    clicks = spark.read.parquet(f"{base}/click_log.parquet")
    got = {r.quantile: r.seconds for r in C.duration_quantiles(clicks).collect()}
    v = C.valid_clicks(clicks).groupBy("session_id").agg(F.min("event_time").alias("a"), F.max("event_time").alias("b"))
    durations = sorted(r[0] for r in v.select(F.timestamp_diff("MICROSECOND", "a", "b") / 1e6).collect())
    n = len(durations)
    for q, s in got.items():
        lo = sum(1 for d in durations if d < s)
        hi = sum(1 for d in durations if d <= s)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_heavy_hitters_exact_threshold(spark, base):
    clicks = spark.read.parquet(f"{base}/click_log.parquet")
    valid = C.valid_clicks(clicks)
    total = valid.count()
    exact = {r.item_id: r.n for r in valid.groupBy("item_id").agg(F.count("*").alias("n")).collect()}
    got = {r.item_id: r.est_clicks for r in C.heavy_items(clicks).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.01 * exact[k] for k, v in got.items())


def test_frequent_sets_match_brute_force(spark):
    # made-up baskets: session -> items
    baskets = {1: "abc", 2: "abd", 3: "ab", 4: "acd", 5: "bcd", 6: "ab", 7: "e", 8: "abcd"}
    rows = [(s, i, "2022-03-01T00:00:00Z") for s, items in baskets.items() for i in items]
    rows.append((9, None, None))
    clicks = spark.createDataFrame(rows, "session_id bigint, item_id string, ts string")
    n = 8
    min_count = max(2, math.ceil(0.3 * n))
    got = {tuple(r.items): r.sessions for r in C.frequent_sets(clicks, min_share=0.3).collect()}
    expect = {}
    universe = sorted(set("".join(baskets.values())))
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            c = sum(1 for items in baskets.values() if set(combo) <= set(items))
            if c >= min_count:
                expect[combo] = c
    assert got == expect


def test_co_clicked_pairs_match_brute_force(spark, base):
    clicks = spark.read.parquet(f"{base}/click_log.parquet")
    rows = clicks.where("item_id is not null").select("session_id", "item_id").distinct().collect()
    sessions = {}
    for r in rows:
        sessions.setdefault(r.session_id, set()).add(r.item_id)
    pairs = {}
    for items in sessions.values():
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    expect = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.item_a, r.item_b, r.sessions) for r in C.co_clicked_pairs(clicks, 20, seed_items=5).orderBy("rank").collect()]
    assert got == [(a, b, c) for (a, b), c in expect]


def test_stratified_sample_bounds(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.1/reviews.parquet")
    sample = RV.stratified_sample(reviews)
    assert sample.count() == RV.stratified_sample(reviews).count()
    n = {r.overall: r.c for r in RV.with_whole_rating(reviews).groupBy("overall").agg(F.count("*").alias("c")).collect()}
    kept = {r.overall: r.c for r in sample.groupBy("overall").agg(F.count("*").alias("c")).collect()}
    for r, total in n.items():
        assert abs(kept.get(r, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 2
