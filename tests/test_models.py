"""Learned-model jobs: output shape and the rules their results must keep."""

import random

import numpy as np
from pyspark.sql import functions as F
from logtally.plans import corpus as K
from logtally.plans.reviews import with_whole_rating


def test_approximate_top_words_agree_with_exact_counts(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {r.word: r.est_cnt for r in K.approx_top_words(spark, base, k=50).collect()}
    exact = {r.word: r.cnt for r in K.top_words(spark, base, k=50).select("word", F.col("cnt")).collect()}
    assert got == exact


def _ratings(spark):
    rnd = random.Random(5)
    items = [f"i{j:02d}" for j in range(40)]
    rows = []
    # made-up reviews: one reviewer rated almost the whole catalogue, the
    # others between one and twelve items; one row has no rating
    for j, asin in enumerate(items[:37]):
        rows.append(("heavy", asin, float(1 + j % 5)))
    for u in range(30):
        for asin in rnd.sample(items, rnd.randint(1, 12)):
            rows.append((f"r{u}", asin, float(rnd.randint(1, 5))))
    rows.append(("r0", "i39", None))
    rows.append(rows[5])
    return rows, spark.createDataFrame(rows, "reviewerID string, asin string, overall double")
