"""Weights, scores and draws against a direct calculation."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm.resampling import bucket_gains, document_resampling, gain_planes, resample, text_weights

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest=1, buckets=10_000):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return words, [crc32(r.encode()) % buckets for r in runs]


def expected(docs, target):
    held, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(held.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((held[b] + 1) * (t_all + 10_000))))

    rows = {}
    for doc_id, text in docs:
        words, own = features(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows[doc_id] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words))
    eligible = sorted((-r[2], i) for i, r in rows.items() if r[3] >= 20)
    rank = {i: n + 1 for n, (_, i) in enumerate(eligible[: len(eligible) * 10 // 100])}
    return {i: (*r[:3], rank.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_bit_sliced_weights_equal_plain_sums(longest):
    rng = np.random.default_rng(5)
    short = [None, "", "?!", "Éa éa ÉA", "one", "one two one"] * 200
    texts = [*short, "x" * 5000, "the cat " * 40_000, " ".join(map(str, rng.integers(0, 99, 5000))), *short]
    for buckets in (64, 100, 10_000):
        gains = rng.integers(-9000, 9000, buckets)
        for own in (gains, np.zeros(buckets, np.int64), -np.abs(gains)):
            found = text_weights(pa.array(texts), gain_planes(own, longest)).to_pylist()
            for text, row in list(zip(texts, found, strict=True))[1190:1210]:
                words, runs = features(text, longest, buckets)
                assert row == {"n_words": len(words), "n_features": len(runs), "weight": int(own[runs].sum()) if runs else 0}


def test_gains_favour_what_the_target_has_more_of():
    gains = bucket_gains(np.array([10, 10, 0]), np.array([0, 10, 10]))
    assert gains[0] < gains[1] < gains[2]
    assert bucket_gains(np.zeros(4), np.zeros(4)).tolist() == [0] * 4


def test_documents_like_the_target_are_drawn(spark):
    plain = [(i, f"weather market river {i} " * 10, "x") for i in range(180)]
    alike = [(i, "prove the theorem by induction " * 10, "x") for i in range(180, 200)]
    odd = [(None, "prove the theorem by induction " * 10, "x"), (200, None, "x"), (201, "", "x"), (202, "theorem", "x"), (0, plain[0][1], "x")]
    docs = spark.createDataFrame(plain + alike + odd, "doc_id bigint, text string, eligible string")
    target = spark.createDataFrame([("a theorem we prove by induction",), (None,)], "text string")
    drawn = resample(docs, target)
    assert drawn.columns == docs.columns
    assert sorted(r.doc_id for r in drawn.collect()) == list(range(180, 200))
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == 20


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_query_over_the_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").select("text").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in document_resampling(spark, base).collect()} == expected(docs, target)
