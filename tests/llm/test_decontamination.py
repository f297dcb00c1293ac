"""Benchmark matches against a direct word-by-word comparison."""

import hashlib
import re

import pyarrow as pa
import pytest

from logtally.llm import decontamination
from logtally.llm.decontamination import benchmark_overlap, decontaminate, with_matches

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    own = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        pieces = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1 if size else 0):
            if tuple(own[i : i + size]) in pieces:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(own), len(hit), found


PASSAGE = "the quick brown fox jumps over the lazy dog near a quiet river at dawn"
ITEMS = [
    (1, PASSAGE),
    (2, "Zwölf Boxkämpfer jagen"),
    (3, "of of of of of of of of of of of of"),
    (4, "..."),
    (5, None),
    (6, PASSAGE),
    (None, "an item without number"),
]
DOCS = [
    (1, "Before. " + PASSAGE.upper() + " after"),
    (2, "quick brown fox jumps over the lazy dog near"),
    (3, "x quick brown fox jumps over the lazy dog near a x"),
    (4, "zwölf boxkämpfer jagen, zwölf boxkämpfer"),
    (5, "of " * 40),
    (6, None),
    (7, ""),
    (8, "??? !!!"),
    (9, ("filler words here " * 3000) + PASSAGE + (" river at dawn" * 2000)),
    (9, "An item, without number: an item"),
    (10, "the quick brown fox jumps over"),
    (11, "the lazy dog near a quiet river at dawn"),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_equal_direct_comparison(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in DOCS], "doc_id bigint, text string, found string")
    bench = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    rows = with_matches(docs, bench, "found", block_bytes=block_bytes).collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        n, n_hit, items = expected(row.text, [(i, t) for i, t in ITEMS if t])
        assert row.found.n_words == n
        assert sum(s.end - s.start for s in row.found.hits) == n_hit, row.doc_id
        assert {m.item_id for m in row.found.matches} == items
        for m in row.found.matches:
            own = words(row.text)[m.word : m.word + m.length]
            assert any(" ".join(own) in " ".join(words(t)) for i, t in ITEMS if i == m.item_id)
    longest = {m.item_id: (m.word, m.length) for m in rows[0].found.matches}
    assert longest[1] == longest[6] == (1, 15)


def test_a_long_item_copied_whole_is_one_match(monkeypatch):
    """Also where its occurrences are looked at in several slices."""
    long = " ".join(f"w{i * i % 7919}" for i in range(50_000))
    test = decontamination.build_test_block([4], pa.array([long]))
    for slice_size in (1 << 21, 20_000):
        monkeypatch.setattr(decontamination, "SLICE", slice_size)
        found = decontamination.search_texts(pa.array(["before it " + long + " after"]), pa.nulls(1), test).to_pylist()[0]
        assert found["hits"] == [{"start": 2, "end": 50_002}]
        assert found["matches"] == [{"item_id": 4, "word": 2, "length": 50_000}]


def test_affected_documents_go_and_the_rest_is_unchanged(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in DOCS], "doc_id bigint, text string, _m int")
    bench = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    kept = decontaminate(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 6, 7, 8, 10, 11]
    assert decontaminate(docs, bench.limit(0)).count() == len(DOCS)
    assert decontaminate(docs.limit(0), bench).count() == 0


def test_query_over_the_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    rows = benchmark_overlap(spark, base).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        n, n_hit, found = expected(texts[row.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(row)[1:6] == (n, n_hit, len(found), digest, n_hit > 0)
