"""Near-duplicate classes against exact similarities of small made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm.components import connected_components
from logtally.llm.near_duplicates import _band_keys, _pairs_across, deduplicate, distinct_shingles, near_duplicates, sketch, text_classes


def prose(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(4000)) for _ in range(n)]


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = "new" + str(rng.randrange(10**6))
    return out


def shingles(text):
    words = text.lower().replace(".", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = []
    for _ in range(12):  # families of edited copies
        first = prose(rng, 200)
        texts += [" ".join(first)] + [" ".join(edited(rng, first, rng.choice([1, 2, 3, 5, 9]))) for _ in range(6)]
    large = prose(rng, 150)
    texts += [" ".join(edited(rng, large, 2)) for _ in range(120)]
    texts += ["the same. Short text", "The same short TEXT", "one", "two", "", "", "?!", "?!", "...", None, None]
    texts += [texts[0]] * 30 + [" ".join(prose(rng, 20_000))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


def test_classes_hold_every_similar_pair(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    class_of = {bytes(r.key): r.class_id for r in text_classes(docs).collect()}
    texts = sorted({t for _, t in rows if t is not None})
    key = {t: class_of[hashlib.md5(t.encode()).digest()] for t in texts}
    sets = {t: shingles(t) for t in texts}
    parent = {t: t for t in texts}

    def root(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for i, a in enumerate(texts):
        for b in texts[:i]:
            union = sets[a] | sets[b]
            if union and len(sets[a] & sets[b]) / len(union) >= 0.8:
                parent[root(a)] = root(b)
    same = {(root(t), key[t]) for t in texts}
    assert len(same) == len({r for r, _ in same}) == len({k for _, k in same})
    least = {}
    for i, t in rows:
        if t is not None:
            least[root(t)] = min(i, least.get(root(t), i))
    assert all(key[t] == least[root(t)] for t in texts)


def test_copies_inside_a_shared_template_are_found(spark):
    rng = random.Random(11)
    template = prose(rng, 171)
    texts = []
    for _ in range(300):  # two texts of a pair have similarity 0.82, texts of different pairs 0.74
        both = prose(rng, 10)
        texts += [" ".join(template + both + prose(rng, 19)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r.class_id for r in text_classes(docs).collect()) == [i // 2 * 2 for i in range(600)]


def test_one_document_of_each_class_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, "no id here", "x"), (7000, "twice", "x"), (7000, "twice", "x")], "doc_id bigint, text string, text_key string")
    kept = deduplicate(docs)
    assert kept.columns == docs.columns
    ids = [(r.doc_id, r.text) for r in kept.collect()]
    classes = {r.class_id for r in text_classes(docs).collect()}
    assert sorted(i for i, t in ids if t is not None and i is not None) == sorted(c for c in classes if c is not None)
    assert sum(t is None for _, t in ids) == 2 and (None, "no id here") in ids
    assert deduplicate(docs.limit(0)).count() == 0


def test_registers_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(3)
    common, a, b = rng.integers(0, 1 << 63, 60), rng.integers(0, 1 << 63, 20), rng.integers(0, 1 << 63, 20)
    values = np.concatenate([common, a, common, b]).astype(np.uint64)
    registers = sketch(values, np.ones(160), np.array([0, 80, 160]), 2048)
    assert abs((registers[0] == registers[1]).mean() - 0.6) < 0.05
    # A heavier shingle wins registers in proportion to its weight.
    heavy = sketch(values[:80], np.where(np.arange(80) == 0, 20.0, 1.0), np.array([0, 80]), 2048)
    assert abs((heavy[0] == values[0]).mean() - 20 / 99) < 0.05


def test_a_word_repeated_often_does_not_part_similar_texts():
    rng = random.Random(2)
    texts = [" ".join(prose(rng, 24)) for _ in range(1000)]  # a copy with the repeats has similarity 0.8
    bands = _band_keys(pa.array(texts + [t + " again" * 500 for t in texts])).to_pylist()
    assert sum(not set(a) & set(b) for a, b in zip(bands[:1000], bands[1000:])) <= 3


def test_shingles_are_counted_per_text():
    (found, counts, first), *_ = distinct_shingles(pa.array(["a b c d e a b c d e a b c d e", "a b c d e", None, "a b"]))
    assert np.diff(first).tolist() == [5, 1, 0, 1]
    assert sorted(counts[:5].tolist()) == [2, 2, 2, 2, 3]
    assert found[first[1]] in found[:5]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    rng = random.Random(1)
    names = list(range(400))
    rng.shuffle(names)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame([(names[a], names[b]) for a, b in links], "a int, b int")).collect()}
    for group in (range(0, 41), range(100, 160), range(300, 302)):
        assert {found[names[i]] for i in group} == {min(names[i] for i in group)}


def test_query_gives_every_document_a_class(spark, data_root):
    out = near_duplicates(spark, f"{data_root}/sf0.001").collect()
    assert len(out) == 200 and len({r.class_id for r in out}) == sum(r.kept for r in out) < 200


def test_unrelated_texts_of_one_template_are_not_paired(spark):
    rng = random.Random(13)
    template = prose(rng, 171)
    texts = [" ".join(template + prose(rng, 29)) for _ in range(400)]
    texts += [" ".join(edited(rng, texts[i].split(), 3)) for i in range(0, 40, 2)]
    keyed = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("unhex(md5(text)) AS key", "text")
    alone = keyed.selectExpr("key", "key AS component")
    pairs = {frozenset((bytes(r.a), bytes(r.b))) for r in _pairs_across(keyed, alone, 0.8).collect()}
    key = [hashlib.md5(t.encode()).digest() for t in texts]
    sets = [shingles(t) for t in texts]
    alike = {
        frozenset((key[i], key[j]))
        for i in range(len(texts))
        for j in range(i)
        if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8
    }
    assert len(alike) >= 20 and alike <= pairs and len(pairs) < 1000
