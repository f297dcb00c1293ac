"""Fingerprints and components against a comparison of all pairs."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from logtally.llm.simhash import document_fingerprints, with_component, with_fingerprint


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Least doc_id reachable from each, by flooding over all pairs."""
    least, todo = {}, sorted(prints)
    for start in todo:
        if start in least:
            continue
        least[start], stack = start, [start]
        while stack:
            own = prints[stack.pop()]
            for other, p in prints.items():
                if other not in least and (own ^ p).bit_count() <= 2:
                    least[other] = start
                    stack.append(other)
    return least


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "Two Words", "Él está. aquí", "    x\x0by\x0cz", "a b c d " * 9000, "x" * 100_000, "no no no no"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    found = with_fingerprint(docs).collect()
    assert [r.fingerprint for r in sorted(found)] == [signed(fingerprint(t)) for t in texts]


def test_components_equal_a_comparison_of_all_pairs(spark):
    """Chains, dense families and lone fingerprints, with bits flipped in one byte or two."""
    rng = random.Random(11)
    prints = [0, 0, (1 << 64) - 1, 1 << 63]
    for _ in range(12):
        own = rng.getrandbits(64)
        for _ in range(60):
            prints.append(own)
            own ^= sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 2, 3])))
    for _ in range(3):
        base, places = rng.getrandbits(64), rng.sample(range(64), 9)
        prints += [base ^ sum(1 << b for b in places if rng.random() < 0.5) for _ in range(150)]
    rng.shuffle(prints)
    rows = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "doc_id bigint, fingerprint bigint")
    found = {r.doc_id: r.component_id for r in with_component(rows).collect()}
    assert found == components(dict(enumerate(prints)))
    assert with_component(rows.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(7, 5), (7, 5), (None, 4), (None, 7 << 40), (3, 1 << 50 | 0xFFFF)], "doc_id bigint, fingerprint bigint")
    found = sorted((r.fingerprint, r.doc_id, r.component_id) for r in with_component(rows).where("fingerprint < 1000").collect() if r.doc_id)
    assert found == [(5, 7, 7), (5, 7, 7)]
    assert {r.component_id for r in with_component(rows).where("doc_id IS NULL").collect()} == {7, None}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_query_over_the_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    texts = dict(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    prints = {i: fingerprint(t) for i, t in texts.items()}
    least = components(prints)
    rows = document_fingerprints(spark, base).collect()
    assert {tuple(r) for r in rows} == {(i, f"{p:016x}", least[i]) for i, p in prints.items()}
    assert len(rows) == len(texts)
