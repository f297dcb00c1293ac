"""Cuts, forms and restored texts against a direct calculation on strings."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm.infill import WaveletMatrix, cuts, document_infill, restored, with_infill


def draws(doc_id, seed=1):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def expected(doc_id, text):
    text = text or ""
    h = draws(doc_id)
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(text), "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return len(text), "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


def test_wavelet_matrix_counts_every_value_in_every_range():
    rng = np.random.default_rng(3)
    for n in (0, 1, 63, 64, 65, 1000):
        values = rng.integers(0, 5, n).astype(np.uint8)
        matrix = WaveletMatrix(values, 3)
        begin = rng.integers(0, n + 1, 200)
        end = rng.integers(begin, n + 1)
        for value in range(8):
            assert matrix.count(value, begin, end).tolist() == [(values[a:b] == value).sum() for a, b in zip(begin, end)]


ODD = ["", None, "x", "é", "a <P> b", "<", "<M", "S>", "𝒳𝒴 end\n\nline two  three", "é é", "\n \t\n", "<<P"]
LONG = "word " * 30_000


def test_documents_are_cut_and_restored(spark):
    rows = [(i, t, "own") for i, t in enumerate([*ODD * 20, LONG])]
    docs = spark.createDataFrame(rows + [(None, "no number", "own"), (3, "é", "own"), (3, "é", "own")], "doc_id bigint, text string, infill string")
    made = with_infill(docs).withColumn("back", restored(F.col("infill")["output"], F.col("infill")["form"])).collect()
    assert len(made) == len(rows) + 3
    for row in made:
        assert tuple(row.infill) == expected(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.infill.form for row in made} == {"plain", "psm", "spm"}
    assert with_infill(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("unit", "begins"), [("character", r"(?s)."), ("word", r"(?<!\S)\S"), ("line", r"(?s)(?:\A|(?<=\n)).")])
def test_cuts_fall_between_units(unit, begins):
    texts = [t for t in [*ODD, LONG] if t is not None]
    for a, b in [(0, 1), (1, 2), (2, 5), (7, 3), (10**9, 12345)]:
        found = cuts(pa.array(texts), pa.array([a] * len(texts)), pa.array([b] * len(texts)), unit).to_pylist()
        for text, own in zip(texts, found, strict=True):
            starts = [m.start() for m in re.finditer(begins, text)]
            places = [0, *starts[1:], len(text)] if starts else [0]
            low, high = sorted((a % (len(starts) + 1), b % (len(starts) + 1)))
            assert own == {"units": len(starts), "lower": places[low], "upper": places[high]}


def test_query_over_the_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    texts = dict(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    rows = document_infill(spark, base).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        n, form, output, prefix, middle = expected(row.doc_id, texts[row.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[row.doc_id] or "")]
        assert tuple(row)[1:] == (n, form, prefix, middle, *digests)
