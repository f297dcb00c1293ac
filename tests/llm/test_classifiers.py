"""Held-out accuracy of the text classifiers, and rows that have no usual text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import quality, samples, toxicity
from logtally.llm.convolution import TextConvolution

ODD = [(1, None, None), (2, "", "en"), (3, "word", "xx"), (4, "?!" * 60_000, "en"), (5, "clean words " * 30_000, None), (5, "clean", "en")]


def auc(scores, labels):
    order = np.argsort(scores, kind="stable")
    rank = np.empty(len(scores))
    rank[order] = np.arange(1, len(scores) + 1)
    ones = labels.sum()
    return (rank[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones))


@pytest.mark.parametrize(
    "query, label, divisor, held, least",
    [(toxicity.document_toxicity, "toxic", 4, 2, 0.95), (quality.document_quality, "quality", 5, 0, 0.95)],
)
def test_held_out_accuracy(spark, data_root, query, label, divisor, held, least):
    base = f"{data_root}/sf0.1"
    rows = query(spark, base).toPandas()
    assert rows.score.between(0, 1).all() and len(rows) == 10_000
    assert (rows.held_out == [zlib.crc32(str(i).encode()) % divisor == held for i in rows.doc_id]).all()
    assert (rows.predicted == (rows.score >= 0.3)).all()
    labels = spark.read.parquet(f"{base}/labels.parquet").toPandas().dropna(subset=[label])
    known = rows.loc[rows.held_out, ["doc_id", "score", "predicted"]].merge(labels, on="doc_id")
    assert auc(known.score.to_numpy(), known[label].to_numpy()) > least
    assert (known.predicted == known[label]).mean() > 0.95


def sample(n=900):
    # Made up: one word marks label 1.
    return pa.table({"text": [f"plain text number {i} " + "awful " * (i % 3 == 0) for i in range(n)], "lang": ["en"] * n, "label": [int(i % 3 == 0) for i in range(n)]})


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame([(*r, 1.0) for r in ODD], "doc_id bigint, text string, lang string, toxicity double")
    model = toxicity.fit_toxicity(sample())
    scores = [r.toxicity for r in toxicity.with_toxicity(docs, model).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0
    awful = spark.createDataFrame([(1, "awful words", "en"), (2, "plain words", "en")], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in toxicity.drop_toxic(awful, model).collect()] == [2]
    graded = quality.with_quality(docs, quality.fit_quality(sample()), "q").collect()
    assert all(0 <= r.q <= 1 for r in graded) and graded[0].q == graded[1].q


def test_every_labelled_text_is_learned_from(spark):
    # Made up: the toxic texts come last in the order of the hash of their ids, and half of them are long.
    ids = [r.doc_id for r in spark.range(11_000).toDF("doc_id").orderBy(F.xxhash64("doc_id")).collect()]
    texts = [(i, "plain words", 0) for i in ids[:-300]] + [(i, "plain words " * (6000 * (i % 2) + 1) + "awful", 1) for i in ids[-300:]]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int").withColumn("lang", F.lit("en"))
    model = toxicity.train_on(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "plain words awful", "en"), (2, "plain words", "en")], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in toxicity.drop_toxic(new, model).collect()] == [2]


def test_few_texts_without_a_label_are_moved_to_the_labels(spark):
    docs = spark.range(40_000).select((F.col("id") * 7919 - 50_000).alias("doc_id"), F.lit("words").alias("text"), F.lit("en").alias("lang"))
    labels = docs.where("doc_id % 10 = 0").select("doc_id", F.lit(1).alias("toxic"))
    labels = labels.union(spark.createDataFrame([(3, 1), (None, 0)], "doc_id bigint, toxic int"))
    kept = samples.perhaps_in(docs, labels)
    assert kept.columns == docs.columns
    assert kept.join(labels, "doc_id").count() == docs.join(labels, "doc_id").count() == 4000
    assert kept.count() < 4000 + 36_000 / 10
    assert samples.labelled_texts(docs.union(docs), labels, "toxic", F.lit(True)).count() == 8000
    assert samples.perhaps_in(docs, labels.limit(0)).count() == 0


def test_training_without_labels_gives_one_score():
    model = toxicity.fit_toxicity(sample(0))
    texts = [model.network.score(model.rows[b]) for b in toxicity.word_buckets(pa.array(["a b c", "d"]))]
    assert texts[0] == texts[1]


def test_long_texts_are_pooled_over_all_chunks():
    rng = np.random.default_rng(0)
    network = TextConvolution.start(rng.normal(size=(50, 4)), (1, 3), 5)
    rows = rng.integers(0, 50, (20_000, 2))
    vectors = network.embeddings[rows].sum(axis=1)
    for i, width in enumerate((1, 3)):
        seen = np.stack([vectors[k : len(vectors) - width + 1 + k] for k in range(width)], axis=1).reshape(-1, width * 4)
        expected = (seen @ network.filters[i]).max(axis=0)
        np.testing.assert_allclose(network.pooled(rows)[0][i * 5 : i * 5 + 5], expected, rtol=1e-4)


def test_quality_reads_every_byte():
    rng = np.random.default_rng(1)
    network = TextConvolution.start(rng.normal(size=(257, quality.DIMENSIONS)), (quality.CHUNK_BYTES,), 5, quality.STEP)
    for n in range(41):
        text = bytes(rng.integers(32, 127, n).astype(np.uint8))
        rows = [b + 1 for b in text]
        rows += [0] * (max(8 - n, 0) or -n % 4)
        chunks = np.array([network.embeddings[rows[i : i + 8]].ravel() for i in range(0, len(rows) - 7, 4)])
        strongest = np.maximum((chunks @ network.filters[0]).max(axis=0) + network.biases[0], 0)
        expected = 1 / (1 + np.exp(-(strongest @ network.output + network.intercept[0])))
        own = next(quality.text_bytes(pa.array([text.decode()])))
        assert network.score(own) == pytest.approx(float(expected), rel=1e-4)
