"""Toxic documents, found by a convolutional network over hashed words.

A word's embedding is the sum of those of the buckets to which the whole word
and its beginnings hash, so inflected forms of a word seen in training are
known too. Filters of one, two and three words are max-pooled over the whole
text. The score never sees the language; the threshold above which a text
counts as toxic is calibrated for each language.
"""

from __future__ import annotations

import copy
import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.blocks import runs, utf8_bytes, word_bounds, word_hashes
from logtally.llm.columns import spare_name
from logtally.llm.convolution import Moments, TextConvolution
from logtally.llm.samples import fold, labelled_texts
from logtally.session import build_session
from logtally.sources.readers import load_table

EPOCHS, RATE, TEXTS_PER_STEP = 5, 0.01, 32
TEXTS_PER_TASK = 4096  # fewer texts are not spread over several tasks
BUCKET_BITS = 23
BEGINNINGS = (5, 6, 7, 8)  # bytes
SLICE = 256  # texts whose bytes are copied at once
MIN_TEXTS = 3  # buckets seen in fewer training texts share one embedding
# Buckets with an embedding of their own: those seen in most training texts.
EMBEDDED_BUCKETS = (1 << 16) - 1
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 8
# A language needs this many toxic texts among those held back for a threshold of its own.
MIN_TOXIC = 20
SCORE_AT = 0.3


@dataclass
class ToxicityModel:
    rows: np.ndarray  # embedding row of every bucket; 0: not seen in training
    network: TextConvolution
    thresholds: dict[str, float]
    threshold: float  # of other languages


def word_buckets(texts: pa.Array | pa.ChunkedArray):
    """Buckets of every word and its beginnings, text by text."""
    for begin in range(0, len(texts), SLICE):
        yield from _word_buckets(texts.slice(begin, SLICE))


def _word_buckets(texts: pa.Array | pa.ChunkedArray):
    data, offsets = utf8_bytes(texts)
    for begin, end in runs(offsets):
        at = offsets[begin : end + 1]
        own = data[at[0] : at[-1]]
        starts, ends, first = word_bounds(own, at - at[0])
        hashes = word_hashes(own, starts, ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS))
        buckets = (hashes + np.arange(1 + len(BEGINNINGS), dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield buckets[a:b]


def fit_toxicity(texts: DataFrame | pa.Table, seed: int = 7) -> ToxicityModel:
    """Train on all rows of ``texts``, with the columns ``text``, ``lang`` and ``label``.

    A quarter of the texts is held back to calibrate the thresholds. Up to
    EMBEDDED_BUCKETS buckets get an embedding; the rest share one. In each epoch
    every task trains the network on its own part of the texts, and the results
    are averaged. Without both labels every text gets the same score.
    """
    if isinstance(texts, pa.Table):
        texts = (SparkSession.getActiveSession() or build_session()).createDataFrame(texts)
    context = texts.sparkSession.sparkContext
    texts = texts.select("text", "lang", "label", (F.rand(seed) < 0.25).alias("held_back")).persist(StorageLevel.DISK_ONLY)
    learn = texts.where("NOT held_back").select("text", "label")
    found = dict(learn.groupBy("label").count().collect())
    totals = np.array([found.get(0, 0), found.get(1, 0)])

    seen = _most_seen(learn)
    rows = np.zeros(1 << BUCKET_BITS, np.uint16)
    rows[seen["bucket"].to_numpy()] = np.arange(1, len(seen) + 1)
    # The first dimension starts as the log-odds of the label given the bucket.
    clean, toxic = seen["clean"].to_numpy(), seen["toxic"].to_numpy()
    odds = np.log((toxic + 0.1) / (totals[1] + 1)) - np.log((clean + 0.1) / (totals[0] + 1))
    start = np.random.default_rng(seed).normal(0, 0.05, (len(seen) + 1, DIMENSIONS))
    start[0] = 0
    start[1:, 0] += odds / (1 + len(BEGINNINGS))
    network = TextConvolution.start(start, WIDTHS, FILTERS, seed=seed)
    if totals.min() > 0:
        parts = learn.coalesce(int(min(context.defaultParallelism, max(1, totals.sum() // TEXTS_PER_TASK))))
        known = context.broadcast(rows)
        for epoch in range(EPOCHS):
            trainer = _trainer(known, context.broadcast(network), RATE * (1 - epoch / EPOCHS), seed + epoch)
            trained = parts.mapInArrow(trainer, "texts bigint, parameters binary").collect()
            network.set_flat(np.average([np.frombuffer(t.parameters, np.float32) for t in trained], axis=0, weights=[t.texts for t in trained]))
    model = ToxicityModel(rows, network, {}, SCORE_AT)
    _calibrate(model, texts.where("held_back"))
    texts.unpersist()
    return model


def _most_seen(texts: DataFrame) -> pa.Table:
    """The buckets that occur in most texts, with the number of clean and toxic texts that hold each."""

    def count(batches):
        for batch in batches:
            toxic = batch["label"].to_numpy() == 1
            buckets = [np.unique(b) for b in word_buckets(batch["text"])]
            own = np.concatenate(buckets).astype(np.int64) * 2 + np.repeat(toxic, [len(b) for b in buckets])
            found, texts = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(texts * (1 - (found & 1))), pa.array(texts * (found & 1))], ["bucket", "clean", "toxic"])

    counts = texts.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    both = F.col("clean") + F.col("toxic")
    return counts.where(both >= MIN_TEXTS).orderBy(both.desc(), "bucket").limit(EMBEDDED_BUCKETS).toArrow()


def _trainer(known: Broadcast, start: Broadcast, speed: float, seed: int):
    """Passes once over a task's texts and gives the parameters learned from them."""

    def train(batches):
        rng, network = np.random.default_rng(seed), copy.deepcopy(start.value)
        moments, texts = Moments.of(network), 0
        for batch in batches:
            batch = batch.take(pa.array(rng.permutation(len(batch))))
            rows = zip((known.value[b] for b in word_buckets(batch["text"])), batch["label"].to_numpy())
            for some in itertools.batched(rows, TEXTS_PER_STEP):
                network.improve(*zip(*some), moments, speed)
            texts += len(batch)
        if texts:
            yield pa.RecordBatch.from_pylist([{"texts": texts, "parameters": network.flat().tobytes()}])

    return train


def _calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Set the thresholds from all of ``texts``, counted in narrow ranges of the score."""
    near = F.floor(100 * F.ln((F.col("score") + 1e-9) / (1 - F.col("score") + 1e-9)))
    scored = with_toxicity(texts, model, "score").select(F.coalesce("lang", F.lit("")).alias("lang"), near.alias("near"), "score", "label")
    counts = [F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"), F.min("least").alias("least"), F.max("most").alias("most")]
    ranges = scored.groupBy("lang", "near").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic"), F.min("score").alias("least"), F.max("score").alias("most")
    )
    enough = F.sum("toxic").over(Window.partitionBy("lang")) >= MIN_TOXIC
    ranges = ranges.withColumn("lang", F.when(enough, F.col("lang"))).groupBy("lang", "near").agg(*counts).toPandas()
    together = {"texts": "sum", "toxic": "sum", "least": "min", "most": "max"}
    model.threshold = _best_threshold(ranges.groupby("near", as_index=False).agg(together))
    model.thresholds = {lang: _best_threshold(own) for lang, own in ranges.groupby("lang")}


def _best_threshold(ranges: pd.DataFrame) -> float:
    """The least-strict threshold with the best F1 score; halfway between two ranges of scores."""
    ranges = ranges.sort_values("near", ascending=False)
    toxic = ranges.toxic.sum()
    if not toxic:
        return SCORE_AT
    f1 = (2 * ranges.toxic.cumsum() / (ranges.texts.cumsum() + toxic)).to_numpy()
    best = int(np.flatnonzero(f1 == f1.max())[-1])
    below = ranges.most.iloc[best + 1] if best + 1 < len(ranges) else 0.0
    return float((ranges.least.iloc[best] + below) / 2)


def _scorer(model: Broadcast):
    def score_batch(texts: pa.Array) -> pa.Array:
        known = model.value
        return pa.array([known.network.score(known.rows[b]) for b in word_buckets(texts)], pa.float64())

    return F.arrow_udf(score_batch, "double").asNondeterministic()


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents outside the held-out quarter (fold 2 of 4)."""
    return fit_toxicity(labelled_texts(docs, labels, "toxic", fold(4) != 2))


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1; a null text scores as an empty one.

    An input column of that name is replaced.
    """
    return docs.withColumn(score, _scorer(docs.sparkSession.sparkContext.broadcast(model))("text"))


def threshold_of(model: ToxicityModel, lang: str = "lang") -> Column:
    """The calibrated threshold of each row's language; unknown and null ones share one."""
    out = F.lit(model.threshold)
    for name, value in sorted(model.thresholds.items()):
        out = F.when(F.col(lang) == name, F.lit(value)).otherwise(out)
    return out


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose toxicity stays below their language's threshold, unchanged."""
    score = spare_name(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < threshold_of(model)).drop(score)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with its language's threshold."""
    docs = load_table(spark, base_dir, "documents")
    model = train_on(docs, load_table(spark, base_dir, "labels"))
    scored = with_toxicity(docs.select("doc_id", "lang", "text"), model, "score")
    return scored.select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= SCORE_AT).cast("int").alias("predicted"),
        threshold_of(model).alias("threshold"),
        (F.col("score") >= threshold_of(model)).alias("toxic"),
    )
