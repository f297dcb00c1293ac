"""Text quality by a byte-level convolutional network.

Learned filters slide over overlapping chunks of eight bytes that cover the
whole document, whatever its language or script; the strongest answer of each
filter is combined into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.blocks import utf8_bytes
from logtally.llm.convolution import TextConvolution
from logtally.llm.samples import fold, labelled_sample
from logtally.sources.readers import load_table

# The training sample: rows, and bytes of its longest text.
TRAIN_ROWS, TRAIN_TEXT_BYTES = 6000, 1 << 16
DIMENSIONS, CHUNK_BYTES, STEP, FILTERS = 8, 8, 4, 24
SCORE_AT = 0.3


def text_bytes(texts: pa.Array):
    """The bytes of each text as embedding rows 1 to 256; row 0 fills up short texts."""
    data, offsets = utf8_bytes(texts)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b, None].astype(np.int16) + 1


def fit_quality(sample: pa.Table, seed: int = 7) -> TextConvolution:
    """Train on columns ``text`` and ``label``; without both labels all texts score alike."""
    labels = sample["label"].to_numpy().astype(np.float32)
    start = np.random.default_rng(seed).normal(0, 0.5, (257, DIMENSIONS))
    network = TextConvolution.start(start, (CHUNK_BYTES,), FILTERS, STEP, seed)
    if len(np.unique(labels)) == 2:
        network.fit(list(text_bytes(sample["text"])), labels, epochs=8, rate=0.01, seed=seed)
    return network


def _scorer(model: Broadcast):
    def score_batch(texts: pa.Array) -> pa.Array:
        network = model.value
        return pa.array([network.score(rows) for rows in text_bytes(texts)], pa.float64())

    return F.arrow_udf(score_batch, "double").asNondeterministic()


def with_quality(docs: DataFrame, network: TextConvolution, score: str = "quality") -> DataFrame:
    """``docs`` with the quality of each whole text, 0 to 1; a null text scores as an empty one.

    An input column of that name is replaced.
    """
    return docs.withColumn(score, _scorer(docs.sparkSession.sparkContext.broadcast(network))("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    docs = load_table(spark, base_dir, "documents")
    labels = load_table(spark, base_dir, "labels")
    network = fit_quality(labelled_sample(docs, labels, "quality", fold(5) != 0, TRAIN_ROWS, TRAIN_TEXT_BYTES))
    return with_quality(docs.select("doc_id", "text"), network, "score").select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= SCORE_AT).cast("int").alias("predicted"),
    )
