"""A sample of documents that resembles a target collection.

Words, or runs of them, hash into buckets. A bucket's gain says how much more
often it occurs in the target than among the documents, in thousandths of a
natural logarithm, and a document's weight is the sum of gains over all its
features. Weights come out of bit-sliced sums: the counts of a document's
buckets are kept as one bit vector per binary digit, and so are the gains, those
below zero apart. The number of common bits of two vectors, times the powers of
two for which they stand, adds up to the exact weight.

A draw without replacement in proportion to the weights takes the highest sums
of weight and Gumbel noise, which depends on nothing but seed and doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.spans import run_digests
from logtally.operators.relational import rank_all
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

BUCKETS, LONGEST = 10_000, 1
MIN_WORDS, PERCENT, SEED = 20, 10, 2024
# Documents whose bit vectors are held at once.
BLOCK = 512


@dataclass(frozen=True)
class GainPlanes:
    """Bit vectors over the buckets, and what a bit of each is worth."""

    planes: np.ndarray
    worth: np.ndarray
    buckets: int
    longest: int


def _features(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket and text of every feature, and the words of every text, by stretches of texts."""
    for digests, text, words in run_digests(texts, range(1, longest + 1), crc32):
        yield (digests % np.uint64(buckets)).astype(np.int64), text, words


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """Features of all texts in every bucket; each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bucket, _, _ in _features(batch["text"], buckets, longest):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": total[used]})

    rows = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Gain of every bucket from its counts in the documents and in the target, one added to each."""
    held, wanted = held.astype(np.float64), wanted.astype(np.float64)
    ratio = (wanted + 1) * (held.sum() + len(held)) / ((held + 1) * (wanted.sum() + len(held)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of true and false as 64-bit words, the first bit lowest."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def gain_planes(gains: np.ndarray, longest: int = LONGEST) -> GainPlanes:
    """Binary digits of the gains, those of negative ones as planes of their own."""
    digits = range(int(np.abs(gains).max(initial=0)).bit_length())
    planes = [(np.where(sign * gains > 0, np.abs(gains), 0) >> d & 1).astype(bool) for sign in (1, -1) for d in digits]
    worth = [sign << d if sign > 0 else -(1 << d) for sign in (1, -1) for d in digits]
    bits = np.array(planes, bool).reshape(len(planes), len(gains))
    return GainPlanes(_packed(bits), np.array(worth, np.int64), len(gains), longest)


def _sliced_sums(text: np.ndarray, bucket: np.ndarray, count: np.ndarray, n: int, gains: GainPlanes) -> np.ndarray:
    """Weights of ``n`` texts from the counts of their buckets, sorted by text and bucket."""
    out, width = np.zeros(n, np.int64), gains.planes.shape[1]
    for digit in range(int(count.max(initial=0)).bit_length()):
        has = count >> digit & 1 > 0
        word = text[has] * width + bucket[has] // 64
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        if not len(begins):
            continue
        plane = np.zeros(n * width, np.uint64)
        plane[word[begins]] = np.bitwise_or.reduceat(np.uint64(1) << (bucket[has] % 64).astype(np.uint64), begins)
        plane = plane.reshape(n, width)
        live = np.flatnonzero(plane.any(axis=1))
        plane = plane[live]
        for own, worth in zip(gains.planes, gains.worth.tolist()):
            out[live] += np.bitwise_count(plane & own).sum(axis=1, dtype=np.int64) * (worth << digit)
    return out


def text_weights(texts: pa.Array, gains: GainPlanes) -> pa.Array:
    """Words, features and weight of every text."""
    words, features, weights = [], [], []
    for bucket, text, n_words in _features(texts, gains.buckets, gains.longest):
        found, count = np.unique(text * gains.buckets + bucket, return_counts=True)
        owner, own = np.divmod(found, gains.buckets)
        for begin in range(0, len(n_words), BLOCK):
            end = min(begin + BLOCK, len(n_words))
            a, b = np.searchsorted(owner, [begin, end])
            weights.append(_sliced_sums(owner[a:b] - begin, own[a:b], count[a:b], end - begin, gains))
        words.append(n_words)
        features.append(np.bincount(text, minlength=len(n_words)))
    columns = [np.concatenate(c or [np.zeros(0, np.int64)]).astype(np.int64) for c in (words, features, weights)]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])


def _weigher(gains: Broadcast):
    def weigh(texts: pa.Array) -> pa.Array:
        return text_weights(texts, gains.value)

    return F.arrow_udf(weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>").asNondeterministic()


def with_weight(docs: DataFrame, target: DataFrame, out: str = "importance", buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """``docs`` with a column ``out`` (n_words, n_features, weight) that measures likeness to ``target``.

    Both have a column ``text``. Texts that are null or without words have no
    features and weight 0. An input column named ``out`` is replaced.
    """
    gains = gain_planes(bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest)), longest)
    return docs.withColumn(out, _weigher(docs.sparkSession.sparkContext.broadcast(gains))("text"))


def gumbel_noise(seed: int = SEED) -> Column:
    """Gumbel noise of a document in thousandths, from a digest of the seed and its doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked_draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` (doc_id, n_words, n_features, weight) with ``score`` and ``rank``.

    Of the documents with ``min_words`` or more, the ``percent`` with the
    highest scores are drawn and ranked from 1, ties going to the smaller
    doc_id; the others have no rank. A document without doc_id is never drawn.
    """
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)).withColumn("eligible", eligible)
    ranked = rank_all(scored, [F.desc("eligible"), F.desc("score"), "doc_id"])
    drawn = weighed.where(eligible).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("eligible")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The documents drawn for their likeness to ``target``, unchanged; rows that share a doc_id go together."""
    drawn = ranked_draw(_weighed(docs, target), percent, min_words, seed).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def _weighed(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Weights without the texts, stored so that ranking does not compute them again."""
    checkpoint_dir(docs.sparkSession)
    return with_weight(docs.select("doc_id", "text"), target).select("doc_id", "importance.*").checkpoint()


def document_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it was drawn."""
    docs, benchmark = (load_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return ranked_draw(_weighed(docs, benchmark)).select("doc_id", "n_features", "weight", "score", "rank")
