"""Jobs over arriving text objects (table ``tweet_files``: key, body,
arrived_at, sequencer): clean each object under its key, count the words of
the stored results, profile object sizes and count one merged corpus.

A key can be uploaded again later; the latest upload (latest ``arrived_at``,
ties by the larger ``sequencer``) replaces earlier ones, and a repeated
delivery of one upload counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import text as T
from logtally.operators import relational as R
from logtally.plans.corpus import word_counts
from logtally.sources.readers import load_table

UPLOAD_ORDER = ["arrived_at", "sequencer"]


# ---------------------------------------------------------------- DataFrame layer


def current_uploads(objects: DataFrame) -> DataFrame:
    """The current upload of every key: (key, body, arrived_at, sequencer)."""
    latest = R.latest_per_key(objects, ["key"], UPLOAD_ORDER, ["body"])
    return latest.select("key", "body", "arrived_at", "sequencer")


def clean_objects(objects: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """One cleaned text per key from its current upload ('' when nothing survives)."""
    current = current_uploads(objects)
    return current.select("key", T.clean_text(F.col("body"), stop_words).alias("text"))


def stored_word_counts(cleaned: DataFrame) -> DataFrame:
    """Word counts of cleaned texts: split on single spaces, no further cleaning."""
    words = cleaned.select(F.explode(F.split(F.col("text"), " ")).alias("word")).where(F.col("word") != "")
    return R.count_by(words, ["word"])


def ranked_vocabulary(counts: DataFrame) -> DataFrame:
    """The whole vocabulary ranked by count descending, then word."""
    ranked = R.rank_all(counts, [F.desc("cnt"), F.asc("word")])
    return ranked.select(F.col("rank").cast("bigint"), "word", "cnt")


def object_profile(objects: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Characters, lines, raw tokens and clean words of each current upload."""
    body = F.col("body")
    feeds = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit("")))
    lines = (
        F.when(body == "", F.lit(0))
        .when(body.endswith("\n"), feeds)
        .otherwise(feeds + 1)
    )
    return current_uploads(objects).select(
        "key",
        F.length(body).cast("bigint").alias("chars"),
        lines.cast("bigint").alias("lines"),
        F.size(T.raw_tokens(body)).cast("bigint").alias("tokens"),
        F.size(T.clean_word_array(body, stop_words)).cast("bigint").alias("words"),
    )


def merged_corpus(lines: DataFrame, objects: DataFrame, reviews: DataFrame) -> DataFrame:
    """One text column holding book lines, current object bodies and review texts.

    Rows stay separate, so words never join across inputs; null review texts
    contribute nothing.
    """
    return (
        lines.select(F.col("text"))
        .unionByName(current_uploads(objects).select(F.col("body").alias("text")))
        .unionByName(reviews.select(F.col("reviewText").alias("text")))
    )


# ---------------------------------------------------------------- job layer


def _objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "tweet_files")


def _stop(spark: SparkSession, base_dir: str) -> list[str]:
    return T.stop_words_from(load_table(spark, base_dir, "stop_words"))


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned text of each key's current upload."""
    return clean_objects(_objects(spark, base_dir), _stop(spark, base_dir))


def cleaned_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked whole vocabulary of the cleaned documents."""
    return ranked_vocabulary(stored_word_counts(clean_documents(spark, base_dir)))


def document_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size profile of every current text object."""
    return object_profile(_objects(spark, base_dir), _stop(spark, base_dir))


def merged_corpus_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean word counts over book lines, current objects and review texts."""
    merged = merged_corpus(
        load_table(spark, base_dir, "text_lines"),
        load_table(spark, base_dir, "tweet_files"),
        load_table(spark, base_dir, "reviews"),
    )
    return word_counts(merged, _stop(spark, base_dir))
