"""From raw documents to the shards of a training corpus.

Every stage takes (spark, docs, base_dir) and returns a DataFrame that is
stored as Parquet and read again for the next stage; ``base_dir`` holds the
tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

# Part of the remaining tokens that the mixture takes, each document at most once.
MIXTURE_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    model = toxicity.train_on(docs, load_table(spark, base_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.deduplicate(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.decontaminate(docs, load_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn to the target weights of domains, languages and sources."""
    return mixing.mix(docs, MIXTURE_SHARE, max_epochs=1)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixture", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored in the shared checkpoint folder."""
    docs = load_table(spark, base_dir, "documents")
    folder = os.path.join(checkpoint_dir(spark), f"corpus-pipeline-{uuid.uuid4()}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
