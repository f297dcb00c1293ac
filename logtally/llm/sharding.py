"""Shards of near-equal size through a fixed number of virtual slots.

Every record hashes into one of some thousand slots, for good. What moves when
shards fill up, or are added, is only the small versioned map from slots to
shards: each edit writes a new version, and records follow their slot.
"""

from __future__ import annotations

import heapq
import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.columns import spare_name
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

SLOTS, SHARDS = 4096, 40
RECORD_BYTES = 16  # what a record takes besides its text
MAP_SCHEMA = "slot int, shard int, bytes bigint"


def record_slot(slots: int = SLOTS):
    """The virtual slot of a record, by the hash of its doc_id, or of its text where that is null."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text"))), F.lit(slots)).cast("int")


def record_size(text: str = "text"):
    """UTF-8 bytes of the text, none for null, and RECORD_BYTES."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_BYTES


def slot_bytes(docs: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Bytes held by every slot: one number each, whatever the size of ``docs``."""
    rows = docs.groupBy(record_slot(slots).alias("slot")).agg(F.sum(record_size()).alias("bytes")).collect()
    out = np.zeros(slots, np.int64)
    for row in rows:
        out[row["slot"]] = row["bytes"]
    return out


def first_map(sizes: np.ndarray, shards: int = SHARDS) -> np.ndarray:
    """Shard of every slot: largest slots first, each to the shard with the fewest bytes."""
    return rebalanced(np.full(len(sizes), -1), sizes, shards, tolerance=0)


def rebalanced(current: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float = 0.02) -> np.ndarray:
    """An edited map for new slot sizes or another number of shards.

    Slots stay where they are unless their shard is gone or holds more than
    the mean and ``tolerance`` of it; such a shard gives up slots, smallest
    first, as long as it keeps the mean. What moves goes to the emptiest
    shards, so a shard that was added takes slots only into itself.
    """
    out = np.where(current < shards, current, -1)
    mean = sizes.sum() / shards
    load = np.bincount(out[out >= 0], sizes[out >= 0], shards)
    for shard in np.flatnonzero(load > mean * (1 + tolerance)):
        own = np.flatnonzero(out == shard)
        for slot in own[np.argsort(sizes[own], kind="stable")]:
            if load[shard] - sizes[slot] < mean:
                break
            out[slot] = -1
            load[shard] -= sizes[slot]
    heap = [(load[shard], shard) for shard in range(shards)]
    heapq.heapify(heap)
    moving = np.flatnonzero(out < 0)
    for slot in moving[np.argsort(-sizes[moving], kind="stable")]:
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], shard))
    return out


def save_map(spark: SparkSession, path: str, version: int, shard_of: np.ndarray, sizes: np.ndarray) -> None:
    """Add a version of the slot map to the table at ``path``; an existing one is never changed."""
    rows = pd.DataFrame({"slot": np.arange(len(shard_of), dtype=np.int32), "shard": shard_of.astype(np.int32), "bytes": sizes})
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, f"version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the slot map: ``slot``, ``shard`` and the slot's ``bytes`` at that time."""
    return spark.read.schema(MAP_SCHEMA).parquet(os.path.join(path, f"version={version}"))


def assign(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS, shard: str = "shard", place: str = "place") -> DataFrame:
    """``docs`` with each record's shard, and its place in it from 0 without gaps.

    Places count through a shard's slots in turn, so they are found within
    slots, of which there are thousands, and not within whole shards. Repeated
    rows get places of their own. Input columns of these names are replaced.
    """
    docs = docs.drop(shard, place)
    slot, size, before, text = (spare_name(docs, n) for n in ("record_slot", "record_size", "records_before", "row_digest"))
    records = docs.withColumn(slot, record_slot(slots))
    counts = records.groupBy(slot).count()
    within_shard = Window.partitionBy(shard).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    # At most as many rows as there are slots.
    known = (
        slot_map.select(F.col("slot").alias(slot), F.col("shard").alias(shard))
        .join(counts, slot)
        .select(slot, shard, F.coalesce(F.sum("count").over(within_shard), F.lit(0)).alias(before))
    )
    within_slot = Window.partitionBy(slot).orderBy("doc_id", text)
    return (
        records.withColumn(text, F.xxhash64("text"))
        .withColumn(size, F.row_number().over(within_slot) - 1)
        .join(F.broadcast(known), slot)
        .withColumn(place, (F.col(before) + F.col(size)).cast("bigint"))
        .drop(slot, size, before, text)
    )


def shard_documents(docs: DataFrame, map_path: str | None = None, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``shard`` and ``place`` under a first slot map made for their sizes.

    The map is stored as version 1 at ``map_path``, a new folder; by default
    one in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = map_path or os.path.join(checkpoint_dir(spark), f"slot-map-{uuid.uuid4()}")
    sizes = slot_bytes(docs, slots)
    save_map(spark, path, 1, first_map(sizes, shards), sizes)
    return assign(docs, load_map(spark, path, 1), slots)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document, for shards of near-equal bytes."""
    docs = load_table(spark, base_dir, "documents").select(
        "doc_id", "text", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
