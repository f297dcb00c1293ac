"""Labelled documents for fitting classifiers: all of them, or a bounded sample."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Bits a listed document gets when its id is looked up before a join, and the most bits in all.
BITS_PER_ID, MOST_BITS = 16, 1 << 30


def fold(divisor: int) -> Column:
    """Fold number of a document: the CRC-32 of its written doc_id modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def perhaps_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and about one in 17 of the others.

    Every id in ``ids`` sets the bit at its hash. The bits are small enough to be
    sent to every task, so the other rows are dropped before a join moves their texts.
    """
    bits = min(BITS_PER_ID * max(ids.count(), 1), MOST_BITS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    found = ids.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = docs.join(F.broadcast(found), F.bitmap_bucket_number(place) == F.col("_part"))
    return near.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """Text, language and label of every labelled document where ``usable`` holds; null labels and texts are left out."""
    known = labels.where(F.col(label).isNotNull() & usable).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    texts = perhaps_in(docs.where(F.col("text").isNotNull() & usable).select("doc_id", "text", "lang"), known)
    return texts.join(known.hint("merge"), "doc_id").select("text", "lang", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int, max_bytes: int) -> pa.Table:
    """Text, language and label of up to ``max_rows`` labelled documents, on the driver.

    Of the rows where ``usable`` holds those with the least hash of their
    doc_id are taken, so the sample stays the same on reruns. Texts of more
    than ``max_bytes`` are left out of it, which bounds the whole sample. Null
    labels and texts are left out too.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text", "lang")
        .where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(ids), "doc_id")
        .orderBy("doc_id", "text")
        .limit(max_rows)
        .select("text", "lang", "label")
        .toArrow()
    )
