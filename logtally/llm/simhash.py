"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints are linked if they differ in at most two bits, so at least
six of their eight bytes are equal in place. An inverted index by byte and
position finds such pairs. A single byte's posting would hold a large part of
all fingerprints, and the tally over pairs would grow with its square, so the
least tally is put into the index itself: a fingerprint is posted under each of
the 28 choices of six positions, with the six bytes that stand there, and those
who meet in a posting have reached the tally.

A posting can still be long where documents vary a little on a common text.
Its members differ in two bytes only. Each names the values within one bit of
its own, and all who name a value are linked to the least of them: these pairs
are within two bits, every pair within two bits has such a value between, and
there are never more links than names.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logtally.llm.components import connected_components
from logtally.llm.spans import run_digests
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

SHINGLE = 3
SEED = 42
POSITIONS, DISTANCE = 8, 2
SHARED = POSITIONS - DISTANCE  # bytes that linked fingerprints have in common at least

_BYTES = np.arange(256)
NO_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))


def fingerprints(texts: pa.Array) -> pa.Array:
    """The SimHash of each text over all its shingles, repeats included; 0 without words."""
    out = [np.zeros(0, np.uint64)]
    for shingles, text, counts in run_digests(texts, range(SHINGLE, SHINGLE + 1), lambda s: xxh64_intdigest(s, SEED), NO_SPACE, short=True):
        found = np.zeros(len(counts), np.uint64)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        if len(begins):
            half = np.diff(np.append(begins, len(text))) / 2
            for bit in np.arange(64, dtype=np.uint64):
                votes = np.add.reduceat((shingles >> bit) & np.uint64(1), begins)
                found[text[begins]] |= (votes > half).astype(np.uint64) << bit
        out.append(found)
    return pa.array(np.concatenate(out).view(np.int64))


def with_fingerprint(docs: DataFrame, out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a bigint; a null text has 0, like an empty one.

    An input column of that name is replaced.
    """
    return docs.withColumn(out, F.arrow_udf(fingerprints, "bigint").asNondeterministic()("text"))


def shared_positions(a: str, b: str) -> Column:
    """In how many places two fingerprints have the same byte."""
    different = F.col(a).bitwiseXOR(F.col(b))
    same = [(F.shiftrightunsigned(different, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(POSITIONS)]
    return reduce(lambda n, one: n + one, same)


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within reach of each other.

    ``prints`` has one column ``fingerprint`` without repeats. Every link is a
    pair within two bits; pairs that the links join over others may lack one
    of their own.
    """
    free = [sum(255 << (8 * p) for p in chosen) for chosen in combinations(range(POSITIONS), DISTANCE)]
    own = F.col("fingerprint")
    postings = F.array(*[own.bitwiseAND(_signed(~mask & (1 << 64) - 1)) for mask in free])
    posted = prints.select("fingerprint", F.posexplode(postings).alias("choice", "bytes"))
    members = Window.partitionBy("choice", "bytes")  # at most 65,536: as many as two bytes have values
    meeting = posted.withColumn("members", F.count("*").over(members)).where("members > 1")

    bits = [F.array(*[_signed(1 << bit) for bit in range(64) if mask >> bit & 1]) for mask in free]
    near = F.transform(F.get(F.array(*bits), F.col("choice")), lambda bit: own.bitwiseXOR(bit))
    named = meeting.select("choice", "fingerprint", F.explode(F.concat(F.array(own), near)).alias("value"))
    least = F.min("fingerprint").over(Window.partitionBy("choice", "value"))  # at most 17 name a value
    pairs = named.select(least.alias("a"), F.col("fingerprint").alias("b")).where("a < b").distinct()
    return pairs.where((shared_positions("a", "b") >= SHARED) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE))


def with_component(prints: DataFrame) -> DataFrame:
    """``prints`` (doc_id, fingerprint) with ``component_id``: the least doc_id that links lead to.

    Documents of one fingerprint are linked, those without words too. Repeated
    rows stay; a null doc_id is never the least unless it is alone.
    """
    checkpoint_dir(prints.sparkSession)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    joined = connected_components(fingerprint_links(distinct.select("fingerprint")))
    placed = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    heads = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(heads, "component").select("fingerprint", "component_id"), "fingerprint")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the component it belongs to."""
    checkpoint_dir(spark)
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    prints = with_fingerprint(docs).select("doc_id", "fingerprint").checkpoint()
    return with_component(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
