"""Near-duplicate documents by ProbMinHash sketches, banding and verification.

Every distinct text is sketched from its shingles of five words. Each shingle
arrives at random registers as a Poisson process whose rate is its weight, and
a register keeps the shingle that reached it first. Two texts agree in a register
with the probability Jaccard similarity of their weighted shingles. Repeats make
a shingle weigh more, but by an eighth at most, so this stays close to the plain
Jaccard similarity that candidates are held against. Shingles stop arriving once
no register can change any more.

Texts that agree in a whole band of registers are candidates. Large buckets
are not expanded into all pairs at first: a bucket's texts are compared with
its hubs, the texts that share the most buckets, which for a family of copies
is what they were copied from. The shingles of every candidate pair are
compared exactly, and texts linked by them, directly or through others, form a
class. Where a bucket still holds several classes, its texts are joined on their
rarest shingles, in which any two near-duplicates meet, and each pair of different
classes found so is compared too. Texts that only share a template do not meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.blocks import mix, run_shingles, runs, utf8_bytes, word_bounds, word_hashes
from logtally.llm.columns import spare_name
from logtally.llm.components import connected_components
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

SHINGLE = 5
SIMILARITY = 0.8
REPEATS = 0.125  # what a shingle gains in weight, at most, by occurring more than once
# A pair of similarity 0.8 shares a band with probability 0.9998 if no shingle is
# repeated. Repeats can lower its weighted similarity to 0.8 / (1 + REPEATS) at
# worst, where the probability is still 0.991.
BANDS, ROWS = 16, 4
HUBS = 4

_STEP = np.uint64(0xD1342543DE82EF95)


def distinct_shingles(texts: pa.Array, size: int = SHINGLE):
    """For each run of texts: sorted distinct shingles, how often each occurs, and each text's first."""
    data, offsets = utf8_bytes(texts)
    for begin, end in runs(offsets):
        at = offsets[begin : end + 1]
        own = data[at[0] : at[-1]]
        starts, ends, first = word_bounds(own, at - at[0])
        shingles, bounds = run_shingles(word_hashes(own, starts, ends), first, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            shingles[a:b].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        kept = np.flatnonzero(new)
        yield shingles[kept], np.diff(np.append(kept, len(shingles))), np.searchsorted(kept, bounds)


def sketch(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash registers of each text; texts without shingles keep zeros.

    ``weights`` are arrival rates: the higher, the sooner a shingle arrives.
    """
    n = len(first) - 1
    reached = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    text = np.repeat(np.arange(n), np.diff(first))
    live, time = np.arange(len(shingles)), np.zeros(len(shingles))
    turn = np.zeros(1, np.uint64)
    while len(live):
        draw = mix(shingles[live] + turn * _STEP)
        time = time - np.log((draw >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / weights[live]
        register = text[live] * registers + (draw & np.uint64(0x7FF)).astype(np.int64) % registers
        np.minimum.at(reached, register, time)
        won = reached[register] == time
        winner[register[won]] = shingles[live[won]]
        last = reached.reshape(n, registers).max(axis=1)
        still = time < last[text[live]]
        live, time = live[still], time[still]
        turn += 1
    return winner.reshape(n, registers)


def _band_keys(texts: pa.Array) -> pa.Array:
    """One key per band of each text's sketch; none for a text without words."""
    keys, filled = [], []
    for shingles, counts, first in distinct_shingles(texts):
        registers = sketch(shingles, 1 + REPEATS * (1 - 1 / counts), first, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2]).copy()
        for row in range(ROWS):
            key = mix(key * _STEP + registers[:, :, row])
        has = np.diff(first) > 0
        keys.append(key[has].view(np.int64).ravel())
        filled.append(has)
    has = np.concatenate(filled) if filled else np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of their distinct shingles that two texts have in common, pair by pair."""
    both = pa.chunked_array([left, right]).combine_chunks().dictionary_encode()
    sets: list[np.ndarray] = []
    for shingles, _, first in distinct_shingles(both.dictionary):
        sets += [shingles[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    which = both.indices.to_numpy()
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(which[: len(left)].tolist(), which[len(left) :].tolist())):
        common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        out[i] = common / (len(sets[a]) + len(sets[b]) - common) if common else 0.0
    return pa.array(out)


def _shingle_lists(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text."""
    found = list(distinct_shingles(texts))
    sizes = np.concatenate([np.diff(first) for _, _, first in found]) if found else np.zeros(0, np.int64)
    values = np.concatenate([shingles for shingles, _, _ in found]) if found else np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _text_key(text: str = "text") -> Column:
    return F.unhex(F.md5(text))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, ``key`` and ``size`` of the bucket, for buckets of several texts."""
    bands = F.arrow_udf(_band_keys, "array<bigint>")("text")
    banded = texts.select("key", bands.alias("bands")).dropDuplicates(["key"])
    buckets = banded.select("key", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return buckets.join(sizes, "bucket").checkpoint()


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` to compare first: every text with the hubs of its buckets.

    A bucket of up to HUBS + 1 texts gives all its pairs. The ranking drops all
    but each task's own best before the shuffle, so no bucket meets in one task.
    """
    reach = shared.groupBy("key").agg(F.sum("size").alias("reach"))
    by_reach = Window.partitionBy("bucket").orderBy(F.desc("reach"), "key")
    hubs = (
        shared.join(reach, "key")
        .select("bucket", F.col("key").alias("hub"), "reach", F.row_number().over(by_reach).alias("place"))
        .where(F.col("place") <= HUBS)
        .select("bucket", "hub")
    )
    return (
        shared.join(hubs, "bucket")
        .where("key != hub")
        .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
        .distinct()
    )


def _bodies(texts: DataFrame, keys: DataFrame) -> DataFrame:
    return texts.select("key", "text").join(keys, "key", "left_semi").dropDuplicates(["key"])


def _similar_pairs(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``(a, b)`` of keys whose texts are near-duplicates."""
    pairs = pairs.checkpoint()
    bodies = _bodies(texts, pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    alike = F.arrow_udf(_similarity, "double")
    return (
        pairs.join(bodies.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(bodies.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .where(alike("text_a", "text_b") >= similarity)
        .select("a", "b")
    )


def _in_mixed_buckets(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """``key`` and ``component`` of the texts in large buckets that hold several classes."""
    large = shared.where(F.col("size") > HUBS + 1)  # smaller ones have had all their pairs compared
    classed = large.join(joined.withColumnRenamed("node", "key"), "key", "left").select(
        "bucket", "key", F.coalesce("component", "key").alias("component")
    )
    mixed = classed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return classed.join(mixed, "bucket", "left_semi").select("key", "component").distinct()


def _rare_shingles(texts: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each of the ``members``, as far as others have them too.

    Let the distinct shingles of all texts be put in one order of rarity. Texts
    with n and m >= n of them can only reach the similarity s if one of the first
    n - 2s/(1+s) n + 1 of the shorter text is among the first m - s m + 1 of the
    longer. ``leads`` marks the former, ``rank`` is the place from 0 and ``before``
    the number of shingles before it that others have too.
    """
    lists = _bodies(texts, members).select("key", F.arrow_udf(_shingle_lists, "array<bigint>")("text").alias("shingles")).checkpoint()
    held = lists.select("key", F.explode("shingles").alias("shingle"))
    uses = held.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    common = held.join(uses, "shingle").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("common"))

    def first(share: float) -> Column:
        return F.floor(F.col("n") * (1 - share) + 1e-6) + 1

    alone = F.col("n") - F.size("common")  # shingles of no other text come first
    return (
        common.join(lists.select("key", F.size("shingles").alias("n")), "key")
        .select("key", "n", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), F.greatest(first(similarity) - alone, F.lit(0)).cast("int"))))
        .select("key", "n", F.col("col.shingle").alias("shingle"), (F.col("alone") + F.col("pos")).alias("rank"), F.col("pos").alias("before"))
        .withColumn("leads", F.col("rank") < first(2 * similarity / (1 + similarity)))
        .join(members, "key")
    )


def _pairs_across(texts: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of different classes whose rare shingles allow them to be near-duplicates.

    Texts of a shingle's largest class are never joined with each other, so a
    family of copies costs no more than its size.
    """
    rare = _rare_shingles(texts, members, similarity).checkpoint()
    classes = rare.groupBy("shingle", "component").agg(F.count("*").alias("texts"))
    largest = classes.groupBy("shingle").agg(F.max(F.struct("texts", "component")).alias("main"), F.count("*").alias("classes"))
    placed = rare.join(largest.where("classes > 1"), "shingle").withColumn("in_main", F.col("component") == F.col("main.component"))
    shorter, longer = (placed.select("shingle", "leads", "in_main", *(F.col(c).alias(f"{c}_{end}") for c in ("key", "component", "n", "rank", "before"))) for end in "ab")

    def meet(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        return shorter.where("leads").drop("leads", "in_main").join(longer.drop("leads", "in_main"), "shingle")

    in_order = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("key_a") < F.col("key_b")))
    needed = similarity / (1 + similarity) * (F.col("n_a") + F.col("n_b")) - 1e-6
    # What both have lies before this shingle in both texts, or from it on in both.
    within_reach = F.least("before_a", "before_b") + F.least(F.col("n_a") - F.col("rank_a"), F.col("n_b") - F.col("rank_b")) >= needed
    # No shingle that both have comes before the last one found here without being found too.
    most_shared = F.col("found") + F.least(F.col("n_a") - F.col("last_a"), F.col("n_b") - F.col("last_b")) - 1
    return (
        meet(shorter.where("NOT in_main"), longer)
        .union(meet(shorter.where("in_main"), longer.where("NOT in_main")))
        .where(in_order & (F.col("component_a") != F.col("component_b")) & within_reach)
        .groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "n_a", "n_b")
        .agg(F.count("*").alias("found"), F.max("rank_a").alias("last_a"), F.max("rank_b").alias("last_b"))
        .where(most_shared >= needed)
        .select("a", "b")
    )


def linked_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of the distinct texts that have near-duplicates.

    ``texts`` has columns ``key`` (binary) and ``text``; rows of one key have one text.
    """
    checkpoint_dir(texts.sparkSession)
    shared = _shared_buckets(texts)
    joined = connected_components(_similar_pairs(texts, _hub_pairs(shared), similarity))
    members = _in_mixed_buckets(shared, joined).checkpoint()
    across = _similar_pairs(texts, _pairs_across(texts, members, similarity), similarity)
    # Links between texts become links between their classes.
    class_a, class_b = (members.select(F.col("key").alias(end), F.col("component").alias(f"class_{end}")) for end in "ab")
    links = across.join(class_a, "a").join(class_b, "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    merged = connected_components(links)
    # A class that met others only now may be a single text, which ``joined`` lacks.
    known = joined.join(merged.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
    single = merged.join(joined, "node", "left_anti")
    return known.select("node", F.coalesce("into", "component").alias("component")).union(single.select("node", "component"))


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every distinct text of ``docs`` (doc_id, text).

    Returns ``key`` (MD5 of the text), ``class_id`` (the least doc_id of the
    class) and ``first_key`` (the text that stands for the class: that of the
    least doc_id, among repeated doc_ids the one with the least key).

    Equal texts are one class, also those without words, which are like no
    other text. Null texts have no class. A doc_id that is null comes last.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id", _text_key().alias("key"), "text")
    joined = linked_texts(texts, similarity)
    least = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "key")).alias("least")
    firsts = texts.groupBy("key").agg(least)
    classed = firsts.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    heads = classed.groupBy("component").agg(F.min("least").alias("head"))
    return classed.join(heads, "component").select(
        "key", F.col("head.doc_id").alias("class_id"), F.col("head.key").alias("first_key")
    )


def deduplicate(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each near-duplicate class: the one with the least doc_id.

    Columns stay as they are. Null texts are all kept; of rows that repeat both
    doc_id and text one stays.
    """
    key, row = spare_name(docs, "text_key"), spare_name(docs, "row_id")
    written_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    heads = text_classes(docs, similarity).where("key = first_key").select(
        F.col("key").alias(key), F.coalesce(F.col("class_id").cast("string"), F.lit("none")).alias(row)
    )
    keyed = docs.where("text IS NOT NULL").withColumn(key, _text_key()).withColumn(row, written_id)
    kept = keyed.join(heads, [key, row], "left_semi").dropDuplicates([key, row]).drop(key, row)
    return kept.unionByName(docs.where("text IS NULL"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and whether it stands for it."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    keyed = docs.select("doc_id", _text_key().alias("key"))
    classes = text_classes(docs)
    return keyed.join(classes, "key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce((F.col("class_id") == F.col("doc_id")) & (F.col("key") == F.col("first_key")), F.lit(True)).alias("kept"),
    )
