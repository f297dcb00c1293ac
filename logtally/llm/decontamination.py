"""Removal of documents that quote a benchmark, found through suffix arrays.

The words of the corpus are indexed where they lie: each shard of documents
gets a suffix array, the order of all its word positions by the words that
follow. Every suffix of every benchmark item is then binary-searched in each
shard, which yields all places where at least a window of its words stands
verbatim, and how far each match runs on. Documents never move between
machines; only the benchmark, in blocks of bounded size, goes to the tasks.

Only stretches made of benchmark words alone, and at least as long as the
shortest window, can hold a match, so only these enter a shard's suffix array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.blocks import IN_WORD, LOWER, runs, utf8_bytes, word_bounds
from logtally.llm.columns import spare_name
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

WINDOW = 10
# Benchmark text that goes to the tasks at once; a larger benchmark takes
# several passes over the corpus.
BLOCK_BYTES = 64 << 20
# Bytes of documents under one suffix array, which takes some twenty times as much memory.
SHARD_BYTES = 2 << 20
# Occurrences looked at together.
SLICE = 1 << 21

FOUND = (
    "struct<n_words:bigint, hits:array<struct<start:bigint,end:bigint>>, "
    "matches:array<struct<item_id:bigint,word:bigint,length:bigint>>>"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int64()), ("length", pa.int64())]))


@dataclass(frozen=True)
class TestBlock:
    """Benchmark items as word numbers: ``words`` end to end, 0 after each item."""

    vocabulary: pa.Array  # word number n is entry n - 1
    words: np.ndarray
    starts: np.ndarray  # of every suffix that holds a window
    windows: np.ndarray  # words in that suffix's window
    owners: np.ndarray  # its item, as an index into ids
    ids: list[int | None]


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words and what lies between them, alternating, as one Arrow array.

    Also returns which entries are words, and each text's first word.
    """
    starts, ends, first = word_bounds(data, offsets)
    cuts = np.unique(np.concatenate([[0], starts, ends, [len(data)]]))
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(LOWER[data])]
    )
    return segments, IN_WORD[data[cuts[:-1]]], first


def build_test_block(ids: list[int | None], texts: pa.Array, window: int = WINDOW) -> TestBlock:
    """Number the words of benchmark items and list the suffixes to search for."""
    data, offsets = utf8_bytes(texts)
    segments, is_word, first = _segments(data, offsets)
    words = segments.filter(pa.array(is_word))
    vocabulary = words.unique()
    numbers = pc.index_in(words, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    counts = np.diff(first)
    window_of = np.minimum(counts, window)
    suffixes = np.where(counts > 0, counts - window_of + 1, 0)
    owners = np.repeat(np.arange(len(ids)), suffixes)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    return TestBlock(
        vocabulary,
        np.insert(numbers, first[1:], 0),
        first[:-1][owners] + owners + within,
        window_of[owners],
        owners,
        ids,
    )


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` in the order of the ``depth`` or more words from there on."""
    rank, reach = words.astype(np.int64), 1
    while reach < depth:
        later = np.zeros_like(rank)
        later[:-reach] = rank[reach:]
        key = rank * (int(rank.max(initial=0)) + 1) + later
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[1], np.diff(key[order]) != 0])
        rank[order] = np.cumsum(steps)
        reach *= 2
    return np.argsort(rank, kind="stable")


def _bound(words: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, at: int, value: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in [low, high) for the first suffix whose word ``at`` is ``value`` or beyond it."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        seen = words[suffixes[middle] + at]
        below = seen <= value[open_] if after else seen < value[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]


def search(words: np.ndarray, suffixes: np.ndarray, test: TestBlock) -> tuple[np.ndarray, np.ndarray]:
    """For every test suffix, the range of shard suffixes that begin with its window.

    ``words`` needs as many zeros behind its end as the longest window has words.
    """
    low = np.zeros(len(test.starts), np.int64)
    high = np.full(len(test.starts), len(suffixes), np.int64)
    for at in range(int(test.windows.max(initial=0))):
        live = np.flatnonzero((low < high) & (test.windows > at))
        value = test.words[test.starts[live] + at]
        begin = _bound(words, suffixes, low[live], high[live], at, value, after=False)
        high[live] = _bound(words, suffixes, begin, high[live], at, value, after=True)
        low[live] = begin
    return low, high


def _runs_of_windows(words: np.ndarray, test: TestBlock, which: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verbatim matches from the windows that they are made of: test suffix, place and length.

    Windows that follow each other word by word on both sides are one match, so
    only what comes after the last of them is left to compare.
    """
    shift = at - test.starts[which]
    order = np.lexsort((at, shift))
    which, at, shift = which[order], at[order], shift[order]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(shift) != 0)]))
    length = np.diff(np.append(begins, len(at))) - 1 + test.windows[which[begins]]
    which, at = which[begins], at[begins]
    live = np.arange(len(at))
    while len(live):
        here = words[at[live] + length[live]]
        live = live[(here > 0) & (here == test.words[test.starts[which[live]] + length[live]])]
        length[live] += 1
    return which, at, length


def _search_shard(data: np.ndarray, offsets: np.ndarray, test: TestBlock) -> tuple[np.ndarray, np.ndarray, dict]:
    """First words of the texts, the words hit, and per (text, item) the longest match."""
    segments, is_word, first = _segments(data, offsets)
    numbers = pc.fill_null(pc.index_in(segments, test.vocabulary), -1).to_numpy(zero_copy_only=False)[is_word] + 1
    hit, longest = np.zeros(len(numbers), bool), {}
    if not len(numbers) or not len(test.starts):
        return first, hit, longest
    # Stretches of benchmark words within one text, at least a window long.
    cut = np.unique(np.concatenate([[0], np.flatnonzero(numbers == 0), np.flatnonzero(numbers == 0) + 1, first[first < len(numbers)], [len(numbers)]]))
    long_enough = (np.diff(cut) >= test.windows.min()) & (numbers[cut[:-1]] > 0)
    begins, sizes = cut[:-1][long_enough], np.diff(cut)[long_enough]
    if not len(begins):
        return first, hit, longest
    place = np.arange(sizes.sum() + len(sizes)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    origin = np.repeat(begins, sizes + 1) + place
    words = np.where(place < np.repeat(sizes, sizes + 1), numbers[np.minimum(origin, len(numbers) - 1)], 0)
    deepest = int(test.windows.max())
    suffixes = suffix_array(words, deepest)
    words = np.concatenate([words, np.zeros(deepest + 1, words.dtype)])
    low, high = search(words, suffixes, test)
    found = np.flatnonzero(high > low)
    counts = (high - low)[found]
    edges = np.zeros(len(numbers) + 1, np.int64)
    upto = np.cumsum(counts)
    begin = 0
    while begin < len(found):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + SLICE, side="right")))
        which = np.repeat(found[begin:end], counts[begin:end])
        step = np.arange(len(which)) - np.repeat(upto[begin:end] - counts[begin:end] - (upto[begin - 1] if begin else 0), counts[begin:end])
        at = suffixes[low[which] + step]
        np.add.at(edges, origin[at], 1)
        np.add.at(edges, origin[at] + test.windows[which], -1)
        which, at, length = _runs_of_windows(words, test, which, at)
        text = np.searchsorted(first, origin[at], side="right") - 1
        pair = text * len(test.ids) + test.owners[which]
        order = np.lexsort((origin[at], -length, pair))
        best = order[np.concatenate([[True], np.diff(pair[order]) != 0])]
        for p, n, w in zip(pair[best].tolist(), length[best].tolist(), (origin[at] - first[text])[best].tolist()):
            known = longest.get(p)
            if known is None or (-n, w) < (-known[0], known[1]):
                longest[p] = (n, w)
        begin = end
    hit = np.cumsum(edges[:-1]) > 0
    return first, hit, longest


def search_texts(texts: pa.Array, before: pa.Array, test: TestBlock) -> pa.Array:
    """What ``test`` matches in each text, added to what earlier blocks matched."""
    data, offsets = utf8_bytes(texts)
    rows: list[dict] = []
    for begin, end in runs(offsets, SHARD_BYTES):
        at = offsets[begin : end + 1]
        first, hit, longest = _search_shard(data[at[0] : at[-1]], at - at[0], test)
        matches: dict[int, list[dict]] = {}
        for pair, (length, word) in sorted(longest.items()):
            text, item = divmod(pair, len(test.ids))
            matches.setdefault(text, []).append({"item_id": test.ids[item], "word": word, "length": length})
        hits_before = np.concatenate([[0], np.cumsum(hit)])[first]
        for i in range(end - begin):
            spans = []
            if hits_before[i + 1] > hits_before[i]:
                own = np.concatenate([[0], hit[first[i] : first[i + 1]].astype(np.int8), [0]])
                turns = np.flatnonzero(np.diff(own)).reshape(-1, 2)
                spans = [{"start": a, "end": b} for a, b in turns.tolist()]
            rows.append({"n_words": int(first[i + 1] - first[i]), "hits": spans, "matches": matches.get(i, [])})
    for row, old in zip(rows, before.to_pylist(), strict=True):
        if old:
            row["hits"] = _merged(old["hits"] + row["hits"])
            row["matches"] = old["matches"] + row["matches"]
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", _SPANS), ("matches", _MATCHES)]))


def _merged(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans joined."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def test_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES):
    """The benchmark in blocks of about ``block_bytes``, one in memory at a time."""
    rows = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    for block in range(n):
        part = rows if n == 1 else rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        table = part.orderBy("item_id", "text").toArrow()
        yield build_test_block(table["item_id"].to_pylist(), table["text"], window)


def _searcher(test: Broadcast):
    def search_batch(texts: pa.Array, before: pa.Array) -> pa.Array:
        return search_texts(texts, before, test.value)

    # Marked nondeterministic so that a filter on the result does not run it twice.
    return F.arrow_udf(search_batch, FOUND).asNondeterministic()


def with_matches(
    docs: DataFrame, benchmark: DataFrame, out: str = "matches", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a column ``out`` that says which benchmark items its text quotes.

    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window. ``out`` holds ``n_words``, ``hits`` (spans of
    words inside any occurrence of a window, merged) and ``matches`` (per item
    its longest verbatim match and the word at which that begins; the first of
    equally long ones).

    A null or wordless text has no words and no matches; a null item text is
    left out, a null item_id is one item of its own. Repeated rows are judged
    alike. An input column named ``out`` is replaced.
    """
    spark = docs.sparkSession
    found = docs.withColumn(out, F.lit(None).cast(FOUND))
    for number, block in enumerate(test_blocks(benchmark, window, block_bytes)):
        if number:
            checkpoint_dir(spark)
            found = found.checkpoint()
        found = found.withColumn(out, _searcher(spark.sparkContext.broadcast(block))(F.col("text"), F.col(out)))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item, unchanged."""
    mark = spare_name(docs, "benchmark_matches")
    return with_matches(docs, benchmark, mark, window).where(F.size(F.col(mark)["hits"]) == 0).drop(mark)


def hit_words(found: Column) -> Column:
    """How many words of a text lie inside an occurrence of a window."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    found = F.col("found")
    items = F.array_distinct(found["matches"]["item_id"])
    return (
        with_matches(docs, load_table(spark, base_dir, "benchmark"), "found")
        .select("doc_id", "found")
        .select(
            "doc_id",
            found["n_words"].alias("n_words"),
            hit_words(found).alias("n_hit"),
            F.size(items).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256).alias("items_sha256"),
            (F.size(found["hits"]) > 0).alias("contaminated"),
            found["matches"].alias("matches"),
        )
    )
