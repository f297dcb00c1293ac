"""Runs of consecutive words, as spans of bytes that can be hashed as written."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from logtally.llm.blocks import IN_WORD, LOWER, runs, utf8_bytes, word_bounds


def joined_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words of all texts, with one space between those of a text.

    Also returns start and end of every word there, and each text's first word.
    """
    starts, ends, first = word_bounds(data, offsets, in_word)
    inside = in_word[data]
    led = np.ones(len(starts), bool)
    led[first[:-1][np.diff(first) > 0]] = False
    kept = inside.copy()
    kept[starts[led] - 1] = True
    place = np.cumsum(kept)
    return np.where(inside, LOWER[data], 32).astype(np.uint8)[kept], place[starts] - 1, place[ends - 1], first


def word_runs(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``size`` words within a text, and each text's first run.

    With ``short`` a text of fewer words, but not none, is one run.
    """
    counts = np.diff(first)
    own = np.maximum(counts - size + 1, 0)
    if short:
        own = np.where((counts > 0) & (own == 0), 1, own)
    begin = np.concatenate([[0], np.cumsum(own)])
    head = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], own)
    last = np.minimum(head + size, np.repeat(first[1:], own)) - 1
    return starts[head], ends[last], begin


def run_digests(
    texts: pa.Array, sizes: range, digest: Callable[[bytes], int], in_word: np.ndarray = IN_WORD, short: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``digest`` of every run of words, for one stretch of texts after another.

    Gives the digests, the index in the stretch of the text that each is from,
    and the number of words of every text.
    """
    data, offsets = utf8_bytes(texts)
    for begin, end in runs(offsets):
        at = offsets[begin : end + 1]
        joined, starts, ends, first = joined_words(data[at[0] : at[-1]], at - at[0], in_word)
        content = joined.tobytes()
        digests, owners = [], []
        for size in sizes:
            a, b, own = word_runs(starts, ends, first, size, short)
            digests.append(np.fromiter((digest(content[i:j]) for i, j in zip(a.tolist(), b.tolist())), np.uint64, len(a)))
            owners.append(np.repeat(np.arange(end - begin), np.diff(own)))
        yield np.concatenate(digests), np.concatenate(owners), np.diff(first)
