"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

Arrow hands a task its texts as one run of bytes with offsets. The functions
here find, hash and cut up words on that run directly, so no Python object is
made per word.

A word is a run of ``0-9``, ``a-z`` and characters beyond ASCII, after
``A-Z`` was lower-cased; every other character separates words. All bytes of a
character beyond ASCII are 0x80 or more, so the rule can be applied to bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)

# Texts are worked on in runs of about this many bytes, which bounds the
# memory of a task whatever the size of its Arrow batches. A longer text
# makes a run of its own.
RUN_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    content = filled.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``run_bytes`` each, in order, covering all."""
    n, begin = len(offsets) - 1, 0
    while begin < n:
        end = int(np.searchsorted(offsets, offsets[begin] + run_bytes, side="right")) - 1
        end = min(max(end, begin + 1), n)
        yield begin, end
        begin = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word.

    The last array has one entry more than there are texts. ``in_word`` says of
    every byte value whether it belongs to words.
    """
    inside = in_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]  # a word never runs on into the next text
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    start[first], end[last] = inside[first], inside[last]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the usual length is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) == RUN_BYTES + 1:
            _powers[int(base)] = table
    return table[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal lower-cased words anywhere.

    With several arrays of ends, a column for each: so the beginnings of words
    can be hashed together with the words. Polynomial hashes of all of them
    come from one running sum over the bytes.
    """
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n), out=sums[1:])
    before, back = sums[starts], _power_table(_BASE_INVERSE, n + 1)[starts]
    hashes = [mix((sums[end] - before) * back) for end in ends]
    return hashes[0] if len(hashes) == 1 else np.stack(hashes, axis=1)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one text.

    A text of fewer words, but not none, is one shingle.
    """
    if not len(words):
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + len(total)]
    return mix(total)


def run_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_hashes`` of many texts at once, and the index of each text's first shingle.

    ``first`` is the index of each text's first word, with one entry more than
    there are texts.
    """
    counts = np.diff(first)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n_shingles)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n_shingles)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _BASE + padded[at + k]
    total = mix(total)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        total[begin[i]] = shingle_hashes(words[first[i] : first[i + 1]], size)[0]
    return total, begin
