"""Documents rearranged so that a model learns to fill in their middle.

A text is cut in two places into prefix, middle and suffix, and written with
the middle last. Cuts fall between units: characters, words or lines. A wavelet
matrix over the classes of a text's bytes counts the units up to any byte, from
the ranks of the classes that begin one, and bisection on these counts finds the
byte at which a given unit begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.blocks import runs, utf8_bytes
from logtally.sources.readers import load_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM, SUFFIX_FIRST_BELOW = 90, 20  # of 100
SEED = 1

# Classes of bytes: 0 continues a character; 1 begins one, 2 a word too, 3 a line too, 4 both.
CLASS_BITS = 3
CHARACTER = (1, 2, 3, 4)
UNITS = {"character": CHARACTER, "word": (2, 4), "line": (3, 4)}

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


class WaveletMatrix:
    """A sequence of small numbers that counts any of them in any range at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = values >> level & 1 > 0
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def count(self, value: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` stands in each range from ``begin`` up to ``end``."""
        at = np.stack([begin, end])
        for level, packed, before, zeros in self.levels:
            rest = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(packed[at >> 6] & rest)
            at = zeros + ones if value >> level & 1 else at - ones
        return at[1] - at[0]


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of the texts."""
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    after_space, after_line = np.ones(len(data), bool), np.zeros(len(data), bool)
    after_space[1:], after_line[1:] = _SPACE[data[:-1]], data[:-1] == 10
    after_space[first] = after_line[first] = True
    begins = (1 + (after_space & ~_SPACE[data]) + 2 * after_line).astype(np.uint8)
    return np.where(data & 0xC0 == 0x80, 0, begins).astype(np.uint8)


def _counted(matrix: WaveletMatrix, classes: tuple[int, ...], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return sum(matrix.count(c, begin, end) for c in classes)


def _unit_starts(matrix: WaveletMatrix, classes: tuple[int, ...], begin: np.ndarray, end: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The byte where unit ``number`` of each text begins; 0 is its first byte, one past the last its end."""
    low, high = begin.copy(), end + 1
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        enough = (middle > end[live]) | (_counted(matrix, classes, begin[live], np.minimum(middle, end[live])) > number[live])
        high[live[enough]] = middle[enough]
        low[live[~enough]] = middle[~enough] + 1
    return np.where(number > 0, low - 1, begin)


def cuts(texts: pa.Array, first: pa.Array, second: pa.Array, unit: str = "character") -> pa.Array:
    """``units`` of each text, and the characters before the ``lower`` and the ``upper`` cut.

    The two given numbers, modulo the units and one, say after how many units to cut.
    """
    data, offsets = utf8_bytes(texts)
    drawn = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)]).astype(np.int64)
    columns = [np.zeros((3, 0), np.int64)]
    for a, b in runs(offsets):
        at = offsets[a : b + 1]
        own = data[at[0] : at[-1]]
        begin, end = at[:-1] - at[0], at[1:] - at[0]
        matrix = WaveletMatrix(byte_classes(own, at - at[0]), CLASS_BITS)
        units = _counted(matrix, UNITS[unit], begin, end)
        after = np.sort(drawn[:, a:b] % (units + 1), axis=0)
        places = [_unit_starts(matrix, UNITS[unit], begin, end, number) for number in after]
        columns.append(np.stack([units, *(_counted(matrix, CHARACTER, begin, place) for place in places)]))
    found = np.concatenate(columns, axis=1)
    return pa.StructArray.from_arrays([pa.array(c) for c in found], ["units", "lower", "upper"])


def _draw(number: int, seed: int) -> Column:
    """The given one of eight numbers below 2 ** 32 that a document has from its doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def with_infill(docs: DataFrame, out: str = "infill", unit: str = "character", seed: int = SEED) -> DataFrame:
    """``docs`` with a column ``out``: how the text is written for filling in.

    ``units`` are those of the text. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain`` for texts left as they are: a
    tenth of all, empty ones, and those that hold one of the marks themselves.
    ``output`` is the text in that form; ``prefix_chars`` and ``middle_chars``
    say where it was cut, null if plain.

    A null text is an empty one, a null doc_id draws like an empty one, and an
    input column named ``out`` is replaced.
    """

    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cuts(texts, first, second, unit)

    found = F.arrow_udf(cut, "struct<units:bigint,lower:bigint,upper:bigint>").asNondeterministic()
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (_draw(2, seed) % 100 >= PLAIN_FROM), "plain")
        .when(_draw(3, seed) % 100 < SUFFIX_FIRST_BELOW, "spm")
        .otherwise("psm")
    )
    placed = docs.withColumn(out, F.struct(found("text", _draw(0, seed), _draw(1, seed)).alias("cut"), form.alias("form")))
    units, lower, upper, form = (F.col(out)[c] if c == "form" else F.col(out)["cut"][c] for c in ("units", "lower", "upper", "form"))
    prefix, middle = text.substr(F.lit(1), lower.cast("int")), text.substr((lower + 1).cast("int"), (upper - lower).cast("int"))
    suffix = text.substr((upper + 1).cast("int"), F.length(text))
    output = (
        F.when(form == "plain", text)
        .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return placed.withColumn(
        out,
        F.struct(
            units.alias("units"),
            form.alias("form"),
            output.alias("output"),
            F.when(form != "plain", lower).alias("prefix_chars"),
            F.when(form != "plain", upper - lower).alias("middle_chars"),
        ),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""

    def between(before: str, after: str) -> Column:
        return F.substring_index(F.substring_index(output, after, 1), before, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
    )


def document_infill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut and written for filling in, with digests of the result and of the text rebuilt from it."""
    made = F.col("infill")
    return (
        with_infill(load_table(spark, base_dir, "documents").select("doc_id", "text"))
        .select("doc_id", "infill")
        .select(
            "doc_id",
            made["units"].alias("n"),
            made["form"].alias("form"),
            made["prefix_chars"].alias("prefix_chars"),
            made["middle_chars"].alias("middle_chars"),
            F.sha2(made["output"], 256).alias("output_sha256"),
            F.sha2(restored(made["output"], made["form"]), 256).alias("restored_sha256"),
        )
    )
