"""A stored index of the clean words of text files, for search.

The index is a Parquet table of words and the files that hold them, split by a
hash of the word and sorted by word inside each part. Looking up a word reads
one part, and of it only the row groups in which the word can be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import explode_clean_words
from logtally.operators import relational as R
from logtally.sources.readers import key_below

PARTS = 64
INDEX = "word string, file_name string, cnt bigint, file_words bigint, parts int, part int"


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files below ``folder``, with ``file_name``: the path below it as written."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return lines.select(key_below(F.col("_metadata.file_path"), folder).alias("file_name"), F.col("value").alias("text"))


def index_words(lines: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """``word``, ``file_name``, ``cnt`` of the word there and ``file_words``, all clean words of the file."""
    counts = R.count_by(explode_clean_words(lines, "text", stop_words, ["file_name"]), ["word", "file_name"])
    sizes = R.sum_by(counts, ["file_name"], "cnt", "file_words")
    return counts.join(sizes, "file_name").select("word", "file_name", "cnt", "file_words")


def store_index(index: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store an index, replacing the one at ``path``."""
    part = F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int")
    placed = index.withColumns({"parts": F.lit(parts), "part": part}).hint("rebalance", F.col("part"))
    placed.sortWithinPartitions("part", "word", "file_name").write.mode("overwrite").partitionBy("parts", "part").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index."""
    return spark.read.schema(INDEX).parquet(path).drop("parts", "part")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold a clean word, most occurrences first."""
    own = F.col("part") == F.pmod(F.xxhash64(F.lit(word)), F.col("parts"))
    found = spark.read.schema(INDEX).parquet(path).where(own & (F.col("word") == word))
    return found.select("file_name", "cnt", "file_words").orderBy(F.desc("cnt"), "file_name")
