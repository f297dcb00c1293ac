"""Readers for the inputs: Parquet tables, line corpora, whole documents,
headerless comma-separated logs and document collections.

Every reader declares its schema, so a scan never samples the data to infer
types and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def source_file() -> Column:
    """Which file a scanned row came from, whatever path led there.

    A file is known by its folder's name, its own, its size and the time of
    writing: a new one under an old name is another file. Use it directly on a
    scan, where Spark knows the file.
    """
    file = F.col("_metadata")
    written = F.unix_micros(file["file_modification_time"])
    names = F.substring_index(file["file_path"], "/", -2)
    return F.substring(F.sha2(F.concat_ws("/", names, file["file_size"].cast("string"), written.cast("string")), 256), 1, 16)


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files, a folder or a glob: one row per line, column ``text``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).withColumnRenamed("value", "text")


def _decoded(path):
    """A path as written: file sources report it percent-encoded, with ``+`` as itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def key_below(path, folder: str):
    """The part of a reported file path that lies below ``folder``."""
    plain = re.sub("^file:/+", "/", folder)
    root = plain.rstrip("/") if "://" in plain else os.path.abspath(plain)
    return F.substring(F.regexp_replace(_decoded(path), "^file:/+", "/"), len(root) + 2, 1 << 30)


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each file below ``path`` read whole: ``key`` (its path below it) and ``text``.

    File sources give no row for an empty file; the list of files that Spark
    has made for the scan brings it back as an empty text. Names starting with
    ``_`` or ``.`` are skipped.
    """
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    texts = raw.select(key_below(F.col("_metadata.file_path"), path).alias("key"), F.col("value").alias("text"))
    files = spark.createDataFrame([(f,) for f in raw.inputFiles()], "file string").select(key_below(F.col("file"), path).alias("key"))
    return files.join(texts, "key", "left").select("key", F.coalesce("text", F.lit("")).alias("text"))


def _split_log(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    return lines.select(F.split(F.col("value"), ",").alias("f"))


def scan_clicks(spark: SparkSession, path: str, mode: str = "failfast") -> DataFrame:
    """Headerless click log read by position: session, time, item, category.

    Fields past the fourth are ignored.  ``mode='failfast'`` raises on a short
    record or a bad session number; ``mode='drop'`` yields nulls instead, for
    the validating ingest job to quarantine.
    """
    f = _split_log(spark, path)
    get = F.get if mode == "drop" else (lambda arr, i: arr[i])
    to_long = (lambda c: c.try_cast("bigint")) if mode == "drop" else (lambda c: c.cast("bigint"))
    return f.select(
        to_long(get(F.col("f"), 0)).alias("session_id"),
        get(F.col("f"), 1).alias("ts"),
        get(F.col("f"), 2).alias("item_id"),
        F.get(F.col("f"), 3).alias("category"),
    )


def scan_buys(spark: SparkSession, path: str, mode: str = "failfast") -> DataFrame:
    """Headerless buy log read by position: session, time, item, price, quantity."""
    f = _split_log(spark, path)
    get = F.get if mode == "drop" else (lambda arr, i: arr[i])
    to_long = (lambda c: c.try_cast("bigint")) if mode == "drop" else (lambda c: c.cast("bigint"))
    return f.select(
        to_long(get(F.col("f"), 0)).alias("session_id"),
        get(F.col("f"), 1).alias("ts"),
        get(F.col("f"), 2).alias("item_id"),
        to_long(get(F.col("f"), 3)).alias("price"),
        to_long(get(F.col("f"), 4)).alias("quantity"),
    )


def scan_collection(
    spark: SparkSession,
    path: str,
    fmt: str = "json",
    schema: StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A document collection (JSON lines by default) with a declared schema.

    Any installed data source works through ``fmt`` and ``options``; without a
    schema the source infers one, which costs an extra pass.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
