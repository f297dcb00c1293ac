"""Sinks: delimited text reports, per-group report files, partitioned tables,
quarantine tables and a keyed upsert into a stored table.

Formatting happens only here, at the sink; jobs hand over typed DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from logtally.session import checkpoint_dir


def report_line(df: DataFrame, columns: Sequence[str], sep: str = "\t", decimals: int | None = None) -> Column:
    """Fields joined by ``sep``; nulls print as ``None``.

    With ``decimals`` set, doubles print with that many digits after the point.
    """
    parts = []
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        value = F.col(c)
        if decimals is not None and isinstance(fields.get(c), (DoubleType, FloatType)):
            text = F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value))
        elif types.get(c, "").startswith(("array", "struct", "map")):
            text = F.to_json(value)
        else:
            text = value.cast("string")
        parts.append(F.coalesce(text, F.lit("None")))
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None, sep: str = "\t", mode: str = "overwrite") -> None:
    """Headerless delimited part files, one line per row, in no particular order.

    ``sep='\\x01'`` gives the Hive text layout.
    """
    columns = list(columns or df.columns)
    df.select(report_line(df, columns, sep).alias("value")).write.mode(mode).text(path)


def write_ranked(df: DataFrame, path: str, order: Sequence[Column | str], columns: Sequence[str] | None = None, sep: str = "\t", decimals: int | None = None) -> None:
    """Delimited lines in global ``order``, replacing the previous run's output.

    The sort range-partitions the rows, so part files read in name order give
    the full order while many tasks write in parallel.
    """
    columns = list(columns or df.columns)
    ordered = df.orderBy(*order)
    ordered.select(report_line(df, columns, sep, decimals).alias("value")).write.mode("overwrite").text(path)


def write_report(df: DataFrame, path: str, order: Sequence[Column | str], columns: Sequence[str] | None = None, sep: str = "\t", decimals: int | None = None) -> None:
    """One ordered text file (a single part file), replacing the last run's.

    Meant for bounded reports such as a top-k list; use ``write_ranked`` for
    large outputs.
    """
    columns = list(columns or df.columns)
    lines = df.select(*[F.col(c) for c in df.columns]).repartition(1).sortWithinPartitions(*order)
    lines.select(report_line(df, columns, sep, decimals).alias("value")).write.mode("overwrite").text(path)


def write_per_group(df: DataFrame, path: str, group: str, order: Sequence[Column | str], columns: Sequence[str] | None = None, sep: str = "\t", decimals: int | None = None) -> None:
    """One ordered file per value of ``group`` under ``path/group=value/``."""
    columns = [c for c in (columns or df.columns) if c != group]
    ordered = df.repartition(F.col(group)).sortWithinPartitions(F.col(group), *order)
    lines = ordered.select(F.col(group), report_line(df, columns, sep, decimals).alias("value"))
    lines.write.mode("overwrite").partitionBy(group).text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """A Parquet table; with ``partition_by``, only the partitions present in
    ``df`` are replaced, so a rerun on the same input leaves the same table."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows by a reason expression: null means valid.

    Returns ``(valid, quarantined)``; quarantined rows keep their raw values
    plus a ``reason`` column, so valid + quarantined = input.
    """
    flagged = df.withColumn("_reason", reason)
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def upsert_table(
    new_rows: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 64,
) -> None:
    """Merge rows into a stored Parquet table keeping the greatest row per key.

    The table is partitioned by a hash bucket of the key.  Only buckets that
    receive new rows are read, merged and rewritten (dynamic partition
    overwrite), so a small increment touches a small part of a large table.
    Rerunning with the same or older rows leaves the table unchanged.
    """
    from logtally.operators.relational import latest_per_key

    spark = new_rows.sparkSession
    columns = new_rows.columns
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    incoming = new_rows.withColumn("_bucket", bucket)
    try:
        existing = spark.read.parquet(path)
        touched = incoming.select("_bucket").distinct()
        old = existing.join(F.broadcast(touched), "_bucket", "left_semi").select(*columns, "_bucket")
        merged_input = incoming.unionByName(old)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        merged_input = incoming
    payload = [c for c in columns + ["_bucket"] if c not in keys]
    merged = latest_per_key(merged_input, keys, list(order), payload).select(*columns, "_bucket")
    checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    write_table(merged, path, ["_bucket"])
