"""Raw click and buy logs that are delivered day by day as text files.

Deliveries are folders or files of comma-separated lines without header that
appear below a watched folder, in any order and with late lines of earlier
days. Spark's file stream remembers which files were loaded, so each counts
once however often the job runs. Every run adds to three tables below the store:

* ``clicks`` or ``buys``: valid lines with their types, by load and event day;
* ``clicks_quarantine`` or ``buys_quarantine``: refused lines as they were
  written, with the reason and the file;
* ``clicks_figures`` or ``buys_figures``: what the load adds to the figures of
  each day and item.

A load that is repeated after a failure replaces just what it wrote before.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import timeparse as TP
from logtally.plans.clickstream import buy_problem, click_problem
from logtally.sources.readers import key_below
from logtally.sources.writers import split_valid, write_table

LOAD = "load bigint"
FIGURES = f"day date, item_id string, clicks bigint, buys bigint, revenue bigint, {LOAD}"


@dataclass(frozen=True)
class Log:
    """Fields of a line by position, why a line is refused, and the stored columns."""

    fields: dict[str, str]
    problem: Callable[[DataFrame], Column]
    stored: str


LOGS = {
    "clicks": Log(
        {"session_id": "bigint", "ts": "string", "item_id": "string", "category": "string"},
        click_problem,
        "session_id bigint, event_time timestamp_ntz, item_id string, category string",
    ),
    "buys": Log(
        {"session_id": "bigint", "ts": "string", "item_id": "string", "price": "bigint", "quantity": "bigint"},
        buy_problem,
        "session_id bigint, event_time timestamp_ntz, item_id string, price bigint, quantity bigint, revenue bigint",
    ),
}


def parsed_lines(lines: DataFrame, log: str) -> DataFrame:
    """``lines`` (line, file) with the fields of a log; blank lines go, further fields are ignored.

    An empty or missing field is null, and so is a number that can't be read.
    """
    parts = F.split("line", ",")
    fields = [
        F.nullif(F.get(parts, F.lit(place)), F.lit("")).try_cast(kind).alias(name)
        for place, (name, kind) in enumerate(LOGS[log].fields.items())
    ]
    return lines.where(F.trim("line") != "").select("line", "file", *fields)


def checked_lines(lines: DataFrame, log: str) -> DataFrame:
    """The fields of ``lines`` with their times parsed, and the ``problem`` for which a line is refused.

    Only refused lines keep their text and file, so that a load can be held without the others.
    """
    parsed = parsed_lines(lines, log)
    checked = parsed.withColumn("problem", LOGS[log].problem(parsed))
    refused = [F.when(F.col("problem").isNotNull(), F.col(c)).alias(c) for c in ("line", "file")]
    fields = [c for c in LOGS[log].fields if c != "ts"]
    return checked.select(*fields, TP.event_time("ts").alias("event_time"), TP.day_of("ts").alias("event_date"), "problem", *refused)


def split_lines(checked: DataFrame, log: str) -> tuple[DataFrame, DataFrame]:
    """(typed valid lines with their ``event_date``, refused lines with ``reason`` and ``file``)."""
    good, bad = split_valid(checked, F.col("problem"))
    if log == "buys":
        good = good.withColumn("revenue", F.col("price") * F.col("quantity"))
    columns = [c.split()[0] for c in LOGS[log].stored.split(", ")]
    return good.select(*columns, "event_date"), bad.select("line", "reason", "file")


def _figures(rows: DataFrame, log: str) -> DataFrame:
    """Clicks, buys and revenue per day and item of typed lines of one log."""
    none = F.lit(0).cast("bigint")
    count = F.count(F.lit(1))
    clicks, buys, revenue = (count, none, none) if log == "clicks" else (none, count, F.sum("revenue"))
    return rows.groupBy(F.col("event_date").alias("day"), "item_id").agg(
        clicks.alias("clicks"), buys.alias("buys"), revenue.alias("revenue")
    )


def load_deliveries(spark: SparkSession, log: str, folder: str, store: str) -> None:
    """Load what has arrived below ``folder`` since the last run, and return when it is stored.

    ``log`` is ``clicks`` or ``buys``. A file is taken once; lines that correct
    or complete it come as a new file.
    """

    def path(kind: str = "") -> str:
        return os.path.join(store, log + kind)

    def add(lines: DataFrame, number: int) -> None:
        load = F.lit(number).cast("bigint").alias("load")
        checked = checked_lines(lines, log).persist()  # both tables come from one reading of the text
        good, bad = split_lines(checked, log)
        write_table(good.select("*", load).hint("rebalance", F.col("event_date")), path(), ["load", "event_date"])
        write_table(bad.select("*", load), path("_quarantine"), ["load"])
        checked.unpersist()
        own = stored_log(lines.sparkSession, log, store).where(F.col("load") == number)
        write_table(_figures(own, log).select("*", load), path("_figures"), ["load"])

    # Files stay eligible however old they are: a late delivery is not a lost one.
    arriving = spark.readStream.option("maxFileAge", "36500d").text(folder, recursiveFileLookup=True)
    lines = arriving.select(F.col("value").alias("line"), key_below(F.col("_metadata.file_path"), folder).alias("file"))
    query = lines.writeStream.foreachBatch(add).option("checkpointLocation", path("_progress")).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_log(spark: SparkSession, log: str, store: str) -> DataFrame:
    """All valid lines loaded so far, with ``event_date`` and the number of the ``load``."""
    return spark.read.schema(f"{LOGS[log].stored}, {LOAD}, event_date date").parquet(os.path.join(store, log))


def quarantined_lines(spark: SparkSession, log: str, store: str) -> DataFrame:
    """All refused lines as written, each with the reason and its file."""
    return spark.read.schema(f"line string, reason string, file string, {LOAD}").parquet(os.path.join(store, f"{log}_quarantine"))


def daily_item_figures(spark: SparkSession, store: str) -> DataFrame:
    """Clicks, buys and revenue per day and item over all loads; needs one of each log."""
    parts = [spark.read.schema(FIGURES).parquet(os.path.join(store, f"{log}_figures")) for log in LOGS]
    totals = [F.sum(c).alias(c) for c in ("clicks", "buys", "revenue")]
    return parts[0].unionByName(parts[1]).groupBy("day", "item_id").agg(*totals)
