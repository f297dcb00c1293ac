"""Structured Streaming jobs over arriving files of log rows and text objects.

Every job reads a folder that files arrive in (Parquet files holding rows
of the table's schema), keeps its progress in a checkpoint folder and writes
its results under an output folder, so a stopped job resumes where it left
off without losing or repeating input.  ``start_*`` functions start a query
and return it; ``read_*`` functions read the current result as a DataFrame.

State is kept where it costs least:

* windowed counts are stored as what each batch adds to them, and summed on
  reading;
* the bursts of a session are stored in parts, which are joined on reading;
* small complete results (24 hours, a few platforms) are rewritten whole each
  batch;
* rows that must meet others of any age (the clicks before a buy, repeated
  deliveries) are stored by day, and a batch reads the days that it touches;
* cleaned texts are stored by hash bucket of the key and batch, and the latest
  of each key is chosen on reading; what depends on a key's current text looks
  up its last batch by key, and reads texts from those batches only.

A batch that is replayed after a failure replaces only what it wrote itself.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtally.functions import text as T
from logtally.functions import timeparse as TP
from logtally.operators import relational as R
from logtally.plans.clickstream import valid_buys, valid_clicks
from logtally.plans.documents import UPLOAD_ORDER
from logtally.sources import schemas
from logtally.sources.readers import key_below
from logtally.sources.writers import write_table

DEFAULT_BUCKETS = 64
# Rows that one task groups by item and window.
ROWS_PER_TASK = 250_000


# ---------------------------------------------------------------- plumbing


def arriving_rows(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the rows of Parquet files as they appear in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    """Hash bucket of a key, the unit a batch rewrites."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


# ---------------------------------------------------------------- text objects


def _docs_path(out: str) -> str:
    return os.path.join(out, "documents")


def arriving_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of text files as uploads, each read whole.

    The path below ``folder`` is the key and the time of writing the arrival.
    File sources give no row for an empty file, and take each path once: what
    replaces an earlier upload must come as rows (``arriving_rows``).
    """
    raw = spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True)
    return raw.select(
        key_below(F.col("_metadata.file_path"), folder).alias("key"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.lit("").alias("sequencer"),
    )


def _uploads(spark: SparkSession, source: str, raw_text: bool) -> DataFrame:
    return arriving_texts(spark, source) if raw_text else arriving_rows(spark, source, schemas.TWEET_FILES)


def _store_cleaned(batch: DataFrame, batch_id: int, out: str, stop_words: Sequence[str], buckets: int) -> None:
    """Add the batch's cleaned uploads under its id; a replayed batch overwrites its own."""
    cleaned = batch.select("key", "arrived_at", "sequencer", T.clean_text(F.col("body"), stop_words).alias("text"))
    _store_texts(cleaned, batch_id, out, buckets)


def _store_texts(texts: DataFrame, batch_id: int, out: str, buckets: int) -> None:
    stamped = texts.select("*", bucket_of(["key"], buckets).alias("_bucket"), F.lit(batch_id).cast("bigint").alias("_batch"))
    # Few files per bucket, and more than one task for a full one.
    write_table(stamped.hint("rebalance", F.col("_bucket")), _docs_path(out), ["_bucket", "_batch"])


def start_clean_documents(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    stop_words: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    trigger: dict | None = None,
    raw_text: bool = False,
) -> StreamingQuery:
    """Clean each arriving upload and keep one cleaned text per key.

    A re-upload replaces the key's text when it is later (``arrived_at``,
    then ``sequencer``); a duplicate delivery changes nothing. Batches only add
    rows, and the latest of each key is chosen on reading. With ``raw_text``
    the folder holds the text files themselves.
    """
    stop = T.embedded(stop_words)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_cleaned(batch, batch_id, out, stop, buckets)

    return _start(_uploads(spark, source, raw_text).writeStream.foreachBatch(handle), checkpoint, trigger)


def read_clean_documents(spark: SparkSession, out: str) -> DataFrame:
    """Current cleaned text per key."""
    return read_documents_at(spark, out)


def _stored_texts(spark: SparkSession, out: str) -> DataFrame:
    return _read_or_empty(spark, _docs_path(out), "key string, arrived_at timestamp_ntz, sequencer string, text string, _batch bigint")


def read_documents_at(spark: SparkSession, out: str, moment: datetime.datetime | None = None) -> DataFrame:
    """The cleaned text of every key as it stood at ``moment``, by default the current one."""
    stored = _stored_texts(spark, out)
    if moment is not None:
        stored = stored.where(F.col("arrived_at") <= F.lit(moment).cast("timestamp_ntz"))
    return R.latest_per_key(stored, ["key"], UPLOAD_ORDER, ["text"]).select("key", "text")


def read_document_history(spark: SparkSession, out: str) -> DataFrame:
    """Every version of every key, cleaned, with the time that it was valid.

    ``start_clean_documents`` stores each upload that arrives, so an upload that
    comes late takes its place between the others. Uploads are numbered without
    their texts and without gathering a key in one task.
    """
    stored = _stored_texts(spark, out).dropDuplicates(["key", "sequencer"])
    ranked = R.rank_within(stored.select("key", *UPLOAD_ORDER), ["key"], UPLOAD_ORDER, "version").checkpoint()
    following = ranked.select("key", (F.col("version") - 1).alias("version"), F.col("arrived_at").alias("valid_to"))
    return (
        ranked.join(following, ["key", "version"], "left")
        .join(stored.select("key", "sequencer", "text"), ["key", "sequencer"])
        .select("key", F.col("version").cast("int"), "sequencer", F.col("arrived_at").alias("valid_from"), "valid_to", "text")
    )


def start_word_count(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    stop_words: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    trigger: dict | None = None,
    raw_text: bool = False,
) -> StreamingQuery:
    """Running word counts over the current cleaned text of every key.

    A batch stores by how much it changes the count of each word: the words of
    the new current texts, less those of the texts that they replace. The
    counts can be read at any time, and a replayed batch leaves them as they
    are. The new current texts are stored like those of
    ``start_clean_documents``.
    """
    stop = T.embedded(stop_words)

    def handle(batch: DataFrame, batch_id: int) -> None:
        uploads = batch.select("key", "arrived_at", F.coalesce("sequencer", F.lit("")).alias("sequencer"), T.clean_text(F.col("body"), stop).alias("text"))
        uploads = uploads.persist()  # their keys are looked up before their texts are used
        stored = _stored_texts(batch.sparkSession, out).where(F.col("_batch") < batch_id)
        known = _last_changes(uploads, stored).persist()  # without texts
        replaced = _replace_text(uploads, stored, known).persist()  # both tables come from one run
        words = replaced.select(F.explode(F.split("text", " ")).alias("word"), "sign").where("word != ''")
        changes = words.groupBy("word").agg(F.sum("sign").alias("cnt")).where("cnt != 0")
        write_table(changes.withColumn("_batch", F.lit(batch_id).cast("bigint")), _changes_path(out), ["_batch"])
        known.unpersist()
        uploads.unpersist()
        # Written last: Spark computes anew what it holds of a folder once that is written to.
        _store_texts(replaced.where("sign = 1").drop("sign"), batch_id, out, buckets)
        replaced.unpersist()

    return _start(_uploads(spark, source, raw_text).writeStream.foreachBatch(handle), checkpoint, trigger)


def _last_changes(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """The keys of ``uploads`` that have a stored text, each with the last batch that changed it."""
    keys = uploads.select(F.col("key").alias("_key"))
    known = stored.select("key", "_batch").join(keys, F.col("key").eqNullSafe(F.col("_key")), "left_semi")
    return known.groupBy(F.col("key").alias("_key")).agg(F.max("_batch").alias("_last"))


def _replace_text(uploads: DataFrame, stored: DataFrame, known: DataFrame) -> DataFrame:
    """Each key's new current text with sign 1 and the one it replaces with sign -1; nothing if it stays.

    A text is stored when it becomes current, so the last stored one of a key is
    replaced. Only the batches that hold such texts are read.
    """
    batches = [r[0] for r in known.select("_last").distinct().collect()]
    is_last = F.col("key").eqNullSafe(F.col("_key")) & (F.col("_batch") == F.col("_last"))
    current = stored.where(F.col("_batch").isin(batches)).join(known, is_last, "left_semi")

    text = F.struct(*UPLOAD_ORDER, "text")
    rows = uploads.select("key", text.alias("new")).unionByName(current.select("key", text.alias("old")), allowMissingColumns=True)
    latest = rows.groupBy("key").agg(F.max("new").alias("new"), F.max("old").alias("old")).where("old IS NULL OR new > old")
    signed = F.array(*[F.struct(F.col(name).alias("upload"), F.lit(sign).alias("sign")) for name, sign in (("new", 1), ("old", -1))])
    return latest.select("key", F.inline(signed)).where("upload IS NOT NULL").select("key", "upload.*", "sign")


def _changes_path(out: str) -> str:
    return os.path.join(out, "word_count_changes")


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    """Current word counts."""
    columns = "word string, cnt bigint"
    path = _changes_path(out)
    changes = spark.read.schema(columns).parquet(path) if _exists(spark, path) else spark.createDataFrame([], columns)
    return changes.groupBy("word").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")


# ---------------------------------------------------------------- click log


def _parsed_clicks(batch: DataFrame) -> DataFrame:
    """A batch's valid clicks, held until ``unpersist`` so that each time is parsed once and not again in every filter."""
    return valid_clicks(batch).select("session_id", "item_id", "event_time", "received_at").persist()


def _windowed_clicks(clicks: DataFrame, lateness: str, length: str, slide: str | None = None) -> DataFrame:
    """Clicks with the start of their last window, and whether they reached the log in time for it.

    ``windows`` is the number of windows that a click counts in. These follow each
    other up to the last one, since a later window also closes later.
    """
    clicks = clicks.withColumn("window_start", F.window("event_time", slide or length).start)
    start = F.col("window_start")
    end = start + F.expr(f"INTERVAL {length}")
    closes = end + F.expr(f"INTERVAL {lateness}")

    def micros(since: Column, until: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", since, until)

    # How far a window can lie before the last one and still end after the click and close after its arrival.
    reach = F.least(micros(F.col("event_time"), end) - 1, micros(F.col("received_at"), closes))
    earlier = F.floor(reach / micros(start, start + F.expr(f"INTERVAL {slide or length}")))
    on_time = F.coalesce((F.col("event_time") < end) & (F.col("received_at") <= closes), F.lit(False))
    return clicks.withColumns({"windows": F.when(on_time, earlier + 1).otherwise(0).cast("int"), "on_time": on_time})


def _dealt_out(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """``rows`` by hash of ``keys``, over more tasks the more rows there are, so that the groups of a task fit its memory."""
    return rows.repartition(max(1, -(-count // ROWS_PER_TASK)), *keys)


def _add_counts(clicks: DataFrame, keys: Sequence[str], table: str, batch_id: int) -> None:
    """Store how many clicks a batch adds per key, by day of the window; no earlier count is read or written."""
    counts = clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))
    stamped = counts.select("*", F.to_date("window_start").alias("window_date"), F.lit(batch_id).cast("bigint").alias("_batch"))
    write_table(stamped.hint("rebalance", F.col("window_date")), table, ["window_date", "_batch"])


def start_hourly_clicks(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    allowed_lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Valid clicks per event-time clock hour, each hour written once it is closed.

    A row counts when it reached the log no later than its hour's end plus
    ``allowed_lateness``. The log comes in order of ``received_at``, so an hour
    is closed when a row has come that was received after that time. It is then
    written to ``out/closed`` and never again. What comes for a closed hour all
    the same is late, like the rows received too late; they go to ``out/late``.

    Between batches only the counts per hour are kept, in ``out/hourly``, and
    how far the log has come. A row's own clock closes no hour, so a wrong one
    does no harm.
    """
    hourly, closed, late, progress = (os.path.join(out, name) for name in ("hourly", "closed", "late", "progress"))

    def closes_at(hour: F.Column) -> F.Column:
        return hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {allowed_lateness}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id:
            before = spark.read.schema("until timestamp_ntz").parquet(os.path.join(progress, f"_batch={batch_id - 1}")).first()[0]
        newest = batch.agg(F.max("received_at").cast("timestamp_ntz")).first()[0]
        until = max((t for t in (before, newest) if t is not None), default=None)
        stamp = F.lit(batch_id).cast("bigint").alias("_batch")

        # The hour is cut from the text, and only the late clicks have their full times parsed.
        clicks = batch.withColumn("window_start", TP.clock_hour("ts"))
        came = F.col("received_at") if before is None else F.greatest("received_at", F.lit(before).cast("timestamp_ntz"))
        counted = F.col("received_at").isNotNull() & (closes_at(F.col("window_start")) >= came)
        _add_counts(valid_clicks(clicks.where(counted)), ["window_start"], hourly, batch_id)
        late_clicks = valid_clicks(clicks.where(~counted))
        write_table(late_clicks.select("window_start", "session_id", "item_id", "event_time", "received_at", stamp), late, ["_batch"])

        stored = _read_or_empty(spark, hourly, _HOURLY).where(F.col("_batch") <= batch_id)
        if before is not None:  # only the days that may hold open hours are read
            stored = stored.where(closes_at(F.col("window_start")) >= F.lit(before))
            stored = stored.where(F.col("window_date") >= F.to_date(F.lit(before) - F.expr("INTERVAL 1 HOUR") - F.expr(f"INTERVAL {allowed_lateness}")))
        done = stored.where(closes_at(F.col("window_start")) < F.lit(until).cast("timestamp_ntz"))
        write_table(done.groupBy("window_start").agg(F.sum("clicks").alias("clicks")).select("*", stamp), closed, ["_batch"])
        write_table(spark.createDataFrame([(until,)], "until timestamp_ntz").select("until", stamp), progress, ["_batch"])

    stream = arriving_rows(spark, source, schemas.CLICK_LOG)
    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


_HOURLY = "window_start timestamp_ntz, clicks bigint, window_date date, _batch bigint"


def read_closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """Clicks per event-time hour, for the hours that can no longer change."""
    return _read_or_empty(spark, os.path.join(out, "closed"), "window_start timestamp_ntz, clicks bigint").select("window_start", "clicks")


def read_hourly_clicks(spark: SparkSession, out: str) -> DataFrame:
    """Clicks per event-time hour: the closed hours, and the others as they stand."""
    closed = read_closed_hours(spark, out)
    still_open = _read_or_empty(spark, os.path.join(out, "hourly"), _HOURLY).join(closed, "window_start", "left_anti")
    return closed.union(still_open.groupBy("window_start").agg(F.sum("clicks").alias("clicks")))


def read_late_click_report(spark: SparkSession, out: str) -> DataFrame:
    """Per event hour, the click rows the hourly stream kept apart as late:
    how many, and the longest wait from the hour's end to arrival, in seconds."""
    late = _read_or_empty(
        spark,
        os.path.join(out, "late"),
        "window_start timestamp_ntz, session_id bigint, item_id string, event_time timestamp_ntz, received_at timestamp_ntz",
    )
    hour_end = F.timestamp_add("HOUR", F.lit(1), F.col("window_start").cast("timestamp_ntz"))
    return late.groupBy(F.col("window_start").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("late_clicks"),
        F.max(TP.seconds_between(F.col("received_at").cast("timestamp_ntz"), hour_end)).alias("max_wait_seconds"),
    )


def start_dedupe_clicks(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct click row once, dropping repeated deliveries.

    Copies of a row carry the same ``received_at``, so a batch is compared
    with what is stored for the arrival days that it touches, however long ago
    those were. Rows are stored under their batch id; a replayed batch
    overwrites its own.
    """
    table = os.path.join(out, "clicks")
    columns = ["session_id", "ts", "item_id", "category", "received_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*columns).distinct().withColumn("received_day", F.to_date("received_at"))
        if _exists(spark, table):
            days = [r[0] for r in new.select("received_day").distinct().collect()]
            touched = F.col("received_day").isin([d for d in days if d is not None]) | F.col("received_day").isNull()
            stored = spark.read.parquet(table).where(touched & (F.col("_batch") < batch_id))
            same = F.lit(True)
            for c in columns:
                same = same & new[c].eqNullSafe(stored[c].cast(new.schema[c].dataType))
            new = new.join(stored, same, "left_anti")
        write_table(new.withColumn("_batch", F.lit(batch_id).cast("bigint")), table, ["received_day", "_batch"])

    stream = arriving_rows(spark, source, schemas.CLICK_LOG)
    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_dedupe_clicks(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated click rows."""
    return _read_or_empty(
        spark,
        os.path.join(out, "clicks"),
        "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz",
    ).select("session_id", "ts", "item_id", "category", "received_at")


def start_top_items_sliding(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    length_minutes: int = 60,
    slide_minutes: int = 15,
    allowed_lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clicks per item in sliding windows.

    A row counts in a window when it reached the log by the window's end
    plus ``allowed_lateness``. That depends on the row alone, so a batch only
    adds its own counts. Clicks that count in the same windows are stored once,
    with the last window and the number of windows. Reading gives them to each
    window, and sums and ranks them (``read_top_items``).
    """

    keys = ["window_start", "windows", "item_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed_clicks(batch)
        clicks = _windowed_clicks(parsed, allowed_lateness, f"{length_minutes} minutes", f"{slide_minutes} minutes")
        clicks = _dealt_out(clicks.where("on_time").select(*keys), keys, parsed.count())
        clicks = clicks.withColumn("slide_minutes", F.lit(slide_minutes))
        _add_counts(clicks, [*keys, "slide_minutes"], os.path.join(out, "window_items"), batch_id)
        parsed.unpersist()

    stream = arriving_rows(spark, source, schemas.CLICK_LOG)
    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_top_items(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked items of every window."""
    table = _read_or_empty(
        spark,
        os.path.join(out, "window_items"),
        "window_start timestamp_ntz, windows int, slide_minutes int, item_id string, clicks bigint",
    )
    windows = F.coalesce("windows", F.lit(1))  # tables from before have a row for each window
    count = table.agg(F.sum(windows)).first()[0] or 0
    before = table.select("*", F.explode(F.sequence(F.lit(0), windows - 1)).alias("_back"))
    start = F.timestamp_add("MINUTE", -F.col("_back") * F.coalesce("slide_minutes", F.lit(0)), F.col("window_start"))
    table = before.select(start.alias("window_start"), "item_id", "clicks")
    keys = ["window_start", "item_id"]
    table = _dealt_out(table, keys, count).groupBy(*keys).agg(F.sum("clicks").alias("clicks"))
    top = R.top_k_per_group(table, ["window_start"], [F.desc("clicks"), F.asc("item_id")], k)
    return top.select(F.col("window_start").cast("timestamp_ntz"), F.col("rank").cast("int"), "item_id", "clicks")


def merge_bursts(starts, lasts, counts, gap: int):
    """Merge time intervals into bursts; a gap over ``gap`` starts a new one.

    Inputs are equal-length integer arrays (interval first time, last time,
    rows); a single click is the interval ``[t, t]`` with one row.  Returns the
    three arrays of the merged bursts in time order.  This is for one session's
    arrays in memory; ``read_session_windows`` merges stored tables the same way.
    """
    import numpy as np

    order = np.lexsort((lasts, starts))
    s, l, c = np.asarray(starts)[order], np.asarray(lasts)[order], np.asarray(counts)[order]
    reach = np.maximum.accumulate(l)
    new = np.ones(len(s), dtype=bool)
    new[1:] = s[1:] - reach[:-1] > gap
    ids = np.cumsum(new) - 1
    n = int(ids[-1]) + 1 if len(ids) else 0
    out_s = s[new]
    out_l = np.full(n, np.iinfo(np.int64).min, dtype=np.int64)
    np.maximum.at(out_l, ids, l)
    out_c = np.bincount(ids, weights=c, minlength=n).astype(np.int64)
    return out_s, out_l, out_c


def start_session_windows(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    gap_minutes: int = 30,
    max_lateness: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Activity bursts of each session: runs of clicks with gaps up to ``gap_minutes``.

    Without ``max_lateness`` no row is ever dropped. Clicks of a session within
    the same span of ``gap_minutes`` always share a burst, so a batch stores one
    row for each such span: its first and last time and its clicks. No state is
    held and nothing stored earlier is read or written; ``read_session_windows``
    joins the spans into bursts. A replayed batch overwrites its own partition.

    With ``max_lateness`` a watermark bounds the state instead: Spark's
    session windows append each burst once it closes, and rows later than
    that bound are dropped.
    """
    stream = arriving_rows(spark, source, schemas.CLICK_LOG)
    table = os.path.join(out, "bursts")
    if max_lateness:
        bursts = (
            valid_clicks(stream).withColumn("_at", TP.as_instant("event_time"))
            .withWatermark("_at", max_lateness)
            .groupBy("session_id", F.session_window("_at", f"{gap_minutes} minutes").alias("s"))
            .agg(F.count(F.lit(1)).alias("clicks"))
        )
        shaped = bursts.select(
            "session_id",
            TP.as_wall_clock("s.start").alias("window_start"),
            TP.as_wall_clock("s.end").alias("window_end"),
            "clicks",
            F.lit(0).cast("bigint").alias("_batch"),
        )
        writer = shaped.writeStream.outputMode("append").format("parquet").option("path", table)
        return _start(writer, checkpoint, trigger)

    gap = f"{gap_minutes} minutes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spans = valid_clicks(batch).groupBy("session_id", F.window("event_time", gap)).agg(
            F.min("event_time").alias("window_start"),
            (F.max("event_time") + F.expr(f"INTERVAL {gap}")).alias("window_end"),
            F.count(F.lit(1)).alias("clicks"),
        )
        write_table(spans.drop("window").withColumn("_batch", F.lit(batch_id).cast("bigint")), table, ["_batch"])

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_session_windows(spark: SparkSession, out: str) -> DataFrame:
    """Current activity bursts per session: what is stored of it, joined where one part starts before the others end."""
    parts = _read_or_empty(
        spark,
        os.path.join(out, "bursts"),
        "session_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, clicks bigint",
    )
    in_time = Window.partitionBy("session_id").orderBy("window_start")
    reach = F.max("window_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("_opens", F.when(F.col("window_start") <= reach, 0).otherwise(1))
    numbered = opened.withColumn("_burst", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = numbered.groupBy("session_id", "_burst").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"), F.sum("clicks").alias("clicks")
    )
    return bursts.drop("_burst")


# ---------------------------------------------------------------- buy log


def start_revenue_by_hour(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Revenue per hour of day, rewritten whole after each batch (24 rows)."""
    stream = valid_buys(arriving_rows(spark, source, schemas.BUY_LOG))
    totals = stream.groupBy(TP.hour_text("ts").alias("hour")).agg(F.sum("revenue").alias("revenue"))
    table = os.path.join(out, "revenue_by_hour")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.coalesce(1), table)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, trigger)


def read_revenue_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """Current revenue per hour of day."""
    return _read_or_empty(spark, os.path.join(out, "revenue_by_hour"), "hour string, revenue bigint")


def start_click_buy_join(
    spark: SparkSession,
    clicks_source: str,
    buys_source: str,
    out: str,
    checkpoint: str,
    lookback_minutes: int = 60,
    trigger: dict | None = None,
) -> StreamingQuery:
    """For every valid buy, the valid clicks on its item in its session during
    the ``lookback_minutes`` before it.

    Both logs are stored by event day as they arrive. A batch joins its buys to
    the clicks, and its clicks to the earlier buys, of the days that it touches
    and those next to them. So nothing is held in memory between batches, a
    usual batch reads the latest days only, and a row that is weeks late still
    finds its match.

    A buy is identified by its file and row position, so repeated buy rows
    stay apart and a restarted query names them the same.  Each batch writes,
    per buy, the matches it found (a buy's own row carries zero), into a
    partition of its batch id; a replayed batch overwrites its partition.
    """
    log, table = os.path.join(out, "log"), os.path.join(out, "matches")
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    columns = [*place, "session_id", "item_id", "event_time"]
    clicks = valid_clicks(arriving_rows(spark, clicks_source, schemas.CLICK_LOG)).select(*columns, F.lit(False).alias("is_buy"))
    buys = valid_buys(arriving_rows(spark, buys_source, schemas.BUY_LOG)).select(*columns, F.lit(True).alias("is_buy"))
    buy_columns = ["_file", "_row", "session_id", "item_id", F.col("event_time").alias("buy_time")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.select("*", F.to_date("event_time").alias("event_date"), F.lit(batch_id).cast("bigint").alias("_batch"))
        write_table(stamped, log, ["event_date", "_batch"])
        stored = spark.read.parquet(log).where(F.col("_batch") <= batch_id)
        is_new = F.col("_batch") == batch_id
        days = [r[0] for r in stored.where(is_new).select("event_date").distinct().collect()]
        reach = range(-(lookback_minutes // 1440) - 1, lookback_minutes // 1440 + 2)
        near = stored.where(F.col("event_date").isin(sorted({d + datetime.timedelta(n) for d in days for n in reach})))
        buy = near.where("is_buy").select(*buy_columns, is_new.alias("new_buy"))
        click = near.where("NOT is_buy").select("session_id", "item_id", F.col("event_time").alias("click_time"), is_new.alias("new_click"))
        since = F.col("buy_time") - F.expr(f"INTERVAL {lookback_minutes} MINUTES")
        matches = buy.join(click, ["session_id", "item_id"]).where(
            (F.col("new_buy") | F.col("new_click")) & F.col("click_time").between(since, F.col("buy_time"))
        )
        own = buy.where("new_buy").withColumn("_m", F.lit(0))
        names = ["_file", "_row", "session_id", "item_id", "buy_time"]
        found = matches.select(*names, F.lit(1).alias("_m")).unionByName(own.select(*names, "_m"))
        per_buy = found.groupBy(*names).agg(F.sum("_m").alias("clicks"))
        write_table(per_buy.withColumn("_batch", F.lit(batch_id).cast("bigint")), table, ["_batch"])

    return _start(clicks.unionByName(buys).writeStream.foreachBatch(handle), checkpoint, trigger)


def read_click_buy_join(spark: SparkSession, out: str) -> DataFrame:
    """One row per valid buy with its clicks in the lookback before it."""
    table = _read_or_empty(
        spark,
        os.path.join(out, "matches"),
        "_file string, _row bigint, session_id bigint, item_id string, buy_time timestamp_ntz, clicks bigint, _batch bigint",
    )
    per_buy = table.groupBy("_file", "_row", "session_id", "item_id", "buy_time").agg(F.sum("clicks").alias("clicks"))
    return per_buy.select("session_id", "item_id", F.col("buy_time").cast("timestamp_ntz"), F.col("clicks").cast("bigint"))


# ---------------------------------------------------------------- platform records


def start_count_by_platform(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running record counts per platform value, rewritten whole each batch."""
    stream = arriving_rows(spark, source, schemas.DEVICE_LOG)
    counts = stream.groupBy("platform").agg(F.count(F.lit(1)).alias("cnt"))
    table = os.path.join(out, "platform_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.coalesce(1), table)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, trigger)


def read_count_by_platform(spark: SparkSession, out: str) -> DataFrame:
    """Current record counts per platform."""
    return _read_or_empty(spark, os.path.join(out, "platform_counts"), "platform string, cnt bigint")


def run_to_end(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising their errors."""
    for q in [queries] if isinstance(queries, StreamingQuery) else queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

