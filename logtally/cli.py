"""Run one job from the command line and store its result.

    python -m logtally JOB INPUT_DIR OUTPUT_DIR [--master local[8]]

INPUT_DIR holds one Parquet file or folder per table (``text_lines.parquet``,
``click_log.parquet`` ...).  The ``import_*`` jobs make these tables out of raw
files: text, comma-separated logs and JSON lines.  Each job writes in the layout its consumers
expect: ranked reports as one ordered tab-separated file, large results as
delimited part files, per-rating report files, tables partitioned by day
with a quarantine folder beside them, or a merged keyed table.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import text as T
from logtally.plans import authors, clickstream, corpus, documents, models, platforms, products, reviews, word_index
from logtally.session import build_session
from logtally.sources import readers, schemas
from logtally.sources import writers as W
from logtally.sources.readers import load_table
from logtally.streaming import deliveries


def _report(order: list[str], columns: list[str] | None = None, decimals: int | None = None, sep: str = "\t"):
    def write(df: DataFrame, out: str) -> None:
        W.write_report(df, out, [F.col(c) for c in order], columns, sep, decimals)

    return write


def _ranked(order: list, columns: list[str] | None = None):
    def write(df: DataFrame, out: str) -> None:
        W.write_ranked(df, out, order, columns)

    return write


def _delimited(df: DataFrame, out: str) -> None:
    W.write_delimited(df, out)


def _table(df: DataFrame, out: str) -> None:
    W.write_table(df, out)


def _per_rating(df: DataFrame, out: str) -> None:
    W.write_per_group(df, out, "rating", [F.col("rank")], ["word", "cnt"])


def _ingest(table: str, name: str, split: Callable):
    """Add the files of a log to its stored table, each once; what it refuses goes to a quarantine beside it."""

    def store(spark: SparkSession, base: str, out: str) -> None:
        rows = load_table(spark, base, table).withColumn("load_id", readers.source_file())
        typed, bad = split(rows, ["load_id"])
        clickstream.store_typed(typed, bad, os.path.join(out, name), os.path.join(out, f"{name}_quarantine"))

    return store


def _load_deliveries(spark: SparkSession, source: str, out: str) -> None:
    for log in deliveries.LOGS:
        deliveries.load_deliveries(spark, log, os.path.join(source, log), out)
    W.write_table(deliveries.daily_item_figures(spark, out), os.path.join(out, "daily_item_figures"))


def _index_text_folder(spark: SparkSession, source: str, out: str) -> None:
    """Index the text files in ``source/files`` by the clean words, with the stop list in ``source``."""
    stop = T.stop_words_from(load_table(spark, source, "stop_words"))
    word_index.store_index(word_index.index_words(word_index.folder_lines(spark, os.path.join(source, "files")), stop), out)


def _product_documents(spark: SparkSession, source: str, out: str) -> None:
    """One document per product from the collections ``source/reviews`` and ``source/product_meta``."""
    products.store_product_documents(spark, os.path.join(source, "reviews"), os.path.join(source, "product_meta"), out)


def _load_reviews(spark: SparkSession, base: str, out: str) -> None:
    good, bad = reviews.split_reviews(load_table(spark, base, "reviews"))
    W.write_table(good.select(*reviews.REVIEW_COLUMNS), os.path.join(out, "reviews"))
    W.write_table(bad, os.path.join(out, "quarantine"))


def _upsert_reviews(spark: SparkSession, base: str, out: str) -> None:
    reviews.merge_latest_reviews(load_table(spark, base, "reviews"), os.path.join(out, "current_reviews"))


def _clean_documents(spark: SparkSession, base: str, out: str) -> None:
    stop = T.stop_words_from(load_table(spark, base, "stop_words"))
    objects = load_table(spark, base, "tweet_files")
    cleaned = objects.select(
        "key", "arrived_at", "sequencer", T.clean_text(F.col("body"), stop).alias("text")
    )
    W.upsert_table(cleaned, os.path.join(out, "documents"), ["key"], ["arrived_at", "sequencer"])


def _import(table: str, read: Callable[[SparkSession, str], DataFrame]):
    """Store raw files as the table of that name, which must not exist yet."""

    def store(spark: SparkSession, source: str, out: str) -> None:
        W.write_table(read(spark, source), readers.table_path(out, table), mode="errorifexists")

    return store


def _raw_objects(spark: SparkSession, source: str) -> DataFrame:
    nothing = F.lit(None)
    return readers.scan_documents(spark, source).select(
        "key", F.col("text").alias("body"), nothing.cast("timestamp_ntz").alias("arrived_at"), nothing.cast("string").alias("sequencer")
    )


# Jobs whose whole work is a store step.
STORE_JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "import_text_lines": _import("text_lines", readers.scan_text_lines),
    "import_stop_words": _import("stop_words", lambda s, p: readers.scan_text_lines(s, p).select(F.trim("text").alias("word")).where("word != ''")),
    "import_tweet_files": _import("tweet_files", _raw_objects),
    "import_click_log": _import("click_log", lambda s, p: readers.scan_clicks(s, p, mode="drop")),
    "import_buy_log": _import("buy_log", lambda s, p: readers.scan_buys(s, p, mode="drop")),
    "import_reviews": _import("reviews", lambda s, p: readers.scan_collection(s, p, schema=schemas.TABLES["reviews"])),
    "import_product_meta": _import("product_meta", lambda s, p: readers.scan_collection(s, p, schema=schemas.TABLES["product_meta"])),
    "ingest_click_log": _ingest("click_log", "clicks", clickstream.typed_clicks),
    "ingest_buy_log": _ingest("buy_log", "buys", clickstream.typed_buys),
    "load_log_deliveries": _load_deliveries,
    "index_text_folder": _index_text_folder,
    "product_review_documents": _product_documents,
    "load_reviews": _load_reviews,
    "upsert_latest_reviews": _upsert_reviews,
    "clean_documents": _clean_documents,
}

RANK = ["rank"]

# Jobs returning a DataFrame, with the writer of their output.
JOBS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], Callable[[DataFrame, str], None]]] = {
    "word_count": (corpus.word_count, _delimited),
    "frequent_words": (corpus.frequent_words, _report(RANK, ["word", "cnt"])),
    "top_words": (corpus.top_words, _report(RANK, ["word", "cnt"])),
    "word_count_by_corpus": (corpus.word_count_by_corpus, _delimited),
    "raw_token_counts": (corpus.raw_token_counts, _delimited),
    "word_bigram_counts": (corpus.word_bigram_counts, _report(RANK)),
    "word_document_frequency": (corpus.word_document_frequency, _delimited),
    "corpus_top_terms_tfidf": (corpus.corpus_top_terms_tfidf, _report(["corpus", "rank"])),
    "stop_word_share_by_corpus": (corpus.stop_word_share_by_corpus, _report(["corpus"])),
    "line_stats_by_file": (corpus.line_stats_by_file, _report(["file_name"])),
    "approx_distinct_words_by_corpus": (corpus.approx_distinct_words_by_corpus, _report(["corpus"])),
    "approx_top_words": (corpus.approx_top_words, _delimited),
    "top_clicked_items": (clickstream.top_clicked_items, _report(RANK, ["item_id", "clicks"])),
    "revenue_by_hour": (clickstream.revenue_by_hour, _report(RANK, ["hour", "revenue"])),
    "item_success_rate": (clickstream.item_success_rate, _report(RANK, ["item_id", "rate"])),
    "item_click_buy_counts": (clickstream.item_click_buy_counts, _delimited),
    "clicks_by_month_hour": (clickstream.clicks_by_month_hour, _report(["month", "hour"])),
    "daily_activity": (clickstream.daily_activity, _report(["day"])),
    "session_summary": (clickstream.session_summary, _table),
    "session_conversion_by_day": (clickstream.session_conversion_by_day, _report(["day"])),
    "top_items_per_month": (clickstream.top_items_per_month, _report(["month", "rank"])),
    "top_items_per_category": (clickstream.top_items_per_category, _report(["category", "rank"])),
    "revenue_by_item": (clickstream.revenue_by_item, _delimited),
    "buys_without_click": (clickstream.buys_without_click, _delimited),
    "click_to_buy_latency": (clickstream.click_to_buy_latency, _table),
    "late_click_counts": (clickstream.late_click_counts, _report(["day"])),
    "weekly_item_rank_change": (clickstream.weekly_item_rank_change, _report(["week", "rank"])),
    "heavy_hitter_items": (clickstream.heavy_hitter_items, _delimited),
    "approx_item_distinct_sessions": (clickstream.approx_item_distinct_sessions, _delimited),
    "approx_session_duration_quantiles": (clickstream.approx_session_duration_quantiles, _report(["quantile"])),
    "co_clicked_item_pairs": (clickstream.co_clicked_item_pairs, _report(RANK)),
    "frequent_item_sets": (clickstream.frequent_item_sets, _table),
    "session_item_paths": (clickstream.session_item_paths, _report(RANK)),
    "item_dwell_seconds": (clickstream.item_dwell_seconds, _delimited),
    "category_hour_click_share": (clickstream.category_hour_click_share, _delimited),
    "session_depth_distribution": (clickstream.session_depth_distribution, _ranked(["clicks"])),
    "price_band_revenue": (clickstream.price_band_revenue, _report(["band", "hour"])),
    "category_item_concentration": (clickstream.category_item_concentration, _delimited),
    "hourly_conversion": (clickstream.hourly_conversion, _report(["hour"])),
    "repeat_buy_items": (clickstream.repeat_buy_items, _delimited),
    "category_buy_rate": (clickstream.category_buy_rate, _delimited),
    "also_bought_items": (clickstream.also_bought_items, _table),
    "author_influence": (authors.author_influence, _table),
    "weekly_user_retention": (platforms.weekly_user_retention, _ranked(["cohort_week", "weeks_later"])),
    "word_count_from_tokens": (corpus.word_count_from_tokens, _delimited),
    "corpus_vocabulary_growth": (corpus.corpus_vocabulary_growth, _report(["corpus", "step"])),
    "review_summary_top_words": (reviews.review_summary_top_words, _per_rating),
    "reviewer_rating_trend": (reviews.reviewer_rating_trend, _delimited),
    "cleaned_word_count": (
        documents.cleaned_word_count,
        _ranked(["rank"], ["word", "cnt"]),
    ),
    "document_stats": (documents.document_stats, _table),
    "merged_corpus_word_count": (documents.merged_corpus_word_count, _delimited),
    "count_by_platform": (platforms.count_by_platform, _report(RANK, ["platform", "cnt"], sep="\x01")),
    "daily_users_by_platform": (platforms.daily_users_by_platform, _delimited),
    "approx_daily_users_by_platform": (platforms.approx_daily_users_by_platform, _delimited),
    "platform_version_counts": (platforms.platform_version_counts, _delimited),
    "best_item_per_category": (
        reviews.best_item_per_category,
        _report(["category"], ["category", "title", "review_count", "avg_rating"], decimals=6),
    ),
    "best_item_all_categories": (
        reviews.best_item_all_categories,
        _report(["category"], ["category", "title", "review_count", "avg_rating"], decimals=6),
    ),
    "top_words_by_rating": (reviews.top_words_by_rating, _per_rating),
    "rating_stats": (reviews.rating_stats, _delimited),
    "category_rating_summary": (reviews.category_rating_summary, _report(["category"])),
    "rating_distribution_by_category": (reviews.rating_distribution_by_category, _report(["category", "overall"])),
    "reviewer_activity": (reviews.reviewer_activity, _table),
    "duplicate_product_meta": (reviews.duplicate_product_meta, _delimited),
    "helpfulness_by_rating": (reviews.helpfulness_by_rating, _report(["overall"])),
    "review_length_by_rating": (reviews.review_length_by_rating, _report(["rating"])),
    "top_words_by_category": (reviews.top_words_by_category, _report(["category", "rank"])),
    "word_rating_association": (reviews.word_rating_association, _delimited),
    "stratified_review_sample": (reviews.stratified_review_sample, _table),
    "reviewed_items_without_meta": (reviews.reviewed_items_without_meta, _delimited),
    "clean_review_texts": (reviews.clean_review_texts, _table),
    "buy_propensity_model": (models.buy_propensity_model, _table),
    "review_topics": (models.review_topics, _table),
    "session_clusters": (models.session_clusters, _table),
    "rating_classifier": (models.rating_classifier, _table),
    "item_recommendations": (models.item_recommendations, _table),
}


def run(spark: SparkSession, job: str, input_dir: str, output_dir: str) -> None:
    """Run ``job`` over the tables in ``input_dir`` and store it in ``output_dir``."""
    if job in STORE_JOBS:
        STORE_JOBS[job](spark, input_dir, output_dir)
        return
    compute, write = JOBS[job]
    write(compute(spark, input_dir), output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logtally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*JOBS, *STORE_JOBS]))
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        run(spark, args.job, args.input_dir, args.output_dir)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
