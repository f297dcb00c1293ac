"""Product-review jobs over ``reviews`` (reviewerID, asin, reviewerName,
helpful, reviewText, overall, summary, unixReviewTime, reviewTime) and item
metadata ``product_meta`` (asin, title, price, brand, categories, salesRank).

Per-item statistics are always reduced before they meet the metadata, so a
join sees one row per item rather than one per review.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import text as T
from logtally.operators import relational as R
from logtally.sources.readers import load_table
from logtally.sources.writers import split_valid

# The four categories the original best-item report covers.
FIXED_CATEGORIES = ("CDs & Vinyl", "Movies & TV", "Toys & Games", "Video Games")

WHOLE_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)

REVIEW_COLUMNS = [
    "reviewerID",
    "asin",
    "reviewerName",
    "helpful",
    "reviewText",
    "overall",
    "summary",
    "unixReviewTime",
    "reviewTime",
]


# ---------------------------------------------------------------- DataFrame layer


def rating_problem(reviews: DataFrame) -> Column:
    """Why a review's rating is unusable (null or not a whole 1..5), or null."""
    return (
        F.when(F.col("overall").isNull(), F.lit("missing rating"))
        .when(~F.col("overall").isin(list(WHOLE_RATINGS)), F.lit("rating not a whole 1..5"))
    )


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reviews with a usable rating, quarantined rows with a reason)."""
    return split_valid(reviews, rating_problem(reviews))


def with_whole_rating(reviews: DataFrame) -> DataFrame:
    """Reviews rated exactly 1..5, with ``rating`` as an int."""
    return reviews.where(F.col("overall").isin(list(WHOLE_RATINGS))).withColumn(
        "rating", F.col("overall").cast("int")
    )


def item_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per asin: review rows and mean rating where a null rating counts as 0."""
    agg = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("overall").alias("_sum")
    )
    return agg.select(
        "asin", "review_count", (F.coalesce("_sum", F.lit(0.0)) / F.col("review_count")).alias("avg_rating")
    )


def category_members(meta: DataFrame) -> DataFrame:
    """Distinct (asin, category) pairs listed by any metadata row."""
    return meta.select("asin", F.explode("categories").alias("category")).where(
        F.col("category").isNotNull()
    ).distinct()


def best_items(
    reviews: DataFrame,
    meta: DataFrame,
    categories: Sequence[str] | None = FIXED_CATEGORIES,
    min_reviews: int = 100,
) -> DataFrame:
    """Highest-rated item with at least ``min_reviews`` reviews per category.

    Reviews are reduced per item and thresholded before the metadata join.
    Every metadata row of an item takes part (two rows give two
    candidates); ties go to more reviews, then asin, then title (null first).
    """
    stats = item_rating_stats(reviews).where(F.col("review_count") >= min_reviews)
    paired = meta.select("asin", "title", "categories").join(stats, "asin")
    rows = paired.select(
        F.explode("categories").alias("category"), "asin", "title", "review_count", "avg_rating"
    ).where(F.col("category").isNotNull())
    if categories is not None:
        rows = R.filter_values(rows, "category", categories)
    order = [
        F.desc("avg_rating"),
        F.desc("review_count"),
        F.asc("asin"),
        F.asc_nulls_first("title"),
    ]
    best = R.best_per_group(rows, ["category"], order)
    return best.select("category", "asin", "title", "review_count", "avg_rating")


def top_words_per_rating(
    reviews: DataFrame, stop_words: Sequence[str], k: int = 500, text_col: str = "reviewText"
) -> DataFrame:
    """The ``k`` most frequent clean words of ``text_col`` for each whole star rating."""
    rated = with_whole_rating(reviews)
    words = T.explode_clean_words(rated, text_col, stop_words, keep=["rating"])
    counts = R.count_by(words, ["rating", "word"])
    top = R.top_k_per_group(counts, ["rating"], [F.desc("cnt"), F.asc("word")], k)
    return top.select("rating", F.col("rank").cast("int"), "word", "cnt")


def category_summary(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Per category: reviewed items, their reviews and mean rating."""
    per_item = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("_n"), F.sum("overall").alias("_sum"))
    joined = category_members(meta).join(per_item, "asin")
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("_n").alias("reviews"),
        F.sum(F.coalesce("_sum", F.lit(0.0))).alias("_total"),
    )
    return agg.select("category", "items", "reviews", (F.col("_total") / F.col("reviews")).alias("avg_rating"))


def rating_distribution(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Reviews at each rating value within each category."""
    per_item = R.count_by(reviews, ["asin", "overall"], "_n")
    joined = category_members(meta).join(per_item, "asin")
    return joined.groupBy("category", "overall").agg(F.sum("_n").alias("reviews"))


def unix_day(seconds: Column) -> Column:
    """UTC calendar date of a Unix time in seconds, independent of session zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct items, mean rating and active period."""
    per_item = reviews.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("overall").alias("_sum"),
        F.count("overall").alias("_rated"),
        F.min("unixReviewTime").alias("_first"),
        F.max("unixReviewTime").alias("_last"),
    )
    agg = per_item.groupBy("reviewerID").agg(
        F.sum("_n").alias("reviews"),
        F.count(F.lit(1)).alias("items"),
        F.sum("_sum").alias("_sum"),
        F.sum("_rated").alias("_rated"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return agg.select(
        "reviewerID",
        "reviews",
        "items",
        R.safe_divide("_sum", "_rated").alias("avg_rating"),
        unix_day(F.col("_first")).alias("first_day"),
        unix_day(F.col("_last")).alias("last_day"),
    )


LATEST_ORDER = ["unixReviewTime", "overall", "reviewText", "summary"]


def rating_trends(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Least-squares slope of star rating against review day, per reviewer
    with at least ``min_reviews`` rated reviews, in stars per year.

    Only sums per reviewer are kept (n, sum of days, of squared days, of
    ratings, of day times rating), so the aggregate combines map-side and a
    reviewer with most of the rows is one partial row per task.  Days are
    whole UTC day numbers and ratings are whole or half stars, so every sum
    is exact in any order.  A reviewer whose reviews share one day has no
    slope (null).
    """
    rated = reviews.where(F.col("overall").isNotNull()).select(
        "reviewerID",
        F.floor(F.col("unixReviewTime") / F.lit(86400)).cast("bigint").alias("_x"),
        F.col("overall").alias("_y"),
    )
    sums = rated.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("_x").alias("_sx"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum("_y").alias("_sy"),
        F.sum(F.col("_x") * F.col("_y")).alias("_sxy"),
        F.min("_x").alias("_first"),
        F.max("_x").alias("_last"),
    ).where(F.col("reviews") >= min_reviews)
    n, sx, sxx, sy, sxy = (F.col(c).cast("double") for c in ("reviews", "_sx", "_sxx", "_sy", "_sxy"))
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den * F.lit(365.0))
    return sums.select(
        "reviewerID",
        "reviews",
        F.date_from_unix_date(F.col("_first").cast("int")).alias("first_day"),
        F.date_from_unix_date(F.col("_last").cast("int")).alias("last_day"),
        (sy / n).alias("mean_rating"),
        slope.alias("stars_per_year"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One current review per (reviewer, item): latest time, then greater
    rating, text and summary (nulls lowest); exact repeats collapse."""
    payload = [c for c in REVIEW_COLUMNS if c not in ("reviewerID", "asin")]
    latest = R.latest_per_key(reviews, ["reviewerID", "asin"], LATEST_ORDER, payload)
    return latest.select(*REVIEW_COLUMNS)


def merge_latest_reviews(new_reviews: DataFrame, table_path: str, buckets: int = 64) -> None:
    """Merge reviews into the stored current-review table at ``table_path``.

    Only the hash buckets of the incoming keys are rewritten; rerunning with
    the same or older rows leaves the table unchanged.
    """
    from logtally.sources.writers import upsert_table

    upsert_table(new_reviews.select(*REVIEW_COLUMNS), table_path, ["reviewerID", "asin"], LATEST_ORDER, buckets)


def meta_duplicates(meta: DataFrame) -> DataFrame:
    """Items with more than one metadata row and their distinct titles."""
    agg = meta.groupBy("asin").agg(
        F.count(F.lit(1)).alias("meta_rows"), F.count_distinct("title").alias("titles")
    )
    return agg.where(F.col("meta_rows") > 1)


def helpfulness(reviews: DataFrame) -> DataFrame:
    """Helpful and total votes per rating value."""
    agg = reviews.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.sum(F.get("helpful", 0)), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum(F.get("helpful", 1)), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    return agg.withColumn("ratio", R.safe_divide("helpful_votes", "total_votes"))


def review_lengths(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Mean and largest clean-word count of reviews per whole star rating."""
    rated = with_whole_rating(reviews).withColumn(
        "_words", F.size(T.clean_word_array(F.col("reviewText"), stop_words))
    )
    return rated.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("_words").alias("avg_words"),
        F.max("_words").cast("bigint").alias("max_words"),
    )


def top_words_per_category(reviews: DataFrame, meta: DataFrame, stop_words: Sequence[str], k: int = 50) -> DataFrame:
    """The ``k`` most frequent clean review words within each category.

    Words are counted per item first, so the join with category membership
    carries one row per (item, word) rather than per occurrence.
    """
    words = T.explode_clean_words(reviews, "reviewText", stop_words, keep=["asin"])
    per_item = R.count_by(words, ["asin", "word"], "_n")
    joined = category_members(meta).join(per_item, "asin")
    counts = joined.groupBy("category", "word").agg(F.sum("_n").alias("cnt"))
    top = R.top_k_per_group(counts, ["category"], [F.desc("cnt"), F.asc("word")], k)
    return top.select("category", F.col("rank").cast("int"), "word", "cnt")


def word_ratings(reviews: DataFrame, stop_words: Sequence[str], min_occurrences: int = 100) -> DataFrame:
    """Mean rating over the occurrences of each frequent clean word."""
    rated = with_whole_rating(reviews)
    words = T.explode_clean_words(rated, "reviewText", stop_words, keep=["overall"])
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.avg("overall").alias("avg_rating"))
    return agg.where(F.col("occurrences") >= min_occurrences)


def stratified_sample(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each whole-rated review kept independently with probability ``fraction``.

    ``reviews`` is read from files. A row is drawn by the hash of its file
    name, its place in the file and the seed, so the sample does not depend on
    how many tasks read it.
    """
    drawn = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    kept = F.pmod(drawn, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000))
    return reviews.where(F.col("overall").isin(list(WHOLE_RATINGS)) & kept).select("reviewerID", "asin", "overall", "unixReviewTime", "reviewText")


def items_without_meta(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Reviewed items that no metadata row describes, with their reviews."""
    counts = R.count_by(reviews, ["asin"], "reviews")
    return counts.join(meta.select("asin"), "asin", "left_anti")


def cleaned_reviews(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Every review with its text reduced to clean words joined by spaces."""
    return reviews.select(
        "reviewerID", "asin", "overall", "unixReviewTime",
        T.clean_text(F.col("reviewText"), stop_words).alias("clean_text"),
    )


# ---------------------------------------------------------------- job layer


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "reviews")


def _meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "product_meta")


def _stop(spark: SparkSession, base_dir: str) -> list[str]:
    return T.stop_words_from(load_table(spark, base_dir, "stop_words"))


def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with a whole 1..5 rating, all nine columns unchanged."""
    return split_reviews(load_table(spark, base_dir, "reviews"))[0].select(*REVIEW_COLUMNS)


def best_item_per_category(spark: SparkSession, base_dir: str, min_reviews: int = 100) -> DataFrame:
    """Best item with ``min_reviews`` reviews in each of the four fixed categories."""
    return best_items(_reviews(spark, base_dir), _meta(spark, base_dir), FIXED_CATEGORIES, min_reviews)


def best_item_all_categories(spark: SparkSession, base_dir: str, min_reviews: int = 100) -> DataFrame:
    """Best item with ``min_reviews`` reviews in every metadata category."""
    return best_items(_reviews(spark, base_dir), _meta(spark, base_dir), None, min_reviews)


def top_words_by_rating(spark: SparkSession, base_dir: str, k: int = 500) -> DataFrame:
    """Top ``k`` clean review words per whole star rating."""
    return top_words_per_rating(_reviews(spark, base_dir), _stop(spark, base_dir), k)


def review_summary_top_words(spark: SparkSession, base_dir: str, k: int = 500) -> DataFrame:
    """Top ``k`` clean words of the one-line review summaries per whole star
    rating, to set beside the words of the full review texts."""
    return top_words_per_rating(_reviews(spark, base_dir), _stop(spark, base_dir), k, "summary")


def rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean rating of every reviewed item."""
    return item_rating_stats(_reviews(spark, base_dir))


def category_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: reviewed items, reviews and mean rating."""
    return category_summary(_reviews(spark, base_dir), _meta(spark, base_dir))


def rating_distribution_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per rating value within each category."""
    return rating_distribution(_reviews(spark, base_dir), _meta(spark, base_dir))


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: reviews, items, mean rating, first and last day."""
    return reviewer_profile(_reviews(spark, base_dir))


def upsert_latest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current review per (reviewer, item) after merging all reviews."""
    return latest_reviews(_reviews(spark, base_dir))


def reviewer_rating_trend(spark: SparkSession, base_dir: str, min_reviews: int = 20) -> DataFrame:
    """Reviewers growing harsher or kinder: rating slope over time per reviewer."""
    return rating_trends(_reviews(spark, base_dir), min_reviews)


def duplicate_product_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with several metadata rows and their distinct titles."""
    return meta_duplicates(_meta(spark, base_dir))


def helpfulness_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Helpful against total votes per rating value."""
    return helpfulness(_reviews(spark, base_dir))


def review_length_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and largest clean-word count per whole star rating."""
    return review_lengths(_reviews(spark, base_dir), _stop(spark, base_dir))


def top_words_by_category(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Top ``k`` clean review words per metadata category."""
    return top_words_per_category(_reviews(spark, base_dir), _meta(spark, base_dir), _stop(spark, base_dir), k)


def word_rating_association(spark: SparkSession, base_dir: str, min_occurrences: int = 100) -> DataFrame:
    """Mean rating of each clean word seen at least ``min_occurrences`` times."""
    return word_ratings(_reviews(spark, base_dir), _stop(spark, base_dir), min_occurrences)


def stratified_review_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    """A per-rating Bernoulli sample of whole-rated reviews."""
    return stratified_sample(_reviews(spark, base_dir), fraction)


def reviewed_items_without_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed items without any metadata row."""
    return items_without_meta(_reviews(spark, base_dir), _meta(spark, base_dir))


def clean_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review with its cleaned text."""
    return cleaned_reviews(_reviews(spark, base_dir), _stop(spark, base_dir))
