"""One stored document per product, made from the review and metadata collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import relational as R
from logtally.plans.reviews import LATEST_ORDER
from logtally.sources import schemas
from logtally.sources.readers import scan_collection

TOP_REVIEWS = 3
DOCUMENT = (
    "asin string, titles array<string>, categories array<string>, reviews bigint, avg_rating double, "
    "top_reviews array<struct<reviewerID:string,overall:double,summary:string,votes:bigint>>"
)


def product_documents(reviews: DataFrame, meta: DataFrame, top: int = TOP_REVIEWS) -> DataFrame:
    """Every product of either collection with its names, rating and most helpful reviews.

    A reviewer's latest review of a product counts. ``titles`` and
    ``categories`` hold each value of the product's metadata once, in byte
    order. A rating that is missing lowers the mean, as in ``rating_stats``.
    Of a product with very many reviews only each task's best move.
    """
    votes = F.coalesce(F.get("helpful", F.lit(0)), F.lit(0)).alias("votes")
    columns = ["reviewerID", "asin", *LATEST_ORDER]
    current = R.latest_per_key(reviews.select(*columns, votes), ["reviewerID", "asin"], [*LATEST_ORDER, "votes"], [])
    rating = F.coalesce(F.sum("overall"), F.lit(0.0)) / F.count("*")
    rated = current.groupBy("asin").agg(F.count("*").alias("reviews"), rating.alias("avg_rating"))

    best = R.top_k_per_group(current, ["asin"], [F.desc("votes"), F.desc("unixReviewTime"), "reviewerID"], top)
    ranked = F.sort_array(F.collect_list(F.struct("rank", F.struct("reviewerID", "overall", "summary", "votes").alias("review"))))
    helpful = best.groupBy("asin").agg(F.transform(ranked, lambda r: r["review"]).alias("top_reviews"))

    titles = meta.groupBy("asin").agg(F.sort_array(F.collect_set("title")).alias("titles"))
    categories = R.explode_categories(meta.select("asin", "categories")).groupBy("asin").agg(
        F.sort_array(F.collect_set("category")).alias("categories")
    )
    none = F.array()
    return (
        titles.join(categories, "asin")
        .join(rated.join(helpful, "asin"), "asin", "full")
        .select(
            "asin",
            F.coalesce("titles", none.cast("array<string>")).alias("titles"),
            F.coalesce("categories", none.cast("array<string>")).alias("categories"),
            F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
            "avg_rating",
            F.coalesce("top_reviews", F.from_json(F.lit("[]"), DOCUMENT.split("top_reviews ")[1])).alias("top_reviews"),
        )
    )


def store_product_documents(spark: SparkSession, reviews: str, meta: str, path: str) -> None:
    """Read both collections of JSON documents and write one per product, replacing those at ``path``."""
    both = [scan_collection(spark, source, schema=schemas.TABLES[name]) for source, name in ((reviews, "reviews"), (meta, "product_meta"))]
    product_documents(*both).write.mode("overwrite").json(path)


def read_product_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents."""
    return spark.read.schema(DOCUMENT).json(path)
