"""Jobs on what short posts talk about (table ``posts``: post_id, author, lang,
text, posted_at).  A post that was delivered twice counts once, and posts
without author count too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import text as T
from logtally.operators import relational as R
from logtally.sources.readers import load_table


def _dated(posts: DataFrame) -> DataFrame:
    return posts.dropDuplicates(["post_id"]).withColumn("day", F.to_date("posted_at"))


# ---------------------------------------------------------------- DataFrame layer


def name_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and underscores, in lower case."""
    return F.regexp_extract_all(T.ascii_lower(text), F.lit("[a-z0-9_]+"), F.lit(0))


def phrases(words: Column, length: int) -> Column:
    """All runs of ``length`` words, joined by single spaces; none if there are fewer words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " ")), F.array().cast("array<string>"))


def count_brand_mentions(posts: DataFrame, products: DataFrame) -> DataFrame:
    """Posts and distinct authors per day that mention a brand of ``products`` by its whole name.

    Phrases are as long as the brand names are, so a name is found by an equi-join.
    """
    words = name_words(F.col("brand"))
    brands = products.select(F.array_join(words, " ").alias("brand"), F.size(words).alias("length")).where("length > 0").distinct()
    lengths = sorted(r[0] for r in brands.select("length").distinct().collect())  # at most the words of the longest name
    split = _dated(posts).select("day", T.ascii_lower(F.col("author")).alias("author"), name_words(F.col("text")).alias("words"))
    found = F.array_distinct(F.concat(F.array().cast("array<string>"), *[phrases(F.col("words"), n) for n in lengths]))
    mentions = split.select("day", "author", F.explode(found).alias("brand")).join(brands, "brand")
    # One row per author first, so a brand that everybody mentions is counted in many tasks.
    by_author = mentions.groupBy("brand", "day", "author").agg(F.count(F.lit(1)).alias("posts"))
    return by_author.groupBy("brand", "day").agg(F.sum("posts").alias("posts"), F.count("author").alias("authors"))


def rising_words(posts: DataFrame, stop_words: Sequence[str] | DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Per day the ``k`` words that most exceed what the ``days`` before let expect.

    A word is expected in the same share of posts as in those days. The excess
    is divided by the square root of the expectation plus one, so that neither
    rare nor common words rule the list. Days without posts in the days before
    have no rows.
    """
    dated = _dated(posts)

    def before(counts: DataFrame, keys: list[str]) -> DataFrame:
        """The sums of the ``days`` before each day."""
        later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
        return counts.select(*keys, later, "n").groupBy(*keys, "day").agg(F.sum("n").alias("n_before"))

    all_posts = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    totals = all_posts.join(before(all_posts, []), "day").select("day", F.col("n").alias("all"), F.col("n_before").alias("all_before"))
    words = T.explode_clean_words(dated, "text", stop_words, keep=["post_id", "day"]).distinct()
    holding = words.groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
    compared = (
        holding.join(before(holding, ["word"]), ["word", "day"], "left")
        .join(totals, "day")
        .withColumn("n_before", F.coalesce("n_before", F.lit(0)))
        .where("n * all_before > n_before * all")
        .withColumn("expected", F.col("n_before") * F.col("all") / F.col("all_before"))
        .withColumn("score", F.round((F.col("n") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 6))
    )
    top = R.top_k_per_group(compared, ["day"], [F.desc("score"), F.asc("word")], k)
    return top.select("day", F.col("rank").cast("int"), "word", F.col("n").alias("posts"), "expected", "score")


# ---------------------------------------------------------------- jobs


def brand_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and authors per day that mention each product brand."""
    return count_brand_mentions(load_table(spark, base_dir, "posts"), load_table(spark, base_dir, "product_meta"))


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words per day that far more posts use than in the week before."""
    stop_words = T.stop_words_from(load_table(spark, base_dir, "stop_words"))
    return rising_words(load_table(spark, base_dir, "posts"), stop_words)
