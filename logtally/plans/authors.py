"""Jobs over short posts by author (table ``posts``: post_id, author, lang,
text, posted_at).  Handles are compared without regard to the case of
``A-Z``; a post that was delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import ascii_lower
from logtally.operators.graphs import influence_scores
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

# A handle after an at sign that doesn't stand inside a word, as in a mail address.
MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mentioned_handles(text: Column) -> Column:
    """The handles that a text mentions, in lower case and each once."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)), ascii_lower))


def mention_counts(posts: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: in how many posts an author mentions another one."""
    named = posts.select("post_id", ascii_lower(F.col("author")).alias("source"), F.explode(mentioned_handles(F.col("text"))).alias("target"))
    return named.where("source != target").groupBy("source", "target").agg(F.count_distinct("post_id").alias("weight"))


def score_authors(posts: DataFrame) -> DataFrame:
    """``author``, ``mentioned_by`` (how many other authors do) and the influence ``score``.

    One row per handle that wrote a post or is mentioned by another author.
    Posts without author take no part.
    """
    checkpoint_dir(posts.sparkSession)
    signed = posts.where("author IS NOT NULL")
    links = mention_counts(signed).checkpoint()
    mentions = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("mentioned_by"))
    writers = signed.select(ascii_lower(F.col("author")).alias("node"), F.lit(0).cast("bigint").alias("mentioned_by"))
    nodes = writers.union(mentions).groupBy("node").agg(F.max("mentioned_by").alias("mentioned_by")).checkpoint()
    scores = influence_scores(nodes.select("node"), links)
    return nodes.join(scores, "node").select(F.col("node").alias("author"), "mentioned_by", "score")


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors scored by who mentions them, an influential author's mention counting more."""
    return score_authors(load_table(spark, base_dir, "posts"))
