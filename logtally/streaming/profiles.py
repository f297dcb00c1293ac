"""Word profiles of authors, kept current while posts arrive.

Spark's state remembers which posts were counted, so a post that is delivered
again adds nothing, also after a restart. Each batch stores the words that its
posts add; the profiles are summed up from these on reading, and a batch that is
repeated after a failure replaces just its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.text import ascii_lower, explode_clean_words
from logtally.operators import relational as R
from logtally.sources import schemas
from logtally.sources.writers import write_table

STORED = "author string, lang string, word string, cnt bigint, batch bigint"


def start_author_profiles(
    spark: SparkSession, source: str, out: str, checkpoint: str, stop_words: Sequence[str] | DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Count the clean words of arriving posts by author and language.

    ``source`` is a folder in which Parquet files of posts appear. Posts
    without author are left out. Case matters neither in handles nor in
    language labels, and a missing label is a language of its own.
    """
    posts = spark.readStream.schema(schemas.POSTS).parquet(source)
    once = posts.where("author IS NOT NULL").dropDuplicates(["post_id"]).select(
        ascii_lower(F.col("author")).alias("author"), ascii_lower(F.col("lang")).alias("lang"), "text"
    )

    def add(batch: DataFrame, number: int) -> None:
        counts = R.count_by(explode_clean_words(batch, "text", stop_words, ["author", "lang"]), ["author", "lang", "word"])
        write_table(counts.withColumn("batch", F.lit(number).cast("bigint")), out, ["batch"])

    writer = once.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_author_profiles(spark: SparkSession, out: str) -> DataFrame:
    """Per author, language and word: ``cnt``, its ``share`` of the author's words, and ``lift``.

    ``lift`` is that share over the word's share in all posts of the language.
    """
    counts = R.sum_by(spark.read.schema(STORED).parquet(out), ["author", "lang", "word"], "cnt", "cnt")
    # A key that is never null, so that posts without label find each other.
    keyed = counts.withColumn("_lang", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")))
    own = R.sum_by(keyed, ["author", "_lang"], "cnt", "_own")
    common = R.sum_by(keyed, ["_lang", "word"], "cnt", "_common")
    everything = R.sum_by(common, ["_lang"], "_common", "_all")
    share = F.col("cnt") / F.col("_own")
    return (
        keyed.join(own, ["author", "_lang"])
        .join(common.join(everything, "_lang"), ["_lang", "word"])
        .select("author", "lang", "word", "cnt", share.alias("share"), (share / (F.col("_common") / F.col("_all"))).alias("lift"))
    )
