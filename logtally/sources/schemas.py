"""Declared schemas of the inputs.  Readers pass these instead of inferring."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOP_WORDS = _schema(("word", StringType()))

CLICK_LOG = _schema(
    ("session_id", LongType()),
    ("ts", StringType()),
    ("item_id", StringType()),
    ("category", StringType()),
    ("received_at", TimestampNTZType()),
)

BUY_LOG = _schema(
    ("session_id", LongType()),
    ("ts", StringType()),
    ("item_id", StringType()),
    ("price", LongType()),
    ("quantity", LongType()),
    ("received_at", TimestampNTZType()),
)

REVIEWS = _schema(
    ("reviewerID", StringType()),
    ("asin", StringType()),
    ("reviewerName", StringType()),
    ("helpful", ArrayType(LongType())),
    ("reviewText", StringType()),
    ("overall", DoubleType()),
    ("summary", StringType()),
    ("unixReviewTime", LongType()),
    ("reviewTime", StringType()),
)

PRODUCT_META = _schema(
    ("asin", StringType()),
    ("title", StringType()),
    ("price", DoubleType()),
    ("brand", StringType()),
    ("categories", ArrayType(StringType())),
    ("salesRank", _schema(("category", StringType()), ("rank", LongType()))),
)

TEXT_LINES = _schema(
    ("corpus", StringType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("text", StringType()),
)

TWEET_FILES = _schema(
    ("key", StringType()),
    ("body", StringType()),
    ("arrived_at", TimestampNTZType()),
    ("sequencer", StringType()),
)

DEVICE_LOG = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("platform", StringType()),
    ("os_version", StringType()),
    ("ts", TimestampNTZType()),
)

POSTS = _schema(
    ("post_id", LongType()),
    ("author", StringType()),
    ("lang", StringType()),
    ("text", StringType()),
    ("posted_at", TimestampNTZType()),
)

TABLES = {
    "stop_words": STOP_WORDS,
    "click_log": CLICK_LOG,
    "buy_log": BUY_LOG,
    "reviews": REVIEWS,
    "product_meta": PRODUCT_META,
    "text_lines": TEXT_LINES,
    "tweet_files": TWEET_FILES,
    "device_log": DEVICE_LOG,
    "posts": POSTS,
}
