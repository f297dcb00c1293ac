"""Jobs over platform records (table ``device_log``: event_id, user_id,
platform, os_version, ts).  Platform and version values are kept exactly as
written; null and the empty string are values of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators import relational as R
from logtally.sources.readers import load_table


def platform_counts(records: DataFrame) -> DataFrame:
    """Rows per platform value, ranked in byte order with null first.

    The ranking runs over the aggregate, one row per distinct platform
    name, and is distributed (``rank_all``), so any number of names works.
    """
    counts = R.count_by(records, ["platform"])
    ranked = R.rank_all(counts, [F.asc_nulls_first("platform")])
    return ranked.select(F.col("rank").cast("int"), "platform", "cnt")


def daily_users(records: DataFrame) -> DataFrame:
    """Distinct users and records per (day, platform)."""
    return records.groupBy(F.to_date("ts").alias("day"), "platform").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("event_id").alias("records")
    )


def daily_users_estimate(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per (day, platform)."""
    from logtally.operators.sketches import distinct_estimate

    days = records.withColumn("day", F.to_date("ts"))
    return distinct_estimate(days, ["day", "platform"], "user_id", "est_users", lg_k)


def version_counts(records: DataFrame) -> DataFrame:
    """Distinct records and users per (platform, os_version)."""
    return records.groupBy("platform", "os_version").agg(
        F.count_distinct("event_id").alias("records"), F.count_distinct("user_id").alias("users")
    )


def weekly_retention(records: DataFrame) -> DataFrame:
    """Per week in which users were first seen: how many of them are seen in each week from then on.

    Weeks begin on Monday. Records shrink to one row per user and week before
    anything is compared, so a very active user is no larger than others.
    """
    day = F.to_date("ts")
    weeks = records.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("users"))
    # All users of a cohort are seen in its first week.
    everyone = F.max("users").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "device_log")


def count_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per operating system as written, in byte order."""
    return platform_counts(_records(spark, base_dir))


def daily_users_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and records per day and operating system."""
    return daily_users(_records(spark, base_dir))


def approx_daily_users_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per day and operating system."""
    return daily_users_estimate(_records(spark, base_dir))


def platform_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records and users per operating system and version."""
    return version_counts(_records(spark, base_dir))


def weekly_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week."""
    return weekly_retention(_records(spark, base_dir))
