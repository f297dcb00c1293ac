"""Mergeable sketches for distinct counts.

Estimates use Apache DataSketches HLL sketches (``hll_sketch_agg``), built
per group inside each task and merged after the shuffle.  A sketch stays an
exact list of hashed values while its group is small, so small groups are
counted exactly, and it never grows past ``2**lg_k`` registers.  Sketches
can also be stored and unioned later (``distinct_sketches`` with
``hll_union_agg``) to roll daily counts up to weeks without rescanning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_sketches(df: DataFrame, groups: Sequence[str], col: str, lg_k: int = 14) -> DataFrame:
    """One binary HLL sketch of ``col`` per group, column ``sketch``."""
    return df.groupBy(*groups).agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))


def distinct_estimate(df: DataFrame, groups: Sequence[str], col: str, name: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-null ``col`` values per group, as a double."""
    sketches = distinct_sketches(df, groups, col, lg_k)
    return sketches.select(*groups, F.hll_sketch_estimate("sketch").cast("double").alias(name))


def merged_estimate(sketches: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Union stored sketches to coarser ``groups`` and estimate each union."""
    merged = sketches.groupBy(*groups).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*groups, F.hll_sketch_estimate("sketch").cast("double").alias(name))


def heavy_hitters(df: DataFrame, col: str, share: float, name: str = "count", slack: float = 0.5) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of the non-null rows.

    Pass one is a Misra-Gries frequent-items summary (``freqItems``): every
    task keeps at most ``1 / (slack * share)`` counters and the merged
    summary holds every value above ``slack * share`` of the rows, so no heavy
    value is missed.  That candidate list has a proven size bound and is
    embedded as a literal set; pass two counts the candidates exactly in one
    aggregation that also counts all rows, and drops the false candidates.
    Memory is bounded by the number of counters however skewed the data is.
    """
    rows = df.where(F.col(col).isNotNull())
    support = slack * share
    candidates = rows.stat.freqItems([col], support).first()[0]
    bound = int(1 / support)
    if len(candidates) > bound:
        raise ValueError(f"frequent-items summary returned {len(candidates)} values, above its bound {bound}")
    if not candidates:
        return rows.sparkSession.createDataFrame([], f"{col} {dict(rows.dtypes)[col]}, {name} double")
    keyed = rows.select(F.when(F.col(col).isin(candidates), F.col(col)).alias(col))
    counts = keyed.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    # at most one row per candidate plus one for all other values
    total = F.sum("_n").over(_whole())
    return (
        counts.select(col, "_n", total.alias("_total"))
        .where(F.col(col).isNotNull() & (F.col("_n") >= F.lit(share) * F.col("_total")))
        .select(col, F.col("_n").cast("double").alias(name))
    )


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()
