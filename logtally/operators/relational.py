"""Relational building blocks shared by the jobs: counts, sums, rankings,
tagged unions, keyed co-group counts and latest-row-per-key selection.

Every operator is a DataFrame-to-DataFrame function made of built-in Spark
expressions, so Catalyst can push filters and projections through it and the
aggregates run with a map-side partial step before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import checkpoint_dir

ColumnLike = Column | str


def _cols(cols: Iterable[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: ColumnLike, name: str = "total") -> DataFrame:
    """Sum of a measure per key."""
    value = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def filter_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Exact, case-sensitive match of a column against a fixed set of values."""
    return df.where(F.col(col).isin(list(values)))


def filter_min_support(df: DataFrame, col: str, minimum: int) -> DataFrame:
    """Keep rows whose count column reaches ``minimum`` (inclusive)."""
    return df.where(F.col(col) >= minimum)


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def with_ratio(df: DataFrame, num: str, den: str, name: str = "rate") -> DataFrame:
    """``num / den`` as a double; a positive count over zero is +Infinity.

    Division is guarded so it also holds under ANSI mode, where a plain
    division by zero raises.
    """
    ratio = (
        F.when(F.col(den) == 0, F.when(F.col(num) > 0, F.lit(float("inf"))).otherwise(F.lit(None)))
        .otherwise(F.col(num).cast("double") / F.col(den).cast("double"))
    )
    return df.withColumn(name, ratio)


def safe_divide(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def union_tagged(tagged: Mapping[str, DataFrame], columns: Sequence[str], tag_col: str = "source") -> DataFrame:
    """UNION ALL of several inputs with a column naming where each row came from."""
    parts = [df.select(*columns, F.lit(tag).alias(tag_col)) for tag, df in tagged.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cogroup_counts(
    tagged: Mapping[str, DataFrame], key: str, tag_col: str = "source"
) -> DataFrame:
    """Rows per key in each input, zero for an input that lacks the key.

    A reduce-side co-group: the inputs are unioned with a tag and counted in
    one aggregation, so the raw logs are never joined to each other (which
    would multiply rows) and hot keys are combined before the shuffle.
    """
    unioned = union_tagged(tagged, [key], tag_col)
    aggs = [F.count_if(F.col(tag_col) == F.lit(tag)).alias(tag) for tag in tagged]
    return unioned.groupBy(key).agg(*aggs)


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    Plans as a bounded ``TakeOrderedAndProject``: each task keeps its own best
    ``k`` rows and only those meet in the final merge.  Ties at the boundary
    are cut, so ``order`` should end with a unique key.
    """
    order = _cols(order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group with their position in it.

    ``row_number() <= k`` is planned as a ``WindowGroupLimit`` that also runs
    before the shuffle, so a group holding most of the rows sends at most
    ``k`` rows per task across the network.
    """
    w = Window.partitionBy(*groups).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Exactly one best row per group."""
    return top_k_per_group(df, groups, order, 1, "_pos").drop("_pos")


def rank_all(df: DataFrame, order: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows to one task.

    The rows are range-partitioned by the sort, each partition numbers its own
    rows, and a per-partition offset (one small row per partition, broadcast)
    turns the local numbers into global ranks.  The sorted rows are
    checkpointed first so that the counting pass and the numbering pass see
    the same partitions, also after an executor is lost.
    """
    ordered = df.orderBy(*_cols(order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_offset") + local + F.lit(1)
    )
    return ranked.drop("_part", "_mono", "_offset")


def with_next(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike], cols: Sequence[str], prefix: str = "next_"
) -> DataFrame:
    """Every row with ``cols`` of the row after it in its group, in ``order``.

    The last row of a group gets nulls.  A distributed ranking gives every
    row a unique position with each group's rows adjacent, and the next row
    is an equi-join on position + 1: its keys are unique, so a group holding
    most of the rows is spread like any other instead of landing in the one
    task a window partitioned by the group would use.
    """
    ranked = rank_all(df, [*[F.col(g).asc_nulls_first() for g in groups], *_cols(order)], "_pos")
    following = ranked.select(
        (F.col("_pos") - F.lit(1)).alias("_pos"),
        *[F.col(g).alias(f"_ng{i}") for i, g in enumerate(groups)],
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    joined = ranked.join(following, "_pos", "left")
    same = F.lit(True)
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_ng{i}"))
    return joined.select(*df.columns, *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in cols])


def rank_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike], rank_col: str = "rank"
) -> DataFrame:
    """Number the rows of every group 1..n in ``order``, for groups of any size.

    A global distributed ranking over ``groups`` then ``order`` gives each
    group a contiguous run of positions; subtracting where its run starts
    gives the position inside the group.  Unlike a window partitioned by the
    group, a group holding most of the rows is still spread over many tasks.
    """
    ranked = rank_all(df, [*[F.col(g).asc_nulls_first() for g in groups], *_cols(order)], "_global")
    starts = ranked.groupBy(*groups).agg(F.min("_global").alias("_start"))
    starts = starts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_start")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    joined = ranked.join(starts, cond)
    return joined.select(
        *df.columns, (F.col("_global") - F.col("_start") + F.lit(1)).alias(rank_col)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """One row per key: the row that is greatest in ``order``, with ``payload``.

    Written as ``max(struct(order..., payload...))`` rather than a window, so
    rows are combined inside each task before the shuffle and a key holding a
    large share of the rows never lands whole in one task.  Struct comparison
    puts nulls lowest; exact repeats collapse into one row.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def explode_categories(df: DataFrame, col: str = "categories", name: str = "category") -> DataFrame:
    """One row per element of an array column; a null or empty array gives one null row."""
    return df.withColumn(name, F.explode_outer(col)).drop(col)
