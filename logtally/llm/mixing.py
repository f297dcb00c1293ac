"""A training mixture drawn to target weights through a tree of sources.

Weights hold among siblings: domains share the token budget, languages their
domain's part, sources their language's. No node gets more than its texts can
give in the allowed epochs. What it cannot use goes to its siblings, by their
weights, and only what all of them together cannot use reaches the siblings of
their parent. Each source then gives whole epochs and a prefix of one more,
every epoch in an order of its own drawn from the seed.

Everything is DataFrame work. A source is never gathered in one task: the end
of its prefix is found through a histogram of the drawn order, and only the one
bin that holds it is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.columns import spare_name
from logtally.session import checkpoint_dir
from logtally.sources.readers import load_table

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS, SEED = 4, 20
BINS_BITS = 12
# Beyond so many leaves the plan of the mixture is joined by a shuffle.
BROADCAST_LEAVES = 100_000
# Target weights of tree nodes, by path; others weigh 1.
WEIGHTS = {
    ("long",): 3.0, ("medium",): 2.0, ("short",): 1.0,
    **{(domain, "en"): 3.0 for domain in ("long", "medium", "short")},
}


def length_class(text: str = "text") -> Column:
    """The domain of documents that have none of their own: by the length of the text."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.when(size < 1000, "short").when(size < 5000, "medium").otherwise("long")


def token_count(text: str = "text") -> Column:
    """Runs of non-space characters; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _weight(path: tuple[str, ...], weights: Mapping[tuple[str, ...], float]) -> Column:
    known = {p: w for p, w in weights.items() if len(p) == len(path)}
    out = F.lit(1.0)
    for values, weight in known.items():
        same = F.lit(True)
        for name, value in zip(path, values, strict=True):
            same = same & F.col(name).eqNullSafe(F.lit(value))
        out = F.when(same, F.lit(float(weight))).otherwise(out)
    return out


def share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    With the children in the order in which they fill up, the common level
    per unit of weight is the highest that any child sees when it is reached.
    """
    filling = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), name)
    before = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        nodes.withColumn("level", (F.col("budget") - before) / weight_left)
        .withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
        .withColumn("budget", F.least("capacity", F.col("weight") * F.col("level")))
        .drop("level")
    )


def leaf_budgets(leaves: DataFrame, share: float, weights: Mapping[tuple[str, ...], float], max_epochs: int) -> DataFrame:
    """The tokens to draw from each leaf; ``leaves`` has LEVELS and its ``tokens``.

    ``share`` is the budget of the whole tree as a part of all tokens. A leaf below a node of weight 0 gives nothing.
    """
    given = leaves
    for depth in range(1, len(LEVELS) + 1):
        given = given.withColumn(f"weight_{depth}", _weight(LEVELS[:depth], weights))
    closed = F.least(*(f"weight_{depth}" for depth in range(1, len(LEVELS) + 1))) <= 0
    given = given.withColumn("capacity", F.when(closed, 0.0).otherwise(F.col("tokens") * float(max_epochs)))
    given = given.withColumn("budget", F.sum("tokens").over(Window.partitionBy()) * share)
    above = None
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = given.groupBy(*path).agg(
            F.sum("capacity").alias("capacity"),
            F.greatest(F.max(f"weight_{depth}"), F.lit(1e-9)).alias("weight"),
            F.max("budget").alias("budget"),
        )
        if above is not None:
            nodes = _with_parent(nodes.drop("budget"), above, parent)
        above = share_out(nodes, parent, LEVELS[depth - 1]).select(*path, "budget")
    return _with_parent(leaves, above, list(LEVELS))


def _with_parent(nodes: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
    """``nodes`` with the budget of the row of ``above`` that has the same keys, nulls included."""
    renamed = above.select(*(F.col(k).alias(f"_{k}") for k in keys), "budget")
    same = F.lit(True)
    for k in keys:
        same = same & nodes[k].eqNullSafe(renamed[f"_{k}"])
    return nodes.join(renamed, same).drop(*(f"_{k}" for k in keys))


def _drawn_place(seed: int, epoch: Column) -> Column:
    """A document's place, from 0 up, in the order of one epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id")), 1)


def draw_plan(records: DataFrame, share: float, weights: Mapping[tuple[str, ...], float], max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: ``epochs`` given whole, and the ``last`` place of the epoch begun after them.

    ``records`` has LEVELS, ``doc_id`` and ``tokens``. The prefix ends before
    it would exceed the leaf's budget.
    """
    leaves = records.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, share, weights, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    plan = budgets.withColumn("epochs", whole).select(
        *LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")
    ).checkpoint()
    leaf = [F.col(k) for k in LEVELS]
    placed = _on_leaf(records, plan).withColumn("place", _drawn_place(seed, F.col("epochs")))
    placed = placed.select(*leaf, "rest", "tokens", "place", F.shiftright("place", 63 - BINS_BITS).alias("bin"))
    upto = Window.partitionBy(*LEVELS).orderBy("bin")
    bins = (
        placed.groupBy(*LEVELS, "rest", "bin")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("upto", F.sum("tokens").over(upto))
    )
    cut = (
        bins.where(F.col("upto") > F.col("rest"))
        .groupBy(*LEVELS)
        .agg(F.min_by(F.struct("bin", (F.col("upto") - F.col("tokens")).alias("before")), "bin").alias("cut"))
    )
    cut = cut.select(*leaf, "cut.bin", "cut.before").checkpoint()
    same_bin = _on_leaf(placed.withColumnRenamed("bin", "own_bin"), cut).where("own_bin = bin")
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    last = (
        same_bin.withColumn("upto", F.col("before") + running)
        .groupBy(*LEVELS)
        .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("inside"), F.first("bin").alias("bin"))
        .select(*leaf, F.coalesce("inside", F.shiftleft(F.col("bin").cast("bigint"), 63 - BINS_BITS) - 1).alias("last"))
    )
    # A leaf without a cut has nothing left beyond its whole epochs.
    joined = _on_leaf(plan.select(*leaf, "epochs"), last, "left")
    return joined.select(*leaf, "epochs", F.coalesce("last", F.lit(-1)).alias("last"))


def _on_leaf(rows: DataFrame, leaves: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of their leaf; there are few leaves, so no hot one is shuffled."""
    renamed = leaves.select(*(F.col(k).alias(f"leaf_{k}") for k in LEVELS), *(c for c in leaves.columns if c not in LEVELS))
    same = F.lit(True)
    for k in LEVELS:
        same = same & rows[k].eqNullSafe(renamed[f"leaf_{k}"])
    small = renamed.limit(BROADCAST_LEAVES + 1).count() <= BROADCAST_LEAVES
    return rows.join(F.broadcast(renamed) if small else renamed, same, how).drop(*(f"leaf_{k}" for k in LEVELS))


def with_epochs(
    docs: DataFrame,
    share: float = 1.0,
    weights: Mapping[tuple[str, ...], float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    domain: Column | None = None,
    out: str = "epochs",
) -> DataFrame:
    """``docs`` with ``out``: how many times each document is in the mixture.

    ``share`` is the token budget as a part of all tokens of ``docs``. A null
    language or source is a branch of its own. Rows that repeat a doc_id stand
    at one place of the order and are drawn together; texts without tokens
    cost nothing and go with their place. An input column named ``out`` is
    replaced.
    """
    checkpoint_dir(docs.sparkSession)
    leaf = {"domain": length_class() if domain is None else domain, "lang": F.col("lang"), "source": F.col("source")}
    records = docs.select(*(c.alias(k) for k, c in leaf.items()), "doc_id", token_count().alias("tokens")).checkpoint()
    plan = draw_plan(records, share, weights, max_epochs, seed).checkpoint()
    names = {k: spare_name(docs, f"leaf_{k}") for k in (*LEVELS, "epochs", "last")}
    plan = plan.select(*(F.col(k).alias(v) for k, v in names.items()))
    same = F.lit(True)
    for k, column in leaf.items():
        same = same & column.eqNullSafe(F.col(names[k]))
    small = plan.limit(BROADCAST_LEAVES + 1).count() <= BROADCAST_LEAVES
    whole = F.col(names["epochs"])
    begun = (_drawn_place(seed, whole) <= F.col(names["last"])).cast("int")
    return docs.join(F.broadcast(plan) if small else plan, same).withColumn(out, whole + begun).drop(*names.values())


def mix(docs: DataFrame, share: float = 1.0, **options) -> DataFrame:
    """The mixture itself: ``docs`` with every row as often as it was drawn."""
    times = spare_name(docs, "times")
    drawn = with_epochs(docs, share, out=times, **options).where(F.col(times) > 0)
    return drawn.withColumn(times, F.explode(F.sequence(F.lit(1), times))).drop(times)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is drawn into a mixture as large as the corpus."""
    docs = load_table(spark, base_dir, "documents")
    return with_epochs(docs).select("doc_id", length_class().alias("domain"), "lang", "source", "epochs")
