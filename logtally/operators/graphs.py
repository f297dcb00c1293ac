"""Scores over weighted graphs that are kept as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import checkpoint_dir

STEPS = 4  # between two looks at what still changes


def influence_scores(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """``node`` and ``score`` of a visitor who follows links by weight, or leaps to any node.

    ``nodes`` has a column ``node`` without repeats and ``links`` the columns
    ``source``, ``target`` (both among the nodes) and ``weight``. The visitor
    follows a link with probability ``damping``; from a node without links the
    leap is certain. Scores add up to 1.

    The leaps reach all nodes alike, so they only scale the scores. What is
    iterated is therefore each node's 1 and the damped scores that its links
    bring, and the scores are divided by their sum at the end. The iteration
    stops when no score changes by more than ``tolerance`` of itself.
    """
    checkpoint_dir(nodes.sparkSession)
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    passed = (damping * F.col("weight") / F.col("total")).alias("passed")
    flow = links.join(totals, "source").select("source", "target", passed).checkpoint()
    scores = nodes.select("node", F.lit(1.0).alias("score")).checkpoint()
    moving = not flow.isEmpty()
    while moving:
        new = scores
        for _ in range(STEPS):
            brought = flow.join(new.withColumnRenamed("node", "source"), "source").groupBy(F.col("target").alias("node"))
            gained = brought.agg(F.sum(F.col("passed") * F.col("score")).alias("gained"))
            new = nodes.join(gained, "node", "left").select("node", (1 + F.coalesce("gained", F.lit(0.0))).alias("score"))
        new = new.checkpoint()
        change = new.join(scores.withColumnRenamed("score", "old"), "node").agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")))
        moving = change.first()[0] > tolerance
        scores = new
    total = scores.agg(F.sum("score").alias("total"))  # one row
    return scores.join(F.broadcast(total)).select("node", (F.col("score") / F.col("total")).alias("score"))
