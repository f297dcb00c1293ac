"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of the links ``(a, b)``.

    In each round every node is merged into the least of its neighbours and
    the links are drawn anew between what is left, until none remain; long
    chains shrink by at least half a round. Both the links and the labels stay
    distributed, and each round is cut off from the last by a checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").where("a != b").distinct().checkpoint()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        into = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("into"))
        into = into.checkpoint()
        labels = (
            labels.join(into.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("into", "component").alias("component"))
            .checkpoint()
        )
        edges = (
            edges.join(into.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    return labels
