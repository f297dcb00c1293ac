"""Exact nearest vectors by inner product, through vector approximations.

Vectors are kept twice: as one byte per component, the number of the cell it
lies in, and exactly. A query first scans the cells, which bound every
vector's score from both sides. Exact vectors are then read in the order of
their upper bounds, until no further one can enter the best k.

Queries and candidates meet in blocks of bounded size; each pair of blocks is
one group of a cogrouped join and passes on k candidates per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.sources.readers import load_table

K = 10
SCALE = 1024
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096
CELLS = 256
# Queries whose bounds are held at once, and exact vectors read at a time.
QUERIES_AT_ONCE, READ_AT_ONCE = 128, 32


class ApproximatedVectors:
    """Integer vectors with the cells that approximate them."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.low = vectors.min(axis=0).astype(float)
        self.width = np.maximum((vectors.max(axis=0) - self.low) / (CELLS - 1), 1e-9)
        self.cells = np.rint((vectors - self.low) / self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the cells' middles, and how far the exact score can be from them."""
        middles = self.low + self.cells * self.width
        reach = np.abs(queries) @ (self.width / 2)
        rounding = 1e-9 * (1 + np.abs(queries) @ np.abs(middles).max(axis=0))
        return queries @ middles.T, reach + rounding

    def best(self, query: np.ndarray, middle: np.ndarray, reach: float, ids: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k best vectors; ``middle`` is -inf for those that take no part."""
        n = int(np.isfinite(middle).sum())
        k = min(k, n)
        if not k:
            return np.zeros(0, np.int64)
        certain = np.partition(middle, len(middle) - k)[len(middle) - k] - reach
        open_ = np.flatnonzero(middle + reach >= certain)
        open_ = open_[np.argsort(-middle[open_], kind="stable")]
        scores, done = np.zeros(0, np.int64), 0
        while done < len(open_):
            scores = np.concatenate([scores, self.exact[open_[done : done + READ_AT_ONCE]] @ query])
            done = len(scores)
            if done >= k and done < len(open_):
                kth = np.partition(scores, done - k)[done - k]
                if middle[open_[done]] + reach < kth:
                    break
        order = np.lexsort((ids[open_[:done]], -scores))[:k]
        return open_[order]


def _integers(column: pa.ChunkedArray, n: int) -> np.ndarray:
    flat = pa.array(column.combine_chunks().flatten()).to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64) * SCALE).astype(np.int64).reshape(n, -1)


def _best_of_block(k: int):
    def best(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(candidates) and len(queries):
            file = ApproximatedVectors(_integers(candidates["vector"], len(candidates)))
            ids = candidates["vec_id"].to_numpy()
            asked, asked_ids = _integers(queries["vector"], len(queries)), queries["vec_id"].to_numpy()
            for begin in range(0, len(asked), QUERIES_AT_ONCE):
                some = asked[begin : begin + QUERIES_AT_ONCE]
                middles, reach = file.bounds(some.astype(float))
                own = asked_ids[begin : begin + QUERIES_AT_ONCE]
                middles[own[:, None] == ids] = -np.inf
                for query, middle, far, query_id in zip(some, middles, reach, own, strict=True):
                    at = file.best(query, middle, far, ids, k)
                    found.append((np.full(len(at), query_id), ids[at], file.exact[at] @ query))
        columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((),) * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query, ties to the lesser vec_id.

    Both tables have ``vec_id`` and ``vector``. Components count as
    floor(1024 x); the score is their integer inner product, exact while it
    fits 64 bits. A query meets every vector of its own length but those of its
    own vec_id. Rows where the id, the vector or a component is null or not
    finite take no part. Repeated vectors each count; a repeated query is asked
    once, and of different queries under one vec_id the least vector is.
    """

    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
            F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~bad
        )

    vectors = usable(vectors)
    queries = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    n_query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(n: int):
        """Rows dealt out by where they stand, so that repeated vectors do not meet in one block."""
        return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["length", "block", "query_block"]
    left = vectors.withColumn("length", F.size("vector")).withColumn("block", dealt(n_blocks)).withColumn("query_block", each(n_query_blocks))
    right = queries.withColumn("length", F.size("vector")).withColumn("query_block", dealt(n_query_blocks)).withColumn("block", each(n_blocks))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _best_of_block(k), "query_id bigint, vec_id bigint, score bigint"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best neighbours of every embedding whose number is divisible by 100."""
    vectors = load_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
