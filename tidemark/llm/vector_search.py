"""Nearest neighbours by inner product, with a vantage-point tree in every shard.

Vectors get one more component that brings them all to the same length; then
the largest inner product is the smallest distance, and distances keep the
triangle inequality. Each shard builds a tree: a node takes a vantage point and
halves the others by their distance from it. A search leaves out a half when
the triangle inequality shows that it holds nothing nearer than ``slack`` times
the distance of the last neighbour found so far. With a slack of one the search
is exact; a smaller slack leaves out more.

Queries are searched in blocks, each against every shard, so a task holds one
shard and one block. Equal vectors tie, and ties go to the smaller id, so only
the first ``k + 1`` rows of equal vectors are searched; a vector that a third of
all rows share costs no more than any other.

Null and zero vectors, and those with null or non-finite components, are neither
queries nor neighbours. Vectors of different lengths are not compared. Null ids
take no part; rows that repeat an id are neighbours of their own. An empty table
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import share_package

SHARD_ROWS, BLOCK_QUERIES, LEAF = 8_000, 4_000, 400
FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """Searches one shard; ``best`` and ``rows`` hold what the queries have found so far."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("nd,nd->n", vectors, vectors), 0))
        self.points = np.hstack([vectors, rest[:, None]])
        self.root = self._build(np.arange(len(vectors)), np.random.default_rng(0))

    def _build(self, rows: np.ndarray, random: np.random.Generator) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        vantage = self.points[random.choice(rows)]
        away = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order, half = np.argsort(away, kind="stable"), len(rows) // 2
        radii = away[order[half - 1]], away[order[half]]
        return vantage, radii, self._build(rows[order[:half]], random), self._build(rows[order[half:]], random)

    def search(self, queries: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` largest inner products of each query, and the products."""
        self.queries = np.hstack([queries, np.zeros((len(queries), 1))])
        self.best = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)
        #: Squared distance is this constant less twice the inner product.
        self.constant = np.einsum("nd,nd->n", queries, queries) + np.einsum("d,d->", self.points[0], self.points[0])
        self._visit(self.root, np.arange(len(queries)), slack)
        return self.rows, self.best

    def _visit(self, node: tuple, asking: np.ndarray, slack: float) -> None:
        if not len(asking):
            return
        if len(node) == 1:
            products = self.queries[asking, :-1] @ self.vectors[node[0]].T
            better = products.max(axis=1) > self.best[asking, -1]
            asking, products = asking[better], products[better]
            scores = np.hstack([self.best[asking], products])
            rows = np.hstack([self.rows[asking], np.broadcast_to(node[0], products.shape)])
            k = self.best.shape[1]
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, axis=1), axis=1), axis=1)
            self.best[asking], self.rows[asking] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(rows, top, axis=1)
            return
        vantage, (inner, outer), near, far = node
        away = np.linalg.norm(self.queries[asking] - vantage, axis=1)
        within = away <= (inner + outer) / 2
        for first, second, some, gap in ((near, far, within, outer - away), (far, near, ~within, away - inner)):
            self._visit(first, asking[some], slack)
            reach = np.sqrt(np.maximum(self.constant[asking] - 2 * self.best[asking, -1], 0))
            self._visit(second, asking[some & (gap <= slack * reach + 1e-9)], slack)


def is_usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one of them is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, slack: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each of ``queries`` (same columns).

    Returns query_id, rank, vec_id and score. A query is not its own neighbour.
    """
    share_package(vectors.sparkSession)
    usable = is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    double = F.col("embedding").cast("array<double>")
    base = vectors.where(usable).select("vec_id", double.alias("embedding"))
    asked = queries.where(usable).select("vec_id", double.alias("embedding"))
    among_equals = Window.partitionBy("embedding").orderBy("vec_id")
    base = base.withColumn("_place", F.row_number().over(among_equals)).where(F.col("_place") <= k + 1).drop("_place")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = base.agg(F.count("*"), F.max(norm)).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, own = shard["vec_id"].to_numpy(), np.stack(shard["embedding"])
        asking, points = block["vec_id"].to_numpy(), np.stack(block["embedding"])
        # Twice as many, so that rounding cannot part equal vectors at the end of the list.
        rows, _ = VantageTree(own, longest).search(points, min(2 * k + 2, len(own)), slack)
        scores = np.einsum("qkd,qd->qk", own[rows], points)
        found = pd.DataFrame({"query_id": np.repeat(asking, rows.shape[1]), "vec_id": ids[rows].ravel(), "score": scores.ravel()})
        found = found[(found["query_id"] != found["vec_id"]) & (rows.ravel() >= 0)]
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own part, against all parts of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own)
        return rows.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.size("embedding").alias("length"))

    keys = ["shard", "block", "length"]
    left = dealt(base, "shard", shards, "block", blocks).withColumn("block", F.col("block").cast("long")).groupBy(*keys)
    right = dealt(asked, "block", blocks, "shard", shards).withColumn("shard", F.col("shard").cast("long")).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
