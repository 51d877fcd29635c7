"""Exact search for the highest inner products, by ball trees with branch and bound.

Vectors are dealt into shards of bounded size and queries into blocks of
bounded size.  Each shard builds a ball tree and visits its nodes by their
upper bound of the inner product, skipping every node that cannot reach a
query's current k-th score.  A first search in one shard gives each query a
k-th score; all other shards start from it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.session import materialize, ship_package

SHARD_ROWS = 16_384
QUERY_BLOCK = 2_048
LEAF_ROWS = 256
_EXACT = 2.0 ** 53


class BallTree:
    """Balls around ever smaller halves of the points; leaves hold at most ``LEAF_ROWS``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.nodes: list[tuple] = []  # (centre, radius, start, stop, left, right)
        self._build(points.astype(np.float64), 0, len(points))

    def _build(self, points: np.ndarray, start: int, stop: int) -> int:
        rows = points[self.order[start:stop]]
        centre = rows.mean(axis=0)
        away = rows - centre
        distance = np.sqrt((away * away).sum(axis=1))
        node = len(self.nodes)
        self.nodes.append((centre, distance.max(), start, stop, -1, -1))
        if stop - start > LEAF_ROWS and distance.max() > 0:
            far = away[np.argmax(distance)]
            half = (stop - start) // 2
            self.order[start:stop] = self.order[start:stop][np.argpartition(away @ far, half)]
            left = self._build(points, start, start + half)
            right = self._build(points, start + half, stop)
            self.nodes[node] = (centre, distance.max(), start, stop, left, right)
        return node


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: by floating point where that cannot round."""
    most = max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(points).max(initial=0)) * max(1, points.shape[1])
    if most < _EXACT:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(np.int64)
    return queries @ points.T


def search_shard(points: np.ndarray, point_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, point row, score) of each query's best ``k`` points that reach its ``least`` score.

    Ties go to the smaller point id; a point never answers a query of its own id.
    """
    tree = BallTree(points)
    wanted = queries.astype(np.float64)
    length = np.sqrt((wanted * wanted).sum(axis=1))
    best = [np.empty(0, np.int64)] * len(queries)
    kth = least.astype(np.float64)
    scores: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)

    def bound(node: int, active: np.ndarray) -> np.ndarray:
        centre, radius = tree.nodes[node][:2]
        reach = wanted[active] @ centre + length[active] * radius
        return reach + 1e-9 * np.abs(reach) + 1e-6

    everyone = np.arange(len(queries))
    heap = [(-np.inf, 0, everyone)]
    while heap:
        _, node, active = heapq.heappop(heap)
        active = active[bound(node, active) >= kth[active]]
        if not len(active):
            continue
        _, _, start, stop, left, right = tree.nodes[node]
        if left >= 0:
            for child in (left, right):
                heapq.heappush(heap, (-float(bound(child, active).max()), child, active))
            continue
        rows = tree.order[start:stop]
        found = _products(queries[active], points[rows])
        for i, q in enumerate(active):
            use = (found[i] >= kth[q]) & (point_ids[rows] != query_ids[q])
            if use.any():
                row = np.concatenate([best[q], rows[use]])
                score = np.concatenate([scores[q], found[i][use]])
                top = np.lexsort((point_ids[row], -score))[:k]
                best[q], scores[q] = row[top], score[top]
                if len(top) == k:
                    kth[q] = max(kth[q], score[top[-1]])
    counts = np.array([len(b) for b in best], np.int64)
    return np.repeat(everyone, counts), np.concatenate([*best, np.empty(0, np.int64)]), np.concatenate([*scores, np.empty(0, np.int64)])


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``floor(scale * x)`` of every component; vectors with null or non-finite components are left out."""
    value = lambda x: x.cast("double")
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("raw"))
            .filter(F.col("id").isNotNull() & F.col("raw").isNotNull())
            .withColumnRenamed("raw", vector_col).filter(usable)
            .select("id", F.transform(vector_col, lambda x: F.floor(value(x) * scale)).alias("v"))
            .withColumn("dims", F.size("v")))


def top_inner_products(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other vector.

    ``is_query`` is a condition on column ``id``.  Components are turned into
    ``floor(scale * x)`` first.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query has fewer
    rows where there are fewer other vectors.  Rows with a null id, a null
    vector, or null or non-finite components take no part; vectors of different
    lengths never meet; rows that repeat an id are compared once for each
    vector but not with their own id.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = materialize(integer_vectors(vectors, id_col, vector_col, scale), spark)
    queries = points.filter(is_query)
    n_points, n_queries = points.count(), queries.count()
    shards = max(1, -(-n_points // SHARD_ROWS))
    blocks = max(1, -(-n_queries // QUERY_BLOCK))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    schema = "query_id long, vec_id long, score long"
    everywhere = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        matrix = lambda table: table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        if not len(asked) or not len(there):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        ids, query_ids = there["id"].to_numpy(), asked["id"].to_numpy()
        q, p, score = search_shard(matrix(there), ids, matrix(asked), query_ids, asked["least"].to_numpy(), k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[p], "score": score})

    def searched(asked: DataFrame, there: DataFrame) -> DataFrame:
        keys = ["dims", "shard", "block"]
        there = there.toDF(*there.columns)  # fresh column ids: both sides stem from one table
        return asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(search, schema)

    home = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    first = materialize(searched(
        queries.withColumn("shard", home).withColumn("least", F.lit(float("-inf"))),
        everywhere(points, "block", blocks).filter(F.col("shard") == home)), spark)
    reached = (first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
               .filter(F.col("n") == k).select(F.col("query_id").alias("id"), F.col("kth").cast("double").alias("least")))
    rest = searched(
        everywhere(queries.join(reached, "id", "left").fillna(float("-inf"), ["least"]), "shard", shards).filter(F.col("shard") != home),
        everywhere(points, "block", blocks).filter(F.col("shard") != home))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
