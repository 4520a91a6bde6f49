"""Exact search for the vectors with the highest inner products, by one KD-tree for each shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import stage
from blotter.sources.tables import read_table

NEIGHBOURS = 20
#: Every vector whose id is divisible by this is a query.
QUERY_STEP = 20
#: Components are stored as whole multiples of 1 / SCALE.
SCALE = 64
SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
LEAF_ROWS = 128
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Tree:
    """A KD-tree: each node halves its rows at the median of its widest dimension and knows their tight box."""

    def __init__(self, points: np.ndarray):
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        lows, highs = [], []
        waiting = [(np.arange(len(points)), None)]
        while waiting:
            rows, parent = waiting.pop()
            low, high = points[rows].min(axis=0), points[rows].max(axis=0)
            node = len(self.rows)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            self.children.append(None)
            lows.append(low)
            highs.append(high)
            if len(rows) <= LEAF_ROWS or (low == high).all():
                self.rows.append(rows)
                continue
            self.rows.append(rows[:0])
            half = len(rows) // 2
            split = rows[np.argpartition(points[rows, np.argmax(high - low)], half)]
            waiting += [(split[:half], node), (split[half:], node)]
        self.low, self.high = np.array(lows), np.array(highs)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that any point in each box can have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
           k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's best ``k`` points, without those that score under its floor.

    Nodes are visited in the order of their bounds, until the best one left is
    under the k-th score found so far.
    """
    tree, found = Tree(points), []
    for query_id, query, floor, bounds in zip(query_ids.tolist(), queries, floors.tolist(), tree.bounds(queries)):
        best: list[tuple[float, int]] = []  # (score, -id), the worst first
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= floor:
            node = heapq.heappop(nodes)[1]
            if tree.children[node]:
                for child in tree.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(nodes, (-bounds[child], child))
                continue
            rows = tree.rows[node]
            scores = points[rows] @ query
            good = np.flatnonzero(scores >= floor)
            for score, vec_id in zip(scores[good].tolist(), ids[rows[good]].tolist()):
                if vec_id == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -vec_id))
                elif (score, -vec_id) > best[0]:
                    heapq.heapreplace(best, (score, -vec_id))
            if len(best) == k:
                floor = max(floor, best[0][0])
        found += [(query_id, -minus_id, int(score)) for score, minus_id in best]
    return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1).astype(np.float64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each query, all if fewer.

    Both tables have (vec_id, v), each id once, and ``v`` an array of whole numbers; scores are exact below 2**53. Ties go to
    the smaller id. A vector isn't compared with itself, told by its id, nor
    with vectors of another length.

    Vectors are dealt into shards and queries into blocks of bounded size, and
    every block meets every shard. A first search in one shard gives each
    query a score that its k-th best can't be under, and the other shards
    start from it.
    """
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    points = vectors.select("vec_id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.size("v").alias("dims"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def searched(shard_points: DataFrame, shard_queries: DataFrame) -> DataFrame:
        def one(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if left.num_rows and right.num_rows:
                found = search(left["vec_id"].to_numpy(), _matrix(left["v"], left.num_rows), right["query_id"].to_numpy(),
                               _matrix(right["q"], right.num_rows), right["floor"].to_numpy(), k)
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, schema=FOUND)

        key = ["dims", "shard", "block"]
        return shard_points.groupBy(*key).cogroup(shard_queries.groupBy(*key)).applyInArrow(one, "query_id long, vec_id long, score long")

    first = stage(searched(points.where("shard = 0"), asked.select("*", F.lit(0).cast("long").alias("shard"), F.lit(float("-inf")).alias("floor"))),
                  "vector-search")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    rest = asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    if shards > 1:
        spread = rest.withColumn("shard", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(shards - 1).cast("long"))))
        first = first.unionByName(searched(points.where("shard > 0"), spread))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x), one row for each id.

    Vectors that are NULL or hold NULL, NaN or infinity are left out. Of rows that share an id, the one with the
    smallest vector counts, compared component by component.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(
        F.min(F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))).alias("v"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    vectors = stage(whole_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])), "vectors")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
