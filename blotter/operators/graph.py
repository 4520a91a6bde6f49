"""Connected components of an undirected graph, as DataFrame rounds.

The alternating large-star / small-star rounds of Kiveris et al. (2014),
"Connected Components in MapReduce and Beyond": each round is a few grouped
aggregations and joins over the edge list, the edge list never grows, and the
number of rounds is O(log^2 n). When no round changes the edges, every
component is a star around its smallest node.

Each round's edges are checkpointed to the session's shared checkpoint
folder, which cuts the lineage (a lost executor recomputes at most one round)
and keeps the plans of later rounds small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import ensure_checkpointing


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(
        F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(moved)


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = low.select(F.col("u"), F.col("m").alias("v"))
    return _canonical(neighbours.unionByName(selves))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sum: two rounds with the same ones have the same edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): every node of ``edges``, labelled with the smallest node of its component.

    Self-loops and repeated edges are allowed; a node that only links to
    itself forms its own component.
    """
    ensure_checkpointing(edges.sparkSession)
    links = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node"))).distinct()
    current = _canonical(links).checkpoint()
    before, now = None, _fingerprint(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _fingerprint(current)
    both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
    labels = both.groupBy(F.col("u").alias("node")).agg(F.least(F.col("node"), F.min("v")).alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
