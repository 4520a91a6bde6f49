"""Uniform random shuffle of a table into shards of exact sizes.

The shuffle of Sanders (1998), "Random permutations on distributed, external
and hierarchical memory": a matrix says how many rows each block sends to each
shard, drawn from the distribution that a uniform permutation would give it.
Blocks permute their rows and cut them by that matrix, and shards permute what
they receive. Only counts are ever looked at as a whole, never rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from blotter.llm.common import read_documents, running_total, stage

SHARDS = 8
SEED = 20_240_817


def _drawn(good: Column, total: Column, draws: Column, uniform: Column) -> Column:
    """A hypergeometric count: how many of ``draws`` rows out of ``total`` are among its ``good`` ones.

    Inverts the distribution function, with weights relative to the most
    likely count. What lies over 12 standard deviations from it weighs less
    than a double can tell.
    """
    good, total, draws = (c.cast("double") for c in (good, total, draws))
    low, high = F.greatest(F.lit(0.0), draws + good - total), F.least(good, draws)
    mode = F.least(high, F.greatest(low, F.floor((draws + 1) * (good + 1) / (total + 2)).cast("double")))
    share = good / F.greatest(total, F.lit(1.0))
    reach = F.ceil(12 * F.sqrt(draws * share * (1 - share)) + 12).cast("double")
    facts = F.struct(good.alias("good"), total.alias("total"), draws.alias("draws"), mode.alias("mode"),
                     F.least(high - mode, reach).alias("up"), F.least(mode - low, reach).alias("down"), uniform.alias("u"))

    def from_facts(f: Column) -> Column:
        def ratio(x: Column) -> Column:
            """Weight of x + 1 over the weight of x."""
            return (f.good - x) * (f.draws - x) / ((x + 1) * (f.total - f.good - f.draws + x + 1))

        def walk(target: Column) -> Column:
            """From the mode up, then from the mode down, until the weights reach ``target``."""
            def step(at: Column, t: Column) -> Column:
                rising = t <= f.up
                x = F.when(rising, f.mode + t).otherwise(f.mode - (t - f.up))
                before = F.when(t == f.up + 1, F.lit(1.0)).otherwise(at.weight)
                weight = F.when(t == 0, F.lit(1.0)).when(rising, before * ratio(x - 1)).otherwise(before / ratio(x))
                return F.when(at["sum"] > target, at).otherwise(
                    F.struct(x.alias("x"), weight.alias("weight"), (at["sum"] + weight).alias("sum")))

            start = F.struct(f.mode.alias("x"), F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
            return F.aggregate(F.sequence(F.lit(0), (f.up + f.down).cast("int")), start, step)

        # Bound by a lambda, so that the sum of all weights is found once and not at every step.
        return F.transform(F.array(f.u * walk(F.lit(math.inf))["sum"]), lambda target: walk(target).x.cast("long"))[0]

    return F.transform(F.array(facts), from_facts)[0]


def communication_matrix(blocks: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """(block, sends): how many rows each block sends to each shard, as an array by shard.

    ``blocks`` has (block, n). Shard sizes differ by one row at most. The
    counts are drawn down a binary tree over the blocks: each node divides what
    it sends to every shard between its two halves. So a level draws in
    parallel, and the plan has one step for each doubling of the blocks.
    """
    n_blocks = blocks.count()
    whole = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("blocks"), F.sum("n").alias("rows"))
    base, more = F.floor(F.col("rows") / shards), F.col("rows") % shards
    nodes = whole.where("rows > 0").select(
        "blocks", F.array(*[(base + F.when(more > i, 1).otherwise(0)).cast("long") for i in range(shards)]).alias("sends"))
    for level in range(math.ceil(math.log2(max(n_blocks, 1)))):
        half = F.ceil(F.size("blocks") / 2).cast("int")
        split = nodes.select("sends", F.slice("blocks", F.lit(1), half).alias("left"),
                             F.slice("blocks", half + 1, F.size("blocks")).alias("right"))
        rows_left = F.aggregate("left", F.lit(0).cast("long"), lambda a, b: a + b.n)
        rows_all = F.aggregate("sends", F.lit(0).cast("long"), lambda a, b: a + b)

        def draw(at: Column, shard: Column) -> Column:
            sends = F.col("sends")[shard]
            key = F.xxhash64(F.lit(seed), F.lit(level), F.col("left")[0].block, shard)
            uniform = F.shiftrightunsigned(key, 11).cast("double") / float(1 << 53)
            taken = F.when(F.size("right") == 0, sends).otherwise(_drawn(sends, at.rest, at.want, uniform))
            return F.struct(F.concat(at.taken, F.array(taken)).alias("taken"), (at.want - taken).alias("want"),
                            (at.rest - sends).alias("rest"))

        start = F.struct(F.array().cast("array<long>").alias("taken"), rows_left.alias("want"), rows_all.alias("rest"))
        drawn = split.withColumn("taken", F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, draw).taken)
        halves = F.array(
            F.struct(F.col("left").alias("blocks"), F.col("taken").alias("sends")),
            F.struct(F.col("right").alias("blocks"), F.zip_with("sends", "taken", lambda a, b: a - b).alias("sends")))
        nodes = stage(drawn.select(F.inline(halves)).where(F.size("blocks") > 0), "sharding-counts")
    return nodes.select(F.col("blocks")[0].block.alias("block"), "sends")


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    Every assignment of rows to places is equally likely, whatever the rows
    hold, so NULLs and repeated rows need no care. Shard sizes differ by one
    row at most; with fewer rows than shards some stay empty. Columns of
    ``rows`` that are named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = stage(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.spark_partition_id().alias("block"),
        F.rand(seed).alias("first"), F.rand(seed + 1).alias("second")), "sharding-rows")
    matrix = communication_matrix(placed.groupBy("block").agg(F.count("*").alias("n")), shards, seed)
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy("first")))
    sent = ranked.join(matrix, "block").withColumn("shard", _shard_of("rank", shards))
    return running_total(sent.select("row", "second", "shard"), ["shard"], "second", F.lit(1).cast("long"), "slot").select(
        "row.*", "shard", "slot")


def _shard_of(rank: str, shards: int) -> Column:
    """The shard whose share of the block holds this rank."""
    shard, upto = F.lit(0), F.lit(0).cast("long")
    for i in range(shards - 1):
        upto = upto + F.col("sends")[i]
        shard = shard + F.when(F.col(rank) > upto, 1).otherwise(0)
    return shard.cast("int")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
