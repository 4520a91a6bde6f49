"""Mixes sources to target weights: a token budget flows down a tree of domains, languages and sources.

Every node divides its budget among its children by their weights. A child
that has less than its share gives the rest to its siblings; only when all of
them are used up does it reach the siblings of their parent. Each source then
fills its budget from its documents in seeded random order, pass after pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import read_documents, running_total, stage

LEVELS = ("domain", "lang", "source")
#: Shares of the mixture by level and value. Values that aren't listed weigh 1 each, so sources count alike.
WEIGHTS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}
#: Budget as a share of all tokens, and how often a document may be used.
TOKEN_SHARE = 0.5
PASSES = 2
SEED = 7
#: Characters from which a document belongs to the domain of long texts.
LONG_TEXT = 2_000


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    listed = weights.get(level, {})
    weight = F.lit(1.0)
    for value, share in listed.items():
        weight = F.when(F.col(level) == value, F.lit(float(share))).otherwise(weight)
    return weight


def divide(nodes: DataFrame, parent: list[str], budget: str, capacity: str, weight: Column, name: str) -> DataFrame:
    """Adds ``name``: each node's part of its parent's ``budget``, by weight and within ``capacity``.

    Children that run out first come first: a child is used up if, at the
    level where it runs out, its siblings still leave some of the budget.
    """
    rows = nodes.withColumn("_w", weight).withColumn("_r", F.when(F.col("_w") > 0, F.col(capacity) / F.col("_w")).otherwise(float("inf")))
    order = Window.partitionBy(*parent).orderBy("_r", *[c for c in LEVELS if c in nodes.columns])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*parent)
    rows = rows.withColumn("_left", F.col(budget) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))).withColumn(
        "_onward", F.sum("_w").over(onward))
    rows = rows.withColumn("_full", (F.col("_w") > 0) & (F.col("_r") * F.col("_onward") <= F.col("_left")))
    given = F.sum(F.when(F.col("_full"), F.col(capacity)).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(whole)
    rows = rows.withColumn("_given", given).withColumn("_open", open_weight)
    part = F.when(F.col("_full"), F.col(capacity)).when(
        F.col("_open") > 0, F.col("_w") * (F.col(budget) - F.col("_given")) / F.col("_open")).otherwise(0.0)
    return rows.withColumn(name, part).drop("_w", "_r", "_left", "_onward", "_full", "_given", "_open")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], token_share: float,
                 passes: int) -> DataFrame:
    """``leaves`` (levels, tokens) with ``budget``: the tokens that each leaf gives to the mixture."""
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(passes)).withColumn("b0", total * float(token_share))
    for depth, level in enumerate(levels):
        path = levels[:depth + 1]
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("_capacity"), F.first(f"b{depth}").alias("_budget"))
        parts = divide(children, path[:-1], "_budget", "_capacity", _weight(level, weights), f"b{depth + 1}")
        renamed = parts.select(*[F.col(c).alias(f"_{c}") for c in path], f"b{depth + 1}")
        same = F.lit(True)
        for c in path:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        nodes = nodes.join(renamed, same).drop(*[f"_{c}" for c in path])
    return nodes.select(*levels, F.col("tokens").alias("leaf_tokens"), F.col(f"b{len(levels)}").alias("budget"))


def mix(rows: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]] = WEIGHTS, token_share: float = TOKEN_SHARE,
        passes: int = PASSES, seed: int = SEED) -> DataFrame:
    """``rows`` of the mixture with ``pass`` (from 1) and ``position`` (tokens of its leaf and pass before it).

    ``rows`` has doc_id, tokens and the columns ``levels``, the root's children
    first. NULL is a value of a level like any other. A document is in if it
    starts within its leaf's budget, so a leaf goes over it by less than one
    document. If all leaves together have less than the budget in ``passes``
    passes, everything is used that often. Documents without tokens cost
    nothing and are in where they start within the budget.
    """
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens"))
    budgets = leaf_budgets(leaves, levels, weights, token_share, passes)
    renamed = budgets.select(*[F.col(c).alias(f"_{c}") for c in levels], "leaf_tokens", "budget")
    same = F.lit(True)
    for c in levels:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    needed = F.least(F.lit(passes), F.ceil(F.col("budget") / F.greatest(F.col("leaf_tokens"), F.lit(1.0)) - 1e-9)).cast("int")
    drawn = rows.join(renamed, same).drop(*[f"_{c}" for c in levels]).where(needed > 0).withColumn(
        "pass", F.explode(F.sequence(F.lit(1), needed)))
    key = F.xxhash64(F.lit(seed), F.col("pass"), F.col("doc_id"))
    ordered = drawn.withColumn("_order", F.shiftrightunsigned(key, 11).cast("double") / float(1 << 53))
    placed = running_total(ordered, [*levels, "pass"], "_order", F.col("tokens"), "position")
    return placed.where((F.col("pass") - 1) * F.col("leaf_tokens") + F.col("position") < F.col("budget")).drop("_order", "leaf_tokens")


def _sized(docs: DataFrame, *others: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        *others, "doc_id", F.when(F.length(text) >= LONG_TEXT, "long").otherwise("short").alias("domain"), "lang", "source",
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"))


def mix_documents(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, token_share: float = TOKEN_SHARE,
                  seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` in a mixture that uses each row once at most. All columns stay.

    Rows are staged under numbers of their own, as ids may be missing or
    repeat. Their random order comes from id and text together, so that such
    rows are spread like any others.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), whole), "mixing-rows")
    named = rows.select("row", F.xxhash64("doc.doc_id", "doc.text").alias("doc_id"), "doc.text", "doc.lang", "doc.source")
    chosen = mix(stage(_sized(named, "row"), "mixing"), list(LEVELS), weights, token_share, 1, seed)
    return rows.join(chosen.select("row"), "row", "left_semi").select("doc.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a mixture of half of all words, weighted by text length, language and source."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang", "source")
    return mix(stage(_sized(docs), "mixing"), list(LEVELS))
