"""Ranking and top-k with ties kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: Sequence[str], measure: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose rank by ``measure`` (descending) within ``group`` is at most ``n``.

    Equal measures share a rank and the next rank skips (1, 2, 2, 4), so a
    group can keep more than ``n`` rows. The rank filter plans a
    ``WindowGroupLimit`` below the shuffle, so each task keeps only its local
    top rows per group before the exchange.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def global_top_n(df: DataFrame, measure: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` with rank at most ``n`` over the whole table, ties kept.

    rank = 1 + number of rows with a strictly larger measure. No step moves
    the table into one partition: the n-th largest value comes from a
    distributed top-n (a scalar subquery), and ranks come from a histogram of measure values
    (one row per distinct value among the kept rows).
    """
    cutoff = df.select(measure).orderBy(F.col(measure).desc()).limit(n).agg(F.min(measure)).scalar()
    kept = df.where(F.col(measure) >= cutoff)
    histogram = kept.groupBy(measure).agg(F.count("*").alias("_n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        measure, (1 + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(ranks), measure)
