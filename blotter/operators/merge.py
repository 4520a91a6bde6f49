"""Keyed merges: upserting one report table into another.

Rows sharing a report number inside one export are identical copies, so a
copy collapses with ``dropDuplicates`` on the key - an aggregation with a
map-side partial step, so a key repeated millions of times is reduced in each
task before anything is shuffled. The upsert itself is a left-anti join plus a
union: both sides are already hash-partitioned by the key after the
deduplication, so the anti join adds no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(base: DataFrame, updates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key of ``base`` ∪ ``updates``: the update where present, else the base row.

    Both inputs must have one row per key (or identical copies, which collapse).
    """
    keys = [key] if isinstance(key, str) else list(key)
    updates = updates.dropDuplicates(keys)
    kept = base.dropDuplicates(keys).join(updates.select(*keys), keys, "left_anti")
    return updates.unionByName(kept)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row largest in ``order`` (compared left to right).

    A max over a struct keeps this a plain aggregation with a partial step,
    instead of a window that would sort every row of a key in one task.
    """
    others = [c for c in df.columns if c != key]
    rest = [c for c in others if c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_row")
    return df.groupBy(key).agg(packed).select(key, *[F.col("_row")[c].alias(c) for c in others])
