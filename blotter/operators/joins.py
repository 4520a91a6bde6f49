"""Joining report rows to lookup tables, with a choice of strategy.

Strategies:

- ``auto``: no hint, the default. Spark broadcasts a side whose size in bytes is
  under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution can
  still switch a sort-merge join to a broadcast join once the real size is known.
- ``broadcast``: always broadcast the lookup side, for a caller who knows its
  size. No job uses it unless asked.
- ``merge`` / ``shuffle_hash``: both sides shuffled on the key (sort-merge or
  shuffled hash). Adaptive skew handling splits a hot key's partition.

Every strategy gives the same rows: ordinary inner-join multiplicity, so a key
with two lookup rows yields two output rows and a key with none yields none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash")


def join_lookup(fact: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner",
                strategy: str = "auto") -> DataFrame:
    """Join ``fact`` to ``lookup`` with the given strategy (see module docstring)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    return fact.join(lookup if strategy == "auto" else lookup.hint(strategy), on, how)
