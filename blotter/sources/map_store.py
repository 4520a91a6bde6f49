"""Rows stored by position, so that a small map window is read from a small part of the files.

Rows are sorted along a Z-order curve of latitude and longitude. What lies close together on the map is then
close together in the files, the smallest and largest coordinates in a Parquet row
group are near each other, and Spark skips the groups that a window doesn't touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps that move the bits of a number apart, one free place after each: how far to shift, and what to keep.
SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))
#: Parts that half a turn is cut into; one is about 10 cm long.
STEPS = 2**27


def _spread(x: Column) -> Column:
    for shift, mask in SPREAD:
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def z_order(lat: Column, lon: Column) -> Column:
    """Place of a position, in degrees, on the curve."""
    rows, columns = F.floor((lat + 90) / 180 * STEPS), F.floor((lon + 180) / 180 * STEPS)
    return F.shiftleft(_spread(rows), 1).bitwiseOR(_spread(columns))


def store_by_position(rows: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Writes ``rows`` (with lat, lon and dr_no) to ``path`` in Z-order, in about ``files`` files (by default the session's shuffle partitions).

    Report numbers cut an address with very many reports into several files.
    """
    keyed, keys = rows.withColumn("_z", z_order(F.col("lat"), F.col("lon"))), ["_z", "dr_no"]
    ranged = keyed.repartitionByRange(files, *keys) if files else keyed.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).drop("_z").write.mode(mode).parquet(path)


def read_window(spark: SparkSession, path: str, south: float, west: float, north: float, east: float) -> DataFrame:
    """Stored rows inside a map window, edges included. The bounds reach the Parquet scan as filters."""
    return spark.read.parquet(path).where(F.col("lat").between(south, north) & F.col("lon").between(west, east))
