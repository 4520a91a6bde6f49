"""Text archives read with the true number of every line, however many splits a file is read in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import staged

PART_FILE = "/part-([0-9]+)[^/]*$"


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, line): each line of text files with its place in its file, counted from 1.

    A folder of part files, as Spark writes one, is one file, its parts in the order of their numbers.

    Spark reads a long file in splits that know nothing of each other. So lines
    are staged with their split and their place in it, the lines of each split
    are counted, and a split's first number follows from the counts of those
    before it. Only these counts, one row for each split, are sorted.
    """
    path = F.col("_metadata.file_path")
    part = F.coalesce(F.regexp_extract(path, PART_FILE, 1).try_cast("long"), F.lit(0))
    places = staged(spark.read.text(paths).select(
        F.regexp_replace(path, PART_FILE, "").alias("file_name"),
        F.struct(part.alias("part"), path.alias("path"), F.col("_metadata.file_block_start").alias("start")).alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "archive-lines")
    splits = places.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    return places.join(F.broadcast(starts), ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
