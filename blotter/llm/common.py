"""Helpers the corpus jobs share: reading documents, staging tables, choosing rows, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import work_dir
from blotter.sources.tables import read_table

#: What separates words: space and the ASCII control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
#: Rows handed to a Python worker at once, so that a batch of long texts fits in its memory.
BATCH_ROWS = 512


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", list(columns))


def bound_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Let this session hand Python workers at most ``rows`` rows at once.

    Spark bounds Arrow batches by rows, not bytes, and its default of 10,000
    rows of long documents is more than a worker should hold.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read again.

    Later uses read the table instead of repeating the work, and a lost
    executor costs no more than reading it again.
    """
    path = f"{work_dir(df.sparkSession, job)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, kept: DataFrame, key: Column, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id and ``key`` are in ``kept`` (columns id and key), each such pair once.

    ``key`` tells rows apart that share an id. Columns stay as they are.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(id_col).alias("id"), key.alias("key"))
    wanted = kept.toDF("kept_id", "kept_key")
    found = rows.join(wanted, F.col("id").eqNullSafe(F.col("kept_id")) & F.col("key").eqNullSafe(F.col("kept_key")), "left_semi")
    return found.dropDuplicates(["id", "key"]).select("row.*")


def running_total(df: DataFrame, group: list[str], order: str, value: Column, name: str,
                  slices: int = 1024) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` names a column of uniform random numbers in [0, 1). Each group is cut into ``slices``
    ranges of it, so no task holds a whole group: a range is summed by itself
    and starts at the total of the ranges before it.
    """
    cut = (F.col(order) * slices).cast("int")
    rows = df.withColumn("_slice", cut).withColumn("_value", value)
    totals = rows.groupBy(*group, "_slice").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("_slice").alias("_s"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn(name, F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = F.col("_slice") == F.col("_s")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = summed.join(starts, same).withColumn(name, F.col(name) + F.col("_start"))
    return joined.select(*df.columns, name)
