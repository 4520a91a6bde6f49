"""Rows stored by month, where a change rewrites only the months that it touches.

Each write puts the months it changes into a folder of its own. A small published
table names the folder of every month. Publishing its next version
switches all changed months at once: readers see the rows before the change or after it, files of
other months stay where they are, and a write that fails leaves no trace in what is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import report_date
from blotter.schemas import REPORT_SCHEMA
from blotter.session import unique_name
from blotter.sources.published import publish, read_published, subfolders, versions

#: A year and month; undated rows have neither.
Month = tuple[int | None, int | None]
MONTH_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
#: Files a month has on average, at most, before rows that stay are dealt out anew.
MOST_FILES = 16
STORED_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, *MONTH_SCHEMA.fields])


def with_month(reports: DataFrame) -> DataFrame:
    d = report_date("date_occ")
    return reports.withColumns({"year": F.year(d), "month": F.month(d)})


def month_folders(spark: SparkSession, store: str) -> dict[Month, str]:
    """Where each month's rows lie; one entry for each month that has any."""
    if not versions(spark, f"{store}/months"):
        return {}
    return {(r.year, r.month): r.folder for r in read_published(spark, f"{store}/months").collect()}


def read_months(spark: SparkSession, store: str, months: set[Month] | None = None, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Stored rows with their year and month, of all months or only of ``months``; other months' files are not opened."""
    folders = [f"{store}/{f}" for m, f in month_folders(spark, store).items() if months is None or m in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def in_months(months: set[Month]) -> Column:
    """Whether a row's year and month are among ``months``."""
    dated = [y * 12 + m for y, m in months if y is not None]
    known = F.coalesce((F.col("year") * 12 + F.col("month")).isin(dated), F.lit(False))
    return known | F.col("year").isNull() if (None, None) in months else known


def _month_of(folder: str) -> Month:
    year, dash, month = folder.removeprefix("of=").partition("-")
    return (int(year), int(month)) if dash else (None, None)


def write_months(rows: DataFrame, store: str, months: set[Month] | None = None, order: str = "dr_no", once: bool = False,
                 kept: DataFrame | None = None) -> None:
    """Makes ``rows`` (with year and month) all that is stored of ``months``, or of all months.

    Rows are range-partitioned by month and ``order``, so a month with a third of
    them is written by many tasks and a small one is one file or two. With ``once``, copies, which are equal in
    both, are written once. ``kept`` are further rows, read from the store itself: they lie by month already
    and are written without a shuffle, unless their months have come to be in many files.
    """
    spark, run = rows.sparkSession, f"data/{unique_name()}"
    folder = F.when(F.col("year").isNull(), "undated").otherwise(F.format_string("%04d-%02d", "year", "month"))
    if kept is not None and len(kept.inputFiles()) > MOST_FILES * len(months or month_folders(spark, store)):
        rows, kept = rows.unionByName(kept), None
    ranged = rows.withColumn("of", folder).repartitionByRange("of", order)
    if once:
        ranged = ranged.dropDuplicates(["of", order])  # copies are in one partition now, so this shuffles nothing
    if kept is not None:
        ranged = ranged.unionByName(kept.withColumn("of", folder))
    ranged.write.partitionBy("of").parquet(f"{store}/{run}")
    new = {_month_of(name): f"{run}/{name}" for name in subfolders(spark, f"{store}/{run}") if name.startswith("of=")}
    kept = {} if months is None else {m: f for m, f in month_folders(spark, store).items() if m not in months}
    folders = [(*m, f) for m, f in (kept | new).items()]
    publish(spark.createDataFrame(folders, "year int, month int, folder string").coalesce(1), f"{store}/months")
