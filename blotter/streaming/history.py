"""A history of report versions, kept while report files stream in.

The history is its own memory: each micro-batch looks up the latest versions of the reports
that it brings, and only rows that differ from them are appended. Every batch
is written to a folder of its own, and a small published table names the folders. So
readers see a batch whole or not at all, and one that is tried again after a
restart is not appended twice. All of it is joins and windows over reports, and no state is
held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from blotter.session import unique_name
from blotter.sources.published import publish, read_published, versions
from blotter.sources.tables import staged
from blotter.streaming.reports import report_stream

VERSION_FIELDS = [T.StructField("version", T.IntegerType()), T.StructField("changed_columns", T.ArrayType(T.StringType()))]
HISTORY_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, *VERSION_FIELDS])
#: A report's number in a form that joins match even if it is NULL.
KEY = ["_number", "_unnumbered"]


def _keyed(reports: DataFrame) -> DataFrame:
    return reports.withColumns(dict(zip(KEY, [F.coalesce("dr_no", F.lit(0)), F.col("dr_no").isNull()])))


def latest_versions(history: DataFrame, reports: DataFrame) -> DataFrame:
    """(_number, _unnumbered, latest, last): the latest version in ``history`` of each report that is in ``reports``, and its number."""
    asked = staged(_keyed(reports.select("dr_no")).select(*KEY), "arrived-numbers")  # few numbers are then known to be few
    newest = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("version")))
    found = _keyed(history).join(asked, KEY, "left_semi").withColumn("_newest", newest).where("_newest = 1")
    return found.select(*KEY, F.struct(*REPORT_COLUMNS).alias("latest"), F.col("version").alias("last"))


def report_versions(reports: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The versions that ``reports`` add to ``history``, with the columns that differ from the version before.

    ``reports`` has the time at which each row ``arrived``, and different rows of one report
    are taken in that order. NULL equals NULL, and text is compared exactly. Equal rows add nothing.
    """
    rows = _keyed(reports.groupBy(*REPORT_COLUMNS).agg(F.min("arrived").alias("arrived")))
    if history is None:
        rows = rows.withColumns({"latest": F.lit(None).cast(REPORT_SCHEMA), "last": F.lit(0)})
    else:
        rows = rows.join(latest_versions(history, reports), KEY, "left")
    in_order = Window.partitionBy(*KEY).orderBy("arrived", *REPORT_COLUMNS)
    before = rows.withColumn("_before", F.coalesce(F.lag(F.struct(*REPORT_COLUMNS)).over(in_order), "latest"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in sorted(REPORT_COLUMNS)]
    compared = before.withColumn("changed_columns", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))))
    new = F.col("_before").isNull() | (F.size("changed_columns") > 0)
    numbered = compared.withColumns({"_new": new, "version": (F.coalesce("last", F.lit(0)) + F.count_if(new).over(in_order)).cast("int")})
    return numbered.where("_new").select(*REPORT_COLUMNS, "version", "changed_columns")


def _folders(spark: SparkSession, output: str) -> dict[int, str]:
    """The folder of each batch that has been appended."""
    table = f"{output}/batches"
    return {r.batch: r.folder for r in read_published(spark, table).collect()} if versions(spark, table) else {}


def append_versions(reports: DataFrame, batch: int, output: str) -> None:
    """Appends the new versions of micro-batch ``batch`` to the table ``output``, unless it has them."""
    spark, known = reports.sparkSession, _folders(reports.sparkSession, output)
    if batch in known:
        return
    folder = f"data/{unique_name()}"
    report_versions(reports, read_history(spark, output) if known else None).write.parquet(f"{output}/{folder}")
    publish(spark.createDataFrame([*known.items(), (batch, folder)], "batch long, folder string").coalesce(1), f"{output}/batches")


def run_report_history(spark: SparkSession, incoming: str, output: str, checkpoint: str) -> None:
    """Append the versions in newly arrived report files to the table ``output``, each exactly once."""
    arriving = report_stream(spark, incoming).select("*", F.unix_micros("_metadata.file_modification_time").alias("arrived"))
    query = (
        arriving.writeStream.foreachBatch(lambda reports, batch: append_versions(reports, batch, output))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_history(spark: SparkSession, output: str) -> DataFrame:
    folders = [f"{output}/{f}" for f in _folders(spark, output).values()]
    return spark.read.schema(HISTORY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], HISTORY_SCHEMA)
