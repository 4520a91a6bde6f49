"""CSV files of unknown column types: what fits all values of a column in each file, and in all files together.

Types are, in order, int, long, double and string. A value has the first that it
fits, a column in a file the last of its values, and the merged column the last of
its files. Integers are digits with an optional sign, doubles may have a point and
an exponent, and everything else is text, dates included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.csv_exports import CSV_READ_OPTIONS
from blotter.sources.tables import staged

TYPES = ("int", "long", "double", "string")
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BAD_RECORD = "_bad_record"


@dataclass(frozen=True)
class Records:
    """Data records of several files as text columns c1, c2, ..., with their ``file``, and the names in the first file's header."""

    rows: DataFrame
    names: list[str]

    @property
    def columns(self) -> list[str]:
        return [f"c{k}" for k in range(1, len(self.names) + 1)]


def read_records(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> Records:
    """The data records of headed CSV files, columns matched by position.

    A folder of part files, as Spark writes one, is one file. Its first record is the header, wherever that comes again.
    Blank records and those with more or fewer fields than the header are
    left out. With ``multi_line``, quoted fields may hold line breaks, and each file is read in one task.
    """
    options = {**CSV_READ_OPTIONS, "header": "false", "multiLine": str(multi_line).lower()}
    plain = spark.read.options(**options)
    paths = [paths] if isinstance(paths, str) else paths
    names = [str(v or "") for v in plain.csv(paths[0]).first()]
    columns = [f"c{k}" for k in range(1, len(names) + 1)]
    schema = ", ".join([*(f"{c} string" for c in columns), f"{BAD_RECORD} string"])
    path = F.col("_metadata.file_path")
    read = plain.option("columnNameOfCorruptRecord", BAD_RECORD).schema(schema).csv(paths).select(
        F.regexp_replace(path, "/part-[^/]*$", "").alias("file"), path.alias("part"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.struct(*columns).alias("record"), BAD_RECORD)
    rows = staged(read, "csv-records")
    # Part files repeat the header, so any part's first record will do.
    first = rows.where("split = 0").groupBy("file").agg(F.min_by("record", F.struct("part", "place")).alias("header"))
    # One row for each file goes to all tasks: records dealt out by file would put a large file into one task.
    data = rows.where(F.col(BAD_RECORD).isNull()).join(F.broadcast(first), "file").where(~F.col("record").eqNullSafe(F.col("header")))
    return Records(data.select("file", "record.*"), names)


def type_rank(value: Column) -> Column:
    """Place in ``TYPES`` of the first type that a text fits; NULL for an empty one."""
    whole = value.rlike(INTEGER)
    return (F.when(F.coalesce(value, F.lit("")) == "", F.lit(None)).when(whole & value.try_cast("int").isNotNull(), 0)
            .when(whole & value.try_cast("long").isNotNull(), 1).when(value.rlike(DECIMAL), 2).otherwise(3))


def infer_types(records: Records) -> DataFrame:
    """(position, column_name, type, number_files, text_files): the merged type of each column, and in how many files it is a number or text.

    One aggregation finds the types of all columns in every file. A column that is empty everywhere is text.
    """
    of_file = records.rows.groupBy("file").agg(*[F.max(type_rank(F.col(c))).alias(c) for c in records.columns])
    long = of_file.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("position"), F.lit(name).alias("column_name"), F.col(c).alias("rank"))
        for k, (c, name) in enumerate(zip(records.columns, records.names), 1)])).alias("t")).select("t.*")
    name_of = F.element_at(F.array(*map(F.lit, TYPES)), F.coalesce(F.max("rank"), F.lit(len(TYPES) - 1)) + 1)
    return long.groupBy("position", "column_name").agg(
        name_of.alias("type"), F.count_if(F.col("rank") < 3).alias("number_files"), F.count_if(F.col("rank") == 3).alias("text_files"))
