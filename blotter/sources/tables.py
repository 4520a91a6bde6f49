"""Readers for the Parquet tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Readers select the columns a job needs right at the scan,
so Parquet reads only those column chunks, and Catalyst pushes later filters
into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import NEWER_SOURCE, OLDER_SOURCE, SOURCES
from blotter.session import work_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One table of the warehouse folder, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_reports(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] | None = None,
    with_source: bool = False,
    sources: Sequence[str] = (OLDER_SOURCE, NEWER_SOURCE),
) -> DataFrame:
    """All report rows of the two exports together, repeated rows kept.

    ``with_source`` adds a ``source`` column naming the export of each row
    ('2010_2019' or '2020_on'). The union is by name, so both exports may list
    their columns in any order.
    """
    parts = []
    for source in sources:
        part = read_table(spark, tables_dir, SOURCES[source], columns)
        if with_source:
            part = part.select(F.lit(source).alias("source"), *part.columns)
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "police_stations", ["fid", "prec", "division", "x", "y"])


def read_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocodes", ["lat", "lon", "zipcode"])


def read_zip_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zip_incomes", ["zip_code", "estimated_median_income"])


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crime_feed_lines", ["file_name", "line_no", "line", "loaded_at"])


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read again, for results that are used several times or must outlive their input."""
    path = f"{work_dir(df.sparkSession, job)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
