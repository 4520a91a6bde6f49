"""Tables that readers only ever see whole.

A published table is a folder of numbered versions, each written by Spark on its own. A version counts once
an empty marker file stands beside its data, and creating that file is one
step on every store. Readers take the highest version that has a marker. So a write that fails, or
is still going on, changes nothing for them, and a reader that has begun keeps its
files. Versions are never deleted here; drop old ones once nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and its path class, so that any store that Spark reads will do."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    return path_of(path).getFileSystem(spark._jsc.hadoopConfiguration()), path_of


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, path_of = _file_system(spark, path)
    return fs.exists(path_of(path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, path_of = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(path_of(path)) if f.isDirectory()]


def versions(spark: SparkSession, table: str, published: bool = True) -> list[int]:
    """Numbers of the table's versions in order, with ``published`` only of those that readers may see."""
    fs, path_of = _file_system(spark, table)
    found = fs.globStatus(path_of(f"{table}/version=*" + (f"/{MARKER}" if published else ""))) or []
    folders = (f.getPath().getParent() if published else f.getPath() for f in found)
    return sorted(int(f.getName().split("=")[1]) for f in folders)


def publish(df: DataFrame, table: str) -> int:
    """Writes ``df`` as a new version of ``table`` and makes it the current one. Returns its number.

    Of two writers that start at the same time, one fails, as its number is taken.
    """
    spark = df.sparkSession
    version = max(versions(spark, table, published=False), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{table}/version={version}")
    fs, path_of = _file_system(spark, table)
    fs.create(path_of(f"{table}/version={version}/{MARKER}"), False).close()
    return version


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The current version of ``table``."""
    known = versions(spark, table)
    if not known:
        raise FileNotFoundError(f"{table} has no published version")
    return spark.read.parquet(f"{table}/version={known[-1]}")
