"""The station join of the division summary under every strategy, and on reports stored in buckets by area.

Reports in buckets are shuffled once, when they are written. Later joins on the
area read each bucket where it lies and only bring the stations to it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, has_position, is_firearm
from blotter.functions.geodesic import with_geodesic_km
from blotter.operators.joins import STRATEGIES, join_lookup
from blotter.plans.stations import division_distance_summary, summarise_by_division
from blotter.session import unique_name, work_dir
from blotter.sources.tables import read_reports, read_stations

JOIN = re.compile(r"\b(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin|BroadcastNestedLoopJoin|CartesianProduct)\b")
SHUFFLE = re.compile(r"Exchange hashpartitioning\((?:_area|prec)#")


def bucket_reports(spark: SparkSession, tables_dir: str, table: str, path: str, buckets: int | None = None) -> None:
    """Save all located reports as ``table`` of the session's catalog, in buckets by area number, with its files in ``path``.

    There are as many buckets as the session has shuffle partitions unless
    ``buckets`` says otherwise; with fewer, Spark may shuffle again. An area is one bucket, so a very large one is
    better joined by a strategy that splits it.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = read_reports(spark, tables_dir, ["dr_no", "date_occ", "weapon_used_cd", "area", "lat", "lon"]).where(has_position())
    keyed = rows.withColumn("prec", area_number("area")).repartition(buckets, "prec")
    keyed.write.bucketBy(buckets, "prec").sortBy("prec").option("path", path).saveAsTable(table)


def division_distance_from_buckets(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The division summary from bucketed reports. Without ``table``, they are saved first, under the shared checkpoint folder."""
    if table is None:
        table = f"reports_{unique_name()}"
        bucket_reports(spark, tables_dir, table, work_dir(spark, "bucketed-reports"))
    firearms = spark.table(table).where(is_firearm("weapon_used_cd")).select("prec", "lat", "lon")
    stations = read_stations(spark, tables_dir).select("prec", "division", "x", "y")
    distances = with_geodesic_km(join_lookup(firearms, stations, "prec", strategy="merge"), "lat", "lon", "y", "x")
    return summarise_by_division(distances).orderBy(F.desc("incidents_total"), "division")


def planned_join(df: DataFrame) -> tuple[str, int]:
    """The join operator in the physical plan of ``df``, and how many of its sides are shuffled."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return ", ".join(dict.fromkeys(JOIN.findall(plan))), len(SHUFFLE.findall(plan))


def division_distance_by_strategy_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(strategy, join_operator, shuffled_sides): how Spark plans the station join under each strategy, and on bucketed reports."""
    jobs = {s: division_distance_summary(spark, tables_dir, s) for s in STRATEGIES} | {"buckets": division_distance_from_buckets(spark, tables_dir)}
    rows = [(name, *planned_join(df)) for name, df in jobs.items()]
    return spark.createDataFrame(rows, "strategy string, join_operator string, shuffled_sides int")
