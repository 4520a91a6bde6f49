"""Parts of the day: when incidents happen, by premises, area and year.

The part of day comes from the HHMM occurrence time (morning [500, 1200),
afternoon [1200, 1700), evening [1700, 2100), anything else night). Values are
not validated as clock times, so 1175 is morning and 2400 is night.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import day_part
from blotter.functions.dates import report_date
from blotter.plans import duckdb_sql as q
from blotter.sources.tables import read_reports

ROADWAY_PREMISES = 101
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def daypart_counts(rows: DataFrame, premises: int = ROADWAY_PREMISES) -> DataFrame:
    """Counts per part of day of rows at one premises code, busiest first.

    ``rows`` carries integer ``premis_cd`` and ``time_occ`` columns; both the
    typed tables and parsed feed lines feed this step.
    """
    return (
        rows.where(F.col("premis_cd") == premises)
        .groupBy(day_part("time_occ").alias("day_part"))
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), "day_part")
    )


def incidents_by_daypart(spark: SparkSession, tables_dir: str, premises: int = ROADWAY_PREMISES) -> DataFrame:
    """How premises-101 incidents of both exports spread over the parts of the day."""
    return daypart_counts(read_reports(spark, tables_dir, ["premis_cd", "time_occ"]), premises)


INCIDENTS_BY_DAYPART_SQL = f"""
SELECT {q.day_part('time_occ')} AS day_part, count(*) AS count
FROM {q.INCIDENTS} WHERE premis_cd = 101 GROUP BY 1 ORDER BY 2 DESC, 1
"""


def bucket_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row labelled with its part of day."""
    df = read_reports(spark, tables_dir, ["dr_no", "time_occ"], with_source=True)
    return df.select("source", "dr_no", "time_occ", day_part("time_occ").alias("day_part"))


BUCKET_TIME_OF_DAY_SQL = f"""
SELECT source, dr_no, time_occ, {q.day_part('time_occ')} AS day_part FROM {q.INCIDENTS}
"""


def daypart_by_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per premises code (NULL its own group) and part of day."""
    df = read_reports(spark, tables_dir, ["premis_cd", "time_occ"])
    return df.groupBy("premis_cd", day_part("time_occ").alias("day_part")).agg(F.count("*").alias("incidents"))


DAYPART_BY_PREMISES_SQL = f"""
SELECT premis_cd, {q.day_part('time_occ')} AS day_part, count(*) AS incidents FROM {q.INCIDENTS} GROUP BY 1, 2
"""


def daypart_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per area (as an integer) and part of day, with the share of the area's total."""
    df = read_reports(spark, tables_dir, ["area", "time_occ"])
    counts = df.groupBy(F.col("area").try_cast("int").alias("area"), day_part("time_occ").alias("day_part")).agg(
        F.count("*").alias("incidents")
    )
    total = F.sum("incidents").over(Window.partitionBy("area"))
    return counts.withColumn("share", F.col("incidents") / total)


DAYPART_BY_AREA_SQL = f"""
WITH c AS (SELECT {q.area_number('area')} AS area, {q.day_part('time_occ')} AS day_part, count(*) AS incidents
           FROM {q.INCIDENTS} GROUP BY 1, 2)
SELECT area, day_part, incidents, incidents / sum(incidents) OVER (PARTITION BY area) AS share FROM c
"""


def daypart_by_year(spark: SparkSession, tables_dir: str, premises: int = ROADWAY_PREMISES) -> DataFrame:
    """Premises-101 incidents per occurrence year and part of day (dated rows only)."""
    df = read_reports(spark, tables_dir, ["premis_cd", "time_occ", "date_occ"]).where(F.col("premis_cd") == premises)
    df = df.select(F.year(report_date("date_occ")).alias("year"), day_part("time_occ").alias("day_part"))
    return df.where(F.col("year").isNotNull()).groupBy("year", "day_part").agg(F.count("*").alias("incidents"))


DAYPART_BY_YEAR_SQL = f"""
WITH d AS (SELECT CAST(year({q.report_date('date_occ')}) AS INTEGER) AS year, {q.day_part('time_occ')} AS day_part
           FROM {q.INCIDENTS} WHERE premis_cd = 101)
SELECT year, day_part, count(*) AS incidents FROM d WHERE year IS NOT NULL GROUP BY 1, 2
"""


def sampled_daypart_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Day-part counts per area estimated from a Bernoulli sample of the rows.

    Each row is kept independently with probability ``fraction`` (so every
    area is sampled at that rate); estimate = sampled count / fraction. The
    sample is taken at the scan, before any shuffle, so only a tenth of the
    rows reach the aggregation.
    """
    df = read_reports(spark, tables_dir, ["area", "time_occ"]).sample(withReplacement=False, fraction=fraction,
                                                                       seed=seed)
    return df.groupBy("area", day_part("time_occ").alias("day_part")).agg(
        F.round(F.count("*") / F.lit(fraction)).cast("long").alias("estimate")
    )
