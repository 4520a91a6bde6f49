"""Data-quality jobs: profiles, validation, deduplication and resent-report diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import valid_clock_hour
from blotter.functions.dates import report_date
from blotter.plans import duckdb_sql as q
from blotter.schemas import NEWER_SOURCE, OLDER_SOURCE, REPORT_COLUMNS, SOURCES
from blotter.session import work_dir
from blotter.sources.tables import read_reports


def _value_text(name: str, dtype: str) -> F.Column:
    """A column's value as text for distinct counting; doubles add 0.0 so -0.0 equals 0.0."""
    c = F.col(name)
    return (c + F.lit(0.0) if dtype == "double" else c).cast("string")


def profile_incident_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export and column: rows, NULLs and distinct non-NULL values.

    Both exports are unpivoted in one pass into narrow (source, column,
    value text) rows; the first aggregation collapses repeated values
    map-side, the second counts rows, NULLs and distinct values per column.
    """
    rows = read_reports(spark, tables_dir, REPORT_COLUMNS, with_source=True)
    types = dict(rows.dtypes)
    stacked = rows.select("source", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _value_text(c, types[c]).alias("v")) for c in REPORT_COLUMNS
    ])).alias("p")).select("source", "p.*")
    per_value = stacked.groupBy("source", "column_name", "v").agg(F.count("*").alias("n"))
    return per_value.groupBy("source", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
    )


PROFILE_INCIDENT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
    for source, table in SOURCES.items() for c in REPORT_COLUMNS
)


def validation_reason(occ: F.Column, rptd: F.Column) -> F.Column:
    """The first failing rule of a report row with these occurrence and filing days, or NULL when all pass."""
    return (
        F.when(occ.isNull(), "bad_date_occ")
        .when(rptd.isNull(), "bad_date_rptd")
        .when(valid_clock_hour("time_occ").isNull(), "bad_time")
        .when((F.col("lat") == 0) | (F.col("lon") == 0), "no_position")
        .when(occ > rptd, "occurred_after_filed")
    )


def validate_incidents(spark: SparkSession, tables_dir: str, clean: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Split every report row into a clean table and a quarantine table with the failing rule.

    Both tables are written as Parquet; the result is (source, dr_no, reason)
    for every input row, read back from the two tables.
    """
    rows = read_reports(spark, tables_dir, with_source=True)
    checked = rows.withColumn("reason", validation_reason(report_date("date_occ"), report_date("date_rptd")))
    clean = clean or work_dir(spark, "validated-clean")
    quarantine = quarantine or work_dir(spark, "validated-quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    passed = spark.read.parquet(clean).select("source", "dr_no", F.lit(None).cast("string").alias("reason"))
    failed = spark.read.parquet(quarantine).select("source", "dr_no", "reason")
    return passed.unionByName(failed)


VALIDATE_INCIDENTS_SQL = f"""
WITH d AS (SELECT source, dr_no, time_occ, lat, lon,
                  CASE WHEN regexp_full_match(date_occ, '{q.DATE_PATTERN}')
                       THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS occ,
                  CASE WHEN regexp_full_match(date_rptd, '{q.DATE_PATTERN}')
                       THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS rptd
           FROM {q.INCIDENTS})
SELECT source, dr_no,
       CASE WHEN occ IS NULL THEN 'bad_date_occ' WHEN rptd IS NULL THEN 'bad_date_rptd'
            WHEN {q.valid_hour('time_occ')} IS NULL THEN 'bad_time'
            WHEN lat = 0 OR lon = 0 THEN 'no_position' WHEN CAST(occ AS DATE) > CAST(rptd AS DATE) THEN 'occurred_after_filed' END AS reason
FROM d
"""


def dedupe_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct row of each export; rows of different exports never merge.

    ``distinct`` over both exports with the source in the key is one
    aggregation with a map-side partial step, so a row repeated many times
    collapses in each task before the single shuffle.
    """
    return read_reports(spark, tables_dir, REPORT_COLUMNS, with_source=True).distinct()


DEDUPE_REPEATED_ROWS_SQL = """
SELECT DISTINCT '2010_2019' AS source, * FROM crimes_2010_2019
UNION ALL SELECT DISTINCT '2020_on' AS source, * FROM crimes_2020_on
"""


def resent_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports in both exports, with their two statuses and the columns whose values changed."""
    older = read_reports(spark, tables_dir, REPORT_COLUMNS, sources=[OLDER_SOURCE]).dropDuplicates(["dr_no"])
    newer = read_reports(spark, tables_dir, REPORT_COLUMNS, sources=[NEWER_SOURCE]).dropDuplicates(["dr_no"])
    o, n = older.alias("o"), newer.alias("n")
    changed = F.array_sort(F.filter(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in REPORT_COLUMNS if c != "dr_no"
    ]), lambda x: x.isNotNull()))
    return o.join(n, "dr_no").select(
        "dr_no", F.col("o.status").alias("old_status"), F.col("n.status").alias("new_status"),
        changed.alias("changed_columns"))


RESENT_REPORT_CHANGES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM crimes_2010_2019), n AS (SELECT DISTINCT * FROM crimes_2020_on)
SELECT o.dr_no, o.status AS old_status, n.status AS new_status,
       list_sort(list_filter([{", ".join(
           f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in REPORT_COLUMNS if c != "dr_no")}],
           lambda x: x IS NOT NULL)) AS changed_columns
FROM o JOIN n ON o.dr_no = n.dr_no
"""
