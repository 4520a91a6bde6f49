"""Filing delays: days from occurrence to filing, per area and per occurrence year.

Both dates are read strictly; rows where either does not read are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import report_date
from blotter.plans import duckdb_sql as q
from blotter.schemas import NEWER_SOURCE
from blotter.sources.tables import read_reports

LATE_DAYS = 365
QUANTILE_ACCURACY = 10_000


def _delays(spark: SparkSession, tables_dir: str, columns: list[str], with_source: bool = False) -> DataFrame:
    rows = read_reports(spark, tables_dir, ["date_occ", "date_rptd", *columns], with_source=with_source)
    occ, rptd = report_date("date_occ"), report_date("date_rptd")
    keep = (["source"] if with_source else []) + columns
    return rows.select(*keep, occ.alias("occ_date"), F.datediff(rptd, occ).alias("delay")).where(
        F.col("delay").isNotNull())


def report_delay_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: reports, mean and maximum filing delay, and reports filed over 30 and 365 days late."""
    return _delays(spark, tables_dir, ["area"]).groupBy("area").agg(
        F.count("*").alias("reports"), F.avg("delay").alias("mean_delay_days"), F.max("delay").alias("max_delay_days"),
        F.count_if(F.col("delay") > 30).alias("over_30"), F.count_if(F.col("delay") > 365).alias("over_365"))


_DELAYS = f"""
d AS (SELECT source, area, {q.report_date('date_occ')} AS occ_date,
             CAST(date_diff('day', {q.report_date('date_occ')}, {q.report_date('date_rptd')}) AS INTEGER) AS delay
      FROM {q.INCIDENTS}),
k AS (SELECT * FROM d WHERE delay IS NOT NULL)
"""

REPORT_DELAY_BY_AREA_SQL = f"""
WITH {_DELAYS}
SELECT area, count(*) AS reports, avg(delay) AS mean_delay_days, max(delay) AS max_delay_days,
       CAST(count_if(delay > 30) AS BIGINT) AS over_30, CAST(count_if(delay > 365) AS BIGINT) AS over_365
FROM k GROUP BY 1
"""


def late_reports_by_year(spark: SparkSession, tables_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per occurrence year: reports, reports filed ``late_days`` or more late, and those in the newer export."""
    d = _delays(spark, tables_dir, [], with_source=True)
    late = F.col("delay") >= late_days
    return d.groupBy(F.year("occ_date").alias("occ_year")).agg(
        F.count("*").alias("reports"), F.count_if(late).alias("late_reports"),
        F.count_if(late & (F.col("source") == NEWER_SOURCE)).alias("late_in_newer"))


LATE_REPORTS_BY_YEAR_SQL = f"""
WITH {_DELAYS}
SELECT CAST(year(occ_date) AS INTEGER) AS occ_year, count(*) AS reports,
       CAST(count_if(delay >= 365) AS BIGINT) AS late_reports,
       CAST(count_if(delay >= 365 AND source = '2020_on') AS BIGINT) AS late_in_newer
FROM k GROUP BY 1
"""


def approx_report_delay_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of filing delay per area (mergeable quantile summaries)."""
    qs = F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY)
    return _delays(spark, tables_dir, ["area"]).groupBy("area").agg(qs.alias("_q")).select(
        "area", F.col("_q")[0].alias("median_delay"), F.col("_q")[1].alias("p95_delay"))
