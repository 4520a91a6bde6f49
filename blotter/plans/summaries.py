"""Small monthly summaries of the reports, kept so that questions about longer periods need no reports.

A summary holds sketches that can be merged: HyperLogLog for the distinct
addresses and KLL for the delays from occurrence to filing. A year's figures come from its
twelve summaries per area, however many reports it has, and a month whose reports
change is summed up again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.codes import normalise_text
from blotter.functions.dates import report_date
from blotter.session import work_dir
from blotter.sources.month_store import Month, in_months, read_months, with_month, write_months
from blotter.sources.tables import read_reports

#: 2**14 registers estimate a distinct count to 0.8 % (standard error), and 800 items a rank to 0.4 %.
REGISTERS_LOG2 = 14
RANK_ITEMS = 800
SUMMARY_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("incidents", T.LongType()), T.StructField("locations", T.BinaryType()), T.StructField("delays", T.BinaryType())])


def month_summaries(reports: DataFrame) -> DataFrame:
    """(area, year, month, incidents, locations, delays): one summary per area and month of occurrence.

    Reports whose occurrence or filing date does not read are left out.
    """
    delay = F.datediff(report_date("date_rptd"), report_date("date_occ"))
    rows = with_month(reports).select("area", "year", "month", normalise_text("location").alias("location"), delay.cast("long").alias("delay"))
    return rows.where("delay IS NOT NULL").groupBy("area", "year", "month").agg(
        F.count("*").alias("incidents"), F.hll_sketch_agg("location", REGISTERS_LOG2).alias("locations"),
        F.kll_sketch_agg_bigint("delay", RANK_ITEMS).alias("delays"))


def renew_summaries(spark: SparkSession, tables_dir: str, store: str, months: set[Month] | None = None) -> None:
    """Sum up the reports of ``months``, or of all months, again; the files of other months' summaries stay as they are."""
    reports = read_reports(spark, tables_dir, ["area", "date_occ", "date_rptd", "location"])
    wanted = with_month(reports).where(in_months(months)).drop("year", "month") if months else reports
    write_months(month_summaries(wanted), store, months, order="area")


def yearly_figures(spark: SparkSession, store: str) -> DataFrame:
    """Per area and year, from the stored summaries alone: incidents, distinct addresses, median and 90th percentile of filing delay in days."""
    years = read_months(spark, store, schema=SUMMARY_SCHEMA).groupBy("area", "year").agg(
        F.sum("incidents").alias("incidents"), F.hll_union_agg("locations").alias("locations"), F.kll_merge_agg_bigint("delays").alias("delays"))
    quantile = {name: F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("int").alias(name) for name, q in (("median_delay", 0.5), ("p90_delay", 0.9))}
    return years.select("area", "year", "incidents", F.hll_sketch_estimate("locations").alias("distinct_locations"), *quantile.values())


def yearly_figures_from_months(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Sum up all months into ``store`` (by default a fresh folder under the shared checkpoint folder) and read the years from it."""
    store = store or work_dir(spark, "month-summaries")
    renew_summaries(spark, tables_dir, store)
    return yearly_figures(spark, store)
