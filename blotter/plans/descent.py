"""Victim descent reports: labels, per-area counts and age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import age_band, decode_labels
from blotter.plans import duckdb_sql as q
from blotter.sources.tables import read_reports


def decode_descent_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row with its descent code and label (unmapped codes and NULL are Unknown)."""
    df = read_reports(spark, tables_dir, ["dr_no", "vict_descent"], with_source=True)
    return df.select("source", "dr_no", "vict_descent", decode_labels("vict_descent").alias("victim_descent"))


DECODE_DESCENT_LABELS_SQL = f"""
SELECT source, dr_no, vict_descent, {q.descent_label('vict_descent')} AS victim_descent FROM {q.INCIDENTS}
"""


def descent_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per area and descent label, over rows naming a descent."""
    df = read_reports(spark, tables_dir, ["area", "vict_descent"]).where(F.col("vict_descent").isNotNull())
    return df.groupBy("area", decode_labels("vict_descent").alias("victim_descent")).agg(
        F.count("*").alias("victims"))


DESCENT_BY_AREA_SQL = f"""
SELECT area, {q.descent_label('vict_descent')} AS victim_descent, count(*) AS victims
FROM {q.INCIDENTS} WHERE vict_descent IS NOT NULL GROUP BY 1, 2
"""


def victim_age_bands_by_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per descent label and age band, over rows naming a descent."""
    df = read_reports(spark, tables_dir, ["vict_age", "vict_descent"]).where(F.col("vict_descent").isNotNull())
    return df.groupBy(decode_labels("vict_descent").alias("victim_descent"), age_band("vict_age").alias("age_band")) \
        .agg(F.count("*").alias("victims"))


VICTIM_AGE_BANDS_BY_DESCENT_SQL = f"""
SELECT {q.descent_label('vict_descent')} AS victim_descent,
       CASE WHEN vict_age IS NULL OR vict_age <= 0 THEN 'unknown' WHEN vict_age < 18 THEN 'under_18'
            WHEN vict_age < 30 THEN '18_29' WHEN vict_age < 45 THEN '30_44' WHEN vict_age < 65 THEN '45_64'
            ELSE '65_plus' END AS age_band,
       count(*) AS victims
FROM {q.INCIDENTS} WHERE vict_descent IS NOT NULL GROUP BY 1, 2
"""
