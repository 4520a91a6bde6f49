"""One enriched table of current reports, from which the month, day-part, income and station questions can be answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, day_part, has_position, is_firearm
from blotter.functions.dates import report_date
from blotter.functions.geodesic import geodesic_sql, with_geodesic_km
from blotter.operators.joins import join_lookup
from blotter.plans import duckdb_sql as q
from blotter.plans.income import with_zip_income
from blotter.plans.ingest import current_table
from blotter.session import work_dir
from blotter.sources.published import publish, read_published
from blotter.sources.tables import read_stations


def enriched_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each current report, with what the lookup tables add; what isn't found is NULL.

    The distance is to the nearest station responsible for the report's area. It is
    worked out once for each area and position, as many reports share one.
    """
    reports = current_table(spark, tables_dir).select(
        "dr_no", report_date("date_occ").alias("occ_date"), day_part("time_occ").alias("day_part"), "area", "premis_cd", "vict_descent",
        F.coalesce(is_firearm("weapon_used_cd"), F.lit(False)).alias("firearm"), "lat", "lon")
    places = reports.where(has_position()).select("area", "lat", "lon").distinct().withColumn("prec", area_number("area"))
    stations = read_stations(spark, tables_dir).select("prec", "x", "y")
    distances = with_geodesic_km(join_lookup(places, stations, "prec"), "lat", "lon", "y", "x")
    nearest = distances.groupBy("area", "lat", "lon").agg(F.min("distance_km").alias("station_km"))
    located = join_lookup(reports, nearest, ["area", "lat", "lon"], "left")
    return with_zip_income(located, spark, tables_dir, how="left").select(
        "dr_no", "occ_date", "day_part", "area", "premis_cd", "vict_descent", "firearm", "zipcode", "income", "station_km")


def curated_incidents(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish the enriched reports as the next version of ``table`` and read it back.

    Readers of the table see its last version until the new one is complete, so a run
    that fails changes nothing. Without ``table``, a fresh folder under the shared checkpoint folder is used.
    """
    table = table or work_dir(spark, "curated-incidents")
    publish(enriched_reports(spark, tables_dir), table)
    return read_published(spark, table)


CURATED_INCIDENTS_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME},
current AS (
    SELECT DISTINCT * FROM crimes_2020_on
    UNION ALL SELECT DISTINCT * FROM crimes_2010_2019 WHERE dr_no NOT IN (SELECT dr_no FROM crimes_2020_on)),
base AS (SELECT c.dr_no, c.lat, c.lon, s.x, s.y FROM current c JOIN police_stations s ON {q.area_number('c.area')} = s.prec
         WHERE NOT (c.lat = 0 AND c.lon = 0)),
{geodesic_sql('base', 'lat', 'lon', 'y', 'x')},
nearest AS (SELECT dr_no, min(distance_km) AS station_km FROM geo_out GROUP BY 1)
SELECT c.dr_no, {q.report_date('c.date_occ')} AS occ_date,
       {q.day_part('time_occ')} AS day_part,
       area, premis_cd, vict_descent, coalesce(CAST(weapon_used_cd AS VARCHAR) LIKE '1%', false) AS firearm,
       p.zipcode, z.income, n.station_km
FROM current c LEFT JOIN position_zips p ON c.lat = p.lat AND c.lon = p.lon
LEFT JOIN zip_income z ON p.zipcode = z.zip_text LEFT JOIN nearest n ON c.dr_no = n.dr_no
"""
