"""Firearm incidents and their distance to police stations.

A firearm incident has a weapon code whose decimal text starts with 1 (so 1,
15 and 1000 count). Rows at the (0, 0) placeholder are dropped; a single zero
coordinate stays. An incident's area (text, read as an integer) joins every
station responsible for it, so an area with two stations counts under both
and an area with none drops. Distance is the WGS-84 geodesic in km from the
incident (lat, lon) to the station (y, x).

Spark chooses how to join the station table by its size, and any strategy of
``blotter.operators.joins`` gives the same rows. Filters run before the distance is computed, so the geodesic
expression chain is evaluated only on the rows that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import area_number, has_position, is_firearm
from blotter.functions.dates import report_date
from blotter.functions.geodesic import geodesic_sql, with_geodesic_km
from blotter.operators.joins import join_lookup
from blotter.operators.nearest import nearest_sites
from blotter.plans import duckdb_sql as q
from blotter.sources.tables import read_reports, read_stations

QUANTILE_ACCURACY = 10_000


def firearm_rows(rows: DataFrame) -> DataFrame:
    """Firearm incidents with a usable position."""
    return rows.where(is_firearm("weapon_used_cd") & has_position())


def firearm_incidents_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm incidents of both exports with a usable position."""
    rows = read_reports(spark, tables_dir, ["dr_no", "weapon_used_cd", "area", "lat", "lon"], with_source=True)
    return firearm_rows(rows).select("source", "dr_no", "weapon_used_cd", "area", "lat", "lon")


FIREARM_INCIDENTS_LOCATED_SQL = f"""
SELECT source, dr_no, weapon_used_cd, area, lat, lon FROM {q.INCIDENTS}
WHERE {q.is_firearm('weapon_used_cd')} AND {q.has_position()}
"""


def with_station_distance(rows: DataFrame, stations: DataFrame, strategy: str = "auto") -> DataFrame:
    """``rows`` (area, lat, lon, ...) joined to every station of their area, with ``distance_km``."""
    keyed = rows.withColumn("_area", area_number("area"))
    joined = join_lookup(keyed, stations.withColumnRenamed("prec", "_area"), "_area", "inner", strategy)
    return with_geodesic_km(joined.withColumnRenamed("_area", "prec"), "lat", "lon", "y", "x")


def _firearm_distances(spark: SparkSession, tables_dir: str, extra: list[str], strategy: str) -> DataFrame:
    rows = read_reports(spark, tables_dir, ["weapon_used_cd", "area", "lat", "lon", *extra])
    stations = read_stations(spark, tables_dir).select("prec", "division", "x", "y")
    return with_station_distance(firearm_rows(rows), stations, strategy)


def summarise_by_division(distances: DataFrame, by: tuple[str, ...] = ("division",)) -> DataFrame:
    return distances.groupBy(*by).agg(
        F.count("*").alias("incidents_total"), F.round(F.avg("distance_km"), 4).alias("average_distance"))


def division_distance_summary(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Per division: located firearm incidents and their mean distance to the responsible station.

    Sorted by incidents descending, then division.
    """
    distances = _firearm_distances(spark, tables_dir, [], strategy)
    return summarise_by_division(distances).orderBy(F.desc("incidents_total"), "division")


def division_distance_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The division summary with the station join planned as a sort-merge join."""
    return division_distance_summary(spark, tables_dir, strategy="merge")


def division_distance_summary_shuffle_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The division summary with the station join planned as a shuffled hash join."""
    return division_distance_summary(spark, tables_dir, strategy="shuffle_hash")


_FIREARM_JOINED = f"""
base AS (SELECT i.*, s.prec, s.division, s.fid, s.x, s.y
         FROM {q.INCIDENTS} i JOIN police_stations s ON {q.area_number('i.area')} = s.prec
         WHERE {q.is_firearm('i.weapon_used_cd')} AND NOT (i.lat = 0 AND i.lon = 0)),
{geodesic_sql('base', 'lat', 'lon', 'y', 'x')}
"""

DIVISION_DISTANCE_SUMMARY_SQL = f"""
WITH {_FIREARM_JOINED}
SELECT division, count(*) AS incidents_total, round(avg(distance_km), 4) AS average_distance
FROM geo_out GROUP BY 1 ORDER BY 2 DESC, 1
"""


def incident_station_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each located firearm incident to each station responsible for its area."""
    rows = read_reports(spark, tables_dir, ["dr_no", "weapon_used_cd", "area", "lat", "lon"], with_source=True)
    stations = read_stations(spark, tables_dir).select("prec", "division", "x", "y")
    return with_station_distance(firearm_rows(rows), stations).select(
        "source", "dr_no", "prec", "division", "distance_km")


INCIDENT_STATION_DISTANCE_SQL = f"""
WITH {_FIREARM_JOINED}
SELECT source, dr_no, prec, division, distance_km FROM geo_out
"""


def division_distance_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per precinct number: its lowest-fid station's division, firearm incidents and mean distance.

    Each incident counts once, because each precinct keeps one station.
    """
    stations = read_stations(spark, tables_dir).groupBy("prec").agg(
        F.min_by(F.struct("division", "x", "y"), "fid").alias("s")).select("prec", "s.*")
    rows = firearm_rows(read_reports(spark, tables_dir, ["weapon_used_cd", "area", "lat", "lon"]))
    distances = with_station_distance(rows, stations)
    return summarise_by_division(distances, by=("prec", "division")).orderBy(F.desc("incidents_total"), "prec")


DIVISION_DISTANCE_BY_PRECINCT_SQL = f"""
WITH one AS (SELECT prec, arg_min(division, fid) AS division, arg_min(x, fid) AS x, arg_min(y, fid) AS y
             FROM police_stations GROUP BY prec),
base AS (SELECT i.*, s.prec, s.division, s.x, s.y
         FROM {q.INCIDENTS} i JOIN one s ON {q.area_number('i.area')} = s.prec
         WHERE {q.is_firearm('i.weapon_used_cd')} AND NOT (i.lat = 0 AND i.lon = 0)),
{geodesic_sql('base', 'lat', 'lon', 'y', 'x')}
SELECT prec, division, count(*) AS incidents_total, round(avg(distance_km), 4) AS average_distance
FROM geo_out GROUP BY 1, 2
"""


def division_distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division and occurrence year: located firearm incidents and their mean station distance."""
    rows = read_reports(spark, tables_dir, ["weapon_used_cd", "area", "lat", "lon", "date_occ"])
    rows = firearm_rows(rows).withColumn("year", F.year(report_date("date_occ"))).where(F.col("year").isNotNull())
    stations = read_stations(spark, tables_dir).select("prec", "division", "x", "y")
    return summarise_by_division(with_station_distance(rows, stations), by=("division", "year"))


DIVISION_DISTANCE_BY_YEAR_SQL = f"""
WITH {_FIREARM_JOINED}
SELECT division, CAST(year({q.report_date('date_occ')}) AS INTEGER) AS year, count(*) AS incidents_total,
       round(avg(distance_km), 4) AS average_distance
FROM geo_out WHERE {q.report_date('date_occ')} IS NOT NULL GROUP BY 1, 2
"""

REPORT_LINE_FORMAT = "Division: %s, Incidents Total: %d, Average Distance: %.4f km"


def report_lines(summary: DataFrame) -> DataFrame:
    """One text line per division of a division summary, busiest first."""
    return summary.select(
        F.format_string(REPORT_LINE_FORMAT, "division", "incidents_total", "average_distance").alias("line"),
        "incidents_total",
    ).orderBy(F.desc("incidents_total"), "line").select("line")


def write_report_lines(summary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the report lines of a division summary as one text file, which keeps their order."""
    report_lines(summary).coalesce(1).write.mode(mode).text(path)


def division_report_text(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The division summary rendered as text lines, written to ``output`` and read back.

    Without ``output`` the lines go to a fresh folder under the session's
    shared checkpoint folder.
    """
    from blotter.session import work_dir

    path = output or work_dir(spark, "division-report")
    write_report_lines(division_distance_summary(spark, tables_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


DIVISION_REPORT_TEXT_SQL = f"""
WITH s AS ({DIVISION_DISTANCE_SUMMARY_SQL.replace("ORDER BY 2 DESC, 1", "")})
SELECT printf('Division: %s, Incidents Total: %d, Average Distance: %.4f km', division, incidents_total,
              average_distance) AS line FROM s
"""


def approx_distance_quantiles_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of firearm-incident station distance, per division.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the quantiles come from partial aggregates without sorting any group.
    """
    distances = _firearm_distances(spark, tables_dir, [], "auto")
    qs = F.percentile_approx("distance_km", [0.5, 0.9], QUANTILE_ACCURACY)
    return distances.groupBy("division").agg(qs.alias("_q")).select(
        "division", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def nearest_stations(rows: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rows`` (lat, lon, ...) with the nearest station's fid, prec, division and distance_km.

    Ties go to the smaller fid. The nearest station depends only on the
    position, so it is found once per distinct (lat, lon) and joined back.
    """
    stations = read_stations(spark, tables_dir).select(
        F.col("y").alias("site_lat"), F.col("x").alias("site_lon"), F.struct("fid", "prec", "division").alias("site"))
    nearest = nearest_sites(rows, stations)
    return rows.join(nearest, ["lat", "lon"]).select(*rows.columns, "site.*", "distance_km")


def nearest_station_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every located incident, the nearest station by geodesic distance, whatever its area."""
    rows = read_reports(spark, tables_dir, ["dr_no", "lat", "lon"], with_source=True).where(has_position())
    return nearest_stations(rows, spark, tables_dir).select("source", "dr_no", "fid", "division", "distance_km")


_NEAREST_BY_POSITION = f"""
pos AS (SELECT DISTINCT lat, lon FROM {q.INCIDENTS} WHERE NOT (lat = 0 AND lon = 0)),
base AS (SELECT p.lat, p.lon, s.fid, s.prec, s.division, s.x, s.y FROM pos p CROSS JOIN police_stations s),
{geodesic_sql('base', 'lat', 'lon', 'y', 'x')},
nearest AS (SELECT lat, lon, fid, prec, division, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, fid) AS k FROM geo_out) WHERE k = 1)
"""

NEAREST_STATION_PER_INCIDENT_SQL = f"""
WITH {_NEAREST_BY_POSITION}
SELECT i.source, i.dr_no, n.fid, n.division, n.distance_km
FROM {q.INCIDENTS} i JOIN nearest n ON i.lat = n.lat AND i.lon = n.lon
"""

RESPONSIBLE_VS_NEAREST_STATION_SQL = f"""
WITH {_NEAREST_BY_POSITION},
r AS (SELECT {q.area_number('i.area')} AS area, n.prec FROM {q.INCIDENTS} i
      JOIN nearest n ON i.lat = n.lat AND i.lon = n.lon
      WHERE {q.area_number('i.area')} IN (SELECT prec FROM police_stations))
SELECT area, count(*) AS incidents, CAST(count_if(prec <> area) AS BIGINT) AS nearest_elsewhere,
       count_if(prec <> area) / count(*) AS share
FROM r GROUP BY 1
"""


def responsible_vs_nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area with a station: located incidents, and how many have their nearest station elsewhere."""
    rows = read_reports(spark, tables_dir, ["area", "lat", "lon"]).select(area_number("area").alias("area"), "lat", "lon")
    return _nearest_elsewhere(rows, ["area"], spark, tables_dir)


def nearest_station_changes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per area and occurrence year, to follow how coverage shifts. Rows without a readable date are left out."""
    rows = read_reports(spark, tables_dir, ["area", "lat", "lon", "date_occ"]).select(
        area_number("area").alias("area"), F.year(report_date("date_occ")).alias("year"), "lat", "lon")
    return _nearest_elsewhere(rows.where("year is not null"), ["area", "year"], spark, tables_dir)


def _nearest_elsewhere(rows: DataFrame, by: list[str], spark: SparkSession, tables_dir: str) -> DataFrame:
    precincts = read_stations(spark, tables_dir).select(F.col("prec").alias("area")).distinct()
    located = join_lookup(rows.where(has_position()), precincts, "area", "left_semi")
    counted = located.groupBy(*by, "lat", "lon").agg(F.count("*").alias("n"))
    elsewhere = F.when(F.col("prec") != F.col("area"), F.col("n")).otherwise(0)
    return nearest_stations(counted, spark, tables_dir).groupBy(*by).agg(
        F.sum("n").alias("incidents"), F.sum(elsewhere).alias("nearest_elsewhere")
    ).withColumn("share", F.col("nearest_elsewhere") / F.col("incidents"))


NEAREST_STATION_CHANGES_BY_YEAR_SQL = f"""
WITH {_NEAREST_BY_POSITION},
r AS (SELECT {q.area_number('i.area')} AS area, CAST(year({q.report_date('i.date_occ')}) AS INTEGER) AS year, n.prec FROM {q.INCIDENTS} i
      JOIN nearest n ON i.lat = n.lat AND i.lon = n.lon
      WHERE {q.area_number('i.area')} IN (SELECT prec FROM police_stations))
SELECT area, year, count(*) AS incidents, CAST(count_if(prec <> area) AS BIGINT) AS nearest_elsewhere,
       count_if(prec <> area) / count(*) AS share
FROM r WHERE year IS NOT NULL GROUP BY 1, 2
"""
