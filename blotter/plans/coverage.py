"""How well police stations cover the incidents: density around each station, and what a new station would change."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import has_position
from blotter.functions.geodesic import geodesic_sql
from blotter.operators.nearest import nearest_sites, sites_within
from blotter.plans import duckdb_sql as q
from blotter.plans.income import position_zips
from blotter.session import work_dir
from blotter.sources.map_store import read_window, store_by_position
from blotter.sources.tables import read_reports, read_stations, staged

RINGS = 5
#: No degree of latitude is shorter, in km.
LEAST_DEGREE_KM = 110.5


def station_rings(spark: SparkSession, stored: str, stations: DataFrame, rings: int = RINGS) -> DataFrame:
    """(fid, division, ring, incidents, per_km2): incidents in one-kilometre rings around each of ``stations``.

    ``stored`` holds located reports by position. Only the map window around the stations is read from it.
    """
    edge = stations.agg(F.min("y"), F.min("x"), F.max("y"), F.max("x"), F.max(F.abs("y"))).first()
    if edge[0] is None:
        south = west = north = east = 0.0
    else:
        high = rings / LEAST_DEGREE_KM
        wide = 1.01 * high / max(math.cos(math.radians(min(90.0, edge[4] + high))), 1e-6)
        south, west, north, east = edge[0] - high, edge[1] - wide, edge[2] + high, edge[3] + wide
    counts = read_window(spark, stored, south, west, north, east).groupBy("lat", "lon").agg(F.count("*").alias("n"))
    sites = stations.select(F.col("y").alias("site_lat"), F.col("x").alias("site_lon"), F.col("fid").alias("site"))
    near = sites_within(counts.select("lat", "lon", F.lit(float(rings)).alias("reach")), sites, float(rings))
    found = near.join(counts, ["lat", "lon"]).groupBy(F.col("site").alias("fid"), F.floor("distance_km").cast("int").alias("ring")).agg(
        F.sum("n").alias("incidents"))
    every = stations.select("fid", "division", F.explode(F.sequence(F.lit(0), F.lit(rings - 1))).alias("ring"))
    incidents = F.coalesce("incidents", F.lit(0))
    return every.join(found, ["fid", "ring"], "left").select(
        "fid", "division", "ring", incidents.alias("incidents"), (incidents / (math.pi * (2 * F.col("ring") + 1))).alias("per_km2"))


def station_distance_rings(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Store all located reports by position, by default in a fresh folder under the shared checkpoint folder, and count rings around every station."""
    stored = stored or work_dir(spark, "reports-by-position")
    store_by_position(read_reports(spark, tables_dir, ["dr_no", "date_occ", "crm_cd", "lat", "lon"]).where(has_position()), stored)
    return station_rings(spark, stored, read_stations(spark, tables_dir))


STATION_DISTANCE_RINGS_SQL = f"""
WITH base AS (SELECT i.lat, i.lon, i.n, s.fid, s.x, s.y
              FROM (SELECT lat, lon, count(*) AS n FROM {q.INCIDENTS} WHERE NOT (lat = 0 AND lon = 0) GROUP BY 1, 2) i, police_stations s
              WHERE abs(i.lat - s.y) < 0.05 AND abs(i.lon - s.x) < 0.06),
{geodesic_sql('base', 'lat', 'lon', 'y', 'x')},
found AS (SELECT fid, CAST(floor(distance_km) AS INTEGER) AS ring, sum(n) AS n FROM geo_out WHERE distance_km < 5 GROUP BY 1, 2)
SELECT s.fid, s.division, CAST(k AS INTEGER) AS ring, CAST(coalesce(n, 0) AS BIGINT) AS incidents, coalesce(n, 0) / (pi() * (2 * k + 1)) AS per_km2
FROM police_stations s CROSS JOIN range(5) r(k) LEFT JOIN found f ON f.fid = s.fid AND f.ring = k
"""


def new_station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the middle of each ZIP code, how many incidents would have a nearer station if one stood there, and by how much on average.

    Incidents are counted per position. A site is only compared with positions
    farther from their nearest station than from it. Reports with a zero
    coordinate are left out; the mean is over all others.
    """
    counts = staged(read_reports(spark, tables_dir, ["lat", "lon"]).where("lat <> 0 AND lon <> 0").groupBy("lat", "lon").agg(
        F.count("*").alias("n")), "incident-positions")
    stations = read_stations(spark, tables_dir).select(F.col("y").alias("site_lat"), F.col("x").alias("site_lon"), F.struct("fid").alias("site"))
    reach = staged(nearest_sites(counts, stations).select("lat", "lon", F.col("distance_km").alias("reach")), "station-distances")
    sites = staged(position_zips(spark, tables_dir).where("zipcode IS NOT NULL").groupBy(F.substring("zipcode", 1, 5).alias("site")).agg(
        F.avg("lat").alias("site_lat"), F.avg("lon").alias("site_lon")), "zip-middles")
    total, farthest = counts.agg(F.sum("n")).first()[0], reach.agg(F.max("reach")).first()[0]
    nearer = sites_within(reach, sites, max(farthest or 0.0, 1e-3)).join(counts, ["lat", "lon"]).groupBy("site").agg(
        F.sum("n").alias("nearer"), F.sum((F.col("reach") - F.col("distance_km")) * F.col("n")).alias("gain"))
    return sites.join(nearer, "site", "left").select(
        F.col("site").alias("zipcode"), "site_lat", "site_lon", F.coalesce("nearer", F.lit(0)).alias("incidents_nearer"),
        (F.coalesce("gain", F.lit(0.0)) / (total or 1)).alias("mean_gain_km"))


NEW_STATION_SITES_SQL = f"""
WITH incidents AS (SELECT lat, lon, count(*) AS n FROM {q.INCIDENTS} WHERE lat <> 0 AND lon <> 0 GROUP BY 1, 2),
{q.POSITION_ZIPS},
sites AS (SELECT left(zipcode, 5) AS zip, avg(lat) AS y, avg(lon) AS x FROM position_zips WHERE zipcode IS NOT NULL GROUP BY 1),
places AS (SELECT zip, y, x FROM sites UNION ALL SELECT NULL, y, x FROM police_stations),
base AS (SELECT i.*, p.* FROM incidents i, places p),
{geodesic_sql('base', 'lat', 'lon', 'y', 'x')},
gains AS (SELECT *, greatest(min(distance_km) FILTER (zip IS NULL) OVER (PARTITION BY lat, lon) - distance_km, 0) AS gain FROM geo_out)
SELECT zip AS zipcode, y AS site_lat, x AS site_lon, CAST(coalesce(sum(n) FILTER (gain > 0), 0) AS BIGINT) AS incidents_nearer,
       sum(gain * n) / sum(n) AS mean_gain_km
FROM gains WHERE zip IS NOT NULL GROUP BY 1, 2, 3
"""
