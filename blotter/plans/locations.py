"""Where incidents concentrate: addresses, grid cells, time runs and street networks.

Addresses are compared after normalising (trimmed, white-space runs collapsed
to one space, upper-cased). Per-address and per-area time logic first
reduces rows to one row per (key, day); windows then run over at most one row
per day of the calendar span, however many reports a hot address carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import element_of, has_position, is_firearm, normalise_text
from blotter.functions.dates import day_index, report_date
from blotter.operators.graph import connected_components
from blotter.operators.nearest import positions_within
from blotter.operators.ranking import global_top_n
from blotter.plans import duckdb_sql as q
from blotter.plans.offences import current_reports
from blotter.sources.tables import read_reports, staged

HOTSPOTS = 100
REPEAT_SPAN_DAYS = 30
REPEAT_MIN = 3
BURST_GAP_DAYS = 2
BURST_MIN = 5
DISTINCT_RSD = 0.01
NEAR_REPEAT_KM = 0.2
HOUSE_NUMBER = "^[0-9]{1,18}$"
NEAR_REPEAT_DAYS = 14


def location_hotspots(spark: SparkSession, tables_dir: str, n: int = HOTSPOTS) -> DataFrame:
    """The ``n`` addresses with the most incidents (normalised text), ties kept, with their rank."""
    counts = read_reports(spark, tables_dir, ["location"]).groupBy(
        normalise_text("location").alias("location")).agg(F.count("*").alias("incidents"))
    return global_top_n(counts, "incidents", n).select("location", "incidents", "rank")


LOCATION_HOTSPOTS_SQL = f"""
WITH c AS (SELECT {q.normalise_text('location')} AS location, count(*) AS incidents FROM {q.INCIDENTS} GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS rank FROM c)
SELECT location, incidents, rank FROM r WHERE rank <= 100
"""


def incidents_by_street_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per street and hundred-block, to plan patrols by block instead of by single address.

    The first word of a normalised address is its house number if it has only
    digits; the rest is the street. Addresses without one, as at intersections, are
    all street and have no block.
    """
    address = normalise_text("location")
    counts = read_reports(spark, tables_dir, ["location"]).groupBy(address.alias("address")).agg(F.count("*").alias("n"))
    first = element_of("address", " ", 0)
    number = F.when(first.rlike(HOUSE_NUMBER), first.cast("long"))
    street = F.when(number.isNull(), F.col("address")).otherwise(F.substring("address", F.length(first) + 2, F.length("address")))
    blocks = counts.select(F.when(street != "", street).alias("street"), (number - number % 100).alias("block"), "n")
    return blocks.groupBy("street", "block").agg(F.sum("n").alias("incidents"))


INCIDENTS_BY_STREET_BLOCK_SQL = r"""
WITH a AS (
    SELECT upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address
    FROM (SELECT location FROM crimes_2010_2019 UNION ALL SELECT location FROM crimes_2020_on)),
b AS (SELECT address, CAST(NULLIF(regexp_extract(address, '^([0-9]{1,18})( |$)', 1), '') AS BIGINT) AS number FROM a)
SELECT NULLIF(CASE WHEN number IS NULL THEN address ELSE trim(regexp_replace(address, '^[0-9]+ ?', '')) END, '') AS street,
       number // 100 * 100 AS block, count(*) AS incidents
FROM b GROUP BY 1, 2
"""


def repeat_location_incidents(spark: SparkSession, tables_dir: str, span_days: int = REPEAT_SPAN_DAYS,
                              minimum: int = REPEAT_MIN) -> DataFrame:
    """Addresses with at least ``minimum`` incidents inside some ``span_days``-day span.

    peak_30 is the largest count in any span [d, d + 29]; the best span can
    always start on a day with incidents, so a forward range window over the
    address's incident days finds it.
    """
    rows = read_reports(spark, tables_dir, ["location", "date_occ"]).select(
        normalise_text("location").alias("location"), report_date("date_occ").alias("d")).where(F.col("d").isNotNull())
    daily = rows.groupBy("location", "d").agg(F.count("*").alias("n")).withColumn("_day", day_index("d"))
    w = Window.partitionBy("location").orderBy("_day").rangeBetween(0, span_days - 1)
    spans = daily.withColumn("_span", F.sum("n").over(w))
    return spans.groupBy("location").agg(
        F.sum("n").alias("incidents"), F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.max("_span").alias("peak_30"),
    ).where(F.col("peak_30") >= minimum)


REPEAT_LOCATION_INCIDENTS_SQL = f"""
WITH r AS (SELECT {q.normalise_text('location')} AS location, {q.report_date('date_occ')} AS d FROM {q.INCIDENTS}),
daily AS (SELECT location, d, count(*) AS n FROM r WHERE d IS NOT NULL GROUP BY 1, 2),
s AS (SELECT a.location, a.d, sum(b.n) AS span FROM daily a JOIN daily b
      ON a.location = b.location AND b.d >= a.d AND b.d <= a.d + INTERVAL 29 DAY GROUP BY 1, 2),
t AS (SELECT location, CAST(sum(n) AS BIGINT) AS incidents, min(d) AS first_date, max(d) AS last_date
      FROM daily GROUP BY 1)
SELECT t.location, t.incidents, t.first_date, t.last_date, CAST(max(s.span) AS BIGINT) AS peak_30
FROM t JOIN s ON t.location = s.location GROUP BY 1, 2, 3, 4 HAVING max(s.span) >= 3
"""


def firearm_bursts_by_area(spark: SparkSession, tables_dir: str, gap_days: int = BURST_GAP_DAYS,
                           minimum: int = BURST_MIN) -> DataFrame:
    """Runs of firearm incidents in an area whose consecutive dates are at most ``gap_days`` apart.

    Rows are first counted per (area, day); a new run starts where the gap to
    the previous incident day exceeds ``gap_days``, and a running sum of those
    starts numbers the runs.
    """
    rows = read_reports(spark, tables_dir, ["area", "date_occ", "weapon_used_cd"]).where(
        is_firearm("weapon_used_cd")).select("area", report_date("date_occ").alias("d")).where(F.col("d").isNotNull())
    daily = rows.groupBy("area", "d").agg(F.count("*").alias("n"))
    w = Window.partitionBy("area").orderBy("d")
    starts = daily.withColumn(
        "_start", F.coalesce((F.datediff("d", F.lag("d").over(w)) > gap_days).cast("int"), F.lit(1)))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("area", "_run").agg(
        F.min("d").alias("burst_start"), F.max("d").alias("burst_end"), F.sum("n").alias("incidents"),
    ).where(F.col("incidents") >= minimum).drop("_run")


FIREARM_BURSTS_BY_AREA_SQL = f"""
WITH r AS (SELECT area, {q.report_date('date_occ')} AS d FROM {q.INCIDENTS} WHERE {q.is_firearm('weapon_used_cd')}),
daily AS (SELECT area, d, count(*) AS n FROM r WHERE d IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY area ORDER BY d) <= 2 THEN 0 ELSE 1 END AS st FROM daily),
k AS (SELECT *, sum(st) OVER (PARTITION BY area ORDER BY d ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT area, min(d) AS burst_start, max(d) AS burst_end, CAST(sum(n) AS BIGINT) AS incidents
FROM k GROUP BY area, run HAVING sum(n) >= 5
"""


def grid_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and firearm incidents per 0.01-degree grid cell (placeholder positions dropped)."""
    rows = read_reports(spark, tables_dir, ["lat", "lon", "weapon_used_cd"]).where(has_position())
    cell = {
        "cell_row": F.floor(F.round(F.col("lat") * 10000) / 100).cast("int"),
        "cell_col": F.floor(F.round(F.col("lon") * 10000) / 100).cast("int"),
    }
    return rows.groupBy(*[v.alias(k) for k, v in cell.items()]).agg(
        F.count("*").alias("incidents"), F.count_if(F.coalesce(is_firearm("weapon_used_cd"), F.lit(False))).alias(
            "firearm_incidents"))


GRID_CELL_DENSITY_SQL = f"""
SELECT CAST(floor(round(lat * 10000) / 100) AS INTEGER) AS cell_row,
       CAST(floor(round(lon * 10000) / 100) AS INTEGER) AS cell_col,
       count(*) AS incidents, CAST(count_if(coalesce({q.is_firearm('weapon_used_cd')}, false)) AS BIGINT)
           AS firearm_incidents
FROM {q.INCIDENTS} WHERE {q.has_position()} GROUP BY 1, 2
"""


def approx_distinct_locations_by_area(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct normalised addresses per area (HyperLogLog++, mergeable partial sketches)."""
    rows = read_reports(spark, tables_dir, ["area", "location"])
    return rows.groupBy("area").agg(
        F.approx_count_distinct(normalise_text("location"), rsd).alias("distinct_locations"))


def street_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street names grouped into networks linked through the intersections reports name.

    Each report with a cross street links its normalised location and cross
    street; components come from ``blotter.operators.graph``.
    """
    rows = read_reports(spark, tables_dir, ["location", "cross_street"]).where(F.col("cross_street").isNotNull())
    links = rows.select(normalise_text("location").alias("src"), normalise_text("cross_street").alias("dst")) \
        .distinct()
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("street"), "component", "size")


def near_repeats_by_offence(spark: SparkSession, tables_dir: str, km: float = NEAR_REPEAT_KM, days: int = NEAR_REPEAT_DAYS) -> DataFrame:
    """Per offence code, how many current reports follow another of the same code, at most ``km`` away and 1 to ``days`` days before.

    Reports are counted per code, position and day first. A count then only asks
    whether there is an earlier one close by, so no two reports are ever paired.
    Undated reports and those with a zero coordinate are left out.
    """
    rows = current_reports(spark, tables_dir, ["crm_cd", "date_occ", "lat", "lon"]).where("lat <> 0 and lon <> 0").select(
        "crm_cd", "lat", "lon", day_index(report_date("date_occ")).alias("day")).where("day is not null")
    daily = staged(rows.groupBy("crm_cd", "lat", "lon", "day").agg(F.count("*").alias("n")), "daily-positions")
    repeats = positions_within(daily, km, alike=["crm_cd"], after=("day", days))
    counts = daily.select("crm_cd", "n", F.lit(0).alias("repeated")).union(repeats.select("crm_cd", F.lit(0), "n"))
    return counts.groupBy("crm_cd").agg(
        F.sum("n").alias("incidents"), F.sum("repeated").alias("near_repeats")
    ).withColumn("share", F.col("near_repeats") / F.col("incidents"))
