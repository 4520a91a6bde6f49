"""Geocoding and ZIP-income enrichment, and the reports built on it.

A report gets a ZIP code through its exact (lat, lon): the geocoding table is
first reduced to one ZIP per position (the smallest non-null text, so repeats
and conflicting rows resolve repeatably) and only then joined, so a position
listed twice never doubles a report. A ZIP gets one income: the largest whole
amount over its income rows. ZIP text matches an income row only when it
equals the row's decimal ZIP code, so ZIP+4 text never matches.

How to join is left to Spark: it broadcasts a table while that is small, and
otherwise plans a sort-merge join whose skewed partitions (addresses with many
reports) are split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import decode_labels, has_position, whole_amount
from blotter.functions.dates import report_date
from blotter.operators.joins import join_lookup
from blotter.operators.nearest import nearest_sites
from blotter.plans import duckdb_sql as q
from blotter.schemas import OLDER_SOURCE
from blotter.sources.tables import read_geocodes, read_reports, read_zip_incomes

EXTREME_ZIPS = 3
EXTREMES_YEAR = 2015
DECILES = 10
#: Geocoded positions lie close together, and those within a millimetre count as equally near.
GEOCODE_CELL_KM = 0.25
GEOCODE_TIE_KM = 1e-6


def position_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per geocoded (lat, lon): its smallest non-null ZIP text (NULL if all are NULL)."""
    return read_geocodes(spark, tables_dir).groupBy("lat", "lon").agg(F.min("zipcode").alias("zipcode"))


def zip_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ZIP code: its decimal text, code and largest whole-amount income."""
    incomes = read_zip_incomes(spark, tables_dir)
    return incomes.groupBy("zip_code").agg(F.max(whole_amount("estimated_median_income")).alias("income")).select(
        F.col("zip_code").cast("string").alias("zipcode"), "zip_code", "income"
    )


def with_zip_income(rows: DataFrame, spark: SparkSession, tables_dir: str, how: str = "inner",
                    strategy: str = "auto") -> DataFrame:
    """``rows`` (with lat, lon) joined to their position's ZIP and that ZIP's income.

    ``how='inner'`` keeps rows whose ZIP has an income row; ``how='left'``
    keeps every row, with NULL zipcode/income where nothing matches.
    """
    zips = join_lookup(rows, position_zips(spark, tables_dir), ["lat", "lon"], how, strategy)
    return join_lookup(zips, zip_income(spark, tables_dir), "zipcode", how)


def clean_zip_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole-number income per ZIP code (largest over its rows) and its row count."""
    incomes = read_zip_incomes(spark, tables_dir)
    return incomes.groupBy("zip_code").agg(
        F.max(whole_amount("estimated_median_income")).alias("income"), F.count("*").alias("rows"))


CLEAN_ZIP_INCOMES_SQL = f"""
SELECT zip_code, max({q.whole_amount('estimated_median_income')}) AS income, count(*) AS rows
FROM zip_incomes GROUP BY 1
"""


def dedupe_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ZIP per position, with the number of distinct ZIP texts seen for it."""
    return read_geocodes(spark, tables_dir).groupBy("lat", "lon").agg(
        F.min("zipcode").alias("zipcode"), F.count_distinct("zipcode").alias("zip_values"))


DEDUPE_GEOCODES_SQL = """
SELECT lat, lon, min(zipcode) AS zipcode, count(DISTINCT zipcode) AS zip_values FROM geocodes GROUP BY 1, 2
"""


def incidents_with_zip_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row with its position's ZIP and income; rows finding none keep NULLs."""
    rows = read_reports(spark, tables_dir, ["dr_no", "lat", "lon"], with_source=True)
    return with_zip_income(rows, spark, tables_dir, how="left").select("source", "dr_no", "zipcode", "income")


INCIDENTS_WITH_ZIP_INCOME_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME}
SELECT i.source, i.dr_no, p.zipcode, z.income
FROM {q.INCIDENTS} i LEFT JOIN position_zips p ON i.lat = p.lat AND i.lon = p.lon
LEFT JOIN zip_income z ON p.zipcode = z.zip_text
"""


def _older_year_with_descent(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    rows = read_reports(spark, tables_dir, ["date_occ", "vict_descent", "lat", "lon"], sources=[OLDER_SOURCE])
    start, end = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    d = report_date("date_occ")
    return rows.where(F.col("vict_descent").isNotNull() & (d >= start) & (d < end)).drop("date_occ")


def _extremes(candidates: DataFrame, n: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The n highest- and n lowest-income candidates (per ``by`` group), ties by smaller ZIP."""
    bands = []
    for band, order in (("highest", F.col("income").desc()), ("lowest", F.col("income").asc())):
        w = Window.partitionBy(*by).orderBy(order, F.col("zip_code").asc())
        bands.append(
            candidates.select(*by, "zip_code", "income", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n).select(*by, F.lit(band).alias("income_band"), "rank", "zip_code", "income")
        )
    return bands[0].unionByName(bands[1])


def income_extreme_zips(spark: SparkSession, tables_dir: str, year: int = EXTREMES_YEAR,
                        n: int = EXTREME_ZIPS) -> DataFrame:
    """The n highest- and n lowest-income ZIPs reached by the year's older-file reports with a descent.

    Candidates are the ZIPs of the joined rows (an income is required), so a
    ZIP with no qualifying report can never be chosen. Candidates are at most
    the income table's rows, a fixed small set.
    """
    matched = with_zip_income(_older_year_with_descent(spark, tables_dir, year), spark, tables_dir)
    candidates = matched.where(F.col("income").isNotNull()).select("zip_code", "income").distinct()
    return _extremes(candidates, n).select("income_band", F.col("rank").cast("int"), "zip_code", "income")


_MATCHED_2015 = f"""
m AS (SELECT i.vict_descent, z.zip_code, z.income
      FROM crimes_2010_2019 i JOIN position_zips p ON i.lat = p.lat AND i.lon = p.lon
      JOIN zip_income z ON p.zipcode = z.zip_text
      WHERE i.vict_descent IS NOT NULL AND year({q.report_date('i.date_occ')}) = 2015),
c AS (SELECT DISTINCT zip_code, income FROM m WHERE income IS NOT NULL),
b AS (SELECT 'highest' AS income_band, CAST(row_number() OVER (ORDER BY income DESC, zip_code) AS INTEGER) AS rank,
             zip_code, income FROM c
      UNION ALL
      SELECT 'lowest', CAST(row_number() OVER (ORDER BY income, zip_code) AS INTEGER), zip_code, income FROM c)
"""

INCOME_EXTREME_ZIPS_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME}, {_MATCHED_2015}
SELECT income_band, rank, zip_code, income FROM b WHERE rank <= 3
"""


def _banded(per_zip: DataFrame, n: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``per_zip`` whose ZIP is among the n highest or n lowest incomes, tagged with the band.

    ``per_zip`` has one row per (by, ZIP, label); ZIPs are ranked with a
    dense rank over (income, ZIP), so every row of a ZIP shares its rank.
    The aggregate is bounded by the income table's ZIPs times the fixed
    label set (per ``by`` group), so ranking it needs no further shuffle of
    the reports and the reports are scanned once.
    """
    bands = []
    for band, order in (("highest", F.col("income").desc()), ("lowest", F.col("income").asc())):
        w = Window.partitionBy(*by).orderBy(order, F.col("zip_code").asc())
        bands.append(per_zip.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
                     .drop("_rank").withColumn("income_band", F.lit(band)))
    return bands[0].unionByName(bands[1])


def descent_by_income_extremes(spark: SparkSession, tables_dir: str, year: int = EXTREMES_YEAR,
                               n: int = EXTREME_ZIPS) -> DataFrame:
    """Victim descent counts in the n highest- and n lowest-income ZIPs, for the year's older-file reports.

    One lazy plan and one scan: matched rows are aggregated to (ZIP, income,
    label) counts, the ZIPs are ranked on that small aggregate, and the band
    totals are summed from it.
    """
    matched = with_zip_income(_older_year_with_descent(spark, tables_dir, year), spark, tables_dir)
    per_zip = matched.where(F.col("income").isNotNull()).groupBy(
        "zip_code", "income", decode_labels("vict_descent").alias("victim_descent")).agg(F.count("*").alias("n"))
    return (
        _banded(per_zip, n).groupBy("income_band", "victim_descent").agg(F.sum("n").alias("total_victims"))
        .orderBy("income_band", F.desc("total_victims"), "victim_descent")
    )


DESCENT_BY_INCOME_EXTREMES_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME}, {_MATCHED_2015}
SELECT b.income_band, {q.descent_label('m.vict_descent')} AS victim_descent, CAST(count(*) AS BIGINT) AS total_victims
FROM m JOIN b ON m.zip_code = b.zip_code AND b.rank <= 3
GROUP BY 1, 2
"""


def descent_by_income_band_per_year(spark: SparkSession, tables_dir: str, n: int = EXTREME_ZIPS) -> DataFrame:
    """For every occurrence year, descent counts in that year's n richest and n poorest ZIPs."""
    rows = read_reports(spark, tables_dir, ["date_occ", "vict_descent", "lat", "lon"])
    rows = rows.select(F.year(report_date("date_occ")).alias("year"), "vict_descent", "lat", "lon").where(
        F.col("year").isNotNull() & F.col("vict_descent").isNotNull())
    matched = with_zip_income(rows, spark, tables_dir).where(F.col("income").isNotNull())
    per_zip = matched.groupBy("year", "zip_code", "income", decode_labels("vict_descent").alias("victim_descent")) \
        .agg(F.count("*").alias("n"))
    return _banded(per_zip, n, by=("year",)).groupBy("year", "income_band", "victim_descent").agg(
        F.sum("n").alias("total_victims"))


DESCENT_BY_INCOME_BAND_PER_YEAR_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME},
m AS (SELECT CAST(year({q.report_date('i.date_occ')}) AS INTEGER) AS year, i.vict_descent, z.zip_code, z.income
      FROM {q.INCIDENTS} i JOIN position_zips p ON i.lat = p.lat AND i.lon = p.lon
      JOIN zip_income z ON p.zipcode = z.zip_text
      WHERE i.vict_descent IS NOT NULL AND z.income IS NOT NULL),
m2 AS (SELECT * FROM m WHERE year IS NOT NULL),
c AS (SELECT DISTINCT year, zip_code, income FROM m2),
b AS (SELECT year, 'highest' AS income_band, zip_code,
             row_number() OVER (PARTITION BY year ORDER BY income DESC, zip_code) AS rank FROM c
      UNION ALL
      SELECT year, 'lowest', zip_code, row_number() OVER (PARTITION BY year ORDER BY income, zip_code) FROM c)
SELECT m2.year, b.income_band, {q.descent_label('m2.vict_descent')} AS victim_descent,
       CAST(count(*) AS BIGINT) AS total_victims
FROM m2 JOIN b ON m2.year = b.year AND m2.zip_code = b.zip_code AND b.rank <= 3
GROUP BY 1, 2, 3
"""


def zip_incident_income_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ZIP text reached by a report position: matched reports and the ZIP's income."""
    rows = read_reports(spark, tables_dir, ["lat", "lon"])
    per_position = rows.groupBy("lat", "lon").agg(F.count("*").alias("n"))
    zips = per_position.join(position_zips(spark, tables_dir), ["lat", "lon"]).where(F.col("zipcode").isNotNull())
    per_zip = zips.groupBy("zipcode").agg(F.sum("n").alias("incidents"))
    return join_lookup(per_zip, zip_income(spark, tables_dir).select("zipcode", "income"), "zipcode", "left")


ZIP_INCIDENT_INCOME_TABLE_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME}
SELECT p.zipcode, count(*) AS incidents, max(z.income) AS income
FROM {q.INCIDENTS} i JOIN position_zips p ON i.lat = p.lat AND i.lon = p.lon
LEFT JOIN zip_income z ON p.zipcode = z.zip_text
WHERE p.zipcode IS NOT NULL GROUP BY 1
"""


def income_decile_incident_rates(spark: SparkSession, tables_dir: str, groups: int = DECILES) -> DataFrame:
    """ZIPs with an income and matched reports, cut into income deciles with their report volumes.

    Reports are counted per position before the join, so the join carries
    one row per position instead of one per report. The decile cut ranks at
    most the income table's ZIPs (a fixed small set).
    """
    rows = read_reports(spark, tables_dir, ["lat", "lon"])
    per_position = rows.groupBy("lat", "lon").agg(F.count("*").alias("n"))
    matched = with_zip_income(per_position, spark, tables_dir).where(F.col("income").isNotNull())
    per_zip = matched.groupBy("zip_code", "income").agg(F.sum("n").alias("incidents"))
    ranked = per_zip.withColumn("decile", F.ntile(groups).over(Window.orderBy("income", "zip_code")))
    return ranked.groupBy("decile").agg(
        F.count("*").alias("zips"), F.sum("incidents").alias("incidents"),
        F.min("income").alias("min_income"), F.max("income").alias("max_income"),
    ).withColumn("mean_incidents", F.col("incidents") / F.col("zips"))


INCOME_DECILE_INCIDENT_RATES_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME},
z AS (SELECT z.zip_code, z.income, count(*) AS incidents
      FROM {q.INCIDENTS} i JOIN position_zips p ON i.lat = p.lat AND i.lon = p.lon
      JOIN zip_income z ON p.zipcode = z.zip_text WHERE z.income IS NOT NULL GROUP BY 1, 2),
d AS (SELECT *, CAST(ntile(10) OVER (ORDER BY income, zip_code) AS INTEGER) AS decile FROM z)
SELECT decile, count(*) AS zips, CAST(sum(incidents) AS BIGINT) AS incidents, min(income) AS min_income,
       max(income) AS max_income, sum(incidents) / count(*) AS mean_incidents
FROM d GROUP BY 1
"""


def geocode_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions mapped to two or more ZIP texts, with the reports at exactly that position."""
    conflicts = read_geocodes(spark, tables_dir).where(F.col("zipcode").isNotNull()).groupBy("lat", "lon").agg(
        F.array_sort(F.collect_set("zipcode")).alias("zipcodes")).where(F.size("zipcodes") >= 2)
    per_position = read_reports(spark, tables_dir, ["lat", "lon"]).groupBy("lat", "lon").agg(
        F.count("*").alias("n"))
    return conflicts.join(per_position, ["lat", "lon"], "left").select(
        "lat", "lon", "zipcodes", F.coalesce("n", F.lit(0)).alias("incidents"))


GEOCODE_CONFLICTS_SQL = f"""
WITH c AS (SELECT lat, lon, list_sort(list_distinct(list(zipcode))) AS zipcodes
           FROM geocodes WHERE zipcode IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT zipcode) >= 2),
n AS (SELECT lat, lon, count(*) AS n FROM {q.INCIDENTS} GROUP BY 1, 2)
SELECT c.lat, c.lon, c.zipcodes, coalesce(n.n, 0) AS incidents
FROM c LEFT JOIN n ON c.lat = n.lat AND c.lon = n.lon
"""


def unmatched_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reports lose each enrichment; one row per check, zero counts included.

    Checks: no_station (area matches no precinct), no_position (the (0, 0)
    placeholder), not_geocoded (a real position absent from the geocoding
    table) and zip_without_income (a geocoded position whose ZIP finds no
    income). One pass over the reports, counted per (area, position) first.
    """
    from blotter.sources.tables import read_stations

    rows = read_reports(spark, tables_dir, ["area", "lat", "lon"])
    keyed = rows.groupBy(F.col("area").try_cast("int").alias("_area"), "lat", "lon").agg(F.count("*").alias("n"))
    precincts = read_stations(spark, tables_dir).select(F.col("prec").alias("_area")).distinct().withColumn(
        "_station", F.lit(True))
    keyed = join_lookup(keyed, precincts, "_area", "left")
    geo = position_zips(spark, tables_dir).withColumn("_geocoded", F.lit(True))
    keyed = join_lookup(keyed, geo, ["lat", "lon"], "left")
    keyed = join_lookup(keyed, zip_income(spark, tables_dir).select("zipcode", "income"), "zipcode", "left")
    no_position = ~has_position()
    geocoded = F.coalesce("_geocoded", F.lit(False))
    checks = {
        "no_station": F.col("_station").isNull(),
        "no_position": no_position,
        "not_geocoded": ~no_position & ~geocoded,
        "zip_without_income": geocoded & F.col("income").isNull(),
    }
    totals = keyed.agg(*[F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(name) for name, cond in checks.items()])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("rows")) for name in checks
    ])).alias("c")).select("c.*")


UNMATCHED_KEYS_REPORT_SQL = f"""
WITH {q.POSITION_ZIPS}, {q.ZIP_INCOME},
i AS (SELECT i.*, {q.area_number('i.area')} IN (SELECT prec FROM police_stations) AS has_station,
             p.lat IS NOT NULL AS geocoded, z.income
      FROM {q.INCIDENTS} i LEFT JOIN position_zips p ON i.lat = p.lat AND i.lon = p.lon
      LEFT JOIN zip_income z ON p.zipcode = z.zip_text)
SELECT 'no_station' AS "check", CAST(count_if(coalesce(NOT has_station, true)) AS BIGINT) AS rows FROM i
UNION ALL SELECT 'no_position', CAST(count_if(lat = 0 AND lon = 0) AS BIGINT) FROM i
UNION ALL SELECT 'not_geocoded', CAST(count_if(NOT (lat = 0 AND lon = 0) AND NOT geocoded) AS BIGINT) FROM i
UNION ALL SELECT 'zip_without_income', CAST(count_if(geocoded AND income IS NULL) AS BIGINT) FROM i
"""


def fill_geocode_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported position without a ZIP code, with that of the nearest position that has one.

    Positions with a zero coordinate are unknown and left out. Of equally near
    positions, the smallest latitude, then longitude, gives the ZIP.
    """
    known = position_zips(spark, tables_dir).where("zipcode is not null")
    reported = read_reports(spark, tables_dir, ["lat", "lon"]).where("lat <> 0 and lon <> 0").groupBy("lat", "lon").agg(
        F.count("*").alias("incidents"))
    gaps = reported.join(known, ["lat", "lon"], "left_anti")
    sites = known.select(F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), F.struct("lat", "lon", "zipcode").alias("site"))
    nearest = nearest_sites(gaps, sites, GEOCODE_TIE_KM, GEOCODE_CELL_KM)
    return gaps.join(nearest, ["lat", "lon"], "left").select("lat", "lon", "incidents", "site.zipcode", "distance_km")
