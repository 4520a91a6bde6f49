"""Offence, weapon, status and modus-operandi reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import ARREST_STATUSES, is_cleared, is_firearm
from blotter.functions.dates import report_date
from blotter.operators.merge import upsert
from blotter.operators.ranking import top_n_per_group
from blotter.plans import duckdb_sql as q
from blotter.schemas import NEWER_SOURCE, OLDER_SOURCE
from blotter.sources.tables import read_reports, staged

TOP_CRIME_TYPES = 5
MIN_PAIR_REPORTS = 10
HEAVY_HITTER_SHARE = 0.01


def top_crime_types_per_area(spark: SparkSession, tables_dir: str, n: int = TOP_CRIME_TYPES) -> DataFrame:
    """The ``n`` most frequent offence codes of each area, ties kept."""
    counts = read_reports(spark, tables_dir, ["area", "crm_cd"]).groupBy("area", "crm_cd").agg(
        F.count("*").alias("incidents"))
    return top_n_per_group(counts, ["area"], "incidents", n).select("area", "crm_cd", "incidents", "rank")


TOP_CRIME_TYPES_PER_AREA_SQL = f"""
WITH c AS (SELECT area, crm_cd, count(*) AS incidents FROM {q.INCIDENTS} GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY incidents DESC) AS INTEGER) AS rank FROM c)
SELECT area, crm_cd, incidents, rank FROM r WHERE rank <= 5
"""


def crime_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts rolled up from (area, class, code) to (area, class), area and the grand total."""
    df = read_reports(spark, tables_dir, ["area", "part_1_2", "crm_cd"])
    return df.rollup("area", "part_1_2", "crm_cd").agg(F.count("*").alias("incidents"))


CRIME_TYPE_ROLLUP_SQL = f"""
SELECT area, part_1_2, crm_cd, count(*) AS incidents FROM {q.INCIDENTS} GROUP BY ROLLUP (area, part_1_2, crm_cd)
"""


def secondary_crime_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offence code: rows with it as the main offence and appearances as an additional one."""
    df = read_reports(spark, tables_dir, ["crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"])
    roles = F.explode(F.array(
        F.struct(F.col("crm_cd_1").alias("crm_cd"), F.lit(1).alias("main"), F.lit(0).alias("extra")),
        *[F.struct(F.col(c).alias("crm_cd"), F.lit(0).alias("main"), F.lit(1).alias("extra"))
          for c in ("crm_cd_2", "crm_cd_3", "crm_cd_4")],
    )).alias("r")
    return (
        df.select(roles).select("r.*").where(F.col("crm_cd").isNotNull())
        .groupBy("crm_cd").agg(F.sum("main").cast("long").alias("as_main"),
                               F.sum("extra").cast("long").alias("as_additional"))
    )


SECONDARY_CRIME_CODES_SQL = f"""
WITH i AS (SELECT * FROM {q.INCIDENTS}),
r AS (SELECT crm_cd_1 AS crm_cd, 1 AS main, 0 AS extra FROM i
      UNION ALL SELECT crm_cd_2, 0, 1 FROM i UNION ALL SELECT crm_cd_3, 0, 1 FROM i
      UNION ALL SELECT crm_cd_4, 0, 1 FROM i)
SELECT crm_cd, CAST(sum(main) AS BIGINT) AS as_main, CAST(sum(extra) AS BIGINT) AS as_additional
FROM r WHERE crm_cd IS NOT NULL GROUP BY 1
"""


def weapon_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per weapon code, flagged as firearm when the code's text starts with 1."""
    df = read_reports(spark, tables_dir, ["weapon_used_cd"]).where(F.col("weapon_used_cd").isNotNull())
    return df.groupBy("weapon_used_cd").agg(F.count("*").alias("incidents")).withColumn(
        "firearm", is_firearm("weapon_used_cd"))


WEAPON_TYPE_COUNTS_SQL = f"""
SELECT weapon_used_cd, count(*) AS incidents, {q.is_firearm('weapon_used_cd')} AS firearm
FROM {q.INCIDENTS} WHERE weapon_used_cd IS NOT NULL GROUP BY 1
"""


def firearm_share_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and occurrence year: incidents, firearm incidents and their share."""
    df = read_reports(spark, tables_dir, ["area", "date_occ", "weapon_used_cd"])
    df = df.select("area", F.year(report_date("date_occ")).alias("year"),
                   F.coalesce(is_firearm("weapon_used_cd"), F.lit(False)).alias("_gun"))
    return (
        df.where(F.col("year").isNotNull()).groupBy("area", "year")
        .agg(F.count("*").alias("incidents"), F.count_if("_gun").alias("firearm_incidents"))
        .withColumn("firearm_share", F.col("firearm_incidents") / F.col("incidents"))
    )


FIREARM_SHARE_BY_AREA_SQL = f"""
WITH d AS (SELECT area, CAST(year({q.report_date('date_occ')}) AS INTEGER) AS year,
                  coalesce({q.is_firearm('weapon_used_cd')}, false) AS gun FROM {q.INCIDENTS})
SELECT area, year, count(*) AS incidents, CAST(count_if(gun) AS BIGINT) AS firearm_incidents,
       count_if(gun) / count(*) AS firearm_share
FROM d WHERE year IS NOT NULL GROUP BY 1, 2
"""

# Code columns checked for conflicting descriptions, with their description columns.
CODE_DESCRIPTION_PAIRS = [
    ("crm_cd", "crm_cd_desc"),
    ("premis_cd", "premis_desc"),
    ("weapon_used_cd", "weapon_desc"),
    ("status", "status_desc"),
]


def code_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with two or more distinct description texts (NULL counts as a text).

    All four code columns are unpivoted in one scan; the first aggregation
    collapses rows to distinct (code, description) pairs before the second
    counts descriptions per code.
    """
    cols = [c for pair in CODE_DESCRIPTION_PAIRS for c in pair]
    df = read_reports(spark, tables_dir, cols)
    unpivoted = df.select(F.explode(F.array(*[
        F.struct(F.lit(code).alias("code_column"), F.col(code).cast("string").alias("code"),
                 F.col(desc).alias("description"))
        for code, desc in CODE_DESCRIPTION_PAIRS
    ])).alias("p")).select("p.*").where(F.col("code").isNotNull())
    pairs = unpivoted.groupBy("code_column", "code", "description").agg(F.count("*").alias("n"))
    return (
        pairs.groupBy("code_column", "code")
        .agg(F.count("*").alias("descriptions"), F.sum("n").alias("rows"))
        .where(F.col("descriptions") >= 2)
    )


CODE_DESCRIPTION_CONFLICTS_SQL = f"""
WITH i AS (SELECT * FROM {q.INCIDENTS}),
p AS ({" UNION ALL ".join(
    f"SELECT '{code}' AS code_column, CAST({code} AS VARCHAR) AS code, {desc} AS description FROM i"
    for code, desc in CODE_DESCRIPTION_PAIRS)}),
g AS (SELECT code_column, code, description, count(*) AS n FROM p WHERE code IS NOT NULL GROUP BY 1, 2, 3)
SELECT code_column, code, count(*) AS descriptions, CAST(sum(n) AS BIGINT) AS rows
FROM g GROUP BY 1, 2 HAVING count(*) >= 2
"""


def current_reports(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """One row per report number: the newer export's copy when present, else the older one."""
    cols = ["dr_no", *[c for c in columns if c != "dr_no"]]
    older = read_reports(spark, tables_dir, cols, sources=[OLDER_SOURCE])
    newer = read_reports(spark, tables_dir, cols, sources=[NEWER_SOURCE])
    return upsert(older, newer, "dr_no")


def four_week_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports per area and offence in the last four weeks and the year to date, beside the periods before.

    Periods end on the latest day that any report occurred. The previous year to date
    ends on the same day one year earlier, on 28 February for a leap day. Reports are
    counted per day first, and that small table gives both the latest day and the periods.
    """
    daily = staged(current_reports(spark, tables_dir, ["area", "crm_cd", "date_occ"]).groupBy(
        "area", "crm_cd", report_date("date_occ").alias("day")).agg(F.count("*").alias("n")).where("day IS NOT NULL"), "daily-offences")
    last = daily.agg(F.max("day")).scalar()
    periods = {
        "last_28_days": (F.date_sub(last, 27), last), "previous_28_days": (F.date_sub(last, 55), F.date_sub(last, 28)),
        "year_to_date": (F.trunc(last, "year"), last), "previous_year_to_date": (F.trunc(F.add_months(last, -12), "year"), F.add_months(last, -12)),
    }
    counted = daily.groupBy("area", "crm_cd").agg(*[
        F.coalesce(F.sum(F.when(F.col("day").between(start, end), F.col("n"))), F.lit(0)).alias(name) for name, (start, end) in periods.items()])
    return counted.where(F.greatest(*periods) > 0)


FOUR_WEEK_REPORT_SQL = f"""
WITH c AS (
    SELECT DISTINCT dr_no, area, crm_cd, date_occ FROM crimes_2020_on
    UNION ALL SELECT DISTINCT dr_no, area, crm_cd, date_occ FROM crimes_2010_2019 WHERE dr_no NOT IN (SELECT dr_no FROM crimes_2020_on)),
d AS (SELECT area, crm_cd, {q.report_date('date_occ')} AS day FROM c),
t AS (SELECT max(day) AS last, CAST(max(day) - INTERVAL 1 YEAR AS DATE) AS year_ago FROM d),
n AS (
    SELECT area, crm_cd, count(*) FILTER (day > last - 28) AS last_28_days, count(*) FILTER (day > last - 56 AND day <= last - 28) AS previous_28_days,
           count(*) FILTER (year(day) = year(last)) AS year_to_date,
           count(*) FILTER (year(day) = year(year_ago) AND day <= year_ago) AS previous_year_to_date
    FROM d, t WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT * FROM n WHERE last_28_days + previous_28_days + year_to_date + previous_year_to_date > 0
"""


def clearance_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current reports cleared (and cleared by arrest), per area and offence class."""
    df = current_reports(spark, tables_dir, ["area", "part_1_2", "status"])
    return (
        df.groupBy("area", "part_1_2")
        .agg(F.count("*").alias("reports"), F.count_if(is_cleared("status")).alias("cleared"),
             F.count_if(F.col("status").isin(ARREST_STATUSES)).alias("arrests"))
        .withColumn("clearance_rate", F.col("cleared") / F.col("reports"))
    )


CURRENT_REPORTS = (
    "(SELECT * FROM (SELECT DISTINCT * FROM crimes_2020_on) UNION ALL "
    "SELECT * FROM (SELECT DISTINCT * FROM crimes_2010_2019) o "
    "WHERE o.dr_no NOT IN (SELECT dr_no FROM crimes_2020_on))"
)

CLEARANCE_RATE_BY_AREA_SQL = f"""
SELECT area, part_1_2, count(*) AS reports,
       CAST(count_if(status IN ('AA', 'AO', 'JA', 'JO')) AS BIGINT) AS cleared,
       CAST(count_if(status IN ('AA', 'JA')) AS BIGINT) AS arrests,
       count_if(status IN ('AA', 'AO', 'JA', 'JO')) / count(*) AS clearance_rate
FROM {CURRENT_REPORTS} GROUP BY 1, 2
"""


def approx_top_crime_codes(spark: SparkSession, tables_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Offence codes making up at least ``share`` of all incidents, with their counts.

    The counts are exact: offence codes are few, so the grouped count shrinks
    to one row per code in each task before the shuffle, and an exact count
    costs no more than a sketch would while meeting any error bound.
    """
    df = read_reports(spark, tables_dir, ["crm_cd"])
    counts = df.groupBy("crm_cd").agg(F.count("*").alias("incidents"))
    total = df.agg(F.count("*")).scalar()
    return counts.where(F.col("incidents") >= total * share)


APPROX_TOP_CRIME_CODES_SQL = f"""
WITH i AS (SELECT crm_cd FROM {q.INCIDENTS})
SELECT crm_cd, count(*) AS incidents FROM i GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM i)
"""


def _code_set(col: str) -> F.Column:
    pieces = F.split(F.col(col), r"\s+")
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def mocode_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports carrying each modus-operandi code (a code counts once per report)."""
    df = read_reports(spark, tables_dir, ["mocodes"]).where(F.col("mocodes").isNotNull())
    return df.select(F.explode(_code_set("mocodes")).alias("mocode")).groupBy("mocode").agg(
        F.count("*").alias("reports"))


MOCODE_FREQUENCY_SQL = f"""
WITH c AS (SELECT unnest(list_distinct(list_filter(string_split_regex(mocodes, '\\s+'), lambda x: x <> ''))) AS mocode
           FROM {q.INCIDENTS} WHERE mocodes IS NOT NULL)
SELECT mocode, count(*) AS reports FROM c GROUP BY 1
"""


def mocode_pair_counts(spark: SparkSession, tables_dir: str, min_reports: int = MIN_PAIR_REPORTS) -> DataFrame:
    """Unordered pairs of modus-operandi codes occurring together in at least ``min_reports`` reports.

    Each report's sorted code set yields its pairs through array functions,
    in the task that read the row; the pair counts combine map-side before
    the one shuffle.
    """
    df = read_reports(spark, tables_dir, ["mocodes"]).where(F.col("mocodes").isNotNull())
    codes = df.select(F.array_sort(_code_set("mocodes")).alias("c"))
    pairs = codes.select(F.explode(F.flatten(F.transform(
        "c", lambda a, i: F.transform(F.slice("c", i + 2, F.size("c") - i - 1),
                                      lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))))
    )).alias("p")).select("p.*")
    return pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("reports")).where(
        F.col("reports") >= min_reports)


MOCODE_PAIR_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(string_split_regex(mocodes, '\\s+'), lambda x: x <> '')) AS codes
           FROM {q.INCIDENTS} WHERE mocodes IS NOT NULL),
c AS (SELECT rid, unnest(codes) AS code FROM r)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS reports
FROM c a JOIN c b ON a.rid = b.rid AND a.code < b.code
GROUP BY 1, 2 HAVING count(*) >= 10
"""
