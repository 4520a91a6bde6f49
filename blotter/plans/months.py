"""Calendar reports: busiest months, monthly and daily series, trends.

All of them count report rows of both exports together (repeats kept) by the
occurrence date, read strictly (see ``blotter.functions.dates``). Grouping
happens first, with partial aggregation before each shuffle, so the windows
that follow (ranks, lags, trailing sums) run over at most one row per area
and month or day - a size set by the calendar span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import (
    REPORT_DATE_FORMAT,
    REPORT_DATE_PATTERN,
    month_index,
    month_text,
    report_date,
    year_month_text,
    year_text,
)
from blotter.functions.codes import valid_clock_hour
from blotter.operators.ranking import top_n_per_group
from blotter.plans import duckdb_sql as q
from blotter.sources.tables import read_reports, table_path

TOP_MONTHS = 3


def _dated(spark: SparkSession, tables_dir: str, columns: list[str], keep_undated: bool = False) -> DataFrame:
    df = read_reports(spark, tables_dir, ["date_occ", *columns])
    df = df.withColumn("occ_date", report_date("date_occ")).drop("date_occ")
    return df if keep_undated else df.where(F.col("occ_date").isNotNull())


def top_months(incidents: DataFrame, n: int = TOP_MONTHS, by: tuple[str, ...] = ()) -> DataFrame:
    """Busiest ``n`` months of each year (within each ``by`` group), ties kept.

    ``incidents`` has an ``occ_date`` column; rows without a date form one
    group with NULL year and month.
    """
    monthly = (
        incidents.groupBy(*by, year_text("occ_date").alias("year"), month_text("occ_date").alias("month"))
        .agg(F.count("*").alias("crime_total"))
    )
    ranked = top_n_per_group(monthly, [*by, "year"], "crime_total", n, rank_col="ranking")
    return ranked.select(*by, "year", "month", "crime_total", "ranking")


def top_months_per_year(spark: SparkSession, tables_dir: str, n: int = TOP_MONTHS) -> DataFrame:
    """The ``n`` months with the most incidents in each year, over both exports, ties kept.

    Sorted by year, ranking, month. Undated rows form the NULL year.
    """
    incidents = _dated(spark, tables_dir, [], keep_undated=True)
    return top_months(incidents, n).orderBy("year", "ranking", "month")


# Spark SQL form of the same job, as chained steps over the two export views.
TOP_MONTHS_PER_YEAR_SPARK_SQL = """
WITH occurrences AS (
    SELECT CASE WHEN date_occ RLIKE :pattern THEN to_date(try_to_timestamp(date_occ, :fmt)) END AS occ_date
    FROM (SELECT date_occ FROM crimes_2010_2019 UNION ALL SELECT date_occ FROM crimes_2020_on)
),
monthly AS (
    SELECT date_format(occ_date, 'yyyy') AS year, date_format(occ_date, 'MM') AS month,
           count(*) AS crime_total
    FROM occurrences
    GROUP BY 1, 2
),
ranked AS (
    SELECT year, month, crime_total,
           rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS ranking
    FROM monthly
)
SELECT year, month, crime_total, ranking
FROM ranked
WHERE ranking <= :top_n
ORDER BY year, ranking, month
"""


def top_months_per_year_sql(spark: SparkSession, tables_dir: str, n: int = TOP_MONTHS) -> DataFrame:
    """The busiest-months result written as Spark SQL over named views of both exports."""
    for table in ("crimes_2010_2019", "crimes_2020_on"):
        spark.read.parquet(table_path(tables_dir, table)).createOrReplaceTempView(table)
    return spark.sql(
        TOP_MONTHS_PER_YEAR_SPARK_SQL,
        args={"pattern": REPORT_DATE_PATTERN, "fmt": REPORT_DATE_FORMAT, "top_n": n},
    )


def top_months_per_year_from_exports(spark: SparkSession, exports: list[str], n: int = TOP_MONTHS) -> DataFrame:
    """The busiest-months result read straight from headed CSV exports (declared schema)."""
    from blotter.sources.csv_exports import read_csv_export

    incidents = None
    for path in exports:
        part = read_csv_export(spark, path).select(report_date("date_occ").alias("occ_date"))
        incidents = part if incidents is None else incidents.unionByName(part)
    return top_months(incidents, n).orderBy("year", "ranking", "month")


TOP_MONTHS_PER_YEAR_SQL = f"""
WITH d AS (SELECT {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS}),
m AS (SELECT strftime(occ_date, '%Y') AS year, strftime(occ_date, '%m') AS month, count(*) AS crime_total
      FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INTEGER) AS ranking FROM m)
SELECT year, month, crime_total, ranking FROM r WHERE ranking <= 3 ORDER BY year, ranking, month
"""


def monthly_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per occurrence (year, month) as text; undated rows form the NULL row."""
    return (
        _dated(spark, tables_dir, [], keep_undated=True)
        .groupBy(year_text("occ_date").alias("year"), month_text("occ_date").alias("month"))
        .agg(F.count("*").alias("incidents"))
    )


MONTHLY_INCIDENT_COUNTS_SQL = f"""
WITH d AS (SELECT {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS})
SELECT strftime(occ_date, '%Y') AS year, strftime(occ_date, '%m') AS month, count(*) AS incidents
FROM d GROUP BY 1, 2
"""


def monthly_counts_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per area (text) and 'yyyy-MM' month, dated rows only."""
    return (
        _dated(spark, tables_dir, ["area"])
        .groupBy("area", year_month_text("occ_date").alias("year_month"))
        .agg(F.count("*").alias("incidents"))
    )


MONTHLY_COUNTS_BY_AREA_SQL = f"""
WITH d AS (SELECT area, {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS})
SELECT area, strftime(occ_date, '%Y-%m') AS year_month, count(*) AS incidents
FROM d WHERE occ_date IS NOT NULL GROUP BY 1, 2
"""


def top_months_per_area(spark: SparkSession, tables_dir: str, n: int = TOP_MONTHS) -> DataFrame:
    """The ``n`` busiest months of each year within each area, ties kept (dated rows only)."""
    return top_months(_dated(spark, tables_dir, ["area"]), n, by=("area",))


TOP_MONTHS_PER_AREA_SQL = f"""
WITH d AS (SELECT area, {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS}),
m AS (SELECT area, strftime(occ_date, '%Y') AS year, strftime(occ_date, '%m') AS month, count(*) AS crime_total
      FROM d WHERE occ_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY area, year ORDER BY crime_total DESC) AS INTEGER) AS ranking FROM m)
SELECT area, year, month, crime_total, ranking FROM r WHERE ranking <= 3
"""


def year_over_year_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly incidents per area with the previous year's count and the change in percent."""
    yearly = (
        _dated(spark, tables_dir, ["area"])
        .groupBy("area", F.year("occ_date").alias("year"))
        .agg(F.count("*").alias("incidents"))
    )
    w = Window.partitionBy("area").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("incidents").over(w)
    return yearly.select(
        "area", "year", "incidents",
        prev.alias("prev_incidents"),
    ).withColumn(
        "pct_change",
        F.try_divide(100.0 * (F.col("incidents") - F.col("prev_incidents")), F.col("prev_incidents")),
    )


YEAR_OVER_YEAR_BY_AREA_SQL = f"""
WITH d AS (SELECT area, {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS}),
y AS (SELECT area, CAST(year(occ_date) AS INTEGER) AS year, count(*) AS incidents
      FROM d WHERE occ_date IS NOT NULL GROUP BY 1, 2)
SELECT a.area, a.year, a.incidents, b.incidents AS prev_incidents,
       100.0 * (a.incidents - b.incidents) / b.incidents AS pct_change
FROM y a LEFT JOIN y b ON a.area = b.area AND b.year = a.year - 1
"""


def rolling_12_month_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and month with rows: that month's count and the trailing twelve-month total."""
    monthly = (
        _dated(spark, tables_dir, ["area"])
        .groupBy("area", month_index("occ_date").alias("_m"), year_month_text("occ_date").alias("year_month"))
        .agg(F.count("*").alias("incidents"))
    )
    w = Window.partitionBy("area").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select("area", "year_month", "incidents", F.sum("incidents").over(w).alias("rolling_12"))


ROLLING_12_MONTH_BY_AREA_SQL = f"""
WITH d AS (SELECT area, {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS}),
m AS (SELECT area, year(occ_date) * 12 + month(occ_date) - 1 AS mi, strftime(occ_date, '%Y-%m') AS year_month,
             count(*) AS incidents FROM d WHERE occ_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.area, a.year_month, a.incidents, CAST(sum(b.incidents) AS BIGINT) AS rolling_12
FROM m a JOIN m b ON a.area = b.area AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.area, a.year_month, a.incidents
"""


def area_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per area and year with twelve monthly counts m01..m12 (0 when none).

    Conditional counts in one aggregation: no pivot discovery pass and no
    second shuffle.
    """
    dated = _dated(spark, tables_dir, ["area"]).select("area", F.year("occ_date").alias("year"),
                                                      F.month("occ_date").alias("_month"))
    months = [F.count_if(F.col("_month") == m).alias(f"m{m:02d}") for m in range(1, 13)]
    return dated.groupBy("area", "year").agg(*months)


AREA_MONTH_PIVOT_SQL = f"""
WITH d AS (SELECT area, {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS})
SELECT area, CAST(year(occ_date) AS INTEGER) AS year,
{", ".join(f"CAST(count_if(month(occ_date) = {m}) AS BIGINT) AS m{m:02d}" for m in range(1, 13))}
FROM d WHERE occ_date IS NOT NULL GROUP BY 1, 2
"""


def daily_counts_moving_average(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Every calendar day from the first to the last occurrence date, with its count and trailing mean.

    avg_7 averages the day and the six before it that lie in the range. The
    trailing sum is built by sending each day's count to the days it
    contributes to (an offset explode and an aggregation), so no step runs a
    window over the whole table in one partition.
    """
    daily = _dated(spark, tables_dir, []).groupBy("occ_date").agg(F.count("*").alias("n"))
    bounds = daily.agg(F.min("occ_date").alias("lo"), F.max("occ_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("occ_date"), "lo", "hi")
    counts = spine.join(daily, "occ_date", "left").select(
        "occ_date", "lo", "hi", F.coalesce("n", F.lit(0)).alias("incidents")
    )
    spread = (
        counts.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "occ_date", "lo", "hi",
                      "incidents")
        .select(F.date_add("occ_date", F.col("_k")).alias("occ_date"), "lo", "hi", "incidents")
        .where(F.col("occ_date") <= F.col("hi"))
    )
    trailing = spread.groupBy("occ_date", "lo").agg(F.sum("incidents").alias("_s")).select(
        "occ_date", (F.col("_s") / (F.least(F.datediff("occ_date", "lo"), F.lit(days - 1)) + 1)).alias("avg_7")
    )
    return counts.join(trailing, "occ_date").select("occ_date", F.col("incidents").cast("long"), "avg_7")


DAILY_COUNTS_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS}),
daily AS (SELECT occ_date, count(*) AS n FROM d WHERE occ_date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(occ_date), max(occ_date), INTERVAL 1 DAY)) AS DATE) AS occ_date
          FROM daily),
c AS (SELECT s.occ_date, CAST(coalesce(daily.n, 0) AS BIGINT) AS incidents
      FROM spine s LEFT JOIN daily ON s.occ_date = daily.occ_date)
SELECT occ_date, incidents,
       avg(incidents) OVER (ORDER BY occ_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7
FROM c
"""


def parse_occurrence_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row with its occurrence date, year and month (NULL when unreadable)."""
    df = read_reports(spark, tables_dir, ["dr_no", "date_occ"], with_source=True)
    d = report_date("date_occ")
    return df.select("source", "dr_no", d.alias("occ_date")).select(
        "source", "dr_no", "occ_date", year_text("occ_date").alias("year"), month_text("occ_date").alias("month")
    )


PARSE_OCCURRENCE_DATES_SQL = f"""
WITH d AS (SELECT source, dr_no, {q.report_date('date_occ')} AS occ_date FROM {q.INCIDENTS})
SELECT source, dr_no, occ_date, strftime(occ_date, '%Y') AS year, strftime(occ_date, '%m') AS month FROM d
"""


def hour_of_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per hour of occurrence; rows without a valid clock time form the NULL hour."""
    df = read_reports(spark, tables_dir, ["time_occ"])
    return df.groupBy(valid_clock_hour("time_occ").alias("hour")).agg(F.count("*").alias("incidents"))


HOUR_OF_DAY_COUNTS_SQL = f"""
SELECT {q.valid_hour('time_occ')} AS hour, count(*) AS incidents FROM {q.INCIDENTS} GROUP BY 1
"""


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents by weekday (1 Monday .. 7 Sunday) and hour, dated rows with valid clock times."""
    df = _dated(spark, tables_dir, ["time_occ"]).select(
        (F.weekday("occ_date") + 1).alias("weekday"), valid_clock_hour("time_occ").alias("hour")
    )
    return df.where(F.col("hour").isNotNull()).groupBy("weekday", "hour").agg(F.count("*").alias("incidents"))


WEEKDAY_HOUR_COUNTS_SQL = f"""
WITH d AS (SELECT {q.report_date('date_occ')} AS occ_date, {q.valid_hour('time_occ')} AS hour FROM {q.INCIDENTS})
SELECT CAST(isodow(occ_date) AS INTEGER) AS weekday, hour, count(*) AS incidents
FROM d WHERE occ_date IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
"""
