"""Upkeep of reports stored by month: bring in received feed files and rewrite only the months they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.ingest import current_rows, latest_feed_rows
from blotter.schemas import REPORT_COLUMNS
from blotter.session import work_dir
from blotter.sources.feed import malformed_lines
from blotter.sources.month_store import Month, in_months, read_months, with_month, write_months
from blotter.sources.tables import read_feed_lines, staged


def _months(*parts: DataFrame) -> set[Month]:
    """The different months of ``parts``; there are no more than the calendar has."""
    return {(r.year, r.month) for part in parts for r in part.select("year", "month").distinct().collect()}


def quarantine_lines(lines: DataFrame, folder: str) -> None:
    """Writes malformed feed lines, one partition for each file; a file that comes again replaces its own."""
    bad = malformed_lines(lines).repartition("file_name")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(folder)


def refresh_months(spark: SparkSession, store: str, lines: DataFrame, quarantine: str) -> DataFrame:
    """(year, month, reports_before, reports_after): months that hold a report of the feed or lose one to it.

    ``lines`` are the feed's raw lines, and ``store`` holds one report for each
    number, by month. A feed report takes the place of the stored one with its
    number, also if that lies in another month. Only months in which some report
    changes are written, so feeding the same files again writes nothing. Lines without 28
    fields go to ``quarantine``.

    Looking for stored numbers reads one column of all months; whole reports are read
    only from the months concerned.
    """
    quarantine_lines(lines, quarantine)
    arrived = staged(with_month(latest_feed_rows(lines)), "feed-reports")
    # Staged, few numbers are known to be few, and whole reports needn't be shuffled to find them.
    known = staged(read_months(spark, store).select("dr_no", "year", "month").join(arrived.select("dr_no"), "dr_no", "left_semi"), "stored-numbers")
    touched, numbers = _months(arrived, known), known.select("dr_no")
    stored = read_months(spark, store, touched)

    row = F.struct(*REPORT_COLUMNS)
    new = arrived.select("dr_no", row.alias("new"), "year", "month")
    old = stored.join(numbers, "dr_no", "left_semi").select("dr_no", row.alias("old"), F.struct("year", "month").alias("from"))
    replaced = staged(new.join(old, "dr_no", "left").select(
        "year", "month", "from", F.col("old").isNotNull().alias("known"), F.col("new").eqNullSafe(F.col("old")).alias("same")), "replaced-reports")

    gone = replaced.where("known").select("from.*")
    parts = [stored.select("year", "month", F.lit(1).alias("before"), F.lit(1).alias("after")),
             gone.select("year", "month", F.lit(0), F.lit(-1)), replaced.select("year", "month", F.lit(0), F.lit(1))]
    counts = parts[0].union(parts[1]).union(parts[2]).groupBy("year", "month").agg(
        F.sum("before").alias("reports_before"), F.sum("after").alias("reports_after"))
    report = staged(counts, "refreshed-months")

    changed = _months(replaced.where("NOT same"), replaced.where("known AND NOT same").select("from.*"))
    if changed:
        kept = read_months(spark, store, changed).join(numbers, "dr_no", "left_anti")
        write_months(arrived.where(in_months(changed)), store, changed, kept=kept)
    return report


def refresh_months_from_feed(spark: SparkSession, tables_dir: str, store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Store the current reports by month, then bring in the received feed files; returns each touched month's count before and after.

    An existing ``store`` is refreshed as it is. Without one, a fresh folder under
    the shared checkpoint folder is filled first.
    """
    if store is None:
        store = f"{work_dir(spark, 'reports-by-month')}/reports"
        write_months(with_month(current_rows(spark, tables_dir)), store, once=True)
    return refresh_months(spark, store, read_feed_lines(spark, tables_dir), quarantine or f"{work_dir(spark, 'feed-quarantine')}/lines")


REFRESH_MONTHS_FROM_FEED_SQL = """
WITH current AS (
    SELECT DISTINCT dr_no, date_occ FROM crimes_2020_on
    UNION ALL
    SELECT DISTINCT dr_no, date_occ FROM crimes_2010_2019 WHERE dr_no NOT IN (SELECT dr_no FROM crimes_2020_on)),
lines AS (
    SELECT *, first_value(line) OVER (PARTITION BY file_name ORDER BY line_no) AS header FROM crime_feed_lines),
-- A field is a quoted text with doubled quotes inside, or text without commas.
fields AS (
    SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"][^,]*|),') AS f FROM lines
    WHERE line <> header AND trim(line, E' \\t\\r\\n\\f\\v') <> ''),
feed AS (
    SELECT TRY_CAST(rtrim(f[1], ',') AS BIGINT) AS dr_no, rtrim(f[3], ',') AS date_occ, loaded_at, file_name, line_no
    FROM fields WHERE len(f) = 28),
latest AS (
    SELECT dr_no, date_occ FROM feed WHERE dr_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1),
moves AS (
    SELECT date_occ, 1 AS before, CASE WHEN dr_no IN (SELECT dr_no FROM latest) THEN 0 ELSE 1 END AS after,
           dr_no IN (SELECT dr_no FROM latest) AS touched FROM current
    UNION ALL SELECT date_occ, 0, 1, true FROM latest),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                   THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS d FROM moves)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(before) AS BIGINT) AS reports_before, CAST(sum(after) AS BIGINT) AS reports_after
FROM dated GROUP BY 1, 2 HAVING bool_or(touched)
"""
