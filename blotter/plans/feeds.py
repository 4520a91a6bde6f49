"""Jobs over the raw CSV feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import has_position, is_firearm
from blotter.functions.dates import report_date
from blotter.plans.dayparts import ROADWAY_PREMISES, daypart_counts
from blotter.plans.stations import summarise_by_division, with_station_distance
from blotter.schemas import EXPORT_HEADER, LOOKUP_SCHEMAS, ddl
from blotter.session import work_dir
from blotter.sources.feed import CSV_LINE_OPTIONS, classify_lines, malformed_lines, parse_feed, parse_fields, read_text_feed
from blotter.sources.tables import read_feed_lines, read_stations


def parse_feed_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed report rows of every data line, keyed by file name and line number.

    Lines without 28 fields are written, with their file and line number, to
    ``quarantine`` (a fresh folder under the shared checkpoint folder when not
    given) as Parquet.
    """
    lines = read_feed_lines(spark, tables_dir)
    malformed_lines(lines).write.mode("errorifexists").parquet(quarantine or work_dir(spark, "feed-quarantine"))
    return parse_feed(lines)


def feed_file_audit(spark: SparkSession, tables_dir: str, expected_header: str = EXPORT_HEADER) -> DataFrame:
    """Per feed file: whether its header is the expected one and how its other lines split by kind."""
    kinds = classify_lines(read_feed_lines(spark, tables_dir))
    counts = {k: F.count_if(F.col("kind") == k) for k in ("data", "repeated_header", "blank", "malformed")}
    return kinds.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.max(F.when(F.col("kind") == "header", F.col("line") == F.lit(expected_header))).alias("header_ok"),
        counts["data"].alias("data_lines"),
        counts["repeated_header"].alias("repeated_headers"),
        counts["blank"].alias("blank_lines"),
        counts["malformed"].alias("malformed_lines"),
    )


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file, the latest filing date it carries and the hours from the start of that day to the file's arrival.

    Both are clock times, without time zones. A file without a readable filing date has neither.
    """
    lines = classify_lines(read_feed_lines(spark, tables_dir))
    data = parse_fields(lines.withColumn("line", F.when(F.col("kind") == "data", F.col("line"))), ["file_name", "loaded_at"])
    files = data.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"), F.max(report_date("date_rptd")).alias("latest_filed"))
    arrived = F.col("loaded_at")
    seconds = (F.datediff(F.to_date(arrived), "latest_filed") * 86_400 + F.hour(arrived) * 3_600 + F.minute(arrived) * 60
               + F.extract(F.lit("SECOND"), arrived).cast("double"))
    return files.withColumn("lag_hours", seconds / 3_600)


def incidents_by_daypart_from_lines(spark: SparkSession, tables_dir: str,
                                    premises: int = ROADWAY_PREMISES) -> DataFrame:
    """Day-part counts of premises-101 incidents computed from the raw feed lines."""
    rows = parse_feed(read_feed_lines(spark, tables_dir), keep=[])
    return daypart_counts(rows.select("premis_cd", "time_occ"), premises)


def division_distance_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-division firearm count and mean station distance, from the raw feed lines.

    A weapon is a firearm by its code as written, so ``0102`` isn't one. Rows
    without a position count, but have no distance.
    """
    rows = parse_feed(read_feed_lines(spark, tables_dir), keep=[], as_text=["weapon_used_cd"])
    return _division_distance(rows, read_stations(spark, tables_dir))


def division_distance_from_text(spark: SparkSession, reports: str | list[str], stations: str | list[str]) -> DataFrame:
    """The same summary from text files: report exports and the station table, each file under a header line."""
    rows = parse_feed(read_text_feed(spark, reports), keep=[], order="line_pos", as_text=["weapon_used_cd"])
    lines = classify_lines(read_text_feed(spark, stations), order="line_pos").where(~F.col("kind").isin("header", "repeated_header", "blank"))
    schema = ddl([(f.name, f.dataType) for f in LOOKUP_SCHEMAS["police_stations"]])
    return _division_distance(rows, lines.select(F.from_csv("line", schema, CSV_LINE_OPTIONS).alias("s")).select("s.*"))


def _division_distance(rows: DataFrame, stations: DataFrame) -> DataFrame:
    rows = rows.select("weapon_used_cd", "area", "lat", "lon")
    firearms = rows.where(is_firearm("weapon_used_cd") & F.coalesce(has_position(), F.lit(True)))
    distances = with_station_distance(firearms, stations.select("prec", "division", "x", "y"))
    return summarise_by_division(distances).orderBy(F.desc("incidents_total"), "division")


def incidents_by_daypart_from_text(spark: SparkSession, paths: str | list[str],
                                   premises: int = ROADWAY_PREMISES) -> DataFrame:
    """Day-part counts of premises-101 incidents read straight from raw CSV text files.

    Each file's first line is its header; repeated headers, blank and
    malformed lines drop as for the feed-line table.
    """
    rows = parse_feed(read_text_feed(spark, paths), keep=[], order="line_pos")
    return daypart_counts(rows.select("premis_cd", "time_occ"), premises)
