"""Jobs over long raw text archives of report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import work_dir
from blotter.sources.archives import read_numbered_lines
from blotter.sources.feed import classify_lines, parse_fields
from blotter.sources.tables import staged


def archive_reject_lines(spark: SparkSession, paths: str | list[str], reports: str | None = None) -> DataFrame:
    """(line_number, reason, line): every line of a text archive that is no report, as written, to be found and sent again.

    ``reason`` is header (also where the first line comes again), blank or
    malformed. The report lines are parsed and written to the Parquet folder ``reports``
    with their line numbers; without it, to a fresh folder under the shared checkpoint
    folder. Lines added at the end of an archive change no earlier number. With
    several files, each has its own numbers and header.
    """
    lines = staged(classify_lines(read_numbered_lines(spark, paths)), "archive-kinds")
    parsed = parse_fields(lines.where("kind = 'data'"), ["file_name", "line_no"]).withColumnRenamed("line_no", "line_number")
    parsed.write.mode("errorifexists").parquet(reports or work_dir(spark, "archive-reports"))
    reason = F.when(F.col("kind") == "repeated_header", "header").otherwise(F.col("kind"))
    return lines.where("kind != 'data'").select(F.col("line_no").alias("line_number"), reason.alias("reason"), "line")


ARCHIVE_REJECT_LINES_SQL = r"""
WITH archive AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS line_number, regexp_replace(line, '[\r\n]', ' ', 'g') AS line FROM crime_feed_lines),
reasons AS (
    SELECT line_number, line, CASE
        WHEN line = (SELECT line FROM archive WHERE line_number = 1) THEN 'header'
        WHEN trim(line, E' \t\r\n\f\v') = '' THEN 'blank'
        WHEN len(regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"][^,]*|),')) <> 28 THEN 'malformed' END AS reason
    FROM archive)
SELECT line_number, reason, line FROM reasons WHERE reason IS NOT NULL
"""
