"""Raw CSV feed lines: classifying and parsing them into typed report rows.

A feed file arrives as lines (file name, 1-based line number, text, arrival
time). Its line with the lowest number is the header; a later line equal to it is a repeated
header, a line of only white space is blank, and the rest are split as CSV
(comma separated, ``"`` quoting, doubled quotes inside quotes). A line that
does not give exactly 28 fields is malformed. Data fields follow the export's
column order; an empty field is NULL, integers may carry leading zeros, and a
number that does not read is NULL while text stays as written.

Everything runs as DataFrame expressions. An aggregation that keeps one line for each file in
every task finds the headers. Fields and their count come from ``from_csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import REPORT_FIELDS, ddl

BLANK_LINE = r"^\s*$"

CSV_LINE_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"}

_RAW_DDL = ddl([(name, T.StringType()) for name, _ in REPORT_FIELDS])

BAD_LINE = "_bad_line"


def has_all_fields(line: Column | str) -> Column:
    """Whether a line gives exactly the export's number of CSV fields, as the CSV parser itself counts them."""
    parsed = F.from_csv(line, f"{_RAW_DDL}, {BAD_LINE} string", CSV_LINE_OPTIONS | {"columnNameOfCorruptRecord": BAD_LINE})
    return parsed[BAD_LINE].isNull()


def read_text_feed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw feed files read as text: one row per line, with file path, position and arrival time.

    Text splits carry no line numbers, so ``line_pos`` is an increasing id
    set only on lines of each file's first split (it orders those lines,
    which is all the header rule needs). ``loaded_at`` is the file's
    modification time. The result feeds ``classify_lines(..., order="line_pos")``.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("line_pos"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def classify_lines(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """``lines`` with a ``kind`` column: header, repeated_header, blank, data or malformed.

    A file's header is its line with the lowest ``order``, whatever number that is.
    """
    first = lines.where(F.col(order).isNotNull()).groupBy("file_name").agg(
        F.min(order).alias("_first_no"), F.min_by("line", order).alias("_first_line"))
    # One row for each file goes to all tasks: lines dealt out by file would put a long file into one task.
    joined = lines.join(F.broadcast(first), "file_name", "left")
    kind = (
        F.when(F.col(order) == F.col("_first_no"), "header")
        .when(F.col("line") == F.col("_first_line"), "repeated_header")
        .when(F.col("line").rlike(BLANK_LINE), "blank")
        .when(has_all_fields("line"), "data")
        .otherwise("malformed")
    )
    return joined.withColumn("kind", kind).drop("_first_no", "_first_line")


def parse_fields(lines: DataFrame, keep: list[str], as_text: Sequence[str] = ()) -> DataFrame:
    """Data lines split into the 28 typed report columns, after the ``keep`` columns. Those in ``as_text`` stay as written."""
    raw = lines.select(*keep, F.from_csv("line", _RAW_DDL, CSV_LINE_OPTIONS).alias("_f"))
    typed = [
        (F.col(f"_f.{name}") if isinstance(t, T.StringType) or name in as_text else F.col(f"_f.{name}").try_cast(t)).alias(name)
        for name, t in REPORT_FIELDS
    ]
    return raw.select(*keep, *typed)


def parse_feed(lines: DataFrame, keep: list[str] | None = None, order: str = "line_no", as_text: Sequence[str] = ()) -> DataFrame:
    """Typed report rows of the data lines of ``lines``, with ``keep`` columns first."""
    keep = keep if keep is not None else ["file_name", "line_no"]
    data = classify_lines(lines, order).where(F.col("kind") == "data")
    return parse_fields(data, keep, as_text)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor blank but do not give 28 fields."""
    return classify_lines(lines).where(F.col("kind") == "malformed").select("file_name", "line_no", "line")
