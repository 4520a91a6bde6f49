"""Jobs that write tables: CSV ingest, partitioned layout and keyed merges.

Each takes its output folder as an argument (the registered forms use a fresh
folder under the session's shared checkpoint folder) and returns the written
data read back. Writes are whole-dataset or partition overwrites, so a job
that is retried or re-run leaves the same table behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import report_date
from blotter.operators.merge import latest_per_key, upsert
from blotter.schemas import LOOKUP_SCHEMAS, NEWER_SOURCE, OLDER_SOURCE, REPORT_COLUMNS, REPORT_SCHEMA, SOURCES
from blotter.session import work_dir
from blotter.sources.csv_exports import read_csv_export
from blotter.sources.feed import parse_feed
from blotter.sources.inferred_csv import infer_types, read_records
from blotter.sources.published import path_exists
from blotter.sources.tables import read_feed_lines, read_reports, read_table, staged, table_path


def ingest_csv_exports(spark: SparkSession, exports: dict[str, str], output: str,
                       mode: str = "errorifexists", multi_line: bool = False) -> DataFrame:
    """Convert headed CSV exports into one Parquet dataset each, with the declared schema.

    ``exports`` maps a source name ('2010_2019', '2020_on') to its CSV path;
    each becomes ``<output>/<table>.parquet``, so ``output`` is itself a
    warehouse folder. The default mode refuses to overwrite an existing
    target; pass ``mode='overwrite'`` to replace it. With ``multi_line``, quoted
    fields may hold line breaks, and each file is read in one task. Returns the written
    datasets read back, with a ``source`` column.
    """
    for source, path in exports.items():
        read_csv_export(spark, path, multi_line=multi_line).write.mode(mode).parquet(table_path(output, SOURCES[source]))
    return read_reports(spark, output, with_source=True, sources=list(exports))


def ingest_lookup_exports(spark: SparkSession, exports: dict[str, str], output: str, mode: str = "errorifexists") -> DataFrame:
    """Convert headed CSV exports of the lookup tables into one Parquet dataset each, with declared schemas.

    ``exports`` maps table names (geocodes, zip_incomes, police_stations) to
    CSV paths; each becomes ``<output>/<table>.parquet``. An existing target
    is only replaced with ``mode='overwrite'``. Returns the written datasets read back
    together, with their name in ``dataset`` and NULL in columns that one doesn't have.
    """
    read = []
    for name, path in exports.items():
        read_csv_export(spark, path, LOOKUP_SCHEMAS[name], multi_line=True).write.mode(mode).parquet(table_path(output, name))
        read.append(read_table(spark, output, name).select(F.lit(name).alias("dataset"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read)


def ingest_csv_inferred(spark: SparkSession, paths: str | list[str], output: str, mode: str = "errorifexists", multi_line: bool = False) -> DataFrame:
    """Turn headed CSV files of one layout, but unknown types, into the Parquet dataset ``output``.

    Each column gets the narrowest type that fits its values in all files; see
    ``blotter.sources.inferred_csv``. Returns one row for each column with that type and the number of files
    in which it is a number or text, so that conflicts show. An existing target is
    only replaced with ``mode='overwrite'``, and otherwise found before anything is read.
    """
    if mode == "errorifexists" and path_exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    records = read_records(spark, paths, multi_line)
    types = staged(infer_types(records), "csv-types")
    merged = {r.position: r.type for r in types.collect()}
    typed = [F.col(c).cast(merged[k]).alias(name) for k, (c, name) in enumerate(zip(records.columns, records.names), 1)]
    records.rows.select(*typed).write.mode(mode).parquet(output)
    return types


def write_incidents_by_month(spark: SparkSession, tables_dir: str, output: str | None = None,
                             partitions: int | None = None) -> DataFrame:
    """Write all reports as Parquet partitioned by occurrence year and month, then read it back.

    Undated rows land in the NULL partition. Only the partitions being
    written are replaced (dynamic partition overwrite), so re-running for one
    period leaves the others untouched. Rows are range-partitioned on (year,
    month, report number) before the write: each task holds a contiguous
    slice of one or two months and writes a file or two, and a month with a
    third of all rows is cut into as many slices as its size needs.
    ``partitions`` sets the number of slices (default: the session's shuffle
    partitions).
    """
    path = output or work_dir(spark, "incidents-by-month")
    rows = read_reports(spark, tables_dir)
    d = report_date("date_occ")
    dated = rows.withColumns({"occ_year": F.year(d), "occ_month": F.month(d)})
    keys = ["occ_year", "occ_month", "dr_no"]
    ranged = dated.repartitionByRange(partitions, *keys) if partitions else dated.repartitionByRange(*keys)
    (
        ranged
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("occ_year", "occ_month").parquet(path)
    )
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField("occ_year", T.IntegerType()),
                           T.StructField("occ_month", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report number: the newer export's copy when present, else the older one."""
    older = read_reports(spark, tables_dir, REPORT_COLUMNS, sources=[OLDER_SOURCE])
    newer = read_reports(spark, tables_dir, REPORT_COLUMNS, sources=[NEWER_SOURCE])
    return upsert(older, newer, "dr_no")


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``current_table`` with repeated ones kept, for jobs that drop copies in a shuffle of their own.

    Only report numbers are shuffled here, as long as few reports are in both exports.
    """
    older = read_reports(spark, tables_dir, REPORT_COLUMNS, sources=[OLDER_SOURCE])
    newer = read_reports(spark, tables_dir, REPORT_COLUMNS, sources=[NEWER_SOURCE])
    resent = staged(older.select("dr_no").join(newer.select("dr_no"), "dr_no", "left_semi").distinct(), "resent-numbers")
    return newer.unionByName(older.join(resent, "dr_no", "left_anti"))


def merge_current_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the current report table (newer export wins per report number) and read it back."""
    path = output or work_dir(spark, "current-reports")
    current_table(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def latest_feed_rows(lines: DataFrame) -> DataFrame:
    """One parsed feed row per report number: latest arrival, then highest file name, then line."""
    feed = parse_feed(lines, keep=["loaded_at", "file_name", "line_no"])
    feed = feed.where(F.col("dr_no").isNotNull())
    latest = latest_per_key(feed, "dr_no", ["loaded_at", "file_name", "line_no"])
    return latest.select(*REPORT_COLUMNS)


def merge_feed_into_current(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the parsed feed into the current report table (feed copies win) and read it back."""
    path = output or work_dir(spark, "current-with-feed")
    merged = upsert(current_table(spark, tables_dir), latest_feed_rows(read_feed_lines(spark, tables_dir)), "dr_no")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


MERGE_CURRENT_REPORTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM crimes_2020_on)
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM crimes_2010_2019) o WHERE o.dr_no NOT IN (SELECT dr_no FROM crimes_2020_on)
"""

WRITE_INCIDENTS_BY_MONTH_SQL = """
WITH i AS (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_on),
d AS (SELECT *, CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                     THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS _d FROM i)
SELECT * EXCLUDE (_d), CAST(year(_d) AS INTEGER) AS occ_year, CAST(month(_d) AS INTEGER) AS occ_month FROM d
"""
