"""Streaming jobs over report rows arriving as Parquet files.

Each job reads a folder into which report files arrive, keeps its progress
and state under a checkpoint location, and processes what is available
(``availableNow``) before stopping. Running it again with the same checkpoint
resumes where it stopped: files already processed are skipped and state is
restored, so nothing is lost or counted twice. Stop it at any point, restart
it, and the final table is the same.

Aggregates run in complete mode, and each micro-batch publishes a small result
table as a whole (the state holds one row per group), so readers never find half of one. Row
outputs use the file sink, whose commit log makes appends exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import month_text, report_date, year_text
from blotter.plans.stations import firearm_rows, summarise_by_division, with_station_distance
from blotter.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from blotter.sources.published import publish, read_published

#: Files a micro-batch takes at most, which bounds how much is done again after a failure.
FILES_PER_TRIGGER = 1_000


def report_stream(spark: SparkSession, incoming: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Report rows of the Parquet files arriving in ``incoming``, oldest files first."""
    return (
        spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
        .parquet(incoming)
    )


def _publish_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table)
    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_monthly_counts(spark: SparkSession, incoming: str, output: str, checkpoint: str) -> None:
    """Bring the monthly incident counts up to date with the files in ``incoming``.

    ``output`` holds (year, month, incidents); undated rows form the NULL row.
    """
    counts = report_stream(spark, incoming).select(report_date("date_occ").alias("d")).groupBy(
        year_text("d").alias("year"), month_text("d").alias("month")).agg(F.count("*").alias("incidents"))
    query = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_batch(output)).trigger(availableNow=True).start()
    )
    _run(query)


def run_division_distance(spark: SparkSession, incoming: str, stations: DataFrame, output: str,
                          checkpoint: str) -> None:
    """Bring the per-division firearm counts and mean station distance up to date.

    ``stations`` is a static table joined to the stream.
    """
    rows = firearm_rows(report_stream(spark, incoming).select("weapon_used_cd", "area", "lat", "lon"))
    summary = summarise_by_division(with_station_distance(rows, stations))
    query = (
        summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_batch(output)).trigger(availableNow=True).start()
    )
    _run(query)


def run_dedupe_reports(spark: SparkSession, incoming: str, output: str, checkpoint: str) -> None:
    """Append each report number's first arriving row to ``output``; later copies are dropped.

    Seen report numbers live in the streaming state, so they are remembered
    across restarts. The state grows with the number of distinct reports;
    for large volumes configure the RocksDB state store provider.
    """
    firsts = report_stream(spark, incoming).dropDuplicates(["dr_no"])
    query = (
        firsts.writeStream.outputMode("append").format("parquet").option("path", output)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(query)


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts or distances that a job has published."""
    return read_published(spark, output)


def read_deduped(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(output).select(*REPORT_COLUMNS)
