"""Streaming jobs over raw feed files arriving as Parquet line files.

Every arriving file holds all lines of one or more received feed files (file name,
line number, text, arrival time); files are taken oldest first. A
micro-batch always holds whole files, so the per-file header rules of
``blotter.sources.feed`` apply inside each batch.

Row and partial-count outputs are written by ``foreachBatch`` into a
``batch_id=<n>`` partition with overwrite: if a batch is replayed after a
failure or restart, it replaces its own earlier output, so every line lands
exactly once. Progress lives under the checkpoint location; running again
resumes with the files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.codes import day_part
from blotter.functions.dates import report_date
from blotter.plans.dayparts import ROADWAY_PREMISES
from blotter.schemas import FEED_SCHEMA
from blotter.sources.feed import parse_feed

#: Files a micro-batch takes at most, which bounds how much is done again after a failure.
FILES_PER_TRIGGER = 1_000
LATENESS_DAYS = 30


def feed_stream(spark: SparkSession, incoming: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(incoming)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _write_batch(output: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def run_feed_ingest(spark: SparkSession, incoming: str, output: str, checkpoint: str) -> None:
    """Append the typed report rows of newly arrived feed files to the Parquet table ``output``."""
    query = (
        feed_stream(spark, incoming).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output, parse_feed)).trigger(availableNow=True).start()
    )
    _run(query)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch_id")


def _daypart_partials(premises: int):
    def transform(batch: DataFrame) -> DataFrame:
        rows = parse_feed(batch, keep=[]).where(F.col("premis_cd") == premises)
        return rows.groupBy(day_part("time_occ").alias("day_part")).agg(F.count("*").alias("count"))
    return transform


def run_feed_daypart_counts(spark: SparkSession, incoming: str, output: str, checkpoint: str,
                            premises: int = ROADWAY_PREMISES) -> None:
    """Add the day-part counts of premises-101 rows of newly arrived feed files to ``output``."""
    query = (
        feed_stream(spark, incoming).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output, _daypart_partials(premises))).trigger(availableNow=True).start()
    )
    _run(query)


def read_daypart_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current day-part counts: the sum of every batch's partial counts."""
    return spark.read.parquet(output).groupBy("day_part").agg(F.sum("count").alias("count"))


def _daily_arrivals(lateness_days: int):
    def transform(batch: DataFrame) -> DataFrame:
        occurred, filed = report_date("date_occ"), report_date("date_rptd")
        late = F.coalesce(F.datediff(filed, occurred) > lateness_days, F.lit(False))
        rows = parse_feed(batch, keep=[]).select(occurred.alias("occ_date"), late.alias("late")).where("occ_date is not null")
        return rows.groupBy("occ_date", "late").agg(F.count("*").alias("incidents"))
    return transform


def run_late_window_counts(spark: SparkSession, incoming: str, output: str, checkpoint: str,
                           lateness_days: int = LATENESS_DAYS) -> None:
    """Add the daily counts, by occurrence date, of newly arrived feed files to ``output``; late reports count apart.

    A report is late if it was filed more than ``lateness_days`` days after it
    occurred. Its own dates decide, not what has arrived before, so the counts
    are the same however files come in. A report without a readable
    filing date isn't late.
    """
    query = (
        feed_stream(spark, incoming).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output, _daily_arrivals(lateness_days))).trigger(availableNow=True).start()
    )
    _run(query)


def read_late_window_counts(spark: SparkSession, output: str, late: bool = False) -> DataFrame:
    """Current daily counts of the reports that came in time, or of the late ones."""
    return spark.read.parquet(output).where(F.col("late") == late).groupBy("occ_date").agg(F.sum("incidents").alias("incidents"))
