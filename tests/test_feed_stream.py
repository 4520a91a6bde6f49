"""Streaming feed jobs over several files. All feed lines are made up for the test."""

import datetime
import os

import pytest

from blotter.plans import feeds
from blotter.schemas import EXPORT_HEADER, FEED_SCHEMA, REPORT_COLUMNS
from blotter.streaming import feed as jobs

DAY = "{:%m/%d/%Y} 12:00:00 AM"


def line(number, occurred, filed, premises=101, time="0830"):
    fields = dict.fromkeys(REPORT_COLUMNS, "") | {
        "dr_no": str(number), "date_occ": DAY.format(occurred), "date_rptd": DAY.format(filed) if filed else "", "time_occ": time,
        "premis_cd": str(premises), "lat": "34.0", "lon": "-118.0"}
    return ",".join(fields.values())


@pytest.fixture(scope="module")
def files():
    """Five files over many years, the oldest reports in the last one. Every third report is filed 31 days after it occurred."""
    made = []
    for f in range(5):
        lines = [EXPORT_HEADER]
        for i in range(12):
            day = datetime.date(2024 - 3 * f, 1 + i, 5)
            lines.append(line(100 * f + i, day, day + datetime.timedelta(days=31 if i % 3 == 0 else 30)))
        lines += ["", EXPORT_HEADER, "cut,off", line(100 * f + 50, datetime.date(2020, 1, 1), None)]
        made.append([(f"file{f}.csv", n, text, datetime.datetime(2025, 1, 1 + f)) for n, text in enumerate(lines, 1)])
    return made


def arrive(spark, incoming, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)


@pytest.mark.parametrize("batches", [[5], [1, 1, 1, 1, 1], [2, 3]])
def test_late_reports_are_the_same_however_files_arrive(spark, files, scratch, batches):
    incoming, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "state"))
    waiting = list(files)
    for n in batches:
        for _ in range(n):
            arrive(spark, incoming, waiting.pop(0))
        jobs.run_late_window_counts(spark, incoming, output, checkpoint)
    timely = {r.occ_date: r.incidents for r in jobs.read_late_window_counts(spark, output).collect()}
    late = {r.occ_date: r.incidents for r in jobs.read_late_window_counts(spark, output, late=True).collect()}
    days = [datetime.date(2024 - 3 * f, 1 + i, 5) for f in range(5) for i in range(12)]
    assert late == {d: 1 for d in days if d.month % 3 == 1}
    assert timely == {d: 1 for d in days if d.month % 3 != 1} | {datetime.date(2020, 1, 1): 5}


def test_a_batch_done_again_after_a_failure_counts_once(spark, files, scratch, monkeypatch):
    incoming, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "state"))
    for rows in files[:2]:
        arrive(spark, incoming, rows)
    jobs.run_feed_ingest(spark, incoming, output, checkpoint)
    for rows in files[2:]:
        arrive(spark, incoming, rows)
    whole = jobs._write_batch

    def failing(path, transform):
        def write(batch, batch_id):
            whole(path, transform)(batch, batch_id)
            raise RuntimeError("stopped after the rows were written, before the batch was marked as done")
        return write

    monkeypatch.setattr(jobs, "_write_batch", failing)
    with pytest.raises(Exception, match="stopped after the rows"):
        jobs.run_feed_ingest(spark, incoming, output, checkpoint)
    monkeypatch.setattr(jobs, "_write_batch", whole)
    jobs.run_feed_ingest(spark, incoming, output, checkpoint)
    got = sorted((r.file_name, r.line_no) for r in jobs.read_ingested(spark, output).collect())
    assert got == sorted((name, n) for rows in files for name, n, text, _ in rows if text.count(",") == 27 and text != EXPORT_HEADER)


def test_arrival_lag(spark, files, scratch):
    extra = [("empty.csv", 1, EXPORT_HEADER, datetime.datetime(2025, 1, 1, 6, 30))]
    spark.createDataFrame([r for f in files for r in f] + extra, FEED_SCHEMA).write.parquet(os.path.join(scratch, "crime_feed_lines.parquet"))
    got = {r.file_name: (r.latest_filed, r.lag_hours) for r in feeds.feed_arrival_lag(spark, scratch).collect()}
    filed = datetime.date(2024, 12, 5) + datetime.timedelta(days=30)
    assert got["file0.csv"] == (filed, (datetime.date(2025, 1, 1) - filed).days * 24.0)
    assert got["empty.csv"] == (None, None) and len(got) == 6
