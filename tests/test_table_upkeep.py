"""Published tables, reports stored by month, text archives and CSV files of unknown types, with rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import archives, curated, ingest, refresh
from blotter.schemas import EXPORT_HEADER, FEED_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from blotter.sources import archives as archive_lines
from blotter.sources import inferred_csv, month_store
from blotter.sources.feed import classify_lines
from blotter.sources.published import publish, read_published, versions
from conftest import assert_same_rows, duck


def report(dr_no: int, date_occ: str | None, **others) -> tuple:
    values = dict.fromkeys(REPORT_COLUMNS) | {"dr_no": dr_no, "date_occ": date_occ, "area": "01", "location": "1 A ST"} | others
    return tuple(values.values())


def feed_line(dr_no: object, date_occ: str, location: str = "1 A ST") -> str:
    fields = dict.fromkeys(REPORT_COLUMNS, "") | {"dr_no": str(dr_no), "date_occ": date_occ, "area": "01", "location": location}
    return ",".join(fields.values())


def files_of(store: str) -> set[str]:
    return {f for _, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def test_readers_see_whole_versions_only(spark, scratch):
    table = os.path.join(scratch, "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, table)
    assert publish(spark.range(3), table) == 1
    old = read_published(spark, table)
    with pytest.raises(Exception):
        publish(spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id")), table)
    assert read_published(spark, table).count() == 3 and versions(spark, table) == [1]
    publish(spark.range(7), table)
    assert read_published(spark, table).count() == 7 and old.count() == 3


def test_feed_rewrites_only_the_months_it_changes(spark, scratch):
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    march, april, may, june = (f"{m:02d}/10/2015 12:00:00 AM" for m in (3, 4, 5, 6))
    rows = [report(1, march), report(2, march), report(3, april), report(4, may), report(5, None), report(6, "2015-03-01")]
    month_store.write_months(month_store.with_month(spark.createDataFrame(rows, REPORT_SCHEMA)), store)
    before = month_store.month_folders(spark, store)
    assert set(before) == {(2015, 3), (2015, 4), (2015, 5), (None, None)}

    lines = [EXPORT_HEADER, feed_line(2, april), feed_line(7, june), feed_line(4, may), EXPORT_HEADER, " ", "1,2", feed_line("x", march), feed_line(7, june, "2 B ST")]
    feed = spark.createDataFrame([("f", k + 5, line, None) for k, line in enumerate(lines)], FEED_SCHEMA)  # the header isn't line 1
    got = {tuple(r) for r in refresh.refresh_months(spark, store, feed, quarantine).collect()}
    # 2 moves from March to April, 7 is new, and 4 comes again as it was.
    assert got == {(2015, 3, 2, 1), (2015, 4, 1, 2), (2015, 5, 1, 1), (2015, 6, 0, 1)}
    after = month_store.month_folders(spark, store)
    assert {m for m in after if after[m] != before.get(m)} == {(2015, 3), (2015, 4), (2015, 6)}
    stored = {r.dr_no: (r.month, r.location) for r in month_store.read_months(spark, store).collect()}
    assert stored == {1: (3, "1 A ST"), 2: (4, "1 A ST"), 3: (4, "1 A ST"), 4: (5, "1 A ST"), 5: (None, "1 A ST"), 6: (None, "1 A ST"), 7: (6, "2 B ST")}
    assert [(r.line, r.file_name) for r in spark.read.parquet(quarantine).collect()] == [("1,2", "f")]

    files = files_of(store)
    again = refresh.refresh_months(spark, store, feed, quarantine).collect()
    assert files_of(store) == files and all(r.reports_before == r.reports_after for r in again)
    assert spark.read.parquet(quarantine).count() == 1


def test_a_month_that_loses_all_reports_goes(spark, scratch):
    store = os.path.join(scratch, "store")
    month_store.write_months(month_store.with_month(spark.createDataFrame([report(1, "03/10/2015 12:00:00 AM")], REPORT_SCHEMA)), store)
    feed = spark.createDataFrame([("f", 1, EXPORT_HEADER, None), ("f", 2, feed_line(1, "no date"), None)], FEED_SCHEMA)
    got = {tuple(r) for r in refresh.refresh_months(spark, store, feed, os.path.join(scratch, "q")).collect()}
    assert got == {(2015, 3, 1, 0), (None, None, 0, 1)}
    assert set(month_store.month_folders(spark, store)) == {(None, None)}


def test_refresh_from_feed_matches_sql(spark, tables_dir, duckdb_con, scratch):
    store = os.path.join(scratch, "store")
    assert_same_rows(refresh.refresh_months_from_feed(spark, tables_dir), refresh.REFRESH_MONTHS_FROM_FEED_SQL, duckdb_con)
    # With a store of its own the job fills nothing, so an empty one ends up with the feed's reports alone.
    counts = refresh.refresh_months_from_feed(spark, tables_dir, store)
    assert counts.where("reports_before > 0").isEmpty()
    assert month_store.read_months(spark, store).count() == counts.agg(F.sum("reports_after")).first()[0]


def test_curated_incidents_match_sql(spark, tables_dir, odd_tables_dir, duckdb_con, scratch):
    assert_same_rows(curated.curated_incidents(spark, tables_dir), curated.CURATED_INCIDENTS_SQL, duckdb_con)
    con, table = duck(odd_tables_dir), os.path.join(scratch, "curated")
    for _ in range(2):  # a second run gives the same table
        assert_same_rows(curated.curated_incidents(spark, odd_tables_dir, table), curated.CURATED_INCIDENTS_SQL, con)


def test_lines_keep_their_numbers_over_many_splits(spark, scratch):
    lines = [f"line {k} " + "x" * (k % 97) for k in range(20_000)]
    for name, count in (("a.txt", 20_000), ("b.txt", 7), ("empty.txt", 0)):
        with open(os.path.join(scratch, name), "w") as f:
            f.writelines(line + "\n" for line in lines[:count])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
        numbered = archive_lines.read_numbered_lines(spark, scratch)
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {("a.txt", k + 1): line for k, line in enumerate(lines)} | {("b.txt", k + 1): line for k, line in enumerate(lines[:7])}


def test_archive_lists_what_is_no_report(spark, scratch):
    archive, good = os.path.join(scratch, "archive.txt"), os.path.join(scratch, "reports")
    lines = [EXPORT_HEADER, feed_line(1, "x"), "", " \t", "1,2,3", EXPORT_HEADER, feed_line(2, "x"), "1,2,3", '"cut off']
    with open(archive, "w") as f:
        f.write("\n".join(lines))
    got = sorted(tuple(r) for r in archives.archive_reject_lines(spark, archive, good).collect())
    assert got == [(1, "header", EXPORT_HEADER), (3, "blank", ""), (4, "blank", " \t"), (5, "malformed", "1,2,3"), (6, "header", EXPORT_HEADER),
                   (8, "malformed", "1,2,3"), (9, "malformed", '"cut off')]
    assert sorted((r.line_number, r.dr_no) for r in spark.read.parquet(good).collect()) == [(2, 1), (7, 2)]


def test_an_archive_in_parts_is_one_archive(spark, scratch):
    archive = os.path.join(scratch, "archive")
    os.mkdir(archive)
    for name, lines in {"part-00000-a.txt": [EXPORT_HEADER, "1,2"], "part-100000-a.txt": ["", EXPORT_HEADER], "part-99999-a.txt": [feed_line(1, "x"), "3"]}.items():
        with open(os.path.join(archive, name), "w") as f:
            f.writelines(line + "\n" for line in lines)
    got = sorted(tuple(r) for r in archives.archive_reject_lines(spark, archive, os.path.join(scratch, "reports")).collect())
    assert got == [(1, "header", EXPORT_HEADER), (2, "malformed", "1,2"), (4, "malformed", "3"), (5, "blank", ""), (6, "header", EXPORT_HEADER)]


def test_a_long_file_is_not_read_by_one_task(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    with open(path, "w") as f:
        f.writelines(line + "\n" for line in [EXPORT_HEADER, feed_line(1, "x"), feed_line(2, "x")])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for files too large to be sent to all tasks
        records = inferred_csv.read_records(spark, path).rows
        lines = classify_lines(spark.createDataFrame([("f", 1, EXPORT_HEADER, None)], FEED_SCHEMA)).select("line", "kind")
        assert records.count() == 2 and lines.count() == 1
        for df in (records, lines):
            assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_copies_are_stored_once_and_kept_rows_stay(spark, scratch):
    store, march, april = os.path.join(scratch, "store"), "03/10/2015 12:00:00 AM", "04/10/2015 12:00:00 AM"
    rows = lambda *numbers, day: month_store.with_month(spark.createDataFrame([report(n, day) for n in numbers], REPORT_SCHEMA))
    month_store.write_months(rows(1, 1, 2, day=march).unionByName(rows(3, 3, day=april)), store, once=True)
    for added in range(4, 7):
        kept = month_store.read_months(spark, store, {(2015, 3)})
        written = rows(added, day=march)
        month_store.write_months(written, store, {(2015, 3)}, kept=kept)
    assert sorted((r.dr_no, r.month) for r in month_store.read_months(spark, store).collect()) == [(1, 3), (2, 3), (3, 4), (4, 3), (5, 3), (6, 3)]


def test_types_are_merged_over_files(spark, scratch):
    files = {"a": "Id,N ,Big,Text,None\n1,03,1,a,\n2,+4,3000000000,,\n\nId,N ,Big,Text,None\n1,2\n", "b": "Id,N ,Big,Text,None\n3,1.5e2,,7,\n",
             "c": 'Id,N ,Big,Text,None\n4,,99999999999999999999,"8,""x""",\nx5,.5,1, 9,\n'}
    paths = []
    for name, content in files.items():
        paths.append(os.path.join(scratch, f"{name}.csv"))
        with open(paths[-1], "w") as f:
            f.write(content)
    target = os.path.join(scratch, "typed")
    got = sorted(tuple(r) for r in ingest.ingest_csv_inferred(spark, paths, target).collect())
    assert got == [(1, "Id", "string", 2, 1), (2, "N ", "double", 3, 0), (3, "Big", "double", 2, 0), (4, "Text", "string", 1, 2), (5, "None", "string", 0, 0)]
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows == [("1", 3.0, 1.0, "a", None), ("2", 4.0, 3e9, None, None), ("3", 150.0, None, "7", None), ("4", None, 1e20, '8,"x"', None), ("x5", 0.5, 1.0, " 9", None)]
    with pytest.raises(FileExistsError):
        ingest.ingest_csv_inferred(spark, paths, target)
    ingest.ingest_csv_inferred(spark, paths[:1], target, mode="overwrite")
    assert spark.read.parquet(target).dtypes[:3] == [("Id", "int"), ("N ", "int"), ("Big", "bigint")]
