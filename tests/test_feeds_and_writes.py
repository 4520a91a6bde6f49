"""Feed parsing against a brute-force Python parser; write jobs against independent SQL."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.codes import day_part
from blotter.functions.geodesic import geodesic_km_python
from blotter.plans import feeds, ingest, quality
from blotter.schemas import EXPORT_HEADER, REPORT_FIELDS
from conftest import assert_same_rows, normalise_rows


def _int(s):
    try:
        return int(s)
    except (TypeError, ValueError):
        return None


def _float(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def brute_force_feed(tables_dir):
    """Classify and parse the feed lines one by one with Python's csv module."""
    import pandas as pd

    lines = pd.read_parquet(os.path.join(tables_dir, "crime_feed_lines.parquet"))
    out, kinds = [], {}
    for name, g in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        header = g.iloc[0]["line"]
        counts = {"data": 0, "repeated_header": 0, "blank": 0, "malformed": 0}
        for i, r in enumerate(g.itertuples()):
            if i == 0:
                continue
            if r.line == header:
                counts["repeated_header"] += 1
            elif r.line.strip() == "":
                counts["blank"] += 1
            else:
                fields = next(csv.reader([r.line]))
                if len(fields) != len(REPORT_FIELDS):
                    counts["malformed"] += 1
                    continue
                counts["data"] += 1
                typed = []
                for (col, t), v in zip(REPORT_FIELDS, fields):
                    v = None if v == "" else v
                    kind = t.simpleString()
                    typed.append(_int(v) if kind in ("int", "bigint") else _float(v) if kind == "double" else v)
                out.append((r.file_name, r.line_no, *typed, r.loaded_at))
        kinds[name] = (g.iloc[0]["loaded_at"], header == EXPORT_HEADER, counts)
    return out, kinds


@pytest.fixture(scope="module")
def feed_truth(tables_dir):
    return brute_force_feed(tables_dir)


def test_parse_feed_lines(spark, tables_dir, feed_truth):
    got = normalise_rows([tuple(r) for r in feeds.parse_feed_lines(spark, tables_dir).collect()])
    want = normalise_rows([r[:-1] for r in feed_truth[0]])
    assert got == want


def test_feed_file_audit(spark, tables_dir, feed_truth):
    got = {r.file_name: r for r in feeds.feed_file_audit(spark, tables_dir).collect()}
    assert set(got) == set(feed_truth[1])
    for name, (_, ok, counts) in feed_truth[1].items():
        r = got[name]
        assert (r.header_ok, r.data_lines, r.repeated_headers, r.blank_lines, r.malformed_lines) == (
            ok, counts["data"], counts["repeated_header"], counts["blank"], counts["malformed"])


def test_daypart_from_lines(spark, tables_dir, feed_truth):
    from collections import Counter

    names = [n for n, _ in REPORT_FIELDS]
    t, p = names.index("time_occ") + 2, names.index("premis_cd") + 2

    def part(v):
        if v is None:
            return "night"
        return "morning" if 500 <= v < 1200 else "afternoon" if 1200 <= v < 1700 else \
            "evening" if 1700 <= v < 2100 else "night"

    want = Counter(part(r[t]) for r in feed_truth[0] if r[p] == 101)
    got = {r.day_part: r["count"] for r in feeds.incidents_by_daypart_from_lines(spark, tables_dir).collect()}
    assert got == dict(want)


def test_division_distance_from_lines(spark, tables_dir, feed_truth):
    import pandas as pd

    names = [n for n, _ in REPORT_FIELDS]
    idx = {n: names.index(n) + 2 for n in ("weapon_used_cd", "area", "lat", "lon")}
    st = pd.read_parquet(os.path.join(tables_dir, "police_stations.parquet"))
    sums = {}
    for r in feed_truth[0]:
        w, area, lat, lon = (r[idx[k]] for k in ("weapon_used_cd", "area", "lat", "lon"))
        if w is None or not str(w).startswith("1") or (lat == 0 and lon == 0):
            continue
        for s in st[st.prec == _int(area)].itertuples():
            n, tot = sums.get(s.division, (0, 0.0))
            sums[s.division] = (n + 1, tot + geodesic_km_python(lat, lon, s.y, s.x))
    got = {r.division: (r.incidents_total, r.average_distance)
           for r in feeds.division_distance_from_lines(spark, tables_dir).collect()}
    assert got == {d: (n, round(tot / n, 4)) for d, (n, tot) in sums.items()}


def test_merge_feed_into_current(spark, tables_dir, feed_truth, duckdb_con):
    merged = {r.dr_no: tuple(r) for r in ingest.merge_feed_into_current(spark, tables_dir).collect()}
    latest = {}
    for r in feed_truth[0]:
        if r[2] is None:
            continue
        key = (r[-1], r[0], r[1])
        if r[2] not in latest or key > latest[r[2]][0]:
            latest[r[2]] = (key, r[2:-1])
    current = {r[0]: r for r in duckdb_con.execute(ingest.MERGE_CURRENT_REPORTS_SQL).fetchall()}
    want = {**current, **{k: v for k, (_, v) in latest.items()}}
    assert set(merged) == set(want)
    assert normalise_rows(list(merged.values())) == normalise_rows(list(want.values()))


CASES = [
    (ingest.merge_current_reports, ingest.MERGE_CURRENT_REPORTS_SQL),
    (ingest.write_incidents_by_month, ingest.WRITE_INCIDENTS_BY_MONTH_SQL),
    (quality.profile_incident_columns, quality.PROFILE_INCIDENT_COLUMNS_SQL),
    (quality.validate_incidents, quality.VALIDATE_INCIDENTS_SQL),
    (quality.dedupe_repeated_rows, quality.DEDUPE_REPEATED_ROWS_SQL),
    (quality.resent_report_changes, quality.RESENT_REPORT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, tables_dir, duckdb_con, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duckdb_con)


def test_partitioned_write_replaces_only_written_partitions(spark, tables_dir, scratch):
    from blotter.sources.tables import read_table

    path, part = os.path.join(scratch, "by_month"), os.path.join(scratch, "part")
    full = ingest.write_incidents_by_month(spark, tables_dir, path)
    before = {(r.occ_year, r.occ_month): r["count"] for r in full.groupBy("occ_year", "occ_month").count().collect()}
    assert before[None, None] > 0
    # A warehouse with one report of March 2015 in each export: only that month is written again.
    for table in ("crimes_2010_2019", "crimes_2020_on"):
        one = read_table(spark, tables_dir, table).limit(1).withColumn("date_occ", F.lit("03/05/2015 12:00:00 AM"))
        one.write.parquet(os.path.join(part, f"{table}.parquet"))
    again = ingest.write_incidents_by_month(spark, part, path)
    after = {(r.occ_year, r.occ_month): r["count"] for r in again.groupBy("occ_year", "occ_month").count().collect()}
    assert before[2015, 3] > 2 and after == before | {(2015, 3): 2}


def test_merge_is_idempotent(spark, tables_dir, scratch):
    path = os.path.join(scratch, "current")
    first = normalise_rows([tuple(r) for r in ingest.merge_current_reports(spark, tables_dir, path).collect()])
    second = normalise_rows([tuple(r) for r in ingest.merge_current_reports(spark, tables_dir, path).collect()])
    assert first == second


def test_csv_line_with_quoted_commas(spark):
    from blotter.schemas import REPORT_FIELDS
    from blotter.sources.feed import has_all_fields

    # Made-up lines for the test: a quoted field holding a comma and doubled quotes, one cut off, and empty fields.
    df = spark.createDataFrame([('1,"a, ""b""",3',), ('1,"cut off, here',), ("a,,b",)], "line string")
    rest = "," * (len(REPORT_FIELDS) - 3)
    assert [r[0] for r in df.select(has_all_fields(F.concat("line", F.lit(rest)))).collect()] == [True, False, True]
    parsed = df.limit(1).select(F.from_csv("line", "a string, b string, c string", {"escape": '"'}).alias("f"))
    assert parsed.collect()[0].f.b == 'a, "b"'


def test_quarantine_holds_the_malformed_lines(spark, tables_dir, feed_truth, scratch):
    path = os.path.join(scratch, "quarantine")
    feeds.parse_feed_lines(spark, tables_dir, quarantine=path)
    kept = spark.read.parquet(path)
    assert kept.columns == ["file_name", "line_no", "line"]
    assert kept.count() == sum(c["malformed"] for _, _, c in feed_truth[1].values())


def test_command_line_runner_writes_the_result(spark, tables_dir, scratch):
    from blotter.__main__ import main

    out = os.path.join(scratch, "cli")
    main(["dayparts.incidents_by_daypart", "--tables", tables_dir, "--output", out])
    got = {r.day_part: r["count"] for r in spark.read.parquet(out).collect()}
    from blotter.plans import dayparts

    assert got == {r.day_part: r["count"] for r in dayparts.incidents_by_daypart(spark, tables_dir).collect()}


def test_command_line_runs_ingest_and_streaming_jobs(spark, scratch):
    import json

    from blotter.__main__ import main
    from blotter.plans import ingest
    from blotter.schemas import FEED_SCHEMA
    from blotter.streaming import feed

    # A made-up income table with a comma, doubled quotes, a line break and an empty field.
    with open(os.path.join(scratch, "incomes.csv"), "w") as f:
        f.write('Zip Code,Community,Income\n90001,"A, ""b""\nc","$1,200 "\n90002,D,\n')
    exports = {"zip_incomes": os.path.join(scratch, "incomes.csv")}
    target = os.path.join(scratch, "warehouse")
    main(["ingest.ingest_lookup_exports", "--set", f"exports={json.dumps(exports)}", "--set", f"output={target}"])
    got = spark.read.parquet(os.path.join(target, "zip_incomes.parquet")).collect()
    assert sorted(map(tuple, got)) == [(90001, 'A, "b"\nc', "$1,200 "), (90002, "D", None)]
    with pytest.raises(Exception, match="(?i)already.exists"):
        ingest.ingest_lookup_exports(spark, exports, target)

    row = ",".join(["7"] * len(REPORT_FIELDS))
    folders = {name: os.path.join(scratch, name) for name in ("incoming", "output", "checkpoint")}
    spark.createDataFrame([("f", 1, EXPORT_HEADER, None), ("f", 2, row, None)], FEED_SCHEMA).coalesce(1).write.parquet(folders["incoming"])
    main(["streaming.feed.run_feed_ingest", *[x for name, path in folders.items() for x in ("--set", f"{name}={path}")]])
    assert [r.dr_no for r in feed.read_ingested(spark, folders["output"]).collect()] == [7]
