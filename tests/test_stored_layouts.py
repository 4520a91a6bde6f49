"""Reports stored by position, by area and as monthly summaries, report histories and address parts. Small rows are made up for the tests."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from blotter.functions.codes import element_of
from blotter.plans import coverage, join_strategies, locations, offences, stations, summaries
from blotter.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from blotter.sources import map_store, month_store
from blotter.streaming import history
from conftest import assert_same_rows, duck

CASES = [
    (offences.four_week_report, offences.FOUR_WEEK_REPORT_SQL),
    (locations.incidents_by_street_block, locations.INCIDENTS_BY_STREET_BLOCK_SQL),
    (coverage.station_distance_rings, coverage.STATION_DISTANCE_RINGS_SQL),
    (join_strategies.division_distance_from_buckets, stations.DIVISION_DISTANCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, odd_tables_dir, job, sql):
    assert_same_rows(job(spark, odd_tables_dir), sql, duck(odd_tables_dir))


def test_new_station_sites_match_sql(spark, odd_tables_dir):
    got = {r.zipcode: tuple(r)[1:] for r in coverage.new_station_sites(spark, odd_tables_dir).collect()}
    want = {r[0]: r[1:] for r in duck(odd_tables_dir).execute(coverage.NEW_STATION_SITES_SQL).fetchall()}
    assert got.keys() == want.keys() and all(got[z] == pytest.approx(want[z], abs=1e-7) for z in want)


def warehouse(spark, folder: str, older: list[dict], newer: list[dict]) -> str:
    for table, rows in (("crimes_2010_2019", older), ("crimes_2020_on", newer)):
        full = [tuple((dict.fromkeys(REPORT_COLUMNS) | r).values()) for r in rows]
        spark.createDataFrame(full, REPORT_SCHEMA).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_four_weeks_end_on_the_latest_day(spark, scratch):
    day = lambda dr_no, text, area="01": {"dr_no": dr_no, "area": area, "crm_cd": 110, "date_occ": f"{text} 12:00:00 AM"}
    older = [day(1, "02/28/2023"), day(2, "03/01/2023"), day(3, "02/29/2024"), day(9, "01/05/2023", "02"), day(10, "06/05/2023", "03")]
    newer = [day(3, "02/01/2024"), day(4, "02/02/2024"), day(5, "02/29/2024"), day(6, "01/04/2024"), day(7, "01/05/2024"), day(8, "2024-02-20")]
    got = {tuple(r) for r in offences.four_week_report(spark, warehouse(spark, scratch, older, newer)).collect()}
    # The 28 days up to 29 February 2024 begin on 2 February, those before on 5 January.
    assert got == {("01", 110, 2, 2, 5, 1), ("02", 110, 0, 0, 0, 1)}


def test_street_blocks(spark, scratch):
    texts = ["1250  n Main st ", "1299 N MAIN ST", "40 A ST", "8TH ST", "  ", "77", "1" * 18 + " X", "1" * 19 + " X", None]
    got = Counter(tuple(r) for r in locations.incidents_by_street_block(
        spark, warehouse(spark, scratch, [{"dr_no": k, "location": t} for k, t in enumerate(texts)], [])).collect())
    assert got == Counter([("N MAIN ST", 1200, 2), ("A ST", 0, 1), ("8TH ST", None, 1), (None, None, 2), (None, 0, 1),
                           ("X", int("1" * 16 + "00"), 1), ("1" * 19 + " X", None, 1)])


def test_one_element_of_a_text(spark):
    df = spark.createDataFrame([("a.b..c",), ("",), (None,)], "t string")
    got = df.select(*[element_of("t", ".", k) for k in (0, 1, 2, 3, 4)]).collect()
    assert [tuple(r) for r in got] == [("a", "b", "", "c", None), ("", None, None, None, None), (None,) * 5]


def test_a_map_window_reads_few_row_groups(spark, tables_dir, scratch):
    from blotter.sources.tables import read_reports

    path = os.path.join(scratch, "map")
    rows = read_reports(spark, tables_dir, ["dr_no", "lat", "lon"]).where("lat <> 0 AND lon <> 0")
    map_store.store_by_position(rows, path, files=100)
    south, west, north, east = window = (34.05, -118.30, 34.07, -118.28)
    groups, touched = 0, 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        places = {meta.schema.column(k).name: k for k in range(meta.num_columns)}
        for g in range(meta.num_row_groups):
            lat, lon = (meta.row_group(g).column(places[c]).statistics for c in ("lat", "lon"))
            groups += 1
            touched += lat.max >= south and lat.min <= north and lon.max >= west and lon.min <= east
    assert groups >= 50 and touched < groups / 10
    got = map_store.read_window(spark, path, *window)
    assert got.count() == rows.where(f"lat BETWEEN {south} AND {north} AND lon BETWEEN {west} AND {east}").count()
    assert "GreaterThanOrEqual(lat" in got._jdf.queryExecution().executedPlan().toString()


def test_rings_without_stations(spark, tables_dir):
    none = spark.createDataFrame([], "fid long, division string, x double, y double")
    assert coverage.station_rings(spark, f"{tables_dir}/crimes_2020_on.parquet", none).count() == 0


def test_buckets_are_not_shuffled_again(spark, tables_dir):
    plans = {r.strategy: (r.join_operator, r.shuffled_sides) for r in join_strategies.division_distance_by_strategy_plan(spark, tables_dir).collect()}
    assert plans["broadcast"] == ("BroadcastHashJoin", 0) and plans["merge"] == ("SortMergeJoin", 2)
    assert plans["shuffle_hash"] == ("ShuffledHashJoin", 2) and plans["buckets"] == ("SortMergeJoin", 1)


def test_yearly_figures_are_within_their_error(spark, tables_dir, duckdb_con, scratch):
    store = os.path.join(scratch, "summaries")
    got = {(r.area, r.year): r for r in summaries.yearly_figures_from_months(spark, tables_dir, store).collect()}
    want = duckdb_con.execute("""
        WITH i AS (SELECT area, location, date_occ, date_rptd FROM crimes_2010_2019 UNION ALL SELECT area, location, date_occ, date_rptd FROM crimes_2020_on),
        d AS (SELECT area, upper(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS place,
                     CASE WHEN regexp_full_match(date_occ, '\\d\\d/\\d\\d/\\d{4} \\d\\d:\\d\\d:\\d\\d (AM|PM)') THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS o,
                     CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS f FROM i)
        SELECT area, year(o), count(*), count(DISTINCT place), list(f - o) FROM d WHERE o IS NOT NULL AND f IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    for area, year, incidents, places, delays in want:
        r = got[area, year]
        assert r.incidents == incidents and abs(r.distinct_locations - places) <= max(1, 0.05 * places)
        for q, value in ((0.5, r.median_delay), (0.9, r.p90_delay)):
            assert sum(d <= value for d in delays) >= (q - 0.02) * incidents and sum(d < value for d in delays) <= (q + 0.02) * incidents
    before = month_store.month_folders(spark, store)
    summaries.renew_summaries(spark, tables_dir, store, {(2015, 3)})
    after = month_store.month_folders(spark, store)
    assert {m for m in after if after[m] != before[m]} == {(2015, 3)} and len(after) == len(before)
    assert {(r.area, r.year): r.incidents for r in summaries.yearly_figures(spark, store).collect()} == {k: r.incidents for k, r in got.items()}


def test_history_keeps_each_version_once(spark, scratch):
    incoming, output, state = (os.path.join(scratch, name) for name in ("incoming", "output", "state"))
    row = lambda dr_no, **v: tuple((dict.fromkeys(REPORT_COLUMNS) | {"dr_no": dr_no, "status": "IC", "lat": 34.1} | v).values())
    arrivals = [[row(1), row(1), row(2, vict_age=3)], [row(1, status="AA", lat=None), row(2, vict_age=3)], [], [row(1), row(3, location=" a")], [row(3, location="A")]]
    for rows in arrivals:
        if rows:
            spark.createDataFrame(rows, REPORT_SCHEMA).write.mode("append").parquet(incoming)
        history.run_report_history(spark, incoming, output, state)  # each run starts again from the checkpoint
    got = sorted((r.dr_no, r.version, r.status, r.lat, r.vict_age, r.changed_columns) for r in history.read_history(spark, output).collect())
    assert got == [(1, 1, "IC", 34.1, None, []), (1, 2, "AA", None, None, ["lat", "status"]), (1, 3, "IC", 34.1, None, ["lat", "status"]),
                   (2, 1, "IC", 34.1, 3, []), (3, 1, "IC", 34.1, None, []), (3, 2, "IC", 34.1, None, ["location"])]


def test_history_takes_a_repeated_batch_once(spark, scratch):
    output = os.path.join(scratch, "output")
    row = lambda dr_no, at, **v: (*(dict.fromkeys(REPORT_COLUMNS) | {"dr_no": dr_no} | v).values(), at)
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField("arrived", T.LongType())])
    batches = [[row(1, 5, status="IC"), row(1, 7, status="AA"), row(1, 9, status="IC"), row(None, 5)], [row(1, 11, status="AA"), row(1, 12, status="JA"), row(None, 12), row(None, 13, lat=1.0)]]
    for batch in (0, 0, 1, 0, 1):  # as after stops between writing a batch and noting that it is done
        history.append_versions(spark.createDataFrame(batches[batch], schema), batch, output)
    got = sorted((r.dr_no or 0, r.version, r.status, r.changed_columns) for r in history.read_history(spark, output).collect())
    assert got == [(0, 1, None, []), (0, 2, None, ["lat"]), (1, 1, "IC", []), (1, 2, "AA", ["status"]), (1, 3, "JA", ["status"])]
