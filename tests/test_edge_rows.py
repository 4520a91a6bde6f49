"""Edge rows on a tiny warehouse built by the test. All rows are made up for the test."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import income, ingest, offences, stations
from blotter.schemas import REPORT_COLUMNS, REPORT_SCHEMA


def report(**kw):
    base = dict(dr_no=1, date_rptd="01/10/2015 12:00:00 AM", date_occ="01/05/2015 12:00:00 AM", time_occ=1200,
                area="07", area_name="Made Up", rpt_dist_no=701, part_1_2=1, crm_cd=110, crm_cd_desc="X",
                mocodes=None, vict_age=30, vict_sex="M", vict_descent="W", premis_cd=101, premis_desc="ROADWAY",
                weapon_used_cd=None, weapon_desc=None, status="IC", status_desc="Invest Cont", crm_cd_1=110,
                crm_cd_2=None, crm_cd_3=None, crm_cd_4=None, location="1 MAIN ST", cross_street=None,
                lat=34.0, lon=-118.0)
    base.update(kw)
    return tuple(base[c] for c in REPORT_COLUMNS)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    put("crimes_2010_2019", [
        report(dr_no=1, weapon_used_cd=102, lat=34.0, lon=-118.0),
        report(dr_no=2, weapon_used_cd=1, lat=0.0, lon=0.0),            # placeholder position: dropped
        report(dr_no=3, weapon_used_cd=1000, lat=0.0, lon=-118.0),      # one zero coordinate: kept
        report(dr_no=4, weapon_used_cd=201, lat=34.0, lon=-118.0),      # not a firearm
        report(dr_no=5, weapon_used_cd=15, area="22", lat=34.1, lon=-118.1),  # area without a station
        report(dr_no=6, lat=34.2, lon=-118.2, vict_descent="w"),
        report(dr_no=6, lat=34.2, lon=-118.2, vict_descent="w"),        # exact repeat
        report(dr_no=7, status="IC", lat=34.3, lon=-118.3),
    ], REPORT_SCHEMA)
    put("crimes_2020_on", [
        report(dr_no=7, status="AA", lat=34.3, lon=-118.3),             # resent with a new status
        report(dr_no=8, date_occ="2021-03-12", lat=34.0, lon=-118.0),
    ], REPORT_SCHEMA)
    put("geocodes", [
        (34.0, -118.0, "90002"), (34.0, -118.0, "90001"), (34.0, -118.0, None),
        (34.2, -118.2, "90003-1234"), (34.3, -118.3, "90004"), (34.3, -118.3, "90004"),
    ], "lat double, lon double, zipcode string")
    put("zip_incomes", [
        (90001, "A", "$33,887"), (90003, "B", "$1,200.50"), (90004, "C", "---"), (90009, "D", "$999,999 "),
    ], "zip_code int, community string, estimated_median_income string")
    put("police_stations", [
        (-118.01, 34.01, 1, "North", "1 A ST", 7), (-118.02, 34.02, 2, "North Annex", "2 B ST", 7),
        (-118.3, 34.3, 3, "South", "3 C ST", 8),
    ], "x double, y double, fid long, division string, location string, prec int")
    put("crime_feed_lines", [], "file_name string, line_no long, line string, loaded_at timestamp")
    return folder


def test_money_text(spark, warehouse):
    got = {r.zip_code: r.income for r in income.clean_zip_incomes(spark, warehouse).collect()}
    assert got == {90001: 33887, 90003: 120050, 90004: None, 90009: 999999}


def test_geocode_dedupe_prefers_values_over_null(spark, warehouse):
    got = {(r.lat, r.lon): (r.zipcode, r.zip_values) for r in income.dedupe_geocodes(spark, warehouse).collect()}
    assert got[(34.0, -118.0)] == ("90001", 2)


def test_zip_plus_four_never_matches(spark, warehouse):
    got = {r.dr_no: (r.zipcode, r.income) for r in income.incidents_with_zip_income(spark, warehouse).collect()}
    assert got[6] == ("90003-1234", None)
    assert got[1] == ("90001", 33887)
    assert got[5] == (None, None)


def test_extremes_skip_zips_without_reports_or_income(spark, warehouse):
    got = income.income_extreme_zips(spark, warehouse).collect()
    assert {r.zip_code for r in got} == {90001}


def test_firearm_filter_and_positions(spark, warehouse):
    got = sorted(r.dr_no for r in stations.firearm_incidents_located(spark, warehouse).collect())
    assert got == [1, 3, 5]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "merge", "shuffle_hash"])
def test_station_join_multiplicity(spark, warehouse, strategy):
    got = {r.division: r.incidents_total
           for r in stations.division_distance_summary(spark, warehouse, strategy).collect()}
    # dr_no 1 and 3 are in area 07, which has two stations; area 22 has none.
    assert got == {"North": 2, "North Annex": 2}


def test_precinct_summary_counts_each_incident_once(spark, warehouse):
    got = [(r.prec, r.division, r.incidents_total)
           for r in stations.division_distance_by_precinct(spark, warehouse).collect()]
    assert got == [(7, "North", 2)]


def test_current_reports_take_the_newer_copy(spark, warehouse, tmp_path):
    got = {r.dr_no: r.status for r in ingest.merge_current_reports(spark, warehouse, str(tmp_path / "c")).collect()}
    assert got[7] == "AA" and len(got) == 8


def test_clearance_uses_current_copies(spark, warehouse):
    got = {(r.area, r.part_1_2): (r.reports, r.cleared) for r in offences.clearance_rate_by_area(spark, warehouse)
           .collect()}
    assert got[("07", 1)] == (7, 1)


def test_a_report_filed_on_its_day_is_sound(spark):
    from blotter.functions.dates import report_date
    from blotter.plans.quality import validation_reason

    filed = "01/05/2015 12:00:00 AM"
    rows = [report(date_occ="01/05/2015 12:00:00 PM", date_rptd=filed), report(date_occ="01/06/2015 12:00:00 AM", date_rptd=filed),
            report(date_occ="1/5/2015", date_rptd=filed), report(date_rptd="2015-01-05"), report(time_occ=1175), report(lon=0.0)]
    reason = validation_reason(report_date("date_occ"), report_date("date_rptd"))
    got = [r[0] for r in spark.createDataFrame(rows, REPORT_SCHEMA).select(reason).collect()]
    assert got == [None, "occurred_after_filed", "bad_date_occ", "bad_date_rptd", "bad_time", "no_position"]
