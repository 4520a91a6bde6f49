"""Geocoding, income and station-distance jobs against their independent SQL."""

import pytest

from blotter.plans import income, stations
from conftest import assert_same_rows

CASES = [
    (income.clean_zip_incomes, income.CLEAN_ZIP_INCOMES_SQL),
    (income.dedupe_geocodes, income.DEDUPE_GEOCODES_SQL),
    (income.incidents_with_zip_income, income.INCIDENTS_WITH_ZIP_INCOME_SQL),
    (income.income_extreme_zips, income.INCOME_EXTREME_ZIPS_SQL),
    (income.descent_by_income_extremes, income.DESCENT_BY_INCOME_EXTREMES_SQL),
    (income.descent_by_income_band_per_year, income.DESCENT_BY_INCOME_BAND_PER_YEAR_SQL),
    (income.zip_incident_income_table, income.ZIP_INCIDENT_INCOME_TABLE_SQL),
    (income.income_decile_incident_rates, income.INCOME_DECILE_INCIDENT_RATES_SQL),
    (income.geocode_conflicts, income.GEOCODE_CONFLICTS_SQL),
    (income.unmatched_keys_report, income.UNMATCHED_KEYS_REPORT_SQL),
    (stations.firearm_incidents_located, stations.FIREARM_INCIDENTS_LOCATED_SQL),
    (stations.division_distance_summary, stations.DIVISION_DISTANCE_SUMMARY_SQL),
    (stations.division_distance_summary_merge, stations.DIVISION_DISTANCE_SUMMARY_SQL),
    (stations.division_distance_summary_shuffle_hash, stations.DIVISION_DISTANCE_SUMMARY_SQL),
    (stations.incident_station_distance, stations.INCIDENT_STATION_DISTANCE_SQL),
    (stations.division_distance_by_precinct, stations.DIVISION_DISTANCE_BY_PRECINCT_SQL),
    (stations.division_distance_by_year, stations.DIVISION_DISTANCE_BY_YEAR_SQL),
    (stations.division_report_text, stations.DIVISION_REPORT_TEXT_SQL),
    (stations.nearest_station_per_incident, stations.NEAREST_STATION_PER_INCIDENT_SQL),
    (stations.responsible_vs_nearest_station, stations.RESPONSIBLE_VS_NEAREST_STATION_SQL),
    (stations.nearest_station_changes_by_year, stations.NEAREST_STATION_CHANGES_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, tables_dir, duckdb_con, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duckdb_con)
