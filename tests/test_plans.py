"""Physical plans: joins as intended, filters and columns at the scan, no Python evaluation."""

import pytest

from blotter.plans import dayparts, income, locations, months, offences, stations


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    months.top_months_per_year, dayparts.incidents_by_daypart, income.descent_by_income_extremes,
    stations.division_distance_summary, stations.nearest_station_per_incident, offences.mocode_pair_counts,
    locations.location_hotspots,
], ids=lambda f: f.__name__)
def test_no_row_at_a_time_python(spark, tables_dir, job):
    text = plan(job(spark, tables_dir))
    assert "BatchEvalPython" not in text
    if job.__module__.endswith("stations"):
        assert "ArrowEvalPython" in text  # the batched geodesic, and nothing else
    else:
        assert "ArrowEvalPython" not in text


@pytest.mark.parametrize("strategy,expected", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"),
])
def test_join_strategy_is_planned(spark, tables_dir, strategy, expected):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(stations.division_distance_summary(spark, tables_dir, strategy))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert expected in text


@pytest.mark.parametrize("threshold,expected", [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_size_in_bytes_decides_by_default(spark, tables_dir, threshold, expected):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        text = plan(stations.division_distance_summary(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [j for j in ("BroadcastHashJoin", "SortMergeJoin") if j in text] == [expected]


def test_filter_and_columns_reach_the_scan(spark, tables_dir):
    text = plan(dayparts.incidents_by_daypart(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(premis_cd), EqualTo(premis_cd,101)]" in text
    assert "ReadSchema: struct<time_occ:int,premis_cd:int>" in text


def test_rank_filter_limits_before_the_shuffle(spark, tables_dir):
    assert "WindowGroupLimit" in plan(months.top_months_per_year(spark, tables_dir))
