"""Location, time-run and delay jobs: independent SQL, exact bounds and a brute-force graph."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import delays, locations
from conftest import assert_same_rows

CASES = [
    (locations.location_hotspots, locations.LOCATION_HOTSPOTS_SQL),
    (locations.repeat_location_incidents, locations.REPEAT_LOCATION_INCIDENTS_SQL),
    (locations.firearm_bursts_by_area, locations.FIREARM_BURSTS_BY_AREA_SQL),
    (locations.grid_cell_density, locations.GRID_CELL_DENSITY_SQL),
    (delays.report_delay_by_area, delays.REPORT_DELAY_BY_AREA_SQL),
    (delays.late_reports_by_year, delays.LATE_REPORTS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, tables_dir, duckdb_con, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duckdb_con)


def test_distinct_locations_within_five_percent(spark, tables_dir, duckdb_con):
    from blotter.plans import duckdb_sql as q

    exact = dict(duckdb_con.execute(
        f"SELECT area, count(DISTINCT {q.normalise_text('location')}) FROM {q.INCIDENTS} GROUP BY 1").fetchall())
    got = {r.area: r.distinct_locations for r in locations.approx_distinct_locations_by_area(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def _quantile_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, int((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, int((q + 0.01) * n))]
    return lo, hi


def test_delay_quantiles_within_rank_error(spark, tables_dir, duckdb_con):
    rows = duckdb_con.execute(f"WITH {delays._DELAYS} SELECT area, delay FROM k").fetchall()
    by_area = {}
    for a, d in rows:
        by_area.setdefault(a, []).append(d)
    for r in delays.approx_report_delay_median(spark, tables_dir).collect():
        for q, v in ((0.5, r.median_delay), (0.95, r.p95_delay)):
            lo, hi = _quantile_bounds(by_area[r.area], q)
            assert lo <= v <= hi, (r.area, q, v, lo, hi)


def test_distance_quantiles_within_rank_error(spark, tables_dir, duckdb_con):
    from blotter.plans import stations

    rows = duckdb_con.execute(
        f"WITH {stations._FIREARM_JOINED} SELECT division, distance_km FROM geo_out").fetchall()
    by_div = {}
    for d, x in rows:
        by_div.setdefault(d, []).append(x)
    got = stations.approx_distance_quantiles_by_division(spark, tables_dir).collect()
    assert {r.division for r in got} == set(by_div)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = _quantile_bounds(by_div[r.division], q)
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_street_components_match_union_find(spark, tables_dir, duckdb_con):
    from blotter.plans import duckdb_sql as q

    links = duckdb_con.execute(
        f"SELECT DISTINCT {q.normalise_text('location')}, {q.normalise_text('cross_street')} FROM {q.INCIDENTS} "
        "WHERE cross_street IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.street: (r.component, r.size) for r in locations.street_network_components(spark, tables_dir).collect()}
    assert got == want


def test_components_on_made_up_chain(spark):
    from blotter.operators.graph import connected_components

    # Made-up street names: one long chain, one pair and a self-loop.
    chain = [(f"S{i:03d}", f"S{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(chain + [("B", "A"), ("Z", "Z")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[f"S{i:03d}"] == "S000" for i in range(61))
    assert got["A"] == got["B"] == "A" and got["Z"] == "Z"
