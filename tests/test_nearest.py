"""Nearest-site search and near repeats against brute force."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.functions.geodesic import vincenty_km
from blotter.operators.nearest import nearest_sites, positions_within
from blotter.plans import income, locations

PLACE = "lat double, lon double"


def all_distances(points, sites):
    a, b = np.repeat(points, len(sites), axis=0), np.tile(sites, (len(points), 1))
    return vincenty_km(a[:, 0], a[:, 1], b[:, 0], b[:, 1]).reshape(len(points), len(sites))


@pytest.mark.parametrize("cell_km", [0.25, 8.0, 700.0])
def test_many_sites_all_over_the_globe(spark, cell_km):
    pick = np.random.default_rng(3)
    city = np.column_stack([pick.uniform(33.7, 34.3, 5_000), pick.uniform(-118.6, -118.1, 5_000)])
    sites = np.vstack([city, np.column_stack([pick.uniform(-90, 90, 1_000), pick.uniform(-180, 180, 1_000)])])
    points = np.vstack([city[:50] + 0.003, np.column_stack([pick.uniform(-90, 90, 150), pick.uniform(-180, 180, 150)]),
                        [[0, 0], [0, -118], [90, 0], [-90, 7], [12, 180], [12, -180]]])
    placed = spark.createDataFrame([(*map(float, s), i) for i, s in enumerate(sites)], "site_lat double, site_lon double, i int")
    asked = spark.createDataFrame([tuple(map(float, p)) for p in points] * 2 + [(None, 1.0)], PLACE)
    got = {(r.lat, r.lon): (r.site.i, r.distance_km) for r in nearest_sites(asked, placed.withColumn("site", F.struct("i")), cell_km=cell_km).collect()}
    distances = all_distances(points, sites)
    assert len(got) == len(points)
    for p, row in zip(points.tolist(), distances):
        assert got[tuple(p)] == (int(np.argmin(row)), pytest.approx(row.min(), abs=1e-9))


def test_ties_and_no_sites(spark):
    sites = spark.createDataFrame([(1.0, 1.0, 9), (1.0, 1.0, 4), (1.0, 1.0000000001, 2), (None, 1.0, 1)], "site_lat double, site_lon double, i int")
    points = spark.createDataFrame([(1.0, 1.0)], PLACE)
    sites = sites.withColumn("site", F.struct("i"))
    assert nearest_sites(points, sites).first().site.i == 4
    assert nearest_sites(points, sites, tie_km=1e-6).first().site.i == 2
    assert nearest_sites(points, sites.limit(0)).count() == 0


def test_positions_within(spark):
    pick = np.random.default_rng(5)
    points = np.round(np.column_stack([pick.uniform(34, 34.02, 300), pick.uniform(-118.02, -118, 300)]), 4)
    got = {tuple(r) for r in positions_within(spark.createDataFrame(points.tolist(), PLACE), 0.2).collect()}
    near = all_distances(points, points) <= 0.2
    assert got == {(*points[i], *points[j]) for i, j in zip(*np.nonzero(near))}


def test_rows_after_another_close_by(spark):
    pick = np.random.default_rng(6)
    points = np.round(np.column_stack([pick.uniform(34, 34.05, 1_500), pick.uniform(-118.05, -118, 1_500)]), 4)
    kind, day = pick.integers(0, 3, 1_500), pick.integers(-40, 60, 1_500)
    rows = spark.createDataFrame([(i, *map(float, p), int(k), int(d)) for i, (p, k, d) in enumerate(zip(points, kind, day))], f"i int, {PLACE}, kind int, day int")
    found = positions_within(rows, 0.2, alike=["kind"], after=("day", 14))
    gap = day[:, None] - day[None, :]
    want = (all_distances(points, points) <= 0.2) & (kind[:, None] == kind[None, :]) & (gap >= 1) & (gap <= 14)
    assert sorted(r.i for r in found.collect()) == np.flatnonzero(want.any(axis=1)).tolist() and want.any()
    # A crowd on one line, a step north each day and back to its start on day 50: only days 0 and 50 follow nothing close by.
    crowd = spark.range(3_000).selectExpr("34.0 + id % 50 / 10000 lat", "-118.0 lon", "1 kind", "cast(id % 100 as int) day")
    assert positions_within(crowd, 0.2, alike=["kind"], after=("day", 14)).count() == 2_940


def reports(folder):
    return [pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("crimes_2010_2019", "crimes_2020_on")]


def test_near_repeats(spark, small_tables_dir):
    older, newer = reports(small_tables_dir)
    current = pd.concat([newer, older[~older.dr_no.isin(newer.dr_no)]]).drop_duplicates("dr_no")
    strict = current.date_occ.str.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M").fillna(False).astype(bool)
    dates = pd.to_datetime(current.date_occ.where(strict), format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    current = current.assign(day=dates.dt.normalize())[dates.notna() & (current.lat != 0) & (current.lon != 0)]
    want = {}
    # Half a year and 1 km are wide enough for the small table to have near repeats.
    for code, g in current.groupby("crm_cd"):
        days = g.day.to_numpy().astype("datetime64[D]").astype(int)
        gap = days[:, None] - days[None, :]
        near = all_distances(g[["lat", "lon"]].to_numpy(), g[["lat", "lon"]].to_numpy()) <= 1.0
        want[code] = (len(g), int(((gap >= 1) & (gap <= 180) & near).any(axis=1).sum()))
    got = {r.crm_cd: (r.incidents, r.near_repeats) for r in locations.near_repeats_by_offence(spark, small_tables_dir, 1.0, 180).collect()}
    assert got == want and sum(n for _, n in want.values()) > 0


def test_fill_geocode_gaps(spark, tables_dir):
    rows = pd.concat(reports(tables_dir))
    rows = rows[(rows.lat != 0) & (rows.lon != 0)]
    known = pd.read_parquet(os.path.join(tables_dir, "geocodes.parquet")).dropna().groupby(["lat", "lon"]).zipcode.min()
    counts = rows.groupby(["lat", "lon"]).size()
    gaps = counts[~counts.index.isin(known.index)]
    sites = np.array(known.index.tolist())
    distances = all_distances(np.array(gaps.index.tolist()), sites)
    want = {}
    for place, n, row in zip(gaps.index, gaps, distances):
        tied = np.flatnonzero(row <= row.min() + 1e-6)  # sites are in order of latitude and longitude
        want[place] = (n, known.iloc[tied[0]], pytest.approx(row.min(), abs=2e-6))
    got = {(r.lat, r.lon): (r.incidents, r.zipcode, r.distance_km) for r in income.fill_geocode_gaps(spark, tables_dir).collect()}
    assert got == want and want
