"""Geodesic distance: published values, symmetry, zero, NULL and the SQL form."""

import pytest

from blotter.functions.geodesic import geodesic_km, geodesic_km_python


def dms(d, m, s):
    return d + m / 60 + s / 3600


KNOWN = [
    ((0.0, 0.0, 0.0, 1.0), 111.319491),              # one degree of the equator
    ((0.0, 0.0, 90.0, 0.0), 10001.965729),           # quarter meridian
    ((-dms(37, 57, 3.72030), dms(144, 25, 29.52440), -dms(37, 39, 10.15610), dms(143, 55, 35.38390)), 54.972271),
    ((34.0, -118.0, 34.0, -118.0), 0.0),
    ((0.0, 0.0, 0.5, 179.5), 19936.288579),          # nearly opposite points
    ((0.0, 0.0, 0.5, 179.7), 19944.127421),
    ((90.0, 0.0, -90.0, 0.0), 20003.931459),
    ((0.0, 0.0, 0.0, 180.0), 20003.931459),          # over a pole, which is shorter than along the equator
]


def test_known_distances(spark):
    df = spark.createDataFrame([p for p, _ in KNOWN], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_km("a", "b", "c", "d")).collect()]
    for g, (_, want) in zip(got, KNOWN):
        assert g == pytest.approx(want, abs=1e-6)


def test_symmetric_and_null(spark):
    rows = [(34.0, -118.25, 34.1, -118.15), (34.1, -118.15, 34.0, -118.25), (None, -118.0, 34.0, -118.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(got[1], abs=1e-9)
    assert got[0] == pytest.approx(geodesic_km_python(*rows[0]), abs=1e-9)
    assert got[2] is None


def test_duckdb_form_agrees(spark):
    import duckdb

    from blotter.functions.geodesic import geodesic_sql

    con = duckdb.connect()
    sql = (f"WITH src AS (SELECT * FROM (VALUES (34.0, -118.25, 34.1, -118.15), (0.0, 0.0, 0.0, 1.0)) "
           f"t(a, b, c, d)), {geodesic_sql('src', 'a', 'b', 'c', 'd')} SELECT distance_km FROM geo_out ORDER BY a DESC")
    got = [r[0] for r in con.execute(sql).fetchall()]
    assert got == pytest.approx([geodesic_km_python(34.0, -118.25, 34.1, -118.15), 111.319491], abs=1e-6)
