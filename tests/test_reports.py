"""Day-part, descent and offence reports against their independent SQL."""

import pytest

from blotter.plans import dayparts, descent, offences
from conftest import assert_same_rows

CASES = [
    (dayparts.incidents_by_daypart, dayparts.INCIDENTS_BY_DAYPART_SQL),
    (dayparts.bucket_time_of_day, dayparts.BUCKET_TIME_OF_DAY_SQL),
    (dayparts.daypart_by_premises, dayparts.DAYPART_BY_PREMISES_SQL),
    (dayparts.daypart_by_area, dayparts.DAYPART_BY_AREA_SQL),
    (dayparts.daypart_by_year, dayparts.DAYPART_BY_YEAR_SQL),
    (descent.decode_descent_labels, descent.DECODE_DESCENT_LABELS_SQL),
    (descent.descent_by_area, descent.DESCENT_BY_AREA_SQL),
    (descent.victim_age_bands_by_descent, descent.VICTIM_AGE_BANDS_BY_DESCENT_SQL),
    (offences.top_crime_types_per_area, offences.TOP_CRIME_TYPES_PER_AREA_SQL),
    (offences.crime_type_rollup, offences.CRIME_TYPE_ROLLUP_SQL),
    (offences.secondary_crime_codes, offences.SECONDARY_CRIME_CODES_SQL),
    (offences.weapon_type_counts, offences.WEAPON_TYPE_COUNTS_SQL),
    (offences.firearm_share_by_area, offences.FIREARM_SHARE_BY_AREA_SQL),
    (offences.code_description_conflicts, offences.CODE_DESCRIPTION_CONFLICTS_SQL),
    (offences.clearance_rate_by_area, offences.CLEARANCE_RATE_BY_AREA_SQL),
    (offences.approx_top_crime_codes, offences.APPROX_TOP_CRIME_CODES_SQL),
    (offences.mocode_frequency, offences.MOCODE_FREQUENCY_SQL),
    (offences.mocode_pair_counts, offences.MOCODE_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, tables_dir, duckdb_con, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duckdb_con)


def test_daypart_boundaries(spark):
    from blotter.functions.codes import day_part

    times = [459, 500, 1159, 1175, 1200, 1659, 1700, 2059, 2100, 2400, -5, None]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = [r[0] for r in df.select(day_part("t")).collect()]
    assert got == ["night", "morning", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "night", "night", "night", "night"]


def test_descent_labels_are_exact(spark):
    from blotter.functions.codes import decode_labels

    df = spark.createDataFrame([("W",), ("X",), ("-",), ("w",), (" W",), (None,)], "c string")
    assert [r[0] for r in df.select(decode_labels("c")).collect()] == ["White"] + ["Unknown"] * 5


def test_firearm_prefix(spark):
    from blotter.functions.codes import is_firearm

    df = spark.createDataFrame([(102,), (1,), (1000,), (201,), (None,)], "w int")
    assert [r[0] for r in df.select(is_firearm("w")).collect()] == [True, True, True, False, None]


def test_daypart_busiest_first(spark, tables_dir):
    counts = [r["count"] for r in dayparts.incidents_by_daypart(spark, tables_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_sampled_estimate_close_on_large_groups(spark):
    import os

    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    est = {(r.area, r.day_part): r.estimate for r in dayparts.sampled_daypart_estimate(spark, big).collect()}
    from blotter.functions.codes import day_part
    from blotter.sources.tables import read_reports
    from pyspark.sql import functions as F

    true = read_reports(spark, big, ["area", "time_occ"]).groupBy("area", day_part("time_occ").alias("p")).count()
    rel = [abs(est[(r.area, r.p)] - r["count"]) / r["count"] for r in true.collect() if r["count"] >= 2000]
    assert rel, "no large groups"
    # A 10% Bernoulli sample has about 6% relative error on 2,700-row groups; allow 4 sigma.
    assert max(rel) < 0.25
    assert sum(rel) / len(rel) < 0.08
