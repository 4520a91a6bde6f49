import pytest
from pyspark.sql import Row

from blotter.plans import months
from conftest import assert_same_rows

CASES = [
    (months.top_months_per_year, months.TOP_MONTHS_PER_YEAR_SQL),
    (months.top_months_per_year_sql, months.TOP_MONTHS_PER_YEAR_SQL),
    (months.monthly_incident_counts, months.MONTHLY_INCIDENT_COUNTS_SQL),
    (months.monthly_counts_by_area, months.MONTHLY_COUNTS_BY_AREA_SQL),
    (months.top_months_per_area, months.TOP_MONTHS_PER_AREA_SQL),
    (months.year_over_year_by_area, months.YEAR_OVER_YEAR_BY_AREA_SQL),
    (months.rolling_12_month_by_area, months.ROLLING_12_MONTH_BY_AREA_SQL),
    (months.area_month_pivot, months.AREA_MONTH_PIVOT_SQL),
    (months.daily_counts_moving_average, months.DAILY_COUNTS_MOVING_AVERAGE_SQL),
    (months.parse_occurrence_dates, months.PARSE_OCCURRENCE_DATES_SQL),
    (months.hour_of_day_counts, months.HOUR_OF_DAY_COUNTS_SQL),
    (months.weekday_hour_counts, months.WEEKDAY_HOUR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, tables_dir, duckdb_con, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duckdb_con)


def test_top_months_sorted_and_ties_kept(spark, tables_dir):
    rows = months.top_months_per_year(spark, tables_dir).collect()
    keys = [(r.year is not None, r.year or "", r.ranking, r.month or "") for r in rows]
    assert keys == sorted(keys)
    assert all(r.ranking <= 3 for r in rows)
    assert any(r.year is None for r in rows)


def test_top_months_on_made_up_counts(spark):
    from blotter.operators.ranking import top_n_per_group

    df = spark.createDataFrame([("y", m, c) for m, c in zip("abcde", [9, 8, 7, 7, 6])], "g string, m string, c long")
    ranks = sorted(r["rank"] for r in top_n_per_group(df, ["g"], "c", 3).collect())
    assert ranks == [1, 2, 3, 3]


def test_dates_read_strictly(spark):
    from blotter.functions.dates import report_date

    texts = ["01/05/2015 12:00:00 AM", "01/05/2015 12:00:00 PM", "junk", "02/30/2015 12:00:00 AM",
             "1/5/2015 12:00:00 AM", "00/00/0000 12:00:00 AM", " 01/05/2015 12:00:00 AM", "2015-01-05", None]
    df = spark.createDataFrame([Row(t=t) for t in texts], "t string")
    got = [r[0] for r in df.select(report_date("t")).collect()]
    import datetime

    assert got[:2] == [datetime.date(2015, 1, 5)] * 2
    assert got[2:] == [None] * 7

