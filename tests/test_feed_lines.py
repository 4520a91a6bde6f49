"""Feed lines with odd quoting, and odd weapon codes and positions. All lines are made up for the tests."""

from __future__ import annotations

import pytest

from blotter.plans import feeds
from blotter.schemas import EXPORT_HEADER, REPORT_FIELDS
from blotter.sources.feed import has_all_fields

NAMES = [name for name, _ in REPORT_FIELDS]


def line(**values: str) -> str:
    return ",".join(values.get(name, "") for name in NAMES)


@pytest.mark.parametrize("text, whole", [
    (line(location='"' + "x" * 100_000 + '"'), True),
    (line(location='"' + 'a ""b"", ' * 5_000 + '"'), True),
    (line(location='5" pipe'), True),
    (line(location='5" pipe').rpartition(",")[0], False),
    (line() + ",", False),
    ("cut off", False),
])
def test_fields_are_counted_as_csv(spark, text, whole):
    assert spark.createDataFrame([(text,)], "line string").select(has_all_fields("line")).first()[0] is whole


def test_firearms_by_the_code_as_written(spark, tmp_path):
    near = dict(area="01", lat="34.05", lon="-118.25")
    lines = [EXPORT_HEADER, line(weapon_used_cd="0102", **near), line(weapon_used_cd="1A", **near), line(weapon_used_cd="101", **near),
             line(weapon_used_cd="101", area="01"), line(weapon_used_cd="101", area="01", lat="0", lon="0")]
    spark.createDataFrame([("f", i + 1, x, None) for i, x in enumerate(lines)], "file_name string, line_no long, line string, loaded_at timestamp"
                          ).write.parquet(f"{tmp_path}/crime_feed_lines.parquet")
    spark.createDataFrame([(-118.24, 34.04, 1, "CENTRAL", "", 1)], "x double, y double, fid long, division string, location string, prec int"
                          ).write.parquet(f"{tmp_path}/police_stations.parquet")
    [row] = feeds.division_distance_from_lines(spark, str(tmp_path)).collect()
    assert row.incidents_total == 3 and 1 < row.average_distance < 2
