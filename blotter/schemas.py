"""Declared schemas and column lists of the report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 report columns in export order, with their Spark types.
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.StringType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_FIELDS]

REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_FIELDS])

# Header line of the report export files, in column order ("AREA " keeps its
# trailing space, as the exports write it).
EXPORT_HEADER = (
    "DR_NO,Date Rptd,DATE OCC,TIME OCC,AREA ,AREA NAME,Rpt Dist No,Part 1-2,"
    "Crm Cd,Crm Cd Desc,Mocodes,Vict Age,Vict Sex,Vict Descent,Premis Cd,"
    "Premis Desc,Weapon Used Cd,Weapon Desc,Status,Status Desc,Crm Cd 1,"
    "Crm Cd 2,Crm Cd 3,Crm Cd 4,LOCATION,Cross Street,LAT,LON"
)

# Names of the two report exports, older first.
OLDER_SOURCE = "2010_2019"
NEWER_SOURCE = "2020_on"
SOURCES: dict[str, str] = {
    OLDER_SOURCE: "crimes_2010_2019",
    NEWER_SOURCE: "crimes_2020_on",
}


def _schema(**types: type[T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind()) for name, kind in types.items()])


# The lookup tables and their columns, in export order.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "geocodes": _schema(lat=T.DoubleType, lon=T.DoubleType, zipcode=T.StringType),
    "zip_incomes": _schema(zip_code=T.IntegerType, community=T.StringType, estimated_median_income=T.StringType),
    "police_stations": _schema(x=T.DoubleType, y=T.DoubleType, fid=T.LongType, division=T.StringType, location=T.StringType,
                               prec=T.IntegerType),
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def ddl(fields: list[tuple[str, T.DataType]]) -> str:
    """DDL text such as 'a BIGINT, b STRING' for a field list."""
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in fields)
