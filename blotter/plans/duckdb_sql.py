"""DuckDB text of the shared steps, used by the independent SQL of the jobs.

Each job's SQL states its result apart from the Spark plan;
the test suite runs it in DuckDB over the same Parquet tables (registered as
views under their table names) and compares the rows. Labels and limits are
written out here, so that a wrong one in the jobs shows.
"""

from __future__ import annotations

INCIDENTS = (
    "(SELECT '2010_2019' AS source, * FROM crimes_2010_2019 "
    "UNION ALL SELECT '2020_on' AS source, * FROM crimes_2020_on)"
)

DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)"


def report_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{DATE_PATTERN}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END)"
    )


def day_part(col: str) -> str:
    return (f"(CASE WHEN {col} BETWEEN 500 AND 1199 THEN 'morning' WHEN {col} BETWEEN 1200 AND 1699 THEN 'afternoon' "
            f"WHEN {col} BETWEEN 1700 AND 2099 THEN 'evening' ELSE 'night' END)")


def descent_label(col: str) -> str:
    return f"""(CASE {col}
        WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino'
        WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native'
        WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander'
        WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'Z' THEN 'Asian Indian'
        ELSE 'Unknown' END)"""


def is_firearm(col: str) -> str:
    return f"(CAST({col} AS VARCHAR) LIKE '1%')"


def has_position(lat: str = "lat", lon: str = "lon") -> str:
    return f"(NOT ({lat} = 0 AND {lon} = 0))"


def area_number(col: str) -> str:
    return f"TRY_CAST({col} AS INTEGER)"


def whole_amount(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({col}, '[^0-9]', '', 'g'), '') AS INTEGER)"


def normalise_text(col: str) -> str:
    return f"upper(trim(regexp_replace({col}, '\\s+', ' ', 'g')))"


def valid_hour(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NOT NULL AND {col} >= 0 AND {col} // 100 <= 23 AND {col} % 100 <= 59 "
        f"THEN CAST({col} // 100 AS INTEGER) END)"
    )


# One ZIP per geocoded position (smallest non-null text) and one income per ZIP
# (largest whole amount), as CTE text.
POSITION_ZIPS = "position_zips AS (SELECT lat, lon, min(zipcode) AS zipcode FROM geocodes GROUP BY lat, lon)"
ZIP_INCOME = (
    "zip_income AS (SELECT CAST(zip_code AS VARCHAR) AS zip_text, zip_code, "
    f"max({whole_amount('estimated_median_income')}) AS income FROM zip_incomes GROUP BY zip_code)"
)
