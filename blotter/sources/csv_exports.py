"""Headed CSV exports of the report tables.

An export has a header line and one report per line, fields in the declared
column order. Fields holding commas or quotes are quoted with ``"`` and inner
quotes are doubled; an empty field is NULL. The declared schema is applied by
position (no inference pass over the data), so header spellings such as
``AREA `` with its trailing space do not matter, and white space inside
fields is kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.schemas import REPORT_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA, multi_line: bool = False) -> DataFrame:
    """One export (a file or a folder of part files) read with the declared schema.

    With ``multi_line``, quoted fields may hold line breaks, and Spark reads each file in one task.
    """
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line).schema(schema).csv(path)
