"""Strict parsing of the exports' date-time text.

Report dates are written ``MM/dd/yyyy hh:mm:ss a`` (two-digit month and day,
12-hour clock with AM/PM, no surrounding spaces). Anything else - ISO text,
unpadded months, zero dates, impossible days, padding - reads as NULL instead
of raising, so one bad row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
REPORT_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_timestamp(text: Column | str) -> Column:
    """Timestamp of a report date text; NULL when the text is not in the strict form."""
    text = _col(text)
    return F.when(text.rlike(REPORT_DATE_PATTERN), F.try_to_timestamp(text, F.lit(REPORT_DATE_FORMAT)))


def report_date(text: Column | str) -> Column:
    """Calendar date of a report date text (time of day ignored); NULL when unreadable."""
    return F.to_date(report_timestamp(text))


def year_text(date: Column | str) -> Column:
    return F.date_format(_col(date), "yyyy")


def month_text(date: Column | str) -> Column:
    return F.date_format(_col(date), "MM")


def year_month_text(date: Column | str) -> Column:
    return F.date_format(_col(date), "yyyy-MM")


def month_index(date: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    date = _col(date)
    return F.year(date) * 12 + F.month(date) - 1


def day_index(date: Column | str) -> Column:
    """Days since 1970-01-01, so consecutive days differ by one."""
    return F.unix_date(_col(date))
