"""Column functions for the coded fields of a report."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day by HHMM occurrence time: [start, end) ranges and their
# labels; any other value (null, 2400, negatives) is night.
DAY_PARTS: list[tuple[int, int, str]] = [
    (500, 1200, "morning"),
    (1200, 1700, "afternoon"),
    (1700, 2100, "evening"),
]
DEFAULT_DAY_PART = "night"

# Victim descent codes and their labels; any other code is Unknown.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
UNKNOWN_LABEL = "Unknown"

# Status codes of a cleared report, and of a report cleared by arrest.
CLEARED_STATUSES = ["AA", "AO", "JA", "JO"]
ARREST_STATUSES = ["AA", "JA"]

FIREARM_PREFIX = "1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_part(hhmm: Column | str, parts: Sequence[tuple[int, int, str]] = DAY_PARTS,
             default: str = DEFAULT_DAY_PART) -> Column:
    """Part of the day of an HHMM clock time; values are not checked as clock times."""
    hhmm = _col(hhmm)
    expr = None
    for start, end, label in parts:
        cond = (hhmm >= start) & (hhmm < end)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def decode_labels(code: Column | str, labels: dict[str, str] = DESCENT_LABELS,
                  default: str = UNKNOWN_LABEL) -> Column:
    """Label of a code from a fixed dictionary; unmapped codes and NULL give ``default``.

    The dictionary becomes a map literal, so the lookup runs inside generated
    code with no Python round trip.
    """
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.coalesce(F.try_element_at(mapping, _col(code)), F.lit(default))


def is_firearm(weapon_code: Column | str, prefix: str = FIREARM_PREFIX) -> Column:
    """True when the weapon code's decimal text starts with ``prefix`` (NULL stays NULL)."""
    return _col(weapon_code).cast("string").startswith(prefix)


def area_number(area: Column | str) -> Column:
    """Area text read as an integer, leading zeros ignored; unreadable text is NULL."""
    return _col(area).try_cast("int")


def has_position(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """False only for the placeholder point (0, 0); a single zero coordinate stays."""
    return ~((_col(lat) == 0) & (_col(lon) == 0))


def valid_clock_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM time when it is a real clock time (00:00-23:59), else NULL."""
    hhmm = _col(hhmm)
    hour = F.floor(hhmm / 100).cast("int")
    minute = hhmm - hour * 100
    ok = hhmm.isNotNull() & (hhmm >= 0) & (hour <= 23) & (minute <= 59)
    return F.when(ok, hour)


def is_cleared(status: Column | str) -> Column:
    return _col(status).isin(CLEARED_STATUSES)


def whole_amount(money: Column | str) -> Column:
    """Money text as a whole number: every non-digit removed, so '$1,200.50' is 120050.

    Signs and decimal points go too; text with no digits (or NULL) gives NULL.
    """
    digits = F.regexp_replace(_col(money), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def normalise_text(text: Column | str) -> Column:
    """Trimmed, white-space runs collapsed to one space, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(_col(text), r"\s+", " ")))


def age_band(age: Column | str) -> Column:
    """Victim age band; NULL or non-positive ages are 'unknown'."""
    age = _col(age)
    return (
        F.when(age.isNull() | (age <= 0), "unknown")
        .when(age < 18, "under_18")
        .when(age < 30, "18_29")
        .when(age < 45, "30_44")
        .when(age < 65, "45_64")
        .otherwise("65_plus")
    )


def element_of(text: Column | str, separator: str, place: int) -> Column:
    """The part at ``place``, from 0, of a text cut at each ``separator``; NULL where it has fewer parts."""
    return F.get(F.split(_col(text), "\\Q" + separator + "\\E"), place)
