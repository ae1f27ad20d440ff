"""Scalar column helpers.

Stored enumerations carry stray case and spaces (``Completed``, `` en_route ``), so every
comparison goes through :func:`enum_value`.  Code lists such as driver endorsements arrive as
text in several quoting styles and are read with :func:`code_list`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted single letter inside stored list text: ['H', 'N'], ["H","N"].
_QUOTED_LETTER = r"""['"]([A-Za-z])['"]"""

EARTH_RADIUS_MILES = 3958.8


def enum_value(c: str | Column) -> Column:
    """An enumeration value compared the way the data means it: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def is_enum(c: str | Column, *values: str) -> Column:
    """True when the trimmed, lower-cased value is one of ``values``."""
    v = enum_value(c)
    if len(values) == 1:
        return v == F.lit(values[0])
    return v.isin(*values)


def code_list(c: str | Column) -> Column:
    """The single letters inside quotes of a stored list, in order; NULL text stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.regexp_extract_all(col, F.lit(_QUOTED_LETTER), 1))


def has_letter(c: str | Column, letter: str) -> Column:
    """True when the stored text contains ``letter`` anywhere (NULL text never does)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.instr(col, letter) > 0, F.lit(False))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one timestamp to another, negative when the second is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def utc_instant(value: str) -> Column:
    """A timestamp literal from ISO text such as ``2026-03-25T00:00:00Z``."""
    return F.to_timestamp(F.lit(value.replace("Z", "+00:00")))
