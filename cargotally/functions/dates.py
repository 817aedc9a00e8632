"""Date expressions and date-parameter parsing.

Process dates travel as ``yyyyMMdd`` text.  Parsing must never raise, whatever the
session's ANSI mode or time-parser policy, so the text is first checked to be exactly
eight ASCII digits and only then handed to ``try_to_date``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargotally.functions.columns import as_column

_EIGHT_DIGITS = re.compile(r"[0-9]{8}")
_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_yyyymmdd(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is eight digits forming a real date.

    Casting ``yyyy-MM-dd`` text takes a fraction of the time of parsing by a pattern.  It asks
    for a year of four digits and for digits in month and day, but passes over what follows
    the day, so the last of the eight characters is tested here.
    """
    c = as_column(c)
    eight = (F.length(c) == 8) & F.substring(c, 8, 1).between("0", "9")
    parts = (F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(eight, F.concat_ws("-", *parts).try_cast("date"))


def yyyymmdd_text(c: Column | str) -> Column:
    """A date written as eight digits ``yyyyMMdd`` (the folder key of stored partitions)."""
    return F.date_format(as_column(c), "yyyyMMdd")


def parse_bound_column(c: Column | str) -> Column:
    """Column form of :func:`parse_bound`: a date for ``yyyy-MM-dd`` or ``yyyyMMdd`` text,
    NULL for anything else (never an error)."""
    c = as_column(c)
    iso = (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(iso, F.try_to_date(c, "yyyy-MM-dd")).otherwise(parse_yyyymmdd(c))


def parse_bound(value: str | _dt.date) -> _dt.date:
    """A range bound given as ``yyyy-MM-dd`` or ``yyyyMMdd`` (same meaning), as a date.

    Anything else raises ``ValueError`` before any data is read.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str):
        raise ValueError(f"date bound must be text or a date, got {value!r}")
    try:
        if _ISO_DATE.fullmatch(value):
            return _dt.date(int(value[0:4]), int(value[5:7]), int(value[8:10]))
        if _EIGHT_DIGITS.fullmatch(value):
            return _dt.date(int(value[0:4]), int(value[4:6]), int(value[6:8]))
    except ValueError as exc:
        raise ValueError(f"date bound {value!r} is not a real date") from exc
    raise ValueError(f"date bound {value!r} is neither yyyy-MM-dd nor yyyyMMdd")


def date_literal(day: _dt.date | None) -> Column:
    """``day`` as a constant.  It passes as text, since PySpark cannot pass years before 1000."""
    return F.lit(None if day is None else day.isoformat()).cast("date")
