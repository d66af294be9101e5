"""Date expressions: strict ISO parsing, completed years, day bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_

# yyyy-mm-dd, optionally surrounded by spaces.
ISO_DATE_PATTERN = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$"


def iso_date(c) -> Column:
    """Text ``yyyy-mm-dd`` (spaces around allowed) as a date; NULL when not a calendar date."""
    text = col_(c)
    return F.when(text.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(F.trim(text), "yyyy-MM-dd"))


def is_bad_iso_date(c) -> Column:
    """True for non-NULL text that is not a valid ``yyyy-mm-dd`` calendar date."""
    return col_(c).isNotNull() & iso_date(c).isNull()


def completed_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of``; a 29 February birthday counts on 1 March."""
    return F.timestamp_diff("YEAR", col_(birth), col_(as_of))


def as_date(value=None) -> Column:
    """A date literal, or the current date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value=None) -> Column:
    """A local (zone-less) timestamp literal, or the current local time when ``value`` is None."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[Column, Column]:
    """``[1 Jan year, 1 Jan year+1)`` so that a year filter reaches the scan as a range."""
    return F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 1, 1))
