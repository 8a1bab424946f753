"""Days held as text.

A valid day is text of four digits, dash, two digits, dash, two digits that
names a real Gregorian day.  Anything else (empty text, ``2016-02-30``,
``2016-13-01``, ``09/14/2016``) is not a day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def night(c) -> Column:
    """Parse a day text to a date; NULL unless it is a valid day.

    The pattern test admits only the exact ``YYYY-MM-DD`` shape; the cast
    then rejects days that do not exist (``2016-02-30``).  A plain cast is
    about three times cheaper than pattern-based parsing.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def is_valid_day(c) -> Column:
    """True when the text is a valid day, false otherwise (also for NULL)."""
    return F.coalesce(night(c).isNotNull(), F.lit(False))


def day_text_between(c, first: _dt.date, last: _dt.date) -> Column:
    """Range test on the raw day text.

    For valid days the text order is the date order, so this predicate is
    exact once combined with ``night``; unlike a test on the parsed date it
    reaches the Parquet scan as a pushed filter and skips row groups.
    """
    return _col(c).between(first.isoformat(), last.isoformat())


def make_day(year, month, day) -> Column:
    """Day from its parts; NULL when the parts name no real day (February 30)."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    return night(text)
