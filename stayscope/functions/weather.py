"""Temperature conversions, unrounded, in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(c) -> Column:
    """``(f - 32) * 5 / 9``, in that order."""
    return (_col(c) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def midrange(high, low) -> Column:
    """The daily mean as the midpoint of high and low."""
    return (_col(high) + _col(low)) / F.lit(2.0)
