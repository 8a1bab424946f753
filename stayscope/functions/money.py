"""Money held as text, such as ``$1,250.00``.

A price's value is its text with every ``$`` and ``,`` removed and outer
spaces ignored, read as a decimal number.  Text that is then no number gives
NULL.  Values are exact decimals with six places, so sums do not depend on
the order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_currency(c) -> Column:
    """Remove every ``$`` and ``,`` from a price text."""
    return F.translate(_col(c), "$,", "")


def price_value(c, strict: bool = False) -> Column:
    """Parse a price text to ``decimal(28,6)``.

    Lenient by default: NULL, empty text, words or ``N/A`` give NULL.  With
    ``strict=True`` a text that is no number raises, as a batch load that must
    not silently lose prices would want.
    """
    text = F.trim(strip_currency(c))
    if strict:
        return F.when(text == "", F.lit(None)).otherwise(text.cast(MONEY))
    return text.try_cast(MONEY)


def mean_money(c) -> Column:
    """Mean of a money column: exact decimal sum over the non-NULL count.

    NULLs are skipped and a group of only NULLs gives NULL.  The result is a
    double, equal to the correctly rounded quotient of the exact sum.
    """
    value = _col(c)
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def weighted_mean_money(total, count) -> Column:
    """Mean from pre-aggregated exact sums and counts (see ``mean_money``)."""
    return F.try_divide(F.sum(_col(total)).cast("double"), F.sum(_col(count)))
