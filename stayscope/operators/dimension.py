"""Joining calendar and review facts to listing attributes.

Two rules decide how a fact meets the listings table:

* *pairing*: each fact row pairs with every listings row of its id, so a
  listing scraped twice counts twice.  ``listing_attribute_copies`` keeps the
  multiplicity as a ``copies`` column instead of repeating rows.
* *membership*: a fact counts once under each distinct value of an attribute
  among its id's rows (``listing_attribute_set``).

When a report's grain is coarser than a night (month, weekday, listing,
market), calendar facts are pre-aggregated to that grain per listing and
flag (``calendar_nights``) before any join: the map-side combine shrinks the
join input by the number of nights folded together, and a multi-unit listing
that holds a large share of the calendar adds only a handful of rows.  Per
night, pre-aggregation would shrink little and cost a second shuffle, so
per-night plans join the valid raw rows (``calendar_rows``) once, and
adaptive execution splits a skewed join partition.  Either way counts and
exact money sums are weighted by ``copies``, which gives exactly the result
of joining the raw rows.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.dates import day_text_between, night
from stayscope.functions.money import price_value


def _is_typed_day(df: DataFrame, col: str = "date") -> bool:
    return dict(df.dtypes).get(col) == "date"


def night_of(df: DataFrame, col: str = "date") -> Column:
    """The night of a calendar row: parsed from text, or as it is in a typed calendar."""
    return F.col(col) if _is_typed_day(df, col) else night(col)


def night_between(df: DataFrame, first, last, col: str = "date") -> Column:
    """Pushable range test on the night, for raw text or typed calendars."""
    if _is_typed_day(df, col):
        return F.col(col).between(F.lit(first), F.lit(last))
    return day_text_between(col, first, last)


def calendar_rows(calendar: DataFrame, flags: Iterable[str] = ("t", "f"), first=None, last=None) -> DataFrame:
    """Valid calendar rows: ``listing_id, date, available, price_value``.

    Filters on the flag and the night range reach the Parquet scan.
    """
    rows = calendar.where(F.col("available").isin(*flags))
    if first is not None and last is not None:
        rows = rows.where(night_between(calendar, first, last))
    return (rows.select("listing_id", night_of(calendar).alias("date"), "available",
                        price_value("price").alias("price_value"))
            .where(F.col("date").isNotNull()))


def calendar_nights(
    calendar: DataFrame,
    flags: Iterable[str] = ("t", "f"),
    first=None,
    last=None,
    by: Column | None = None,
    by_name: str = "date",
) -> DataFrame:
    """Valid calendar rows pre-aggregated per listing, night (or ``by``) and flag.

    Accepts the raw calendar (day as text) or the warehouse calendar (typed day).

    Returns ``listing_id, <by_name>, available, rows, priced_rows, price_sum``:
    the row count, the count of rows with a price value and their exact sum.
    ``first``/``last`` bound the night, both included.  ``by`` replaces the
    night as the grouping key (for example a month or a weekday derived from
    the ``date`` column, which at that point holds the parsed night).
    """
    rows = calendar_rows(calendar, flags, first, last)
    key = (by if by is not None else F.col("date")).alias(by_name)
    return rows.groupBy("listing_id", key, "available").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price_value").alias("priced_rows"),
        F.sum("price_value").alias("price_sum"),
    )


def _skew_join_splitting(spark) -> bool:
    conf = spark.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def calendar_for_night_join(calendar: DataFrame, flags: Iterable[str] = ("t", "f"), first=None,
                            last=None) -> DataFrame:
    """Per-night calendar facts for a join with listings.

    ``listing_id, date, available, rows, priced_rows, price_sum``.  With
    adaptive skew-join splitting on, these are the valid raw rows (one shuffle,
    the hot listing's partition split at run time).  Without it, they are
    pre-aggregated per listing, night and flag, which collapses a hot
    listing's many rows per night map-side before any shuffle.  Both give the
    same sums.
    """
    if _skew_join_splitting(calendar.sparkSession):
        return calendar_rows(calendar, flags, first, last).select(
            "listing_id", "date", "available", F.lit(1).cast("bigint").alias("rows"),
            F.col("price_value").isNotNull().cast("bigint").alias("priced_rows"),
            F.col("price_value").alias("price_sum"))
    return calendar_nights(calendar, flags, first, last)


def listing_attribute_copies(listings: DataFrame, *cols: str) -> DataFrame:
    """``listing_id, <cols>, copies``: listings rows per id and attribute values."""
    return (listings.groupBy(F.col("id").alias("listing_id"), *cols)
            .agg(F.count(F.lit(1)).alias("copies")))


def listing_attribute_set(listings: DataFrame, *cols: str) -> DataFrame:
    """``listing_id, <cols>``: each distinct attribute combination of an id once."""
    return listings.select(F.col("id").alias("listing_id"), *cols).distinct()


def listing_markets(listings: DataFrame, markets: Iterable[str] | None = None,
                    keep_null: bool = False) -> DataFrame:
    """Distinct ``(listing_id, market)``; optionally only some markets.

    Markets are compared exactly, case and spaces included.
    """
    dim = listing_attribute_set(listings, "market")
    if markets is not None:
        return dim.where(F.col("market").isin(*markets))
    if not keep_null:
        return dim.where(F.col("market").isNotNull())
    return dim


def known_listing_ids(listings: DataFrame) -> DataFrame:
    """Distinct ids of the listings table, named ``listing_id``."""
    return listings.select(F.col("id").alias("listing_id")).distinct()
