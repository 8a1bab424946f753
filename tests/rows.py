"""Builders of small input tables for tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from stayscope.sources.tables import LISTING_CALENDAR, LISTINGS, REVIEWS, WEATHER_BOSTON, WEATHER_SEATTLE


def listings(spark, rows):
    """Listings rows from dicts; unnamed columns are NULL, scrape fields get defaults."""
    names = [f.name for f in LISTINGS.fields]
    full = []
    for r in rows:
        r = {"scrape_id": 1, "last_scraped": dt.date(2016, 9, 6), "host_id": 1, **r}
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, LISTINGS)


def calendar(spark, rows):
    return spark.createDataFrame(rows, LISTING_CALENDAR)


def reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEWS)


def weather_boston(spark, rows):
    """(year, month, day, avg_temp_f) tuples."""
    return spark.createDataFrame([(y, m, d, None, t, None, None) for y, m, d, t in rows], WEATHER_BOSTON)


def weather_seattle(spark, rows):
    """(date, tmax, tmin) tuples."""
    return spark.createDataFrame([(d, None, hi, lo, None) for d, hi, lo in rows], WEATHER_SEATTLE)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
