"""The forecast of used nights against repeating the last week, and the recommendations against chance."""

import datetime as dt

import pytest

from stayscope.plans.forecast import demand_forecast
from stayscope.sources.tables import read_table
from tests.rows import calendar, d, listings, reviews


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, root_mid, scale):
    root = root_mid.replace("sf0.01", scale)
    nights, homes = read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings")
    rows = demand_forecast(nights, homes).collect()
    assert len(rows) == 2 * 3 * 28 and all(r.forecast_nights >= 0 for r in rows)
    week = [s - dt.timedelta(7) for s in sorted({r.start_day for r in rows})]
    last = {(r.market, r.date): r.used_nights for r in demand_forecast(nights, homes, week, 7).collect()}
    known = [r for r in rows if r.used_nights is not None]
    again = lambda r: last[r.market, r.start_day - dt.timedelta(7 - (r.date - r.start_day).days % 7)] or 0
    assert sum(abs(r.used_nights - r.forecast_nights) for r in known) < sum(abs(r.used_nights - again(r)) for r in known)


def test_forecast_sees_only_earlier_days(spark):
    homes = listings(spark, [{"id": 1, "market": "Boston"}, {"id": 1, "market": "Boston"}, {"id": 2, "market": "boston"}])
    rows = [(1, str(d("2016-10-01") + dt.timedelta(i)), "f", None) for i in range(30) for _ in range(i + 1)]
    later = [(1, "2016-10-31", "f", None), (1, "2016-11-01", "t", "$9"), (1, "2016-02-30", "f", None), (2, "2016-10-02", "f", None)]
    starts = [d("2016-10-31")]
    before = demand_forecast(calendar(spark, rows), homes, starts, 3).collect()
    after = demand_forecast(calendar(spark, rows + later), homes, starts, 3).collect()
    key = lambda r: (r.market, r.date)
    assert [r.forecast_nights for r in sorted(before, key=key)] == [r.forecast_nights for r in sorted(after, key=key)]
    assert {key(r): r.used_nights for r in after if r.market == "Boston"} == {
        ("Boston", d("2016-10-31")): 1, ("Boston", d("2016-11-01")): 0, ("Boston", d("2016-11-02")): None}
    assert {r.forecast_nights for r in after if r.market == "Seattle"} == {0.0}
