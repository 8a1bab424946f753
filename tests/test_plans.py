"""Plan shape: marts stay on the JVM and never build a cartesian product."""

import pytest

from stayscope.plans import calendar_reports, marts
from tests.oracle import data_root

PLANS = [marts.avg_price_neighborhood_state_at, marts.avg_price_city_at, marts.ratio_scores_at,
         marts.rising_used_listings_over_time_at, marts.rising_used_listings_in_neighborhoods_over_time_at,
         marts.performance_apartments_houses_at, marts.performance_measured_by_weather_in_both_cities_at,
         marts.development_of_avg_price_in_both_cities_at, calendar_reports.market_overview_at,
         calendar_reports.occupancy_by_market_month_at]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLANS)
def test_no_python_and_no_cartesian(spark, fn):
    plan = _plan(fn(spark, data_root("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_calendar_scan_prunes_columns_and_pushes_filters(spark):
    df = marts.rising_used_listings_over_time_at(spark, data_root("sf0.001"))
    plan = _plan(df)
    assert "EqualTo(available,f)" in plan
    assert "GreaterThanOrEqual(date,2016-09-06)" in plan
    assert "ReadSchema: struct<date:string,available:string>" in plan
