"""Every query with reference SQL, at the smallest scale and on the odd tables."""

import pytest

from stayscope.plans import  marts
from stayscope.streaming import calendar_streams, review_streams
from tests.oracle import assert_matches_sql, data_root


@pytest.mark.parametrize("fn,sql", [
    (calendar_streams.stream_rising_used_listings_at, calendar_streams.STREAM_RISING_USED_LISTINGS_SQL),
    (calendar_streams.stream_weekly_used_nights_by_market_at, calendar_streams.STREAM_WEEKLY_USED_NIGHTS_BY_MARKET_SQL),
    (calendar_streams.stream_avg_open_price_by_day_at, marts.DEVELOPMENT_OF_AVG_PRICE_IN_BOTH_CITIES_SQL),
    (review_streams.stream_review_counts_by_market_day_at, review_streams.STREAM_REVIEW_COUNTS_BY_MARKET_DAY_SQL),
    (review_streams.stream_reviewer_sessions_at, review_streams.STREAM_REVIEWER_SESSIONS_SQL),
])
def test_stream_final_result_matches_sql(spark, fn, sql):
    root = data_root("odd")
    assert_matches_sql(fn(spark, root), root, sql)
