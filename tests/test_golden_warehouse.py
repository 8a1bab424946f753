"""A small hand-made warehouse with the expected marts worked out by hand."""

import pytest

from stayscope.plans import lake, marts, weather
from tests import rows as R


@pytest.fixture(scope="module")
def tables(spark):
    listings = R.listings(spark, [
        dict(id=1, price="$100.00", market="Boston", property_type="Apartment", bathrooms=1.0, bedrooms=1.0,
             number_of_reviews=10, review_scores_rating=90.0),
        dict(id=2, price="$1,300.00", market="Boston", property_type="House", bathrooms=1.0, bedrooms=2.0,
             number_of_reviews=2, review_scores_rating=80.0),
        dict(id=3, price="$80.00", neighbourhood_group_cleansed="Ballard", market="Seattle", property_type="House",
             bathrooms=2.0, bedrooms=2.0, number_of_reviews=5, review_scores_rating=100.0),
        dict(id=4, price="$120.00", neighbourhood_group_cleansed="Ballard", market="Seattle",
             property_type="Apartment", bathrooms=1.0, bedrooms=0.0, number_of_reviews=3, review_scores_rating=95.0),
        dict(id=5, price="$250.00", neighbourhood_group_cleansed="Downtown", market="San Francisco",
             bathrooms=1.0, bedrooms=1.0, number_of_reviews=0),
        dict(id=6, price="$60.00", neighbourhood_group_cleansed="Downtown", property_type="Apartment",
             bedrooms=1.0, number_of_reviews=1, review_scores_rating=70.0),
    ])
    calendar = R.calendar(spark, [
        (1, "2016-09-05", "f", None), (1, "2016-09-06", "f", None), (2, "2016-09-06", "f", None),
        (3, "2016-09-06", "f", None), (99, "2016-09-06", "f", None), (5, "2017-01-02", "f", None),
        (3, "2017-01-03", "f", None), (1, "2016-09-07", "t", "$110.00"), (2, "2016-09-07", "t", "$1,290.00"),
        (4, "2016-09-07", "t", None),
    ])
    boston = R.weather_boston(spark, [(2015, 12, 31, 32.0), (2016, 9, 6, 68.0), (2018, 1, 1, 14.0),
                                      (2018, 1, 2, 23.0)])
    seattle = R.weather_seattle(spark, [(R.d("2016-01-01"), 50.0, 32.0), (R.d("2016-09-06"), 68.0, 50.0),
                                        (R.d("2016-09-07"), None, 50.0)])
    scored = spark.createDataFrame(
        [(1, R.d("2016-09-06"), "positive"), (2, R.d("2016-09-06"), "positive"),
         (3, R.d("2016-09-06"), "negative"), (3, R.d("2016-09-07"), "neutral"),
         (5, R.d("2016-09-06"), "positive"), (99, R.d("2016-09-06"), "positive")],
        "listing_id bigint, date date, sentiments string")
    w = weather.warehouse_weather(seattle, boston)
    return dict(listings=listings, calendar=calendar, weather=w, scored=scored)


def rows_of(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def expect(df, rows):
    assert rows_of(df) == sorted(rows, key=repr)


def test_weather(tables):
    expect(tables["weather"], [(R.d("2016-09-06"), 20.0, "Boston"), (R.d("2018-01-01"), -10.0, "Boston"),
                               (R.d("2016-01-01"), 5.0, "Seattle"), (R.d("2016-09-06"), 15.0, "Seattle"),
                               (R.d("2016-09-07"), None, "Seattle")])


def test_avg_price_neighbourhood(tables):
    expect(marts.avg_price_neighborhood_state(tables["listings"]),
           [(700.0, None, "Boston"), (100.0, "Ballard", "Seattle")])


def test_avg_price_city(tables):
    expect(marts.avg_price_city(tables["listings"]),
           [(700.0, "Boston"), (100.0, "Seattle"), (250.0, "San Francisco")])


def test_ratio_scores_and_rank(tables):
    expect(marts.ratio_scores(tables["listings"]), [(1.0, 700.0), (0.5, 160.0)])
    expect(marts.rank_ratio_scores(tables["listings"]), [(1.0, 700.0, 1), (0.5, 160.0, 2)])


def test_rising_used(tables):
    expect(marts.rising_used_listings_over_time(tables["calendar"]),
           [(4, R.d("2016-09-06")), (1, R.d("2017-01-02"))])


def test_rising_used_neighbourhoods(tables):
    expect(marts.rising_used_listings_in_neighborhoods_over_time(tables["calendar"], tables["listings"]),
           [("Ballard", R.d("2016-09-06"), 1), ("Downtown", R.d("2017-01-02"), 1),
            ("Ballard", R.d("2017-01-03"), 1)])


def test_apartments_houses(tables):
    expect(marts.performance_apartments_houses(tables["calendar"], tables["listings"]),
           [("Apartment", R.d("2016-09-06"), 1), ("House", R.d("2016-09-06"), 2), (None, R.d("2017-01-02"), 1)])


def test_weather_mart(tables):
    expect(marts.performance_measured_by_weather_in_both_cities(tables["calendar"], tables["listings"],
                                                                tables["weather"]),
           [(R.d("2016-09-06"), "Boston", 2, 20.0), (R.d("2016-09-06"), "Seattle", 1, 15.0)])


def test_price_development(tables):
    expect(marts.development_of_avg_price_in_both_cities(tables["calendar"], tables["listings"]),
           [(R.d("2016-09-07"), 700.0, "Boston"), (R.d("2016-09-07"), None, "Seattle")])


def test_sentiment_mart(tables):
    expect(lake.sentiment_analysis(tables["scored"], tables["listings"]),
           [(R.d("2016-09-06"), "positive", 2, "Boston"), (R.d("2016-09-06"), "negative", 1, "Seattle"),
            (R.d("2016-09-07"), "neutral", 1, "Seattle")])
    assert lake.sentiment_analysis(tables["scored"], tables["listings"]).columns == [
        "date", "sentiments", "count", "amount"]


def test_repeated_listing_rows_multiply(spark, tables):
    doubled = tables["listings"].unionByName(tables["listings"].where("id = 2"))
    got = dict((r[0], r[2]) for r in marts.performance_apartments_houses(tables["calendar"], doubled).collect()
               if r[1] == R.d("2016-09-06"))
    assert got["House"] == 3


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_per_night_marts_equal_with_and_without_skew_splitting(spark, tables, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        expect(marts.performance_apartments_houses(tables["calendar"], tables["listings"]),
               [("Apartment", R.d("2016-09-06"), 1), ("House", R.d("2016-09-06"), 2),
                (None, R.d("2017-01-02"), 1)])
        expect(marts.development_of_avg_price_in_both_cities(tables["calendar"], tables["listings"]),
               [(R.d("2016-09-07"), 700.0, "Boston"), (R.d("2016-09-07"), None, "Seattle")])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
