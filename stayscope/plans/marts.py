"""The nine data marts of the warehouse.

Each mart is a function of the DataFrames it reads, so a mart can only start
from finished inputs.  Markets, season bounds and flags are parameters whose
defaults are the study's values.  "City" means the listing's market, and a
"used" night is one whose flag is exactly ``'f'``.

Calendar marts join per-night calendar facts with the listings' attributes
aggregated per id (``copies`` counts the listings rows of an id and value),
so every calendar row pairs with every listings row of its id, as the marts
define, without repeating rows.  The facts are the raw rows when adaptive
execution can split the hot listing's join partition, and a map-side
pre-aggregate per listing and night otherwise (see
``stayscope.operators.dimension``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.config import PRICE_MARKETS, SEASON_FIRST, SEASON_LAST, STUDY_MARKETS
from stayscope.functions.money import mean_money, price_value, weighted_mean_money
from stayscope.operators.dimension import (calendar_for_night_join, listing_attribute_copies,
                                           night_between, night_of)
from stayscope.plans.sql_fragments import CALENDAR_PARSED_SQL, MEAN_MONEY_SQL, PRICE_VALUE_SQL
from stayscope.plans.weather import WAREHOUSE_WEATHER_SQL, warehouse_weather
from stayscope.sources.tables import read_table


# The listing attributes that the marts per day are kept by.
DAILY_ATTRIBUTES = ("neighbourhood_group_cleansed", "property_type", "market")


def listing_nights(calendar: DataFrame, listings: DataFrame, *attributes: str, flags=("t", "f"), first=None,
                   last=None) -> DataFrame:
    """Calendar nights beside the attributes of their listings, the input of the marts per day.

    Returns ``date, available, <attributes>, rows, priced_rows, price_sum``; the
    last three count every listings row of the night's id.
    """
    nights = calendar_for_night_join(calendar, flags, first, last)
    return nights.join(listing_attribute_copies(listings, *attributes), "listing_id").select(
        "date", "available", *attributes,
        *[(F.col(c) * F.col("copies")).alias(c) for c in ("rows", "priced_rows", "price_sum")])


def daily_totals(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """``listing_nights`` added up per day, flag and ``DAILY_ATTRIBUTES``.

    One join of the calendar gives a table small enough to build every mart per day from.
    """
    return (listing_nights(calendar, listings, *DAILY_ATTRIBUTES)
            .groupBy("date", "available", *DAILY_ATTRIBUTES)
            .agg(*[F.sum(c).alias(c) for c in ("rows", "priced_rows", "price_sum")]))


def avg_price_neighborhood_state(listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Mean listed price per neighbourhood group and market (NULL group kept)."""
    return (listings.where(F.col("market").isin(*markets))
            .groupBy("neighbourhood_group_cleansed", "market")
            .agg(mean_money(price_value("price")).alias("avg_price_in_usd"))
            .select("avg_price_in_usd", "neighbourhood_group_cleansed",
                    F.col("market").alias("city")))


def avg_price_city(listings: DataFrame, markets=PRICE_MARKETS) -> DataFrame:
    """Mean listed price per market."""
    return (listings.where(F.col("market").isin(*markets))
            .groupBy("market")
            .agg(mean_money(price_value("price")).alias("avg_price_in_usd"))
            .select("avg_price_in_usd", "market"))


def ratio_scores(listings: DataFrame) -> DataFrame:
    """Mean score (rating times review count) per bathrooms-to-bedrooms ratio, all markets."""
    return (listings
            .where(F.col("bathrooms").isNotNull() & F.col("bedrooms").isNotNull()
                   & F.col("review_scores_rating").isNotNull()
                   & F.col("number_of_reviews").isNotNull() & (F.col("bedrooms") != 0))
            .select((F.col("bathrooms") / F.col("bedrooms")).alias("bathrooms_bedrooms_ratio"),
                    (F.col("review_scores_rating") * F.col("number_of_reviews").cast("double")).alias("score"))
            .groupBy("bathrooms_bedrooms_ratio")
            .agg(F.avg("score").alias("average_score")))


def rank_ratio_scores(listings: DataFrame) -> DataFrame:
    """The ratio mart ranked by mean score, best first; ties share a rank.

    The window has no partition, but it runs over the aggregate: one row per
    distinct ratio value, a small set whatever the size of the listings.
    """
    w = Window.orderBy(F.desc("average_score"))
    return ratio_scores(listings).withColumn("rank", F.rank().over(w).cast("int"))


def rising_used_listings_over_time(calendar: DataFrame, first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used nights per day of the season, every calendar row counted, no join."""
    return (calendar
            .where((F.col("available") == "f") & night_between(calendar, first, last))
            .select(night_of(calendar).alias("date"))
            .where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).alias("amount_of_listings"))
            .select("amount_of_listings", "date"))


def used_nights_by_neighbourhood(nights: DataFrame) -> DataFrame:
    """Used nights per neighbourhood group and day, from ``listing_nights`` or ``daily_totals``."""
    return (nights.where((F.col("available") == "f") & F.col("neighbourhood_group_cleansed").isNotNull())
            .groupBy("neighbourhood_group_cleansed", "date")
            .agg(F.sum("rows").alias("c_neighborhood")))


def used_nights_by_property_type(nights: DataFrame, first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used nights per property type and day of the season; NULL type kept."""
    return (nights.where((F.col("available") == "f") & F.col("date").between(F.lit(first), F.lit(last)))
            .groupBy("property_type", "date")
            .agg(F.sum("rows").alias("amount_of_listings")))


def used_nights_by_temperature(nights: DataFrame, weather: DataFrame, first=SEASON_FIRST,
                               last=SEASON_LAST) -> DataFrame:
    """Used nights per city and day of the season beside that day's temperature.

    Each pairing meets every weather row of its day and market, so repeated
    weather days multiply and days without weather drop.  Weather is one row
    per city and day: a dimension whose size does not grow with the facts.
    """
    season = F.col("date").between(F.lit(first), F.lit(last))
    readings = (weather.where(season).groupBy("date", "city", "avg_temp_in_celsius")
                .agg(F.count(F.lit(1)).alias("readings")))
    per_market_day = (nights.where((F.col("available") == "f") & season & F.col("market").isNotNull())
                      .groupBy("date", "market").agg(F.sum("rows").alias("pairings")))
    joined = per_market_day.join(
        readings,
        (per_market_day["date"] == readings["date"]) & (per_market_day["market"] == readings["city"]))
    return (joined.groupBy(per_market_day["date"].alias("date_calendar"), "city", "avg_temp_in_celsius")
            .agg(F.sum(F.col("pairings") * F.col("readings")).alias("amount_of_listings"))
            .select("date_calendar", "city", "amount_of_listings", "avg_temp_in_celsius"))


def open_price_by_market(nights: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Mean calendar price of open nights per day and market."""
    return (nights.where((F.col("available") == "t") & F.col("market").isin(*markets))
            .groupBy("date", "market")
            .agg(weighted_mean_money("price_sum", "priced_rows").alias("avg_price_in_usd"))
            .select("date", "avg_price_in_usd", F.col("market").alias("city")))


# The same marts straight from the calendar; filters reach its scan.

def rising_used_listings_in_neighborhoods_over_time(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Used nights per neighbourhood group and day, whole calendar, every market."""
    return used_nights_by_neighbourhood(
        listing_nights(calendar, listings, "neighbourhood_group_cleansed", flags=("f",)))


def performance_apartments_houses(calendar: DataFrame, listings: DataFrame,
                                  first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used nights per property type and day of the season; NULL type kept."""
    return used_nights_by_property_type(
        listing_nights(calendar, listings, "property_type", flags=("f",), first=first, last=last), first, last)


def performance_measured_by_weather_in_both_cities(
        calendar: DataFrame, listings: DataFrame, weather: DataFrame,
        first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used nights per city and day of the season beside that day's temperature."""
    return used_nights_by_temperature(
        listing_nights(calendar, listings, "market", flags=("f",), first=first, last=last), weather, first, last)


def development_of_avg_price_in_both_cities(calendar: DataFrame, listings: DataFrame,
                                            markets=STUDY_MARKETS) -> DataFrame:
    """Mean calendar price of open nights per day and market, whole calendar."""
    return open_price_by_market(listing_nights(calendar, listings, "market", flags=("t",)), markets)


# Entry points over a data root.

def avg_price_neighborhood_state_at(spark: SparkSession, root: str) -> DataFrame:
    return avg_price_neighborhood_state(read_table(spark, root, "listings"))


def avg_price_city_at(spark: SparkSession, root: str) -> DataFrame:
    return avg_price_city(read_table(spark, root, "listings"))


def ratio_scores_at(spark: SparkSession, root: str) -> DataFrame:
    return ratio_scores(read_table(spark, root, "listings"))


def rank_ratio_scores_at(spark: SparkSession, root: str) -> DataFrame:
    return rank_ratio_scores(read_table(spark, root, "listings"))


def rising_used_listings_over_time_at(spark: SparkSession, root: str) -> DataFrame:
    return rising_used_listings_over_time(read_table(spark, root, "listing_calendar"))


def rising_used_listings_in_neighborhoods_over_time_at(spark: SparkSession, root: str) -> DataFrame:
    return rising_used_listings_in_neighborhoods_over_time(
        read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"))


def performance_apartments_houses_at(spark: SparkSession, root: str) -> DataFrame:
    return performance_apartments_houses(
        read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"))


def performance_measured_by_weather_in_both_cities_at(spark: SparkSession, root: str) -> DataFrame:
    weather = warehouse_weather(read_table(spark, root, "weather_seattle"),
                                read_table(spark, root, "weather_boston"))
    return performance_measured_by_weather_in_both_cities(
        read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"), weather)


def development_of_avg_price_in_both_cities_at(spark: SparkSession, root: str) -> DataFrame:
    return development_of_avg_price_in_both_cities(
        read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"))


# Reference SQL (DuckDB), written as a join of the raw rows.
_LISTING_PRICE = PRICE_VALUE_SQL.format(c="price")

AVG_PRICE_NEIGHBORHOOD_STATE_SQL = f"""
SELECT {MEAN_MONEY_SQL.format(c=_LISTING_PRICE)} AS avg_price_in_usd,
       neighbourhood_group_cleansed, market AS city
FROM listings WHERE market IN ('Boston', 'Seattle')
GROUP BY neighbourhood_group_cleansed, market
"""

AVG_PRICE_CITY_SQL = f"""
SELECT {MEAN_MONEY_SQL.format(c=_LISTING_PRICE)} AS avg_price_in_usd, market
FROM listings WHERE market IN ('Boston', 'Seattle', 'San Francisco')
GROUP BY market
"""

RATIO_SCORES_SQL = """
SELECT bathrooms / bedrooms AS bathrooms_bedrooms_ratio,
       avg(review_scores_rating * number_of_reviews) AS average_score
FROM listings
WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND review_scores_rating IS NOT NULL
  AND number_of_reviews IS NOT NULL AND bedrooms <> 0
GROUP BY bathrooms / bedrooms
"""

RANK_RATIO_SCORES_SQL = f"""
SELECT bathrooms_bedrooms_ratio, average_score,
       CAST(rank() OVER (ORDER BY average_score DESC) AS INTEGER) AS rank
FROM ({RATIO_SCORES_SQL}) r
"""

RISING_USED_LISTINGS_OVER_TIME_SQL = f"""
SELECT count(*) AS amount_of_listings, night AS date
FROM ({CALENDAR_PARSED_SQL}) c
WHERE available = 'f' AND night BETWEEN DATE '2016-09-06' AND DATE '2017-01-02'
GROUP BY night
"""

RISING_USED_LISTINGS_IN_NEIGHBORHOODS_OVER_TIME_SQL = f"""
SELECT l.neighbourhood_group_cleansed, c.night AS date, count(*) AS c_neighborhood
FROM ({CALENDAR_PARSED_SQL}) c JOIN listings l ON l.id = c.listing_id
WHERE c.night IS NOT NULL AND c.available = 'f' AND l.neighbourhood_group_cleansed IS NOT NULL
GROUP BY l.neighbourhood_group_cleansed, c.night
"""

PERFORMANCE_APARTMENTS_HOUSES_SQL = f"""
SELECT l.property_type, c.night AS date, count(*) AS amount_of_listings
FROM ({CALENDAR_PARSED_SQL}) c JOIN listings l ON l.id = c.listing_id
WHERE c.available = 'f' AND c.night BETWEEN DATE '2016-09-06' AND DATE '2017-01-02'
GROUP BY l.property_type, c.night
"""

PERFORMANCE_MEASURED_BY_WEATHER_IN_BOTH_CITIES_SQL = f"""
SELECT c.night AS date_calendar, w.city, count(*) AS amount_of_listings, w.avg_temp_in_celsius
FROM ({CALENDAR_PARSED_SQL}) c
JOIN listings l ON l.id = c.listing_id
JOIN ({WAREHOUSE_WEATHER_SQL}) w ON w.date = c.night AND w.city = l.market
WHERE c.available = 'f' AND c.night BETWEEN DATE '2016-09-06' AND DATE '2017-01-02'
GROUP BY c.night, w.city, w.avg_temp_in_celsius
"""

DEVELOPMENT_OF_AVG_PRICE_IN_BOTH_CITIES_SQL = f"""
SELECT c.night AS date, {MEAN_MONEY_SQL.format(c="c.price_value")} AS avg_price_in_usd, l.market AS city
FROM ({CALENDAR_PARSED_SQL}) c JOIN listings l ON l.id = c.listing_id
WHERE c.night IS NOT NULL AND c.available = 't' AND l.market IN ('Boston', 'Seattle')
GROUP BY c.night, l.market
"""
