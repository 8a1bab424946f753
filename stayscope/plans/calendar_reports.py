"""Reports on the availability calendar: occupancy, prices, trends, data checks.

Reports whose grain is coarser than a night pre-aggregate calendar rows per
listing, flag and month, weekday or the whole calendar before they meet the
listings table: a listing then contributes a handful of rows to the join,
whatever its share of the raw calendar.  Per-day reports join per-night
facts (``calendar_for_night_join``): raw rows when adaptive execution can
split a skewed join partition, a per-night pre-aggregate otherwise.  Market membership counts a row once under each distinct market of
its id; unknown listings drop unless a report is about them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.config import SEASON_FIRST, SEASON_LAST, STUDY_MARKETS
from stayscope.functions.dates import night
from stayscope.functions.money import mean_money, price_value, weighted_mean_money
from stayscope.operators.dimension import (calendar_for_night_join, calendar_nights, calendar_rows,
                                           known_listing_ids,
                                           listing_attribute_copies, listing_markets)
from stayscope.operators.small import deal_by
from stayscope.plans.marts import (PERFORMANCE_MEASURED_BY_WEATHER_IN_BOTH_CITIES_SQL,
                                   performance_measured_by_weather_in_both_cities)
from stayscope.plans.sql_fragments import CALENDAR_PARSED_SQL, MEAN_MONEY_SQL, PRICE_VALUE_SQL
from stayscope.plans.weather import WAREHOUSE_WEATHER_SQL, warehouse_weather
from stayscope.sources.tables import read_table


def _used(col="rows"):
    return F.sum(F.when(F.col("available") == "f", F.col(col)).otherwise(F.lit(0)))


def _open(col="rows"):
    return F.sum(F.when(F.col("available") == "t", F.col(col)).otherwise(F.lit(0)))


def occupancy_rate_by_listing(calendar: DataFrame) -> DataFrame:
    """Share of distinct nights a listing is taken; repeated or corrected rows count once."""
    per_night = (calendar_rows(calendar)
                 .groupBy("listing_id", "date")
                 .agg(F.max(F.col("available") == "f").alias("used")))
    return (per_night.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.count(F.when(F.col("used"), F.lit(1))).alias("used_nights"))
            .withColumn("occupancy", F.col("used_nights") / F.col("nights")))


def occupancy_by_market_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Used against open nights per market and month."""
    nights = calendar_nights(calendar, by=F.trunc(F.col("date"), "month"), by_name="month")
    joined = nights.join(listing_markets(listings), "listing_id")
    return (joined.groupBy("market", "month")
            .agg(_used().alias("used_nights"), _open().alias("open_nights"))
            .withColumn("occupancy", F.col("used_nights") / (F.col("used_nights") + F.col("open_nights"))))


def listing_calendar_price_range(calendar: DataFrame) -> DataFrame:
    """Lowest, highest and mean price of a listing's priced open nights."""
    rows = (calendar.where(F.col("available") == "t")
            .select("listing_id", night("date").alias("night"), price_value("price").alias("v"))
            .where(F.col("night").isNotNull() & F.col("v").isNotNull()))
    return (rows.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("priced_nights"),
                 F.min("v").cast("double").alias("min_price"),
                 F.max("v").cast("double").alias("max_price"),
                 mean_money("v").alias("avg_price")))


def listing_vs_calendar_price(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Advertised price against the mean price the calendar asks on open nights."""
    listed = (listings.select(F.col("id").alias("listing_id"), price_value("price").alias("v"))
              .groupBy("listing_id").agg(mean_money("v").alias("list_price")))
    asked = (calendar_rows(calendar, flags=("t",))
             .groupBy("listing_id")
             .agg(mean_money("price_value").alias("calendar_price")))
    return (listed.join(asked, "listing_id")
            .where(F.col("list_price").isNotNull() & F.col("calendar_price").isNotNull())
            .select("listing_id", "list_price", "calendar_price",
                    (F.try_divide(F.col("calendar_price"), F.col("list_price")) - F.lit(1.0)).alias("premium")))


def rolling_7day_used_nights(calendar: DataFrame, listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Used nights per market and day, with the total over that day and the six before.

    The window runs per market over one row per day: its partitions hold a
    few hundred rows each, however large the calendar.
    """
    daily = (calendar_for_night_join(calendar, flags=("f",))
             .join(listing_markets(listings, markets), "listing_id")
             .groupBy("market", "date").agg(F.sum("rows").alias("used_nights")))
    w = (Window.partitionBy("market").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-6, 0))
    return daily.withColumn("used_nights_7d", F.sum("used_nights").over(w)).select(
        "market", "date", "used_nights", "used_nights_7d")


def weekday_price_by_market(calendar: DataFrame, listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Open nights and mean open-night price per market and ISO weekday (1 = Monday)."""
    nights = calendar_nights(calendar, flags=("t",),
                             by=(F.weekday(F.col("date")) + F.lit(1)).cast("int"), by_name="weekday")
    return (nights.join(listing_markets(listings, markets), "listing_id")
            .groupBy("market", "weekday")
            .agg(F.sum("rows").alias("open_nights"),
                 weighted_mean_money("price_sum", "priced_rows").alias("avg_price_in_usd")))


def temperature_band_occupancy(calendar: DataFrame, listings: DataFrame, weather: DataFrame,
                               first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used nights of the season per city and five-degree temperature band."""
    per_market_day = (calendar_for_night_join(calendar, flags=("f",), first=first, last=last)
                      .join(listing_markets(listings), "listing_id")
                      .groupBy("date", "market").agg(F.sum("rows").alias("used")))
    readings = weather.distinct()
    joined = per_market_day.join(
        readings, (per_market_day["date"] == readings["date"]) & (per_market_day["market"] == readings["city"]))
    band = (F.floor(F.col("avg_temp_in_celsius") / F.lit(5.0)) * F.lit(5)).cast("int")
    return (joined.select("city", band.alias("band"), per_market_day["date"].alias("day"), "used")
            .groupBy("city", "band")
            .agg(F.countDistinct("day").alias("days"), F.sum("used").alias("used_nights"))
            .withColumn("avg_used_per_day", F.col("used_nights") / F.col("days")))


def used_nights_temperature_correlation(weather_mart: DataFrame) -> DataFrame:
    """Pearson correlation of daily used nights and temperature per city.

    NULL when either side is constant or fewer than two days have a reading.
    """
    rows = weather_mart.where(F.col("avg_temp_in_celsius").isNotNull()).select(
        "city", F.col("amount_of_listings").cast("double").alias("x"), F.col("avg_temp_in_celsius").alias("y"))
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return (rows.groupBy("city")
            .agg(F.count(F.lit(1)).alias("days"), r.alias("pearson_r"))
            .withColumn("pearson_r", F.when(F.col("days") >= 2, F.col("pearson_r"))))


def neighbourhood_occupancy_season(calendar: DataFrame, listings: DataFrame,
                                   first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used against open nights of the season per market and neighbourhood group."""
    nights = calendar_nights(calendar, first=first, last=last, by=F.lit(0), by_name="all")
    dim = listing_attribute_copies(
        listings.where(F.col("neighbourhood_group_cleansed").isNotNull() & F.col("market").isNotNull()),
        "market", "neighbourhood_group_cleansed")
    weighted = nights.join(dim, "listing_id").withColumn("w", F.col("rows") * F.col("copies"))
    return (weighted.groupBy("market", "neighbourhood_group_cleansed")
            .agg(_used("w").alias("used_nights"), _open("w").alias("open_nights"))
            .withColumn("occupancy", F.col("used_nights") / (F.col("used_nights") + F.col("open_nights"))))


def market_overview(listings: DataFrame, calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """One dashboard row per market: supply, price, used and open nights, occupancy, reviews."""
    supply = (listings.where(F.col("market").isNotNull())
              .groupBy("market")
              .agg(F.countDistinct("id").alias("listings"),
                   mean_money(price_value("price")).alias("avg_price_in_usd")))
    markets = listing_markets(listings)
    per_listing = calendar_nights(calendar, by=F.lit(0), by_name="all")
    nights = (per_listing.join(markets, "listing_id").groupBy("market")
              .agg(_used().alias("used_nights"), _open().alias("open_nights")))
    review_ids = (reviews.select("listing_id", "id").distinct()
                  .join(markets, "listing_id").groupBy("market")
                  .agg(F.countDistinct("id").alias("reviews")))
    out = supply.join(nights, "market", "left").join(review_ids, "market", "left")
    used = F.coalesce(F.col("used_nights"), F.lit(0))
    opened = F.coalesce(F.col("open_nights"), F.lit(0))
    return out.select(
        "market", "listings", "avg_price_in_usd",
        used.alias("used_nights"), opened.alias("open_nights"),
        F.try_divide(used, used + opened).alias("occupancy"),
        F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews"))


def calendar_conflicting_nights(calendar: DataFrame) -> DataFrame:
    """Listing-nights reported with two or more distinct (available, price) states.

    A calendar file holds very many nights in few bytes, so the rows are dealt out by
    night before they are grouped, into more parts the more there are.
    """
    rows = (calendar.select("listing_id", night("date").alias("date"), "available", "price")
            .where(F.col("date").isNotNull()))
    states = (deal_by(rows, calendar.count(), "listing_id", "date")
              .groupBy("listing_id", "date", "available", "price")
              .agg(F.count(F.lit(1)).alias("n")))
    return (states.groupBy("listing_id", "date")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("states"))
            .where(F.col("states") >= 2))


def orphan_calendar_listings(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar listings missing from the listings table, with rows and night span."""
    per_listing = (calendar.select("listing_id", night("date").alias("d"))
                   .groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("d").alias("first_date"),
                        F.max("d").alias("last_date")))
    return per_listing.join(known_listing_ids(listings), "listing_id", "left_anti")


def approx_daily_median_open_price(calendar: DataFrame, listings: DataFrame,
                                   markets=STUDY_MARKETS, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price of priced open nights per market and day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), merged across tasks, so no group is ever gathered whole.
    """
    rows = (calendar.where(F.col("available") == "t")
            .select("listing_id", night("date").alias("date"), price_value("price").alias("v"))
            .where(F.col("date").isNotNull() & F.col("v").isNotNull()))
    joined = rows.join(listing_markets(listings, markets), "listing_id")
    return (joined.groupBy("market", "date")
            .agg(F.count(F.lit(1)).alias("priced_nights"),
                 F.percentile_approx(F.col("v").cast("double"), 0.5, accuracy).alias("median_price")))


# Entry points over a data root.

def _cal(spark, root):
    return read_table(spark, root, "listing_calendar")


def _lst(spark, root):
    return read_table(spark, root, "listings")


def occupancy_rate_by_listing_at(spark: SparkSession, root: str) -> DataFrame:
    return occupancy_rate_by_listing(_cal(spark, root))


def occupancy_by_market_month_at(spark: SparkSession, root: str) -> DataFrame:
    return occupancy_by_market_month(_cal(spark, root), _lst(spark, root))


def listing_calendar_price_range_at(spark: SparkSession, root: str) -> DataFrame:
    return listing_calendar_price_range(_cal(spark, root))


def listing_vs_calendar_price_at(spark: SparkSession, root: str) -> DataFrame:
    return listing_vs_calendar_price(_lst(spark, root), _cal(spark, root))


def rolling_7day_used_nights_at(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_used_nights(_cal(spark, root), _lst(spark, root))


def weekday_price_by_market_at(spark: SparkSession, root: str) -> DataFrame:
    return weekday_price_by_market(_cal(spark, root), _lst(spark, root))


def _weather(spark, root):
    return warehouse_weather(read_table(spark, root, "weather_seattle"),
                             read_table(spark, root, "weather_boston"))


def temperature_band_occupancy_at(spark: SparkSession, root: str) -> DataFrame:
    return temperature_band_occupancy(_cal(spark, root), _lst(spark, root), _weather(spark, root))


def used_nights_temperature_correlation_at(spark: SparkSession, root: str) -> DataFrame:
    mart = performance_measured_by_weather_in_both_cities(_cal(spark, root), _lst(spark, root),
                                                          _weather(spark, root))
    return used_nights_temperature_correlation(mart)


def neighbourhood_occupancy_season_at(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_occupancy_season(_cal(spark, root), _lst(spark, root))


def market_overview_at(spark: SparkSession, root: str) -> DataFrame:
    return market_overview(_lst(spark, root), _cal(spark, root), read_table(spark, root, "reviews"))


def calendar_conflicting_nights_at(spark: SparkSession, root: str) -> DataFrame:
    return calendar_conflicting_nights(_cal(spark, root))


def orphan_calendar_listings_at(spark: SparkSession, root: str) -> DataFrame:
    return orphan_calendar_listings(_cal(spark, root), _lst(spark, root))


def approx_daily_median_open_price_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_median_open_price(_cal(spark, root), _lst(spark, root))


# Reference SQL (DuckDB), written over the raw rows.
_C = f"({CALENDAR_PARSED_SQL})"
_MARKETS = "(SELECT DISTINCT id AS listing_id, market FROM listings WHERE market IS NOT NULL)"
_STUDY_MARKETS = "(SELECT DISTINCT id AS listing_id, market FROM listings WHERE market IN ('Boston', 'Seattle'))"

OCCUPANCY_RATE_BY_LISTING_SQL = f"""
SELECT listing_id, count(*) AS nights, count(*) FILTER (WHERE used) AS used_nights,
       count(*) FILTER (WHERE used) / count(*) AS occupancy
FROM (SELECT listing_id, night, bool_or(available = 'f') AS used FROM {_C} c
      WHERE night IS NOT NULL AND available IN ('t', 'f') GROUP BY listing_id, night) n
GROUP BY listing_id
"""

OCCUPANCY_BY_MARKET_MONTH_SQL = f"""
SELECT m.market, date_trunc('month', c.night)::DATE AS month,
       count(*) FILTER (WHERE c.available = 'f') AS used_nights,
       count(*) FILTER (WHERE c.available = 't') AS open_nights,
       count(*) FILTER (WHERE c.available = 'f') / count(*) AS occupancy
FROM {_C} c JOIN {_MARKETS} m ON m.listing_id = c.listing_id
WHERE c.night IS NOT NULL AND c.available IN ('t', 'f')
GROUP BY m.market, date_trunc('month', c.night)::DATE
"""

LISTING_CALENDAR_PRICE_RANGE_SQL = f"""
SELECT listing_id, count(*) AS priced_nights, min(price_value)::DOUBLE AS min_price,
       max(price_value)::DOUBLE AS max_price, {MEAN_MONEY_SQL.format(c="price_value")} AS avg_price
FROM {_C} c WHERE night IS NOT NULL AND available = 't' AND price_value IS NOT NULL
GROUP BY listing_id
"""

LISTING_VS_CALENDAR_PRICE_SQL = f"""
WITH listed AS (
  SELECT id AS listing_id, {MEAN_MONEY_SQL.format(c=PRICE_VALUE_SQL.format(c="price"))} AS list_price
  FROM listings GROUP BY id),
asked AS (
  SELECT listing_id, {MEAN_MONEY_SQL.format(c="price_value")} AS calendar_price
  FROM {_C} c WHERE night IS NOT NULL AND available = 't' GROUP BY listing_id)
SELECT l.listing_id, list_price, calendar_price,
       CASE WHEN list_price = 0 THEN NULL ELSE calendar_price / list_price - 1 END AS premium
FROM listed l JOIN asked a ON a.listing_id = l.listing_id
WHERE list_price IS NOT NULL AND calendar_price IS NOT NULL
"""

ROLLING_7DAY_USED_NIGHTS_SQL = f"""
WITH daily AS (
  SELECT m.market, c.night AS date, count(*) AS used_nights
  FROM {_C} c JOIN {_STUDY_MARKETS} m ON m.listing_id = c.listing_id
  WHERE c.night IS NOT NULL AND c.available = 'f' GROUP BY m.market, c.night)
SELECT market, date, used_nights,
       CAST(sum(used_nights) OVER (PARTITION BY market ORDER BY date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS used_nights_7d
FROM daily
"""

WEEKDAY_PRICE_BY_MARKET_SQL = f"""
SELECT m.market, CAST(isodow(c.night) AS INTEGER) AS weekday, count(*) AS open_nights,
       {MEAN_MONEY_SQL.format(c="c.price_value")} AS avg_price_in_usd
FROM {_C} c JOIN {_STUDY_MARKETS} m ON m.listing_id = c.listing_id
WHERE c.night IS NOT NULL AND c.available = 't'
GROUP BY m.market, isodow(c.night)
"""

TEMPERATURE_BAND_OCCUPANCY_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM ({WAREHOUSE_WEATHER_SQL}) x),
j AS (
  SELECT w.city, CAST(floor(w.avg_temp_in_celsius / 5) * 5 AS INTEGER) AS band, c.night
  FROM {_C} c JOIN {_MARKETS} m ON m.listing_id = c.listing_id
  JOIN w ON w.date = c.night AND w.city = m.market
  WHERE c.available = 'f' AND c.night BETWEEN DATE '2016-09-06' AND DATE '2017-01-02')
SELECT city, band, count(DISTINCT night) AS days, count(*) AS used_nights,
       count(*) / count(DISTINCT night) AS avg_used_per_day
FROM j GROUP BY city, band
"""

NEIGHBOURHOOD_OCCUPANCY_SEASON_SQL = f"""
SELECT l.market, l.neighbourhood_group_cleansed,
       count(*) FILTER (WHERE c.available = 'f') AS used_nights,
       count(*) FILTER (WHERE c.available = 't') AS open_nights,
       count(*) FILTER (WHERE c.available = 'f') / count(*) AS occupancy
FROM {_C} c JOIN listings l ON l.id = c.listing_id
WHERE c.available IN ('t', 'f') AND c.night BETWEEN DATE '2016-09-06' AND DATE '2017-01-02'
  AND l.neighbourhood_group_cleansed IS NOT NULL AND l.market IS NOT NULL
GROUP BY l.market, l.neighbourhood_group_cleansed
"""

MARKET_OVERVIEW_SQL = f"""
WITH supply AS (
  SELECT market, count(DISTINCT id) AS listings,
         {MEAN_MONEY_SQL.format(c=PRICE_VALUE_SQL.format(c="price"))} AS avg_price_in_usd
  FROM listings WHERE market IS NOT NULL GROUP BY market),
nights AS (
  SELECT m.market, count(*) FILTER (WHERE c.available = 'f') AS used_nights,
         count(*) FILTER (WHERE c.available = 't') AS open_nights
  FROM {_C} c JOIN {_MARKETS} m ON m.listing_id = c.listing_id
  WHERE c.night IS NOT NULL AND c.available IN ('t', 'f') GROUP BY m.market),
revs AS (
  SELECT m.market, count(DISTINCT r.id) AS reviews
  FROM reviews r JOIN {_MARKETS} m ON m.listing_id = r.listing_id GROUP BY m.market)
SELECT s.market, s.listings, s.avg_price_in_usd,
       coalesce(n.used_nights, 0) AS used_nights, coalesce(n.open_nights, 0) AS open_nights,
       coalesce(n.used_nights, 0) / nullif(coalesce(n.used_nights, 0) + coalesce(n.open_nights, 0), 0) AS occupancy,
       coalesce(v.reviews, 0) AS reviews
FROM supply s LEFT JOIN nights n ON n.market = s.market LEFT JOIN revs v ON v.market = s.market
"""

CALENDAR_CONFLICTING_NIGHTS_SQL = f"""
SELECT listing_id, night AS date, count(*) AS rows,
       count(DISTINCT (coalesce(available, chr(0)) || chr(1) || coalesce(price, chr(0)) || chr(1)
                       || CAST(available IS NULL AS VARCHAR) || CAST(price IS NULL AS VARCHAR))) AS states
FROM {_C} c WHERE night IS NOT NULL
GROUP BY listing_id, night
HAVING states >= 2
"""

ORPHAN_CALENDAR_LISTINGS_SQL = f"""
SELECT listing_id, count(*) AS rows, min(night) AS first_date, max(night) AS last_date
FROM {_C} c WHERE listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)
GROUP BY listing_id
"""

USED_NIGHTS_TEMPERATURE_CORRELATION_SQL = f"""
SELECT city, count(*) AS days,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r
FROM (SELECT city, amount_of_listings::DOUBLE AS x, avg_temp_in_celsius AS y
      FROM ({PERFORMANCE_MEASURED_BY_WEATHER_IN_BOTH_CITIES_SQL}) m WHERE avg_temp_in_celsius IS NOT NULL) t
GROUP BY city
"""


def seasonal_price_index(calendar: DataFrame, listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Mean open-night price per market and month against the market's mean over all months.

    ``price_index`` = month mean / overall mean; months are pre-aggregated
    per listing before the market join, and the overall mean is computed from
    the same monthly sums, so one pass over the calendar serves both.
    """
    nights = calendar_nights(calendar, flags=("t",), by=F.trunc(F.col("date"), "month"), by_name="month")
    monthly = (nights.join(listing_markets(listings, markets), "listing_id")
               .groupBy("market", "month")
               .agg(F.sum("price_sum").alias("s"), F.sum("priced_rows").alias("c")))
    overall = Window.partitionBy("market")
    mean = F.try_divide(F.col("s").cast("double"), F.col("c"))
    overall_mean = F.try_divide(F.sum("s").over(overall).cast("double"), F.sum("c").over(overall))
    return monthly.select("market", "month", F.col("c").alias("priced_nights"),
                          mean.alias("avg_price_in_usd"),
                          F.try_divide(mean, overall_mean).alias("price_index"))


def seasonal_price_index_at(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_price_index(_cal(spark, root), _lst(spark, root))


SEASONAL_PRICE_INDEX_SQL = f"""
WITH m AS (
  SELECT s.market, date_trunc('month', c.night)::DATE AS month, sum(c.price_value) AS s,
         count(c.price_value) AS c
  FROM {_C} c JOIN {_STUDY_MARKETS} s ON s.listing_id = c.listing_id
  WHERE c.night IS NOT NULL AND c.available = 't'
  GROUP BY s.market, date_trunc('month', c.night)::DATE)
SELECT market, month, c AS priced_nights, s::DOUBLE / nullif(c, 0) AS avg_price_in_usd,
       (s::DOUBLE / nullif(c, 0)) / (sum(s) OVER (PARTITION BY market)::DOUBLE
                                     / nullif(sum(c) OVER (PARTITION BY market), 0)) AS price_index
FROM m
"""
