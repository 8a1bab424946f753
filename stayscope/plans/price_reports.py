"""What listings ask: price changes between scrapes, amenities, and the local competition."""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.functions.money import mean_money, price_value
from stayscope.operators.asof import as_of_join
from stayscope.operators.nearby import EARTH_RADIUS_M, sums_nearby
from stayscope.plans.sql_fragments import MEAN_MONEY_SQL, PRICE_VALUE_SQL
from stayscope.sources.tables import read_table

# Mean prices are added as decimals: a part taken from a total then leaves exactly the rest.
EXACT = "decimal(28,10)"


def listing_price_change_between_scrapes(listings: DataFrame) -> DataFrame:
    """Price and review count of each scrape of a listing against the scrape before.

    Copies of a scrape fold into its highest price and review count first, so
    the window per listing holds one row per scrape.
    """
    scrapes = (listings.groupBy("id", "last_scraped", "scrape_id")
               .agg(F.max(price_value("price")).alias("_price"), F.max("number_of_reviews").alias("reviews")))
    w = Window.partitionBy("id").orderBy("last_scraped", "scrape_id")
    return (scrapes.withColumns({"_n": F.row_number().over(w),
                                 "previous_scraped": F.lag("last_scraped").over(w),
                                 "_previous": F.lag("_price").over(w),
                                 "previous_reviews": F.lag("reviews").over(w)})
            .where(F.col("_n") > 1)
            .select("id", "last_scraped", "scrape_id", "previous_scraped",
                    F.col("_previous").cast("double").alias("previous_price"),
                    F.col("_price").cast("double").alias("price"),
                    (F.col("_price") - F.col("_previous")).cast("double").alias("price_change"),
                    "previous_reviews", "reviews",
                    (F.col("reviews") - F.col("previous_reviews")).alias("reviews_change")))


def price_at_review(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review beside its listing's price in the last scrape up to that day, else in the first one after it.

    A scrape day without a price doesn't count; of several prices the highest does.
    """
    prices = (listings.groupBy(F.col("id").alias("listing_id"), F.col("last_scraped").alias("scraped"))
              .agg(F.max(price_value("price")).cast("double").alias("price")).where(F.col("price").isNotNull()))
    facts = reviews.select("listing_id", "id", "date").distinct()
    return as_of_join(facts, prices, "listing_id", "date", "scraped").withColumn(
        "days_apart", F.date_diff("scraped", "date"))


def amenity_price_premium(listings: DataFrame) -> DataFrame:
    """Mean price of a market's listings that offer an amenity against those that don't.

    Those without are the market's totals less those with it, so no listing is
    paired with the amenities it lacks.
    """
    rows = listings.where(F.col("market").isNotNull())
    priced = (rows.groupBy("market", "id").agg(mean_money(price_value("price")).alias("price"))
              .where(F.col("price").isNotNull()))
    totals = priced.groupBy("market").agg(F.count(F.lit(1)).alias("_all"), F.sum(F.col("price").cast(EXACT)).alias("_sum"))
    offered = (rows.select("market", "id", F.explode("amenities").alias("amenity"))
               .where(F.col("amenity").isNotNull()).distinct())
    with_it = (offered.join(priced, ["market", "id"]).groupBy("market", "amenity")
               .agg(F.count(F.lit(1)).alias("listings_with"), F.sum(F.col("price").cast(EXACT)).alias("_with")))
    without = F.col("_all") - F.col("listings_with")
    return (with_it.join(totals, "market")
            .select("market", "amenity", "listings_with", without.alias("listings_without"),
                    (F.col("_with").cast("double") / F.col("listings_with")).alias("avg_price_with"),
                    F.try_divide((F.col("_sum") - F.col("_with")).cast("double"), without).alias("avg_price_without"))
            .withColumn("premium", F.try_divide("avg_price_with", "avg_price_without") - 1))


def distance_m(lat1, lon1, lat2, lon2):
    """Great-circle distance in metres (haversine), from degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = (F.pow(F.sin(half_lat), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearby_listing_prices(listings: DataFrame, within_m: float = 500.0) -> DataFrame:
    """Each listing's price beside the number and mean price of the others within ``within_m`` metres.

    Listings with the same places form one site, which carries their number and
    prices, so a building full of listings is compared once.  Sites of one place
    are added up without making pairs.  A site of several places counts once
    however many of them are within reach, so those sites are paired with others: they meet in
    cubes of that size laid over the globe, where two places within reach lie in the
    same or in touching cubes, also at the date line.
    """
    ids = listings.groupBy("id").agg(
        mean_money(price_value("price")).alias("price"),
        F.array_sort(F.collect_set(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                                          F.struct("latitude", "longitude")))).alias("site"))
    ids = ids.where(F.size("site") > 0)
    sites = ids.groupBy("site").agg(F.count(F.lit(1)).alias("n"), F.count("price").alias("priced"),
                                    F.sum(F.col("price").cast(EXACT)).alias("total"))
    places = sites.select("site", "n", "priced", "total", F.explode("site").alias("p")).select(
        "site", "n", "priced", "total", F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon"))
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = [F.floor(EARTH_RADIUS_M * axis / (within_m * 1.001))
            for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    places = places.withColumns(dict(zip("xyz", cube)))
    several = F.size("site") > 1

    def pairs(own: DataFrame, others: DataFrame) -> DataFrame:
        here = own.select(F.col("site").alias("own_site"), F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"), *"xyz")
        for axis in "xyz":
            others = others.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
        return (here.join(others, ["x", "y", "z"])
                .where(distance_m(F.col("own_lat"), F.col("own_lon"), F.col("lat"), F.col("lon")) <= within_m)
                .select("own_site", "site", "n", "priced", "total").distinct()
                .select(F.col("own_site").alias("site"), "n", "priced", "total"))

    # Totals are added as whole numbers: units and ten-billionths.
    total = F.col("total").cast(EXACT)
    units = F.floor(total).cast("long")
    rest = ((total - F.floor(total)).cast("decimal(11,10)") * F.lit(10 ** 10).cast("decimal(11,0)")).cast("long")
    alone = places.where(~several).select("lat", "lon", "n", "priced", F.coalesce(units, F.lit(0)).alias("units"),
                                          F.coalesce(rest, F.lit(0)).alias("rest"))
    added = sums_nearby(alone, ["n", "priced", "units", "rest"], within_m).select(
        F.array(F.struct(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))).alias("site"), "n", "priced",
        (F.col("units").cast(EXACT) + F.col("rest").cast("decimal(18,0)") * F.lit("1e-10").cast("decimal(10,10)")).cast(EXACT).alias("total"))
    linked = (added.union(pairs(places, places.where(several))).union(pairs(places.where(several), places.where(~several)))
              .groupBy("site").agg(F.sum("n").alias("n"), F.sum("priced").alias("priced"),
                                   F.coalesce(F.sum("total"), F.lit(0)).alias("total")))
    # A site always links to itself; the listing's own price leaves the sums again.
    rest = F.col("priced") - F.col("price").isNotNull().cast("bigint")
    total = F.col("total") - F.coalesce(F.col("price"), F.lit(0.0)).cast(EXACT)
    return (ids.join(linked, "site")
            .select("id", "price", (F.col("n") - 1).alias("neighbours"),
                    F.try_divide(total.cast("double"), rest).alias("avg_neighbour_price")))


# Entry points over a data root.

def listing_price_change_between_scrapes_at(spark: SparkSession, root: str) -> DataFrame:
    return listing_price_change_between_scrapes(read_table(spark, root, "listings"))


def price_at_review_at(spark: SparkSession, root: str) -> DataFrame:
    return price_at_review(read_table(spark, root, "reviews"), read_table(spark, root, "listings"))


def amenity_price_premium_at(spark: SparkSession, root: str) -> DataFrame:
    return amenity_price_premium(read_table(spark, root, "listings"))


def nearby_listing_prices_at(spark: SparkSession, root: str) -> DataFrame:
    return nearby_listing_prices(read_table(spark, root, "listings"))


# Reference SQL (DuckDB).
_PRICE = PRICE_VALUE_SQL.format(c="price")
_MEAN_PRICE = MEAN_MONEY_SQL.format(c=_PRICE)

LISTING_PRICE_CHANGE_BETWEEN_SCRAPES_SQL = f"""
WITH s AS (SELECT id, last_scraped, scrape_id, max({_PRICE}) AS p, max(number_of_reviews) AS r
           FROM listings GROUP BY id, last_scraped, scrape_id),
l AS (SELECT *, lag(last_scraped) OVER w AS pd, lag(p) OVER w AS pp, lag(r) OVER w AS pr, row_number() OVER w AS n
      FROM s WINDOW w AS (PARTITION BY id ORDER BY last_scraped, scrape_id))
SELECT id, last_scraped, scrape_id, pd AS previous_scraped, pp::DOUBLE AS previous_price, p::DOUBLE AS price,
       (p - pp)::DOUBLE AS price_change, pr AS previous_reviews, r AS reviews, r - pr AS reviews_change
FROM l WHERE n > 1
"""

AMENITY_PRICE_PREMIUM_SQL = f"""
WITH p AS (SELECT market, id, {_MEAN_PRICE} AS price FROM listings WHERE market IS NOT NULL
           GROUP BY market, id HAVING count({_PRICE}) > 0),
o AS (SELECT DISTINCT market, id, amenity FROM (SELECT market, id, unnest(amenities) AS amenity FROM listings) u
      WHERE amenity IS NOT NULL),
a AS (SELECT DISTINCT o.market, amenity FROM o JOIN p USING (market, id)),
g AS (SELECT a.market, a.amenity, count(o.id) AS listings_with, count(*) - count(o.id) AS listings_without,
             avg(p.price) FILTER (WHERE o.id IS NOT NULL) AS avg_price_with,
             avg(p.price) FILTER (WHERE o.id IS NULL) AS avg_price_without
      FROM a JOIN p ON p.market = a.market
      LEFT JOIN o ON o.market = p.market AND o.id = p.id AND o.amenity = a.amenity
      GROUP BY a.market, a.amenity)
SELECT *, avg_price_with / nullif(avg_price_without, 0) - 1 AS premium FROM g
"""

NEARBY_LISTING_PRICES_SQL = f"""
WITH i AS (SELECT id, {_MEAN_PRICE} AS price FROM listings GROUP BY id),
l AS (SELECT DISTINCT id, latitude * {pi} / 180 AS lat, longitude * {pi} / 180 AS lon FROM listings
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (SELECT DISTINCT a.id, b.id AS other FROM l a JOIN l b ON a.id <> b.id
      AND 2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
          + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 500)
SELECT i.id, any_value(i.price) AS price, count(n.other) AS neighbours, avg(o.price) AS avg_neighbour_price
FROM i JOIN (SELECT DISTINCT id FROM l) k ON k.id = i.id
LEFT JOIN n ON n.id = i.id LEFT JOIN i o ON o.id = n.other
GROUP BY i.id
"""

PRICE_AT_REVIEW_SQL = f"""
WITH p AS (SELECT id, last_scraped AS scraped, CAST(max({PRICE_VALUE_SQL.format(c='price')}) AS DOUBLE) AS price
           FROM listings GROUP BY id, last_scraped HAVING price IS NOT NULL),
r AS (SELECT DISTINCT listing_id, id, date FROM reviews)
SELECT r.listing_id, r.id, r.date, p.scraped, p.price, CAST(p.scraped - r.date AS INTEGER) AS days_apart
FROM r LEFT JOIN p ON p.id = r.listing_id
QUALIFY row_number() OVER (PARTITION BY r.listing_id, r.id, r.date
                           ORDER BY p.scraped <= r.date DESC, abs(p.scraped - r.date)) = 1
"""
