"""Reports on the listings table: prices by area, supply mix and snapshots.

Listings hold one row per listing per scrape.  Price reports count every row,
as the marts do; supply reports count distinct ids; the snapshot plans merge
scrapes into a current table and a history of validity intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.config import STUDY_MARKETS
from stayscope.functions.money import mean_money, price_value
from stayscope.operators.topk import top_k
from stayscope.plans.sql_fragments import MEAN_MONEY_SQL, PRICE_VALUE_SQL
from stayscope.sources.tables import LISTINGS, read_table


def top_neighbourhoods_by_price(listings: DataFrame, markets=STUDY_MARKETS, k: int = 5) -> DataFrame:
    """The ``k`` neighbourhood groups with the highest mean price per market."""
    groups = (listings.where(F.col("market").isin(*markets) & F.col("neighbourhood_group_cleansed").isNotNull())
              .groupBy("market", "neighbourhood_group_cleansed")
              .agg(mean_money(price_value("price")).alias("avg_price_in_usd"),
                   F.count(F.lit(1)).alias("listing_rows"))
              .where(F.col("avg_price_in_usd").isNotNull()))
    ranked = top_k(groups, ["market"], [F.desc("avg_price_in_usd"), F.asc("neighbourhood_group_cleansed")], k,
                   bucket_by=["neighbourhood_group_cleansed"])
    return ranked.select("market", "rank", "neighbourhood_group_cleansed", "avg_price_in_usd", "listing_rows")


def neighbourhood_price_rollup(listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Price per neighbourhood group, per market and overall, in one rollup aggregate."""
    value = price_value("price")
    rolled = (listings.where(F.col("market").isin(*markets))
              .rollup("market", "neighbourhood_group_cleansed")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("listing_rows"),
                   F.count(value).alias("priced_rows"),
                   mean_money(value).alias("avg_price_in_usd")))
    level = (F.when(F.col("_gid") == 0, F.lit("neighbourhood"))
             .when(F.col("_gid") == 1, F.lit("market")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "market", "neighbourhood_group_cleansed",
                         "listing_rows", "priced_rows", "avg_price_in_usd")


def room_type_mix_by_market(listings: DataFrame) -> DataFrame:
    """Distinct listings per market, room type and property type, and their share."""
    combos = listings.select("id", "market", "room_type", "property_type").distinct()
    counts = combos.groupBy("market", "room_type", "property_type").agg(F.count(F.lit(1)).alias("listings"))
    totals = (listings.select("id", "market").distinct()
              .groupBy("market").agg(F.count(F.lit(1)).alias("_market_listings")))
    joined = counts.join(totals, counts["market"].eqNullSafe(totals["market"]))
    return joined.select(counts["market"], "room_type", "property_type", "listings",
                         (F.col("listings") / F.col("_market_listings")).alias("share"))


def approx_price_quantiles_by_market(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of listed prices per market.

    ``percentile_approx`` merges bounded sketches across tasks (rank error at
    most n / accuracy), so a market never gathers its prices in one place.
    """
    rows = (listings.select("market", price_value("price").cast("double").alias("v"))
            .where(F.col("market").isNotNull() & F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("market").agg(F.count(F.lit(1)).alias("priced_rows"), q.alias("_q"))
            .select("market", "priced_rows", *[F.col("_q")[i].alias(n) for i, n in
                                                 enumerate(("p25", "p50", "p75", "p90"))]))


def _medians_for_gaps(listings: DataFrame, columns) -> DataFrame:
    """``id`` and ``columns`` as doubles, gaps filled with the column's median (0 where it has none)."""
    rows = listings.select("id", *[F.col(c).cast("double").alias(c) for c in columns])
    medians = rows.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in columns]).first().asDict()
    return rows.fillna({c: 0.0 if m is None else m for c, m in medians.items()})


def _snapshot_key():
    """Order of snapshots: latest scrape first, then fixed tie-breakers for differing copies."""
    return F.struct(
        F.col("last_scraped"), F.col("scrape_id"),
        F.coalesce(F.col("price"), F.lit("")), F.coalesce(F.col("number_of_reviews"), F.lit(-1)),
        F.coalesce(F.col("review_scores_rating"), F.lit(-1.0)),
        F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))


def listings_latest_snapshot(listings: DataFrame) -> DataFrame:
    """One current row per listing id: the row of its latest scrape.

    ``max_by`` is a partial aggregate: each task keeps the best row per id it
    has seen and only those cross the shuffle, so an id with many scrapes
    never gathers in one place.  Applying it to its own output together with
    any input rows gives the same table, which makes it an upsert:
    ``listings_latest_snapshot(current.unionByName(new_scrapes))``.
    """
    cols = [f.name for f in LISTINGS.fields]
    best = (listings.groupBy("id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _snapshot_key()).alias("_row")))
    return best.select("_row.*")


def listings_snapshot_history(listings: DataFrame) -> DataFrame:
    """Validity intervals of every listing version, with the current one marked.

    A version is one distinct (id, scrape_id).  The window runs per id over
    its versions, one per scrape, so its partitions stay small.
    """
    versions = (listings.groupBy("id", "scrape_id")
                .agg(F.max_by(F.struct("last_scraped", "price", "market", "number_of_reviews",
                                       "review_scores_rating"), _snapshot_key()).alias("_v"))
                .select("id", "scrape_id", "_v.*"))
    w = Window.partitionBy("id").orderBy("last_scraped", "scrape_id")
    valid_to = F.lead("last_scraped").over(w)
    return (versions.withColumn("valid_to", valid_to)
            .select("id", "scrape_id", F.col("last_scraped").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    "price", "market", "number_of_reviews", "review_scores_rating"))


def merge_snapshot_history(history: DataFrame, new_scrapes: DataFrame) -> DataFrame:
    """Merge new scrapes into a history table, closing each id's previous version."""
    reopened = history.select("id", "scrape_id", F.col("valid_from").alias("last_scraped"),
                              "price", "market", "number_of_reviews", "review_scores_rating")
    fresh = new_scrapes.select(*reopened.columns)
    cols = {c: F.lit(None) for c in ("name", "description")}
    return listings_snapshot_history(reopened.unionByName(fresh).withColumns(cols))


def listing_segments_kmeans(listings: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Segments of all listings by size, rooms, stay rules and reviews.

    The nine numeric attributes are standardised and clustered with MLlib's
    distributed k-means (k-means|| initialisation); each listings row gets
    its segment and its distance to the segment centre.  A missing attribute
    counts as the median of that attribute.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from stayscope.config import NUMERIC_LISTING_COLUMNS

    assembled = VectorAssembler(inputCols=list(NUMERIC_LISTING_COLUMNS), outputCol="_raw").transform(
        _medians_for_gaps(listings, NUMERIC_LISTING_COLUMNS))
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    features = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    centres = model.clusterCenters()
    out = model.transform(features)
    centre_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    vec = vector_to_array("features")
    centre = F.element_at(centre_arrays, F.col("segment") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(vec, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select("id", F.col("segment").cast("int").alias("segment"), dist.alias("distance"),
                      *NUMERIC_LISTING_COLUMNS)


# Entry points over a data root.

def _lst(spark, root):
    return read_table(spark, root, "listings")


def top_neighbourhoods_by_price_at(spark: SparkSession, root: str) -> DataFrame:
    return top_neighbourhoods_by_price(_lst(spark, root))


def neighbourhood_price_rollup_at(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_price_rollup(_lst(spark, root))


def room_type_mix_by_market_at(spark: SparkSession, root: str) -> DataFrame:
    return room_type_mix_by_market(_lst(spark, root))


def listings_latest_snapshot_at(spark: SparkSession, root: str) -> DataFrame:
    return listings_latest_snapshot(_lst(spark, root))


def listings_snapshot_history_at(spark: SparkSession, root: str) -> DataFrame:
    return listings_snapshot_history(_lst(spark, root))


def approx_price_quantiles_by_market_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles_by_market(_lst(spark, root))


def listing_segments_kmeans_at(spark: SparkSession, root: str) -> DataFrame:
    return listing_segments_kmeans(_lst(spark, root))


# Reference SQL (DuckDB).
_PRICE = PRICE_VALUE_SQL.format(c="price")

TOP_NEIGHBOURHOODS_BY_PRICE_SQL = f"""
WITH g AS (
  SELECT market, neighbourhood_group_cleansed, {MEAN_MONEY_SQL.format(c=_PRICE)} AS avg_price_in_usd,
         count(*) AS listing_rows
  FROM listings WHERE market IN ('Boston', 'Seattle') AND neighbourhood_group_cleansed IS NOT NULL
  GROUP BY market, neighbourhood_group_cleansed),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY market ORDER BY avg_price_in_usd DESC,
                                    neighbourhood_group_cleansed ASC) AS INTEGER) AS rank
  FROM g WHERE avg_price_in_usd IS NOT NULL)
SELECT market, rank, neighbourhood_group_cleansed, avg_price_in_usd, listing_rows FROM r WHERE rank <= 5
"""

NEIGHBOURHOOD_PRICE_ROLLUP_SQL = f"""
SELECT CASE grouping(market, neighbourhood_group_cleansed) WHEN 0 THEN 'neighbourhood'
            WHEN 1 THEN 'market' ELSE 'all' END AS level,
       market, neighbourhood_group_cleansed, count(*) AS listing_rows, count({_PRICE}) AS priced_rows,
       {MEAN_MONEY_SQL.format(c=_PRICE)} AS avg_price_in_usd
FROM listings WHERE market IN ('Boston', 'Seattle')
GROUP BY ROLLUP (market, neighbourhood_group_cleansed)
"""

ROOM_TYPE_MIX_BY_MARKET_SQL = """
WITH c AS (SELECT market, room_type, property_type, count(*) AS listings
           FROM (SELECT DISTINCT id, market, room_type, property_type FROM listings) d
           GROUP BY market, room_type, property_type),
t AS (SELECT market, count(*) AS n FROM (SELECT DISTINCT id, market FROM listings) d GROUP BY market)
SELECT c.market, c.room_type, c.property_type, c.listings, c.listings / t.n AS share
FROM c JOIN t ON c.market IS NOT DISTINCT FROM t.market
"""

_SNAPSHOT_ORDER_SQL = ("last_scraped DESC, scrape_id DESC, coalesce(price, '') DESC, "
                       "coalesce(number_of_reviews, -1) DESC, coalesce(review_scores_rating, -1.0) DESC, "
                       "coalesce(name, '') DESC, coalesce(description, '') DESC")

LISTINGS_LATEST_SNAPSHOT_SQL = f"""
SELECT id, scrape_id, last_scraped, name, description, host_id, price, neighbourhood_group_cleansed,
       city, state, market, country, latitude, longitude, property_type, room_type, accommodates,
       bathrooms, bedrooms, beds, bed_type, amenities, square_feet, minimum_nights, maximum_nights,
       number_of_reviews, review_scores_rating
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SNAPSHOT_ORDER_SQL}) AS rn FROM listings) x
WHERE rn = 1
"""

LISTINGS_SNAPSHOT_HISTORY_SQL = f"""
WITH v AS (
  SELECT id, scrape_id, last_scraped, price, market, number_of_reviews, review_scores_rating
  FROM (SELECT *, row_number() OVER (PARTITION BY id, scrape_id ORDER BY {_SNAPSHOT_ORDER_SQL}) AS rn
        FROM listings) x WHERE rn = 1)
SELECT id, scrape_id, last_scraped AS valid_from,
       lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped, scrape_id) AS valid_to,
       lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped, scrape_id) IS NULL AS is_current,
       price, market, number_of_reviews, review_scores_rating
FROM v
"""


def host_listing_portfolio(listings: DataFrame) -> DataFrame:
    """Per market: hosts, listings, hosts with two or more listings and their share of supply.

    Distinct ``(market, host_id, id)`` first, so repeated scrapes count once;
    every later step aggregates that set.
    """
    owned = (listings.where(F.col("market").isNotNull() & F.col("host_id").isNotNull())
             .select("market", "host_id", "id").distinct())
    per_host = owned.groupBy("market", "host_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_host.groupBy("market")
            .agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("listings"),
                 F.count(F.when(F.col("n") >= 2, F.lit(1))).alias("multi_listing_hosts"),
                 F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(F.lit(0))).alias("_multi"))
            .select("market", "hosts", "listings", "multi_listing_hosts",
                    (F.col("_multi") / F.col("listings")).alias("multi_host_share")))


def host_listing_portfolio_at(spark: SparkSession, root: str) -> DataFrame:
    return host_listing_portfolio(_lst(spark, root))


HOST_LISTING_PORTFOLIO_SQL = """
WITH o AS (SELECT DISTINCT market, host_id, id FROM listings WHERE market IS NOT NULL AND host_id IS NOT NULL),
h AS (SELECT market, host_id, count(*) AS n FROM o GROUP BY market, host_id)
SELECT market, count(*) AS hosts, CAST(sum(n) AS BIGINT) AS listings,
       count(*) FILTER (WHERE n >= 2) AS multi_listing_hosts,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0) / sum(n) AS multi_host_share
FROM h GROUP BY market
"""
