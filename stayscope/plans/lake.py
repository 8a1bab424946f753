"""The review lake: raw reviews of every market, filled and labelled.

``lake_raw_reviews`` stacks the markets' review files and turns missing
comments into empty text; ``scored_reviews`` adds each review's compound
score and its label.  The warehouse's reviews table and the sentiment mart
are built from the scored lake.  Scoring is a per-row projection, so the
lake keeps every input row - copies included - in its input partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.config import STUDY_MARKETS
from stayscope.functions.text import blank_to_null, fill_missing_comment
from stayscope.operators.dimension import listing_attribute_copies, listing_attribute_set, listing_markets
from stayscope.operators.profile import profile_table
from stayscope.operators.small import spread_for_cpu
from stayscope.operators.sentiment import lexicon_polarity, load_rules, rule_based_scores, sentiment_evidence
from stayscope.plans.calendar_reports import neighbourhood_occupancy_season_at
from stayscope.sources.tables import read_table

REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")


def lake_raw_reviews(*market_reviews: DataFrame) -> DataFrame:
    """Stack review tables by column name and fill missing comments with ''."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), market_reviews)
    return stacked.select(*[fill_missing_comment("comments").alias("comments") if c == "comments" else F.col(c)
                            for c in REVIEW_COLUMNS])


def scored_reviews(lake: DataFrame, lexicon: DataFrame, modifiers: DataFrame | None = None,
                   keep_compound: bool = False) -> DataFrame:
    """The lake with a ``sentiments`` label per review (and ``compound`` if asked)."""
    scored = rule_based_scores(spread_for_cpu(lake), load_rules(lexicon, modifiers))
    return scored if keep_compound else scored.drop("compound")


def review_sentiment_score(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame | None = None) -> DataFrame:
    """``listing_id, id, compound, sentiments`` for every review row."""
    scored = scored_reviews(lake_raw_reviews(reviews), lexicon, modifiers, keep_compound=True)
    return scored.select("listing_id", "id", "compound", "sentiments")


def review_sentiment_evidence(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every lexicon word of every review, with its valence alone and its value in context."""
    rows = spread_for_cpu(reviews.select("listing_id", "id", "comments"))
    return sentiment_evidence(rows, load_rules(lexicon, modifiers)).drop("comments")


def neighbourhood_review_sentiment(scored: DataFrame, listings: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Share of positive reviews per market and neighbourhood group, beside the season's occupancy.

    A review counts under each distinct neighbourhood of its listing, and is
    positive if any of its rows is.  ``occupancy`` has one row per market and
    neighbourhood.
    """
    places = ("market", "neighbourhood_group_cleansed")
    per_review = (scored.groupBy("listing_id", "id")
                  .agg(F.max((F.col("sentiments") == "positive").cast("bigint")).alias("positive")))
    pairs = listing_attribute_set(listings.dropna(subset=list(places)), *places)
    counted = (per_review.join(pairs, "listing_id")
               .groupBy(*places, "id").agg(F.max("positive").alias("positive"))
               .groupBy(*places).agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive").alias("positive_reviews")))
    return (counted.join(occupancy.select(*places, "occupancy"), list(places), "left")
            .select(*places, "reviews", "positive_reviews",
                    (F.col("positive_reviews") / F.col("reviews")).alias("positive_share"), "occupancy"))


def review_lexicon_polarity(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Plain lexicon polarity per review row: ``score_sum, compound, sentiments``."""
    return (lexicon_polarity(spread_for_cpu(reviews.select("listing_id", "id", "comments")), load_rules(lexicon))
            .select("listing_id", "id", "score_sum", "compound", "sentiments"))


def warehouse_reviews(scored: DataFrame) -> DataFrame:
    """Warehouse reviews: the scored lake without comments, empty text as NULL."""
    return scored.select("listing_id", "id", "date", "reviewer_id",
                         blank_to_null("reviewer_name").alias("reviewer_name"), "sentiments")


def sentiment_analysis(reviews_wh: DataFrame, listings: DataFrame, markets=STUDY_MARKETS,
                       tidy: bool = False) -> DataFrame:
    """Reviews per day, label and market; the market sits in the column ``amount``.

    With ``tidy=True`` the columns are named for what they hold instead:
    ``date, sentiments, amount, city`` with the count in ``amount``.

    Reviews are counted per listing, day and label first, then weighted by the
    listing's rows of each market: every review pairs with every listings row
    of its id, as a join of the raw rows would.
    """
    per_listing = (reviews_wh.groupBy("listing_id", "date", "sentiments")
                   .agg(F.count(F.lit(1)).alias("rows")))
    dim = listing_attribute_copies(listings.where(F.col("market").isin(*markets)), "market")
    counted = (per_listing.join(dim, "listing_id")
               .groupBy("date", "sentiments", "market")
               .agg(F.sum(F.col("rows") * F.col("copies")).alias("n")))
    if tidy:
        return counted.select("date", "sentiments", F.col("n").alias("amount"), F.col("market").alias("city"))
    return counted.select("date", "sentiments", F.col("n").alias("count"), F.col("market").alias("amount"))


def sentiment_share_by_market_month(scored: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of each label among a market's reviews per month (distinct review ids).

    An id sent with texts of different labels counts once, under the first label by name.
    """
    labelled = (scored.select("listing_id", "id", F.trunc("date", "month").alias("month"), "sentiments")
                .join(listing_markets(listings), "listing_id")
                .groupBy("market", "month", "id").agg(F.min("sentiments").alias("sentiments")))
    counts = labelled.groupBy("market", "month", "sentiments").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("market", "month").agg(F.sum("reviews").alias("month_reviews"))
    return (counts.join(totals, ["market", "month"])
            .select("market", "month", "sentiments", "reviews",
                    (F.col("reviews") / F.col("month_reviews")).alias("share")))


def profile_raw_reviews(reviews: DataFrame) -> DataFrame:
    """Each review column's type and non-NULL count, with the row count."""
    return profile_table(reviews.select(*REVIEW_COLUMNS))


# Entry points over a data root.

def sentiment_tables(spark: SparkSession, root: str) -> tuple:
    """The word list and the phrases that modify it."""
    return read_table(spark, root, "sentiment_lexicon"), read_table(spark, root, "sentiment_modifiers")


def lake_raw_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return lake_raw_reviews(read_table(spark, root, "reviews"))


def lake_scored_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    """The lake's reviews with their sentiment label (rule-based scorer)."""
    return scored_reviews(lake_raw_reviews(read_table(spark, root, "reviews")),
                          *sentiment_tables(spark, root))


def review_sentiment_score_at(spark: SparkSession, root: str) -> DataFrame:
    return review_sentiment_score(read_table(spark, root, "reviews"), *sentiment_tables(spark, root))


def review_sentiment_evidence_at(spark: SparkSession, root: str) -> DataFrame:
    return review_sentiment_evidence(read_table(spark, root, "reviews"), *sentiment_tables(spark, root))


def neighbourhood_review_sentiment_at(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_review_sentiment(lake_scored_reviews_at(spark, root), read_table(spark, root, "listings"),
                                          neighbourhood_occupancy_season_at(spark, root))


def review_lexicon_polarity_at(spark: SparkSession, root: str) -> DataFrame:
    return review_lexicon_polarity(read_table(spark, root, "reviews"),
                                   read_table(spark, root, "sentiment_lexicon"))


def warehouse_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_reviews(lake_scored_reviews_at(spark, root))


def sentiment_analysis_at(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_analysis(warehouse_reviews_at(spark, root), read_table(spark, root, "listings"))


def sentiment_share_by_market_month_at(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_share_by_market_month(lake_scored_reviews_at(spark, root),
                                           read_table(spark, root, "listings"))


def profile_raw_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return profile_raw_reviews(read_table(spark, root, "reviews"))


# Reference SQL (DuckDB).
LAKE_RAW_REVIEWS_SQL = """
SELECT listing_id, id, date, reviewer_id, reviewer_name,
       CASE WHEN comments IS NULL OR comments IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'n/a') THEN ''
            ELSE comments END AS comments
FROM reviews
"""

REVIEW_LEXICON_POLARITY_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS rid, listing_id, id, comments FROM reviews),
p AS (SELECT rid, unnest(string_split_regex(coalesce(comments, ''), '\s+')) AS piece FROM r),
t AS (SELECT rid, lower(regexp_replace(piece, '^[^\pL\p{Nd}]+|[^\pL\p{Nd}]+$', '', 'g')) AS token FROM p),
s AS (SELECT t.rid, sum(l.valence) AS score_sum FROM t JOIN sentiment_lexicon l ON l.token = t.token GROUP BY t.rid),
j AS (SELECT r.listing_id, r.id, coalesce(s.score_sum, 0.0) AS score_sum FROM r LEFT JOIN s ON s.rid = r.rid)
SELECT listing_id, id, score_sum, c AS compound,
       CASE WHEN c >= 0.05 THEN 'positive' WHEN c <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiments
FROM (SELECT *, round(score_sum / sqrt(score_sum * score_sum + 15), 4) AS c FROM j) x
"""

PROFILE_RAW_REVIEWS_SQL = """
SELECT 'listing_id' AS column_name, 'bigint' AS data_type, count(listing_id) AS non_null, count(*) AS row_count FROM reviews
UNION ALL SELECT 'id', 'bigint', count(id), count(*) FROM reviews
UNION ALL SELECT 'date', 'date', count(date), count(*) FROM reviews
UNION ALL SELECT 'reviewer_id', 'bigint', count(reviewer_id), count(*) FROM reviews
UNION ALL SELECT 'reviewer_name', 'string', count(reviewer_name), count(*) FROM reviews
UNION ALL SELECT 'comments', 'string', count(comments), count(*) FROM reviews
"""


def review_sentiment_by_listing(scored: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Per listing with at least ``min_reviews`` distinct reviews: the share of each label.

    Each review id counts once, under its most frequent label (ties to the
    label name), so re-sent copies do not tilt a listing's mix.
    """
    per_review = (scored.groupBy("listing_id", "id", "sentiments").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("listing_id", "id")
                  .agg(F.max_by("sentiments", F.struct("n", F.col("sentiments"))).alias("sentiments")))
    return (per_review.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg((F.col("sentiments") == "positive").cast("double")).alias("positive_share"),
                 F.avg((F.col("sentiments") == "negative").cast("double")).alias("negative_share"),
                 F.avg((F.col("sentiments") == "neutral").cast("double")).alias("neutral_share"))
            .where(F.col("reviews") >= min_reviews))


def review_sentiment_by_listing_at(spark: SparkSession, root: str) -> DataFrame:
    return review_sentiment_by_listing(lake_scored_reviews_at(spark, root))
