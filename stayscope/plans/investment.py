"""What listings earn: yearly income per listing and neighbourhood, and nights lost to the minimum stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.config import STUDY_MARKETS
from stayscope.functions.money import mean_money, price_value
from stayscope.operators.dimension import calendar_nights, listing_attribute_set
from stayscope.plans.sql_fragments import CALENDAR_PARSED_SQL, MEAN_MONEY_SQL, PRICE_VALUE_SQL
from stayscope.sources.storage import read_written, run_folder, write_table
from stayscope.sources.tables import read_table

PLACE = ("market", "neighbourhood_group_cleansed")


def listing_days(calendar: DataFrame) -> DataFrame:
    """One row per listing and day: whether any row reports it taken, and its open rows' prices.

    The calendar folds to days before anything else, so a listing with many
    rows a night weighs no more than any other.
    """
    open_rows = F.col("available") == "t"
    return (calendar_nights(calendar).groupBy("listing_id", "date")
            .agg(F.max((F.col("available") == "f").cast("int")).alias("used"),
                 F.sum(F.when(open_rows, F.col("priced_rows"))).alias("priced_rows"),
                 F.sum(F.when(open_rows, F.col("price_sum"))).alias("price_sum")))


def listing_income(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """``listing_id, occupancy, night_price, yearly_income`` of every listing with both factors.

    The price is the mean the calendar asks on open nights, else the listed one.
    """
    taken = listing_days(calendar).groupBy("listing_id").agg(
        F.avg("used").alias("occupancy"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("priced_rows")).alias("_asked"))
    listed = (listings.groupBy(F.col("id").alias("listing_id"))
              .agg(mean_money(price_value("price")).alias("_listed")))
    return (taken.join(listed, "listing_id", "left")
            .withColumn("night_price", F.coalesce("_asked", "_listed")).where(F.col("night_price").isNotNull())
            .select("listing_id", "occupancy", "night_price",
                    (365 * F.col("occupancy") * F.col("night_price")).alias("yearly_income")))


def neighbourhood_ranking(income: DataFrame, listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Neighbourhoods ranked within their market by the mean yearly income of their listings."""
    places = listing_attribute_set(listings.where(F.col("market").isin(*markets)
                                                  & F.col(PLACE[1]).isNotNull()), *PLACE)
    means = (income.join(places, "listing_id").groupBy(*PLACE)
             .agg(F.count(F.lit(1)).alias("listings"), F.avg("occupancy").alias("avg_occupancy"),
                  F.avg("yearly_income").alias("avg_yearly_income")))
    # One row per neighbourhood is left, so ranking a market in one task is cheap.
    best_first = Window.partitionBy("market").orderBy(F.desc("avg_yearly_income"))
    return means.withColumn("rank", F.rank().over(best_first))


def investment_report(calendar: DataFrame, listings: DataFrame, folder: str) -> DataFrame:
    """Write ``listing_income`` and, from it, ``neighbourhood_ranking`` below ``folder``; return the ranking."""
    spark = calendar.sparkSession
    write_table(listing_income(calendar, listings), f"{folder}/listing_income")
    write_table(neighbourhood_ranking(read_written(spark, f"{folder}/listing_income"), listings),
                f"{folder}/neighbourhood_ranking")
    return read_written(spark, f"{folder}/neighbourhood_ranking")


def unbookable_gap_nights(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing, open gaps between taken nights, and those shorter than its minimum stay.

    A gap lies between two taken days that follow each other among the taken
    ones; it counts when every day between them is reported, hence open.
    """
    by_day = Window.partitionBy("listing_id").orderBy("date")
    taken = (listing_days(calendar).withColumn("_n", F.row_number().over(by_day)).where(F.col("used") == 1)
             .withColumns({"_days": F.datediff("date", F.lag("date").over(by_day)) - 1,
                           "_reported": F.col("_n") - F.lag("_n").over(by_day) - 1}))
    gaps = taken.where((F.col("_days") > 0) & (F.col("_days") == F.col("_reported")))
    stays = (listings.groupBy(F.col("id").alias("listing_id")).agg(F.min("minimum_nights").alias("minimum_nights"))
             .where(F.col("minimum_nights").isNotNull()))
    days = F.col("_days").cast("bigint")
    short = days < F.col("minimum_nights")
    return (gaps.join(stays, "listing_id").groupBy("listing_id", "minimum_nights")
            .agg(F.count(F.lit(1)).alias("gaps"), F.sum(days).alias("gap_nights"),
                 F.count_if(short).alias("unbookable_gaps"),
                 F.sum(F.when(short, days).otherwise(F.lit(0))).alias("unbookable_nights")))


# Entry points over a data root.

def investment_report_at(spark: SparkSession, root: str) -> DataFrame:
    return investment_report(read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"),
                             run_folder(spark, "investment"))


def unbookable_gap_nights_at(spark: SparkSession, root: str) -> DataFrame:
    return unbookable_gap_nights(read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"))


# Reference SQL (DuckDB).
_DAYS = f"""
c AS ({CALENDAR_PARSED_SQL}),
v AS (SELECT * FROM c WHERE night IS NOT NULL AND available IN ('t', 'f'))"""

INVESTMENT_REPORT_SQL = f"""
WITH {_DAYS},
o AS (SELECT listing_id, count(DISTINCT night) FILTER (WHERE available = 'f') / count(DISTINCT night) AS occupancy,
             (sum(price_value) FILTER (WHERE available = 't'))::DOUBLE
             / nullif(count(price_value) FILTER (WHERE available = 't'), 0) AS asked
      FROM v GROUP BY listing_id),
l AS (SELECT id, {MEAN_MONEY_SQL.format(c=PRICE_VALUE_SQL.format(c="price"))} AS listed FROM listings GROUP BY id),
i AS (SELECT id, occupancy, 365 * occupancy * coalesce(asked, listed) AS income FROM o JOIN l ON id = listing_id
      WHERE coalesce(asked, listed) IS NOT NULL),
p AS (SELECT DISTINCT id, market, neighbourhood_group_cleansed FROM listings
      WHERE market IN ('Boston', 'Seattle') AND neighbourhood_group_cleansed IS NOT NULL),
g AS (SELECT market, neighbourhood_group_cleansed, count(*) AS listings, avg(occupancy) AS avg_occupancy,
             avg(income) AS avg_yearly_income
      FROM i JOIN p USING (id) GROUP BY market, neighbourhood_group_cleansed)
SELECT *, CAST(rank() OVER (PARTITION BY market ORDER BY avg_yearly_income DESC) AS INTEGER) AS rank FROM g
"""

UNBOOKABLE_GAP_NIGHTS_SQL = f"""
WITH {_DAYS},
d AS (SELECT listing_id, night, bool_or(available = 'f') AS used FROM v GROUP BY listing_id, night),
r AS (SELECT *, night - CAST(row_number() OVER (PARTITION BY listing_id, used ORDER BY night) AS INTEGER) AS run FROM d),
g AS (SELECT listing_id, min(night) AS first, max(night) AS last, count(*) AS days FROM r WHERE NOT used
      GROUP BY listing_id, run),
b AS (SELECT g.* FROM g JOIN d x ON x.listing_id = g.listing_id AND x.used AND x.night = g.first - 1
      JOIN d y ON y.listing_id = g.listing_id AND y.used AND y.night = g.last + 1),
m AS (SELECT id, min(minimum_nights) AS minimum_nights FROM listings GROUP BY id HAVING min(minimum_nights) IS NOT NULL)
SELECT listing_id, minimum_nights, count(*) AS gaps, CAST(sum(days) AS BIGINT) AS gap_nights,
       count(*) FILTER (WHERE days < minimum_nights) AS unbookable_gaps,
       CAST(coalesce(sum(days) FILTER (WHERE days < minimum_nights), 0) AS BIGINT) AS unbookable_nights
FROM b JOIN m ON m.id = b.listing_id GROUP BY listing_id, minimum_nights
"""
