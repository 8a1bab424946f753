"""Whole jobs: refresh the review lake, rebuild the warehouse, export.

Each job writes its tables below a storage root and returns a small
``table_name, row_count`` DataFrame read back from what it wrote.  Every
table is replaced as a whole, so running a job again - also after it was
stopped midway - leaves the same tables.  The warehouse job writes its four
base tables first and builds every mart from those finished tables only.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayscope.config import SEASON_FIRST, SEASON_LAST
from stayscope.plans import lake, marts, warehouse, weather
from stayscope.sources.csv import read_csv, write_csv
from stayscope.sources.storage import read_written, run_folder, write_table
from stayscope.sources.tables import REVIEWS, SCHEMAS, read_table

log = logging.getLogger(__name__)

BASE_TABLES = ("weather", "listings", "calendar", "reviews")
MART_NAMES = (
    "avg_price_neighborhood_state", "avg_price_city", "score_for_bathrooms_bedrooms_ratio",
    "rising_used_listings_over_time", "rising_used_listings_in_neighborhoods_over_time",
    "performance_apartments_houses", "performance_measured_by_weather_in_both_cities",
    "development_of_avg_price_in_both_cities", "sentiment_analysis",
)
DAILY_MART_NAMES = MART_NAMES[3:8]


def _counts(spark: SparkSession, root: str, names) -> DataFrame:
    parts = [read_written(spark, f"{root}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def _tables(spark: SparkSession, raw) -> dict:
    """Raw tables from a Parquet data root, or the given ``{name: DataFrame}``."""
    if isinstance(raw, dict):
        return raw
    return {n: read_table(spark, raw, n) for n in SCHEMAS}


def refresh_lake(spark: SparkSession, raw_root, lake_root: str, csv_export: str | None = None) -> DataFrame:
    """Rebuild the lake: stack the raw reviews, fill missing comments, write; then label and write.

    ``raw_root`` is a Parquet data root or a ``{name: DataFrame}`` of raw
    tables (for example ``read_city_exports`` plus a word list and, if wanted,
    ``sentiment_modifiers``).  The raw reviews' row count and non-NULL counts
    are collected while they are written, and logged.
    """
    tables = _tables(spark, raw_root)
    raw = tables["reviews"].select(*lake.REVIEW_COLUMNS)
    profile = Observation()
    counts = [F.count(c).alias(c) for c in raw.columns] + [F.count(F.lit(1)).alias("rows")]
    write_table(lake.lake_raw_reviews(raw.observe(profile, *counts)), f"{lake_root}/raw_reviews")
    for column, kind in raw.dtypes:
        log.info("raw reviews %s %s non_null=%s rows=%s", column, kind, profile.get[column], profile.get["rows"])
    write_table(lake.scored_reviews(read_written(spark, f"{lake_root}/raw_reviews"), tables["sentiment_lexicon"],
                                    tables.get("sentiment_modifiers")), f"{lake_root}/scored_reviews")
    if csv_export:
        write_csv(read_written(spark, f"{lake_root}/scored_reviews"), csv_export)
    return _counts(spark, lake_root, ["raw_reviews", "scored_reviews"])


def _write_all(tables: dict, parallel: int) -> None:
    """Write independent tables as concurrent Spark jobs; waits for all, re-raising any failure."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, df, path, partition_by) for path, (df, partition_by) in tables.items()]
        for f in futures:
            f.result()


def _marts_of_totals(totals: DataFrame, weather_days: DataFrame) -> dict:
    """The four marts per day that need listings, from ``marts.daily_totals``."""
    return {
        "rising_used_listings_in_neighborhoods_over_time": marts.used_nights_by_neighbourhood(totals),
        "development_of_avg_price_in_both_cities": marts.open_price_by_market(totals),
        "performance_apartments_houses": marts.used_nights_by_property_type(totals),
        "performance_measured_by_weather_in_both_cities": marts.used_nights_by_temperature(totals, weather_days),
    }


def _marts_of_base_tables(wh: dict, season_calendar: DataFrame) -> dict:
    """The other five marts; ``season_calendar`` holds at least the season's nights."""
    return {
        "rising_used_listings_over_time": marts.rising_used_listings_over_time(season_calendar),
        "avg_price_neighborhood_state": marts.avg_price_neighborhood_state(wh["listings"]),
        "avg_price_city": marts.avg_price_city(wh["listings"]),
        "score_for_bathrooms_bedrooms_ratio": marts.ratio_scores(wh["listings"]),
        "sentiment_analysis": lake.sentiment_analysis(wh["reviews"], wh["listings"]),
    }


def refresh_warehouse(spark: SparkSession, raw_root, warehouse_root: str,
                      scored_reviews: DataFrame | None = None, calendar_by_month: bool = False,
                      with_index: bool = False, parallel_writes: int = 4) -> DataFrame:
    """Rebuild the four warehouse tables, then the nine marts; one count row per table.

    ``raw_root`` is a Parquet data root or a ``{name: DataFrame}`` of raw
    tables.  ``scored_reviews`` is the lake's scored table; when omitted it is
    scored from the raw reviews.  Invalid calendar days go to ``calendar_quarantine``,
    Boston weather rows whose parts name no real day to ``weather_quarantine``.
    With ``calendar_by_month`` the calendar is stored in one folder per month
    (column ``month``), so a night-range filter also prunes whole folders.
    With ``with_index`` the weather, listings and calendar tables start with
    ``index``: each row's 0-based position in its own source file, numbered
    before any filter.  It needs Parquet sources, whose scan reports the row
    position.  Independent tables are written as up to ``parallel_writes``
    concurrent Spark jobs: first the base tables, then - once all of them are
    written - the marts.  The calendar meets the listings once, for
    ``daily_totals``, from which four marts are built.
    """
    tables = _tables(spark, raw_root)

    def raw(name):
        return tables[name]

    def w(name):
        return f"{warehouse_root}/{name}"

    if scored_reviews is None:
        scored_reviews = lake.scored_reviews(lake.lake_raw_reviews(raw("reviews")), raw("sentiment_lexicon"),
                                             tables.get("sentiment_modifiers"))
    carry = ("index",) if with_index else ()

    def indexed(df):
        return warehouse.with_source_row_index(df) if with_index else df

    calendar = warehouse.warehouse_calendar(indexed(raw("listing_calendar")), carry=carry)
    if calendar_by_month:
        calendar_out = (calendar.withColumn("month", F.date_format("date", "yyyy-MM")), ["month"])
    else:
        calendar_out = (calendar, None)
    _write_all({
        w("weather"): (weather.warehouse_weather(indexed(raw("weather_seattle")), indexed(raw("weather_boston")),
                                                 carry=carry), None),
        w("weather_quarantine"): (weather.boston_impossible_days(raw("weather_boston")), None),
        w("listings"): (warehouse.warehouse_listings(indexed(raw("listings")), carry=carry), None),
        w("calendar"): calendar_out,
        w("calendar_quarantine"): (warehouse.calendar_quarantine(raw("listing_calendar")), None),
        w("reviews"): (lake.warehouse_reviews(scored_reviews), None),
    }, parallel_writes)

    wh = {name: read_written(spark, w(name)) for name in BASE_TABLES}
    season_calendar = wh["calendar"]
    if calendar_by_month:
        # The season's months as a partition filter: only those folders are read.
        months = F.col("month").between(SEASON_FIRST.strftime("%Y-%m"), SEASON_LAST.strftime("%Y-%m"))
        season_calendar = wh["calendar"].where(months).drop("month")
        wh["calendar"] = wh["calendar"].drop("month")
    if with_index:
        season_calendar = season_calendar.drop("index")
    if with_index:
        wh = {name: df.drop("index") for name, df in wh.items()}

    def write_marts(built, *more):
        _write_all(dict(more) | {w(f"data_mart_{name}"): (mart, None) for name, mart in built.items()},
                   parallel_writes)

    write_marts(_marts_of_base_tables(wh, season_calendar),
                (w("daily_totals"), (marts.daily_totals(wh["calendar"], wh["listings"]), None)))
    write_marts(_marts_of_totals(read_written(spark, w("daily_totals")), wh["weather"]))
    return _counts(spark, warehouse_root, list(BASE_TABLES) + [f"data_mart_{n}" for n in MART_NAMES])


def register_warehouse(spark: SparkSession, warehouse_root: str) -> list:
    """Register the written warehouse tables and marts as temporary views, for SQL.

    After ``refresh_warehouse``, ``spark.sql("SELECT ... FROM listings")`` runs
    over the stored tables; returns the view names.
    """
    names = list(BASE_TABLES) + [f"data_mart_{n}" for n in MART_NAMES]
    for name in names:
        read_written(spark, f"{warehouse_root}/{name}").createOrReplaceTempView(name)
    return names


# How often listings are booked by the minimum stay they ask for.
MINIMUM_STAY_BOOKINGS_SQL = """
SELECT l.market, l.minimum_nights, count(*) AS nights, count(CASE WHEN c.available = 'f' THEN 1 END) AS used_nights
FROM calendar c JOIN listings l ON l.id = c.listing_id
WHERE l.market IS NOT NULL
GROUP BY l.market, l.minimum_nights
"""


def warehouse_sql_report(spark: SparkSession, raw_root, query: str = MINIMUM_STAY_BOOKINGS_SQL) -> DataFrame:
    """Answer a SQL query over the warehouse tables and marts, straight from the raw tables.

    All thirteen tables become temporary views with the rows that
    ``refresh_warehouse`` writes.  Views are plans: only what the query names is
    computed, and its filters reach the raw files.
    """
    raw = _tables(spark, raw_root)
    wh = {
        "weather": weather.warehouse_weather(raw["weather_seattle"], raw["weather_boston"]),
        "listings": warehouse.warehouse_listings(raw["listings"]),
        "calendar": warehouse.warehouse_calendar(raw["listing_calendar"]),
        "reviews": lake.warehouse_reviews(lake.scored_reviews(
            lake.lake_raw_reviews(raw["reviews"]), raw["sentiment_lexicon"], raw.get("sentiment_modifiers"))),
    }
    nights = marts.listing_nights(wh["calendar"], wh["listings"], *marts.DAILY_ATTRIBUTES)
    built = _marts_of_base_tables(wh, wh["calendar"]) | _marts_of_totals(nights, wh["weather"])
    for name, table in (wh | {f"data_mart_{n}": m for n, m in built.items()}).items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)


def renew_month(wh: dict, month: dt.date, warehouse_root: str, parallel_writes: int = 5) -> None:
    """Replace one month's rows of the daily marts from the calendar rows delivered for it.

    Each mart keeps a folder per month, and a delivery overwrites that month's
    folders alone.  Doing it again, after a stop or with corrections, leaves the
    rows of the last delivery.
    """
    after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    delivered = wh["calendar"].where((F.col("date") >= F.lit(month)) & (F.col("date") < F.lit(after)))
    totals = f"{warehouse_root}/daily_totals/month={month}"
    write_table(marts.daily_totals(delivered, wh["listings"]), totals)
    built = _marts_of_totals(read_written(delivered.sparkSession, totals), wh["weather"])
    built["rising_used_listings_over_time"] = marts.rising_used_listings_over_time(delivered)
    _write_all({f"{warehouse_root}/data_mart_{name}/month={month}": (mart, None) for name, mart in built.items()},
               parallel_writes)


def refresh_calendar_marts(spark: SparkSession, raw_root, warehouse_root: str) -> DataFrame:
    """Take in the calendar month by month; returns ``table_name, month, row_count`` of the daily marts.

    The calendar is stored once by month, its invalid rows in
    ``calendar_quarantine``, so each delivery reads its own month only.
    """
    raw = _tables(spark, raw_root)
    by_month = (warehouse.warehouse_calendar(raw["listing_calendar"])
                .withColumn("delivery", F.trunc("date", "month")))
    _write_all({
        f"{warehouse_root}/calendar": (by_month.repartition("delivery", F.pmod(F.xxhash64("listing_id", "date"), F.lit(
            spark.sparkContext.defaultParallelism))), ["delivery"]),
        f"{warehouse_root}/calendar_quarantine": (warehouse.calendar_quarantine(raw["listing_calendar"]), None),
        f"{warehouse_root}/listings": (warehouse.warehouse_listings(raw["listings"]), None),
        f"{warehouse_root}/weather": (weather.warehouse_weather(raw["weather_seattle"], raw["weather_boston"]), None),
    }, 4)
    wh = {n: read_written(spark, f"{warehouse_root}/{n}") for n in ("calendar", "listings", "weather")}
    months = [r["delivery"] for r in wh["calendar"].select("delivery").distinct().orderBy("delivery").collect()]
    for month in months:
        calendar = wh["calendar"].where(F.col("delivery") == F.lit(month)).drop("delivery")
        renew_month(wh | {"calendar": calendar}, month, warehouse_root)
    parts = [read_written(spark, f"{warehouse_root}/data_mart_{n}").groupBy("month")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.col("month").cast("date").alias("month"), "row_count")
             for n in DAILY_MART_NAMES]
    return reduce(DataFrame.unionByName, parts)


def export_scored_reviews_csv(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Write the scored reviews as CSV with a header and read the export back."""
    write_csv(scored, path)
    from pyspark.sql import types as T
    schema = T.StructType(REVIEWS.fields + [T.StructField("sentiments", T.StringType())])
    return read_csv(spark, path, schema, missing=(), line_sep="\n", keep_empty=True)


def _latest_version(spark: SparkSession, root: str):
    """The newest complete version folder of a versioned table, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
            if st.getPath().getName().startswith("version=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def upsert_versioned(spark: SparkSession, root: str, new_rows: DataFrame, merge) -> DataFrame:
    """Merge ``new_rows`` into the versioned table at ``root``; returns the new version.

    Version k+1 is written from version k and the new rows; readers use the
    newest version with a success marker, so a stop midway leaves version k
    current and a rerun rewrites k+1 from the same inputs.
    """
    latest = _latest_version(spark, root)
    current = read_written(spark, f"{root}/version={latest}") if latest is not None else None
    merged = merge(current, new_rows)
    target = f"{root}/version={(latest or 0) + 1}"
    write_table(merged, target)
    return read_written(spark, target)


def upsert_current_listings(spark: SparkSession, root: str, new_scrapes: DataFrame) -> DataFrame:
    """Upsert scrapes into the current-listings table: one row per id, its latest scrape."""
    from stayscope.plans.listing_reports import listings_latest_snapshot
    return upsert_versioned(spark, root, new_scrapes, lambda cur, new: listings_latest_snapshot(
        new if cur is None else cur.unionByName(new)))


def merge_listing_history(spark: SparkSession, root: str, new_scrapes: DataFrame) -> DataFrame:
    """Merge scrapes into the listings history table, closing each id's previous version."""
    from stayscope.plans.listing_reports import listings_snapshot_history, merge_snapshot_history
    return upsert_versioned(spark, root, new_scrapes, lambda cur, new: listings_snapshot_history(new)
                            if cur is None else merge_snapshot_history(cur, new))


# Entry points over a data root; outputs go to a new folder below the shared folder.

def refresh_lake_at(spark: SparkSession, root: str) -> DataFrame:
    return refresh_lake(spark, root, run_folder(spark, "lake"))


def refresh_warehouse_at(spark: SparkSession, root: str) -> DataFrame:
    return refresh_warehouse(spark, root, run_folder(spark, "warehouse"))


def warehouse_sql_report_at(spark: SparkSession, root: str) -> DataFrame:
    """Nights and used nights per market and minimum stay, asked in SQL over the warehouse tables."""
    return warehouse_sql_report(spark, root)


def refresh_calendar_marts_at(spark: SparkSession, root: str) -> DataFrame:
    return refresh_calendar_marts(spark, root, run_folder(spark, "calendar_marts"))


def _deliveries(listings: DataFrame) -> list:
    """The scrapes as two deliveries, earlier days first; the day between them comes with both."""
    middle = listings.agg(F.percentile_approx("last_scraped", 0.5)).first()[0]
    if middle is None:
        return [listings]
    return [listings.where(F.col("last_scraped") <= F.lit(middle)), listings.where(F.col("last_scraped") >= F.lit(middle))]


def current_listings_at(spark: SparkSession, root: str) -> DataFrame:
    """The current-listings table after two overlapping deliveries of scrapes are merged into it."""
    folder = run_folder(spark, "current_listings")
    return [upsert_current_listings(spark, folder, part) for part in _deliveries(read_table(spark, root, "listings"))][-1]


def listing_history_at(spark: SparkSession, root: str) -> DataFrame:
    """The listings history table after two overlapping deliveries of scrapes are merged into it."""
    folder = run_folder(spark, "listing_history")
    return [merge_listing_history(spark, folder, part) for part in _deliveries(read_table(spark, root, "listings"))][-1]


def export_scored_reviews_csv_at(spark: SparkSession, root: str) -> DataFrame:
    scored = lake.lake_scored_reviews_at(spark, root)
    return export_scored_reviews_csv(spark, scored, run_folder(spark, "scored_reviews_csv"))
