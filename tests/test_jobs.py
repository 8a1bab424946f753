import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stayscope.plans import jobs, lake, marts
from stayscope.sources.csv import read_csv, write_csv
from stayscope.sources.storage import run_folder, write_table
from stayscope.sources.tables import REVIEWS
from stayscope.streaming import calendar_streams, review_streams
from stayscope.streaming.runner import keep_current, stream_files
from tests.oracle import data_root, same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_warehouse_is_repeatable(spark):
    root = data_root("sf0.001")
    target = run_folder(spark, "test-warehouse")
    first = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, root, target).collect()}
    snapshot = {n: _rows(spark.read.parquet(f"{target}/{n}")) for n in first}
    again = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, root, target).collect()}
    assert first == again and len(first) == 13
    for n, rows in snapshot.items():
        assert same_rows(rows, _rows(spark.read.parquet(f"{target}/{n}")))[0], n
    assert first["data_mart_avg_price_city"] == marts.avg_price_city_at(spark, root).count()
    assert first["data_mart_rising_used_listings_over_time"] == marts.rising_used_listings_over_time_at(spark, root).count()


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up review texts with the characters that break naive CSV handling.
    texts = ['line one\nline two', 'a "quoted" word, and a comma', 'bare\rreturn', 'back\\slash', 'crlf\r\ninside',
             '  padded  ', '\ttab', 'emoji 😀 and ü', '']
    rows = [(i, i, None, i, f"name {i}", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, REVIEWS)
    path = run_folder(spark, "test-csv")
    write_csv(df, path)
    back = read_csv(spark, path, REVIEWS, missing=(), line_sep="\n").withColumn(
        "comments", F.coalesce("comments", F.lit("")))
    assert sorted(_rows(back)) == sorted(rows)


def test_csv_reader_matches_columns_by_name_and_maps_missing(spark, tmp_path):
    a, b = str(tmp_path / "a.csv"), str(tmp_path / "b.csv")
    with open(a, "w", newline="") as f:
        f.write('listing_id,id,date,reviewer_id,reviewer_name,comments\r\n1,10,2016-09-06,5,Ann,"ok, fine"\r\n')
    with open(b, "w", newline="") as f:
        f.write('comments,date,id,listing_id,reviewer_id,reviewer_name\nNA,2016-09-07,11,2,6,Bo\n')
    from stayscope.sources.csv import read_city_csvs
    got = sorted(_rows(read_city_csvs(spark, [a, b], REVIEWS)))
    assert got[0][:2] == (1, 10) and got[0][5] == "ok, fine"
    assert got[1][:2] == (2, 11) and got[1][5] is None


def test_strict_csv_rejects_bad_day(spark, tmp_path):
    path = str(tmp_path / "r.csv")
    with open(path, "w") as f:
        f.write("listing_id,id,date,reviewer_id,reviewer_name,comments\n1,1,2017-02-30,1,A,x\n")
    assert read_csv(spark, path, REVIEWS, strict=False).first().date is None
    with pytest.raises(Exception):
        read_csv(spark, path, REVIEWS, strict=True).collect()


def _split_table(spark, root, name, parts):
    """Copy a raw table into ``parts`` files in arrival order, for a stream source."""
    folder = run_folder(spark, f"test-src-{name}")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    df.repartition(parts).write.parquet(folder)
    return folder


def test_stream_result_does_not_depend_on_batches_or_restarts(spark):
    root = data_root("odd")
    src = _split_table(spark, root, "listing_calendar", 6)
    out = run_folder(spark, "test-stream")
    from stayscope.sources.tables import LISTING_CALENDAR
    for files in (2, 1):
        # Two runs over the same checkpoint: the second finds nothing new.
        stream = stream_files(spark, src, LISTING_CALENDAR, files_per_batch=files)
        keep_current(calendar_streams.rising_used_listings_stream(stream), f"{out}/result", f"{out}/ck")
    batch = marts.rising_used_listings_over_time_at(spark, root)
    assert same_rows(_rows(spark.read.parquet(f"{out}/result")), _rows(batch))[0]


def test_incremental_lake_resumes_and_skips_known_reviews(spark, monkeypatch):
    root = data_root("sf0.001")
    reviews = spark.read.schema(REVIEWS).parquet(f"{root}/reviews.parquet")
    src = _split_table(spark, root, "reviews", 3)
    out = run_folder(spark, "test-incremental")
    words = lake.sentiment_tables(spark, root)

    def refresh():
        review_streams.append_new_reviews(stream_files(spark, src, REVIEWS, files_per_batch=1), *words, out)

    written = []

    def stop_in_second_batch(table, path):
        write_table(table, path)
        written.append(path)
        if len(written) == 2:
            raise RuntimeError("stopped after writing, before the batch was committed")

    monkeypatch.setattr(review_streams, "write_table", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped after writing"):
        refresh()
    monkeypatch.setattr(review_streams, "write_table", write_table)
    refresh()
    reviews.limit(50).write.mode("append").parquet(src)
    refresh()
    got = spark.read.parquet(f"{out}/lake").select(*lake.REVIEW_COLUMNS, "sentiments")
    assert same_rows(_rows(got), _rows(lake.lake_scored_reviews_at(spark, root).distinct()))[0]


def test_monthly_deliveries_end_with_the_marts_of_a_full_rebuild(spark):
    root = data_root("odd")
    out = run_folder(spark, "test-months")
    counts = _rows(jobs.refresh_calendar_marts(spark, root, out))

    def stored(name):
        return spark.read.parquet(f"{out}/data_mart_{name}").drop("month")

    for name in ("rising_used_listings_over_time", "rising_used_listings_in_neighborhoods_over_time",
                 "performance_apartments_houses", "performance_measured_by_weather_in_both_cities",
                 "development_of_avg_price_in_both_cities"):
        whole = _rows(getattr(marts, f"{name}_at")(spark, root))
        assert same_rows(_rows(stored(name)), whole)[0]
        assert sum(c[2] for c in counts if c[0] == name) == len(whole)

    # A month delivered again without any taken night loses its old rows; other months stay.
    wh = {n: spark.read.parquet(f"{out}/{n}") for n in ("calendar", "listings", "weather")}
    month = dt.date(2016, 10, 1)
    before = stored("rising_used_listings_over_time").where("trunc(date, 'month') <> '2016-10-01'")
    kept = _rows(before)
    jobs.renew_month(wh | {"calendar": wh["calendar"].drop("delivery").where("available = 't'")}, month, out)
    assert same_rows(_rows(stored("rising_used_listings_over_time")), kept)[0]


def test_sql_report_sees_the_rows_of_the_written_warehouse(spark):
    root = data_root("odd")
    out = run_folder(spark, "test-sql-report")
    jobs.refresh_warehouse(spark, root, out)
    for name in jobs.BASE_TABLES + tuple(f"data_mart_{m}" for m in jobs.MART_NAMES):
        got = jobs.warehouse_sql_report(spark, root, f"SELECT * FROM {name}")
        assert same_rows(_rows(got), _rows(spark.read.parquet(f"{out}/{name}")))[0], name
    assert jobs.warehouse_sql_report_at(spark, root).columns == ["market", "minimum_nights", "nights", "used_nights"]


def test_stream_dedup_delivers_each_id_once(spark):
    root = data_root("odd")
    got = review_streams.stream_dedup_reviews_at(spark, root)
    ids = spark.read.parquet(f"{root}/reviews.parquet").select("id").distinct().count()
    assert got.count() == ids == got.select("id").distinct().count()


def test_current_listings_upsert_is_idempotent(spark):
    from stayscope.plans.listing_reports import listings_latest_snapshot
    root = data_root("odd")
    listings = spark.read.parquet(f"{root}/listings.parquet")
    older, newer = listings.where("scrape_id % 2 = 0"), listings.where("scrape_id % 2 = 1")
    target = run_folder(spark, "test-upsert")
    jobs.upsert_current_listings(spark, target, older)
    once = jobs.upsert_current_listings(spark, target, newer)
    again = jobs.upsert_current_listings(spark, target, newer)
    def key(df):
        return sorted((r.id, r.last_scraped, r.scrape_id) for r in df.collect())

    assert key(once) == key(again) == key(listings_latest_snapshot(listings))


def test_history_merge_closes_previous_versions(spark):
    from stayscope.plans.listing_reports import listings_snapshot_history
    root = data_root("odd")
    listings = spark.read.parquet(f"{root}/listings.parquet")
    cut = sorted(r.last_scraped for r in listings.select("last_scraped").distinct().collect())[0]
    target = run_folder(spark, "test-history")
    jobs.merge_listing_history(spark, target, listings.where(F.col("last_scraped") == cut))
    merged = jobs.merge_listing_history(spark, target, listings.where(F.col("last_scraped") > cut))
    full = listings_snapshot_history(listings)
    def key(df):
        return sorted((r.id, r.scrape_id, r.valid_from, r.valid_to, r.is_current) for r in df.collect())

    assert key(merged) == key(full)
    assert merged.where("is_current").count() == listings.select("id").distinct().count()


def test_warehouse_quarantines_impossible_days(spark):
    root = data_root("odd")
    target = run_folder(spark, "test-quarantine")
    jobs.refresh_warehouse(spark, root, target).collect()
    raw_calendar = spark.read.parquet(f"{root}/listing_calendar.parquet").count()
    kept = spark.read.parquet(f"{target}/calendar").count()
    assert kept + spark.read.parquet(f"{target}/calendar_quarantine").count() == raw_calendar
    import calendar as cal
    boston = spark.read.parquet(f"{root}/weather_boston.parquet").select("year", "month", "day").collect()
    impossible = [r for r in boston if not (1 <= r.month <= 12 and 1 <= r.day <= cal.monthrange(r.year, r.month)[1])]
    quarantined = spark.read.parquet(f"{target}/weather_quarantine")
    assert quarantined.count() == len(impossible) > 0


def test_city_csv_exports_feed_the_warehouse(spark, tmp_path):
    # A made-up two-city export with different column orders and CRLF line ends.
    from stayscope.sources.city_exports import read_city_exports, read_lexicon_tsv
    (tmp_path / "Boston").mkdir()
    (tmp_path / "Seattle").mkdir()
    (tmp_path / "Boston" / "listings.csv").write_bytes(
        b"id,price,market,neighbourhood_group_cleansed,property_type,bedrooms,bathrooms\r\n"
        b"1,\"$1,300.00\",Boston,,House,2,1\r\n2,$100.00,Boston,NA,Apartment,1,1\r\n")
    (tmp_path / "Seattle" / "listings.csv").write_bytes(
        b"market,id,price,neighbourhood_group_cleansed,property_type\nSeattle,3,$80.00,Ballard,House\n")
    (tmp_path / "Boston" / "calendar.csv").write_bytes(
        b"listing_id,date,available,price\r\n1,2016-09-06,f,\r\n2,2016-09-07,t,$110.00\r\n")
    (tmp_path / "Seattle" / "calendar.csv").write_bytes(b"date,listing_id,available,price\n2016-09-06,3,f,\n")
    (tmp_path / "Boston" / "reviews.csv").write_bytes(
        b"listing_id,id,date,reviewer_id,reviewer_name,comments\r\n1,10,2016-09-06,5,Ann,\"great stay,\nthanks\"\r\n")
    (tmp_path / "Seattle" / "reviews.csv").write_bytes(
        b"listing_id,id,date,reviewer_id,reviewer_name,comments\n3,11,2016-09-07,6,Bo,bad\n")
    (tmp_path / "Seattle" / "seattleWeather_1948-2017.csv").write_bytes(
        b"DATE,PRCP,TMAX,TMIN,RAIN\n2016-09-06,0,68,50,FALSE\n")
    (tmp_path / "Boston" / "Boston weather_clean.csv").write_bytes(
        b"Year,Month,Day,High Temp (F),Avg Temp (F),Low Temp (F),Events\n2016,9,6,80,68,55,\n2016,2,30,1,2,3,\n")
    (tmp_path / "lexicon.tsv").write_bytes(b"great\t3.1\t0.9\t[3, 3]\nbad\t-2.5\t0.5\t[-2, -3]\n")
    tables = read_city_exports(spark, str(tmp_path))
    tables["sentiment_lexicon"] = read_lexicon_tsv(spark, str(tmp_path / "lexicon.tsv"))
    assert tables["reviews"].where("id = 10").first().comments == "great stay,\nthanks"
    target = run_folder(spark, "test-city-export")
    counts = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, tables, target).collect()}
    assert counts["listings"] == 3 and counts["calendar"] == 3 and counts["weather"] == 2
    assert {tuple(r) for r in spark.read.parquet(f"{target}/data_mart_avg_price_city").collect()} == \
        {(700.0, "Boston"), (80.0, "Seattle")}
    labels = {r.id: r.sentiments for r in spark.read.parquet(f"{target}/reviews").collect()}
    assert labels == {10: "positive", 11: "negative"}


def test_strict_price_raises(spark):
    from stayscope.functions.money import price_value
    df = spark.createDataFrame([("abc",)], "p string")
    assert df.select(price_value("p")).first()[0] is None
    with pytest.raises(Exception):
        df.select(price_value("p", strict=True)).collect()


@pytest.mark.parametrize("stop", [None, "before", "after"])
def test_latest_state_over_several_batches_and_a_stop(spark, monkeypatch, stop):
    from stayscope.functions.dates import night
    from stayscope.sources.tables import LISTING_CALENDAR
    from stayscope.streaming import runner
    src = _split_table(spark, data_root("odd"), "listing_calendar", 5)
    out, keys = run_folder(spark, "test-latest-state"), ["listing_id", "date"]

    def run():
        stream = stream_files(spark, src, LISTING_CALENDAR, files_per_batch=1)
        runner.append_changes(calendar_streams.latest_night_state_stream(stream), f"{out}/result", f"{out}/ck", keys, fold_every=2)

    if stop:
        write = runner.write_table

        def stopped(rows, path):
            if path.endswith("batch=2") and stop == "after":
                write(rows.limit(10), path)  # a part of the batch is there already
            if path.endswith("batch=2"):
                raise RuntimeError("stopped for the test")
            write(rows, path)

        with monkeypatch.context() as patched:
            patched.setattr(runner, "write_table", stopped)
            with pytest.raises(Exception, match="stopped for the test"):
                run()
    run()
    got = runner.read_latest(spark, f"{out}/result", keys, fold_every=2)
    nights = spark.read.parquet(src).select("listing_id", night("date").alias("date")).where("date IS NOT NULL")
    assert got.count() == nights.distinct().count() == got.select(*keys).distinct().count()
    assert got.agg(F.sum("reports")).first()[0] == nights.count()
    assert not os.path.exists(f"{out.removeprefix('file:')}/ck/state")  # nothing grows in the executors' memory


def test_warehouse_index_is_source_position(spark):
    root = data_root("sf0.001")
    target = run_folder(spark, "test-index")
    plain = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, root, target + "/a").collect()}
    indexed = {r.table_name: r.row_count for r in
               jobs.refresh_warehouse(spark, root, target + "/b", with_index=True).collect()}
    assert plain == indexed
    listings = spark.read.parquet(f"{target}/b/listings")
    assert listings.columns[0] == "index"
    assert sorted(r["index"] for r in listings.collect()) == list(range(listings.count()))
    weather = spark.read.parquet(f"{target}/b/weather")
    assert weather.where("index IS NULL").count() == 0


def test_sql_over_registered_warehouse(spark):
    root = data_root("sf0.001")
    target = run_folder(spark, "test-sql")
    jobs.refresh_warehouse(spark, root, target).collect()
    jobs.register_warehouse(spark, target)
    by_sql = spark.sql(
        "SELECT avg(CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(18,2))) AS avg_price_in_usd, market "
        "FROM listings WHERE market IN ('Boston', 'Seattle', 'San Francisco') GROUP BY market")
    stored = spark.sql("SELECT * FROM data_mart_avg_price_city")
    assert same_rows(_rows(by_sql.selectExpr("CAST(avg_price_in_usd AS DOUBLE)", "market")), _rows(stored))[0]


def test_month_partitioned_calendar_gives_same_marts_and_prunes(spark):
    root = data_root("sf0.001")
    target = run_folder(spark, "test-by-month")
    plain = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, root, target + "/a").collect()}
    by_month = {r.table_name: r.row_count for r in
                jobs.refresh_warehouse(spark, root, target + "/b", calendar_by_month=True).collect()}
    assert plain == by_month
    for name in ("data_mart_rising_used_listings_over_time", "data_mart_performance_apartments_houses"):
        assert same_rows(_rows(spark.read.parquet(f"{target}/a/{name}")),
                         _rows(spark.read.parquet(f"{target}/b/{name}")))[0]
    cal = spark.read.parquet(f"{target}/b/calendar").where("month BETWEEN '2016-09' AND '2017-01'")
    plan = cal._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_refresh_lake_writes_the_scored_lake_and_repeats(spark):
    root = data_root("sf0.001")
    target = run_folder(spark, "test-lake")
    first = jobs.refresh_lake(spark, root, target).collect()
    table = _rows(spark.read.parquet(f"{target}/scored_reviews"))
    again = jobs.refresh_lake(spark, root, target).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert first[0].row_count == spark.read.parquet(f"{root}/reviews.parquet").count()
    assert same_rows(table, _rows(lake.lake_scored_reviews_at(spark, root)))[0]
    assert same_rows(table, _rows(spark.read.parquet(f"{target}/scored_reviews")))[0]
