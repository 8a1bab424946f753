import datetime as dt

from pyspark.sql import functions as F

from stayscope.functions.dates import make_day, night
from stayscope.functions.money import mean_money, price_value
from stayscope.functions.text import fill_missing_comment, normalize_spacing_case
from stayscope.functions.weather import fahrenheit_to_celsius, midrange


def test_price_value(spark):
    cases = [("$1,250.00", 1250.0), ("$ 95.00", 95.0), ("95", 95.0), ("", None), ("N/A", None),
             ("call", None), (None, None), ("$0.00", 0.0), (" $12.50 ", 12.5)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "p string")
    got = [r[0] for r in df.select(price_value("p").cast("double")).collect()]
    assert got == [v for _, v in cases]


def test_mean_money_skips_nulls_and_all_null_group(spark):
    df = spark.createDataFrame([("a", "$1.00"), ("a", None), ("a", "$2.00"), ("b", None), ("b", "x")],
                               "k string, p string")
    got = dict(df.groupBy("k").agg(mean_money(price_value("p")).alias("m")).collect())
    assert got == {"a": 1.5, "b": None}


def test_night_validity(spark):
    cases = [("2016-02-29", dt.date(2016, 2, 29)), ("2016-02-30", None), ("2016-13-01", None),
             ("2016-11-31", None), ("", None), ("09/14/2016", None), ("2016-2-3", None), (None, None),
             ("2017-01-02", dt.date(2017, 1, 2))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    assert [r[0] for r in df.select(night("d")).collect()] == [v for _, v in cases]


def test_make_day_rejects_impossible_days(spark):
    df = spark.createDataFrame([(2016, 2, 30), (2016, 4, 31), (2016, 9, 6)], "y int, m int, d int")
    assert [r[0] for r in df.select(make_day("y", "m", "d")).collect()] == [None, None, dt.date(2016, 9, 6)]


def test_fill_missing_comment_keeps_other_text(spark):
    # Made-up comments, including odd whitespace and a bare carriage return.
    cases = [(None, ""), ("", ""), ("NA", ""), ("N/A", ""), ("NULL", ""), ("NaN", ""), ("n/a", ""),
             (" ", " "), ("na", "na"), ("ok\rthen", "ok\rthen"), ("\t\"q\"\\", "\t\"q\"\\")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    assert [r[0] for r in df.select(fill_missing_comment("c")).collect()] == [v for _, v in cases]


def test_normalize_spacing_case(spark):
    df = spark.createDataFrame([("  Great\tSTAY\r\n ok  ",)], "c string")
    assert df.select(normalize_spacing_case("c")).first()[0] == "great stay ok"


def test_temperature_conversions(spark):
    df = spark.createDataFrame([(68.0, 50.0)], "hi double, lo double")
    row = df.select(fahrenheit_to_celsius(midrange("hi", "lo")), fahrenheit_to_celsius("hi")).first()
    assert row[0] == 15.0 and row[1] == 20.0
    assert df.select(fahrenheit_to_celsius(F.lit(None).cast("double"))).first()[0] is None
