"""Properties that hold for any input: partitioning, consistency between marts, parsing."""

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscope.functions.money import price_value
from stayscope.plans import calendar_reports, marts
from tests.oracle import data_root, same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("odd")
    cal = spark.read.parquet(f"{root}/listing_calendar.parquet")
    lst = spark.read.parquet(f"{root}/listings.parquet")
    plans = [
        lambda c, l: marts.performance_apartments_houses(c, l),
        lambda c, l: marts.development_of_avg_price_in_both_cities(c, l),
        lambda c, l: calendar_reports.occupancy_by_market_month(c, l),
        lambda c, l: calendar_reports.market_overview(l, c, spark.read.parquet(f"{root}/reviews.parquet")),
    ]
    for plan in plans:
        one = _rows(plan(cal.coalesce(1), lst.coalesce(1)))
        many = _rows(plan(cal.repartition(7), lst.repartition(5)))
        assert same_rows(one, many)[0]


def test_property_types_add_up_to_used_nights(spark):
    root = data_root("odd")
    lst = spark.read.parquet(f"{root}/listings.parquet")
    single = lst.groupBy("id").count().where("count = 1").select(F.col("id").alias("listing_id"))
    cal = spark.read.parquet(f"{root}/listing_calendar.parquet").join(single, "listing_id", "left_semi")
    by_type = (marts.performance_apartments_houses(cal, lst).groupBy("date")
               .agg(F.sum("amount_of_listings").alias("n")))
    total = marts.rising_used_listings_over_time(cal).select("date", F.col("amount_of_listings").alias("n"))
    assert same_rows(_rows(by_type), _rows(total))[0]


def _python_price(text):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "").strip(" ")
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.000001"))


prices = st.one_of(
    st.none(),
    st.builds(lambda n, c, sp: ("$" if sp else "") + (f"{n:,}" if c else str(n)) + ".00",
              st.integers(0, 10**7), st.booleans(), st.booleans()),
    st.text(alphabet="$, 0123456789.abN/A", max_size=12),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(prices, min_size=1, max_size=20))
def test_price_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(price_value("p")).collect()]
    for text, value in zip(texts, got):
        expected = _python_price(text)
        assert value == expected, (text, value, expected)
