"""Queries without reference SQL, checked against brute-force pandas versions."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stayscope.plans import calendar_reports, lake, listing_reports, statistics, warehouse
from stayscope.streaming import calendar_streams, review_streams
from tests.oracle import data_root, same_rows

ROOT = "sf0.01"


def _pandas(name, scale=ROOT):
    return pq.read_table(f"{data_root(scale)}/{name}.parquet").to_pandas()


def _price(s: pd.Series) -> pd.Series:
    text = s.str.replace("$", "", regex=False).str.replace(",", "", regex=False).str.strip()
    return pd.to_numeric(text, errors="coerce")


def _rank_ok(values, q, got, tol=0.01):
    """The promised error bound: a value of the group whose rank is within tol*n of ceil(q n)."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target = math.ceil(q * n)
    lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
    return got in set(v) and (lo <= target + tol * n) and (hi >= target - tol * n)


def test_approx_price_quantiles_within_rank_error(spark):
    lst = _pandas("listings")
    lst["v"] = _price(lst["price"])
    rows = listing_reports.approx_price_quantiles_by_market_at(spark, data_root(ROOT)).collect()
    for r in rows:
        vals = lst[(lst.market == r.market) & lst.v.notna()].v.values
        assert r.priced_rows == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _rank_ok(vals, q, got)


def test_approx_daily_median_within_rank_error(spark):
    cal, lst = _pandas("listing_calendar"), _pandas("listings")
    cal["night"] = pd.to_datetime(cal["date"].where(cal["date"].str.fullmatch(r"\d{4}-\d{2}-\d{2}")),
                                  format="%Y-%m-%d", errors="coerce").dt.date
    cal["v"] = _price(cal["price"])
    ok = cal[(cal.available == "t") & cal.night.notna() & cal.v.notna()]
    mk = lst[lst.market.isin(["Boston", "Seattle"])][["id", "market"]].drop_duplicates()
    j = ok.merge(mk, left_on="listing_id", right_on="id")
    groups = {k: g.v.values for k, g in j.groupby(["market", "night"])}
    rows = calendar_reports.approx_daily_median_open_price_at(spark, data_root(ROOT)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.market, r.date)]
        assert r.priced_nights == len(vals) and _rank_ok(vals, 0.5, r.median_price)


def test_source_row_index_is_file_position(spark):
    got = warehouse.weather_source_row_index_at(spark, data_root(ROOT))
    seattle = _pandas("weather_seattle")
    rows = {r["index"]: r["date"] for r in got.where("source = 'weather_seattle'").collect()}
    assert rows == dict(enumerate(seattle["date"]))
    listings = _pandas("listings")
    ids = {r["index"]: r["id"] for r in got.where("source = 'listings'").collect()}
    assert ids == dict(enumerate(listings["id"]))


def test_latest_calendar_state_is_last_row_in_arrival_order(spark):
    cal = _pandas("listing_calendar", "odd")
    cal = cal[cal["date"].str.fullmatch(r"\d{4}-\d{2}-\d{2}").fillna(False)]
    cal = cal[pd.to_datetime(cal["date"], format="%Y-%m-%d", errors="coerce").notna()]
    last = cal.groupby(["listing_id", "date"]).tail(1)
    expected = {(r.listing_id, r.date): (r.available, r.price) for r in last.itertuples()}
    got = calendar_streams.stream_calendar_latest_state_at(spark, data_root("odd")).collect()
    assert len(got) == len(expected)
    for r in got:
        key = (r.listing_id, r.date.isoformat())
        exp = expected[key]
        assert (r.available, r.price) == tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in exp)


def test_sentiment_shares_add_up(spark):
    rows = lake.sentiment_share_by_market_month_at(spark, data_root(ROOT)).collect()
    totals = {}
    for r in rows:
        totals[(r.market, r.month)] = totals.get((r.market, r.month), 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_kmeans_segments_every_row(spark):
    root = data_root(ROOT)
    seg = listing_reports.listing_segments_kmeans_at(spark, root).collect()
    assert len(seg) == spark.read.parquet(f"{root}/listings.parquet").count()
    assert {r.segment for r in seg} <= set(range(5))
    again = listing_reports.listing_segments_kmeans_at(spark, root).collect()
    assert sorted((r.id, r.segment) for r in seg) == sorted((r.id, r.segment) for r in again)


def test_statistics_report_agrees_with_parts(spark):
    root = data_root(ROOT)
    report = statistics.listing_statistics_report_at(spark, root).collect()
    coef = {(r.model, r.item): r.value for r in report if r.section == "coefficients" and r.statistic == "estimate"}
    for r in statistics.ols_review_count_at(spark, root).collect():
        assert coef[("number_of_reviews", r.term)] == pytest.approx(r.estimate, rel=1e-9)
    corr = {(r.model, r.item): r.value for r in report if r.section == "correlation"}
    for r in statistics.correlation_pairs_at(spark, root).collect():
        assert (corr[(r.x, r.y)] is None) == (r.r is None)
        if r.r is not None:
            assert corr[(r.x, r.y)] == pytest.approx(r.r, rel=1e-9, abs=1e-12)


def test_streamed_scoring_equals_batch_scoring(spark):
    root = data_root("sf0.001")
    streamed = review_streams.stream_scored_reviews_at(spark, root)
    batch = lake.lake_scored_reviews_at(spark, root)
    assert same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])[0]
