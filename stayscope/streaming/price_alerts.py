"""Alerts when the calendar stream lowers a night's price.

Spark keeps the last price of every night as state.  Nights are dealt out to a fixed number
of groups per quarter, whatever their listing: a listing with very many rows is spread over
the groups, and many small listings are looked at together.  The state and the files
delivered are part of the stream's checkpoint: after a stop the job goes on with the
prices it knew, and no alert is lost or sent twice.  A calendar reaches a year ahead, so
nights more than ``keep_days`` before the last one delivered are long over: their prices
leave the state, and rows for them are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.dates import night
from stayscope.functions.money import price_value
from stayscope.sources.storage import read_written, run_folder
from stayscope.sources.tables import LISTING_CALENDAR
from stayscope.streaming.runner import append_once, stream_files

ALERTS = "listing_id long, date date, price_before double, price double, lowered_by double"


NIGHT = ["listing_id", "day"]
#: A night's last price and the price last alerted, as they are kept between deliveries.
KNOWN = np.dtype([("listing_id", "i8"), ("day", "i2"), ("price", "f8"), ("alerted", "f8")])
#: Groups of nights in each quarter; a stream's checkpoint holds for this number only.
GROUPS = 512


def price_drops(new: pd.DataFrame, known: np.ndarray, least: float) -> tuple[pd.DataFrame, np.ndarray]:
    """The alerts of ``new`` prices in the order of their arrival, and what is known after them.

    Only prices that fall by ``least`` against the one before are looked at one by one.
    """
    rows = pd.concat([pd.DataFrame(known), new[[*NIGHT, "price"]]], ignore_index=True).sort_values(NIGHT, kind="stable", ignore_index=True)
    price = rows["price"].to_numpy()
    same = (rows[NIGHT].to_numpy()[1:] == rows[NIGHT].to_numpy()[:-1]).all(axis=1)
    first, last = np.r_[True, ~same], np.r_[~same, True]
    before = np.r_[np.nan, price[:-1]]
    night = np.cumsum(first) - 1
    alerted = np.fmin(rows["alerted"].to_numpy()[first], np.inf)
    found = []
    for i in np.flatnonzero(~first & (price < before) & (price <= (1 - least) * before)):
        if price[i] <= (1 - least) * alerted[night[i]]:
            alerted[night[i]] = price[i]
            found.append(i)
    kept = np.empty(len(alerted), KNOWN)
    for name in (*NIGHT, "price"):
        kept[name] = rows[name].to_numpy()[last]
    kept["alerted"] = alerted
    return rows.iloc[found][NIGHT].assign(price_before=before[found], price=price[found]), kept


def price_drop_alerts(calendar: DataFrame, least: float = 0.2, keep_days: int = 800) -> DataFrame:
    """One row whenever a night's price falls by ``least`` or more of the price known before.

    Rows count in the order of their arrival: by file, then by place in it.  A night that
    was reported is reported again only when it falls by that share below the price
    reported, so units of one listing that take turns at two prices give one alert.  Rows
    without a price or a valid day are ignored.
    """
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index")
    rows = (calendar.select("listing_id", night("date").alias("date"), price_value("price").cast("double").alias("price"),
                            arrival.alias("arrival"))
            .where(F.col("date").isNotNull() & F.col("price").isNotNull())
            .select("listing_id", F.trunc("date", "quarter").alias("quarter"),
                    F.pmod(F.xxhash64("listing_id", "date"), F.lit(GROUPS)).alias("part"),
                    F.date_diff("date", F.trunc("date", "quarter")).alias("day"), "price",
                    F.col("date").cast("timestamp").alias("night"),
                    F.col("arrival.file_modification_time").alias("modified"), F.col("arrival.file_name").alias("file"),
                    F.col("arrival.row_index").alias("place"))
            .withWatermark("night", f"{keep_days} days"))

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = np.frombuffer(zlib.decompress(state.get[0]), KNOWN) if state.exists else np.empty(0, KNOWN)
        new = pd.concat(list(parts)).sort_values(["modified", "file", "place"])
        alerts, known = price_drops(new, known, least)
        state.update((zlib.compress(known.tobytes(), 1),))
        state.setTimeoutTimestamp(int((pd.Timestamp(key[1]) + pd.DateOffset(months=3, days=1)).timestamp() * 1000))
        if len(alerts):
            yield pd.DataFrame({"listing_id": alerts["listing_id"],
                                "date": (pd.Timestamp(key[1]) + pd.to_timedelta(alerts["day"], "D")).dt.date,
                                "price_before": alerts["price_before"], "price": alerts["price"],
                                "lowered_by": 1 - alerts["price"] / alerts["price_before"]})

    return rows.groupBy("part", "quarter").applyInPandasWithState(
        update, ALERTS, "known binary", "append", "EventTimeTimeout")


def stream_price_drop_alerts_at(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the calendar stream, each delivered once."""
    folder = run_folder(spark, "price_drop_alerts")
    stream = stream_files(spark, root, LISTING_CALENDAR, "listing_calendar.parquet")
    append_once(price_drop_alerts(stream), f"{folder}/alerts", f"{folder}/checkpoint")
    return read_written(spark, f"{folder}/alerts")
