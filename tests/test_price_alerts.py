"""Price alerts of a calendar that arrives file by file, with a restart in between."""

import random

import numpy as np
import pandas as pd

from stayscope.sources.storage import read_written, run_folder
from stayscope.sources.tables import LISTING_CALENDAR
from stayscope.streaming.price_alerts import KNOWN, price_drop_alerts, price_drops
from stayscope.streaming.runner import append_once, stream_files
from tests.rows import calendar, d


def test_alerts_come_once_also_across_a_restart(spark):
    folder = run_folder(spark, "test_alerts")
    deliveries = [
        [(1, "2016-09-10", "t", "$100.00"), (1, "2016-09-11", "t", "$1,000.00"), (2, "2016-09-10", "t", "$50.00"),
         (2, "2016-02-30", "t", "$50.00"), (3, "2016-09-10", "f", None)],
        [(1, "2016-09-10", "t", "$80.00"), (1, "2016-09-11", "t", "$801.00"), (2, "2016-09-10", "f", None)],
        [(1, "2016-09-10", "t", "$80.00"), (1, "2016-09-10", "t", "$100.00"), (1, "2016-09-10", "t", "$80.00"),
         (1, "2016-09-11", "t", "$640.00"), (2, "2016-09-10", "t", "$10.00"), (3, "2016-09-10", "t", "$5.00")],
        [(1, "2016-09-10", "t", "$60.00"), (2, "2016-10-10", "t", "$1.00")],
    ]
    seen = []
    for rows in deliveries:  # each run is a restart from the checkpoint
        calendar(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/calendar")
        stream = stream_files(spark, f"{folder}/calendar", LISTING_CALENDAR, files_per_batch=1)
        append_once(price_drop_alerts(stream), f"{folder}/alerts", f"{folder}/checkpoint")
        seen.append(read_written(spark, f"{folder}/alerts").count())
    assert seen == [0, 1, 3, 4]
    got = {(r.listing_id, r.date, r.price_before, r.price) for r in read_written(spark, f"{folder}/alerts").collect()}
    assert got == {(1, d("2016-09-10"), 100.0, 80.0), (1, d("2016-09-11"), 801.0, 640.0), (2, d("2016-09-10"), 50.0, 10.0),
                   (1, d("2016-09-10"), 80.0, 60.0)}


def test_nights_of_many_listings_are_looked_at_together():
    rng, known, slow, alerted, got, want = random.Random(4), np.empty(0, KNOWN), {}, {}, [], []
    for _ in range(5):
        rows = [(rng.randint(1, 20), rng.randint(0, 5), float(rng.choice([0, 50, 64, 80, 100]))) for _ in range(200)]
        alerts, known = price_drops(pd.DataFrame(rows, columns=["listing_id", "day", "price"]), known, 0.2)
        got += alerts.itertuples(index=False, name=None)
        for listing, day, price in rows:
            before = slow.get((listing, day), price)
            if price < before and price <= 0.8 * min(before, alerted.get((listing, day), float("inf"))):
                alerted[listing, day] = price
                want.append((listing, day, before, price))
            slow[listing, day] = price
    assert sorted(got) == sorted(want) and len(known) == len(slow)
