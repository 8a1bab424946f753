"""Homes listed twice and amenities offered together."""

import random
from itertools import combinations

import pytest

from stayscope.plans import supply
from stayscope.sources.storage import run_folder
from stayscope.sources.tables import LISTINGS, read_table
from tests.rows import listings


def disguised(row, new_id, rng):
    """A second offer of the home in ``row``, as made up for the test."""
    copy = row.asDict() | {"id": new_id, "host_id": new_id, "scrape_id": 99, "price": "$1.00"}

    def reworded(text):
        words = text.split()
        for i in rng.sample(range(len(words)), len(words) // 4):
            words[i] = f"other{rng.randrange(50)}"
        return "  ".join(words).upper()

    for name in ("name", "description"):
        copy[name] = copy[name] and reworded(copy[name])
    if copy["latitude"] is not None and copy["longitude"] is not None:
        copy["latitude"] += rng.uniform(-1, 1) * 0.0012
        copy["longitude"] += rng.uniform(-1, 1) * 0.0012
    changed = rng.choice(["latitude", *supply.HOME, *supply.LETTING])
    copy[changed] = None
    return tuple(copy[f.name] for f in LISTINGS.fields)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_finds_disguised_copies_and_little_else(spark, root_mid, scale):
    rng = random.Random(5)
    table = read_table(spark, root_mid.replace("sf0.01", scale), "listings")
    ids = table.select("id").distinct().count()
    alone = supply.duplicate_homes(table, run_folder(spark, "test_homes")).collect()
    assert len({i for r in alone for i in (r.id_a, r.id_b)}) <= 0.01 * ids
    rows = table.dropDuplicates(["id"]).orderBy("id").collect()
    chosen = rng.sample(rows, ids // 16)
    copies = [disguised(r, 10 ** 12 + i, rng) for i, r in enumerate(chosen)]
    true = {(r.id, 10 ** 12 + i) for i, r in enumerate(chosen)}
    both = table.union(spark.createDataFrame(copies + copies[:3], LISTINGS))
    found = supply.duplicate_homes(both, run_folder(spark, "test_homes")).collect()
    pairs = {(r.id_a, r.id_b) for r in found}
    assert len(pairs) == len(found) and all(0.5 <= r.match_probability <= 1 and r.id_a < r.id_b for r in found)
    assert len(pairs & true) >= 0.9 * len(true) and len(pairs & true) >= 0.9 * len(pairs)


def test_no_homes(spark):
    assert supply.duplicate_homes(listings(spark, []), run_folder(spark, "test_homes")).collect() == []
    assert supply.duplicate_homes(listings(spark, [{"id": 1}, {"id": 2}, {"id": 2}]), run_folder(spark, "test_homes")).count() <= 1


def slow_bundles(rows, percent):
    offers = {}
    for r in rows:
        offers.setdefault(r["id"], set()).update(a for a in r.get("amenities") or () if a is not None)
    n, out = len(offers), {}
    names = sorted(set().union(*offers.values()))
    share = lambda some: sum(set(some) <= o for o in offers.values())
    for size in range(2, len(names) + 1):
        for some in combinations(names, size):
            count = share(some)
            if count >= 2 and 100 * count >= percent * n:
                chance = 1.0
                for a in some:
                    chance *= share([a]) / n
                out[some] = (count, count / n, count / n / chance)
    return out


@pytest.mark.parametrize("percent", [3, 20, 50])
def test_bundles_match_counting_every_set(spark, percent):
    rng = random.Random(percent)
    names = ["Wifi", "wifi", "Heating", "TV", "Gym", "Été", "Pool"]
    rows = [{"id": i % 40, "amenities": rng.sample(names + [None], rng.randint(0, 5))} for i in range(60)]
    rows += [{"id": 50, "amenities": None}, {"id": 51, "amenities": []}, {"id": 52, "amenities": ["TV", "TV"]}, {"id": 53}]
    got = {tuple(r.amenities): (r.listings, r.share, r.lift) for r in
           supply.amenity_bundles(listings(spark, rows), percent).collect()}
    want = slow_bundles(rows, percent)
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_no_bundles(spark):
    assert supply.amenity_bundles(listings(spark, [])).collect() == []
    assert supply.amenity_bundles(listings(spark, [{"id": 1, "amenities": ["TV", "Gym"]}])).collect() == []
