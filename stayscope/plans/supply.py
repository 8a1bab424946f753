"""What is on offer: homes listed twice, and amenities offered together."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.text import letter_words, normalize_spacing_case
from stayscope.operators.linkage import match_probability, random_pairs
from stayscope.plans.price_reports import distance_m
from stayscope.sources.storage import read_written, run_folder, write_table
from stayscope.sources.tables import read_table

#: Columns that a second offer of a home copies: what the home is, and how it is let.
HOME = ("neighbourhood_group_cleansed", "city", "state", "market", "country", "property_type", "room_type", "accommodates",
        "bathrooms", "bedrooms", "beds", "bed_type", "square_feet")
LETTING = ("amenities", "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating")
#: A copy may be placed this far off, in metres; places are compared within cells of a grid twice as wide.
MOVED_M = 250.0
METRES_PER_DEGREE = 111_195.0


def _comparable(listings: DataFrame) -> DataFrame:
    """Distinct contents of each id's rows, without case and spacing; prices and scrapes are left out."""
    columns = []
    for name in HOME + LETTING:
        kind = dict(listings.dtypes)[name]
        value = F.col(name)
        if name == "amenities":
            value = F.nullif(F.array_join(F.array_sort(F.array_distinct(F.transform(
                F.filter(name, lambda a: a.isNotNull()), normalize_spacing_case))), "|"), F.lit(""))
        elif kind == "string":
            value = F.nullif(normalize_spacing_case(name), F.lit(""))
        columns.append(value.alias(name))
    return listings.select("id", *columns, letter_words("name").alias("name"), letter_words("description").alias("description"),
                           "latitude", "longitude").distinct()


def _word_pairs(words: str) -> Column:
    """Hashes of the neighbouring words of a text, whose order random texts rarely share."""
    return F.array_distinct(F.expr(f"transform({words}, (w, i) -> xxhash64(w, get({words}, i + 1)))"))


def _meeting_places(homes: DataFrame) -> DataFrame:
    """``homes`` with ``_meet``, keys of which two offers of one home share at least one.

    One column may have changed besides the place, so either all of ``HOME`` or all of
    ``LETTING`` is equal.  Places are cut into cells of four grids, each shifted by half a
    cell: near places share a cell of one grid.  If the place itself is missing, all
    other columns are equal.
    """
    home, letting = F.xxhash64(*HOME), F.xxhash64(*LETTING)
    north = F.col("latitude") * METRES_PER_DEGREE / (2 * MOVED_M)
    east = F.col("longitude") * METRES_PER_DEGREE * F.cos(F.radians(F.round("latitude", 0))) / (2 * MOVED_M)
    cells = [F.xxhash64(F.lit(2 * i + j), F.floor(north + i / 2), F.floor(east + j / 2)) for i in (0, 1) for j in (0, 1)]
    placed = F.array(*[F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.xxhash64(cell, part))
                       for cell in cells for part in (home, letting)], F.xxhash64(home, letting))
    return homes.withColumn("_meet", F.explode(F.array_distinct(F.filter(placed, lambda k: k.isNotNull()))))


def _compared(pairs: DataFrame) -> DataFrame:
    """One column per comparison of ``a`` and ``b``: 1 if they agree, 0 if not, NULL if either has no value."""
    def common(name: str, least: float) -> Column:
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        size = F.greatest(F.size(a), F.size(b))
        return F.when((F.size(a) > 0) & (F.size(b) > 0), (F.size(F.array_intersect(a, b)) >= least * size).cast("int"))

    far = distance_m(*[F.col(f"{side}.{part}") for side in "ab" for part in ("latitude", "longitude")])
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                        *[(F.col(f"a.{c}") == F.col(f"b.{c}")).cast("int").alias(c) for c in HOME + LETTING],
                        common("name", 0.6).alias("name"), common("pairs", 0.3).alias("description"),
                        (far <= MOVED_M).cast("int").alias("place"))


def duplicate_homes(listings: DataFrame, folder: str) -> DataFrame:
    """``id_a, id_b, match_probability`` of every two ids that are more likely than not one home.

    Only pairs that agree in most of what a second offer copies are compared; how much
    each further agreement counts is learnt from the table.
    """
    spark = listings.sparkSession
    write_table(_comparable(listings).withColumn("pairs", _word_pairs("description")).drop("description"), f"{folder}/homes")
    homes = read_written(spark, f"{folder}/homes")
    count = homes.count()
    meeting = _meeting_places(homes)
    ids = meeting.select("id", "_meet", F.xxhash64(*homes.columns).alias("_row"))
    left, right = (ids.toDF(f"id_{side}", "_meet", f"_row_{side}") for side in "ab")
    met = left.join(right, "_meet").where("id_a < id_b").drop("_meet").distinct()
    whole = homes.select("id", F.xxhash64(*homes.columns).alias("_row"), F.struct(*homes.columns).alias("home"))
    sides = [whole.toDF(f"id_{side}", f"_row_{side}", side) for side in "ab"]
    write_table(_compared(met.join(sides[0], ["id_a", "_row_a"]).join(sides[1], ["id_b", "_row_b"])), f"{folder}/pairs")
    pairs = read_written(spark, f"{folder}/pairs")
    comparisons = [c for c in pairs.columns if c not in ("id_a", "id_b")]
    likely = match_probability(pairs, _compared(random_pairs(homes, "id", count)), comparisons, count)
    return (pairs.groupBy("id_a", "id_b").agg(F.max(likely).alias("match_probability"))
            .where(F.col("match_probability") >= 0.5))


def amenity_bundles(listings: DataFrame, least_percent: int = 3) -> DataFrame:
    """Sets of two or more amenities that at least two listings, and ``least_percent`` of all, offer together.

    ``lift`` says how much more often than by chance.  An id offers what any of its rows lists.
    """
    from pyspark.ml.fpm import FPGrowth

    total = listings.select("id").distinct().count()
    offered = (listings.select("id", F.explode("amenities").alias("amenity")).where(F.col("amenity").isNotNull()).distinct()
               .groupBy("id").agg(F.collect_list("amenity").alias("items")))
    baskets, least = offered.count(), max(2, ceil(least_percent * total / 100))
    if baskets < least:
        sets = offered.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    else:  # half a listing less, so that rounding cannot raise the least count
        sets = FPGrowth(minSupport=(least - 0.5) / baskets).fit(offered).freqItemsets
    # Every listing has few amenities, so few single ones reach the least share.
    single = {r["items"][0]: r["freq"] / total for r in sets.where(F.size("items") == 1).collect()}
    share_of = F.create_map(*[F.lit(x) for pair in single.items() for x in pair]) if single else F.create_map(F.lit(""), F.lit(1.0))
    return (sets.where(F.size("items") >= 2)
            .select(F.array_sort("items").alias("amenities"), F.col("freq").alias("listings"), (F.col("freq") / total).alias("share"))
            .withColumn("lift", F.col("share") / F.aggregate("amenities", F.lit(1.0), lambda p, a: p * share_of[a])))


# Entry points over a data root.

def duplicate_homes_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_homes(read_table(spark, root, "listings"), run_folder(spark, "duplicate_homes"))


def amenity_bundles_at(spark: SparkSession, root: str) -> DataFrame:
    return amenity_bundles(read_table(spark, root, "listings"))
