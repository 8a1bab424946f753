"""What a listing could ask for what it offers, learnt from the other listings."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.money import mean_money, price_value
from stayscope.sources.storage import read_written, run_folder, write_table
from stayscope.sources.tables import read_table

AMOUNTS = ("accommodates", "bathrooms", "bedrooms", "beds", "square_feet", "minimum_nights", "review_scores_rating")
KINDS = ("market", "neighbourhood_group_cleansed", "property_type", "room_type", "bed_type")
FOLDS = 5


def _offers(listings: DataFrame) -> DataFrame:
    """One row per id: mean price, group for the fit, and what the listing offers.

    Amounts are logarithms, since a price grows by factors; a missing amount is 0
    and marked as missing.  Spellings of a kind that differ in case or outer spaces are one.
    """
    per_id = listings.groupBy("id").agg(
        mean_money(price_value("price")).alias("price"),
        *[F.avg(c).alias(c) for c in AMOUNTS],
        F.avg(F.size("amenities").cast("double")).alias("amenities"),
        *[F.max(F.lower(F.trim(c))).alias(c) for c in KINDS])
    amounts = {c: F.coalesce(F.log1p(F.greatest(c, F.lit(0.0))), F.lit(0.0)) for c in (*AMOUNTS, "amenities")}
    amounts["accommodates"] = F.coalesce(F.log(F.greatest("accommodates", F.lit(0.5))), F.lit(0.0))
    missing = {f"no_{c}": F.col(c).isNull().cast("double") for c in AMOUNTS}
    return per_id.withColumns(missing).withColumns(amounts).withColumn(
        "fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)))


def expected_listing_price(listings: DataFrame, folder: str, hashed_kinds: int = 512) -> DataFrame:
    """Each id's mean price beside the price expected from its attributes.

    The ids are split into ``FOLDS`` groups, and a group's prices are expected by a
    regression over the other groups, so no price has a say in its own
    expectation.  Its size is fixed: kinds are hashed to ``hashed_kinds`` places.
    Ids without a price above 0 teach nothing but get an expectation; it is NULL
    only where the other groups hold no such price at all.
    """
    write_table(_offers(listings), f"{folder}/offers")
    offers = read_written(listings.sparkSession, f"{folder}/offers")
    hashed = FeatureHasher(inputCols=list(KINDS), outputCol="kinds", numFeatures=hashed_kinds).transform(offers)
    features = VectorAssembler(
        inputCols=[*AMOUNTS, "amenities", *[f"no_{c}" for c in AMOUNTS], "kinds"], outputCol="features").transform(hashed)
    priced = features.where(F.col("price") > 0).withColumn("log_price", F.log("price"))
    with_price = {r["fold"] for r in priced.select("fold").distinct().collect()}
    fit = LinearRegression(labelCol="log_price", regParam=0.02, elasticNetParam=0.0)
    models = []
    for fold in range(FOLDS):
        if with_price - {fold}:
            model = fit.fit(priced.where(F.col("fold") != fold))
            models.append((fold, float(model.intercept), [float(w) for w in model.coefficients]))
    weights = listings.sparkSession.createDataFrame(models, "fold bigint, intercept double, weights array<double>")
    terms = F.zip_with(vector_to_array("features"), "weights", lambda x, w: x * w)
    return (features.join(F.broadcast(weights), "fold", "left")
            .select("id", "price", F.exp(F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda a, x: a + x))
                    .alias("expected_price")))


def expected_listing_price_at(spark: SparkSession, root: str) -> DataFrame:
    return expected_listing_price(read_table(spark, root, "listings"), run_folder(spark, "expected_price"))
