"""Quality and toxicity of documents, from their text and from the site they come from.

Two logistic regressions judge a document alone: quality by its shape (symbols,
repetition, capitals), toxicity by its words and their first letters, which the
forms of an inflected word share.  Only words that mostly stand in toxic documents
take part.  Both are fitted on at most ``sample_rows`` labelled documents.

A site's record says something too, but most sites have few labels.  The
labelled share of good (or toxic) documents of each site is therefore shrunk
towards the share of all documents, and that of each section (a site's part in
one language) towards its site's.  How strongly is estimated from the labels:
the less sites differ, the more a small site is pulled to the whole.  The
section's odds, relative to the odds overall, then move the document's own.

Labels are grouped and summed first, so a site with a third of all documents is one
row like any other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder

SAMPLE_ROWS = 20_000
FEATURES = 1 << 20
#: A word also counts by its first letters, this many.
STEMS = (4, 5)
#: Documents of average toxicity that every word is taken to have stood in, beside those seen.
PRIOR_DOCS = 5
#: Shape of a text: each number is a share of its words or characters.
SHAPE = (
    "regexp_count(body, '[#*$%&|<>]') / n",
    "regexp_count(body, '!') / n",
    "regexp_count(body, '[A-Z]') / greatest(length(body), 1)",
    "size(kinds) / n",
    "least(length(body) / n, 30) / 10",
    "least(ln(n), 10) / 10",
)


def _features(docs: DataFrame, id_col: str, text_col: str, site_col: str, section_col: str) -> DataFrame:
    """``id, site, section, shape, words`` of every document; nulls count as empty."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text(site_col).alias("site"), text(section_col).alias("section"),
                       text(text_col).alias("body"))
    rows = rows.withColumn("words", F.split(F.lower("body"), r"[\x00-\x60\x7B-\x7F]+")).withColumn("n", F.size("words"))
    rows = rows.withColumn("kinds", F.array_distinct("words"))
    stems = [F.transform("kinds", lambda word, n=n: F.substring(word, 1, n)) for n in STEMS]
    return rows.select("id", "site", "section", F.concat("kinds", *stems).alias("words"),
                       array_to_vector(F.array(*[F.expr(f"double({e})") for e in SHAPE])).alias("shape"))


def _fit(rows: DataFrame, label: str, features: str, folder: str, **penalty) -> LogisticRegressionModel | None:
    """A model of ``label``, or None where the sample has one class only.

    It is stored and loaded again: a model fresh from fitting keeps its training data's
    session, which cannot always be sent to tasks.
    """
    rows = rows.where(F.col(label).isNotNull())
    if rows.select(label).distinct().count() < 2:
        return None
    model = LogisticRegression(featuresCol=features, labelCol=label, maxIter=60,
                               rawPredictionCol=f"{label}_raw", probabilityCol=f"{label}_own",
                               predictionCol=f"{label}_guess", **penalty).fit(rows)
    model.save(f"{folder}/{label}-model")
    return LogisticRegressionModel.load(f"{folder}/{label}-model")


def telling_terms(sample: DataFrame, label: str) -> list[int]:
    """Positions in ``terms`` whose share of ``label``, shrunk towards that of all documents, is over one half."""
    found = {row[label]: row for row in sample.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("terms")).alias("docs")).collect()}
    if len(found) < 2:
        return []
    hits, others = found[1.0]["docs"].toArray(), found[0.0]["docs"].toArray()
    overall = found[1.0]["n"] / (found[1.0]["n"] + found[0.0]["n"])
    return ((hits + PRIOR_DOCS * overall) / (hits + others + PRIOR_DOCS) > max(0.5, overall)).nonzero()[0].tolist()


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def shrunken_shares(labelled: DataFrame, label: str) -> tuple[float, DataFrame]:
    """Share of ``label`` overall, and ``site, section, share`` shrunk towards it level by level."""
    sections = labelled.where(F.col(label).isNotNull()).groupBy("site", "section").agg(
        F.sum(label).alias("hits"), F.count(F.lit(1)).alias("n"))
    sites = sections.groupBy("site").agg(F.sum("hits").alias("site_hits"), F.sum("n").alias("site_n"))
    hits, n = sites.agg(F.sum("site_hits"), F.sum("site_n")).first()
    overall = ((hits or 0) + 0.5) / ((n or 0) + 1)

    def strength(groups: DataFrame, hits: str, n: str, mean: Column) -> float:
        """Prior observations that explain how far the groups' shares lie from ``mean`` (method of moments)."""
        spread, noise, total, squares, count = groups.agg(
            F.sum(F.col(n) * F.pow(F.col(hits) / F.col(n) - mean, 2)), F.avg(mean * (1 - mean)), F.sum(n),
            F.sum(F.pow(n, F.lit(2))), F.count(F.lit(1))).first()
        if not total or count < 2:
            return 100.0
        between = (spread - (count - 1) * noise) / (total - squares / total)
        return min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6

    site_weight = strength(sites, "site_hits", "site_n", F.lit(overall))
    section_weight = strength(sections.join(sites, "site"), "hits", "n", F.col("site_hits") / F.col("site_n"))
    site = (F.col("site_hits") + site_weight * overall) / (F.col("site_n") + site_weight)
    share = (F.col("hits") + section_weight * F.col("site_share")) / (F.col("n") + section_weight)
    return overall, (sections.join(sites.withColumn("site_share", site), "site")
                     .select("site", "section", share.alias("share")))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    site_col: str = "source", section_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: its id, the probabilities ``quality`` and ``toxic``, and ``kept``.

    ``labels`` has ``quality`` and ``toxic`` (1, 0 or null) per id; repeated
    labels count once, by their largest values.  Without labels of both
    classes, or words that tell toxic texts apart, a probability is the labelled share.  ``kept`` asks for a quality
    above one half and a toxicity below it.
    """
    folder = run_folder(docs.sparkSession, "site-quality")
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max("quality").cast("double").alias("quality"), F.max("toxic").cast("double").alias("toxic"))
    rows = _features(docs, id_col, text_col, site_col, section_col)
    hashed = HashingTF(inputCol="words", outputCol="terms", numFeatures=FEATURES, binary=True)
    labelled = written(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                                   F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"))
                       .join(known, "id"), folder, "labelled")
    chosen = labelled.select("id", "quality", "toxic").orderBy(F.xxhash64("id")).limit(sample_rows)
    some = docs.join(F.broadcast(chosen.select(F.col("id").alias(id_col))), id_col, "left_semi")
    some = _features(some, id_col, text_col, site_col, section_col).join(chosen, "id")
    sample = written(hashed.transform(some).drop("words"), folder, "sample")
    models = {"quality": _fit(sample, "quality", "shape", folder, regParam=1e-4), "toxic": None}
    scored = hashed.transform(rows)
    telling = telling_terms(sample, "toxic")
    if telling:
        slicer = VectorSlicer(inputCol="terms", outputCol="telling", indices=telling)
        models["toxic"] = _fit(slicer.transform(sample), "toxic", "telling", folder, regParam=1e-5,
                               standardization=False)
        scored = slicer.transform(scored)
    for label, model in models.items():
        overall, shares = shrunken_shares(labelled, label)
        shares = written(shares.select("site", "section", (_odds(F.col("share")) - _odds(F.lit(overall))).alias(f"{label}_site")),
                         folder, f"{label}-sites")
        own = F.lit(overall)
        if model is not None:
            scored = model.transform(scored)
            own = vector_to_array(F.col(f"{label}_own"))[1]
        scored = scored.withColumn(f"{label}_text", F.least(F.greatest(own, F.lit(1e-9)), F.lit(1 - 1e-9)))
        scored = scored.drop(f"{label}_own", f"{label}_raw", f"{label}_guess")
        scored = scored.join(shares, ["site", "section"], "left")
    chance = {label: 1 / (1 + F.exp(-_odds(F.col(f"{label}_text")) - F.coalesce(f"{label}_site", F.lit(0.0))))
              for label in models}
    return scored.select(F.col("id").alias(id_col), *[chance[label].alias(label) for label in models]).withColumn(
        "kept", (F.col("quality") > 0.5) & (F.col("toxic") < 0.5))


def site_quality_at(spark, root: str) -> DataFrame:
    """Quality, toxicity and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
