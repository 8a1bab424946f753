"""Mix sources towards target weights by temperature, in shuffled blocks.

A source's weight is its share of all words raised to an exponent.  At 1 every source
keeps its natural share; towards 0 small sources gain and are repeated more
often.  The exponent is bisected until the mix reaches a target entropy or a
limit on repetition.  Each source then gets a budget of words, its weight times
the total, and spends it in rounds over its documents: documents are dealt into
blocks, every round visits the blocks in a new order, and the last round ends
where the budget does.

The plan has one row per source, round and block, at most ``blocks`` per source
and round, so a source with a third of all documents is spread like any other.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder

BLOCKS = 1024
STEPS = 24


def bisect_exponent(sources: DataFrame, total: float | None, max_repeats: float | None,
                    target_entropy: float | None) -> tuple[float, float]:
    """``exponent, total``: the exponent for ``sources`` (column ``words``) and the words of the whole mix.

    The smallest exponent that repeats no source more than ``max_repeats``
    times, or the largest whose weights reach ``target_entropy`` (0 to 1, as a
    share of the entropy of equal weights).  Without a ``total``, the mix is as
    long as it takes for every source to be used at least once.
    """
    everything, names = sources.agg(F.sum("words"), F.count(F.lit(1))).first()

    def mix(exponent: float) -> tuple[float, float, float]:
        share = F.col("words") / everything
        power, pull = F.pow(share, F.lit(exponent)), F.pow(share, F.lit(exponent - 1))
        z, logs, low, high = sources.agg(F.sum(power), F.sum(power * F.log(share)), F.min(pull), F.max(pull)).first()
        entropy = (log(z) - exponent * logs / z) / log(names) if names > 1 else 1.0
        length = total or everything * z / low
        return entropy, length * high / z / everything, length

    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        entropy, repeats, _ = mix(middle)
        if target_entropy is not None:
            low, high = (middle, high) if entropy >= target_entropy else (low, middle)
        else:
            low, high = (low, middle) if repeats <= max_repeats else (middle, high)
    exponent = low if target_entropy is not None else high
    return exponent, mix(exponent)[2]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float = 1.5, target_entropy: float | None = None, total_words: float | None = None,
                seed: int = 7, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with a struct ``mix``: one row for each time a document is used.

    ``mix`` holds the source's ``weight``, the ``round``, the ``block`` and
    ``place``, the point of the training run (0 to 1) where the document comes;
    reading in that order keeps the weights throughout.  Without
    ``total_words`` every document appears at least once.  A column ``mix``
    that ``docs`` has is replaced.  Documents without a source form one source of their
    own; an empty or null text counts as one word.
    """
    folder = run_folder(docs.sparkSession, "source-mix")
    docs = docs.drop("mix")
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    words = F.greatest(F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks))
    sizes = written(docs.select(source.alias("source"), bucket.alias("block"), words.alias("words"))
                    .groupBy("source", "block").agg(F.sum("words").alias("words")), folder, "blocks")
    sources = written(sizes.groupBy("source").agg(F.sum("words").alias("words")), folder, "sources")
    if sources.isEmpty():
        empty = F.struct(*[F.lit(None).cast(k).alias(n) for n, k in
                           (("weight", "double"), ("round", "int"), ("block", "long"), ("place", "double"))])
        return docs.withColumn("mix", empty)
    exponent, total = bisect_exponent(sources, total_words, max_repeats, target_entropy)

    power = F.pow("words", F.lit(exponent))
    z = sources.agg(F.sum(power)).first()[0]
    budgets = sources.select("source", F.col("words").alias("size"), (power / z).alias("weight"),
                             (power / z * total / F.col("words")).alias("rounds"))
    rounds = budgets.withColumn("round", F.explode(F.sequence(F.lit(1), F.ceil(F.col("rounds") - 1e-6).cast("int"))))
    shuffled = Window.partitionBy("source", "round").orderBy(F.xxhash64(F.lit(seed), "source", "round", "block"))
    before = F.sum("words").over(shuffled.rowsBetween(Window.unboundedPreceding, -1))
    plan = (rounds.join(sizes, "source")
            .withColumn("done", F.col("round") - 1 + F.coalesce(before, F.lit(0)) / F.col("size"))
            .where(F.col("done") < F.col("rounds") - 1e-6)
            .select("source", "block", F.struct("weight", "round", "block", (F.col("done") / F.col("rounds")).alias("place"))
                    .alias("mix")))
    plan = written(plan, folder, "plan").select(F.col("source").alias("_source"), F.col("block").alias("_block"), "mix")
    return docs.join(plan, (source == F.col("_source")) & (bucket == F.col("_block"))).select(
        *[docs[f"`{c}`"] for c in docs.columns], "mix")


def source_mix_at(spark, root: str) -> DataFrame:
    """Every use of every document in the mix, and when it comes."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "source", "mix.*")
