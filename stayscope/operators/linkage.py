"""Probability that two records describe one thing, with weights learnt from the records themselves.

Each comparison of a pair says 1 (agrees), 0 (differs) or NULL (nothing to compare).  How
much an agreement counts follows from how often it occurs between random pairs and
between true ones (Fellegi and Sunter).  Random pairs show the first directly.  The
second is estimated by rounds of expectation and maximisation over the candidate pairs:
the probabilities under the current weights say how often likely pairs agree, which
gives the next weights.  Nobody has to label a pair.
"""

from __future__ import annotations

from math import log
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Taken to be known before the data say more: true pairs agree this often, as if seen in so many pairs.
AGREEMENT, SEEN = 0.95, 10


def random_pairs(records: DataFrame, key: str, count: int) -> DataFrame:
    """About ``count`` random pairs of the ``count`` records, as structs ``a`` and ``b``."""
    whole = F.struct(*records.columns)
    places = [F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(max(1, count))).alias("_place") for seed in (1, 2)]
    left, right = records.select(whole.alias("a"), places[0]), records.select(whole.alias("b"), places[1])
    return left.join(right, "_place").where(F.col(f"a.{key}") != F.col(f"b.{key}")).drop("_place")


def match_probability(candidates: DataFrame, strangers: DataFrame, comparisons: Sequence[str], records: int,
                      rounds: int = 8) -> Column:
    """The probability that a row of ``candidates`` is a true pair, as a column over its ``comparisons``.

    ``strangers`` are random pairs with the same comparisons.  ``candidates`` is read once
    per round, so it should be a stored table.
    """
    pairs = max(1.0, records * (records - 1) / 2)
    seen = strangers.agg(*[f(c).alias(f"{n}_{c}") for c in comparisons for n, f in (("sum", F.sum), ("count", F.count))]).first()
    chance = {c: ((seen[f"sum_{c}"] or 0) + 0.5) / (seen[f"count_{c}"] + 1) for c in comparisons}
    true, expected = dict.fromkeys(comparisons, AGREEMENT), 0.01 * records + 1

    def probability() -> Column:
        share = min(0.5, expected / pairs)
        evidence = F.lit(log(share / (1 - share)))
        for c in comparisons:
            agrees, differs = log(true[c] / chance[c]), log((1 - true[c]) / (1 - chance[c]))
            evidence = evidence + F.when(F.col(c) == 1, agrees).when(F.col(c) == 0, differs).otherwise(0.0)
        return 1 / (1 + F.exp(-evidence))

    for _ in range(rounds):
        likely = candidates.withColumn("_p", probability())
        found = likely.agg(F.sum("_p").alias("all"), *[
            f.alias(f"{n}_{c}") for c in comparisons for n, f in (
                ("agree", F.sum(F.col("_p") * F.col(c))), ("known", F.sum(F.when(F.col(c).isNotNull(), F.col("_p")))))]).first()
        expected = (found["all"] or 0.0) + 1
        true = {c: ((found[f"agree_{c}"] or 0.0) + AGREEMENT * SEEN) / ((found[f"known_{c}"] or 0.0) + SEEN) for c in comparisons}
        true = {c: min(max(t, 0.01), 0.999) for c, t in true.items()}
    return probability()
