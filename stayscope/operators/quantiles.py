"""Exact quantiles of large columns without gathering them in one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer.
``exact_quantiles`` instead closes in on each wanted rank: every pass splits
the interval that holds the rank at approximate quantiles of the values in it
(``percentile_approx``) and counts the values up to each split, which leaves
about one part in ``SPLITS`` of them.  Once at most ``fetch_limit`` different
values can remain, they are fetched with their counts, so what reaches the
driver does not grow with the data.  All counts are exact, so an inexact
split costs at most a further pass, never a wrong answer.  Several columns
are handled in the same passes.

Quantiles follow the linear rule: the value at 1-based position
``1 + (n - 1) p`` of the sorted values, interpolating between neighbours.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = 64


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], fetch_limit: int = 10_000) -> list:
    """Exact quantiles of one column (NULL and NaN ignored)."""
    return exact_quantiles_of(df, [col], probs, fetch_limit)[col]


def exact_quantiles_of(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                       fetch_limit: int = 10_000) -> dict:
    """Exact quantiles of several columns, ``{col: [value per prob]}``; NULL for a column without values."""
    data = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"v{i}") for i, c in enumerate(cols)])
    sizes = data.agg(*[e for i in range(len(cols)) for e in (
        F.count(f"v{i}").alias(f"n{i}"), F.min(f"v{i}").alias(f"a{i}"), F.max(f"v{i}").alias(f"b{i}"))]).first()
    found, searches = {}, {}
    for i in range(len(cols)):
        n, least, most = sizes[f"n{i}"], sizes[f"a{i}"], sizes[f"b{i}"]
        for p in probs if n else ():
            for rank in {math.floor(1 + (n - 1) * p), math.ceil(1 + (n - 1) * p)}:
                if rank in (1, n):
                    found[i, rank] = least if rank == 1 else most
                else:  # the rank's value lies in [low, high]; below: values under low; inside: values in it
                    searches[i, rank] = (least, most, 0, n)
    while searches:
        small = {key: s for key, s in searches.items() if s[3] <= fetch_limit}
        if small:
            found |= _fetch(data, small)
        searches = _narrow(data, {key: s for key, s in searches.items() if key not in small})
        found |= {key: s[0] for key, s in searches.items() if s[0] == s[1]}
        searches = {key: s for key, s in searches.items() if key not in found}
    return {c: [_at(found, i, 1 + (sizes[f"n{i}"] - 1) * p) if sizes[f"n{i}"] else None for p in probs]
            for i, c in enumerate(cols)}


def _at(found: dict, i: int, position: float) -> float:
    low, high = found[i, math.floor(position)], found[i, math.ceil(position)]
    return low + (position - math.floor(position)) * (high - low) if high != low else low


def _inside(i: int, search):
    return F.col(f"v{i}").between(F.lit(search[0]), F.lit(search[1]))


def _narrow(data: DataFrame, searches: dict) -> dict:
    """Each search's interval cut down to the part between two splits that holds its rank."""
    if not searches:
        return {}
    keys = list(searches)
    steps = [k / SPLITS for k in range(1, SPLITS)]
    splits = data.agg(*[F.percentile_approx(F.when(_inside(i, searches[i, rank]), F.col(f"v{i}")), steps)
                        .alias(f"s{k}") for k, (i, rank) in enumerate(keys)]).first()
    points = [sorted({*splits[k], searches[key][1]}) for k, key in enumerate(keys)]
    counts = data.agg(*[F.struct(*[
        F.struct(F.count_if(F.col(f"v{i}") < F.lit(x)), F.count_if(F.col(f"v{i}") <= F.lit(x))) for x in points[k]])
        .alias(f"c{k}") for k, (i, _) in enumerate(keys)]).first()
    narrowed = {}
    for k, (i, rank) in enumerate(keys):
        low, _, below, _ = searches[i, rank]
        for x, (under, upto) in zip(points[k], counts[k]):
            if under < rank <= upto:  # the split is the value itself
                narrowed[i, rank] = (x, x, under, upto - under)
                break
            if rank <= under:  # between the last split and this one
                narrowed[i, rank] = (low, math.nextafter(x, -math.inf), below, under - below)
                break
            low, below = math.nextafter(x, math.inf), upto
    return narrowed


def _fetch(data: DataFrame, searches: dict) -> dict:
    """The values at the searches' ranks, from the different values inside their intervals."""
    keys = list(searches)
    tagged = F.array(*[F.when(_inside(i, searches[i, rank]), F.struct(F.lit(k).alias("k"), F.col(f"v{i}").alias("v")))
                       for k, (i, rank) in enumerate(keys)])
    rows = (data.select(F.explode(F.array_compact(tagged)).alias("s")).groupBy("s.k", "s.v")
            .agg(F.count(F.lit(1)).alias("c")).collect())
    seen, found = {k: searches[key][2] for k, key in enumerate(keys)}, {}
    for k, value, count in sorted(rows):
        seen[k] += count
        if keys[k] not in found and seen[k] >= keys[k][1]:
            found[keys[k]] = value
    return found
