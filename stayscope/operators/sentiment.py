"""Lexicon sentiment scoring of review comments, row by row.

``word_values`` explains a comment: every word of the lexicon in it, with its
valence and the value it has in its context.  A word in capitals counts more,
boosters, dampeners and negations up to three words before it change it, an
idiom replaces it, and the side of the first "but" it stands on weakens or
strengthens it.  ``rule_based_scores`` adds these values up, adds emphasis for
``!`` and ``?`` and normalises; ``lexicon_polarity`` adds the plain valences.

Both the lexicon and the modifying phrases are tables.  They reach the tasks as
dictionaries, after a check of their size.  The rules look at neighbouring
words, so they run in Arrow-batched pandas UDFs; scoring shuffles nothing and
never changes the number of rows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.config import NEGATIVE_AT, POSITIVE_AT

# Normalisation constant of the compound score: s / sqrt(s^2 + ALPHA).
ALPHA = 15.0
# What a word in capitals gains.
CAPITALS_STEP = 0.733
# Weights of a booster or dampener one, two and three words before the scored word.
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
# Weights of words before and after the first "but".
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
# Emphasis per exclamation mark, up to four; per question mark if two or three; for more.
EXCLAMATION_STEP = 0.292
EXCLAMATION_CAP = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96

EVIDENCE_TYPE = "array<struct<position:int,word:string,valence:double,value:double>>"

# A word: what lies between white space, from its first to its last letter or digit.
WORD = regex.compile(r"[\p{L}\p{Nd}](?:\P{White_Space}*[\p{L}\p{Nd}])?")
# The same with ASCII white space only, as the plain polarity splits.
PLAIN_WORD = regex.compile(r"[\p{L}\p{Nd}](?:[^ \t\n\x0b\f\r]*[\p{L}\p{Nd}])?")
CAPITAL = regex.compile(r"\p{Lu}")
SMALL = regex.compile(r"\p{Ll}")


@dataclass(frozen=True)
class Rules:
    """Word valences, and the phrases that change them.

    ``shifts`` holds boosters, dampeners and negations by their last word,
    ``idioms`` holds idioms by their first word; longer phrases come first.
    """

    valences: dict
    shifts: dict = field(default_factory=dict)
    idioms: dict = field(default_factory=dict)


def _small_rows(table: DataFrame, max_entries: int) -> list:
    rows = table.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"word list holds more than {max_entries} entries")
    return rows


def load_rules(lexicon: DataFrame, modifiers: DataFrame | None = None, max_entries: int = 1_000_000) -> Rules:
    """Read a ``(token, valence)`` and a ``(phrase, kind, weight)`` table into dictionaries.

    Raises ValueError if either has more than ``max_entries`` rows.  Of a
    repeated token the largest valence holds, of a repeated phrase the last row
    by kind and weight, so row order never matters.  Without ``modifiers`` only
    capitals and "but" change a valence.
    """
    tokens = _small_rows(lexicon.dropna(subset=["token", "valence"]).groupBy("token")
                         .agg(F.max("valence").alias("valence")), max_entries)
    rules = Rules({r["token"]: float(r["valence"]) for r in tokens})
    if modifiers is None:
        return rules
    phrases = _small_rows(modifiers.dropna(subset=["phrase", "kind", "weight"]).groupBy("phrase")
                          .agg(F.max(F.struct("kind", "weight")).alias("m")), max_entries)
    for words, kind, weight in sorted(((r["phrase"].split(), *r["m"]) for r in phrases),
                                      key=lambda p: (-len(p[0]), p[0])):
        if words and kind == "idiom":
            rules.idioms.setdefault(words[0], []).append((words, weight))
        elif words:
            rules.shifts.setdefault(words[-1], []).append((words, kind, weight))
    return rules


def label(compound: Column, positive_at: float = POSITIVE_AT, negative_at: float = NEGATIVE_AT) -> Column:
    """``positive`` at or above 0.05, ``negative`` at or below -0.05, else ``neutral``."""
    return (F.when(compound >= positive_at, F.lit("positive"))
            .when(compound <= negative_at, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def normalise(score_sum: Column) -> Column:
    """``s / sqrt(s^2 + 15)``, rounded to four places (halves away from zero)."""
    return F.round(score_sum / F.sqrt(score_sum * score_sum + F.lit(ALPHA)), 4)


def _away_from_zero(value: float, step: float) -> float:
    return value - step if value < 0 else value + step


def _shift_ending_at(low: list, end: int, rules: Rules):
    """Kind and weight of the longest booster, dampener or negation whose last word is ``low[end]``."""
    for words, kind, weight in rules.shifts.get(low[end], ()):
        start = end - len(words) + 1
        if start >= 0 and low[start:end + 1] == words:
            return kind, weight
    return None


def _idioms(low: list, rules: Rules) -> dict:
    """The weight of the idiom that covers each word: the longest one, then the earliest."""
    found = [(-len(words), start, weight) for start, first in enumerate(low)
             for words, weight in rules.idioms.get(first, ()) if low[start:start + len(words)] == words]
    covered = {}
    for minus_length, start, weight in sorted(found):
        for i in range(start, start - minus_length):
            covered.setdefault(i, weight)
    return covered


def word_values(text: str | None, rules: Rules) -> list:
    """``(position, word, valence, value)`` of every lexicon word in ``text``; positions count from 1."""
    words = WORD.findall(text or "")
    low = [w.lower() for w in words]
    scored = [i for i, w in enumerate(low) if w in rules.valences]
    if not scored:
        return []
    capitals = [bool(CAPITAL.search(w)) and not SMALL.search(w) for w in words]
    mixed = not all(capitals)
    but = low.index("but") if "but" in low else None
    idioms = _idioms(low, rules) if rules.idioms else {}
    out = []
    for i in scored:
        valence = value = rules.valences[low[i]]
        if capitals[i] and mixed:
            value = _away_from_zero(value, CAPITALS_STEP)
        for end, nearness in zip(range(i - 1, -1, -1), DISTANCE_WEIGHTS):
            shift = _shift_ending_at(low, end, rules)
            if shift and shift[0] == "negation":
                value *= shift[1]
            elif shift:
                value = _away_from_zero(value, shift[1] * nearness)
        value = idioms.get(i, value)
        if but is not None and i != but:
            value *= BEFORE_BUT if i < but else AFTER_BUT
        out.append((i + 1, low[i], valence, value))
    return out


def _ship_with_udfs() -> None:
    """Pickle this module's helpers by value, so Python workers need not import the package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sentiment_evidence(df: DataFrame, rules: Rules, text_col: str = "comments") -> DataFrame:
    """One row per row of ``df`` and lexicon word in its text: ``position, word, valence, value`` added."""

    @F.pandas_udf(EVIDENCE_TYPE)
    def evidence(texts: pd.Series) -> pd.Series:
        names = ("position", "word", "valence", "value")
        return texts.map(lambda t: [dict(zip(names, w)) for w in word_values(t, rules)])

    _ship_with_udfs()
    return df.withColumn("_word", F.explode(evidence(F.col(text_col)))).select(*df.columns, "_word.*")


def rule_based_scores(df: DataFrame, rules: Rules, text_col: str = "comments") -> DataFrame:
    """Adds ``compound`` and ``sentiments``: the sum of all word values, emphasised and normalised."""

    @F.pandas_udf("double")
    def value_sum(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(sum(w[3] for w in word_values(t, rules)))).astype("float64")

    _ship_with_udfs()
    text = F.coalesce(F.col(text_col), F.lit(""))
    exclamations, questions = (F.length(text) - F.length(F.translate(text, mark, "")) for mark in "!?")
    emphasis = (F.least(exclamations, F.lit(EXCLAMATION_CAP)) * EXCLAMATION_STEP
                + F.when(questions > 3, QUESTION_MANY).when(questions > 1, questions * QUESTION_STEP).otherwise(0.0))
    total = F.col("_sum") + F.signum("_sum") * emphasis
    return (df.withColumn("_sum", F.round(value_sum(F.col(text_col)), 6))
            .withColumn("compound", normalise(total)).drop("_sum")
            .withColumn("sentiments", label(F.col("compound"))))


def lexicon_polarity(df: DataFrame, rules: Rules, text_col: str = "comments") -> DataFrame:
    """Adds ``score_sum``, ``compound`` and ``sentiments``: plain valences without any rules."""

    @F.pandas_udf("double")
    def valence_sum(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(sum(rules.valences.get(w.lower(), 0.0)
                                             for w in PLAIN_WORD.findall(t or "")))).astype("float64")

    _ship_with_udfs()
    return (df.withColumn("score_sum", valence_sum(F.col(text_col)))
            .withColumn("compound", normalise(F.col("score_sum")))
            .withColumn("sentiments", label(F.col("compound"))))
