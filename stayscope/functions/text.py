"""Review text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.config import MISSING_COMMENT_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing_comment(c, tokens=MISSING_COMMENT_TOKENS) -> Column:
    """NULL, empty text and the missing-value tokens become ``''``; all else is kept."""
    text = _col(c)
    return F.when(text.isNull() | (text == "") | text.isin(*tokens), F.lit("")).otherwise(text)


def normalize_spacing_case(c) -> Column:
    """Lower-case, collapse runs of space, tab, CR and LF to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"[ \t\r\n]+", " "))


def blank_to_null(c) -> Column:
    """Empty text becomes NULL, as a relational load of the warehouse stores it."""
    text = _col(c)
    return F.when(text == "", F.lit(None)).otherwise(text)


def letter_words(c) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+)"), 1), F.lower)


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Store empty text as NULL in every string column, keeping column order."""
    return df.select(*[
        blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
