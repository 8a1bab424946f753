"""CSV sources and sinks that keep free text intact.

Reviews hold quoted newlines, doubled quotes, bare carriage returns, tabs,
backslashes and outer spaces.  The reader therefore parses each file as
multi-line CSV with ``"`` as quote and escape, reads every column as text,
and only then selects and casts columns by name - a declared schema would
bind by position and break on files whose columns come in another order.
The writer turns off Spark's default trimming of outer spaces and ends
records with a line feed; reading such a file back with ``line_sep="\n"``
keeps every character of the text, carriage returns included.  (When the
line ends are detected instead, the CSV parser turns a CRLF inside a quoted
field into a line feed, so raw CRLF files lose that one distinction.)
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.config import MISSING_COMMENT_TOKENS

_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}
#: Stands for an empty quoted field while a file is parsed.
_EMPTY = "\x00empty\x00"
_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_sep: str | None = None,
             missing: Iterable[str] = MISSING_COMMENT_TOKENS, strict: bool = True,
             keep_empty: bool = False) -> DataFrame:
    """Read a CSV file with a header; columns matched by name and cast to ``schema``.

    Fields equal to a missing-value token become NULL before casting.  With
    ``strict`` a value that does not cast raises; otherwise it becomes NULL.
    ``line_sep="\\n"`` makes only a line feed end a record, so a bare carriage
    return stays inside the text.  With ``keep_empty`` a quoted empty field is empty
    text, and only an unquoted one is NULL, as ``write_csv`` writes them.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if keep_empty:
        reader = reader.option("emptyValue", _EMPTY)
    raw = reader.csv(path)
    if keep_empty:
        raw = raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    tokens = list(missing)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`") if field.name in raw.columns else F.lit(None).cast("string")
        c = F.when(c.isin(*tokens), F.lit(None)).otherwise(c) if tokens else c
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append((F.to_date(c, "yyyy-MM-dd") if strict else F.try_to_date(c, "yyyy-MM-dd")).alias(field.name))
        else:
            cols.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
    return raw.select(*cols)


def read_city_csvs(spark: SparkSession, paths: Iterable[str], schema: T.StructType, **options) -> DataFrame:
    """Read one CSV per city and stack them by column name."""
    frames = [read_csv(spark, p, schema, **options) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV export at ``path``: header, no row index, text kept as it is.

    The export is a folder of part files written in parallel; funnelling it
    into one file would push every row through one task.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("lineSep", "\n").csv(path)
