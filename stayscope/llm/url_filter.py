"""Accept or reject page addresses by explicit rules, else by the words in them.

A rule names a host and the start of a path; it covers the host's subdomains,
and the longest rule that fits decides.  Addresses without a rule are searched
for a vocabulary in one pass (Aho-Corasick).  A term counts only as a word of its
own: no letter or digit may touch it.  One strict term rejects an address, and so
do ``soft_limit`` different soft terms, which are harmless alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address alone.
STRICT_TERMS = ("casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "spam", "spamfarm", "viagra",
                "warez", "xxx")
#: Terms that reject an address when several of them meet.
SOFT_TERMS = ("adult", "bet", "bets", "bonus", "cheap", "crack", "dating", "download", "free", "jackpot", "loan",
              "nude", "pills", "poker", "replica", "sex", "slots", "torrent", "win", "xx")
SOFT_LIMIT = 2
#: (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(strict: tuple[str, ...], soft: tuple[str, ...]):
    """Aho-Corasick automaton whose values are ``(is strict, term)``."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (False, term))
    for term in strict:
        automaton.add_word(term, (True, term))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def terms_in(automaton, url: str) -> tuple[set[str], set[str]]:
    """The different strict and soft terms that stand as words of their own in ``url``."""
    found: tuple[set[str], set[str]] = (set(), set())
    if len(automaton):
        url = url.lower()
        for last, (strict, term) in automaton.iter(url):
            first = last - len(term) + 1
            if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
                found[not strict].add(term)
    return found


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES,
                strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
                soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the deciding ``rule`` or null, ``verdict`` and the ``terms`` found.

    A null address, or one without ``://``, has an empty host and path, fits no
    rule, and is judged by its words.  Repeated rows stay repeated.
    """
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
                   F.struct(F.lit(f"{host}{path}").alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "url").withColumn(
        "fit", F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>")))
    rows = rows.select("id", "host", "path", "fit.rule", "fit.verdict", "url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = vocabulary(strict, soft)
        for batch in batches:
            verdicts, terms = [], []
            for verdict, url in zip(batch.column("verdict").to_pylist(), batch.column("url").to_pylist()):
                hard, mild = terms_in(automaton, url or "")
                verdicts.append(verdict or ("block" if hard or len(mild) >= soft_limit else "allow"))
                terms.append(sorted(hard | mild))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(verdicts, pa.string()), pa.array(terms, pa.list_(pa.string()))],
                ["id", "host", "path", "rule", "verdict", "terms"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string, "
                                "terms array<string>").withColumnRenamed("id", id_col)


def url_verdicts_at(spark, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"))
