"""Rules that reject poor documents, with cutoffs that rarely reject a good one.

Each rule compares one number of a document with a cutoff.  Nobody sets the
cutoffs by hand: labelled documents decide them, per stratum (language by
default).  For each rule and each cutoff on its grid, the labelled good documents
that the cutoff would reject are counted, and an exact binomial test decides
whether the true share of good documents rejected is below the allowed risk.
Among the cutoffs that pass, the one that best separates poor from good wins.

Guarantee: with probability ``1 - error`` over the draw of labels, no rule in
any stratum rejects more than ``risk / number of rules`` of its good
documents, so all rules together reject at most ``risk``.  The error is divided
by the number of strata and rules (Bonferroni); along a grid the tests go from
the loosest cutoff to the strictest and stop at the first failure, which needs no
further correction.  A stratum with too few labels gets no cutoff and loses
nothing to the rules.

Everything is DataFrame expressions.  Texts are read once; only numbers are
joined with labels and cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder

SPACE = " \t\n\x0b\x0c\r"
#: Rule: how it is measured, and its grid of cutoffs, loosest last. A document above the cutoff is rejected.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0)),
    "exclamations_per_word": ("n_exclamations / n_words", (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0)),
    "repeated_line_share": ("n_dup_lines / n_lines", (0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)),
    "repeated_word_share": ("n_repeat_words / n_words", (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45)),
    "mean_word_length": ("word_chars / n_words", (8.0, 9.0, 10.0, 12.0, 14.0, 16.0, 20.0, 25.0)),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _mark(text_col: str, stratum_col: str) -> Column:
    """What tells documents of one id apart: a hash of all that a verdict depends on."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One row of numbers per document, with a hash ``mark`` of its text; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.  Windows are compared by a 64-bit hash; only
    texts with a repeated window sort theirs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), _mark(text_col, stratum_col).alias("mark"))
    rows = rows.select(
        "id", "stratum", "mark", F.expr(r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"))
    rows = rows.select(
        "id", "stratum", "mark", "n_symbols", "n_exclamations", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, "
               "greatest(size(words) - 2, 0))").alias("windows"))
    kept = ["id", "stratum", "mark", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines"]
    rows = rows.select(*kept, F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows) "
        "THEN array_sort(transform(windows, (w, i) -> struct(w AS w, i AS i))) END").alias("sorted"))
    again = F.expr("array_sort(transform(filter(sorted, (x, i) -> x.w = get(sorted, i + 1).w OR "
                   "(i > 0 AND x.w = get(sorted, i - 1).w)), x -> x.i))")
    covered = F.aggregate(
        again, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct((at + 3).alias("end"), (seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n")),
        lambda seen: seen["n"])
    return rows.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """Exact ``P(X <= hits)`` for ``X`` binomial with ``trials`` and ``share``; 1 where ``hits`` reaches the mean."""
    first = trials * F.log(F.lit(1.0 - share))
    odds = F.log(F.lit(share / (1.0 - share)))
    tail = F.aggregate(
        F.sequence(F.lit(0).cast("long"), hits), F.struct(first.alias("log"), F.lit(0.0).alias("sum")),
        lambda done, k: F.struct((done["log"] + odds + F.log(F.greatest(trials - k, F.lit(1e-9)) / (k + 1))).alias("log"),
                                 (done["sum"] + F.exp(done["log"])).alias("sum")),
        lambda done: done["sum"])
    return F.when(hits < trials * share, tail).otherwise(1.0)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality",
                   risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """``stratum`` and one column per rule: the chosen cutoff, or null where none is proven safe.

    ``labels`` has ``good_col`` 1 for good documents and 0 for poor ones; null
    labels are ignored, and a document labelled both ways counts as good.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(good_col).alias("good")).where("good is not null")
    scores = F.array(*[
        F.struct(F.lit(name).alias("rule"), sum(F.when(F.expr(value) > c, 1).otherwise(0) for c in grid).alias("above"))
        for name, (value, grid) in RULES.items()])
    counts = (measured.where("n_words > 0 and n_lines > 0").join(known, "id")
              .select("stratum", "good", F.explode(scores).alias("s"))
              .groupBy("stratum", "s.rule", "s.above")
              .agg(F.sum(F.when(F.col("good") == 1, 1).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("good") == 1, 0).otherwise(1)).alias("poor"))
              .groupBy("stratum", "rule")
              .agg(F.collect_list(F.struct("above", "good", "poor")).alias("bins"),
                   F.sum("good").alias("good"), F.sum("poor").alias("poor")))
    strata = measured.select("stratum").distinct().count()
    grids = F.create_map(*[x for name, (_, grid) in RULES.items() for x in (F.lit(name), F.array(*map(F.lit, grid)))])
    tested = counts.select(
        "stratum", "rule", "good", "poor", F.posexplode(grids[F.col("rule")]).alias("place", "cutoff"), "bins").select(
        "stratum", "rule", "good", "poor", "cutoff",
        *[F.expr(f"aggregate(filter(bins, b -> b.above > place), 0L, (n, b) -> n + b.{kind})").alias(f"lost_{kind}")
          for kind in ("good", "poor")])
    proven = tested.where(binomial_tail(F.col("lost_good"), F.col("good"), risk / len(RULES))
                          <= error / (max(1, strata) * len(RULES)))
    gain = F.coalesce(F.try_divide("lost_poor", "poor"), F.lit(0.0)) - F.col("lost_good") / F.col("good")
    best = proven.groupBy("stratum", "rule").agg(F.max(F.struct(gain, "cutoff"))["cutoff"].alias("cutoff"))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(name) for name in RULES])


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", **limits) -> DataFrame:
    """The numbers of every document with ``base_failed``, ``failed`` (the rules it breaks) and ``kept``.

    ``base_failed`` needs no labels: too few words, or most words inside
    repeated windows.  Null ids and repeated rows are judged like any other row.
    """
    folder = run_folder(docs.sparkSession, "quality-rules")
    measured = written(measure(docs, id_col, text_col, stratum_col), folder, "measured")
    cutoffs = written(choose_cutoffs(measured, labels, **limits), folder, "cutoffs")
    failed = F.filter(F.array(*[F.when(F.expr(f"n_words > 0 and n_lines > 0 and {value} > {name}"), name)
                                for name, (value, _) in RULES.items()]), lambda rule: rule.isNotNull())
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = measured.join(cutoffs, "stratum", "left").select(*measured.columns, base.alias("base_failed"),
                                                               failed.alias("failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)).withColumnRenamed("id", id_col)


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang", **limits) -> DataFrame:
    """``docs`` without the documents that the rules reject, also among rows that share an id or have none."""
    rejected = (judge(docs, labels, id_col, text_col, stratum_col, **limits).where("not kept")
                .select(F.col(id_col).alias("id"), "mark").distinct().alias("rejected"))
    same = (F.col(f"docs.{id_col}").eqNullSafe(F.col("rejected.id"))
            & (_mark(f"docs.{text_col}", f"docs.{stratum_col}") == F.col("rejected.mark")))
    return docs.alias("docs").join(rejected, same, "left_anti").select(*docs.columns)


def quality_rules_at(spark, root: str) -> DataFrame:
    """Numbers and verdict of every document, with cutoffs learned from the labelled ones."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.array_join("failed", ",").alias("failed_rules"))
