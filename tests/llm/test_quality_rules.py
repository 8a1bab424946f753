import math
import random
import re

from pyspark.sql import functions as F

from stayscope.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = {w: windows.count(w) for w in set(windows)}
    again = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


TEXTS = ["", None, " \n\t", "one", "a b c a b c", "a a a a", "x y\nx y\n\n \nz\nx y", "é ü# $$ <b>\x0bq r", "a b c d a b c e b c d",
         "to be or not " * 300, "a b"]


def test_numbers_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    for r in quality_rules.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(TEXTS[r.id]), TEXTS[r.id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (2, 300), (5, 1000), (30, 20000), (400, 1000), (0, 0)]
    table = spark.createDataFrame(cases, "k long, n long")
    got = {(r.k, r.n): r.p for r in table.withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()}
    for k, n in cases:
        log_choose = lambda j: math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
        exact = sum(math.exp(log_choose(j) + j * math.log(0.01) + (n - j) * math.log(0.99)) for j in range(k + 1))
        assert math.isclose(got[k, n], exact if k < n * 0.01 else 1.0, rel_tol=1e-6)


def labelled(rng, n):
    words = ["river", "stone", "market", "garden", "window", "letter", "morning", "house", "table", "winter"]
    for i in range(n):
        text = " ".join(rng.choice(words) + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(60))
        poor = i % 5 == 0
        yield i, text.replace(" ", "*** ") if poor else text, "en", int(not poor)


def test_cutoffs_drop_poor_and_keep_good_documents(spark):
    rows = list(labelled(random.Random(2), 3000))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(7, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.drop_poor(docs, labels).collect()}
    good = {r[0] for r in rows if r[3]}
    assert len(good - kept) <= 0.05 * len(good)
    assert not kept - good - {None}


def test_few_labels_reject_nothing_beyond_the_base(spark):
    rows = list(labelled(random.Random(3), 100))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    assert all(r.kept == (not r.base_failed) and not r.failed for r in quality_rules.judge(docs, labels).collect())
    assert quality_rules.judge(docs.limit(0), labels).collect() == []


def test_rows_that_share_an_id_are_dropped_each_for_itself(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, "en"), (1, "short", "en"), (None, good, "en"), (None, "short", None), (2, good, "en"), (2, good, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 id", "2 mark", "3 stratum")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.drop_poor(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect() if r.text == good) == ["1", "2", "2", "None"] and kept.count() == 4
    assert quality_rules.drop_poor(docs.limit(0), labels).collect() == []
