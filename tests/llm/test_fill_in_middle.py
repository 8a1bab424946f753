import hashlib

from pyspark.sql import functions as F

from stayscope.llm.fill_in_middle import fill_in_middle, restored


def slow(doc_id, text):
    """The same by Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_matches_cuts_of_python_strings(spark):
    kinds = ["plain words only\n", "é", "日本語のテキスト", "a😀b", "", None, "with <S> inside", "<P", "$1 \\ <M", "\r\n\t ",
             "mixed é日😀 " * 30, "x"]
    rows = [(i, kinds[i % len(kinds)]) for i in range(300)] + [(7, "again"), (7, "again"), (None, "no id é")]
    rows += [(1000, "long é日😀 text " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'y' output", "2 form", "3 id")
    got = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((slow(*r) for r in rows), key=key)
    assert sorted((r.doc_id or -1, r.back) for r in got) == sorted((i or -1, t or "") for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).collect() == []


def test_shares_of_forms_are_parameters(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, percent=100, suffix_first_percent=100).collect()} == {"spm"}
