import re

import pytest

from stayscope.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for name, body in items:
        own = words_of(body)
        size = min(window, len(own))
        wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(str(n) for n in found if n is not None)


ITEMS = [(1, "One two, three four FIVE six seven eight nine ten eleven twelve"), (2, "short item"), (10, "short item"),
         (3, ""), (4, None), (None, "nameless passage"), (5, "é1 Ünder_score")]
TEXTS = ["before one two three four five six seven eight nine ten after", "two three four five six seven eight nine ten",
         "two; three (four) five\nsix seven eight nine ten eleven Twelve!", "a SHORT\x0bitem. short item", None, "", "short",
         "item", "the nameless--passage", "é1 ÜNDER score é1 Ünder score", "short " * 3000 + "item"]


@pytest.mark.parametrize("block_bytes", [1 << 24, 40])
def test_finds_what_a_plain_search_finds(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    for r in decontaminate.find_leaks(docs, bench, block_bytes=block_bytes).collect():
        assert (r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) == brute_force(TEXTS[r.doc_id], ITEMS), r.doc_id


def test_drops_documents_or_cuts_passages(spark):
    docs = spark.createDataFrame([(0, "Éa short item, b"), (1, "clean"), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, bench).collect()} == {1, 2}
    assert {tuple(r) for r in decontaminate.cut_leaks(docs, bench).collect()} == {
        (0, "Éa , b"), (1, "clean"), (2, None)}
    assert decontaminate.drop_leaked(docs, bench.limit(0)).count() == 3
    assert decontaminate.find_leaks(docs.limit(0), bench).collect() == []
