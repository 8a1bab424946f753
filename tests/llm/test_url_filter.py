from stayscope.llm import url_filter


def test_terms_need_boundaries():
    words = url_filter.vocabulary(("porn",), ("free", "bet"))
    assert terms(words, "http://a.com/PORN/free-bet") == ({"porn"}, {"free", "bet"})
    assert terms(words, "http://a.com/popcorn/freedom/alphabet/pornx") == (set(), set())
    assert terms(url_filter.vocabulary((), ()), "free") == (set(), set())


def terms(words, url):
    return url_filter.terms_in(words, url)


CASES = [
    ("http://WWW.Example.org/es/1?x=/en/", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://notexample.org", "notexample.org", "", None, "allow"),
    ("https://a.com/de/x#://b", "a.com", "/de/x", "com/de/", "block"),
    ("http://free-bets.net/", "free-bets.net", "/", None, "block"),
    ("http://free.net/", "free.net", "/", None, "allow"),
    ("http://casino.net?q", "casino.net", "", None, "block"),
    ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
    ("no scheme/casino", "", "", None, "block"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("x\ny://É.net:80/Ä\n?", "É.net:80", "/Ä\n", None, "allow"),
]


def test_rules_and_words_decide(spark):
    pages = spark.createDataFrame([(i, c[0], "v") for i, c in enumerate(CASES)], "page_id long, url string, verdict string")
    for r in url_filter.filter_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][1:], CASES[r.page_id][0]
    assert url_filter.filter_urls(pages.limit(0)).collect() == []
