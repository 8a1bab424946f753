import base64
import gzip
import hashlib
import random
from collections import Counter

from stayscope.llm import warc


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert list(warc.LoserTree([iter(r) for r in runs], lambda x: x)) == sorted(x for r in runs for x in r)


PAGES = [(1, "http://b.com/x", "same"), (2, "http://a.com/", "same"), (3, "http://a.com/\r\nWARC-Type: x", "é" * 3000),
         (4, None, None), (5, "http://[bad", ""), (6, "http://a.com/?q=1", "only"), (6, "http://a.com/?q=1", "only"),
         (None, "http://c.com", "same")]


def test_round_trip_and_global_order(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 body", "2 page")
    rows = warc.archive_pages(pages.repartition(3)).collect()
    assert Counter(r.page_id for r in rows) == Counter(p[0] for p in PAGES)
    keys = [(r.url_key, r.captured_at, str(r.page_id or "")) for r in rows]
    assert keys == sorted(keys)
    texts = {p[0]: (p[2] or "").encode() for p in PAGES}
    expected = {1: 2, 4: 5, None: 2}
    for r in rows:
        assert r.payload_bytes == len(texts[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(texts[r.page_id]).digest()).decode()
        assert r.refers_to == expected.get(r.page_id)
        assert r.record_type == ("revisit" if r.page_id in expected else "response")
    assert warc.archive_pages(pages.limit(0)).collect() == []


def test_small_payloads_can_stay_whole(spark):
    pages = spark.createDataFrame(PAGES[:3], "page_id long, url string, html string")
    assert {r.record_type for r in warc.archive_pages(pages, least_bytes=5).collect()} == {"response"}


def test_records_are_ordinary_gzip():
    raw = warc.record("7", "http://a.com/ü", b"body", None, "2016-09-05T00:00:00Z")
    assert warc.read_record(gzip.decompress(gzip.compress(raw)))["url_key"] == "com,a)/%c3%bc"
