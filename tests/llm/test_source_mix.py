import math
from collections import Counter, defaultdict

from stayscope.llm import source_mix


def corpus(spark):
    rows = [(i, "word " * 20, "big") for i in range(4000)]
    rows += [(4000 + i, "word " * 20, "small") for i in range(1000)] + [(5000 + i, "word " * 20, None) for i in range(500)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' mix", "1 block")


def test_repeats_up_to_the_limit_and_uses_every_document(spark):
    docs = corpus(spark)
    mixed = source_mix.mix_sources(docs, max_repeats=2.0).select("doc_id", "source", "mix").collect()
    uses = Counter(r.doc_id for r in mixed)
    assert set(uses) == set(range(5500)) and max(uses.values()) == 2
    by_source = Counter(r.source for r in mixed)
    assert by_source["big"] == 4000 and abs(by_source[None] - 1000) <= 2
    early = Counter(r.source for r in mixed if r.mix.place < 0.5)
    assert all(abs(early[s] / by_source[s] - 0.5) < 0.05 for s in by_source)
    orders = defaultdict(list)
    for r in mixed:
        if r.source is None:
            orders[r.mix.round].append((r.mix.place, r.mix.block))
    assert [b for _, b in sorted(orders[1])] != [b for _, b in sorted(orders[2])]


def test_reaches_a_target_entropy_within_a_budget(spark):
    mixed = source_mix.mix_sources(corpus(spark), target_entropy=0.9, total_words=60_000)
    share = [n / 3000 for n in Counter(r.source for r in mixed.select("source").collect()).values()]
    assert abs(sum(share) - 1) < 0.01
    assert abs(-sum(s * math.log(s) for s in share) / math.log(3) - 0.9) < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")], "doc_id long, text string, source string")
    assert {r.doc_id for r in source_mix.mix_sources(docs).collect()} == {None, 1}
    assert source_mix.mix_sources(docs.limit(0)).collect() == []
