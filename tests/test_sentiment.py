import pytest

from stayscope.operators.sentiment import (lexicon_polarity, label, load_rules, rule_based_scores,
                                           sentiment_evidence, word_values)
from stayscope.plans import lake
from tests.oracle import assert_matches_sql, data_root
from tests.rows import listings

# An invented word list and invented phrases; the expected values below are worked out by hand.
WORDS = [("good", 2.0), ("bad", -2.5), ("time", 0.5)]
PHRASES = [("very", "booster", 0.3), ("a little", "dampener", -0.4), ("little", "booster", 9.0),
           ("not", "negation", -0.5), ("far from", "negation", -0.8), ("not bad", "idiom", 2.9),
           ("good time", "idiom", 1.2)]

VALUES = [
    ("good stay", [2.0]),
    ("very good", [2.3]),
    ("very bad", [-2.8]),
    ("very nice good", [2.0 + 0.3 * 0.95]),
    ("very nice, old good", [2.0 + 0.3 * 0.9]),
    ("very nice old big good", [2.0]),
    ("a little good", [1.6]),                       # the longer phrase wins over "little"
    ("GOOD stay", [2.733]),
    ("BAD stay", [-3.233]),
    ("GOOD", [2.0]),                                # no word to stand out from
    ("GOOD STAY 24", [2.733]),                      # a number has no capitals
    ("not good", [-1.0]),
    ("not very good", [(2.0 + 0.3) * -0.5]),
    ("very not good", [2.0 * -0.5 - 0.3 * 0.95]),   # negative by then, so the booster lowers it
    ("far from good", [-1.6]),
    ("was not bad", [2.9]),
    ("a good time", [1.2, 1.2]),
    ("good but bad", [1.0, -3.75]),
    ("(good)\u00a0\u2014 'bad'!", [2.0, -2.5]),     # any Unicode space separates
    ("we stayed", []),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return load_rules(spark.createDataFrame(WORDS, "token string, valence double"),
                      spark.createDataFrame(PHRASES, "phrase string, kind string, weight double"))


@pytest.mark.parametrize("text,expected", VALUES)
def test_word_values(lexicon, text, expected):
    assert [v[3] for v in word_values(text, lexicon)] == pytest.approx(expected)


def test_evidence_has_one_row_per_scored_word(spark, lexicon):
    df = spark.createDataFrame([(1, "So very Good - bad"), (2, None), (3, "plain")], "i int, comments string")
    assert sorted(tuple(r) for r in sentiment_evidence(df, lexicon).drop("comments").collect()) == [
        (1, 3, "good", 2.0, 2.3), (1, 4, "bad", -2.5, pytest.approx(-2.5 - 0.3 * 0.95))]


@pytest.mark.parametrize("text,total", [
    ("good", 2.0), ("good!", 2.292), ("good!!!!!!", 2.0 + 4 * 0.292), ("bad!", -2.792), ("good?", 2.0),
    ("good??", 2.36), ("good???", 2.54), ("good????", 2.96), ("stay!!", 0.0), (None, 0.0)])
def test_compound_counts_emphasis(spark, lexicon, text, total):
    row = rule_based_scores(spark.createDataFrame([(text,)], "comments string"), lexicon).first()
    assert row.compound == pytest.approx(round(total / (total * total + 15) ** 0.5, 4))
    assert row.sentiments == ("positive" if total > 0 else "negative" if total < 0 else "neutral")


def test_without_phrases_only_capitals_and_but_count(spark):
    plain = load_rules(spark.createDataFrame(WORDS, "token string, valence double"))
    assert [v[3] for v in word_values("not very good but GOOD", plain)] == pytest.approx([1.0, 2.733 * 1.5])


def test_plain_polarity_ignores_rules(spark, lexicon):
    df = spark.createDataFrame([("very good stay",), ("not good",), ("GOOD, good!",), (None,)], "comments string")
    got = [r.score_sum for r in lexicon_polarity(df, lexicon).collect()]
    assert got == [2.0, 2.0, 4.0, 0.0]


def test_neighbourhood_sentiment_counts_reviews_once(spark):
    scored = spark.createDataFrame(
        [(1, 10, "negative"), (1, 10, "positive"), (1, 11, "neutral"), (2, 12, "positive"), (9, 13, "positive")],
        "listing_id long, id long, sentiments string")
    homes = listings(spark, [{"id": 1, "market": "Boston", "neighbourhood_group_cleansed": "A"},
                             {"id": 1, "market": "Boston", "neighbourhood_group_cleansed": "A"},
                             {"id": 1, "market": None, "neighbourhood_group_cleansed": "A"},
                             {"id": 2, "market": "Boston", "neighbourhood_group_cleansed": "B"}])
    occupancy = spark.createDataFrame([("Boston", "A", 0.25)],
                                      "market string, neighbourhood_group_cleansed string, occupancy double")
    got = lake.neighbourhood_review_sentiment(scored, homes, occupancy).collect()
    assert sorted(tuple(r) for r in got) == [("Boston", "A", 2, 1, 0.5, 0.25), ("Boston", "B", 1, 1, 1.0, None)]


def test_sentiment_by_listing_needs_enough_distinct_reviews(spark):
    rows = [(1, i % 4, "positive" if i % 4 else "negative") for i in range(8)] + [(2, 9, "positive")]
    scored = spark.createDataFrame(rows, "listing_id long, id long, sentiments string")
    got = lake.review_sentiment_by_listing(scored, min_reviews=4).collect()
    assert [tuple(r) for r in got] == [(1, 4, 0.75, 0.25, 0.0)]


def test_label_edges(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (-0.0499,)], "c double")
    assert [r[0] for r in df.select(label(df.c)).collect()] == ["positive", "negative", "neutral", "neutral"]


def test_scoring_keeps_every_row(spark):
    root = data_root("odd")
    raw = spark.read.parquet(f"{root}/reviews.parquet")
    scored = lake.lake_scored_reviews_at(spark, root)
    assert scored.count() == raw.count()
    assert scored.where("sentiments IS NULL").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plain_polarity_matches_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(lake.review_lexicon_polarity_at(spark, root), root, lake.REVIEW_LEXICON_POLARITY_SQL)
