import pytest

from stayscope.plans import erasure, jobs, lake
from stayscope.sources.storage import run_folder, write_table
from tests import rows as R
from tests.oracle import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def stored(spark):
    """A lake and warehouse of made-up reviews; guest 1 stopped in 2013, guest 2 went on, one has no id."""
    reviews = R.reviews(spark, [
        (10, 1, R.d("2012-05-01"), 1, "Ann", "lovely"), (10, 1, R.d("2012-05-01"), 1, "Ann", "lovely"),
        (10, 2, R.d("2013-05-01"), 1, "Ann", None), (10, 3, R.d("2013-06-01"), 2, "Bo", "bad"),
        (11, 4, R.d("2015-06-01"), 2, "Bo", "fine"), (11, 5, R.d("2012-01-01"), None, None, "good")])
    words = spark.createDataFrame([("lovely", 3.0), ("bad", -2.5), ("good", 1.9)], "token string, valence double")
    folder = run_folder(spark, "test-erasure")
    jobs.refresh_lake(spark, {"reviews": reviews, "sentiment_lexicon": words}, f"{folder}/lake")
    scored = spark.read.parquet(f"{folder}/lake/scored_reviews")
    write_table(lake.warehouse_reviews(scored), f"{folder}/wh/reviews")
    write_table(R.listings(spark, [{"id": 10, "market": "Boston"}, {"id": 11, "market": "Seattle"}]), f"{folder}/wh/listings")
    return folder


TABLES = ("lake/raw_reviews", "lake/scored_reviews", "wh/reviews")


def test_erased_guests_leave_no_row_and_others_stay(spark, stored):
    others = {t: _rows(spark.read.parquet(f"{stored}/{t}").where("reviewer_id IS NULL OR reviewer_id <> 1")) for t in TABLES}
    report = _rows(erasure.erase_guests(spark, f"{stored}/lake", f"{stored}/wh"))
    expected = [(2012, 2, 1), (2013, 1, 1), (2015, 0, 1)]
    assert sorted(report) == sorted((name, *row) for name in ("lake_raw_reviews", "lake_scored_reviews", "reviews")
                                    for row in expected)
    for t in TABLES:
        assert same_rows(_rows(spark.read.parquet(f"{stored}/{t}")), others[t])[0]
    mart = spark.read.parquet(f"{stored}/wh/data_mart_sentiment_analysis")
    assert sum(r["count"] for r in mart.collect()) == 3
    # No file below the folder still holds the guest's rows.
    left = spark.read.option("recursiveFileLookup", True).schema("reviewer_id bigint").parquet(stored)
    assert left.where("reviewer_id = 1").count() == 0

    ids = spark.createDataFrame([(1,), (99,), (None,)], "reviewer_id bigint")
    again = _rows(erasure.erase_guests(spark, f"{stored}/lake", f"{stored}/wh", ids))
    assert {r[2] for r in again} == {0}


@pytest.mark.parametrize("stop_at", range(1, 9))
def test_a_rerun_completes_a_stopped_erasure(spark, stored, monkeypatch, stop_at):
    others = {t: _rows(spark.read.parquet(f"{stored}/{t}").where("reviewer_id IS NULL OR reviewer_id <> 1")) for t in TABLES}
    calls = []

    def stopping(df, path):
        calls.append(path)
        if len(calls) == stop_at:
            # An overwrite that stops has removed the old files and left no marker of success.
            write_table(df.limit(0), path)
            erasure.remove_made(spark, f"{path}/_SUCCESS")
            raise RuntimeError("stopped")
        write_table(df, path)

    monkeypatch.setattr(erasure, "write_table", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_guests(spark, f"{stored}/lake", f"{stored}/wh")
    monkeypatch.setattr(erasure, "write_table", write_table)
    erasure.erase_guests(spark, f"{stored}/lake", f"{stored}/wh")
    for t in TABLES:
        assert same_rows(_rows(spark.read.parquet(f"{stored}/{t}")), others[t])[0]
