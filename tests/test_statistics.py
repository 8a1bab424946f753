import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.config import NUMERIC_LISTING_COLUMNS
from stayscope.operators.distributions import f_upper_p, t_two_sided_p
from stayscope.operators.ols import fit_from_moments, moments
from stayscope.operators.quantiles import exact_quantiles
from stayscope.plans import statistics as st
from tests.oracle import data_root


def small(spark, extra=None):
    x = [1.0, 2.0, 3.0, 4.0, 5.0]
    y = [2.0, 4.0, 5.0, 4.0, 5.0]
    rows = [(a, b) + ((extra(a),) if extra else ()) for a, b in zip(x, y)]
    schema = "x double, y double" + (", z double" if extra else "")
    return spark.createDataFrame(rows, schema)


def test_golden_fit(spark):
    fit = fit_from_moments(moments(small(spark), ["x", "y"]), "y", ["x"])
    assert fit.estimate == pytest.approx([2.2, 0.6])
    assert fit.std_error == pytest.approx([0.938083, 0.282843], abs=1e-6)
    assert fit.t_value[1] == pytest.approx(2.121320, abs=1e-6)
    assert fit.p_value[1] == pytest.approx(0.124027, abs=1e-6)
    assert fit.residual_std_error == pytest.approx(0.894427, abs=1e-6)
    assert fit.df_residual == 3
    assert fit.r_squared == pytest.approx(0.6)
    assert fit.adj_r_squared == pytest.approx(0.466667, abs=1e-6)
    assert fit.f_statistic == pytest.approx(4.5)
    assert fit.f_p_value == pytest.approx(0.124027, abs=1e-6)


@pytest.mark.parametrize("extra", [lambda a: 2 * a, lambda a: 7.0])
def test_collinear_term_is_null_and_fit_unchanged(spark, extra):
    fit = fit_from_moments(moments(small(spark, extra), ["x", "z", "y"]), "y", ["x", "z"])
    assert fit.estimate[:2] == pytest.approx([2.2, 0.6])
    assert fit.estimate[2] is None and fit.std_error[2] is None and fit.p_value[2] is None
    assert fit.r_squared == pytest.approx(0.6)


def test_exact_quantiles_golden(spark):
    df = spark.createDataFrame([(v,) for v in [-0.8, 0.6, 1.0, -0.6, -0.2]], "r double")
    assert exact_quantiles(df, "r", [0, 0.25, 0.5, 0.75, 1]) == pytest.approx([-0.8, -0.6, -0.2, 0.6, 1.0])


def test_exact_quantiles_against_numpy_with_ties(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.zeros(500), np.full(200, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, fetch_limit=20)
    assert got == pytest.approx(list(np.quantile(values, probs)), abs=1e-12)


def test_p_values():
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(1.959964, 1e7) == pytest.approx(0.05, abs=1e-5)
    assert f_upper_p(1.0, 5, 5) == pytest.approx(0.5)


def test_fits_match_least_squares(spark):
    listings = spark.read.parquet(f"{data_root('sf0.01')}/listings.parquet")
    rows = np.array(st.complete_cases(listings).select(*NUMERIC_LISTING_COLUMNS).collect(), dtype=float)
    fits = st.fit_models(listings)
    for y, fit in fits.items():
        yi = NUMERIC_LISTING_COLUMNS.index(y)
        X = np.column_stack([np.ones(len(rows))] + [rows[:, i] for i in range(9) if i != yi])
        beta, *_ = np.linalg.lstsq(X, rows[:, yi], rcond=None)
        assert fit.estimate == pytest.approx(list(beta), rel=1e-7, abs=1e-9)
        resid = rows[:, yi] - X @ beta
        summary = {r.model: r for r in st.ols_residual_summary(listings, fits).collect()}[y]
        assert [summary.min_residual, summary.q1, summary.median, summary.q3, summary.max_residual] == \
            pytest.approx(list(np.quantile(resid, [0, .25, .5, .75, 1])), abs=1e-7)


def test_correlation_laws(spark):
    listings = spark.read.parquet(f"{data_root('odd')}/listings.parquet")
    pairs = {(r.x, r.y): r.r for r in st.correlation_pairs(listings).collect()}
    assert len(pairs) == 81
    for (a, b), r in pairs.items():
        assert r == pairs[(b, a)]
        if a == b and r is not None:
            assert r == 1.0


def test_constant_column_correlation_is_null(spark):
    from tests import rows as R
    base = dict(price="$1.00", neighbourhood_group_cleansed="n", city="c", state="s", market="m", country="x",
                property_type="p", room_type="r", bed_type="b", square_feet=500.0, minimum_nights=1,
                maximum_nights=30, review_scores_rating=90.0)
    listings = R.listings(spark, [dict(base, id=i, accommodates=i, bathrooms=1.0, bedrooms=float(i % 3),
                                       beds=float(i), number_of_reviews=i * 2) for i in range(1, 8)])
    m = {r.variable: r for r in st.correlation_matrix(listings).collect()}
    assert m["bathrooms"].bathrooms is None and m["accommodates"].bathrooms is None
    assert m["accommodates"].accommodates == 1.0
    assert m["accommodates"].beds == pytest.approx(1.0)
    assert st.listings_complete_cases(listings).where(F.col("id").isNull()).count() == 0
