"""The listing statistics: complete cases, two regressions and correlations.

The study explains a listing's number of reviews, and its review rating, by
its other numeric attributes, and prints the correlation matrix of the nine
numeric attributes.  All of it runs over the complete listings rows - rows
without a missing value in any of the nineteen warehouse columns.  Spark
does every pass over the rows; only moments, fitted coefficients and a few
quantile brackets reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.config import NUMERIC_LISTING_COLUMNS, WAREHOUSE_LISTING_COLUMNS
from stayscope.operators.ols import fit_from_moments, fitted_value, moments
from stayscope.operators.quantiles import exact_quantiles_of
from stayscope.sources.tables import LISTINGS, read_table

_STRING_COLUMNS = [f.name for f in LISTINGS.fields
                   if f.name in WAREHOUSE_LISTING_COLUMNS and isinstance(f.dataType, T.StringType)]

RESPONSES = ("number_of_reviews", "review_scores_rating")


def complete_cases(listings: DataFrame, columns=WAREHOUSE_LISTING_COLUMNS) -> DataFrame:
    """Listings rows with no NULL (and no empty text) in any of ``columns``."""
    cond = reduce(lambda a, b: a & b, [
        F.col(c).isNotNull() & (F.col(c) != "") if c in _STRING_COLUMNS else F.col(c).isNotNull()
        for c in columns])
    return listings.where(cond)


def listings_complete_cases(listings: DataFrame) -> DataFrame:
    """Complete rows cut to ``id`` and the nine numeric attributes."""
    return complete_cases(listings).select("id", *NUMERIC_LISTING_COLUMNS)


def listings_numeric_head(listings: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` complete rows in source order (file name, then row position).

    The order comes from Parquet's file metadata columns; ``orderBy`` with a
    limit plans a per-task top-n and merges only ``n`` rows per task.
    """
    ordered = complete_cases(listings.select("*", F.col("_metadata.file_name").alias("_file"),
                                             F.col("_metadata.row_index").alias("_row")))
    head = ordered.orderBy("_file", "_row").limit(n)
    from pyspark.sql import Window
    w = Window.orderBy("_file", "_row")
    return head.select(F.row_number().over(w).cast("int").alias("position"), *NUMERIC_LISTING_COLUMNS)


def _numeric(listings: DataFrame) -> DataFrame:
    return complete_cases(listings).select(*NUMERIC_LISTING_COLUMNS)


def fit_models(listings: DataFrame, m=None):
    """Both fits from one pass of moments: ``{response: Fit}``."""
    m = m or moments(_numeric(listings), NUMERIC_LISTING_COLUMNS)
    return {y: fit_from_moments(m, y, [c for c in NUMERIC_LISTING_COLUMNS if c != y]) for y in RESPONSES}


_COEF_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"


def _coefficients(spark: SparkSession, fit) -> DataFrame:
    rows = list(zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value))
    return spark.createDataFrame(rows, _COEF_SCHEMA)


def ols_review_count(listings: DataFrame) -> DataFrame:
    """Coefficients of number_of_reviews on the other eight attributes."""
    return _coefficients(listings.sparkSession, fit_models(listings)["number_of_reviews"])


def ols_review_rating(listings: DataFrame) -> DataFrame:
    """Coefficients of review_scores_rating on the other eight attributes."""
    return _coefficients(listings.sparkSession, fit_models(listings)["review_scores_rating"])


_FIT_SCHEMA = ("model string, n_obs bigint, df_residual bigint, residual_std_error double, "
               "r_squared double, adj_r_squared double, f_statistic double, f_p_value double")


def ols_fit_summary(listings: DataFrame, fits=None) -> DataFrame:
    """Residual standard error, degrees of freedom, R squared, F and its p-value per model."""
    fits = fits or fit_models(listings)
    rows = [(y, f.n_obs, f.df_residual, f.residual_std_error, f.r_squared, f.adj_r_squared,
             f.f_statistic, f.f_p_value) for y, f in fits.items()]
    return listings.sparkSession.createDataFrame(rows, _FIT_SCHEMA)


_RESIDUAL_SCHEMA = ("model string, min_residual double, q1 double, median double, q3 double, "
                    "max_residual double")


def ols_residual_summary(listings: DataFrame, fits=None, numeric: DataFrame | None = None) -> DataFrame:
    """Minimum, quartiles and maximum of each model's residuals (exact, both models in the same passes)."""
    fits = fits or fit_models(listings)
    numeric = numeric if numeric is not None else _numeric(listings)
    residuals = numeric.select(*[(F.col(y).cast("double") - fitted_value(fit)).alias(y) for y, fit in fits.items()])
    q = exact_quantiles_of(residuals, list(fits), [0.0, 0.25, 0.5, 0.75, 1.0])
    rows = [(y, *q[y]) for y in fits]
    return listings.sparkSession.createDataFrame(rows, _RESIDUAL_SCHEMA)


def _correlation_aggregate(listings: DataFrame) -> DataFrame:
    """One row: every pairwise correlation of the nine attributes (NULL if constant)."""
    cols = list(NUMERIC_LISTING_COLUMNS)
    x = {c: F.col(c).cast("double") for c in cols}
    exprs = [F.stddev_samp(x[c]).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            exprs.append(F.covar_samp(x[a], x[cols[j]]).alias(f"cv_{i}_{j}"))
    return _numeric(listings).agg(*exprs)


def _r(i: int, j: int):
    if i == j:
        return F.when(F.col(f"sd_{i}") > 0, F.lit(1.0))
    a, b = min(i, j), max(i, j)
    return F.try_divide(F.col(f"cv_{a}_{b}"), F.col(f"sd_{a}") * F.col(f"sd_{b}"))


def correlation_matrix(listings: DataFrame) -> DataFrame:
    """Pearson matrix of the nine attributes: one row per variable.

    Symmetric by construction, with 1 on the defined diagonal; a variable
    that is constant over the rows gives NULL in its row and column.
    """
    cols = list(NUMERIC_LISTING_COLUMNS)
    rows = F.array(*[F.struct(F.lit(a).alias("variable"), *[_r(i, j).alias(b) for j, b in enumerate(cols)])
                     for i, a in enumerate(cols)])
    return _correlation_aggregate(listings).select(F.inline(rows))


def correlation_preview(listings: DataFrame, rows: int = 6) -> DataFrame:
    """The first six rows of the matrix, rounded to two places, halves to even."""
    cols = list(NUMERIC_LISTING_COLUMNS)
    first = F.array(*[F.struct(F.lit(a).alias("variable"),
                               *[F.bround(_r(i, j), 2).alias(b) for j, b in enumerate(cols)])
                      for i, a in enumerate(cols[:rows])])
    return _correlation_aggregate(listings).select(F.inline(first))


def correlation_pairs(listings: DataFrame) -> DataFrame:
    """The matrix in long form: one ``(x, y, r)`` row per ordered pair, 81 rows."""
    cols = list(NUMERIC_LISTING_COLUMNS)
    pairs = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), _r(i, j).alias("r"))
                      for i, a in enumerate(cols) for j, b in enumerate(cols)])
    return _correlation_aggregate(listings).select(F.inline(pairs))


_REPORT_SCHEMA = "section string, model string, item string, statistic string, value double"


def listing_statistics_report(listings: DataFrame) -> DataFrame:
    """The whole statistics job as one long table.

    Sections: ``complete_cases`` (row count), ``coefficients`` (per model and
    term), ``fit`` and ``residuals`` (per model), ``correlation`` (81 pairs)
    and ``correlation_preview`` (six rounded rows).
    """
    spark = listings.sparkSession
    numeric = _numeric(listings).persist()
    m = moments(numeric, NUMERIC_LISTING_COLUMNS)
    fits = fit_models(listings, m)
    rows = []
    any_fit = next(iter(fits.values()))
    rows.append(("complete_cases", None, None, "rows", float(any_fit.n_obs)))
    for y, f in fits.items():
        for t, e, s, tv, p in zip(f.terms, f.estimate, f.std_error, f.t_value, f.p_value):
            for stat, v in (("estimate", e), ("std_error", s), ("t_value", tv), ("p_value", p)):
                rows.append(("coefficients", y, t, stat, v))
        for stat in ("residual_std_error", "r_squared", "adj_r_squared", "f_statistic", "f_p_value"):
            rows.append(("fit", y, None, stat, getattr(f, stat)))
        rows.append(("fit", y, None, "df_residual", float(f.df_residual)))
    cols = list(NUMERIC_LISTING_COLUMNS)
    corr = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            vi, vj = m.cov[i, i], m.cov[j, j]
            if not (vi > 0 and vj > 0):
                r = None
            elif i == j:
                r = 1.0
            else:
                r = float(m.cov[i, j] / (math.sqrt(vi) * math.sqrt(vj)))
            corr[(a, b)] = r
            rows.append(("correlation", a, b, "r", r))
    for a in cols[:6]:
        for b in cols:
            r = corr[(a, b)]
            rows.append(("correlation_preview", a, b, "r_rounded", None if r is None else _round_half_even(r, 2)))
    fixed = spark.createDataFrame(rows, _REPORT_SCHEMA)
    residuals = ols_residual_summary(listings, fits, numeric)
    resid_long = residuals.select(
        F.lit("residuals").alias("section"), "model", F.lit(None).cast("string").alias("item"),
        F.expr("stack(5, 'min_residual', min_residual, 'q1', q1, 'median', median, 'q3', q3, "
               "'max_residual', max_residual) as (statistic, value)"))
    report = fixed.unionByName(resid_long)
    numeric.unpersist()
    return report


def _round_half_even(x: float, places: int) -> float:
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


# Entry points over a data root.

def _lst(spark, root):
    return read_table(spark, root, "listings")


def listings_complete_cases_at(spark: SparkSession, root: str) -> DataFrame:
    return listings_complete_cases(_lst(spark, root))


def listings_numeric_head_at(spark: SparkSession, root: str) -> DataFrame:
    return listings_numeric_head(_lst(spark, root))


def ols_review_count_at(spark: SparkSession, root: str) -> DataFrame:
    return ols_review_count(_lst(spark, root))


def ols_review_rating_at(spark: SparkSession, root: str) -> DataFrame:
    return ols_review_rating(_lst(spark, root))


def ols_fit_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return ols_fit_summary(_lst(spark, root))


def ols_residual_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return ols_residual_summary(_lst(spark, root))


def correlation_matrix_at(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(_lst(spark, root))


def correlation_preview_at(spark: SparkSession, root: str) -> DataFrame:
    return correlation_preview(_lst(spark, root))


def correlation_pairs_at(spark: SparkSession, root: str) -> DataFrame:
    return correlation_pairs(_lst(spark, root))


def listing_statistics_report_at(spark: SparkSession, root: str) -> DataFrame:
    return listing_statistics_report(_lst(spark, root))


# Reference SQL (DuckDB).
COMPLETE_CASES_SQL = ("SELECT * FROM listings WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" + (f" AND {c} <> ''" if c in _STRING_COLUMNS else "")
                                     for c in WAREHOUSE_LISTING_COLUMNS))

LISTINGS_COMPLETE_CASES_SQL = f"SELECT id, {', '.join(NUMERIC_LISTING_COLUMNS)} FROM ({COMPLETE_CASES_SQL}) c"

LISTINGS_NUMERIC_HEAD_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, {', '.join(NUMERIC_LISTING_COLUMNS)}
FROM (SELECT *, row_number() OVER () AS position
      FROM ({COMPLETE_CASES_SQL}) l) x
WHERE position <= 6
"""


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}::DOUBLE) > 0 THEN 1.0 END"
    return (f"CASE WHEN stddev_samp({a}::DOUBLE) > 0 AND stddev_samp({b}::DOUBLE) > 0 "
            f"THEN covar_samp({a}::DOUBLE, {b}::DOUBLE) / (stddev_samp({a}::DOUBLE) * stddev_samp({b}::DOUBLE)) END")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS variable, " + ", ".join(f"{_corr_sql(a, b)} AS {b}" for b in NUMERIC_LISTING_COLUMNS)
    + f" FROM ({COMPLETE_CASES_SQL}) c"
    for a in NUMERIC_LISTING_COLUMNS)

CORRELATION_PREVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS variable, " + ", ".join(f"round_even({_corr_sql(a, b)}, 2) AS {b}"
                                              for b in NUMERIC_LISTING_COLUMNS)
    + f" FROM ({COMPLETE_CASES_SQL}) c"
    for a in NUMERIC_LISTING_COLUMNS[:6])

CORRELATION_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, {_corr_sql(a, b)} AS r FROM ({COMPLETE_CASES_SQL}) c"
    for a in NUMERIC_LISTING_COLUMNS for b in NUMERIC_LISTING_COLUMNS)
