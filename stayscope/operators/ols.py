"""Ordinary least squares from one distributed pass of moments.

One aggregate computes the row count, the means and the sample covariances
of all variables (Spark's covariance aggregates are numerically stable and
merge across tasks).  Only those p^2 numbers reach the driver, which solves
the small normal equations of the centred problem.  Terms are taken in
column order; a term whose variance left after the intercept and the kept
earlier terms is negligible is an exact linear combination of them, is not
estimated (its values are NULL) and does not change the fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.distributions import f_upper_p, t_two_sided_p

# Share of a term's variance that must remain after the earlier terms for it to be estimated.
COLLINEAR_TOLERANCE = 1e-10


@dataclass
class Moments:
    names: list
    n: int
    means: np.ndarray
    cov: np.ndarray


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, means and sample covariance matrix of ``cols`` in one aggregate."""
    cols = list(cols)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            exprs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*exprs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = float("nan") if v is None else v
    means = np.array([float("nan") if row[f"m{i}"] is None else row[f"m{i}"] for i in range(p)])
    return Moments(cols, int(row["n"]), means, cov)


@dataclass
class Fit:
    response: str
    terms: list          # "(Intercept)" then predictors, in order
    estimate: list
    std_error: list
    t_value: list
    p_value: list
    n_obs: int
    rank: int
    df_residual: int
    rss: float | None
    tss: float | None
    residual_std_error: float | None
    r_squared: float | None
    adj_r_squared: float | None
    f_statistic: float | None
    f_p_value: float | None

    def coefficients(self):
        """Intercept and slopes as a dict, NULL terms left out (for fitted values)."""
        return {t: e for t, e in zip(self.terms, self.estimate) if e is not None}


def _div(a, b):
    if a is None or b is None or b == 0 or (isinstance(b, float) and math.isnan(b)):
        return None
    return a / b


def fit_from_moments(m: Moments, response: str, predictors: Sequence[str]) -> Fit:
    """Least-squares fit of ``response`` on an intercept and ``predictors``."""
    idx = {c: i for i, c in enumerate(m.names)}
    y = idx[response]
    xs = [idx[c] for c in predictors]
    n = m.n
    kept = []
    for j in xs:
        s_jj = m.cov[j, j]
        if not (s_jj > 0) or n < 2:
            continue
        if kept:
            skk = m.cov[np.ix_(kept, kept)]
            skj = m.cov[kept, j]
            left = s_jj - skj @ np.linalg.solve(skk, skj)
        else:
            left = s_jj
        if left > COLLINEAR_TOLERANCE * s_jj:
            kept.append(j)
    rank = len(kept) + 1
    df_res = n - rank
    syy = m.cov[y, y] if n >= 2 else float("nan")
    if kept:
        skk = m.cov[np.ix_(kept, kept)]
        sky = m.cov[kept, y]
        beta = np.linalg.solve(skk, sky)
        inv = np.linalg.inv(skk)
        explained = float(beta @ sky)
    else:
        beta, inv, explained = np.zeros(0), np.zeros((0, 0)), 0.0
    intercept = float(m.means[y] - (beta @ m.means[kept] if kept else 0.0))
    tss = (n - 1) * syy if n >= 2 else None
    rss = max(0.0, (n - 1) * (syy - explained)) if n >= 2 else None
    sigma2 = _div(rss, df_res) if df_res > 0 else None
    est = {"(Intercept)": intercept}
    se = {}
    if sigma2 is not None:
        xbar = m.means[kept] if kept else np.zeros(0)
        se["(Intercept)"] = math.sqrt(sigma2 * (1.0 / n + (xbar @ inv @ xbar) / (n - 1 if n > 1 else 1)))
    for pos, j in enumerate(kept):
        est[m.names[j]] = float(beta[pos])
        if sigma2 is not None:
            se[m.names[j]] = math.sqrt(sigma2 * inv[pos, pos] / (n - 1))
    terms = ["(Intercept)"] + list(predictors)
    estimate, std_error, t_value, p_value = [], [], [], []
    for t in terms:
        e = est.get(t)
        s = se.get(t)
        tv = _div(e, s)
        estimate.append(e)
        std_error.append(s)
        t_value.append(tv)
        p_value.append(t_two_sided_p(tv, df_res) if tv is not None else None)
    r2 = (1.0 - rss / tss) if (tss and rss is not None) else None
    adj = (1.0 - (1.0 - r2) * (n - 1) / df_res) if (r2 is not None and df_res > 0) else None
    f_stat = None
    if r2 is not None and rank > 1 and df_res > 0 and r2 < 1.0:
        f_stat = (r2 / (rank - 1)) / ((1.0 - r2) / df_res)
    f_p = f_upper_p(f_stat, rank - 1, df_res) if f_stat is not None else None
    return Fit(response, terms, [_f(v) for v in estimate], [_f(v) for v in std_error],
               [_f(v) for v in t_value], [_f(v) for v in p_value], n, rank, df_res, _f(rss), _f(tss),
               _f(math.sqrt(sigma2)) if sigma2 is not None else None, _f(r2), _f(adj), _f(f_stat), _f(f_p))


def _f(v):
    """Plain Python float (or None), finite values only."""
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def fitted_value(fit: Fit):
    """Column expression of the fitted value, from the estimated terms."""
    coef = fit.coefficients()
    expr = F.lit(coef["(Intercept)"])
    for t, e in coef.items():
        if t != "(Intercept)":
            expr = expr + F.lit(e) * F.col(t).cast("double")
    return expr
