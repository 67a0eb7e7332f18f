"""Estimators against independent dense computations on small made-up data."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from saleslift.functions import distributions as dist
from saleslift.operators.bayes import GaussianData, fit_bayes
from saleslift.operators.mixed import fit_mixed
from saleslift.operators.ols import fit_ols


def _panel(seed=7, groups=(3, 8, 15, 15, 40, 2)):
    rng = np.random.default_rng(seed)
    rows = []
    for g, n in enumerate(groups):
        u = rng.normal(0, 30)
        for _ in range(n):
            x1 = rng.normal(1000, 200)
            x2 = float(rng.random() < 0.3)
            rows.append((g, x1, x2, 5000 + 2 * x1 + 500 * x2 + u + rng.normal(0, 40)))
    return pd.DataFrame(rows, columns=["g", "x1", "x2", "y"])


def test_least_squares_matches_numpy(spark):
    pdf = _panel()
    fit = fit_ols(spark.createDataFrame(pdf), "y", ["x1", "x2"])
    x = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    beta, *_ = np.linalg.lstsq(x, pdf.y, rcond=None)
    assert [fit.intercept, *fit.slopes] == pytest.approx(beta, rel=1e-9)
    resid = pdf.y - x @ beta
    s2 = resid @ resid / (len(pdf) - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    assert fit.std_errors() == pytest.approx(se, rel=1e-7)


def _dense_loglik(pdf, beta, sigma2, tau2, reml):
    x = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    g = pdf.g.to_numpy()
    v = sigma2 * np.eye(len(pdf)) + tau2 * (g[:, None] == g[None, :])
    vinv = np.linalg.inv(v)
    r = pdf.y.to_numpy() - x @ beta
    n, p = x.shape
    ll = -0.5 * (np.linalg.slogdet(v)[1] + r @ vinv @ r)
    if reml:
        return ll - 0.5 * ((n - p) * math.log(2 * math.pi) + np.linalg.slogdet(x.T @ vinv @ x)[1])
    return ll - 0.5 * n * math.log(2 * math.pi)


def _dense_gls(pdf, sigma2, tau2):
    x = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    g = pdf.g.to_numpy()
    vinv = np.linalg.inv(sigma2 * np.eye(len(pdf)) + tau2 * (g[:, None] == g[None, :]))
    cov = np.linalg.inv(x.T @ vinv @ x)
    return cov @ x.T @ vinv @ pdf.y.to_numpy(), cov


@pytest.mark.parametrize("method", ["ml", "reml"])
def test_random_intercept_matches_dense_likelihood(spark, method):
    pdf = _panel()
    fit, _ = fit_mixed(spark.createDataFrame(pdf), "y", ["x1", "x2"], "g", method)
    beta, cov = _dense_gls(pdf, fit.sigma2, fit.tau2)
    assert fit.beta == pytest.approx(beta, rel=1e-8)
    assert np.diag(fit.cov) == pytest.approx(np.diag(cov), rel=1e-6)
    reml = method == "reml"
    best = _dense_loglik(pdf, beta, fit.sigma2, fit.tau2, reml)
    assert fit.log_likelihood == pytest.approx(best, rel=1e-9)
    for ds, dt_ in [(1.01, 1.0), (0.99, 1.0), (1.0, 1.05), (1.0, 0.95)]:
        b, _ = _dense_gls(pdf, fit.sigma2 * ds, fit.tau2 * dt_)
        assert _dense_loglik(pdf, b, fit.sigma2 * ds, fit.tau2 * dt_, reml) < best


def test_random_intercept_at_zero_group_variance_equals_pooled_fit(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 5, 300), "x1": rng.normal(0, 1, 300), "x2": rng.normal(0, 1, 300)})
    pdf["y"] = 1 + pdf.x1 - pdf.x2 + rng.normal(0, 1, 300)
    # Give every group the same means, so the best group variance is exactly 0.
    for c in ("x1", "x2", "y"):
        pdf[c] -= pdf.groupby("g")[c].transform("mean") - pdf[c].mean()
    df = spark.createDataFrame(pdf)
    fit, _ = fit_mixed(df, "y", ["x1", "x2"], "g", "ml")
    ols = fit_ols(df, "y", ["x1", "x2"])
    assert fit.tau2 == 0.0
    assert fit.beta == pytest.approx([ols.intercept, *ols.slopes], rel=1e-9)


def test_bayes_moments_match_dense_marginal(spark):
    rng = np.random.default_rng(11)
    n = 40
    x = np.column_stack([np.ones(n), rng.normal(0, 1, n), rng.normal(0, 1, n)])
    y = x @ np.array([0.3, 1.0, -0.5]) + rng.normal(0, 0.7, n)
    post = fit_bayes(GaussianData(n, x.T @ x, x.T @ y, float(y @ y)), ("a", "b", "c"), 10.0, 10.0)
    # Independent route: the N x N marginal covariance of y, integrated over sigma on a fine grid.
    sigmas = np.linspace(0.3, 1.6, 4001)
    prior = 100.0 * x @ x.T
    logw, means = [], []
    for s in sigmas:
        cov = s * s * np.eye(n) + prior
        sign, logdet = np.linalg.slogdet(cov)
        sol = np.linalg.solve(cov, y)
        logw.append(-0.5 * logdet - 0.5 * y @ sol - s * s / 200.0)
        means.append(100.0 * x.T @ sol)
    w = np.exp(np.array(logw) - max(logw))
    w /= w.sum()
    dense_mean = w @ np.array(means)
    mean, sd = post.coefficient_moments()
    assert mean == pytest.approx(dense_mean, abs=1e-4 * sd.min())
    assert post.sigma_moments()[0] == pytest.approx(w @ sigmas, rel=1e-4)


def test_t_and_f_tail_probabilities():
    # F(2, d2) has the closed form (1 + 2 f / d2) ** (-d2 / 2).
    assert dist.f_sf(3.0, 2, 10) == pytest.approx(1.6 ** -5, rel=1e-12)
    grid = np.linspace(-60, 60, 1_200_001)
    for df_, t in [(3, 1.5), (10, 2.0), (200, -2.5)]:
        pdf = np.exp(math.lgamma((df_ + 1) / 2) - math.lgamma(df_ / 2)) / math.sqrt(df_ * math.pi) * (
            1 + grid**2 / df_) ** (-(df_ + 1) / 2)
        tail = np.trapezoid(np.where(np.abs(grid) >= abs(t), pdf, 0.0), grid)
        assert dist.t_two_sided_p(t, df_) == pytest.approx(tail, abs=2e-5)
    assert dist.t_ppf(0.975, 1e9) == pytest.approx(1.959963984540054, rel=1e-6)


def _numpy_rhat(pdf):
    by_chain = {c: g.sort_values("draw").value.to_numpy() for c, g in pdf.groupby("chain")}
    length = min(len(v) for v in by_chain.values())
    h = length // 2
    seqs = [s for v in by_chain.values() for s in (v[:h], v[length - h:length])]
    x = np.array(seqs)
    inv = NormalDist().inv_cdf

    def r_of(a):
        ranks = pd.Series(a.ravel()).rank(method="average").to_numpy().reshape(a.shape)
        z = np.vectorize(inv)((ranks - 0.375) / (a.size + 0.25))
        w = z.var(axis=1, ddof=1).mean()
        b = z.mean(axis=1).var(ddof=1)
        return math.sqrt(((h - 1) / h * w + b) / w)

    return max(r_of(x), r_of(np.abs(x - np.median(x))))


def test_hierarchical_groups_shrink_toward_the_population(spark):
    from saleslift.operators.hierarchical import estimate_population, group_cross_products, group_posteriors

    rng = np.random.default_rng(21)
    rows = []
    truth = {}
    for g, n in enumerate([2000, 400, 400, 300, 200, 150, 40, 5]):
        a, b = rng.normal(1.0, 0.5), rng.normal(2.0, 0.3)
        truth[g] = (a, b)
        x = rng.normal(0, 1, n)
        y = a + b * x + rng.normal(0, 0.2, n)
        rows += [(g, float(xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "g long, x double, y double").repartition(5)
    groups = group_cross_products(df, "g", ["x"], "y")
    pop = estimate_population(groups, 2)
    assert pop.sigma2 == pytest.approx(0.04, rel=0.1)
    post = {(r["grp"], r["term"]): r for r in group_posteriors(groups, pop).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x", "y"])
    for g in truth:
        sub = pdf[pdf.g == g]
        ols = np.polyfit(sub.x, sub.y, 1)[::-1]
        m = np.array([post[(g, 0)]["mean"], post[(g, 1)]["mean"]])
        if len(sub) >= 150:
            assert m == pytest.approx(ols, abs=0.02)
        # Every posterior mean lies between the group's own fit and the population mean.
        for j in range(2):
            lo, hi = sorted([ols[j], pop.mu[j]])
            assert lo - 1e-9 <= m[j] <= hi + 1e-9 or abs(m[j] - ols[j]) < 0.02
    assert post[(0, 0)]["n"] == 2000


def test_population_of_small_groups(spark):
    """Made-up groups of two rows each, with three coefficients: no group can be fitted alone."""
    from saleslift.operators.hierarchical import estimate_population, group_cross_products

    rng = np.random.default_rng(3)
    rows = []
    for g in range(3000):
        a, b, c = rng.normal([1.0, 2.0, -1.0], [0.5, 0.3, 0.2])
        for x, w in rng.normal(0, 1, (2, 2)):
            rows.append((g, float(x), float(w), float(a + b * x + c * w + rng.normal(0, 0.2))))
    groups = group_cross_products(spark.createDataFrame(rows, "g long, x double, w double, y double"), "g", ["x", "w"], "y")
    pop = estimate_population(groups.checkpoint(), 3)
    assert pop.groups == 3000 and pop.mu == pytest.approx([1.0, 2.0, -1.0], abs=0.05)
    assert np.sqrt(np.diag(pop.cov)) == pytest.approx([0.5, 0.3, 0.2], abs=0.08)


@pytest.mark.parametrize("merge_tasks", [2, 64])
def test_wide_moments_match_numpy_through_both_merge_paths(spark, monkeypatch, merge_tasks):
    from saleslift.operators import moments

    monkeypatch.setattr(moments, "MERGE_TASKS", merge_tasks)
    rng = np.random.default_rng(8)
    # Large offsets test the centring in the per-task reduction and the merge.
    x = rng.normal(0, 1, (3000, 7)) * [1, 10, 100, 1, 1, 1, 1] + [1e6, -5e4, 3, 0, 0, 0, 7]
    pdf = pd.DataFrame(x, columns=[f"c{i}" for i in range(7)])
    m = moments.partition_moments(spark.createDataFrame(pdf).repartition(9), list(pdf.columns))
    assert m.n == 3000
    assert m.mean == pytest.approx(x.mean(axis=0), rel=1e-12)
    assert m.cov == pytest.approx(np.cov(x, rowvar=False, bias=True), rel=1e-9, abs=1e-9)
