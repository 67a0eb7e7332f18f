"""Jobs without a SQL statement of their result, against brute-force versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from saleslift.operators.bayes import fit_bayes
from saleslift.plans import channel, drivers, store


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_budget_reallocation_beats_every_grid_split(spark, small):
    rows = channel.budget_reallocation(spark, small).toPandas()
    coef = rows.groupby("channel").log_response.first()
    for market, grp in list(rows.groupby("market_id"))[:5]:
        cur = grp.set_index("channel").current_budget
        opt = grp.set_index("channel").optimal_budget
        total = cur.sum()
        low, high = grp.set_index("channel").lowest_budget, grp.set_index("channel").highest_budget
        assert opt.sum() == pytest.approx(total, rel=1e-9) and ((low <= opt) & (opt <= high)).all()
        tried = 0

        def value(x):
            return sum(coef[c] * math.log1p(x[c]) for c in coef.index)

        best = value(opt)
        for a in np.linspace(0, 1, 41):
            for b in np.linspace(0, 1 - a, 41):
                x = {"tv": a * total, "radio": b * total, "newspaper": (1 - a - b) * total}
                if all(low[c] <= x[c] <= high[c] for c in x):
                    tried += 1
                    assert value(x) <= best + 1e-9
        assert tried > 20
        assert grp.expected_sales_optimal.iloc[0] >= grp.expected_sales_current.iloc[0] - 1e-9


def test_adstock_matches_a_loop_per_market(spark, odd):
    got = channel.adstock_feature(spark, odd).toPandas().set_index("obs_id")
    raw = spark.read.parquet(os.path.join(odd, "ad_budgets.parquet")).dropDuplicates().toPandas()
    for col in ("tv_budget", "radio_budget", "newspaper_budget"):
        raw[col] = raw[col].fillna(0.0)
    weekly = raw.groupby(["market_id", "week_date"])[["tv_budget", "radio_budget", "newspaper_budget"]].sum()
    expected = {}
    for market, grp in weekly.groupby(level=0):
        prev_week, prev = None, None
        for (_, week), vals in grp.sort_index().iterrows():
            if prev is None:
                cur = vals.to_numpy()
            else:
                gap = (pd.Timestamp(week) - pd.Timestamp(prev_week)).days / 7
                cur = vals.to_numpy() + 0.5 ** gap * prev
            expected[(market, week)] = cur
            prev_week, prev = week, cur
    for obs_id, r in got.sample(300, random_state=1).iterrows():
        e = expected[(r.market_id, r.week_date)]
        assert [r.tv_adstock, r.radio_adstock, r.newspaper_adstock] == pytest.approx(list(e), rel=1e-9)
    assert len(got) == raw.obs_id.nunique()


def test_wide_prior_approaches_least_squares(spark, small):
    model = drivers.DriverModel(spark, small)
    post = fit_bayes(model.stats.gaussian_data(), drivers.PARAMETERS, prior_sd=1e6, noise_sd=1e6)
    mean, _ = post.coefficient_moments()
    ols = {r["term"]: r["estimate"] for r in drivers.ols_weekly_drivers(spark, small).collect()}
    expected = [ols["intercept"], *[ols[f] for f in drivers.FEATURES]]
    for m, e in zip(mean, expected):
        if e is not None:
            assert m == pytest.approx(e, abs=1e-6)


def test_forecast_is_the_unscaled_posterior_mean(spark, small):
    model = drivers.DriverModel(spark, small)
    mean, _ = model.posterior.coefficient_moments()
    s = model.stats.scaler
    rows = model.rows.where(F.col("split") == "test").toPandas()
    z = np.column_stack([np.ones(len(rows))] + [
        (rows[c] - s.mean[i]) / s.sd[i] if s.sd[i] > 0 else np.zeros(len(rows)) for i, c in enumerate(drivers.FEATURES)
    ])
    expected = s.mean[-1] + s.sd[-1] * (z @ mean)
    got = drivers.weekly_sales_forecast(spark, small).toPandas()
    merged = rows.assign(expected=expected).merge(got, on=["store_id", "dept", "week_date"])
    assert len(merged) == len(rows)
    assert merged.predicted_sales.to_numpy() == pytest.approx(merged.expected.to_numpy(), rel=1e-9)


def test_condition_number_matches_dense_design(spark, small):
    got = store.ols_condition_number(spark, small).collect()[0]["condition_number"]
    pdf = store.panel_model_rows(spark, small).select("ad_spend", "promotion").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.ad_spend, pdf.promotion])
    eig = np.linalg.eigvalsh(x.T @ x)
    assert got == pytest.approx(math.sqrt(eig[-1] / eig[0]), rel=1e-8)


def test_residual_normality_matches_moments(spark, small):
    got = store.ols_residual_normality(spark, small).collect()[0]
    fit = store.StoreModels(spark, small).pooled()
    e = store.panel_model_rows(spark, small).select((F.col("sales") - fit.prediction()).alias("e")).toPandas().e
    d = e - e.mean()
    m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
    assert got["skew"] == pytest.approx(m3 / m2**1.5, rel=1e-8)
    assert got["kurtosis"] == pytest.approx(m4 / m2**2, rel=1e-8)
    n = len(e)
    jb = n / 6 * (got["skew"] ** 2 + (got["kurtosis"] - 3) ** 2 / 4)
    assert got["jarque_bera"] == pytest.approx(jb, rel=1e-10)
    assert got["omnibus_p_value"] == pytest.approx(math.exp(-got["omnibus"] / 2))


def test_response_curve_is_concave_and_matches_the_reallocation_fit(spark, small):
    curve = channel.channel_response_curve(spark, small).toPandas()
    coef = channel.budget_reallocation(spark, small).toPandas().groupby("channel").log_response.first()
    for name, grp in curve.groupby("channel"):
        grp = grp.sort_values("spend")
        assert len(grp) == channel.RESPONSE_GRID_POINTS and grp.spend.iloc[0] == 0
        assert grp.marginal_return.to_numpy() == pytest.approx(coef[name] / (1 + grp.spend.to_numpy()))
        steps = np.diff(grp.expected_sales.to_numpy()) / np.diff(grp.spend.to_numpy())
        if coef[name] > 0:
            assert (np.diff(steps) <= 1e-12).all()


@pytest.mark.parametrize("job,table,value,names,fracs", [
    ("approx_panel_quartiles", "store_promo_panel", "sales", ["q25", "q50", "q75"], [0.25, 0.5, 0.75]),
    ("approx_weekly_sales_quantiles", None, "weekly_sales", ["p10", "p50", "p90"], [0.1, 0.5, 0.9]),
])
def test_sketch_quantile_jobs_keep_their_laws(spark, odd, job, table, value, names, fracs):
    from saleslift.plans import weekly

    got = getattr(store if table else weekly, job)(spark, odd).toPandas()
    if table:
        src = spark.read.parquet(os.path.join(odd, f"{table}.parquet")).where("store_id IS NOT NULL").toPandas()
    else:
        src = weekly.current_sales(spark, odd).toPandas()
    src = src[src[value].notna()]
    for _, r in got.iterrows():
        vals = np.sort(src[src.store_id == r.store_id][value].to_numpy())
        n = len(vals)
        assert r.n == n
        qs = [r[c] for c in names]
        assert qs == sorted(qs)
        for f, q in zip(fracs, qs):
            assert q in vals
            lo, hi = np.searchsorted(vals, q, "left") + 1, np.searchsorted(vals, q, "right")
            assert min(abs(k - f * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def _t_cdf_numeric(t, df):
    grid = np.linspace(-60, t, 400_001)
    pdf = np.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi) * (
        1 + grid**2 / df) ** (-(df + 1) / 2)
    return float(np.trapezoid(pdf, grid))


def test_channel_inference_columns(spark, small):
    rows = channel.ols_channel_coefficients(spark, small).collect()
    n = channel.split_budgets(spark, small).where(F.col("split") == "train").count()
    df = n - 4
    lo, hi = 1.0, 3.0
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if _t_cdf_numeric(mid, df) < 0.975 else (lo, mid)
    crit = (lo + hi) / 2
    for r in rows:
        assert r["statistic"] == pytest.approx(r["estimate"] / r["std_error"], rel=1e-12)
        if abs(r["statistic"]) < 8:
            assert r["p_value"] == pytest.approx(2 * (1 - _t_cdf_numeric(abs(r["statistic"]), df)), abs=1e-6)
        assert r["ci_low"] == pytest.approx(r["estimate"] - crit * r["std_error"], rel=1e-6)
        assert r["ci_high"] == pytest.approx(r["estimate"] + crit * r["std_error"], rel=1e-6)


def test_mixed_fixed_effect_columns(spark, small):
    for r in store.mixed_fixed_effects(spark, small).collect():
        z = r["estimate"] / r["std_error"]
        assert r["statistic"] == pytest.approx(z, rel=1e-12)
        assert r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9, abs=1e-300)
        assert r["ci_low"] == pytest.approx(r["estimate"] - 1.959963984540054 * r["std_error"], rel=1e-12)


def test_panel_inference_columns(spark, small):
    rows = store.ols_panel_inference(spark, small).collect()
    df = store.panel_model_rows(spark, small).count() - 3
    for r in rows:
        assert r["statistic"] == pytest.approx(r["estimate"] / r["std_error"], rel=1e-12)
        if abs(r["statistic"]) < 8:
            assert r["p_value"] == pytest.approx(2 * (1 - _t_cdf_numeric(abs(r["statistic"]), df)), abs=1e-6)
        half = (r["ci_high"] - r["ci_low"]) / 2
        assert _t_cdf_numeric(half / r["std_error"], df) == pytest.approx(0.975, abs=1e-6)
