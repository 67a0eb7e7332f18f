"""Markdown effects, driver groups, the year-ahead forecast and variance sources against plain computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleslift.operators import absorbed
from saleslift.operators.absorbed import absorbed_least_squares
from saleslift.operators.mixed import group_table, summarize_groups
from saleslift.plans import drivers, ingest, store, weekly
from tests.compare import data_root


@pytest.fixture(scope="module")
def odd():
    return data_root("odd")


@pytest.fixture(scope="module")
def model(spark, odd):
    return drivers.DriverModel(spark, odd)


def _with_dummies(rows, features, unit, period):
    """Every intercept as a column of its own, and the clustered errors by their definition."""
    units = pd.get_dummies(rows[unit].astype(str).agg("-".join, axis=1), dtype=float).to_numpy()
    periods = pd.get_dummies(rows[period].astype(str), dtype=float).to_numpy()
    intercepts = np.hstack([units, periods])
    x, y = rows[features].to_numpy(float), rows["y"].to_numpy(float)
    left = lambda v: v - intercepts @ np.linalg.lstsq(intercepts, v, rcond=None)[0]
    x, y = left(x), left(y)
    inverse = np.linalg.inv(x.T @ x)
    b = inverse @ x.T @ y
    scores = pd.DataFrame(x * (y - x @ b)[:, None]).groupby(rows[unit[0]].to_numpy()).sum().to_numpy()
    return b, np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))


def _panel(rng, level=0.0):
    """Made-up sales of 6 stores and 4 departments; weeks are missing at random."""
    rows = []
    for s, d, w in np.ndindex(6, 4, 20):
        if rng.random() < 0.7:
            x1, x2 = rng.normal(5, 2), rng.normal(0, 1) + w / 10
            rows.append((s, d, dt.date(2011, 1, 7) + dt.timedelta(7 * w), x1, x2, 3 * x1 - x2 + 40 * s + 7 * d + w**2 + rng.normal() + level))
    return pd.DataFrame(rows, columns=["store", "dept", "week", "x1", "x2", "y"])


def test_absorbed_intercepts_equal_dummy_columns(spark):
    rows = _panel(np.random.default_rng(3))
    fit = absorbed_least_squares(spark.createDataFrame(rows).repartition(5), "y", ["x1", "x2"], ["store", "dept"], "week", "store")
    b, se = _with_dummies(rows, ["x1", "x2"], ["store", "dept"], "week")
    assert fit.n == len(rows)
    assert fit.slopes == pytest.approx(b, rel=1e-9) and fit.std_errors == pytest.approx(se, rel=1e-9)


def test_tasks_hold_few_rows_of_many_units():
    """6,000 made-up units of 12 weeks, more than one batch holds; some lie in two batches."""
    unit = np.repeat(np.arange(6000), 12)
    rows = pa.RecordBatch.from_pydict({"unit": unit})
    held = [t.num_rows for t in absorbed.whole_units(rows.slice(at, 10000) for at in range(0, 72000, 10000))]
    assert sum(held) == 72000 and max(held) < 10012 and all(n % 12 == 0 for n in held)
    # A unit of several batches stays whole, and so does the one after it.
    long = pa.RecordBatch.from_pydict({"unit": np.repeat([1, 2, 3], [25, 20, 1])})
    assert [t.num_rows for t in absorbed.whole_units(long.slice(at, 5) for at in range(0, 46, 5))] == [25, 20, 1]


def test_absorbed_intercepts_that_explain_a_feature(spark):
    """Made-up features that depend on the week alone, on the unit alone, or on each other."""
    rows = _panel(np.random.default_rng(4))
    rows["by week"] = pd.to_datetime(rows["week"]).dt.day / 7
    rows["by unit"] = rows["store"] * 0.1 + rows["dept"]
    rows["both"] = rows["by week"] + rows["by unit"]
    rows["twice"] = 2 * rows["x1"] + rows["both"]
    df = spark.createDataFrame(rows)
    for feature in ("by week", "by unit", "both", "twice"):
        fit = absorbed_least_squares(df, "y", ["x1", feature], ["store", "dept"], "week", "store")
        assert (fit.n, fit.slopes, fit.std_errors) == (len(rows), [None, None], [None, None]), feature
    assert absorbed_least_squares(df.where("store > 99"), "y", ["x1"], ["store", "dept"], "week", "store").slopes == [None]


def test_markdown_effect(spark, odd):
    sales = weekly.current_sales(spark, odd).select("store_id", "dept", "week_date", "is_holiday", "weekly_sales").toPandas()
    covariates = ingest.ingest_store_features(spark, odd).select("store_id", "week_date", "is_holiday", *drivers.MARKDOWNS).toPandas()
    rows = sales.dropna(subset=["weekly_sales"]).merge(covariates.fillna(dict.fromkeys(drivers.MARKDOWNS, 0.0)))
    found = drivers.markdown_sales_effect(spark, odd).collect()
    b, se = _with_dummies(rows.rename(columns={"weekly_sales": "y"}), list(drivers.MARKDOWNS), ["store_id", "dept"], "week_date")
    assert [r.markdown for r in found] == list(drivers.MARKDOWNS) and {r.n for r in found} == {len(rows)}
    assert [r.coefficient for r in found] == pytest.approx(b, rel=1e-6)
    assert [r.std_error for r in found] == pytest.approx(se, rel=1e-6)


def test_driver_groups(spark, odd, model):
    """Errors recomputed row by row from the same posterior means."""
    found = {r.left_out: r for r in drivers.driver_group_value(spark, odd).collect()}
    assert found.keys() == {"none", *drivers.DRIVER_GROUPS}
    z = model.standardized().toPandas()
    sd = model.stats.scaler.sd[-1]
    for name, group in {"none": (), **drivers.DRIVER_GROUPS}.items():
        features = [c for c in drivers.FEATURES if c not in group]
        data = model.stats.gaussian_data(features)
        train = z[z["split"] == "train"]
        x = np.column_stack([np.ones(len(train)), train[[f"z_{c}" for c in features]]])
        assert np.allclose(data.xtx, x.T @ x, atol=1e-6 * len(x))
        b, _ = drivers.fit_bayes(data, ("intercept", *features)).coefficient_moments()
        for side in ("train", "test"):
            part = z[z["split"] == side]
            error = part["z_weekly_sales"] - b[0] - part[[f"z_{c}" for c in features]] @ b[1:]
            assert found[name][f"{side}_rmse"] == pytest.approx(sd * math.sqrt((error**2).mean()), rel=1e-8)
        assert found[name].train_rmse >= found["none"].train_rmse * (1 - 1e-4)


def test_no_rows_have_no_error():
    assert drivers.equation_rmse(None, 1.0, {}) is None


def test_year_ahead_forecast(spark, odd, model):
    """Each series walked in order, one week after the other."""
    table = drivers.with_numbers(
        weekly.feature_rows(spark, odd, include_current=False)
        .withColumn("filled", ~F.isnan("temperature") & ~F.isnan("fuel_price") & F.expr(" AND ".join(
            f"{c} IS NOT NULL" for c in weekly.FEATURE_COLUMNS if c not in ("weekly_sales", "weekly_sales_lag_1", "rolling_4")))))
    intercept, slopes = model.stats.raw_equation(model.posterior)
    expected = {}
    for key, rows in table.toPandas().sort_values("week_date").groupby(["store_id", "dept"]):
        ahead = rows["week_date"] >= dt.date(2012, 1, 1)
        sales = rows.loc[~ahead, "weekly_sales"].dropna().tolist()
        if not sales:
            continue
        for step, (_, r) in enumerate(rows[ahead & rows["filled"].eq(True)].iterrows(), 1):
            given = {**r, "weekly_sales_lag_1": sales[-1], "rolling_4": np.mean(sales[-4:])}
            sales.append(intercept + sum(b * given[c] for c, b in slopes.items()))
            expected[(*key, r["week_date"])] = (step, sales[-1])
    found = {tuple(r[:3]): r for r in drivers.year_ahead_sales_forecast(spark, odd).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, (step, predicted) in expected.items():
        assert found[key].step == step and found[key].predicted_sales == pytest.approx(predicted, rel=1e-8, abs=1e-6)


def test_forecast_ahead_ignores_later_sales(spark):
    """Two made-up series: one with two known weeks, one that only starts in 2012."""
    day = lambda i: dt.date(2011, 12, 23) + dt.timedelta(7 * i)
    rows = lambda later: spark.createDataFrame(
        [(1, 1, day(0), 10.0, 1.0), (1, 1, day(1), 20.0, 1.0), (1, 1, day(2), later, 1.0), (1, 1, day(3), later, None),
         (1, 1, day(4), None, 2.0), (2, 1, day(2), later, 1.0)],
        "store_id int, dept int, week_date date, weekly_sales double, known double")
    first, second = ([tuple(r) for r in drivers.forecast_ahead(rows(v), F.col("known"), 0.5, 0.1).orderBy("step").collect()]
                     for v in (5.0, 500.0))
    assert [r[3] for r in first] == [1, 2] and first[1][4] is None
    assert [r[5] for r in first] == pytest.approx([12.5, 2 + 6.25 + 0.1 * 42.5 / 3])
    assert [r[5] for r in second] == [r[5] for r in first]


def test_variance_sources(spark, odd):
    found = {(r.method, r.source): r for r in store.sales_variance_sources(spark, odd).collect()}
    rows = store.panel_model_rows(spark, odd).toPandas()
    for method in ("ml", "reml"):
        fit = store.StoreModels(spark, odd).mixed(method)
        marketing = np.var(rows[["ad_spend", "promotion"]].to_numpy() @ fit.beta[1:])
        variances = {"marketing": marketing, "store": fit.tau2, "other": fit.sigma2}
        for source, v in variances.items():
            r = found[method, source]
            assert r.converged and r.variance == pytest.approx(v, rel=1e-9) and r.share == pytest.approx(v / sum(variances.values()))


def test_variance_sources_of_one_store(spark):
    """One made-up store: tau2 is 0 by maximum likelihood, and undetermined by restricted maximum likelihood."""
    rng = np.random.default_rng(8)
    rows = [(1, float(a), int(p), float(a + p + e)) for a, p, e in zip(rng.normal(9, 2, 30), rng.integers(0, 2, 30), rng.normal(size=30))]
    df = spark.createDataFrame(rows, "store_id long, ad_spend double, promotion int, sales double")
    summary = summarize_groups(group_table(df, "sales", ["ad_spend", "promotion"], "store_id"), 3)
    ml, reml = (store.variance_sources(summary, m) for m in ("ml", "reml"))
    assert [r[4] for r in ml] == [True] * 3 and ml[1][2] == 0.0 and sum(r[3] for r in ml) == pytest.approx(1)
    assert [r[2:] for r in reml] == [(None, None, False)] * 3
    assert [r[2:] for r in store.variance_sources(None, "ml")] == [(None, None, False)] * 3
