"""Small inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import Window

from saleslift.operators import clean, split
from saleslift.operators.features import fit_scaler, standardize
from saleslift.operators.mixed import fit_mixed, group_effects
from saleslift.operators.ols import fit_ols
from saleslift.operators.panel import date_parts, lag_value, previous_period_value, rolling_mean
from saleslift.operators.quantiles import box_stats


def test_least_squares_small_case(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])], "x double, y double")
    fit = fit_ols(df, "y", ["x"])
    assert fit.intercept == pytest.approx(2.2)
    assert fit.slopes[0] == pytest.approx(0.6)
    se = fit.std_errors()
    assert se[0] == pytest.approx(0.938083, abs=1e-6)
    assert se[1] == pytest.approx(0.282843, abs=1e-6)
    assert fit.r2 == pytest.approx(0.6)
    assert math.sqrt(fit.rss / fit.n) == pytest.approx(0.692820, abs=1e-6)
    assert fit.fit_stats_row()["aic"] == pytest.approx(14.519539, abs=1e-6)


@pytest.mark.parametrize("method,tau2,effect", [("reml", 15.0, 3.75), ("ml", 29.0 / 3.0, 3.625)])
def test_random_intercept_small_case(spark, method, tau2, effect):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0), (2, 7.0), (3, 9.0), (3, 11.0)], "g int, y double")
    fit, groups = fit_mixed(df, "y", [], "g", method)
    assert fit.beta[0] == pytest.approx(6.0)
    assert fit.sigma2 == pytest.approx(2.0)
    assert fit.tau2 == pytest.approx(tau2)
    effects = sorted(r["effect"] for r in group_effects(fit, groups, "g").collect())
    assert effects == pytest.approx([-effect, 0.0, effect])


def _series(spark):
    rows = [(1, dt.date(2012, 1, 6) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate([10, 20, 30, 40, 50])]
    return spark.createDataFrame(rows, "s int, d date, v double")


def test_lag_and_rolling_means(spark):
    w = Window.partitionBy("s").orderBy("d")
    out = _series(spark).select(
        "d", lag_value("v", w).alias("lag"), rolling_mean("v", w, 4, True).alias("r4"),
        rolling_mean("v", w, 4, False).alias("r4p"), previous_period_value("v", "d", w, 7).alias("pw"),
    ).orderBy("d").collect()
    assert [r["lag"] for r in out] == [None, 10, 20, 30, 40]
    assert [r["r4"] for r in out] == [10, 15, 20, 25, 35]
    assert [r["r4p"] for r in out] == [None, 10, 15, 20, 25]
    assert [r["pw"] for r in out] == [None, 10, 20, 30, 40]


def test_previous_week_is_null_across_a_gap(spark):
    rows = [(1, dt.date(2012, 1, 6), 1.0), (1, dt.date(2012, 1, 20), 2.0), (1, dt.date(2012, 1, 27), 3.0)]
    w = Window.partitionBy("s").orderBy("d")
    out = spark.createDataFrame(rows, "s int, d date, v double").select(
        "d", previous_period_value("v", "d", w, 7).alias("pw"), lag_value("v", w).alias("lag")).orderBy("d").collect()
    assert [r["pw"] for r in out] == [None, None, 2.0]
    assert [r["lag"] for r in out] == [None, 1.0, 2.0]


def test_low_value_repair(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, None), (5, float("nan"))], "k int, sales double")
    out = {r["k"]: r["fixed"] for r in clean.replace_below_with_mean(df, "sales", 2.0, "fixed").collect()}
    assert out[1] == 3.0 and out[2] == 2.0 and out[3] == 4.0 and out[4] is None and math.isnan(out[5])


def test_at_least_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),), (2.0,)], "sales double")
    assert sorted(r["sales"] for r in clean.at_least(df, "sales", 2.0).collect()) == [2.0, 2.0]


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = fit_scaler(df, ["x", "c"])
    out = [(r["z_x"], r["z_c"]) for r in standardize(df, stats, []).collect()]
    assert [z for z, _ in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [c for _, c in out] == [0.0, 0.0, 0.0]


def test_drop_then_convert_then_fill(spark):
    # Covariate text made up for the test: the NA marker, a number and a missing value.
    df = spark.createDataFrame([("NA",), ("1.5",), (None,)], "m string")
    kept = clean.drop_incomplete(df)
    assert sorted(r["m"] for r in clean.text_to_number_or_zero(kept, ["m"]).collect()) == [0.0, 1.5]


def test_sentinel_and_decimal_reading(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("-1.5",), ("+2",), ("1e5",), ("abc",), (".5",)], "m string")
    out = [r["m"] for r in clean.sentinel_to_null(df, ["m"]).collect()]
    assert out == [None, None, -1.5, 2.0, None, None, 0.5]


def test_date_parts_pair_calendar_year_with_iso_week(spark):
    row = spark.createDataFrame([(dt.date(2011, 1, 1),)], "d date").select(*date_parts("d")).collect()[0]
    assert (row["year"], row["month"], row["week"]) == (2011, 1, 52)


def test_box_statistics(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 100]], "g int, v double")
    row = box_stats(df, ["g"], "v").collect()[0]
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (1.0, 4.0, 1)


def test_box_statistics_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (2, 5.0)], "g int, v double")
    rows = {r["g"]: r for r in box_stats(df, ["g"], "v").collect()}
    assert rows[None]["median"] == 2.0 and rows[None]["n"] == 2 and rows[2]["n"] == 1


def test_hash_split_matches_md5_rule(spark):
    ids = list(range(1, 200)) + [10**12, 0]
    df = spark.createDataFrame([(i,) for i in ids], "obs_id long")
    got = {r["obs_id"]: r["split"] for r in split.hash_split(df, "obs_id", 42, 80).collect()}
    for i in ids:
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == ("train" if h < 80 else "test")


def test_time_split_drops_null_dates(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 31),), (dt.date(2012, 1, 1),), (None,)], "d date")
    out = sorted((r["d"], r["split"]) for r in split.time_split(df, "d", dt.date(2012, 1, 1)).collect())
    assert out == [(dt.date(2011, 12, 31), "train"), (dt.date(2012, 1, 1), "test")]


def test_adstock_recurrence(spark):
    from saleslift.operators.features import adstock

    weeks = [dt.date(2012, 1, 6), dt.date(2012, 1, 13), dt.date(2012, 1, 27)]
    rows = [(1, 1, weeks[0], 8.0), (2, 1, weeks[1], None), (3, 1, weeks[1], 4.0), (4, 1, weeks[2], float("nan")),
            (5, 2, weeks[0], 1.0)]
    df = spark.createDataFrame(rows, "obs long, m long, d date, x double")
    out = {r["obs"]: r["a"] for r in adstock(df, "m", "d", "obs", {"a": "x"}, 0.5).collect()}
    # week 1: 8; week 2: 4 + 0.5 * 8 = 8; week 4 (two weeks later): 0 + 0.25 * 8 = 2.
    assert out == {1: 8.0, 2: 8.0, 3: 8.0, 4: 2.0, 5: 1.0}
