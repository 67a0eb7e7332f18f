"""Distributed operators against plain NumPy and pandas on made-up data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslift.operators.ordering import ordered_positions
from saleslift.operators.panel import latest_version, sales_version_order
from saleslift.operators.quantiles import approx_quantiles, cumulative_counts, exact_quantiles


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(1)
    hot = pd.DataFrame({"g": 1, "v": np.round(rng.normal(0, 10, 6000), 2)})
    small = pd.DataFrame({"g": rng.integers(2, 40, 700), "v": rng.exponential(5, 700)})
    single = pd.DataFrame({"g": [99], "v": [3.5]})
    pdf = pd.concat([hot, small, single], ignore_index=True)
    df = spark.createDataFrame(pdf)
    fracs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = [f"q{i}" for i in range(len(fracs))]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", fracs, names).collect()}
    for g, grp in pdf.groupby("g"):
        expected = np.quantile(grp.v.to_numpy(), fracs)
        assert got[g]["n"] == len(grp)
        assert [got[g][n] for n in names] == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_cumulative_counts_of_a_column_with_two_values(spark):
    """A group's copies of a value are one row from the start, wherever they lie."""
    df = spark.range(0, 30_000, 1, 16).select(F.lit(None).cast("int").alias("g"), (F.col("id") % 3 == 0).cast("int").alias("v"))
    rows = cumulative_counts(df, ["g"], "v").orderBy("value").collect()
    assert [tuple(r) for r in rows] == [(None, 0.0, 20_000, 0, 30_000), (None, 1.0, 10_000, 20_000, 30_000)]
    row = exact_quantiles(df, [], "v", [0.5, 0.66667, 1.0], ["a", "b", "c"]).first()
    assert row.n == 30_000 and row.a == 0.0 and 0 < row.b <= 1 and row.c == 1.0


def test_approx_quantiles_are_values_within_rank_tolerance(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 5000), "v": rng.normal(0, 1, 5000)})
    got = approx_quantiles(spark.createDataFrame(pdf), ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"]).collect()
    for r in got:
        vals = np.sort(pdf[pdf.g == r["g"]].v.to_numpy())
        n = len(vals)
        for f, name in [(0.1, "a"), (0.5, "b"), (0.9, "c")]:
            rank = int(np.searchsorted(vals, r[name])) + 1
            assert vals[rank - 1] == r[name]
            assert abs(rank - f * n) <= 0.01 * n + 1


def test_ordered_positions_match_a_sort(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.integers(0, 5, 2000), "b": rng.permutation(2000)})
    out = ordered_positions(spark.createDataFrame(pdf).repartition(7), ["a", "b"]).collect()
    expected = pdf.sort_values(["a", "b"]).reset_index(drop=True)
    assert [r["position"] for r in out] == list(range(1, 2001))
    assert [(r["a"], r["b"]) for r in out] == list(zip(expected.a, expected.b))


def test_latest_version_rule(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2012, 1, 1), dt.datetime(2012, 2, 1)
    # Made-up loads of one key: a restatement, a re-sent copy and a NULL value.
    rows = [
        (1, 1, dt.date(2012, 1, 6), False, 5.0, t0, "a"),
        (1, 1, dt.date(2012, 1, 6), False, 7.0, t1, "a"),
        (1, 1, dt.date(2012, 1, 6), False, None, t1, "z"),
        (1, 1, dt.date(2012, 1, 6), False, 7.0, t1, "a"),
        (2, 1, dt.date(2012, 1, 6), True, None, t0, "b"),
        (2, 1, dt.date(2012, 1, 6), True, None, t0, "c"),
    ]
    df = spark.createDataFrame(rows, "store_id long, dept int, week_date date, is_holiday boolean, "
                                     "weekly_sales double, loaded_at timestamp, source_file string")
    out = {r["store_id"]: r for r in latest_version(
        df, ["store_id", "dept", "week_date"], sales_version_order(),
        ["is_holiday", "weekly_sales", "loaded_at", "source_file"]).collect()}
    assert (out[1]["weekly_sales"], out[1]["source_file"]) == (7.0, "a")
    assert (out[2]["weekly_sales"], out[2]["source_file"]) == (None, "c")


def test_durbin_watson_does_not_depend_on_partitioning(spark, data_dir):
    import os

    from saleslift.plans import store

    root = os.path.join(data_dir, "sf0.001")
    first = store.ols_durbin_watson(spark, root).collect()[0]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = store.ols_durbin_watson(spark, root).collect()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = store.panel_model_rows(spark, root)
    fit = store.StoreModels(spark, root).pooled()
    pdf = rows.select("obs_date", "obs_id", (F.col("sales") - fit.prediction()).alias("e")).toPandas()
    e = pdf.sort_values(["obs_date", "obs_id"]).e.to_numpy()
    expected = np.sum(np.diff(e) ** 2) / np.sum(e * e)
    assert first["durbin_watson"] == pytest.approx(expected, rel=1e-10)
    assert second["durbin_watson"] == pytest.approx(expected, rel=1e-10)


def test_latest_version_matches_pandas_under_any_order(spark):
    import datetime as dt

    rng = np.random.default_rng(12)
    # Made-up feed rows: few keys, few load times, repeated sales values and NULLs, so ties occur.
    n = 400
    pdf = pd.DataFrame({
        "store_id": rng.integers(1, 4, n), "dept": rng.integers(1, 4, n).astype("int32"),
        "week_date": [dt.date(2012, 1, 6) + dt.timedelta(days=7 * int(k)) for k in rng.integers(0, 3, n)],
        "is_holiday": rng.random(n) < 0.5,
        "weekly_sales": np.where(rng.random(n) < 0.2, np.nan, rng.integers(0, 4, n).astype(float)),
        "loaded_at": [dt.datetime(2012, 3, 1) + dt.timedelta(hours=int(h)) for h in rng.integers(0, 3, n)],
        "source_file": [f"f{k}" for k in rng.integers(0, 3, n)],
    })
    key = ["store_id", "dept", "week_date"]
    ranked = pdf.assign(_has=pdf.weekly_sales.notna(), _ws=pdf.weekly_sales.fillna(-np.inf)).sort_values(
        [*key, "loaded_at", "_has", "_ws", "source_file", "is_holiday"])
    expected = ranked.groupby(key).tail(1)
    payload = ["is_holiday", "weekly_sales", "loaded_at", "source_file"]
    want = sorted((int(r.store_id), int(r.dept), r.week_date, bool(r.is_holiday),
                   None if np.isnan(r.weekly_sales) else float(r.weekly_sales), r.source_file)
                  for r in expected.itertuples())
    schema = ("store_id long, dept int, week_date date, is_holiday boolean, weekly_sales double, "
              "loaded_at timestamp, source_file string")
    for seed in range(3):
        shuffled = pdf.sample(frac=1, random_state=seed)
        def plain(v):
            if isinstance(v, pd.Timestamp):
                return v.to_pydatetime()
            if isinstance(v, np.generic):
                v = v.item()
            return None if isinstance(v, float) and np.isnan(v) else v

        rows = [tuple(plain(v) for v in rec) for rec in shuffled.itertuples(index=False, name=None)]
        df = spark.createDataFrame(rows, schema).repartition(seed + 2)
        got = latest_version(df, key, sales_version_order(), payload).collect()
        assert sorted((r.store_id, r.dept, r.week_date, r.is_holiday, r.weekly_sales, r.source_file)
                      for r in got) == want
