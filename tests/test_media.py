"""Media-mix, regional and delivery jobs against plain computations of the same results."""

from __future__ import annotations

import itertools
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from saleslift.operators.mixed import fit_mixed, fit_mixed_parts, group_table
from saleslift.plans import drivers, ingest, media, store
from saleslift.sources.tables import SchemaMismatch
from tests.compare import data_root

BUDGETS = ["tv_budget", "radio_budget", "newspaper_budget"]


@pytest.fixture(scope="module")
def odd():
    return data_root("odd")


@pytest.fixture(scope="module")
def budgets(odd):
    """Distinct complete observations."""
    rows = pd.read_parquet(f"{odd}/ad_budgets.parquet").drop_duplicates()
    return rows.dropna(subset=[*BUDGETS, "sales"])


def _least_squares(rows, columns):
    x = np.column_stack([np.ones(len(rows)), rows[columns]])
    beta, *_ = np.linalg.lstsq(x, rows["sales"], rcond=None)
    return x, beta


def test_channel_returns_per_kind_of_market(spark, odd, budgets):
    markets = pd.read_parquet(f"{odd}/market_master.parquet")
    rows = budgets.merge(markets, on="market_id", how="left")
    expected = {}
    for attribute in ["region_code", "market_size", "channel_mix", "all"]:
        kind = "all" if attribute == "all" else rows[attribute].fillna("").str.strip().str.lower().replace("", "unknown")
        for value, part in rows.assign(kind=kind).groupby("kind"):
            x, beta = _least_squares(part, BUDGETS)
            if np.linalg.matrix_rank(x) < 4:
                expected |= {(attribute, value, c): (len(part), None, None, None) for c in media.CHANNELS}
                continue
            e = part["sales"] - x @ beta
            se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (e @ e) / (len(part) - 4)) if len(part) > 4 else [None] * 4
            for i, c in enumerate(media.CHANNELS, 1):
                expected[attribute, value, c] = (len(part), beta[i], se[i], 1 + int(sum(beta[1:] > beta[i])))
    found = {tuple(r[:3]): tuple(r[3:]) for r in media.market_channel_returns(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for key, (n, beta, se, rank) in expected.items():
        assert found[key][0] == n and found[key][3] == rank, key
        assert found[key][1] == (None if beta is None else pytest.approx(beta, rel=1e-6, abs=1e-9)), key
        assert found[key][2] == (None if se is None else pytest.approx(se, rel=1e-6)), key


def test_channel_returns_without_enough_rows(spark):
    """Made-up markets: one has three rows, one has four, one never changes its radio budget."""
    rng = np.random.default_rng(1)
    rows = [("three", *rng.normal(10, 2, 4).tolist()) for _ in range(3)]
    rows += [("four", *rng.normal(10, 2, 4).tolist()) for _ in range(4)]
    rows += [("flat", float(rng.normal()), 0.1, *rng.normal(10, 2, 2).tolist()) for _ in range(9)]
    df = spark.createDataFrame(rows, "kind string, tv_budget double, radio_budget double, newspaper_budget double, sales double")
    found = {(r.attribute, r.kind): r for r in media.channel_returns_by(df.repartition(5), ["kind"]).collect()}
    assert found["kind", "three"].coefficient is None and found["kind", "three"].n == 3
    assert found["kind", "flat"].coefficient is None and found["kind", "flat"]["rank"] is None
    assert found["kind", "four"].coefficient is not None and found["kind", "four"].std_error is None
    assert found["all", "all"].n == 16 and found["all", "all"].std_error > 0


def _adstock(rows, column, decay):
    """Carry-over by its definition: every earlier week of the market, decayed by its distance."""
    weekly = rows.groupby(["market_id", "week_date"])[column].sum()
    out = {}
    for market, series in weekly.groupby(level=0):
        days = pd.to_datetime(series.index.get_level_values(1)).to_numpy()
        age = (days[:, None] - days[None, :]).astype("timedelta64[D]").astype(int) / 7
        out |= dict(zip(series.index, np.where(age >= 0, decay ** np.maximum(age, 0), 0) @ series.to_numpy()))
    return [out[k] for k in zip(rows["market_id"], rows["week_date"])]


def test_decay_search(spark, odd, budgets):
    rows = budgets[(budgets[BUDGETS] >= 0).all(axis=1)].copy()
    for c, d in itertools.product(BUDGETS, media.DECAYS):
        rows[f"{c} {d}"] = _adstock(rows, c, d)
    train = pd.to_datetime(rows["week_date"]) < "2012-01-01"
    expected = {}
    for decays in itertools.product(media.DECAYS, repeat=3):
        columns = [f"{c} {d}" for c, d in zip(BUDGETS, decays)]
        _, beta = _least_squares(rows[train], columns)
        e = rows["sales"] - beta[0] - rows[columns] @ beta[1:]
        expected[decays] = [math.sqrt((e[side] ** 2).mean()) for side in (train, ~train)]
    found = {tuple(r[:3]): tuple(r[3:]) for r in media.adstock_decay_search(spark, odd).collect()}
    assert len(found) == 64 and found.keys() == expected.keys()
    order = sorted(test for _, test in expected.values())
    for decays, (fit, test) in expected.items():
        assert found[decays] == (pytest.approx(fit, rel=1e-9), pytest.approx(test, rel=1e-9), order.index(test) + 1)


def test_media_mix(spark, odd, budgets):
    """With thousands of rows the prior hardly counts: least squares gives the posterior within a tenth of its sd."""
    rows = budgets[(budgets[BUDGETS] >= 0).all(axis=1)].copy()
    logs = pd.DataFrame({c: np.log1p(_adstock(rows, c, 0.5)) for c in BUDGETS}, index=rows.index)
    x, beta = _least_squares(logs.assign(sales=rows["sales"]), BUDGETS)
    e = rows["sales"] - x @ beta
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (e @ e) / (len(rows) - 4))
    found = media.bayesian_media_mix(spark, odd).collect()
    assert [r.channel for r in found] == list(media.CHANNELS)
    for i, (r, c) in enumerate(zip(found, BUDGETS), 1):
        unit = logs[c].sum() / rows[c].sum()
        assert r.total_spend == pytest.approx(rows[c].sum(), rel=1e-12)
        assert abs(r.mean - beta[i] * unit) < 0.1 * r.sd and r.sd == pytest.approx(se[i] * unit, rel=0.05)
        assert r.hdi_low == pytest.approx(r.mean - 1.8808 * r.sd, abs=0.1 * r.sd)
        assert r.hdi_high == pytest.approx(r.mean + 1.8808 * r.sd, abs=0.1 * r.sd)
        assert r.prob_positive == pytest.approx(0.5 * math.erfc(-r.mean / r.sd / math.sqrt(2)), abs=0.01)


def test_media_mix_with_an_unused_channel(spark):
    """Made-up weeks without any radio advertising."""
    rng = np.random.default_rng(4)
    rows = [(i, 1, f"2011-{1 + i // 4:02d}-{1 + 7 * (i % 4):02d}", float(t), 0.0, float(n), float(2 * t + n))
            for i, (t, n) in enumerate(rng.uniform(1, 9, (40, 2)))]
    df = spark.createDataFrame(rows, "obs_id long, market_id long, week_date string, tv_budget double, radio_budget double, "
                                     "newspaper_budget double, sales double").withColumn("week_date", media.F.to_date("week_date"))
    _, found = media.saturated_mix(df)
    assert found[1] == ("radio", 0.0, None, None, None, None, None)
    assert found[0][2] > 0 and found[0][6] > 0.99


def test_forecast_accuracy(spark, odd):
    forecast = drivers.weekly_sales_forecast(spark, odd)
    stores = spark.read.parquet(f"{odd}/store_master.parquet")
    con = duckdb.connect()
    con.register("forecast", forecast.toPandas())
    con.execute(f"CREATE VIEW store_master AS SELECT * FROM read_parquet('{odd}/store_master.parquet')")
    expected = {r[:2]: r[2:] for r in con.execute(drivers.WEEKLY_FORECAST_ERRORS_SQL).fetchall()}
    found = {tuple(r[:2]): tuple(r[2:]) for r in drivers.forecast_errors(forecast, stores).collect()}
    assert found == {k: (n, pytest.approx(rmse), pytest.approx(mae)) for k, (n, rmse, mae) in expected.items()}
    again = {tuple(r[:2]): tuple(r[2:]) for r in drivers.weekly_forecast_accuracy(spark, odd).collect()}
    assert again == {k: (v[0], pytest.approx(v[1]), pytest.approx(v[2])) for k, v in found.items()}
    for level in ("store_type", "store"):
        assert sum(v[0] for k, v in found.items() if k[0] == level) == forecast.count()


def test_regional_fits_equal_fits_to_each_region_alone(spark, odd):
    regions = pd.read_parquet(f"{odd}/store_master.parquet").set_index("store_id")["region_code"]
    panel = store.panel(spark, odd)
    found = {r.region_code: r for r in store.regional_marketing_effects(spark, odd).collect()}
    assert found.keys() == set(regions)
    for region, r in found.items():
        alone = panel.where(panel.store_id.isin(regions.index[regions == region].tolist()))
        fit, _ = fit_mixed(alone, "sales", ["ad_spend", "promotion"], "store_id", "ml")
        assert (r.n, r.stores, r.converged) == (fit.summary.n, fit.summary.groups, True)
        assert [r.ad_spend_effect, r.promotion_effect] == pytest.approx(fit.beta[1:], rel=1e-9)
        assert [r.ad_spend_std_error, r.promotion_std_error] == pytest.approx(fit.std_errors()[1:], rel=1e-9)
        assert (r.sigma2, r.tau2) == (pytest.approx(fit.sigma2, rel=1e-9), pytest.approx(fit.tau2, rel=1e-6))


def test_parts_without_a_maximum_leave_the_others_unaffected(spark):
    """Made-up regions: most can't determine the model, each for a reason of its own."""
    rng = np.random.default_rng(2)
    rows = []

    def region(name, stores, size, x2=lambda i: float(i % 3 == 0), noise=30.0):
        for s in range(stores):
            u = rng.normal(0, 50)
            for i in range(size):
                x1 = rng.uniform(10, 20)
                rows.append((name, f"{name}{s}", x1, x2(i + s), 5 + 2 * x1 + 7 * x2(i + s) + u + rng.normal(0, noise)))

    region("fit", 12, 20)
    region("one store", 1, 20)
    region("flat promotion", 6, 20, x2=lambda i: 1.0)
    region("single rows", 30, 1)
    region("no noise", 6, 10, noise=0.0)
    region("saturated", 2, 2)
    region("two rows", 1, 2)
    df = spark.createDataFrame(rows, "region string, store string, x1 double, x2 double, y double")
    places = df.select("region", "store").distinct()
    groups = group_table(df, "y", ["x1", "x2"], "store").join(places, "store")
    found = {r.region: r for r in fit_mixed_parts(groups, ["x1", "x2"], ["region"]).collect()}
    assert {k for k, r in found.items() if r.converged} == {"fit", "one store"}
    assert found["one store"].tau2 == 0.0
    for name, r in found.items():
        if not r.converged:
            assert r.sigma2 is None and r.tau2 is None and r.estimates == r.std_errors == [None] * 3
    alone, _ = fit_mixed(df.where("region = 'fit'"), "y", ["x1", "x2"], "store", "ml")
    assert found["fit"].estimates == pytest.approx(alone.beta, rel=1e-9)


def _deliver(folder, text):
    path = os.path.join(folder, "delivery.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


HEADER = ",market_id,week_date,TV Ad Budget ($),Radio Ad Budget ($),Newspaper Ad Budget ($),Sales ($)"


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
def test_delivered_csv(spark, tmp_path, end):
    """A made-up delivery with a repeated row, an empty field, the text NaN and a column without values."""
    lines = [HEADER, "1,7,2011-01-07,230.1,,NaN,22.1", "2,7,2011-01-14,44,,45.1,1e-3", "2,7,2011-01-14,44,,45.1,1e-3",
             "3000000000,8,2011-01-07,1.0E10,,,0.1"]
    found = ingest.load_delivered_budgets(spark, _deliver(tmp_path, end.join(lines) + end))
    assert dict(found.dtypes) == {"obs_id": "bigint", "market_id": "bigint", "week_date": "date", "tv_budget": "double",
                                  "radio_budget": "double", "newspaper_budget": "double", "sales": "double"}
    rows = {r.obs_id: r for r in found.collect()}
    assert found.count() == 3 and rows.keys() == {1, 2, 3_000_000_000}
    assert math.isnan(rows[1].newspaper_budget) and rows[3_000_000_000].newspaper_budget is None
    assert rows[1].radio_budget is None and rows[2].sales == 0.001 and rows[3_000_000_000].tv_budget == 1e10


def test_delivery_with_another_header_fails(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="Sales"):
        ingest.load_delivered_budgets(spark, _deliver(tmp_path, HEADER.replace("Sales ($)", "Revenue") + "\r1,7,2011-01-07,1,2,3,4\r"))
