"""Media mix: how long advertising works, where it saturates, and what it returns in each kind of market.

Jobs over ``ad_budgets`` and ``market_master``.  Every model here is solved
from counts, means and co-moments that one pass over the rows gives, however
many models are compared.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.functions.columns import strip_space
from saleslift.functions.values import small_frame
from saleslift.operators.bayes import BayesPosterior, GaussianData, fit_bayes, posterior_draws
from saleslift.operators.features import adstock
from saleslift.operators.moments import Moments, compute_moments, merge_moments, moment_exprs, moments_from_row, moments_by
from saleslift.operators.ols import CollinearFeatures, OLSFit, ols_from_moments
from saleslift.plans.channel import ADSTOCK_DECAY, BUDGETS, CHANNELS, LABEL, complete_budgets
from saleslift.session import run_dir
from saleslift.sources.tables import read_table

DECAYS = (0.0, 0.25, 0.5, 0.75)
TEST_FROM = "2012-01-01"
ATTRIBUTES = ("region_code", "market_size", "channel_mix")
PRIOR_SD = NOISE_SD = 10.0
HDI_PROB = 0.94
CHAINS, DRAWS = 4, 1000


def usable_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Complete observations without a negative budget: the rows that the ingest job publishes."""
    rows = complete_budgets(spark, root)
    for budget in BUDGETS:
        rows = rows.where(F.col(budget) >= 0)
    return rows


def solved(m: Moments, label: str, features: list[str]) -> OLSFit | None:
    """The least-squares fit, or None where the rows don't determine every coefficient."""
    try:
        return ols_from_moments(m, label, features) if m.n else None
    except CollinearFeatures:
        return None


# -- channels across kinds of market ---------------------------------------------

def channel_returns_by(rows: DataFrame, attributes: list[str]) -> DataFrame:
    """Least squares of sales on the three budgets within each value of each attribute, and over all rows.

    The rows are reduced once, to the moments of every combination of the
    attributes' values.  Those few combinations are then merged for each
    (attribute, kind), so no row is read or shipped more than once.
    """
    columns = [*BUDGETS, LABEL]
    cells = rows.groupBy(*attributes).agg(*moment_exprs(columns))
    groups = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("kind")) for a in attributes]
    groups.append(F.struct(F.lit("all").alias("attribute"), F.lit("all").alias("kind")))
    spread = cells.select(F.inline(F.array(*groups)), *[c for c in cells.columns if c not in attributes])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        m = merge_moments([moments_from_row(r, columns) for _, r in pdf.iterrows()])
        found = solved(m, LABEL, list(BUDGETS))
        slopes = [math.nan] * len(CHANNELS) if found is None else [float(b) for b in found.slopes]
        errors = [None] * len(CHANNELS) if found is None else found.std_errors()[1:]
        out = pd.DataFrame({
            "attribute": pdf["attribute"].iloc[0], "kind": pdf["kind"].iloc[0], "channel": list(CHANNELS), "n": m.n,
            "coefficient": slopes, "std_error": np.array(errors, dtype=float),
            "rank": [None if found is None else 1 + sum(other > b for other in slopes) for b in slopes],
        })
        return out.astype({"rank": "Int32"})

    fitted = spread.groupBy("attribute", "kind").applyInPandas(
        fit, "attribute string, kind string, channel string, n long, coefficient double, std_error double, rank int")
    return fitted.select("attribute", "kind", "channel", "n", F.nanvl("coefficient", F.lit(None)).alias("coefficient"),
                         F.nanvl("std_error", F.lit(None)).alias("std_error"), "rank")


def market_channel_returns(spark: SparkSession, root: str) -> DataFrame:
    """What each channel returns in each region, size and channel mix of market, and with all markets pooled.

    A market without a value, or missing from the market table, is of kind
    'unknown'.
    """
    markets = read_table(spark, root, "market_master").select("market_id", *ATTRIBUTES)
    rows = complete_budgets(spark, root).join(markets, "market_id", "left")
    kinds = {a: F.coalesce(F.nullif(F.lower(strip_space(a)), F.lit("")), F.lit("unknown")) for a in ATTRIBUTES}
    return channel_returns_by(rows.withColumns(kinds), list(ATTRIBUTES))


# -- carry-over --------------------------------------------------------------------

def mean_squared_error(fit: OLSFit, m: Moments) -> float:
    """Of the fit on the rows that ``m`` describes: squared mean residual plus residual variance."""
    x, y = [m.index(f) for f in fit.features], m.index(fit.label)
    b = np.nan_to_num(fit.slopes)
    offset = m.mean[y] - fit.intercept - b @ m.mean[x]
    return float(offset**2 + max(0.0, m.cov[y, y] - 2 * b @ m.cov[x, y] + b @ m.cov[np.ix_(x, x)] @ b))


def compare_decays(rows: DataFrame, decays: tuple[float, ...], test_from: str) -> list[tuple]:
    """(tv, radio and newspaper decay, training and test RMSE) for every combination of decays.

    One pass gives the co-moments of every channel carried over at every
    decay; all models are solved from them.
    """
    names = {(c, d): f"{c}_{i}" for c in CHANNELS for i, d in enumerate(decays)}
    carried = adstock(
        rows, "market_id", "week_date", "obs_id", {name: CHANNELS[c] for (c, _), name in names.items()},
        {name: d for (_, d), name in names.items()}, keep=[LABEL],
    )
    sides = moments_by(carried, [*names.values(), LABEL], F.when(F.col("week_date") < test_from, "train").otherwise("test"))
    out = []
    for combination in itertools.product(decays, repeat=len(CHANNELS)):
        features = [names[c, d] for c, d in zip(CHANNELS, combination)]
        fit = solved(sides["train"].select([*features, LABEL]), LABEL, features) if "train" in sides else None
        errors = [math.sqrt(mean_squared_error(fit, sides[s])) if fit and s in sides else None for s in ("train", "test")]
        out.append((*combination, *errors))
    return out


def adstock_decay_search(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of carry-over rates, ranked by its error on the weeks from 2012 on.

    Where the training rows can't determine a model, its errors are NULL.
    """
    found = compare_decays(usable_budgets(spark, root), DECAYS, TEST_FROM)
    tests = [row[-1] for row in found if row[-1] is not None]
    ranked = [(*row, None if row[-1] is None else 1 + sum(t < row[-1] for t in tests)) for row in found]
    return small_frame(
        spark, ranked,
        "tv_decay double, radio_decay double, newspaper_decay double, train_rmse double, test_rmse double, rank int")


# -- carry-over and saturation -------------------------------------------------------

def saturated_mix(rows: DataFrame) -> tuple[BayesPosterior | None, list[tuple]]:
    """The posterior of standardised sales on log carry-over, and each channel's return on spend.

    A return is the fitted sales per unit spent, compared with no
    advertising; NULL where a channel's carry-over never varies.
    """
    stock = {f"{c}_stock": b for c, b in CHANNELS.items()}
    carried = adstock(rows, "market_id", "week_date", "obs_id", stock, ADSTOCK_DECAY, keep=[*BUDGETS, LABEL])
    logs = {s: F.log1p(s) for s in stock}
    m = compute_moments(carried.withColumns(logs), [*stock, LABEL, *BUDGETS])
    if not m.n:
        return None, [(c, None, None, None, None, None, None) for c in CHANNELS]
    model = m.select([*stock, LABEL])
    sd = np.sqrt(np.diag(model.cov))
    scale = np.divide(1.0, sd, out=np.zeros(len(sd)), where=sd > 0)
    corr = model.cov * np.outer(scale, scale)
    xtx = m.n * np.block([[np.ones((1, 1)), np.zeros((1, 3))], [np.zeros((3, 1)), corr[:3, :3]]])
    data = GaussianData(m.n, xtx, m.n * np.append(0.0, corr[:3, 3]), m.n * corr[3, 3])
    post = fit_bayes(data, ("intercept", *[f"beta[{c}]" for c in CHANNELS]), PRIOR_SD, NOISE_SD)
    means, sds = post.coefficient_moments()
    out = []
    for i, (channel, budget) in enumerate(CHANNELS.items()):
        spend = m.n * float(m.mean[m.index(budget)])
        if not sd[i] > 0:
            out.append((channel, spend, None, None, None, None, None))
            continue
        unit = float(sd[3] / sd[i] * m.n * model.mean[i] / spend)
        low, high = post.interval(i + 1, HDI_PROB)
        out.append((channel, spend, means[i + 1] * unit, sds[i + 1] * unit, low * unit, high * unit, post.prob_positive(i + 1)))
    return post, out


def bayesian_media_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's return on spend with carry-over and saturation, and the chance that it is positive.

    The posterior draws are published under the shared folder.
    """
    post, rows = saturated_mix(usable_budgets(spark, root))
    if post is not None:
        posterior_draws(spark, post, CHAINS, DRAWS).write.parquet(f"{run_dir(spark, 'bayesian_media_mix', root)}/draws")
    return small_frame(
        spark, rows,
        "channel string, total_spend double, mean double, sd double, hdi_low double, hdi_high double, prob_positive double")
