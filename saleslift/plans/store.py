"""Store effects: how much of store sales is marketing and how much is the store.

Jobs over ``store_promo_panel`` (daily store observations of ad spend, a
promotion flag and sales) and ``promo_plans``.  Model rows have a store and
an ad spend that is neither NULL nor NaN.  The pooled model is least squares
of sales on an intercept, ad spend and promotion; the mixed model adds one
random intercept per store, fitted by ML or REML from store-level moments.
One store table (size, means, co-moments per store) serves the pooled, ML
and REML fits and the store effects.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.functions import distributions as dist
from saleslift.functions.values import small_frame
from saleslift.operators import profile
from saleslift.operators.features import formula_design as build_design
from saleslift.operators.mixed import (
    STATS_SCHEMA,
    GroupSummary,
    MixedFit,
    fit_from_summary,
    fit_mixed_parts,
    group_effects,
    group_table,
    model_rows,
    summarize_groups,
)
from saleslift.operators.ols import COEFFICIENT_SCHEMA, OLSFit, ols_from_moments
from saleslift.operators.moments import Moments
from saleslift.operators.ordering import ordered_positions
from saleslift.operators.quantiles import approx_quantiles, box_stats, exact_quantiles
from saleslift.session import run_dir, shared_dir
from saleslift.sources.tables import read_table

LABEL = "sales"
FEATURES = ("ad_spend", "promotion")
GROUP = "store_id"
TERMS = ("intercept", "ad_spend", "promotion")
TOP_K = 5


def panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_promo_panel")


def panel_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return model_rows(panel(spark, root), LABEL, FEATURES, GROUP)


class StoreModels:
    """The store table and the fits computed from it, each at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = panel_model_rows(spark, root)
        # One row per store, used by every fit and by the effects: computed
        # once and saved to the shared checkpoint folder.
        shared_dir(spark)
        self.groups = group_table(self.rows, LABEL, FEATURES, GROUP).checkpoint(eager=True)
        self._summary = None
        self._fits: dict[str, MixedFit] = {}

    @property
    def summary(self):
        if self._summary is None:
            self._summary = summarize_groups(self.groups, len(FEATURES) + 1)
        return self._summary

    def mixed(self, method: str) -> MixedFit:
        if method not in self._fits:
            self._fits[method] = fit_from_summary(self.summary, FEATURES, method)
        return self._fits[method]

    def pooled(self) -> OLSFit:
        """Least squares from the same store table: total = within + between."""
        s = self.summary
        total = s.within + s.between
        n = s.n
        # Centred mean shift of the pooled data relative to the centring point.
        shift = total[0, 1:] / n
        cov = total[1:, 1:] / n - np.outer(shift, shift)
        mean = s.center + shift
        m = Moments(tuple([*FEATURES, LABEL]), n, mean, cov)
        return ols_from_moments(m, LABEL, FEATURES)

    def effects(self) -> DataFrame:
        return group_effects(self.mixed("ml"), self.groups, GROUP)


# -- profiles ---------------------------------------------------------------------

STORE_PROFILE_SQL = """
SELECT store_id, count(*) AS n, avg(sales) AS mean_sales, sum(ad_spend) AS total_ad_spend,
       CAST(sum(promotion) AS BIGINT) AS promotions
FROM store_promo_panel GROUP BY store_id
"""


def store_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store (NULL store a group of its own): rows, mean sales, total spend, promotion days."""
    return profile.group_profile(panel(spark, root), GROUP, LABEL, "ad_spend", "promotion")


STORE_BOX_STATS_SQL = """
WITH q AS (
  SELECT store_id, count(*) AS n, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
         quantile_cont(sales, 0.75) AS q3
  FROM store_promo_panel WHERE NOT isnan(sales) GROUP BY store_id),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.store_id, b.n, b.q1, b.median, b.q3,
       min(p.sales) FILTER (WHERE p.sales >= b.lo) AS lower_whisker,
       max(p.sales) FILTER (WHERE p.sales <= b.hi) AS upper_whisker,
       count(*) FILTER (WHERE p.sales < b.lo OR p.sales > b.hi) AS outliers
FROM b JOIN store_promo_panel p ON p.store_id IS NOT DISTINCT FROM b.store_id
GROUP BY b.store_id, b.n, b.q1, b.median, b.q3
"""


def store_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per store: quartiles, whiskers and outlier count of sales, the numbers behind a box plot."""
    return box_stats(panel(spark, root), [GROUP], LABEL)


def approx_panel_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles of sales per store, each an actual value, with an exact count."""
    rows = panel(spark, root).where(F.col(GROUP).isNotNull())
    return approx_quantiles(rows, [GROUP], LABEL, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def _describe_q_sql(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM store_promo_panel WHERE NOT isnan({v})")


DESCRIBE_PANEL_QUARTILES_SQL = " UNION ALL ".join(_describe_q_sql(c) for c in ("ad_spend", "promotion", "sales"))


def describe_panel_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of each panel measure."""
    cols = ["ad_spend", "promotion", "sales"]
    rows = panel(spark, root)
    summary = profile.describe(rows, cols)
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])))
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return summary.join(quart.drop("n"), "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


FORMULA_DESIGN_SQL = """
SELECT obs_id, store_id, sales AS label, [1.0, ad_spend, CAST(promotion AS DOUBLE)] AS design
FROM store_promo_panel WHERE ad_spend IS NOT NULL AND NOT isnan(ad_spend)
"""


def formula_design(spark: SparkSession, root: str) -> DataFrame:
    """Label and design columns for sales ~ ad_spend + promotion; intercept first."""
    rows = panel(spark, root).where(F.col("ad_spend").isNotNull() & ~F.isnan("ad_spend"))
    return build_design(rows, "sales ~ ad_spend + promotion", keep=["obs_id", GROUP])


# -- pooled least squares ---------------------------------------------------------------

def ols_panel_inference(spark: SparkSession, root: str) -> DataFrame:
    """Pooled effects of ad spend and promotion with standard errors, t tests and 95% intervals."""
    fit = StoreModels(spark, root).pooled()
    return small_frame(spark, fit.coefficient_rows(list(TERMS)), COEFFICIENT_SCHEMA)


OLS_FIT_STATS_SCHEMA = (
    "model string, n bigint, k bigint, df_resid bigint, r2 double, adj_r2 double, f_statistic double, "
    "f_p_value double, log_likelihood double, aic double, bic double"
)


def ols_panel_fit_stats(spark: SparkSession, root: str) -> DataFrame:
    """R², F test, likelihood, AIC and BIC of the pooled model."""
    row = StoreModels(spark, root).pooled().fit_stats_row()
    return small_frame(spark, [tuple(row.values())], OLS_FIT_STATS_SCHEMA)


def ols_residual_normality(spark: SparkSession, root: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera and omnibus K² of the pooled residuals."""
    models = StoreModels(spark, root)
    fit = models.pooled()
    e = F.col(LABEL) - fit.prediction()
    m = models.rows.select(e.alias("e")).agg(
        F.count(F.lit(1)).alias("n"), F.skewness("e").alias("skew"), F.kurtosis("e").alias("excess")
    ).collect()[0]
    n, skew = int(m["n"]), m["skew"]
    kurt = None if m["excess"] is None else m["excess"] + 3.0
    jb = jb_p = omni = omni_p = None
    if skew is not None and kurt is not None:
        jb = n / 6.0 * (skew**2 + (kurt - 3.0) ** 2 / 4.0)
        jb_p = dist.chi2_2df_sf(jb)
        if n >= 8:
            omni = dist.skewness_test_z(skew, n) ** 2 + dist.kurtosis_test_z(kurt, n) ** 2
            omni_p = dist.chi2_2df_sf(omni)
    return small_frame(
        spark, [(n, skew, kurt, jb, jb_p, omni, omni_p)],
        "n bigint, skew double, kurtosis double, jarque_bera double, jb_p_value double, omnibus double, "
        "omnibus_p_value double",
    )


def _dw_partition(batches):
    """Per sorted partition: first and last key and residual, sums of squares and of squared steps."""
    first = last = None
    first_key = None
    ss = sd = 0.0
    n = 0
    for pdf in batches:
        if pdf.empty:
            continue
        e = pdf["e"].to_numpy(dtype=float)
        if last is not None:
            sd += (e[0] - last) ** 2
        else:
            first = float(e[0])
            first_key = (pdf["obs_date"].iloc[0], int(pdf["obs_id"].iloc[0]))
        sd += float(np.sum(np.diff(e) ** 2))
        ss += float(np.sum(e * e))
        n += len(e)
        last = float(e[-1])
    if n:
        yield pd.DataFrame({
            "first_date": [first_key[0]], "first_id": [first_key[1]], "first_e": [first], "last_e": [last],
            "ss": [ss], "sd": [sd], "n": [n],
        })


def ols_durbin_watson(spark: SparkSession, root: str) -> DataFrame:
    """Durbin-Watson statistic of the pooled residuals ordered by date, then obs_id.

    The residuals are range-partitioned and sorted on (obs_date, obs_id), so a
    busy date is split over many tasks.  Each partition reports its sums and
    its first and last residual (one row per partition); the steps across
    partition boundaries are added on the driver in key order.
    """
    models = StoreModels(spark, root)
    fit = models.pooled()
    resid = models.rows.select("obs_date", "obs_id", (F.col(LABEL) - fit.prediction()).alias("e"))
    parts = (
        resid.repartitionByRange("obs_date", "obs_id").sortWithinPartitions("obs_date", "obs_id")
        .mapInPandas(_dw_partition, "first_date date, first_id bigint, first_e double, last_e double, "
                                    "ss double, sd double, n bigint")
        .collect()
    )
    parts = sorted(parts, key=lambda r: (r["first_date"], r["first_id"]))
    ss = sum(r["ss"] for r in parts)
    sd = sum(r["sd"] for r in parts)
    sd += sum((b["first_e"] - a["last_e"]) ** 2 for a, b in zip(parts, parts[1:]))
    n = sum(r["n"] for r in parts)
    return small_frame(spark, [(n, sd / ss if ss > 0 else None)], "n bigint, durbin_watson double")


def ols_condition_number(spark: SparkSession, root: str) -> DataFrame:
    """sqrt(largest / smallest eigenvalue) of the uncentred pooled design XᵀX."""
    fit = StoreModels(spark, root).pooled()
    return small_frame(spark, [(fit.condition_number(),)], "condition_number double")


# -- mixed model -----------------------------------------------------------------------

def mixed_fit_ml(spark: SparkSession, root: str) -> DataFrame:
    """Variance components, likelihood, AIC and BIC of the ML random-intercept fit."""
    return small_frame(spark, [StoreModels(spark, root).mixed("ml").stats_row()], STATS_SCHEMA)


def mixed_fit_reml(spark: SparkSession, root: str) -> DataFrame:
    """Variance components and restricted likelihood of the REML fit (AIC and BIC NULL)."""
    return small_frame(spark, [StoreModels(spark, root).mixed("reml").stats_row()], STATS_SCHEMA)


def mixed_fixed_effects(spark: SparkSession, root: str) -> DataFrame:
    """Return on ad spend and promotion lift with store differences modelled (ML variances)."""
    fit = StoreModels(spark, root).mixed("ml")
    return small_frame(spark, fit.coefficient_rows(list(TERMS)), COEFFICIENT_SCHEMA)


def mixed_random_effects(spark: SparkSession, root: str) -> DataFrame:
    """Each store's shrunken deviation from the overall baseline."""
    return StoreModels(spark, root).effects().select(GROUP, "n", "effect")


def regional_marketing_effects(spark: SparkSession, root: str) -> DataFrame:
    """Return on ad spend and promotion lift in each region, store differences accounted for.

    One random-intercept model per region, fitted by maximum likelihood to
    that region's rows.  ``converged`` is false, and the fitted columns NULL,
    where the region's rows can't determine the model.
    """
    stores = group_table(panel_model_rows(spark, root), LABEL, FEATURES, GROUP)
    regions = read_table(spark, root, "store_master").select(GROUP, "region_code")
    shared_dir(spark)
    placed = stores.join(regions, GROUP).checkpoint(eager=True)  # read for the totals and for the likelihood
    fits = fit_mixed_parts(placed, FEATURES, ["region_code"])
    return fits.select(
        "region_code", "n", F.col("groups").alias("stores"),
        F.col("estimates")[1].alias("ad_spend_effect"), F.col("std_errors")[1].alias("ad_spend_std_error"),
        F.col("estimates")[2].alias("promotion_effect"), F.col("std_errors")[2].alias("promotion_std_error"),
        "sigma2", "tau2", "converged",
    )


def variance_sources(summary: GroupSummary | None, method: str) -> list[tuple]:
    """(method, source, variance, share, converged): marketing, store and other, from one fit."""
    fit = fit_from_summary(summary, FEATURES, method) if summary else None
    if fit is None or not fit.converged:
        return [(method, source, None, None, False) for source in ("marketing", "store", "other")]
    slopes = fit.beta[1:]
    spread = (summary.within + summary.between)[1:-1, 1:-1] / summary.n
    parts = {"marketing": float(slopes @ spread @ slopes), "store": fit.tau2, "other": fit.sigma2}
    return [(method, source, v, v / sum(parts.values()), True) for source, v in parts.items()]


def sales_variance_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of the variation in store sales is marketing, how much is the store, and how much neither.

    Both fits, by maximum and by restricted maximum likelihood, are reported;
    ``converged`` is false where the rows can't determine one.
    """
    models = StoreModels(spark, root)
    summary = None if models.groups.isEmpty() else models.summary
    return small_frame(
        spark, [row for method in ("ml", "reml") for row in variance_sources(summary, method)],
        "method string, source string, variance double, share double, converged boolean")


def _ranked(effects: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    top = effects.orderBy(F.col("effect").desc(), F.col(GROUP).asc()).limit(k)
    bottom = effects.orderBy(F.col("effect").asc(), F.col(GROUP).asc()).limit(k)
    # Each side holds at most k rows here, so these windows are bounded by k.
    w_top = Window.orderBy(F.col("effect").desc(), F.col(GROUP).asc())
    w_bot = Window.orderBy(F.col("effect").asc(), F.col(GROUP).asc())
    return top.select(F.lit("top").alias("direction"), F.row_number().over(w_top).cast("int").alias("rank"),
                      GROUP, "effect").unionByName(
        bottom.select(F.lit("bottom").alias("direction"), F.row_number().over(w_bot).cast("int").alias("rank"),
                      GROUP, "effect"))


def store_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The five stores with the largest and the five with the smallest effect."""
    return _ranked(StoreModels(spark, root).effects(), TOP_K)


def _aic_rows(models: StoreModels) -> list[tuple]:
    pooled = models.pooled()
    ml, reml = models.mixed("ml"), models.mixed("reml")
    stats = pooled.fit_stats_row()
    rows = [
        ("ols", stats["n"], stats["k"], stats["log_likelihood"], stats["aic"]),
        ("mixed_ml", ml.summary.n, ml.k, ml.log_likelihood, ml.aic),
        ("mixed_reml", reml.summary.n, reml.k, reml.log_likelihood, None),
    ]
    ranked = sorted((r for r in rows if r[4] is not None and math.isfinite(r[4])), key=lambda r: r[4])
    order = {r[0]: i + 1 for i, r in enumerate(ranked)}
    return [(*r, order.get(r[0])) for r in rows]


def pooled_vs_mixed_aic(spark: SparkSession, root: str) -> DataFrame:
    """AIC of the pooled and mixed models with their rank; the lowest wins."""
    return small_frame(
        spark, _aic_rows(StoreModels(spark, root)),
        "model string, n bigint, k bigint, log_likelihood double, aic double, aic_rank int",
    )


def scenario_sales_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sales of planned spend and promotion per store, with its store effect."""
    models = StoreModels(spark, root)
    fit = models.mixed("ml")
    b0, b1, b2 = (float(v) for v in fit.beta)
    plans = read_table(spark, root, "promo_plans")
    effects = models.effects().select(GROUP, F.col("effect").alias("_effect"))
    scored = plans.join(effects, GROUP, "left")
    return scored.select(
        "plan_id", GROUP, "week_date",
        (F.lit(b0) + F.lit(b1) * F.col("planned_ad_spend") + F.lit(b2) * F.col("promotion")
         + F.coalesce(F.col("_effect"), F.lit(0.0))).alias("predicted_sales"),
        F.col("_effect").isNotNull().alias("store_effect_known"),
    )


# -- workflow -------------------------------------------------------------------------------

def store_effects_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile the stores, fit pooled and mixed models, and rank each store's effect.

    Publishes under the shared folder: the store profile, box statistics,
    pooled coefficients with inference, the REML and ML fit statistics and
    the AIC comparison.  The fit statistics say whether each fit converged.
    Returns one row per store with model rows: n, mean
    sales, the ML effect and its rank (1 for the largest, ties to the
    smaller store_id).
    """
    out = run_dir(spark, "store_effects_report", root)
    store_profile(spark, root).write.parquet(f"{out}/profile")
    store_box_stats(spark, root).write.parquet(f"{out}/box_stats")
    models = StoreModels(spark, root)
    pooled = models.pooled()
    small_frame(spark, pooled.coefficient_rows(list(TERMS)), COEFFICIENT_SCHEMA).write.parquet(
        f"{out}/pooled_coefficients")
    fits = [models.mixed("reml"), models.mixed("ml")]
    small_frame(spark, [(*fit.stats_row(), fit.converged) for fit in fits], f"{STATS_SCHEMA}, converged boolean").write.parquet(
        f"{out}/mixed_fits")
    small_frame(spark, _aic_rows(models),
                "model string, n bigint, k bigint, log_likelihood double, aic double, aic_rank int").write.parquet(f"{out}/aic")
    effects = models.effects().select(
        GROUP, "n", F.col("mean_y").alias("mean_sales"), "effect", (F.lit(0.0) - F.col("effect")).alias("_desc")
    )
    ranked = ordered_positions(effects, ["_desc", GROUP], out="rank")
    return ranked.select(GROUP, "n", "mean_sales", "effect", F.col("rank").cast("int"))


# -- reference SQL for the pooled least-squares residuals -------------------------------
# Two slopes by Cramer's rule on centred covar_pop values over the model rows.

_MODEL_ROWS_SQL = (
    "(SELECT * FROM store_promo_panel WHERE store_id IS NOT NULL AND ad_spend IS NOT NULL AND NOT isnan(ad_spend))"
)
_POOLED_FIT_SQL = f"""
(SELECT *, my - b1 * m1 - b2 * m2 AS b0 FROM (
  SELECT avg(sales) AS my, avg(ad_spend) AS m1, avg(promotion) AS m2,
         (covar_pop(ad_spend, sales) * var_pop(promotion) - covar_pop(promotion, sales) * covar_pop(ad_spend, promotion))
         / (var_pop(ad_spend) * var_pop(promotion) - covar_pop(ad_spend, promotion) * covar_pop(ad_spend, promotion)) AS b1,
         (covar_pop(promotion, sales) * var_pop(ad_spend) - covar_pop(ad_spend, sales) * covar_pop(ad_spend, promotion))
         / (var_pop(ad_spend) * var_pop(promotion) - covar_pop(ad_spend, promotion) * covar_pop(ad_spend, promotion)) AS b2
  FROM {_MODEL_ROWS_SQL}))
"""

OLS_DURBIN_WATSON_SQL = f"""
WITH f AS {_POOLED_FIT_SQL},
e AS (SELECT obs_date, obs_id, sales - (b0 + b1 * ad_spend + b2 * promotion) AS e FROM {_MODEL_ROWS_SQL} r, f),
d AS (SELECT e, e - lag(e) OVER (ORDER BY obs_date, obs_id) AS step FROM e)
SELECT count(*) AS n, sum(step * step) / sum(e * e) AS durbin_watson FROM d
"""


def panel_store_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Each model row of the panel with its store's fitted effect and the model's expected sales.

    A lookup of the store offset per row, done as a join to the store effects
    table; a row whose store has no effect fails the job rather than getting
    a silent default.
    """
    models = StoreModels(spark, root)
    fit = models.mixed("ml")
    effects = models.effects().select(GROUP, F.col("effect").alias("store_effect"), F.lit(True).alias("_found"))
    rows = models.rows.join(effects, GROUP, "left")
    offset = F.when(F.col("_found"), F.col("store_effect")).otherwise(
        F.raise_error(F.concat(F.lit("no store effect for store "), F.col(GROUP).cast("string")))
    )
    expected = F.lit(float(fit.beta[0]))
    for f, b in zip(FEATURES, fit.beta[1:]):
        expected = expected + F.lit(float(b)) * F.col(f)
    return rows.select(
        "obs_id", GROUP, "obs_date", LABEL, offset.alias("store_effect"),
        (expected + offset).alias("expected_sales"),
    )


# -- reference SQL for the random-intercept model ---------------------------------------
# Store table of centred means and within-store cross-products; the variance
# ratio gamma is found by 60 bisection steps of the profile score in ln(gamma)
# on [-20, 20] (a recursive CTE); gamma = 0 when the score is positive at the
# lower end.  With w = n / (1 + n gamma) per store, A = W + sum w z zᵀ over
# z = (1, m1, m2, my); the intercept is eliminated and the 2 x 2 system solved.

def _mixed_parts_sql(gamma: str) -> str:
    """Columns of A, the slopes, Q and the per-store residual sums at ``gamma``."""
    w = f"(n / (1 + n * {gamma}))"
    return f"""
    SELECT sum({w}) AS a00, sum({w} * m1) AS a01, sum({w} * m2) AS a02, sum({w} * my) AS a0y,
           max(w11) + sum({w} * m1 * m1) AS a11, max(w12) + sum({w} * m1 * m2) AS a12,
           max(w1y) + sum({w} * m1 * my) AS a1y, max(w22) + sum({w} * m2 * m2) AS a22,
           max(w2y) + sum({w} * m2 * my) AS a2y, max(wyy) + sum({w} * my * my) AS ayy,
           sum(ln(1 + n * {gamma})) AS logdet, sum({w} * {w}) AS s00, sum({w} * {w} * m1) AS s01,
           sum({w} * {w} * m2) AS s02, sum({w} * {w} * m1 * m1) AS s11, sum({w} * {w} * m1 * m2) AS s12,
           sum({w} * {w} * m2 * m2) AS s22
    FROM gw"""


def _mixed_solution_sql(parts: str) -> str:
    """Slopes, intercept (centred), Q and the 3 x 3 inverse of A_xx from the parts."""
    return f"""
    SELECT *, ayy - (b0 * a0y + b1 * a1y + b2 * a2y) AS q FROM (
      SELECT *, (a0y - b1 * a01 - b2 * a02) / a00 AS b0 FROM (
        SELECT *, (e1y * e22 - e2y * e12) / (e11 * e22 - e12 * e12) AS b1,
                  (e2y * e11 - e1y * e12) / (e11 * e22 - e12 * e12) AS b2 FROM (
          SELECT *, a11 - a01 * a01 / a00 AS e11, a12 - a01 * a02 / a00 AS e12, a22 - a02 * a02 / a00 AS e22,
                    a1y - a01 * a0y / a00 AS e1y, a2y - a02 * a0y / a00 AS e2y FROM ({parts}))))"""


def _inverse3_sql() -> str:
    """Entries iXY of the inverse of A_xx = [[a00, a01, a02], [a01, a11, a12], [a02, a12, a22]]."""
    det = "(a00 * (a11 * a22 - a12 * a12) - a01 * (a01 * a22 - a12 * a02) + a02 * (a01 * a12 - a11 * a02))"
    return (f"(a11 * a22 - a12 * a12) / {det} AS i00, (a02 * a12 - a01 * a22) / {det} AS i01, "
            f"(a01 * a12 - a02 * a11) / {det} AS i02, (a00 * a22 - a02 * a02) / {det} AS i11, "
            f"(a01 * a02 - a00 * a12) / {det} AS i12, (a00 * a11 - a01 * a01) / {det} AS i22, "
            f"ln({det}) AS logdet_x")


def _score_sql(d: str, reml: bool) -> str:
    """Profile score: d vᵀA'v / Q + sum w (+ tr(A_xx⁻¹ A'_xx) under REML), A' = -sum w² z zᵀ."""
    trace = ("- (i00 * s00 + 2 * i01 * s01 + 2 * i02 * s02 + i11 * s11 + 2 * i12 * s12 + i22 * s22)"
             if reml else "")
    return f"{d} * (-vav) / q + a00 {trace}"


def _mixed_sql(reml: bool) -> str:
    d = "(nn - 3)" if reml else "nn"
    return f"""
WITH RECURSIVE
r AS (SELECT store_id AS g, ad_spend AS x1, CAST(promotion AS DOUBLE) AS x2, sales AS y, obs_id, obs_date
      FROM store_promo_panel WHERE store_id IS NOT NULL AND ad_spend IS NOT NULL AND NOT isnan(ad_spend)),
c AS (SELECT avg(x1) AS c1, avg(x2) AS c2, avg(y) AS cy FROM r),
g AS (SELECT g, count(*) AS n, avg(x1) - max(c1) AS m1, avg(x2) - max(c2) AS m2, avg(y) - max(cy) AS my,
             avg(y) AS mean_y,
             count(*) * covar_pop(x1, x1) AS cw11, count(*) * covar_pop(x1, x2) AS cw12,
             count(*) * covar_pop(x1, y) AS cw1y, count(*) * covar_pop(x2, x2) AS cw22,
             count(*) * covar_pop(x2, y) AS cw2y, count(*) * covar_pop(y, y) AS cwyy
      FROM r, c GROUP BY g),
tot AS (SELECT sum(cw11) AS w11, sum(cw12) AS w12, sum(cw1y) AS w1y, sum(cw22) AS w22, sum(cw2y) AS w2y,
               sum(cwyy) AS wyy, sum(n) AS nn, count(*) AS groups, min(n) AS lo_n, max(n) AS hi_n FROM g),
gw AS (SELECT * FROM g, tot),
bis(step, lo, hi) AS (
  SELECT 0, CAST(-20.0 AS DOUBLE), CAST(20.0 AS DOUBLE)
  UNION ALL
  SELECT step + 1,
         CASE WHEN sc > 0 THEN lo ELSE (lo + hi) / 2 END,
         CASE WHEN sc > 0 THEN (lo + hi) / 2 ELSE hi END
  FROM bis, LATERAL (
    SELECT {_score_sql(d, reml)} AS sc FROM (
      SELECT s.*, {_inverse3_sql()}, (SELECT sum(w * w * (my - s.b0 - s.b1 * m1 - s.b2 * m2) ** 2)
                                     FROM (SELECT *, n / (1 + n * exp((bis.lo + bis.hi) / 2)) AS w FROM gw)) AS vav,
             (SELECT max(nn) FROM tot) AS nn
      FROM ({_mixed_solution_sql(_mixed_parts_sql('exp((bis.lo + bis.hi) / 2)'))}) s))
  WHERE step < 60),
low AS (SELECT {_score_sql(d, reml)} AS sc FROM (
      SELECT s.*, {_inverse3_sql()}, (SELECT sum(w * w * (my - s.b0 - s.b1 * m1 - s.b2 * m2) ** 2)
                                     FROM (SELECT *, n / (1 + n * exp(-20.0)) AS w FROM gw)) AS vav,
             (SELECT max(nn) FROM tot) AS nn
      FROM ({_mixed_solution_sql(_mixed_parts_sql('exp(-20.0)'))}) s)),
gam AS (SELECT CASE WHEN (SELECT sc FROM low) >= 0 THEN 0.0 ELSE exp((lo + hi) / 2) END AS gamma
        FROM bis WHERE step = 60),
fit AS (SELECT s.*, {_inverse3_sql()}, gam.gamma, tot.nn, tot.groups, tot.lo_n, tot.hi_n,
               s.q / {d} AS sigma2, gam.gamma * s.q / {d} AS tau2
        FROM gam, tot, LATERAL ({_mixed_solution_sql(_mixed_parts_sql('gam.gamma'))}) s)
"""


def _mixed_stats_select(method: str, reml: bool) -> str:
    d = "(nn - 3)" if reml else "nn"
    ll = f"-0.5 * ({d} * (ln(2 * pi() * q / {d}) + 1) + logdet{' + logdet_x' if reml else ''})"
    aic = "CAST(NULL AS DOUBLE)" if reml else f"-2 * ({ll}) + 10"
    bic = "CAST(NULL AS DOUBLE)" if reml else f"-2 * ({ll}) + 5 * ln(nn)"
    return (f"SELECT '{method}' AS method, nn AS n, groups, lo_n AS min_group_size, nn / groups AS mean_group_size, "
            f"hi_n AS max_group_size, sigma2, tau2, {ll} AS log_likelihood, 5 AS k, {aic} AS aic, {bic} AS bic "
            f"FROM fit")


MIXED_FIT_ML_SQL = _mixed_sql(False) + _mixed_stats_select("ml", False)
MIXED_FIT_REML_SQL = _mixed_sql(True) + _mixed_stats_select("reml", True)

_EFFECTS_SQL = """, eff AS (
  SELECT g AS store_id, n, mean_y,
         CASE WHEN fit.tau2 > 0 THEN fit.tau2 * n / (fit.sigma2 + n * fit.tau2) * (my - fit.b0 - fit.b1 * m1 - fit.b2 * m2)
              ELSE 0.0 END + 0.0 AS effect
  FROM g, fit)
"""

MIXED_RANDOM_EFFECTS_SQL = _mixed_sql(False) + _EFFECTS_SQL + "SELECT store_id, n, effect FROM eff"

STORE_RANKING_SQL = _mixed_sql(False) + _EFFECTS_SQL + f"""
SELECT direction, CAST(rk AS INTEGER) AS rank, store_id, effect FROM (
  SELECT 'top' AS direction, row_number() OVER (ORDER BY effect DESC, store_id) AS rk, store_id, effect FROM eff
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY effect ASC, store_id), store_id, effect FROM eff)
WHERE rk <= {TOP_K}
"""

STORE_EFFECTS_REPORT_SQL = _mixed_sql(False) + _EFFECTS_SQL + """
SELECT store_id, n, mean_y AS mean_sales, effect,
       CAST(row_number() OVER (ORDER BY effect DESC, store_id) AS INTEGER) AS rank FROM eff
"""

SCENARIO_SALES_SCORING_SQL = _mixed_sql(False) + _EFFECTS_SQL + """
, coef AS (SELECT b0 + (SELECT cy FROM c) - b1 * (SELECT c1 FROM c) - b2 * (SELECT c2 FROM c) AS i0, b1, b2 FROM fit)
SELECT p.plan_id, p.store_id, p.week_date,
       coef.i0 + coef.b1 * p.planned_ad_spend + coef.b2 * p.promotion + coalesce(e.effect, 0.0) AS predicted_sales,
       e.store_id IS NOT NULL AS store_effect_known
FROM promo_plans p CROSS JOIN coef LEFT JOIN eff e ON e.store_id = p.store_id
"""


# -- reference SQL for pooled fit statistics, normality, conditioning and the AIC table ---

_POOLED_RESID_SQL = f"""
(SELECT r.sales - (f.b0 + f.b1 * r.ad_spend + f.b2 * r.promotion) AS e, r.sales AS y
 FROM {_MODEL_ROWS_SQL} r, {_POOLED_FIT_SQL} f)
"""
_POOLED_SUMS_SQL = f"(SELECT count(*) AS n, sum(e * e) AS rss, var_pop(y) * count(*) AS tss FROM {_POOLED_RESID_SQL})"

# With two slopes the F(2, d) tail has the closed form (1 + 2 F / d) ^ (-d / 2).
OLS_PANEL_FIT_STATS_SQL = f"""
SELECT 'ols' AS model, n, 3 AS k, n - 3 AS df_resid, 1 - rss / tss AS r2,
       1 - (rss / tss) * (n - 1) / (n - 3) AS adj_r2, ((tss - rss) / 2) / (rss / (n - 3)) AS f_statistic,
       power(1 + 2 * (((tss - rss) / 2) / (rss / (n - 3))) / (n - 3), -(n - 3) / 2.0) AS f_p_value,
       -n / 2.0 * (ln(2 * pi() * rss / n) + 1) AS log_likelihood,
       n * (ln(2 * pi() * rss / n) + 1) + 6 AS aic, n * (ln(2 * pi() * rss / n) + 1) + 3 * ln(n) AS bic
FROM {_POOLED_SUMS_SQL}
"""

# Skewness test (D'Agostino) and kurtosis test (Anscombe and Glynn), combined into K².
OLS_RESIDUAL_NORMALITY_SQL = f"""
WITH m AS (SELECT count(*) AS n, avg(e) AS mu FROM {_POOLED_RESID_SQL}),
c AS (SELECT max(m.n) AS n, avg((e - m.mu) ** 2) AS m2, avg((e - m.mu) ** 3) AS m3, avg((e - m.mu) ** 4) AS m4
      FROM {_POOLED_RESID_SQL}, m),
s AS (SELECT n, CAST(n AS DOUBLE) AS nd, m3 / m2 ** 1.5 AS skew, m4 / (m2 * m2) AS kurt FROM c),
sk AS (SELECT *, skew * sqrt((nd + 1) * (nd + 3) / (6.0 * (nd - 2))) AS y,
              3.0 * (nd * nd + 27 * nd - 70) * (nd + 1) * (nd + 3) / ((nd - 2.0) * (nd + 5) * (nd + 7) * (nd + 9)) AS beta2
       FROM s),
sk2 AS (SELECT *, -1 + sqrt(2 * (beta2 - 1)) AS w2 FROM sk),
sk3 AS (SELECT *, 1 / sqrt(0.5 * ln(w2)) AS delta, sqrt(2 / (w2 - 1)) AS alpha,
               CASE WHEN y = 0 THEN 1.0 ELSE y END AS yy FROM sk2),
zs AS (SELECT *, delta * ln(yy / alpha + sqrt((yy / alpha) ** 2 + 1)) AS z_skew FROM sk3),
ku AS (SELECT *, (kurt - 3.0 * (nd - 1) / (nd + 1)) / sqrt(24.0 * nd * (nd - 2) * (nd - 3)
                 / ((nd + 1) * (nd + 1) * (nd + 3) * (nd + 5))) AS x,
              6.0 * (nd * nd - 5 * nd + 2) / ((nd + 7) * (nd + 9)) * sqrt(6.0 * (nd + 3) * (nd + 5) / (nd * (nd - 2) * (nd - 3)))
              AS sb1 FROM zs),
ku2 AS (SELECT *, 6.0 + 8.0 / sb1 * (2.0 / sb1 + sqrt(1 + 4.0 / (sb1 * sb1))) AS a FROM ku),
ku3 AS (SELECT *, 1 + x * sqrt(2 / (a - 4.0)) AS den FROM ku2),
zk AS (SELECT *, ((1 - 2 / (9.0 * a)) - sign(den) * cbrt((1 - 2.0 / a) / abs(den))) / sqrt(2 / (9.0 * a)) AS z_kurt
       FROM ku3)
SELECT n, skew, kurt AS kurtosis, nd / 6.0 * (skew * skew + (kurt - 3) * (kurt - 3) / 4) AS jarque_bera,
       exp(-(nd / 6.0 * (skew * skew + (kurt - 3) * (kurt - 3) / 4)) / 2) AS jb_p_value,
       z_skew * z_skew + z_kurt * z_kurt AS omnibus, exp(-(z_skew * z_skew + z_kurt * z_kurt) / 2) AS omnibus_p_value
FROM zk
"""

# Eigenvalues of the symmetric 3 x 3 matrix XᵀX: the largest by the trigonometric
# closed form, the other two from the trace and the determinant (stable for the smallest).
OLS_CONDITION_NUMBER_SQL = f"""
WITH x AS (SELECT count(*) * 1.0 AS a11, sum(ad_spend) AS a12, sum(CAST(promotion AS DOUBLE)) AS a13,
                  sum(ad_spend * ad_spend) AS a22, sum(ad_spend * promotion) AS a23,
                  sum(CAST(promotion AS DOUBLE) * promotion) AS a33 FROM {_MODEL_ROWS_SQL}),
t AS (SELECT *, (a11 + a22 + a33) / 3 AS q, a12 * a12 + a13 * a13 + a23 * a23 AS p1 FROM x),
u AS (SELECT *, sqrt(((a11 - q) ** 2 + (a22 - q) ** 2 + (a33 - q) ** 2 + 2 * p1) / 6) AS p FROM t),
v AS (SELECT *, ((a11 - q) * ((a22 - q) * (a33 - q) - a23 * a23) - a12 * (a12 * (a33 - q) - a23 * a13)
                 + a13 * (a12 * a23 - (a22 - q) * a13)) / (2 * p * p * p) AS r FROM u),
w AS (SELECT *, acos(greatest(-1.0, least(1.0, r))) / 3 AS phi FROM v),
e AS (SELECT *, q + 2 * p * cos(phi) AS e1,
             a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det
      FROM w),
f AS (SELECT e1, 3 * q - e1 AS s, det / e1 AS pr FROM e),
g AS (SELECT e1, 2 * pr / (s + sqrt(greatest(s * s - 4 * pr, 0))) AS e3 FROM f)
SELECT CASE WHEN e3 > 0 THEN sqrt(e1 / e3) END AS condition_number FROM g
"""

POOLED_VS_MIXED_AIC_SQL = f"""
WITH s AS (SELECT 'ols' AS model, n, CAST(k AS BIGINT) AS k, log_likelihood, aic FROM ({OLS_PANEL_FIT_STATS_SQL})
           UNION ALL SELECT 'mixed_ml', n, CAST(k AS BIGINT), log_likelihood, aic FROM ({MIXED_FIT_ML_SQL})
           UNION ALL SELECT 'mixed_reml', n, CAST(k AS BIGINT), log_likelihood, aic FROM ({MIXED_FIT_REML_SQL}))
SELECT model, n, k, log_likelihood, aic,
       CASE WHEN aic IS NOT NULL THEN CAST(rank() OVER (PARTITION BY aic IS NULL ORDER BY aic) AS INTEGER) END
         AS aic_rank
FROM s
"""

PANEL_STORE_OFFSETS_SQL = _mixed_sql(False) + _EFFECTS_SQL + """
, coef AS (SELECT b0 + (SELECT cy FROM c) - b1 * (SELECT c1 FROM c) - b2 * (SELECT c2 FROM c) AS i0, b1, b2 FROM fit)
SELECT r.obs_id, r.g AS store_id, r.obs_date, r.y AS sales, e.effect AS store_effect,
       coef.i0 + coef.b1 * r.x1 + coef.b2 * r.x2 + e.effect AS expected_sales
FROM r JOIN eff e ON e.store_id = r.g CROSS JOIN coef
"""
