"""Sales drivers: what moves weekly sales, and how sure are we.

Modelling rows are the weekly modelling table with a leak-free trend
(``rolling_4`` over the four previous rows only), without any row that has a
NULL or NaN (the text NA is not missing), with covariate text read as
numbers and NA as 0.  Training rows are weeks before 2012-01-01.  Features
and sales are standardised with training means and population sds.

One aggregate over the training rows gives the scaler statistics and every
co-moment, and the z-score moments follow from them algebraically, so the
least-squares and Bayesian fits each cost a single pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.functions.columns import is_present, strip_space
from saleslift.functions.values import small_frame
from saleslift.operators import clean, split
from saleslift.operators.absorbed import absorbed_least_squares
from saleslift.operators.bayes import BayesPosterior, GaussianData, fit_bayes, posterior_draws
from saleslift.operators.features import ScalerStats
from saleslift.operators.moments import Moments, moments_by
from saleslift.operators.ols import ols_from_moments
from saleslift.plans import weekly
from saleslift.plans.ingest import latest_features, typed_features
from saleslift.session import run_dir, shared_dir
from saleslift.sources.tables import read_table

FEATURES = (
    "temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi",
    "unemployment", "store_size", "weekly_sales_lag_1", "rolling_4",
)
TARGET = "weekly_sales"
PARAMETERS = ("intercept", *[f"beta[{i}]" for i in range(len(FEATURES))])
PRIOR_SD = 10.0
NOISE_SD = 10.0
HDI_PROB = 0.94
CHAINS, DRAWS = 4, 1000


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete modelling rows with a time split, covariates as numbers (NA as 0)."""
    return with_numbers(weekly.split_rows(spark, root, include_current=False))


def with_numbers(rows: DataFrame) -> DataFrame:
    """Covariates of the weekly modelling table as numbers; NA and other text that doesn't read count as 0."""
    rows = clean.text_to_number_or_zero(rows, weekly.TEXT_COVARIATES)
    return rows.withColumn("store_size", F.col("store_size").cast("double"))


@dataclass(frozen=True)
class TrainingStats:
    train_rows: int
    test_rows: int
    moments: Moments  # over training rows, of FEATURES then TARGET
    test_moments: Moments | None  # the same over test rows, if there are any
    scaler: ScalerStats

    def z_moments(self) -> Moments:
        """Moments of the z-scores: mean 0, covariance = correlation (0 for constant columns)."""
        sd = np.array([s if s and s > 0 else 0.0 for s in self.scaler.sd])
        scale = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
        cov = self.moments.cov * np.outer(scale, scale)
        names = tuple(f"z_{c}" for c in self.moments.names)
        return Moments(names, self.moments.n, np.zeros(len(names)), cov)

    def gaussian_data(self, features: Sequence[str] = FEATURES) -> GaussianData:
        z = self.z_moments().select([f"z_{c}" for c in (*features, TARGET)])
        n = z.n
        p = len(features) + 1
        xtx = np.zeros((p, p))
        xtx[0, 0] = n
        xtx[1:, 1:] = n * z.cov[:-1, :-1]
        xty = np.zeros(p)
        xty[1:] = n * z.cov[:-1, -1]
        return GaussianData(n, xtx, xty, float(n * z.cov[-1, -1]))

    def raw_equation(self, posterior: BayesPosterior, features: Sequence[str] = FEATURES) -> tuple[float, dict[str, float]]:
        """Intercept and slopes, in units of the raw columns, at the posterior means."""
        b, _ = posterior.coefficient_moments()
        mean, sd = (dict(zip(self.scaler.columns, v)) for v in (self.scaler.mean, self.scaler.sd))
        slopes = {c: float(sd[TARGET] * b_c / sd[c]) if sd[c] > 0 else 0.0 for c, b_c in zip(features, b[1:])}
        return float(mean[TARGET] + sd[TARGET] * b[0] - sum(slopes[c] * mean[c] for c in features)), slopes


def _stats_from(m: Moments, test: Moments | None) -> TrainingStats:
    sd = tuple(float(np.sqrt(max(v, 0.0))) for v in np.diag(m.cov))
    scaler = ScalerStats(m.names, tuple(map(float, m.mean)), sd)
    return TrainingStats(m.n, test.n if test else 0, m, test, scaler)


class DriverModel:
    """Modelling rows and the statistics and fits derived from them, each computed once."""

    def __init__(self, spark: SparkSession, root: str, rows: DataFrame | None = None):
        self.spark = spark
        self.root = root
        # The modelling rows feed several passes (moments, counts, scores), so
        # they are computed once: saved to the shared checkpoint folder, unless
        # the caller passes rows already read from a written table.
        if rows is None:
            shared_dir(spark)
            rows = model_rows(spark, root).checkpoint(eager=True)
        self.rows = rows
        self._stats: TrainingStats | None = None
        self._posterior: BayesPosterior | None = None

    @property
    def stats(self) -> TrainingStats:
        """Training moments and the test-row count, in one pass."""
        if self._stats is None:
            sides = moments_by(self.rows, [*FEATURES, TARGET], "split")
            if "train" not in sides:
                raise ValueError("no training rows")
            self._stats = _stats_from(sides["train"], sides.get("test"))
        return self._stats

    @property
    def posterior(self) -> BayesPosterior:
        if self._posterior is None:
            self._posterior = fit_bayes(self.stats.gaussian_data(), PARAMETERS, PRIOR_SD, NOISE_SD)
        return self._posterior

    def standardized(self) -> DataFrame:
        s = self.stats.scaler
        return self.rows.select(
            *weekly.SALES_KEY, "split", *[s.z(c).alias(f"z_{c}") for c in FEATURES], s.z(TARGET).alias(f"z_{TARGET}")
        )

    def forecast(self) -> DataFrame:
        mean, _ = self.posterior.coefficient_moments()
        s = self.stats.scaler
        z_pred = F.lit(float(mean[0]))
        for b, c in zip(mean[1:], FEATURES):
            z_pred = z_pred + F.lit(float(b)) * s.z(c)
        return self.rows.where(F.col("split") == "test").select(
            *weekly.SALES_KEY, TARGET, s.unscale(TARGET, z_pred).alias("predicted_sales")
        )

    def summary_rows(self) -> list[tuple]:
        post = self.posterior
        rows = []
        for (name, mean, sd), j in zip(post.moments(), [*range(len(PARAMETERS)), None]):
            lo, hi = post.interval(j, HDI_PROB)
            feature = FEATURES[j - 1] if j is not None and j > 0 else None
            direction = "positive" if lo > 0 else "negative" if hi < 0 else "uncertain"
            rows.append((name, feature, mean, sd, lo, hi, post.prob_positive(j), direction))
        return rows


SUMMARY_SCHEMA = (
    "parameter string, feature string, mean double, sd double, hdi_low double, hdi_high double, "
    "prob_positive double, direction string"
)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of the twelve drivers and sales with training statistics, for every row.

    The training mean and sd of every column are published under the shared
    folder (``scaler``), so scores and predictions can be unscaled later.
    """
    model = DriverModel(spark, root)
    out = run_dir(spark, "standardize_features", root)
    small_frame(spark, model.stats.scaler.rows(), "column_name string, mean double, sd double").write.parquet(
        f"{out}/scaler")
    return model.standardized()


def ols_weekly_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on the standardised training rows; constant features get NULL."""
    z = DriverModel(spark, root).stats.z_moments()
    fit = ols_from_moments(z, f"z_{TARGET}", [f"z_{c}" for c in FEATURES], drop_constant=True)
    se = fit.std_errors()
    est = [fit.intercept, *fit.slopes]
    return small_frame(spark, zip(["intercept", *FEATURES], est, se), "term string, estimate double, std_error double")


def bayes_posterior_moments(spark: SparkSession, root: str) -> DataFrame:
    """Posterior mean and sd of every coefficient and of sigma."""
    return small_frame(spark, DriverModel(spark, root).posterior.moments(), "parameter string, mean double, sd double")


def bayes_posterior_draws(spark: SparkSession, root: str) -> DataFrame:
    """Four chains of 1,000 independent joint posterior draws."""
    return posterior_draws(spark, DriverModel(spark, root).posterior, CHAINS, DRAWS)


def weekly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted weekly sales of the held-out weeks from the posterior mean.

    Also publishes the test-row RMSE under the shared folder.
    """
    model = DriverModel(spark, root)
    out = run_dir(spark, "weekly_sales_forecast", root)
    pred = model.forecast()
    pred.write.parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    e = F.col(TARGET) - F.col("predicted_sales")
    pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse")).write.parquet(
        f"{out}/rmse")
    return pred


WEEKLY_FORECAST_ERRORS_SQL = """
WITH e AS (SELECT f.store_id, f.weekly_sales - f.predicted_sales AS e, upper(trim(s.store_type)) AS store_type
           FROM forecast f JOIN store_master s USING (store_id))
SELECT 'store_type' AS level, store_type AS group_name, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM e GROUP BY store_type
UNION ALL
SELECT 'store', CAST(store_id AS VARCHAR), count(*), sqrt(avg(e * e)), avg(abs(e)) FROM e GROUP BY store_id
"""


def forecast_errors(forecast: DataFrame, stores: DataFrame) -> DataFrame:
    """Count, RMSE and MAE of a sales forecast per store type and per store.

    Errors are first summed by store, so only one row per store is joined to
    the store table and summed again by type.
    """
    e = F.col(TARGET) - F.col("predicted_sales")
    by_store = forecast.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("squared"), F.sum(F.abs(e)).alias("absolute"))
    typed = by_store.join(stores.select("store_id", F.upper(strip_space("store_type")).alias("store_type")), "store_id")
    levels = F.inline(F.array(
        F.struct(F.lit("store_type").alias("level"), F.col("store_type").alias("group_name")),
        F.struct(F.lit("store").alias("level"), F.col("store_id").cast("string").alias("group_name")),
    ))
    sums = typed.select(levels, "n", "squared", "absolute").groupBy("level", "group_name").agg(
        F.sum("n").alias("n"), F.sum("squared").alias("squared"), F.sum("absolute").alias("absolute"))
    return sums.select(
        "level", "group_name", "n", F.sqrt(F.col("squared") / F.col("n")).alias("rmse"),
        (F.col("absolute") / F.col("n")).alias("mae"))


def weekly_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far the forecast of the held-out weeks is off, per store type and per store, in units of sales."""
    return forecast_errors(DriverModel(spark, root).forecast(), read_table(spark, root, "store_master"))


#: Drivers that belong together, by the name of their group.
DRIVER_GROUPS = {
    "temperature": ("temperature",),
    "fuel_price": ("fuel_price",),
    "markdowns": ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5"),
    "economy": ("cpi", "unemployment"),
    "store": ("store_size",),
    "history": ("weekly_sales_lag_1", "rolling_4"),
}


def equation_rmse(m: Moments | None, intercept: float, slopes: dict[str, float]) -> float | None:
    """Root mean squared error of a linear prediction of sales over the rows that ``m`` describes."""
    if m is None or not m.n:
        return None
    part = m.select([*slopes, TARGET])
    w = np.array([*(-b for b in slopes.values()), 1.0])
    return math.sqrt(float((w @ part.mean - intercept) ** 2 + max(0.0, w @ part.cov @ w)))


def driver_group_value(spark: SparkSession, root: str) -> DataFrame:
    """How much worse sales are predicted without each group of drivers, in training and in held-out weeks.

    One pass over the rows gives the moments of both sides; all seven models
    and their errors follow from them.
    """
    stats = DriverModel(spark, root).stats
    rows = []
    for left_out, group in {"none": (), **DRIVER_GROUPS}.items():
        features = [c for c in FEATURES if c not in group]
        posterior = fit_bayes(stats.gaussian_data(features), ("intercept", *features), PRIOR_SD, NOISE_SD)
        equation = stats.raw_equation(posterior, features)
        rows.append((left_out, equation_rmse(stats.moments, *equation), equation_rmse(stats.test_moments, *equation)))
    return small_frame(spark, rows, "left_out string, train_rmse double, test_rmse double")


def forecast_ahead(rows: DataFrame, known: Column, lag_slope: float, trend_slope: float) -> DataFrame:
    """Predict every row of a series that has ``known`` from its past sales and the predictions before it.

    ``known`` is the part of a prediction that doesn't depend on sales; NULL
    marks a row that isn't to be predicted.  Past sales are those before the
    split date.  A series is a few rows a year, so it is folded in order
    inside one row, without a shuffle for each step.
    """
    coming = F.col("week_date") >= F.lit(weekly.SPLIT_DATE)
    past = F.when(~coming & is_present(TARGET), F.struct("week_date", F.col(TARGET).alias("sales")))
    ahead = F.when(coming & known.isNotNull(), F.struct("week_date", F.col(TARGET), known.alias("known")))
    series = rows.groupBy(*weekly.SERIES).agg(
        F.array_sort(F.collect_list(past)).alias("past"), F.array_sort(F.collect_list(ahead)).alias("ahead")
    ).where("size(past) > 0 AND size(ahead) > 0")
    last = F.slice(F.col("past.sales"), F.greatest(F.size("past") - 3, F.lit(1)), F.lit(4))

    def predict(state: Column, row: Column) -> Column:
        sales = state["last"]
        mean = F.aggregate(sales, F.lit(0.0), lambda a, b: a + b) / F.size(sales)
        predicted = F.array(row["known"] + lag_slope * F.element_at(sales, -1) + trend_slope * mean)
        kept = F.when(F.size(sales) < 4, sales).otherwise(F.slice(sales, 2, 3))
        return F.struct(F.concat(kept, predicted).alias("last"), F.concat(state["made"], predicted).alias("made"))

    start = F.struct(last.alias("last"), F.array().cast("array<double>").alias("made"))
    made = F.aggregate("ahead", start, predict, lambda state: state["made"])
    steps = series.select(*weekly.SERIES, F.posexplode(F.arrays_zip("ahead", made.alias("made"))).alias("step", "row"))
    return steps.select(
        *weekly.SERIES, F.col("row.ahead.week_date"), (F.col("step") + 1).alias("step"), F.col(f"row.ahead.{TARGET}"),
        F.col("row.made").alias("predicted_sales"))


def year_ahead_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every week from 2012 on as they could be predicted at the end of 2011.

    The model is that of :func:`weekly_sales_forecast`, but last week's sales
    and the trend come from earlier predictions once the known sales end.
    Series without sales before 2012 are left out.
    """
    shared_dir(spark)
    table = weekly.feature_rows(spark, root, include_current=False).checkpoint(eager=True)
    complete = with_numbers(split.time_split(clean.drop_incomplete(table), "week_date", weekly.SPLIT_DATE))
    model = DriverModel(spark, root, complete)
    intercept, slopes = model.stats.raw_equation(model.posterior)
    history = {c: slopes.pop(c) for c in DRIVER_GROUPS["history"]}
    floats = [f.name for f in table.schema if f.dataType.typeName() == "double"]
    given = [c for c in table.columns if c not in (TARGET, *history)]
    filled = [~F.isnan(c) if c in floats else F.lit(True) for c in given]
    rows = table.withColumn("complete", reduce(and_, [F.col(c).isNotNull() & f for c, f in zip(given, filled)]))
    known = reduce(add, [F.lit(b) * F.col(c) for c, b in slopes.items()], F.lit(intercept))
    return forecast_ahead(with_numbers(rows), F.when(F.col("complete"), known), *history.values())


MARKDOWNS = DRIVER_GROUPS["markdowns"]


def markdown_sales_effect(spark: SparkSession, root: str) -> DataFrame:
    """Extra department sales per unit of each markdown, season and store-department differences removed.

    Every store-department and every week has an intercept of its own.
    Standard errors allow for any dependence between the rows of a store.
    """
    sales = weekly.series_sales(spark, root, "is_holiday").where(is_present(TARGET))
    covariates = typed_features(latest_features(spark, root)).where("reason IS NULL")
    covariates = covariates.select("store_id", "week_date", "is_holiday", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in MARKDOWNS])
    rows = sales.join(covariates, ["store_id", "week_date", "is_holiday"])
    fit = absorbed_least_squares(rows, TARGET, MARKDOWNS, weekly.SERIES, "week_date", "store_id")
    return small_frame(
        spark, [(c, fit.n, b, se) for c, b, se in zip(MARKDOWNS, fit.slopes, fit.std_errors)],
        "markdown string, n bigint, coefficient double, std_error double")


def sales_driver_report(spark: SparkSession, root: str) -> DataFrame:
    """Build features, split by time, standardise, fit the Bayesian model and summarise each driver.

    Publishes under the shared folder: the modelling table, training and
    test row counts, the scaler statistics per column and the posterior
    draws.  Returns one row per parameter with its feature, posterior mean,
    sd, 94% highest-density interval, P(value > 0) and direction.
    """
    out = run_dir(spark, "sales_driver_report", root)
    model_rows(spark, root).write.parquet(f"{out}/model_rows")
    model = DriverModel(spark, root, spark.read.parquet(f"{out}/model_rows"))
    s = model.stats
    small_frame(spark, [("train", s.train_rows), ("test", s.test_rows)], "split string, rows bigint").write.parquet(f"{out}/split_counts")
    small_frame(spark, s.scaler.rows(), "column_name string, mean double, sd double").write.parquet(f"{out}/scaler")
    posterior_draws(spark, model.posterior, CHAINS, DRAWS).write.parquet(f"{out}/draws")
    return small_frame(spark, model.summary_rows(), SUMMARY_SCHEMA)


HIERARCHICAL_SCHEMA_COLUMNS = (
    "store_id", "n", "parameter", "feature", "mean", "sd", "population_mean", "population_sd",
)


def hierarchical_store_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Store-level intercepts and slopes of the twelve drivers, shrunk toward the chain-wide population.

    On the standardised training rows, each store's coefficients are drawn
    from a normal population whose mean and covariance are estimated from
    all stores (empirical Bayes, see :mod:`saleslift.operators.hierarchical`).
    One row per (store, parameter): the store's posterior mean and sd, and
    the population mean and sd of that parameter.  Store size is constant
    within a store, so it has no store-level slope: its effect is carried by
    the store intercepts, and ``beta[9]`` is left out.  So is the slope of a
    feature that never varies on the training rows.
    """
    from saleslift.operators.hierarchical import estimate_population, group_cross_products, group_posteriors

    model = DriverModel(spark, root)
    z = model.standardized().where(F.col("split") == "train")
    kept = [i for i, c in enumerate(FEATURES) if c != "store_size" and model.stats.scaler.sd[i] > 0]
    feats = [f"z_{FEATURES[i]}" for i in kept]
    groups = group_cross_products(z, "store_id", feats, f"z_{TARGET}").checkpoint(eager=True)
    pop = estimate_population(groups, len(feats) + 1)
    names = F.array(F.lit("intercept"), *[F.lit(PARAMETERS[i + 1]) for i in kept])
    features = F.array(F.lit(None).cast("string"), *[F.lit(FEATURES[i]) for i in kept])
    pop_mean = F.array(*[F.lit(float(v)) for v in pop.mu])
    pop_sd = F.array(*[F.lit(float(np.sqrt(v))) for v in np.diag(pop.cov)])
    i = F.col("term")
    return group_posteriors(groups, pop).select(
        F.col("grp").alias("store_id"), "n", names[i].alias("parameter"), features[i].alias("feature"),
        "mean", "sd", pop_mean[i].alias("population_mean"), pop_sd[i].alias("population_sd"),
    )


# -- reference SQL for the standardised modelling rows -----------------------------------

def _standardize_sql() -> str:
    from saleslift.plans.ingest import _DECIMAL

    table = weekly.WEEKLY_FEATURE_TABLE_SQL.replace(
        "ROWS BETWEEN 3 PRECEDING AND CURRENT ROW", "ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING")
    complete = " AND ".join(f"{c} IS NOT NULL" for c in weekly.FEATURE_COLUMNS) + " AND " + " AND ".join(
        f"NOT isnan({c})" for c in ("weekly_sales", "temperature", "fuel_price", "weekly_sales_lag_1", "rolling_4"))
    parsed = ", ".join(
        f"coalesce(CASE WHEN regexp_matches(trim({c}), '{_DECIMAL}') THEN CAST(trim({c}) AS DOUBLE) END, 0.0) AS {c}"
        for c in weekly.TEXT_COVARIATES)
    cols = [*FEATURES, TARGET]
    stats = ", ".join(f"avg({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}" for c in cols)
    z = ", ".join(
        f"CASE WHEN s.sd_{c} > 0 THEN (r.{c} - s.mean_{c}) / s.sd_{c} ELSE 0.0 END AS z_{c}" for c in cols)
    return f"""
WITH t AS ({table}),
m AS (SELECT store_id, dept, week_date, weekly_sales, temperature, fuel_price, {parsed},
             CAST(store_size AS DOUBLE) AS store_size, weekly_sales_lag_1, rolling_4,
             CASE WHEN week_date < DATE '2012-01-01' THEN 'train' ELSE 'test' END AS split
      FROM t WHERE {complete}),
s AS (SELECT {stats} FROM m WHERE split = 'train')
SELECT r.store_id, r.dept, r.week_date, r.split, {z} FROM m r, s
"""


STANDARDIZE_FEATURES_SQL = _standardize_sql()
