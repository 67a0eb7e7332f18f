"""Channel return: which advertising channel returns most sales per unit of spend.

Jobs over ``ad_budgets`` (one row per market-week: three budgets and sales).
Exact copies of a row (same ``obs_id``) count once; complete rows have all
three budgets and sales neither NULL nor NaN.  Least squares runs from one
moment aggregate; scores and residual statistics are column expressions.

Each job is a function of ``(spark, root)`` where ``root`` is the folder
holding the tables.  SQL constants beside a job state its result in plain
SQL over the same tables, for testing with DuckDB.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.operators import clean, profile, split
from saleslift.operators.features import adstock
from saleslift.operators.moments import compute_moments, moment_exprs, moments_from_row
from saleslift.operators.ols import OLSFit, explained_share, fit_ols, ols_from_moments, residual_metrics
from saleslift.session import run_dir
from saleslift.sources.tables import read_table
from saleslift.functions.values import small_frame

BUDGETS = ("tv_budget", "radio_budget", "newspaper_budget")
CHANNELS = {"tv": "tv_budget", "radio": "radio_budget", "newspaper": "newspaper_budget"}
LABEL = "sales"
REPAIR_BOUND = 2.0
SPLIT_SEED = 42
TRAIN_PERCENT = 80


def ad_budgets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_budgets")


def distinct_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Rows of ad_budgets with exact copies counted once."""
    return clean.distinct_rows(ad_budgets(spark, root))


def complete_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows whose three budgets and sales are neither NULL nor NaN."""
    return clean.complete_rows(distinct_budgets(spark, root), [*BUDGETS, LABEL])


def split_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows with the repeatable md5 split column."""
    return split.hash_split(complete_budgets(spark, root), "obs_id", SPLIT_SEED, TRAIN_PERCENT)


def _fit_channels(rows: DataFrame) -> OLSFit:
    return fit_ols(rows, LABEL, BUDGETS)


def _training_fit(spark: SparkSession, root: str) -> OLSFit:
    return _fit_channels(split_budgets(spark, root).where(F.col("split") == "train"))


def _rank_desc(values: dict[str, float]) -> dict[str, int]:
    """1 for the largest value; ties share the smaller rank."""
    return {k: 1 + sum(1 for w in values.values() if w > v) for k, v in values.items()}


# -- cleaning -----------------------------------------------------------------

DEDUPE_AD_BUDGETS_SQL = "SELECT DISTINCT * FROM ad_budgets"


def dedupe_ad_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated observations removed; one row per obs_id."""
    return distinct_budgets(spark, root)


FILTER_MIN_SALES_SQL = "SELECT * FROM ad_budgets WHERE sales >= 2 AND NOT isnan(sales)"


def filter_min_sales(spark: SparkSession, root: str) -> DataFrame:
    """Observations with sales at or above the repair bound; copies kept."""
    return clean.at_least(ad_budgets(spark, root), LABEL, REPAIR_BOUND)


REPAIR_LOW_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ad_budgets),
m AS (SELECT avg(sales) AS m FROM d WHERE sales >= 2 AND NOT isnan(sales))
SELECT d.*, CASE WHEN d.sales < 2 THEN m.m ELSE d.sales END AS sales_repaired FROM d, m
"""


def repair_low_sales(spark: SparkSession, root: str) -> DataFrame:
    """Adds sales_repaired: misrecorded sales below 2 become the mean of valid sales."""
    return clean.replace_below_with_mean(distinct_budgets(spark, root), LABEL, REPAIR_BOUND, "sales_repaired")


HASH_SPLIT_AD_BUDGETS_SQL = """
SELECT obs_id,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT obs_id FROM ad_budgets)
"""


def hash_split_ad_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Each obs_id in a repeatable train or test split of about 80 to 20."""
    ids = ad_budgets(spark, root).select("obs_id").distinct()
    return split.hash_split(ids, "obs_id", SPLIT_SEED, TRAIN_PERCENT)


ASSEMBLE_CHANNEL_VECTOR_SQL = """
SELECT obs_id, [tv_budget, radio_budget, newspaper_budget] AS features, sales
FROM (SELECT DISTINCT * FROM ad_budgets)
WHERE tv_budget IS NOT NULL AND NOT isnan(tv_budget) AND radio_budget IS NOT NULL AND NOT isnan(radio_budget)
  AND newspaper_budget IS NOT NULL AND NOT isnan(newspaper_budget) AND sales IS NOT NULL AND NOT isnan(sales)
"""


def assemble_channel_vector(spark: SparkSession, root: str) -> DataFrame:
    """The three budgets of each complete observation as one ordered list."""
    rows = complete_budgets(spark, root)
    return rows.select("obs_id", F.array(*BUDGETS).alias("features"), LABEL)


# -- profiles -----------------------------------------------------------------

NULL_COUNTS_AD_BUDGETS_SQL = """
SELECT column_name, nulls, nans, rows FROM (
  SELECT 'obs_id' AS column_name, count(*) FILTER (WHERE obs_id IS NULL) AS nulls, 0 AS nans, count(*) AS rows FROM ad_budgets
  UNION ALL SELECT 'market_id', count(*) FILTER (WHERE market_id IS NULL), 0, count(*) FROM ad_budgets
  UNION ALL SELECT 'week_date', count(*) FILTER (WHERE week_date IS NULL), 0, count(*) FROM ad_budgets
  UNION ALL SELECT 'tv_budget', count(*) FILTER (WHERE tv_budget IS NULL), count(*) FILTER (WHERE isnan(tv_budget)), count(*) FROM ad_budgets
  UNION ALL SELECT 'radio_budget', count(*) FILTER (WHERE radio_budget IS NULL), count(*) FILTER (WHERE isnan(radio_budget)), count(*) FROM ad_budgets
  UNION ALL SELECT 'newspaper_budget', count(*) FILTER (WHERE newspaper_budget IS NULL), count(*) FILTER (WHERE isnan(newspaper_budget)), count(*) FROM ad_budgets
  UNION ALL SELECT 'sales', count(*) FILTER (WHERE sales IS NULL), count(*) FILTER (WHERE isnan(sales)), count(*) FROM ad_budgets
)
"""


def null_counts_ad_budgets(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts of every column, copies included, reported apart."""
    return profile.null_counts(ad_budgets(spark, root))


def _describe_sql(col: str) -> str:
    v = f"CASE WHEN NOT isnan({col}) THEN {col} END"
    return (f"SELECT '{col}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM d")


DESCRIBE_AD_BUDGETS_SQL = "WITH d AS (SELECT DISTINCT * FROM ad_budgets) " + " UNION ALL ".join(
    _describe_sql(c) for c in (*BUDGETS, LABEL)
)


def describe_ad_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample sd, min and max of each measure, as numbers."""
    return profile.describe(distinct_budgets(spark, root), [*BUDGETS, LABEL])


SALES_TOTALS_SQL = """
SELECT sum(v) AS total_sales, max(v) AS max_sales, min(v) AS min_sales, count(v) AS rows_used
FROM (SELECT CASE WHEN NOT isnan(sales) THEN sales END AS v FROM (SELECT DISTINCT * FROM ad_budgets))
"""


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total, largest and smallest sales and the number of values used."""
    return profile.totals(distinct_budgets(spark, root), LABEL)


def _corr_sql(name: str, col: str) -> str:
    ok = f"{col} IS NOT NULL AND NOT isnan({col}) AND sales IS NOT NULL AND NOT isnan(sales)"
    return (f"SELECT '{name}' AS channel, count(*) FILTER (WHERE {ok}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 AND stddev_samp({col}) FILTER (WHERE {ok}) > 0 "
            f"AND stddev_samp(sales) FILTER (WHERE {ok}) > 0 THEN corr({col}, sales) FILTER (WHERE {ok}) END "
            f"AS correlation FROM d")


CHANNEL_CORRELATION_SQL = "WITH d AS (SELECT DISTINCT * FROM ad_budgets) " + " UNION ALL ".join(
    _corr_sql(n, c) for n, c in CHANNELS.items()
)


def channel_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each channel's budget with sales over complete pairs."""
    return profile.pearson_with(distinct_budgets(spark, root), LABEL, CHANNELS)


# -- least squares ------------------------------------------------------------

def channel_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Channels ranked by extra sales per unit of spend, fitted on all complete rows."""
    fit = _fit_channels(complete_budgets(spark, root))
    coef = {name: float(b) for name, b in zip(CHANNELS, fit.slopes)}
    ranks = _rank_desc(coef)
    return small_frame(spark, 
        [(name, coef[name], ranks[name]) for name in CHANNELS], "channel string, coefficient double, rank int"
    )


def ols_channel_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Training-split coefficients with standard errors, t tests and 95% intervals."""
    return _training_fit(spark, root).coefficients(spark, ["intercept", *CHANNELS])


def ols_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out complete rows scored with the training-split channel model."""
    rows = split_budgets(spark, root)
    fit = _fit_channels(rows.where(F.col("split") == "train"))
    return rows.where(F.col("split") == "test").select("obs_id", LABEL, fit.prediction().alias("prediction"))


def ols_split_metrics(spark: SparkSession, root: str) -> DataFrame:
    """n, R², RMSE and MAE of the channel model on its training and test rows."""
    rows = split_budgets(spark, root)
    fit = _fit_channels(rows.where(F.col("split") == "train"))
    scored = residual_metrics(rows, fit, by="split")
    sides = small_frame(spark, [("train",), ("test",)], "split string")
    return sides.join(scored, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r2", "rmse", "mae"
    )


def vif_report(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation of each channel: 1 / (1 - R²) of it on the other two."""
    m = compute_moments(complete_budgets(spark, root), list(BUDGETS))
    rows = []
    for name, col in CHANNELS.items():
        others = [c for c in BUDGETS if c != col]
        r2 = explained_share(m, col, others)
        vif = None if r2 is None or r2 >= 1.0 else 1.0 / (1.0 - r2)
        rows.append((name, r2, vif))
    return small_frame(spark, rows, "channel string, r2 double, vif double")


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Fitted sales split into a base and each channel's contribution.

    base is the intercept times the number of rows; a channel's contribution
    is its coefficient times the sum of its budget.  Together they add up to
    the sum of fitted values, which equals total sales.
    """
    m = compute_moments(complete_budgets(spark, root), [*BUDGETS, LABEL])
    fit = ols_from_moments(m, LABEL, BUDGETS)
    parts = {"base": fit.intercept * m.n}
    for (name, col), b in zip(CHANNELS.items(), fit.slopes):
        parts[name] = float(b) * m.n * float(m.mean[m.index(col)])
    total = sum(parts.values())
    rows = [(k, v, v / total if total != 0 else None) for k, v in parts.items()]
    return small_frame(spark, rows, "component string, contribution double, share double")


# -- carry-over and allocation -------------------------------------------------

ADSTOCK_DECAY = 0.5


def adstock_feature(spark: SparkSession, root: str) -> DataFrame:
    """Geometric carry-over of each channel's weekly spend per market (decay 0.5)."""
    return adstock(
        distinct_budgets(spark, root), "market_id", "week_date", "obs_id",
        {"tv_adstock": "tv_budget", "radio_adstock": "radio_budget", "newspaper_adstock": "newspaper_budget"},
        ADSTOCK_DECAY,
    )


def _log_response(rows: DataFrame) -> OLSFit:
    """Least squares of sales on log(1 + budget) per channel (negative budgets as 0)."""
    logs = {f"log_{n}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for n, c in CHANNELS.items()}
    return fit_ols(rows.select(*logs.values(), LABEL).toDF(*logs, LABEL), LABEL, list(logs))


RESPONSE_GRID_POINTS = 21


def channel_response_curve(spark: SparkSession, root: str) -> DataFrame:
    """Expected sales along each channel's spend range, the others held at their mean log spend.

    The response model is the diminishing-returns fit of budget_reallocation
    (sales on log(1 + budget)).  For each channel, 21 spend levels from 0 to
    its largest observed budget: expected_sales, and marginal_return, the
    extra sales of one more unit of spend, b / (1 + spend).
    """
    rows = complete_budgets(spark, root)
    fit = _log_response(rows)
    b = {n: float(v) for n, v in zip(CHANNELS, fit.slopes)}
    stats = rows.agg(
        *[F.max(c).alias(f"max_{n}") for n, c in CHANNELS.items()],
        *[F.avg(F.log1p(F.greatest(F.col(c), F.lit(0.0)))).alias(f"mlog_{n}") for n, c in CHANNELS.items()],
    ).collect()[0]
    steps = spark.range(RESPONSE_GRID_POINTS).select((F.col("id") / (RESPONSE_GRID_POINTS - 1)).alias("step"))
    curves = []
    for n in CHANNELS:
        others = fit.intercept + sum(b[o] * stats[f"mlog_{o}"] for o in CHANNELS if o != n)
        spend = F.col("step") * F.lit(float(stats[f"max_{n}"]))
        curves.append(steps.select(
            F.lit(n).alias("channel"), spend.alias("spend"),
            (F.lit(float(others)) + F.lit(b[n]) * F.log1p(spend)).alias("expected_sales"),
            (F.lit(b[n]) / (1 + spend)).alias("marginal_return"),
        ))
    out = curves[0]
    for c in curves[1:]:
        out = out.unionByName(c)
    return out


def budget_reallocation(spark: SparkSession, root: str) -> DataFrame:
    """Per market, the split of its mean weekly budget across channels with the most expected sales.

    Sales respond to spend with diminishing returns: the response model is
    least squares of sales on log(1 + budget) per channel, fitted on all
    complete rows.  A market keeps its total budget, and each channel stays
    between the smallest and the largest budget that the market has spent on
    it in a week, since the data say nothing beyond.  Expected sales are
    highest where the marginal returns b_c / (1 + x_c) of all channels off
    their limits are equal; channels with a non-positive effect get what the
    others can't take.  One row per (market, channel) with the current, the
    optimal, the lowest and the highest budget, and the market's expected
    sales under both splits.
    """
    rows = complete_budgets(spark, root)
    fit = _log_response(rows)
    b = {n: float(v) for n, v in zip(CHANNELS, fit.slopes)}
    spent = {n: F.greatest(F.col(c), F.lit(0.0)) for n, c in CHANNELS.items()}
    markets = rows.groupBy("market_id").agg(
        *[F.avg(x).alias(n) for n, x in spent.items()], *[F.min(x).alias(f"min_{n}") for n, x in spent.items()],
        *[F.max(x).alias(f"max_{n}") for n, x in spent.items()],
    )
    total = sum((F.col(n) for n in CHANNELS), F.lit(0.0))
    # A tiny effect ranks the channels that shouldn't get more behind all others.
    largest = max(map(abs, b.values())) or 1.0
    effect = {n: max(b[n], 1e-9 * largest) for n in CHANNELS}

    def spend_at(log_return: F.Column) -> dict[str, F.Column]:
        """Budgets at one marginal return, each within its limits."""
        wanted = {n: F.lit(effect[n]) * F.exp(-log_return) - 1 for n in CHANNELS}
        return {n: F.least(F.greatest(x, F.col(f"min_{n}")), F.col(f"max_{n}")) for n, x in wanted.items()}

    def halve(ends: F.Column, _: F.Column) -> F.Column:
        middle = (ends["low"] + ends["high"]) / 2
        above = sum(spend_at(middle).values(), F.lit(0.0)) > total
        return F.struct(F.when(above, middle).otherwise(ends["low"]).alias("low"),
                        F.when(above, ends["high"]).otherwise(middle).alias("high"))

    # Spend falls as the marginal return rises: halve its range until the total fits.
    lowest = F.log(F.lit(min(effect.values()) / 2)) - F.log1p(F.greatest(*[F.col(f"max_{n}") for n in CHANNELS]))
    ends = F.struct(lowest.alias("low"), F.lit(math.log(2 * max(effect.values()))).alias("high"))
    markets = markets.withColumn("_return", F.aggregate(F.sequence(F.lit(1), F.lit(80)), ends, halve)["high"])
    optimal = spend_at(F.col("_return"))
    response = {n: F.lit(b[n]) for n in CHANNELS}

    def expected(spend: dict) -> F.Column:
        out = F.lit(fit.intercept)
        for n in CHANNELS:
            out = out + response[n] * F.log1p(spend[n])
        return out

    current = {n: F.col(n) for n in CHANNELS}
    plan = markets.select(
        "market_id",
        *[F.col(n).alias(f"cur_{n}") for n in CHANNELS],
        *[optimal[n].alias(f"opt_{n}") for n in CHANNELS], *[f"{end}_{n}" for end in ("min", "max") for n in CHANNELS],
        expected(current).alias("expected_sales_current"),
        expected(optimal).alias("expected_sales_optimal"),
    )
    per_channel = F.inline(F.array(*[
        F.struct(F.lit(n).alias("channel"), F.col(f"cur_{n}").alias("current_budget"),
                 F.col(f"opt_{n}").alias("optimal_budget"), F.col(f"min_{n}").alias("lowest_budget"),
                 F.col(f"max_{n}").alias("highest_budget"), F.lit(b[n]).alias("log_response"))
        for n in CHANNELS
    ]))
    return plan.select("market_id", per_channel, "expected_sales_current", "expected_sales_optimal")


# -- workflow -------------------------------------------------------------------

def channel_return_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the budgets, fit least squares on the training split and rank the channels.

    Publishes under the shared folder: the profile (row count, describe,
    null counts, totals), the coefficients with the intercept, test-row
    predictions and R², RMSE for training and test rows.  Returns one row
    per channel with its coefficient, its correlation with sales over all
    complete rows, and its rank.
    """
    out = run_dir(spark, "channel_return_report", root)
    raw = ad_budgets(spark, root)
    # The distinct rows feed the profiles and the model rows: computed once.
    distinct = clean.distinct_rows(raw).checkpoint(eager=True)
    profile.row_counts(raw).write.parquet(f"{out}/row_count")
    profile.describe(distinct, [*BUDGETS, LABEL]).write.parquet(f"{out}/describe")
    profile.null_counts(raw).write.parquet(f"{out}/null_counts")
    profile.totals(distinct, LABEL).write.parquet(f"{out}/totals")

    complete = clean.complete_rows(distinct, [*BUDGETS, LABEL])
    rows = split.hash_split(complete, "obs_id", SPLIT_SEED, TRAIN_PERCENT)
    rows.write.parquet(f"{out}/model_rows")
    rows = spark.read.parquet(f"{out}/model_rows")

    cols = [*BUDGETS, LABEL]
    agg = rows.agg(*_split_moment_exprs(cols)).collect()[0]
    train_m = moments_from_row(agg, cols, prefix="t_")
    all_m = moments_from_row(agg, cols, prefix="a_")
    fit = ols_from_moments(train_m, LABEL, BUDGETS)
    fit.coefficients(spark, ["intercept", *CHANNELS]).write.parquet(f"{out}/coefficients")
    (rows.where(F.col("split") == "test").select("obs_id", LABEL, fit.prediction().alias("prediction"))
     .write.parquet(f"{out}/test_predictions"))
    residual_metrics(rows, fit, by="split").write.parquet(f"{out}/metrics")

    coef = {name: float(b) for name, b in zip(CHANNELS, fit.slopes)}
    ranks = _rank_desc(coef)
    corr = {}
    yi = all_m.index(LABEL)
    for name, col in CHANNELS.items():
        xi = all_m.index(col)
        vx, vy = all_m.cov[xi, xi], all_m.cov[yi, yi]
        corr[name] = float(all_m.cov[xi, yi] / math.sqrt(vx * vy)) if all_m.n >= 2 and vx > 0 and vy > 0 else None
    return small_frame(spark, 
        [(n, coef[n], corr[n], ranks[n]) for n in CHANNELS],
        "channel string, coefficient double, correlation double, rank int",
    )


def _split_moment_exprs(cols: list[str]) -> list:
    """Moments of the training rows and of all rows, in one aggregate."""
    train = F.col("split") == "train"
    t_cols = [F.when(train, F.col(c)) for c in cols]
    exprs = [F.count(F.when(train, F.lit(1))).alias("t_n")]
    exprs += [F.avg(c).alias(f"t_m{i}") for i, c in enumerate(t_cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            exprs.append(F.covar_pop(t_cols[i], t_cols[j]).alias(f"t_c{i}_{j}"))
    return exprs + moment_exprs(cols, prefix="a_")



# -- reference SQL for the least-squares jobs -----------------------------------------
# Slopes solve the centred normal equations by Cramer's rule on covar_pop values;
# the intercept is mean(y) minus the slopes times the feature means.

_COMPLETE_SQL = (
    "(SELECT DISTINCT * FROM ad_budgets WHERE tv_budget IS NOT NULL AND NOT isnan(tv_budget) "
    "AND radio_budget IS NOT NULL AND NOT isnan(radio_budget) AND newspaper_budget IS NOT NULL "
    "AND NOT isnan(newspaper_budget) AND sales IS NOT NULL AND NOT isnan(sales))"
)
_SPLIT_SQL = (
    f"(SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80 "
    f"THEN 'train' ELSE 'test' END AS split FROM {_COMPLETE_SQL})"
)


def _det3(m: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = m
    return f"(({a})*(({e})*({i})-({f})*({h})) - ({b})*(({d})*({i})-({f})*({g})) + ({c})*(({d})*({h})-({e})*({g})))"


def _ols3_sql(source: str, x: tuple[str, str, str], y: str) -> str:
    """One row: n, the means, the slopes b1..b3 and the intercept b0."""
    c = {(i, j): f"covar_pop({x[i]}, {x[j]})" for i in range(3) for j in range(3)}
    cy = [f"covar_pop({x[i]}, {y})" for i in range(3)]
    s = [[c[(i, j)] for j in range(3)] for i in range(3)]
    det = _det3(s)
    slopes = []
    for k in range(3):
        m = [[cy[i] if j == k else s[i][j] for j in range(3)] for i in range(3)]
        slopes.append(f"{_det3(m)} / {det}")
    means = [f"avg({v})" for v in x]
    return (
        f"SELECT count(*) AS n, avg({y}) AS my, {', '.join(f'{mv} AS m{i + 1}' for i, mv in enumerate(means))}, "
        + ", ".join(f"{b} AS b{i + 1}" for i, b in enumerate(slopes))
        + f" FROM {source}"
    )


def _with_intercept(fit: str) -> str:
    return f"(SELECT *, my - b1 * m1 - b2 * m2 - b3 * m3 AS b0 FROM ({fit}))"


_ALL_FIT_SQL = _with_intercept(_ols3_sql(_COMPLETE_SQL, BUDGETS, LABEL))
_TRAIN_FIT_SQL = _with_intercept(_ols3_sql(f"(SELECT * FROM {_SPLIT_SQL} WHERE split = 'train')", BUDGETS, LABEL))

CHANNEL_RANKING_SQL = f"""
WITH f AS {_ALL_FIT_SQL},
c AS (SELECT 'tv' AS channel, b1 AS coefficient FROM f UNION ALL SELECT 'radio', b2 FROM f
      UNION ALL SELECT 'newspaper', b3 FROM f)
SELECT channel, coefficient, CAST(rank() OVER (ORDER BY coefficient DESC) AS INTEGER) AS rank FROM c
"""

OLS_TEST_PREDICTIONS_SQL = f"""
WITH f AS {_TRAIN_FIT_SQL}
SELECT obs_id, sales, b0 + b1 * tv_budget + b2 * radio_budget + b3 * newspaper_budget AS prediction
FROM {_SPLIT_SQL} r, f WHERE r.split = 'test'
"""

OLS_SPLIT_METRICS_SQL = f"""
WITH f AS {_TRAIN_FIT_SQL},
e AS (SELECT split, sales, sales - (b0 + b1 * tv_budget + b2 * radio_budget + b3 * newspaper_budget) AS e
      FROM {_SPLIT_SQL} r, f),
s AS (SELECT split, count(*) AS n, sum(e * e) AS rss, var_pop(sales) * count(*) AS tss, avg(abs(e)) AS mae
      FROM e GROUP BY split)
SELECT k.split, coalesce(s.n, 0) AS n, CASE WHEN s.tss > 0 THEN 1 - s.rss / s.tss END AS r2,
       sqrt(s.rss / s.n) AS rmse, s.mae
FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN s ON s.split = k.split
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH f AS {_ALL_FIT_SQL},
t AS (SELECT sum(tv_budget) AS tv, sum(radio_budget) AS radio, sum(newspaper_budget) AS news FROM {_COMPLETE_SQL}),
p AS (SELECT 'base' AS component, b0 * n AS contribution FROM f
      UNION ALL SELECT 'tv', b1 * t.tv FROM f, t UNION ALL SELECT 'radio', b2 * t.radio FROM f, t
      UNION ALL SELECT 'newspaper', b3 * t.news FROM f, t)
SELECT component, contribution, contribution / sum(contribution) OVER () AS share FROM p
"""


def _r2_on_two(y: str, a: str, b: str) -> str:
    """R² of y on a and b (with an intercept), from centred moments over complete rows."""
    caa, cbb, cab = f"covar_pop({a}, {a})", f"covar_pop({b}, {b})", f"covar_pop({a}, {b})"
    cay, cby, cyy = f"covar_pop({a}, {y})", f"covar_pop({b}, {y})", f"covar_pop({y}, {y})"
    det = f"({caa} * {cbb} - {cab} * {cab})"
    ba = f"(({cay}) * {cbb} - ({cby}) * {cab}) / {det}"
    bb = f"(({cby}) * {caa} - ({cay}) * {cab}) / {det}"
    return f"(1 - ({cyy} - ({ba}) * {cay} - ({bb}) * {cby}) / {cyy})"


VIF_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS channel, r2, CASE WHEN r2 < 1 THEN 1 / (1 - r2) END AS vif FROM "
    f"(SELECT {_r2_on_two(col, *[c for c in BUDGETS if c != col])} AS r2 FROM {_COMPLETE_SQL})"
    for name, col in CHANNELS.items()
)

CHANNEL_RETURN_REPORT_SQL = f"""
WITH f AS {_TRAIN_FIT_SQL},
r AS (SELECT corr(tv_budget, sales) AS ctv, corr(radio_budget, sales) AS cradio,
             corr(newspaper_budget, sales) AS cnews FROM {_COMPLETE_SQL}),
c AS (SELECT 'tv' AS channel, b1 AS coefficient, ctv AS correlation FROM f, r
      UNION ALL SELECT 'radio', b2, cradio FROM f, r UNION ALL SELECT 'newspaper', b3, cnews FROM f, r)
SELECT channel, coefficient, correlation, CAST(rank() OVER (ORDER BY coefficient DESC) AS INTEGER) AS rank FROM c
"""

_ADSTOCK_MEASURES = {"tv": "tv_budget", "radio": "radio_budget", "newspaper": "newspaper_budget"}

ADSTOCK_FEATURE_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM ad_budgets),
w AS (SELECT market_id, week_date, """ + ", ".join(
    f"sum(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END) AS {n}" for n, c in _ADSTOCK_MEASURES.items()
) + """ FROM d GROUP BY market_id, week_date),
k AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY week_date) AS k FROM w),
rec(market_id, k, week_date, tv, radio, newspaper) AS (
  SELECT market_id, k, week_date, tv, radio, newspaper FROM k WHERE k = 1
  UNION ALL
  SELECT k.market_id, k.k, k.week_date, """ + ", ".join(
    f"k.{n} + power({ADSTOCK_DECAY}, date_diff('day', rec.week_date, k.week_date) / 7.0) * rec.{n}"
    for n in _ADSTOCK_MEASURES
) + """
  FROM rec JOIN k ON k.market_id = rec.market_id AND k.k = rec.k + 1)
SELECT d.obs_id, d.market_id, d.week_date, rec.tv AS tv_adstock, rec.radio AS radio_adstock,
       rec.newspaper AS newspaper_adstock
FROM d JOIN rec ON d.market_id = rec.market_id AND d.week_date = rec.week_date
"""
