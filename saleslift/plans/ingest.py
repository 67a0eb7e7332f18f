"""Ingest jobs: validate raw tables, quarantine bad rows and publish curated tables.

Every job reads with the table's declared schema (a missing or mistyped
column fails the job), sends rows that fail validation to a quarantine
table with a reason, and merges the usable rows into a curated table under
the shared folder.  Curated tables are versioned snapshots merged by key
(see :mod:`saleslift.operators.curate`), so reruns, restarts and later
batches converge on the result for all rows seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.functions.columns import is_missing, strip_space
from saleslift.operators import clean
from saleslift.operators.curate import merge_distinct, merge_latest, replace_current
from saleslift.operators.panel import latest_version, sales_version_order
from saleslift.plans.weekly import SALES_KEY, TEXT_COVARIATES
from saleslift.session import output_dir, run_dir
from saleslift.sources.tables import read_delivered, read_table, schema_rows

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule a row breaks, or NULL when it breaks none."""
    out = F.lit(None).cast("string")
    for broken, reason in reversed(rules):
        out = F.when(broken, F.lit(reason)).otherwise(out)
    return out


def _publish(spark: SparkSession, job: str, root: str, checked: DataFrame, keys: Sequence[str],
             order: Sequence[Column], complete: bool = False) -> DataFrame:
    """Quarantine rows with a reason; merge the rest into the curated table by key.

    A ``complete`` input replaces what earlier runs published.
    """
    out = output_dir(spark, job, root)
    bad = checked.where(F.col("reason").isNotNull())
    merge_distinct(spark, f"{out}/quarantine", bad)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    publish = replace_current if complete else merge_latest
    return publish(spark, f"{out}/curated", good, keys, order)


def _all_columns_order(df: DataFrame, keys: Sequence[str]) -> list[tuple[str, Column]]:
    """A total order over the non-key columns, so copies of a key merge to one row."""
    return [(c, F.col(c)) for c in df.columns if c not in keys]


INGEST_AD_BUDGETS_SQL = """
SELECT DISTINCT * FROM ad_budgets
WHERE tv_budget IS NOT NULL AND NOT isnan(tv_budget) AND radio_budget IS NOT NULL AND NOT isnan(radio_budget)
  AND newspaper_budget IS NOT NULL AND NOT isnan(newspaper_budget) AND sales IS NOT NULL AND NOT isnan(sales)
  AND tv_budget >= 0 AND radio_budget >= 0 AND newspaper_budget >= 0
"""


def ingest_ad_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Usable advertising observations: all measures present, no negative budget; one per obs_id."""
    raw = clean.distinct_rows(read_table(spark, root, "ad_budgets"))
    budgets = ["tv_budget", "radio_budget", "newspaper_budget"]
    rules = [(is_missing(c), f"missing {c}") for c in [*budgets, "sales"]]
    rules += [(F.col(c) < 0, f"negative {c}") for c in budgets]
    checked = raw.withColumn("reason", first_failure(rules))
    return _publish(spark, "ingest_ad_budgets", root, checked, ["obs_id"], _all_columns_order(raw, ["obs_id"]), complete=True)


#: Columns of an advertising delivery by their header; the first header cell is blank.
DELIVERED_COLUMNS = {
    "_c0": "obs_id",
    "TV Ad Budget ($)": "tv_budget",
    "Radio Ad Budget ($)": "radio_budget",
    "Newspaper Ad Budget ($)": "newspaper_budget",
    "Sales ($)": "sales",
}


def load_delivered_budgets(spark: SparkSession, path: str) -> DataFrame:
    """Advertising observations from a CSV file as its supplier sends it: one row per obs_id.

    No schema is declared.  The schema that the file itself implies is
    published under the shared folder, under the delivered column names.
    """
    rows, schema = read_delivered(spark, path, DELIVERED_COLUMNS)
    schema_rows(spark, {"delivery": schema}).write.parquet(f"{run_dir(spark, 'load_delivered_budgets', path)}/schema")
    return clean.distinct_rows(rows)


INGEST_PROMO_PANEL_SQL = """
SELECT * FROM store_promo_panel
WHERE store_id IS NOT NULL AND ad_spend IS NOT NULL AND NOT isnan(ad_spend) AND ad_spend >= 0
  AND NOT isnan(sales) AND promotion IN (0, 1)
"""


def ingest_promo_panel(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows fit for store-effect models; one row per usable obs_id."""
    raw = read_table(spark, root, "store_promo_panel")
    rules = [
        (F.col("store_id").isNull(), "missing store_id"),
        (is_missing("ad_spend"), "missing ad_spend"),
        (F.col("ad_spend") < 0, "negative ad_spend"),
        (F.isnan("sales"), "sales is NaN"),
        (~F.col("promotion").isin(0, 1) | F.col("promotion").isNull(), "promotion not 0 or 1"),
    ]
    checked = raw.withColumn("reason", first_failure(rules))
    return _publish(spark, "ingest_promo_panel", root, checked, ["obs_id"], _all_columns_order(raw, ["obs_id"]), complete=True)


INGEST_STORE_MASTER_SQL = """
SELECT store_id, upper(trim(store_type)) AS store_type, store_size, region_code, opened_on
FROM store_master
WHERE upper(trim(store_type)) IN ('A', 'B', 'C') AND (store_size IS NULL OR store_size > 0)
"""


def ingest_store_master(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension: type normalised to A, B or C, size NULL or positive; one row per store."""
    raw = read_table(spark, root, "store_master")
    normal = raw.withColumn("store_type", F.upper(strip_space("store_type")))
    rules = [
        (~F.col("store_type").isin("A", "B", "C") | F.col("store_type").isNull(), "store_type not A, B or C"),
        (F.col("store_size") <= 0, "store_size not positive"),
    ]
    checked = normal.withColumn("reason", first_failure(rules))
    keys = ["store_id"]
    return _publish(spark, "ingest_store_master", root, checked, keys, _all_columns_order(normal, keys), complete=True).select(
        "store_id", "store_type", "store_size", "region_code", "opened_on"
    )


def _covariate_number(c: str) -> tuple[Column, Column]:
    """(value, unreadable) for covariate text: NA in any case, empty and NULL are missing."""
    t = strip_space(c)
    missing = t.isNull() | (t == "") | (F.upper(t) == "NA")
    readable = t.rlike(_DECIMAL)
    value = F.when(~missing & readable, t.try_cast("double"))
    return value, ~missing & ~readable


def _feature_sql(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' OR upper({t}) = 'NA' THEN NULL "
            f"WHEN regexp_matches({t}, '{_DECIMAL}') THEN CAST({t} AS DOUBLE) END")


def _feature_bad_sql(c: str) -> str:
    t = f"trim({c})"
    return f"({t} IS NOT NULL AND {t} <> '' AND upper({t}) <> 'NA' AND NOT regexp_matches({t}, '{_DECIMAL}'))"


INGEST_STORE_FEATURES_SQL = (
    "WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, week_date "
    "ORDER BY loaded_at DESC) AS rn FROM (SELECT DISTINCT * FROM store_week_features)) WHERE rn = 1) "
    "SELECT store_id, week_date, is_holiday, temperature, fuel_price, "
    + ", ".join(f"{_feature_sql(c)} AS {c}" for c in TEXT_COVARIATES)
    + ", loaded_at FROM l WHERE NOT (" + " OR ".join(_feature_bad_sql(c) for c in TEXT_COVARIATES) + ")"
)


FEATURE_KEY = ("store_id", "week_date")


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """The latest load of each store's covariates of a week, as delivered."""
    raw = clean.distinct_rows(read_table(spark, root, "store_week_features"))
    order = [("loaded_at", F.col("loaded_at")), *[(c, F.col(c)) for c in raw.columns if c not in (*FEATURE_KEY, "loaded_at")]]
    return latest_version(raw, FEATURE_KEY, order, [c for c in raw.columns if c not in FEATURE_KEY])


def typed_features(latest: DataFrame) -> DataFrame:
    """Covariates as numbers, NA as NULL; ``reason`` says which text doesn't read as a number."""
    parsed = {c: _covariate_number(c) for c in TEXT_COVARIATES}
    unreadable = [(bad, f"{c} is not a number") for c, (_, bad) in parsed.items()]
    return latest.select(
        *FEATURE_KEY, "is_holiday", "temperature", "fuel_price",
        *[value.alias(c) for c, (value, _) in parsed.items()], "loaded_at",
        first_failure(unreadable).alias("reason"),
    )


def ingest_store_features(spark: SparkSession, root: str) -> DataFrame:
    """One typed covariate row per (store_id, week_date), the latest load; NA text as NULL."""
    keys = list(FEATURE_KEY)
    latest = latest_features(spark, root)
    typed = typed_features(latest)
    out = output_dir(spark, "ingest_store_features", root)
    bad = latest.join(typed.where(F.col("reason").isNotNull()).select(*keys, "reason"), keys)
    merge_distinct(spark, f"{out}/quarantine", bad)
    good = typed.where(F.col("reason").isNull()).drop("reason")
    good_order = [("loaded_at", F.col("loaded_at")),
                  *[(c, F.col(c)) for c in good.columns if c not in (*keys, "loaded_at")]]
    # The input is complete: a row whose latest load doesn't read must not survive from an earlier run.
    return replace_current(spark, f"{out}/curated", good, keys, good_order)


def ingest_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest version of each store-department-week; NULL keys are quarantined."""
    raw = read_table(spark, root, "weekly_dept_sales")
    rules = [(F.col("dept").isNull(), "missing dept"), (F.col("week_date").isNull(), "missing week_date")]
    checked = raw.withColumn("reason", first_failure(rules))
    return _publish(spark, "ingest_weekly_sales", root, checked, list(SALES_KEY), sales_version_order())
