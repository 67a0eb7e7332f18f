"""Weekly sales panel: current rows of the feed, covariate joins and series features.

``weekly_dept_sales`` is a raw point-of-sale feed with re-sent copies,
restatements and late rows.  Its *current rows* keep, per (store_id, dept,
week_date), the version with the latest ``loaded_at`` (ties to the larger
sales, NULL lowest, then the larger file name); rows with a NULL dept or
week are left out.  The modelling table joins the current rows to the store
covariates on (store_id, week_date, is_holiday) -- a flag disagreement drops
the row -- and to the store dimension, then adds calendar, lag and rolling
features per (store_id, dept) series in one window pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.operators import clean, profile, split
from saleslift.operators.ordering import ordered_positions
from saleslift.operators.panel import (
    date_parts,
    lag_value,
    latest_version,
    previous_period_value,
    rolling_mean,
    sales_version_order,
    series_window,
)
from saleslift.session import run_dir
from saleslift.sources.tables import read_table

SALES_KEY = ("store_id", "dept", "week_date")
SERIES = ("store_id", "dept")
SALES_COLUMNS = ("store_id", "dept", "week_date", "is_holiday", "weekly_sales", "loaded_at", "source_file")
TEXT_COVARIATES = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi", "unemployment")
COVARIATES = ("temperature", "fuel_price", *TEXT_COVARIATES)
SPLIT_DATE = dt.date(2012, 1, 1)
FEATURE_COLUMNS = (
    "store_id", "dept", "week_date", "is_holiday", "weekly_sales", *COVARIATES, "store_type", "store_size",
    "year", "month", "week", "weekly_sales_lag_1", "rolling_4",
)


# -- building blocks ---------------------------------------------------------------

def current_sales_from(raw: DataFrame) -> DataFrame:
    """The latest version of each store-department-week of a raw sales feed."""
    good = raw.where(F.col("dept").isNotNull() & F.col("week_date").isNotNull())
    return latest_version(good, SALES_KEY, sales_version_order(), ["is_holiday", "weekly_sales", "loaded_at", "source_file"])


def current_sales(spark: SparkSession, root: str) -> DataFrame:
    return current_sales_from(read_table(spark, root, "weekly_dept_sales"))


def series_sales(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current sales with each series in one task, so that a window over it needs no shuffle of its own.

    ``columns`` are kept besides the key and the sales.  The source file can
    only decide between versions that are equal in load time and sales, so it
    is read and moved only where another column is wanted.
    """
    order = sales_version_order() if columns else sales_version_order()[:3]
    used = [*SALES_KEY, "weekly_sales", "loaded_at", *(["is_holiday", "source_file"] if columns else [])]
    raw = read_table(spark, root, "weekly_dept_sales").where("dept IS NOT NULL AND week_date IS NOT NULL")
    return latest_version(raw.select(*used).repartition(*SERIES), SALES_KEY, order, [*columns, "weekly_sales"])


def distinct_features(spark: SparkSession, root: str) -> DataFrame:
    """Distinct covariate rows: one per (store_id, week_date), since rows equal on that key are copies."""
    return clean.distinct_rows(read_table(spark, root, "store_week_features"))


def stores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_master")


def joined_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current sales with their store's covariates (three-key inner join) and attributes."""
    sales = series_sales(spark, root, "is_holiday")
    feats = distinct_features(spark, root).select("store_id", "week_date", "is_holiday", *COVARIATES)
    dims = stores(spark, root).select("store_id", "store_type", "store_size")
    return sales.join(feats, ["store_id", "week_date", "is_holiday"], "inner").join(dims, "store_id", "inner")


def feature_rows(spark: SparkSession, root: str, include_current: bool = True) -> DataFrame:
    """The weekly modelling table.

    ``rolling_4`` averages the current row and up to three before it, or,
    with ``include_current=False``, up to four rows before it (leak-free).
    """
    w = series_window(SERIES, "week_date")
    base = joined_sales(spark, root)
    return base.select(
        "store_id", "dept", "week_date", "is_holiday", "weekly_sales", *COVARIATES, "store_type", "store_size",
        *date_parts("week_date"),
        lag_value("weekly_sales", w).alias("weekly_sales_lag_1"),
        rolling_mean("weekly_sales", w, 4, include_current).alias("rolling_4"),
    )


def complete_feature_rows(spark: SparkSession, root: str, include_current: bool = True) -> DataFrame:
    """Modelling rows with no NULL or NaN in any column (the text NA is not missing)."""
    return clean.drop_incomplete(feature_rows(spark, root, include_current))


def split_rows(spark: SparkSession, root: str, include_current: bool = True) -> DataFrame:
    return split.time_split(complete_feature_rows(spark, root, include_current), "week_date", SPLIT_DATE)


# -- queries over the current rows ------------------------------------------------

_CURRENT_SQL = """
WITH good AS (SELECT * FROM weekly_dept_sales WHERE dept IS NOT NULL AND week_date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept, week_date
           ORDER BY loaded_at DESC, weekly_sales IS NOT NULL DESC, weekly_sales DESC, source_file DESC,
                    is_holiday DESC) AS rn FROM good)
"""
CURRENT_WEEKLY_SALES_SQL = _CURRENT_SQL + """
SELECT store_id, dept, week_date, is_holiday, weekly_sales, loaded_at, source_file FROM ranked WHERE rn = 1
"""

WEEKLY_SALES_LAG_SQL = _CURRENT_SQL + """
SELECT store_id, dept, week_date, weekly_sales,
       lag(weekly_sales) OVER (PARTITION BY store_id, dept ORDER BY week_date) AS weekly_sales_lag_1
FROM ranked WHERE rn = 1
"""


def weekly_sales_lag(spark: SparkSession, root: str) -> DataFrame:
    """Previous row's sales within each store-department series."""
    w = series_window(SERIES, "week_date")
    return series_sales(spark, root).select(
        *SALES_KEY, "weekly_sales", lag_value("weekly_sales", w).alias("weekly_sales_lag_1")
    )


WEEKLY_SALES_LAG_PREV_WEEK_SQL = _CURRENT_SQL + """, cur AS (SELECT * FROM ranked WHERE rn = 1)
SELECT a.store_id, a.dept, a.week_date, a.weekly_sales, b.weekly_sales AS prev_week_sales
FROM cur a LEFT JOIN cur b ON a.store_id = b.store_id AND a.dept = b.dept AND b.week_date = a.week_date - 7
"""


def weekly_sales_lag_prev_week(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the same store-department exactly one week earlier; NULL across a gap."""
    w = series_window(SERIES, "week_date")
    return series_sales(spark, root).select(
        *SALES_KEY, "weekly_sales", previous_period_value("weekly_sales", "week_date", w, 7).alias("prev_week_sales")
    )


WEEKLY_SALES_ROLLING_4_SQL = _CURRENT_SQL + """
SELECT store_id, dept, week_date, weekly_sales,
       avg(weekly_sales) OVER (PARTITION BY store_id, dept ORDER BY week_date
                               ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4
FROM ranked WHERE rn = 1
"""


def weekly_sales_rolling_4(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the current and up to three previous rows' sales."""
    w = series_window(SERIES, "week_date")
    return series_sales(spark, root).select(
        *SALES_KEY, "weekly_sales", rolling_mean("weekly_sales", w, 4, True).alias("rolling_4")
    )


WEEKLY_SALES_ROLLING_4_PRIOR_SQL = _CURRENT_SQL + """
SELECT store_id, dept, week_date, weekly_sales,
       avg(weekly_sales) OVER (PARTITION BY store_id, dept ORDER BY week_date
                               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_4_prior
FROM ranked WHERE rn = 1
"""


def weekly_sales_rolling_4_prior(spark: SparkSession, root: str) -> DataFrame:
    """Mean of up to four previous rows' sales, excluding the current week."""
    w = series_window(SERIES, "week_date")
    return series_sales(spark, root).select(
        *SALES_KEY, "weekly_sales", rolling_mean("weekly_sales", w, 4, False).alias("rolling_4_prior")
    )


WEEKLY_DATE_PARTS_SQL = """
SELECT week_date, CAST(year(week_date) AS INTEGER) AS year, CAST(month(week_date) AS INTEGER) AS month,
       CAST(weekofyear(week_date) AS INTEGER) AS week
FROM (SELECT DISTINCT week_date FROM weekly_dept_sales WHERE week_date IS NOT NULL)
"""


def weekly_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year, month and ISO week of each distinct sales week."""
    weeks = read_table(spark, root, "weekly_dept_sales").select("week_date").where(F.col("week_date").isNotNull())
    return weeks.distinct().select("week_date", *date_parts("week_date"))


_FEATURES_SQL = """, cur AS (SELECT * FROM ranked WHERE rn = 1),
feats AS (SELECT DISTINCT * FROM store_week_features)
"""

JOIN_SALES_FEATURES_SQL = _CURRENT_SQL + _FEATURES_SQL + """
SELECT s.store_id, s.dept, s.week_date, s.is_holiday, s.weekly_sales, f.temperature, f.fuel_price,
       f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.cpi, f.unemployment
FROM cur s JOIN feats f ON s.store_id = f.store_id AND s.week_date = f.week_date AND s.is_holiday = f.is_holiday
"""


def join_sales_features(spark: SparkSession, root: str) -> DataFrame:
    """Current sales rows with their store's covariates for the week (three-key inner join)."""
    sales = current_sales(spark, root).select("store_id", "dept", "week_date", "is_holiday", "weekly_sales")
    feats = distinct_features(spark, root).select("store_id", "week_date", "is_holiday", *COVARIATES)
    return sales.join(feats, ["store_id", "week_date", "is_holiday"], "inner").select(
        "store_id", "dept", "week_date", "is_holiday", "weekly_sales", *COVARIATES
    )


JOIN_STORE_DIMENSION_SQL = _CURRENT_SQL + """
SELECT s.store_id, s.dept, s.week_date, s.weekly_sales, m.store_type, m.store_size
FROM ranked s JOIN store_master m ON s.store_id = m.store_id WHERE s.rn = 1
"""


def join_store_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Current sales rows with store type and size; unknown stores drop out."""
    sales = current_sales(spark, root).select(*SALES_KEY, "weekly_sales")
    return sales.join(stores(spark, root).select("store_id", "store_type", "store_size"), "store_id", "inner")


HOLIDAY_FLAG_CONFLICTS_SQL = _CURRENT_SQL + _FEATURES_SQL + """
SELECT s.store_id, s.dept, s.week_date, s.is_holiday AS sales_is_holiday, f.is_holiday AS features_is_holiday
FROM cur s JOIN feats f ON s.store_id = f.store_id AND s.week_date = f.week_date
WHERE NOT EXISTS (SELECT 1 FROM feats g WHERE g.store_id = s.store_id AND g.week_date = s.week_date
                  AND g.is_holiday = s.is_holiday)
"""


def holiday_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Current sales rows whose holiday flag disagrees with their store's covariates."""
    sales = current_sales(spark, root).select(*SALES_KEY, F.col("is_holiday").alias("sales_is_holiday"))
    feats = distinct_features(spark, root).select(
        "store_id", "week_date", F.col("is_holiday").alias("features_is_holiday")
    )
    return sales.join(feats, ["store_id", "week_date"], "inner").where(
        F.col("sales_is_holiday") != F.col("features_is_holiday")
    ).select(*SALES_KEY, "sales_is_holiday", "features_is_holiday")


# -- the modelling table ---------------------------------------------------------------

WEEKLY_FEATURE_TABLE_SQL = _CURRENT_SQL + _FEATURES_SQL + """
SELECT s.store_id, s.dept, s.week_date, s.is_holiday, s.weekly_sales, f.temperature, f.fuel_price,
       f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.cpi, f.unemployment,
       m.store_type, m.store_size,
       CAST(year(s.week_date) AS INTEGER) AS year, CAST(month(s.week_date) AS INTEGER) AS month,
       CAST(weekofyear(s.week_date) AS INTEGER) AS week,
       lag(s.weekly_sales) OVER w AS weekly_sales_lag_1,
       avg(s.weekly_sales) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4
FROM cur s JOIN feats f ON s.store_id = f.store_id AND s.week_date = f.week_date AND s.is_holiday = f.is_holiday
JOIN store_master m ON s.store_id = m.store_id
WINDOW w AS (PARTITION BY s.store_id, s.dept ORDER BY s.week_date)
"""


def weekly_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the weekly modelling table; returns the written table."""
    out = f"{run_dir(spark, 'weekly_feature_table', root)}/features"
    feature_rows(spark, root).write.parquet(out)
    return spark.read.parquet(out)


DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM ({WEEKLY_FEATURE_TABLE_SQL}) t WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in FEATURE_COLUMNS
) + " AND NOT isnan(weekly_sales) AND NOT isnan(temperature) AND NOT isnan(fuel_price)" + \
    " AND NOT isnan(weekly_sales_lag_1) AND NOT isnan(rolling_4)"


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows without any NULL or NaN; the text NA is not missing."""
    return complete_feature_rows(spark, root)


TIME_SPLIT_WEEKLY_SQL = f"""
SELECT store_id, dept, week_date, CASE WHEN week_date < DATE '2012-01-01' THEN 'train' ELSE 'test' END AS split
FROM ({DROP_INCOMPLETE_ROWS_SQL}) t WHERE week_date IS NOT NULL
"""


def time_split_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Training before 2012-01-01, test on or after; lags keep their whole history."""
    return split_rows(spark, root).select(*SALES_KEY, "split")


WEEKLY_TRAIN_TEST_COUNTS_SQL = f"""
WITH s AS ({TIME_SPLIT_WEEKLY_SQL})
SELECT k.split, count(s.store_id) AS rows, count(DISTINCT (s.store_id, s.dept)) AS series
FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN s ON s.split = k.split GROUP BY k.split
"""


def weekly_train_test_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct series on each side of the time split; an empty side shows zeros."""
    rows = split_rows(spark, root)
    per_series = rows.groupBy("split", *SERIES).agg(F.count(F.lit(1)).alias("_n"))
    counts = per_series.groupBy("split").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("series")
    )
    sides = spark.createDataFrame([("train",), ("test",)], "split string")
    return sides.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
    )


ROWS_PER_YEAR_SQL = f"SELECT year, count(*) AS rows FROM ({DROP_INCOMPLETE_ROWS_SQL}) t GROUP BY year"


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Complete modelling rows per calendar year, to choose the time split."""
    return complete_feature_rows(spark, root).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


PREVIEW_WEEKLY_PANEL_SQL = f"""
SELECT store_id, dept, week_date, weekly_sales, weekly_sales_lag_1, rolling_4
FROM ({WEEKLY_FEATURE_TABLE_SQL}) t ORDER BY store_id, dept, week_date LIMIT 20
"""
PREVIEW_ROWS = 20


def preview_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 modelling rows in store, department and week order."""
    return feature_rows(spark, root).select(
        *SALES_KEY, "weekly_sales", "weekly_sales_lag_1", "rolling_4"
    ).orderBy(*SALES_KEY).limit(PREVIEW_ROWS)


SORT_WEEKLY_PANEL_SQL = f"""
SELECT store_id, dept, week_date, weekly_sales,
       row_number() OVER (ORDER BY store_id, dept, week_date) AS position
FROM ({WEEKLY_FEATURE_TABLE_SQL}) t
"""


def sort_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table in store, department, week order with each row's position."""
    rows = feature_rows(spark, root).select(*SALES_KEY, "weekly_sales")
    return ordered_positions(rows, list(SALES_KEY))


def null_counts_weekly(spark: SparkSession, root: str) -> DataFrame:
    """NULL, NaN and NA-text counts of every modelling-table column."""
    return profile.null_counts(feature_rows(spark, root), rows_column=False, na_text=True)


# -- covariate cleaning -------------------------------------------------------------------

def _parse_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN CAST(trim({col}) AS DOUBLE) END")


MARKDOWN_SENTINEL_TO_NULL_SQL = "SELECT store_id, week_date, " + ", ".join(
    f"CASE WHEN {c} = 'NA' THEN NULL ELSE {_parse_sql(c)} END AS {c}" for c in TEXT_COVARIATES
) + " FROM (SELECT DISTINCT * FROM store_week_features)"


def markdown_sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 'NA' becomes NULL; other covariate text is read as a decimal number."""
    feats = distinct_features(spark, root).select("store_id", "week_date", *TEXT_COVARIATES)
    return clean.sentinel_to_null(feats, TEXT_COVARIATES)


FILL_MISSING_FEATURES_SQL = "SELECT store_id, week_date, coalesce(temperature, 0) AS temperature, " + \
    "coalesce(fuel_price, 0) AS fuel_price, " + ", ".join(
        f"coalesce({_parse_sql(c)}, 0) AS {c}" for c in TEXT_COVARIATES
    ) + " FROM (SELECT DISTINCT * FROM store_week_features)"


def fill_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Covariates as numbers with every missing or unreadable value as 0."""
    feats = distinct_features(spark, root).select("store_id", "week_date", "temperature", "fuel_price", *TEXT_COVARIATES)
    return clean.fill_zero(clean.text_to_number_or_zero(feats, TEXT_COVARIATES), ["temperature", "fuel_price"])


def approx_weekly_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch 10th, 50th and 90th percentiles of current weekly sales per store, exact counts."""
    from saleslift.operators.quantiles import approx_quantiles

    return approx_quantiles(current_sales(spark, root), ["store_id"], "weekly_sales", [0.1, 0.5, 0.9],
                            ["p10", "p50", "p90"])


_FLOAT_COLUMNS = ("weekly_sales", "temperature", "fuel_price", "weekly_sales_lag_1", "rolling_4")
_TEXT_COLUMNS = (*TEXT_COVARIATES, "store_type")

NULL_COUNTS_WEEKLY_SQL = f"WITH t AS ({WEEKLY_FEATURE_TABLE_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in _FLOAT_COLUMNS else "0") + " AS nans, "
    + (f"count(*) FILTER (WHERE upper(trim({c})) = 'NA')" if c in _TEXT_COLUMNS else "0") + " AS na_text FROM t"
    for c in FEATURE_COLUMNS
)
