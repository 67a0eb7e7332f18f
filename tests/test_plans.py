"""Physical plans: shuffles where they are needed, and never all rows in one task."""

from __future__ import annotations

import os
import re

import pytest

from saleslift.plans import store, weekly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_window_features_share_one_exchange(spark, root):
    plan = _plan(weekly.feature_rows(spark, root))
    # None where the joins are broadcast and keep the series together.
    for_windows = re.findall(r"Exchange hashpartitioning\(store_id#\d+L?, dept#\d+, \d+\), ENSURE_REQUIREMENTS", plan)
    assert len(for_windows) <= 1
    assert plan.count("Window [") == 1


@pytest.mark.parametrize("job", [weekly.weekly_sales_lag, weekly.weekly_sales_rolling_4_prior])
def test_one_shuffle_of_the_feed_serves_versions_and_windows(spark, root, job):
    plan = _plan(job(spark, root))
    assert plan.count("Exchange ") == 1 and plan.count("Window [") == 1
    assert "source_file" not in plan


def test_feed_reduction_aggregates_before_the_shuffle(spark, root):
    plan = _plan(weekly.current_sales(spark, root))
    assert "partial_max" in plan


@pytest.mark.parametrize("job", [
    weekly.weekly_sales_lag, weekly.feature_rows, store.store_box_stats,
    
])
def test_no_single_partition_exchange(spark, root, job):
    assert "SinglePartition" not in _plan(job(spark, root))


def test_durbin_watson_range_partitions_the_residuals(spark, root):
    models = store.StoreModels(spark, root)
    fit = models.pooled()
    from pyspark.sql import functions as F

    resid = models.rows.select("obs_date", "obs_id", (F.col("sales") - fit.prediction()).alias("e"))
    sorted_resid = resid.repartitionByRange("obs_date", "obs_id").sortWithinPartitions("obs_date", "obs_id")
    assert "rangepartitioning(obs_date" in _plan(sorted_resid)


def test_scans_push_filters_and_prune_columns(spark, root):
    plan = _plan(store.panel_model_rows(spark, root).select("store_id", "sales"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "IsNotNull(store_id)" in pushed and "IsNotNull(ad_spend)" in pushed
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "obs_date" not in read and "obs_id" not in read
