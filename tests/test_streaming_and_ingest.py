"""The sales feed in several landing files and batches, with a restart; ingest reruns."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saleslift.plans import ingest, weekly
from saleslift.sources.tables import SchemaMismatch, read_table
from saleslift.streaming.weekly_feed import FeedPaths, _apply_batch, current_rows, run_upsert, running_totals, store_week_totals_from
from tests.compare import assert_same, duckdb_frame


def _land(table, folder, parts):
    """Write rows ``parts`` (a list of (start, stop)) of the feed as separate landing files."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(parts):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:04d}.parquet"))


def test_stream_upsert_survives_restart_and_batching(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(src, "weekly_dept_sales.parquet"))
    n = table.num_rows
    cuts = [0, n // 7, n // 3, n // 2, (3 * n) // 4, n]
    root = str(tmp_path / "feed")
    feed = os.path.join(root, "weekly_dept_sales.parquet")
    base = str(tmp_path / "state")
    _land(table, feed, list(zip(cuts[:3], cuts[1:4])))
    run_upsert(spark, root, base, with_totals=True, files_per_batch=1)
    # A restart from the saved progress after more files landed.
    _land_more = [(cuts[3], cuts[4]), (cuts[4], cuts[5])]
    for i, (lo, hi) in enumerate(_land_more, start=3):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(feed, f"part-{i:04d}.parquet"))
    paths = run_upsert(spark, root, base, with_totals=True, files_per_batch=2)
    # Running again with nothing new changes nothing.
    run_upsert(spark, root, base, with_totals=True)
    expected = duckdb_frame(src, weekly.CURRENT_WEEKLY_SALES_SQL)
    assert_same(current_rows(spark, paths), expected)
    assert_same(running_totals(spark, paths), _to_frame(store_week_totals_from(current_rows(spark, paths))))


def test_replayed_batch_leaves_the_quarantine_as_it_is(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "weekly_dept_sales")
    bad = raw.where("dept IS NULL OR week_date IS NULL").count()
    paths = FeedPaths.under(str(tmp_path))
    for _ in range(2):
        _apply_batch(paths, with_totals=False)(raw, 0)
        assert spark.read.parquet(paths.quarantine).count() == bad > 0


@pytest.mark.parametrize("change", ["missing", "mistyped"])
def test_one_bad_file_of_a_folder_fails_the_read(spark, data_dir, tmp_path, change):
    """Made-up folders of the plans table in which the last file lacks a column or stores it as text."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "promo_plans.parquet"))
    folder = tmp_path / "promo_plans.parquet"
    folder.mkdir()
    for i in range(3):
        pq.write_table(table, str(folder / f"part-{i}.parquet"))
    assert read_table(spark, str(tmp_path), "promo_plans").count() == 3 * table.num_rows
    at = table.column_names.index("promotion")
    other = table.drop(["promotion"]) if change == "missing" else table.set_column(at, "promotion", table["promotion"].cast("string"))
    pq.write_table(other, str(folder / "part-9.parquet"))
    with pytest.raises(SchemaMismatch, match="promotion"):
        read_table(spark, str(tmp_path), "promo_plans")


def test_unreadable_newer_covariates_remove_the_older_row(spark, data_dir, tmp_path):
    """A made-up correction of one store-week whose fuel index doesn't read."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "store_week_features.parquet"))
    path = str(tmp_path / "store_week_features.parquet")
    pq.write_table(table, path)
    before = ingest.ingest_store_features(spark, str(tmp_path))
    row = before.first()
    newer = table.slice(0, 1).to_pylist()[0] | {
        "store_id": row.store_id, "week_date": row.week_date, "cpi": "unknown", "loaded_at": max(table["loaded_at"].to_pylist())}
    n = before.count()
    pq.write_table(pa.concat_tables([table, pa.Table.from_pylist([newer], table.schema)]), path)
    after = ingest.ingest_store_features(spark, str(tmp_path))
    assert after.count() == n - 1
    assert after.where((after.store_id == row.store_id) & (after.week_date == row.week_date)).count() == 0


def _to_frame(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_ingest_rerun_gives_the_same_table(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first = sorted(tuple(r) for r in ingest.ingest_promo_panel(spark, root).collect())
    second = sorted(tuple(r) for r in ingest.ingest_promo_panel(spark, root).collect())
    assert first == second and len(first) > 0


def test_missing_column_fails_the_read(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001", "promo_plans.parquet")
    # A broken copy of the table, made up for the test: one declared column is missing.
    table = pq.read_table(src).drop(["promotion"])
    pq.write_table(table, str(tmp_path / "promo_plans.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "promo_plans")


def test_quarantine_keeps_reasons(spark, data_dir, tmp_path):
    root = str(tmp_path / "tables")
    os.makedirs(root)
    shutil.copy(os.path.join(data_dir, "odd", "store_promo_panel.parquet"), root)
    kept = ingest.ingest_promo_panel(spark, root)
    from saleslift.session import output_dir

    bad = spark.read.parquet(os.path.join(output_dir(spark, "ingest_promo_panel", root), "quarantine"))
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert "missing store_id" in reasons
    assert kept.count() + bad.count() == spark.read.parquet(os.path.join(root, "store_promo_panel.parquet")).count()


def test_store_offset_lookup_covers_every_model_row(spark, data_dir):
    from saleslift.plans import store

    root = os.path.join(data_dir, "odd")
    rows = store.panel_store_offsets(spark, root)
    assert rows.count() == store.panel_model_rows(spark, root).count()
    assert rows.where("store_effect IS NULL").count() == 0


def test_curated_merge_is_the_same_in_any_batch_order(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from saleslift.operators.curate import merge_latest
    from saleslift.operators.panel import sales_version_order

    raw = read_table(spark, os.path.join(data_dir, "odd"), "weekly_dept_sales").where(
        F.col("dept").isNotNull() & F.col("week_date").isNotNull())
    keys = ["store_id", "dept", "week_date"]
    one_pass = merge_latest(spark, str(tmp_path / "one"), raw, keys, sales_version_order())
    late, early = raw.where(F.col("loaded_at") >= "2011-06-01"), raw.where(F.col("loaded_at") < "2011-06-01")
    merge_latest(spark, str(tmp_path / "batches"), late, keys, sales_version_order())
    merge_latest(spark, str(tmp_path / "batches"), early, keys, sales_version_order())
    batched = merge_latest(spark, str(tmp_path / "batches"), early, keys, sales_version_order())  # a rerun
    assert sorted(tuple(r) for r in batched.collect()) == sorted(tuple(r) for r in one_pass.collect())
