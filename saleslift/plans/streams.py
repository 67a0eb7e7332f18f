"""Streaming jobs over the weekly sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslift.session import output_dir
from saleslift.streaming.weekly_feed import current_rows, run_upsert, running_totals


def stream_weekly_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the sales feed, read as a stream, into the current store-department-week table.

    Resumes from the saved progress of earlier runs over the same feed.
    """
    paths = run_upsert(spark, root, output_dir(spark, "stream_weekly_sales_upsert", root))
    return current_rows(spark, paths)


def stream_store_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running store-week sales totals from the feed read as a stream, restatements applied."""
    paths = run_upsert(spark, root, output_dir(spark, "stream_store_week_totals", root), with_totals=True)
    return running_totals(spark, paths)


STORE_WEEK_TOTALS_SQL = """
WITH good AS (SELECT * FROM weekly_dept_sales WHERE dept IS NOT NULL AND week_date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept, week_date
           ORDER BY loaded_at DESC, weekly_sales IS NOT NULL DESC, weekly_sales DESC, source_file DESC,
                    is_holiday DESC) AS rn FROM good)
SELECT store_id, week_date, count(*) AS depts, sum(weekly_sales) AS total_sales
FROM ranked WHERE rn = 1 GROUP BY store_id, week_date
"""
