"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "store_master", "weekly_dept_sales", "store_week_features", "ad_budgets", "store_promo_panel",
    "promo_plans", "posterior_samples",
)


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over views of the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    return [d[0] for d in cur.description], rows


def _normal(v):
    """One comparable form per value: dates and times as naive UTC timestamps."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_normal(x) for x in v)
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_normal(v) for v in rec) for rec in rows]


def _key(row):
    return tuple(
        (0, 0.0, "") if v is None else (1, round(v, 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
        else (2, 0.0, str(v)) for v in row
    )


def assert_same(spark_df, duck, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    """Same columns and the same rows (as a multiset unless ``ordered``), floats within tolerance."""
    names, duck_rows = duck
    assert spark_df.columns == list(names), (spark_df.columns, list(names))
    a, b = rows_of(spark_df.collect()), rows_of(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y) and all(
                    math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol) for p, q in zip(x, y)), (ra, rb)
            else:
                assert x == y or (x is None and y is None), (ra, rb)
