"""Columns without variation, collinear columns, and white space of any kind."""

from __future__ import annotations

import numpy as np

from saleslift.functions.columns import parse_decimal
from saleslift.functions.distributions import skewness_test_z
from saleslift.operators.moments import compute_moments, moment_exprs, moments_from_row, partition_moments
from saleslift.operators.ols import explained_share


def test_constant_column_has_no_variance_in_wide_and_narrow_moments(spark):
    rng = np.random.default_rng(4)
    rows = [(3.1, 0.1, *map(float, rng.normal(50, 9, 5))) for _ in range(997)]
    df = spark.createDataFrame(rows, [f"c{i}" for i in range(7)]).repartition(5)
    wide = partition_moments(df, df.columns)
    assert wide.cov[0, 0] == 0 and wide.cov[1, 1] == 0 and not wide.cov[0].any()
    assert wide.mean[0] == 3.1
    narrow = moments_from_row(df.agg(*moment_exprs(df.columns)).first(), df.columns)
    np.testing.assert_allclose(wide.cov[2:, 2:], narrow.cov[2:, 2:], rtol=1e-9)


def test_explained_share_of_collinear_columns_is_one(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i * i % 7)) for i in range(50)], "a double, b double, c double")
    m = compute_moments(df, ["a", "b", "c"])
    assert explained_share(m, "a", ["b", "c"]) == 1.0
    assert 0 <= explained_share(m, "c", ["a", "b"]) < 0.5


def test_numbers_and_skewness_at_the_edges(spark):
    row = spark.createDataFrame([("\t12.5\n", " NA\t")], "a string, b string").select(parse_decimal("a"), parse_decimal("b")).first()
    assert tuple(row) == (12.5, None)
    assert skewness_test_z(0.0, 100) == 0.0
