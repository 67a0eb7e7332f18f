"""Column expressions shared by the operators.  All stay inside Spark's codegen."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN (NaN only exists for floats)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def is_present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    return ~is_missing(c)


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` (at least one) where NULL matches NULL; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def strip_space(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Text read as a decimal number, sign included; NULL when it does not read.

    Uses a pattern rather than a cast, so text such as ``Infinity`` or ``1e5``
    that a cast would accept is not taken for a plain decimal number.
    """
    t = strip_space(c)
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, t.try_cast("double"))


def _horner(r: str, coefficients: Sequence[float]) -> str:
    """SQL text of c0 + c1 r + c2 r^2 + ... in Horner form."""
    out = repr(float(coefficients[-1]))
    for c in reversed(coefficients[:-1]):
        out = f"({out}) * {r} + {float(c)!r}"
    return out


# Wichura (1988), Algorithm AS 241 (PPND16): coefficients of the rational
# approximations to the standard normal quantile, lowest power first.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def normal_quantile_sql(q: str, rc: str, r: str) -> str:
    """SQL text of the AS 241 quantile given q = p - 0.5, rc = 0.180625 - q², r = sqrt(-ln(min(p, 1 - p)))."""
    central = f"({q} * ({_horner(rc, _AS241_A)}) / ({_horner(rc, _AS241_B)}))"
    near = f"(({_horner(f'({r} - 1.6)', _AS241_C)}) / ({_horner(f'({r} - 1.6)', _AS241_D)}))"
    far = f"(({_horner(f'({r} - 5.0)', _AS241_E)}) / ({_horner(f'({r} - 5.0)', _AS241_F)}))"
    tail = f"(CASE WHEN {r} <= 5.0 THEN {near} ELSE {far} END)"
    return f"CASE WHEN abs({q}) <= 0.425 THEN {central} WHEN {q} < 0 THEN -{tail} ELSE {tail} END"


def normal_quantiles(p: np.ndarray) -> np.ndarray:
    """Standard normal quantiles of probabilities in (0, 1) (AS 241), for whole arrays."""
    ratio = lambda above, below, r: np.polynomial.polynomial.polyval(r, above) / np.polynomial.polynomial.polyval(r, below)
    q = p - 0.5
    r = np.sqrt(-np.log(np.minimum(p, 1 - p)))
    tail = np.where(r <= 5, ratio(_AS241_C, _AS241_D, r - 1.6), ratio(_AS241_E, _AS241_F, r - 5))
    return np.where(np.abs(q) <= 0.425, q * ratio(_AS241_A, _AS241_B, 0.180625 - q * q), np.sign(q) * tail)


def with_normal_quantile(df: DataFrame, p: Column, out: str) -> DataFrame:
    """Add ``out``, the standard normal quantile of ``p`` in (0, 1) (AS 241, JVM-side)."""
    helpers = {
        "_nq_p": p,
    }
    staged = df.withColumns(helpers).withColumns({
        "_nq_q": F.col("_nq_p") - 0.5,
        "_nq_r": F.sqrt(-F.log(F.least(F.col("_nq_p"), 1.0 - F.col("_nq_p")))),
    }).withColumn("_nq_rc", F.lit(0.180625) - F.col("_nq_q") * F.col("_nq_q"))
    body = F.expr(normal_quantile_sql("_nq_q", "_nq_rc", "_nq_r"))
    return staged.withColumn(out, body).drop("_nq_p", "_nq_q", "_nq_rc", "_nq_r")


def md5_bucket(key: str | Column, seed: int, buckets: int = 100) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<key>'), modulo buckets.

    Depends on the key alone, so a split is the same under any partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))
