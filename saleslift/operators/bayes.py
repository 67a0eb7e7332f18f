"""Bayesian linear regression from moments, by quadrature over the noise scale.

Model: y ~ Normal(X b, sigma²) with an intercept column in X,
b_j ~ Normal(0, prior_sd²) independently and sigma ~ HalfNormal(noise_sd).
Given sigma the coefficients are exactly Gaussian:

    Λ(σ) = XᵀX / σ² + I / prior_sd²,   m(σ) = Λ⁻¹ Xᵀy / σ²,   b | σ, y ~ Normal(m, Λ⁻¹)

and the marginal posterior of sigma is one-dimensional:

    ln p(σ | y) = c - σ² / (2 noise_sd²) - N ln σ - ½ ln det Λ - ½ (yᵀy / σ² - mᵀ Λ m).

The data enter only through N, XᵀX, Xᵀy and yᵀy -- one Spark aggregate.
Posterior moments are weighted sums over a grid in ln σ that covers all of
the posterior mass.  Draws pick sigma from the grid's distribution (jittered
within its cell) and then b from its conditional Gaussian, so every draw is
an independent joint draw; no Markov chain is involved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from saleslift.functions.distributions import normal_cdf


@dataclass(frozen=True)
class GaussianData:
    """Sufficient statistics of a linear model whose X includes the intercept column."""

    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float


@dataclass(frozen=True)
class BayesPosterior:
    names: tuple[str, ...]  # coefficient names, then "sigma"
    log_sigma: np.ndarray  # grid in ln σ
    weights: np.ndarray  # posterior mass of each grid cell
    means: np.ndarray  # m(σ_k), one row per grid point
    covs: np.ndarray  # Λ(σ_k)⁻¹

    def coefficient_moments(self) -> tuple[np.ndarray, np.ndarray]:
        mean = self.weights @ self.means
        second = np.einsum("k,kij->ij", self.weights, self.covs) + np.einsum(
            "k,ki,kj->ij", self.weights, self.means, self.means
        )
        cov = second - np.outer(mean, mean)
        return mean, np.sqrt(np.clip(np.diag(cov), 0.0, None))

    def sigma_moments(self) -> tuple[float, float]:
        s = np.exp(self.log_sigma)
        mean = float(self.weights @ s)
        var = float(self.weights @ (s * s)) - mean * mean
        return mean, math.sqrt(max(var, 0.0))

    def moments(self) -> list[tuple[str, float, float]]:
        """(parameter, mean, sd) for every coefficient and sigma."""
        mean, sd = self.coefficient_moments()
        rows = [(name, float(m), float(s)) for name, m, s in zip(self.names[:-1], mean, sd)]
        sm, ss = self.sigma_moments()
        return rows + [("sigma", sm, ss)]

    def _marginal(self, j: int | None, points: int = 4001):
        """Grid of values with the marginal pdf and cdf of one parameter."""
        if j is None:
            # Density of σ itself, spread uniformly in ln σ within each cell.
            s = np.exp(self.log_sigma)
            du = self.log_sigma[1] - self.log_sigma[0]
            x = np.linspace(s[0] * math.exp(-du / 2), s[-1] * math.exp(du / 2), points)
            pdf = np.interp(np.log(x), self.log_sigma, self.weights / du) / x
        else:
            mu = self.means[:, j]
            sd = np.sqrt(self.covs[:, j, j])
            lo, hi = float(np.min(mu - 9 * sd)), float(np.max(mu + 9 * sd))
            x = np.linspace(lo, hi, points)
            z = (x[None, :] - mu[:, None]) / sd[:, None]
            pdf = self.weights @ (np.exp(-0.5 * z * z) / (sd[:, None] * math.sqrt(2 * math.pi)))
        cdf = np.concatenate([[0.0], np.cumsum((pdf[1:] + pdf[:-1]) / 2 * np.diff(x))])
        cdf /= cdf[-1]
        return x, cdf

    def interval(self, j: int | None, prob: float = 0.94) -> tuple[float, float]:
        """Narrowest interval with ``prob`` of the marginal mass (highest density)."""
        x, cdf = self._marginal(j)
        best = (math.inf, x[0], x[-1])
        hi = 0
        for lo in range(len(x)):
            while hi < len(x) and cdf[hi] - cdf[lo] < prob:
                hi += 1
            if hi == len(x):
                break
            if x[hi] - x[lo] < best[0]:
                best = (x[hi] - x[lo], x[lo], x[hi])
        return float(best[1]), float(best[2])

    def prob_positive(self, j: int | None) -> float:
        if j is None:
            return 1.0
        mu = self.means[:, j]
        sd = np.sqrt(self.covs[:, j, j])
        return float(sum(w * normal_cdf(m / s) for w, m, s in zip(self.weights, mu, sd)))


def _log_post(u: float, d: GaussianData, prior_sd: float, noise_sd: float):
    s2 = math.exp(2 * u)
    p = d.xtx.shape[0]
    lam = d.xtx / s2 + np.eye(p) / prior_sd**2
    chol = np.linalg.cholesky(lam)
    m = np.linalg.solve(lam, d.xty / s2)
    logdet = 2.0 * float(np.sum(np.log(np.diag(chol))))
    # ln p(σ | y) plus ln σ, the Jacobian of the change to u = ln σ.
    lp = -s2 / (2 * noise_sd**2) - d.n * u - 0.5 * logdet - 0.5 * (d.yty / s2 - float(m @ lam @ m)) + u
    return lp, m, lam


def fit_bayes(
    d: GaussianData, names: tuple[str, ...], prior_sd: float = 10.0, noise_sd: float = 10.0, points: int = 801
) -> BayesPosterior:
    """Posterior on a grid in ln σ wide enough that its ends carry no mass."""
    # Start from the least-squares residual scale, then find the mode by golden-section search.
    try:
        b = np.linalg.lstsq(d.xtx, d.xty, rcond=None)[0]
        rss = max(d.yty - float(b @ d.xty), 1e-300)
    except np.linalg.LinAlgError:
        rss = max(d.yty, 1e-300)
    u0 = 0.5 * math.log(max(rss / max(d.n, 1), 1e-300))

    def f(u: float) -> float:
        return _log_post(u, d, prior_sd, noise_sd)[0]

    lo, hi = u0 - 12.0, u0 + 12.0
    g = (math.sqrt(5) - 1) / 2
    a, bnd = lo, hi
    c1, c2 = bnd - g * (bnd - a), a + g * (bnd - a)
    f1, f2 = f(c1), f(c2)
    for _ in range(200):
        if f1 > f2:
            bnd, c2, f2 = c2, c1, f1
            c1 = bnd - g * (bnd - a)
            f1 = f(c1)
        else:
            a, c1, f1 = c1, c2, f2
            c2 = a + g * (bnd - a)
            f2 = f(c2)
        if bnd - a < 1e-12:
            break
    mode = 0.5 * (a + bnd)
    peak = f(mode)
    h = 1e-4
    curv = -(f(mode + h) - 2 * peak + f(mode - h)) / (h * h)
    scale = 1.0 / math.sqrt(curv) if curv > 0 else 1.0
    half = 10.0 * scale
    while f(mode - half) > peak - 50 or f(mode + half) > peak - 50:
        half *= 1.5
    grid = np.linspace(mode - half, mode + half, points)
    lps, means, covs = [], [], []
    for u in grid:
        lp, m, lam = _log_post(u, d, prior_sd, noise_sd)
        lps.append(lp)
        means.append(m)
        covs.append(np.linalg.inv(lam))
    lps = np.array(lps)
    w = np.exp(lps - lps.max())
    w /= w.sum()
    return BayesPosterior((*names, "sigma"), grid, w, np.array(means), np.array(covs))


DRAWS_SCHEMA = "parameter string, chain int, draw int, value double"


def posterior_draws(
    spark: SparkSession, post: BayesPosterior, chains: int = 4, draws: int = 1000, seed: int = 2024
) -> DataFrame:
    """Independent joint draws as (parameter, chain, draw, value), one chain per task.

    Each chain's generator is seeded by (seed, chain), so the table is the
    same on every run and under any cluster layout.  The inputs shipped to the
    tasks are the grid (a fixed number of points by p x p matrices), whose
    size does not grow with the data.
    """
    names = post.names
    grid = post.log_sigma
    du = grid[1] - grid[0]
    cdf = np.cumsum(post.weights)
    chol = np.array([np.linalg.cholesky(c) for c in post.covs])
    means = post.means

    def generate(batches):
        for pdf in batches:
            for chain in pdf["id"].tolist():
                rng = np.random.default_rng([seed, int(chain)])
                k = np.searchsorted(cdf, rng.random(draws) * cdf[-1])
                k = np.minimum(k, len(grid) - 1)
                sigma = np.exp(grid[k] + (rng.random(draws) - 0.5) * du)
                z = rng.standard_normal((draws, means.shape[1]))
                beta = means[k] + np.einsum("dij,dj->di", chol[k], z)
                values = np.column_stack([beta, sigma])
                yield pd.DataFrame({
                    "parameter": [name for name in names for _ in range(draws)],
                    "chain": np.full(draws * len(names), int(chain), dtype=np.int32),
                    "draw": np.tile(np.arange(draws, dtype=np.int32), len(names)),
                    "value": values.T.reshape(-1),
                })

    return spark.range(0, chains, 1, numPartitions=chains).mapInPandas(generate, DRAWS_SCHEMA)
