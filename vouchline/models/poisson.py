"""Poisson regression with region and day fixed effects on a possibly unbalanced panel.

The panel has one cell per region and day regardless of trip volume, so it is fitted in memory using iteratively
reweighted least squares (IRLS) with both sets of fixed effects projected out.
"""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-9
MAX_LOG_VALUE = 30


class FitResult(NamedTuple):
    """Fitted coefficients and their covariance. Coefficients that the panel does not identify are None."""

    coefficients: list[float | None]
    covariance: list[float]


def fit_panel(counts: np.ndarray, features: np.ndarray, mask: np.ndarray) -> FitResult:
    """Regress ``counts[region, day]`` on ``features[feature, region, day]`` over the cells where ``mask`` is true.

    The covariance is cluster-robust by region. With few regions that estimate can be far too small, so the
    quasi-Poisson covariance (independent, overdispersed counts) is used instead if its trace is larger.
    """
    n_features = len(features)
    empty_result = FitResult([None] * n_features, [0.0] * n_features**2)
    # Drop all-zero regions and days: their fixed effects fully explain them, so they do not inform the coefficients.
    regions, days = np.ix_(*((counts * mask).sum(axis=axis) > 0 for axis in (1, 0)))
    mask, counts, features = (
        mask[regions, days],
        (counts * mask)[regions, days],
        features[:, regions, days],
    )
    if not counts.size:
        return empty_result

    log_mu = np.log((counts + counts[mask].mean()) / 2)
    beta = np.full(n_features, np.inf)
    for _ in range(MAX_ITERATIONS):
        mu = np.exp(log_mu) * mask
        working_response = log_mu + (counts - mu) / np.exp(log_mu)
        *x_demeaned, z_demeaned = _remove_fixed_effects(
            np.stack([*features, working_response]), mu
        )
        x_demeaned = np.array(x_demeaned)
        information = np.einsum("ard,brd,rd->ab", x_demeaned, x_demeaned, mu)
        information_inv = _pseudo_inverse(information, mu.sum())
        prev_beta = beta
        beta = information_inv @ np.einsum("ard,rd->a", x_demeaned, mu * z_demeaned)
        log_mu = np.clip(
            working_response - z_demeaned + np.tensordot(beta, x_demeaned, 1),
            -MAX_LOG_VALUE,
            MAX_LOG_VALUE,
        )
        if np.abs(beta - prev_beta).max() < TOLERANCE:
            break
    else:
        return empty_result

    scores = np.einsum("ard,rd->ra", x_demeaned, counts - mu)
    clustered_cov = (
        information_inv
        @ scores.T
        @ scores
        @ information_inv
        * len(scores)
        / max(len(scores) - 1, 1)
    )
    residual_dof = max(mask.sum() - sum(mask.shape) + 1 - n_features, 1)
    dispersion = max(((counts - mu)[mask] ** 2 / mu[mask]).sum() / residual_dof, 1)
    covariance = max(clustered_cov, information_inv * dispersion, key=np.trace)
    identified = np.isclose(np.diag(information_inv @ information), 1)
    return FitResult(
        np.where(identified, beta.round(6), None).tolist(),
        covariance.round(9).ravel().tolist(),
    )


def _remove_fixed_effects(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted least squares residuals of each array in ``values`` on region and day fixed effects."""
    day_shares = weights / weights.sum(axis=0)
    day_demeaned = values - (values * day_shares).sum(axis=1, keepdims=True)
    normal_matrix = np.diag(weights.sum(axis=1)) - weights @ day_shares.T
    region_effects = (day_demeaned * weights).sum(axis=2) @ _pseudo_inverse(
        normal_matrix, weights.sum()
    )
    return (
        day_demeaned
        - region_effects[:, :, None]
        + (region_effects @ day_shares)[:, None, :]
    )


def _pseudo_inverse(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Return the pseudo-inverse of a symmetric matrix, treating eigenvalues up to ``TOLERANCE * scale`` as zero."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    nonzero = eigenvalues > TOLERANCE * scale
    return eigenvectors[:, nonzero] / eigenvalues[nonzero] @ eigenvectors[:, nonzero].T
