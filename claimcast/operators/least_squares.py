"""Fit linear models from moments. Cost scales with the number of features, not of claims."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from claimcast.errors import ConvergenceError
from claimcast.operators.moments import Moments

# A feature is treated as collinear if the others explain all but this fraction of its variance.
_COLLINEAR = 1e-11

_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net hyperparameters, with the same semantics as MLlib's ``LinearRegression``.

    With ``b`` the coefficients of the standardised features, the fit minimises
    ``MSE / 2 + strength * (l1_share * sum|b| + (1 - l1_share) * sum(b^2) / (2 * sd(label)))``.
    If ``max_iterations`` is set, the solver may stop early. Otherwise it converges or raises.
    """

    strength: float = 0.001
    l1_share: float = 0.001
    max_iterations: int | None = None
    tolerance: float = 1e-13


@dataclass(frozen=True, eq=False)
class LinearFit:
    """An intercept and one coefficient per feature slot, on the original feature scale."""

    intercept: float
    coefficients: np.ndarray

    @classmethod
    def through_means(cls, moments: Moments, coefficients: np.ndarray) -> LinearFit:
        return cls(
            float(moments.mean[-1] - moments.mean[:-1] @ coefficients), coefficients
        )

    def rmse(self, moments: Moments) -> float:
        """Compute the RMSE on any dataset from its moments alone."""
        residual = np.append(self.coefficients, -1.0)
        variance = max(residual @ moments.scatter @ residual / moments.weight, 0.0)
        return float(
            np.sqrt(variance + (residual @ moments.mean + self.intercept) ** 2)
        )


def _solve(matrix: np.ndarray, rhs: np.ndarray, definite: bool) -> np.ndarray:
    if definite:
        return np.linalg.solve(matrix, rhs)
    return np.linalg.lstsq(matrix, rhs, rcond=_COLLINEAR)[0]


def _minimise(
    gram: np.ndarray, rhs: np.ndarray, l1: float, definite: bool, params: ElasticNet
) -> np.ndarray:
    """Minimise ``b'Gb / 2 - rhs'b + l1 * sum|b|`` by feature-sign search (Lee et al., 2006).

    Each iteration solves exactly for the current signs, so highly correlated features, which slow
    down coordinate descent, add no extra cost.
    """

    def objective(beta: np.ndarray) -> float:
        return beta @ gram @ beta / 2 - rhs @ beta + l1 * np.abs(beta).sum()

    coefs = _solve(gram, rhs, definite)
    if not l1:
        return coefs
    signs = np.sign(coefs)
    must_converge = params.max_iterations is None
    for _ in range(_MAX_ITERATIONS if must_converge else params.max_iterations):
        active = signs != 0
        candidate = np.zeros_like(coefs)
        candidate[active] = _solve(
            gram[np.ix_(active, active)], (rhs - l1 * signs)[active], definite
        )
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if not len(sign_changes):
            coefs = candidate
            neg_gradient = rhs - gram @ coefs
            violates_kkt = ~active & (np.abs(neg_gradient) > l1 + params.tolerance)
            if not violates_kkt.any():
                return coefs
            signs[violates_kkt] = np.sign(neg_gradient[violates_kkt])
            continue
        clipped = np.where(candidate * signs < 0, 0.0, candidate)
        if objective(clipped) < objective(coefs):
            coefs = clipped
        else:
            step_sizes = coefs[sign_changes] / (
                coefs[sign_changes] - candidate[sign_changes]
            )
            sign_changes = sign_changes[step_sizes == step_sizes.min()]
            coefs = coefs + step_sizes.min() * (candidate - coefs)
        coefs[sign_changes] = signs[sign_changes] = 0.0
    if must_converge:
        raise ConvergenceError(
            f"the elastic net did not converge in {_MAX_ITERATIONS} iterations"
        )
    return coefs


def fit_elastic_net(moments: Moments, params: ElasticNet = ElasticNet()) -> LinearFit:
    """Fit a penalised least-squares model. Constant features get a coefficient of zero."""
    stds = np.sqrt(np.diag(moments.scatter) / (moments.weight or 1.0))
    label_std = stds[-1]
    non_constant = np.flatnonzero(stds[:-1])
    coefficients = np.zeros(len(stds) - 1)
    if label_std and len(non_constant):
        indices = np.append(non_constant, -1)
        scale = np.outer(stds[indices], stds[indices]) * moments.weight
        correlations = moments.scatter[np.ix_(indices, indices)] / scale
        l1 = params.strength * params.l1_share / label_std
        l2 = params.strength * (1 - params.l1_share) / label_std
        # Pure lasso has no unique optimum with collinear features; a tiny L2 term makes it unique.
        l2 = max(l2, _COLLINEAR) if params.strength else 0.0
        gram = correlations[:-1, :-1] + l2 * np.eye(len(non_constant))
        standardised_coefs = _minimise(gram, correlations[:-1, -1], l1, l2 > 0, params)
        coefficients[non_constant] = standardised_coefs * label_std / stds[non_constant]
    return LinearFit.through_means(moments, coefficients)


def fit_unpenalised(moments: Moments) -> LinearFit:
    return fit_elastic_net(moments, ElasticNet(strength=0.0))


def fit_non_negative(moments: Moments) -> LinearFit:
    """Fit non-negative least squares by exhaustive subset search. Intended for small ensembles."""
    n_members = len(moments.mean) - 1
    fits = [LinearFit.through_means(moments, np.zeros(n_members))]
    for size in range(1, n_members + 1):
        for members in map(list, combinations(range(n_members), size)):
            weights = np.zeros(n_members)
            gram = moments.scatter[np.ix_(members, members)]
            weights[members] = _solve(
                gram, moments.scatter[members, -1], definite=False
            )
            if (weights >= 0).all():
                fits.append(LinearFit.through_means(moments, weights))
    return min(fits, key=lambda fit: fit.rmse(moments))


def select_forward(
    moments: Moments, max_features: int, tie_tolerance: float = 1e-9
) -> Iterator[tuple[int, float]]:
    """Run greedy forward feature selection, yielding each selected slot and the resulting RMSE.

    After each step, ``residual_scatter`` is the scatter matrix with the selected features regressed
    out. RMSEs within the relative ``tie_tolerance`` are ties, broken by the lowest slot index.
    """
    residual_scatter = moments.scatter.copy()
    noise_floor = np.diag(moments.scatter) * _COLLINEAR
    candidates = np.arange(len(noise_floor) - 1)
    for _ in range(min(max_features, len(candidates))):
        pivots = np.diag(residual_scatter)[candidates]
        is_independent = pivots > noise_floor[candidates]
        gains = np.where(
            is_independent,
            residual_scatter[candidates, -1] ** 2
            / np.where(is_independent, pivots, 1.0),
            0.0,
        )
        rss = residual_scatter[-1, -1] - gains
        rmses = np.sqrt(np.where(rss > noise_floor[-1], rss, 0.0) / moments.weight)
        best_idx = np.argmax(rmses <= rmses.min() * (1 + tie_tolerance))
        slot = candidates[best_idx]
        if is_independent[best_idx]:
            residual_scatter -= (
                np.outer(residual_scatter[slot], residual_scatter[slot])
                / pivots[best_idx]
            )
        candidates = np.delete(candidates, best_idx)
        yield int(slot), float(rmses[best_idx])
