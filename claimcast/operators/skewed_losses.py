"""Linear models that are robust to a few very large claims."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log

from claimcast.errors import ConvergenceError
from claimcast.functions.arrays import to_matrix
from claimcast.operators.features import FeatureSet
from claimcast.operators.least_squares import ElasticNet, LinearFit, fit_unpenalised
from claimcast.operators.linear_model import apply_fit, fit_linear
from claimcast.operators.moments import total_moments
from claimcast.operators.sums import sum_into_array
from claimcast.sources.workspace import stage

# IRLS finds a descent direction but undershoots, so a line search tries these step multiples.
_STEP_MULTIPLIERS = np.array([0.0, 1.0, 1.5, 2.0, 3.0, 4.5, 7.0, 10.0])

_MAX_STEPS = 200


@dataclass(frozen=True)
class LogFit:
    """A linear fit of the log-transformed loss, with a smearing factor to recover the mean."""

    fit: LinearFit
    smearing: float
    features: FeatureSet

    def score(self, claims: DataFrame) -> DataFrame:
        """Append the ``prediction`` column, which is always positive."""
        fitted = apply_fit(claims, self.fit, self.features)
        return fitted.withColumn("prediction", exp("prediction") * self.smearing)


def fit_log_loss(
    labelled: DataFrame, features: FeatureSet, settings: ElasticNet = ElasticNet()
) -> LogFit:
    """Fit ``ln(label)`` on the claims with a positive label, with Duan's (1983) smearing factor."""
    log_df = labelled.filter(col("label") > 0).withColumn("label", log("label"))
    fit = fit_linear(log_df, features, settings)
    fitted = apply_fit(log_df, fit, features)
    (smearing,) = fitted.selectExpr("avg(exp(label - prediction))").first()
    return LogFit(fit, smearing, features)


def _inverse_error_weights(
    point: np.ndarray, floor: float, rows: np.ndarray
) -> np.ndarray:
    residuals = rows[:, :-1] @ point[1:] + point[0] - rows[:, -1]
    return 1 / np.maximum(np.abs(residuals), floor)


def _sum_absolute_errors(rows: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Return the total absolute error of each candidate, given as intercept and coefficients."""

    def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        fitted = to_matrix(batch["features"]) @ candidates[:, 1:].T + candidates[:, 0]
        totals += np.abs(fitted - batch["label"].to_numpy()[:, None]).sum(axis=0)

    return sum_into_array(rows, len(candidates), accumulate)


def fit_median(
    labelled: DataFrame, features: FeatureSet, tolerance: float = 1e-4
) -> tuple[LinearFit, float | None]:
    """Fit a median regression and return it with its mean absolute error (MAE).

    Runs iteratively reweighted least squares (IRLS) with inverse absolute residuals as weights,
    until the relative MAE improvement is within ``tolerance``. Large inputs need few iterations.
    """
    n_features = len(features.columns)
    rows = stage(features.assemble(labelled).select("features", "label"))
    moments = total_moments(rows, n_features)
    fit = fit_unpenalised(moments)
    if not moments.n_rows:
        return fit, None
    point = np.append(fit.intercept, fit.coefficients)
    mae = fit.rmse(moments)
    for iteration in range(_MAX_STEPS):
        floor = mae * max(0.3 * 0.6**iteration, tolerance) or 1.0
        weight_fn = partial(_inverse_error_weights, point, floor)
        fit = fit_unpenalised(total_moments(rows, n_features, weight_fn))
        step = np.append(fit.intercept, fit.coefficients) - point
        candidates = point + np.outer(_STEP_MULTIPLIERS, step)
        errors = _sum_absolute_errors(rows, candidates) / moments.n_rows
        point = candidates[errors.argmin()]
        mae = float(errors.min())
        if iteration >= 2 and errors[0] - mae <= tolerance * mae:
            return LinearFit(float(point[0]), point[1:]), mae
    raise ConvergenceError(
        f"the median fit was still improving after {_MAX_STEPS} steps"
    )
