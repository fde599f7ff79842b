"""Gamma regression with a log link: a base amount times one factor per level or numeric feature."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expm1, expr, log

from claimcast.errors import ConvergenceError, NoTrainingRowsError
from claimcast.operators.features import FeatureSet
from claimcast.operators.level_effects import Effects, LevelRegression
from claimcast.operators.linear_model import LinearModel
from claimcast.sources.workspace import stage

# Fractions of the Newton step that the line search evaluates in a single pass.
_STEP_SIZES = 0.5 ** np.arange(24)

# Convergence is quadratic, so a Newton step this small ends within about 1e-10 of the optimum.
_STEP_TOLERANCE = 1e-5

_MAX_STEPS = 200


@dataclass(frozen=True)
class Tariff:
    """A table of ``feature, level_code, n_rows, factor``; ``intercept`` holds the base amount."""

    table: DataFrame

    def score(self, claims: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Append the expected loss.

        A numeric feature contributes ``factor ** value``; unseen levels get a factor of 1.
        """
        log_model = LinearModel(self.table.withColumn("weight", log("factor")))
        scored = log_model.score(claims, output_col, unknown_weight=0.0)
        return scored.withColumn(output_col, exp(output_col))


def _line_search(
    df: DataFrame, current: Effects, step: Effects, penalty: float
) -> tuple[float, float]:
    """Return the step size with the lowest objective and the maximum absolute ``change``."""
    change, ratio = col("change"), col("ratio")
    delta_exprs = (
        F.sum(ratio * expm1(-size * change) + size * change)
        for size in _STEP_SIZES.tolist()
    )
    max_change, *cost_deltas = df.agg(F.max(F.abs(change)), *delta_exprs).first()
    cost_deltas = np.nan_to_num(cost_deltas, nan=np.inf, posinf=np.inf)
    cost_deltas += (
        penalty * _STEP_SIZES * (2 * current.dot(step) + _STEP_SIZES * step.dot(step))
    )
    return float(_STEP_SIZES[cost_deltas.argmin()]), max_change


def _fit_newton(
    regression: LevelRegression, current: Effects, penalty: float
) -> Effects:
    """Run Newton's method; each step is a ridge regression weighted by actual / expected loss."""
    for _ in range(_MAX_STEPS):
        df = regression.with_fitted(regression.rows, current, "fitted")
        df = df.withColumn("ratio", col("label") * exp(-col("fitted")))
        weighted_df = df.withColumns(
            {
                "row_weight": col("ratio"),
                "weighted_label": expr("ratio * (fitted + 1) - 1"),
            }
        )
        proposed = regression.solve(weighted_df, 2 * penalty, 2 * penalty)
        step = proposed.plus(current, -1.0)
        change_df = regression.with_fitted(df, step, "change")
        step_size, max_change = _line_search(change_df, current, step, penalty)
        if max_change <= _STEP_TOLERANCE:
            return proposed
        current = current.plus(step, step_size)
    raise ConvergenceError(f"the tariff did not converge in {_MAX_STEPS} steps")


def fit_tariff(labelled: DataFrame, penalty: float = 1.0) -> Tariff:
    """Fit on complete claims with a positive ``label``, excluding high-cardinality columns.

    Minimises the sum of ``label / mu + ln(mu)``, where ``mu`` is a claim's expected loss, plus
    ``penalty`` times the sum of squared log factors. The base amount is not penalised.
    """
    paid_claims = labelled.filter(col("label") > 0)
    regression = LevelRegression(paid_claims, FeatureSet.fit(paid_claims))
    n_rows, mean = regression.rows.agg(count("*"), avg("label")).first()
    if not n_rows:
        raise NoTrainingRowsError(
            "there are no complete claims with a positive loss for a tariff"
        )
    effects = _fit_newton(regression, regression.constant(math.log(mean)), penalty)
    table = regression.named(effects).selectExpr(
        "feature",
        "level_code",
        f"coalesce(frequency, {n_rows}) AS n_rows",
        "exp(weight) AS factor",
    )
    return Tariff(stage(table))
