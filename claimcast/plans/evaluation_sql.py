"""DuckDB SQL reference implementations of the evaluation queries."""

from claimcast.plans.claims_sql import (
    LABELLED,
    unpivot_categoricals,
    linear_scores,
    tree_scores,
)

_VALID_ESTIMATES = "counted AS (SELECT * FROM loss_estimates WHERE isfinite(estimate) AND isfinite(loss))"
_MSE = "avg((estimate - loss) ** 2)"
_MAE = "avg(abs(estimate - loss))"
_R2 = f"CASE WHEN min(loss) < max(loss) THEN 1 - {_MSE} / var_pop(loss) END"


def _regression_metrics_sql(source: str, key: str) -> str:
    return f"""
    SELECT {key}, count(*) AS n_rows, {_MSE} AS mse, sqrt({_MSE}) AS rmse, {_MAE} AS mae,
           {_R2} AS r2, avg((estimate - mean_loss) ** 2) AS explained_variance
    FROM (SELECT *, avg(loss) OVER (PARTITION BY {key}) AS mean_loss FROM {source})
    GROUP BY {key}"""


ESTIMATOR_METRICS = (
    f"WITH {_VALID_ESTIMATES} {_regression_metrics_sql('counted', 'estimator')}"
)

SAVED_MODEL_METRICS = f"""
WITH RECURSIVE {LABELLED}, {linear_scores("linear", "labelled")},
{tree_scores("forest", "labelled", "forest")}, {tree_scores("boosted", "labelled", "boosted")},
estimates AS (
    SELECT model_name, loss, prediction AS estimate
    FROM (SELECT 'linear' AS model_name, * FROM linear
          UNION ALL SELECT 'forest', * FROM forest
          UNION ALL SELECT 'boosted', * FROM boosted)
    JOIN labelled USING (row_no) SEMI JOIN linear USING (row_no))
{_regression_metrics_sql("estimates", "model_name")}
"""

SEGMENT_METRICS = f"""
WITH {_VALID_ESTIMATES}
SELECT CASE WHEN grouping(estimator) = 1 THEN 'all' WHEN grouping(cat116) = 1 THEN 'estimator'
            ELSE 'segment' END AS grain,
       estimator, cat116, count(*) AS n_rows, sum(loss) AS total_loss,
       sum(estimate) AS total_estimate, {_MSE} AS mse, {_MAE} AS mae, {_R2} AS r2
FROM counted GROUP BY ROLLUP (estimator, cat116) HAVING count(*) > 0
"""

LEVEL_RESIDUALS = f"""
WITH RECURSIVE {LABELLED}, {tree_scores("scores", "labelled", "boosted")}
SELECT column_name, level_code, count(*) AS n_rows, avg(loss) AS mean_loss,
       avg(prediction) AS mean_prediction, sqrt(avg((prediction - loss) ** 2)) AS rmse
FROM {unpivot_categoricals("labelled", "row_no, loss")} JOIN scores USING (row_no)
GROUP BY column_name, level_code
"""

CALIBRATION_BANDS = f"""
WITH {_VALID_ESTIMATES},
banded AS (
    SELECT *, avg(loss) OVER own AS overall,
           1 + 10 * (rank() OVER (own ORDER BY estimate) - 1) // count(*) OVER own AS band
    FROM counted WINDOW own AS (PARTITION BY estimator))
SELECT estimator, band::INT AS band, count(*) AS n_rows, min(estimate) AS min_estimate,
       max(estimate) AS max_estimate, avg(estimate) AS mean_estimate, avg(loss) AS mean_loss,
       avg(loss) / nullif(any_value(overall), 0) AS lift
FROM banded GROUP BY estimator, band
"""

RANKING_QUALITY = f"""
WITH {_VALID_ESTIMATES},
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY estimator ORDER BY estimate)
               + (count(*) OVER (PARTITION BY estimator, estimate) - 1) / 2 AS estimate_rank,
           rank() OVER (PARTITION BY estimator ORDER BY loss)
               + (count(*) OVER (PARTITION BY estimator, loss) - 1) / 2 AS loss_rank
    FROM counted)
SELECT estimator, count(*) AS n_rows,
       CASE WHEN min(loss) < max(loss)
            THEN covar_pop(loss, estimate_rank) / covar_pop(loss, loss_rank) END AS gini,
       CASE WHEN min(loss) < max(loss) AND min(estimate) < max(estimate)
            THEN corr(estimate_rank, loss_rank) END AS rank_correlation
FROM ranked GROUP BY estimator
"""

LARGEST_ERRORS = f"""
WITH {_VALID_ESTIMATES}
SELECT cat116,
       CAST(row_number() OVER (
           PARTITION BY cat116 ORDER BY abs_error DESC, id, estimator, estimate, loss
       ) AS INT) AS rank_no,
       id, estimator, estimate, loss, abs_error
FROM (SELECT DISTINCT *, abs(estimate - loss) AS abs_error FROM counted)
QUALIFY rank_no <= 10
"""

PAIRWISE_COMPARISON = f"""
WITH {_VALID_ESTIMATES},
worst AS (SELECT id, estimator, max(abs(estimate - loss)) AS error FROM counted GROUP BY ALL)
SELECT a.estimator AS estimator_a, b.estimator AS estimator_b, count(*) AS n_claims,
       avg(a.error) AS mae_a, avg(b.error) AS mae_b,
       count(*) FILTER (a.error < b.error) AS wins_a, count(*) FILTER (b.error < a.error) AS wins_b,
       stddev_samp(a.error - b.error) / sqrt(count(*)) AS std_error
FROM worst AS a JOIN worst AS b ON a.id = b.id AND a.estimator < b.estimator
GROUP BY a.estimator, b.estimator
"""
