"""DuckDB SQL reference queries for the scoring jobs."""

from claimcast.plans.claims_sql import (
    LABELLED,
    SCORING,
    linear_scores,
    packed,
    tree_scores,
)
from claimcast.schema import CATEGORICALS, MEASURES

LINEAR_PREDICTIONS = f"""
WITH {SCORING}, {linear_scores("scores", "scoring")}
SELECT id, prediction AS loss FROM scoring JOIN scores USING (row_no)
"""

FOREST_PREDICTIONS = f"""
WITH RECURSIVE {SCORING}, {tree_scores("scores", "scoring", "forest")}
SELECT id, prediction AS loss FROM scoring JOIN scores USING (row_no)
"""

_FIRST_MISSING_COLUMN = " ".join(
    [f"WHEN {name} IS NULL THEN '{name}'" for name in ("id", *CATEGORICALS)]
    + [f"WHEN isfinite({name}) IS NOT TRUE THEN '{name}'" for name in MEASURES]
)

BOOSTED_PREDICTIONS_OR_MISSING_COLUMNS = f"""
WITH RECURSIVE {packed("test", "claims_test")}, {tree_scores("scores", "test", "boosted")}
SELECT id, CASE {_FIRST_MISSING_COLUMN} END AS first_gap, IF(first_gap IS NULL, prediction, NULL) AS loss
FROM test JOIN scores USING (row_no)
"""

PREDICTIONS_WITH_MARGINS = f"""
WITH RECURSIVE {LABELLED}, {SCORING},
{tree_scores("known", "labelled", "boosted")}, {tree_scores("scores", "scoring", "boosted")},
errors AS (SELECT cat116, abs(prediction - loss) AS error FROM labelled JOIN known USING (row_no)),
margins AS (
    SELECT cat116, count(*) AS n,
           list(error ORDER BY error)[least(n, ceil(9 * (n + 1) / 10)::BIGINT)] AS margin
    FROM errors GROUP BY ROLLUP (cat116))
SELECT id, prediction AS loss,
       coalesce(own.margin, (SELECT margin FROM margins WHERE cat116 IS NULL)) AS margin,
       coalesce(own.n, (SELECT n FROM margins WHERE cat116 IS NULL)) AS n_calibration
FROM scoring JOIN scores USING (row_no)
LEFT JOIN margins AS own ON own.cat116 = scoring.cat116 AND own.n >= 100
"""
