"""DuckDB reference SQL for the profiling and drift queries."""

from claimcast.plans.claims_sql import (
    LABELLED,
    MESSAGES,
    SCORING,
    unpivot_categoricals,
    unpivot_measures,
    packed,
    vocabulary_cte,
)
from claimcast.schema import CATEGORICALS, HIGH_CARDINALITY_COLUMNS, MEASURES

_VARIABLES = [
    name
    for name in (*CATEGORICALS, *MEASURES, "loss")
    if name not in HIGH_CARDINALITY_COLUMNS
]

CORRELATIONS = f"""
WITH {LABELLED}, {SCORING}, {vocabulary_cte("labelled", "scoring")},
variables AS (SELECT unnest({_VARIABLES}) AS name, unnest(range({len(_VARIABLES)})) AS slot),
cells AS MATERIALIZED (
    SELECT row_no, slot, x
    FROM (SELECT row_no, column_name AS name, idx::DOUBLE AS x
          FROM {unpivot_categoricals("labelled")} JOIN vocabulary USING (column_name, level_code)
          UNION ALL SELECT * FROM {unpivot_measures("labelled")}
          UNION ALL SELECT row_no, 'loss', loss FROM labelled)
    JOIN variables USING (name)),
measured AS (
    SELECT a.slot AS slot_a, b.slot AS slot_b, corr(a.x, b.x) AS r
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.slot < b.slot
    GROUP BY a.slot, b.slot HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
SELECT a.name AS column_a, b.name AS column_b, IF(abs(r) < 1e-9, 0, r) AS correlation
FROM variables AS a JOIN variables AS b ON a.slot < b.slot
LEFT JOIN measured ON slot_a = a.slot AND slot_b = b.slot
"""

BEST_SPLITS = f"""
WITH {LABELLED},
cells AS (
    SELECT column_name, avg(loss) AS position, level_code, count(*) AS n, sum(loss) AS total
    FROM {unpivot_categoricals("labelled", "loss")} GROUP BY column_name, level_code
    UNION ALL
    SELECT column_name, measure, '', count(*), sum(loss)
    FROM {unpivot_measures("labelled", "loss")} GROUP BY column_name, measure),
sides AS (
    SELECT column_name, sum(n) OVER so_far AS l, sum(n) OVER own - l AS r,
           sum(total) OVER so_far AS l_total, sum(total) OVER own - l_total AS r_total
    FROM cells
    WINDOW own AS (PARTITION BY column_name),
           so_far AS (PARTITION BY column_name ORDER BY position, level_code))
SELECT feature, count(l) AS n_values,
       coalesce(max(l * r / (l + r) ** 2 * (l_total / l - r_total / r) ** 2) FILTER (r > 0), 0)
           AS variance_removed,
       variance_removed / (SELECT var_pop(loss) FROM labelled HAVING min(loss) < max(loss))
           AS variance_share
FROM (SELECT unnest({[*CATEGORICALS, *MEASURES]}) AS feature)
LEFT JOIN sides ON column_name = feature GROUP BY feature
"""

MEASURE_DISTANCES = f"""
WITH {packed("train", "claims_train")}, {packed("test", "claims_test")},
pooled AS (
    SELECT * FROM ({unpivot_measures("train", "true AS is_train")}
                   UNION ALL {unpivot_measures("test", "false")})
    WHERE isfinite(measure)),
gaps AS (
    SELECT *, abs(count(*) FILTER (is_train) OVER so_far
                      / nullif(count(*) FILTER (is_train) OVER own, 0)
                  - count(*) FILTER (NOT is_train) OVER so_far
                      / nullif(count(*) FILTER (NOT is_train) OVER own, 0)) AS gap
    FROM pooled
    WINDOW own AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY measure))
SELECT column_name, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       avg(measure) FILTER (is_train) AS mean_train,
       avg(measure) FILTER (NOT is_train) AS mean_test,
       max(gap) AS ks_distance
FROM (SELECT unnest({list(MEASURES)}) AS column_name) LEFT JOIN gaps USING (column_name)
GROUP BY column_name
"""

MONTHLY_STABILITY = f"""
WITH {packed("train", "claims_train")}, {MESSAGES},
dated AS (
    SELECT cats, date_trunc('month', reported_at)::DATE AS report_month
    FROM messages WHERE reported_at IS NOT NULL),
months AS (SELECT report_month, count(*) AS n_messages FROM dated GROUP BY report_month),
counts AS (
    SELECT report_month, column_name, level_code, sum(n_before) AS n_before, sum(n_now) AS n_now
    FROM (SELECT report_month, column_name, level_code, 0 AS n_before, 1 AS n_now
          FROM {unpivot_categoricals("dated", "report_month")}
          UNION ALL
          SELECT unnest((SELECT list(report_month) FROM months)), column_name, level_code, n, 0
          FROM (SELECT column_name, level_code, count(*) AS n
                FROM {unpivot_categoricals("train")} GROUP BY ALL))
    GROUP BY ALL),
shares AS (
    SELECT *, greatest(n_before / greatest((SELECT count(*) FROM train), 1), 0.0001) AS p,
           greatest(n_now / n_messages, 0.0001) AS q
    FROM counts JOIN months USING (report_month))
SELECT report_month, column_name, n_messages, count(*) FILTER (n_before = 0) AS n_new_levels,
       sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY report_month, column_name, n_messages
"""
