"""DuckDB reference SQL for the preparation queries."""

from claimcast.plans.claims_sql import (
    COMPLETE_MESSAGES,
    IS_HIGH_CARDINALITY,
    LABELLED,
    SCORING,
    unpivot_categoricals,
    unpivot_measures,
    packed,
    vocabulary_cte,
)
from claimcast.schema import CATEGORICALS, HIGH_CARDINALITY_COLUMNS, MEASURES

COMPLETE_CLAIMS = f"""
WITH {LABELLED}, {SCORING}
SELECT 'claims_train' AS table_name, id, cats, conts, loss AS label FROM labelled
UNION ALL
SELECT 'claims_test', id, cats, conts, NULL FROM scoring
"""

MISSING_VALUES = f"""
WITH {packed("train", "claims_train")}, {packed("test", "claims_test")},
claims AS (
    SELECT 'claims_train' AS table_name, row_no, id, cats, conts FROM train
    UNION ALL SELECT 'claims_test', row_no, id, cats, conts FROM test),
cells AS (
    SELECT table_name, row_no, 'id' AS column_name, id IS NULL AS is_gap FROM claims
    UNION ALL SELECT table_name, row_no, column_name, level_code IS NULL
              FROM {unpivot_categoricals("claims", "table_name, row_no")}
    UNION ALL SELECT table_name, row_no, column_name, isfinite(measure) IS NOT TRUE
              FROM {unpivot_measures("claims", "table_name, row_no")}
    UNION ALL SELECT 'claims_train', row_no, 'loss', isfinite(loss) IS NOT TRUE FROM train)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (n_gaps > 0) AS n_dropped,
       count(*) FILTER (is_gap) AS n_missing,
       count(*) FILTER (is_gap AND n_gaps = 1) AS n_only_missing
FROM (SELECT *, sum(is_gap::INT) OVER (PARTITION BY table_name, row_no) AS n_gaps FROM cells)
GROUP BY table_name, column_name
"""

DUPLICATE_CLAIMS = f"""
WITH {packed("train", "claims_train")}, {packed("test", "claims_test")}
SELECT id, count(*) FILTER (is_labelled) AS n_labelled,
       count(*) FILTER (NOT is_labelled) AS n_scoring,
       count(DISTINCT (cats, conts::VARCHAR)) AS n_versions,
       min(loss) FILTER (isfinite(loss)) AS min_loss, max(loss) FILTER (isfinite(loss)) AS max_loss
FROM (SELECT id, cats, conts, true AS is_labelled, loss FROM train
      UNION ALL SELECT id, cats, conts, false, NULL FROM test)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

FEATURE_COLUMNS = f"""
WITH {LABELLED}, {SCORING}, {vocabulary_cte("labelled", "scoring")},
listed AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (SELECT {["id", *CATEGORICALS, *MEASURES, "loss"]} AS names)),
described AS (
    SELECT column_name, column_no,
           CASE WHEN column_name = 'id' THEN 'key' WHEN column_name = 'loss' THEN 'target'
                WHEN column_name LIKE 'cat%' THEN 'categorical' ELSE 'numeric' END AS column_role,
           CASE WHEN column_name LIKE 'cat%' THEN count(level_code) END AS n_levels,
           count(level_code) > 23 AS too_many_levels
    FROM listed LEFT JOIN vocabulary USING (column_name) GROUP BY column_name, column_no),
chosen AS (
    SELECT column_name, IF(column_role = 'categorical', 'idx_', '') || column_name AS feature_name,
           CAST(row_number() OVER (ORDER BY column_no) - 1 AS INT) AS slot
    FROM described
    WHERE column_role IN ('categorical', 'numeric') AND NOT too_many_levels
      AND NOT {IS_HIGH_CARDINALITY})
SELECT column_name, column_role, n_levels, too_many_levels, feature_name, slot
FROM described LEFT JOIN chosen USING (column_name)
"""

POOLED_VOCABULARY = f"""
WITH {LABELLED}, {SCORING}, {vocabulary_cte("labelled", "scoring")}
SELECT * FROM vocabulary
"""

LEVEL_INDICES = f"""
WITH {LABELLED}, {SCORING}, {vocabulary_cte("labelled", "scoring")},
used AS (
    {unpivot_categoricals("labelled", "'claims_train' AS table_name, row_no, id")}
    UNION ALL {unpivot_categoricals("scoring", "'claims_test', row_no, id")})
SELECT table_name, id, list(idx::DOUBLE ORDER BY column_no) AS idx_cats
FROM used JOIN vocabulary USING (column_name, level_code)
GROUP BY table_name, row_no, id
"""

LEVEL_INDICES_FROM_TRAINING = f"""
WITH {LABELLED}, {packed("test", "claims_test")}, {vocabulary_cte("labelled")},
sizes AS (SELECT column_name, count(*) AS n_levels FROM vocabulary GROUP BY column_name)
SELECT id, list(coalesce(idx, n_levels, 0)::DOUBLE ORDER BY column_no) AS idx_cats,
       CAST(count(*) - count(idx) AS INT) AS n_unknown
FROM {unpivot_categoricals("test", "row_no, id")}
LEFT JOIN vocabulary USING (column_name, level_code) LEFT JOIN sizes USING (column_name)
WHERE NOT {IS_HIGH_CARDINALITY}
GROUP BY row_no, id
"""

LEVEL_INDICES_FOR_ACCEPTED_DAYS = f"""
WITH {LABELLED}, {SCORING}, {COMPLETE_MESSAGES}, {vocabulary_cte("labelled", "scoring")},
numbered AS (
    SELECT message_id, id, received_at::DATE AS received_day,
           list(idx::DOUBLE ORDER BY column_no) AS numbers,
           first(column_name ORDER BY column_no) FILTER (idx IS NULL) AS unseen_column,
           first(level_code ORDER BY column_no) FILTER (idx IS NULL) AS unseen_level
    FROM {unpivot_categoricals("messages", "message_id, id, received_at")}
    LEFT JOIN vocabulary USING (column_name, level_code)
    WHERE NOT {IS_HIGH_CARDINALITY} GROUP BY message_id, id, received_at)
SELECT message_id, id, received_day,
       IF(count(unseen_column) OVER (PARTITION BY received_day) = 0, numbers, NULL) AS idx_cats,
       unseen_column, unseen_level
FROM numbered
"""

_PIVOTED_TARGET_ENCODINGS = ", ".join(
    f"max(smoothed) FILTER (column_name = '{name}') AS te_{name}"
    for name in HIGH_CARDINALITY_COLUMNS
)

OUT_OF_FOLD_TARGET_ENCODINGS = f"""
WITH {LABELLED}, {SCORING},
claims AS (
    SELECT 'claims_train' AS table_name, row_no, id, ((id % 10 + 10) % 10)::INT AS fold, cats, loss
    FROM labelled UNION ALL SELECT 'claims_test', row_no, id, -1, cats, NULL FROM scoring),
bases AS (
    SELECT own.fold, cats, loss FROM (SELECT DISTINCT fold FROM claims) AS own
    JOIN claims ON claims.fold NOT IN (own.fold, -1)),
priors AS (SELECT fold, avg(loss) AS overall FROM bases GROUP BY fold),
totals AS (
    SELECT fold, column_name, level_code, count(*) AS n, sum(loss) AS total
    FROM {unpivot_categoricals("bases", "fold, loss")} WHERE {IS_HIGH_CARDINALITY} GROUP BY ALL),
means AS (
    SELECT *, (coalesce(total, 0) + 20 * overall) / (coalesce(n, 0) + 20) AS smoothed
    FROM {unpivot_categoricals("claims", "table_name, row_no, id, fold")}
    LEFT JOIN totals USING (fold, column_name, level_code) LEFT JOIN priors USING (fold))
SELECT table_name, id, nullif(means.fold, -1) AS fold, {_PIVOTED_TARGET_ENCODINGS}
FROM means GROUP BY table_name, row_no, id, means.fold
"""
