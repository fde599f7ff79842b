"""DuckDB reference SQL for the maintenance queries."""

from claimcast.plans.claims_sql import (
    COMPLETE_MESSAGES,
    LABELLED,
    MESSAGES,
    SCORING,
    unpivot_categoricals,
    packed,
    vocabulary_cte,
)

CLAIMS_AFTER_SETTLEMENTS = f"""
WITH {packed("train", "claims_train")}, {MESSAGES},
entries AS (
    SELECT id, loss FROM claim_settlements WHERE loss IS NULL OR isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY settled_at DESC, entry_id DESC) = 1),
newest AS (
    SELECT id, cats, conts FROM messages
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1)
SELECT id, cats, conts, loss, 'kept' AS outcome FROM train ANTI JOIN entries USING (id)
UNION ALL
SELECT id, cats, conts, entries.loss, 'updated'
FROM train JOIN entries USING (id) WHERE entries.loss IS NOT NULL
UNION ALL
SELECT id, cats, conts, loss, 'inserted'
FROM newest JOIN entries USING (id) ANTI JOIN train USING (id) WHERE loss IS NOT NULL
"""

EXTENDED_VOCABULARY = f"""
WITH {LABELLED}, {SCORING}, {COMPLETE_MESSAGES}, {vocabulary_cte("labelled", "scoring")},
arrivals AS (
    SELECT cats, row_number() OVER (ORDER BY received_at, message_id) AS turn FROM messages),
seen AS (
    SELECT column_name, level_code, count(*) AS added, min(turn) AS first_turn
    FROM {unpivot_categoricals("arrivals", "turn")} GROUP BY column_name, level_code)
SELECT column_name, level_code,
       CAST(row_number() OVER (
           PARTITION BY column_name ORDER BY vocabulary.idx NULLS LAST, first_turn
       ) - 1 AS INT) AS idx,
       coalesce(vocabulary.frequency, 0) + coalesce(added, 0) AS frequency,
       vocabulary.idx IS NULL AS is_new
FROM vocabulary FULL JOIN seen USING (column_name, level_code)
"""
