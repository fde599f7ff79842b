"""DuckDB SQL reference queries for the streaming monitors' final results over the full input."""

from claimcast.plans.claims_sql import (
    COMPLETE_MESSAGES,
    IS_HIGH_CARDINALITY,
    LABELLED,
    MESSAGE_IS_COMPLETE,
    MESSAGES,
    unpivot_categoricals,
    linear_scores,
    vocabulary_cte,
)

DAILY_TOTALS = f"""
WITH {COMPLETE_MESSAGES}, {linear_scores("scores", "messages")},
kept AS (
    SELECT reported_at::DATE AS report_day, cat116, prediction
    FROM messages JOIN scores USING (row_no)
    WHERE received_at <= reported_at + INTERVAL 48 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY id, report_day ORDER BY received_at DESC, message_id DESC) = 1)
SELECT report_day, cat116, count(*) AS n_claims, sum(prediction) AS total_loss,
       max(prediction) AS max_loss
FROM kept GROUP BY report_day, cat116
"""

WEEKLY_ERRORS = f"""
WITH {COMPLETE_MESSAGES}, {linear_scores("scores", "messages")},
entries AS (SELECT DISTINCT * FROM claim_settlements WHERE isfinite(loss))
SELECT date_trunc('week', settled_at)::DATE AS week_start, count(*) AS n_pairs,
       avg(loss) AS mean_loss, avg(prediction) AS mean_prediction,
       sqrt(avg((prediction - loss) ** 2)) AS rmse, avg(abs(prediction - loss)) AS mae
FROM messages JOIN scores USING (row_no) JOIN entries USING (id)
WHERE settled_at BETWEEN reported_at AND reported_at + INTERVAL 60 DAYS
GROUP BY week_start
"""

DAILY_INPUT_COUNTS = f"""
WITH {LABELLED}, {MESSAGES}, {vocabulary_cte("labelled")},
unseen AS (
    SELECT DISTINCT row_no, true AS has_unseen
    FROM {unpivot_categoricals("messages")} ANTI JOIN vocabulary USING (column_name, level_code)
    WHERE level_code IS NOT NULL AND NOT {IS_HIGH_CARDINALITY}),
deliveries AS (SELECT message_id, count(*) AS n FROM claim_feed GROUP BY message_id)
SELECT received_at::DATE AS received_day, sum(n)::BIGINT AS n_deliveries, count(*) AS n_messages,
       count(*) FILTER (NOT ({MESSAGE_IS_COMPLETE})) AS n_incomplete, count(has_unseen) AS n_unseen,
       count(*) FILTER (received_at > reported_at + INTERVAL 48 HOURS) AS n_late
FROM messages JOIN deliveries USING (message_id) LEFT JOIN unseen USING (row_no)
GROUP BY received_day
"""
