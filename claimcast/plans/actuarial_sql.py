"""DuckDB SQL reference implementation of the month-end reserves query."""

from claimcast.plans.claims_sql import COMPLETE_MESSAGES, tree_scores

MONTHLY_RESERVES = f"""
WITH RECURSIVE {COMPLETE_MESSAGES}, {tree_scores("scores", "messages", "boosted")},
entries AS (SELECT * FROM claim_settlements WHERE loss IS NULL OR isfinite(loss)),
months AS (
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS close_month,
           date_trunc('month', received_at) + INTERVAL 1 MONTH AS cutoff
    FROM claim_feed),
still_open AS (
    SELECT close_month, id FROM months JOIN claim_feed ON received_at < cutoff
    EXCEPT SELECT close_month, id FROM months JOIN entries ON received_at < cutoff),
valued AS (
    SELECT close_month, id, last(prediction ORDER BY received_at, message_id) AS reserve
    FROM months JOIN messages ON received_at < cutoff JOIN scores USING (row_no)
    GROUP BY close_month, id),
payments AS (
    SELECT id, last(coalesce(loss, 0) ORDER BY settled_at, entry_id) AS paid
    FROM entries GROUP BY id)
SELECT close_month, count(*) AS n_open, count(*) - count(reserve) AS n_unscored,
       coalesce(sum(reserve), 0) AS total_reserve, count(reserve + paid) AS n_closed_later,
       coalesce(sum(reserve) FILTER (paid IS NOT NULL), 0) AS reserve_closed_later,
       coalesce(sum(paid) FILTER (reserve IS NOT NULL), 0) AS paid_later
FROM still_open LEFT JOIN valued USING (close_month, id) LEFT JOIN payments USING (id)
GROUP BY close_month
"""
