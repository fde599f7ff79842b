"""DuckDB reference queries that compute the streaming scorers' results over the full input."""

from claimcast.plans.claims_sql import (
    COMPLETE_MESSAGES,
    MESSAGE_IS_COMPLETE,
    MESSAGES,
    SCORING,
    linear_scores,
    tree_scores,
)
from claimcast.plans.ingestion_sql import PARSED_LINES

SCORED_MESSAGES = f"""
WITH {MESSAGES}, {linear_scores("scores", "messages")}
SELECT message_id, id,
       CASE WHEN NOT ({MESSAGE_IS_COMPLETE}) THEN 'incomplete'
            WHEN prediction IS NULL THEN 'unseen_level' ELSE 'scored' END AS status,
       IF(status = 'scored', prediction, NULL) AS loss
FROM messages LEFT JOIN scores USING (row_no)
"""

SCORED_LINES = f"""
WITH RECURSIVE {PARSED_LINES},
usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM parsed
    WHERE starts_with(file_name, 'test') AND width_ok AND numbers_ok AND is_filled),
{tree_scores("scores", "usable", "boosted")}
SELECT file_name, line_no, id, prediction AS loss FROM usable JOIN scores USING (row_no)
"""

CURRENT_PREDICTIONS = f"""
WITH RECURSIVE {SCORING}, {COMPLETE_MESSAGES},
{tree_scores("starting", "scoring", "boosted")}, {tree_scores("updates", "messages", "boosted")}
SELECT id, prediction AS loss, message_id
FROM (SELECT id, prediction, message_id, received_at FROM messages JOIN updates USING (row_no)
      UNION ALL SELECT id, prediction, NULL, NULL FROM scoring JOIN starting USING (row_no))
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC NULLS LAST, message_id DESC, prediction DESC) = 1
"""
