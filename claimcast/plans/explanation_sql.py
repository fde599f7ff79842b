"""DuckDB SQL reference implementations of the explanation queries."""

from claimcast.plans.claims_sql import LABELLED, SCORING, tree_scores
from claimcast.schema import MEASURES

SPLIT_GAINS = f"""
WITH RECURSIVE {LABELLED},
{tree_scores("forest", "labelled", "forest")}, {tree_scores("boosted", "labelled", "boosted")},
reached AS (
    SELECT model_name, tree_no, node_no // 2 AS node_no, node_no % 2 AS side,
           count(*) AS n, avg(loss) AS mean_loss
    FROM (SELECT 'forest' AS model_name, * FROM forest_visits
          UNION ALL SELECT 'boosted', * FROM boosted_visits)
    JOIN labelled USING (row_no) GROUP BY ALL),
gains AS (
    SELECT model_name, feature,
           coalesce(sum(l.n * r.n / (l.n + r.n) * (l.mean_loss - r.mean_loss) ** 2), 0) AS gain
    FROM saved_tree_nodes
    LEFT JOIN (SELECT * FROM reached WHERE side = 0) AS l USING (model_name, tree_no, node_no)
    LEFT JOIN (SELECT * FROM reached WHERE side = 1) AS r USING (model_name, tree_no, node_no)
    WHERE kind <> 'leaf' GROUP BY model_name, feature)
SELECT *, coalesce(gain / nullif(sum(gain) OVER own, 0), 0) AS importance,
       CAST(row_number() OVER (own ORDER BY gain, feature) AS INT) AS rank_no
FROM gains WINDOW own AS (PARTITION BY model_name)
"""

PARTIAL_DEPENDENCE = f"""
WITH RECURSIVE {SCORING},
altered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, altered_no, step_no, cats,
           conts[:altered_no - 1] || [step_no / 10] || conts[altered_no + 1:] AS conts
    FROM (SELECT *, unnest(range(11)) AS step_no
          FROM (SELECT cats, conts, unnest(range(1, {len(MEASURES) + 1})) AS altered_no
                FROM scoring))),
{tree_scores("scores", "altered", "boosted")}
SELECT 'cont' || altered_no AS feature, step_no::INT AS step_no,
       avg(prediction) AS mean_prediction, count(*) AS n_rows
FROM altered JOIN scores USING (row_no) GROUP BY altered_no, step_no
"""

TOP_FEATURE_CONTRIBUTIONS = f"""
WITH RECURSIVE {SCORING}, {tree_scores("scores", "scoring", "boosted")},
credits AS (
    SELECT row_no, parent.feature,
           sum(parent.tree_weight * (child.node_value - parent.node_value)) AS contribution
    FROM scores_visits JOIN scores_nodes AS child USING (tree_no, node_no)
    JOIN scores_nodes AS parent
         ON parent.tree_no = child.tree_no AND parent.node_no = child.node_no // 2
    GROUP BY row_no, parent.feature)
SELECT id, prediction,
       CAST(row_number() OVER (
           PARTITION BY row_no ORDER BY abs(contribution) DESC, feature) AS INT) AS rank_no,
       feature, contribution
FROM credits JOIN scores USING (row_no) JOIN scoring USING (row_no)
QUALIFY rank_no <= 3
"""
