"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from claimcast.schema import CATEGORICALS, HIGH_CARDINALITY_COLUMNS, MEASURES

CATS = f"[{', '.join(CATEGORICALS)}]"
CONTS = f"[{', '.join(MEASURES)}]"
IS_HIGH_CARDINALITY = f"column_name IN {HIGH_CARDINALITY_COLUMNS}"

CLAIM_IS_COMPLETE = " AND ".join(
    [f"{name} IS NOT NULL" for name in ("id", *CATEGORICALS)]
    + [f"coalesce(isfinite({name}), false)" for name in MEASURES]
)
MESSAGE_IS_COMPLETE = f"reported_at IS NOT NULL AND {CLAIM_IS_COMPLETE}"


def packed(name: str, source: str, condition: str = "true") -> str:
    """Build a claims CTE that adds ``row_no`` and packs features into ``cats`` and ``conts``."""
    return f"""{name} AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, *, {CATS} AS cats, {CONTS} AS conts
        FROM {source} WHERE {condition})"""


LABELLED = packed("labelled", "claims_train", f"{CLAIM_IS_COMPLETE} AND isfinite(loss)")
SCORING = packed("scoring", "claims_test", CLAIM_IS_COMPLETE)
MESSAGES = packed("messages", "(SELECT DISTINCT * FROM claim_feed)")
COMPLETE_MESSAGES = packed(
    "messages", "(SELECT DISTINCT * FROM claim_feed)", MESSAGE_IS_COMPLETE
)


def unpivot_categoricals(claims: str, id_cols: str = "row_no") -> str:
    """Build a subquery with one row per packed claim and categorical column."""
    return f"""(SELECT {id_cols}, unnest(range(1, {len(CATEGORICALS) + 1})) AS column_no,
                       unnest({list(CATEGORICALS)}) AS column_name, unnest(cats) AS level_code
                FROM {claims})"""


def unpivot_measures(claims: str, id_cols: str = "row_no") -> str:
    """Build a subquery with one row per packed claim and measure."""
    return f"""(SELECT {id_cols}, unnest({list(MEASURES)}) AS column_name, unnest(conts) AS measure
                FROM {claims})"""


def vocabulary_cte(*sources: str) -> str:
    """Build the ``vocabulary`` CTE over the union of packed claims from all sources."""
    union_sql = " UNION ALL ".join(unpivot_categoricals(source) for source in sources)
    return f"""vocabulary AS (
        SELECT column_name, level_code, count(*) AS frequency,
               CAST(row_number() OVER (
                   PARTITION BY column_name ORDER BY count(*) DESC, level_code) - 1 AS INT) AS idx
        FROM ({union_sql}) GROUP BY column_name, level_code)"""


def linear_scores(name: str, claims: str) -> str:
    """Build a CTE of ``row_no, prediction`` for packed claims whose levels all have a weight."""
    return f"""{name} AS (
        SELECT row_no, sum(term)
               + (SELECT weight FROM saved_linear_weights WHERE feature = 'intercept') AS prediction
        FROM (SELECT row_no, weight * measure AS term
              FROM {unpivot_measures(claims)} JOIN saved_linear_weights ON feature = column_name
              UNION ALL
              SELECT row_no, weight
              FROM {unpivot_categoricals(claims)} AS used LEFT JOIN saved_linear_weights AS saved
                   ON feature = column_name AND used.level_code = saved.level_code
              WHERE column_name IN (SELECT feature FROM saved_linear_weights))
        GROUP BY row_no HAVING count(term) = count(*))"""


def tree_scores(name: str, claims: str, model: str) -> str:
    """Build recursive CTEs for all visited nodes (``<name>_visits``) and ``row_no, prediction``."""
    return f"""{name}_nodes AS (
        SELECT *, TRY_CAST(regexp_extract(feature, '[0-9]+') AS INT) AS feature_no
        FROM saved_tree_nodes WHERE model_name = '{model}'),
    {name}_visits(row_no, tree_no, node_no) AS (
        SELECT row_no, unnest((SELECT list(DISTINCT tree_no) FROM {name}_nodes)), 1::BIGINT
        FROM {claims}
        UNION ALL
        SELECT row_no, tree_no, 2 * node_no + CASE
                   WHEN kind = 'cont' AND conts[feature_no] <= threshold THEN 0
                   WHEN kind = 'cat' AND list_contains(left_levels, cats[feature_no]) THEN 0
                   ELSE 1 END
        FROM {name}_visits JOIN {name}_nodes USING (tree_no, node_no) JOIN {claims} USING (row_no)
        WHERE kind <> 'leaf'),
    {name} AS (
        SELECT row_no, sum(tree_weight * node_value) AS prediction
        FROM {name}_visits JOIN {name}_nodes USING (tree_no, node_no)
        WHERE kind = 'leaf' GROUP BY row_no)"""
