"""DuckDB reference SQL for the ingestion queries."""

from claimcast.schema import CATEGORICALS, MEASURES

_IS_INTEGER = "regexp_full_match(field, '[+-]?[0-9]+')"
_IS_BIGINT = f"({_IS_INTEGER} AND TRY_CAST(field AS BIGINT) IS NOT NULL)"
_IS_DECIMAL = (
    r"regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')"
)
_IS_UNPARSEABLE = f"""field IS NOT NULL AND column_name NOT LIKE 'cat%'
    AND NOT IF(column_name = 'id', {_IS_BIGINT}, {_IS_DECIMAL})"""

# ``parsed`` has one row per non-empty data line; ``cells`` has one per line and declared column.
PARSED_LINES = f"""
split AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda part: IF(
            regexp_full_match(part, '"([^"]|"")*"'), replace(part[2:-2], '""', '"'), part)
    ) AS fields
    FROM claim_file_lines),
headers AS (
    SELECT file_name, line_text AS header_text, fields AS names FROM split WHERE line_no = 1),
body AS MATERIALIZED (
    SELECT file_name, line_no, fields, coalesce(len(fields) = len(names), false) AS width_ok,
           line_text = header_text AS repeats_header
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> ''),
body_fields AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1) AS field_no,
           nullif(unnest(fields), '') AS field
    FROM body),
header_fields AS (
    SELECT file_name, generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name
    FROM headers),
named AS (
    SELECT file_name, column_name, min(field_no) AS field_no, count(*) AS n_uses
    FROM header_fields GROUP BY ALL),
declared AS (
    SELECT *, column_name <> 'loss' OR starts_with(file_name, 'train') AS is_required
    FROM (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
          FROM (SELECT DISTINCT file_name, {["id", *CATEGORICALS, *MEASURES, "loss"]} AS names
                FROM claim_file_lines))
    LEFT JOIN named USING (file_name, column_name)),
cells AS MATERIALIZED (
    SELECT * EXCLUDE (fields), CASE WHEN {_IS_DECIMAL} THEN TRY_CAST(field AS DOUBLE) END AS amount
    FROM body JOIN declared USING (file_name)
    LEFT JOIN body_fields USING (file_name, line_no, field_no)),
parsed AS (
    SELECT file_name, line_no, width_ok,
           max(TRY_CAST(field AS BIGINT)) FILTER (column_name = 'id' AND {_IS_INTEGER}) AS id,
           list(field ORDER BY column_no) FILTER (column_name LIKE 'cat%') AS cats,
           list(amount ORDER BY column_no) FILTER (column_name LIKE 'cont%') AS conts,
           max(amount) FILTER (column_name = 'loss') AS loss,
           bool_and(n_uses IS NOT DISTINCT FROM 1) FILTER (is_required) AS header_ok,
           NOT bool_or({_IS_UNPARSEABLE}) FILTER (is_required) AS numbers_ok,
           bool_and(IF(column_name LIKE 'cat%', field IS NOT NULL, isfinite(amount) IS TRUE))
               FILTER (is_required) AS is_filled
    FROM cells GROUP BY file_name, line_no, width_ok)
"""

LINE_STATUSES = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no,
       CASE WHEN NOT header_ok THEN 'bad_header' WHEN NOT width_ok THEN 'bad_width'
            WHEN NOT numbers_ok THEN 'bad_number' WHEN NOT is_filled THEN 'incomplete'
            ELSE 'loaded' END AS status
FROM parsed
"""

TYPED_LINES = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, id, cats, conts, loss FROM parsed
"""

INFERRED_SCHEMAS = f"""
WITH {PARSED_LINES},
counted AS (SELECT * FROM body_fields JOIN body USING (file_name, line_no) WHERE NOT repeats_header)
SELECT file_name, field_no::INT AS field_no, column_name, count(field) AS n_values,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(TRY_CAST(field AS INT)) FILTER ({_IS_INTEGER}) = count(field) THEN 'int'
            WHEN count(*) FILTER ({_IS_BIGINT}) = count(field) THEN 'bigint'
            WHEN bool_and({_IS_DECIMAL}) THEN 'double' ELSE 'string' END AS data_type
FROM header_fields LEFT JOIN counted USING (file_name, field_no)
GROUP BY file_name, field_no, column_name
"""

SCHEMA_PROBLEMS = f"""
WITH {PARSED_LINES}
SELECT file_name, column_name, 'not_numeric' AS problem, count(*) AS n_lines,
       min(line_no) AS first_line_no
FROM cells WHERE is_required AND NOT repeats_header AND {_IS_UNPARSEABLE}
GROUP BY file_name, column_name
UNION ALL
SELECT file_name, column_name, 'missing', 1, 1 FROM declared WHERE is_required AND n_uses IS NULL
UNION ALL
SELECT file_name, column_name, 'repeated', 1, 1 FROM named WHERE n_uses > 1
UNION ALL
SELECT file_name, column_name, 'extra', 1, 1
FROM named ANTI JOIN (SELECT * FROM declared WHERE is_required) USING (file_name, column_name)
"""
