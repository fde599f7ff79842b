"""Parse incoming CSV files using each file's own header.

Spark's CSV reader applies one column order to a whole directory, but incoming files can reorder,
omit or duplicate columns. These functions take a DataFrame of ``file_name, line_no, line_text``.
Headers are joined to the data lines, so even a large file never has to be processed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, when

from claimcast.functions import csv_fields
from claimcast.functions.gaps import finite_sql
from claimcast.functions.sqltext import string_array
from claimcast.operators.frames import compute_once
from claimcast.operators.joins import lookup_join
from claimcast.schema import CATEGORICALS, MEASURES

LABELLED_PREFIX = "train"

_DECLARED = ("id", *CATEGORICALS, *MEASURES, "loss")
_FIRST_NUMERIC_POSITION = _DECLARED.index(MEASURES[0]) + 1


def is_labelled_file() -> Column:
    """Match files named ``train*``, which must include ``loss``. All others are for scoring."""
    return col("file_name").startswith(LABELLED_PREFIX)


def _required_names() -> Column:
    labelled = expr(string_array(_DECLARED))
    scoring = expr(string_array(_DECLARED[:-1]))
    return when(is_labelled_file(), labelled).otherwise(scoring)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``header_text`` and the parsed column ``names`` for each header."""
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS header_text"
    )
    return compute_once(headers, names=csv_fields.split_fields("header_text"))


def _with_fields(lines: DataFrame, *header_exprs: str) -> DataFrame:
    """Return non-empty data lines with their parsed ``fields`` and the selected header metadata."""
    headers = _parse_headers(lines).withColumn("required", _required_names())
    data_lines = lines.filter("line_no > 1 AND line_text != ''")
    joined = lookup_join(
        data_lines, headers.selectExpr("file_name", *header_exprs), ["file_name"]
    )
    return compute_once(joined, fields=csv_fields.split_fields("line_text"))


def _header_positions_sql(names_sql: str) -> str:
    """Build SQL for each name's first zero-based position in the header, or -1 if it is absent."""
    return f"transform({names_sql}, name -> int(array_position(names, name)) - 1)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed columns without failing on malformed input.

    The result has ``file_name, line_no, line_text``, the values ``id, cats, conts, loss`` (null
    if missing, empty or unparseable) and four flags that validate the line against its file type:
    ``header_ok``, ``width_ok``, ``numbers_ok`` and ``is_complete``.
    """
    fields_df = _with_fields(
        lines,
        f"{_header_positions_sql(string_array(_DECLARED))} AS positions",
        "size(names) AS width",
        """size(array_except(required, names)) = 0
           AND size(filter(names, name -> array_contains(required, name))) = size(required)
           AS header_ok""",
    )
    positions = f"coalesce(positions, array_repeat(-1, {len(_DECLARED)}))"
    ordered_fields = f"transform({positions}, at -> nullif(get(fields, at), ''))"
    aligned_df = compute_once(fields_df, texts=ordered_fields)
    numeric_fields = f"slice(texts, {_FIRST_NUMERIC_POSITION}, {len(MEASURES) + 1})"
    typed_df = compute_once(
        aligned_df,
        id=csv_fields.parse_bigint("texts[0]"),
        cats=f"slice(texts, 2, {len(CATEGORICALS)})",
        amounts=f"transform({numeric_fields}, text -> {csv_fields.parse_double('text')})",
    ).withColumn("n_amounts", is_labelled_file().cast("int") + len(MEASURES))
    required_amounts = "slice(amounts, 1, n_amounts)"
    return typed_df.selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "id",
        "cats",
        f"slice(amounts, 1, {len(MEASURES)}) AS conts",
        "element_at(amounts, -1) AS loss",
        "header_ok IS TRUE AS header_ok",
        "size(fields) <=> width AS width_ok",
        f"""(id IS NOT NULL OR texts[0] IS NULL)
            AND size(array_compact({required_amounts}))
                = size(array_compact(slice(texts, {_FIRST_NUMERIC_POSITION}, n_amounts))) AS numbers_ok""",
        f"""id IS NOT NULL AND forall(cats, level -> level IS NOT NULL)
            AND forall({required_amounts}, amount -> ({finite_sql('amount')}) IS TRUE)
            AS is_complete""",
    )


def line_status() -> Column:
    """Return the status of a ``parse_lines`` row: ``loaded`` or its first quarantine reason."""
    return expr("""CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN NOT width_ok THEN 'bad_width'
                WHEN NOT numbers_ok THEN 'bad_number'
                WHEN NOT is_complete THEN 'incomplete'
                ELSE 'loaded' END""")


def as_claims(parsed: DataFrame) -> DataFrame:
    """Convert parsed lines to claims by expanding ``cats`` and ``conts`` into named columns."""
    return parsed.selectExpr(
        "file_name",
        "line_no",
        "id",
        *(f"get(cats, {idx}) AS {name}" for idx, name in enumerate(CATEGORICALS)),
        *(f"get(conts, {idx}) AS {name}" for idx, name in enumerate(MEASURES)),
        "loss",
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    field_stats = (
        _with_fields(lines, "header_text")
        .filter("line_text != header_text")
        .selectExpr("file_name", "posexplode(fields) AS (position, field)")
        .filter("field != ''")
        .groupBy("file_name", "position")
        .agg(
            count("*").alias("n_values"),
            F.max(expr(csv_fields.type_rank("field"))).alias("rank"),
        )
    )
    headers = _parse_headers(lines).selectExpr(
        "file_name", "posexplode(names) AS (position, column_name)"
    )
    return headers.join(field_stats, ["file_name", "position"], "left").selectExpr(
        "file_name",
        "position + 1 AS field_no",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        f"coalesce({string_array(csv_fields.INFERRED_TYPES)}[rank], 'string') AS data_type",
    )


def _find_header_problems(lines: DataFrame) -> DataFrame:
    """Find missing, extra and duplicate columns. Without a header line, all columns are missing."""
    files = (
        lines.select("file_name")
        .distinct()
        .join(_parse_headers(lines), "file_name", "left")
    )
    return (
        files.select(
            "file_name",
            coalesce("names", array()).alias("names"),
            _required_names().alias("required"),
        )
        .selectExpr(
            "file_name",
            """stack(3,
                   'missing', array_except(required, names),
                   'extra', array_except(names, required),
                   'repeated', array_distinct(
                       filter(names, (name, at) -> array_position(names, name) <= at))
               ) AS (problem, column_names)""",
        )
        .selectExpr(
            "file_name",
            "explode(column_names) AS column_name",
            "problem",
            "1L AS n_lines",
            "1L AS first_line_no",
        )
    )


def find_schema_problems(lines: DataFrame) -> DataFrame:
    """Find violations of the declared schema in each file's header and numeric fields."""
    numeric_names = f"array_except(required, {string_array(CATEGORICALS)})"
    is_unparseable = f"""IF(column_name = 'id',
        {csv_fields.parse_bigint('field')} IS NULL, NOT {csv_fields.is_decimal('field')})"""
    numeric_problems = (
        _with_fields(
            lines,
            "header_text",
            f"{numeric_names} AS numeric_names",
            f"{_header_positions_sql(numeric_names)} AS positions",
        )
        .filter("line_text != header_text")
        .selectExpr(
            "file_name",
            "line_no",
            """inline(arrays_zip(numeric_names, transform(positions, at -> get(fields, at))))
               AS (column_name, field)""",
        )
        .filter(f"field != '' AND {is_unparseable}")
        .groupBy("file_name", "column_name", lit("not_numeric").alias("problem"))
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
    return _find_header_problems(lines).unionByName(numeric_problems)
