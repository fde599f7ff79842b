"""Claim table schemas and the input validation that runs before a job starts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from claimcast.errors import SchemaError
from claimcast.functions.sqltext import quoted

CATEGORICAL_PREFIX = "cat"
CATEGORICALS = tuple(f"cat{number}" for number in range(1, 117))
MEASURES = tuple(f"cont{number}" for number in range(1, 15))
SEGMENT = "cat116"

# Categorical columns with too many levels to use as features in the standard models.
HIGH_CARDINALITY_COLUMNS = ("cat109", "cat110", "cat112", "cat113", "cat116")

_CLAIM_COLUMNS = ", ".join(
    [f"{name} string" for name in CATEGORICALS]
    + [f"{name} double" for name in MEASURES]
)
LABELLED_SCHEMA = f"id bigint, {_CLAIM_COLUMNS}, loss double"
FEED_SCHEMA = (
    "message_id bigint, id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, "
    + _CLAIM_COLUMNS
)
SETTLEMENT_SCHEMA = "entry_id bigint, id bigint, settled_at timestamp_ntz, received_at timestamp_ntz, loss double"
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
PREDICTIONS_SCHEMA = "id bigint, loss double"

_NUMERIC_TYPES = (NumericType, BooleanType)


def is_categorical(name: str) -> bool:
    """Return whether a column is categorical, based only on its name prefix."""
    return name.startswith(CATEGORICAL_PREFIX)


def input_columns(claims: DataFrame) -> list[str]:
    """Return all columns except the key and the target, in table order."""
    return [name for name in claims.columns if name not in ("id", "loss", "label")]


def categorical_columns(claims: DataFrame) -> list[str]:
    return [name for name in claims.columns if is_categorical(name)]


def numeric_columns(claims: DataFrame) -> list[str]:
    return [name for name in input_columns(claims) if not is_categorical(name)]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_description: str
) -> None:
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{table_description} lacks the columns {', '.join(missing)}")


def require_inputs(
    df: DataFrame, columns: Sequence[str], table_description: str
) -> None:
    """Check that the columns exist and that the non-categorical ones are numeric."""
    require_columns(df, columns, table_description)
    types = {field.name: field.dataType for field in df.schema}
    for name in columns:
        if not (is_categorical(name) or isinstance(types[name], _NUMERIC_TYPES)):
            actual_type = types[name].simpleString()
            raise SchemaError(
                f"{name} must be numeric in {table_description}, not {actual_type}"
            )


def cast_to_standard_types(claims: DataFrame) -> DataFrame:
    """Cast claim columns to standard types so that results do not depend on schema inference.

    Categoricals are cast to string, measures and the loss to double, and integral ids to bigint.
    """
    casts = {}
    for field in claims.schema:
        if field.name == "id":
            dtype = (
                LongType()
                if isinstance(field.dataType, IntegralType)
                else field.dataType
            )
        elif is_categorical(field.name):
            dtype = StringType()
        elif isinstance(field.dataType, _NUMERIC_TYPES):
            dtype = DoubleType()
        else:
            dtype = field.dataType
        if dtype != field.dataType:
            casts[field.name] = col(quoted(field.name)).cast(dtype)
    return claims.withColumns(casts) if casts else claims


def validate_labelled(labelled: DataFrame) -> DataFrame:
    """Validate the id, loss and input columns of labelled claims and cast to standard types."""
    require_columns(labelled, ["id", "loss"], "the labelled table")
    require_inputs(labelled, ["loss", *input_columns(labelled)], "the labelled table")
    return cast_to_standard_types(labelled)


def validate_scoring(scoring: DataFrame, labelled: DataFrame) -> DataFrame:
    """Validate ``scoring``, then select and cast the id and the input columns of ``labelled``."""
    expected_columns = ["id", *input_columns(labelled)]
    require_columns(scoring, ["id"], "the scoring table")
    require_inputs(scoring, input_columns(labelled), "the scoring table")
    if scoring.columns != expected_columns:
        scoring = scoring.selectExpr(*map(quoted, expected_columns))
    return cast_to_standard_types(scoring)
