"""Missing value checks. Null, NaN and infinity are missing; empty strings and ``NA`` are not."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from claimcast.functions.sqltext import literal, quoted


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def finite_sql(expression: str) -> str:
    """Build a predicate that is true for finite numbers and null for null input.

    NaN fails the comparison because Spark orders it above infinity.
    """
    return f"abs({expression}) < CAST('Infinity' AS DOUBLE)"


def not_missing_sql(field: StructField) -> str:
    """Build a filter predicate that keeps only rows where the column is not missing."""
    name = quoted(field.name)
    return finite_sql(name) if is_floating(field) else f"{name} IS NOT NULL"


def gap_sql(field: StructField) -> str:
    """Build a predicate that is true for missing values and never evaluates to null."""
    name = quoted(field.name)
    return (
        f"({finite_sql(name)}) IS NOT TRUE" if is_floating(field) else f"{name} IS NULL"
    )


def is_finite(name: str) -> Column:
    return expr(finite_sql(quoted(name)))


def has_missing_values(fields: Iterable[StructField]) -> Column:
    """Check whether any of the columns has a missing value."""
    return expr(" OR ".join(map(gap_sql, fields)))


def first_gap(fields: Iterable[StructField]) -> Column:
    """Return the name of the first column with a missing value, or null for a complete row."""
    when_clauses = " ".join(
        f"WHEN {gap_sql(field)} THEN {literal(field.name)}" for field in fields
    )
    return expr(f"CASE {when_clauses} END")
