"""Helpers for building wide expressions as SQL strings.

A claim has 130 columns. A SQL string is sent to the JVM once, whereas building the same expression
from ``Column`` objects takes thousands of Py4J calls.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int) -> str:
    """Format a SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        is_plain = _PLAIN_TEXT.fullmatch(value)
        return (
            f"'{value}'" if is_plain else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    return str(value)


def sql_array(expressions: Iterable[str], element_type: str) -> str:
    """Build a SQL array of the expressions, cast so that it is typed even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)"


def column_array(names: Iterable[str], element_type: str) -> str:
    return sql_array(map(quoted, names), element_type)


def string_array(values: Iterable[str]) -> str:
    return sql_array(map(literal, values), "STRING")


def sum_of(terms: list[str]) -> str:
    """Sum the terms as a balanced expression tree to limit Catalyst's recursion depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"
