"""SQL expressions for splitting CSV lines into fields and strictly parsing numbers.

Spark's casts accept padding and formats such as ``1d`` or ``inf``. Input files must use plain
decimal notation, so that malformed values are reported instead of being parsed as numbers.
"""

from __future__ import annotations

_INTEGER = r"r'\A[+-]?[0-9]++\z'"
_DECIMAL = r"r'\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z'"

# Match a field and its trailing comma, capturing the optional opening quote and the content.
# An unmatched quote is treated as literal text.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf"""r'\G("(?={_QUOTED_TEXT}",))?+((?<="){_QUOTED_TEXT}|[^,]*+)"?,'"""


def split_fields(line: str) -> str:
    """Split a line into untrimmed fields, removing enclosing quotes and keeping quoted commas."""
    quotes, fields = (
        f"regexp_extract_all(concat({line}, ','), {_FIELD}, {group})"
        for group in (1, 2)
    )
    unescape_lambda = (
        """(field, quote) -> IF(quote = '', field, replace(field, '""', '"'))"""
    )
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN NOT contains({line}, '""') THEN {fields}
                    ELSE zip_with({fields}, {quotes}, {unescape_lambda}) END"""


def _starts_like_number(field: str) -> str:
    """Build a cheap pre-check that skips regex matching for most category codes."""
    return f"({field} < ':' OR {field} = 'NaN')"


def is_decimal(field: str) -> str:
    """Check whether the field is a decimal number, with optional sign and exponent, or ``NaN``."""
    return f"({field} RLIKE {_DECIMAL})"


def parse_bigint(field: str) -> str:
    """Parse the field as a 64-bit integer, returning null if it is invalid."""
    return f"CASE WHEN {field} RLIKE {_INTEGER} THEN try_cast({field} AS BIGINT) END"


def parse_double(field: str) -> str:
    """Parse the field as a double, returning null if it is invalid."""
    return f"CASE WHEN {is_decimal(field)} THEN CAST({field} AS DOUBLE) END"


# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def type_rank(field: str) -> str:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent the field."""
    bigint_expr = f"try_cast({field} AS BIGINT)"
    return f"""CASE WHEN NOT {_starts_like_number(field)} THEN 3
                    WHEN {field} RLIKE {_INTEGER} THEN
                        CASE WHEN {bigint_expr} BETWEEN -2147483648 AND 2147483647 THEN 0
                             WHEN {bigint_expr} IS NOT NULL THEN 1 ELSE 2 END
                    WHEN {is_decimal(field)} THEN 2
                    ELSE 3 END"""
