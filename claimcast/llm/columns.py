"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    md5,
    sequence,
    size,
    transform,
    translate,
    unhex,
    when,
)


def isolate_passthrough_columns(
    df: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Alias all columns except ``input_cols`` to avoid name collisions with intermediate columns.

    Also returns ``restore(result_df, *output_cols)``, which selects the original columns under
    their original names, followed by ``output_cols``. An output column replaces any original
    column of the same name.
    """
    aliases = [
        name if name in input_cols else f"other_{idx}"
        for idx, name in enumerate(df.columns)
    ]

    def restore(result_df: DataFrame, *output_cols: str) -> DataFrame:
        restored_cols = [
            col(alias).alias(name)
            for alias, name in zip(aliases, df.columns)
            if name.lower() not in output_cols
        ]
        return result_df.select(*restored_cols, *output_cols)

    return df.toDF(*aliases), restore


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit MD5 digest to shuffle in place of the text. Null is treated as empty."""
    return unhex(md5(null_to_empty(text)))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a surrogate key that tolerates null or duplicate ids.

    Only documents with the same id and text share a key.
    """
    return text_digest(
        concat(
            null_to_empty(col("doc_id").cast("string")), lit(":"), null_to_empty("text")
        )
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_count - 1) < value, next_count).otherwise(
            count
        )

    exponents = sequence(length(F.bin(size(sorted_array))) - 1, lit(0))
    return aggregate(exponents, lit(0), search_step)
