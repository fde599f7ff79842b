"""Aggregate and look up the levels of many categorical columns at once."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from claimcast.functions.sqltext import column_array, literal, quoted, string_array
from claimcast.operators.joins import lookup_join
from claimcast.sources.tables import create_small_dataframe

# Columns within both limits have their levels inlined in the query plan; the rest use a join.
MAX_INLINE_LEVELS = 256
MAX_INLINE_BYTES = 32 * 2**10

_ROW_OVERHEAD_BYTES = 32


def aggregate_levels(
    claims: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    using: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per ``by``, ``column_name`` and ``level_code``, in one pass over all columns.

    ``using`` lists the columns that the aggregates read. With map-side partial aggregation, a
    frequent level shuffles no more data than a rare one. Null is treated as a level.
    """
    grouped = (
        claims.selectExpr(*by, *using, f"{column_array(columns, 'STRING')} AS levels")
        .selectExpr(*by, *using, "posexplode(levels) AS (position, level_code)")
        .groupBy(*by, "position", "level_code")
        .agg(*aggregates)
    )
    other_cols = grouped.columns[len(by) + 1 :]
    return grouped.selectExpr(
        *by, f"{string_array(columns)}[position] AS column_name", *other_cols
    )


def count_levels(
    claims: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each level in the given columns."""
    return aggregate_levels(claims, columns, [count("*").alias("frequency")], by)


class ColumnSize(NamedTuple):
    n_levels: int = 0
    n_bytes: int = 0

    @property
    def fits_in_plan(self) -> bool:
        return self.n_levels <= MAX_INLINE_LEVELS and self.n_bytes <= MAX_INLINE_BYTES


def measure_columns(levels: DataFrame) -> dict[str, ColumnSize]:
    """Return the row count and estimated bytes per column of a ``column_name, level_code`` table."""
    sizes = levels.groupBy("column_name").agg(
        count("*"), F.sum(octet_length("level_code") + _ROW_OVERHEAD_BYTES)
    )
    return {name: ColumnSize(*size) for name, *size in sorted(sizes.collect())}


def _position_sql(column: str, levels: Collection[str]) -> str:
    """Return SQL for the 1-based position of a row's level in ``levels``, or 0 if not found."""
    if levels and not any("," in level for level in levels):
        # One library call per column; a hundred generated search loops take seconds to compile.
        position = f"find_in_set({quoted(column)}, {literal(','.join(levels))})"
    else:
        position = f"int(array_position({string_array(levels)}, {quoted(column)}))"
    return f"coalesce({position}, 0)"


@dataclass(frozen=True)
class LevelLookup:
    """Maps the known levels of categorical columns to numeric values, such as ranks or weights.

    Low-cardinality columns use inlined literals, which need no shuffle or broadcast. The rest use
    a join, so there is no limit on cardinality.
    """

    table: DataFrame
    sizes: Mapping[str, ColumnSize]
    inlined: Mapping[str, Mapping[str, float]]

    @classmethod
    def of(cls, table: DataFrame, sizes: Mapping[str, ColumnSize]) -> LevelLookup:
        """Build a lookup from a ``column_name, level_code, value`` table and per-column sizes."""
        inlined = {name: {} for name, size in sizes.items() if size.fits_in_plan}
        inlined_df = table.filter(
            f"array_contains({string_array(inlined)}, column_name)"
        )
        rows = inlined_df.select("value", "level_code", "column_name").collect()
        for value, level, name in sorted(rows):
            inlined[name][level] = value
        return cls(table, sizes, inlined)

    @classmethod
    def numbering(
        cls, spark: SparkSession, levels: Mapping[str, Sequence[str]]
    ) -> LevelLookup:
        """Build a lookup that maps each level to its index in its column's list."""
        sizes, inlined, rows = {}, {}, []
        for name, codes in levels.items():
            n_bytes = sum(len(code.encode()) + _ROW_OVERHEAD_BYTES for code in codes)
            sizes[name] = ColumnSize(len(codes), n_bytes)
            if sizes[name].fits_in_plan:
                inlined[name] = {code: index for index, code in enumerate(codes)}
            else:
                rows += [(name, code, index) for index, code in enumerate(codes)]
        table = create_small_dataframe(
            spark, rows, "column_name string, level_code string, value int"
        )
        return cls(table, sizes, inlined)

    def only(self, columns: Iterable[str]) -> LevelLookup:
        sizes = {name: self.sizes[name] for name in columns}
        inlined = {
            name: levels for name, levels in self.inlined.items() if name in sizes
        }
        return LevelLookup(self.table, sizes, inlined)

    def sql(self, column: str, default: float | None = None) -> str:
        """Return SQL for the value of a row's level, or ``default``. Pass it to ``append``."""
        default_sql = "CAST(NULL AS INT)" if default is None else literal(default)
        if column in self.inlined:
            levels = self.inlined[column]
            values = ", ".join([default_sql, *map(literal, levels.values())])
            return f"get(array({values}), {_position_sql(column, levels)})"
        return f"coalesce({quoted(f'_found_{column}')}, {default_sql})"

    def append(self, claims: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Append a column for each named expression in ``outputs``, built using ``sql``."""
        join_columns = [name for name in self.sizes if name not in self.inlined]
        result, n_bytes = claims, 0
        for name in sorted(join_columns, key=lambda name: self.sizes[name].n_bytes):
            # All broadcasts for a scan are in memory at once, so they share one size limit.
            n_bytes += self.sizes[name].n_bytes
            levels = self.table.filter(col("column_name") == name).select(
                col("level_code").alias(name), col("value").alias(f"_found_{name}")
            )
            result = lookup_join(result, levels, [name], n_bytes)
        input_columns = map(quoted, claims.columns) if join_columns else ["*"]
        output_exprs = (f"{sql} AS {quoted(name)}" for name, sql in outputs.items())
        return result.selectExpr(*input_columns, *output_exprs)
