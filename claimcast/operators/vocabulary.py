"""Index the levels of categorical columns and encode claims with those indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from claimcast.errors import ModelError
from claimcast.functions.sqltext import literal, quoted, string_array
from claimcast.operators import ordering
from claimcast.operators.joins import lookup_join
from claimcast.operators.levels import (
    ColumnSize,
    LevelLookup,
    aggregate_levels,
    count_levels,
    measure_columns,
)
from claimcast.sources.workspace import stage

MAX_LISTED_BYTES = 32 * 2**20


def encoded_name(column: str) -> str:
    return f"idx_{column}"


def _max_cardinality(sizes: Mapping[str, ColumnSize]) -> int:
    return max((size.n_levels for size in sizes.values()), default=0)


class Vocabulary:
    """A table of ``column_name, level_code, frequency, idx``; ``idx`` is contiguous from 0."""

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        sizes: Mapping[str, ColumnSize] | None = None,
    ):
        sizes = measure_columns(table) if sizes is None else sizes
        self.table = table
        self.columns = list(columns)
        self.sizes = {name: sizes.get(name, ColumnSize()) for name in columns}

    @classmethod
    def fit(cls, claims: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Index each column's levels by descending frequency, then byte order, in one scan."""
        counts = stage(count_levels(claims, columns).filter("level_code IS NOT NULL"))
        sizes = measure_columns(counts)
        table = ordering.number_rows(
            counts,
            "idx",
            ["column_name"],
            [desc("frequency"), "level_code"],
            _max_cardinality(sizes),
        )
        return cls(table, columns, sizes)

    def n_levels(self, column: str) -> int:
        return self.sizes[column].n_levels

    @cached_property
    def lookup(self) -> LevelLookup:
        indices = self.table.select(
            "column_name", "level_code", col("idx").alias("value")
        )
        return LevelLookup.of(indices, self.sizes)

    def level_lists(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Collect each column's levels to the driver as a list ordered by index."""
        if sum(self.sizes[name].n_bytes for name in columns) > MAX_LISTED_BYTES:
            raise ModelError(
                "too many levels to list; exclude the many-levelled columns"
            )
        selected = self.table.filter(
            f"array_contains({string_array(columns)}, column_name)"
        )
        levels_by_column = {name: [] for name in columns}
        for _, name, level in sorted(
            selected.select("idx", "column_name", "level_code").collect()
        ):
            levels_by_column[name].append(level)
        return levels_by_column

    def number_sql(self, column: str) -> str:
        """Return SQL for a row's level index. Null and unknown levels map to the level count."""
        return self.lookup.sql(column, default=float(self.n_levels(column)))

    def _known_number_sql(self, column: str) -> str:
        level = f"coalesce(concat('\"', {quoted(column)}, '\"'), 'null')"
        message = f"concat({literal(f'{column} has the unknown level ')}, {level})"
        return f"double(coalesce({self.lookup.sql(column)}, raise_error({message})))"

    def encode(self, claims: DataFrame, strict: bool = False) -> DataFrame:
        """Append each column's level index as a double column named ``idx_<column>``.

        A null or unknown level maps to the level count or, if ``strict``, fails the job with an
        error that names the level.
        """
        index_sql = self._known_number_sql if strict else self.number_sql
        index_exprs = {encoded_name(name): index_sql(name) for name in self.columns}
        return self.lookup.append(claims, index_exprs)

    def extended(self, claims: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
        """Return the table with level counts from ``claims`` merged in, keeping existing indices.

        New levels get the next available indices, in order of first appearance by
        ``arrival_cols``.
        """
        keys = ["column_name", "level_code"]
        agg_exprs = [
            count("*").alias("added"),
            F.min(arrival_cols[0]).alias(arrival_cols[0]),
        ]
        counts = aggregate_levels(
            claims, self.columns, agg_exprs, using=arrival_cols[:1]
        )
        frequency = coalesce("frequency", lit(0)) + coalesce("added", lit(0))
        merged = stage(
            self.table.join(counts, keys, "full").withColumn("frequency", frequency)
        )
        new_levels = merged.filter("idx IS NULL")
        # A multi-column min forces a sort-based aggregation, so first filter to the few rows that
        # could be a new level's first occurrence.
        arrival_times = new_levels.select(
            arrival_cols[0], lit(True).alias("brings_new")
        ).distinct()
        candidates = lookup_join(claims, arrival_times, [arrival_cols[0]]).filter(
            "brings_new"
        )
        first_seen = F.min(struct(*arrival_cols)).alias("first_seen")
        first_arrivals = aggregate_levels(
            candidates, self.columns, [first_seen], using=arrival_cols
        )
        order = ["first_seen", "level_code"]
        max_levels = _max_cardinality(measure_columns(new_levels))
        new_levels = ordering.number_rows(
            new_levels.join(first_arrivals, keys),
            "arrival_no",
            keys[:1],
            order,
            max_levels,
        )
        offsets_sql = ", ".join(
            f"{literal(name)}, {self.n_levels(name)}" for name in self.columns
        )
        new_index_sql = f"map({offsets_sql})[column_name] + arrival_no AS idx"
        known_levels = merged.filter("idx IS NOT NULL").select(
            *keys, "frequency", "idx"
        )
        return known_levels.unionByName(
            new_levels.selectExpr(*keys, "frequency", new_index_sql)
        )
