"""Order-dependent operations that scale to large or skewed groups.

A plain window function sends each group to a single task. With only five estimators, or one segment
holding a third of all claims, that task would dominate the job's runtime.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from claimcast.functions.sqltext import quoted
from claimcast.sources.workspace import stage

# Groups known to have at most this many rows are each handled by one task.
MAX_WINDOW_ROWS = 100_000


def _window_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{kind}": F.sum(name).over(frames[kind])
            for name in sum_cols
            for kind in frames
        }
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running sum) and ``<col>_total`` for each of ``sum_cols``.

    Sums are computed within the ``by`` groups, whose keys must not be null. ``order_by`` must have
    no ties, so aggregate equal values first. Unless the groups are known to be small, the data is
    range-partitioned evenly. Each partition is summed independently and then offset by the sums of
    the same group in other partitions.
    """
    if max_group_size <= MAX_WINDOW_ROWS:
        return _window_totals(df, by, order_by, sum_cols)
    # Stage the result: range boundaries are sampled, and both reads below must see the same ones.
    partitioned = stage(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]
    window = Window.partitionBy(*by)
    preceding = window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = {f"{name}_through": F.sum(name).over(preceding) for name in sum_cols}
    offsets |= {
        f"{name}_total": F.sum(name).over(window) - col(name) for name in sum_cols
    }
    # Only groups that span partitions need an offset: at most two rows per partition are broadcast.
    offsets_df = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *range_keys,
            count("*").over(window).alias("_n_ranges"),
            struct(*(offset.alias(name) for name, offset in offsets.items())).alias(
                "_shift"
            ),
        )
        .filter(col("_n_ranges") > 1)
    )
    adjusted = {
        name: col(name) + coalesce(f"_shift.{name}", lit(0)) for name in offsets
    }
    return (
        _window_totals(partitioned, range_keys, order_by, sum_cols)
        .join(broadcast(offsets_df), range_keys, "left")
        .withColumns(adjusted)
        .drop("_range", "_n_ranges", "_shift")
    )


def number_rows(
    df: DataFrame,
    output: str,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add a 0-based row number within each group."""
    counts = running_totals(
        df.withColumn("rows", lit(1)), by, order_by, ["rows"], max_group_size
    )
    return counts.select(
        *df.columns, (col("rows_through") - 1).cast("int").alias(output)
    )


def _select_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in by)
    row = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(map(quoted, order_by))}))"
    )
    return df.groupBy(*by).agg(row.alias("_row")).select(*by, "_row.*")


def latest(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group; nulls sort first. Each task shuffles one row per group."""
    return _select_row_per_group(df, by, order_by, "max_by")


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Each task shuffles one row per group."""
    return _select_row_per_group(df, by, order_by, "min_by")
