"""Exact binary splits over all thresholds and all subsets of levels, without binning.

For squared error, the best subset of levels is a prefix of the levels sorted by mean label
(Fisher, 1958), so numeric and categorical columns both reduce to running sums over sorted cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from claimcast import schema
from claimcast.functions.sqltext import column_array, string_array
from claimcast.operators.levels import aggregate_levels
from claimcast.operators.ordering import running_totals
from claimcast.sources.tables import create_small_dataframe
from claimcast.sources.workspace import stage


def best_cuts(
    cells: DataFrame,
    by: Sequence[str],
    min_side: int = 1,
    largest_group: float = math.inf,
) -> DataFrame:
    """Find the split with the largest reduction in squared error for each group of cells.

    A cell is a value or level with ``n`` rows whose labels sum to ``total``; cells are ordered by
    ``position`` and ``level_code``. The result has ``n_cells``, the ``gain`` (null if no split leaves
    at least ``min_side`` rows on each side), the last cell on the left and its running totals.
    """
    cumulative = running_totals(
        cells, by, ["position", "level_code"], ["n", "total"], largest_group
    )
    n_right = "(n_total - n_through)"
    mean_diff = f"total_through / n_through - (total_total - total_through) / {n_right}"
    gain = f"""CASE WHEN least(n_through, {n_right}) >= {min_side}
                    THEN double(n_through) * {n_right} / n_total * pow({mean_diff}, 2) END"""
    split_stats = struct(
        "gain", *(name for name in cumulative.columns if name not in by)
    )
    return (
        cumulative.withColumn("gain", expr(gain))
        .groupBy(*by)
        .agg(
            count("*").alias("n_cells"),
            max_by(split_stats, struct("gain", -col("n_through"))).alias("cut"),
        )
        .select(*by, "n_cells", "cut.*")
    )


def screen_columns(labelled: DataFrame) -> DataFrame:
    """Compute the reduction in ``label`` variance from the best single split of each input column."""
    numeric_cols = schema.numeric_columns(labelled)
    agg_exprs = [count("*").alias("n"), F.sum("label").alias("total")]
    categorical_cells = aggregate_levels(
        labelled, schema.categorical_columns(labelled), agg_exprs, using=["label"]
    ).withColumn("position", col("total") / col("n"))
    numeric_df = stage(
        labelled.selectExpr(
            "label", f"{column_array(numeric_cols, 'DOUBLE')} AS measures"
        )
    )
    numeric_cells = (
        numeric_df.selectExpr("label", "posexplode(measures) AS (slot, position)")
        .groupBy("slot", "position")
        .agg(*agg_exprs)
        .selectExpr(
            f"{string_array(numeric_cols)}[slot] AS column_name",
            "'' AS level_code",
            "* EXCEPT (slot)",
        )
    )
    splits = best_cuts(
        categorical_cells.unionByName(numeric_cells), ["column_name"]
    ).selectExpr("column_name", "n_cells", "coalesce(gain / n_total, 0D)")
    stats_by_column = {name: stats for name, *stats in splits.collect()}
    variance = numeric_df.selectExpr(
        "IF(min(label) < max(label), var_pop(label), NULL)"
    ).first()[0]
    rows = []
    for name in schema.input_columns(labelled):
        n_values, reduction = stats_by_column.get(name, (0, 0.0))
        rows.append(
            (
                name,
                n_values,
                *((reduction, reduction / variance) if variance else (0.0, None)),
            )
        )
    return create_small_dataframe(
        labelled.sparkSession,
        rows,
        "feature string, n_values bigint, variance_removed double, variance_share double",
    )
