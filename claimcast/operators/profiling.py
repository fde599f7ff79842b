"""Lightweight column profiling of a claims table before model fitting."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline, percentile_approx

from claimcast.functions.gaps import gap_sql, is_floating
from claimcast.functions.sqltext import column_array, literal, quoted, string_array
from claimcast.operators.evaluation import QUANTILE_ACCURACY
from claimcast.operators.features import FeatureSet
from claimcast.operators.moments import total_moments
from claimcast.sources.tables import create_small_dataframe

# 2^14 registers give a standard error of 0.8%, and counts up to a thousand are almost exact.
_SKETCH_BITS = 14

# Correlations below this magnitude are floating-point noise.
_NEGLIGIBLE_CORRELATION = 1e-9


def equal_frequency_edges(
    claims: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Return approximate edges of ``n_bins`` equal-frequency bins for each numeric column."""
    quantiles = [edge_no / n_bins for edge_no in range(1, n_bins)]
    return (
        claims.selectExpr(
            f"posexplode({column_array(columns, 'DOUBLE')}) AS (position, value)"
        )
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("edges"),
        )
        .selectExpr("position", "n_rows", "posexplode(edges) AS (edge_index, edge)")
        .selectExpr(
            f"{string_array(columns)}[position] AS feature",
            "edge_index + 1 AS edge_no",
            "n_rows",
            "edge",
        )
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of non-missing values in each column.

    Each column has its own HyperLogLog aggregate. Grouping by column instead would exceed the
    128-group threshold at which Spark falls back to sort-based aggregation for such aggregates.
    """
    hashes = []
    for field in df.schema:
        # Adding zero normalises -0.0 to 0.0, so both have the same hash.
        value = (
            f"{quoted(field.name)} + 0D" if is_floating(field) else quoted(field.name)
        )
        hashes.append(
            f"IF({gap_sql(field)}, NULL, xxhash64({value})) AS {quoted(field.name)}"
        )
    estimate_template = f"hll_sketch_estimate(hll_sketch_agg({{}}, {_SKETCH_BITS}))"
    summaries = ", ".join(
        f"struct({literal(name)} AS column_name, count({quoted(name)}) AS n_values, "
        f"{estimate_template.format(quoted(name))} AS approx_distinct)"
        for name in df.columns
    )
    summary_df = df.selectExpr(*hashes).selectExpr(f"array({summaries}) AS summaries")
    return summary_df.select(inline("summaries"))


def correlations(labelled: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute pairwise Pearson correlations of the encoded features and the loss in one pass."""
    scatter = total_moments(features.assemble(labelled), len(features.columns)).scatter
    norms = np.sqrt(np.diag(scatter))

    def compute_correlation(i: int, j: int) -> float | None:
        if not (norms[i] and norms[j]):
            return None
        value = min(max(scatter[i, j] / (norms[i] * norms[j]), -1.0), 1.0)
        return value if abs(value) >= _NEGLIGIBLE_CORRELATION else 0.0

    names = [*features.columns, "loss"]
    return create_small_dataframe(
        labelled.sparkSession,
        [
            (names[i], names[j], compute_correlation(i, j))
            for i, j in combinations(range(len(names)), 2)
        ],
        "column_a string, column_b string, correlation double",
    )
