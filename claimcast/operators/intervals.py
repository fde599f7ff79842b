"""Split-conformal prediction intervals, calibrated per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from claimcast.operators.joins import lookup_join
from claimcast.operators.ordering import running_totals
from claimcast.sources.workspace import stage


def with_margins(
    claims: DataFrame,
    calibration: DataFrame,
    segment_col: str,
    coverage_percent: int = 90,
    min_segment_rows: int = 100,
) -> DataFrame:
    """Add each claim's prediction interval ``margin`` and its sample size, ``n_calibration``.

    ``calibration`` contains ``label`` and ``prediction`` for held-out claims. Given ``n`` such
    rows, the margin is the ``ceil(coverage * (n + 1))``-th smallest absolute error, capped at the
    largest. Segments with too few rows fall back to the margin pooled across all segments.
    """
    error_counts = (
        calibration.selectExpr(
            "abs(prediction - label) AS margin",
            f"stack(2, false, {segment_col}, true, '') AS (is_pooled, {segment_col})",
        )
        .groupBy("is_pooled", segment_col, "margin")
        .agg(count("*").alias("n"))
    )
    target_rank = f"least(n_total, ({coverage_percent} * (n_total + 1) + 99) DIV 100)"
    margins = stage(
        running_totals(error_counts, ["is_pooled", segment_col], ["margin"], ["n"])
        .filter(f"n_through - n < {target_rank} AND {target_rank} <= n_through")
        .filter(f"is_pooled OR n_total >= {min_segment_rows}")
        .selectExpr("is_pooled", segment_col, "margin", "n_total AS n_calibration")
    )
    joined = lookup_join(
        claims, margins.filter("NOT is_pooled").drop("is_pooled"), [segment_col]
    )
    fallback = margins.filter("is_pooled").first() or {
        "margin": None,
        "n_calibration": 0,
    }
    output_cols = ("margin", "n_calibration")
    return joined.withColumns(
        {name: coalesce(name, lit(fallback[name])) for name in output_cols}
    )
