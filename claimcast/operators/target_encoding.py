"""Target-encode levels as their smoothed mean loss, so trees can use high-cardinality columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, get, lit

from claimcast.functions.splits import N_FOLDS
from claimcast.operators.joins import lookup_join
from claimcast.operators.levels import ColumnSize, aggregate_levels, measure_columns
from claimcast.sources.workspace import stage


def mean_name(column: str) -> str:
    return f"te_{column}"


@dataclass(frozen=True)
class TargetEncoder:
    """Stores ``means`` per level: one out-of-fold mean per fold, then the mean over all folds."""

    table: DataFrame
    columns: tuple[str, ...]
    # The global mean loss used to smooth each entry of ``means``; None if no claims remain.
    priors: tuple[float | None, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        columns: Sequence[str],
        n_folds: int = N_FOLDS,
        prior_rows: float = 20.0,
    ) -> TargetEncoder:
        """Fit the encoder on complete claims with a ``label`` and a ``fold``, in one scan.

        Each level is smoothed with ``prior_rows`` pseudo-observations at the global mean loss.
        Training folds are summed directly: subtracting the held-out fold leaves rounding error.
        """
        if prior_rows <= 0:
            raise ValueError("prior_rows must be positive")
        aggs = [count("*").alias("n"), F.sum("label").alias("total")]
        fold_stats = stage(
            aggregate_levels(labelled, columns, aggs, by=["fold"], using=["label"])
        )
        first_column_stats = fold_stats.filter(F.col("column_name") == columns[0])
        fold_totals = (
            first_column_stats.groupBy("fold").agg(F.sum("n"), F.sum("total")).collect()
        )

        def compute_prior(held_out: int) -> float | None:
            n_rows = sum(n for fold, n, _ in fold_totals if fold != held_out)
            total_loss = math.fsum(
                total for fold, _, total in fold_totals if fold != held_out
            )
            return total_loss / n_rows if n_rows else None

        priors = tuple(map(compute_prior, range(n_folds + 1)))

        def compute_smoothed_mean(held_out: int) -> Column:
            n, total = (
                expr(f"sum(IF(fold = {held_out}, 0, {col}))") for col in ("n", "total")
            )
            return (total + prior_rows * lit(priors[held_out])) / (n + prior_rows)

        means = array(*map(compute_smoothed_mean, range(n_folds + 1))).alias("means")
        table = stage(fold_stats.groupBy("column_name", "level_code").agg(means))
        return cls(table, tuple(columns), priors)

    def encode(self, claims: DataFrame, fold: Column | None = None) -> DataFrame:
        """Append the numeric features ``te_<column>``, computed without the claim's own ``fold``.

        Claims without a fold use the means over all folds. Unseen levels get the global mean.
        """
        sizes = dict.fromkeys(self.columns, ColumnSize()) | measure_columns(self.table)
        priors = array(*map(lit, self.priors)).cast("array<double>")
        fold_idx = coalesce(lit(fold), lit(len(self.priors) - 1))
        joined, n_bytes = claims, 0
        for name in sorted(self.columns, key=sizes.get):
            # All broadcast tables of a scan are in memory at once, so they share one size limit.
            n_bytes += sizes[name].n_bytes + sizes[name].n_levels * 8 * (
                len(self.priors) + 3
            )
            lookup_df = self.table.filter(F.col("column_name") == name).select(
                F.col("level_code").alias(name), F.col("means").alias(mean_name(name))
            )
            joined = lookup_join(joined, lookup_df, [name], n_bytes)
        output_cols = map(mean_name, self.columns)
        encodings = (
            get(coalesce(name, priors), fold_idx).alias(name) for name in output_cols
        )
        return joined.select(*claims.columns, *encodings)
