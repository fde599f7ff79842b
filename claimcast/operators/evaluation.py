"""Evaluate estimates against actual losses.

These functions take a DataFrame of ``id, estimator, estimate, loss`` and skip rows with a
non-finite estimate or loss. Any scored DataFrame can be used after renaming its columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    xxhash64,
)

from claimcast.functions.arrays import splitmix64_mix
from claimcast.functions.metrics import error_metrics
from claimcast.functions.splits import SEED
from claimcast.operators.cleaning import drop_incomplete
from claimcast.operators.joins import lookup_join, measure_bytes
from claimcast.operators.ordering import running_totals
from claimcast.sources.workspace import stage

# The quantile sketch has a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

# The Poisson(1) CDF, scaled to 64 bits. The truncated tail probability is below 1e-14.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(17)]) * 2.0**64
).astype(np.uint64)

# Maximum number of rows whose weights for all resamples are held in memory at once.
_ROWS_PER_DRAW = 128

_ERROR_SORT_COLUMNS = ("abs_error", "id", "estimator", "estimate", "loss")


def _valid_estimates(estimates: DataFrame) -> DataFrame:
    return drop_incomplete(estimates, ["estimate", "loss"])


def _abs_error() -> Column:
    return F.abs(col("estimate") - col("loss"))


def metrics_per_estimator(estimates: DataFrame) -> DataFrame:
    """Compute the five report metrics for each estimator."""
    return (
        _valid_estimates(estimates)
        .groupBy("estimator")
        .agg(*error_metrics("loss", "estimate"))
    )


def metrics_with_subtotals(estimates: DataFrame, segment: str) -> DataFrame:
    """Roll up error metrics and totals per estimator and segment, per estimator, and overall."""
    grain = array(lit("segment"), lit("estimator"), lit(None), lit("all"))
    n_rows, *metrics = error_metrics("loss", "estimate", ["mse", "mae", "r2"])
    grouped = (
        _valid_estimates(estimates)
        .rollup("estimator", segment)
        .agg(
            grain[grouping_id().cast("int")].alias("grain"),
            n_rows,
            F.sum("loss").alias("total_loss"),
            F.sum("estimate").alias("total_estimate"),
            *metrics,
        )
    )
    return grouped.select(
        "grain", *(name for name in grouped.columns if name != "grain")
    )


def calibration_bands(estimates: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare actual and estimated loss by exact quantile band of the estimate; ties share a band."""
    estimate_totals = (
        _valid_estimates(estimates)
        .groupBy("estimator", "estimate")
        .agg(count("*").alias("n"), F.sum("loss").alias("paid"))
    )
    bands = (
        running_totals(estimate_totals, ["estimator"], ["estimate"], ["n"])
        .groupBy(
            "estimator",
            expr(f"int(1 + {n_bands} * (n_through - n) DIV n_total) AS band"),
        )
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("estimate").alias("min_estimate"),
            F.max("estimate").alias("max_estimate"),
            expr("sum(n * estimate) / sum(n) AS mean_estimate"),
            expr("sum(paid) / sum(n) AS mean_loss"),
            F.sum("paid").alias("paid"),
        )
    )
    window = Window.partitionBy("estimator")
    overall_mean = F.sum("paid").over(window) / F.sum("n_rows").over(window)
    return bands.withColumn("lift", try_divide("mean_loss", overall_mean)).drop("paid")


def ranking_quality(estimates: DataFrame) -> DataFrame:
    """Compute the normalised Gini and Spearman correlation per estimator from exact mid-ranks.

    Duplicate pairs are pre-aggregated, and only distinct values are ranked. A value shared by many
    pairs, such as a constant estimate, becomes a hot key when the ranks are joined back.
    """
    pairs = stage(
        _valid_estimates(estimates)
        .groupBy("estimator", "estimate", "loss")
        .agg(count("*").alias("n"))
    )
    value_counts = (
        pairs.unpivot(["estimator", "n"], ["estimate", "loss"], "side", "value")
        .groupBy("estimator", "side", "value")
        .agg(F.sum("n").alias("n"))
    )
    # Centre the ranks so that their mean is zero and a constant column has only zeros.
    ranks = stage(
        running_totals(
            value_counts, ["estimator", "side"], ["value"], ["n"]
        ).selectExpr(
            "estimator", "side", "value", "(2 * n_through - n - n_total) / 2 AS rank"
        )
    )
    n_bytes = measure_bytes(ranks)
    for side in ("estimate", "loss"):
        side_ranks = ranks.filter(col("side") == side).select(
            "estimator", col("value").alias(side), col("rank").alias(f"{side}_rank")
        )
        pairs = lookup_join(pairs, side_ranks, ["estimator", side], n_bytes)
    gini = "try_divide(sum(n * loss * estimate_rank), sum(n * loss * loss_rank))"
    correlation = """try_divide(sum(n * estimate_rank * loss_rank),
        sqrt(sum(n * estimate_rank * estimate_rank) * sum(n * loss_rank * loss_rank)))"""
    return pairs.groupBy("estimator").agg(
        F.sum("n").alias("n_rows"),
        _clamp_ratio(gini).alias("gini"),
        _clamp_ratio(correlation).alias("rank_correlation"),
    )


def _clamp_ratio(ratio: str) -> Column:
    """Clamp a ratio to [-1, 1] to correct for floating-point rounding error."""
    return expr(f"IF(abs({ratio}) > 1, sign({ratio}), {ratio})")


def _top_errors_in_partition(
    segment: str, n_worst: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sort_keys = [(segment, "ascending"), (_ERROR_SORT_COLUMNS[0], "descending")]
    sort_keys += [(name, "ascending") for name in _ERROR_SORT_COLUMNS[1:]]
    top_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*top_batches, batch])
        rows = (
            rows.group_by(rows.column_names, use_threads=False)
            .aggregate([])
            .cast(batch.schema)
        )
        rows = rows.sort_by(sort_keys, null_placement="at_start")
        segment_starts = pc.rank(
            rows[segment], null_placement="at_start", tiebreaker="min"
        ).to_numpy()
        top_batches = rows.filter(
            np.arange(1, len(rows) + 1) < segment_starts + n_worst
        ).to_batches()
    yield from top_batches


def largest_errors(estimates: DataFrame, segment: str, n_worst: int = 10) -> DataFrame:
    """Return the ``n_worst`` distinct rows with the largest absolute error in each segment.

    Each task deduplicates its partition and emits only its top rows, which avoids shuffling an
    entire large segment or many duplicates of one row.
    """
    window = Window.partitionBy(segment).orderBy(
        desc(_ERROR_SORT_COLUMNS[0]), *_ERROR_SORT_COLUMNS[1:]
    )
    # Adding zero normalises -0.0 to 0.0; Arrow would otherwise treat them as distinct.
    amounts = {name: col(name) + 0.0 for name in ("estimate", "loss")}
    errors = _valid_estimates(estimates).withColumns(
        amounts | {"abs_error": _abs_error()}
    )
    errors = errors.select(segment, *_ERROR_SORT_COLUMNS)
    return (
        errors.mapInArrow(
            partial(_top_errors_in_partition, segment, n_worst), errors.schema
        )
        .distinct()
        .withColumn("rank_no", row_number().over(window))
        .filter(col("rank_no") <= n_worst)
        .select(segment, "rank_no", "id", "estimator", "estimate", "loss", "abs_error")
    )


def compare_estimators_pairwise(estimates: DataFrame) -> DataFrame:
    """Compare each pair of estimators on the claims that both have scored.

    Each estimator is first aggregated to its maximum error per claim. This limits the self-join
    fan-out to the number of estimators, even when a claim has many duplicates.
    """
    max_errors = (
        _valid_estimates(estimates)
        .groupBy("id", "estimator")
        .agg(F.max(_abs_error()).alias("error"))
    )
    side_a, side_b = (
        max_errors.toDF("id", f"estimator_{side}", f"error_{side}") for side in "ab"
    )
    return (
        side_a.join(side_b, "id")
        .filter("estimator_a < estimator_b")
        .groupBy("estimator_a", "estimator_b")
        .agg(
            count("*").alias("n_claims"),
            avg("error_a").alias("mae_a"),
            avg("error_b").alias("mae_b"),
            expr("count_if(error_a < error_b) AS wins_a"),
            expr("count_if(error_b < error_a) AS wins_b"),
            expr("stddev_samp(error_a - error_b) / sqrt(count(*)) AS std_error"),
        )
    )


def error_quantiles(estimates: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Approximate quantiles of each estimator's absolute error using a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _valid_estimates(estimates)
        .groupBy("estimator")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(_abs_error(), probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "estimator", "n_rows", "posexplode(quantiles) AS (position, abs_error)"
        )
        .withColumn("pct", lit(list(percentiles))[col("position")])
        .select("estimator", "pct", "n_rows", "abs_error")
    )


def _draw_bootstrap_weights(
    keys: np.ndarray, counts: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Draw each row's Poisson weight in each resample, seeded only by that row's key."""
    bits = splitmix64_mix(
        keys[:, None] ^ splitmix64_mix(np.arange(n_resamples, dtype=np.uint64))
    )
    weights = np.searchsorted(_POISSON_CDF_THRESHOLDS, bits)
    for row in np.flatnonzero(counts > 1):
        weights[row] = np.random.default_rng(keys[row]).poisson(
            counts[row], n_resamples
        )
    return weights


def _bootstrap_partition(
    n_resamples: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        keys, counts, errors = (
            batch[name].to_numpy() for name in ("key", "copies", "error")
        )
        encoded = batch["estimator"].dictionary_encode(null_encoding="encode")
        for code, estimator in enumerate(encoded.dictionary.to_pylist()):
            row_indices = np.flatnonzero(encoded.indices.to_numpy() == code)
            for chunk in np.array_split(
                row_indices, len(row_indices) // _ROWS_PER_DRAW + 1
            ):
                weights = _draw_bootstrap_weights(
                    keys[chunk].view(np.uint64), counts[chunk], n_resamples
                )
                powers = errors[chunk] ** np.arange(3)[:, None]
                totals[estimator] = totals.get(estimator, 0.0) + powers @ weights
    for estimator, (n, abs_error_sum, squared_error_sum) in totals.items():
        yield pa.record_batch(
            {
                "estimator": pa.array([estimator] * n_resamples, pa.string()),
                "resample": np.arange(n_resamples),
                "n": n,
                "absolute": abs_error_sum,
                "squared": squared_error_sum,
            }
        )


def bootstrap_intervals(
    estimates: DataFrame,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute percentile confidence intervals for each estimator's RMSE and MAE.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so tasks can
    sample independently. A row that occurs ``k`` times gets a ``Poisson(k)`` weight, which is
    equivalent to sampling ``k`` separate rows.
    """
    valid_df = _valid_estimates(estimates)
    metrics = valid_df.groupBy("estimator").agg(
        *error_metrics("loss", "estimate", ["rmse", "mae"])
    )
    probabilities = [(1 - confidence) / 2, (1 + confidence) / 2]
    bounds = (
        valid_df.groupBy("estimator", "id", _abs_error().alias("error"))
        .agg(count("*").alias("copies"))
        .withColumn("key", xxhash64(lit(seed), "estimator", "id", "error"))
        .mapInArrow(
            partial(_bootstrap_partition, n_resamples),
            "estimator string, resample bigint, n double, absolute double, squared double",
        )
        .groupBy("estimator", "resample")
        .agg(
            expr("sqrt(try_divide(sum(squared), sum(n))) AS rmse"),
            expr("try_divide(sum(absolute), sum(n)) AS mae"),
        )
        .groupBy("estimator")
        .agg(
            *(
                F.percentile(name, probabilities).alias(f"{name}_bounds")
                for name in ("rmse", "mae")
            )
        )
    )
    return metrics.join(bounds, "estimator").selectExpr(
        "estimator",
        """stack(2, 'rmse', n_rows, rmse, rmse_bounds[0], rmse_bounds[1],
                    'mae', n_rows, mae, mae_bounds[0], mae_bounds[1])
           AS (metric, n_rows, metric_value, lower_bound, upper_bound)""",
    )
