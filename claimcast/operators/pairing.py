"""Sum errors over all pairs of a prediction and a later outcome for the same claim.

Both inputs have the columns ``id, at, amount``. Most claims have only a few rows in each and are
paired with a join. That join is quadratic for skewed claim IDs, so they use a sort-based algorithm.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from claimcast.operators.joins import lookup_join, measure_bytes
from claimcast.operators.ordering import running_totals
from claimcast.sources.workspace import stage

PAIR_SUMS = (
    "n_pairs",
    "outcome_sum",
    "prediction_sum",
    "squared_error_sum",
    "abs_error_sum",
)

# Claims with more predictions and outcomes than this in total use the sort-based algorithm.
MAX_JOINED_EVENTS = 500


def _sums_by_join(
    predictions: DataFrame, outcomes: DataFrame, horizon: int
) -> DataFrame:
    renamed_predictions = predictions.selectExpr(
        "id", "at AS predicted_at", "amount AS prediction"
    )
    return (
        outcomes.join(renamed_predictions, "id")
        .filter(f"at - predicted_at BETWEEN 0 AND {horizon}")
        .selectExpr(
            "period",
            "1L",
            "amount",
            "prediction",
            "pow(prediction - amount, 2)",
            "abs(prediction - amount)",
        )
        .toDF("period", *PAIR_SUMS)
    )


def _sums_by_sorting(
    predictions: DataFrame, outcomes: DataFrame, horizon: int
) -> DataFrame:
    """Compute the pair sums at a cost that scales with the number of events rather than pairs.

    Time is split into dyadic intervals of 1, 2, 4, ... microseconds. A prediction falls in one
    interval of each length, and an outcome's lookback window decomposes into at most two intervals
    of each length, so every pair shares exactly one interval. Within it, running sums of the
    predictions ordered by amount give the outcome's errors against all of them at once.
    """
    scales = explode(sequence(lit(0), lit(horizon.bit_length())))
    prediction_spans = predictions.withColumn("scale", scales).selectExpr(
        "id",
        "scale",
        "shiftright(at, scale) AS span",
        "amount",
        "true AS is_prediction",
    )
    outcome_spans = (
        outcomes.withColumn("scale", scales)
        .withColumn("first", expr(f"-shiftright({horizon} - at, scale)"))
        .withColumn("end", expr("shiftright(at + 1, scale)"))
        .filter("first < end")
        .selectExpr(
            "id",
            "scale",
            "stack(2, IF(first & 1 = 1, first, NULL), IF(end & 1 = 1, end - 1, NULL)) AS span",
            "amount",
            "false AS is_prediction",
            "period",
        )
        .filter("span IS NOT NULL")
    )
    events = (
        prediction_spans.unionByName(outcome_spans, allowMissingColumns=True)
        .groupBy("id", "scale", "span", "amount", "is_prediction", "period")
        .agg(count("*").alias("copies"))
        .withColumn("n", expr("IF(is_prediction, copies, 0)"))
        .withColumns(
            {"sum": expr("n * amount"), "squares": expr("n * amount * amount")}
        )
    )
    order_by = ["amount", "is_prediction", "period"]
    return (
        running_totals(
            events, ["id", "scale", "span"], order_by, ["n", "sum", "squares"]
        )
        .filter("NOT is_prediction AND n_total > 0")
        .selectExpr(
            "period",
            "copies * n_total",
            "copies * n_total * amount",
            "copies * sum_total",
            "copies * greatest(squares_total + amount * (n_total * amount - 2 * sum_total), 0D)",
            "copies * (amount * (2 * n_through - n_total) + sum_total - 2 * sum_through)",
        )
        .toDF("period", *PAIR_SUMS)
    )


def add_up_pair_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("period").agg(*(F.sum(name).alias(name) for name in PAIR_SUMS))


def pair_sums(
    predictions: DataFrame, outcomes: DataFrame, horizon: timedelta, period: Column
) -> DataFrame:
    """Return the ``PAIR_SUMS`` per outcome ``period``, for pairs within the horizon."""
    micros = expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', at)")
    horizon_micros = horizon // timedelta(microseconds=1)
    dfs = [
        predictions.select("id", micros.alias("at"), "amount"),
        outcomes.select("id", micros.alias("at"), "amount", period.alias("period")),
    ]
    counts = (
        predictions.select("id")
        .unionByName(outcomes.select("id"))
        .groupBy("id")
        .count()
    )
    skewed_keys = stage(counts.filter(col("count") > MAX_JOINED_EVENTS))
    n_bytes = measure_bytes(skewed_keys)
    if not n_bytes:
        return add_up_pair_sums(_sums_by_join(*dfs, horizon_micros))
    dfs = [lookup_join(df, skewed_keys, ["id"], n_bytes) for df in dfs]
    regular_sums = _sums_by_join(
        *(df.filter("count IS NULL") for df in dfs), horizon_micros
    )
    skewed_sums = _sums_by_sorting(
        *(df.filter("count IS NOT NULL") for df in dfs), horizon_micros
    )
    return add_up_pair_sums(regular_sums.unionByName(skewed_sums))
