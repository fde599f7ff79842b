"""Measure data drift between incoming claims and the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    log,
    try_divide,
)

from claimcast.functions.gaps import is_finite
from claimcast.functions.sqltext import column_array
from claimcast.operators.joins import lookup_join
from claimcast.operators.levels import count_levels
from claimcast.operators.ordering import running_totals
from claimcast.sources.tables import create_small_dataframe
from claimcast.sources.workspace import stage

# Lower bound on shares, which keeps the PSI finite for levels that occur in only one dataset.
MIN_SHARE = 0.0001


def _share(frequency_col: str, n_rows: Column) -> Column:
    return greatest(try_divide(frequency_col, n_rows), lit(MIN_SHARE))


def _psi_term(expected: Column, actual: Column) -> Column:
    return (actual - expected) * log(actual / expected)


def population_stability(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the population stability index (PSI) per categorical column and non-null period.

    To avoid replicating baseline levels for every period, each column starts from the PSI it would
    have if all of them were absent. The terms of the levels observed in a period are then corrected.
    """
    keys = ["column_name", "level_code"]
    combined = current.select(period_col, *columns).unionByName(
        baseline.select(*columns), allowMissingColumns=True
    )
    counts = stage(count_levels(combined, columns, [period_col]))
    period_sizes = (
        counts.filter(col("column_name") == columns[0])
        .groupBy(period_col)
        .agg(F.sum("frequency").alias("n_rows"))
    )
    is_baseline = col(period_col).isNull()
    n_baseline = period_sizes.filter(is_baseline).agg(F.sum("n_rows")).first()[0] or 0
    baseline_share = _share("baseline_frequency", lit(n_baseline))
    baseline_levels = (
        counts.filter(is_baseline)
        .select(*keys, col("frequency").alias("baseline_frequency"))
        .withColumn("if_absent", _psi_term(baseline_share, lit(MIN_SHARE)))
    )
    all_absent_psi = baseline_levels.groupBy("column_name").agg(
        count("*").alias("n_known"), F.sum("if_absent").alias("all_absent")
    )
    current_levels = lookup_join(
        counts.filter(~is_baseline), period_sizes, [period_col]
    )
    join_condition = "column_name = known_column AND level_code <=> known_level"
    baseline_levels = baseline_levels.withColumnsRenamed(
        {"column_name": "known_column", "level_code": "known_level"}
    )
    column_stats = (
        current_levels.join(baseline_levels, expr(join_condition), "left")
        .groupBy(period_col, "column_name", "n_rows")
        .agg(
            count_if(isnull("baseline_frequency")).alias("n_new_levels"),
            count("baseline_frequency").alias("n_present"),
            F.sum(_psi_term(baseline_share, _share("frequency", col("n_rows")))).alias(
                "of_seen"
            ),
            F.sum(coalesce("if_absent", lit(0.0))).alias("not_absent"),
        )
    )
    return column_stats.join(all_absent_psi, "column_name", "left").selectExpr(
        period_col,
        "column_name",
        "n_rows",
        "n_new_levels",
        "of_seen + IF(n_present < n_known, greatest(all_absent - not_absent, 0D), 0D) AS psi",
    )


def distribution_distances(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between two DataFrames per numeric column."""

    def unpivot_values(df: DataFrame, is_train: bool) -> DataFrame:
        return df.selectExpr(
            f"{is_train} AS is_train",
            f"posexplode({column_array(columns, 'DOUBLE')}) AS (position, value)",
        )

    value_counts = (
        unpivot_values(train, True)
        .unionByName(unpivot_values(test, False))
        .filter(is_finite("value"))
        .groupBy("position", "value")
        .agg(
            expr("count_if(is_train) AS train"), expr("count_if(NOT is_train) AS test")
        )
    )
    cdf_diff = "abs(try_divide(train_through, train_total) - try_divide(test_through, test_total))"
    distances = (
        running_totals(value_counts, ["position"], ["value"], ["train", "test"])
        .groupBy("position")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            expr("try_divide(sum(train * value), sum(train)) AS mean_train"),
            expr("try_divide(sum(test * value), sum(test)) AS mean_test"),
            expr(f"max({cdf_diff}) AS ks_distance"),
        )
    )
    names = create_small_dataframe(
        train.sparkSession, enumerate(columns), "position int, column_name string"
    )
    column_stats = names.join(distances, "position", "left").drop("position")
    return column_stats.fillna(0, ["n_train", "n_test"])
