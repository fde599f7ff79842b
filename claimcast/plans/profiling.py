"""Profile columns before modelling: cardinality, correlation, predictive power and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from claimcast import schema
from claimcast.operators import drift, profiling
from claimcast.operators.exact_splits import screen_columns
from claimcast.operators.interactions import screen_pairs
from claimcast.plans import inputs
from claimcast.sources.tables import read_table


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column to detect duplicate ids and high cardinality."""
    labelled, scoring = inputs.read_claim_tables(spark, data_dir)
    return profiling.distinct_estimates(labelled.drop("loss").unionByName(scoring))


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 30 equal-frequency bins per numeric column, as tree models use."""
    labelled = inputs.read_complete_labelled(spark, data_dir)
    return profiling.equal_frequency_edges(
        labelled, schema.numeric_columns(labelled), n_bins=30
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the encoded features and the loss to detect collinearity."""
    prepared = inputs.prepare_with_pooled_vocabulary(spark, data_dir)
    return profiling.correlations(prepared.labelled, prepared.features)


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every column, including excluded ones, by its best split's variance reduction."""
    return screen_columns(inputs.read_complete_labelled(spark, data_dir))


def screen_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of categorical features by its interaction effect on the loss."""
    labelled = inputs.read_complete_labelled(spark, data_dir).drop(
        *schema.HIGH_CARDINALITY_COLUMNS
    )
    return screen_pairs(labelled, schema.categorical_columns(labelled))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's distribution between the labelled and scoring claims."""
    labelled, scoring = inputs.read_claim_tables(spark, data_dir)
    return drift.distribution_distances(
        labelled, scoring, schema.numeric_columns(labelled)
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's monthly drift (PSI) from the labelled claims, per categorical column."""
    baseline = read_table(spark, data_dir, "claims_train")
    columns = schema.categorical_columns(baseline)
    month = trunc(to_date("reported_at"), "month").alias("report_month")
    messages = (
        read_table(spark, data_dir, "claim_feed")
        .filter("reported_at IS NOT NULL")
        .select("message_id", month, *columns)
        .distinct()
    )
    stability = drift.population_stability(baseline, messages, columns, "report_month")
    return stability.withColumnRenamed("n_rows", "n_messages")
