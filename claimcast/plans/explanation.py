"""Feature importances and prediction explanations for the saved tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast import schema
from claimcast.operators import explanation
from claimcast.plans import inputs
from claimcast.sources.models import load_saved_trees


def saved_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-gain feature importances for the saved models on current labelled claims."""
    models = {
        name: load_saved_trees(spark, data_dir, name) for name in ("forest", "boosted")
    }
    return explanation.split_gains(
        inputs.read_complete_labelled(spark, data_dir), models
    )


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved boosted model's error when each column is permuted."""
    model = load_saved_trees(spark, data_dir, "boosted")
    return explanation.permutation_losses(
        inputs.read_complete_labelled(spark, data_dir), model
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved boosted model's mean prediction with each measure set to 0, 0.1, ..., 1."""
    model = load_saved_trees(spark, data_dir, "boosted")
    claims = inputs.read_complete_scoring(spark, data_dir)
    grid = [step_no / 10 for step_no in range(11)]
    return explanation.mean_response(
        claims, model, schema.numeric_columns(claims), grid
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved boosted model's top three features per claim by absolute contribution."""
    model = load_saved_trees(spark, data_dir, "boosted")
    return explanation.top_reasons(inputs.read_complete_scoring(spark, data_dir), model)
