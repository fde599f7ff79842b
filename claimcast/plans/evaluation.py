"""Evaluation queries for saved model predictions and manual loss estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from claimcast import schema
from claimcast.functions.metrics import error_metrics
from claimcast.operators import evaluation
from claimcast.operators.levels import aggregate_levels
from claimcast.plans import inputs
from claimcast.plans.ensembles import score_with_all
from claimcast.sources.models import load_saved_models, load_saved_trees
from claimcast.sources.tables import read_table


def _read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loss_estimates")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, R2 and explained variance for each estimator."""
    return evaluation.metrics_per_estimator(_read_estimates(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by estimator and segment, with subtotals, to locate poor estimates."""
    return evaluation.metrics_with_subtotals(
        _read_estimates(spark, data_dir), schema.SEGMENT
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lift and calibration table: actual versus estimated loss by exact decile."""
    return evaluation.calibration_bands(_read_estimates(spark, data_dir))


def ranking_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimator's normalised Gini and rank correlation against actual loss."""
    return evaluation.ranking_quality(_read_estimates(spark, data_dir))


def largest_errors_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten estimates with the largest absolute error in each segment, for review."""
    return evaluation.largest_errors(_read_estimates(spark, data_dir), schema.SEGMENT)


def paired_estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of each pair of estimators on the claims that both have estimated."""
    return evaluation.compare_estimators_pairwise(_read_estimates(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of each estimator's absolute error."""
    return evaluation.error_quantiles(
        _read_estimates(spark, data_dir), (50, 75, 90, 95, 99)
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each estimator's RMSE and MAE."""
    return evaluation.bootstrap_intervals(_read_estimates(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the saved models on the labelled claims that all can score."""
    models = load_saved_models(spark, data_dir)
    return (
        score_with_all(inputs.read_complete_labelled(spark, data_dir), models)
        .unpivot("label", list(models), "model_name", "prediction")
        .groupBy("model_name")
        .agg(*error_metrics("label", "prediction"))
    )


def residuals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual loss with the saved boosted model's predictions per categorical level.

    Includes columns that the model does not use.
    """
    model = load_saved_trees(spark, data_dir, "boosted")
    scored = model.score(inputs.read_complete_labelled(spark, data_dir))
    n_rows, rmse = error_metrics("label", "prediction", ["rmse"])
    means = [
        avg("label").alias("mean_loss"),
        avg("prediction").alias("mean_prediction"),
    ]
    columns = schema.categorical_columns(scored)
    return aggregate_levels(
        scored, columns, [n_rows, *means, rmse], using=["label", "prediction"]
    )
