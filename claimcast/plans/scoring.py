"""Score claims with a saved model, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast import schema
from claimcast.functions.gaps import first_gap, has_missing_values
from claimcast.functions.sqltext import quoted
from claimcast.operators.cleaning import impute_missing_values
from claimcast.operators.intervals import with_margins
from claimcast.plans import inputs
from claimcast.sources.models import Model, load_model, load_saved_trees
from claimcast.sources.tables import (
    read_input,
    read_table,
    table_path,
    write_predictions,
)
from claimcast.sources.workspace import new_folder_path, stage


def score_with_status(claims: DataFrame, model: Model) -> DataFrame:
    """Append ``first_gap``, ``loss``, ``status`` and ``unscored_claim`` to every claim.

    The status is ``scored``, ``incomplete`` or ``unseen_level``. Unscored claims have a null
    loss and are kept as JSON, so that they can be corrected and resubmitted.
    """
    scored = model.score(claims.withColumn("first_gap", first_gap(claims.schema)))
    status_sql = """CASE WHEN first_gap IS NOT NULL THEN 'incomplete'
                     WHEN prediction IS NULL THEN 'unseen_level' ELSE 'scored' END"""
    json_sql = f"to_json(struct({', '.join(map(quoted, claims.columns))}))"
    return scored.selectExpr(
        "* EXCEPT (prediction)",
        "IF(first_gap IS NULL, prediction, NULL) AS loss",
        f"{status_sql} AS status",
        f"IF({status_sql} = 'scored', NULL, {json_sql}) AS unscored_claim",
    )


def run_scoring_job(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    model_name: str | None = None,
    unscored_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite ``output_path`` with predictions; return ``id, first_gap, loss`` for every claim.

    If ``unscored_path`` is set, unscored claims are written there with their rejection reason.
    """
    claims = read_input(spark, input_path).drop("loss")
    schema.require_columns(claims, ["id"], "the scoring table")
    scored = score_with_status(
        schema.cast_to_standard_types(claims), load_model(spark, model_path, model_name)
    )
    rejection_columns = ["status", "unscored_claim"] if unscored_path else []
    scored = stage(scored.select("id", "first_gap", "loss", *rejection_columns))
    write_predictions(scored.filter("loss IS NOT NULL"), output_path, single_file)
    if unscored_path:
        scored.filter("loss IS NULL").drop("loss").write.parquet(
            unscored_path, mode="overwrite"
        )
    return scored.drop(*rejection_columns)


def score_saved_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the saved linear model; quarantine claims with missing values or unseen levels."""
    output_dir = new_folder_path(spark, "linear-scores")
    scored = run_scoring_job(
        spark,
        table_path(data_dir, "saved_linear_weights"),
        table_path(data_dir, "claims_test"),
        f"{output_dir}/predictions",
        unscored_path=f"{output_dir}/unscored",
    )
    return scored.filter("loss IS NOT NULL").select("id", "loss")


def _score_saved_trees(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    paths = table_path(data_dir, "saved_tree_nodes"), table_path(
        data_dir, "claims_test"
    )
    return run_scoring_job(
        spark, *paths, new_folder_path(spark, f"{name}-scores"), model_name=name
    )


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's prediction for every complete scoring claim."""
    scored = _score_saved_trees(spark, data_dir, "forest")
    return scored.filter("loss IS NOT NULL").select("id", "loss")


def score_saved_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's prediction from the saved boosted model, or its first missing column."""
    return _score_saved_trees(spark, data_dir, "boosted")


@inputs.empty_without_training_rows("id bigint, n_filled int, loss double")
def score_incomplete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fallback predictions from the saved boosted model for incomplete claims.

    Missing values in the model's split columns are imputed from the labelled claims.
    """
    model = load_saved_trees(spark, data_dir, "boosted")
    claims = read_table(spark, data_dir, "claims_test")
    labelled = inputs.read_complete_labelled(spark, data_dir)
    imputed = impute_missing_values(
        claims.filter(has_missing_values(claims.schema)), labelled, model.columns
    )
    return model.score(imputed, "loss").select("id", "n_filled", "loss")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals from the saved boosted model's per-segment residuals."""
    model = load_saved_trees(spark, data_dir, "boosted")
    calibration = model.score(inputs.read_complete_labelled(spark, data_dir))
    scored = model.score(inputs.read_complete_scoring(spark, data_dir), "loss")
    intervals = with_margins(
        scored.select("id", schema.SEGMENT, "loss"), calibration, schema.SEGMENT
    )
    return intervals.select("id", "loss", "margin", "n_calibration")
