"""Tests that every query expressible in SQL matches its DuckDB reference result."""

from unittest.mock import Mock

import pytest

from claimcast.operators import joins
from claimcast.plans import (
    actuarial,
    actuarial_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from claimcast.streaming import monitoring, monitoring_sql
from claimcast.streaming import scoring as stream_scoring
from claimcast.streaming import scoring_sql as stream_scoring_sql
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    preparation.drop_incomplete_claims: preparation_sql.COMPLETE_CLAIMS,
    preparation.missing_value_report: preparation_sql.MISSING_VALUES,
    preparation.repeated_claim_report: preparation_sql.DUPLICATE_CLAIMS,
    preparation.select_feature_columns: preparation_sql.FEATURE_COLUMNS,
    preparation.fit_vocabulary: preparation_sql.POOLED_VOCABULARY,
    preparation.encode_categoricals: preparation_sql.LEVEL_INDICES,
    preparation.encode_with_training_vocabulary: preparation_sql.LEVEL_INDICES_FROM_TRAINING,
    preparation.encode_strictly: preparation_sql.LEVEL_INDICES_FOR_ACCEPTED_DAYS,
    preparation.target_encode_levels: preparation_sql.OUT_OF_FOLD_TARGET_ENCODINGS,
    actuarial.month_end_reserves: actuarial_sql.MONTHLY_RESERVES,
    scoring.score_saved_linear: scoring_sql.LINEAR_PREDICTIONS,
    scoring.score_saved_forest: scoring_sql.FOREST_PREDICTIONS,
    scoring.score_saved_boosted: scoring_sql.BOOSTED_PREDICTIONS_OR_MISSING_COLUMNS,
    scoring.prediction_intervals: scoring_sql.PREDICTIONS_WITH_MARGINS,
    ingestion.load_files_with_quarantine: ingestion_sql.LINE_STATUSES,
    ingestion.read_claim_files: ingestion_sql.TYPED_LINES,
    ingestion.infer_file_schemas: ingestion_sql.INFERRED_SCHEMAS,
    ingestion.validate_file_schemas: ingestion_sql.SCHEMA_PROBLEMS,
    evaluation.regression_metrics: evaluation_sql.ESTIMATOR_METRICS,
    evaluation.evaluate_saved_models: evaluation_sql.SAVED_MODEL_METRICS,
    evaluation.metrics_by_segment: evaluation_sql.SEGMENT_METRICS,
    evaluation.residuals_by_level: evaluation_sql.LEVEL_RESIDUALS,
    evaluation.calibration_deciles: evaluation_sql.CALIBRATION_BANDS,
    evaluation.ranking_gini: evaluation_sql.RANKING_QUALITY,
    evaluation.largest_errors_per_segment: evaluation_sql.LARGEST_ERRORS,
    evaluation.paired_estimator_comparison: evaluation_sql.PAIRWISE_COMPARISON,
    explanation.saved_tree_importances: explanation_sql.SPLIT_GAINS,
    explanation.partial_dependence: explanation_sql.PARTIAL_DEPENDENCE,
    explanation.prediction_reasons: explanation_sql.TOP_FEATURE_CONTRIBUTIONS,
    profiling.feature_correlations: profiling_sql.CORRELATIONS,
    profiling.best_split_per_feature: profiling_sql.BEST_SPLITS,
    profiling.numeric_drift: profiling_sql.MEASURE_DISTANCES,
    profiling.categorical_drift: profiling_sql.MONTHLY_STABILITY,
    maintenance.merge_settled_claims: maintenance_sql.CLAIMS_AFTER_SETTLEMENTS,
    maintenance.extend_vocabulary: maintenance_sql.EXTENDED_VOCABULARY,
    stream_scoring.stream_score_claims: stream_scoring_sql.SCORED_MESSAGES,
    stream_scoring.stream_score_claim_files: stream_scoring_sql.SCORED_LINES,
    stream_scoring.stream_upsert_predictions: stream_scoring_sql.CURRENT_PREDICTIONS,
    monitoring.stream_daily_predicted_loss: monitoring_sql.DAILY_TOTALS,
    monitoring.stream_accuracy_monitor: monitoring_sql.WEEKLY_ERRORS,
    monitoring.stream_input_quality: monitoring_sql.DAILY_INPUT_COUNTS,
}

SIZE_DEPENDENT_QUERIES = [
    preparation.encode_strictly,
    preparation.target_encode_levels,
    preparation.encode_categoricals,
    scoring.prediction_intervals,
    ingestion.read_claim_files,
    evaluation.calibration_deciles,
    evaluation.ranking_gini,
    profiling.best_split_per_feature,
    profiling.numeric_drift,
    maintenance.merge_settled_claims,
    maintenance.extend_vocabulary,
]

EMPTY_INPUT_QUERIES = [
    preparation.encode_strictly,
    preparation.target_encode_levels,
    actuarial.month_end_reserves,
    preparation.select_feature_columns,
    preparation.encode_with_training_vocabulary,
    scoring.score_saved_boosted,
    scoring.prediction_intervals,
    explanation.saved_tree_importances,
    explanation.partial_dependence,
    profiling.feature_correlations,
    profiling.best_split_per_feature,
    monitoring.stream_daily_predicted_loss,
    monitoring.stream_input_quality,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@parametrize_queries(SIZE_DEPENDENT_QUERIES)
def test_matches_sql_on_large_table_code_paths(spark, odd_dir, at_scale, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@parametrize_queries(
    [stream_scoring.stream_score_claims, monitoring.stream_input_quality]
)
def test_streaming_matches_sql_when_vocabulary_is_too_large_to_broadcast(
    spark, odd_dir, at_scale, monkeypatch, query
):
    monkeypatch.setattr("claimcast.operators.levels.MAX_INLINE_LEVELS", 5)
    salted_join_spy = Mock(wraps=joins._evenly_salted_left_join)
    monkeypatch.setattr(joins, "_evenly_salted_left_join", salted_join_spy)
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
    assert salted_join_spy.called


@parametrize_queries(EMPTY_INPUT_QUERIES)
def test_matches_sql_without_complete_claims(spark, gappy_dir, query):
    assert_matches_sql(query(spark, gappy_dir), SQL_BY_QUERY[query], gappy_dir)
