"""Test queries on a small synthetic claims dataset against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pyarrow as pa
import pytest

from claimcast.operators.tree_model import NODE_COLUMNS
from claimcast.plans import (
    evaluation,
    explanation,
    ingestion,
    maintenance,
    preparation,
    profiling,
    scoring,
)
from claimcast.schema import CATEGORICALS, MEASURES
from claimcast.streaming import monitoring
from claimcast.streaming import scoring as stream_scoring
from tests import made_up
from tests.comparing import assert_same_rows

MONDAY = datetime(2024, 3, 4, 10)
HOUR = timedelta(hours=1)


def make_claim(claim_id: int, cat1: str, cont1: float | None, **extra_fields) -> dict:
    defaults = dict.fromkeys(CATEGORICALS, "A") | dict.fromkeys(MEASURES, 0.5)
    return {"id": claim_id, **defaults, "cat1": cat1, "cont1": cont1, **extra_fields}


def make_message(message_id: int, hours_late: int, *claim_args) -> dict:
    timestamps = {"reported_at": MONDAY, "received_at": MONDAY + hours_late * HOUR}
    return {"message_id": message_id, **timestamps, **make_claim(*claim_args)}


def named(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_csv_line(*claim_args) -> str:
    return ",".join(map(str, make_claim(*claim_args).values()))


HEADER = ",".join(["id", *CATEGORICALS, *MEASURES])

TABLES = {
    "claims_train": [
        make_claim(1, "A", 0.2, loss=100.0),
        make_claim(2, "A", 0.8, loss=300.0),
        make_claim(3, "B", 0.8, loss=800.0),
        make_claim(4, "B", None, loss=50.0),
    ],
    "claims_test": [make_claim(10, "B", 0.2), make_claim(11, "C", 0.8)],
    "claim_file_lines": named(
        "file_name line_no line_text",
        ("test.csv", 1, HEADER),
        ("test.csv", 2, make_csv_line(10, "B", 0.2)),
        ("test.csv", 3, make_csv_line(11, '"A,B"', "high")),
        ("test.csv", 4, make_csv_line(12, "A", "")),
        ("test.csv", 5, "13,A"),
        ("train.csv", 1, HEADER),
        ("train.csv", 2, make_csv_line(1, "A", 0.2)),
    ),
    "claim_feed": [
        make_message(1, 0, 20, "A", 0.2),
        make_message(1, 0, 20, "A", 0.2),
        make_message(2, 1, 20, "B", 0.8),
        make_message(3, 72, 10, "D", 0.8),
    ],
    "claim_settlements": named(
        "entry_id id settled_at received_at loss",
        (1, 20, MONDAY + 24 * HOUR, MONDAY, 130.0),
        (2, 1, MONDAY, MONDAY, None),
        (3, 2, MONDAY, MONDAY, 350.0),
    ),
    "loss_estimates": named(
        "id estimator cat116 estimate loss",
        (1, "a", "S", 10.0, 20.0),
        (2, "a", "S", 30.0, 20.0),
        (3, "a", None, 50.0, 80.0),
        (1, "b", "S", 40.0, 20.0),
        (3, "b", None, 40.0, 80.0),
    ),
    # Predicts 30, 90 and 590 for the complete labelled claims.
    "saved_linear_weights": named(
        "feature level_code weight",
        *[("intercept", "", 10.0), ("cat1", "A", 0.0), ("cat1", "B", 500.0)],
        *[(name, "", 100.0 * (name == "cont1")) for name in MEASURES],
    ),
    # For the same claims, the boosted model predicts 90, 390 and 500; the forest 200, 200 and 800.
    "saved_tree_nodes": named(
        " ".join(["model_name", *NODE_COLUMNS]),
        ("boosted", 1, 1, "cont", "cont1", 0.5, [], 200.0, 1.0),
        ("boosted", 1, 2, "leaf", "", 0.0, [], 100.0, 1.0),
        ("boosted", 1, 3, "leaf", "", 0.0, [], 400.0, 1.0),
        ("boosted", 2, 1, "cat", "cat1", 0.0, ["A"], 100.0, 0.1),
        ("boosted", 2, 2, "leaf", "", 0.0, [], -100.0, 0.1),
        ("boosted", 2, 3, "leaf", "", 0.0, [], 1000.0, 0.1),
        ("forest", 1, 1, "cat", "cat1", 0.0, ["A"], 400.0, 1.0),
        ("forest", 1, 2, "leaf", "", 0.0, [], 200.0, 1.0),
        ("forest", 1, 3, "leaf", "", 0.0, [], 800.0, 1.0),
    ),
}

# Maps each query to (filter condition, selected columns, expected rows).
EXPECTED_RESULTS = {
    scoring.score_saved_linear: ("true", "*", [(10, 530.0)]),
    scoring.score_saved_forest: ("true", "*", [(10, 800.0), (11, 800.0)]),
    scoring.score_saved_boosted: ("true", "*", [(10, None, 200.0), (11, None, 500.0)]),
    scoring.prediction_intervals: (
        "true",
        "*",
        [(10, 200.0, 300.0, 3), (11, 500.0, 300.0, 3)],
    ),
    ingestion.load_files_with_quarantine: (
        "true",
        "line_no status",
        [
            (2, "loaded"),
            (3, "bad_number"),
            (4, "incomplete"),
            (5, "bad_width"),
            (2, "bad_header"),
        ],
    ),
    ingestion.read_claim_files: (
        "file_name = 'test.csv'",
        "id cats[0] conts[0] conts[1]",
        [
            (10, "B", 0.2, 0.5),
            (11, "A,B", None, 0.5),
            (12, "A", None, 0.5),
            (13, "A", None, None),
        ],
    ),
    ingestion.infer_file_schemas: (
        "file_name = 'test.csv' AND field_no IN (1, 2, 118, 119)",
        "column_name n_values data_type",
        [
            ("id", 4, "int"),
            ("cat1", 4, "string"),
            ("cont1", 2, "string"),
            ("cont2", 3, "double"),
        ],
    ),
    ingestion.validate_file_schemas: (
        "true",
        "*",
        [
            ("test.csv", "cont1", "not_numeric", 1, 3),
            ("train.csv", "loss", "missing", 1, 1),
        ],
    ),
    preparation.drop_incomplete_claims: (
        "id > 1",
        "id cats[0] conts[0] label",
        [
            (2, "A", 0.8, 300.0),
            (3, "B", 0.8, 800.0),
            (10, "B", 0.2, None),
            (11, "C", 0.8, None),
        ],
    ),
    preparation.select_feature_columns: (
        "column_name IN ('id', 'cat1', 'cat109', 'cont1')",
        "*",
        [
            ("id", "key", None, False, None, None),
            ("cat1", "categorical", 3, False, "idx_cat1", 0),
            ("cat109", "categorical", 1, False, None, None),
            ("cont1", "numeric", None, False, "cont1", 111),
        ],
    ),
    preparation.encode_categoricals: (
        "true",
        "id idx_cats[0]",
        [(1, 0.0), (2, 0.0), (3, 1.0), (10, 1.0), (11, 2.0)],
    ),
    preparation.encode_with_training_vocabulary: (
        "true",
        "id idx_cats[0] n_unknown",
        [(10, 1.0, 0), (11, 2.0, 1)],
    ),
    preparation.missing_value_report: (
        "n_missing > 0",
        "*",
        [("claims_train", "cont1", 4, 1, 1, 1)],
    ),
    preparation.fit_vocabulary: (
        "column_name = 'cat1'",
        "level_code frequency idx",
        [("A", 2, 0), ("B", 2, 1), ("C", 1, 2)],
    ),
    maintenance.extend_vocabulary: (
        "column_name = 'cat1'",
        "level_code idx frequency is_new",
        [("A", 0, 3, False), ("B", 1, 3, False), ("C", 2, 1, False), ("D", 3, 1, True)],
    ),
    maintenance.merge_settled_claims: (
        "true",
        "id loss outcome",
        [
            (2, 350.0, "updated"),
            (3, 800.0, "kept"),
            (4, 50.0, "kept"),
            (20, 130.0, "inserted"),
        ],
    ),
    profiling.feature_correlations: (
        "correlation IS NOT NULL",
        "*",
        [
            ("cat1", "cont1", 0.5),
            ("cat1", "loss", sqrt(12 / 13)),
            ("cont1", "loss", sqrt(27 / 52)),
        ],
    ),
    profiling.best_split_per_feature: (
        "n_values > 1",
        "*",
        [("cat1", 2, 80_000.0, 12 / 13), ("cont1", 2, 45_000.0, 27 / 52)],
    ),
    profiling.numeric_drift: (
        "column_name = 'cont1'",
        "*",
        [("cont1", 3, 2, 0.6, 0.5, 1 / 6)],
    ),
    profiling.categorical_drift: (
        "psi > 0",
        "column_name n_messages n_new_levels psi",
        [("cat1", 3, 1, log(1.5) / 3 + (1 / 3 - 0.0001) * log(10_000 / 3))],
    ),
    evaluation.regression_metrics: (
        "true",
        "estimator mse mae r2 explained_variance",
        [
            ("a", 1100 / 3, 50 / 3, 13 / 24, 1100 / 3),
            ("b", 1000.0, 30.0, -1 / 9, 100.0),
        ],
    ),
    evaluation.metrics_by_segment: (
        "cat116 IS NULL AND estimator IS DISTINCT FROM 'b'",
        "grain n_rows total_loss total_estimate",
        [
            ("segment", 1, 80.0, 50.0),
            ("estimator", 3, 120.0, 90.0),
            ("all", 5, 220.0, 170.0),
        ],
    ),
    evaluation.calibration_deciles: (
        "true",
        "estimator band n_rows lift",
        [("a", 1, 1, 0.5), ("a", 4, 1, 0.5), ("a", 7, 1, 2.0), ("b", 1, 2, 1.0)],
    ),
    evaluation.ranking_gini: (
        "true",
        "*",
        [("a", 3, 1.0, sqrt(0.75)), ("b", 2, 0.0, None)],
    ),
    evaluation.paired_estimator_comparison: (
        "true",
        "*",
        [("a", "b", 2, 20.0, 30.0, 2, 0, 0.0)],
    ),
    evaluation.largest_errors_per_segment: (
        "cat116 = 'S'",
        "rank_no id estimator abs_error",
        [(1, 1, "b", 20.0), (2, 1, "a", 10.0), (3, 2, "a", 10.0)],
    ),
    evaluation.evaluate_saved_models: (
        "true",
        "model_name mae",
        [("linear", 490 / 3), ("forest", 200 / 3), ("boosted", 400 / 3)],
    ),
    evaluation.residuals_by_level: (
        "column_name = 'cat1'",
        "level_code n_rows mean_loss mean_prediction rmse",
        [("A", 2, 200.0, 240.0, sqrt(4100)), ("B", 1, 800.0, 500.0, 300.0)],
    ),
    explanation.saved_tree_importances: (
        "model_name = 'boosted'",
        "feature gain importance rank_no",
        [("cont1", 135_000.0, 0.36, 1), ("cat1", 240_000.0, 0.64, 2)],
    ),
    explanation.partial_dependence: (
        "feature IN ('cont1', 'cont2') AND step_no IN (5, 6)",
        "feature step_no mean_prediction",
        [
            ("cont1", 5, 200.0),
            ("cont1", 6, 500.0),
            ("cont2", 5, 350.0),
            ("cont2", 6, 350.0),
        ],
    ),
    explanation.prediction_reasons: (
        "id = 10",
        "prediction rank_no feature contribution",
        [(200.0, 1, "cont1", -100.0), (200.0, 2, "cat1", 90.0)],
    ),
    stream_scoring.stream_score_claims: (
        "true",
        "*",
        [
            (1, 20, "scored", 30.0),
            (2, 20, "scored", 590.0),
            (3, 10, "unseen_level", None),
        ],
    ),
    stream_scoring.stream_score_claim_files: (
        "true",
        "*",
        [("test.csv", 2, 10, 200.0)],
    ),
    stream_scoring.stream_upsert_predictions: (
        "true",
        "*",
        [(10, 500.0, 3), (11, 500.0, None), (20, 500.0, 2)],
    ),
    monitoring.stream_daily_predicted_loss: (
        "true",
        "*",
        [(MONDAY.date(), "A", 1, 590.0, 590.0)],
    ),
    monitoring.stream_accuracy_monitor: (
        "true",
        "*",
        [(MONDAY.date(), 2, 130.0, 310.0, sqrt(110_800), 280.0)],
    ),
    monitoring.stream_input_quality: (
        "true",
        "*",
        [(MONDAY.date(), 3, 2, 0, 0, 0), (date(2024, 3, 7), 1, 1, 0, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {name: pa.Table.from_pylist(rows) for name, rows in TABLES.items()}
    return made_up.write_data_dir(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    condition, columns, expected = EXPECTED_RESULTS[query]
    actual_df = query(spark, data_dir).filter(condition).selectExpr(*columns.split())
    assert_same_rows(actual_df.collect(), expected)


def test_reports_duplicate_claims(spark, tmp_path):
    duplicates = {
        "claims_train": [
            make_claim(1, "A", 0.2, loss=150.0),
            make_claim(10, "B", 0.3, loss=70.0),
        ],
        "claims_test": [make_claim(11, "C", 0.8)],
    }
    tables = {
        name: pa.Table.from_pylist(TABLES[name] + rows)
        for name, rows in duplicates.items()
    }
    report_df = preparation.repeated_claim_report(
        spark, made_up.write_data_dir(tmp_path, tables)
    )
    expected = [
        (1, 2, 0, 1, 100.0, 150.0),
        (10, 1, 1, 2, 70.0, 70.0),
        (11, 0, 2, 1, None, None),
    ]
    assert_same_rows(report_df.collect(), expected)
