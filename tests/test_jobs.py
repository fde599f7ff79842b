"""End-to-end tests for batch job inputs, output files and reruns."""

import csv
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from claimcast import cli
from claimcast.errors import SchemaError
from claimcast.operators.features import prepare_claims
from claimcast.operators.tree_fitting import Boosting, Forest
from claimcast.operators.tree_model import TreeModel
from claimcast.plans import maintenance, preparation
from claimcast.plans.scoring import score_incomplete_claims
from claimcast.sources.models import (
    load_model,
    save_model,
    load_saved_settings,
    load_saved_trees,
)
from claimcast.sources.tables import read_table
from claimcast.sources.versions import Versions
from tests import by_hand, made_up
from tests.comparing import assert_same_rows


def write_claims_csv(table, path: Path) -> str:
    rows = [table.column_names, *(row.values() for row in table.to_pylist())]
    text = "".join(made_up.csv_line(row).replace("inf", "Inf") + "\n" for row in rows)
    path.write_text(text, encoding="utf-8")
    return str(path)


def read_exported_predictions(output_dir: Path) -> list[tuple[int, float]]:
    predictions = []
    for part_file in output_dir.glob("*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["id", "loss"]
        predictions += [(int(claim_id), float(loss)) for claim_id, loss in rows]
    return predictions


def run(*args) -> None:
    cli.main(list(map(str, args)))


@pytest.fixture
def csv_inputs(tmp_path) -> list[str]:
    scoring_table = made_up.make_narrow_claims(80, seed=2).drop_columns("loss")
    return [
        *(
            "--labelled",
            write_claims_csv(made_up.make_narrow_claims(400), tmp_path / "train.csv"),
        ),
        *("--scoring", write_claims_csv(scoring_table, tmp_path / "test.csv")),
    ]


def test_prepare_claims_job_matches_reference(spark, odd_dir):
    labelled = by_hand.complete_rows(odd_dir, "claims_train")
    claims = labelled + by_hand.complete_rows(odd_dir, "claims_test")
    rows = preparation.prepare_claims_job(spark, odd_dir).collect()
    expected = [
        ("loss" not in row, row["id"], row.get("loss"), features.tolist())
        for row, features in zip(claims, by_hand.encode(claims, claims))
    ]
    assert_same_rows([(row.split == "scoring", *row[1:]) for row in rows], expected)
    splits = {(row.id, row.split) for row in rows if row.split != "scoring"}
    assert len(splits) == len({row["id"] for row in labelled})


def test_prepare_command_writes_feature_metadata(spark, csv_inputs, tmp_path):
    run("prepare", *csv_inputs, "--output", tmp_path / "out")
    metadata = (
        Versions(spark, f"{tmp_path}/out").read("rows").schema["features"].metadata
    )
    assert metadata["names"][3:] == ["idx_cat71", "idx_cat90", "cont1", "cont2"]
    assert metadata["categorical"] == [True] * 5 + [False] * 2


_TREE_DEFAULTS = "impurity=variance subsampling_rate=1 min_leaf_rows=1 min_gain=0"
DEFAULT_SETTINGS = {
    "linear": "loss=squared intercept=true standardise=true strength=0.001 l1_share=0.001 "
    "max_iterations=10 tolerance=1e-6",
    "forest": f"{_TREE_DEFAULTS} bootstrap=true feature_subset=onethird max_depth=20 "
    "num_trees=5,10,15 max_bins=23,27,30",
    "boosted": f"{_TREE_DEFAULTS} bootstrap=false feature_subset=all loss=squared max_depth=10 "
    "rounds=10 step_size=0.1 max_bins=25,27,29",
}


def test_penalty_search_saves_loadable_best_model(spark, csv_inputs, tmp_path, capsys):
    run("search-penalties", *csv_inputs, "--output", tmp_path / "winner")
    claims_df = prepare_claims(
        spark.createDataFrame(made_up.make_narrow_claims(400))
    ).labelled
    scored_rows = (
        load_model(spark, f"{tmp_path}/winner").score(claims_df).dropna().collect()
    )
    errors = [row.prediction - row.label for row in scored_rows]
    assert by_hand.rmse(errors) < 0.5 * np.std([row.label for row in scored_rows])
    strength = (
        load_saved_settings(spark, f"{tmp_path}/winner")
        .filter("param = 'strength'")
        .first()
    )
    assert strength.value in strength.candidates.split(",")
    run("settings", "--model", tmp_path / "winner")
    assert strength.candidates in capsys.readouterr().out


def test_retrained_model_is_promoted_iff_rmse_improves(spark, odd_dir):
    (result,) = maintenance.retrain_and_promote(spark, odd_dir).collect()
    assert result.n_cases > 0
    assert result.promoted == (result.retrained_rmse < result.saved_rmse)


def test_incomplete_claims_are_scored_with_mean_and_mode_imputation(spark, odd_dir):
    training_rows = by_hand.complete_rows(odd_dir, "claims_train")
    trees = by_hand.NodeTable.saved(odd_dir, "boosted")
    fill_values = {}
    expected = []
    for name in {node["feature"] for node in trees.nodes.values()} - {""}:
        values = sorted(row[name] for row in training_rows)
        fill_values[name] = (
            max(values, key=values.count) if name.startswith("cat") else np.mean(values)
        )
    for row in by_hand.read_rows(odd_dir, "claims_test"):
        missing_columns = [
            name for name in fill_values if not by_hand.is_complete({name: row[name]})
        ]
        imputed = {name: fill_values[name] for name in missing_columns}
        if not by_hand.is_complete(row):
            expected.append((row["id"], len(imputed), trees.predict(row | imputed)))
    assert any(n_imputed for _, n_imputed, _ in expected)
    assert_same_rows(score_incomplete_claims(spark, odd_dir).collect(), expected)


def test_input_schemas_are_validated_before_fitting(spark):
    labelled_df = spark.createDataFrame(made_up.make_narrow_claims(5))
    with pytest.raises(SchemaError, match="labelled table lacks the columns id, loss"):
        prepare_claims(labelled_df.drop("id", "loss"), labelled_df)
    with pytest.raises(SchemaError, match="loss must be numeric"):
        prepare_claims(labelled_df.withColumn("loss", lit("NA")), labelled_df)
    with pytest.raises(SchemaError, match="scoring table lacks the columns cat71"):
        prepare_claims(labelled_df, labelled_df.drop("cat71"))


@pytest.fixture
def ledger_tables(spark, odd_dir):
    table_names = ("claims_train", "claim_feed", "claim_settlements")
    return [read_table(spark, odd_dir, name) for name in table_names]


def test_settlement_merge_is_idempotent(spark, ledger_tables, tmp_path):
    labelled_df, *ledger_dfs = ledger_tables
    claims_store = maintenance.SettledClaims(spark, str(tmp_path))
    claims_store.merge(labelled_df, *ledger_dfs)
    first_merge_df = claims_store.read()
    claims_store.merge(first_merge_df, *ledger_dfs)
    assert claims_store.read().columns == labelled_df.columns
    assert_same_rows(claims_store.read().collect(), first_merge_df.collect())


def test_vocabulary_merge_is_idempotent_and_preserves_indices(
    spark, ledger_tables, tmp_path
):
    labelled_df, feed_df, _ = ledger_tables
    incremental_store = maintenance.StoredVocabulary(spark, str(tmp_path / "steps"))
    incremental_store.start(labelled_df, labelled_df)
    incremental_store.merge(feed_df.filter("received_at < '2024-03-20'"))
    initial_indices = {row[:3] for row in incremental_store.read().collect()}
    incremental_store.merge(feed_df)
    incremental_store.merge(feed_df)
    single_batch_store = maintenance.StoredVocabulary(spark, str(tmp_path / "at_once"))
    single_batch_store.start(labelled_df, labelled_df)
    single_batch_store.merge(feed_df)
    assert_same_rows(
        incremental_store.read().collect(), single_batch_store.read().collect()
    )
    assert initial_indices < {row[:3] for row in incremental_store.read().collect()}


def test_challenger_is_promoted_only_if_it_beats_champion(
    spark, odd_dir, ledger_tables, tmp_path, monkeypatch
):
    model_path = str(tmp_path)
    inflated_nodes_df = load_saved_trees(spark, odd_dir, "boosted").table.withColumn(
        "tree_weight", lit(5.0)
    )
    save_model(TreeModel(inflated_nodes_df), model_path)
    n_saved_nodes = load_model(spark, model_path).table.count()

    def run_challenger(params):
        return maintenance.run_champion_challenger(
            *ledger_tables, model_path, params
        ).first()

    def fail_before_promotion(store, version, publish=Versions.publish):
        if store.folder == model_path:
            raise InterruptedError
        publish(store, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", fail_before_promotion)
        run_challenger(Boosting(1, 3))
    assert load_model(spark, model_path).table.count() == n_saved_nodes

    first_run = run_challenger(Boosting(1, 3))
    second_run = run_challenger(Boosting(1, 3))
    assert first_run.promoted and first_run.retrained_rmse < first_run.saved_rmse
    assert not second_run.promoted and second_run.saved_rmse == pytest.approx(
        first_run.retrained_rmse
    )
    assert Versions(spark, model_path).published() == [0, 1]

    def get_latest_records(table_name: str, *order_by: str) -> dict:
        rows = sorted(
            by_hand.read_rows(odd_dir, table_name),
            key=lambda row: [row[key] for key in order_by],
        )
        return {row["id"]: row for row in rows}

    settlements = get_latest_records("claim_settlements", "settled_at", "entry_id")
    messages = get_latest_records("claim_feed", "received_at", "message_id")
    cases = [
        messages[key] | {"loss": settlements[key]["loss"]}
        for key in messages
        if key in settlements
    ]
    champion = by_hand.NodeTable(inflated_nodes_df.toArrow().to_pylist())
    errors = [
        champion.predict(row) - row["loss"]
        for row in filter(by_hand.is_complete, cases)
    ]
    assert (first_run.n_cases, first_run.saved_rmse) == (
        len(errors),
        pytest.approx(by_hand.rmse(errors)),
    )


def test_settled_case_selection_excludes_feature_columns_from_sort(
    spark, odd_dir, ledger_tables, tmp_path, monkeypatch
):
    original_settled_cases = maintenance.settled_cases
    sort_input_columns = []

    def spy_settled_cases(messages, settlements):
        sort_input_columns.extend(messages.columns)
        return original_settled_cases(messages, settlements)

    monkeypatch.setattr(maintenance, "settled_cases", spy_settled_cases)
    champion = load_saved_trees(spark, odd_dir, "boosted")
    model_path = str(tmp_path)
    save_model(champion, model_path)
    result = maintenance.run_champion_challenger(
        *ledger_tables, model_path, Boosting(1, 1)
    ).first()
    assert sort_input_columns and not any(
        name.startswith(("cat", "cont")) for name in sort_input_columns
    )
    cases = (
        champion.score(original_settled_cases(*ledger_tables[1:]))
        .select("prediction", "label")
        .collect()
    )
    errors = [prediction - label for prediction, label in cases]
    assert (result.n_cases, result.saved_rmse) == (
        len(errors),
        pytest.approx(by_hand.rmse(errors)),
    )
