"""Tests for fitted tree models, their node tables and hyperparameter search."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from claimcast.errors import ModelError, SchemaError
from claimcast.operators import exact_tree, tree_model
from claimcast.operators.features import prepare_claims
from claimcast.operators.tree_fitting import (
    Boosting,
    Forest,
    to_mllib_vectors,
    fit_trees,
)
from claimcast.operators.tree_model import TreeModel
from claimcast.plans import explanation, explanation_sql
from claimcast.plans.inputs import read_complete_scoring
from claimcast.sources.models import load_saved_trees
from tests import by_hand, made_up
from tests.by_hand import NodeTable
from tests.comparing import assert_matches_sql, assert_same_rows

SMALL_FOREST = Forest(num_trees=4, max_depth=4)
SMALL_BOOSTING = Boosting(num_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def narrow() -> pa.Table:
    return made_up.make_narrow_claims(600)


@pytest.fixture(scope="module")
def rows(narrow) -> list[dict]:
    return list(filter(by_hand.is_complete, narrow.to_pylist()))


@pytest.fixture(scope="module")
def labelled(spark, narrow):
    return spark.createDataFrame(narrow)


@pytest.fixture(scope="module")
def prepared(labelled):
    return prepare_claims(labelled)


@pytest.mark.parametrize(
    "settings_", [SMALL_FOREST, SMALL_BOOSTING], ids=["forest", "boosted"]
)
@pytest.mark.parametrize("n_rows", [1, 4, 1000])
def test_node_table_predictions_match_mllib(prepared, settings_, n_rows):
    """Predictions must match even when a column has more levels than there are training rows."""
    fit = fit_trees(prepared.labelled.limit(n_rows), prepared.features, settings_)
    scored_df = fit.to_model().score(prepared.labelled, "from_table")
    results = fit.model.transform(
        to_mllib_vectors(prepared.features.assemble(scored_df))
    ).collect()
    assert [row.from_table for row in results] == pytest.approx(
        [row.prediction for row in results]
    )


def test_levels_stay_unordered_with_fewer_rows_than_levels(spark):
    claims = [(1, "A", 0.0), (2, "B", 100.0), (3, "C", 0.0)]
    labelled = spark.createDataFrame(claims, "id long, cat1 string, loss double")
    prepared = prepare_claims(
        labelled, spark.createDataFrame([(4, "D")], "id long, cat1 string")
    )
    model = fit_trees(prepared.labelled, prepared.features, Boosting(1, 1)).to_model()
    assert all(
        row.prediction == row.label for row in model.score(prepared.labelled).collect()
    )
    assert model.table.filter("node_no = 1").first().n_rows == 3


def test_truncated_forest_matches_smaller_forest(prepared):
    fit = fit_trees(prepared.labelled, prepared.features, SMALL_FOREST)
    truncated_df = (
        fit.to_model().table.filter("tree_no <= 2").withColumn("tree_weight", lit(0.5))
    )
    scored_df = TreeModel(truncated_df).score(prepared.labelled, "two")
    vectors_df = to_mllib_vectors(prepared.features.assemble(scored_df))
    variants = [replace(SMALL_FOREST, num_trees=2), SMALL_FOREST]
    for row in fit.model.transform(fit.predict_as(vectors_df, variants)).collect():
        assert row.predictions == pytest.approx([row.two, row.prediction])


def test_max_bins_error_names_high_cardinality_column(prepared):
    with pytest.raises(ValueError, match="cat90"):
        fit_trees(
            prepared.labelled, prepared.features, replace(SMALL_FOREST, max_bins=6)
        )


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(tree_model, "NODES_PER_GROUP", 20)


def test_large_model_scores_input_in_one_scan(spark, odd_dir, small_groups):
    model = load_saved_trees(spark, odd_dir, "forest")
    table = NodeTable.saved(odd_dir, "forest")
    claims_df = read_complete_scoring(spark, odd_dir)
    scored_df = model.score(claims_df).select("id", "prediction")
    assert len(model.groups) > 1 and scored_df.inputFiles() == claims_df.inputFiles()
    expected = [
        (r["id"], table.predict(r))
        for r in by_hand.complete_rows(odd_dir, "claims_test")
    ]
    assert_same_rows(scored_df.collect(), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (explanation.saved_tree_importances, explanation_sql.SPLIT_GAINS),
        (explanation.partial_dependence, explanation_sql.PARTIAL_DEPENDENCE),
        (explanation.prediction_reasons, explanation_sql.TOP_FEATURE_CONTRIBUTIONS),
    ],
    ids=["gains", "dependence", "reasons"],
)
def test_explanations_aggregate_across_tree_groups(
    spark, odd_dir, small_groups, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_rejects_invalid_models_and_inputs(spark, odd_dir):
    model = load_saved_trees(spark, odd_dir, "forest")
    claims_df = read_complete_scoring(spark, odd_dir)
    with pytest.raises(SchemaError, match="cat71"):
        model.score(claims_df.drop("cat71"))
    with pytest.raises(SchemaError, match="cont1 must be numeric"):
        model.score(claims_df.withColumn("cont1", lit("NA")))
    with pytest.raises(ModelError, match="children"):
        TreeModel(model.table.filter("node_no != 3")).score(claims_df)
    with pytest.raises(ModelError, match="no nodes"):
        load_saved_trees(spark, odd_dir, "jungle").score(claims_df)


def test_permutation_loss_averages_over_all_replacement_values(
    spark, odd_dir, small_groups
):
    claims = by_hand.complete_rows(odd_dir, "claims_train")
    table = NodeTable.saved(odd_dir, "boosted")

    def mse(overrides: dict) -> float:
        return np.mean(
            [(table.predict(row | overrides) - row["loss"]) ** 2 for row in claims]
        )

    result_df = explanation.permutation_importances(spark, odd_dir)
    actual = {row.feature: row for row in result_df.collect()}
    assert len(actual) == 130
    assert actual["cat2"].mse_increase == 0
    for feature in ("cont1", "cont2", "cat71", "cat90"):
        values, counts = np.unique([row[feature] for row in claims], return_counts=True)
        permuted_mse = np.average(
            [mse({feature: value}) for value in values], weights=counts
        )
        assert actual[feature].base_mse == pytest.approx(mse({}))
        assert actual[feature].mse_increase == pytest.approx(
            permuted_mse - mse({}), abs=1e-4
        )


def grow_reference_tree(
    claims: list[dict], columns: list[str], min_side: int, node_no: int = 1
) -> list:
    losses = by_hand.losses(claims)
    _, feature, left_values = by_hand.find_best_split(
        claims, losses, columns if node_no < 32 else [], min_side
    )
    threshold = left_values[-1] if feature and feature.startswith("cont") else None
    nodes = [(node_no, feature, threshold, len(claims), losses.mean())]
    for side in (0, 1) if feature else ():
        child_rows = [
            row for row in claims if (row[feature] not in left_values) == side
        ]
        nodes += grow_reference_tree(child_rows, columns, min_side, 2 * node_no + side)
    return nodes


def test_exact_tree_with_coarse_bins_and_high_cardinality_column(
    labelled, rows, monkeypatch
):
    monkeypatch.setattr(exact_tree, "N_BINS", 8)
    prepared_claims = prepare_claims(labelled, excluded=())
    assert not prepared_claims.features.vocabulary.sizes["cat116"].fits_in_plan
    tree_df = exact_tree.grow_exact_tree(
        prepared_claims.labelled, prepared_claims.features, min_side=5
    )
    assert_same_rows(
        tree_df.collect(),
        grow_reference_tree(rows, list(prepared_claims.features.columns), 5),
    )


def test_exact_tree_limits_values_sorted_for_large_node(spark, monkeypatch):
    monkeypatch.setattr(exact_tree, "N_BINS", 32)
    claims_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id",
        "rand(1) AS cont1",
        "rand(20) AS cont2",
        "randn(300) + int(cont1 > 0.5) AS loss",
    )
    original_best_cuts = exact_tree.best_cuts
    row_counts = []

    def spy_best_cuts(stats_df, *args):
        row_counts.append(stats_df.count())
        return original_best_cuts(stats_df, *args)

    monkeypatch.setattr(exact_tree, "best_cuts", spy_best_cuts)
    prepared_claims = prepare_claims(claims_df)
    root = exact_tree.grow_exact_tree(
        prepared_claims.labelled, prepared_claims.features, max_depth=1
    ).first()
    assert (root.feature, root.threshold) == ("cont1", pytest.approx(0.5, abs=0.01))
    assert row_counts[0] < 20_000


def test_exact_tree_does_not_split_constant_labels(prepared, rows):
    constant_label_df = prepared.labelled.withColumn("label", lit(0.1))
    tree_df = exact_tree.grow_exact_tree(constant_label_df, prepared.features)
    assert_same_rows(tree_df.collect(), [(1, None, None, len(rows), 0.1)])
