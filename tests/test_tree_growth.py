"""Test tree training for tables too large for MLlib, against MLlib and the training data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.sql.functions import array_repeat, explode, expr, lit, spark_partition_id

from claimcast.operators import tree_fitting, tree_growth, tuning
from claimcast.operators.features import prepare_claims
from claimcast.operators.tree_fitting import Boosting, Forest, fit_trees
from tests import by_hand, made_up
from tests.comparing import assert_same_rows

SHALLOW_BOOSTING = Boosting(num_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(made_up.make_narrow_claims(600))


@pytest.fixture
def treat_as_large(monkeypatch):
    """Return a callable that forces small tables into multiple blocks and disables MLlib fits."""

    def force_large_table_path() -> None:
        monkeypatch.setattr(tree_fitting, "MAX_MLLIB_FOREST_ROWS", 0)
        monkeypatch.setattr(tree_fitting, "MAX_MLLIB_BOOSTING_ROWS", 0)
        monkeypatch.setattr(tree_growth, "MIN_ROWS_PER_BLOCK", 300)
        monkeypatch.delattr(Estimator, "fit")

    return force_large_table_path


def test_boosted_nodes_and_importances_match_mllib(labelled, treat_as_large):
    prepared = prepare_claims(labelled)
    expected = fit_trees(prepared.labelled, prepared.features, SHALLOW_BOOSTING)
    treat_as_large()
    actual = fit_trees(prepared.labelled, prepared.features, SHALLOW_BOOSTING)
    assert_same_rows(
        actual.to_model().table.collect(), expected.to_model().table.collect()
    )
    assert actual.importances() == pytest.approx(expected.importances())


def test_local_and_distributed_splits_produce_same_forest(
    labelled, treat_as_large, monkeypatch
):
    treat_as_large()
    hot_key_df = labelled.filter("id = 5").withColumn(
        "copy", explode(array_repeat(lit(0), 250))
    )
    prepared = prepare_claims(labelled.unionByName(hot_key_df.drop("copy")))
    forest = Forest(2, 6)
    local_nodes_df = fit_trees(prepared.labelled, prepared.features, forest).nodes
    monkeypatch.setattr(tree_growth, "MAX_ROWS_PER_BRANCH", 2)
    monkeypatch.setattr(tree_growth, "_MAX_UNSHUFFLED_BYTES", 0)
    distributed_nodes_df = fit_trees(
        prepared.labelled.repartition(3), prepared.features, forest
    ).nodes
    assert_same_rows(local_nodes_df.collect(), distributed_nodes_df.collect())
    root_sizes = [
        root.n_rows for root in distributed_nodes_df.filter("node_no = 1").collect()
    ]
    assert root_sizes == pytest.approx([prepared.labelled.count()] * 2, rel=0.15)


def test_forest_leaves_and_importances_reflect_training_data(labelled, treat_as_large):
    treat_as_large()
    prepared = prepare_claims(labelled)
    fit = fit_trees(prepared.labelled, prepared.features, Forest(num_trees=3))
    table = by_hand.NodeTable(fit.to_model().table.toArrow().to_pylist())
    losses = defaultdict(list)
    for row in prepared.labelled.toArrow().to_pylist():
        for tree_no in (1, 2, 3):
            for node in table.path(row, tree_no):
                losses[tree_no, node["node_no"]].append(row["label"])
    assert set(losses) == set(table.nodes)
    for key, node_losses in losses.items():
        assert (
            min(node_losses) - 1e-6
            <= table.nodes[key]["node_value"]
            <= max(node_losses) + 1e-6
        )
    importances = fit.importances()
    assert max(importances, key=importances.get) == "cont1" and importances["cat5"] == 0
    assert list(importances.values()) == pytest.approx(
        fit.model.featureImportances.toArray()
    )


def test_forest_search_resumes_and_matches_standalone_fit_rmse(
    labelled, treat_as_large, monkeypatch, tmp_path
):
    treat_as_large()
    prepared = prepare_claims(labelled)
    forest = Forest(2, 5)
    folds_df = prepared.labelled.withColumn("fold", expr("int(id % 2)"))
    search = tuning.TreeSearch(folds_df, prepared.features, str(tmp_path))
    original_predict = tree_growth.BinnedClaims.forest_predictions
    attempted_folds = []

    def fail_on_second_call(claims, fold, *args):
        attempted_folds.append(fold)
        if len(attempted_folds) == 2:
            raise InterruptedError
        return original_predict(claims, fold, *args)

    monkeypatch.setattr(
        tree_growth.BinnedClaims, "forest_predictions", fail_on_second_call
    )
    with pytest.raises(InterruptedError):
        search.score([forest])
    scores = search.score([forest])
    assert attempted_folds == [0, 1, 1]
    model = tree_fitting.fit_rows(
        search.rows.filter("fold = 0"), search.features, forest
    ).to_model()
    errors = [
        row.prediction - row.label
        for row in model.score(folds_df.filter("fold = 1")).collect()
    ]
    assert scores.rmse[forest][1] == pytest.approx(by_hand.rmse(errors))


def test_each_forest_task_processes_one_leaf_bucket(labelled, treat_as_large):
    treat_as_large()
    prepared = prepare_claims(labelled)
    train_df = prepared.features.assemble(prepared.labelled).select(
        "id", "features", "label"
    )
    with tree_growth.BinnedClaims(train_df, prepared.features, 30) as claims:
        partial_trees, limit = claims._forest_tops(0, 6, 5, 1)
        subtrees_df = claims._branches(partial_trees, limit, predict=False)
        tasks = subtrees_df.select(spark_partition_id(), "treeID").distinct().collect()
    buckets = tree_growth._assign_leaf_buckets(
        [nodes for _, nodes in partial_trees], limit
    )
    assert set(tasks) == {
        (bucket, tree) for tree in range(6) for bucket in buckets[tree] if bucket >= 0
    }
    assert {tree for _, tree in tasks} == set(range(6))
    assert sorted(task for task, _ in tasks) == list(range(len(tasks)))


def test_multiple_blocks_per_partition_produce_same_trees(
    labelled, treat_as_large, monkeypatch, settings
):
    treat_as_large()
    prepared = prepare_claims(labelled)
    spark = labelled.sparkSession
    train_df = prepared.features.assemble(prepared.labelled).select(
        "id", "features", "label"
    )
    with tree_growth.BinnedClaims(train_df, prepared.features, 29) as claims:
        expected = claims.boosted_nodes([1.0, 0.1], 2).collect()
    max_block_rows = train_df.count() // (3 * spark.sparkContext.defaultParallelism) + 1
    monkeypatch.setattr(tree_growth, "MIN_ROWS_PER_BLOCK", 1)
    monkeypatch.setattr(tree_growth, "MAX_ROWS_PER_BLOCK", max_block_rows)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": max_block_rows})
    with tree_growth.BinnedClaims(train_df, prepared.features, 29) as claims:
        sizes = claims._blocks.map(lambda block: len(block["label"])).collect()
        assert (
            max(sizes) <= max_block_rows
            and len(sizes) > 2 * claims._blocks.getNumPartitions()
        )
        assert_same_rows(claims.boosted_nodes([1.0, 0.1], 2).collect(), expected)


def test_boosted_folds_are_predicted_without_a_shuffle(labelled):
    prepared = prepare_claims(labelled)
    folds_df = prepared.labelled.withColumn("fold", expr("int(id % 2)"))
    staged_df = tuning.stage_keyed_rows(folds_df, prepared.features)
    with tree_growth.BinnedClaims(staged_df, prepared.features, 29, [0, 1]) as claims:
        held_out_df = claims.boosted_predictions([[1.0], [1.0, 0.1]], 2)[1]
    assert "Exchange" not in held_out_df._jdf.queryExecution().executedPlan().toString()
    actual = held_out_df.collect()
    assert len(actual) == staged_df.filter("fold = 1").count()
    assert len({row.predictions[0] for row in actual}) == 4


@pytest.mark.parametrize("depth, scans_again", [(0, True), (20, False)])
def test_fold_is_rescanned_only_if_large_node_remains_leaf(
    labelled, treat_as_large, depth, scans_again
):
    treat_as_large()
    prepared = prepare_claims(labelled)
    folds_df = prepared.labelled.withColumn("fold", expr("int(id % 10 = 0)"))
    staged_df = tuning.stage_keyed_rows(folds_df, prepared.features)
    with tree_growth.BinnedClaims(staged_df, prepared.features, 30, [1]) as claims:
        held_out_df = claims.forest_predictions(1, [[0.5, 0.5]], depth, 1)
        plan = held_out_df._jdf.queryExecution().executedPlan().toString()
        actual = held_out_df.collect()
    assert ("MapInArrow" in plan) == scans_again
    assert len(actual) == staged_df.filter("fold = 1").count()
    fit = tree_fitting.fit_rows(
        staged_df.filter("fold = 0"), prepared.features, Forest(2, depth, seed=1)
    )
    expected = (
        fit.to_model()
        .score(folds_df.filter("fold = 1"))
        .select("id", "prediction")
        .collect()
    )
    assert_same_rows([(row.id, row.predictions[0]) for row in actual], expected)


def test_a_boosting_round_takes_one_pass_per_depth(
    labelled, treat_as_large, monkeypatch
):
    treat_as_large()
    prepared = prepare_claims(labelled)
    passes = []
    original_reduce = RDD.reduceByKeyLocally

    def spy_reduce(rdd, func):
        passes.append(rdd)
        return original_reduce(rdd, func)

    monkeypatch.setattr(RDD, "reduceByKeyLocally", spy_reduce)
    nodes_df = fit_trees(prepared.labelled, prepared.features, Boosting(4, 2)).nodes
    assert nodes_df.count() == 4 * 7
    assert len(passes) == 1 + 4 * 2
