"""Export a table of trained tree nodes in MLlib's persistence format for tree ensembles."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from claimcast.functions.sqltext import sql_array
from claimcast.operators.features import FeatureSet
from claimcast.sources.tables import create_small_dataframe
from claimcast.sources.workspace import scratch_folder


def _link_nodes(tree: pa.Table) -> pa.Table:
    """Assign zero-based node and right-child IDs. Sorted sibling pairs follow parent order."""
    tree = tree.sort_by("node_no")
    right_ids = 2 * np.cumsum(tree["slot"].to_numpy() >= 0, dtype=np.int32)
    indexed = tree.append_column("id", pa.array(np.arange(len(tree), dtype=np.int32)))
    return indexed.append_column("right_id", pa.array(right_ids))


def to_mllib_nodes(nodes: DataFrame, features: FeatureSet) -> DataFrame:
    """Convert nodes to the schema of a saved ensemble's ``data`` directory."""
    category_counts = sql_array(
        (str(slot.n_levels or -1) for slot in features.slots), "INT"
    )
    # The maximum depth bounds the size of each tree, regardless of the number of claims.
    linked = nodes.groupBy("treeID").applyInArrow(
        _link_nodes, f"{nodes.schema.toDDL()}, id int, right_id int"
    )
    return linked.selectExpr(
        "treeID",
        f"""struct(
            id,
            node_value AS prediction,
            greatest(squares / n_rows - node_value * node_value, 0D) AS impurity,
            array(double(n_rows), node_value * n_rows, squares) AS impurityStats,
            n_rows AS rawCount,
            IF(slot < 0, -1D, gain / n_rows) AS gain,
            IF(slot < 0, -1, right_id - 1) AS leftChild,
            IF(slot < 0, -1, right_id) AS rightChild,
            struct(
                slot AS featureIndex,
                bounds AS leftCategoriesOrThreshold,
                coalesce(get({category_counts}, slot), -1) AS numCategories
            ) AS split
        ) AS nodeData""",
    )


def to_mllib_model(
    nodes: DataFrame,
    features: FeatureSet,
    estimator: RandomForestRegressor | GBTRegressor,
    weights: Sequence[float],
) -> RandomForestRegressionModel | GBTRegressionModel:
    """Build an MLlib model from the nodes and the estimator's parameters."""
    spark = nodes.sparkSession
    is_forest = isinstance(estimator, RandomForestRegressor)
    model_cls = RandomForestRegressionModel if is_forest else GBTRegressionModel
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(class_name: str, uid: str, param_map: dict, **extra: int) -> str:
        common = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        header = {"class": f"org.apache.spark.ml.regression.{class_name}", **common}
        return json.dumps(
            header | {"paramMap": param_map, "defaultParamMap": {}} | extra
        )

    tree_params = {name: params[name] for name in ("maxDepth", "maxBins", "seed")}
    trees = [
        (
            i,
            build_metadata(
                "DecisionTreeRegressionModel", f"{estimator.uid}_{i}", tree_params
            ),
            weight,
        )
        for i, weight in enumerate([1.0] * len(weights) if is_forest else weights)
    ]
    sizes = {"numFeatures": len(features.columns), "numTrees": len(weights)}
    metadata = build_metadata(model_cls.__name__, estimator.uid, params, **sizes)
    path = f"{scratch_folder(spark)}/model"
    create_small_dataframe(spark, [(metadata,)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    trees_df = create_small_dataframe(
        spark, trees, "treeID int, metadata string, weights double"
    )
    trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    to_mllib_nodes(nodes, features).write.parquet(f"{path}/data")
    return model_cls.load(path)
