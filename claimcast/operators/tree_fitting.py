"""Fit random forests and gradient-boosted trees, and export them as node tables.

Small datasets are fitted with MLlib. Larger ones use the equivalent algorithm in ``tree_growth``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimcast.errors import NoTrainingRowsError
from claimcast.functions.splits import SEED
from claimcast.functions.sqltext import sql_array, literal, sum_of, string_array
from claimcast.operators.features import FeatureSet
from claimcast.operators.frames import cached, run_in_parallel
from claimcast.operators.packed_features import (
    PACKED_COLUMN,
    FeatureReader,
    pack_features,
)
from claimcast.operators.stock_trees import to_mllib_model
from claimcast.operators.tree_bins import N_CODES
from claimcast.operators.tree_growth import BinnedClaims
from claimcast.operators.tree_model import TreeModel, Trees
from claimcast.sources.workspace import scratch_folder, stage

# Row limits for MLlib, whose passes have less startup overhead but cost more per row and per node.
MAX_MLLIB_FOREST_ROWS = 10_000
MAX_MLLIB_BOOSTING_ROWS = 100_000

# Each training task sends a histogram for every active node, regardless of its row count. Tasks
# below the minimum would only add network traffic; tasks above the maximum would not fit in memory.
MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 250_000

_CACHED_ROWS_PER_CORE = 1_000_000

# Target task count for a standalone fit, provided it has enough rows.
_TASKS_PER_SINGLE_FIT = 8

# Forests are trained in groups of this many trees. The size is fixed because it affects sampling.
TREES_PER_GROUP = 5

# Heap usage per node during MLlib training (including statistics and their copies) and after it.
_GROWING_NODE_BYTES = 3_000
_FINISHED_NODE_BYTES = 200

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forest:
    """Random forest settings: bootstrapping, variance splits, a third of the features per node."""

    num_trees: int = 15
    max_depth: int = 20
    max_bins: int = 30
    seed: int = SEED

    def estimator(self, repeats: int = 1) -> RandomForestRegressor:
        """Build the estimator, subsampling to offset ``repeats`` copies of each row."""
        return RandomForestRegressor(
            subsamplingRate=1 / repeats,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
            featureSubsetStrategy="onethird",
            # Without these two settings, every pass sends the entire forest so far to every task.
            cacheNodeIds=True,
            checkpointInterval=3,
        )

    @property
    def groups(self) -> list[Forest]:
        """The sub-forests, with seeds spaced apart because MLlib adds the partition index."""
        starts = range(0, self.num_trees, TREES_PER_GROUP)
        sizes = (min(TREES_PER_GROUP, self.num_trees - start) for start in starts)
        return [
            replace(self, num_trees=n, seed=self.seed + i * 2**32)
            for i, n in enumerate(sizes)
        ]

    @property
    def tree_weights(self) -> list[float]:
        return [1 / self.num_trees] * self.num_trees


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree settings: squared error loss, no subsampling."""

    num_trees: int = 10
    max_depth: int = 10
    max_bins: int = 29
    step_size: float = 0.1
    seed: int = SEED

    def estimator(self, repeats: int = 1) -> GBTRegressor:
        """Build the estimator. ``repeats`` is ignored, as it does not affect means or variances."""
        return GBTRegressor(
            maxIter=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=self.step_size,
            seed=self.seed,
            # Truncate the residuals' lineage, which would send all earlier trees to every task.
            checkpointInterval=1,
        )

    @property
    def groups(self) -> list[Boosting]:
        """A single group, because each tree depends on the previous ones."""
        return [self]

    @property
    def tree_weights(self) -> list[float]:
        return [1.0] + [self.step_size] * (self.num_trees - 1)


TreeSettings = Forest | Boosting


def should_use_mllib(settings: TreeSettings, n_rows: int) -> bool:
    """Return whether the data is small enough for MLlib or has too many bins for one-byte codes."""
    max_rows = (
        MAX_MLLIB_FOREST_ROWS
        if isinstance(settings, Forest)
        else MAX_MLLIB_BOOSTING_ROWS
    )
    return n_rows <= max_rows or settings.max_bins > N_CODES


def validate_cardinality(features: FeatureSet, settings: TreeSettings) -> None:
    """Raise ``ValueError`` if a categorical feature has more levels than ``max_bins``."""
    invalid_cols = set(features.columns) - set(
        features.with_at_most(settings.max_bins).columns
    )
    if invalid_cols:
        raise ValueError(
            f"{sorted(invalid_cols)} have more levels than the {settings.max_bins} bins"
        )


def max_concurrent_fits(
    spark: SparkSession, settings: TreeSettings, n_rows: int
) -> int:
    """Return how many fits can run concurrently, given driver heap and executor cache capacity.

    This affects only run time, never results. Logs a warning if the heap may be too small.
    """
    bytes_per_node = settings.groups[0].num_trees * _GROWING_NODE_BYTES
    bytes_per_node += settings.num_trees * _FINISHED_NODE_BYTES
    required_heap = bytes_per_node * min(2 ** (settings.max_depth + 1), max(n_rows, 1))
    max_heap = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if required_heap > max_heap:
        logger.warning(
            "%s on %d rows may need %.1f GB of heap, but spark.driver.memory gives %.1f GB",
            *(settings, n_rows, required_heap / 1e9, max_heap / 1e9),
        )
    max_cached_rows = spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    return max(min(max_heap // required_heap, max_cached_rows // max(n_rows, 1)), 1)


def to_mllib_vectors(rows: DataFrame) -> DataFrame:
    """Convert the ``features`` arrays of assembled claims to MLlib vectors."""
    return rows.withColumn("features", array_to_vector("features"))


def cached_vectors(
    rows: DataFrame, n_rows: int, least_tasks: int
) -> AbstractContextManager[DataFrame]:
    """Cache assembled claims as vectors, with deterministic partitioning and row order.

    MLlib samples bootstrap weights by partition and position. Hash partitioning and sorting make
    them reproducible across clusters, input orders, executor losses and restarts. Heavily
    duplicated rows are split into buckets to avoid partition skew.
    """
    n_tasks = min(least_tasks, n_rows // MIN_ROWS_PER_TASK)
    n_tasks = max(n_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)
    buckets = (
        rows.groupBy(*rows.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(1L, count, {MIN_ROWS_PER_TASK}L)) AS first_copy"
        )
    )
    key_cols = [*rows.columns, "first_copy"]
    partitioned = buckets.repartition(n_tasks, *key_cols).sortWithinPartitions(
        *key_cols
    )
    explode_sql = f"explode(sequence(first_copy, least(first_copy + {MIN_ROWS_PER_TASK - 1}, count)))"
    return cached(
        to_mllib_vectors(partitioned.selectExpr("*", explode_sql).select(*rows.columns))
    )


def _build_feature_metadata(features: FeatureSet) -> dict:
    """Build MLlib attribute metadata. Single-level categoricals are marked as numeric constants."""
    attributes = {"nominal": [], "numeric": []}
    for idx, slot in enumerate(features.slots):
        if slot.is_categorical and slot.n_levels > 1:
            attributes["nominal"].append({"idx": idx, "num_vals": slot.n_levels})
        else:
            attributes["numeric"].append({"idx": idx})
    non_empty = {kind: attrs for kind, attrs in attributes.items() if attrs}
    return {"ml_attr": {"attrs": non_empty, "num_attrs": len(features.columns)}}


def _assign_node_numbers(tree: pa.Table) -> pa.Table:
    """Number the nodes of a saved tree so that node ``n`` has children ``2n`` and ``2n + 1``."""
    tree = tree.sort_by("id")
    left = tree["leftChild"].to_numpy()
    right = tree["rightChild"].to_numpy()
    node_no = np.ones(len(tree), np.int64)
    parents = np.array([0])
    while len(parents := parents[left[parents] >= 0]):
        node_no[left[parents]] = 2 * node_no[parents]
        node_no[right[parents]] = 2 * node_no[parents] + 1
        parents = np.concatenate([left[parents], right[parents]])
    return tree.append_column("node_no", pa.array(node_no))


@dataclass(frozen=True)
class MllibTreeFit:
    """A fitted MLlib model, with the settings and features used to train it."""

    model: RandomForestRegressionModel | GBTRegressionModel
    settings: TreeSettings
    features: FeatureSet
    # Number of copies of each training row passed to MLlib.
    repeats: int = 1

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total variance reduction."""
        return dict(
            zip(self.features.columns, self.model.featureImportances.toArray().tolist())
        )

    def error_curves(self, datasets: Iterable[DataFrame]) -> list[list[float]]:
        """Return the MSE after each boosting iteration, per dataset. Datasets must be non-empty."""
        assembled = (FeatureReader(df, self.features).assembled(df) for df in datasets)
        return [
            self.model.evaluateEachIteration(to_mllib_vectors(df), "squared")
            for df in assembled
        ]

    def predict_as(self, vectors: DataFrame, variants: list[TreeSettings]) -> DataFrame:
        """Append a ``predictions`` array with one value per settings variant.

        Variants may use up to the fitted number of trees, since the first trees of a forest or
        boosted model form the corresponding smaller model.
        """
        if variants == [self.settings]:
            scored = self.model.transform(vectors)
            return scored.selectExpr(
                *vectors.columns, "array(prediction) AS predictions"
            )
        scored = vectors
        for tree_idx, tree in enumerate(self.model.trees):
            scored = tree.setPredictionCol(f"tree_{tree_idx}").transform(scored)
        sum_exprs = (
            sum_of(
                [f"{literal(weight)} * tree_{i}" for i, weight in enumerate(weights)]
            )
            for weights in (variant.tree_weights for variant in variants)
        )
        return scored.selectExpr(
            *vectors.columns, f"{sql_array(sum_exprs, 'DOUBLE')} AS predictions"
        )

    def to_model(self) -> TreeModel:
        """Export the node table, with ``n_rows`` per node and level names to score raw claims."""
        spark = self.features.vocabulary.table.sparkSession
        path = f"{scratch_folder(spark)}/model"
        self.model.save(path)
        count_divisor = self.repeats if isinstance(self.settings, Boosting) else 1
        saved_nodes = spark.read.parquet(f"{path}/data").selectExpr(
            "treeID",
            *(f"nodeData.{name}" for name in ("id", "leftChild", "rightChild")),
            "nodeData.prediction AS node_value",
            f"nodeData.rawCount div {count_divisor} AS n_rows",
            "nodeData.split.featureIndex AS slot",
            "nodeData.split.leftCategoriesOrThreshold AS bounds",
        )
        # The depth limit bounds the size of each tree, regardless of the number of claims.
        numbered_nodes = saved_nodes.groupBy("treeID").applyInArrow(
            _assign_node_numbers, f"{saved_nodes.schema.toDDL()}, node_no bigint"
        )
        return _decode_node_splits(numbered_nodes, self.features, self.settings)


@dataclass(frozen=True)
class StagedTreeFit:
    """A fit backed by a staged ``nodes`` table. Only ``model`` loads it into the driver heap."""

    nodes: DataFrame
    settings: TreeSettings
    features: FeatureSet

    def _stock_model(
        self, nodes: DataFrame
    ) -> RandomForestRegressionModel | GBTRegressionModel:
        settings = self.settings
        return to_mllib_model(
            nodes, self.features, settings.estimator(), settings.tree_weights
        )

    @cached_property
    def model(self) -> RandomForestRegressionModel | GBTRegressionModel:
        return self._stock_model(self.nodes)

    def outline(self) -> RandomForestRegressionModel | GBTRegressionModel:
        """Return an MLlib model with all parameters set but only the root node of each tree."""
        return self._stock_model(
            self.nodes.filter("node_no = 1").withColumn("slot", lit(-1))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total variance reduction."""
        gains = np.zeros((self.settings.num_trees, len(self.features.columns)))
        gain_totals = (
            self.nodes.filter("slot >= 0").groupBy("treeID", "slot").sum("gain")
        )
        for tree_id, slot, gain in gain_totals.collect():
            gains[tree_id, slot] = gain
        if isinstance(self.settings, Forest):
            gains = np.array(
                [tree_gains / (tree_gains.sum() or 1) for tree_gains in gains]
            )
        return dict(
            zip(
                self.features.columns, (gains.sum(axis=0) / (gains.sum() or 1)).tolist()
            )
        )

    def error_curves(self, datasets: Iterable[DataFrame]) -> list[list[float]]:
        """Return the MSE after each boosting iteration, per dataset. Datasets must be non-empty."""
        levels = self.features.vocabulary.level_lists(self.features.categoricals)
        groups = self.to_model().groups_for(list(self.features.columns), levels)
        return [
            _compute_error_curve(df, FeatureReader(df, self.features), groups)
            for df in datasets
        ]

    def to_model(self) -> TreeModel:
        """Export the node table, with ``n_rows`` per node and level names to score raw claims."""
        return _decode_node_splits(self.nodes, self.features, self.settings)


Fit = MllibTreeFit | StagedTreeFit


def _compute_error_curve(
    rows: DataFrame, reader: FeatureReader, groups: list[Trees]
) -> list[float]:
    """Compute the MSE after each tree in a single scan, from per-batch sums of squared errors."""

    def sum_squared_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = reader.matrix(batch[reader.column])
            leaf_values = np.hstack(
                [trees.value.take(trees.leaves(features)) for trees in groups]
            )
            errors = leaf_values.cumsum(axis=1) - batch["label"].to_numpy()[:, None]
            sse = (errors * errors).sum(axis=0)
            columns = [np.arange(len(sse)), np.full(len(sse), len(batch)), sse]
            yield pa.record_batch(columns, ["tree", "n_rows", "squares"])

    schema = "tree bigint, n_rows bigint, squares double"
    partial_sums = rows.select(reader.column, "label").mapInArrow(
        sum_squared_errors, schema
    )
    mse_by_tree = partial_sums.groupBy("tree").agg(F.sum("squares") / F.sum("n_rows"))
    return [mse for _, mse in sorted(mse_by_tree.collect())]


def _decode_node_splits(
    encoded_nodes: DataFrame, features: FeatureSet, settings: TreeSettings
) -> TreeModel:
    """Decode each node's ``slot`` and ``bounds`` into a feature name and threshold or levels."""
    levels = features.vocabulary.level_lists(features.categoricals)
    levels_by_slot = (string_array(levels.get(name, [])) for name in features.columns)
    weights_sql = sql_array(map(literal, settings.tree_weights), "DOUBLE")
    nodes_with_levels = encoded_nodes.selectExpr(
        "*",
        f"coalesce(get({sql_array(levels_by_slot, 'ARRAY<STRING>')}, slot), array()) AS levels",
    )
    nodes = nodes_with_levels.selectExpr(
        "treeID + 1 AS tree_no",
        "node_no",
        "IF(slot < 0, 'leaf', IF(size(levels) > 0, 'cat', 'cont')) AS kind",
        f"coalesce(get({string_array(features.columns)}, slot), '') AS feature",
        "IF(slot >= 0 AND size(levels) = 0, get(bounds, 0), 0D) AS threshold",
        "filter(levels, (level, idx) -> array_contains(bounds, double(idx))) AS left_levels",
        "node_value",
        f"{weights_sql}[treeID] AS tree_weight",
        "n_rows",
    )
    return TreeModel(nodes)


def _merge_forests(
    forests: list[RandomForestRegressionModel], estimator: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Merge forests into one model through the JVM constructor, which PySpark does not expose."""
    gateway = SparkSession.active().sparkContext._gateway
    regression_pkg = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(
        regression_pkg.DecisionTreeRegressionModel, estimator.getNumTrees()
    )
    for i, tree in enumerate(tree for forest in forests for tree in forest.trees):
        trees[i] = tree._java_obj
    merged = regression_pkg.RandomForestRegressionModel(
        estimator.uid, trees, forests[0].numFeatures
    )
    return RandomForestRegressionModel(merged).copy(estimator.extractParamMap())


def fit_vectors(
    vectors: DataFrame,
    n_rows: int,
    features: FeatureSet,
    settings: TreeSettings,
    at_once: int = 1,
) -> MllibTreeFit:
    """Fit an MLlib model on labelled vectors, training ``at_once`` tree groups concurrently."""
    if not n_rows:
        raise NoTrainingRowsError(
            "there are no complete labelled claims to fit trees on"
        )
    validate_cardinality(features, settings)
    # MLlib requires at least as many rows as a column has levels, even if most levels do not occur.
    repeats = math.ceil(max(slot.n_levels or 1 for slot in features.slots) / n_rows)
    repeated = vectors.selectExpr(
        "features", "label", f"explode(sequence(1, {repeats}))"
    )
    train_df = repeated.withMetadata("features", _build_feature_metadata(features))
    estimators = [group.estimator(repeats) for group in settings.groups]
    models = run_in_parallel(
        vectors.sparkSession, lambda est: est.fit(train_df), estimators, at_once
    )
    model = (
        models[0]
        if len(models) == 1
        else _merge_forests(models, settings.estimator(repeats))
    )
    return MllibTreeFit(model, settings, features, repeats)


def _fit_binned_trees(
    rows: DataFrame, features: FeatureSet, settings: TreeSettings
) -> StagedTreeFit:
    validate_cardinality(features, settings)
    with BinnedClaims(rows, features, settings.max_bins) as claims:
        if isinstance(settings, Forest):
            nodes = claims.forest_nodes(
                settings.num_trees, settings.max_depth, settings.seed
            )
        else:
            nodes = claims.boosted_nodes(settings.tree_weights, settings.max_depth)
    return StagedTreeFit(nodes, settings, features)


def fit_rows(rows: DataFrame, features: FeatureSet, settings: TreeSettings) -> Fit:
    """Fit one model on a stored table of ``id``, assembled or packed features, and ``label``."""
    n_rows = rows.count()
    if not should_use_mllib(settings, n_rows):
        return _fit_binned_trees(rows, features, settings)
    parallelism = min(
        len(settings.groups), max_concurrent_fits(rows.sparkSession, settings, n_rows)
    )
    min_tasks = math.ceil(_TASKS_PER_SINGLE_FIT / len(settings.groups))
    assembled = FeatureReader(rows, features).assembled(rows)
    with cached_vectors(assembled, n_rows, min_tasks) as vectors:
        return fit_vectors(vectors, n_rows, features, settings, parallelism)


def fit_trees(claims: DataFrame, features: FeatureSet, settings: TreeSettings) -> Fit:
    """Fit one model on complete labelled claims."""
    rows = stage(pack_features(claims, features).select("id", PACKED_COLUMN, "label"))
    return fit_rows(rows, features, settings)
