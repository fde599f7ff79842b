"""Train a shallow regression tree with exact split finding, so results are deterministic.

MLlib evaluates only a few sampled thresholds. Evaluating all of them would require sorting every
numeric feature in every node, so each depth uses two passes. The first builds coarse histograms to
bound the gain of any split within a bin. The second sorts only the value ranges that could still
contain the best split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from claimcast.functions.arrays import to_matrix
from claimcast.functions.sqltext import literal, quoted
from claimcast.operators.exact_splits import best_cuts
from claimcast.operators.features import FeatureSet
from claimcast.operators.joins import lookup_join
from claimcast.operators.sums import sum_into_array
from claimcast.schema import is_categorical
from claimcast.sources.tables import create_small_dataframe
from claimcast.sources.workspace import stage

N_BINS = 256

# Gains within this relative tolerance are ties; they differ only due to summation order.
_TIE_TOLERANCE = 1e-10

# A (lower, upper] range of column values that needs exact split evaluation.
ValueRange = tuple[float, float]
_FULL_RANGE: ValueRange = (-math.inf, math.inf)


@dataclass
class _Node:
    n_rows: int
    total: float
    feature: str | None = None
    threshold: float | None = None

    @property
    def mean(self) -> float:
        return self.total / self.n_rows


def _gain_bounds(histogram: np.ndarray, min_side: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the split gain at each bin's upper edge and an upper bound on any gain within the bin.

    Each bin stores its row count, the sum of deviations from the node mean, the sum of positive
    deviations and the sum of squared deviations. The gain of a split is ``D^2 * n / (L * R)``,
    where ``D`` is the sum of deviations on either side. ``D^2`` is at most that side's row count
    times its sum of squares, which prunes the outermost bins, where ``L`` or ``R`` is tiny.
    """
    counts, deviations, pos_sum, squares = histogram
    n_rows = counts.sum()
    left_rows = counts.cumsum()
    left_sum = deviations.cumsum()
    min_left, max_left = np.clip(
        [left_rows - counts + 1, left_rows], min_side, n_rows - min_side
    )
    edge_gains = np.where(
        max_left == left_rows,
        left_sum**2 * n_rows / (max_left * (n_rows - max_left)),
        0.0,
    )
    max_abs_sum = np.maximum(
        np.abs(left_sum - deviations + pos_sum), np.abs(left_sum - pos_sum)
    )
    min_size_product = np.minimum(
        min_left * (n_rows - min_left), max_left * (n_rows - max_left)
    )
    is_valid = (
        (counts > 0)
        & (left_rows >= min_side)
        & (left_rows - counts < n_rows - min_side)
    )
    left_squares = squares.cumsum()
    right_squares = squares[::-1].cumsum()[::-1]
    squares_bound = np.minimum(
        left_squares / (n_rows - max_left), right_squares / min_left
    )
    return edge_gains, np.where(
        is_valid,
        np.minimum(max_abs_sum**2 / min_size_product, squares_bound) * n_rows,
        0.0,
    )


class _SplitCandidateSelector:
    """First-pass histogram pruning. Columns with too many levels to bin are always candidates."""

    def __init__(
        self, rows: DataFrame, features: FeatureSet, binned: FeatureSet, min_side: int
    ):
        numeric_cols = [slot.column for slot in binned.slots if not slot.is_categorical]
        probabilities = [i / N_BINS for i in range(1, N_BINS)]
        quantiles = rows.approxQuantile(
            list(map(quoted, numeric_cols)), probabilities, 0.25 / N_BINS
        )
        self._edges = {
            name: np.unique(edges) for name, edges in zip(numeric_cols, quantiles)
        }
        self._columns = binned.columns
        self._unbinned = [
            name for name in features.columns if name not in binned.columns
        ]
        self._starts = np.cumsum(
            [0, *(slot.n_levels or N_BINS for slot in binned.slots)]
        )
        self._min_side = min_side

    def _histograms(self, rows: DataFrame, nodes: Mapping[int, _Node]) -> np.ndarray:
        node_ids = np.array(list(nodes))
        means = np.array([node.mean for node in nodes.values()])
        edges_by_slot = {
            self._columns.index(name): edges for name, edges in self._edges.items()
        }
        offsets = self._starts

        def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
            bins = to_matrix(batch["features"]).copy()
            for slot, edges in edges_by_slot.items():
                bins[:, slot] = np.searchsorted(edges, bins[:, slot])
            node_idx = np.searchsorted(node_ids, batch["node_no"].to_numpy())
            flat_idx = (
                bins.astype(np.intp) + offsets[:-1] + node_idx[:, None] * offsets[-1]
            ).ravel()
            deviations = (batch["label"].to_numpy() - means[node_idx]).repeat(
                bins.shape[1]
            )
            stat_weights = (None, deviations, np.maximum(deviations, 0), deviations**2)
            for stat, weights in zip(totals, stat_weights):
                stat += np.bincount(flat_idx, weights, stat.size).reshape(stat.shape)

        shape = (4, len(nodes), offsets[-1])
        return sum_into_array(
            rows.select("node_no", "features", "label"), shape, accumulate
        )

    def _stretches(self, histograms: np.ndarray) -> dict[str, list[ValueRange]]:
        best_gain, bounds = 0.0, {}
        for name, histogram in zip(
            self._columns, np.split(histograms, self._starts[1:-1], axis=1)
        ):
            if name in self._edges:
                edge_gains, bounds[name] = _gain_bounds(histogram, self._min_side)
            else:
                mean_order = np.argsort(histogram[1] / np.maximum(histogram[0], 1))
                edge_gains, _ = _gain_bounds(histogram[:, mean_order], self._min_side)
                bounds[name], _ = _gain_bounds(histogram[:, mean_order], 1)
                # Levels with equal means are later sorted by name, so a split here may not exist.
                means = (histogram[1] / np.maximum(histogram[0], 1))[mean_order]
                edge_gains = edge_gains[:-1][~np.isclose(means[:-1], means[1:])]
            best_gain = edge_gains.max(initial=best_gain)
        ranges = dict.fromkeys(self._unbinned, [_FULL_RANGE])
        for name, bound in bounds.items():
            candidate_bins = np.flatnonzero(bound > best_gain * (1 - 1e-6))
            if len(candidate_bins) and name in self._edges:
                edges = np.concatenate([[-np.inf], self._edges[name], [np.inf]])
                runs = np.split(
                    candidate_bins, np.flatnonzero(np.diff(candidate_bins) > 1) + 1
                )
                ranges[name] = [(edges[run[0]], edges[run[-1] + 1]) for run in runs]
            elif len(candidate_bins):
                ranges[name] = [_FULL_RANGE]
        return ranges

    def shortlist(
        self, rows: DataFrame, nodes: Mapping[int, _Node]
    ) -> dict[int, dict[str, list[ValueRange]]]:
        """Return the ranges that may contain each node's best split, omitting nodes with none."""
        histograms = self._histograms(rows, nodes)
        candidates = {
            node_id: self._stretches(histograms[:, i])
            for i, node_id in enumerate(nodes)
        }
        return {node_id: ranges for node_id, ranges in candidates.items() if ranges}


def _case_by_node_sql(choices: Mapping[int, str]) -> str:
    branches = " ".join(
        f"WHEN {node_id} THEN {sql}" for node_id, sql in choices.items()
    )
    return f"CASE node_no {branches} END"


def _cell_sql(name: str, ranges: Sequence[ValueRange]) -> str:
    """Build SQL that maps a value to its cell. Each gap around the ranges collapses to one cell."""
    value = quoted(name)
    if is_categorical(name):
        fields = ("0D", value, "0D")
    else:
        branches = " ".join(
            f"WHEN {value} <= {low} THEN {low} WHEN {value} <= {high} THEN {value}"
            for low, high in (map(literal, value_range) for value_range in ranges)
        )
        fields = (f"CASE {branches} ELSE {literal(math.inf)} END", "''", value)
    template = "struct({} AS feature, {} AS position, {} AS level_code, {} AS value)"
    return template.format(literal(name), *fields)


def _aggregate_exact_cells(
    rows: DataFrame, candidates: Mapping[int, Mapping[str, Sequence[ValueRange]]]
) -> DataFrame:
    cell_exprs = {
        node_id: f"array({', '.join(_cell_sql(*item) for item in ranges.items())})"
        for node_id, ranges in candidates.items()
    }
    categorical_cols = {
        name for names in candidates.values() for name in filter(is_categorical, names)
    }
    level_mean = when(col("feature").isin(categorical_cols), col("total") / col("n"))
    return (
        rows.selectExpr("node_no", "label", f"inline({_case_by_node_sql(cell_exprs)})")
        .groupBy("node_no", "feature", "position", "level_code")
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("total"),
            F.max("value").alias("value"),
        )
        .withColumn("position", level_mean.otherwise(col("position")))
    )


def _select_best_split(
    splits: Sequence[Row], node: _Node, columns: Sequence[str]
) -> Row | None:
    """Return a node's best split, breaking ties by column order, or None if there is no gain."""
    best_gain = max((split.gain for split in splits), default=0.0)
    if best_gain <= node.n_rows * (node.mean * 1e-12) ** 2:
        return None
    tied_splits = (
        split for split in splits if split.gain >= best_gain * (1 - _TIE_TOLERANCE)
    )
    return min(tied_splits, key=lambda split: columns.index(split.feature))


def _route_to_children(
    rows: DataFrame, cells: DataFrame, splits: Mapping[int, Row], features: FeatureSet
) -> DataFrame:
    """Assign rows of split nodes to their child nodes; all other rows get a null ``node_no``."""
    categorical_splits = {
        node_id: split
        for node_id, split in splits.items()
        if is_categorical(split.feature)
    }
    left_conditions = {
        node_id: f"{quoted(split.feature)} <= {literal(split.value)}"
        for node_id, split in splits.items()
    }
    left_conditions |= dict.fromkeys(categorical_splits, "is_left")
    if categorical_splits:
        left_level_filters = {
            node_id: f"feature = {literal(split.feature)} AND (position, level_code)"
            f" <= ({literal(split.position)}, {literal(split.level_code)})"
            for node_id, split in categorical_splits.items()
        }
        left_levels = cells.filter(_case_by_node_sql(left_level_filters)).selectExpr(
            "node_no", "level_code", "true AS is_left"
        )
        level_sql = _case_by_node_sql(
            {
                node_id: quoted(split.feature)
                for node_id, split in categorical_splits.items()
            }
        )
        n_bytes = sum(
            features.vocabulary.sizes[split.feature].n_bytes
            for split in categorical_splits.values()
        )
        rows = rows.withColumn("level_code", expr(level_sql))
        rows = lookup_join(rows, left_levels, ["node_no", "level_code"], n_bytes)
    child_exprs = {
        node_id: f"{2 * node_id}L + IF({condition}, 0, 1)"
        for node_id, condition in left_conditions.items()
    }
    return rows.withColumn("node_no", expr(_case_by_node_sql(child_exprs))).drop(
        "level_code", "is_left"
    )


def grow_exact_tree(
    labelled: DataFrame, features: FeatureSet, max_depth: int = 5, min_side: int = 20
) -> DataFrame:
    """Grow a greedy tree with at least ``min_side`` rows per child and return its nodes.

    Node ``n`` has children ``2n`` and ``2n + 1``. Ties are broken by the earlier column, then by
    the smaller left child. ``threshold`` is the largest value routed to the left child.
    """
    sizes = features.vocabulary.sizes
    binned = features.without([name for name in sizes if not sizes[name].fits_in_plan])
    claims = labelled.selectExpr(*map(quoted, features.columns), "label")
    rows = stage(binned.assemble(claims)).withColumn("node_no", lit(1).cast("bigint"))
    root = _Node(*rows.agg(count("*"), F.sum("label")).first())
    nodes = {1: root} if root.n_rows else {}
    selector = _SplitCandidateSelector(rows, features, binned, min_side)
    for depth in range(max_depth):
        frontier = {
            node_id: nodes[node_id]
            for node_id in sorted(nodes)
            if node_id >= 2 ** depth and nodes[node_id].n_rows >= 2 * min_side
        }
        frontier_rows = rows.filter(col("node_no").isin(list(frontier)))
        candidates = selector.shortlist(frontier_rows, frontier) if frontier else {}
        if not candidates:
            break
        cells = stage(_aggregate_exact_cells(frontier_rows, candidates))
        feature_splits = best_cuts(
            cells, ["node_no", "feature"], min_side, cells.count()
        )
        improving_splits = feature_splits.filter("gain > 0").collect()
        splits = {}
        for node_id, node in frontier.items():
            split = _select_best_split(
                [row for row in improving_splits if row.node_no == node_id],
                node,
                features.columns,
            )
            if split is None:
                continue
            splits[node_id] = split
            node.feature = split.feature
            node.threshold = None if is_categorical(split.feature) else split.value
            left = nodes[2 * node_id] = _Node(split.n_through, split.total_through)
            nodes[2 * node_id + 1] = _Node(
                split.n_total - left.n_rows, split.total_total - left.total
            )
        if not splits:
            break
        rows = _route_to_children(rows, cells, splits, features)
    return create_small_dataframe(
        labelled.sparkSession,
        [
            (node_id, n.feature, n.threshold, n.n_rows, n.mean)
            for node_id, n in sorted(nodes.items())
        ],
        "node_no bigint, feature string, threshold double, n_rows bigint, mean_loss double",
    )
