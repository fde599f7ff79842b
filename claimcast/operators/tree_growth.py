"""Train random forests and boosted trees at scale, as Spark jobs over blocks of binned rows.

Large nodes are split using histograms aggregated over all blocks, in one pass per depth for all
trees that can be trained together. Rows in a forest's smaller nodes are then shuffled by node, so
its many deep nodes need no further passes and are never loaded into the driver heap.

Targets are quantized to the finest power-of-two grid on which all their sums are exact, and all
sampling is hash-based. The trees are therefore independent of row order, partitioning and cluster.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from claimcast.functions.arrays import splitmix64_mix, to_list_array, to_matrix
from claimcast.functions.sqltext import sql_array, literal, sum_of
from claimcast.operators.features import FeatureSet
from claimcast.operators.packed_features import FeatureReader
from claimcast.operators.tree_bins import FeatureBins, compute_bin_thresholds
from claimcast.sources.workspace import stage

MIN_ROWS_PER_BLOCK = 10_000
MAX_ROWS_PER_BLOCK = 250_000

# Each task reads its blocks sequentially and sends the sum of their histograms.
MAX_BLOCKS_PER_TASK = 4

# The subtree of a node with at most this many rows is built in a single task.
MAX_ROWS_PER_BRANCH = 200_000

# As in MLlib, bin thresholds are quantiles of a sample of about this many rows.
THRESHOLD_SAMPLE_ROWS = 10_000

# Cost of aggregating one row over its node's candidate features, measured in full-histogram bins.
_BINS_PER_ROW = 8

_ROW_COPIES_PER_BUCKET = 1_000
_CELLS_PER_CHUNK = 2**18
_MAX_UNSHUFFLED_BYTES = 64 * 2**20
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])

NODES_SCHEMA = (
    "treeID int, node_no bigint, node_value double, n_rows bigint, squares double, gain double, "
    "slot int, bounds array<double>"
)
_LEAF_PREDICTIONS_SCHEMA = "treeID int, row_key bigint, node_value double"

Block = dict[str, np.ndarray]


@dataclass(frozen=True, eq=False)
class _TreeSpec:
    """Training configuration for one tree. Only forest trees have a ``salt`` for sampling."""

    bins: FeatureBins
    grid: float
    fit: int
    held_out: int | None
    thresholds: list[np.ndarray]
    number: int
    max_depth: int
    salt: np.uint64 | None = None

    def weights(self, block: Block) -> np.ndarray:
        """Return the sample weight of each row in a block. Held-out rows have weight zero."""
        weights = np.ones(len(block["label"]), np.uint8)
        if self.salt is not None:
            uniforms = (
                splitmix64_mix(block["row_key"].view(np.uint64) ^ self.salt) / 2.0**64
            )
            weights[:] = np.searchsorted(_POISSON_CDF, uniforms)
        if self.held_out is not None:
            weights *= block["fold"] != self.held_out
        return weights

    def targets(
        self, block: Block, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        targets = block["label"][rows]
        if "fitted" in block:
            targets = 2 * (targets - block["fitted"][self.fit][rows])
        return np.rint(targets / self.grid) * self.grid

    def walk(self, nodes: np.ndarray, block: Block) -> np.ndarray:
        return self.bins.walk(nodes, block["codes"], self.fit)

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        n_slots = len(self.bins.widths)
        if self.salt is None:
            return np.tile(np.arange(n_slots), (len(nodes), 1))
        return self.bins.candidates(nodes, math.ceil(n_slots / 3), self.salt)

    def may_split(self, nodes: np.ndarray, size_cutoff: int = 1) -> np.ndarray:
        return (nodes["node_no"] < 2**self.max_depth) & (nodes["n"] > size_cutoff)

    def table(self, nodes: np.ndarray) -> pa.Table:
        """Convert nodes to ``NODES_SCHEMA``; ``bounds`` holds the threshold or the left levels."""
        slot = nodes["slot"]
        goes_left = nodes["goes_left"]
        bin_values = np.tile(
            np.arange(goes_left.shape[1], dtype=float), (len(self.bins.widths), 1)
        )
        for numeric_slot, thresholds in zip(self.bins.measures, self.thresholds):
            bin_values[numeric_slot, : len(thresholds)] = thresholds
        is_last = np.arange(goes_left.shape[1]) == goes_left.sum(axis=1)[:, None] - 1
        node, bin_no = np.nonzero(
            np.where(self.bins.is_categorical[slot, None], goes_left, is_last)
        )
        offsets = np.searchsorted(node, np.arange(len(nodes) + 1)).astype(np.int32)
        return pa.table(
            {
                "treeID": np.full(len(nodes), self.number, np.int32),
                "node_no": nodes["node_no"].copy(),
                "node_value": nodes["total"] / np.maximum(nodes["n"], 1),
                "n_rows": nodes["n"].astype(np.int64),
                **{name: nodes[name].copy() for name in ("squares", "gain", "slot")},
                "bounds": pa.ListArray.from_arrays(
                    offsets, bin_values[slot[node], bin_no]
                ),
            }
        )

    def reached(
        self, keys: np.ndarray, nodes: np.ndarray, leaf_idx: np.ndarray
    ) -> pa.Table:
        leaf_values = (nodes["total"] / np.maximum(nodes["n"], 1))[leaf_idx]
        tree_ids = np.full(len(keys), self.number, np.int32)
        return pa.table(
            {"treeID": tree_ids, "row_key": keys, "node_value": leaf_values}
        )


def _unpack_bin_codes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
        .reshape(len(packed), -1)
        .T.copy()
    )


def _to_block(rows: pa.Table | pa.RecordBatch) -> Block:
    block = {name: rows[name].to_numpy() for name in ("row_key", "fold", "label")}
    return block | {"codes": _unpack_bin_codes(rows["codes"])}


def _pack_blocks(
    n_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps(_to_block(pa.Table.from_batches(buffer)))]}
        )

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield serialize_block(buffer)
            buffer = []
    if buffer:
        yield serialize_block(buffer)


def _histograms(growing: list, block: Block) -> Iterator[tuple[int, np.ndarray]]:
    for tree_idx, tree, nodes, node_idx in growing:
        positions = np.full(len(nodes), -1, np.int32)
        positions[node_idx] = np.arange(len(node_idx))
        node = positions.take(tree.walk(nodes, block))
        weights = tree.weights(block)
        rows = np.flatnonzero((node >= 0) & (weights > 0))
        contributions = _histogram_contributions(
            weights[rows], tree.targets(block, rows)
        )
        hist_args = rows, node[rows].view(np.uint32), len(node_idx), contributions
        yield tree_idx, tree.bins.histograms(block["codes"], *hist_args, tree.fit)


def _histogram_contributions(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Pack each row's weight (real) and weighted target (imaginary) into a complex number."""
    contributions = weights.astype(complex)
    contributions.imag = weights * targets
    return contributions


def _compute_leaf_sum_squares(
    tree: _TreeSpec, nodes: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's leaf index and each leaf's weighted sum of squared targets."""
    leaf_idx = tree.walk(nodes, block)
    return leaf_idx, np.bincount(
        leaf_idx, tree.weights(block) * tree.targets(block) ** 2, len(nodes)
    )


def _propagate_sum_squares(nodes: np.ndarray, leaf_sum_squares: np.ndarray) -> None:
    nodes["squares"] = leaf_sum_squares
    for _ in range(int(nodes["node_no"][-1]).bit_length()):
        nodes["squares"][nodes["slot"] >= 0] = (
            nodes["squares"][1::2] + nodes["squares"][2::2]
        )


def _apply_boosting_round(
    trees: list[_TreeSpec], grown: Broadcast, weight: float, block: Block
) -> Block:
    updates, sum_squares = [], []
    for tree, nodes in zip(trees, grown.value):
        leaf_idx, leaf_sum_squares = _compute_leaf_sum_squares(tree, nodes, block)
        updates.append((weight * nodes["total"] / nodes["n"])[leaf_idx])
        sum_squares.append(leaf_sum_squares)
    return block | {
        "fitted": block.get("fitted", 0.0) + np.array(updates),
        "squares": sum_squares,
    }


def _compute_round_stats(
    roots: list, block: Block
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """Yield, per fit, the last tree's leaf sums of squares and the next tree's root histogram."""
    yield from ((("squares", fit), sums) for fit, sums in enumerate(block["squares"]))
    yield from ((("root", fit), hist) for fit, hist in _histograms(roots, block))


def _chunk_nodes(costs: np.ndarray) -> list[slice]:
    """Group consecutive nodes into chunks whose cells fit in the CPU cache."""
    starts = np.flatnonzero(
        np.diff(costs.cumsum() // _CELLS_PER_CHUNK, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(costs)]))


def _split_by_histograms(
    tree: _TreeSpec, nodes: np.ndarray, hists: np.ndarray
) -> np.ndarray:
    bins = tree.bins
    left_stats = np.zeros(len(nodes), complex)
    for chunk in _chunk_nodes(np.full(len(nodes), 4 * hists.shape[1])):
        slots = tree.candidates(nodes[chunk])
        left_stats[chunk] = bins.split(
            nodes[chunk], slots, bins.tried_bins(hists[chunk], slots)
        )
    return left_stats


def _split_by_rows(tree: _TreeSpec, nodes, sizes, rows, binned, amounts) -> np.ndarray:
    bins = tree.bins
    left_stats = np.zeros(len(nodes), complex)
    offsets = np.append(0, sizes.cumsum())
    for chunk in _chunk_nodes(sizes * len(bins.widths) // 3 + bins.widths.sum()):
        row_idx = rows[offsets[chunk.start] : offsets[chunk.stop]]
        slots = tree.candidates(nodes[chunk])
        hists = bins.count_tried_bins(
            binned.take(row_idx, axis=0), sizes[chunk], amounts[row_idx], slots
        )
        left_stats[chunk] = bins.split(nodes[chunk], slots, hists)
    return left_stats


def _select_node_rows(
    selected: np.ndarray, n_nodes: int, rows: np.ndarray, node: np.ndarray
):
    """Return the rows in the ``selected`` nodes and each row's node position in ``selected``."""
    positions = np.full(n_nodes, len(selected), np.min_scalar_type(len(selected)))
    positions[selected] = np.arange(len(selected))
    positions = positions.take(node)
    matches = np.flatnonzero(positions < len(selected))
    return rows.take(matches), positions.take(matches)


def _route_to_children(
    level: np.ndarray, binned: np.ndarray, rows: np.ndarray, node: np.ndarray
):
    """Return the rows in split nodes and each row's child index in the next level."""
    slot = level["slot"].astype(np.intp)
    routed_idx = np.flatnonzero((slot >= 0).take(node))
    rows = rows.take(routed_idx)
    node = node.take(routed_idx)
    bin_no = binned.take(rows * binned.shape[1] + slot.take(node))
    goes_left = level["goes_left"].take(node * level["goes_left"].shape[1] + bin_no)
    return rows, (2 * np.cumsum(slot >= 0) - 1).take(node) - goes_left


def _grow_subtrees(
    tree: _TreeSpec, level, node, codes, weights, targets, predict: bool
):
    """Grow subtrees from ``level``; return their nodes and each zero-weight row's leaf index.

    Large nodes use histogram subtraction (parent minus smaller sibling) to avoid scanning their
    rows. If ``predict`` is set, nodes with no zero-weight rows to score are left unsplit.
    """
    bins, levels, level_offset = tree.bins, [], 0
    binned = bins.unpack(codes)
    contributions = _histogram_contributions(weights, targets)
    rows = np.flatnonzero(weights)
    unsampled_rows = np.flatnonzero(weights == 0)
    leaf_idx, node, unsampled_node = (
        np.zeros(len(node), np.intp),
        node[rows],
        node[unsampled_rows],
    )
    pairs = parent_hists = None
    while len(level):
        leaf_idx[unsampled_rows] = level_offset + unsampled_node
        sizes = np.bincount(node, minlength=len(level))
        is_active = tree.may_split(level) & (sizes > 1)
        if predict:
            is_active &= np.bincount(unsampled_node, minlength=len(level)) > 0
        else:
            level["squares"] = np.bincount(
                node, contributions.imag[rows] * targets[rows], len(level)
            )
        is_large = is_active & (sizes * _BINS_PER_ROW >= bins.widths.sum())

        if parent_hists is None:
            node_idx = np.flatnonzero(is_large)
        else:
            larger = 2 * pairs + (sizes[2 * pairs] < sizes[2 * pairs + 1])
            node_idx = larger[is_large[larger]] ^ 1
            parent_hists = parent_hists[is_large[larger]]
        row_idx, positions = _select_node_rows(node_idx, len(level), rows, node)
        hists = bins.histograms(
            codes, row_idx, positions, len(node_idx), contributions[row_idx]
        )
        if parent_hists is not None:
            node_idx = np.append(node_idx, node_idx ^ 1)
            hists = np.concatenate([hists, parent_hists - hists])
        node_idx, hists = node_idx[is_active[node_idx]], hists[is_active[node_idx]]
        left_stats = np.zeros(len(level), complex)
        nodes = level.take(node_idx)
        left_stats[node_idx] = _split_by_histograms(tree, nodes, hists)
        level[node_idx], is_active[node_idx] = nodes, False

        small_idx = np.flatnonzero(is_active)
        row_idx, positions = _select_node_rows(small_idx, len(level), rows, node)
        row_idx = row_idx[positions.argsort(kind="stable")]
        nodes = level.take(small_idx)
        left_stats[small_idx] = _split_by_rows(
            tree, nodes, sizes[small_idx], row_idx, binned, contributions
        )
        level[small_idx] = nodes

        is_split = level["slot"] >= 0
        pairs = is_split.cumsum()[node_idx[is_split[node_idx]]] - 1
        parent_hists = hists[is_split[node_idx]]
        rows, node = _route_to_children(level, binned, rows, node)
        unsampled_rows, unsampled_node = _route_to_children(
            level, binned, unsampled_rows, unsampled_node
        )
        levels.append(level)
        level_offset = level_offset + len(level)
        level = bins.children(level, left_stats)
    return np.concatenate(levels), leaf_idx[weights == 0]


def _assign_leaf_buckets(
    partial_trees: list[np.ndarray], size_cutoff: int
) -> list[np.ndarray]:
    """Return bucket IDs per tree, largest bucket first; -1 unless a node is an unfinished leaf."""
    tree_buckets, bucket_sizes = [], []
    for nodes in partial_trees:
        sizes = nodes["n"] * ((nodes["slot"] < 0) & (nodes["n"] <= size_cutoff))
        node_buckets, is_active = np.full(len(nodes), -1), sizes > 0
        _, local_ids = np.unique(
            ((sizes.cumsum() - sizes) // size_cutoff)[is_active], return_inverse=True
        )
        node_buckets[is_active] = len(bucket_sizes) + local_ids
        tree_buckets.append(node_buckets)
        bucket_sizes += np.bincount(local_ids, sizes[is_active]).tolist()
    ranks = np.append(np.argsort(np.argsort(bucket_sizes)[::-1]), -1)
    return [ranks[node_buckets] for node_buckets in tree_buckets]


def _predictions_sql(variants: list[list[float]]) -> str:
    """Build SQL summing weighted ``leaves`` in tree order, so duplicates score bit-identically."""
    sum_exprs = (
        sum_of([f"{literal(weight)} * leaves[{i}]" for i, weight in enumerate(weights)])
        for weights in variants
    )
    return f"{sql_array(sum_exprs, 'DOUBLE')} AS predictions"


class BinnedClaims:
    """Context manager that caches assembled or packed claims as blocks of one-byte bin codes.

    Fits one model on all rows or, if ``folds`` is given, one model per held-out fold.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        max_bins: int,
        folds: Sequence[int] = (),
    ):
        self._spark = rows.sparkSession
        self._folds = list(folds) or [None]
        self._bins = FeatureBins([slot.n_levels for slot in features.slots], max_bins)
        self._reader = FeatureReader(rows, features)
        rows = rows if folds else rows.withColumn("fold", lit(0))
        fold_stats = (
            rows.groupBy("fold").agg(F.count("*"), F.sum(col("label") ** 2)).collect()
        )
        self._n_rows = sum(n_rows for _, n_rows, _ in fold_stats)
        sum_bound = 4 * math.sqrt(
            self._n_rows * sum(sum_squares for *_, sum_squares in fold_stats)
        )
        self._grid = 2.0 ** (math.frexp(sum_bound)[1] - 53)
        fold_sizes = {fold: n_rows for fold, n_rows, _ in fold_stats}
        self._thresholds = self._find_thresholds(rows, fold_sizes, max_bins)
        self._rows = stage(self._encode(rows))
        cores = self._spark.sparkContext.defaultParallelism
        n_tasks = cores * math.ceil(
            self._n_rows / cores / MAX_ROWS_PER_BLOCK / MAX_BLOCKS_PER_TASK
        )
        n_tasks = min(n_tasks, math.ceil(self._n_rows / MIN_ROWS_PER_BLOCK))
        n_blocks = n_tasks * math.ceil(self._n_rows / (n_tasks * MAX_ROWS_PER_BLOCK))
        pack = partial(_pack_blocks, math.ceil(self._n_rows / n_blocks))
        train_df = self._rows.select("row_key", "fold", "label", "codes")
        packed = train_df.repartition(n_tasks, "row_key").mapInArrow(
            pack, "block binary"
        )
        self._blocks = packed.rdd.map(lambda row: pickle.loads(row.block))

    def __enter__(self) -> BinnedClaims:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def _find_thresholds(
        self, rows: DataFrame, fold_sizes: dict[int, int], max_bins: int
    ) -> list[list[np.ndarray]]:
        """Compute each fit's bin thresholds for numeric features, using only its training rows."""
        if not len(self._bins.measures):
            return [[] for _ in self._folds]
        sample_size = max(THRESHOLD_SAMPLE_ROWS, max_bins**2)
        measures = expr(sql_array(map(self._reader.sql, self._bins.measures), "DOUBLE"))
        uniform = shiftrightunsigned(xxhash64("id", "label", measures), 11) / float(
            2**53
        )
        rows = rows.select("fold", uniform.alias("draw"), measures.alias("measures"))
        rates, samples = {
            fold: 1.2 * sample_size / n_rows for fold, n_rows in fold_sizes.items()
        }, {}
        while rates:
            filters = (
                f"fold = {fold} AND draw < {literal(rate)}"
                for fold, rate in rates.items()
            )
            sample = (
                rows.filter(" OR ".join(filters))
                .groupBy(*rows.columns)
                .count()
                .toArrow()
            )
            samples |= {
                fold: sample.filter(sample["fold"].to_numpy() == fold) for fold in rates
            }
            # Duplicates are sampled together, so folds with many of them need a higher rate.
            undersampled = [
                fold
                for fold in rates
                if len(samples[fold]) < sample_size and rates[fold] < 1
            ]
            rates = {fold: 4 * rates[fold] for fold in undersampled}
        sample, thresholds = pa.concat_tables(samples.values()).sort_by("draw"), []
        for held_out in self._folds:
            train = sample.filter(sample["fold"].to_numpy() != held_out).slice(
                0, sample_size
            )
            values, counts = (
                to_matrix(train["measures"].combine_chunks()),
                train["count"].to_numpy(),
            )
            thresholds.append(
                [
                    compute_bin_thresholds(column, counts, max_bins)
                    for column in values.T
                ]
            )
        return thresholds

    def _encode(self, rows: DataFrame) -> DataFrame:
        """Replace features with bin ``codes`` and add a ``row_key`` that separates duplicates."""
        bins = self._bins
        thresholds = self._thresholds
        reader = self._reader

        @arrow_udf("binary")
        def encode(features: pa.Array) -> pa.Array:
            codes = bins.encode(reader.matrix(features), thresholds)
            buffers = [None, pa.py_buffer(codes.T.tobytes())]
            packed = pa.Array.from_buffers(
                pa.binary(len(codes)), len(features), buffers
            )
            return packed.cast(pa.binary())

        encoded = rows.withColumn("codes", encode(reader.column)).drop(reader.column)
        last_copy = f"least(first_copy + {_ROW_COPIES_PER_BUCKET - 1}, count)"
        return (
            encoded.groupBy(*encoded.columns)
            .count()
            .selectExpr(
                "*",
                f"explode(sequence(1L, count, {_ROW_COPIES_PER_BUCKET}L)) AS first_copy",
            )
            .selectExpr("*", f"explode(sequence(first_copy, {last_copy})) AS copy")
            .select(
                *encoded.columns, xxhash64(*encoded.columns, "copy").alias("row_key")
            )
        )

    def _tree(self, fit: int, *settings) -> _TreeSpec:
        held_out = self._folds[fit]
        thresholds = self._thresholds[fit]
        return _TreeSpec(self._bins, self._grid, fit, held_out, thresholds, *settings)

    def _split_large_nodes(
        self,
        blocks,
        trees: list[_TreeSpec],
        size_cutoff: int,
        roots: Sequence[np.ndarray] = (),
    ) -> list[np.ndarray]:
        """Grow the trees together until no leaf with more than ``size_cutoff`` rows can be split.

        Only the smaller sibling's histogram is aggregated; the other is derived by subtracting it
        from the parent's. Passing precomputed histograms as ``roots`` skips the first pass.
        """
        bins = self._bins
        total_bins = int(self._bins.widths.sum())
        tree_nodes = [bins.leaves([1]) for _ in trees]
        hists_by_tree = dict(enumerate(roots))
        pending, parent_hists = dict.fromkeys(range(len(trees)), np.array([0])), {}
        while pending:
            growing = [
                (i, trees[i], tree_nodes[i], node_idx)
                for i, node_idx in pending.items()
            ]
            if not hists_by_tree:
                block_hists = blocks.flatMap(partial(_histograms, growing))
                n_bytes = (
                    16
                    * total_bins
                    * sum(map(len, pending.values()))
                    * blocks.getNumPartitions()
                )
                if n_bytes <= _MAX_UNSHUFFLED_BYTES:
                    hists_by_tree = block_hists.reduceByKeyLocally(add)
                else:
                    hists_by_tree = block_hists.reduceByKey(
                        add, len(pending)
                    ).collectAsMap()
            pending = {}
            for tree_idx, tree, nodes, node_idx in growing:
                hists = hists_by_tree.pop(tree_idx)
                if tree_idx in parent_hists:
                    node_idx = np.concatenate(
                        [node_idx, np.where(node_idx % 2, node_idx + 1, node_idx - 1)]
                    )
                    hists = np.concatenate([hists, parent_hists.pop(tree_idx) - hists])
                else:
                    root_stats = hists[0, : bins.widths[0]].sum()
                    nodes["n"], nodes["total"] = root_stats.real, root_stats.imag
                order = np.argsort(node_idx)
                order = order[tree.may_split(nodes[node_idx[order]], size_cutoff)]
                node_idx, hists = node_idx[order], hists[order]
                level = nodes[node_idx]
                children = bins.children(
                    level, _split_by_histograms(tree, level, hists)
                )
                nodes[node_idx] = level
                tree_nodes[tree_idx] = np.concatenate([nodes, children])
                pairs = np.flatnonzero(
                    tree.may_split(children, size_cutoff).reshape(-1, 2).any(axis=1)
                )
                if len(pairs):
                    smaller = children["n"].reshape(-1, 2).argmin(axis=1)[pairs]
                    pending[tree_idx] = len(nodes) + 2 * pairs + smaller
                    parent_hists[tree_idx] = hists[
                        np.flatnonzero(level["slot"] >= 0)[pairs]
                    ]
        return tree_nodes

    def _boost(
        self, weights: Sequence[float], max_depth: int
    ) -> list[tuple[_TreeSpec, np.ndarray]]:
        """Train boosted trees for all fits, re-caching the blocks with predictions each round.

        The pass that caches the blocks also computes the next round's root histograms.
        """
        blocks = self._blocks
        fitted_trees = []
        cached_rdds = []
        root_hists = []
        fits = range(len(self._folds))
        root_state = (self._bins.leaves([1]), np.array([0]))
        try:
            for tree_id, weight in enumerate(weights):
                trees = [self._tree(fit, tree_id, max_depth) for fit in fits]
                grown = list(
                    zip(trees, self._split_large_nodes(blocks, trees, 1, root_hists))
                )
                broadcast_nodes = self._spark.sparkContext.broadcast(
                    [nodes for _, nodes in grown]
                )
                blocks = blocks.map(
                    partial(_apply_boosting_round, trees, broadcast_nodes, weight)
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                next_fits = fits if tree_id + 1 < len(weights) else ()
                next_roots = [
                    (fit, self._tree(fit, tree_id + 1, max_depth), *root_state)
                    for fit in next_fits
                ]
                stats = blocks.flatMap(
                    partial(_compute_round_stats, next_roots)
                ).reduceByKeyLocally(add)
                root_hists = [stats["root", fit] for fit in next_fits]
                for fit in fits:
                    _propagate_sum_squares(grown[fit][1], stats["squares", fit])
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                fitted_trees += grown
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return fitted_trees

    def _forest_tops(
        self, fit: int, num_trees: int, max_depth: int, seed: int
    ) -> tuple[list, int]:
        """Split a forest's large nodes; return the partial trees and max unfinished leaf size."""
        salts = splitmix64_mix(
            splitmix64_mix(np.array([seed]).astype(np.uint64))
            + np.uint64(range(num_trees))
        )
        trees = [
            self._tree(fit, tree_id, max_depth, salt)
            for tree_id, salt in enumerate(salts)
        ]
        size_cutoff = max(min(MAX_ROWS_PER_BRANCH, self._n_rows // 2), 1)
        return (
            list(zip(trees, self._split_large_nodes(self._blocks, trees, size_cutoff))),
            size_cutoff,
        )

    def _branches(
        self, partial_trees: list, size_cutoff: int, predict: bool
    ) -> DataFrame:
        """Shuffle unfinished leaves into buckets of about ``size_cutoff`` rows and grow subtrees.

        Returns the new nodes. If ``predict`` is set, held-out rows are shuffled too, and their leaf
        values are returned instead.
        """
        tree_buckets = _assign_leaf_buckets(
            [nodes for _, nodes in partial_trees], size_cutoff
        )

        def partition_block(block: Block) -> Iterator[tuple[int, int, bytes]]:
            for (tree, nodes), node_buckets in zip(partial_trees, tree_buckets):
                codes = block["codes"][tree.bins.rows_of(tree.fit)]
                weights = tree.weights(block)
                node_idx = tree.walk(nodes, block).astype(np.int32)
                targets = tree.targets(block)
                is_needed = (weights > 0) | (predict and block["fold"] == tree.held_out)
                row_buckets = np.where(is_needed, node_buckets[node_idx], -1)
                for bucket_id in np.unique(row_buckets[row_buckets >= 0]).tolist():
                    rows = np.flatnonzero(row_buckets == bucket_id)
                    row_weights = weights[rows]
                    keys = block["row_key"][rows[row_weights == 0]]
                    shard = (
                        node_idx[rows],
                        codes.take(rows, axis=1),
                        row_weights,
                        targets[rows],
                        keys,
                    )
                    yield tree.number, bucket_id, pickle.dumps(shard)

        def grow_bucket_subtrees(shards: pa.Table) -> pa.Table:
            tree_id = shards["tree"][0].as_py()
            bucket_id = shards["lot"][0].as_py()
            fields = zip(*(pickle.loads(shard.as_py()) for shard in shards["piece"]))
            node_idx, codes, weights, targets, keys = (
                np.concatenate(field, axis=-1) for field in fields
            )
            (tree, top_nodes), roots = partial_trees[tree_id], np.flatnonzero(
                tree_buckets[tree_id] == bucket_id
            )
            nodes, leaf_idx = _grow_subtrees(
                tree,
                top_nodes[roots],
                np.searchsorted(roots, node_idx),
                codes,
                weights,
                targets,
                predict,
            )
            return tree.reached(keys, nodes, leaf_idx) if predict else tree.table(nodes)

        shards_df = self._blocks.flatMap(partition_block).toDF(
            "tree int, lot int, piece binary"
        )
        n_buckets = max(
            1, *(int(node_buckets.max()) + 1 for node_buckets in tree_buckets)
        )
        # Hash partitioning would give some tasks several buckets and leave others empty.
        grouped = shards_df.repartitionById(n_buckets, "lot").groupBy("lot")
        return grouped.applyInArrow(
            grow_bucket_subtrees, _LEAF_PREDICTIONS_SCHEMA if predict else NODES_SCHEMA
        )

    def _node_table(self, grown: list, size_cutoff: int = 0) -> DataFrame:
        tables = [tree.table(nodes[nodes["n"] > size_cutoff]) for tree, nodes in grown]
        return self._spark.createDataFrame(
            pa.concat_tables(tables).combine_chunks(), NODES_SCHEMA
        )

    def _reached(self, grown: list, size_cutoff: int = 0) -> DataFrame:
        """Return held-out leaf values, skipping leaves with 1 to ``size_cutoff`` training rows."""

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (_to_block(batch) for batch in batches if len(batch)):
                for tree, nodes in grown:
                    if len(rows := np.flatnonzero(block["fold"] == tree.held_out)):
                        leaf_idx = tree.bins.walk(
                            nodes, block["codes"].take(rows, axis=1), tree.fit
                        )
                        is_final = (nodes["n"][leaf_idx] > size_cutoff) | (
                            nodes["n"][leaf_idx] == 0
                        )
                        keys = block["row_key"][rows[is_final]]
                        yield from tree.reached(
                            keys, nodes, leaf_idx[is_final]
                        ).to_batches()

        held_out = self._rows.filter(col("fold") == grown[0][0].held_out)
        return held_out.mapInArrow(predict, _LEAF_PREDICTIONS_SCHEMA)

    def _predictions(
        self, leaf_values: DataFrame, fold: int, variants: list[list[float]]
    ) -> DataFrame:
        ordered_values = sort_array(collect_list(struct("treeID", "node_value")))[
            "node_value"
        ]
        predictions = leaf_values.groupBy("row_key").agg(ordered_values.alias("leaves"))
        predictions = predictions.selectExpr("row_key", _predictions_sql(variants))
        held_out = self._rows.filter(col("fold") == fold)
        return held_out.join(predictions, "row_key").drop("row_key", "codes")

    def _with_leaves(self, grown: list, fold: int) -> DataFrame:
        """Return a fold's rows with ``leaves``, one value per fully grown tree, in one scan."""

        @arrow_udf("array<double>")
        def predict_leaf_values(packed: pa.Array) -> pa.Array:
            codes = _unpack_bin_codes(packed)
            leaf_values = [
                (nodes["total"] / nodes["n"])[tree.bins.walk(nodes, codes, tree.fit)]
                for tree, nodes in grown
            ]
            return to_list_array(np.column_stack(leaf_values))

        held_out = self._rows.filter(col("fold") == fold)
        return held_out.withColumn("leaves", predict_leaf_values("codes")).drop(
            "row_key", "codes"
        )

    def boosted_nodes(self, weights: Sequence[float], max_depth: int) -> DataFrame:
        """Train one boosted tree per weight and return the nodes as ``NODES_SCHEMA``."""
        return stage(self._node_table(self._boost(weights, max_depth)))

    def forest_nodes(self, num_trees: int, max_depth: int, seed: int) -> DataFrame:
        """Train a random forest and return its nodes as ``NODES_SCHEMA``."""
        partial_trees, size_cutoff = self._forest_tops(0, num_trees, max_depth, seed)
        sum_squares = self._blocks.flatMap(
            lambda block: enumerate(
                _compute_leaf_sum_squares(*entry, block)[1] for entry in partial_trees
            )
        )
        for tree_id, leaf_sum_squares in sum_squares.reduceByKeyLocally(add).items():
            _propagate_sum_squares(partial_trees[tree_id][1], leaf_sum_squares)
        subtree_nodes = self._branches(partial_trees, size_cutoff, predict=False)
        return stage(
            subtree_nodes.unionByName(self._node_table(partial_trees, size_cutoff))
        )

    def boosted_predictions(
        self, variants: list[list[float]], max_depth: int
    ) -> dict[int, DataFrame]:
        """Return each fold's rows with out-of-fold ``predictions``, one per tree weight list."""
        grown = self._boost(max(variants, key=len), max_depth)
        predictions_by_fold = {}
        for fold in self._folds:
            rows = self._with_leaves(
                [entry for entry in grown if entry[0].held_out == fold], fold
            )
            predictions_by_fold[fold] = rows.selectExpr(
                "*", _predictions_sql(variants)
            ).drop("leaves")
        return predictions_by_fold

    def forest_predictions(
        self, fold: int, variants: list[list[float]], max_depth: int, seed: int
    ) -> DataFrame:
        """Return one fold's rows with out-of-fold ``predictions``, one per tree weight list."""
        num_trees = max(map(len, variants))
        partial_trees, size_cutoff = self._forest_tops(
            self._folds.index(fold), num_trees, max_depth, seed
        )
        leaf_values = self._branches(partial_trees, size_cutoff, predict=True)
        leaf_sizes = np.concatenate(
            [nodes["n"][nodes["slot"] < 0] for _, nodes in partial_trees]
        )
        # In deep trees every row usually ends up in a subtree, so this extra scan is rarely needed.
        if ((leaf_sizes > size_cutoff) | (leaf_sizes == 0)).any():
            leaf_values = leaf_values.unionByName(
                self._reached(partial_trees, size_cutoff)
            )
        return self._predictions(leaf_values, fold, variants)
