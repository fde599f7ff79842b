"""Test deep subtree growth on synthetic binned rows against an exhaustive split search."""

import numpy as np
import pytest

from claimcast.operators import tree_growth
from claimcast.operators.tree_bins import FeatureBins

N_ROWS = 1_500
N_LEVELS = [1, 2, 2, 2, 3, 5, 12, None, None]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(3)
    bins = FeatureBins(N_LEVELS, 16)
    binned = rng.integers(0, bins.widths, (N_ROWS, len(N_LEVELS)))
    thresholds = [np.arange(15) + 0.5] * 2
    tree = tree_growth._TreeSpec(bins, 1.0, 0, None, thresholds, 0, 12, np.uint64(7))
    targets = np.rint(
        binned @ rng.normal(0, 9, len(N_LEVELS)) + rng.normal(0, 20, N_ROWS)
    )
    return tree, binned, rng.poisson(2.5, N_ROWS).astype(np.uint8), targets


def grow_from_root(tree, binned, weights, targets, predict=False):
    root = tree.bins.leaves([1])
    codes = tree.bins.encode(binned, [tree.thresholds])
    root["n"], root["total"] = weights.sum(), weights @ targets
    node_indices = np.zeros(N_ROWS, np.intp)
    return tree_growth._grow_subtrees(
        tree, root, node_indices, codes, weights, targets, predict
    )


def compute_split_gain(is_left, weights, targets):
    def score_subset(mask):
        return (weights[mask] @ targets[mask]) ** 2 / max(weights[mask].sum(), 1)

    return score_subset(is_left) + score_subset(~is_left) - score_subset(slice(None))


def test_every_node_uses_best_candidate_split(sample):
    tree, binned, weights, targets = sample
    nodes = grow_from_root(*sample)[0]
    rows_by_node = {1: np.flatnonzero(weights)}
    for node, slots in zip(nodes, tree.candidates(nodes)):
        rows = rows_by_node.pop(node["node_no"])
        best_gain = 0
        node_data = weights[rows], targets[rows]
        assert (node["n"], node["total"]) == (
            node_data[0].sum(),
            node_data[0] @ node_data[1],
        )
        for slot in slots if node["node_no"] < 2 ** tree.max_depth else ():
            _, rank = np.unique(binned[rows, slot], return_inverse=True)
            if N_LEVELS[slot]:
                rank = (
                    np.bincount(rank, node_data[0] * node_data[1])
                    / np.bincount(rank, node_data[0])
                )[rank]
            best_gain = max(
                best_gain,
                *(
                    compute_split_gain(rank <= split, *node_data)
                    for split in np.unique(rank)
                ),
            )
        assert node["gain"] == pytest.approx(best_gain, abs=1e-6)
        if node["slot"] >= 0:
            is_left = node["goes_left"][binned[rows, node["slot"]]]
            assert compute_split_gain(is_left, *node_data) == pytest.approx(
                best_gain, abs=1e-6
            )
            rows_by_node |= {
                2 * node["node_no"]: rows[is_left],
                2 * node["node_no"] + 1: rows[~is_left],
            }
    assert not rows_by_node


def test_histogram_subtraction_skips_larger_siblings(sample, monkeypatch):
    row_counts = []
    original_count = FeatureBins.count_tried_bins
    original_histograms = FeatureBins.histograms

    def spy_count_tried_bins(bins, binned, *args):
        row_counts.append(len(binned))
        return original_count(bins, binned, *args)

    def spy_histograms(bins, codes, rows, *args):
        row_counts.append(len(rows))
        return original_histograms(bins, codes, rows, *args)

    monkeypatch.setattr(FeatureBins, "count_tried_bins", spy_count_tried_bins)
    monkeypatch.setattr(FeatureBins, "histograms", spy_histograms)
    nodes = grow_from_root(*sample)[0]
    n_rows_scanned = sum(row_counts)
    row_counts.clear()
    monkeypatch.setattr(tree_growth, "_BINS_PER_ROW", 0)
    assert np.array_equal(grow_from_root(*sample)[0], nodes)
    assert n_rows_scanned < 0.7 * sum(row_counts)


def test_held_out_rows_reach_same_leaves_with_fewer_nodes(sample):
    (full_tree, expected), (partial_tree, actual) = grow_from_root(
        *sample
    ), grow_from_root(*sample, predict=True)
    assert len(actual) == (sample[2] == 0).sum() > 50
    for field in ("node_no", "n", "total"):
        assert np.array_equal(partial_tree[field][actual], full_tree[field][expected])
    assert len(partial_tree) < 0.6 * len(full_tree)


def test_bin_encoding_round_trips_up_to_256_bins():
    bins = FeatureBins([1, *[2] * 9, 3, 5, 17, 256, None], 256)
    binned = np.random.default_rng(4).integers(
        0, bins.widths, (9_000, len(bins.widths))
    )
    assert np.array_equal(
        bins.unpack(bins.encode(binned, [[np.arange(255) + 0.5]])), binned
    )
