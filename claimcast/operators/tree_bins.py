"""NumPy routines for binned trees on one block of claims: histograms, splits and traversal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from claimcast.functions.arrays import splitmix64_mix
from claimcast.functions.bundles import FeatureBundles

# A bin, or a combination of levels, is stored in one byte.
N_CODES = 256

# Small enough for a batch of rows to stay in the CPU cache during tree traversal.
_ROWS_PER_TRAVERSAL = 8_192

# Not a power of two, or all columns would compete for the same cache lines.
_ROWS_PER_TRANSPOSE = 8_000


def compute_bin_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between values that give roughly equal-frequency bins, as in MLlib."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cum_counts = np.bincount(inverse, counts).cumsum().tolist()
    selected = []
    target = stride = cum_counts[-1] / max_bins
    for i, (count, next_count) in enumerate(zip(cum_counts, cum_counts[1:])):
        if abs(count - target) < abs(next_count - target):
            selected.append(i)
            target += stride
    return midpoints[selected]


class FeatureBins:
    """The layout of ``codes``: one row per categorical bundle, then one per numeric feature.

    A tree is an array of nodes sorted by ``node_no``. Each stores the weighted count (``n``), sum
    (``total``) and sum of squares (``squares``) of its targets, and its split feature (``slot``,
    -1 for a leaf). A histogram stores ``count + 1j * total`` per bin, so one addition updates both.
    """

    def __init__(self, n_levels: Sequence[int | None], max_bins: int):
        self.is_categorical = np.array([count is not None for count in n_levels])
        self.widths = np.array([count or max_bins for count in n_levels])
        self.starts = self.widths.cumsum() - self.widths
        self.measures = np.flatnonzero(~self.is_categorical)
        self.bundles = FeatureBundles(self.widths[self.is_categorical], N_CODES)
        self.n_bundles = len(self.bundles.n_codes)
        self.code_row, self.stride = np.ones((2, len(n_levels)), np.intp)
        self.code_row[self.is_categorical] = self.bundles.bundle
        self.code_row[self.measures] = self.n_bundles + np.arange(len(self.measures))
        self.stride[self.is_categorical] = self.bundles.stride

    def encode(
        self, features: np.ndarray, thresholds: list[list[np.ndarray]]
    ) -> np.ndarray:
        """Encode features for several fits, which share bundles but have their own thresholds."""
        codes = list(
            self.bundles.pack(features[:, self.is_categorical].astype(np.intp))
        )
        for fit_thresholds in thresholds:
            codes += map(np.searchsorted, fit_thresholds, features.T[self.measures])
        return np.array(codes, np.uint8)

    def rows_of(self, fit_idx: int) -> np.ndarray:
        """Return the row indices of ``codes`` used by one fit."""
        numeric_rows = (
            self.n_bundles
            + fit_idx * len(self.measures)
            + np.arange(len(self.measures))
        )
        return np.concatenate([np.arange(self.n_bundles), numeric_rows])

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        """Decode one fit's codes into bin indices, with a row per claim and a column per slot."""
        binned = np.empty((codes.shape[1], len(self.widths)), np.uint8)
        layout = np.column_stack([self.code_row, self.stride, self.widths]).tolist()
        for start in range(0, len(binned), _ROWS_PER_TRANSPOSE):
            batch = slice(start, start + _ROWS_PER_TRANSPOSE)
            columns = []
            for code_row, stride, width in layout:
                # NumPy vectorises byte division, but not modulo or table lookups.
                quot = codes[code_row, batch] // stride
                columns.append(
                    quot - quot // width * width if width < N_CODES else quot
                )
            binned[batch] = np.array(columns).T
        return binned

    @cached_property
    def bin_of_code(self) -> np.ndarray:
        return (
            np.arange(N_CODES) // self.stride[:, None] % self.widths[:, None]
        ).astype(np.uint8)

    @cached_property
    def _cells(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        starts = self.starts[self.is_categorical]
        return [
            self.bundles.levels(bundle, starts) for bundle in range(self.n_bundles)
        ] + [
            (self.starts[slot] + np.arange(self.widths[slot]), None)
            for slot in self.measures
        ]

    def leaves(self, node_numbers: Sequence[int]) -> np.ndarray:
        stat_fields = [(name, "f8") for name in ("n", "total", "squares", "gain")]
        split_fields = [("slot", "i4"), ("goes_left", "?", (self.widths.max(),))]
        nodes = np.zeros(
            len(node_numbers), [("node_no", "i8"), *stat_fields, *split_fields]
        )
        nodes["node_no"], nodes["slot"] = node_numbers, -1
        return nodes

    def walk(self, tree: np.ndarray, codes: np.ndarray, fit_idx: int = 0) -> np.ndarray:
        """Traverse the tree and return each claim's leaf index."""
        slot, n_rows = tree["slot"], codes.shape[1]
        split_nodes = np.flatnonzero(slot >= 0)
        flat_idx = (
            split_nodes[:, None] * self.widths.max()
            + self.bin_of_code[slot[split_nodes]]
        )
        goes_left = np.zeros((len(tree), N_CODES), np.uint8)
        goes_left[split_nodes] = tree["goes_left"].take(flat_idx)
        right_child = np.where(
            slot >= 0, 2 * np.cumsum(slot >= 0), np.arange(len(tree))
        )
        next_node = (
            right_child.astype(np.min_scalar_type(len(tree)))[:, None] - goes_left
        )
        offsets = self.rows_of(fit_idx)[self.code_row[slot]] * n_rows
        leaf_idx = np.zeros(n_rows, np.intp)
        for start in range(0, n_rows, _ROWS_PER_TRAVERSAL):
            rows = np.arange(start, min(start + _ROWS_PER_TRAVERSAL, n_rows))
            node = np.intp(0)
            for _ in range(int(tree["node_no"][-1]).bit_length() - 1):
                node = next_node.take(
                    node * N_CODES + codes.take(offsets.take(node) + rows)
                ).astype(np.intp)
            leaf_idx[start : start + len(rows)] = node
        return leaf_idx

    def histograms(
        self, codes, rows, node_idx, n_nodes: int, stats, fit_idx: int = 0
    ) -> np.ndarray:
        """Sum the ``stats`` of the selected ``rows`` by node and feature bin."""
        hist = np.empty((self.widths.sum(), n_nodes), complex)
        flat_idx = np.empty_like(rows)
        for code_row, (bin_idx, indicator) in zip(self.rows_of(fit_idx), self._cells):
            sums = np.zeros(
                (len(bin_idx if indicator is None else indicator), n_nodes), complex
            )
            np.add(
                codes[code_row].take(rows) * np.uint32(n_nodes), node_idx, out=flat_idx
            )
            np.add.at(sums.ravel(), flat_idx, stats)
            hist[bin_idx] = (
                sums
                if indicator is None
                else (indicator.T @ sums.view(float)).view(complex)
            )
        return hist.T.copy()

    def tried_bins(self, histograms: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Extract the histogram bins of each node's candidate ``slots`` into a flat array."""
        is_candidate = np.zeros((len(slots), len(self.widths)), bool)
        np.put_along_axis(is_candidate, slots, True, axis=1)
        return histograms[is_candidate.repeat(self.widths, axis=1)]

    def count_tried_bins(self, binned, node_sizes, stats, slots) -> np.ndarray:
        """Compute the same array as ``tried_bins`` directly from binned rows.

        Rows must be ordered by node, with ``node_sizes`` giving each node's row count.
        """
        widths = self.widths.take(slots)
        value_idx = slots.repeat(node_sizes, axis=0)
        value_idx += np.arange(0, binned.size, binned.shape[1])[:, None]
        bin_idx = (widths.cumsum().reshape(widths.shape) - widths).repeat(
            node_sizes, axis=0
        )
        bin_idx += binned.take(value_idx)
        sums = np.zeros(widths.sum(), complex)
        np.add.at(sums, bin_idx.ravel(), stats.repeat(slots.shape[1]))
        return sums

    def candidates(
        self, nodes: np.ndarray, n_candidates: int, salt: np.uint64
    ) -> np.ndarray:
        """Sample candidate slots per node, in ascending order, seeded by salt and node number."""
        seeds = splitmix64_mix(nodes["node_no"].astype(np.uint64) + salt)
        draws = splitmix64_mix(
            seeds[:, None] + np.arange(len(self.widths), dtype=np.uint64)
        )
        sampled = np.flatnonzero(
            draws <= np.partition(draws, n_candidates - 1)[:, n_candidates - 1, None]
        )
        return (
            sampled.reshape(-1, n_candidates)
            - np.arange(0, draws.size, len(self.widths))[:, None]
        )

    def split(
        self, nodes: np.ndarray, slots: np.ndarray, candidate_bins: np.ndarray
    ) -> np.ndarray:
        """Set each node's best split in place, if it has positive gain; return the left-child sums.

        Only non-empty bins are evaluated. Levels are ordered by mean target, and those absent from
        the node go to the right child.
        """
        if not len(nodes):
            return np.zeros(0, complex)
        widths = self.widths.take(slots.ravel())
        is_categorical = self.is_categorical.take(slots)
        nonempty = np.flatnonzero(candidate_bins.real > 0)
        candidate = (
            np.arange(slots.size, dtype=np.int32)
            .repeat(widths)
            .take(nonempty)
            .astype(np.intp)
        )
        sums = candidate_bins.take(nonempty)
        sort_keys = candidate.astype(complex)
        sort_keys.imag = sums.imag / sums.real * is_categorical.take(candidate)
        order = sort_keys.argsort(kind="stable")
        sums = sums.take(order)

        bounds = np.concatenate(
            [[0], np.flatnonzero(candidate[1:] != candidate[:-1]) + 1, [len(candidate)]]
        )
        node_starts = bounds[: -1 : slots.shape[1]]
        bins_per_node = np.diff(bounds[:: slots.shape[1]])
        node_sums = nodes["n"] + 1j * nodes["total"]
        # Sums are exact, so this resets the cumulative sum to zero at each candidate's last bin.
        sums[bounds[1:] - 1] -= node_sums.repeat(slots.shape[1])
        left = sums.cumsum()
        right = node_sums.repeat(bins_per_node) - left
        mean_diff = left.imag / np.maximum(left.real, 1) - right.imag / right.real
        gains = mean_diff * mean_diff * (left.real * right.real)

        best_gain = np.maximum.reduceat(gains, node_starts)
        ties = np.flatnonzero(gains == best_gain.repeat(bins_per_node))
        split_idx = ties[np.searchsorted(ties, node_starts)]
        best = candidate[split_idx]
        is_split = best_gain > 0
        nodes["gain"], nodes["slot"] = best_gain / nodes["n"], np.where(
            is_split, slots.take(best), -1
        )

        offsets = (widths.cumsum() - widths)[best]
        n_left = (split_idx + 1 - bounds[best]) * is_split
        threshold = np.where(
            is_split & ~is_categorical.take(best),
            nonempty[order[split_idx]] - offsets,
            -1,
        )
        goes_left = np.arange(self.widths.max()) <= threshold[:, None]
        node_idx = np.arange(len(nodes)).repeat(n_left)
        left_idx = (
            np.arange(len(node_idx)) + (split_idx + 1 - n_left.cumsum())[node_idx]
        )
        goes_left[node_idx, nonempty[order[left_idx]] - offsets[node_idx]] = True
        nodes["goes_left"] = goes_left
        return left[split_idx]

    def children(self, nodes: np.ndarray, left_sums: np.ndarray) -> np.ndarray:
        """Create both children of each split node, given the left-child sums."""
        parents = np.flatnonzero(nodes["slot"] >= 0)
        children = self.leaves((2 * nodes["node_no"][parents, None] + [0, 1]).ravel())
        for name, left in (
            ("n", left_sums.real[parents]),
            ("total", left_sums.imag[parents]),
        ):
            children[name][::2], children[name][1::2] = (
                left,
                nodes[name][parents] - left,
            )
        return children
