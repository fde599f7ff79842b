"""MinHash LSH forest operations that run locally within each task of the Jaccard join.

Each tree of the forest is a prefix trie. A text's path is eight one-byte MinHash labels packed into
one integer, so each trie node corresponds to a contiguous range of the sorted paths. Two texts with
Jaccard similarity s reach the same node at depth d with probability s ** d.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimcast.functions.arrays import splitmix64_mix
from claimcast.llm.words import (
    bounds,
    hash_ngrams,
    hash_words,
    concat_ranges,
    split_words,
)

TREE_DEPTH = 8


def prefix_shift(depth: int) -> int:
    """Return the right shift, in bits, that extracts a path's prefix at ``depth``."""
    return 8 * (TREE_DEPTH - depth)


@dataclass(frozen=True)
class LSHForest:
    """Finds pairs with a similarity of ``threshold``, each with probability ``target_recall``.

    Recall is higher for pairs above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_trees: int = 40
    target_recall: float = 0.99999

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.expected_recall(1) < self.target_recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.target_recall}"
            )

    def expected_recall(self, depth: int) -> float:
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    def choose_depth(self, probe_depths: Mapping[int, int]) -> int:
        """Return the greatest depth where expected and measured recall meet the target, else 1."""
        n_probes, n_found = sum(probe_depths.values()), 0
        for depth in range(TREE_DEPTH, 1, -1):
            n_found += probe_depths.get(depth, 0)
            measured_recall = n_found / n_probes if n_probes else 1
            if min(measured_recall, self.expected_recall(depth)) >= self.target_recall:
                return depth
        return 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes as one flat array and its offsets."""
        words, n_words = split_words(pc.ascii_lower(texts))
        padded_offsets = bounds(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(words)
        counts = np.diff(padded_offsets) - self.shingle_words + 1
        shingles = hash_ngrams(
            padded, concat_ranges(padded_offsets[:-1], counts), self.shingle_words
        )
        offsets = bounds(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1]] = True
        return shingles[is_first], bounds(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Compute each text's ``n_shingles``, ``paths`` through the trees and ``probe_depth``.

        A probe is a random subset of the text's shingles that just meets the similarity threshold.
        The longest prefix it shares with the text in any tree is the maximum search depth at
        which it would be found.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        probe_sizes = np.ceil(sizes * self.threshold).astype(np.int64)
        segment_starts = np.column_stack(
            [offsets[:-1], offsets[:-1] + probe_sizes]
        ).ravel()
        # The last text's non-probe segment may be empty, but its start index must be in bounds.
        values = np.pad(shingles.astype(np.uint32), (0, 1), mode="edge")
        seeds = np.arange(1, self.n_trees * TREE_DEPTH + 1, dtype=np.uint64)
        factors = splitmix64_mix(seeds).astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(values * factor, segment_starts) for factor in factors]
        )

        shape = len(sizes), self.n_trees, TREE_DEPTH
        probe_minhash = minhashes[:, 0::2]
        rest_minhash = minhashes[:, 1::2]
        text_minhash = np.where(
            probe_sizes < sizes, np.minimum(probe_minhash, rest_minhash), probe_minhash
        )
        prefix_matches = np.logical_and.accumulate(
            (probe_minhash == text_minhash).T.reshape(shape), axis=2
        )
        labels = splitmix64_mix(text_minhash.astype(np.uint64)).astype(np.uint8).T
        paths = np.ascontiguousarray(labels).view(">i8").astype(np.int64).ravel()
        path_offsets = np.arange(len(sizes) + 1, dtype=np.int32) * self.n_trees
        return {
            "n_shingles": sizes,
            "probe_depth": prefix_matches.sum(axis=2).max(axis=1),
            "paths": pa.ListArray.from_arrays(path_offsets, paths),
        }

    def consensus(self, texts: pa.Array) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts."""
        shingles, doc_freq = np.unique(self.shingle_sets(texts)[0], return_counts=True)
        return shingles[2 * doc_freq > len(texts)]

    def in_clique(self, texts: pa.Array, centre: np.ndarray) -> np.ndarray:
        """Return a mask of texts close enough to ``centre`` that any two of them must be linked.

        A pair's intersection is at least the centre minus the shingles either is missing, and its
        union is at most the centre plus the extra shingles of both. Each text is allowed half of
        the threshold's slack.
        """
        shingles, offsets = self.shingle_sets(texts)
        n_common = np.diff(bounds(np.isin(shingles, centre))[offsets])
        n_missing = len(centre) - n_common
        n_extra = np.diff(offsets) - n_common
        return (len(centre) - 2 * n_missing) / (
            len(centre) + 2 * n_extra
        ) > self.threshold

    def links(
        self, texts: pa.Array, paths: np.ndarray, depth: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index and verified matches among ``eligible`` pairs sharing a node."""
        shingles, offsets = self.shingle_sets(texts)
        shingle_ids = np.split(
            np.unique(shingles, return_inverse=True)[1], offsets[1:-1]
        )
        sizes = np.diff(offsets)
        in_text = np.zeros(len(shingles), np.int32)
        for text_idx, candidate_mask in enumerate(
            _shared_prefix_mask(paths, depth) & eligible
        ):
            candidates = np.flatnonzero(candidate_mask)
            if not len(candidates):
                continue
            in_text[shingle_ids[text_idx]] = 1
            hits = in_text[
                np.concatenate([shingle_ids[idx] for idx in candidates.tolist()])
            ]
            in_text[shingle_ids[text_idx]] = 0
            n_common = np.add.reduceat(hits, bounds(sizes[candidates])[:-1])
            is_match = (
                n_common / (sizes[text_idx] + sizes[candidates] - n_common)
                >= self.threshold
            )
            if is_match.any():
                yield text_idx, candidates[is_match]


def _shared_prefix_mask(paths: np.ndarray, depth: int) -> np.ndarray:
    """Return a pairwise mask of texts (rows of ``paths``) that collide at ``depth`` in any tree."""
    mask = np.zeros((len(paths), len(paths)), bool)
    for prefixes in paths.T >> prefix_shift(depth):
        sort_order = np.argsort(prefixes)
        starts, ends = (
            prefixes[sort_order].searchsorted(prefixes, side)
            for side in ("left", "right")
        )
        text_idx = np.repeat(np.arange(len(paths)), ends - starts)
        mask[text_idx, sort_order[concat_ranges(starts, ends - starts)]] = True
    return mask
