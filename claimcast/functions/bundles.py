"""Bundle low-cardinality columns into joint codes, so one aggregation covers several columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class FeatureBundles:
    """Column groups with a joint cardinality of at most ``max_codes``.

    A column whose cardinality exceeds the limit gets its own bundle.
    """

    def __init__(self, sizes: Sequence[int], max_codes: int):
        self.sizes = np.asarray(sizes, np.intp)
        self.bundle, self.stride = np.zeros((2, len(sizes)), np.intp)
        self.n_codes: list[int] = []
        for column in np.argsort(self.sizes, kind="stable"):
            if not self.n_codes or self.n_codes[-1] * sizes[column] > max_codes:
                self.n_codes.append(1)
            self.bundle[column], self.stride[column] = (
                len(self.n_codes) - 1,
                self.n_codes[-1],
            )
            self.n_codes[-1] *= int(sizes[column])

    def pack(self, level_indices: np.ndarray) -> np.ndarray:
        """Encode (n_claims, n_columns) level indices as (n_bundles, n_claims) joint codes."""
        codes = np.zeros((len(self.n_codes), len(level_indices)), np.intp)
        for bundle, stride, column in zip(self.bundle, self.stride, level_indices.T):
            codes[bundle] += stride * column
        return codes

    def levels(
        self, bundle: int, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the global indices of a bundle's levels, given each column's start offset.

        Also returns the indicator matrix for ``unbundle_sums``, or None for a single-column bundle.
        """
        columns = np.flatnonzero(self.bundle == bundle)
        column_indices = columns.repeat(self.sizes[columns])
        level_indices = np.concatenate(
            [np.arange(size) for size in self.sizes[columns]]
        )
        if len(columns) == 1:
            return offsets[column_indices] + level_indices, None
        codes = np.arange(self.n_codes[bundle])[:, None]
        indicator = (
            codes // self.stride[column_indices] % self.sizes[column_indices]
            == level_indices
        )
        return offsets[column_indices] + level_indices, indicator.astype(float)


def unbundle_sums(code_sums: np.ndarray, indicator: np.ndarray | None) -> np.ndarray:
    """Convert sums with one column per bundle code to sums with one column per level."""
    return code_sums if indicator is None else code_sums @ indicator
