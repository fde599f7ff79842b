"""Losslessly bit-pack the features of a claim into a short array.

The cost of writing, reading and passing an array to a task scales with its length, and most
features are level indices that need only a few bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimcast.functions.arrays import to_matrix
from claimcast.functions.sqltext import sql_array, literal, quoted, sum_of
from claimcast.operators.features import FeatureSet

PACKED_COLUMN = "packed_features"

# A double represents integers of up to this many bits exactly.
_BITS_PER_WORD = 53


def _places(features: FeatureSet) -> list[tuple[int, int, int | None]]:
    """Return each slot's position in the packed array and, if categorical, its shift and mask."""
    layout, size, word, used_bits = [], 0, None, 0
    for slot in features.slots:
        if not slot.is_categorical:
            layout.append((size, 0, None))
            size += 1
            continue
        # Unseen levels are encoded as ``n_levels``, so that index must fit too.
        n_bits = slot.n_levels.bit_length()
        if word is None or used_bits + n_bits > _BITS_PER_WORD:
            word, used_bits, size = size, 0, size + 1
        layout.append((word, used_bits, 2**n_bits - 1))
        used_bits += n_bits
    return layout


def pack_features(claims: DataFrame, features: FeatureSet) -> DataFrame:
    """Append ``PACKED_COLUMN``, an array of numeric features and bit-packed level indices."""
    terms: dict[int, list[str]] = {}
    for name, (position, shift, mask) in zip(features.columns, _places(features)):
        if mask is None:
            terms[position] = [quoted(name)]
        else:
            index_sql = features.vocabulary.number_sql(name)
            terms.setdefault(position, []).append(
                f"{index_sql} * {literal(2.0**shift)}"
            )
    lookup = features.vocabulary.lookup.only(features.categoricals)
    return lookup.append(
        claims, {PACKED_COLUMN: sql_array(map(sum_of, terms.values()), "DOUBLE")}
    )


class FeatureReader:
    """Reads features from a DataFrame's ``column``, whether they are packed or assembled."""

    def __init__(self, rows: DataFrame, features: FeatureSet):
        if PACKED_COLUMN in rows.columns:
            self.column = PACKED_COLUMN
            self._places = _places(features)
        else:
            self.column = "features"
            self._places = [(slot, 0, None) for slot in range(len(features.columns))]

    def sql(self, slot: int) -> str:
        position, shift, mask = self._places[slot]
        value = f"{self.column}[{position}]"
        return (
            value
            if mask is None
            else f"double(shiftright(bigint({value}), {shift}) & {mask})"
        )

    def assembled(self, rows: DataFrame) -> DataFrame:
        """Replace the packed column, if any, with the unpacked ``features`` array."""
        if self.column != PACKED_COLUMN:
            return rows
        array_sql = f"{sql_array(map(self.sql, range(len(self._places))), 'DOUBLE')} AS features"
        columns = (
            array_sql if name == PACKED_COLUMN else quoted(name)
            for name in rows.columns
        )
        return rows.selectExpr(*columns)

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Convert an Arrow batch of the column to a (claims, slots) matrix, inside a task."""
        if self.column != PACKED_COLUMN:
            return to_matrix(column)
        packed = to_matrix(column).T
        values = np.empty((len(self._places), len(column)))
        positions = {position for position, _, mask in self._places if mask is not None}
        words = {position: packed[position].astype(np.int64) for position in positions}
        for slot, (position, shift, mask) in enumerate(self._places):
            values[slot] = (
                packed[position] if mask is None else words[position] >> shift & mask
            )
        return values.T
