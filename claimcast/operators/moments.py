"""Compute means and cross-products of the features and the label in one pass over the claims.

These few thousand values are sufficient statistics for a least-squares model, and they are
mergeable. Per-fold moments can therefore be reused for every fold and penalty in a hyperparameter
search, and a streaming job can refit without rereading earlier claims.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from claimcast.functions.arrays import to_matrix

# Per-task moments are merged on the executors until about this many are left to collect.
_MERGED_PARTS = 256

_PART_SCHEMA = "key bigint, moments binary"

RowWeights = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Moments:
    """Total row weight, column means and centred cross-products. The label is the last column."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_features: int) -> Moments:
        return cls(
            0.0, np.zeros(n_features + 1), np.zeros((n_features + 1, n_features + 1))
        )

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        # Subtract the first row so that a constant column has a scatter of exactly zero.
        centred = rows - rows[0]
        offset = np.average(centred, axis=0, weights=weights)
        centred -= offset
        if weights is not None:
            centred *= np.sqrt(weights)[:, None]
        weight = len(rows) if weights is None else weights.sum()
        return cls(float(weight), rows[0] + offset, centred.T @ centred)

    @property
    def n_rows(self) -> int:
        return round(self.weight)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not (self.weight and other.weight):
            return self if self.weight else other
        weight = self.weight + other.weight
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.weight * other.weight / weight)
        mean = self.mean + delta * (other.weight / weight)
        return Moments(weight, mean, self.scatter + other.scatter + between_scatter)

    def to_bytes(self) -> bytes:
        values = np.concatenate([[self.weight], self.mean, self.scatter.ravel()])
        return values.astype("<f8").tobytes()

    @classmethod
    def from_bytes(cls, payload: bytes) -> Moments:
        values = np.frombuffer(payload, "<f8")
        n_columns = int(np.sqrt(len(values)))
        scatter = values[1 + n_columns :].reshape(n_columns, n_columns)
        return cls(float(values[0]), values[1 : 1 + n_columns], scatter)


def _sum_moments_by_key(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    totals: dict[int, Moments] = {}
    for key, moments in partials:
        totals[key] = totals[key] + moments if key in totals else moments
    return totals


def _to_moment_batches(
    partials: Iterable[tuple[int, Moments]],
) -> Iterator[pa.RecordBatch]:
    for key, moments in _sum_moments_by_key(partials).items():
        yield pa.record_batch({"key": [key], "moments": [moments.to_bytes()]})


def _compute_partition_moments(
    weigh: RowWeights | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_batch_moments() -> Iterator[tuple[int, Moments]]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            rows = np.column_stack(
                [to_matrix(batch["features"]), batch["label"].to_numpy()]
            )
            for key in np.unique(keys):
                group_rows = rows[keys == key]
                yield int(key), Moments.of(
                    group_rows, weigh(group_rows) if weigh else None
                )

    return _to_moment_batches(iter_batch_moments())


def _merge_moment_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_moment_batches(
        (key.as_py(), Moments.from_bytes(payload.as_py()))
        for batch in batches
        for key, payload in zip(batch["key"], batch["moments"])
    )


def moments_by(
    df: DataFrame, key: Column, n_keys: int, weigh: RowWeights | None = None
) -> dict[int, Moments]:
    """Return the moments of ``features`` and ``label`` per integer key, in ascending key order.

    Claims are not shuffled: each task reduces its rows to one matrix per key. ``n_keys`` is an
    upper bound on the number of keys, which should be small. ``weigh`` maps a matrix of rows, with
    the label in the last column, to row weights.
    """
    n_salts = max(1, _MERGED_PARTS // max(n_keys, 1))
    partials = (
        df.select(key.cast("bigint").alias("key"), "features", "label")
        .mapInArrow(partial(_compute_partition_moments, weigh), _PART_SCHEMA)
        .withColumn("lane", spark_partition_id() % n_salts)
        .repartition("key", "lane")
        .mapInArrow(_merge_moment_batches, _PART_SCHEMA)
        .collect()
    )
    return _sum_moments_by_key(
        (k, Moments.from_bytes(payload)) for k, payload in sorted(partials)
    )


def total_moments(
    df: DataFrame, n_features: int, weigh: RowWeights | None = None
) -> Moments:
    """Return the moments of ``features`` and ``label`` over all rows."""
    return moments_by(df, lit(0), 1, weigh).get(0, Moments.empty(n_features))
