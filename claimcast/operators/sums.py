"""Array-based aggregation for sums too numerous to write as aggregate expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Accumulate = Callable[[pa.RecordBatch, np.ndarray], None]


def _sum_partition(
    accumulate: Accumulate,
    shape: int | tuple[int, ...],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(shape)
    for batch in batches:
        accumulate(batch, totals)
    indices = np.flatnonzero(totals)
    yield from pa.table(
        {"cell": indices, "amount": totals.ravel()[indices]}
    ).to_batches(100_000)


def sum_into_array(
    df: DataFrame, shape: int | tuple[int, ...], accumulate: Accumulate
) -> np.ndarray:
    """Sum all rows into a model-sized array; ``accumulate(batch, totals)`` adds a batch in place.

    Each partition computes an array of partial sums, and Spark aggregates the non-zero entries.
    """
    aggregated = (
        df.mapInArrow(
            partial(_sum_partition, accumulate, shape), "cell bigint, amount double"
        )
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.ravel()[aggregated["cell"].to_numpy()] = aggregated["amount"].to_numpy()
    return totals
