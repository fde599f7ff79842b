"""Detect pairs of categorical columns with an interaction (non-additive) effect on the loss.

A single scan aggregates the claims to a count and sum per cell, i.e. per combination of two levels.
Each column pair is then scored from its cells, whose number depends only on the levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.errors import ConvergenceError
from claimcast.functions.sqltext import literal, quoted, string_array

# Variance shares below this threshold are indistinguishable from rounding error.
_MIN_VARIANCE_SHARE = 1e-9

_RELATIVE_RESIDUAL = 1e-12

_CELLS_SCHEMA = (
    "a bigint, b bigint, level_a string, level_b string, n bigint, total double"
)
_PAIRS_SCHEMA = "a bigint, b bigint, n_cells bigint, n_extra bigint, additive double, interaction double"


def _count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield cell counts and sums per batch, crossing each column with all earlier ones at once."""
    for batch in batches:
        *columns, label = batch.columns
        encoded = [column.dictionary_encode() for column in columns]
        n_levels = np.array([len(column.dictionary) for column in encoded])
        offsets = np.cumsum(n_levels) - n_levels
        column_ids = np.arange(len(encoded)).repeat(n_levels)
        levels = pa.concat_arrays([column.dictionary for column in encoded])
        codes = np.array([column.indices.to_numpy() for column in encoded], np.int64)
        global_codes = codes + offsets[:, None]
        labels = np.tile(label.to_numpy(), len(encoded))
        for b in range(1, len(encoded)):
            keys = (global_codes[:b] + codes[b] * offsets[b]).ravel()
            if offsets[b] * n_levels[b] > len(keys):
                cell_keys, keys = np.unique(keys, return_inverse=True)
            else:
                cell_keys = np.arange(offsets[b] * n_levels[b])
            counts = np.bincount(keys)
            totals = np.bincount(keys, labels[: len(keys)])
            observed = np.flatnonzero(counts)
            codes_b, global_codes_a = np.divmod(cell_keys[observed], offsets[b])
            yield pa.record_batch(
                {
                    "a": column_ids[global_codes_a],
                    "b": np.full(len(observed), b),
                    "level_a": levels.take(global_codes_a),
                    "level_b": levels.take(offsets[b] + codes_b),
                    "n": counts[observed],
                    "total": totals[observed],
                }
            )


def _reference_level_mask(row_codes: np.ndarray, col_codes: np.ndarray) -> np.ndarray:
    """Return a mask selecting one level of ``col_codes`` per connected component of the cells."""
    level_ids = components = np.arange(col_codes.max() + 1)
    while True:
        row_components = np.full(row_codes.max() + 1, len(level_ids))
        next_components = components.copy()
        np.minimum.at(row_components, row_codes, components[col_codes])
        np.minimum.at(next_components, col_codes, row_components[row_codes])
        if np.array_equal(next_components, components):
            return components == level_ids
        components = next_components[next_components]


def _fit_additive_effects(
    row_codes: np.ndarray, col_codes: np.ndarray, n: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, int]:
    """Fit an additive model to a two-way table of cell means; return the residuals and model rank.

    Row effects are absorbed by demeaning. Column effects are solved by conjugate gradient, with one
    fixed at zero per connected component. Memory use is linear in the number of cells.
    """
    weights = n / np.bincount(row_codes, n)[row_codes]
    is_free = ~_reference_level_mask(row_codes, col_codes)

    def demean(values: np.ndarray) -> np.ndarray:
        return values - np.bincount(row_codes, weights * values)[row_codes]

    preconditioner = is_free / np.where(
        is_free, np.bincount(col_codes, n * (1 - weights)), 1
    )
    residuals = demean(means)
    direction = 0.0
    prev_norm_sq = 1.0
    for _ in range(100 + 10 * len(is_free)):
        gradient = np.bincount(col_codes, n * residuals)
        norm_sq = gradient @ (preconditioner * gradient)
        if norm_sq <= _RELATIVE_RESIDUAL**2 * (n @ means**2):
            return residuals, row_codes.max() + 1 + is_free.sum()
        direction = preconditioner * gradient + norm_sq / prev_norm_sq * direction
        prev_norm_sq = norm_sq
        delta = demean(direction[col_codes])
        residuals = residuals - norm_sq / (n @ delta**2) * delta
    raise ConvergenceError("the additive fit of two columns did not converge")


def _decompose_pair_variance(cells: pa.Table) -> pa.Table:
    encoded = (
        cells[name].combine_chunks().dictionary_encode()
        for name in ("level_a", "level_b")
    )
    col_codes, row_codes = sorted(
        (column.indices.to_numpy() for column in encoded), key=np.max
    )
    n = cells["n"].to_numpy()
    totals = cells["total"].to_numpy()
    means = totals / n - totals.sum() / n.sum()
    residuals, rank = _fit_additive_effects(row_codes, col_codes, n, means)
    return pa.table(
        {
            "a": cells["a"][:1],
            "b": cells["b"][:1],
            "n_cells": [len(n)],
            "n_extra": [int(len(n) - rank)],
            "additive": [n @ (means - residuals) ** 2],
            "interaction": [n @ residuals**2],
        }
    )


def screen_pairs(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a two-way ANOVA of ``label`` for each column pair. Claims must have no missing values.

    ``additive_share`` is the share of variance explained by the main effects. ``interaction_share``
    is the additional share explained by fitting each cell separately, using ``n_extra`` more
    parameters. ``score`` is that gain per extra parameter. All three metrics are null if the label
    is constant. Empty input returns no rows.
    """
    n_rows, mean, variance, has_variance = labelled.selectExpr(
        "count(*)", "avg(label)", "var_pop(label)", "min(label) < max(label)"
    ).first()
    # Normalise the label so that sums of squares are shares of the total variance.
    label_sql = (
        f"(label - {literal(mean)}) / {math.sqrt(n_rows * variance)!r}D"
        if has_variance
        else "0D"
    )

    def build_share_sql(name: str) -> str:
        value = (
            f"IF({name} < {literal(_MIN_VARIANCE_SHARE)}, 0D, {name})"
            if has_variance
            else "double(NULL)"
        )
        return f"{value} AS {name}_share"

    return (
        labelled.selectExpr(*map(quoted, columns), f"{label_sql} AS label")
        .mapInArrow(_count_cells, _CELLS_SCHEMA)
        .groupBy("a", "b", "level_a", "level_b")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("a", "b")
        .applyInArrow(_decompose_pair_variance, _PAIRS_SCHEMA)
        .selectExpr(
            *(f"{string_array(columns)}[{side}] AS column_{side}" for side in "ab"),
            *(
                "n_cells",
                "n_extra",
                build_share_sql("additive"),
                build_share_sql("interaction"),
            ),
        )
        .selectExpr("*", "interaction_share / greatest(n_extra, 1) AS score")
    )
