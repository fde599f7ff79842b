"""Ridge regression with one effect per level, so level indices are not treated as numeric values.

One pass builds the normal equations for the numeric features and the most frequent levels. If that
covers every level, they are solved directly. Otherwise they precondition a conjugate gradient
solver, which reaches the same optimum while keeping any number of rare effects in a DataFrame.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from claimcast.errors import ConvergenceError, NoTrainingRowsError
from claimcast.functions.arrays import to_matrix
from claimcast.functions.bundles import FeatureBundles, unbundle_sums
from claimcast.functions.sqltext import sql_array, string_array
from claimcast.operators.features import FeatureSet
from claimcast.operators.frames import union_all
from claimcast.operators.joins import lookup_join
from claimcast.operators.linear_model import INTERCEPT, LinearModel
from claimcast.operators.sums import sum_into_array
from claimcast.sources.tables import create_small_dataframe
from claimcast.sources.workspace import stage

# Maximum number of levels in the dense normal equations, which use 130 MB per task at this size.
MAX_DENSE_LEVELS = 4_000

# Two bundles of this many codes have fewer combinations than an Arrow batch has rows.
_CODES_PER_BUNDLE = 64

_MAX_ITERATIONS = 1_000
_RELATIVE_RESIDUAL = 1e-10


@dataclass(frozen=True, eq=False)
class _DesignLayout:
    """Layout of the dense coefficients: level effects by column, then slopes, then the intercept.

    Each column keeps its ``top`` most frequent levels. Any remaining levels share one extra index,
    which the ``kept`` mask excludes from the equations.
    """

    is_categorical: np.ndarray
    sizes: np.ndarray
    top: int

    @classmethod
    def of(cls, features: FeatureSet) -> _DesignLayout:
        slots = features.slots
        sizes = np.array(
            [slot.n_levels for slot in slots if slot.is_categorical], np.intp
        )
        ranks = range(1, sizes.max(initial=0) + 1)
        top_k = bisect_right(
            ranks, MAX_DENSE_LEVELS, key=lambda n: np.minimum(sizes, n).sum()
        )
        is_categorical = np.array([slot.is_categorical for slot in slots], bool)
        return cls(is_categorical, np.minimum(sizes, top_k + 1), top_k)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def n_levels(self) -> int:
        return int(self.sizes.sum())

    @property
    def n_unknowns(self) -> int:
        return self.n_levels + int((~self.is_categorical).sum()) + 1

    @property
    def ranks(self) -> np.ndarray:
        return np.arange(self.n_levels) - self.starts.repeat(self.sizes)

    @property
    def kept(self) -> np.ndarray:
        return np.append(
            self.ranks < self.top, np.ones(self.n_unknowns - self.n_levels, bool)
        )

    @property
    def rare_cells_sql(self) -> str:
        """SQL for a row's rare levels as ``cell`` IDs: level index * n_columns + column index."""
        slots = np.flatnonzero(self.is_categorical)
        cells = (
            f"bigint(features[{slot}]) * {len(slots)} + {i}"
            for i, slot in enumerate(slots)
        )
        return f"filter({sql_array(cells, 'BIGINT')}, cell -> cell >= {self.top * len(slots)})"

    def split(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split feature vectors into level indices and numeric values with an intercept column."""
        features = to_matrix(vectors)
        numeric = np.column_stack(
            [features[:, ~self.is_categorical], np.ones(len(features))]
        )
        return (
            np.minimum(features[:, self.is_categorical], self.top).astype(np.intp),
            numeric,
        )

    def times(self, level_indices, numeric, dense: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.n_unknowns)
        padded[self.kept] = dense
        return (
            padded[level_indices + self.starts].sum(axis=1)
            + numeric @ padded[self.n_levels :]
        )

    def transposed_times(
        self, level_indices, numeric, row_values: np.ndarray
    ) -> np.ndarray:
        weights = row_values.repeat(level_indices.shape[1])
        level_sums = np.bincount(
            (level_indices + self.starts).ravel(), weights, self.n_levels
        )
        return np.concatenate([level_sums, row_values @ numeric])


def _normal_equations(
    rows: DataFrame, design: _DesignLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'WX`` and ``X'Wy`` for the dense coefficients selected by ``design.kept``.

    Levels are counted per pair of bundles, since there are far fewer of those than column pairs.
    The matrix is symmetric, so tasks accumulate only one of each pair of off-diagonal blocks and
    halve the diagonal blocks. Adding the transpose completes it.
    """
    n_levels, mask = design.n_levels, design.kept
    bundles = FeatureBundles(design.sizes, _CODES_PER_BUNDLE)
    layout = [
        (size, *bundles.levels(i, design.starts))
        for i, size in enumerate(bundles.n_codes)
    ]

    def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        level_indices, numeric = design.split(batch["features"])
        weights, labels = (
            batch[name].to_numpy() for name in ("row_weight", "weighted_label")
        )
        codes = bundles.pack(level_indices)
        weighted = np.array([*(numeric.T * weights), labels])
        # Copy once, or ``bincount`` would copy Arrow's read-only array on every call.
        weights = weights.copy()
        for i, (size, positions, members) in enumerate(layout):
            for j, (other_size, other_positions, other_members) in enumerate(
                layout[: i + 1]
            ):
                sums = np.bincount(
                    codes[j] * size + codes[i], weights, other_size * size
                )
                block = unbundle_sums(
                    unbundle_sums(sums.reshape(-1, size), members).T, other_members
                )
                totals[positions[:, None], other_positions] += (
                    block / 2 if j == i else block
                )
            sums = np.array(
                [np.bincount(codes[i], values, size) for values in weighted]
            )
            totals[n_levels:, positions] += unbundle_sums(sums, members)
        totals[n_levels:-1, n_levels:] += weighted[:-1] @ numeric / 2
        totals[-1, n_levels:] += labels @ numeric

    totals = sum_into_array(
        rows, (design.n_unknowns + 1, design.n_unknowns), accumulate
    )
    half_gram = totals[:-1][np.ix_(mask, mask)]
    return half_gram + half_gram.T, totals[-1][mask]


class _RareLevels:
    """Distributed matrix-vector products over the claims with at least one rare level."""

    def __init__(self, rows: DataFrame, design: _DesignLayout):
        rows = rows.selectExpr("*", f"{design.rare_cells_sql} AS cells")
        self._design = design
        self._rows = stage(rows.filter("size(cells) > 0"))
        self.uses = self._rows.withColumn("cell", explode("cells")).drop(
            "features", "cells"
        )

    def respond(self, dense: np.ndarray, rare: DataFrame, n_rare: int) -> DataFrame:
        """Sum the terms of ``X'WX direction`` involving a rare level into a ``response`` per cell.

        Dense coefficients get negative cell IDs, which index the dense array from the end.
        """
        design = self._design

        def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                level_indices, numeric = design.split(batch["features"])
                weights = batch["row_weight"].to_numpy()
                rare_fit = weights * batch["from_rare"].to_numpy()
                fitted = rare_fit + weights * design.times(
                    level_indices, numeric, dense
                )
                row_idx = batch["cells"].value_parent_indices().to_numpy()
                yield pa.record_batch(
                    {"cell": batch["cells"].flatten(), "term": fitted[row_idx]}
                )
                product = design.transposed_times(level_indices, numeric, rare_fit)[
                    design.kept
                ]
                yield pa.record_batch(
                    {"cell": np.arange(-len(product), 0), "term": product}
                )

        joined = lookup_join(
            self.uses, rare.select("cell", "direction"), ["cell"], 16 * n_rare
        )
        row_sums = joined.groupBy("row").agg(F.sum("direction").alias("from_rare"))
        terms = self._rows.join(row_sums, "row").mapInArrow(
            multiply, "cell bigint, term double"
        )
        return terms.groupBy("cell").agg(F.sum("term").alias("response"))


def _solve_conjugate_gradient(
    gram: np.ndarray, rhs: np.ndarray, levels: _RareLevels, penalty: float
) -> tuple[np.ndarray, DataFrame]:
    """Solve for the dense coefficients and the ``weight`` of each rare ``cell``.

    Each solver vector has two parts: a NumPy array for the dense coefficients and a DataFrame
    column for the rare levels.
    """
    # Avoid ``inv``: it deadlocks on some OpenBLAS builds after the process forks to start the JVM.
    inverse = np.linalg.pinv(gram, hermitian=True)
    scaled = col("residual") / col("diagonal")
    rare = stage(
        levels.uses.groupBy("cell")
        .agg(
            (F.sum("row_weight") + penalty).alias("diagonal"),
            F.sum("weighted_label").alias("residual"),
        )
        .withColumns({"weight": lit(0.0), "direction": scaled})
    )
    n_rare, solution, residual, direction = rare.count(), 0 * rhs, rhs, inverse @ rhs

    def compute_sq_norm() -> float:
        return (
            residual @ inverse @ residual
            + rare.agg(F.sum(scaled * rare.residual)).first()[0]
        )

    sq_norm = initial_sq_norm = compute_sq_norm()
    for _ in range(_MAX_ITERATIONS):
        if sq_norm <= initial_sq_norm * _RELATIVE_RESIDUAL**2:
            return solution, rare.select("cell", "weight")
        joined = stage(
            levels.respond(direction, rare, n_rare).join(rare, "cell", "left")
        )
        dense_product = gram @ direction
        for cell, term in (
            joined.filter("cell < 0").select("cell", "response").collect()
        ):
            dense_product[cell] += term
        rare, product = joined.filter("cell >= 0"), col("response") + penalty * col(
            "direction"
        )
        curvature = (
            direction @ dense_product
            + rare.agg(F.sum(product * rare.direction)).first()[0]
        )
        alpha = float(sq_norm / curvature)
        solution, residual = (
            solution + alpha * direction,
            residual - alpha * dense_product,
        )
        rare = rare.withColumn("weight", col("weight") + alpha * col("direction"))
        rare = rare.withColumn("residual", col("residual") - alpha * product)
        sq_norm, previous_sq_norm = compute_sq_norm(), sq_norm
        beta = float(sq_norm / previous_sq_norm)
        direction = inverse @ residual + beta * direction
        rare = rare.withColumn("direction", scaled + beta * col("direction")).drop(
            "response"
        )
    raise ConvergenceError(
        f"the level effects did not converge in {_MAX_ITERATIONS} iterations"
    )


@dataclass(frozen=True, eq=False)
class Effects:
    """Model coefficients: a dense array (intercept last) and a ``weight`` per rare ``cell``."""

    dense: np.ndarray
    rare: DataFrame | None = None

    def plus(self, other: Effects, scale: float) -> Effects:
        dense = self.dense + scale * other.dense
        if other.rare is None:
            return Effects(dense, self.rare)
        scaled = other.rare.withColumn("weight", scale * col("weight"))
        terms = union_all(df for df in (self.rare, scaled) if df is not None)
        return Effects(
            dense, stage(terms.groupBy("cell").agg(F.sum("weight").alias("weight")))
        )

    def dot(self, other: Effects) -> float:
        """Return the dot product of all effects and slopes, excluding the intercept."""
        product = float(self.dense[:-1] @ other.dense[:-1])
        if self.rare is None or other.rare is None:
            return product
        joined = self.rare.join(other.rare.withColumnRenamed("weight", "other"), "cell")
        return product + joined.selectExpr("sum(weight * other)").first()[0]


class LevelRegression:
    """Ridge regression on complete claims, staged as ``rows`` for reuse across weighted fits."""

    def __init__(self, labelled: DataFrame, features: FeatureSet):
        self._features = features
        self._design = _DesignLayout.of(features)
        row_id = monotonically_increasing_id().alias("row")
        self.rows = stage(
            features.assemble(labelled).select(row_id, "features", "label")
        )

    def constant(self, intercept: float) -> Effects:
        return Effects(np.append(np.zeros(self._design.kept.sum() - 1), intercept))

    def solve(
        self, rows: DataFrame, level_penalty: float, slope_penalty: float
    ) -> Effects:
        """Fit on ``rows``, which need ``row_weight`` and ``weighted_label`` (weight * label)."""
        design = self._design
        rows = rows.select("row", "features", "row_weight", "weighted_label")
        gram, rhs = _normal_equations(rows, design)
        if not gram[-1, -1]:
            raise NoTrainingRowsError(
                "there are no complete labelled claims to fit effects on"
            )
        n_effects = (design.ranks < design.top).sum()
        n_slopes = (~design.is_categorical).sum()
        gram += np.diag(
            np.repeat([level_penalty, slope_penalty, 0.0], [n_effects, n_slopes, 1])
        )
        if design.kept.all():
            return Effects(np.linalg.solve(gram, rhs))
        rare_levels = _RareLevels(rows, design)
        return Effects(
            *_solve_conjugate_gradient(gram, rhs, rare_levels, level_penalty)
        )

    def with_fitted(self, rows: DataFrame, effects: Effects, output: str) -> DataFrame:
        """Append each row's fitted value under ``effects`` as the ``output`` column."""
        design, dense = self._design, effects.dense

        @arrow_udf("double")
        def predict_dense(vectors: pa.Array) -> pa.Array:
            return pa.array(design.times(*design.split(vectors), dense))

        if effects.rare is None:
            return rows.withColumn(output, predict_dense("features"))
        rare_cells = self.rows.selectExpr(
            "row", f"explode({design.rare_cells_sql}) AS cell"
        )
        joined = lookup_join(rare_cells, effects.rare, ["cell"])
        row_sums = joined.groupBy("row").agg(F.sum("weight").alias("from_rare"))
        fitted = predict_dense("features") + coalesce("from_rare", lit(0.0))
        return (
            rows.join(row_sums, "row", "left")
            .withColumn(output, fitted)
            .drop("from_rare")
        )

    def named(self, effects: Effects) -> DataFrame:
        """Return the effects as ``feature, level_code, weight`` with each level's ``frequency``."""
        spark = self.rows.sparkSession
        design = self._design
        features = self._features
        n_columns = len(design.sizes)
        cells = design.ranks * n_columns + np.arange(n_columns).repeat(design.sizes)
        cells = cells[design.ranks < design.top].tolist()
        dense = create_small_dataframe(
            spark, zip(cells, effects.dense), "cell bigint, weight double"
        )
        column_index = (
            f"array_position({string_array(features.categoricals)}, column_name) - 1"
        )
        cell = expr(f"bigint(idx) * {n_columns} + {column_index}")
        named_effects = (
            features.vocabulary.table.withColumn("cell", cell)
            .join(
                dense if effects.rare is None else dense.unionByName(effects.rare),
                "cell",
            )
            .selectExpr("column_name AS feature", "level_code", "weight", "frequency")
        )
        numeric_columns = [
            slot.column for slot in features.slots if not slot.is_categorical
        ]
        slopes = zip([*numeric_columns, INTERCEPT], effects.dense[len(cells) :])
        named_slopes = create_small_dataframe(
            spark,
            [(name, "", weight) for name, weight in slopes],
            "feature string, level_code string, weight double",
        )
        return named_effects.unionByName(named_slopes, allowMissingColumns=True)


def fit_level_effects(
    labelled: DataFrame, level_penalty: float = 50.0, slope_penalty: float = 1.0
) -> LinearModel:
    """Minimise the sum of squared errors with separate L2 penalties on level effects and slopes.

    All input columns are used, nothing is standardised and the intercept is not penalised.
    """
    regression = LevelRegression(labelled, FeatureSet.fit(labelled, excluded=()))
    rows = regression.rows.selectExpr(
        "*", "1D AS row_weight", "label AS weighted_label"
    )
    effects = regression.solve(rows, level_penalty, slope_penalty)
    return LinearModel(stage(regression.named(effects).drop("frequency")))
