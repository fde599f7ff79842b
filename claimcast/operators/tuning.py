"""Cross-validated grid search for linear and tree models."""

from __future__ import annotations

import hashlib
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt

from claimcast.errors import NoTrainingRowsError
from claimcast.operators.features import FeatureSet
from claimcast.operators.frames import run_in_parallel
from claimcast.operators.least_squares import ElasticNet, LinearFit, fit_elastic_net
from claimcast.operators.moments import Moments, moments_by
from claimcast.operators.tree_fitting import (
    Fit,
    Forest,
    TreeSettings,
    cached_vectors,
    validate_cardinality,
    fit_rows,
    fit_vectors,
    max_concurrent_fits,
    should_use_mllib,
)
from claimcast.operators.tree_growth import BinnedClaims
from claimcast.sources import files
from claimcast.sources.workspace import stage

Settings = ElasticNet | TreeSettings

# Join key for a claim's out-of-fold predictions. Duplicate rows share the same key.
ROW_KEY = ("id", "claim_hash", "label")

MAX_CONCURRENT_FITS = 10

# Each running candidate holds its own binned copy of a large table.
MAX_CONCURRENT_CANDIDATES = 3


@dataclass(frozen=True)
class CrossValidationScores:
    """The held-out RMSE of each candidate on each non-empty fold, in grid order.

    If only one fold is non-empty, holding it out leaves no training data, so no fold is scored.
    """

    fold_sizes: Mapping[int, int]
    rmse: Mapping[Settings, Mapping[int, float]]

    def mean_rmse(self, candidate: Settings) -> float | None:
        rmse_by_fold = self.rmse[candidate]
        return statistics.fmean(rmse_by_fold.values()) if rmse_by_fold else None

    def sd_rmse(self, candidate: Settings) -> float | None:
        rmse_by_fold = self.rmse[candidate]
        return statistics.pstdev(rmse_by_fold.values()) if rmse_by_fold else None

    @property
    def best(self) -> Settings:
        """The candidate with the lowest mean RMSE, with ties broken by grid order."""
        return min(self.rmse, key=lambda candidate: self.mean_rmse(candidate) or 0.0)


class LinearSearch:
    """Cross-validation for linear models. All fits and scores share one pass over the claims."""

    def __init__(self, rows: DataFrame, n_folds: int):
        """``rows`` must be assembled claims with a ``label`` and a ``fold`` below ``n_folds``."""
        self._by_fold = moments_by(rows, col("fold"), n_folds)
        if not self._by_fold:
            raise NoTrainingRowsError(
                "there are no complete labelled claims to cross-validate"
            )

    def fit(self, candidate: ElasticNet, held_out: int | None = None) -> LinearFit:
        """Fit the candidate on all folds, excluding ``held_out`` if given."""
        n_features = len(next(iter(self._by_fold.values())).mean) - 1
        train_moments = (
            moments for fold, moments in self._by_fold.items() if fold != held_out
        )
        return fit_elastic_net(sum(train_moments, Moments.empty(n_features)), candidate)

    def score(self, grid: Sequence[ElasticNet]) -> CrossValidationScores:
        folds = self._by_fold if len(self._by_fold) > 1 else {}
        return CrossValidationScores(
            {fold: moments.n_rows for fold, moments in self._by_fold.items()},
            {
                candidate: {
                    fold: self.fit(candidate, fold).rmse(folds[fold]) for fold in folds
                }
                for candidate in grid
            },
        )


def stage_keyed_rows(claims: DataFrame, features: FeatureSet) -> DataFrame:
    """Stage ``fold`` and ``features`` with a ``ROW_KEY`` that is stable across feature sets."""
    keyed = claims.withColumn("claim_hash", expr("xxhash64(*)"))
    return stage(features.assemble(keyed).select(*ROW_KEY, "fold", "features"))


def _group_candidates_by_fit(
    grid: Sequence[TreeSettings],
) -> dict[TreeSettings, list[TreeSettings]]:
    """Group candidates that differ only in ``num_trees``, keyed by the one with the most trees."""
    groups: dict[TreeSettings, list[TreeSettings]] = {}
    for candidate in grid:
        groups.setdefault(replace(candidate, num_trees=0), []).append(candidate)
    return {
        max(group, key=lambda variant: variant.num_trees): group
        for group in groups.values()
    }


class TreeSearch:
    """Resumable cross-validation for tree models.

    Each completed fit checkpoints its scores under ``progress_path``, in a directory named after a
    fingerprint of the rows and folds. A restart on the same input skips completed fits, and a run
    on different input cannot reuse them by mistake.
    """

    def __init__(
        self,
        claims: DataFrame,
        features: FeatureSet,
        progress_path: str,
        keep_predictions: bool = False,
    ):
        """``claims`` must be complete and have ``label`` and ``fold`` columns."""
        self._spark = claims.sparkSession
        self._keep_predictions = keep_predictions
        self.features = features
        self.rows = stage_keyed_rows(claims, features)
        checksum = F.sum(F.hash(*ROW_KEY, "features"))
        folds = sorted(
            map(tuple, self.rows.groupBy("fold").agg(count("*"), checksum).collect())
        )
        if not folds:
            raise NoTrainingRowsError(
                "there are no complete labelled claims to cross-validate"
            )
        self._fold_sizes = {fold: n_rows for fold, n_rows, _ in folds}
        self._scored_folds = list(self._fold_sizes) if len(folds) > 1 else []
        fingerprint = repr((folds, features.slots, keep_predictions)).encode()
        self._folder = f"{progress_path}/{hashlib.sha256(fingerprint).hexdigest()[:20]}"

    def _record_path(self, candidate: TreeSettings, fold: int, name: str) -> str:
        settings = "-".join(
            f"{key}_{value}" for key, value in asdict(candidate).items()
        )
        return f"{self._folder}/{type(candidate).__name__.lower()}-{settings}/fold_{fold}/{name}"

    def _recorded_rmse(self, candidate: TreeSettings, fold: int) -> float | None:
        path = self._record_path(candidate, fold, "rmse.txt")
        if not files.exists(self._spark, path):
            return None
        return float(files.read_text(self._spark, path))

    def _fit_and_record(
        self,
        vectors: DataFrame,
        largest: TreeSettings,
        variants: list[TreeSettings],
        fold: int,
    ) -> None:
        n_rows = sum(self._fold_sizes.values()) - self._fold_sizes[fold]
        model = fit_vectors(
            vectors.filter(col("fold") != fold), n_rows, self.features, largest
        )
        held_out = model.predict_as(vectors.filter(col("fold") == fold), variants).drop(
            "features"
        )
        self._record(held_out, variants, fold)

    def _grow_and_record(
        self, largest: TreeSettings, variants: list[TreeSettings], folds: list[int]
    ) -> None:
        """Fit and checkpoint folds on shared binned rows. Boosted fits also share every pass."""
        validate_cardinality(self.features, largest)
        weights = [variant.tree_weights for variant in variants]
        depth = largest.max_depth
        with BinnedClaims(self.rows, self.features, largest.max_bins, folds) as claims:
            if isinstance(largest, Forest):
                for fold in folds:
                    held_out = claims.forest_predictions(
                        fold, weights, depth, largest.seed
                    )
                    self._record(held_out, variants, fold)
            else:
                for fold, held_out in claims.boosted_predictions(
                    weights, depth
                ).items():
                    self._record(held_out, variants, fold)

    def _record(
        self, held_out: DataFrame, variants: list[TreeSettings], fold: int
    ) -> None:
        if self._keep_predictions:
            held_out = stage(held_out)
        predictions = [col("predictions")[i] for i in range(len(variants))]
        rmse_exprs = (sqrt(avg((pred - col("label")) ** 2)) for pred in predictions)
        scores = held_out.agg(*rmse_exprs).first()
        for candidate, prediction, rmse in zip(variants, predictions, scores):
            if self._keep_predictions:
                oof = held_out.select(*ROW_KEY, prediction.alias("prediction"))
                oof.write.parquet(
                    self._record_path(candidate, fold, "held_out"), mode="overwrite"
                )
            rmse_path = self._record_path(candidate, fold, "rmse.txt")
            files.write_text(self._spark, rmse_path, repr(rmse))

    def score(self, grid: Sequence[TreeSettings]) -> CrossValidationScores:
        """Score every candidate on every fold, sharing one fit across ``num_trees`` values."""
        n_rows = sum(self._fold_sizes.values())
        mllib_jobs = []
        binned_jobs = []
        for largest, variants in _group_candidates_by_fit(grid).items():
            pending_folds = [
                fold
                for fold in self._scored_folds
                if any(
                    self._recorded_rmse(variant, fold) is None for variant in variants
                )
            ]
            if should_use_mllib(largest, n_rows):
                mllib_jobs += [(largest, variants, fold) for fold in pending_folds]
            elif pending_folds:
                binned_jobs.append((largest, variants, pending_folds))
        run_in_parallel(
            self._spark,
            lambda job: self._grow_and_record(*job),
            binned_jobs,
            MAX_CONCURRENT_CANDIDATES,
        )
        if mllib_jobs:
            limits = (
                max_concurrent_fits(self._spark, largest, n_rows)
                for largest in _group_candidates_by_fit(grid)
            )
            parallelism = min(MAX_CONCURRENT_FITS, *limits)
            with cached_vectors(self.rows, n_rows, least_tasks=1) as vectors:
                vectors.count()
                run_in_parallel(
                    self._spark,
                    lambda job: self._fit_and_record(vectors, *job),
                    mllib_jobs,
                    parallelism,
                )
        return CrossValidationScores(
            self._fold_sizes,
            {
                candidate: {
                    fold: self._recorded_rmse(candidate, fold)
                    for fold in self._scored_folds
                }
                for candidate in grid
            },
        )

    def out_of_fold(self, candidate: TreeSettings) -> DataFrame:
        """Return each row's out-of-fold ``prediction``. Requires ``keep_predictions``."""
        paths = (
            self._record_path(candidate, fold, "held_out")
            for fold in self._scored_folds
        )
        return self._spark.read.parquet(*paths)

    def fit(self, candidate: TreeSettings) -> Fit:
        """Fit the candidate on all folds."""
        return fit_rows(self.rows, self.features, candidate)
