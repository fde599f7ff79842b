"""Incrementally refit the linear model on a stream of labelled claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast import schema
from claimcast.operators.cleaning import clean_labelled, drop_incomplete
from claimcast.operators.features import FeatureSet
from claimcast.operators.least_squares import ElasticNet, fit_elastic_net
from claimcast.operators.linear_model import LinearModel, named_coefficients
from claimcast.operators.moments import Moments, total_moments
from claimcast.operators.vocabulary import Vocabulary
from claimcast.sources.models import PARAMETERS
from claimcast.sources.tables import read_table, create_small_dataframe
from claimcast.sources.versions import Versions
from claimcast.sources.workspace import new_folder_path
from claimcast.streaming.job import StreamJob, stream_table


class LinearRefit(StreamJob):
    """Refit after every batch from running moments, so that no claim is read twice.

    The result is equivalent to a full fit on all claims seen so far. The job's output folder can be
    loaded with ``load_model``.
    """

    def _features(self, vocabulary_df: DataFrame) -> FeatureSet:
        """Build the feature set, saving the first run's vocabulary as the moments depend on it."""
        store = Versions(self.spark, f"{self.versions.folder}/numbering")
        columns = [
            c
            for c in schema.input_columns(vocabulary_df)
            if c not in schema.HIGH_CARDINALITY_COLUMNS
        ]
        categoricals = list(filter(schema.is_categorical, columns))
        if store.published():
            return FeatureSet(
                tuple(columns), Vocabulary(store.read("vocabulary"), categoricals)
            )
        vocabulary = Vocabulary.fit(drop_incomplete(vocabulary_df), categoricals)
        store.publish_tables(vocabulary=vocabulary.table)
        return FeatureSet(tuple(columns), vocabulary)

    def run(
        self,
        labelled: DataFrame,
        vocabulary_df: DataFrame,
        params: ElasticNet = ElasticNet(),
    ) -> None:
        """Refit with levels indexed by frequency in ``vocabulary_df``; unseen levels rank last."""
        features = self._features(vocabulary_df)

        def refit(batch_df: DataFrame, version: int) -> None:
            moments = total_moments(batch_df, len(features.columns))
            if version:
                moments += Moments.from_bytes(
                    self.versions.read("moments", version - 1).first()[0]
                )
            fit = fit_elastic_net(moments, params)
            coefficients = create_small_dataframe(
                self.spark,
                [(*row, moments.n_rows) for row in named_coefficients(fit, features)],
                "feature string, coefficient double, n_rows bigint",
            )
            moments_df = create_small_dataframe(
                self.spark, [(moments.to_bytes(),)], "moments binary"
            )
            self.versions.write(version, "moments", moments_df)
            self.versions.write(version, "coefficients", coefficients.coalesce(1))
            self.versions.write(
                version, PARAMETERS, LinearModel.from_fit(fit, features).table
            )

        training_df = features.assemble(clean_labelled(labelled)).select(
            "features", "label"
        )
        self._consume(training_df, refit)

    def results(self) -> DataFrame:
        """Return the latest ``feature, coefficient`` rows and the training row count ``n_rows``."""
        return self.versions.read("coefficients")


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model on the labelled claim stream and return its final coefficients."""
    job = LinearRefit(spark, new_folder_path(spark, "refitted-model"))
    vocabulary_df = read_table(spark, data_dir, "claims_test")
    job.run(stream_table(spark, data_dir, "claims_train"), vocabulary_df)
    return job.results()
