"""What the ready-made queries share: the tables of a data folder, and a rule for empty input."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimcast.errors import NoTrainingRowsError
from claimcast.operators.cleaning import clean_labelled, drop_incomplete
from claimcast.operators.features import PreparedClaims, prepare_claims
from claimcast.sources.tables import read_table, create_small_dataframe

Query = Callable[[SparkSession, str], DataFrame]

logger = logging.getLogger(__name__)


def read_claim_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """The labelled and the scoring claims, as they are."""
    return read_table(spark, data_dir, "claims_train"), read_table(
        spark, data_dir, "claims_test"
    )


def read_complete_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labelled(read_table(spark, data_dir, "claims_train"))


def read_complete_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(read_table(spark, data_dir, "claims_test"))


def prepare_with_pooled_vocabulary(
    spark: SparkSession, data_dir: str
) -> PreparedClaims:
    """Complete claims, with levels numbered over the labelled and the scoring table."""
    return prepare_claims(*read_claim_tables(spark, data_dir))


def prepare_with_labelled_vocabulary(
    spark: SparkSession, data_dir: str
) -> PreparedClaims:
    """Complete labelled claims, with levels numbered over them alone."""
    return prepare_claims(read_table(spark, data_dir, "claims_train"))


def empty_without_training_rows(schema: str) -> Callable[[Query], Query]:
    """Let a query answer with no rows where its job would stop for lack of labelled claims."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def answer(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingRowsError as error:
                logger.warning("%s has no result: %s", query.__name__, error)
                return create_small_dataframe(spark, [], schema)

        return answer

    return decorate
