"""Data preparation steps that turn raw claim tables into model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimcast import schema
from claimcast.functions.splits import fold_by_id, random_fold, random_split
from claimcast.functions.sqltext import column_array, sum_of
from claimcast.operators.cleaning import (
    count_missing_values,
    drop_incomplete,
    find_duplicate_ids,
)
from claimcast.operators.deliveries import encode_deliveries
from claimcast.operators.features import describe_columns, prepare_claims
from claimcast.operators.frames import run_in_parallel, union_all
from claimcast.operators.target_encoding import TargetEncoder, mean_name
from claimcast.operators.vocabulary import Vocabulary, encoded_name
from claimcast.plans import inputs
from claimcast.plans.families import FOREST
from claimcast.sources.tables import read_input, read_table, table_path


def _read_complete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the complete rows of both tables by column name, tagged with their source table."""
    labelled = inputs.read_complete_labelled(spark, data_dir)
    scoring = inputs.read_complete_scoring(spark, data_dir)
    return labelled.selectExpr("'claims_train' AS table_name", "*").unionByName(
        scoring.selectExpr("'claims_test' AS table_name", "*"), allowMissingColumns=True
    )


def drop_incomplete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both tables that have no missing values, with the loss as ``label``."""
    return _read_complete_claims(spark, data_dir).selectExpr(
        "table_name",
        "id",
        f"{column_array(schema.CATEGORICALS, 'STRING')} AS cats",
        f"{column_array(schema.MEASURES, 'DOUBLE')} AS conts",
        "label",
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column, and how many dropped rows fixing each would recover."""

    def build_report(table_name: str) -> DataFrame:
        missing_counts = count_missing_values(read_table(spark, data_dir, table_name))
        return missing_counts.select(lit(table_name).alias("table_name"), "*")

    return union_all(
        run_in_parallel(spark, build_report, ["claims_train", "claims_test"], at_once=2)
    )


def repeated_claim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate claim ids within or across tables, and whether their values conflict."""
    return find_duplicate_ids(*inputs.read_claim_tables(spark, data_dir))


def split_and_fold_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled claims to a seeded 75/25 split, and training rows to ten folds."""
    return (
        inputs.read_complete_labelled(spark, data_dir)
        .select("id", "label", random_split().alias("split"))
        .withColumn("fold", when(col("split") == "training", random_fold()))
    )


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected features, their slots, and columns with more levels than tree bins."""
    return describe_columns(
        *inputs.read_claim_tables(spark, data_dir), FOREST.max_levels
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each level's frequency and index over the combined labelled and scoring claims."""
    claims = _read_complete_claims(spark, data_dir)
    return Vocabulary.fit(claims, schema.categorical_columns(claims)).table


def _encoded_array_sql(vocabulary: Vocabulary) -> str:
    return (
        f"{column_array(map(encoded_name, vocabulary.columns), 'DOUBLE')} AS idx_cats"
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical value in the complete claims as its frequency rank."""
    claims = _read_complete_claims(spark, data_dir)
    vocabulary = Vocabulary.fit(claims, schema.categorical_columns(claims))
    return vocabulary.encode(claims).selectExpr(
        "table_name", "id", _encoded_array_sql(vocabulary)
    )


def encode_with_training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all scoring claims with the training vocabulary; unseen and null levels rank last."""
    vocabulary = inputs.prepare_with_labelled_vocabulary(
        spark, data_dir
    ).features.vocabulary
    unknown_flags = [
        f"int({encoded_name(c)} = {vocabulary.n_levels(c)}D)"
        for c in vocabulary.columns
    ]
    return vocabulary.encode(read_table(spark, data_dir, "claims_test")).selectExpr(
        "id", _encoded_array_sql(vocabulary), f"{sum_of(unknown_flags)} AS n_unknown"
    )


def encode_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete messages in daily batches, rejecting any batch with an unseen level."""
    vocabulary = inputs.prepare_with_pooled_vocabulary(
        spark, data_dir
    ).features.vocabulary
    messages = drop_incomplete(read_table(spark, data_dir, "claim_feed")).selectExpr(
        "message_id", "id", "to_date(received_at) AS received_day", *vocabulary.columns
    )
    return encode_deliveries(messages, vocabulary, "received_day")


def with_target_encodings(
    labelled: DataFrame,
    scoring: DataFrame,
    columns: Sequence[str] = schema.HIGH_CARDINALITY_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Add a target-encoded feature per given column to the complete claims of both tables."""
    labelled = drop_incomplete(schema.validate_labelled(labelled))
    scoring = drop_incomplete(schema.validate_scoring(scoring, labelled))
    labelled_with_folds = labelled.withColumns(
        {"label": col("loss"), "fold": fold_by_id()}
    )
    encoder = TargetEncoder.fit(labelled_with_folds, columns)
    return encoder.encode(labelled, fold_by_id()), encoder.encode(scoring)


def target_encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode high-cardinality columns as smoothed out-of-fold mean losses."""
    labelled, scoring = with_target_encodings(
        *inputs.read_claim_tables(spark, data_dir)
    )
    labelled = labelled.withColumns(
        {"table_name": lit("claims_train"), "fold": fold_by_id()}
    )
    scoring = scoring.withColumn("table_name", lit("claims_test"))
    return labelled.unionByName(scoring, allowMissingColumns=True).select(
        "table_name", "id", "fold", *map(mean_name, schema.HIGH_CARDINALITY_COLUMNS)
    )


def run_preparation_job(
    spark: SparkSession, labelled_path: str, scoring_path: str
) -> DataFrame:
    """Read, validate, clean, split and encode claims from tables or CSV files with headers."""
    prepared = prepare_claims(
        read_input(spark, labelled_path), read_input(spark, scoring_path)
    )
    return prepared.feature_rows(random_split())


def prepare_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training, validation and scoring rows with the feature arrays used in training."""
    paths = table_path(data_dir, "claims_train"), table_path(data_dir, "claims_test")
    return run_preparation_job(spark, *paths)
