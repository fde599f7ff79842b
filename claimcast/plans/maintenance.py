"""Keep the labelled table, the vocabulary and the published model up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimcast import schema
from claimcast.errors import ModelError, NoTrainingRowsError
from claimcast.functions.gaps import has_missing_values
from claimcast.functions.sqltext import column_array
from claimcast.operators.cleaning import drop_incomplete
from claimcast.operators.features import prepare_claims
from claimcast.operators.ledger import (
    MESSAGE_ORDER,
    OUTCOMES,
    apply_settlements,
    settled_cases,
)
from claimcast.operators.tree_fitting import Boosting, TreeSettings, fit_trees
from claimcast.operators.tree_model import TreeModel
from claimcast.operators.vocabulary import Vocabulary
from claimcast.plans import inputs
from claimcast.sources.models import load_model, save_model, load_saved_trees
from claimcast.sources.tables import read_table, create_small_dataframe
from claimcast.sources.versions import Versions
from claimcast.sources.workspace import new_folder_path, stage

_LEDGER_TABLES = ("claims_train", "claim_feed", "claim_settlements")


class SettledClaims:
    """The labelled table with ledger settlements applied. Readers never see a partial write."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Versions(spark, folder)

    def read(self) -> DataFrame:
        """Read the current claims, with exactly the columns of the labelled table."""
        path = self._versions.path(self._versions.latest(), "claims.parquet")
        return self._versions.spark.read.parquet(path, recursiveFileLookup=True)

    def merge(
        self, labelled: DataFrame, feed: DataFrame, settlements: DataFrame
    ) -> DataFrame:
        """Publish ``labelled`` with the ledger applied; return it with each row's ``outcome``."""
        merged = stage(apply_settlements(labelled, feed, settlements))
        version = self._versions.next_version()
        path = self._versions.path(version, "claims.parquet")
        # The outcome is stored only in the partition path, so the files contain only claim columns.
        # Write each partition separately, because ``partitionBy`` would sort all claims in a task.
        for outcome in OUTCOMES:
            claims = merged.filter(col("outcome") == outcome).drop("outcome")
            claims.write.parquet(f"{path}/outcome={outcome}", mode="overwrite")
        self._versions.publish(version)
        return self._versions.spark.read.schema(merged.schema).parquet(path)


def merge_settled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert settled claims into the labelled table and remove withdrawn claims."""
    tables = (read_table(spark, data_dir, name) for name in _LEDGER_TABLES)
    merged = SettledClaims(spark, new_folder_path(spark, "settled-claims")).merge(
        *tables
    )
    return merged.selectExpr(
        "id",
        f"{column_array(schema.CATEGORICALS, 'STRING')} AS cats",
        f"{column_array(schema.MEASURES, 'DOUBLE')} AS conts",
        "loss",
        "outcome",
    )


class StoredVocabulary:
    """A persisted vocabulary, updated incrementally from the feed by tracking message ids."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Versions(spark, folder)

    def start(self, labelled: DataFrame, scoring: DataFrame) -> None:
        """Fit the initial vocabulary on both claim tables, unless one is already published."""
        if not self._versions.published():
            vocabulary = prepare_claims(
                labelled, scoring, excluded=()
            ).features.vocabulary
            self._versions.publish_tables(levels=vocabulary.table)

    def merge(self, feed: DataFrame) -> None:
        """Add level counts from complete, unprocessed messages, preserving existing indices."""
        columns = schema.categorical_columns(feed)
        messages = drop_incomplete(feed).selectExpr(*MESSAGE_ORDER, *columns).distinct()
        if merge_versions := self._versions.published()[1:]:
            processed_ids = self._versions.read_appended("messages", merge_versions)
            messages = messages.join(processed_ids, "message_id", "left_anti")
        messages = stage(messages)
        if messages.count():
            vocabulary = Vocabulary(self._versions.read("levels"), columns)
            self._versions.publish_tables(
                levels=vocabulary.extended(messages, MESSAGE_ORDER),
                messages=messages.select("message_id"),
            )

    def read(self) -> DataFrame:
        """Read the current levels; ``is_new`` flags those absent from the initial vocabulary."""
        join_keys = ["column_name", "level_code"]
        initial = self._versions.read("levels", 0).select(
            *join_keys, lit(False).alias("is_new")
        )
        current = (
            self._versions.read("levels")
            .join(initial, join_keys, "left")
            .fillna(True, "is_new")
        )
        return current.select(*join_keys, "idx", "frequency", "is_new")


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's levels to the vocabulary, preserving the indices that models rely on."""
    store = StoredVocabulary(spark, new_folder_path(spark, "vocabulary"))
    store.start(*inputs.read_claim_tables(spark, data_dir))
    store.merge(read_table(spark, data_dir, "claim_feed"))
    return store.read()


def _build_evaluation_set(
    messages: DataFrame, settlements: DataFrame, *scores: str
) -> DataFrame:
    """Join each claim's latest scores to its settlement.

    Feature columns are pruned first, because finding the latest message sorts the feed twice.
    """
    return settled_cases(
        messages.select("id", *MESSAGE_ORDER, "is_complete", *scores), settlements
    )


def run_champion_challenger(
    labelled: DataFrame,
    feed: DataFrame,
    settlements: DataFrame,
    model_path: str,
    settings: TreeSettings = Boosting(),
) -> DataFrame:
    """Train a challenger and promote it only if it beats the champion's RMSE on settled claims.

    The challenger is saved under ``<model_path>/candidates`` either way. Promotion is the last
    step, so an interrupted job leaves the champion unchanged.
    """
    spark = labelled.sparkSession
    champion = load_model(spark, model_path)
    if not isinstance(champion, TreeModel):
        raise ModelError(
            "the current model must be a tree model, which can score every claim"
        )
    # The flag is null if any value is missing, so a claim whose latest message is incomplete
    # is still dropped.
    messages = feed.withColumn(
        "is_complete", when(~has_missing_values(feed.schema), True)
    )
    messages = champion.score(messages, "saved")
    prepared = prepare_claims(labelled)
    features = prepared.features.with_at_most(settings.max_bins)
    try:
        fit = fit_trees(prepared.labelled, features, settings)
    except NoTrainingRowsError:
        challenger, eval_set = None, _build_evaluation_set(
            messages, settlements, "saved"
        )
        eval_set = eval_set.withColumn("retrained", lit(None).cast("double"))
    else:
        save_model(fit.to_model(), f"{model_path}/candidates")
        challenger = load_model(spark, f"{model_path}/candidates")
        messages = challenger.score(messages, "retrained")
        eval_set = _build_evaluation_set(messages, settlements, "saved", "retrained")

    comparison = eval_set.selectExpr(
        "count(*) AS n_cases",
        "avg(label) AS mean_loss",
        "sqrt(avg(pow(saved - label, 2))) AS saved_rmse",
        "avg(abs(saved - label)) AS saved_mae",
        "sqrt(avg(pow(retrained - label, 2))) AS retrained_rmse",
        "avg(abs(retrained - label)) AS retrained_mae",
    ).selectExpr("*", "(retrained_rmse < saved_rmse) IS TRUE AS promoted")
    result = comparison.first()
    if result.promoted:
        save_model(challenger, model_path)
    return create_small_dataframe(spark, [result], comparison.schema.toDDL())


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a retrained boosted model beats the saved one on newly settled claims."""
    model_path = new_folder_path(spark, "published-model")
    save_model(load_saved_trees(spark, data_dir, "boosted"), model_path)
    tables = (read_table(spark, data_dir, name) for name in _LEDGER_TABLES)
    return run_champion_challenger(*tables, model_path)
