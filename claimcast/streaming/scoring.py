"""Streaming jobs that score claims from the message feed or from incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimcast.operators import claim_files
from claimcast.operators.cleaning import drop_incomplete
from claimcast.operators.frames import cached
from claimcast.operators.ledger import MESSAGE_ORDER
from claimcast.operators.ordering import latest
from claimcast.plans.scoring import score_with_status
from claimcast.sources.files import escape_glob
from claimcast.sources.lines import number_lines
from claimcast.sources.models import Model, load_saved_linear, load_saved_trees
from claimcast.sources.tables import read_table, write_predictions
from claimcast.sources.versions import MergedTable
from claimcast.sources.workspace import new_folder_path
from claimcast.streaming.job import StreamJob, deduplicate_stream, stream_table

MAX_FILES_PER_BATCH = 1_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class MessageScoring(StreamJob):
    """Score each message exactly once, even with duplicate or late deliveries."""

    def run(self, feed: DataFrame, model: Model) -> None:
        # Score before deduplicating so the shuffle carries results rather than full claims.
        results = score_with_status(feed, model).select(
            "message_id", "id", "status", "loss", "first_gap", "unscored_claim"
        )
        self._consume(deduplicate_stream(results, "message_id"), self._write)

    def _write(self, batch: DataFrame, version: int) -> None:
        with cached(batch):
            scored = batch.filter("status = 'scored'").select(
                "message_id", "id", "loss"
            )
            unscored = batch.filter("status != 'scored'").drop("loss")
            self.versions.write(version, "predictions", scored)
            self.versions.write(version, "quarantine", unscored)

    def predictions(self) -> DataFrame:
        return self.versions.read_appended("predictions")

    def quarantine(self) -> DataFrame:
        return self.versions.read_appended("quarantine")

    def results(self) -> DataFrame:
        """Return ``message_id, id, status, loss`` for every message processed so far."""
        scored = self.predictions().withColumn("status", lit("scored"))
        combined = scored.unionByName(self.quarantine(), allowMissingColumns=True)
        return combined.select("message_id", "id", "status", "loss")


def stream_score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the saved linear model. ``status`` explains any missing prediction."""
    job = MessageScoring(spark, new_folder_path(spark, "scored-messages"))
    job.run(
        stream_table(spark, data_dir, "claim_feed"), load_saved_linear(spark, data_dir)
    )
    return job.results()


class FileScoring(StreamJob):
    """Score the complete lines of each incoming ``test*`` file once and export them as CSV."""

    prefix = "test"

    def watch_folder(self, input_dir: str, model: Model) -> None:
        """Watch a directory for new CSV files, which must be added atomically.

        The stream only lists paths. Each micro-batch reads the files in blocks, so any size works.
        """
        file_listing = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .options(
                pathGlobFilter=f"{self.prefix}*", maxFilesPerTrigger=MAX_FILES_PER_BATCH
            )
            # Process newly delivered files even if they have an old modification time.
            .option("maxFileAge", "36500d")
            .load(input_dir)
        )

        def process_batch(batch: DataFrame, version: int) -> None:
            # The file source lists files twice if another name in the batch looks like a glob.
            paths = sorted({escape_glob(path) for (path,) in batch.collect()})
            self._write(number_lines(self.spark, paths), model, version)

        self._consume(file_listing.select("path"), process_batch)

    def score_lines(self, lines: DataFrame, model: Model) -> None:
        """Score an unordered stream of numbered lines, buffering each until its header arrives."""
        headers = MergedTable(self.versions, "headers")

        def process_batch(batch: DataFrame, version: int) -> None:
            headers.write(version, batch.filter("line_no = 1"))
            seen_headers = headers.read(version)
            body = batch.filter("line_no > 1")
            if version:
                body = body.unionByName(self.versions.read("waiting", version - 1))
            self.versions.write(
                version, "waiting", body.join(seen_headers, "file_name", "left_anti")
            )
            self._write(body.unionByName(seen_headers), model, version)

        self._consume(
            lines.filter(col("file_name").startswith(self.prefix)), process_batch
        )

    def _write(self, lines: DataFrame, model: Model, version: int) -> None:
        valid_lines = claim_files.parse_lines(lines).filter("width_ok AND is_complete")
        scored = model.score(claim_files.as_claims(valid_lines).drop("loss"), "loss")
        scored = scored.select("file_name", "line_no", "id", "loss")
        stored = self.versions.write(version, "scored_lines", scored).filter(
            "loss IS NOT NULL"
        )
        write_predictions(stored, self.versions.path(version, "predictions"))

    def results(self) -> DataFrame:
        """Return ``file_name, line_no, id, loss`` for every line scored so far."""
        return self.versions.read_appended("scored_lines").filter("loss IS NOT NULL")


def stream_score_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid line of the incoming scoring files with the saved boosted model."""
    job = FileScoring(spark, new_folder_path(spark, "scored-files"))
    model = load_saved_trees(spark, data_dir, "boosted")
    job.score_lines(stream_table(spark, data_dir, "claim_file_lines"), model)
    return job.results()


class CurrentPredictions(StreamJob):
    """Maintain one prediction per claim by upserting its latest message over the batch scores."""

    first_version = 1

    @property
    def _table(self) -> MergedTable:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest(df, ["id"], MESSAGE_ORDER)

        return MergedTable(self.versions, "predictions", get_latest_records)

    def run(self, initial_claims: DataFrame, feed: DataFrame, model: Model) -> None:
        """Seed the table from ``initial_claims`` on the first run only, then upsert the feed."""
        messages = model.score(drop_incomplete(feed), "loss").select(
            "id", "loss", *MESSAGE_ORDER
        )
        if not self.versions.is_published(0):
            null_message_columns = {
                name: lit(None).cast(messages.schema[name].dataType)
                for name in MESSAGE_ORDER
            }
            scored = model.score(drop_incomplete(initial_claims), "loss")
            initial_predictions = scored.groupBy("id").agg(F.max("loss").alias("loss"))
            self._table.write(0, initial_predictions.withColumns(null_message_columns))
            self.versions.publish(0)
        self._consume(
            messages, lambda batch, version: self._table.write(version, batch)
        )

    def results(self) -> DataFrame:
        """Return ``id, loss`` and the source ``message_id``, if any, for each prediction."""
        return self._table.read().select("id", "loss", "message_id")


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved boosted model's prediction per claim after all messages and corrections."""
    job = CurrentPredictions(spark, new_folder_path(spark, "current-predictions"))
    job.run(
        read_table(spark, data_dir, "claims_test"),
        stream_table(spark, data_dir, "claim_feed"),
        load_saved_trees(spark, data_dir, "boosted"),
    )
    return job.results()
