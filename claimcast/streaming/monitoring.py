"""Streaming monitors for the claim feed: predicted loss, data quality and model accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date, trunc, when

from claimcast.functions.gaps import has_missing_values, is_finite
from claimcast.functions.sqltext import quoted
from claimcast.operators.cleaning import drop_incomplete
from claimcast.operators.frames import cached, union_all, filter_computed_not_null
from claimcast.operators.joins import lookup_join
from claimcast.operators.ledger import MESSAGE_ORDER
from claimcast.operators.ordering import latest
from claimcast.operators.pairing import add_up_pair_sums, pair_sums
from claimcast.operators.vocabulary import Vocabulary
from claimcast.plans.inputs import prepare_with_labelled_vocabulary
from claimcast.schema import SEGMENT
from claimcast.sources.models import Model, load_saved_linear
from claimcast.sources.versions import MergedTable
from claimcast.sources.workspace import new_folder_path, stage
from claimcast.streaming.job import StreamJob, deduplicate_stream, is_late, stream_table

SETTLEMENT_HORIZON = timedelta(days=60)


def _get_latest_per_claim_and_day(claims: DataFrame) -> DataFrame:
    return latest(claims, ["report_day", "id"], MESSAGE_ORDER)


def _get_latest_daily_totals(totals: DataFrame) -> DataFrame:
    latest_versions = totals.groupBy("report_day").agg(
        F.max("version").alias("version")
    )
    return totals.join(latest_versions, ["report_day", "version"], "left_semi")


class DailyPredictedLoss(StreamJob):
    """Running totals of predicted loss per reporting day and segment, excluding late messages.

    A correction can lower a maximum or move a claim to another segment, so totals cannot simply be
    incremented. The job stores the latest message per claim and day, and each batch recomputes the
    totals for the days it affects.
    """

    @property
    def _claims(self) -> MergedTable:
        return MergedTable(
            self.versions, "claims", _get_latest_per_claim_and_day, ("report_day", "id")
        )

    @property
    def _totals(self) -> MergedTable:
        return MergedTable(self.versions, "totals", _get_latest_daily_totals)

    def run(self, feed: DataFrame, model: Model) -> None:
        flagged_df = feed.withColumns(
            {
                "late_message": when(is_late(), expr("to_json(struct(*))")),
                "is_incomplete": has_missing_values(feed.schema),
            }
        )
        scored_df = model.score(flagged_df, "loss").selectExpr(
            "to_date(reported_at) AS report_day",
            "id",
            *MESSAGE_ORDER,
            SEGMENT,
            "IF(is_incomplete, NULL, loss) AS loss",
            "late_message",
        )
        self._consume(scored_df, self._write)

    def _write(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            late_df = batch_df.select("message_id", "id", "late_message").dropna()
            self.versions.write(version, "late_messages", late_df)
            valid_df = batch_df.filter(
                "late_message IS NULL AND loss IS NOT NULL"
            ).drop("late_message")
            self._claims.write(version, valid_df)
            days = [
                str(day)
                for (day,) in valid_df.select("report_day").distinct().collect()
            ]
        # Use date literals so that the predicate is pushed down and skips files for other days.
        day_filter = (
            f"report_day IN ({', '.join(f'DATE {day!r}' for day in days) or 'NULL'})"
        )
        totals = (
            self._claims.read(version)
            .filter(day_filter)
            .groupBy("report_day", SEGMENT)
            .agg(
                count("*").alias("n_claims"),
                F.sum("loss").alias("total_loss"),
                F.max("loss").alias("max_loss"),
            )
        )
        self._totals.write(version, totals.withColumn("version", lit(version)))

    def late_messages(self) -> DataFrame:
        """Return the distinct late messages, with their payloads as JSON."""
        return self.versions.read_appended("late_messages").distinct()

    def results(self) -> DataFrame:
        return self._totals.read().drop("version")


def stream_daily_predicted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved linear model's predicted loss by reporting day and segment."""
    job = DailyPredictedLoss(spark, new_folder_path(spark, "daily-loss"))
    job.run(
        stream_table(spark, data_dir, "claim_feed"), load_saved_linear(spark, data_dir)
    )
    return job.results()


class AccuracyMonitor(StreamJob):
    """Weekly error metrics for streamed predictions against subsequent settlements.

    Either side of a pair may arrive first, and arbitrarily late. Past events are therefore stored
    in a table rather than in stream-stream join state. This lets each batch prune them by time and
    claim, and avoids skew from claims with very many events.
    """

    @property
    def _events(self) -> MergedTable:
        return MergedTable(self.versions, "events", sort_by=("at", "id", "event_id"))

    @property
    def _weeks(self) -> MergedTable:
        return MergedTable(self.versions, "weekly_sums", add_up_pair_sums)

    def run(self, feed: DataFrame, settlements: DataFrame, model: Model) -> None:
        scored_df = filter_computed_not_null(
            model.score(drop_incomplete(feed), "amount"), "amount"
        )
        predictions = scored_df.selectExpr(
            "true AS is_prediction",
            "message_id AS event_id",
            "id",
            "reported_at AS at",
            "amount",
        )
        outcomes = settlements.filter(is_finite("loss")).selectExpr(
            "false AS is_prediction",
            "entry_id AS event_id",
            "id",
            "settled_at AS at",
            "loss AS amount",
        )
        events = predictions.unionByName(outcomes)
        self._consume(
            deduplicate_stream(events, "is_prediction", "event_id"), self._write
        )

    def _earlier_events(self, new_df: DataFrame, version: int) -> DataFrame:
        """Read past events for the batch's claims within the settlement horizon of its months."""
        time_filters = ["false"]
        for (month,) in (
            new_df.select(trunc(to_date("at"), "month")).dropna().distinct().collect()
        ):
            start = month - SETTLEMENT_HORIZON
            end = month + timedelta(31) + SETTLEMENT_HORIZON
            time_filters.append(
                f"at BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
            )
        past_df = self._events.read(version - 1).filter(" OR ".join(time_filters))
        claim_ids = new_df.select("id", lit(True).alias("is_touched")).distinct()
        return stage(
            lookup_join(past_df, claim_ids, ["id"])
            .filter("is_touched")
            .drop("is_touched")
        )

    def _write(self, batch_df: DataFrame, version: int) -> None:
        stored_df = self._events.write(
            version, batch_df.withColumn("version", lit(version))
        )
        new_df = stored_df.filter(col("version") == version)
        join_inputs = [(new_df, new_df)]
        if version:
            # Count each pair once, in the batch where its second event arrives.
            past_df = self._earlier_events(new_df, version)
            join_inputs = [(new_df, new_df.unionByName(past_df)), (past_df, new_df)]
        week = trunc(to_date("at"), "week")
        weekly_sums = (
            pair_sums(
                prediction_side.filter("is_prediction"),
                settlement_side.filter("NOT is_prediction"),
                SETTLEMENT_HORIZON,
                week,
            )
            for prediction_side, settlement_side in join_inputs
        )
        self._weeks.write(version, union_all(weekly_sums))

    def results(self) -> DataFrame:
        return self._weeks.read().selectExpr(
            "period AS week_start",
            "n_pairs",
            "outcome_sum / n_pairs AS mean_loss",
            "prediction_sum / n_pairs AS mean_prediction",
            "sqrt(squared_error_sum / n_pairs) AS rmse",
            "abs_error_sum / n_pairs AS mae",
        )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved linear model's weekly error metrics against settlements within 60 days."""
    job = AccuracyMonitor(spark, new_folder_path(spark, "accuracy"))
    job.run(
        stream_table(spark, data_dir, "claim_feed"),
        stream_table(spark, data_dir, "claim_settlements"),
        load_saved_linear(spark, data_dir),
    )
    return job.results()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    count_columns = [name for name in counts.columns if name != "received_day"]
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    return counts.groupBy("received_day").agg(*sums)


class InputQualityMonitor(StreamJob):
    """Daily counts of deliveries and of messages that are incomplete, late or have unseen levels."""

    @property
    def _days(self) -> MergedTable:
        return MergedTable(self.versions, "daily_counts", _sum_daily_counts)

    def run(self, feed: DataFrame, vocabulary: Vocabulary) -> None:
        day = to_date("received_at").alias("received_day")
        unseen_sql = " OR ".join(
            f"({quoted(name)} IS NOT NULL AND {vocabulary.lookup.sql(name)} IS NULL)"
            for name in vocabulary.columns
        )
        flags = {
            "n_messages": lit(True),
            "n_incomplete": has_missing_values(feed.schema),
            "n_unseen": col("has_unseen"),
            "n_late": is_late(),
        }
        flagged_df = vocabulary.lookup.append(
            feed, {"has_unseen": unseen_sql or "false"}
        ).select(
            "message_id",
            day,
            *(flag.cast("int").alias(name) for name, flag in flags.items()),
        )
        messages = deduplicate_stream(flagged_df, "message_id").drop("message_id")
        deliveries = feed.select(day, lit(1).alias("n_deliveries"))
        counts = deliveries.unionByName(messages, allowMissingColumns=True)
        self._consume(
            counts, lambda batch_df, version: self._days.write(version, batch_df)
        )

    def results(self) -> DataFrame:
        return self._days.read()


def stream_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming claims per day that jobs would drop or that have levels unseen in training."""
    job = InputQualityMonitor(spark, new_folder_path(spark, "input-quality"))
    vocabulary = prepare_with_labelled_vocabulary(spark, data_dir).features.vocabulary
    job.run(stream_table(spark, data_dir, "claim_feed"), vocabulary)
    return job.results()
