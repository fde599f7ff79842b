"""Build labelled claims from claim messages and their subsequent settlement entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnull,
    lead,
    month,
    spark_partition_id,
    struct,
    year,
)

from claimcast.functions.gaps import is_finite
from claimcast.functions.sqltext import quoted
from claimcast.operators.cleaning import clean_labelled, drop_incomplete
from claimcast.operators.joins import lookup_join, measure_bytes
from claimcast.operators.ordering import first_row_per_group, latest
from claimcast.sources.workspace import stage

MESSAGE_ORDER = ("received_at", "message_id")
ENTRY_ORDER = ("settled_at", "entry_id")
OUTCOMES = ("kept", "updated", "inserted")

# A claim uses about 2 KB of memory during a sort, roughly 20 times its size on disk.
CLAIMS_PER_TASK = 100_000


def current_losses(settlements: DataFrame) -> DataFrame:
    """Return the latest ``loss`` for each claim ``id``; null means the claim was withdrawn."""
    entries = settlements.select("id", "loss", *ENTRY_ORDER)
    return latest(entries, ["id"], ENTRY_ORDER).select("id", "loss")


def settled_cases(feed: DataFrame, settlements: DataFrame) -> DataFrame:
    """Join each claim's latest message to its latest loss as ``label``; drop incomplete rows."""
    latest_messages = latest(feed, ["id"], MESSAGE_ORDER)
    return clean_labelled(latest_messages.join(current_losses(settlements), "id"))


def _estimate_task_count(claims: DataFrame) -> int:
    parallelism = claims.sparkSession.sparkContext.defaultParallelism
    return max(claims.count() // CLAIMS_PER_TASK + 1, parallelism)


def _with_latest_message(claims: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each claim to its latest message, keeping per-task sorts bounded as the feed grows.

    Messages are first deduplicated per input partition to avoid skew from high-volume claims.
    """
    n_partitions = _estimate_task_count(feed)
    messages = feed.withColumn("_source", spark_partition_id())
    for keys in (["id", "_source"], ["id"]):
        messages = latest(
            messages.repartition(n_partitions, *keys), keys, MESSAGE_ORDER
        )
    return messages.drop("_source").join(claims.repartition(n_partitions, "id"), "id")


def apply_settlements(
    labelled: DataFrame, feed: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Merge settlements into the labelled table, adding an ``outcome``: kept, updated or inserted.

    A claim's latest valid entry updates all its rows, or deletes them if the loss is null. Settled
    claims missing from the table are inserted from their latest message. The merge is idempotent:
    reapplying the same ledger leaves the claims unchanged.
    """
    valid_entries = settlements.filter(isnull("loss") | is_finite("loss"))
    updates = stage(
        current_losses(valid_entries).selectExpr(
            "id", "loss AS settled", "true AS has_entry"
        )
    )

    def select_output(df: DataFrame, loss_sql: str, outcome_sql: str) -> DataFrame:
        columns = (
            f"{loss_sql} AS loss" if c == "loss" else quoted(c)
            for c in labelled.columns
        )
        return df.selectExpr(*columns, f"{outcome_sql} AS outcome")

    joined = lookup_join(
        labelled,
        updates,
        ["id"],
        measure_bytes(updates),
        _estimate_task_count(labelled),
    )
    retained = joined.filter("has_entry IS NULL OR settled IS NOT NULL")
    existing_ids = labelled.select("id").distinct()
    newly_settled = updates.filter("settled IS NOT NULL").join(
        existing_ids, "id", "left_anti"
    )
    inserted = _with_latest_message(newly_settled, feed)
    return select_output(
        retained, "coalesce(settled, loss)", "IF(has_entry, 'updated', 'kept')"
    ).unionByName(select_output(inserted, "settled", "'inserted'"))


def month_no(timestamp: str) -> Column:
    """Convert a timestamp column to a sequential calendar month index."""
    return year(timestamp) * 12 + month(timestamp) - 1


def case_history(feed: DataFrame, settlements: DataFrame) -> DataFrame:
    """Join each claim's first message to its point-in-time ``label`` history.

    A row is available for training at the start of each month from ``first_month`` to
    ``last_month``, based on when the data was received. The final label has a null ``last_month``.
    """
    entry = struct(*ENTRY_ORDER, "loss")
    # Aggregate to one row per claim and month so the window stays small regardless of entry count.
    claim_window = Window.partitionBy("id").orderBy("entry_month")
    labels = (
        settlements.groupBy("id", month_no("received_at").alias("entry_month"))
        .agg(F.max(entry).alias("entry"))
        .select(
            "id",
            "entry_month",
            F.max("entry").over(claim_window)["loss"].alias("label"),
            lead("entry_month").over(claim_window).alias("last_month"),
        )
        .filter(is_finite("label"))
    )
    available_month = greatest(
        "entry_month", month_no("received_at"), month_no("reported_at")
    )
    return (
        drop_incomplete(first_row_per_group(feed, ["id"], MESSAGE_ORDER))
        .join(labels, "id")
        .withColumns(
            {
                "first_month": available_month + 1,
                "report_month": month_no("reported_at"),
            }
        )
    )
