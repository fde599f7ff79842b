"""Compute point-in-time reserves for the claims that are open at each month end."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from claimcast.functions.gaps import has_missing_values, is_finite
from claimcast.operators.ledger import ENTRY_ORDER, MESSAGE_ORDER
from claimcast.sources.models import Model

OPEN_CLAIMS_SCHEMA = "id bigint, reserve double, paid_later double, close_month date"


def _month_received() -> Column:
    return trunc(to_date("received_at"), "month")


def months_with_messages(feed: DataFrame) -> list[date]:
    """Return the first day of every month in which a message was received."""
    return sorted(
        month for (month,) in feed.select(_month_received()).distinct().collect()
    )


def _closures(settlements: DataFrame) -> DataFrame:
    """Return the month of each claim's first valid settlement and its final paid amount."""
    final_loss = F.max(struct(*ENTRY_ORDER, "loss"))["loss"]
    return (
        settlements.filter(isnull("loss") | is_finite("loss"))
        .groupBy("id")
        .agg(
            F.min(_month_received()).alias("closed_in"),
            coalesce(final_loss, lit(0.0)).alias("paid_later"),
        )
    )


def _valuations(feed: DataFrame, model: Model) -> DataFrame:
    """Return each claim's ``reserve`` per ``month`` with a message, valid until ``next_month``.

    Messages are scored before the shuffle, so only the score is shuffled, not the feature columns.
    Pre-aggregation limits the window to one row per claim and month, regardless of message count.
    """
    scored = model.score(
        feed.withColumn("is_complete", ~has_missing_values(feed.schema)), "reserve"
    )
    valuation = when(col("is_complete"), struct(*MESSAGE_ORDER, "reserve"))
    claim_window = Window.partitionBy("id").orderBy("month")
    return (
        scored.groupBy("id", _month_received().alias("month"))
        .agg(F.max(valuation).alias("valuation"))
        .select(
            "id",
            "month",
            lead("month").over(claim_window).alias("next_month"),
            F.max("valuation").over(claim_window)["reserve"].alias("reserve"),
        )
    )


def open_claims(
    feed: DataFrame, settlements: DataFrame, model: Model, months: Collection[date]
) -> DataFrame:
    """Return the reported but unsettled claims for each of ``months`` (month start dates).

    ``reserve`` is the prediction for the latest complete message received by month end, or null
    if there is none. ``paid_later`` is the final amount, 0 if withdrawn and null if still open.
    """
    close_months = array(*map(lit, months)).cast("array<date>")
    end = least("next_month", "closed_in")
    open_months = F.filter(
        close_months, lambda m: (m >= col("month")) & (end.isNull() | (m < end))
    )
    return (
        _valuations(feed, model)
        .join(_closures(settlements), "id", "left")
        .select(
            "id", "reserve", "paid_later", explode(open_months).alias("close_month")
        )
    )


def summarise_reserves(claims: DataFrame) -> DataFrame:
    """Aggregate open claims and reserves by month, and compare reserves with later payments."""
    comparable_filter = "FILTER (WHERE reserve IS NOT NULL AND paid_later IS NOT NULL)"
    agg_exprs = (
        "count(*) AS n_open",
        "count_if(reserve IS NULL) AS n_unscored",
        "coalesce(sum(reserve), 0D) AS total_reserve",
        f"count(*) {comparable_filter} AS n_closed_later",
        f"coalesce(sum(reserve) {comparable_filter}, 0D) AS reserve_closed_later",
        f"coalesce(sum(paid_later) {comparable_filter}, 0D) AS paid_later",
    )
    return claims.groupBy("close_month").agg(*map(expr, agg_exprs))
