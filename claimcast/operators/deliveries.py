"""Encode incoming claims per delivery, rejecting deliveries with an unseen categorical level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from claimcast.errors import UnseenLevelError
from claimcast.functions.sqltext import sql_array, column_array, string_array
from claimcast.operators.joins import lookup_join
from claimcast.operators.vocabulary import Vocabulary
from claimcast.sources.workspace import stage


def _index_levels(claims: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's columns with ``idx_cats``, ``unseen_column`` and ``unseen_level``."""
    columns = vocabulary.columns
    indices = sql_array(map(vocabulary.number_sql, columns), "DOUBLE")
    cardinalities = sql_array(
        (str(vocabulary.n_levels(name)) for name in columns), "DOUBLE"
    )
    is_unseen = (
        f"zip_with(idx_cats, {cardinalities}, (idx, n_levels) -> idx = n_levels)"
    )
    return (
        vocabulary.lookup.append(claims, {"idx_cats": indices})
        .selectExpr("*", f"int(array_position({is_unseen}, true)) - 1 AS _at")
        .selectExpr(
            "*",
            f"get({string_array(columns)}, _at) AS unseen_column",
            f"IF(_at < 0, NULL, get({column_array(columns, 'STRING')}, _at)) AS unseen_level",
        )
        .drop("_at", *columns)
    )


def encode_deliveries(
    messages: DataFrame, vocabulary: Vocabulary, delivery_col: str, strict: bool = True
) -> DataFrame:
    """Replace categorical levels with their indices in ``idx_cats`` and deduplicate the messages.

    ``unseen_column`` and ``unseen_level`` report each message's first unseen level. If ``strict``,
    one unseen level sets ``idx_cats`` to null for all messages with the same ``delivery_col``
    value, which must not be null. Otherwise an unseen level's index is its column's cardinality.
    """
    encoded = _index_levels(messages, vocabulary).distinct()
    if not strict:
        return encoded
    encoded = stage(encoded)
    rejected = (
        encoded.filter("unseen_column IS NOT NULL").select(delivery_col).distinct()
    )
    flagged = lookup_join(
        encoded, rejected.withColumn("_refused", lit(True)), [delivery_col]
    )
    accepted_indices = when(isnull("_refused"), col("idx_cats"))
    return flagged.withColumn("idx_cats", accepted_indices).select(*encoded.columns)


def encode_delivery(
    messages: DataFrame, vocabulary: Vocabulary, strict: bool = True
) -> DataFrame:
    """Encode one delivery. If ``strict``, raise on an unseen level before returning any rows."""
    encoded = stage(_index_levels(messages, vocabulary).distinct())
    unseen = encoded.filter("unseen_column IS NOT NULL").select(
        "unseen_column", "unseen_level"
    )
    if strict and (first := unseen.orderBy(*unseen.columns).first()):
        raise UnseenLevelError(
            f"{first.unseen_column} has the unseen level {first.unseen_level!r}"
        )
    return encoded
