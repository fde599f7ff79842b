"""Select model features and assemble them into one array per claim."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from claimcast import schema
from claimcast.functions.sqltext import sql_array, quoted
from claimcast.operators.cleaning import clean_labelled, drop_incomplete
from claimcast.operators.vocabulary import Vocabulary, encoded_name
from claimcast.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class FeatureSlot:
    """Metadata for one position in the feature array."""

    column: str
    is_categorical: bool
    n_levels: int | None

    @property
    def feature_name(self) -> str:
        return encoded_name(self.column) if self.is_categorical else self.column


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns in slot order, with the vocabulary that indexes their levels."""

    columns: tuple[str, ...]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        claims: DataFrame,
        excluded: Collection[str] = schema.HIGH_CARDINALITY_COLUMNS,
    ) -> FeatureSet:
        """Select all input columns not in ``excluded`` and fit the vocabulary on ``claims``."""
        columns = tuple(
            name for name in schema.input_columns(claims) if name not in excluded
        )
        return cls(
            columns,
            Vocabulary.fit(claims, list(filter(schema.is_categorical, columns))),
        )

    @property
    def slots(self) -> list[FeatureSlot]:
        return [
            (
                FeatureSlot(name, True, self.vocabulary.n_levels(name))
                if schema.is_categorical(name)
                else FeatureSlot(name, False, None)
            )
            for name in self.columns
        ]

    @property
    def categoricals(self) -> list[str]:
        return list(filter(schema.is_categorical, self.columns))

    def without(self, excluded: Collection[str]) -> FeatureSet:
        selected_cols = tuple(name for name in self.columns if name not in excluded)
        return FeatureSet(selected_cols, self.vocabulary)

    def with_at_most(self, max_levels: int) -> FeatureSet:
        """Drop categorical features whose cardinality exceeds a tree model's bin count."""
        high_cardinality = [
            slot
            for slot in self.slots
            if slot.is_categorical and slot.n_levels > max_levels
        ]
        return self.without([slot.column for slot in high_cardinality])

    def assemble(self, claims: DataFrame) -> DataFrame:
        """Add a ``features`` column of level indices and numeric values as an array of doubles."""
        feature_exprs = (
            (
                self.vocabulary.number_sql(name)
                if schema.is_categorical(name)
                else quoted(name)
            )
            for name in self.columns
        )
        lookup = self.vocabulary.lookup.only(self.categoricals)
        return lookup.append(claims, {"features": sql_array(feature_exprs, "DOUBLE")})


@dataclass(frozen=True)
class PreparedClaims:
    """Validated claims with no missing values, and their selected features."""

    labelled: DataFrame
    scoring: DataFrame
    features: FeatureSet

    def with_splits(self, split: Column) -> DataFrame:
        """Union labelled claims, tagged by ``split``, with unlabelled claims tagged ``scoring``."""
        return self.labelled.withColumn("split", split).unionByName(
            self.scoring.withColumn("split", lit("scoring")), allowMissingColumns=True
        )

    def feature_rows(self, split: Column) -> DataFrame:
        """Return all claims with columns ``split, id, label, features``.

        The ``features`` column metadata, which is preserved in Parquet, lists the slot ``names``
        and flags which slots are ``categorical``.
        """
        slots = self.features.slots
        metadata = {
            "names": [slot.feature_name for slot in slots],
            "categorical": [slot.is_categorical for slot in slots],
        }
        return self.features.assemble(self.with_splits(split)).select(
            "split", "id", "label", col("features").alias("features", metadata=metadata)
        )


def prepare_claims(
    labelled: DataFrame,
    scoring: DataFrame | None = None,
    excluded: Collection[str] = schema.HIGH_CARDINALITY_COLUMNS,
) -> PreparedClaims:
    """Validate and clean claims, then fit the feature set. Shared by all training jobs.

    The vocabulary is fitted on the union of both tables so that every scoring claim can be encoded.
    Labels are not used in this step.
    """
    labelled = clean_labelled(schema.validate_labelled(labelled))
    all_claims = labelled.drop("label")
    if scoring is None:
        scoring = all_claims.filter(lit(False))
    else:
        scoring = drop_incomplete(schema.validate_scoring(scoring, labelled))
        all_claims = all_claims.unionByName(scoring)
    return PreparedClaims(labelled, scoring, FeatureSet.fit(all_claims, excluded))


def describe_columns(
    labelled: DataFrame, scoring: DataFrame, max_levels: int
) -> DataFrame:
    """Return each column's role, cardinality and feature slot, if it has one."""
    all_features = prepare_claims(labelled, scoring, excluded=()).features
    selected_cols = (
        all_features.without(schema.HIGH_CARDINALITY_COLUMNS)
        .with_at_most(max_levels)
        .columns
    )
    rows = [
        ("id", "key", None, False, None, None),
        ("loss", "target", None, False, None, None),
    ]
    for slot in all_features.slots:
        role = "categorical" if slot.is_categorical else "numeric"
        too_many_levels = slot.is_categorical and slot.n_levels > max_levels
        is_selected = slot.column in selected_cols
        slot_info = (
            (slot.feature_name, selected_cols.index(slot.column))
            if is_selected
            else (None, None)
        )
        rows.append((slot.column, role, slot.n_levels, too_many_levels, *slot_info))
    return create_small_dataframe(
        labelled.sparkSession,
        rows,
        "column_name string, column_role string, n_levels bigint, too_many_levels boolean, "
        "feature_name string, slot int",
    )
