"""Fit linear models on claims, and score claims with a model stored as a table of weights."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcast import schema
from claimcast.errors import ModelError, NoTrainingRowsError
from claimcast.functions.sqltext import literal, quoted, sum_of
from claimcast.operators.features import FeatureSet
from claimcast.operators.least_squares import ElasticNet, LinearFit, fit_elastic_net
from claimcast.operators.levels import LevelLookup, measure_columns
from claimcast.operators.moments import total_moments
from claimcast.sources.tables import create_small_dataframe

INTERCEPT = "intercept"


class LinearModel:
    """A linear model stored as a ``feature, level_code, weight`` table.

    A prediction is the ``intercept`` weight, plus weight times value for each numeric feature, plus
    the weight of the claim's level for each categorical column in the table.
    """

    def __init__(self, table: DataFrame):
        schema.require_columns(
            table, ["feature", "level_code", "weight"], "the linear model"
        )
        self.table = table
        self._is_level = col("feature").startswith(schema.CATEGORICAL_PREFIX)

    @classmethod
    def from_fit(cls, fit: LinearFit, features: FeatureSet) -> LinearModel:
        """Expand coefficients on level indices into per-level weights, to score raw claims."""
        levels = features.vocabulary.table
        coefs = dict(named_coefficients(fit, features))
        map_entries = [
            f"{literal(c)}, {literal(coefs.pop(c))}" for c in features.categoricals
        ]
        weights = create_small_dataframe(
            levels.sparkSession,
            [(name, "", weight) for name, weight in coefs.items()],
            "feature string, level_code string, weight double",
        ).coalesce(1)
        if map_entries:
            weight = f"try_element_at(map({', '.join(map_entries)}), column_name) * idx AS weight"
            effects = levels.selectExpr("column_name AS feature", "level_code", weight)
            weights = weights.unionByName(effects.filter("weight IS NOT NULL"))
        return cls(weights)

    @cached_property
    def _slopes(self) -> dict[str, float]:
        """The intercept and one weight per numeric feature."""
        slopes = self.table.filter(~self._is_level).select("feature", "weight")
        return dict(sorted(slopes.collect()))

    @cached_property
    def _effects(self) -> LevelLookup:
        effects = self.table.filter(self._is_level).selectExpr(
            "feature AS column_name", "level_code", "weight AS value"
        )
        return LevelLookup.of(effects, measure_columns(effects))

    def score(
        self,
        claims: DataFrame,
        output: str = "prediction",
        unknown_weight: float | None = None,
    ) -> DataFrame:
        """Append the prediction, which is null for unseen levels unless ``unknown_weight`` is set."""
        slopes = dict(self._slopes)
        if INTERCEPT not in slopes:
            raise ModelError("the linear model has no intercept")
        terms = [literal(slopes.pop(INTERCEPT))]
        schema.require_inputs(
            claims, [*self._effects.sizes, *slopes], "the input of the model"
        )
        terms += [
            f"{literal(weight)} * {quoted(name)}" for name, weight in slopes.items()
        ]
        terms += [
            self._effects.sql(name, unknown_weight) for name in self._effects.sizes
        ]
        return self._effects.append(claims, {output: sum_of(terms)})


def fit_linear(
    labelled: DataFrame, features: FeatureSet, settings: ElasticNet
) -> LinearFit:
    """Fit an elastic net to ``label`` in one pass over the complete claims."""
    moments = total_moments(features.assemble(labelled), len(features.columns))
    if not moments.n_rows:
        raise NoTrainingRowsError(
            "there are no complete labelled claims to fit a linear model on"
        )
    return fit_elastic_net(moments, settings)


def named_coefficients(fit: LinearFit, features: FeatureSet) -> list[tuple[str, float]]:
    """Return ``(name, coefficient)`` pairs for the intercept and each input column."""
    return [
        (INTERCEPT, fit.intercept),
        *zip(features.columns, fit.coefficients.tolist()),
    ]


def apply_fit(claims: DataFrame, fit: LinearFit, features: FeatureSet) -> DataFrame:
    """Append the ``prediction`` of an in-memory fit. Unseen levels get the last index."""
    vocabulary = features.vocabulary
    terms = [literal(fit.intercept)]
    for slot, coefficient in zip(features.slots, fit.coefficients.tolist()):
        value = (
            vocabulary.number_sql(slot.column)
            if slot.is_categorical
            else quoted(slot.column)
        )
        terms.append(f"{literal(coefficient)} * {value}")
    lookup = vocabulary.lookup.only(features.categoricals)
    return lookup.append(claims, {"prediction": sum_of(terms)})
