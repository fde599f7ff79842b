"""Ensemble model that predicts a weighted sum of its members' predictions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimcast.errors import NoTrainingRowsError
from claimcast.functions.sqltext import column_array
from claimcast.operators.least_squares import fit_non_negative
from claimcast.operators.linear_model import INTERCEPT, LinearModel
from claimcast.operators.moments import total_moments
from claimcast.operators.tree_model import TreeModel
from claimcast.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Blend:
    """Member models and their ``member, weight`` table, which includes an intercept row."""

    table: DataFrame
    members: Mapping[str, LinearModel | TreeModel]

    @classmethod
    def fit(
        cls, predictions: DataFrame, members: Mapping[str, LinearModel | TreeModel]
    ) -> Blend:
        """Regress ``label`` on one column per member, with non-negative weights and a free intercept."""
        train_df = predictions.selectExpr(
            f"{column_array(members, 'DOUBLE')} AS features", "label"
        )
        moments = total_moments(train_df, len(members))
        if not moments.n_rows:
            raise NoTrainingRowsError(
                "there are no labelled claims that every model can score"
            )
        fit = fit_non_negative(moments)
        weights = [(INTERCEPT, fit.intercept), *zip(members, fit.coefficients)]
        weights_df = create_small_dataframe(
            predictions.sparkSession, weights, "member string, weight double"
        )
        return cls(weights_df.coalesce(1), members)

    def score(self, claims: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Append the prediction column, which is null if any member cannot score the claim."""
        weights = dict(self.table.collect())
        prediction = lit(weights[INTERCEPT])
        member_cols = []
        for name, model in self.members.items():
            member_cols.append(f"_member_{len(member_cols)}")
            claims = model.score(claims, member_cols[-1])
            prediction += weights[name] * col(member_cols[-1])
        return claims.withColumn(output_col, prediction).drop(*member_cols)
