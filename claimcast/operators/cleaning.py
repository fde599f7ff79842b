"""Drop incomplete claims, profile or impute missing values, and detect duplicate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from claimcast.errors import NoTrainingRowsError
from claimcast.functions.gaps import not_missing_sql, gap_sql, is_finite
from claimcast.functions.sqltext import sql_array, literal, quoted, sum_of
from claimcast.operators.levels import count_levels
from claimcast.schema import input_columns, is_categorical
from claimcast.sources.tables import create_small_dataframe


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of ``columns`` (all columns by default)."""
    # Avoid ``dropna``: Catalyst rewrites its single predicate for every subset of aliased columns.
    predicates = [
        not_missing_sql(field)
        for field in df.schema
        if not columns or field.name in columns
    ]
    return df.filter(" AND ".join(predicates))


def clean_labelled(labelled: DataFrame) -> DataFrame:
    """Drop incomplete labelled claims and rename ``loss`` to ``label``."""
    return drop_incomplete(labelled).withColumnRenamed("loss", "label")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count each column's missing values and the rows in which only that column is missing.

    A single pass lists each row's missing positions. The sentinel position -1 is added to every
    row to compute the totals.
    """
    predicates = [gap_sql(field) for field in df.schema]
    positions = sql_array(
        (f"IF({pred}, {idx}, NULL)" for idx, pred in enumerate(predicates)), "INT"
    )
    counts = (
        df.selectExpr(
            f"IF({' OR '.join(predicates)}, array_compact({positions}), array()) AS gaps"
        )
        .selectExpr(
            "size(gaps) AS n_gaps", "explode(array_append(gaps, -1)) AS position"
        )
        .groupBy("position")
        .agg(count("*"), count_if(col("n_gaps") > 0), count_if(col("n_gaps") == 1))
    )
    counts_by_position = {position: stats for position, *stats in counts.collect()}
    n_rows, n_dropped, _ = counts_by_position.get(-1, (0, 0, 0))
    return create_small_dataframe(
        df.sparkSession,
        [
            (name, n_rows, n_dropped, *counts_by_position.get(position, (0, 0, 0))[1:])
            for position, name in enumerate(df.columns)
        ],
        "column_name string, n_rows bigint, n_dropped bigint, n_missing bigint, "
        "n_only_missing bigint",
    )


def impute_missing_values(
    claims: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute categoricals with the mode and numerics with the mean of ``train_df``.

    ``train_df`` must contain only complete rows. ``n_filled`` counts each row's imputed values in
    ``columns``. Ties for the mode resolve to the first level in byte order.
    """
    categorical_cols = list(filter(is_categorical, columns))
    numeric_cols = [name for name in columns if name not in categorical_cols]
    n_train, *means = train_df.agg(
        count("*"), *(avg(quoted(c)) for c in numeric_cols)
    ).first()
    if not n_train:
        raise NoTrainingRowsError(
            "there are no complete claims to take typical values from"
        )
    mode_expr = min_by("level_code", struct(-col("frequency"), "level_code"))
    modes = (
        count_levels(train_df, categorical_cols).groupBy("column_name").agg(mode_expr)
    )
    fill_values = dict(modes.collect()) | dict(zip(numeric_cols, means))
    predicates = {
        field.name: gap_sql(field)
        for field in claims.schema
        if field.name in fill_values
    }
    imputed_cols = {
        name: expr(f"IF({is_missing}, {literal(fill_values[name])}, {quoted(name)})")
        for name, is_missing in predicates.items()
    }
    n_filled = expr(
        sum_of([f"int({is_missing})" for is_missing in predicates.values()])
    )
    return claims.withColumns({**imputed_cols, "n_filled": n_filled})


def find_duplicate_ids(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count per table, version count and loss range.

    A version is a distinct combination of input values. Only its hash is shuffled.
    """
    inputs = ", ".join(map(quoted, input_columns(labelled)))
    version = f"unhex(sha2(to_json(struct({inputs})), 256)) AS version"
    combined = labelled.selectExpr(
        "id", version, "true AS is_labelled", "loss"
    ).unionByName(
        scoring.selectExpr("id", version, "false AS is_labelled"),
        allowMissingColumns=True,
    )
    finite_loss = when(is_finite("loss"), col("loss"))
    return (
        combined.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("count_if(is_labelled) AS n_labelled"),
            expr("count_if(NOT is_labelled) AS n_scoring"),
            count_distinct("version").alias("n_versions"),
            F.min(finite_loss).alias("min_loss"),
            F.max(finite_loss).alias("max_loss"),
        )
        .filter("n_labelled + n_scoring > 1")
    )
