"""Tests that metrics, random splits and approximate aggregates meet their accuracy guarantees."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from claimcast.functions.splits import random_fold, random_split
from claimcast.operators.evaluation import bootstrap_intervals
from claimcast.operators.profiling import distinct_estimates, equal_frequency_edges
from claimcast.plans import evaluation, preparation, profiling
from claimcast.sources.tables import read_table
from tests import by_hand
from tests.comparing import assert_same_rows


def assert_binomial(count: int, n: int, p: float) -> None:
    assert abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_splits_and_folds_are_balanced_and_independent(spark):
    grouped = spark.range(200_000).groupBy(
        col("id") < 100_000, random_split(), random_fold()
    )
    group_counts = grouped.count().collect()
    assert len(group_counts) == 40
    for _, split, _, count in group_counts:
        assert_binomial(count, 100_000, 0.075 if split == "training" else 0.025)


def test_rows_with_same_claim_id_share_split_and_fold(spark, odd_dir):
    rows = preparation.split_and_fold_claims(spark, odd_dir).collect()
    complete_claims = by_hand.complete_rows(odd_dir, "claims_train")
    assert_same_rows(
        [row[:2] for row in rows], [(row["id"], row["loss"]) for row in complete_claims]
    )
    assert len({(row.id, row.split, row.fold) for row in rows}) == len(
        {row.id for row in rows}
    )
    assert all((row.fold is None) == (row.split == "validation") for row in rows)


def assert_near_quantile(actual: float, values, probability: float) -> None:
    values = np.asarray(values)
    assert actual in values
    assert (values <= actual).sum() >= (probability - 0.001) * len(values) - 1
    assert (values < actual).sum() <= (probability + 0.001) * len(values) + 1


def errors_by_estimator(data_dir: str) -> dict[str, list[float]]:
    errors = defaultdict(list)
    for row in by_hand.read_rows(data_dir, "loss_estimates"):
        if by_hand.is_complete(row | {"cat116": ""}):
            errors[row["estimator"]].append(abs(row["estimate"] - row["loss"]))
    return errors


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_error_quantiles_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    errors = errors_by_estimator(data_dir)
    quantiles_df = evaluation.approx_error_quantiles(spark, data_dir)
    assert Counter(row.estimator for row in quantiles_df.collect()) == dict.fromkeys(
        errors, 5
    )
    for row in quantiles_df.collect():
        assert row.n_rows == len(errors[row.estimator])
        assert_near_quantile(row.abs_error, errors[row.estimator], row.pct / 100)


def test_approx_bin_edges_are_within_tolerance(spark, odd_dir):
    claims = by_hand.complete_rows(odd_dir, "claims_train")
    rows = profiling.approx_bin_edges(spark, odd_dir).collect()
    assert (len(rows), {row.n_rows for row in rows}) == (14 * 29, {len(claims)})
    for row in rows:
        assert_near_quantile(
            row.edge, [claim[row.feature] for claim in claims], row.edge_no / 30
        )


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=50).selectExpr(
        "id * 7919 % 300007 / 7 AS x"
    )
    values = df.toArrow()["x"].to_numpy()
    for row in equal_frequency_edges(df, ["x"], 30).collect():
        assert_near_quantile(row.edge, values, row.edge_no / 30)
    assert distinct_estimates(df).first().approx_distinct == pytest.approx(
        300_000, rel=0.03
    )


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir):
    claims = by_hand.read_rows(odd_dir, "claims_train") + by_hand.read_rows(
        odd_dir, "claims_test"
    )
    rows = profiling.approx_distinct_values(spark, odd_dir).collect()
    assert len(rows) == 131
    for column, n_values, estimate in rows:
        values = [
            claim[column]
            for claim in claims
            if by_hand.is_complete({column: claim[column]})
        ]
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.01)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_bootstrap_intervals_match_row_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    errors = errors_by_estimator(data_dir)
    rng = np.random.default_rng(0)
    rows = evaluation.bootstrap_metric_intervals(spark, data_dir).collect()
    assert len(rows) == 2 * len(errors)
    for row in rows:
        power = {"rmse": 2, "mae": 1}[row.metric]
        error_terms = np.array(errors[row.estimator]) ** power
        assert row.n_rows == len(error_terms)
        assert row.metric_value == pytest.approx(error_terms.mean() ** (1 / power))
        assert 0 <= row.lower_bound <= row.upper_bound
        if len(error_terms) >= 100:
            resampled_metrics = rng.choice(error_terms, (5_000, len(error_terms))).mean(
                axis=1
            ) ** (1 / power)
            assert 0.005 < (resampled_metrics < row.lower_bound).mean() < 0.06
            assert 0.94 < (resampled_metrics < row.upper_bound).mean() < 0.995


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_dir):
    estimates_df = read_table(spark, odd_dir, "loss_estimates")
    baseline_df, repartitioned_df = (
        bootstrap_intervals(df) for df in (estimates_df, estimates_df.repartition(5))
    )
    assert_same_rows(baseline_df.collect(), repartitioned_df.collect())
