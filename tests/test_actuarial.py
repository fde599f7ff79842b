"""Tests that tariffs minimise their objective and reserves match a manually computed ledger."""

from collections import Counter
from datetime import date, datetime
from math import nan

import numpy as np
import pyarrow as pa
import pytest

from claimcast.errors import ConvergenceError
from claimcast.functions.arrays import to_list_array
from claimcast.operators import level_effects
from claimcast.operators.cleaning import clean_labelled
from claimcast.operators.linear_model import LinearModel
from claimcast.operators.reserves import summarise_reserves
from claimcast.operators.tariff import fit_tariff
from claimcast.plans import actuarial
from claimcast.schema import HIGH_CARDINALITY_COLUMNS, SETTLEMENT_SCHEMA
from claimcast.sources.models import load_model
from claimcast.sources.tables import create_small_dataframe
from tests import by_hand, made_up
from tests.comparing import assert_same_rows

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


def terms_of(claim: dict) -> dict[tuple[str, str], float]:
    terms = {("intercept", ""): 1.0}
    for name in claim.keys() - {"id", "loss", *HIGH_CARDINALITY_COLUMNS}:
        terms |= (
            {(name, claim[name]): 1.0}
            if name.startswith("cat")
            else {(name, ""): claim[name]}
        )
    return terms


def assert_is_optimal(tariff: list, claims: list[dict]) -> None:
    """Assert a near-zero gradient, which implies optimality as the objective is strictly convex."""
    claims = [
        claim for claim in claims if by_hand.is_complete(claim) and claim["loss"] > 0
    ]
    claim_terms = list(map(terms_of, claims))
    assert {row[:2]: row.n_rows for row in tariff} == Counter(
        key for terms in claim_terms for key in terms
    )
    design = np.array(
        [[terms.get(row[:2], 0.0) for row in tariff] for terms in claim_terms]
    )
    log_factors = np.log([row.factor for row in tariff])
    gradient = design.T @ (1 - by_hand.losses(claims) / np.exp(design @ log_factors))
    gradient += 2 * log_factors * [row.feature != "intercept" for row in tariff]
    assert np.abs(gradient).max() < 1e-6


def test_tariff_minimises_objective(spark, odd_dir):
    tariff = actuarial.fit_severity_tariff(spark, odd_dir).collect()
    assert_is_optimal(tariff, by_hand.read_rows(odd_dir, "claims_train"))


def test_normal_equations_avoid_bincount_per_column_pair(monkeypatch):
    rng = np.random.default_rng(3)
    cardinalities = np.array([2] * 60 + [1, 5, 70, 3])
    level_ids, (measure, weights, labels) = rng.integers(
        cardinalities, size=(200, 64)
    ), rng.random((3, 200))
    features = to_list_array(np.column_stack([level_ids, measure]))
    batch = pa.record_batch(
        {"features": features, "row_weight": weights, "weighted_label": labels}
    )
    original_bincount, input_sizes = np.bincount, []

    def sum_one_batch(rows, shape, accumulate):
        accumulate(rows, totals := np.zeros(shape))
        return totals

    def bincount_spy(indices, *args):
        input_sizes.append(len(indices))
        return original_bincount(indices, *args)

    monkeypatch.setattr(level_effects, "sum_into_array", sum_one_batch)
    monkeypatch.setattr(np, "bincount", bincount_spy)
    layout = level_effects._DesignLayout(np.arange(65) < 64, cardinalities, 70)
    gram, target = level_effects._normal_equations(batch, layout)
    indicators = (
        np.eye(n_levels)[column] for n_levels, column in zip(cardinalities, level_ids.T)
    )
    design = np.column_stack([*indicators, measure, np.ones(200)])
    np.testing.assert_allclose(gram, design.T * weights @ design)
    np.testing.assert_allclose(target, labels @ design)
    assert sum(input_sizes) < 200 * 200


def test_tariff_is_optimal_when_levels_exceed_dense_limit(spark, monkeypatch):
    monkeypatch.setattr("claimcast.operators.level_effects.MAX_DENSE_LEVELS", 1)
    claims = made_up.make_narrow_claims(60).select(["id", "cat1", "loss"])
    tariff = fit_tariff(clean_labelled(spark.createDataFrame(claims).coalesce(1)))
    assert_is_optimal(tariff.table.collect(), claims.to_pylist())


def test_tariff_converges_on_extreme_loss_range_and_raises_at_step_limit(
    spark, monkeypatch
):
    rows = [("cheap", 0.01)] * 200 + [("costly", 1e7)] * 3 + [("", 500.0)] * 20
    labelled_df = create_small_dataframe(
        spark, rows, "cat1 string, label double"
    ).coalesce(1)
    claims = [{"cat1": level, "loss": loss} for level, loss in rows]
    assert_is_optimal(fit_tariff(labelled_df).table.collect(), claims)
    monkeypatch.setattr("claimcast.operators.tariff._MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        fit_tariff(labelled_df)


def test_scoring_uses_latest_published_tariff(spark, tmp_path):
    schema = "id bigint, cat1 string, cont1 double, loss double"
    for loss in (100.0, 250.0):
        rows = [(1, "A", 0.5, loss), (2, "B", 0.1, loss), (3, "C", 0.9, 0.0)]
        actuarial.publish_tariff(
            create_small_dataframe(spark, rows, schema), str(tmp_path)
        )
    scored_df = load_model(spark, str(tmp_path)).score(
        create_small_dataframe(spark, rows, schema)
    )
    assert [row.prediction for row in scored_df.collect()] == pytest.approx([250.0] * 3)


def test_tariff_is_empty_without_valid_claims(spark, gappy_dir):
    assert actuarial.fit_severity_tariff(spark, gappy_dir).collect() == []


def day(month: int, day_of_month: int) -> datetime:
    return datetime(2024, month, day_of_month)


# Synthetic ledger data. The test model predicts a loss of 100 * ``cont1`` for each claim.
MESSAGES = [
    (1, 1, day(1, 5), 1.0),
    (1, 1, day(1, 5), 1.0),
    (2, 1, day(2, 1), 2.0),
    (3, 1, day(2, 1), 3.0),
    (4, 1, day(4, 9), nan),
    (5, 2, day(1, 31), None),
    (6, 3, day(1, 9), 5.0),
    (7, 4, day(2, 9), 7.0),
    (8, 5, day(4, 2), 9.0),
]
SETTLEMENT_ENTRIES = [
    (1, 1, day(1, 6), day(1, 6), nan),
    (2, 1, day(3, 2), day(5, 1), 40.0),
    (3, 1, day(3, 1), day(6, 1), 99.0),
    (4, 2, day(3, 1), day(3, 1), 10.0),
    (5, 3, day(1, 20), day(2, 1), None),
    (6, 4, day(1, 2), day(1, 2), 70.0),
]


def test_rerunning_month_close_overwrites_only_that_month(spark, tmp_path, settings):
    schema = "message_id bigint, id bigint, received_at timestamp_ntz, cont1 double"
    feed_df = create_small_dataframe(spark, MESSAGES, schema)
    weights = [("intercept", "", 0.0), ("cont1", "", 100.0)]
    model = LinearModel(
        spark.createDataFrame(weights, ["feature", "level_code", "weight"])
    )
    ledger = actuarial.ReserveLedger(spark, str(tmp_path))
    ledger.close(
        feed_df,
        create_small_dataframe(spark, SETTLEMENT_ENTRIES, SETTLEMENT_SCHEMA),
        model,
    )
    expected = [
        (JANUARY, 3, 1, 600.0, 2, 600.0, 40.0),
        (FEBRUARY, 2, 1, 300.0, 1, 300.0, 40.0),
        (APRIL, 2, 0, 1200.0, 1, 300.0, 40.0),
    ]
    assert_same_rows(summarise_reserves(ledger.read()).collect(), expected)

    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    aborted_run_path = f"{tmp_path}/v00000001/claims"
    ledger.read().write.parquet(aborted_run_path, partitionBy="close_month")
    all_settled = [
        (claim_id, claim_id, day(1, 1), day(1, 1), 1.0) for claim_id in range(6)
    ]
    ledger.close(
        feed_df,
        create_small_dataframe(spark, all_settled, SETTLEMENT_SCHEMA),
        model,
        [date(2024, 2, 29)],
    )
    assert_same_rows(summarise_reserves(ledger.read()).collect(), expected[::2])
