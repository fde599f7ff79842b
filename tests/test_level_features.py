"""Tests for strict encoding, target encoding and interaction screening on synthetic claims."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimcast.errors import UnseenLevelError
from claimcast.operators.deliveries import encode_deliveries, encode_delivery
from claimcast.operators.features import prepare_claims
from claimcast.operators.interactions import screen_pairs
from claimcast.operators.target_encoding import TargetEncoder
from claimcast.operators.vocabulary import Vocabulary
from claimcast.plans.preparation import with_target_encodings
from claimcast.plans.profiling import screen_interactions
from claimcast.sources.tables import create_small_dataframe
from tests import by_hand, made_up
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    training_df = create_small_dataframe(
        spark, [("B", ""), ("B", "x"), ("A", "x")], "cat1 string, cat2 string"
    )
    return Vocabulary.fit(training_df, training_df.columns)


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        (1, "mon", "A", ""),
        (1, "mon", "A", ""),
        (2, "tue", "B", "x"),
        (3, "tue", "a", "y"),
    ]
    return create_small_dataframe(
        spark, rows, "message_id bigint, day string, cat1 string, cat2 string"
    )


def test_strict_encoding_rejects_entire_batch_with_unseen_level(messages, vocabulary):
    assert sorted(encode_deliveries(messages, vocabulary, "day").collect()) == [
        (1, "mon", [1.0, 1.0], None, None),
        (2, "tue", None, None, None),
        (3, "tue", None, "cat1", "a"),
    ]


def test_non_strict_encoding_keeps_unseen_levels(messages, vocabulary):
    encoded_rows = sorted(
        encode_deliveries(messages, vocabulary, "day", strict=False).collect()
    )
    assert [row.idx_cats for row in encoded_rows] == [
        [1.0, 1.0],
        [0.0, 0.0],
        [2.0, 2.0],
    ]
    assert (
        sorted(encode_delivery(messages, vocabulary, strict=False).collect())
        == encoded_rows
    )


def test_encode_delivery_error_reports_column_and_unseen_level(messages, vocabulary):
    assert encode_delivery(messages.filter("day = 'mon'"), vocabulary).count() == 1
    with pytest.raises(UnseenLevelError, match="cat1 has the unseen level 'a'"):
        encode_delivery(messages.filter("day = 'tue'"), vocabulary)


def compute_encodings(
    spark, training_rows: list[tuple], lookup_keys: list[tuple]
) -> list[float | None]:
    training_df = create_small_dataframe(
        spark, training_rows, "cat1 string, fold int, label double"
    )
    encoder = TargetEncoder.fit(training_df, ["cat1"], n_folds=2, prior_rows=2.0)
    encoded_df = encoder.encode(
        create_small_dataframe(spark, lookup_keys, "cat1 string, fold int"), col("fold")
    )
    assert encoded_df.columns == ["cat1", "fold", "te_cat1"]
    encodings = {row[:2]: row.te_cat1 for row in encoded_df.collect()}
    return [encodings[key] for key in lookup_keys]


def test_target_encoding_matches_hand_computed_values(spark):
    training_rows = [("A", 0, 10.0), ("A", 1, 20.0), ("B", 1, 60.0)]
    lookup_keys = [("A", 0), ("A", 1), ("B", 1), ("A", None), ("new", None)]
    assert compute_encodings(spark, training_rows, lookup_keys) == pytest.approx(
        [100 / 3, 10, 10, 22.5, 30]
    )


def test_out_of_fold_encoding_has_no_target_leakage_even_from_rounding(spark):
    assert compute_encodings(spark, [("A", 0, 1e30), ("A", 1, 0.25)], [("A", 0)]) == [
        0.25
    ]
    assert compute_encodings(spark, [("A", 0, 8.0)], [("A", 0), ("A", None)]) == [
        None,
        8.0,
    ]


def test_target_encodings_are_included_in_training_features(spark):
    claims_df = spark.createDataFrame(made_up.make_narrow_claims(50))
    labelled_df, scoring_df = with_target_encodings(
        claims_df, claims_df.drop("loss"), ["cat116"]
    )
    assert labelled_df.columns == [*claims_df.columns, "te_cat116"]
    assert prepare_claims(labelled_df, scoring_df).features.columns[-2:] == (
        "cont2",
        "te_cat116",
    )


def reference_interaction_stats(
    levels_a: list[str], levels_b: list[str], losses: np.ndarray
) -> tuple:
    """Compute interaction statistics for a column pair by least squares on unaggregated claims."""

    def fit_ols(*factors: list) -> tuple[float, int]:
        design = [
            [value == level for value in factor]
            for factor in factors
            for level in set(factor)
        ]
        design = np.array(design, float).T
        weights, _, rank, _ = np.linalg.lstsq(design, losses, rcond=1e-10)
        return np.mean((losses - design @ weights) ** 2) / losses.var(), int(rank)

    (additive_error, rank), (crossed_error, n_cells) = fit_ols(
        levels_a, levels_b
    ), fit_ols(list(zip(levels_a, levels_b)))
    r2_gains = [
        float(gain * (gain >= 1e-9))
        for gain in (1 - additive_error, additive_error - crossed_error)
    ]
    return n_cells, n_cells - rank, *r2_gains, r2_gains[1] / max(n_cells - rank, 1)


def test_interaction_stats_match_least_squares_reference(spark, odd_dir, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    claims = by_hand.complete_rows(odd_dir, "claims_train")
    stats_by_pair = {
        row[:2]: row for row in screen_interactions(spark, odd_dir).collect()
    }
    assert len(stats_by_pair) == 111 * 110 // 2
    for pair in combinations(
        "cat1 cat2 cat5 cat6 cat7 cat71 cat90 cat100 cat115".split(), 2
    ):
        columns = ([row[name] for row in claims] for name in pair)
        assert_same_rows(
            [stats_by_pair[pair]],
            [(*pair, *reference_interaction_stats(*columns, by_hand.losses(claims)))],
        )


def test_interaction_stats_with_long_disconnected_level_chains(spark):
    rng = np.random.default_rng(3)
    cells = [
        (i, i // 40 * 9 + i + offset) for i in range(120) for offset in range(3)
    ] * 2
    levels_a, levels_b = rng.permutation(cells).T.astype(str).tolist()
    losses = rng.exponential(size=len(cells))
    labelled_df = create_small_dataframe(
        spark, zip(levels_a, levels_b, losses), "a string, b string, label double"
    )
    expected = ("a", "b", *reference_interaction_stats(levels_a, levels_b, losses))
    assert_same_rows(screen_pairs(labelled_df, ["a", "b"]).collect(), [expected])


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([0.0, 1.0, 1.0, 0.0], [("cat1", "cat2", 4, 1, 0.0, 1.0, 1.0)]),
        ([0.0, 1.0, 2.0, 3.0], [("cat1", "cat2", 4, 1, 1.0, 0.0, 0.0)]),
        ([0.1, 0.1, 0.1, 0.1], [("cat1", "cat2", 4, 1, None, None, None)]),
        ([], []),
    ],
    ids=["crossed", "additive", "constant", "empty"],
)
def test_interaction_stats_for_two_by_two_design(spark, losses, expected):
    rows = zip("AABB", "xyxy", losses)
    labelled_df = create_small_dataframe(
        spark, rows, "cat1 string, cat2 string, label double"
    )
    assert_same_rows(screen_pairs(labelled_df, ["cat1", "cat2"]).collect(), expected)
