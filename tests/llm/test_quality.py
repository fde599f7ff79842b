from __future__ import annotations

import math

import pytest

from claimcast.llm.quality import Condition, Rule, RuleEnsemble
from claimcast.sources.tables import create_small_dataframe
from tests.llm.corpus import collect, documents, edge_case_rows, random_text

# Corruptions applied to synthetic text to produce low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:2] * 40),
]


def fit(spark, rows, labels, **options):
    labels_df = create_small_dataframe(spark, labels, "doc_id long, label int")
    return RuleEnsemble.fit(documents(spark, rows), labels_df, **options)


def test_sparse_ensemble_classifies_held_out_documents_and_scores_edge_cases(spark):
    texts = [random_text(i, 30 + i % 50) for i in range(600)]
    rows = [
        (i, text if i % 3 else TEXT_CORRUPTIONS[i % 4](text))
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(400)]
    labels += [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (1000, 0),
        (1008, 1),
        (1008, 0),
        (5000, 1),
    ]
    model = fit(spark, rows + edge_case_rows(), labels, max_rows=300)
    assert 0 < len(model.weights) < 40

    scored = collect(
        model.score(documents(spark, rows[400:] + edge_case_rows())),
        "score",
        "predicted",
    )
    assert len(scored) == 200 + len(edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    by_id = {row[0]: row[2:] for row in scored}
    assert sum(by_id[i][1] == (i % 3 > 0) for i in range(400, 600)) >= 196
    assert by_id[1000] == by_id[1001]


def test_compiled_ensemble_sums_weights_of_matching_rules(spark):
    is_long = Condition("n_words", ">", 2.0)
    has_capitals = Condition("capital_share", ">", 1e-07)
    model = RuleEnsemble(
        -1.0, {Rule((is_long,)): 1.0, Rule((is_long, has_capitals)): -3.0}
    )
    rows = [(1, "A b"), (2, "a b c"), (3, "a É c")]
    scored = sorted(collect(model.score(documents(spark, rows)), "score", "predicted"))
    assert [math.log(row[2] / (1 - row[2])) for row in scored] == pytest.approx(
        [-1, 0, -3]
    )
    assert [row[3] for row in scored] == [0, 1, 0]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 0), (2, 1), (3, 1)], 3 / 5)],
)
def test_scores_equal_smoothed_positive_rate_when_features_are_constant(
    spark, labels, share
):
    rows = [(doc_id, "the same") for doc_id in (1, 2, 3)]
    scored_df = fit(spark, rows, labels).score(documents(spark, rows))
    assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 3)
