from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimcast.llm.language_model import fit_mixtures, score_with_ngrams
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect,
    documents,
    lower,
    edge_case_rows,
    random_text,
    words_of,
)

ADDED_COLUMNS = "n_tokens", "n_known", "base_score", "score"


def brute_force(rows, trains, weights):
    def to_events(text):
        tokens = [0, 0, *words_of(lower(text)), 1]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(3)]
            for i in range(2, len(tokens))
        ]

    ngrams = [
        g
        for doc_id, text in rows
        if trains(doc_id)
        for event in to_events(text)
        for g in event
    ]
    counts = Counter(ngrams)
    contexts = Counter(ngram[:-1] for ngram in ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts) + 1
    for doc_id, text in rows:
        n_known, base_score, score = 0, 0.0, 0.0
        for event in to_events(text):
            seen = [ngram for ngram in event if contexts[ngram[:-1]]]
            bucket = (
                64 * len(seen) + contexts[seen[-1][:-1]].bit_length() if seen else 0
            )
            estimates = [
                1 / vocab_size,
                *(counts[ngram] / contexts[ngram[:-1]] for ngram in seen),
            ]
            score += math.log10(sum(w * p for w, p in zip(weights[bucket], estimates)))
            base_score += math.log10(
                (counts[event[0]] + 1) / (contexts[()] + vocab_size)
            )
            n_known += event[0] in counts
        yield doc_id, text, len(to_events(text)), n_known, base_score, score


def markov_text(seed: int) -> str:
    """Generate text from a mostly deterministic second-order Markov chain."""
    rng = random.Random(seed)
    states = [seed % 7, seed % 5]
    for _ in range(60):
        states.append(
            (sum(states[-2:]) + 1) % 7 if rng.random() < 0.9 else rng.randrange(7)
        )
    return " ".join(f"s{state}" for state in states)


def test_edge_cases_match_brute_force_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [
        (i, random_text(i, 80, vocabulary=12)) for i in range(50)
    ]
    docs = documents(spark, rows)
    is_train = col("doc_id") % 4 != 3
    scored = score_with_ngrams(docs, is_train, shard_bytes=2000)
    expected = brute_force(rows, lambda i: i is not None and i % 4 != 3, scored.weights)
    assert_same_rows(collect(scored.scores, *ADDED_COLUMNS), expected)
    assert np.array_equal(
        score_with_ngrams(docs.coalesce(1), is_train).weights, scored.weights
    )
    assert scored.weights.sum(axis=1) == pytest.approx(1)
    assert not scored.weights[
        : 3 * 64, 3
    ].any(), "an unseen context must have no weight"


def test_held_out_text_scores_near_true_entropy_and_above_shuffled_text(spark):
    shuffled = " ".join(random.Random(0).sample(markov_text(300).split(), 62))
    rows = [(i, markov_text(i)) for i in range(340)] + [(999, shuffled)]
    scores = score_with_ngrams(documents(spark, rows), col("doc_id") < 300).scores
    held_out = {row.doc_id: row for row in scores.filter("doc_id >= 300").collect()}
    assert held_out.pop(999).score < min(row.score for row in held_out.values())
    assert np.mean([row.score / row.n_tokens for row in held_out.values()]) > -0.3
    assert all(row.score > row.base_score for row in held_out.values())


def test_expectation_maximisation_recovers_known_weights():
    estimates = np.array([[0.9, 0.1], [0.1, 0.9]] * 2)
    n_events = 10**6 * np.concatenate(
        [estimates[:2] @ [0.3, 0.7], estimates[:2] @ [0.8, 0.2]]
    )
    weights = fit_mixtures(
        np.array([0, 0, 1, 1]), estimates, n_events, np.ones((3, 2), bool)
    )
    assert weights == pytest.approx(
        np.array([[0.3, 0.7], [0.8, 0.2], [0.5, 0.5]]), abs=2e-3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "never seen")]])
def test_tables_without_training_rows(spark, rows):
    scored = score_with_ngrams(documents(spark, rows), lit(False))
    assert (scored.train_tokens, scored.distinct_tokens) == (0, 0)
    expected = [(*row, len(words_of(row[1])) + 1, 0, 0.0, 0.0) for row in rows]
    assert_same_rows(collect(scored.scores, *ADDED_COLUMNS), expected)
