from __future__ import annotations

import random
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Accumulator

from claimcast.llm.components import connected_components
from claimcast.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from claimcast.llm.lsh_forest import LSHForest, prefix_shift
from claimcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect,
    documents,
    lower,
    edge_case_rows,
    random_text,
    words_of,
)


def brute_force(rows):
    docs = [words_of(lower(text)) for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in docs
    ]
    n_links, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, row_label, degree in zip(rows, labels, n_links):
        ids = [
            i
            for (i, _), label in zip(rows, labels)
            if label == row_label and i is not None
        ]
        yield *row, min(ids, default=None), degree


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture
def tangled(monkeypatch):
    """Return edge cases, a large cluster, a chain and borderline pairs, using 16-text blocks."""
    monkeypatch.setattr("claimcast.llm.jaccard_join.BLOCK_SHINGLES", 8192)
    chain = random_text(11, 400).split()
    borderline = random_text(12, 105).split()
    rows = edge_case_rows() + [
        (i, apply_random_edits(random_text(10, 150), i, i % 4)) for i in range(100)
    ]
    rows += [(200 + i, " ".join(chain[8 * i : 8 * i + 100])) for i in range(30)]
    rows += [(300, " ".join(borderline[:104])), (301, " ".join(borderline[:84]))]
    rows += [
        (302, " ".join(borderline[21:104])),
        (303, apply_random_edits(random_text(2, 20_000), 0, 50)),
    ]
    return rows


def test_clusters_and_link_counts_match_brute_force(spark, tangled):
    result = collect(
        link_similar_documents(documents(spark, tangled)), "class_id", "n_links"
    )
    assert_same_rows(result, brute_force(tangled))
    by_id = {row[0]: row[2:] for row in result}
    assert [by_id[doc_id] for doc_id in (229, 301, 302)] == [
        (200, 1),
        (300, 1),
        (302, 0),
    ]


def test_skipping_already_connected_pairs_preserves_clusters(spark, tangled):
    rows = [(i, text) for i, (_, text) in enumerate(tangled)]
    expected = [
        (i, text) for i, text, class_id, _ in brute_force(rows) if i == class_id
    ]
    assert_same_rows(collect(drop_near_duplicates(documents(spark, rows))), expected)


def test_dense_cluster_has_exact_link_counts_without_all_pairs_comparison(
    spark, monkeypatch
):
    @dataclass(frozen=True)
    class CountingForest(LSHForest):
        n_pairs: Accumulator | None = None

        def links(self, texts, paths, depth, eligible):
            self.n_pairs.add(int(eligible.sum()))
            return LSHForest.links(self, texts, paths, depth, eligible)

    monkeypatch.setattr("claimcast.llm.jaccard_join.BLOCK_SHINGLES", 8192)
    rows = [
        (i, apply_random_edits(random_text(20, 300), i % 280, 2)) for i in range(300)
    ]
    rows += [
        (400 + n_edits, apply_random_edits(random_text(20, 300), 400, n_edits))
        for n_edits in (5, 6, 7, 12)
    ]
    forest = CountingForest(n_pairs=spark.sparkContext.accumulator(0))
    linked = link_similar_documents(documents(spark, rows), forest)
    assert_same_rows(collect(linked, "class_id", "n_links"), brute_force(rows))
    assert 0 < forest.n_pairs.value < 5 * len(rows)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 45), max_size=6), min_size=2, max_size=6))
def test_all_clique_pairs_meet_jaccard_threshold(changes):
    forest = LSHForest(shingle_words=1)
    word_sets = [set(range(30)) ^ change for change in changes]
    texts = pa.array([" ".join(map(str, words)) for words in word_sets])
    clique_mask = forest.in_clique(texts, forest.consensus(texts))
    members = [words for words, is_member in zip(word_sets, clique_mask) if is_member]
    assert all(5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(members, 2))


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text(1, 100)
    other = random_text(2, 100)
    rows = [(3, text), (3, text), (3, f"{text} end"), (4, text.upper()), (None, text)]
    rows += [(None, other), (None, f"{other} end"), (5, None), (6, ""), (3, "alone")]
    deduplicated = collect(drop_near_duplicates(documents(spark, rows)))
    prefixes = [
        (doc_id, doc_text and doc_text[:20]) for doc_id, doc_text in deduplicated
    ]
    assert_same_rows(
        prefixes, [(3, text[:20]), (None, other[:20]), (5, None), (3, "alone")]
    )


def test_empty_table(spark):
    assert (
        collect(link_similar_documents(documents(spark, [])), "class_id", "n_links")
        == []
    )


def test_threshold_pairs_and_probes_have_expected_recall():
    forest = LSHForest(n_trees=4, target_recall=0.9)
    texts = [random_text(seed, 104, 10**9) for seed in range(2000)]
    truncated_texts = [" ".join(text.split()[:84]) for text in texts]
    full, truncated = (
        forest.sketch(pa.array(batch)) for batch in (texts, truncated_texts)
    )
    diff_bits = (
        full["paths"].flatten().to_numpy() ^ truncated["paths"].flatten().to_numpy()
    )
    for depth in (2, 5, 8):
        is_candidate = (
            (diff_bits >> prefix_shift(depth) == 0).reshape(-1, 4).any(axis=1)
        )
        expected = pytest.approx(forest.expected_recall(depth), abs=0.04)
        assert is_candidate.mean() == expected
        assert np.mean(full["probe_depth"] >= depth) == expected


def test_reduces_prefix_depth_until_expected_and_probe_recall_meet_target():
    assert LSHForest().choose_depth({8: 1000}) == 6
    assert LSHForest().choose_depth({8: 999, 4: 1}) == 4
    assert LSHForest(target_recall=0.99).choose_depth({8: 999, 4: 1}) == 8
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(1, 25), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(100, 160)),
        (7, 7),
        (900, 900),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(2, 25), 1) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )
