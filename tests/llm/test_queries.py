"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest

from claimcast.llm import queries, queries_sql
from tests.by_hand import read_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import words_of
from tests.llm.test_jaccard_join import brute_force as link_all_pairs
from tests.llm.test_tokens import as_bytes, reference_token_ids


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
        )
    )


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["words", "lines", "benchmark"],
)
def test_exact_queries_match_reference_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


def test_near_duplicate_classes_match_brute_force(spark, small_dir, texts):
    expected = [
        (doc_id, *values) for doc_id, _, *values in link_all_pairs(list(texts.items()))
    ]
    assert_same_rows(
        queries.near_duplicate_classes(spark, small_dir).collect(), expected
    )


def test_only_suspicious_hosts_are_blocked_when_no_rule_matches(spark, small_dir):
    classified = queries.url_verdicts(spark, small_dir).collect()
    assert len(classified) == len(read_rows(small_dir, "pages"))
    # In the sample pages, a host is spam if and only if it contains a hyphen.
    assert all(
        (row.verdict == "block") == ("-" in row.host)
        for row in classified
        if not row.rule
    )


def test_packing_is_within_one_sequence_of_lower_bound(spark, small_dir, texts):
    chunks = queries.sequence_packing(spark, small_dir).collect()
    n_tokens = sum(
        len(reference_token_ids(queries.PACKING_TOKENIZER, text)) + 1
        for text in texts.values()
    )
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= -(-n_tokens // 2048) + 1


def test_stored_token_ids_match_reference_tokenizer(spark, small_dir, texts):
    ids = [
        [*reference_token_ids(queries.STORAGE_TOKENIZER, text), 2]
        for text in texts.values()
    ]
    checksums = [zlib.crc32(as_bytes(doc_tokens)) for doc_tokens in ids]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_same_rows(queries.stored_token_ids(spark, small_dir).collect(), expected)


def test_language_model_outperforms_baseline_on_held_out_documents(
    spark, small_dir, texts
):
    scored = queries.language_model_scores(spark, small_dir).collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 7) == 2) for row in scored)
    n_train_tokens = sum(
        len(words_of(texts[row.doc_id])) + 1 for row in scored if not row.held_out
    )
    assert {row.train_tokens for row in scored} == {n_train_tokens}
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.8


def test_quality_model_predicts_held_out_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    scored = queries.quality_scores(spark, medium_dir).collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 3) == 1) for row in scored)
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.98
