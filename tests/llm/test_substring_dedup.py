from __future__ import annotations

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm.substring_dedup import difference_cover, remove_repeated_passages
from claimcast.llm.words import hash_words, split_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect, documents, edge_case_rows, random_text, words_of

ADDED_COLUMNS = "n_words", "n_removed", "kept_text"


def brute_force(rows, window):
    def get_ngrams(text):
        words = words_of(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, math.inf), math.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        sort_key = math.inf if doc_id is None else doc_id
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_doc_ids[ngram] < sort_key
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        kept_words = [word for i, word in enumerate(words_of(text)) if i not in removed]
        yield doc_id, text, len(kept_words) + len(removed), len(removed), " ".join(
            kept_words
        )


def test_difference_cover_is_complete_and_within_size_bound():
    assert difference_cover(7) == [0, 1, 3]
    for period in range(1, 50):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * math.sqrt(period)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x0c\r\x1c\x85", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words, counts = split_words(pa.array(texts, pa.string()))
    assert words.to_pylist() == [word for text in texts for word in words_of(text)]
    assert counts.tolist() == [len(words_of(text)) for text in texts]
    pairs = set(zip(words.to_pylist(), hash_words(words).tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_removes_full_window_at_every_alignment_but_keeps_shorter_matches(spark):
    rows = []
    for case in range(2 * 7 * 7):
        shared_passage = random_text(case, 13 if case < 49 else 12, 10**9)
        rows.append((2 * case, "a " * (case % 7) + shared_passage))
        rows.append((2 * case + 1, "b " * (case // 7 % 7) + shared_passage))
    result = collect(remove_repeated_passages(documents(spark, rows)), *ADDED_COLUMNS)
    assert {row[0]: row[3] for row in result if row[3]} == {
        2 * i + 1: 13 for i in range(49)
    }


@pytest.mark.parametrize(("window", "period"), [(13, 7), (6, 6)])
def test_edge_cases_and_frequent_passage_match_brute_force(spark, window, period):
    rows = edge_case_rows() + [(i, random_text(i, 60, vocabulary=2)) for i in range(40)]
    rows += [
        (i, f"{random_text(i, i % 9)} {random_text(1, 30)} {random_text(-i, 5)}")
        for i in range(40, 80)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, period, shard_bytes=2000
    )
    assert_same_rows(collect(result, *ADDED_COLUMNS), brute_force(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_with_no_full_window(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(collect(result, *ADDED_COLUMNS), brute_force(rows, 13))
