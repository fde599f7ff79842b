from __future__ import annotations

import re

import pytest

from claimcast.llm.decontamination import find_benchmark_overlap
from claimcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect, documents, lower, edge_case_rows, random_text

ADDED_COLUMNS = "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"


def find_overlap(spark, rows, items):
    benchmark = create_small_dataframe(spark, items, "item_id long, text string")
    benchmark = benchmark.selectExpr("*", "1 AS phrase", "1 AS length")
    return find_benchmark_overlap(documents(spark, rows), benchmark)


def brute_force(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words, hits, matched_ids = tokenize(text), set(), set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:stop] in item_ids_by_ngram:
                    hits.update(range(start, stop))
                    matched_ids |= item_ids_by_ngram[words[start:stop]]
        starts = sorted(pos for pos in hits if pos - 1 not in hits)
        stops = sorted(pos + 1 for pos in hits if pos + 1 not in hits)
        spans = list(zip(starts, stops))
        yield doc_id, text, len(words), len(hits), spans, sorted(
            matched_ids - {None}
        ), bool(hits)


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = random_text(7, 40).split()
    rows = [
        (i, "Before, " + "; ".join(item[i : i + 10]).upper() + "!") for i in range(31)
    ]
    rows += [(100 + i, " ".join(item[i : i + 9]) + " after") for i in range(31)]
    result = find_overlap(spark, rows, [(5, " ".join(item))])
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    for doc_id, _, *stats in collect(result, *ADDED_COLUMNS):
        assert stats == (
            [11, 10, [(1, 11)], [5], True] if doc_id < 100 else [10, 0, [], [], False]
        )


def test_edge_cases_and_varied_item_lengths_match_brute_force_with_salted_joins(
    spark, at_scale
):
    rows = edge_case_rows() + [(i, random_text(i, 50, vocabulary=2)) for i in range(30)]
    items = [
        (length, random_text(length, length, vocabulary=2)) for length in range(3, 14)
    ]
    items += [
        (20, "ONE"),
        (21, "😀, 漢字 next"),
        (22, None),
        (23, "?!"),
        (None, random_text(4, 20)),
    ]
    items += [
        (24, "again " * 12),
        (25, random_text(1, 30)),
        (25, random_text(1, 30)),
        (25, "école"),
    ]
    assert_same_rows(
        collect(find_overlap(spark, rows, items), *ADDED_COLUMNS),
        brute_force(rows, items),
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_same_rows(
        collect(find_overlap(spark, rows, items), *ADDED_COLUMNS),
        brute_force(rows, items),
    )
