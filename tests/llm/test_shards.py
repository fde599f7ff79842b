from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from claimcast.llm.shards import Shards
from claimcast.llm.words import hash_words, split_words
from tests.llm.corpus import documents, edge_case_rows, random_text, words_of


@pytest.mark.parametrize("fan_in", [4, 1000])
def test_totals_are_independent_of_aggregation_depth(spark, monkeypatch, fan_in):
    def count_words(batch):
        return np.unique(hash_words(split_words(batch["text"])[0]), return_counts=True)

    def look_up_totals(batch, totals):
        words = split_words(batch["text"])[0]
        return {
            "word": words,
            "n": totals[np.unique(hash_words(words), return_inverse=True)[1]],
        }

    monkeypatch.setattr("claimcast.llm.shards.FAN_IN", fan_in)
    rows = [
        *edge_case_rows(),
        *((i, f"hot {random_text(i, 40, 300)}") for i in range(40)),
    ]
    shards = Shards(documents(spark, rows).select("text"), shard_bytes=200)
    totals = shards.aggregate(count_words, np.add)

    expected = Counter(word for _, text in rows for word in words_of(text))
    actual = shards.map(look_up_totals, "word string, n long", [totals]).collect()
    assert set(map(tuple, actual)) == set(expected.items())
    assert totals.census() == (len(expected), expected.total())
    rows_per_shard = dict(totals.answers.groupBy("shard").count().collect())
    assert len(rows_per_shard) > 4**2 and max(rows_per_shard.values()) <= fan_in
