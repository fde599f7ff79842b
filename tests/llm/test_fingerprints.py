from __future__ import annotations

import re
import struct
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash

from claimcast.llm.fingerprints import CHARACTER_PATTERN, OrderMinHash
from claimcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect, documents, edge_case_rows, random_text


def chained_hash(parts) -> int:
    """Compute Spark's multi-column xxhash64 as an unsigned integer."""
    return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)


def brute_force(text: str | None, method: OrderMinHash) -> str:
    symbols = re.findall(method.symbols, text or "", re.ASCII)
    starts = range(max(len(symbols) - method.k + 1, 1))
    kmers = [map(str.encode, symbols[start : start + method.k]) for start in starts]
    hashes = [chained_hash(kmer) for kmer in kmers]
    counts, ranks = Counter(), []
    for position, kmer_hash in enumerate(hashes):
        key_parts = [
            struct.pack("<Q", kmer_hash >> 31 << 31),
            struct.pack("<i", counts[kmer_hash]),
        ]
        ranks.append(chained_hash(key_parts) >> 31 << 31 | position)
        counts[kmer_hash] += 1
    components = []
    for component_no in range(method.n_components):
        offset = (component_no * 2**64 // method.n_components + 2**63) % 2**64
        min_indices = np.resize(
            np.argsort(np.array(ranks, np.uint64) - offset), method.tuple_size
        )
        components.append(
            chained_hash(struct.pack("<Q", hashes[i]) for i in sorted(min_indices))
        )
    return "".join(f"{component % 2**32:08X}" for component in components)


def likeness(spark, pairs, method=OrderMinHash()) -> list[float]:
    df = create_small_dataframe(spark, pairs, "a string, b string")
    fingerprints = df.select(
        *(method.fingerprint(column).alias(column) for column in "ab")
    )
    return [row[0] for row in fingerprints.select(method.likeness("a", "b")).collect()]


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(4, 3, 10, CHARACTER_PATTERN)]
)
def test_edge_cases_match_brute_force_without_python_udfs(spark, method):
    result = method.add_fingerprints(documents(spark, edge_case_rows()))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    expected = [(*row, brute_force(row[1], method)) for row in edge_case_rows()]
    assert_same_rows(collect(result, "fingerprint"), expected)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    words = random_text(1, 2000).split()
    new_words = random_text(2, 2000).split()
    variants = [
        " ".join(words[: 2000 - n] + new_words[:n]) for n in (0, 100, 400, 1000, 2000)
    ]
    similarities = likeness(spark, [(variants[0], variant) for variant in variants])
    assert similarities[0] == 1 and similarities[-1] == 0
    assert all(prev > curr for prev, curr in zip(similarities, similarities[1:]))


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    first = random_text(1, 2000, 10**9)
    second = random_text(2, 2000, 10**9)
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    swapped, doubled = likeness(spark, pairs, OrderMinHash(k=1, n_components=256))
    assert swapped == pytest.approx(1 / 2, abs=0.1)
    assert doubled == pytest.approx(1 / 4, abs=0.1)


def test_empty_table(spark):
    assert (
        collect(OrderMinHash().add_fingerprints(documents(spark, [])), "fingerprint")
        == []
    )
