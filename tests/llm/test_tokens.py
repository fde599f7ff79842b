"""Tests for tokenization, sequence packing and token ID storage."""

from __future__ import annotations

import random
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from claimcast.llm.bins import best_fit_decreasing, improve_by_swaps
from claimcast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from claimcast.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from claimcast.llm.token_files import TokenStore, pack_bits, unpack_bits
from claimcast.llm.tokenizing import Encoder, tokenizer_path
from claimcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

FRAGMENTS = [*"aZ7.,'! \n\t\r\x1c\x7f\x85\xa0éΣİ́ 　漢😀", "'s", "the", "<|endoftext|>"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_path(name)).read_text("utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
@example(texts=["\n\n", "a", "b\n\n<|endoftext|>"])
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(name, text) for text in texts]


def test_encoder_falls_back_to_full_text_when_splitting_is_unsafe():
    prefix_space_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    prefix_space_tokenizer.pre_tokenizer.add_prefix_space = True
    text = "One, two.\nThree"
    ids, _ = Encoder(prefix_space_tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == prefix_space_tokenizer.encode(text).ids


def test_swaps_reduce_best_fit_bin_count():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert list(map(sorted, improve_by_swaps(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_swaps_exchange_two_items_for_one():
    improved = improve_by_swaps([[12, 3, 4], [8, 10], [3]], 20)
    assert list(map(sorted, improved)) == [[8, 12], [3, 3, 4, 10]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_swaps_preserve_items_and_never_worsen_packing(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_by_swaps(initial_bins, 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert len(bins) <= len(initial_bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (i, random_text(i, rng.randrange(60))) for i in range(200)
    ]
    rows += [(7, "a b")] * 90
    chunks_df = chunk_documents(
        documents(spark, rows), tokenizer_path(PACKING_TOKENIZER), 128
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS row", "1 AS offset"), 128, group_pieces=400
    )
    packed_chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(PACKING_TOKENIZER, text), 0]
        stops = range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, chunk_index, start, stop - start, as_bytes(ids[start:stop]), 1)
            )
    assert_same_rows([chunk[:6] for chunk in packed_chunks], expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, sequence_chunks in groupby(
        packed_chunks, lambda chunk: chunk.sequence_id
    ):
        sequence_bytes = b""
        for chunk in sequence_chunks:
            assert 4 * chunk.offset == len(sequence_bytes)
            sequence_bytes += chunk.ids
        assert (
            sequence_bytes == sequences[sequence_id] and len(sequence_bytes) <= 4 * 128
        )
    assert (
        len(sequences) <= 1.01 * sum(chunk.length for chunk in packed_chunks) / 128 + 3
    )


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    chunks_df = chunk_documents(documents(spark, []), tokenizer_path(PACKING_TOKENIZER))
    assert pack_chunks(chunks_df).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            create_small_dataframe(
                spark, [(1, 0, 11)], "doc_id long, piece int, length long"
            ),
            10,
        )


@settings(deadline=None)
@given(
    st.integers(1, 32),
    st.lists(st.integers(0, 2**32 - 1), max_size=40),
    st.integers(0, 40),
)
def test_bit_packing_round_trips_from_any_offset(width, values, start):
    ids = np.array(values, np.int64) % 2**width
    packed = pack_bits(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    assert unpack_bits(packed, width, start, len(ids)).tolist() == ids[start:].tolist()


def test_token_store_round_trips_edge_case_documents_in_id_order(
    spark, tmp_path, at_scale
):
    rows = (
        edge_case_rows()
        + [(i, random_text(i, i)) for i in range(60)]
        + [(7, "a b")] * 30
    )
    docs_df = documents(spark, rows)
    tokenizer_file = tokenizer_path(STORAGE_TOKENIZER)
    TokenStore.write(docs_df, str(tmp_path), tokenizer_file, end_id=2, block_tokens=200)
    store = TokenStore(spark, str(tmp_path))
    stored = sorted(store.documents().collect(), key=lambda doc: doc.start)

    expected = [
        (doc_id, as_bytes([*reference_token_ids(STORAGE_TOKENIZER, text), 2]))
        for doc_id, text in rows
    ]
    assert_same_rows([(doc.doc_id, doc.ids) for doc in stored], expected)
    sort_keys = [(doc.doc_id is not None, doc.doc_id or 0) for doc in stored]
    assert sort_keys == sorted(sort_keys)
    ends = np.cumsum([doc.n_tokens for doc in stored]).tolist()
    assert [doc.start for doc in stored] == [0, *ends[:-1]]

    token_stream = np.frombuffer(b"".join(doc.ids for doc in stored), "<u4")
    for start, stop in [
        (150, 1700),
        (ends[-1] - 1, ends[-1] + 5),
        (ends[-1], ends[-1] + 1),
    ]:
        assert store.read(start, stop).tolist() == token_stream[start:stop].tolist()
    blocks_df = spark.read.parquet(f"{tmp_path}/blocks")
    assert blocks_df.selectExpr("sum(length(packed))").first()[0] == 2 * len(
        token_stream
    )


def test_empty_token_store_is_readable_and_not_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_path(STORAGE_TOKENIZER), 2
    assert TokenStore.write(*args).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(*args)
