"""Batch tokenisation using a ``tokenizers`` vocabulary file.

Natural language is highly repetitive, so texts are split at boundaries that no token can span, and
each Python worker tokenises a distinct fragment once and caches the result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimcast.llm.words import to_binary_array, bounds, raw_bytes, slice_text_batches

# These three limits bound worker memory and do not affect the token ids.
_SLICE_BYTES = 6 * 2**20
_MAX_CACHE_ENTRIES = 1_000_000
_FRAGMENTS_PER_CALL = 500

# UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Covers every kind of split point, to check whether splitting changes a tokenizer's output.
_PROBE_TEXT = (
    "So it is, in the U.S. Army...  it's 1,000.5 \n\n of the\nÉcole  's e.g., x.com\n"
)

# Yields (batch slice, concatenated token ids of its texts, per-text offsets into those ids).
BatchEncoder = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _safe_split_mask(data: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Mark the last space or newline before a word, and any ``.`` or ``,`` after ASCII letters."""
    current_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (current_bytes | 0x20) - np.uint8(ord("a")) < 26
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[: len(current_bytes)] = (
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    ) & starts_word[next_bytes]
    split_mask[1 : len(current_bytes) + 1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return split_mask


class Encoder:
    """Cached ``Tokenizer.encode(text, add_special_tokens=False)`` that treats null as empty."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Added tokens are matched first and, unlike words, do not consume the preceding space.
        non_word_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), non_word_bytes)
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = True
        self._may_cut = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and the per-text offsets."""
        data, text_offsets = raw_bytes(texts)
        split_mask = _safe_split_mask(data, self._starts_word) & self._may_cut
        # Do not split at a text's final space: any word that follows belongs to the next text.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)

        if (
            len(self._fragments) > _MAX_CACHE_ENTRIES
            or self._fragments.nbytes > 4 * _SLICE_BYTES
        ):
            self._forget()
        n_cached = len(self._fragments)
        dict_array = pa.concat_arrays(
            [self._fragments, to_binary_array(data, split_offsets)]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_each(dict_array.dictionary[n_cached:])]
        )
        self._fragments = dict_array.dictionary
        ids = self._ids.take(dict_array.indices[n_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _encode_each(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [fragment.decode(errors="replace") for fragment in batch]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            )
            yield pa.LargeListArray.from_arrays(
                bounds(counts), pa.array(encoding.ids, pa.uint32())
            )

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def batch_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> BatchEncoder:
    """Return an executor-side function that encodes each row's ``text`` and appends ``end_id``.

    The tokenizer file is a single fixed vocabulary. It is read on the driver and broadcast, so
    executors do not need a local copy.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]):
        # Workers reuse their copy of a broadcast value across tasks, so cache the encoder in it.
        worker_state = tokenizer_broadcast.value
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            if "encoder" not in worker_state:
                worker_state["encoder"] = Encoder(worker_state["file"])
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

    return encode


def max_token_id(tokenizer_file: str) -> int:
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values())
