"""Vectorized tokenization and word n-gram hashing on flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimcast.functions.arrays import splitmix64_mix

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def bounds(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run, given the run lengths."""
    starts = bounds(counts)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts, counts) + positions_within_runs(counts)


def raw_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return pc.list_flatten(word_lists), counts.astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word from all of its bytes, in 8-byte blocks."""
    if not len(words):
        return np.zeros(0, np.uint64)
    data, offsets = raw_bytes(words)
    lengths = np.diff(offsets)
    n_blocks = (lengths + 7) >> 3
    block_offsets = bounds(n_blocks)
    block_idx = positions_within_runs(n_blocks)
    blocks = sliding_uint64(data)[np.repeat(offsets[:-1], n_blocks) + 8 * block_idx]
    # A word's last block can include bytes from the next word; shift those out.
    blocks[block_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    mixed = splitmix64_mix(blocks + block_idx.view(np.uint64) * _GOLDEN_RATIO)
    return np.add.reduceat(mixed, block_offsets[:-1]) + lengths.view(np.uint64)


def hash_ngrams(word_hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``n`` consecutive words at each start index."""
    rolling_hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    return splitmix64_mix(rolling_hashes[starts])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices of at most ``max_bytes`` of text plus one document."""
    for batch in batches:
        offsets = bounds(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        n_slices = offsets[-1] // max_bytes + 1
        splits = [
            *np.searchsorted(offsets, np.arange(n_slices) * offsets[-1] / n_slices),
            len(batch),
        ]
        for start, stop in zip(splits, splits[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
