"""Remove passages duplicated from earlier documents, using difference-cover anchors.

A difference cover is a set of residues whose differences include every value modulo the period.
Wherever a shared passage starts in two documents, both therefore reach a cover position at the same
word offset, which is less than one period. Short anchor n-grams are hashed at cover positions only.
Repeated anchors are extended to the full windows around them, and only these candidate windows are
compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimcast.llm.columns import isolate_passthrough_columns
from claimcast.llm.shards import SHARD_BYTES, Shards
from claimcast.llm.words import (
    bounds,
    hash_ngrams,
    hash_words,
    positions_within_runs,
    split_words,
)

_MAX_DOC_ID = np.iinfo(np.int64).max


def difference_cover(period: int) -> list[int]:
    """Greedily build a small residue set whose differences cover every value modulo ``period``."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


def _coverage_mask(starts: np.ndarray, length: int, n_positions: int) -> np.ndarray:
    """Return a mask of the zero-based positions covered by any span ``[start, start + length)``."""
    start_counts = np.bincount(np.maximum(starts, 0), minlength=n_positions + 1)
    end_counts = np.bincount(starts + length, minlength=n_positions + 1)
    return np.cumsum(start_counts - end_counts)[:n_positions] > 0


class _ShardText:
    """The words and anchor hashes of one shard."""

    def __init__(self, rows: pa.RecordBatch, window: int, period: int):
        self.window, self.period = window, period
        self.words, self.counts = split_words(rows["text"])
        self.hashes = hash_words(self.words)
        self.place = positions_within_runs(self.counts)
        self.words_left = np.repeat(self.counts, self.counts) - self.place
        doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        self.doc_id = np.repeat(doc_ids, self.counts)

        anchor_length = window - period + 1
        in_cover = np.isin(np.arange(period), difference_cover(period))[
            self.place % period
        ]
        self.anchor_starts = np.flatnonzero(
            in_cover & (self.words_left >= anchor_length)
        )
        self.anchors = hash_ngrams(self.hashes, self.anchor_starts, anchor_length)

    def extended(
        self, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return starts, distinct hashes and inverse indices of windows with a repeated anchor."""
        is_repeated = anchor_counts[np.unique(self.anchors, return_inverse=True)[1]] > 1
        earliest_starts = self.anchor_starts[is_repeated] - self.period + 1
        near_anchor = _coverage_mask(earliest_starts, self.period, len(self.place))
        starts = np.flatnonzero(near_anchor & (self.words_left >= self.window))
        window_hashes = hash_ngrams(self.hashes, starts, self.window)
        return starts, *np.unique(window_hashes, return_inverse=True)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a smaller ``doc_id``.

    Appends ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single
    spaces). Words are split on ASCII whitespace and are case-sensitive. Windows are taken from the
    original text and compared by 64-bit hash. A longer ``period`` gives fewer but shorter anchors
    and does not change the result.

    Rows with the same id are never deduplicated against each other, and null ids sort last. Nothing
    is removed from texts that are null, empty or shorter than the window.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window's length")

    def count_anchors(rows: pa.RecordBatch):
        return np.unique(_ShardText(rows, window, period).anchors, return_counts=True)

    def find_min_doc_ids(rows: pa.RecordBatch, anchor_counts: np.ndarray):
        text = _ShardText(rows, window, period)
        starts, window_hashes, inverse = text.extended(anchor_counts)
        min_doc_ids = np.full(len(window_hashes), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, inverse, text.doc_id[starts])
        return window_hashes, min_doc_ids

    def remove_duplicates(
        rows: pa.RecordBatch, anchor_counts: np.ndarray, min_doc_ids: np.ndarray
    ):
        text = _ShardText(rows, window, period)
        starts, _, inverse = text.extended(anchor_counts)
        duplicate_starts = starts[min_doc_ids[inverse] < text.doc_id[starts]]
        keep_mask = ~_coverage_mask(duplicate_starts, window, len(text.words))
        kept_offsets = bounds(keep_mask)[bounds(text.counts)]
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, text.words.filter(keep_mask)
        )
        return {
            "n_words": text.counts,
            "n_removed": text.counts - np.diff(kept_offsets),
            "kept_text": pc.binary_join(kept_words, pa.scalar(" ", text.words.type)),
        }

    docs, restore_columns = isolate_passthrough_columns(docs, "doc_id", "text")
    shards = Shards(docs, shard_bytes)
    anchor_totals = shards.aggregate(count_anchors, np.add)
    global_min_doc_ids = shards.aggregate(
        find_min_doc_ids, np.minimum, given=[anchor_totals]
    )
    schema = "n_words long, n_removed long, kept_text string"
    result = shards.with_columns(
        remove_duplicates, schema, given=[anchor_totals, global_min_doc_ids]
    )
    return restore_columns(result, "n_words", "n_removed", "kept_text")
