"""Pack tokenised documents into training sequences, splitting only those that exceed capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from claimcast.llm.bins import best_fit_decreasing, improve_by_swaps
from claimcast.llm.columns import isolate_passthrough_columns
from claimcast.llm.staging import materialise
from claimcast.llm.tokenizing import batch_encoder
from claimcast.llm.words import to_binary_array, bounds, positions_within_runs
from claimcast.operators.ordering import running_totals

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Every chunk of a document except the
    first is full. A null or empty text yields only ``end_id``. Every input row is processed,
    including those with null or duplicate ids.
    """
    encode = batch_encoder(docs.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encode(batches):
            n_extra_chunks, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_extra_chunks + 1)
            chunk_idx = positions_within_runs(n_extra_chunks + 1)
            lengths = np.where(chunk_idx == 0, remainder[doc_idx] + 1, capacity)
            chunk_offsets = bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), chunk_offsets
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one group. Sequence ids start at its minimum rank to stay unique across groups."""
    group = group.sort_by([("length", "ascending"), ("rank", "ascending")])
    bins = improve_by_swaps(
        best_fit_decreasing(group["length"].to_pylist(), capacity), capacity
    )
    sizes = np.concatenate(bins)
    chunks_per_bin = [len(items) for items in bins]
    bin_idx = np.repeat(np.arange(len(bins)), chunks_per_bin)
    global_offsets = bounds(sizes)
    offsets = global_offsets[:-1] - global_offsets[bounds(chunks_per_bin)[bin_idx]]
    size_order = np.argsort(sizes, kind="stable")
    return pa.table(
        {
            "row": group["row"],
            "sequence_id": group["rank"].to_numpy().min() + bin_idx[size_order],
            "offset": offsets[size_order],
        }
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Planning shuffles only the lengths. Chunks are ordered by a hash of ``doc_id`` and ``piece``
    and partitioned into equal groups of at most ``group_pieces``. Each group is a representative
    sample of the lengths and is packed independently, so rounding wastes less than one sequence
    per group. Duplicate chunks are all packed. A length outside 1 to ``capacity`` raises
    ``ValueError``.
    """
    chunks, restore = isolate_passthrough_columns(chunks, "doc_id", "piece", "length")
    chunks = materialise(chunks.withColumn("row", monotonically_increasing_id()))
    has_valid_length = col("length").between(1, capacity)
    n_chunks, n_valid = chunks.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(-(-n_chunks // group_pieces), 1)
    group_size = max(-(-n_chunks // n_groups), 1)

    hashed_chunks = chunks.select(
        "row",
        col("length").cast("long"),
        xxhash64("doc_id", "piece").alias("lot"),
        lit(1).alias("n"),
    )
    ranked = running_totals(
        hashed_chunks, [], ["lot", "length", "row"], ["n"]
    ).selectExpr(
        "row",
        "length",
        "n_through - 1 AS rank",
        f"(n_through - 1) div {group_size} AS group",
    )
    assignments = ranked.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity),
        "row long, sequence_id long, offset long",
    )
    return restore(chunks.join(assignments, "row"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id`` and list their ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
