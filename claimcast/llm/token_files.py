"""Storage for a tokenised corpus, with ids bit-packed to the minimum width for the vocabulary.

A store is a directory with two tables, so Spark handles the commit and any file system can be used:

``blocks``  The ``block`` id, the ``doc_ids`` and ``lengths`` of a group of whole documents, and
            their token ids as ``packed`` bytes: id i occupies ``width`` bits starting at bit
            i * width, least significant bit first.
``index``   The global token offset (``start``) and token count (``n_tokens``) of each ``block``.
            It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from claimcast.llm.columns import null_to_empty
from claimcast.llm.staging import releasing_shuffles
from claimcast.llm.tokenizing import batch_encoder, max_token_id
from claimcast.llm.words import to_binary_array, bounds, sliding_uint64
from claimcast.operators.joins import lookup_join, measure_bytes
from claimcast.operators.ordering import running_totals

_CONTENT_SCHEMA = "width int, doc_ids array<long>, lengths array<long>, packed binary"
_INDEX_SCHEMA = "block long, start long, n_tokens long"

# A random read fetches one row group.
_ROW_GROUP_BYTES = 16 * 2**20


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the low ``width`` bits (at most 32) of each id, zero-padding the final byte."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(
        bits.reshape(-1, 32)[:, :width].ravel(), bitorder="little"
    ).tobytes()


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)`` without decoding the rest."""
    bit_offsets = np.arange(start, stop) * width
    windows = sliding_uint64(np.frombuffer(packed, np.uint8))[bit_offsets >> 3]
    return ((windows >> (bit_offsets & 7).view(np.uint64)) & (2**width - 1)).astype(
        "<u4"
    )


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        block_tokens: int = 2**16,
    ) -> TokenStore:
        """Tokenise the documents, append ``end_id`` to each and store them by ascending ``doc_id``.

        Null or empty text is encoded as just ``end_id``. Null ids sort first. Rows with duplicate
        ids are all stored, in an order determined only by their text. An existing store is never
        overwritten.
        """
        store = cls(docs.sparkSession, path)
        encode = batch_encoder(store.spark, tokenizer_file, end_id)
        width = max(max_token_id(tokenizer_file), end_id, 1).bit_length()

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, ids, offsets in encode(batches):
                is_block_start = np.diff(offsets[:-1] // block_tokens, prepend=-1)
                block_offsets = np.append(
                    np.flatnonzero(is_block_start), len(batch)
                ).astype(np.int32)
                chunks = np.split(ids, offsets[block_offsets[1:-1]])
                yield pa.record_batch(
                    {
                        "width": np.full(len(chunks), width, np.int32),
                        "doc_ids": pa.ListArray.from_arrays(
                            block_offsets, batch["doc_id"]
                        ),
                        "lengths": pa.ListArray.from_arrays(
                            block_offsets, np.diff(offsets)
                        ),
                        "packed": [pack_bits(chunk, width) for chunk in chunks],
                    }
                )

        # The input partition id is the last sort key, so duplicate rows can span range partitions.
        sort_keys = "doc_id", "text_hash", "origin"
        blocks = (
            docs.select(col("doc_id").cast("long"), "text")
            .withColumn("text_hash", xxhash64(null_to_empty("text")))
            .withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(pack_blocks, _CONTENT_SCHEMA)
            .select(monotonically_increasing_id().alias("block"), "*")
        )
        with releasing_shuffles(store.spark):
            writer = blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(f"{path}/blocks", compression="none")

        n_tokens = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
        block_sizes = store._blocks().select("block", n_tokens.alias("n_tokens"))
        index = running_totals(block_sizes, [], ["block"], ["n_tokens"])
        index = index.selectExpr(
            "block", "n_tokens_through - n_tokens AS start", "n_tokens"
        )
        index.write.parquet(f"{path}/index")
        return store

    def documents(self) -> DataFrame:
        """Read all documents: ``doc_id``, ``start``, ``n_tokens``, little-endian uint32 ``ids``."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    (block,) = batch.slice(row_index, 1).to_pylist()
                    offsets = bounds(block["lengths"])
                    ids = unpack_bits(block["packed"], block["width"], 0, offsets[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(block["doc_ids"], pa.int64()),
                            "start": block["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(ids, offsets),
                        }
                    )

        block_starts = self._index().select("block", "start")
        indexed_blocks = lookup_join(
            self._blocks(), block_starts, ["block"], measure_bytes(block_starts)
        )
        return indexed_blocks.mapInArrow(
            unpack_blocks, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, fetching only the overlapping blocks."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        entries = sorted(self._index().filter(overlaps).collect())
        if not entries:
            return np.zeros(0, "<u4")
        matching_blocks = self._blocks().filter(
            col("block").between(entries[0].block, entries[-1].block)
        )
        blocks = sorted(matching_blocks.select("block", "packed", "width").collect())
        chunks = [
            unpack_bits(
                packed,
                width,
                max(start - block_start, 0),
                min(stop - block_start, n_tokens),
            )
            for (_, block_start, n_tokens), (_, packed, width) in zip(
                entries, blocks, strict=True
            )
        ]
        return np.concatenate(chunks)

    def _blocks(self) -> DataFrame:
        schema = f"block long, {_CONTENT_SCHEMA}"
        return self.spark.read.schema(schema).parquet(f"{self.path}/blocks")

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")
