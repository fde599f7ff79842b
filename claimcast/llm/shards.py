"""Compute a corpus-wide aggregate for the n-gram at each word position.

Exploding, grouping and joining back would shuffle a (key, document, position) row for every word,
twice. Instead, documents are split into shards of a few megabytes. Each shard pre-aggregates its
n-grams and emits one row of sorted keys per hash bucket. Buckets return totals in the same order,
so these rows need no positions or document ids, and the hottest key costs one entry per shard.

Each bucket receives at most roughly ``FAN_IN`` inputs. Above that, tree aggregation is used: shards
are hashed into regions, and each region combines its keys and acts as a single shard for the next
level of finer buckets. This keeps rows dense and task sizes bounded regardless of corpus size or
key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from claimcast.llm.staging import materialise
from claimcast.llm.words import to_binary_array, raw_bytes, slice_text_batches
from claimcast.operators.frames import union_all

# A task needs about forty times this much memory.
SHARD_BYTES = 6 * 2**20

# One aggregation level handles about 100 GB of text; two handle more than a petabyte.
FAN_IN = 2**14

_BLOCK_SCHEMA = "shard long, bucket long, keys binary, values binary"
_TOTALS_SCHEMA = "shard long, bucket long, totals binary"


@dataclass(frozen=True)
class GlobalTotals:
    """Aggregates across all shards for the keys emitted by each shard."""

    answers: DataFrame
    bucket_sizes: DataFrame

    def census(self) -> tuple[int, int]:
        """Return the number of distinct keys with a non-zero total, and the sum of those totals."""
        n_keys, total = self.bucket_sizes.agg(
            F.sum("bucket_keys"), F.sum("bucket_sum")
        ).first()
        return n_keys or 0, total or 0


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def _blocks(
    shard_id: int, keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition sorted keys and their values into one row per non-empty bucket."""
    # Buckets are key ranges, so sorting the results by bucket also sorts them by key.
    buckets = (((keys >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(bucket_starts, len(keys))
    return pa.record_batch(
        {
            "shard": np.full(len(bucket_starts), shard_id),
            "bucket": buckets[bucket_starts],
            "keys": to_binary_array(keys, offsets),
            "values": to_binary_array(values, offsets),
        }
    )


class _Bucket:
    """The input blocks of one bucket and their sorted distinct ``keys``."""

    def __init__(self, blocks: pa.Table):
        key_bytes, offsets = raw_bytes(blocks["keys"])
        keys = key_bytes.view(np.uint64)
        self._blocks = blocks
        self._edges = offsets // keys.itemsize
        self._order = np.argsort(keys)
        keys = keys[self._order]
        self._firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys = keys[self._firsts]

    def combined(self, reduce_fn: np.ufunc) -> np.ndarray:
        values = raw_bytes(self._blocks["values"])[0].view(np.int64)
        return reduce_fn.reduceat(values[self._order], self._firsts)

    def answers(self, key_totals: np.ndarray) -> dict:
        """Map the per-key totals back to each input block, in that block's key order."""
        totals = np.empty(len(self._order), np.int64)
        totals[self._order] = np.repeat(
            key_totals, np.diff(self._firsts, append=len(totals))
        )
        id_columns = {name: self._blocks[name] for name in ("shard", "bucket")}
        return id_columns | {"totals": to_binary_array(totals, self._edges)}


def _aggregate_blocks(blocks: DataFrame, reduce_fn: np.ufunc) -> GlobalTotals:
    """Aggregate blocks in a single level. Each bucket's blocks must fit in one task."""

    def reduce_bucket(bucket_blocks: pa.Table) -> pa.Table:
        bucket = _Bucket(bucket_blocks)
        key_totals = bucket.combined(reduce_fn)
        stats = {
            "bucket_keys": np.full(len(bucket_blocks), np.count_nonzero(key_totals)),
            "bucket_sum": np.full(len(bucket_blocks), key_totals.sum()),
        }
        return pa.table(bucket.answers(key_totals) | stats)

    schema = f"{_TOTALS_SCHEMA}, bucket_keys long, bucket_sum long"
    totals = materialise(blocks.groupBy("bucket").applyInArrow(reduce_bucket, schema))
    return GlobalTotals(
        totals, totals.select("bucket", "bucket_keys", "bucket_sum").distinct()
    )


def _tree_aggregate_blocks(
    blocks: DataFrame, n_shards: int, n_buckets: int, reduce_fn: np.ufunc
) -> GlobalTotals:
    """Aggregate blocks from any number of shards, adding levels of regions to limit fan-in."""
    n_regions = -(-n_shards // FAN_IN)
    if n_regions <= 1:
        return _aggregate_blocks(blocks, reduce_fn)
    n_sub_buckets = min(n_regions, FAN_IN)

    def combine_region(bucket_blocks: pa.Table) -> pa.Table:
        bucket = _Bucket(bucket_blocks)
        region = bucket_blocks["region"][0].as_py()
        return pa.table(
            _blocks(
                region,
                bucket.keys,
                bucket.combined(reduce_fn),
                n_buckets * n_sub_buckets,
            )
        )

    def propagate_totals(bucket_blocks: pa.Table, sub_buckets: pa.Table) -> pa.Table:
        key_totals = raw_bytes(sub_buckets.sort_by("part")["totals"])[0].view(np.int64)
        return pa.table(_Bucket(bucket_blocks).answers(key_totals))

    blocks = materialise(
        blocks.withColumn("region", pmod(xxhash64("shard"), n_regions))
    )
    buckets = blocks.groupBy("region", "bucket")
    region_blocks = buckets.applyInArrow(combine_region, _BLOCK_SCHEMA)
    global_totals = _tree_aggregate_blocks(
        region_blocks, n_regions, n_buckets * n_sub_buckets, reduce_fn
    )
    sub_bucket_totals = global_totals.answers.selectExpr(
        "shard AS region",
        f"bucket div {n_sub_buckets} AS bucket",
        "bucket AS part",
        "totals",
    )
    cogrouped = buckets.cogroup(sub_bucket_totals.groupBy("region", "bucket"))
    return GlobalTotals(
        materialise(cogrouped.applyInArrow(propagate_totals, _TOTALS_SCHEMA)),
        global_totals.bucket_sizes,
    )


class Shards:
    """A table with a ``text`` column, materialised once as shards of bounded size.

    Rows are sharded in input order rather than by key, so data skew cannot produce an oversized
    shard. Callbacks passed to the methods receive the rows of one shard, followed by one array for
    each of the ``given`` totals, ordered like the keys that the shard emitted.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        def serialise_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, shard_bytes):
                yield pa.record_batch({"rows": [_serialise_batch(batch)]})

        serialised = docs.mapInArrow(serialise_shards, "rows binary")
        self._shards = materialise(
            serialised.withColumn("shard", monotonically_increasing_id())
        )
        self._n_shards = self._shards.count()
        self._fields = docs.schema.fields

    def aggregate(
        self,
        map_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        reduce_fn: np.ufunc,
        given: Sequence[GlobalTotals] = (),
    ) -> GlobalTotals:
        """Reduce by key the output of ``map_fn``: sorted distinct uint64 keys and int64 values."""
        n_buckets = min(self._n_shards, FAN_IN)

        def emit_blocks(
            shard_id: int, batch: pa.RecordBatch, *totals: np.ndarray
        ) -> pa.RecordBatch:
            return _blocks(shard_id, *map_fn(batch, *totals), n_buckets)

        blocks = self._each_shard(emit_blocks, _BLOCK_SCHEMA, given)
        return _tree_aggregate_blocks(blocks, self._n_shards, n_buckets, reduce_fn)

    def map(
        self, map_fn: Callable[..., dict], schema: str, given: Sequence[GlobalTotals]
    ) -> DataFrame:
        """Build a DataFrame from the dict of columns that ``map_fn`` returns for each shard."""
        return self._each_shard(
            lambda _, *inputs: pa.record_batch(map_fn(*inputs)), schema, given
        )

    def with_columns(
        self, map_fn: Callable[..., dict], schema: str, given: Sequence[GlobalTotals]
    ) -> DataFrame:
        """Return the stored rows with the columns computed by ``map_fn`` appended."""

        def append_columns(
            _: int, batch: pa.RecordBatch, *totals: np.ndarray
        ) -> pa.RecordBatch:
            for name, values in map_fn(batch, *totals).items():
                batch = batch.append_column(name, pa.array(values))
            return batch

        fields = [*self._fields, *StructType.fromDDL(schema)]
        return self._each_shard(append_columns, StructType(fields), given)

    def _each_shard(
        self,
        shard_fn: Callable[..., pa.RecordBatch],
        schema: StructType | str,
        given: Sequence[GlobalTotals],
    ) -> DataFrame:
        n_aggregates = len(given)

        def apply_without_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, payload in zip(batch["shard"], batch["rows"]):
                    yield shard_fn(shard_id.as_py(), _deserialise_batch(payload))

        def apply_with_totals(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
            parts = (
                shard_totals.filter(pc.equal(shard_totals["part"], part))
                for part in range(n_aggregates)
            )
            totals = [raw_bytes(part.sort_by("bucket")["totals"])[0] for part in parts]
            batch = _deserialise_batch(shard["rows"][0])
            shard_id = shard["shard"][0].as_py()
            return pa.table(
                shard_fn(shard_id, batch, *(data.view(np.int64) for data in totals))
            )

        if not given:
            return self._shards.mapInArrow(apply_without_totals, schema)
        all_totals = union_all(
            totals.answers.select("shard", lit(part).alias("part"), "bucket", "totals")
            for part, totals in enumerate(given)
        )
        cogrouped = self._shards.groupBy("shard").cogroup(all_totals.groupBy("shard"))
        return cogrouped.applyInArrow(apply_with_totals, schema)
