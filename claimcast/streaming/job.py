"""Shared streaming utilities: exactly-once output and claim stream readers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimcast import schema
from claimcast.sources.tables import stream_parquet, table_path
from claimcast.sources.versions import Versions
from claimcast.sources.workspace import scratch_scope

LATE_AFTER_HOURS = 48

_STREAM_SCHEMAS = {
    "claim_feed": schema.FEED_SCHEMA,
    "claim_file_lines": schema.LINES_SCHEMA,
    "claim_settlements": schema.SETTLEMENT_SCHEMA,
    "claims_train": schema.LABELLED_SCHEMA,
}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream, using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), _STREAM_SCHEMAS[name])


def is_late() -> Column:
    """Flag messages received more than ``LATE_AFTER_HOURS`` after the claim was reported."""
    return expr(
        f"(received_at > reported_at + INTERVAL {LATE_AFTER_HOURS} HOURS) IS TRUE"
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key across batches and restarts. Null is a regular key value.

    Spark shuffles every duplicate to the task that holds the state for its key. Each Arrow batch is
    therefore deduplicated first, so that a heavily duplicated message does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [
                batch[name].dictionary_encode(null_encoding="encode").indices
                for name in keys
            ]
            yield batch.take(
                np.unique(np.column_stack(codes), axis=0, return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured.

    Duplicates can arrive arbitrarily late, so a watermark cannot be used to evict seen ids. The
    state must therefore be able to grow beyond the executor heap.
    """
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


class StreamJob:
    """A streaming job that stores its checkpoint and output tables in one folder.

    Each micro-batch writes one version of all output tables and publishes them atomically. On
    restart Spark replays the last batch, which overwrites its unpublished version or is skipped if
    already published. With a trigger ``interval``, such as ``"1 minute"``, the job runs until
    stopped; without one it processes all available input and returns.
    """

    # Versions below this one are written before the stream starts.
    first_version = 0

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.versions = Versions(spark, folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _consume(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> None:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = self.first_version + batch_id
            if self.versions.is_published(version):
                # The replayed batch must still run so that the state store is updated.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope(self.spark):
                    write_batch(batch_df, version)
                self.versions.publish(version)

        writer = stream.writeStream.foreachBatch(commit_batch).trigger(**self._trigger)
        with _use_rocksdb_state_store(self.spark):
            query = writer.start(
                checkpointLocation=f"{self.versions.folder}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
