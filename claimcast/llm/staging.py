"""Staging tables for steps that shuffle corpus-sized data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators.joins import lookup_join, measure_bytes
from claimcast.sources.workspace import scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action within the context completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files and read it back.

    Downstream steps can then survive executor loss, and a job only needs enough disk space for its
    largest step.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/table"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_lookup_table(
    facts: DataFrame, lookup: DataFrame, *join_keys: str
) -> DataFrame:
    """Left-join a lookup table with unique keys: broadcast if it is small, otherwise salted."""
    lookup = materialise(lookup)
    return lookup_join(facts, lookup, list(join_keys), measure_bytes(lookup))
