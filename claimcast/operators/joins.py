"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

from claimcast.functions.sqltext import quoted, sum_of
from claimcast.sources.workspace import stage

MAX_BROADCAST_BYTES = 64 * 2**20

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 1_000_000

# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.001% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 100_000

# Hot keys cannot be detected up front in a stream, so every key gets this many salt buckets.
STREAM_SALTS = 32


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes in a broadcast row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, ArrayType):
        item_bytes = _value_bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_bytes}), 8L)"
    return "8L"


def measure_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's uncompressed size in bytes, for which file size is a poor proxy."""
    row_bytes = sum_of(
        [_value_bytes_sql(quoted(field.name), field.dataType) for field in df.schema]
    )
    return df.selectExpr(f"sum({row_bytes})").first()[0] or 0


def _salted_left_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], n_partitions: int | None
) -> DataFrame:
    """Run a shuffle join, salting hot keys in ``facts`` and replicating only their lookup rows.

    The salt is derived from the input partition ID. This distributes even identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    key_hash = xxhash64(
        *(col(quoted(key)).cast(facts.schema[key].dataType) for key in on)
    )
    hot_keys = stage(
        facts.groupBy(key_hash.alias("_hot_key"))
        .agg(ceil(count("*") / ROWS_PER_SALT).cast("int").alias("_n_salts"))
        .filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    n_salts = coalesce("_n_salts", lit(1))
    salted_facts = with_salt(facts, spark_partition_id() % n_salts)
    salted_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    if n_partitions:
        salted_facts, salted_lookup = (
            df.repartition(n_partitions, *on, "_salt")
            for df in (salted_facts, salted_lookup)
        )
    return salted_facts.join(salted_lookup, [*on, "_salt"], "left").drop("_salt")


def _evenly_salted_left_join(
    facts: DataFrame, lookup: DataFrame, on: list[str]
) -> DataFrame:
    salted_facts = facts.withColumn("_salt", spark_partition_id() % STREAM_SALTS)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted_facts.join(salted_lookup, [*on, "_salt"], "left").drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    n_bytes: int | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which must have one row per join key.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise. Pass
    ``n_bytes`` if the lookup size is known, and ``n_partitions`` to size the shuffle for wide rows.
    """
    if n_bytes is None:
        lookup = stage(lookup)
        n_bytes = measure_bytes(lookup)
    if n_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(broadcast(lookup), on, "left")
    if facts.isStreaming:
        return _evenly_salted_left_join(facts, lookup, on)
    return _salted_left_join(facts, lookup, on, n_partitions)
