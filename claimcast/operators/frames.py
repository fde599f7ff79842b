"""DataFrame utilities for controlling Spark query execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimcast.functions.sqltext import quoted

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def compute_once(table: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive SQL expressions, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter and lambda that references it. It does
    not inline through generators, so the values are emitted by a single-row generator.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    return table.selectExpr("*", f"inline(array(struct({fields})))")


def filter_computed_not_null(table: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with nulls in expensive computed columns, without evaluating the columns twice."""
    renamed = table.withColumnsRenamed({name: f"_{name}" for name in columns})
    computed = compute_once(renamed, **{name: quoted(f"_{name}") for name in columns})
    not_null_sql = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return computed.filter(not_null_sql).drop(*(f"_{name}" for name in columns))


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max(at_once, 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
