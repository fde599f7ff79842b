"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from claimcast.llm.staging import join_lookup_table, materialise


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node in its smaller endpoint's neighbourhood."""
    joined_df = join_lookup_table(edges_df, _min_neighbours(edges_df, "root"), "root")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup_table(edges_df, _min_neighbours(edges_df, "node"), "node")
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(child_node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_larger").alias("follows"), count("*").alias("n")
    )
    return degrees_df.filter("follows = 1 AND n > 1").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    oriented_df = edges_df.select(
        greatest(*edges_df.columns), least(*edges_df.columns)
    ).toDF("node", "root")
    edges_df = materialise(oriented_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(_large_star(edges_df)).distinct())
    return edges_df
