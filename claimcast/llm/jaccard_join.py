"""Link documents by Jaccard similarity of word shingles and cluster the near duplicates.

Identical texts are deduplicated before the join. Texts that share an LSH forest node are
partitioned into bounded-size blocks, with likely matches co-located. Each task verifies the
candidate pairs of one tile (a single block or a pair of blocks) and returns link counts and a
spanning tree rather than the pairs themselves.

Large groups of near duplicates skip pairwise comparison. Each member is compared with the group's
consensus shingle set, and those close enough form a clique, whose link counts follow from its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)

from claimcast.llm.columns import text_digest, isolate_passthrough_columns
from claimcast.llm.components import connected_components
from claimcast.llm.lsh_forest import LSHForest, prefix_shift
from claimcast.llm.staging import join_lookup_table, materialise
from claimcast.llm.words import slice_text_batches
from claimcast.operators.ordering import running_totals
from claimcast.sources.tables import create_small_dataframe

# A block holds at most this many shingles plus one text. Each text counts as at least
# _MIN_BLOCK_LOAD shingles, which also bounds the number of texts per block.
BLOCK_SHINGLES = 2**19
_MIN_BLOCK_LOAD = 512

# Small enough for a batch slice's shingles to stay in the CPU cache across all hash functions.
_SKETCH_BYTES = 2**20

_LINKS_SCHEMA = "node long, root long, n_links long"


def _distinct_texts(docs: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each distinct text's ``node`` id, sketch, minimum ``doc_id`` and ``copies`` count."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SKETCH_BYTES):
            key_columns = {"doc_id": batch["doc_id"], "text_key": batch["text_key"]}
            yield pa.record_batch(key_columns | forest.sketch(batch["text"]))

    schema = "doc_id long, text_key binary, n_shingles long, probe_depth long, paths array<long>"
    return (
        docs.select(col("doc_id").cast("long"), "text_key", "text")
        .mapInArrow(sketch_batches, schema)
        .groupBy("text_key", "n_shingles", "probe_depth", "paths")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Return one row per text and shared ``prefix``, with its minimum node id as ``neighbour``."""
    paths = texts.select(
        "node",
        greatest("n_shingles", lit(_MIN_BLOCK_LOAD)).alias("load"),
        posexplode("paths").alias("tree", "path"),
    )
    prefix = xxhash64("tree", shiftright("path", prefix_shift(depth)))
    leaves = paths.select("node", "load", prefix.alias("prefix"))
    shared_prefixes = (
        leaves.groupBy("prefix")
        .agg(F.min("node").alias("neighbour"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return join_lookup_table(leaves, shared_prefixes, "prefix").filter(
        col("neighbour").isNotNull()
    )


def _assign_blocks(leaves: DataFrame, locality_key: Column) -> DataFrame:
    """Assign each text a ``block``, ordering by ``home``, the locality aggregate of its leaves."""
    keyed_nodes = leaves.groupBy("node", "load").agg(locality_key.alias("home"))
    cumulative = running_totals(keyed_nodes, [], ["home", "node"], ["load"])
    return cumulative.selectExpr(
        "node", "home", f"(load_through - load) div {BLOCK_SHINGLES} AS block"
    )


def _with_blocks(leaves: DataFrame, locality_key: Column) -> DataFrame:
    return materialise(
        leaves.join(_assign_blocks(leaves, locality_key).drop("home"), "node")
    )


def _find_oversized_leaves(leaves: DataFrame) -> DataFrame:
    """Return block assignments for ``home`` groups that span more than two blocks.

    ``fullest`` is the block containing the most texts of the group.
    """
    assignments = materialise(
        _assign_blocks(leaves, mode("neighbour", deterministic=True))
    )
    oversized_groups = (
        assignments.groupBy("home", "block")
        .count()
        .groupBy("home")
        .agg(
            F.max(struct("count", "block"))["block"].alias("fullest"),
            count("*").alias("n"),
        )
        .filter("n > 2")
        .drop("n")
    )
    return join_lookup_table(assignments, oversized_groups, "home").filter(
        col("fullest").isNotNull()
    )


def _adjacent_block_assignments(leaves: DataFrame) -> DataFrame:
    """Assign each leaf to its own block and any adjacent blocks within its prefix's block range."""
    leaves = _with_blocks(leaves, F.min("neighbour")).withColumn("root", col("node"))
    block_ranges = leaves.groupBy("prefix").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    first = "IF(low < block, block - 1, block)"
    last = "IF(high > block, block + 1, block)"
    assignments = join_lookup_table(leaves, block_ranges.filter("low < high"), "prefix")
    return assignments.withColumn("blocks", expr(f"sequence({first}, {last})"))


def _cross_component_assignments(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Return block assignments covering all candidate pairs from different components.

    Members of a prefix's largest component only need comparing with texts outside that component.
    """
    leaves = leaves.join(roots, "node", "left")
    leaves = leaves.withColumn("root", coalesce("root", "node"))
    mixed_prefixes = (
        leaves.groupBy("prefix", "root")
        .count()
        .groupBy("prefix")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"), count("*").alias("n")
        )
        .filter("n > 1")
        .drop("n")
    )
    leaves = materialise(
        join_lookup_table(leaves, mixed_prefixes, "prefix").filter(
            col("main").isNotNull()
        )
    )
    # Sort singletons separately so that texts outside the largest component occupy few blocks.
    leaves = _with_blocks(leaves, expr("min(IF(root = node, -1 - neighbour, root))"))
    prefix_blocks = leaves.groupBy("prefix").agg(
        collect_set("block").alias("of_all"),
        expr("collect_set(block) FILTER (WHERE root != main) AS of_outsiders"),
    )
    assignments = join_lookup_table(
        leaves, prefix_blocks.filter(size("of_all") > 1), "prefix"
    )
    target_blocks = expr("IF(root = main, of_outsiders, of_all)")
    return assignments.withColumn("blocks", coalesce(target_blocks, array("block")))


def _verify_candidates(tile: pa.Table, forest: LSHForest, depth: int) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked text's link count and ``root``.

    Texts that already share a ``root`` are not compared.
    """
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes, blocks, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    paths = tile["paths"].flatten().to_numpy().reshape(len(tile), -1)
    # Pairs within a block belong to that block's own tile, so that each pair is counted once.
    eligible = np.triu(
        (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0]), 1
    )
    eligible &= np.not_equal.outer(tile["root"].to_numpy(), tile["root"].to_numpy())
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for text_idx, matches in forest.links(tile["text"], paths, depth, eligible):
        n_links[text_idx] += copies[matches].sum()
        n_links[matches] += copies[text_idx]
        merged_roots = roots[np.append(matches, text_idx)]
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


class _SimilarityIndex:
    """An LSH forest index over the distinct texts of a corpus."""

    def __init__(self, docs: DataFrame, forest: LSHForest):
        self._docs = docs.withColumn("text_key", text_digest("text"))
        self._forest = forest
        self._texts = materialise(_distinct_texts(self._docs, forest))
        probe_depths = dict(self._texts.groupBy("probe_depth").count().collect())
        self._depth = forest.choose_depth(probe_depths)
        self.leaves = materialise(_shared_leaves(self._texts, self._depth))

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        """Append ``text``, ``paths`` and ``copies`` to a DataFrame with one row per node."""
        nodes = materialise(nodes.join(self._texts.drop("doc_id"), "node"))
        node_texts = join_lookup_table(
            self._docs, nodes.select("text_key", "node"), "text_key"
        )
        node_texts = (
            node_texts.filter("node IS NOT NULL")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return nodes.join(node_texts, "node")

    def cliques(self) -> DataFrame:
        """Find a clique in each oversized group and return its members in ``verify``'s schema.

        The group's centre is estimated from one block. A poor estimate shrinks the clique but
        never produces false links.
        """
        forest = self._forest

        def estimate_centre(block: pa.Table) -> pa.Table:
            centre = forest.consensus(block["text"].combine_chunks())
            return pa.table({"home": block["home"][:1], "centre": [centre.tobytes()]})

        def select_members(block: pa.Table, centre_table: pa.Table) -> pa.Table:
            centre = np.frombuffer(centre_table["centre"][0].as_py(), np.uint64)
            is_member = forest.in_clique(block["text"].combine_chunks(), centre)
            return block.select(["home", "node", "copies"]).filter(is_member)

        oversized = _find_oversized_leaves(self.leaves)
        if oversized.isEmpty():
            return create_small_dataframe(oversized.sparkSession, [], _LINKS_SCHEMA)
        oversized = self._with_texts(oversized)
        oversized = materialise(
            oversized.select("home", "block", "fullest", "node", "copies", "text")
        )
        largest_blocks = oversized.filter("block = fullest").groupBy("home")
        centres = largest_blocks.applyInArrow(
            estimate_centre, "home long, centre binary"
        )
        block_centres = join_lookup_table(
            materialise(oversized.select("home", "block").distinct()), centres, "home"
        )
        cogrouped = oversized.groupBy("home", "block").cogroup(
            block_centres.groupBy("home", "block")
        )
        members = materialise(
            cogrouped.applyInArrow(select_members, "home long, node long, copies long")
        )
        sizes = members.groupBy("home").agg(
            F.min("node").alias("root"), F.sum("copies").alias("n")
        )
        return join_lookup_table(members, sizes, "home").selectExpr(
            "node", "root", "n - copies AS n_links"
        )

    def verify(self, assignments: DataFrame) -> DataFrame:
        """Shuffle texts to their tiles, run ``_verify_candidates`` and materialise the result."""
        blocks = array_distinct(flatten(collect_set("blocks"))).alias("blocks")
        tiles = (
            self._with_texts(assignments.groupBy("node", "root", "block").agg(blocks))
            .withColumn("other", explode("blocks"))
            .select("node", "root", "block", "other", "copies", "paths", "text")
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .groupBy("low", "high")
        )
        forest, depth = self._forest, self._depth
        return materialise(
            tiles.applyInArrow(
                lambda tile: _verify_candidates(tile, forest, depth), _LINKS_SCHEMA
            )
        )

    def with_classes(self, verified_links: DataFrame) -> DataFrame:
        """Return the documents with ``class_id``, ``n_links`` and ``leads`` appended.

        ``leads`` flags the cluster's representative text. All three are null for a document
        without links.
        """
        link_counts = verified_links.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        members = materialise(
            self._texts.select("node", "text_key", "doc_id", "copies")
            .join(link_counts, "node", "left")
            .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
            .filter("n_links > 0")
            .join(
                connected_components(verified_links.select("node", "root")),
                "node",
                "left",
            )
            .withColumn("root", coalesce("root", "node"))
        )
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
        representatives = members.groupBy("root").agg(
            F.min("doc_id").alias("class_id"), min_by("node", sort_key).alias("leader")
        )
        clusters = join_lookup_table(members, representatives, "root").select(
            "text_key",
            "class_id",
            "n_links",
            (col("node") == col("leader")).alias("leads"),
        )
        return join_lookup_table(self._docs, clusters, "text_key")


def link_similar_documents(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Append ``class_id`` and ``n_links``, the number of other rows meeting the threshold.

    Similarity is the exact Jaccard index of the word shingle sets, compared by 64-bit hashes. Text
    is split on ASCII whitespace and ASCII-lowercased. A cluster is a connected component of links,
    and its ``class_id`` is its minimum ``doc_id``. An unlinked document is a singleton cluster.

    A text shorter than the shingle size forms one shingle, so null, empty and blank texts are
    duplicates of each other. Every row is a separate document, regardless of its id. A cluster
    with only null ids has a null ``class_id``.
    """
    docs, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    index = _SimilarityIndex(docs, forest)
    cliques = index.cliques()
    cross_links = index.verify(
        _cross_component_assignments(index.leaves, cliques.select("node", "root"))
    )
    result = index.with_classes(cliques.unionByName(cross_links)).withColumns(
        {
            "class_id": coalesce("class_id", col("doc_id").cast("long")),
            "n_links": coalesce("n_links", lit(0)),
        }
    )
    return restore(result, "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``link_similar_documents`` cluster.

    Adjacent blocks are verified first, which connects most of a large group with linear work. A
    second pass verifies only the candidates that are still in different components.
    """
    docs, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    index = _SimilarityIndex(docs, forest)
    adjacent_links = index.verify(_adjacent_block_assignments(index.leaves))
    roots = connected_components(adjacent_links.select("node", "root"))
    cross_links = index.verify(_cross_component_assignments(index.leaves, roots))
    clustered = index.with_classes(adjacent_links.unionByName(cross_links))
    singletons = clustered.filter(col("leads").isNull())
    representatives = clustered.filter(
        col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    )
    return restore(singletons.unionByName(representatives.dropDuplicates(["text_key"])))
