"""Score claims with a random forest or gradient-boosted model stored as a node table.

Spark encodes the categorical levels used in splits as indices, and each task traverses each tree
with a whole Arrow batch, one depth at a time. Nested ``CASE`` expressions are slower even for a
few thousand nodes, and a newly trained forest can have millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from claimcast import schema
from claimcast.errors import ModelError
from claimcast.functions.arrays import to_list_array, to_matrix
from claimcast.functions.sqltext import sql_array, quoted
from claimcast.operators.levels import LevelLookup

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "kind",
    "feature",
    "threshold",
    "left_levels",
    "node_value",
    "tree_weight",
)

# Trees are collected and traversed in groups of about this many nodes (roughly 100 MB).
NODES_PER_GROUP = 2**21


@dataclass(frozen=True, eq=False)
class Trees:
    """A group of trees stored as parallel node arrays. A right child directly follows its sibling.

    ``slot`` is the index of the split feature in ``columns``, or -1 for a leaf, and ``value`` is
    scaled by the tree weight. For a categorical split, ``route`` is the offset of its slice of
    ``level_turns_right``: one entry per level in ``levels``, plus a final one for unknown levels.
    """

    columns: list[str]
    levels: dict[str, list[str]]
    tree_no: np.ndarray
    node_no: np.ndarray
    roots: np.ndarray
    left: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    route: np.ndarray
    level_turns_right: np.ndarray
    value: np.ndarray

    def turns_right(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        offset = self.route.take(nodes)
        level = np.where(offset > 0, values, 0).astype(np.intp)
        return self.level_turns_right.take(offset + level) | (
            values > self.threshold.take(nodes)
        )

    def next_nodes(
        self, features: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return self.left[nodes] + self.turns_right(
            nodes, features[rows, self.slot[nodes]]
        )

    def moves(
        self, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the active path IDs (``row * n_trees + tree``), parents and children per depth."""
        nodes = np.tile(self.roots, len(features))
        path_ids = np.arange(len(nodes))
        while (is_split := self.slot[nodes] >= 0).any():
            path_ids = path_ids[is_split]
            parents = nodes[is_split]
            nodes = self.next_nodes(features, path_ids // len(self.roots), parents)
            yield path_ids, parents, nodes

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        n_rows = len(features)
        column_major = features.T.ravel()
        leaf_indices = np.empty((n_rows, len(self.roots)), np.intp)
        # Process one tree at a time to keep its nodes and the traversal state in the CPU cache.
        for tree, root in enumerate(self.roots):
            rows, nodes = np.arange(n_rows), np.full(n_rows, root)
            while len(rows):
                slot = self.slot.take(nodes)
                if (is_leaf := slot < 0).any():
                    leaf_indices[rows[is_leaf], tree] = nodes[is_leaf]
                    rows, nodes, slot = (
                        array[~is_leaf] for array in (rows, nodes, slot)
                    )
                values = column_major.take(slot * n_rows + rows)
                nodes = self.left.take(nodes) + self.turns_right(nodes, values)
        return leaf_indices

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.value[self.leaves(features)].sum(axis=1)


def _find_left_children(
    tree_no: np.ndarray, node_no: np.ndarray, is_split: np.ndarray
) -> np.ndarray:
    """Return each split's left child index. In sorted input, sibling pairs are in parent order."""
    parents = np.flatnonzero(is_split)
    children = np.flatnonzero(node_no != 1)
    expected = (2 * node_no[parents, None] + [0, 1]).ravel()
    if not (
        np.array_equal(node_no[children], expected)
        and np.array_equal(tree_no[children], tree_no[parents].repeat(2))
    ):
        raise ModelError(
            "every split of a tree model needs exactly the children 2n and 2n + 1"
        )
    left = np.zeros(len(node_no), np.intp)
    left[parents] = children[::2]
    return left


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with its indices, both ascending, using a single sort."""
    order = values.astype(np.min_scalar_type(values.max(initial=0))).argsort(
        kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return zip(values[order[group_starts]].tolist(), np.split(order, group_starts[1:]))


def _collect_split_features(nodes: pa.Table) -> tuple[list[str], dict[str, list[str]]]:
    """Return the feature columns and categorical levels used in splits."""
    is_cat, is_cont = (pc.equal(nodes["kind"], kind) for kind in ("cat", "cont"))
    columns = sorted(
        nodes["feature"].filter(pc.or_(is_cat, is_cont)).unique().to_pylist()
    )
    cat_splits = nodes.select(["feature", "left_levels"]).filter(is_cat)
    levels = {}
    slot = pc.index_in(cat_splits["feature"], pa.array(columns, pa.string())).to_numpy()
    left_levels = cat_splits["left_levels"].combine_chunks()
    for feature_idx, indices in _group_indices_by_value(slot):
        levels[columns[feature_idx]] = (
            left_levels.take(indices).flatten().unique().to_pylist()
        )
    return columns, levels


def _build_tree_arrays(
    nodes: pa.Table, columns: list[str], levels: dict[str, list[str]]
) -> Trees:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    tree_no = nodes["tree_no"].to_numpy()
    node_no = nodes["node_no"].to_numpy()
    is_cat, is_cont = (
        pc.equal(nodes["kind"], kind).to_numpy() for kind in ("cat", "cont")
    )
    is_split = is_cat | is_cont
    slot = (
        pc.index_in(nodes["feature"], pa.array(columns, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )

    offsets = np.zeros(len(nodes), np.intp)
    right_masks = [np.zeros(1, bool)]
    cat_splits = np.flatnonzero(is_cat)
    for feature_idx, indices in _group_indices_by_value(slot[cat_splits]):
        splits = cat_splits[indices]
        left_levels = nodes["left_levels"].take(splits).combine_chunks()
        known_levels = pa.array(levels[columns[feature_idx]], pa.string())
        level_indices = pc.index_in(left_levels.flatten(), known_levels).to_numpy()
        right_mask = np.ones((len(splits), len(known_levels) + 1), bool)
        right_mask[left_levels.value_parent_indices().to_numpy(), level_indices] = False
        offsets[splits] = (
            sum(map(len, right_masks)) + np.arange(len(splits)) * right_mask.shape[1]
        )
        right_masks.append(right_mask.ravel())
    return Trees(
        columns=columns,
        levels=levels,
        tree_no=tree_no,
        node_no=node_no,
        roots=np.flatnonzero(node_no == 1),
        left=_find_left_children(tree_no, node_no, is_split),
        slot=np.where(is_split, slot, -1).astype(np.intp),
        threshold=np.where(is_cont, nodes["threshold"].to_numpy(), np.inf),
        route=offsets,
        level_turns_right=np.concatenate(right_masks),
        value=nodes["node_value"].to_numpy() * nodes["tree_weight"].to_numpy(),
    )


class TreeModel:
    """A tree ensemble stored as a table with ``NODE_COLUMNS``, one row per node.

    Starting at node 1, a claim moves from node ``n`` to ``2n`` if its value is at most
    ``threshold`` (``kind`` is ``cont``) or in ``left_levels`` (``cat``), otherwise to ``2n + 1``.
    The prediction sums ``tree_weight`` times the ``node_value`` of the leaf reached in each tree.
    """

    def __init__(self, table: DataFrame):
        schema.require_columns(table, NODE_COLUMNS, "the tree model")
        self.table = table

    def _parts(self) -> list[pa.Table]:
        node_counts = dict(sorted(self.table.groupBy("tree_no").count().collect()))
        if not node_counts:
            raise ModelError("the tree model has no nodes")
        ends = dict(zip(node_counts, accumulate(node_counts.values())))
        parts = []
        for _, tree_nos in groupby(
            node_counts, lambda tree_no: ends[tree_no] // NODES_PER_GROUP
        ):
            group = self.table.filter(col("tree_no").isin(*tree_nos))
            parts.append(group.select(*NODE_COLUMNS).toArrow())
        return parts

    def groups_for(
        self, columns: list[str], levels: dict[str, list[str]]
    ) -> list[Trees]:
        """Build ``groups`` for the given feature order and level encoding."""
        return [_build_tree_arrays(part, columns, levels) for part in self._parts()]

    @cached_property
    def groups(self) -> list[Trees]:
        """All trees ordered by ``tree_no``, in groups that share the same feature layout.

        The size is bounded by the tree count and depth, regardless of the number of claims.
        """
        parts = self._parts()
        columns, levels = _collect_split_features(pa.concat_tables(parts))
        return [_build_tree_arrays(part, columns, levels) for part in parts]

    def fetch(self) -> TreeModel:
        """Load the trees eagerly instead of on first use."""
        _ = self.groups
        return self

    @property
    def columns(self) -> list[str]:
        """The claim columns used in at least one split, sorted by name."""
        return self.groups[0].columns

    @property
    def tree_numbers(self) -> list[int]:
        return [
            tree_no
            for trees in self.groups
            for tree_no in trees.tree_no[trees.roots].tolist()
        ]

    def with_features(self, claims: DataFrame, output: str = "features") -> DataFrame:
        """Append the encoded split features as an array in the order of ``columns``."""
        levels = self.groups[0].levels
        schema.require_inputs(claims, self.columns, "the input of the model")
        lookup = LevelLookup.numbering(claims.sparkSession, levels)
        feature_exprs = (
            lookup.sql(name, len(levels[name])) if name in levels else quoted(name)
            for name in self.columns
        )
        return lookup.append(claims, {output: sql_array(feature_exprs, "DOUBLE")})

    def with_leaves(self, claims: DataFrame) -> DataFrame:
        """Append ``leaves``: the leaf ``node_no`` for each tree, in ``tree_numbers`` order."""
        groups = self.groups

        @arrow_udf("array<bigint>")
        def find_leaves(batch: pa.Array) -> pa.Array:
            features = to_matrix(batch)
            return to_list_array(
                np.hstack([trees.node_no[trees.leaves(features)] for trees in groups])
            )

        encoded = self.with_features(claims, "_tested")
        return encoded.withColumn("leaves", find_leaves("_tested")).drop("_tested")

    def score(self, claims: DataFrame, output: str = "prediction") -> DataFrame:
        """Append predictions in one scan with no shuffle. Unknown levels go to the right child."""
        groups = self.groups

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            features = to_matrix(batch)
            return pa.array(sum(trees.predict(features) for trees in groups))

        encoded = self.with_features(claims, "_tested")
        return encoded.withColumn(output, predict("_tested")).drop("_tested")
