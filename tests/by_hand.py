"""Naive single-machine reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from claimcast.schema import CATEGORICALS, HIGH_CARDINALITY_COLUMNS, MEASURES

FEATURES = [
    name for name in (*CATEGORICALS, *MEASURES) if name not in HIGH_CARDINALITY_COLUMNS
]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_complete(row: dict) -> bool:
    floats = [value for value in row.values() if isinstance(value, float)]
    return None not in row.values() and all(map(math.isfinite, floats))


def complete_rows(data_dir: str, table_name: str) -> list[dict]:
    return list(filter(is_complete, read_rows(data_dir, table_name)))


def losses(rows: list[dict]) -> np.ndarray:
    return np.array([row["loss"] for row in rows])


def encode(rows: list[dict], train_rows: list[dict]) -> np.ndarray:
    columns = []
    for name in FEATURES:
        values = [row[name] for row in rows]
        if name in CATEGORICALS:
            counts = Counter(row[name] for row in train_rows)
            ranked_levels = sorted(
                counts, key=lambda level: (-counts[level], level.encode())
            )
            level_to_index = {level: index for index, level in enumerate(ranked_levels)}
            values = [
                level_to_index.get(value, len(level_to_index)) for value in values
            ]
        columns.append(values)
    return np.array(columns, float).T


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, reg_param=0.001, l1_ratio=0.001
) -> np.ndarray:
    """Return the intercept and coefficients fitted by ADMM (ridge and soft-thresholding steps)."""
    varying = x.min(axis=0) < x.max(axis=0)
    z = (x[:, varying] - x[:, varying].mean(axis=0)) / x[:, varying].std(axis=0)
    l1 = reg_param * l1_ratio
    l2 = reg_param * (1 - l1_ratio) / y.std()
    rho = 0.1
    inverse = np.linalg.pinv(z.T @ z / len(y) + (l2 + rho) * np.eye(z.shape[1]))
    target_cov = z.T @ y / len(y)
    weights = dual = np.zeros(z.shape[1])
    for _ in range(4000):
        prox_input = inverse @ (target_cov + rho * (weights - dual)) + dual
        weights = np.sign(prox_input) * np.maximum(np.abs(prox_input) - l1 / rho, 0)
        dual = prox_input - weights
    coefficients = np.zeros(x.shape[1])
    coefficients[varying] = weights / x[:, varying].std(axis=0)
    return np.append(y.mean() - x.mean(axis=0) @ coefficients, coefficients)


def predict_linear(params: np.ndarray, x: np.ndarray) -> np.ndarray:
    return params[0] + x @ params[1:]


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=1e-10)[0]


class NodeTable:
    """Score rows one at a time by traversing the trees stored in a node table."""

    def __init__(self, nodes: list[dict]):
        self.nodes = {(node["tree_no"], node["node_no"]): node for node in nodes}
        self.tree_numbers = sorted({node["tree_no"] for node in nodes})

    @classmethod
    def saved(cls, data_dir: str, model_name: str) -> NodeTable:
        nodes = read_rows(data_dir, "saved_tree_nodes")
        return cls([node for node in nodes if node["model_name"] == model_name])

    def path(self, row: dict, tree_no: int) -> list[dict]:
        visited = [self.nodes[tree_no, 1]]
        while (node := visited[-1])["kind"] != "leaf":
            value = row[node["feature"]]
            is_categorical = node["kind"] == "cat"
            go_left = (
                value in node["left_levels"]
                if is_categorical
                else value <= node["threshold"]
            )
            visited.append(self.nodes[tree_no, 2 * node["node_no"] + (not go_left)])
        return visited

    def predict(self, row: dict) -> float:
        leaves = (self.path(row, tree_no)[-1] for tree_no in self.tree_numbers)
        return sum(leaf["tree_weight"] * leaf["node_value"] for leaf in leaves)


def find_best_split(
    rows: list[dict], targets: np.ndarray, columns: list[str], min_leaf_size: int = 1
):
    """Find the best split by exhaustive search and return ``(gain, column, left_values)``."""
    best = (0.0, None, [])
    for name in columns:
        groups: dict = {}
        for row, target in zip(rows, targets):
            groups.setdefault(row[name], []).append(target)
        sorted_values = sorted(groups)
        if name in CATEGORICALS:
            sorted_values.sort(
                key=lambda level: math.fsum(groups[level]) / len(groups[level])
            )
        n_left = 0
        left_sum = 0.0
        total = math.fsum(targets)
        for i, value in enumerate(sorted_values):
            n_left = n_left + len(groups[value])
            left_sum = left_sum + math.fsum(groups[value])
            n_right = len(rows) - n_left
            if min(n_left, n_right) >= min_leaf_size:
                mean_diff = left_sum / n_left - (total - left_sum) / n_right
                gain = n_left * n_right / len(rows) * mean_diff**2
                if gain > best[0] * (1 + 1e-10) + 1e-12:
                    best = (gain, name, sorted_values[: i + 1])
    return best
