"""Isolation Forest arithmetic that runs inside Spark tasks (NumPy).

The algorithm is the one of Liu, Ting and Zhou, "Isolation Forest" (ICDM
2008).  These helpers grow one tree from one tree's sample and walk many
rows through a whole forest; Spark distributes both (one group per tree for
growth, Arrow batches for scoring).
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Tasks receive these helpers by value, so Python workers need not be able to
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Euler-Mascheroni constant used by the average path length c(m).
EULER_GAMMA = 0.5772156649


def average_path_length(m: int | float) -> float:
    """c(m): average path length of an unsuccessful search in a binary tree of m rows."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def depth_limit(psi: int) -> int:
    """Height limit ceil(log2(max(psi, 2))) of a tree grown on psi rows."""
    return int(math.ceil(math.log2(max(psi, 2))))


def draw_positions(n: int, trees: int, psi: int, seed: list[int]) -> np.ndarray:
    """``psi`` different positions below ``n`` for each tree in turn."""
    return np.concatenate([np.random.default_rng([*seed, t]).choice(n, psi, replace=False)
                           for t in range(trees)])


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x`` (rows x features).

    Nodes are numbered from 1 with children 2k (value <= split) and 2k + 1.
    A node is a leaf at ``max_depth``, with one row, or when its rows are all
    equal.  Otherwise it splits on a feature that varies in it, chosen
    uniformly, at a point drawn uniformly in [minimum, maximum).
    Returns ``(node_id, depth, size, feature_index, split, path_len)`` tuples
    with ``feature_index`` -1 and ``split`` NaN on leaves, ``path_len`` NaN on
    inner nodes.
    """
    nodes = []
    stack = [(1, 0, np.arange(x.shape[0]))]
    while stack:
        node_id, depth, idx = stack.pop()
        size = idx.size
        if size > 1 and depth < max_depth:
            sub = x[idx]
            lo = sub.min(axis=0)
            hi = sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
        else:
            varying = np.empty(0, dtype=np.int64)
        if varying.size == 0:
            nodes.append((node_id, depth, size, -1, math.nan,
                          depth + average_path_length(size)))
            continue
        f = int(varying[rng.integers(varying.size)])
        split = float(rng.uniform(lo[f], hi[f]))
        if not split < hi[f]:
            split = float(lo[f])
        left = x[idx, f] <= split
        nodes.append((node_id, depth, size, f, split, math.nan))
        stack.append((2 * node_id + 1, depth + 1, idx[~left]))
        stack.append((2 * node_id, depth + 1, idx[left]))
    return nodes


class ForestArrays:
    """Dense per-tree node arrays indexed by node id, for vectorized traversal."""

    def __init__(self, tree_ids, node_ids, feature_idx, splits, path_lens, trees: int, max_depth: int):
        width = 2 ** (max_depth + 1)
        self.trees = trees
        self.max_depth = max_depth
        self.feature = np.full((trees, width), -1, dtype=np.int64)
        self.split = np.zeros((trees, width), dtype=np.float64)
        self.leaf = np.zeros((trees, width), dtype=np.float64)
        t = np.asarray(tree_ids, dtype=np.int64)
        k = np.asarray(node_ids, dtype=np.int64)
        f = np.asarray(feature_idx, dtype=np.int64)
        s = np.asarray(splits, dtype=np.float64)
        p = np.asarray(path_lens, dtype=np.float64)
        self.feature[t, k] = f
        self.split[t, k] = np.where(f >= 0, s, 0.0)
        self.leaf[t, k] = np.where(f < 0, p, 0.0)

    def state(self) -> dict:
        """Plain arrays (picklable without this package) for broadcasting."""
        return {"feature": self.feature, "split": self.split, "leaf": self.leaf,
                "trees": self.trees, "max_depth": self.max_depth}

    def mean_path_length(self, x: np.ndarray) -> np.ndarray:
        return mean_path_length(self.state(), x)


def mean_path_length(forest: dict, x: np.ndarray) -> np.ndarray:
    """Mean over trees of the leaf path length each row of ``x`` reaches.

    ``forest`` is :meth:`ForestArrays.state`; rows go to child 2k when their
    value is <= the split, else to 2k + 1.  Equal rows walk together.
    """
    x, place = np.unique(x, axis=0, return_inverse=True)
    n = x.shape[0]
    total = np.zeros(n, dtype=np.float64)
    rows = np.arange(n)
    feature, split, leaf = forest["feature"], forest["split"], forest["leaf"]
    for t in range(forest["trees"]):
        feat_t, split_t = feature[t], split[t]
        node = np.ones(n, dtype=np.int64)
        for _ in range(forest["max_depth"]):
            f = feat_t[node]
            inner = f >= 0
            if not inner.any():
                break
            value = x[rows, np.where(inner, f, 0)]
            right = inner & (value > split_t[node])
            node = np.where(inner, 2 * node + right, node)
        total += leaf[t][node]
    return (total / forest["trees"])[place.reshape(-1)]


def node_expectations(arrays: ForestArrays, nodes) -> np.ndarray:
    """Per tree and node id the mean leaf path length of the node's training rows."""
    size = np.zeros(arrays.leaf.shape)
    size[nodes["tree_id"], nodes["node_id"]] = nodes["size"]
    expected = arrays.leaf.copy()
    for depth in range(arrays.max_depth - 1, -1, -1):
        k = np.arange(2 ** depth, 2 ** (depth + 1))
        below = size[:, 2 * k] * expected[:, 2 * k] + size[:, 2 * k + 1] * expected[:, 2 * k + 1]
        inner = arrays.feature[:, k] >= 0
        expected[:, k] = np.where(inner, below / np.maximum(size[:, k], 1), expected[:, k])
    return expected


def path_credits(forest: dict, x: np.ndarray, n_features: int) -> np.ndarray:
    """By how much each feature's splits lower the expected path length on the way of each row, as a mean over trees."""
    total = np.zeros((x.shape[0], n_features))
    rows = np.arange(x.shape[0])
    for feature, split, expected in zip(forest["feature"], forest["split"], forest["expected"]):
        node = np.ones(x.shape[0], dtype=np.int64)
        for _ in range(forest["max_depth"]):
            f = feature[node]
            inner = f >= 0
            child = np.where(inner, 2 * node + (x[rows, np.where(inner, f, 0)] > split[node]), node)
            total[rows[inner], f[inner]] += (expected[node] - expected[child])[inner]
            node = child
    return total / forest["trees"]
