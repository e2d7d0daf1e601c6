"""Links among few nodes, and exact comparison of all members within candidate groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group that meet in one task at most: two blocks of this many.
BLOCK_MEMBERS = 512


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same nodes as ``a[i] - b[i]`` do: each node to the smallest it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        joined = root.copy()
        np.minimum.at(joined, root[a], low)
        np.minimum.at(joined, root[b], low)
        root = joined[root]
        while (root != root[root]).any():
            root = root[root]
    others = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[others], nodes[root[others]]


def local_components(linked: np.ndarray) -> np.ndarray:
    """Smallest member index reachable from each member of a square boolean link matrix."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] >= 0:
            continue
        reached = front = np.zeros(len(linked), bool)
        front[i] = True
        while front.any():
            front = linked[front].any(0) & ~reached
            reached = reached | front
        label[reached] = i
        label[i] = i
    return label


def links_within_groups(members: DataFrame, payloads: DataFrame, linked: Callable[[pa.Array], np.ndarray],
                        block_size: int) -> DataFrame:
    """Compare all members of each group; ``(node, n_links, other)`` partial rows.

    ``members(grp, node, weight, size)`` and ``payloads(node, payload)``: ``linked``
    maps a column of payloads to their square link matrix.  A group is cut into blocks by a hash
    of the node so that a block's ``size`` sums to about ``block_size``; each
    task compares two blocks, so neither memory nor one task's work grows with
    the group.  ``n_links`` adds up the weights of the members linked in that
    task, ``other`` is the smallest node reached there; pairs are not emitted.
    """
    groups = members.groupBy("grp").agg(
        F.greatest(F.ceil(F.sum("size") / block_size), F.ceil(F.count("*") / BLOCK_MEMBERS), F.lit(1)).cast("int").alias("blocks"))
    placed = (members.join(groups, "grp")
              .withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .selectExpr("grp", "least(own, other) i", "greatest(own, other) j", "own", "node", "weight")
              .join(payloads, "node"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        own, node = table["own"].to_numpy(), table["node"].to_numpy()
        weight = table["weight"].to_numpy()
        found = linked(table["payload"].combine_chunks())
        np.fill_diagonal(found, False)
        if table["i"][0].as_py() != table["j"][0].as_py():
            found &= own[:, None] != own[None, :]
        return pa.table({"node": node, "n_links": (found @ weight.astype(np.float64)).astype(np.int64),
                         "other": node[local_components(found)]})

    return placed.groupBy("grp", "i", "j").applyInArrow(compare, "node long, n_links long, other long")
