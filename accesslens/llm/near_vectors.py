"""Near-duplicate embeddings by sorted projection passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.groups import links_within_groups, spanning_links
from accesslens.llm.tables import read_corpus_table
from accesslens.operators.components import connected_groups
from accesslens.plans.workspace import stored

#: Vector components that one comparison task holds per block.
BLOCK_COMPONENTS = 1 << 18
#: Vectors that are compared with their neighbours in one matrix product.
ROWS_AT_ONCE = 256


def rotation(dim: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dim]).standard_normal((dim, dim)).astype(np.float32)


def to_matrices(vectors: pa.Array):
    """(row numbers, double matrix) for each vector length of a list column."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for dim in np.unique(sizes):
        rows = np.flatnonzero(sizes == dim)
        yield rows, flat[starts[rows][:, None] + np.arange(dim)]


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def mean_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Mean of the unit vectors of each length in column ``v``."""
    def sums(batches):
        total = {}
        for batch in batches:
            for at, x in to_matrices(batch.column("v")):
                n, sum_ = total.get(x.shape[1], (0, 0))
                total[x.shape[1]] = n + len(at), sum_ + unit_rows(x).sum(0)
        for n, sum_ in total.values():
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "total": pa.array([sum_.tobytes()], pa.binary())})

    found = {}
    for n, total in vectors.select("v").mapInArrow(sums, "n long, total binary").collect():
        total = np.frombuffer(total)
        before = found.get(len(total), (0, 0))
        found[len(total)] = before[0] + n, before[1] + total
    return {dim: (total / n).astype(np.float32) for dim, (n, total) in found.items()}


def close_neighbours(small: np.ndarray, window: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of rows of 8-bit vectors that may reach ``min_cosine`` with one of at least the next ``window``.

    Rounding moves a cosine by about 0.4 / norm; six times that is allowed for.  Of
    rows that are close to the same earlier row only the links to that one are returned.
    """
    x = small.astype(np.float32)
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    x, slack, one = x / norm, 1.25 / norm, np.ones_like(norm)
    left, right = np.hstack([x, slack, one]), np.hstack([x, one, slack])  # their product is the cosine and both slacks
    a, b = [], []
    for i in range(0, len(x), ROWS_AT_ONCE):
        row, other = np.nonzero(left[i:i + ROWS_AT_ONCE] @ right[i:i + ROWS_AT_ONCE + window].T >= min_cosine)
        first = np.zeros(ROWS_AT_ONCE + window, np.int64)
        first[other[::-1]] = row[::-1]
        new = (other > row) & ((first[other] == row) | (first[other] != first[row]))
        a.append(i + row[new])
        b.append(i + other[new])
    return np.concatenate(a), np.concatenate(b)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = 0.95, passes: int = 24, hashes: int = 8, window: int = 1024,
                 seed: int = 11) -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``.

    Each pass orders all vectors by ``hashes`` concatenated random hashes (the
    signed axis nearest to the randomly rotated vector) and compares each one
    with its next ``window`` neighbours in that order; pairs that pass an 8-bit
    comparison join the vectors into groups across passes.  Every other pass hashes
    the difference from the mean vector, which tells vectors with a common direction
    apart; the plain passes find pairs close to the mean.  All members of a
    group are then compared with each other in double precision, so a group
    larger than the window loses no link, and no link lies below ``min_cosine``.

    Identical vectors are compared once and counted as often as they occur.
    Null, empty and zero vectors and those with null, NaN or infinite components
    link with nothing; vectors of different lengths are never linked.
    """
    usable = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                    " and exists(v, x -> x <> 0)")
    rows = vectors.select(F.col(id_col).cast("long").alias("node"), F.col(vector_col).cast("array<double>").alias("v"))
    digest = F.when(usable, F.sha2(F.concat_ws(",", F.col("v").cast("array<string>")), 256))
    marks = stored(rows.select("node", digest.alias("mark")), "vector-marks")
    classes = stored(marks.where("mark is not null").groupBy("mark").agg(F.min("node").alias("rep"), F.count("*").alias("weight")), "vector-classes")
    distinct = stored(rows.join(classes.selectExpr("rep node", "weight"), "node"), "vectors")
    means = mean_directions(distinct)

    def order(batches):
        for batch in batches:
            node = batch.column("node").to_numpy()
            for at, x in to_matrices(batch.column("v")):
                x = unit_rows(x).astype(np.float32)
                scale = 127 / np.abs(x).max(1, keepdims=True)
                small = np.rint(x * scale).astype(np.int8)
                centred = x - means[x.shape[1]]
                for p in range(passes):
                    key = np.zeros((len(x), hashes), np.uint32)
                    for h in range(hashes):
                        y = (centred if p % 2 else x) @ rotation(x.shape[1], seed + p * hashes + h)
                        axis = np.abs(y).argmax(1)
                        key[:, h] = axis * 2 + (y[np.arange(len(y)), axis] > 0)
                    key = key.astype(">u2").tobytes()  # more than 32,768 axes share values, which only changes the order
                    yield pa.RecordBatch.from_pydict({
                        "pass": pa.array(np.full(len(x), p, np.int32)), "dim": pa.array(np.full(len(x), x.shape[1], np.int32)),
                        "key": pa.array([key[i:i + 2 * hashes] for i in range(0, len(key), 2 * hashes)], pa.binary()),
                        "node": node[at], "q": pa.array([r.tobytes() for r in small], pa.binary())})

    def neighbours(batches):
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            last = table.slice(max(0, len(table) - window))
            group = table["pass"].to_numpy().astype(np.int64) * (1 << 32) + table["dim"].to_numpy()
            node = table["node"].to_numpy()
            for g in np.unique(group):
                at = np.flatnonzero(group == g)
                small = np.frombuffer(b"".join(table["q"].take(at).to_pylist()), np.int8).reshape(len(at), -1)
                a, b = close_neighbours(small, window, min_cosine)
                if len(a):
                    a, b = spanning_links(node[at[a]], node[at[b]])
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    ordered = distinct.select("node", "v").mapInArrow(order, "pass int, dim int, key binary, node long, q binary")
    ordered = ordered.repartitionByRange("pass", "dim", "key", "node").sortWithinPartitions("pass", "dim", "key", "node")
    groups = connected_groups(ordered.mapInArrow(neighbours, "a long, b long"))

    def linked(payload: pa.Array) -> np.ndarray:
        out = np.zeros((len(payload), len(payload)), bool)
        for at, x in to_matrices(payload):
            x = unit_rows(x)
            out[np.ix_(at, at)] = x @ x.T >= min_cosine
        return out

    members = distinct.join(groups, "node").selectExpr("component grp", "node", "weight", "size(v) size")
    found = stored(links_within_groups(members, distinct.selectExpr("node", "v payload"), linked, BLOCK_COMPONENTS), "vector-links")
    exact = connected_groups(found.selectExpr("node a", "other b"))
    per_class = (classes.join(found.groupBy(F.col("node").alias("rep")).agg(F.sum("n_links").alias("n")), "rep", "left")
                 .join(exact.withColumnRenamed("node", "rep"), "rep", "left")
                 .selectExpr("mark", "coalesce(n, 0) + weight - 1 n_links", "coalesce(component, rep) component_id"))
    return (marks.join(per_class, "mark", "left")
            .selectExpr(f"node `{id_col}`", "coalesce(n_links, 0) n_links", "coalesce(component_id, node) component_id")
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings over the whole ``embeddings`` table."""
    return near_vectors(read_corpus_table(spark, base_dir, "embeddings"))
