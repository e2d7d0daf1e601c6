"""Near-duplicate documents: MinHash signatures met in a multi-index Hamming join."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.groups import links_within_groups
from accesslens.llm.hashing import Words, mix, ngram_hashes, text_slices
from accesslens.llm.sketches import hashed_ids, id_plane, in_plane
from accesslens.llm.tables import read_corpus_table
from accesslens.operators.components import connected_groups
from accesslens.plans.workspace import stored

#: Shingles that one comparison task holds per block.
BLOCK_SHINGLES = 1 << 18
#: MinHash values of a whole signature: enough to tell texts at the least similarity
#: from the many that merely share a template.
SIGNATURE_VALUES = 128


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin.

    A text of fewer words has its whole word sequence as one shingle.
    """
    found = Words(texts, lower=True)
    counts = found.counts
    grams = ngram_hashes(found.hashes, words)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), counts)
    inside = row[:len(grams)] == row[words - 1:] if len(grams) else np.zeros(0, bool)
    grams, rows = grams[inside], row[:len(inside)][inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    extra = [ngram_hashes(found.hashes[found.bounds[i]:found.bounds[i + 1]], counts[i], seed=int(counts[i]))[0] for i in short]
    grams, rows = np.concatenate([grams, np.array(extra, np.uint64)]), np.concatenate([rows, short])
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[fresh], rows[fresh]
    return grams, np.searchsorted(rows, np.arange(len(texts) + 1))


def minhash(grams: np.ndarray, starts: np.ndarray, values: int) -> np.ndarray:
    """``values`` 16-bit minima per set; rows of empty sets are meaningless."""
    out = np.zeros((len(starts) - 1, values), np.uint16)
    full = np.flatnonzero(np.diff(starts))
    if not len(full):
        return out
    low = (grams >> np.uint64(32)).astype(np.uint32)
    high = grams.astype(np.uint32)
    rng = np.random.default_rng(5)
    for k, (a, b) in enumerate(rng.integers(0, 1 << 31, (values, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)):
        x = (low ^ a) * b
        x ^= (x >> np.uint32(15)) ^ high
        x *= a
        least = np.minimum.reduceat(x, starts[full])
        out[full, k] = (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
    return out


def chunk_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """Keys under which signatures meet that differ in at most one value of some chunk.

    A signature of ``chunks * c`` values within Hamming distance ``2 * chunks - 1``
    of another has, by the pigeonhole principle, a chunk with at most one
    difference.  Leaving out each of the chunk's ``c`` values in turn enumerates
    that error.
    """
    width = signatures.shape[1] // chunks
    keys = []
    for chunk in range(chunks):
        part = signatures[:, chunk * width:(chunk + 1) * width].astype(np.uint64)
        for skip in range(width):
            rest = ngram_hashes_2d(np.delete(part, skip, 1), seed=chunk * width + skip)
            keys.append(rest)
    return np.stack(keys, 1)


def ngram_hashes_2d(values: np.ndarray, seed: int) -> np.ndarray:
    total = np.full(len(values), seed + 1, np.uint64)
    for k in range(values.shape[1]):
        total = mix(total ^ values[:, k], k)
    return total


def chunks_needed(min_similarity: int, chunk_values: int) -> int:
    """Fewest chunks with which 99.98 % of the pairs at ``min_similarity`` percent meet."""
    same = min(max(min_similarity, 1), 99) / 100
    apart = 1 - same ** chunk_values - chunk_values * (1 - same) * same ** (chunk_values - 1)  # two differences or more
    return int(np.ceil(np.log(2e-4) / np.log(apart)))


def distance_allowed(min_similarity: int, values: int) -> int:
    """Least number of differing values that 99.99 % of the pairs at ``min_similarity`` percent do not exceed."""
    apart = 1 - min(max(min_similarity, 1), 99) / 100
    chance = [comb(values, k) * apart ** k * (1 - apart) ** (values - k) for k in range(values + 1)]
    return int(np.searchsorted(np.cumsum(chance), 0.9999))


def unlike_values(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """In how many places signatures differ, for all pairs that broadcasting makes of two sets."""
    return sum((first[..., k] != second[..., k]).astype(np.int16) for k in range(first.shape[-1]))


def signature_groups(classes: DataFrame, max_distance: int, values: int) -> DataFrame:
    """``(node, component)`` of ``classes(node, keys, signature)`` whose signatures differ in at
    most ``max_distance`` places, joined through others where needed.

    All that share a key are candidates.  Each is first compared with the smallest
    node under the key; only under keys where that leaves some apart are all compared
    with each other.  So texts that merely share a key do not grow into one group.
    """
    def signatures(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, values)

    def near(batches):
        for batch in batches:
            close = unlike_values(signatures(batch.column("signature")), signatures(batch.column("other"))) <= max_distance
            yield batch.select(["node", "head"]).filter(pa.array(close))

    keys = classes.select("node", F.explode("keys").alias("key"))
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(heads, "key").where("node <> head"), "shared-keys")
    pairs = met.select("node", "head").distinct()
    marks = classes.select("node", "signature")
    linked = stored(pairs.join(marks, "node").join(marks.toDF("head", "other"), "head").select("node", "head", "signature", "other")
                    .mapInArrow(near, "node long, head long"), "near-signatures")
    open_keys = met.where("n > 2").join(linked, ["node", "head"], "left_anti").select("key").distinct()
    members = keys.join(open_keys, "key").selectExpr("key grp", "node", "1L weight", "1L size")

    def all_near(column: pa.Array) -> np.ndarray:
        marks = signatures(column)
        return unlike_values(marks[:, None], marks[None, :]) <= max_distance

    more = links_within_groups(members, marks.toDF("node", "payload"), all_near, 1 << 20)
    return connected_groups(linked.selectExpr("node a", "head b").union(more.selectExpr("node a", "other b")))


def near_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: int = 80,
                   words: int = 5, chunks: int | None = None, chunk_values: int = 6) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents whose sets of ``words``-word shingles (ASCII case ignored) have a
    Jaccard similarity of at least ``min_similarity`` percent are linked.
    ``chunks * chunk_values`` MinHash values select candidates: all pairs that differ
    in fewer than ``2 * chunks`` of them meet.  Unless ``chunks`` is given, there are as
    many as let 99.98 % of the pairs at ``min_similarity`` meet (8 at 80 percent, 6 at
    85).  Pairs whose whole signatures differ more than those of linked texts do
    (:func:`distance_allowed`) are left out again.  Links are then confirmed on the full sets.

    Equal sets are compared once.  Null and empty texts and texts without words
    have no shingles and are linked with nothing; ids must be unique integers.
    """
    chunks = chunks or chunks_needed(min_similarity, chunk_values)
    values = max(SIGNATURE_VALUES, chunks * chunk_values)
    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))

    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, starts = shingle_sets(part.column("text"), words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                signatures = minhash(grams, starts, values)
                keys, signatures = chunk_keys(signatures[:, :chunks * chunk_values], chunks), signatures.tobytes()
                sums = np.zeros((2, len(part)), np.uint64)
                if len(full):
                    sums[0, full] = np.add.reduceat(mix(grams, 1), starts[full])
                    sums[1, full] = np.add.reduceat(mix(grams, 2), starts[full])
                marks = np.ascontiguousarray(sums.T).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "node": part.column("node"), "n_shingles": sizes.astype(np.int64),
                    "mark": pa.array([marks[i * 16:i * 16 + 16] if n else None for i, n in enumerate(sizes)], pa.binary()),
                    "keys": pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), keys.shape[1]).cast(pa.list_(pa.int64())),
                    "signature": pa.array([signatures[2 * values * i:2 * values * (i + 1)] for i in range(len(part))], pa.binary())})

    signed = stored(rows.mapInArrow(sign, "node long, n_shingles long, mark binary, keys array<long>, signature binary"), "signatures")
    classes = stored(signed.where("mark is not null").groupBy("mark")
                     .agg(F.min_by(F.struct("node", "n_shingles", "keys", "signature"), "node").alias("r"))
                     .select("mark", "r.*"), "distinct-sets")
    groups = signature_groups(classes, distance_allowed(min_similarity, values), values)

    in_groups = id_plane(groups.select("node"))

    def to_sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(in_plane(in_groups.value, hashed_ids(batch.column("node")))))
            for part in text_slices(batch, "text"):
                grams, starts = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_pydict({
                    "node": part.column("node"),
                    "payload": pa.array([grams[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())})

    def linked(payload: pa.Array) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in payload.to_pylist()]
        sizes = np.array([len(x) for x in sets])
        common = overlaps(sets)
        return 100 * common >= min_similarity * (sizes[:, None] + sizes[None, :] - common)

    members = classes.join(groups, "node").selectExpr("component grp", "node", "1L weight", "n_shingles size")
    sets = rows.mapInArrow(to_sets, "node long, payload binary")
    found = links_within_groups(members, sets, linked, BLOCK_SHINGLES)
    exact = connected_groups(found.selectExpr("node a", "other b"))
    per_class = (classes.select("mark", "node").join(exact, "node", "left")
                 .selectExpr("mark", "coalesce(component, node) component_id"))
    return (signed.select("node", "n_shingles", "mark").join(per_class, "mark", "left")
            .selectExpr(f"node `{id_col}`", "n_shingles", "coalesce(component_id, node) component_id")
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs, by products of incidence matrices."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    step = 4096
    for at in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [at, at + step])
        part = np.zeros((len(sets), step), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        total += (part @ part.T).astype(np.int64)
    total[np.arange(len(sets)), np.arange(len(sets))] = [len(x) for x in sets]
    return total


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-equal documents over the whole ``documents`` table, at 85 percent."""
    return near_documents(read_corpus_table(spark, base_dir, "documents"), min_similarity=85)
