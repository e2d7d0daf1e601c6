"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.hashing import Words, mix, ngram_hashes, text_slices
from accesslens.llm.sketches import in_plane, merged_plane
from accesslens.llm.tables import read_corpus_table

#: Windows held in a task before they are passed on.
PENDING_WINDOWS = 1 << 22
#: Bytes of text whose windows one bucket holds at most, so that no task grows with the corpus.
BUCKET_TEXT_BYTES = 32 << 20
#: Bits in which the place of a run of words stands below its hash.
INDEX_BITS = 24
_NO_ID = -1 << 63


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of each ``width`` consecutive values, by all but their last ``INDEX_BITS`` bits; the first of equals."""
    mask = np.uint64((1 << INDEX_BITS) - 1)
    step = (1 << INDEX_BITS) - width + 1
    out = np.empty(len(values) - width + 1, np.int64)
    for at in range(0, len(out), step):  # places count from the start of a block, so that they fit
        block = values[at:at + step + width - 1] & ~mask
        block |= np.arange(len(block), dtype=np.uint64)
        out[at:at + step] = (sliding_min(block, width) & mask).astype(np.int64) + at
    return out


class Windows:
    """All runs of ``length`` words inside the texts of a column, each with an anchor.

    The anchor of a window is its ``gram``-word run with the least hash.  Equal
    windows have equal anchors at equal places, and neighbouring windows mostly
    share one, so there are far fewer anchors to count than windows.
    """

    def __init__(self, texts: pa.Array, length: int, gram: int):
        self.words = Words(texts)
        n = len(self.words.hashes)
        row = np.repeat(np.arange(len(texts)), self.words.counts)
        self.starts = np.zeros(0, np.int64)
        self.rows, self.anchor_hashes, self.anchors = self.starts, np.zeros(0, np.uint64), self.starts
        if n < length:
            return
        self.starts = np.flatnonzero(row[:n - length + 1] == row[length - 1:])
        self.rows = row[self.starts]
        grams = ngram_hashes(self.words.hashes, gram)
        least = least_places(grams, length - gram + 1)[self.starts]
        self.anchor_hashes = grams[least]
        fresh = np.ones(len(least), bool)
        fresh[1:] = least[1:] != least[:-1]
        self.anchors = np.flatnonzero(fresh)

    def fingerprints(self, length: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits of two independent hashes of the chosen windows."""
        first = ngram_hashes(self.words.hashes, length, 1)[self.starts[at]]
        second = ngram_hashes(self.words.hashes, length, 2)[self.starts[at]]
        return first, (second >> np.uint64(32)).astype(np.uint32)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35,
                             gram: int = 8, sketch_bits: int = 28) -> DataFrame:
    """One row per document: ``id_col, n_words, n_removed, kept_sha256, kept_text``.

    A word goes if some run of ``length`` words that covers it also starts
    elsewhere in the corpus, in the same document or another.  Words are runs of
    characters other than space and ``\\x09``-``\\x0D``, compared as they are; kept
    words are joined by one space.

    The first pass counts anchors of all windows in one count-min sketch per
    partition; the merged sketch overestimates, so no repeated window is missed.
    The second pass groups the windows estimated repeated by 96-bit fingerprints.
    The sketch has a fixed size: a corpus that fills it sends more windows to the
    second pass, with the same result.  Null texts have no words.  Ids are unique
    integers; rows that share one lose the places of each of them, and rows without
    id lose nothing, though their passages count for others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def anchors(texts: pa.Array) -> np.ndarray:
        found = Windows(texts, length, gram)
        return found.anchor_hashes[found.anchors]

    plane = spark.sparkContext.broadcast(merged_plane(rows.select("text"), anchors, sketch_bits, 2))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_TEXT_BYTES)

    def candidates(batches):
        twice, pending, held = plane.value, [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = Windows(part.column("text"), length, gram)
                maybe = in_plane(twice, found.anchor_hashes[found.anchors])
                at = np.flatnonzero(np.repeat(maybe, np.diff(np.append(found.anchors, len(found.starts)))))
                if not len(at):
                    continue
                ids = part.column("id").fill_null(_NO_ID).to_numpy()[found.rows[at]]
                place = found.starts[at] - found.words.bounds[found.rows[at]]
                pending.append((*found.fingerprints(length, at), ids.astype(np.int64), place.astype(np.uint32)))
                held += len(at)
                if held >= PENDING_WINDOWS:
                    yield from passed_on(pending, buckets)
                    pending, held = [], 0
        if pending:
            yield from passed_on(pending, buckets)

    def group(table: pa.Table) -> pa.Table:
        first, second, ids, place, sure = (np.concatenate([np.frombuffer(x, t) for x in table[c].to_pylist()])
                                           for c, t in zip(("first", "second", "ids", "place", "sure"), ("u8", "u4", "i8", "u4", "?")))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        fresh = np.ones(len(first), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        run = np.cumsum(fresh) - 1
        many = (np.bincount(run) > 1) | (np.bincount(run, sure[order]) > 0)
        at = order[many[run]]
        at = at[~sure[at]]
        known = [np.concatenate([np.frombuffer(x, t) for x in table[c].to_pylist()]) for c, t in (("known_ids", "i8"), ("known_place", "u4"))]
        return by_home(np.concatenate([ids[at], known[0]]), np.concatenate([place[at], known[1]]), buckets)

    def gather(table: pa.Table) -> pa.Table:
        return by_document(*(np.concatenate([np.frombuffer(x, t) for x in table[c].to_pylist()]) for c, t in (("ids", "i8"), ("places", "u4"))))

    packed = "bucket int, first binary, second binary, ids binary, place binary, sure binary, known_ids binary, known_place binary"
    repeated = (rows.mapInArrow(candidates, packed).groupBy("bucket").applyInArrow(group, "home int, ids binary, places binary")
                .groupBy("home").applyInArrow(gather, "id long, places binary"))

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = pc.binary_join_element_wise(part.column("text").fill_null("").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
                words = Words(texts)
                marks = np.zeros(len(words.starts) + length + 1, np.int64)
                for at, size, places in zip(words.bounds, words.counts, part.column("places").to_pylist()):
                    if places:
                        starts = np.unique(np.frombuffer(places, np.uint32)).astype(np.int64)
                        starts = at + starts[starts + length <= size]  # another row with this id may be longer
                        marks[starts] += 1
                        marks[starts + length] -= 1
                kept = np.cumsum(marks)[:len(words.starts)] == 0
                chars = np.zeros(len(words.chars) + 1, np.int8)
                chars[words.starts[kept]] += 1
                chars[words.ends[kept] + 1] -= 1  # the separator after a word stays with it
                inside = np.cumsum(chars[:-1], dtype=np.int8) > 0
                out = words.chars.copy()
                out[words.ends] = 0x20
                left = out[inside].tobytes()
                ends = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
                text = [left[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]
                gone = np.concatenate([[0], np.cumsum(~kept)])[words.bounds]
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n_words": words.counts.astype(np.int64), "n_removed": np.diff(gone).astype(np.int64),
                    "kept_sha256": [hashlib.sha256(x).hexdigest() for x in text], "kept_text": pa.array(text, pa.binary()).cast(pa.string())})

    return (rows.join(repeated, "id", "left")
            .mapInArrow(cut, "id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
            .withColumnRenamed("id", id_col))


def passed_on(pending: list[tuple], buckets: int):
    """One row per bucket of fingerprints.  Of windows that repeat within the task
    one is sent, marked as repeated; the places of all of them are already known."""
    first, second, ids, place = (np.concatenate(x) for x in zip(*pending))
    order = np.lexsort((second, first))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
    heads = np.flatnonzero(fresh)
    times = np.diff(np.append(heads, len(order)))
    sure = np.zeros(len(order), bool)
    sure[order[heads]] = times > 1
    known = np.zeros(len(order), bool)
    known[order] = np.repeat(times > 1, times)
    sent = np.zeros(len(order), bool)
    sent[order[heads]] = True
    bucket = (first % np.uint64(buckets)).astype(np.int64)
    home = homes(ids, buckets)
    sent, known = np.flatnonzero(sent), np.flatnonzero(known)
    sent, known = sent[np.argsort(bucket[sent], kind="stable")], known[np.argsort(home[known], kind="stable")]
    a = np.searchsorted(bucket[sent], np.arange(buckets + 1))
    b = np.searchsorted(home[known], np.arange(buckets + 1))
    for k in range(buckets):
        s, w = sent[a[k]:a[k + 1]], known[b[k]:b[k + 1]]
        if len(s) or len(w):
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([k], pa.int32()),
                **{c: pa.array([x.tobytes()], pa.binary()) for c, x in (
                    ("first", first[s]), ("second", second[s]), ("ids", np.where(sure[s], 0, ids[s])), ("place", np.where(sure[s], 0, place[s]).astype(np.uint32)),
                    ("sure", sure[s]), ("known_ids", ids[w]), ("known_place", place[w]))}})


def homes(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in which the repeated places of each document come together."""
    return (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def by_home(ids: np.ndarray, place: np.ndarray, buckets: int) -> pa.Table:
    home = homes(ids, buckets)
    order = np.argsort(home, kind="stable")
    found, starts = np.unique(home[order], return_index=True)
    return pa.table({"home": pa.array(found, pa.int32()), **{
        c: pa.array([x.tobytes() for x in np.split(v[order], starts[1:])][:len(found)], pa.binary()) for c, v in (("ids", ids), ("places", place))}})


def by_document(ids: np.ndarray, place: np.ndarray) -> pa.Table:
    order = np.argsort(ids, kind="stable")
    ids, place = ids[order], place[order]
    heads = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)) if len(ids) else np.zeros(0, np.int64)
    return pa.table({"id": pa.array(ids[heads], pa.int64()),
                     "places": pa.array([x.tobytes() for x in np.split(place, heads[1:])] if len(ids) else [], pa.binary())})


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and digest of every document after repeated 35-word passages are cut."""
    return remove_repeated_passages(read_corpus_table(spark, base_dir, "documents")).drop("kept_text")
