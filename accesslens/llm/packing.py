"""Packing of tokenized documents into context windows of several lengths."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.hashing import text_slices
from accesslens.llm.tables import read_corpus_table
from accesslens.plans.workspace import stored
from accesslens.llm.tokens import TokenEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Window lengths, longest first; powers of two.
WINDOWS = (2048, 1024, 512, 256)
#: Tokens of one step group; all groups of a window length but the last hold as many.
STEP_TOKENS = 1 << 16
#: Tokens of waiting documents from which windows are packed.
PENDING_TOKENS = 1 << 21

_COLUMNS = {"doc": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
            "sequence_id": "long", "offset": "long", "window": "int", "place": "long"}


class WindowPacker:
    """Packs documents of one partition; emits pieces as rows of ``_COLUMNS``.

    A document goes to the shortest window length that holds it, documents longer
    than the longest window first fill whole ones.  Each length is packed in turn,
    longest first: a window starts with the longest document routed to it, its gap
    is filled with the longest shorter documents that fit, and what then remains is
    cut from the next longer one.
    """

    def __init__(self, partition: int):
        self.next_sequence = partition << 40
        self.filled = dict.fromkeys(WINDOWS, 0)
        self.pool: list[tuple[int, int, int]] = []  # (length, document, start), by length
        self.docs: dict[int, tuple[int | None, np.ndarray]] = {}
        self.rows: list[tuple] = []
        self.waiting = self.added = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.docs[self.added] = doc, ids
        start = 0
        while len(ids) - start >= WINDOWS[0]:
            self.emit([(WINDOWS[0], self.added, start)], WINDOWS[0])
            start += WINDOWS[0]
        if start < len(ids):
            self.pool.append((len(ids) - start, self.added, start))
            self.waiting += len(ids) - start
        self.added += 1

    def emit(self, pieces: list[tuple[int, int, int]], window: int) -> None:
        offset = 0
        for length, doc, start in pieces:
            key, ids = self.docs[doc]
            crc = zlib.crc32(ids[start:start + length].astype("<u4", copy=False).tobytes())
            self.rows.append((key, start, length, crc, len(ids), self.next_sequence, offset, window, self.filled[window]))
            offset += length
        self.filled[window] += 1
        self.next_sequence += 1

    def pack(self) -> None:
        """Fill as many windows as the waiting documents can; the rest goes on waiting."""
        pool = self.pool = sorted(self.pool)
        for window, below in zip(WINDOWS, (*WINDOWS[1:], 0)):
            while pool and pool[-1][0] > below:
                pieces, gap = [pool.pop()], window
                gap -= pieces[0][0]
                while gap and pool:
                    at = bisect_left(pool, (gap + 1,))
                    if at:
                        pieces.append(pool.pop(at - 1))
                    else:
                        length, doc, start = pool.pop(0)
                        pieces.append((gap, doc, start))
                        insort(pool, (length - gap, doc, start + gap))
                    gap -= pieces[-1][0]
                if gap:
                    pool.extend(pieces)
                    pool.sort()
                    break
                self.emit(pieces, window)
            else:
                continue
            break
        self.waiting = sum(x[0] for x in pool)
        self.docs = {doc: self.docs[doc] for _, doc, _ in pool}

    def finish(self) -> None:
        """Lay the last documents end to end in ever shorter windows; only the last one is padded."""
        self.pack()
        rest = self.pool[::-1]
        for window in WINDOWS:
            while sum(x[0] for x in rest) >= window:
                pieces, gap = [], window
                while gap:
                    length, doc, start = rest.pop(0)
                    pieces.append((min(gap, length), doc, start))
                    if length > gap:
                        rest.insert(0, (length - gap, doc, start + gap))
                    gap -= pieces[-1][0]
                self.emit(pieces, window)
        if rest:
            self.emit(rest, WINDOWS[0])
        self.pool, self.docs = [], {}

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(_COLUMNS)
        self.rows = []
        return pa.RecordBatch.from_pydict({c: pa.array(x, pa.int32() if t == "int" else pa.int64())
                                           for (c, t), x in zip(_COLUMNS.items(), columns)})


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a window: where it starts, its length and its place.

    Every document ends with the id ``END_ID``; a null text is an empty one.  All
    windows are full except the last of each partition.  ``start`` and ``length``
    count the document's ids, ``offset`` those of the window, ``window`` is the
    window's length and ``step_group`` a set of equally long windows with
    ``STEP_TOKENS`` ids together, counted over the whole table: only the last group of each
    length is smaller.  Documents are packed where they are read, without a shuffle.
    Repeated ids are packed as documents of their own.  ``tokenizer_path`` must exist on
    every executor.
    """
    def pack(batches):
        encoder, packer = TokenEncoder(tokenizer_path), WindowPacker(TaskContext.get().partitionId())
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                ids, starts = encoder.encode(part.column("text"))
                for doc, a, b in zip(part.column("id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    packer.add(doc, np.append(ids[a:b], np.uint32(END_ID)))
                if packer.waiting >= PENDING_TOKENS:
                    packer.pack()
                if packer.rows:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = stored(rows.mapInArrow(pack, ", ".join(f"`{c}` {t}" for c, t in _COLUMNS.items()))
                    .withColumn("task", F.shiftright("sequence_id", 40)), "packed-documents")
    order = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    filled = packed.groupBy("task", "window").agg((F.max("place") + 1).alias("n"))
    before = filled.select("task", "window", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    step = F.expr(f"(before + place) * window div {STEP_TOKENS}")
    length = F.array_position(F.array(*map(F.lit, WINDOWS)), F.col("window")) - 1
    return (packed.join(F.broadcast(before), ["task", "window"])  # a row per task and window length
            .withColumn("step_group", step * len(WINDOWS) + length)
            .select(F.col("doc").alias(id_col), *list(_COLUMNS)[1:-1], "step_group"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into windows of at most 2,048 tokens."""
    return pack_documents(read_corpus_table(spark, base_dir, "documents"), default_tokenizer())
