"""Alignment of the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm.hashing import text_slices
from accesslens.llm.tables import read_corpus_table
from accesslens.plans.workspace import stored

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pieces of text whose alignment a worker remembers before it forgets the rare ones.
MAX_PIECES = 3 << 17
# Neither tokenizer has a token that goes on after a character into the next space.
# A text's last space stays with what is before it.
_JOINT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_OTHER_SPACE = re.compile(r"\s |^ | $")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable bytes stand
    for themselves, the others are numbered from U+0100 on."""
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    code = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()


class TokenTable:
    """Bytes of every id of a vocabulary, and the id as text followed by a separator."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in self.bytes])
        self.listed = np.array([[f"{i}{mark}" for i in range(len(self.bytes))] for mark in ",|;"], object)

    def spells(self, ids: np.ndarray, counts: np.ndarray, data: list[bytes], size: np.ndarray) -> np.ndarray:
        """Whether the next ``counts[i]`` ids give ``data[i]``, for each piece."""
        made = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        ends = np.append(0, np.cumsum(self.sizes[ids]))[np.cumsum(counts)]
        if made == b"".join(data) and (ends == np.cumsum(size)).all():
            return np.ones(len(data), bool)
        return np.array([made[a:b] == d for a, b, d in zip([0, *ends[:-1].tolist()], ends.tolist(), data)])


def pieces_of(text: str) -> list[str]:
    """The pieces that both tokenizers encode alike wherever they stand, without the space before each."""
    if not _OTHER_SPACE.search(text):
        return text.split(" ")
    first, *rest = _JOINT.split(" " + text)
    return [first[1:], *rest]


class Aligner:
    """Aligns pieces of text that stand behind a space, each distinct one once."""

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already has a task on every core
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.a = TokenTable({i: bytes(alphabet[c] for c in token) for token, i in self.first.get_vocab().items()})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.b = TokenTable({i: piece_bytes(self.second.id_to_piece(i)) for i in range(len(self.second))})
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []                 # as listed in the result, each with a separator behind it
        self.sizes = np.zeros((0, 4), np.int64)     # tokens of either kind, links, and 1 where the bytes differ
        self.links = np.zeros((0, 2), np.int32)
        self.link_begins = np.zeros(1, np.int64)
        self.times = np.zeros(0, np.int64)          # how often each was met since it was last decided what to keep

    def forget_rare(self) -> None:
        """Keep the pieces met more than once, or none if these are many too."""
        kept = np.flatnonzero(self.times > 1)
        if len(kept) > MAX_PIECES // 2:
            return self.forget()
        names = list(self.place)
        links = np.repeat(self.times > 1, self.sizes[:, 2])
        self.place = {names[i]: k for k, i in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]
        self.sizes, self.links = self.sizes[kept], self.links[links]
        self.link_begins = np.append(0, np.cumsum(self.sizes[:, 2]))
        self.times = np.zeros(len(kept), np.int64)

    def encode(self, pieces: list[str]):
        """Per tokenizer: ids in a row, the character at which each ends in its piece, and tokens per piece."""
        first = self.first.encode_batch([" " + p for p in pieces], add_special_tokens=False)
        second = self.second.encode(pieces, return_type="offset_mapping")  # it adds the space itself
        for ids, ends in (([e.ids for e in first], [[to for _, to in e.offsets] for e in first]),
                          ([e["ids"] for e in second], [[to + 1 for _, to in e["offsets"]] for e in second])):
            yield np.array(list(chain.from_iterable(ids)), np.int64), np.array(list(chain.from_iterable(ends)), np.int64), np.array(list(map(len, ids)))

    def learn(self, pieces: list[str]) -> None:
        self.place.update(zip(pieces, range(len(self.place), len(self.place) + len(pieces))))
        data = [b" " + p.encode() for p in pieces]
        size = np.array(list(map(len, data)))
        begin = np.cumsum(size) - size
        wide = size > 1 + np.array(list(map(len, pieces)))  # has characters of several bytes
        ids, ends, counts, right = [], [], [], np.ones(len(pieces), bool)
        encoded = list(self.encode(pieces))
        for table, (token, _, count) in zip((self.a, self.b), encoded):
            right &= table.spells(token, count, data, size)
        for table, (token, char_end, count) in zip((self.a, self.b), encoded):
            row = np.repeat(np.arange(len(pieces)), count)
            token, char_end, row = (x[right[row]] for x in (token, char_end, row))
            count = np.where(right, count, 0)
            # Characters tell where tokens end; where they have several bytes, or a token
            # holds only some of these, the tokens' own bytes do.
            spelled = np.append(0, np.cumsum(table.sizes[token]))
            spelled = spelled[1:] - spelled[np.cumsum(count) - count][row]
            ids.append(token)
            counts.append(count)
            ends.append(begin[row] + np.where(wide[row], spelled, char_end))
        _, a_last, b_last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        a_group, b_group = (np.searchsorted(last, np.arange(len(token))) for last, token in zip((a_last, b_last), ids))
        listed = np.empty(len(ids[0]) + len(ids[1]), object)
        a_ends, b_ends = (np.isin(np.arange(len(token)), last).astype(int) for last, token in zip((a_last, b_last), ids))
        listed[np.arange(len(ids[0])) + np.append(0, b_last + 1)[a_group]] = self.a.listed[a_ends, ids[0]]
        listed[np.arange(len(ids[1])) + (a_last + 1)[b_group]] = self.b.listed[2 * b_ends, ids[1]]
        bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        listed = listed.tolist()
        self.groups += ["".join(listed[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        links = np.diff(np.searchsorted(a_last, np.concatenate([[0], np.cumsum(counts[0])])))
        self.sizes = np.concatenate([self.sizes, np.stack([*counts, links, ~right], 1)])
        self.links = np.concatenate([self.links, np.stack([ids[0][a_last], ids[1][b_last]], 1).astype(np.int32)])
        self.link_begins = np.append(0, np.cumsum(self.sizes[:, 2]))

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        if len(self.place) > MAX_PIECES:
            self.forget_rare()
        cut = [pieces_of(t) if t else [] for t in texts]
        bounds = np.cumsum([0, *map(len, cut)])
        pieces = list(chain.from_iterable(cut))
        piece = np.fromiter(map(self.place.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(piece < 0).tolist()
        if new:
            self.learn(list(dict.fromkeys(pieces[i] for i in new)))
            piece[new] = [self.place[pieces[i]] for i in new]
        self.times = np.bincount(piece, minlength=len(self.place)) + np.pad(self.times, (0, len(self.place) - len(self.times)))
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[piece], 0)])
        sizes = sums[bounds[1:]] - sums[bounds[:-1]]
        right = sizes[:, 3] == 0
        sizes[~right] = 0
        groups = ["".join(map(self.groups.__getitem__, piece[a:b].tolist()))[:-1] if ok else ""
                  for a, b, ok in zip(bounds[:-1], bounds[1:], right)]
        # every link of the texts, then each pair of a text once with its count
        piece = piece[np.repeat(right, np.diff(bounds))]
        count = self.sizes[piece, 2]
        ends = np.cumsum(count)
        links = self.links[np.repeat(self.link_begins[piece] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        keys = (np.repeat(np.arange(len(texts)), sizes[:, 2]) << 40) | (links[:, 0].astype(np.int64) << 20) | links[:, 1]
        keys, times = np.unique(keys, return_counts=True)
        pairs = pa.StructArray.from_arrays([((keys >> 20) & 0xFFFFF).astype(np.int32), (keys & 0xFFFFF).astype(np.int32), times.astype(np.int32)],
                                           names=["a", "b", "n"])
        row_ends = np.searchsorted(keys >> 40, np.arange(len(texts) + 1)).astype(np.int32)
        return {"n_a": pa.array(sizes[:, 0]), "n_b": pa.array(sizes[:, 1]), "n_groups": pa.array(sizes[:, 2]),
                "groups": pa.array(groups, pa.string()), "links": pa.ListArray.from_arrays(row_ends, pairs)}


@lru_cache(1)
def worker_aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """The aligner of this worker, which keeps what it knows for its next tasks."""
    return Aligner(byte_level_path, piece_path)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_a, n_b, n_groups, groups, links``.

    The text, behind a space, is encoded by a byte-level tokenizer (a) and a
    sentencepiece model with byte fallback (b), special tokens' names being plain text.
    Wherever tokens of both end at the same byte, a group ends; ``groups`` lists them
    as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds the pairs of ids that end together, with
    the number ``n`` of times.  Null and empty texts, and texts that one of the two
    does not give back byte for byte, have no tokens.  Repeated ids give a row each.
    Both files must exist on every executor; ids must be below 2**20.
    """
    def align(batches):
        aligner = worker_aligner(byte_level_path, piece_path)
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), **aligner.align(part.column("text").to_pylist())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(align, f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, "
                                  "links array<struct<a: int, b: int, n: int>>").withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``links``.

    A pair of ids counts as often as it is linked in the whole table.  ``n_best`` is the
    number of a row's links whose pair has the highest count of its second id,
    ``count_sum`` the sum of the counts over the row's links.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    links = rows.select("_row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # At most one row per pair of ids; stored, so that Spark joins it by its real size.
    counts = stored(counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b"))), "link-counts")
    sums = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "_row", "left").drop("_row", "links").fillna(0, ["n_links", "n_best", "count_sum"])


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tokenizers' tokens of all ``documents``, aligned; ``groups_sha256`` digests the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_corpus_table(spark, base_dir, "documents"), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return (with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
