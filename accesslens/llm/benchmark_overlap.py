"""Documents that hold passages close to benchmark items.

Word sequences are embedded by the CGK random walk, which turns a small edit
distance into a small Hamming distance; sampled places of the walks are the keys
under which item-sized windows of documents meet items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.hashing import Words, mix, ngram_hashes, text_slices
from accesslens.llm.sketches import in_plane, merged_plane
from accesslens.llm.tables import read_corpus_table
from accesslens.plans.workspace import stored

GRAM = 3
#: Least number of walks per window, and places sampled from each walk.
WALKS = 24
SAMPLES = 2
#: Words of a window per walk: the longer a window, the more edits can part two walks.
WORDS_PER_WALK = 7
_END = np.uint64(0)


def allowed_edits(n_words, max_edits: float):
    """Word edits within which a passage counts as a copy of an item of ``n_words``."""
    return np.minimum((max_edits * n_words + 1e-9), (n_words - GRAM) // 3).astype(np.int64)


def head_lengths(longest: int, min_words: int) -> list[int]:
    """Window lengths up to ``longest``, each about 30 percent longer than the last."""
    out = [min_words]
    while next_length(out[-1]) <= longest:
        out.append(next_length(out[-1]))
    return out


def next_length(length: int) -> int:
    return length * 13 // 10 + 1


def window_keys(words: np.ndarray, starts: np.ndarray, length: int, min_words: int) -> np.ndarray:
    """Keys under which a run of ``length`` words meets items: those of its walks, or a single
    one of all its words if it is shorter than ``min_words``."""
    if length < min_words:
        return ngram_hashes(words, length, length)[starts][:, None]
    return walk_keys(words, starts, length)


def walk_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A key per walk over each run of ``length`` word hashes from ``starts``.

    At each step the walk notes its word and moves on or stays, as a random
    function of the step and the word says; past the end it notes a blank.
    """
    keys = np.empty((len(starts), max(WALKS, length // WORDS_PER_WALK)), np.uint64)
    last = starts + length
    words = np.append(words, _END)
    for walk in range(keys.shape[1]):
        rng = np.random.default_rng([length, walk])
        noted = np.sort(rng.choice(3 * length // 2, SAMPLES, replace=False))  # later steps would be past the end
        at, key = starts.copy(), np.full(len(starts), (length << 20) + walk, np.uint64)
        for step in range(noted[-1] + 1):
            word = np.where(at < last, words[np.minimum(at, len(words) - 1)], _END)
            if step in noted:
                key = mix(key ^ word, step)
            at += ((word * np.uint64(rng.integers(1, 1 << 62) * 2 + 1)) >> np.uint64(63)).astype(np.int64)
        keys[:, walk] = key
    return keys


def edit_distances(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Least word edits that turn each item into some head of its window."""
    width, depth = max(map(len, windows)), max(map(len, items))
    padded = np.zeros((width, len(items)), np.uint64)  # a column per pair, so that all pairs take a step at once
    wanted = np.ones((depth, len(items)), np.uint64)
    for i, (item, window) in enumerate(zip(items, windows)):
        padded[:len(window), i], wanted[:len(item), i] = window, item
    sizes = np.array([len(x) for x in items])
    place = np.arange(width + 1, dtype=np.int16 if width + depth < 1 << 14 else np.int32)[:, None]
    behind = place > np.array([len(x) for x in windows])
    cost = np.repeat(place, len(items), 1)
    best = np.empty(len(items), np.int64)
    for k in range(depth):
        step = np.empty_like(cost)
        step[0] = k + 1
        np.minimum(cost[1:] + 1, cost[:-1] + (padded != wanted[k]), out=step[1:])
        step -= place
        shift = 1
        while shift <= width:  # least of all places before, in doubling steps
            np.minimum(step[shift:], step[:-shift], out=step[shift:])
            shift *= 2
        cost = step + place
        done = np.flatnonzero(sizes == k + 1)
        if len(done):
            best[done] = np.where(behind[:, done], width + depth, cost[:, done]).min(0)
    return best


def found_windows(ids: pa.Array, rows: np.ndarray, words: Words, at: np.ndarray, ends: np.ndarray, keys: np.ndarray,
                  met: np.ndarray) -> pa.RecordBatch:
    """The windows from word ``at`` to ``ends`` with the keys that ``met`` marks."""
    return pa.RecordBatch.from_pydict({
        "id": ids.take(pa.array(rows[at])), "start": at - words.bounds[rows[at]],
        "words": pa.array([words.hashes[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
        "keys": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(met.sum(1))]).astype(np.int32), keys[met].view(np.int64))})


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2,
                       min_words: int = 8, filter_bits: int = 26) -> DataFrame:
    """One row per document and item found in it: ``id_col, item_col, edits, item_words, start_word``.

    An item is found where a passage differs from it by at most ``max_edits`` of its
    words, case ignored; ``start_word`` is the best such place (the first of
    equals).  A window is looked at only if it holds as many of the benchmark's
    three-word runs as that many edits must leave whole, and some key of the
    benchmark, which loses nothing.  Of the windows within the limit more than 99 % then meet their item under some key.

    Items of fewer than ``min_words`` words are found only where all their words
    follow each other unchanged, and at the first such place.  Null texts, texts without
    words and null ids find nothing; a repeated document or item id counts as one.
    """
    def head_length(n: int) -> int:
        return n if n < min_words else head_lengths(n, min_words)[-1]

    def edits_allowed(sizes: np.ndarray) -> np.ndarray:
        return np.where(sizes < min_words, 0, allowed_edits(sizes, max_edits))

    def word_hashes(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                heads = list(map(head_length, words.counts.tolist()))
                yield pa.RecordBatch.from_pydict({
                    "item": part.column("item"), "n": words.counts.astype(np.int64), "head": pa.array(heads, pa.int64()),
                    "words": pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.binary())})

    item_texts = items.select(F.col(item_col).cast("long").alias("item"), F.lower(F.col(item_text_col).cast("string")).alias("text"))
    known = stored(item_texts.where("item is not null").mapInArrow(word_hashes, "item long, n long, head long, words binary")
                   .where("n > 0"), "benchmark-items")
    spark = docs.sparkSession
    lengths = sorted(r[0] for r in known.select("head").distinct().collect())

    def grams(texts: pa.Array) -> np.ndarray:
        return ngram_hashes(Words(texts).hashes, GRAM)

    def keys_of_items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The item each key belongs to, and all keys."""
        words = Words(texts)
        heads = np.array(list(map(head_length, words.counts.tolist())), np.int64)
        rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for length in np.unique(heads[heads > 0]).tolist():
            at = np.flatnonzero(heads == length)
            found = window_keys(words.hashes, words.bounds[at], length, min_words)
            rows.append(np.repeat(at, found.shape[1]))
            keys.append(found.ravel())
        return np.concatenate(rows), np.concatenate(keys)

    gram_plane = spark.sparkContext.broadcast(merged_plane(item_texts.select("text"), grams, filter_bits, 1))
    key_plane = spark.sparkContext.broadcast(merged_plane(item_texts.select("text"), lambda t: keys_of_items(t)[1], filter_bits, 1))

    def item_keys(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                at, keys = keys_of_items(part.column("text"))
                yield pa.RecordBatch.from_pydict({"item": part.column("item").take(pa.array(at)), "key": keys.view(np.int64)})

    def windows(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                hashes = words.hashes
                hits = np.zeros(len(hashes) + 1, np.int64)
                runs = ngram_hashes(hashes, GRAM)
                hits[1:len(runs) + 1] = in_plane(gram_plane.value, runs)
                hits = np.cumsum(hits)
                rows = np.repeat(np.arange(len(part)), words.counts)
                ends = words.bounds[1:][rows]
                starts = np.arange(len(hashes))
                for length in lengths:
                    if length < min_words:
                        at = starts[starts + length <= ends]
                        keys = ngram_hashes(hashes, length, length)[at]
                        met = in_plane(key_plane.value, keys)
                        at, keys = at[met], keys[met]
                        _, first = np.unique(mix(keys ^ rows[at].astype(np.uint64)), return_index=True)  # per text
                        if len(first):
                            yield found_windows(part.column("id"), rows, words, at[first], at[first] + length, keys[first, None], np.ones((len(first), 1), bool))
                        continue
                    longest = next_length(length)
                    span = longest + int(allowed_edits(longest, max_edits))
                    sizes = np.arange(length, longest)  # of the items whose head is this long
                    whole = int((sizes - GRAM + 1 - GRAM * allowed_edits(sizes, max_edits)).min())
                    reach = np.minimum(starts + span, ends)
                    at = np.flatnonzero(hits[reach] - hits[starts] >= max(1, whole))
                    keys = walk_keys(hashes, at, length)
                    met = in_plane(key_plane.value, keys.ravel()).reshape(keys.shape)
                    at, keys, met = (x[met.any(1)] for x in (at, keys, met))
                    if len(at):
                        yield found_windows(part.column("id"), rows, words, at, reach[at], keys, met)

    def verify(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                wanted = [np.frombuffer(x, np.uint64) for x in part.column("item_hashes").to_pylist()]
                edits = edit_distances(wanted, [np.frombuffer(x, np.uint64) for x in part.column("words").to_pylist()])
                sizes = np.array([len(x) for x in wanted])
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "item": part.column("item"), "start": part.column("start"), "edits": edits,
                    "item_words": sizes}).filter(pa.array(edits <= edits_allowed(sizes)))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col).cast("string")).alias("text")).where("id is not null")
    near = stored(rows.mapInArrow(windows, "id long, start long, words binary, keys array<long>"), "benchmark-windows")
    pairs = (near.select("id", "start", F.explode("keys").alias("key"))
             .join(item_texts.where("item is not null").mapInArrow(item_keys, "item long, key long"), "key").select("id", "start", "item").distinct())
    places = near.select("id", "start", "words").groupBy("id", "start").agg(F.max_by("words", F.length("words")).alias("words"))
    found = (pairs.join(places, ["id", "start"]).join(known.selectExpr("item", "words item_hashes"), "item")
             .select("id", "item", "start", "words", "item_hashes")
             .mapInArrow(verify, "id long, item long, start long, edits long, item_words long"))
    return (found.groupBy("id", "item").agg(F.min(F.struct("edits", "start", "item_words")).alias("best"))
            .selectExpr(f"id `{id_col}`", f"item `{item_col}`", "best.edits edits", "best.item_words item_words", "best.start start_word"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table, exactly or with a few words changed."""
    return benchmark_overlaps(read_corpus_table(spark, base_dir, "documents"), read_corpus_table(spark, base_dir, "benchmark"))
