"""Document fingerprints whose likeness falls with the edit distance of the texts.

A random walk over a text's characters (the CGK embedding) turns a small edit
distance into a small Hamming distance.  A fingerprint keeps what the walk noted
at sampled places; bands of these find texts that are nearly the same.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.groups import links_within_groups
from accesslens.llm.hashing import mix, text_slices
from accesslens.operators.components import connected_groups
from accesslens.plans.workspace import stored

#: Sampled places of a walk; the fingerprint has a byte for each.
PLACES = 128
#: Characters hashed into one note, so that unlike texts seldom note the same.
RUN = 4
#: Steps after which the walk's random decisions repeat.
PERIOD = 1 << 12
#: Fewest texts that are walked together; the longest few are walked one by one.
LEAST_TOGETHER = 48

_rng = np.random.default_rng(20250311)
_SYMBOLS = np.append(_rng.integers(1, 256, 1 << 16), 0).astype(np.uint8)   # of characters; 0 follows the text
_MOVES = _rng.integers(0, 2, (PERIOD, 256), dtype=np.uint8)
_MOVES[:, 0] = 0
_MOVE_ROWS = [bytes(row) for row in _MOVES]


def record_places() -> list[np.ndarray]:
    """For each sampled place, the steps that hold the least random number so far.

    The last of them below a walk's length is where the walk is read: every step is
    equally likely, and walks of nearly the same length are mostly read at the same one.
    """
    out = []
    for _ in range(PLACES):
        place, least, records = 0, _rng.random(), [0]
        while place < 1 << 40:
            place += int(_rng.geometric(least)) if least > 1e-15 else 1 << 40
            least *= _rng.random()
            records.append(place)
        out.append(np.array(records))
    return out


_RECORDS = record_places()


def walk(symbols: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each walk stands at its ``wanted`` steps (sorted per row, longest walks first).

    At every step the walk moves to the next character or stays, as a random
    function of the step and the character says; behind its text it stays.
    """
    found = np.empty_like(wanted)
    order = np.argsort(wanted, axis=None, kind="stable")
    rows, steps = order // wanted.shape[1], wanted.ravel()[order]
    at = starts.copy()
    last = wanted[:, -1]
    together = int(last[LEAST_TOGETHER]) if len(last) > LEAST_TOGETHER else -1
    bounds = np.searchsorted(steps, np.arange(together + 2))
    active = np.searchsorted(-last, -np.arange(together + 1), "right")
    flat = found.ravel()
    for step in range(together + 1):
        a, b = bounds[step], bounds[step + 1]
        if a < b:
            flat[order[a:b]] = at[rows[a:b]]
        now = at[:active[step]]
        now += _MOVES[step % PERIOD][symbols[now]]
    for row in np.flatnonzero(last > together):
        text, place, step = symbols[at[row]:starts[row] + last[row] + 1].tobytes() + b"\0", 0, together + 1
        for k in np.flatnonzero(wanted[row] > together):
            while step < wanted[row, k]:
                part = min(PERIOD - step % PERIOD, int(wanted[row, k]) - step)
                for moves in islice(_MOVE_ROWS, step % PERIOD, step % PERIOD + part):
                    place += moves[text[place]]
                step += part
            flat[row * wanted.shape[1] + k] = at[row] + place
    return flat.reshape(wanted.shape)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """``PLACES`` bytes for each text."""
    pad = "\0" * RUN
    codes = np.frombuffer("".join(x for t in texts for x in (t or "", pad)).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t or "") for t in texts], np.int64)
    ends = np.cumsum(sizes + RUN) - RUN
    notes = np.zeros(len(codes), np.uint64)
    for k in range(RUN):
        notes[:len(codes) - k] = notes[:len(codes) - k] * np.uint64(1_000_003) + codes[k:]
    notes = (mix(notes) >> np.uint64(56)).astype(np.uint8)
    symbols = _SYMBOLS[codes & np.uint32(0xFFFF)]
    for k in range(RUN):
        symbols[ends + k] = 0
    wanted = np.stack([r[np.maximum(np.searchsorted(r, 2 * sizes) - 1, 0)] for r in _RECORDS], 1)
    by_place = np.argsort(wanted, axis=1, kind="stable")
    wanted = np.take_along_axis(wanted, by_place, 1)
    longest = np.argsort(-wanted[:, -1], kind="stable")
    places = np.empty_like(wanted)
    places[longest] = walk(symbols, (ends - sizes)[longest], wanted[longest])
    out = np.empty(wanted.shape, np.uint8)
    np.put_along_axis(out, by_place, notes[places], 1)
    return out


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` added as a hexadecimal string.

    Equal texts have equal fingerprints; null counts as an empty text.  A column that is
    already called ``name`` is replaced.
    """
    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                found = fingerprints(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("kept"), pa.array([x.tobytes().hex() for x in found], pa.string())], names=["kept", name])

    others = [F.col(f"`{c}`") for c in docs.columns if c != name]
    rows = docs.select(F.struct(*others).alias("kept"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("kept", F.lit("").alias(name)).schema
    return rows.mapInArrow(sign, schema).select("kept.*", f"`{name}`")


def likeness(first: Column, second: Column) -> Column:
    """Share of the places at which two fingerprints agree, 0 to 1."""
    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer("".join(s).encode(), np.uint16).reshape(-1, PLACES) for s in (a, b))
        return pd.Series((x == y).mean(1))

    return share(first, second)


def bands_needed(min_likeness: float, band_places: int) -> int:
    """Fewest bands with which 99.9 % of the pairs at ``min_likeness`` agree in one of them."""
    return int(np.ceil(np.log(1e-3) / np.log1p(-min(min_likeness, 0.99) ** band_places)))


def near_fingerprints(marked: DataFrame, id_col: str = "doc_id", min_likeness: float = 0.85, band_places: int = 12) -> DataFrame:
    """``marked``, which has ``fingerprint`` and unique ids, with ``component_id`` added.

    Texts are linked when their fingerprints agree in at least ``min_likeness`` of the
    places; ``component_id`` is the smallest id reachable by links, the own one included.
    Fingerprints meet in bands of ``band_places`` sampled places; all that meet in a band
    are then compared on all places.  Equal fingerprints are compared once.  After an edit
    two walks soon meet again, but now and then only late: of texts that differ in a single
    character about nine in ten are linked.  Rows without id are linked with nothing and
    get a null.
    """
    bands = bands_needed(min_likeness, band_places)
    chosen = [np.random.default_rng([9, k]).choice(PLACES, band_places, replace=False) for k in range(bands)]
    marked = stored(marked, "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min(F.col(id_col).cast("long")).alias("node")).where("node is not null")
                     .select("node", "fingerprint", F.unhex("fingerprint").alias("mark")), "distinct-fingerprints")

    def keys(batches):
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("mark").to_pylist()), np.uint8).reshape(-1, PLACES)
            for k, places in enumerate(chosen):
                found = np.full(len(marks), k, np.uint64)
                for part in np.ascontiguousarray(marks[:, places]).view(np.uint32).T:
                    found = mix(found ^ part, k)
                yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "grp": found.view(np.int64)})

    def linked(payload: pa.Array) -> np.ndarray:
        marks = np.frombuffer(b"".join(payload.to_pylist()), np.uint8).reshape(-1, PLACES)
        same = np.zeros((len(marks), len(marks)), np.uint8)
        for place in marks.T:
            same += place[:, None] == place[None, :]
        return same >= min_likeness * PLACES

    met = classes.select("node", "mark").mapInArrow(keys, "node long, grp long")
    shared = met.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1").select("grp")
    members = stored(met.join(shared, "grp").selectExpr("grp", "node", "1L weight", "1L size"), "banded-fingerprints")
    found = links_within_groups(members, classes.selectExpr("node", "mark payload"), linked, 1 << 20)
    groups = connected_groups(found.selectExpr("node a", "other b"))
    per_class = (classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.drop("component_id").join(per_class, "fingerprint", "left").select(*marked.drop("component_id").columns,
            F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")))
