"""Token ids of whole texts, encoding each distinct piece of text once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from accesslens.llm.hashing import Words

#: Distinct pieces a worker remembers before it starts afresh.
MAX_PIECES = 1 << 21


class TokenEncoder:
    """Encodes with a tokenizer that splits text at white space and between letters and punctuation.

    Such a tokenizer gives a piece the same ids wherever it stands, so ids are
    looked up by the piece's hash.  Texts that spell a special token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already has a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of pieces in order, and which piece each is
        self.which = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin; null texts have none."""
        words = Words(texts, lower=True, cut=True)
        hashes, first, piece = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MAX_PIECES:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        met = np.append(self.known, np.uint64(0))[at] == hashes
        met &= at < len(self.known)
        place = np.append(self.which, -1)[np.where(met, at, -1)]
        new = np.flatnonzero(~met)
        if len(new):
            raw = words.chars.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            found = [e.ids for e in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)]
            place[new] = np.arange(len(new)) + len(self.known)
            self.known, self.which = np.insert(self.known, at[new], hashes[new]), np.insert(self.which, at[new], place[new])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(x) for x in found])])
        begin, size = self.begins[place][piece], np.diff(self.begins)[place][piece]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        starts = np.concatenate([[0], ends])[words.bounds]
        raw = words.chars.tobytes() if any(s in words.chars.tobytes() for s in self.special) else b""
        whole = [i for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])) if any(s in raw[a:b] for s in self.special)] if raw else []
        if whole:
            parts = np.split(ids, starts[1:-1])
            for i in whole:
                parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, starts = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, starts
