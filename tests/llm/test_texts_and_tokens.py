"""Edit fingerprints, token alignment and fill-in-the-middle against plain versions. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm import edit_fingerprints
from accesslens.llm.edit_fingerprints import fingerprints, likeness, near_fingerprints, with_fingerprint
from accesslens.llm.infilling import fill_in_middle, restored_text
from accesslens.llm.token_alignment import align_tokens, byte_level_alphabet, piece_bytes, with_link_counts

SCHEMA = "doc_id long, text string"


def prose(rng, n):
    return " ".join("".join(rng.choices(("ka", "lo", "mi", "tu", "ré", "."), k=rng.randint(1, 4))) for _ in range(n))


def plain_places(text, steps):
    """Where the walk over one text stands at each of its first ``steps`` steps."""
    at, out = 0, []
    for step in range(steps):
        out.append(at)
        if at < len(text):
            at += int(edit_fingerprints._MOVES[step % edit_fingerprints.PERIOD][edit_fingerprints._SYMBOLS[ord(text[at]) & 0xFFFF]])
    return out


def test_walks_of_many_texts_equal_plain_walks():
    rng = random.Random(1)
    texts = [prose(rng, rng.choice((1, 5, 40, 300))) for _ in range(120)]
    symbols = np.concatenate([np.append(edit_fingerprints._SYMBOLS[[ord(c) & 0xFFFF for c in t]], 0) for t in texts]).astype(np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    wanted = np.sort(np.random.default_rng(2).integers(0, 2 * sizes[:, None], (120, 9)), 1)
    order = np.argsort(-wanted[:, -1], kind="stable")
    found = edit_fingerprints.walk(symbols, starts[order], wanted[order]) - starts[order][:, None]
    for row, places in zip(order, found):
        plain = plain_places(texts[row], wanted[row, -1] + 1)
        assert places.tolist() == [plain[k] for k in wanted[row]]


def test_likeness_falls_with_edits():
    rng = random.Random(3)
    texts = [prose(rng, 300) for _ in range(60)]
    means = []
    for edits in (0, 1, 5, 30):
        changed = []
        for text in texts:
            chars = list(text)
            for _ in range(edits):
                chars[rng.randrange(len(chars))] = rng.choice(("", "x", "yz"))
            changed.append("".join(chars))
        means.append((fingerprints(texts) == fingerprints(changed)).mean())
    assert means[0] == 1 and means[1] > 0.95 and means[1] > means[2] > means[3] > 0.2
    assert (fingerprints(texts[1:]) == fingerprints(texts[:-1])).mean() < 0.03


def test_near_texts_are_grouped(spark):
    rng = random.Random(4)
    base = [prose(rng, 200) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t.replace("ka", "k", 1)) for i, t in enumerate(base)]           # one character less
    rows += [(200 + i, t) for i, t in enumerate(base[:5])] + [(300, None), (301, ""), (302, "short"), (None, base[0])]
    found = near_fingerprints(with_fingerprint(spark.createDataFrame([(i, t, "old") for i, t in rows], SCHEMA + ", fingerprint string"))).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(rows) and groups[None] is None and groups[300] == groups[301] == 300 and groups[302] == 302
    assert all(groups[200 + i] == i for i in range(5)) and sum(groups[100 + i] == i for i in range(30)) >= 26
    same = spark.createDataFrame([("00" * 128, "00" * 64 + "01" * 64)], "a string, b string").select(likeness(F.col("a"), F.col("b"))).first()[0]
    assert same == 0.5
    assert near_fingerprints(with_fingerprint(spark.createDataFrame([], SCHEMA))).count() == 0


def test_middles_move_and_texts_come_back(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(("", "a", "é\r", "<", "P>", "\n", "\n\n", "long line")) for _ in range(rng.randint(0, 30)))) for i in range(300)]
    rows += [(1000, None), (1001, "has <S> in\nit"), (None, "a\nb\nc"), (1, "a repeated\nid")]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()

    def plain(i, text):
        units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
        digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
            return i, len(units), "plain", None, None, text or "", text or ""
        form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
        return i, len(units), form, len(p), len(m), output, text

    assert Counter(map(tuple, made)) == Counter(plain(i, t) for i, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame(rows, SCHEMA), rate=0).where("form <> 'plain'").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_alignment_equals_whole_texts_byte_by_byte(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    rng = random.Random(6)
    parts = ("word", " ", "  ", "é", "漢", "🙂", "\n", "\t", "<s>", "<|endoftext|>", "12", "'s", "　", "\x00", "<0x41>", ".", " the", " the")
    texts = [None, "", " ", "a▁b", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300))]

    want, links = {}, {}
    for i, text in enumerate(texts):
        want[i], links[i] = (0, 0, 0, ""), []
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text, return_type="proto").pieces
        a_bytes, b_bytes = [bytes(alphabet[c] for c in t) for t in a.tokens], [piece_bytes(p.piece) for p in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        groups, x, y, ends = [], [], [], [0, 0]
        while len(groups) < 10_000:
            if ends[0] <= ends[1]:
                x.append(a.ids[sum(len(g[0]) for g in groups) + len(x)])
                ends[0] += len(a_bytes[sum(len(g[0]) for g in groups) + len(x) - 1])
            else:
                y.append(b[sum(len(g[1]) for g in groups) + len(y)].id)
                ends[1] += len(b_bytes[sum(len(g[1]) for g in groups) + len(y) - 1])
            if ends[0] == ends[1]:
                groups.append((x, y))
                links[i].append((x[-1], y[-1]))
                x, y = [], []
                if ends[0] == len((" " + text).encode()):
                    break
        want[i] = (len(a.ids), len(b), len(groups), ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups))
    aligned = align_tokens(spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3), *paths)
    found = {r.doc_id: r for r in with_link_counts(aligned).collect()}
    assert {i: (r.n_a, r.n_b, r.n_groups, r.groups) for i, r in found.items()} == want
    assert sum(w[0] == 0 for w in want.values()) < 20

    count = Counter(pair for own in links.values() for pair in own)
    best = {b: max(n for (_, y), n in count.items() if y == b) for b in {b for _, b in count}}
    assert {i: (r.n_links, r.n_best, r.count_sum) for i, r in found.items()} == {
        i: (len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own)) for i, own in links.items()}
