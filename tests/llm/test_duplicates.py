"""Near-duplicate and repeated-passage operators against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from accesslens.llm import repeated_passages
from accesslens.llm.groups import spanning_links
from accesslens.llm.near_documents import chunk_keys, chunks_needed, distance_allowed, minhash, near_documents, signature_groups
from accesslens.llm.near_vectors import near_vectors
from accesslens.llm.repeated_passages import Windows, least_places, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    base = [[rng.choice(words) for _ in range(rng.randint(60, 200))] for _ in range(12)]
    texts = [None, "", " \t ", "one two", "One  two", "one", "éa 日本\x0bx"]
    for _ in range(90):
        text = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 2, 4, 9))):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(rng.choice((" ", "\n", "  ")).join(text))
    return list(enumerate(texts))


def test_spanning_links_join_the_same_nodes():
    rng = np.random.default_rng(1)
    for _ in range(100):
        a, b = rng.integers(0, 40, (2, rng.integers(1, 60))) * 7
        found = dict(zip(*(x.tolist() for x in spanning_links(a, b))))
        want = roots({*a.tolist(), *b.tolist()}, zip(a.tolist(), b.tolist()))
        assert {n: found.get(n, n) for n in want} == want


def test_near_documents_equal_brute_force(spark):
    rows = corpus(1)
    sets = {}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    found = near_documents(docs, min_similarity=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_documents(docs.limit(0)).count() == 0


def test_signatures_at_the_least_similarity_meet():
    rng = np.random.default_rng(8)
    for similarity, chunks in ((80, 8), (85, 6)):
        assert chunks_needed(similarity, 6) == chunks
        a = rng.integers(0, 1 << 16, (50_000, 6 * chunks), dtype=np.uint16)
        b = np.where(rng.random(a.shape) < similarity / 100, a, a + np.uint16(1))
        assert (chunk_keys(a, chunks) == chunk_keys(b, chunks)).any(1).mean() > 0.9996


def test_pages_of_one_template_form_no_large_group(spark):
    # 20,000 pages that share a third of their shingles, and a near copy of every hundredth.
    rng = np.random.default_rng(9)
    template = rng.integers(0, 1 << 63, 50, dtype=np.uint64)
    sets = [np.unique(np.concatenate([template, rng.integers(0, 1 << 63, 50, dtype=np.uint64)])) for _ in range(20_000)]
    sets += [np.append(s[:-2], s[-1]) for s in sets[::100]]
    marks = minhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 128)
    classes = pa.table({"node": np.arange(len(sets)), "keys": list(chunk_keys(marks[:, :48], 8).view(np.int64)), "signature": pa.array([m.tobytes() for m in marks], pa.binary())})
    found = dict(map(tuple, signature_groups(spark.createDataFrame(classes), distance_allowed(80, 128), 128).collect()))
    assert max(Counter(found.values()).values()) <= 20
    assert all(found[20_000 + i] == found[100 * i] for i in range(200))


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 0.0], [2.0, 0.0]]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    x = np.array(vectors[:180])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    links = [(a, b) for a in range(180) for b in range(a) if near[a, b]] + [(185, 186)]
    want, degree = roots(range(187), links), Counter(n for pair in links for n in pair)
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (degree[i], want[i]) for i in range(187)}


def test_near_vectors_find_all_pairs_of_a_dense_cluster(spark):
    rng = np.random.default_rng(4)
    n, pairs = 20_000, 300

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    apart = unit(rng.normal(size=(n, 64)))
    apart[-pairs:] = unit(apart[:pairs] + 0.75 * unit(rng.normal(size=(pairs, 64))))
    x = unit(np.sqrt(0.85) * unit(np.ones((1, 64))) + np.sqrt(0.15) * apart).astype(np.float32)
    links = [(i + a, b) for i in range(0, n, 1000) for a, b in np.argwhere(x[i:i + 1000].astype(float) @ x.T.astype(float) >= 0.95).tolist() if i + a < b]
    assert len(links) > 250
    table = pa.table({"vec_id": np.arange(n), "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), 64).cast(pa.list_(pa.float32()))})
    found = near_vectors(spark.createDataFrame(table)).where("n_links > 0").collect()
    want, degree = roots(range(n), links), Counter(i for pair in links for i in pair)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (degree[i], want[i]) for i in degree}


def test_a_passage_has_the_same_anchors_in_texts_of_any_length():
    rng = random.Random(6)
    passage = " ".join(str(rng.random()) for _ in range(60))
    filler = "a b c d e f g h i j k l m n o p " * (1 << 20)  # 16.8 million words
    short, long = (Windows(pa.array([t]), 35, 8) for t in (passage, f"{filler}{passage}"))
    assert (long.anchor_hashes[-26:] == short.anchor_hashes).all()


def test_least_places_of_several_blocks(monkeypatch):
    monkeypatch.setattr(repeated_passages, "INDEX_BITS", 6)
    values = np.random.default_rng(7).integers(0, 1 << 63, 1000, dtype=np.uint64)
    for n in (28, 63, 64, 65, 101, 1000):
        assert least_places(values[:n], 28).tolist() == [i + int(values[i:i + 28].argmin()) for i in range(n - 27)]


def test_repeated_passages_equal_brute_force(spark):
    rows = corpus(3) + [(500, "a b " * 40)]
    words = {i: WORD.findall(t or "") for i, t in rows}
    times = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if times[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want[i] = (len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for bits in (22, 4):  # a full sketch changes nothing
        found = remove_repeated_passages(docs, sketch_bits=bits).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in found} == want
