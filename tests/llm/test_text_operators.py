"""Personal data, language, packing, benchmark overlap, archives, shards and preferences.

All texts, addresses and numbers are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm.archives import read_archives, write_archives
from accesslens.llm.benchmark_overlap import benchmark_overlaps
from accesslens.llm.languages import fit_languages, identify_languages
from accesslens.llm.packing import END_ID, STEP_TOKENS, default_tokenizer, pack_documents
from accesslens.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, luhn
from accesslens.llm.preferences import format_preferences
from accesslens.llm.sharding import edit_slot_map, read_slot_map, shard_documents


def plain_spans(text):
    digits = re.compile("[^0-9]")
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits.sub("", m)) <= 19 and luhn(digits.sub("", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits.sub("", m)) <= 15))
    found = [(m.start(), k, kind, m.end()) for k, (kind, rule, right) in enumerate(rules) for m in re.finditer(rule, text) if right(m[0])]
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_spans_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("0123456789.@a-+ (%é:") for _ in range(rng.randint(0, 40)))
        assert [(a, k, b) for a, b, k, _ in find_spans(text) if k in BASE_KINDS] == plain_spans(text)


def test_personal_data_masks_and_context(spark):
    rows = [(1, "pay to GB82 WEST 1234 5698 7654 32 or a@b.example"), (2, "ssn 123-45-6789"), (3, "part 123-45-6789"), (4, None), (5, "@" * 20000 + "a" * 200000)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].masked_text == "pay to <IBAN> or <EMAIL>"
    assert found[2].masked_text == "ssn <NATIONAL_ID>" and found[3].masked_text == rows[2][1]
    assert found[4].masked_text is None and found[4].pii_spans == [] and found[5].pii_spans == []


def test_account_numbers_before_capital_words():
    # The well-known specimen numbers of the registry.
    for text, number in (("IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBBXXX", "ES91 2100 0418 4502 0005 1332"),
                         ("NO9386011117947 PAID", "NO9386011117947"), ("to GB82 WEST 1234 5698 7654 32 NOW", "GB82 WEST 1234 5698 7654 32")):
        assert [text[a:b] for a, b, kind, _ in find_spans(text) if kind == "iban"] == [number]
    assert not [k for _, _, k, _ in find_spans("ES91 2100 0418 4502 0005 1333 and ES9121000418450200051332X") if k == "iban"]


def test_languages_on_held_out_texts(spark):
    words = {"xx": "ka lo mi tu".split(), "yy": "ßen ürg äch dro".split()}
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices(words[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame([*rows, (998, None, "xx"), (999, "12 ..", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 60"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows) and all(0 <= s <= 1 for _, s in found.values())
    assert found[998] == found[999] == ("und", 0.0)
    assert fit_languages(docs.limit(0)) is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packing_is_a_partition_of_all_tokens(spark):
    rng = random.Random(6)
    texts = [None, "", "it's <|endoftext|> É. don't", *(" ".join(rng.choice(("alpha", "beta,", "çé.", "x9")) for _ in range(rng.choice((3, 90, 700, 5000)))) for _ in range(80))]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_tokenizer()).toPandas()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        size = len(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [END_ID])
        assert (own.doc_tokens == size).all() and own.length.sum() == size
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert pieces.doc_id.nunique() == len(texts)
    padded = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= own.window.iloc[0]
        padded += own.length.sum() < own.window.iloc[0]
    assert padded <= spark.sparkContext.defaultParallelism
    groups = pieces.groupby(["window", "step_group"]).sequence_id.nunique().reset_index()
    for window, own in groups.groupby("window"):
        assert sorted(own.sequence_id)[1:] == [STEP_TOKENS // window] * (len(own) - 1)
    assert groups.step_group.is_unique and len(groups) > groups.window.nunique()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for i, t in enumerate(texts)}
    assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()) for r in pieces.itertuples())


def test_benchmark_items_are_found_with_a_fifth_of_their_words_changed(spark):
    rng = random.Random(7)
    words = [f"v{i}" for i in range(4000)]
    items = [[rng.choice(words) for _ in range(rng.randint(15, 60))] for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        text = list(item)
        for at in rng.sample(range(len(text)), len(text) // 5 if i % 2 else 0):
            text[at] = "changed"
        docs.append((i, " ".join([rng.choice(words) for _ in range(50)] + text + ["end"]).upper()))
    docs += [(1000 + i, " ".join(rng.choice(words) for _ in range(300))) for i in range(40)] + [(2000, None), (None, " ".join(items[0]))]
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (90, None), (91, "not there")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.start_word) for r in benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert all(a == b for a, b in found) and len(found) >= 59
    assert all(found[i, i] == (0, 50) for i in range(0, 60, 2))


@pytest.mark.parametrize("size", [20, 231, 500, 1000])
def test_long_items_are_found_with_a_fifth_of_their_words_changed(spark, size):
    rng = random.Random(size)
    items = [[f"v{rng.randrange(4000)}" for _ in range(size)] for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        text = list(item)
        for at in rng.sample(range(size), size // 5):
            text[at] = "changed"
        docs.append((i, " ".join(["before", *text, "after"])))
    schema = "{} long, text string"
    found = benchmark_overlaps(spark.createDataFrame(docs, schema.format("doc_id")),
                               spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], schema.format("item_id"))).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 57


def test_short_items_are_found_only_unchanged(spark):
    docs = [(1, "so the Quick brown fox ran, the quick brown fox"), (2, "the quick red fox"), (3, "the quick brown"), (4, "fox"), (5, None)]
    items = [(1, "the quick brown fox"), (2, "Fox"), (3, "")]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits, r.start_word) for r in found.collect()) == [(1, 1, 0, 1), (1, 2, 0, 4), (2, 2, 0, 3), (4, 2, 0, 0)]


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "x\r\n\r\nWARC/1.1\r\n"), (2, None, "same é"), (3, "u", "same é"), (4, "u", None), (5, "u", "")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}
    assert bytes(found[1].payload).decode() == pages[0][2] and found[2].payload_bytes == 7
    assert found[2].payload_digest == found[3].payload_digest and found[2].payload is None


def test_every_record_can_be_read_from_its_offset(spark, scratch):
    rng = random.Random(9)
    pages = [(i, "http://a.example/", "same" if i % 5 == 0 else "".join(rng.choices("abcdef \n", k=2000))) for i in range(300)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc", file_bytes=20_000)
    files = [open(x, "rb").read() for x in glob(f"{scratch}/warc/*.txt")]
    assert len(files) > 10 and max(map(len, files)) < 30_000
    kinds = Counter()
    for content in files:
        first = True
        while content:
            member = zlib.decompressobj(31)
            record = member.decompress(content)
            content = member.unused_data
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and record.count(b"WARC-Type") == 1
            kinds[re.search(b"WARC-Type: ([a-z]+)", record)[1]] += 1
            assert first == (b"warcinfo" in record)
            first = False
    assert kinds == {b"warcinfo": len(files), b"response": 241, b"revisit": 59}
    digests = {r.page_id: (r.payload_digest, r.payload_bytes) for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert digests == {i: (base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(), len(html)) for i, _, html in pages}


def test_shards_are_even_and_slots_gapless(spark, scratch):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(None, None), (None, "a")]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/map", shards=7).toPandas()
    totals = found.groupby("shard")["size"].sum()
    assert len(found) == 3002 and len(totals) == 7 and totals.max() - totals.min() < 2000
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in found.groupby("shard"))


def test_rebalancing_moves_few_bytes():
    sizes = np.random.default_rng(8).integers(50, 150, 4096).tolist()
    before = edit_slot_map(sizes, 16)
    after = edit_slot_map(sizes, 17, before)
    assert sum(s for s, a, b in zip(sizes, before, after) if a != b) < sum(sizes) / 17 * 1.1


def test_growing_by_a_shard_moves_few_bytes_and_doubles_no_record(spark, scratch):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(pmod(id * 37, 90) as int))").alias("text"))
    before, same, grown = (shard_documents(docs, f"{scratch}/map", shards).toPandas().set_index("doc_id").sort_index() for shards in (16, 16, 17))
    assert len(before) == len(same) == len(grown) == 20_000 and (before.shard == same.shard).mean() > 0.95
    moved = before["size"][same.shard != grown.shard].sum() / before["size"].sum()
    assert 0.9 / 17 < moved < 1.3 / 17 and grown.shard.nunique() == 17
    assert read_slot_map(spark, f"{scratch}/map", 1).count() == read_slot_map(spark, f"{scratch}/map").count() == 4096


def test_preferences_share_the_common_turns(spark):
    schema = "pair_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 2, "user", "thanks"), (2, 0, "user", "same"), (3, 0, "user", None), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (2, 0, "user", "same"), (2, 0, "user", "same"), (3, 0, "user", "")]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert found[1].prompt == "<|user|>\nhi<|end|>\n" and found[1].n_prompt_turns == 1
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True), ("<|user|>\nthanks<|end|>\n", False)]
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\nbad<|end|>\n", True)]
    assert found[2].n_prompt_turns == 1 and found[2].chosen == found[2].rejected == []
    assert found[3].n_prompt_turns == 0 and len(found) == 3
