"""The reports over a whole ``documents`` table against plain versions. All texts are made up."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from accesslens.llm.infilling import infilling_documents
from accesslens.llm.languages import document_languages
from accesslens.llm.personal_data import personal_data_report
from accesslens.llm.sharding import document_shards
from tests.llm.test_text_operators import plain_spans


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(10)
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = {"xx": "ka lo mi tu".split(), "yy": "ßen ürg äch dro".split()}
    private = ["a.b@mail.example", "10.1.2.3", "300.1.2.3", "4111 1111 1111 1111", "+1 (202) 555-0143", "123-45-6789"]
    rows = []
    for i in range(240):
        lang = rng.choice(("xx", "yy"))
        text = " ".join("".join(rng.choices(words[lang], k=3)) if rng.random() < 0.95 else rng.choice(private) for _ in range(40)) + rng.choice(("", "\nend"))
        rows.append((i, text, None if i % 9 == 0 else lang))
    rows += [(900, None, "xx"), (901, "", None), (902, "12 34", "yy")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_personal_data_columns(spark, corpus):
    folder, rows = corpus
    found = {r.doc_id: r for r in personal_data_report(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        spans = plain_spans(text or "")
        r = found[i]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for _, k, _ in spans) for kind in ("email", "ip", "card", "phone"))
        listed = [f"{kind}:{a}:{b}" for a, kind, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")] == listed
    assert sum(r.n_card for r in found.values()) > 0


def test_shard_columns(spark, corpus):
    folder, rows = corpus
    found = {r.doc_id: r for r in document_shards(spark, folder).collect()}
    for i, text, _ in rows:
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32, found[i].law, found[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
    assert len(found) == len(rows) and {r.shard for r in found.values()} <= set(range(16))


def test_language_columns(spark, corpus):
    folder, rows = corpus
    found = {r.doc_id: r for r in document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _, _ in rows}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows if found[i].held_out and lang and i < 900]
    assert len(held_out) > 20 and all(a == b for a, b in held_out)
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902))


def test_infilling_columns(spark, corpus):
    folder, rows = corpus
    found = infilling_documents(spark, folder).select("doc_id", F.col("restored_sha256")).collect()
    assert {r.doc_id: r.restored_sha256 for r in found} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, _ in rows}
