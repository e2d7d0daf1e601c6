"""Nulls, repeated rows, repeated keys, clashing column names and empty tables.

All texts and addresses are made up for the tests.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from accesslens.llm.archives import read_archives, write_archives
from accesslens.llm.benchmark_overlap import benchmark_overlaps
from accesslens.llm.languages import fit_languages, identify_languages
from accesslens.llm.near_documents import near_documents
from accesslens.llm.near_vectors import near_vectors
from accesslens.llm.packing import default_tokenizer, pack_documents
from accesslens.llm.personal_data import find_personal_data
from accesslens.llm.preferences import format_preferences
from accesslens.llm.repeated_passages import remove_repeated_passages
from accesslens.llm.sharding import shard_documents

# Names that the operators use for columns of their own.
CLASHING = ("id", "node", "kept", "doc", "lang_pred", "score", "pii_spans", "masked_text", "component_id", "two words")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(("ka", "lo", "mi", "tu", "re"), k=3)) for _ in range(n))


def odd_documents(spark):
    long, item = prose(1, 30_000), prose(2, 20)
    rows = [(1, prose(3)), (1, prose(3)), (2, prose(3)), (3, None), (4, ""), (5, " \n"), (6, "é"), (7, "12 ."), (8, long),
            (9, f"{prose(4)} {item} {prose(5)}"), (10, f"mail me: someone@mail.example {prose(6)}"), (11, prose(7)),
            (11, "short"), (None, prose(3)), (None, None), (12, prose(8))]
    return spark.createDataFrame([(i, t, None if i == 12 else "xx", None, None, *CLASHING) for i, t in rows], SCHEMA), item


def test_operators_return_every_odd_row(spark, scratch):
    docs, item = odd_documents(spark)
    n = docs.count()
    near = near_documents(docs).collect()
    assert len(near) == n and {r.component_id for r in near if r.doc_id in (1, 2)} == {1}
    passages = remove_repeated_passages(docs).collect()
    assert len(passages) == n
    assert all(r.n_removed == (80 if r.doc_id in (1, 2) else 0) for r in passages)
    assert shard_documents(docs, f"{scratch}/map").count() == n
    languages = identify_languages(docs, fit_languages(docs)).collect()
    assert len(languages) == n and {r.doc_id for r in languages if r.lang_pred == "und"} == {None, 3, 4, 5, 7}
    masked = find_personal_data(docs).collect()
    assert len(masked) == n and [r.doc_id for r in masked if r.pii_spans] == [10]
    assert all(r.kept == "kept" and r["two words"] == "two words" for r in masked + languages)
    items = spark.createDataFrame([(1, item), (1, item), (None, item), (2, None), (3, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.start_word) for r in benchmark_overlaps(docs, items).collect()] == [(9, 1, 80)]


def test_benchmark_items_are_found_in_capitals_of_any_alphabet(spark):
    item = "señal única del año pasado según él mismo después de todo así fue"
    docs = spark.createDataFrame([(1, f"{prose(1)} {item.upper()} {prose(2)}")], "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(1, 7, 0)]


def test_ten_word_items_are_found_with_two_words_changed(spark):
    items = [(i, prose(100 + i, 10)) for i in range(20)]
    docs = []
    for i, text in items:
        words = text.split()
        words[2], words[5] = "changed", "too"  # two runs of three words stay whole
        docs.append((i, " ".join([prose(200 + i), *words, prose(300 + i)])))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert len([r for r in found.collect() if r.doc_id == r.item_id and r.edits == 2]) >= 19


def test_archives_hold_each_repeated_page_once_per_row(spark, scratch):
    pages = [(1, "u", "same"), (1, "u", "same"), (1, "u", "other"), (2, "u", "same"), (2, "u", "same"), (None, "u", "same"), (None, None, None)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(spark, f"{scratch}/warc").collect()]
    assert sorted(found, key=str) == sorted([(1, "revisit", 2, 4), (1, "revisit", 2, 4), (1, "response", None, 5), (2, "response", None, 4),
                                             (2, "response", None, 4), (None, "response", None, 4), (None, "response", None, 0)], key=str)


def test_repeated_vector_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [1.0, 0.0]), (None, None), (2, [1.0, 0.01])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows) and {r.component_id for r in found if r.vec_id} == {1}


def test_empty_tables(spark, scratch):
    docs, _ = odd_documents(spark)
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    turns = spark.createDataFrame([], "pair_id long, turn long, role string, text string")
    write_archives(pages, f"{scratch}/warc")
    for found in (near_documents(none), near_vectors(vectors), remove_repeated_passages(none), shard_documents(none, f"{scratch}/map"),
                  identify_languages(none, fit_languages(none)), find_personal_data(none), benchmark_overlaps(none, items),
                  benchmark_overlaps(docs, items), format_preferences(turns, turns), read_archives(spark, f"{scratch}/warc")):
        assert found.count() == 0


def test_language_stage_without_labels_drops_only_texts_without_letters(spark, scratch):
    docs, _ = odd_documents(spark)
    for label in ("cast(null as string)", "if(doc_id = 7, 'xx', null)"):  # text 7 has no letters
        rows = docs.withColumn("lang", F.expr(label))
        left = corpus_pipeline.keep_known_languages(spark, rows, scratch)
        assert left.columns == docs.columns
        assert sorted(left.collect(), key=str) == sorted((r for r in rows.collect() if any(map(str.isalpha, r.text or ""))), key=str)


def test_rows_stored_twice_are_kept_once(spark, scratch):
    rows = [(1, prose(1)), (2, prose(2)), (3, prose(1)), (4, "short"), (4, "other"), (None, prose(5)), (None, prose(6))]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, `two words` string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), scratch).collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == sorted((r for r in rows if r[0] != 3), key=str)


@needs_tokenizer
def test_stages_keep_clean_rows_and_all_columns(spark, scratch):
    docs, item = odd_documents(spark)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {None, 1, 6, 8, 10, 11, 12}
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, scratch)
            assert rows.columns == docs.columns
        left = rows.collect()
        assert all(r[c] == c for r in left for c in CLASHING)
        assert all("@" not in r.text for r in left)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0
