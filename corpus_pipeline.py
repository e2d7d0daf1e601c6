"""From raw documents to packed training sequences.

Each stage takes all documents its predecessor kept and returns those that stay,
with the columns of ``documents``; the last one returns the packed pieces.  Further
columns pass through unchanged, whatever their names.  Documents without id are
dropped as copies only if another one without id has the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.benchmark_overlap import benchmark_overlaps
from accesslens.llm.languages import UNKNOWN, fit_languages, identify_languages
from accesslens.llm.near_documents import near_documents
from accesslens.llm.packing import default_tokenizer, pack_documents
from accesslens.llm.personal_data import find_personal_data
from accesslens.llm.sketches import without_ids, without_repeated_rows
from accesslens.llm.tables import read_corpus_table
from accesslens.plans.workspace import stored


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, so that its columns meet no others of the same name."""
    return docs.select(F.struct("*").alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language; fill in the language where it is missing.

    If no labelled text has letters, there is nothing to learn languages from: then
    only null texts and texts without letters are dropped, and ``lang`` stays as it is.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(whole_rows(docs), model, "doc.text").where(F.col("lang_pred") != UNKNOWN)
    return found.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal ones, and one of rows with equal id and text."""
    return without_ids(without_repeated_rows(docs, "doc_id", "text"), stored(near_documents(docs).where("not kept").select("doc_id"), "near-copies"), "doc_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more, exactly or with a few words changed."""
    found = benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")).where("item_words >= 5")
    return without_ids(docs, stored(found.select("doc_id").distinct(), "benchmark-copies"), "doc_id")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the names of their kinds."""
    masked = F.col("doc").withField("text", F.col("masked_text")).withField("n_chars", F.char_length("masked_text").cast("long"))
    return find_personal_data(whole_rows(docs), text_col="doc.text").select(masked.alias("doc")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into context windows."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next one reads it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
