"""Fill-in-the-middle training texts: a text's middle is moved to its end, behind markers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.hashing import text_slices
from accesslens.llm.tables import read_corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percent of the texts that are rearranged, and of these the share whose suffix comes first.
RATE, SUFFIX_FIRST_RATE = 100, 50


def random_numbers(id_col: str, seed: int) -> Column:
    """Four numbers below 2**32 that the seed and the id alone decide; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def line_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of all texts in a row, each with its line end, the text each belongs to and its place there."""
    pieces = pc.split_pattern(texts, "\n")
    lines, parent = pc.list_flatten(pieces), pc.list_parent_indices(pieces).to_numpy()
    last = np.append(parent[1:] != parent[:-1], True)[:len(parent)]  # what follows a text's last line end
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), pa.scalar("", lines.type), pa.scalar("\n", lines.type)), pa.scalar("", lines.type))
    real = ~last | (pc.binary_length(lines).to_numpy() > 0)
    lines, parent = lines.filter(pa.array(real)), parent[real]
    return lines, parent, np.arange(len(parent)) - np.searchsorted(parent, parent)


def joined(lines: pa.Array, parent: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen lines of each text put together again; texts without any are empty."""
    ends = np.searchsorted(parent[chosen], np.arange(texts + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, lines.filter(pa.array(chosen))), pa.scalar("", lines.type))


def rearranged(texts: pa.Array, random: np.ndarray, rate: int, suffix_first_rate: int) -> pa.RecordBatch:
    """``n, form, prefix_chars, middle_chars, output`` of every text of a batch."""
    lines, parent, ordinal = line_units(texts)
    n = np.bincount(parent, minlength=len(texts)).astype(np.int64)
    cuts = np.sort(random[:, :2] % (n[:, None] + 1), axis=1)
    prefix, middle, suffix = (joined(lines, parent, chosen, len(texts)) for chosen in (
        ordinal < cuts[parent, 0], (ordinal >= cuts[parent, 0]) & (ordinal < cuts[parent, 1]), ordinal >= cuts[parent, 1]))
    marked = np.zeros(len(texts), bool)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (random[:, 2] % 100 >= rate))
    suffix_first = pa.array(random[:, 3] % 100 < suffix_first_rate)
    p, s, m, nothing = (pa.scalar(x, texts.type) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    output = pc.if_else(plain, texts, pc.if_else(
        suffix_first, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)))
    return pa.RecordBatch.from_pydict({
        "n": n, "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, None, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, None, pc.utf8_length(middle).cast(pa.int64())), "output": output.cast(pa.string())})


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, rate: int = RATE,
                   suffix_first_rate: int = SUFFIX_FIRST_RATE) -> DataFrame:
    """One row per document: ``id_col, n, form, prefix_chars, middle_chars, output``.

    A text is cut into ``n`` lines, each with its line end, and at two places between
    them into prefix, middle and suffix.  Form ``psm`` reads ``<P>`` prefix ``<S>``
    suffix ``<M>`` middle, form ``spm`` ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.  The
    id and the seed alone decide the cuts and the form, so repeated ids are cut by
    the same numbers.  Texts that are null, empty or contain a marker, and those
    beyond ``rate`` percent, stay as they are (form ``plain``; a null text becomes an
    empty one).
    """
    def transform(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                random = part.column("random").flatten().to_numpy().reshape(-1, 4)
                made = rearranged(part.column("text").cast(pa.large_string()), random, rate, suffix_first_rate)
                yield pa.RecordBatch.from_arrays([part.column("id"), *made.columns], names=["id", *made.schema.names])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       random_numbers(id_col, seed).alias("random"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(transform, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The text behind an output of :func:`fill_in_middle`."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` rearranged, with digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(read_corpus_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
