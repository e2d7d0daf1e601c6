"""Language identification by string kernels.

Two texts are compared by the byte n-grams of one to three bytes that occur in
both (a blended-spectrum presence kernel).  The kernel against a set of landmark
texts gives Nystroem features, on which one ridge regression per language is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accesslens.llm.hashing import string_buffers, text_slices
from accesslens.llm.tables import read_corpus_table

UNKNOWN = "und"
MAX_GRAM = 3
GRAM_BITS = 14
#: Labelled texts per language that the model is fitted on at most, and how many of them are landmarks.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-2
#: Texts are compared in pieces of this size, since a very long text holds almost every n-gram.
PIECE_BYTES = 2048
PIECES_AT_ONCE = 256

# Bytes as the kernel sees them: lower-case letters and bytes of longer characters; all else is a gap.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def text_pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into equal pieces of about ``PIECE_BYTES``: their bounds, and each text's first piece."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PIECE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = offsets[owner] + sizes[owner] * (np.arange(len(owner)) - first[owner]) // counts[owner]
    return np.append(starts, offsets[-1]), first


def gram_presence(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 0 and 1 per piece: which hashed n-grams it holds."""
    chars = _LETTERS[chars[bounds[0]:bounds[-1]]].astype(np.uint32)
    pieces = len(bounds) - 1
    row = np.repeat(np.arange(pieces), np.diff(bounds))
    present = np.zeros((pieces, 1 << GRAM_BITS), np.float32)
    flat, code = present.reshape(-1), np.zeros(len(chars), np.uint32)
    for n in range(1, MAX_GRAM + 1):
        if len(chars) < n:
            break
        code = code[:len(chars) - n + 1] * np.uint32(256) + chars[n - 1:]
        inside = row[:len(code)] == row[n - 1:]
        cell = (code + np.uint32(n << 28)) * np.uint32(2654435769) >> np.uint32(32 - GRAM_BITS)
        flat[(row[:len(code)] << GRAM_BITS)[inside] + cell[inside]] = 1
    return present


def has_letters(texts: pa.Array) -> np.ndarray:
    chars, offsets = string_buffers(texts)
    ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[chars] != 0x20) & (chars < 128))])[offsets]
    found = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-grams x landmarks, columns of unit length
    weights: np.ndarray    # landmarks x languages

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Mean over each text's pieces: about 1 for its language and 0 for others."""
        chars, offsets = string_buffers(texts)
        bounds, first = text_pieces(offsets)
        found = []
        for at in range(0, len(bounds) - 1, PIECES_AT_ONCE):
            present = gram_presence(chars, bounds[at:at + PIECES_AT_ONCE + 1])
            norm = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
            found.append((present @ self.landmarks) / norm @ self.weights)
        return np.add.reduceat(np.concatenate(found), first[:-1]) / np.diff(first)[:, None]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                  seed: int = 3) -> LanguageModel | None:
    """Fit on at most ``SAMPLE_PER_LANGUAGE`` labelled texts per language, chosen by a hash of the id.

    Rows without id, label or letters are not used; without any other row there is
    no model.  Texts are read only once they are chosen, so a language of which
    many texts are null is learned from fewer.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label"))
    labelled = rows.where("id is not null and label is not null").select("id", "label", F.xxhash64(F.lit(seed), "id").alias("draw"))
    counts = F.broadcast(labelled.groupBy("label").agg(F.count("*").alias("n")))  # a row per language
    # Ranked are about four times as many rows as are needed, however many there are.
    few = labelled.join(counts, "label").where((F.col("draw") / 2.0 ** 64 + 0.5) * F.col("n") < 4 * SAMPLE_PER_LANGUAGE)
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    chosen = few.select("id", "label", place.alias("place")).where(F.col("place") <= SAMPLE_PER_LANGUAGE)

    def to_bits(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                chars, offsets = string_buffers(part.column("text"))
                bounds, first = text_pieces(offsets)
                one = first[:-1] + part.column("place").to_numpy() % np.diff(first)  # one piece of each text
                bits = [np.packbits(gram_presence(chars, bounds[i:i + 2]) > 0) for i in one]
                keep = pa.array(has_letters(part.column("text")))
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "place": part.column("place"),
                                                  "bits": pa.array([b.tobytes() for b in bits], pa.binary())}).filter(keep)

    # At most SAMPLE_PER_LANGUAGE rows of id and label per language, so no text is moved to find its label.
    sample = (rows.select("id", "text").join(F.broadcast(chosen), "id").select("text", "label", "place")
              .mapInArrow(to_bits, "label string, place int, bits binary").toPandas().sort_values(["place", "label", "bits"]))
    if sample.empty:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(sample.bits), np.uint8).reshape(len(sample), -1), axis=1).astype(np.float32)
    present /= np.linalg.norm(present, axis=1, keepdims=True)
    languages = sorted(sample.label.unique())
    landmarks = present[(sample.groupby("label").cumcount() < LANDMARKS_PER_LANGUAGE).to_numpy()]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = (present @ landmarks.T).astype(np.float64) @ root
    answers = (sample.label.to_numpy()[:, None] == np.array(languages)).astype(np.float64)
    size = np.sqrt(len(sample) / answers.sum(0) / len(languages))[answers.argmax(1)][:, None]  # languages weigh alike
    solved = np.linalg.solve((features * size).T @ (features * size) + RIDGE * np.eye(len(root)), (features * size).T @ (answers * size))
    return LanguageModel(languages, landmarks.T.astype(np.float32), (root @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added; columns of those names are replaced.

    Null texts and texts without letters, and all texts if there is no model, are
    ``und`` with score 0.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and (model.languages, model.landmarks, model.weights))

    def predict(batches):
        known = shared.value and LanguageModel(*shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                pred, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if known:
                    found = known.scores(part.column("text"))
                    sure = has_letters(part.column("text"))
                    pred[sure] = np.array(known.languages, object)[found.argmax(1)][sure]
                    score[sure] = np.clip(found.max(1), 0, 1)[sure]
                yield pa.RecordBatch.from_arrays([part.column("kept"), pa.array(pred, pa.string()), pa.array(score)],
                                                 names=["kept", "lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("kept"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(predict, StructType([rows.schema["kept"]]).add("lang_pred", "string").add("score", "double"))
            .select("kept.*", "lang_pred", "score"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
