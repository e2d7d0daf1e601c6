"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from accesslens.llm.hashing import text_slices
from accesslens.llm.tables import read_corpus_table

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these starts at the head of a run of digits; looking behind spares a retry from every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Characters of a bank account number (IBAN) by country, as registered.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
BASE_KINDS = KINDS[:4]
#: Score without any context.  Kinds at or above the threshold are reported wherever they stand.
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
#: Words that raise the score when they stand shortly before a span.
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social", "security", "identity", "national"),
}
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def luhn(digits: str) -> bool:
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def mod97(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache
def iban_rest(length: int) -> re.Pattern:
    """What follows the first four of ``length`` characters: groups of four, with or without spaces between."""
    groups, last = divmod(length - 4, 4)
    return re.compile(rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "") + r"\b")


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country says, whatever word follows."""
    for head in _IBAN_HEAD.finditer(text):
        length = IBAN_LENGTHS.get(head[0][:2])
        rest = length and iban_rest(length).match(text, head.end())
        if rest and mod97(text[head.start():rest.end()].replace(" ", "")):
            yield head.start(), rest.end()


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their at signs in linear time."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        before = text[free:sign]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else sign + 1
        sign = text.find("@", free)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right, kind by kind."""
    for start, end in emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in ibans(text):
        yield "iban", start, end
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, score)`` of everything reported, by start and then kind."""
    found = []
    for kind, start, end in proposals(text):
        before = text[max(0, start - CONTEXT_CHARS):start].lower()
        near = any(re.search(rf"\b{re.escape(w)}\b", before) for w in CONTEXT_WORDS[kind])
        score = min(1.0, BASE_SCORES[kind] + CONTEXT_BONUS * near)
        if score >= MIN_SCORE:
            found.append((start, end, kind, score))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def mask_spans(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """The text with every span, overlapping ones merged, replaced by the name of its kind."""
    out, free = [], 0
    for start, end, kind, _ in spans:
        if start >= free:
            out += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pii_spans`` (start, end, kind, score) and ``masked_text`` added.

    Offsets count code points of the whole text.  A null text stays null and has
    no spans.  Other columns pass through; columns of those two names are replaced.
    """
    def scan(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                spans = [find_spans(t) if t else [] for t in texts]
                masked = [mask_spans(t, s) if s else t for t, s in zip(texts, spans)]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(i) for i in range(part.num_columns - 1)),
                    pa.array([[{"start": a, "end": b, "kind": k, "score": x} for a, b, k, x in s] for s in spans],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))),
                    pa.array(masked, pa.string())], names=["kept", "pii_spans", "masked_text"])

    others = [c for c in docs.columns if c not in ("pii_spans", "masked_text")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("kept"), F.col(text_col).cast("string").alias("text"))
    spans = DataType.fromDDL("array<struct<start: long, end: long, kind: string, score: double>>")
    schema = StructType([rows.schema["kept"]]).add("pii_spans", spans).add("masked_text", "string")
    return rows.mapInArrow(scan, schema).select("kept.*", "pii_spans", "masked_text")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` digests the spans of the four base kinds, ``spans`` lists all
    of them, both as ``kind:start:end`` joined by commas.
    """
    found = find_personal_data(read_corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = "filter(pii_spans, x -> x.kind in ('email', 'ip', 'card', 'phone'))"
    return found.selectExpr(
        "doc_id", *(f"cast(size(filter(pii_spans, x -> x.kind = '{k}')) as long) n_{k}" for k in BASE_KINDS),
        f"sha2({listed.format(base)}, 256) base_sha256", f"{listed.format('pii_spans')} spans")
