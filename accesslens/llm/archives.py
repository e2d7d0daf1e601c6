"""WARC archives in which a payload is stored once and later captures refer to it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.sketches import id_plane, may_be_in
from accesslens.llm.tables import read_corpus_table
from accesslens.plans.workspace import new_folder, stored

#: Compressed bytes after which an archive file is complete.
FILE_BYTES = 32 << 20
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = re.compile(r"<urn:page:(-?[0-9]+)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload; without the final blank lines."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~')}")
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block


def archive_file(records: list[bytes], date: str) -> bytes:
    """A file of gzip members, one per record, behind a record that describes the file."""
    fields = b"software: accesslens\r\nformat: WARC File Format 1.1\r\n"
    name = uuid.uuid5(uuid.NAMESPACE_URL, hashlib.sha1(records[0]).hexdigest())
    info = "\r\n".join(["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{name}>", f"WARC-Date: {date}",
                        "Content-Type: application/warc-fields", f"Content-Length: {len(fields)}"]).encode() + b"\r\n\r\n" + fields
    return gzip.compress(info + _RECORD_END, mtime=0) + b"".join(records)


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record."""
    while stream.readline():
        headers = read_headers(stream)
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        stream.read(len(_RECORD_END))
        block.readline()
        yield headers, read_headers(block), block.read()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_payload: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per page as WARC files under ``path``.

    Every record is a gzip member of its own, so it can be read from its offset alone;
    files hold about ``file_bytes`` and begin with a ``warcinfo`` record.  Of pages with equal
    payloads of at least ``min_payload`` bytes the one with the largest id becomes the
    response, the others revisit records that refer to it.  Only ids and digests are
    grouped; apart from pages that may be revisits no payload is shuffled.  A null html is
    an empty payload, a null url leaves its header out.  Pages without id and all rows that
    repeat the largest id of a payload are responses.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    date = rows.sparkSession.range(1).select(F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    headers = stored(rows.where(F.octet_length("payload") >= min_payload).select("id", "digest"), "page-digests")
    originals = headers.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(headers.join(originals, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct(), "revisits")

    def render(batches):
        records, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                for page in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    records.append(gzip.compress(warc_record(*page, date) + _RECORD_END, mtime=0))
                    size += len(records[-1])
                    if size >= file_bytes:
                        yield as_line(archive_file(records, date))
                        records, size = [], 0
        if records:
            yield as_line(archive_file(records, date))

    def as_line(content: bytes) -> pa.RecordBatch:
        # The writer ends each line with a zero byte, which is also how a gzip member of less
        # than 16 MB ends; behind a larger one stands an empty member.
        content = content if content[-1] == 0 else content + gzip.compress(b"", mtime=0)
        return pa.RecordBatch.from_pydict({"value": pa.array([content[:-1]], pa.binary())})

    maybe = may_be_in(id_plane(revisits.select("id")), "id")
    columns = ["id", "url", "payload", "refers_to"]
    placed = (rows.where(~maybe).withColumn("refers_to", F.lit(None).cast("long")).select(columns)
              .union(rows.where(maybe).join(revisits, ["id", "digest"], "left").select(columns)))
    (placed.mapInArrow(render, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; ``payload`` is null for revisit records.

    Size and digest of a response are taken from its payload, those of a revisit
    from its headers.
    """
    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for headers, http, payload in warc_records(stream):
                        if headers["warc-type"] == "warcinfo":
                            continue
                        new = headers["warc-type"] == "response"
                        ids = [_PAGE_ID.fullmatch(headers.get(h, "")) for h in ("warc-record-id", "warc-refers-to")]
                        yield pa.RecordBatch.from_pydict({
                            "page_id": pa.array([ids[0] and int(ids[0][1])], pa.int64()),
                            "payload_bytes": pa.array([len(payload) if new else int(http["content-length"])], pa.int64()),
                            "payload_digest": [payload_digest(payload) if new else headers["warc-payload-digest"].removeprefix("sha1:")],
                            "record_type": [headers["warc-type"]], "refers_to": pa.array([ids[1] and int(ids[1][1])], pa.int64()),
                            "url": pa.array([headers.get("warc-target-uri")], pa.string()), "payload": pa.array([payload if new else None], pa.binary())})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
            .mapInArrow(parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records read back from the archives."""
    path = new_folder(spark, "archives")
    write_archives(read_corpus_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")
