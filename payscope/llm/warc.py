"""Web archives of stored pages: writing them in segments, and putting them together again.

Files follow the WARC format. Payloads are sent in HTTP's chunked framing, and
a record that would exceed the segment size goes on in continuation records.
Pages with equal payloads are stored once, the others refer to that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import shared_folder, stored

END = b"\r\n\r\n"
VERSION = b"WARC/1.1"
CHUNK = 8192
#: Bytes of records that are passed on together when archives are read, about.
BATCH_BYTES = 8_000_000
RECORD = ("record_id string, page_id long, uri string, record_type string, refers_to long, "
          "segment int, total long, digest string, block binary")
PAGE = ("page_id long, uri string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in HTTP/1.1 chunked framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for at in range(0, len(payload), size)
             if (part := payload[at:at + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(framed: bytes) -> bytes:
    """The payload of a chunked body; raises on a broken frame."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        parts.append(framed[at:at + size])
        if len(parts[-1]) != size or framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as stated")
        at += size + 2


def headers(*lines: tuple[str, object]) -> bytes:
    return VERSION + b"".join(b"\r\n%b: %b" % (k.encode(), str(v).encode()) for k, v in lines
                              if v is not None) + END


def page_records(page_id: int | None, uri: str, payload: bytes, refers_to: int | None,
                 segment_bytes: int, record: str) -> Iterator[bytes]:
    """The WARC records of one page, without the line breaks that close a record."""
    uri = re.sub(r"[\r\n]+", " ", uri or "")
    common = [("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
              ("Page-ID", page_id), ("Content-Type", "application/http;msgtype=response")]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\n"
    if refers_to is not None:
        block = http + b"Content-Length: %d" % len(payload) + END
        yield headers(("WARC-Type", "revisit"), ("WARC-Record-ID", record), *common,
                      ("WARC-Refers-To-Page", refers_to), ("Content-Length", len(block))) + block
        return
    block = http + b"Transfer-Encoding: chunked" + END + chunked(payload)
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    split = len(parts) > 1
    yield headers(("WARC-Type", "response"), ("WARC-Record-ID", record), *common,
                  ("WARC-Segment-Number", 1 if split else None),
                  ("Content-Length", len(parts[0]))) + parts[0]
    for n, part in enumerate(parts[1:], 2):
        yield headers(("WARC-Type", "continuation"), ("WARC-Record-ID", f"{record[:-1]}:{n}>"),
                      ("WARC-Segment-Origin-ID", record), ("WARC-Segment-Number", n),
                      ("WARC-Segment-Total-Length", len(block) if n == len(parts) else None),
                      ("Content-Length", len(part))) + part


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 65_536,
                   min_revisit_bytes: int = 0, records_per_file: int = 5_000) -> None:
    """Write ``pages`` (``page_id, url, html``) as compressed WARC files to the new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is written in full and the others refer to it. A
    null html is an empty payload. A file holds at most ``records_per_file``
    records of ``segment_bytes`` each, however long the pages are. Pages without an id are always written in
    full; so are repeated rows of the page that others refer to.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(html).alias("__sha"), F.octet_length(html).alias("__size")) \
        .where(F.col("page_id").isNotNull() & (F.col("__size") >= min_revisit_bytes))
    # One row per payload that occurs more than once; a frequent payload is reduced before the shuffle.
    kept = keys.groupBy("__sha").agg(F.max("page_id").alias("refers_to"),
                                     F.min("page_id").alias("__first")) \
        .where("refers_to > __first").drop("__first")
    revisits = keys.join(kept, "__sha").where("page_id < refers_to") \
        .select("page_id", "refers_to").distinct()
    rows = pages.select("page_id", "url", html.alias("html")).join(revisits, "page_id", "left") \
        .select("page_id", "url", "html", "refers_to", F.monotonically_increasing_id().alias("n"))
    run_id = uuid.uuid4().hex[:12]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [r for page, url, data, ref, n in zip(
                    *(c.to_pylist() for c in part.columns), strict=True)
                    for r in page_records(page, url, data, ref, segment_bytes,
                                          f"<urn:archive:{run_id}:{n}>")]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["value"])

    # Text files hold the bytes as they are; the line separator is what closes a record.
    rows.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write \
        .option("lineSep", END.decode()).option("maxRecordsPerFile", records_per_file) \
        .option("compression", "gzip").text(folder)


def parse_archive(file: BinaryIO) -> Iterator[dict]:
    """The records of one archive file, read one at a time; lengths decide where a record ends."""
    while line := file.readline():
        if line.rstrip(b"\r\n") != VERSION:
            raise ValueError(f"no record starts with {line[:40]!r}")
        head = {}
        while line := file.readline().rstrip(b"\r\n"):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = file.read(int(head["Content-Length"]))
        if len(block) < int(head["Content-Length"]) or file.read(len(END)) != END:
            raise ValueError(f"the record {head.get('WARC-Record-ID')} is not as long as stated")

        def number(key: str, head: dict = head) -> int | None:
            return int(head[key]) if key in head else None

        yield {"record_id": head.get("WARC-Segment-Origin-ID", head.get("WARC-Record-ID")),
               "page_id": number("Page-ID"), "uri": head.get("WARC-Target-URI"),
               "record_type": head.get("WARC-Type"), "refers_to": number("WARC-Refers-To-Page"),
               "segment": number("WARC-Segment-Number"), "total": number("WARC-Segment-Total-Length"),
               "digest": head.get("WARC-Payload-Digest", "").removeprefix("sha1:"), "block": block}


def decode_page(record: dict) -> dict:
    """A page from its whole record; a payload that does not match its digest raises."""
    http, _, body = record["block"].partition(END)
    if record["record_type"] == "revisit":
        payload, size = None, int(re.search(rb"Content-Length: (\d+)", http)[1])
    else:
        payload = dechunked(body)
        size = len(payload)
        if sha1_base32(payload) != record["digest"]:
            raise ValueError(f"the payload of {record['record_id']} does not match its digest")
    return {**{k: record[k] for k in ("page_id", "uri", "record_type", "refers_to")},
            "payload_bytes": size, "payload_digest": record["digest"], "payload": payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages in the archives of ``folder``, one row per response or revisit record.

    Continuation records may lie in any file: they are grouped by the record
    they continue, put in order and checked against the total length.
    ``payload`` is null for revisits, and everywhere without ``with_payload``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    page_type = pa.struct([("page_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("payload", pa.binary())])
    part_type = pa.struct([("record_id", pa.string()), ("page_id", pa.int64()), ("uri", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("segment", pa.int32()), ("total", pa.int64()), ("digest", pa.string()),
                           ("block", pa.binary())])

    def finish(record: dict) -> dict:
        page = decode_page(record)
        return page if with_payload else {**page, "payload": None}

    def batch_of(pages: list, parts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pages, page_type), pa.array(parts, part_type)],
                                          names=["page", "part"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                pages, parts, size = [], [], 0
                for record in parse_archive(gzip.open(io.BytesIO(content.as_py()))):
                    whole = record["segment"] is None
                    size += len(record["block"])
                    pages.append(finish(record) if whole else None)
                    parts.append(None if whole else record)
                    if len(pages) == 512 or size > BATCH_BYTES:
                        yield batch_of(pages, parts)
                        pages, parts, size = [], [], 0
                yield batch_of(pages, parts)

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in batch.column(0).to_pylist():
                block = b"".join(p["block"] for p in parts)
                if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) \
                        or parts[-1]["total"] != len(block):
                    raise ValueError(f"segments of {parts[0]['record_id']} are missing")
                page = finish({**parts[0], "block": block})
                yield pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(
                    page.values(), page_type, strict=True)], names=list(page))

    shape = ", ".join(f.replace(" ", ": ", 1) for f in PAGE.split(", "))
    part_shape = ", ".join(f.replace(" ", ": ", 1) for f in RECORD.split(", "))
    parsed = files.select("content").mapInArrow(parse, f"page struct<{shape}>, part struct<{part_shape}>")
    parsed = stored(parsed, "archive-records")
    # A group is one page: as large as its payload, whatever the number of pages.
    parts = parsed.where("part is not null").groupBy("part.record_id").agg(F.array_sort(
        F.collect_list(F.struct("part.segment", *[f"part.{c.split()[0]}" for c in RECORD.split(", ")
                                                  if not c.startswith("segment")]))).alias("parts"))
    return parsed.where("page is not null").select("page.*").unionByName(
        parts.select("parts").mapInArrow(join_parts, PAGE))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` in the shared folder and read them back, without the payloads."""
    spark = pages.sparkSession
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return read_archives(spark, folder, with_payload=False).drop("payload")
