"""Web archives: writing pages as WARC records, and reading them back whole.

Long records are cut into segments, as the format allows. Reading groups the continuation
records by the identifier of their origin, orders them by segment number, verifies the total
length and decodes the chunked transfer framing of the HTTP message inside.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.llm.common import by_size

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, segment long, total_length long, block binary")
PAGES = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
         "payload_bytes long, payload binary, complete boolean")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing, or None where the framing is broken."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2 + size + 2
        if size == 0:
            return b"".join(out)
        if body[at - 2:at] != b"\r\n":
            return None
        out.append(body[end + 2:at - 2])
    return None


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the two line ends that close it. Headers that are None are left out."""
    lines = [f"{k}: {re.sub('[\x00-\x1f]', '', str(v))}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, segment_bytes: int = 65_536,
                date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped archives in ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    page_id is a response and the others revisit it, naming the payload's digest and length. Null
    html is an empty payload. Repeated rows are written as often as they occur, and pages without
    page_id are responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "digest": F.sha1("payload"),
        "content": F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha2("payload", 256))})
    first = rows.where("content IS NOT NULL").groupBy("content").agg(
        F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def write(batches):
        for batch in by_size(batches, "payload"):
            out = []
            for row in batch.to_pylist():
                name = lambda page_id: f"<urn:page:{page_id}:{row['digest']}>"
                own = name(row["page_id"])
                head = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": row["url"],
                        "WARC-Payload-Digest": f"sha1:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
                if row["response_id"] not in (None, row["page_id"]) and row["page_id"] is not None:
                    head |= {"WARC-Type": "revisit", "WARC-Refers-To": name(row["response_id"]),
                             "WARC-Payload-Length": len(row["payload"]),
                             "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    out.append(record(head, b""))
                    continue
                block = HTTP + chunked(row["payload"])
                if len(block) <= segment_bytes:
                    out.append(record(head, block))
                    continue
                for k, at in enumerate(range(0, len(block), segment_bytes), 1):
                    last = at + segment_bytes >= len(block)
                    if k > 1:
                        head = {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{k}>", "WARC-Date": date,
                                "WARC-Segment-Origin-ID": own,
                                "WARC-Segment-Total-Length": len(block) if last else None}
                    out.append(record(head | {"WARC-Segment-Number": k}, block[at:at + segment_bytes]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    # The text writer puts the bytes of a string as they are, and the line end that closes a record.
    (rows.join(first, "content", "left").select("page_id", "url", "payload", "digest", "response_id")
     .mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 1000).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").strip().split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(headers.get("content-length", 0))
        yield headers, archive[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``. ``record_id`` is the origin's for continuations."""
    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for h, block in parse_records(gzip.decompress(content.as_py())):
                    number = h.get("warc-segment-number")
                    total, length = h.get("warc-segment-total-length"), h.get("warc-payload-length")
                    rows.append((h.get("warc-segment-origin-id") or h.get("warc-record-id"), h.get("warc-type"),
                                 h.get("warc-refers-to"), h.get("warc-target-uri"),
                                 h.get("warc-payload-digest", "").removeprefix("sha1:") or None, length and int(length),
                                 number and int(number), total and int(total), block))
                    size += len(block)
                    if size > 4 << 20:
                        yield _batch(rows, RECORDS)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, RECORDS)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
            .mapInArrow(parse, RECORDS))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], types[t]) for k, (_, t) in enumerate(fields)], [n for n, _ in fields])


def _page(first: dict, block: bytes, whole: bool) -> tuple:
    """A row of PAGES from a record's first segment and its full block."""
    known = (first["record_id"], first["record_type"], first["refers_to"], first["target_uri"])
    if first["record_type"] == "revisit":
        return *known, first["payload_digest"], first["payload_bytes"], b"", whole
    head, _, body = block.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    good = whole and payload is not None
    payload = payload if good else body
    return *known, hashlib.sha1(payload).hexdigest(), len(payload), payload, good


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives, with segmented records put together.

    ``complete`` is false where segments are missing, the total length differs or the framing
    is broken; the payload is then what was found. A revisit has no payload of its own, but the digest and
    length that its record names for it (null where it names none). Only segments are shuffled. A record written
    several times comes back as often.
    """
    records = read_records(spark, path)

    def whole(batches):
        for batch in by_size(batches, "block"):
            yield _batch([_page(r, r["block"], True) for r in batch.to_pylist()], PAGES)

    def reassemble(batches):
        origin: list[dict] = []

        def close():
            numbers = {r["segment"]: r for r in origin}
            block = b"".join(numbers[k]["block"] for k in sorted(numbers))
            total = max((r["total_length"] or 0 for r in origin), default=0)
            good = sorted(numbers) == list(range(1, len(numbers) + 1)) and len(block) == total
            first = numbers[min(numbers)]
            copies = sum(r["segment"] == first["segment"] for r in origin)
            return _batch([_page(first, block, good)] * copies, PAGES)

        for batch in by_size(batches, "block"):
            for row in batch.to_pylist():
                if origin and origin[0]["record_id"] != row["record_id"]:
                    yield close()
                    origin = []
                origin.append(row)
        if origin:
            yield close()

    parts = records.where("segment IS NOT NULL").repartition("record_id").sortWithinPartitions("record_id", "segment")
    return records.where("segment IS NULL").mapInArrow(whole, PAGES).union(parts.mapInArrow(reassemble, PAGES))


def page_report(read: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to (a page_id) of each page."""
    number = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+):", 1).try_cast("long").alias(column)
    return read.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
