"""Web pages written to and read from WARC 1.1 archives.

Large records are cut into segments: the first carries the record's headers,
continuation records name its identifier as their origin, and the last one
states the total length. Reading groups the continuations by origin, orders
them by segment number, checks the length and undoes the chunked transfer
coding. Archives are written and read by Spark, so any store it knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.session import shared_dir

#: Shorter payloads are stored again rather than referred to.
REVISIT_FROM = 1000
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8192
#: An archive has at most so many pages, fewer where pages are so long that it would pass about this size unpacked.
RECORDS_PER_FILE, FILE_BYTES = 5000, 64 << 20

RECORD_SCHEMA = ("record_id string, type string, uri string, refers_to string, payload_digest string,"
                 " origin string, segment int, total_length long, block binary")
PAGE_SCHEMA = "record_id string, type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP/1.1 chunked transfer coding."""
    chunks = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join([b"%x\r\n%b\r\n" % (len(c), c) for c in chunks]) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in headers.items() if v is not None], f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_records(page_id: int | None, serial: int, url: str | None, payload: bytes, response: int | None, date: str) -> Iterator[bytes]:
    """The records of one page; ``response`` is the page a revisit refers to, else None."""
    record_id = page_urn(page_id, serial)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()) or None,
               "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
    if response is not None:
        headers |= {"WARC-Refers-To": page_urn(response, None),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record("revisit", headers, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(segments) == 1:
        yield _record("response", headers, block)
        return
    yield _record("response", headers | {"WARC-Segment-Number": "1"}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record("continuation", {
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}{number}')}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": str(number),
            "WARC-Segment-Total-Length": str(len(block)) if number == len(segments) else None}, segment)


def page_urn(page_id: int | None, serial: int | None) -> str:
    """Names a page's record; the serial number tells rows apart that repeat a page."""
    return f"<urn:page:{'' if page_id is None else page_id}{'' if serial is None else f':{serial}'}>"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed archives below ``path``.

    Of pages with equal html of ``REVISIT_FROM`` bytes or more, the one with the
    largest page_id is stored and the others are revisits of it. NULL html
    counts as empty; rows that repeat the stored page are stored each, and so
    are pages without an id when no equal page has one.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= REVISIT_FROM, F.sha1("payload")))
    # Only digests that occur again go into the join, so copies are summed up before they meet.
    again = (pages.where("digest is not null").groupBy("digest")
             .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = pages.join(again, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("response"),
        F.monotonically_increasing_id().alias("serial"))

    def write(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                records = [b"".join(page_records(r["page_id"], r["serial"], r["url"], r["payload"], r["response"], date))
                           for r in batch.slice(part, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([r[:-2] for r in records], pa.binary())], names=["record"])

    length = pages.agg(F.avg(F.length("payload"))).first()[0] or 0
    each = max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / max(length, 1))))
    # The text writer copies the bytes as they are and adds each record's last line break.
    (rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n").option("maxRecordsPerFile", each).text(path, compression="gzip"))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, unpacked one at a time."""
    packed = content[:2] == b"\x1f\x8b"
    with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 17) if packed else io.BytesIO(content) as archive:
        while archive.readline():  # the version
            lines = iter(lambda: archive.readline().decode("utf-8", "replace").rstrip("\r\n"), "")
            headers = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
            yield headers, archive.read(int(headers["content-length"]))
            archive.read(4)


def read_records(spark, path: str) -> DataFrame:
    """All records of the archives below ``path``, segments still apart."""
    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(content.as_py()):
                    get = headers.get
                    rows.append((get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"),
                                 get("warc-payload-digest"), get("warc-segment-origin-id"),
                                 int(get("warc-segment-number", 0)), int(get("warc-segment-total-length", 0)), block))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(",")]

    def batch_of(rows):
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """Records with their segments put together, as an array of blocks in order.

    Only segmented records are moved. A record with a missing or repeated
    segment, or not of the stated total length, has NULL blocks.
    """
    whole = records.where("segment = 0").select("record_id", "type", "uri", "refers_to", "payload_digest", F.array("block").alias("blocks"))
    first = F.col("segment") == 1
    parts = (records.where("segment > 0").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
             .agg(*[F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "uri", "refers_to", "payload_digest")],
                  F.max("total_length").alias("total"), F.max("segment").alias("last"), F.sum(F.length("block")).alias("length"),
                  F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    complete = (F.size("parts") == F.col("last")) & (F.size(F.array_distinct("parts.segment")) == F.col("last")) & (F.col("length") == F.col("total"))
    return whole.union(parts.select("record_id", "type", "uri", "refers_to", "payload_digest",
                                    F.when(complete, F.col("parts.block")).alias("blocks")))


def decode_pages(records: DataFrame) -> DataFrame:
    """Payload, its length and SHA-1 (hexadecimal) of reassembled HTTP records.

    A revisit has no payload of its own: length and digest are those its headers
    state. A damaged record has NULL in all three.
    """
    def decode(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = [decoded(*r.values()) for r in batch.slice(part, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def decoded(record_id, kind, uri, refers_to, digest, blocks):
        if blocks is None:
            return record_id, kind, uri, refers_to, None, None, None
        head, body = b"".join(blocks).split(b"\r\n\r\n", 1)
        headers = {k.strip().lower(): v.strip() for k, v in (line.split(b":", 1) for line in head.split(b"\r\n")[1:])}
        if kind == "revisit":
            stated = base64.b32decode(digest.removeprefix("sha1:")).hex()
            return record_id, kind, uri, refers_to, None, int(headers[b"content-length"]), stated
        payload = dechunked(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
        return record_id, kind, uri, refers_to, payload, len(payload), hashlib.sha1(payload).hexdigest()

    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in PAGE_SCHEMA.split(",")]
    return records.mapInArrow(decode, PAGE_SCHEMA)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """All pages written to archives and read back: length and digest of the payload, and what revisits refer to."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    found = decode_pages(reassemble(read_records(spark, path)))
    return found.select(F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+)', 1) as long)").alias("page_id"),
                        "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                        F.expr("try_cast(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+)', 1) as long)").alias("refers_to"))
