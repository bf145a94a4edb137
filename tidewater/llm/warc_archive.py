"""Web archives: one gzip stream per file made into one gzip member per record.

An archive compressed as a single stream can only be read from its start.
``normalize`` inflates each such file once, writes every record as a gzip
member of its own, and beside it a sidecar index with a line ``offset length``
per record, so that a reader can fetch any record alone.

Pages with equal payloads are stored once: the smallest page id has the
response, the others are revisit records that refer to it. NULL payloads are
empty ones. A row that repeats the id of the response is a response itself;
rows that share an id but not their payload are told apart by the payload.
A NULL URL is written as a URN of the page's id; rows without an id sort last
and are kept, too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import delete_file, new_folder, open_file, open_new_file, stored

# Bytes read from a compressed stream at a time.
CHUNK = 1 << 20

RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id, url: str | None, payload: bytes, refers_to, original: int, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with HTTP headers only."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {original}\r\n\r\n"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        headers += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
        payload = b""
    block = http.encode() + payload
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _page_id(urn: str | None) -> int | None:
    value = (urn or "").strip("<>").rpartition(":")[2]
    return None if value in ("", "None") else int(value)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs if name}


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORDS_SCHEMA`` from one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    kind = warc["warc-type"]
    digest = payload_digest(payload) if kind == "response" else warc["warc-payload-digest"].partition(":")[2]
    size = int(_headers(http)["content-length"])
    return _page_id(warc["warc-record-id"]), size, digest, kind, _page_id(warc.get("warc-refers-to")), payload


def inflated_records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip file of one or many members, holding one record at a time."""
    inflate, held = zlib.decompressobj(31), bytearray()
    needed = None
    while True:
        chunk = stream.read(CHUNK)
        if not chunk:
            break
        while chunk:
            held += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        at = 0
        while True:
            if needed is None and (end := held.find(b"\r\n\r\n", at)) >= 0:
                needed = end + 4 - at + int(_headers(held[at:end])["content-length"]) + 4
            if needed is None or len(held) - at < needed:
                break
            yield bytes(held[at : at + needed])
            at, needed = at + needed, None
        del held[:at]
    if held:
        raise ValueError("the archive ends inside a record")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` (NULL for responses).

    Only digests and ids are grouped; payloads are joined with the pages that
    repeat an earlier one.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    digests = rows.where(F.octet_length("payload") >= min_bytes).select("page_id", "sha1")
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeats = stored(
        digests.join(first.where("n > 1"), "sha1")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "sha1", "refers_to")
        .distinct(),
        "revisits",
    )
    return rows.join(repeats, ["page_id", "sha1"], "left").drop("sha1")


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``with_revisits`` rows as one gzip stream; returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        deflate, out = zlib.compressobj(6, zlib.DEFLATED, 31), None
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                page_id, url, payload, refers_to = (v.as_py() for v in row)
                out = out or open_new_file(path)
                out.write(
                    deflate.compress(record_bytes(page_id, url, payload, refers_to, len(payload), date))
                )
        if out:
            out.write(deflate.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(pages.mapInArrow(write, "path string"), "warc_streams")


def _one_task_per_file(files: DataFrame) -> DataFrame:
    paths = files.count()  # a file holds a whole partition, so there are few
    return files.repartitionByRange(max(paths, 1), "path")


def normalize(files: DataFrame, folder: str, delete_source: bool = False) -> DataFrame:
    """Rewrite each archive in ``path`` with a gzip member per record and a sidecar index.

    Returns ``path``, ``index_path``, ``source`` and ``records``. Interrupted tasks leave files
    that no row names. ``delete_source`` is for streams the caller wrote itself.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                offset = records = 0
                with open_file(source) as stream, open_new_file(path) as out, open_new_file(path + ".idx") as index:
                    for record in inflated_records(stream):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        index.write(b"%d %d\n" % (offset, len(member)))
                        offset, records = offset + len(member), records + 1
                yield pa.RecordBatch.from_pydict(
                    {"path": [path], "index_path": [path + ".idx"], "source": [source], "records": [records]}
                )

    done = _one_task_per_file(files).mapInArrow(
        rewrite, "path string, index_path string, source string, records long"
    )
    done = stored(done, "warc_members")
    if delete_source:
        done.select("source").foreach(lambda row: delete_file(row.source))
    return done


def read_members(files: DataFrame) -> DataFrame:
    """All records of normalised archives, each fetched by its index entry."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

        for batch in batches:
            for path, index_path in zip(batch["path"].to_pylist(), batch["index_path"].to_pylist()):
                rows, held = [], 0
                with open_file(path) as archive, open_file(index_path) as index:
                    for line in index.read().splitlines():
                        offset, length = map(int, line.split())
                        archive.seek(offset)
                        rows.append(parse_record(zlib.decompress(archive.read(length), 31)))
                        held += len(rows[-1][-1])
                        if held > 8 << 20 or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return _one_task_per_file(files.select("path", "index_path")).mapInArrow(read, RECORDS_SCHEMA)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives, normalise them, and return their files."""
    spark = pages.sparkSession
    streams = write_streams(with_revisits(pages, min_bytes), new_folder(spark, "warc_stream"))
    return normalize(streams, new_folder(spark, "warc"), delete_source=True)
