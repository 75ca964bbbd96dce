"""Write web pages as WARC archives, and read archives in parallel byte ranges.

Every record is a gzip member of its own. A reading task looks for the gzip magic number in its
range, accepts a place if what follows decompresses to a WARC header, and then goes from member
to member. It owns the records that start in its range, also where they end beyond it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import run_dir, stored

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SPLIT_BYTES = 32 << 20
ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark names it, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the least page_id with an equal payload of at least ``least_bytes``.

    It is null for that page itself and for all smaller payloads.
    """
    sized = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    repeated = sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = sized.join(repeated, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    return pages.join(stored(copies, "revisits"), "page_id", "left")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]) & 0xFF:02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else ID.format(refers_to),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str | None = None, html: str = "html", page_id: str = "page_id", url: str = "url", date: str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Write every page as a record and return the archives: (path, size).

    Each task writes one archive under a new name. Only archives of tasks that ended well are in
    the result, so what a lost or repeated task leaves behind is never read. Null html is an
    empty payload. By default the archives go to the shared checkpoint folder.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    source = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("payload"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "payload", "refers_to")]
                for row in zip(*columns, strict=True):
                    number, address, payload, original = (x.as_py() for x in row)
                    size += out.write(gzip.compress(record(number, address, payload.encode(), original, date), 6, mtime=0))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return stored(mark_revisits(source).mapInArrow(run, "path string, size long"), "archive-list")


RECORDS = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of gzipped WARC archives listed as (path, size), each exactly once.

    Columns are those of RECORDS. ``payload_bytes`` and ``payload_digest`` are those of the full
    payload, which a revisit record does not hold; its ``payload`` is null. An archive without
    records gives no rows. An archive that is itself stored inside a record without compression
    can be mistaken for records where a range starts within it.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", "size", F.explode(starts).alias("start"))
    n_ranges = archives.agg(F.sum(F.ceil(F.greatest("size", F.lit(1)) / split_bytes))).first()[0] or 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["path"])
                with system.open_input_file(path) as file:
                    yield from _batches(read_range(file, row["start"], min(row["size"], row["start"] + split_bytes)))

    return ranges.repartition(int(n_ranges)).mapInArrow(run, RECORDS)


def _batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string())) for n, k in (c.split() for c in RECORDS.split(", "))])
    rows: list[dict] = []
    size = 0
    for found in records:
        rows.append(found)
        size += len(found["payload"] or b"")
        if size > 8 * READ_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records whose gzip members start in bytes ``start`` to ``end`` of an archive."""
    at = _first_member(file, start, end)
    while at is not None and at < end:
        content, after = _member(file, at)
        if content.startswith(b"WARC/"):
            yield parse_record(content)
        at = after if file.read_at(3, after) == MAGIC else _first_member(file, after, end)


def _first_member(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first gzip member with a WARC header starts, from ``start`` to before ``end``."""
    at = start
    while at < end:
        data = file.read_at(READ_BYTES, at)
        found = data.find(MAGIC)
        while found >= 0 and at + found < end:
            if _is_record(file.read_at(4096, at + found)):
                return at + found
            found = data.find(MAGIC, found + 1)
        if len(data) < READ_BYTES:
            return None
        at += READ_BYTES - 2  # the magic number may lie across two reads
    return None


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 64).startswith(b"WARC/")
    except zlib.error:
        return False


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        data = file.read_at(READ_BYTES // 8, at)
        if not data:
            raise ValueError("archive ends within a record")
        parts.append(unpack.decompress(data))
        at += len(data)
    return b"".join(parts), at - len(unpack.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(payload)))
    else:
        payload, size = block, len(block)
    kept = fields.get("warc-type") != "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": payload_digest(payload) if kept else fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_bytes": len(payload) if kept else size,
        "payload": payload if kept else None,
    }
