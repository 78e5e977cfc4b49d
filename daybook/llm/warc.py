"""WARC archives: a parallel writer and a reader that splits files anywhere.

Each record is a gzip member of its own.  The writer's tasks each make one
archive in the shared folder and report it; only archives of tasks that
succeeded are listed, so retried tasks do no harm.  The reader cuts files into
byte ranges without an index.  A task looks for gzip's first bytes in its
range, accepts a place if a WARC header can be decompressed there, and owns
the records that start inside its range, also when they end beyond it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import read_table, stored, text_of
from daybook.session import scratch_folder

SPLIT_BYTES = 16 << 20
#: Tasks that read splits, at most; beyond that number a task reads several.
READ_TASKS = 50_000
_MAGIC = b"\x1f\x8b\x08"
_START = b"WARC/"
_BLOCK = 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A gzipped response, or a revisit that names the record with the same payload.

    Both keep the HTTP header, so a revisit still tells its payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """A decompressed record's fields by lower-case name, and its ``payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    lengths = [line for line in http.decode().lower().split("\r\n") if line.startswith("content-length: ")]
    return fields | {"payload": payload, "payload-bytes": int(lengths[0].split(": ")[1]) if lengths else len(payload)}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files under ``folder``, and list them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others revisit it.  Null html is an
    empty payload.  Rows that repeat an id and its payload are all responses
    or all revisits.  Returns ``path`` and ``bytes`` of each archive; an empty
    table makes none.
    """
    rows = pages.select("page_id", "url", text_of("html").alias("html")).withColumn("sha1", F.sha1("html"))
    groups = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    copies = stored(groups.select("sha1", "first"), "page-copies")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        batches = (batch for batch in batches if batch.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        store.create_dir(root)
        with store.open_output_stream(path, compression=None) as out:
            while batch is not None:
                for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    size += out.write(make_record(page_id, url, html.encode(), first))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    linked = rows.join(copies, "sha1", "left").select("page_id", "url", "html", refers_to.alias("first"))
    return stored(linked.mapInArrow(write, "path string, bytes long"), "archives")


def read_members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records whose first byte lies in ``start`` to ``end``."""
    at, buffer, origin = start, b"", start
    while at < end:
        if at - origin + len(_MAGIC) > len(buffer):
            source.seek(at)
            buffer, origin = source.read(_BLOCK), at
            if len(buffer) < len(_MAGIC):
                return
        found = buffer.find(_MAGIC, at - origin)
        if found < 0:  # the first bytes may be cut in two by the block's end
            at = origin + len(buffer) - len(_MAGIC) + 1
            continue
        at = origin + found
        if at >= end:
            return
        unzip, parts, head = zlib.decompressobj(31), [], b""
        chunk = buffer[found:]
        source.seek(origin + len(buffer))
        try:
            while chunk:
                parts.append(unzip.decompress(chunk))
                head = (head + parts[-1][: len(_START)])[: len(_START)]
                # A block may end after the first few bytes; they decide nothing until all are there.
                chunk = b"" if unzip.eof or not _START.startswith(head) else source.read(_BLOCK)
        except zlib.error:
            head = b""
        if unzip.eof and head == _START:
            yield b"".join(parts)
            at = source.tell() - len(unzip.unused_data)
            buffer, origin = unzip.unused_data, at
        else:  # these bytes stood inside a record
            at += 1
            source.seek(origin + len(buffer))


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the listed archives: type, ids, digest as computed, length and payload."""
    starts = F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))
    splits = archives.select("path", F.explode(starts).alias("start"))
    # A split's row is tiny, so Spark would join them all into one task unless given a number.
    splits = splits.repartition(max(1, min(splits.count(), READ_TASKS)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size = [], 0
                with store.open_input_file(path) as source:
                    for data in read_members(source, start, start + split_bytes):
                        record = parse_record(data)
                        page = record["warc-record-id"][10:-1]
                        first = record.get("warc-refers-to", "<urn:page:>")[10:-1]
                        kind, payload = record["warc-type"], record["payload"]
                        digest = payload_digest(payload) if kind == "response" else record["warc-payload-digest"][5:]
                        rows.append({
                            "page_id": int(page) if page else None,
                            "url": record["warc-target-uri"],
                            "record_type": kind,
                            "refers_to": int(first) if first else None,
                            "payload_digest": digest,
                            "payload_bytes": record["payload-bytes"],
                            "payload": payload,
                        })
                        size += len(payload)
                        if size > SPLIT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ])
    columns = "page_id long, url string, record_type string, refers_to long, payload_digest string"
    return splits.mapInArrow(read, f"{columns}, payload_bytes long, payload binary")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared working folder and read them back."""
    target = scratch_folder(spark, "warc")
    target = target.replace("file:/", "file:///", 1) if target.startswith("file:/") and "://" not in target else target
    archives = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(archives, target).drop("payload", "url")
