"""WARC archives as a chunked record table.

``write_archives`` writes one record per page, gzipped singly, in files that
stay near a set size.  ``read_chunks`` streams archives back as rows of
(record, chunk number, bytes): an oversized payload is several rows, each with
the length and the SHA-1 digest of the payload so far, so neither side ever
holds more than one chunk of a payload that it reads.

A file counts only once its task has finished: tasks return the names of the
files they wrote, and readers open those.  A lost task's half-written file is
never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import sys
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.plans.staging import written
from hushflow.streaming.common import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Payload bytes in one chunk row.
CHUNK_BYTES = 1 << 16
#: A new file is begun when the last has grown to so many compressed bytes.
FILE_BYTES = 64 << 20
#: Shorter payloads are stored again instead of being revisited.
MIN_REVISIT_BYTES = 0
#: One fixed date: the tables don't say when a page was fetched.
_DATE = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "<urn:page:{}>"

CHUNKS = ("record_id string, page_id long, record_type string, target_uri string, refers_to long, chunk int, "
          "data binary, bytes_so_far long, sha1_so_far string, last boolean")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store behind a folder's address and the folder's path in it."""
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _header(page: int, uri: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_ID.format(page)}",
             f"WARC-Date: {_DATE}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if uri:
        # A header is one line, so line breaks in an address are percent-encoded.
        lines.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_ID.format(refers_to)}", f"Payload-Length: {size}"]
    block = len(_HTTP) + (size if refers_to is None else 0)
    return "\r\n".join([*lines, f"Content-Length: {block}", "", ""]).encode()


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write (page_id, url, payload, digest, refers_to) as WARC files; returns their names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, names = None, []
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is not None and out.tell() >= file_bytes:
                    out.close()
                    out = None
                if out is None:
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                body = memoryview(payload.as_buffer()) if payload.is_valid else memoryview(b"")
                refers_to = refers_to.as_py()
                pack = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.write(pack.compress(_header(page.as_py(), url.as_py(), digest.as_py(), len(body), refers_to) + _HTTP))
                for at in range(0, len(body) if refers_to is None else 0, CHUNK_BYTES):
                    out.write(pack.compress(body[at:at + CHUNK_BYTES]))
                out.write(pack.compress(b"\r\n\r\n") + pack.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string())})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "file string")


class _Members(io.RawIOBase):
    """The bytes of a file of gzip members, unpacked as they are read."""

    def __init__(self, source):
        self.source, self.unpack, self.ready = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        out = b""
        while not out:
            packed = self.unpack.unconsumed_tail or self.ready or self.source.read(CHUNK_BYTES)
            self.ready = b""
            if not packed:
                return 0
            out = self.unpack.decompress(packed, len(target))
            if self.unpack.eof:
                self.ready, self.unpack = self.unpack.unused_data, zlib.decompressobj(31)
        target[:len(out)] = out
        return len(out)


def _page(record: str | None) -> int | None:
    return int(record[len(_ID) - 3:-1]) if record else None


def _records(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of every record in an unpacked archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name.lower()] = value
        left = int(head["content-length"])
        while left:  # the HTTP header stands before the payload
            line = stream.readline(left)
            left -= len(line)
            if not line.strip():
                break
        digest, size, chunk = hashlib.sha1(), 0, 0
        fixed = (head["warc-record-id"], _page(head["warc-record-id"]), head["warc-type"],
                 head.get("warc-target-uri"), _page(head.get("warc-refers-to")))
        if head["warc-type"] == "revisit":
            yield *fixed, 0, b"", int(head["payload-length"]), head["warc-payload-digest"].removeprefix("sha1:"), True
        else:
            while True:
                data = stream.read(min(left, chunk_bytes))
                left -= len(data)
                digest.update(data)
                size += len(data)
                if left and not data:
                    raise ValueError(f"record {fixed[0]} is cut off")
                yield *fixed, chunk, data, size, base32_sha1(digest.digest()), not left
                chunk += 1
                if not left:
                    break
        stream.read(4)


def read_chunks(files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives named in ``files`` (column file)."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def rows(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                held, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for row in _records(io.BufferedReader(_Members(source), CHUNK_BYTES), chunk_bytes):
                        held.append(row)
                        size += len(row[6]) + 200
                        if size > 4 << 20:
                            yield rows(held)
                            held, size = [], 0
                if held:
                    yield rows(held)

    return files.select("file").mapInArrow(run, CHUNKS)


def archive_pages(pages: DataFrame, min_revisit: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write pages as WARC archives in a new shared folder and return their chunk table.

    Of pages with one payload of at least ``min_revisit`` bytes, that with the
    largest page_id is stored whole and the others are revisit records of it.
    A null html is an empty payload, and a null url is left out of the record.
    Rows that share a page_id are a record each; with one payload, one of them
    is stored and the rest revisit it.  Rows without page_id are left out.
    """
    folder = new_run_folder(pages.sparkSession, "archives")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = (pages.where("page_id IS NOT NULL")
             .select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
             .withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload")}))
    stored = (pages.where(F.col("size") >= min_revisit).groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").select("sha1", "stored"))
    digest = F.udf(lambda x: base32_sha1(bytes.fromhex(x)), "string", useArrow=True)
    refers_to = F.when((F.col("size") >= min_revisit) & (F.col("stored") != F.col("page_id")), F.col("stored"))
    judged = pages.join(stored, "sha1", "left").withColumns({"refers_to": refers_to, "digest": digest("sha1")})
    files = written(write_archives(judged, folder), "archive-files").where("file IS NOT NULL")
    # One file is one task's work.
    return read_chunks(files.repartition(max(1, files.count())), folder)


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record as read back from the archives written of all pages."""
    chunks = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return chunks.where("last").select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("sha1_so_far").alias("payload_digest"),
                                       "record_type", "refers_to")
