"""Web archives (WARC 1.1): a deduplicating writer and a salvage reader.

Each record is a gzip member of its own, the usual layout of ``.warc.gz`` files. The reader checks
every record: the member's checksum, the version line, the lengths and the payload digest. After
a failed check it looks for the next place where a valid record begins, reads on from there and
reports the bytes between as a quarantined gap. Plain ``.warc`` files are read too; there the
next version line is looked for.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage, job_dir

VERSION = b"WARC/1."
GZIP = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored each time: a reference would be no smaller.
LEAST_SHARED = 100
READ_BYTES = 1 << 20

RECORD = ("archive string, offset long, length long, record_type string, page_id long, url string, refers_to long, "
          "payload_bytes long, payload_digest string, payload binary, problem string")


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder or file named as Spark names it."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/")
                                  and not uri.startswith("file://") else uri)


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or a revisit that keeps only its headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives under ``folder``, one file per task, and
    return their names (``archive``).

    Of equal payloads of at least ``LEAST_SHARED`` bytes, that with the smallest ``page_id`` is
    stored and the others refer to it. A null page is an empty payload, a null address is left
    out. A task that is run again writes a file of its own; only files of finished tasks are
    named in the result.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (rows.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(F.col("stored") < F.col("page_id"), F.col("stored"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        store, root = filesystem(folder)
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                member = zlib.compressobj(4, wbits=31)
                out.write(member.compress(data) + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return cut_lineage(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "archive string"))


class Bytes:
    """Random access to a file through one buffered stretch."""

    def __init__(self, file):
        self.file, self.size = file, file.size()
        self.at, self.held = 0, b""

    def read(self, start: int, length: int) -> bytes:
        if start < self.at or start + length > self.at + len(self.held):
            self.file.seek(start)
            self.at, self.held = start, self.file.read(max(length, READ_BYTES))
        return self.held[start - self.at:start - self.at + length]

    def find(self, mark: bytes, start: int) -> int:
        """The next place of ``mark`` at or after ``start``, or the end of the file."""
        while start < self.size:
            stretch = self.read(start, min(READ_BYTES, self.size - start))
            found = stretch.find(mark)
            if found >= 0:
                return start + found
            if start + len(stretch) >= self.size:
                break
            start += len(stretch) - len(mark) + 1
        return self.size


class Damaged(ValueError):
    """A check of a record has failed."""


@dataclass
class Record:
    length: int  # bytes in the file
    headers: dict[str, str]
    block: bytes


def _headers(lines: bytes) -> dict[str, str]:
    out = {}
    for line in lines.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            out[name.strip().lower()] = value.strip()
    return out


def _head(data: bytes) -> tuple[dict[str, str], int, int]:
    """Headers, where the block begins, and its length."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(VERSION) or end < 0:
        raise Damaged("no version line" if end >= 0 else "header without end")
    headers = _headers(data[:end])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    return headers, end + 4, int(length)


def read_member(data: Bytes, at: int) -> Record:
    """The record in the gzip member at ``at``."""
    member = zlib.decompressobj(wbits=31)
    parts, here = [], at
    try:
        while not member.eof:
            chunk = data.read(here, min(1 << 16, data.size - here)) if here < data.size else b""
            if not chunk:
                raise Damaged("member cut short")
            parts.append(member.decompress(chunk))
            here += len(chunk)
    except zlib.error as error:
        raise Damaged(f"member broken: {error}") from error
    plain = b"".join(parts)
    headers, begin, length = _head(plain)
    if plain[begin + length:] != b"\r\n\r\n":
        raise Damaged("block length differs")
    return Record(here - len(member.unused_data) - at, headers, plain[begin:begin + length])


def read_plain(data: Bytes, at: int) -> Record:
    """The uncompressed record at ``at``."""
    end = data.find(b"\r\n\r\n", at)
    headers, begin, length = _head(data.read(at, min(end + 4, data.size) - at))
    if at + begin + length + 4 > data.size:
        raise Damaged("record cut short")
    block = data.read(at + begin, length + 4)
    if block[length:] != b"\r\n\r\n":
        raise Damaged("block length differs")
    return Record(begin + length + 4, headers, block[:length])


def payload_of(record: Record) -> tuple[bytes | None, int]:
    """The payload, null for a revisit, and the whole payload's length; checks the digest."""
    http, blank, payload = record.block.partition(b"\r\n\r\n")
    if not record.headers.get("content-type", "").startswith("application/http"):
        payload, http = record.block, b""
    elif not blank:
        raise Damaged("HTTP header without end")
    if record.headers.get("warc-type") == "revisit":
        whole = _headers(http).get("content-length", "")
        return None, int(whole) if whole.isascii() and whole.isdigit() else 0
    kind, _, digest = record.headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise Damaged("payload digest differs")
    return payload, len(payload)


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number.isascii() and number.isdigit() else None


def salvage(archive: str, data: Bytes) -> Iterator[tuple]:
    """Every valid record of an archive in order, and a row of type ``gap`` for each stretch of
    bytes that belongs to none, with the check that failed first."""
    at, gap, problem = 0, None, None
    following = {VERSION: -1, GZIP: -1}  # the next place of each mark, once looked for
    packed = data.read(0, min(len(GZIP), data.size)) == GZIP
    while at < data.size:
        if packed is False and data.read(at, min(len(VERSION), data.size - at)) != VERSION:
            packed = data.read(at, min(len(GZIP), data.size - at)) == GZIP
        try:
            record = (read_member if packed else read_plain)(data, at)
            payload, whole = payload_of(record)
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            for mark, place in following.items():
                if place <= at:
                    following[mark] = data.find(mark, at + 1)
            packed, at = following[GZIP] < following[VERSION], min(following.values())
            continue
        if gap is not None:
            yield archive, gap, at - gap, "gap", None, None, None, None, None, None, problem
            gap = None
        headers = record.headers
        yield (archive, at, record.length, headers.get("warc-type"), _page(headers.get("warc-record-id")),
               headers.get("warc-target-uri"), _page(headers.get("warc-refers-to")), whole,
               headers.get("warc-payload-digest", "").rpartition(":")[2] or None, payload, None)
        at += record.length
    if gap is not None:
        yield archive, gap, data.size - gap, "gap", None, None, None, None, None, None, problem


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the files named in ``archive``, one file at a time per task, with a row
    of type ``gap`` (``offset``, ``length``, ``problem``) for each quarantined stretch. An empty
    file has no rows."""
    types = [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
             ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
             ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), types)],
                                          [name for name, _ in types])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = filesystem(archive)
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for row in salvage(archive, Bytes(file)):
                        rows.append(row)
                        size += row[2] + (row[7] or 0)
                        if size > READ_BYTES:
                            yield as_batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield as_batch(rows)

    return archives.select("archive").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives and read them back: type, size and digest of each
    page's record."""
    archives = write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), job_dir(spark, "archives"))
    return (read_archives(archives).where("record_type <> 'gap'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
