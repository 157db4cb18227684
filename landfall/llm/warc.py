"""Web pages as WARC archives: a sharded writer with repeatable output, and a reader.

Records are sorted by page id over the whole table and every task writes the files of its range.
Files are written under temporary names. The manifest, a table that only successful tasks add to,
says which of them count; a second step gives those their final names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import Staging
from landfall.operators.joins import join_small

#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000
ROLL_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, temporary string, records long, bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    data = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _name(page_id: int | None, copy: int) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{copy}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, copy: int, date: str) -> bytes:
    """The record of a page: a response, or a revisit if it refers to another (`size` is its payload's)."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id, copy),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _name(refers_to, 0) if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(fields, block)


class _Shards:
    """Writes records of one task to files that roll at a compressed size."""

    def __init__(self, folder: str, task: int, roll_bytes: int, date: str) -> None:
        self.files, self.folder = _filesystem(folder)
        self.task, self.roll_bytes, self.date = task, roll_bytes, date
        self.temporary = f"{self.folder}/_temporary/{uuid.uuid4().hex}"
        self.number, self.out = 0, None

    def add(self, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.files.create_dir(self.temporary, recursive=True)
            self.name = f"pages-{self.task:06d}-{self.number:05d}.warc.gz"
            self.out, self.records, self.size = self.files.open_output_stream(f"{self.temporary}/{self.name}", compression=None), 0, 0
            info = b"software: landfall\r\nformat: WARC File Format 1.1\r\n"
            fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:x-file:{self.name}>", "WARC-Date": self.date, "WARC-Filename": self.name}
            self._write(_record(fields | {"Content-Type": "application/warc-fields"}, info))
        self._write(record)
        self.records += 1
        if self.size >= self.roll_bytes:
            yield from self.close()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            yield self.name, f"{self.temporary}/{self.name}", self.records, self.size
            self.out, self.number = None, self.number + 1


def _manifest_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["name", "temporary", "records", "bytes"])


def write_archives(
    pages: DataFrame, folder: str, staging: Staging, roll_bytes: int = ROLL_BYTES, revisit_bytes: int = REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) below `folder`; returns the manifest.

    Of records with equal payloads of at least `revisit_bytes`, that with the largest page id holds
    the payload and the others refer to it; where whole rows repeat, the first of them holds it. A
    row with a NULL id is never referred to. NULL html is an empty payload, and a NULL url leaves
    its field out. An empty table writes no file. `date` is stated in every record, so equal input
    gives equal files. `folder` must be reachable from the executors.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    long_ones = rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
    repeated = long_ones.agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n")
    rows = join_small(rows, repeated, ["digest"], "left")
    refers = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = rows.select("page_id", "url", F.when(~refers, F.col("payload")).alias("payload"), "size", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, last, copies, held = _Shards(folder, TaskContext.get().partitionId(), roll_bytes, date), object(), 0, set()
        for batch in batches:
            for page_id, url, data, size, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != last:
                    last, copies, held = page_id, 0, set()
                holds = first is None or (first == page_id and digest not in held)
                if first is not None and first == page_id:
                    held.add(digest)
                record = page_record(page_id, url, data or b"", size, digest, None if holds else first, copies, date)
                copies += 1
                if done := list(shards.add(record)):
                    yield _manifest_batch(done)
        if done := list(shards.close()):
            yield _manifest_batch(done)

    in_order = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "digest", "url")
    written = staging.write(in_order.mapInArrow(write, MANIFEST), "written")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for batch in batches:
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if files.get_file_info(temporary).type != FileType.NotFound:  # else an earlier attempt moved it
                    files.move(temporary, f"{root}/{name}")
            yield batch

    return staging.write(written.mapInArrow(commit, MANIFEST), "manifest").select("name", "records", "bytes")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record in an archive."""
    data = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := data.readline():
        if line.startswith(b"WARC/"):
            fields = _fields(iter(data.readline, b""))
            yield fields, data.read(int(fields["content-length"]))


def _page_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+):\d+>", name or "")
    return int(found[1]) if found else None


def read_archives(folder: str, manifest: DataFrame, payloads: bool = False) -> DataFrame:
    """One row per page record of the archives that `manifest` names, read as a stream, a task per file.

    `payload_bytes` and `payload_digest` (hexadecimal SHA-1) are those of the full payload; for a
    response they are computed from what was stored, and a digest that differs from the stated one
    is an error. With `payloads`, the bytes come as a column too (NULL for a revisit).
    """
    schema = RECORD + (", payload binary" if payloads else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][: 6 + payloads]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][: 6 + payloads]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for fields, block in records_of(stream):
                    kind = fields["warc-type"]
                    if kind == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    length = int(_fields(iter(http.split(b"\r\n")[1:]))["content-length"])
                    if kind == "response" and (hashlib.sha1(payload).hexdigest() != stated or len(payload) != length):
                        raise ValueError(f"{name}: the payload of {fields['warc-record-id']} is damaged")
                    row = (_page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), length, stated, kind, _page_of(fields.get("warc-refers-to")))
                    rows.append((*row, payload if kind == "response" else None)[: 6 + payloads])
                    size += len(payload) * payloads + 200
                    if size > 16 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return manifest.select("name").repartition(max(1, manifest.count())).mapInArrow(read, schema)
