"""WARC records in ZIP packages: written by tasks, read back by byte range.

A package holds two members, both stored without further compression: the
records, each a gzip member of its own, and an index with the byte range of
each record. A reader needs the package's directory, the index and then only
the ranges of the records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm.tables import read_table
from tollway.session import ship_package, work_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 100
#: A task starts a new package once the last one has this many bytes.
PACKAGE_BYTES = 64_000_000
BATCH_BYTES = 8_000_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"


class Member(NamedTuple):
    """Where a stored member's content lies in its package."""

    offset: int
    size: int


def record(key: str, url: str | None, payload: bytes, refers_to: str | None, digest: str) -> bytes:
    """One record; a revisit has the headers of the response but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{quote(key)}>",
        "WARC-Target-URI": quote(url or f"{_ID}{key}", safe="%/:?=&#;,+@!$'()*~[]"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_ID}{quote(refers_to)}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC headers, HTTP headers and payload."""

    def headers(part: bytes) -> dict[str, str]:
        lines = part.decode().split("\r\n")[1:]
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def members(package: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP package, from its central directory alone.

    Sizes and offsets beyond 32 bits are taken from the ZIP64 records.
    """
    size = package.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = package.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        count, length, start = struct.unpack_from("<QQQ", package.read_at(56, at), 32)
    directory, at, found = package.read_at(length, start), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, k = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            k += 4 + n
        if method == zipfile.ZIP_STORED:
            skip = sum(struct.unpack_from("<HH", package.read_at(30, header), 26))
            found[name] = Member(header + 30 + skip, packed)
        at += 46 + name_size + extra_size + note_size
    return found


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder on storage that all tasks share."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_packages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for each row; returns ``path`` and ``n_records`` by package.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, that
    with the least key is a response, and the others revisit it. A null payload
    is an empty one; a null key is written as an empty one. Packages get new names, and only those in
    the returned table count: what a lost task has left behind isn't read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    known = rows.join(first, "digest", "left").select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"),
        "url",
        "payload",
        "digest",
        F.when(F.col("key") != F.col("first"), F.col("first").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        rows = (row for batch in batches for part in range(0, len(batch), 500) for row in batch.slice(part, 500).to_pylist())
        row = next(rows, None)
        while row:
            name, index, at = f"{path}/{uuid.uuid4().hex}.wacz", [], 0
            with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                    while row and at < PACKAGE_BYTES:
                        packed = gzip.compress(record(**row), compresslevel=1, mtime=0)
                        member.write(packed)
                        index.append(json.dumps({"key": row["key"], "offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [name], "n_records": [len(index)]})

    made = f"{folder}-packages"
    known.mapInArrow(write, "path string, n_records long").write.parquet(made)
    return spark.read.parquet(made)


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of the packages listed in ``path``, one row each.

    ``payload`` is null for a revisit; its bytes and digest are those of the
    response that ``refers_to`` names. An empty list gives an empty table.
    """
    ship_package(packages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with files.open_input_file(path) as package:
                found = members(package)
                base, index = found[RECORDS].offset, found[INDEX]
                rows, size = [], 0
                for line in package.read_at(index.size, index.offset).splitlines():
                    entry = json.loads(line)
                    row = described(gzip.decompress(package.read_at(entry["length"], base + entry["offset"])))
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ROW)

    spread = packages.select("path").repartition(max(1, packages.count()))
    return spread.mapInArrow(read, "key string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string")


_ROW = pa.schema(
    [("key", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
    + [(name, pa.string()) for name in ("payload_digest", "record_type", "refers_to")]
)


def described(data: bytes) -> dict:
    """A record as a row; the payload of a response is checked by its digest."""
    warc, http, payload = parse_record(data)
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    kind = warc["warc-type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{warc['warc-record-id']}: the payload doesn't match its digest")
    name = lambda value: unquote(value[1:-1].removeprefix(_ID)) if value else None
    return {
        "key": name(warc["warc-record-id"]),
        "payload": payload if kind == "response" else None,
        "payload_bytes": int(http["content-length"]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": name(warc.get("warc-refers-to")),
    }


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the archives back: what became of each page."""
    folder = work_folder(spark, "web-archive")
    packages = write_packages(read_table(spark, tables_dir, "pages"), folder)
    return read_packages(packages, folder).select(
        F.col("key").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
