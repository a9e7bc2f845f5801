"""WARC archives of web pages with a two-level capture index.

Pages become WARC records, each compressed on its own, so that one record can be
read without the rest of its file. The index has a line per capture, sorted by
the URL with its host reversed, which puts the pages of a site and of its
subdomains side by side. Lines lie in compressed blocks; a sparse directory holds
the first and last key of each block. A lookup searches the directory by
bisection, reads the blocks that hold the URL, and then the record's byte range.

Tasks write archive files under fresh names and return the lines that name them.
Those lines are committed by Spark, so what a lost or repeated task leaves behind
is never referred to. All files lie in the shared checkpoint folder or another
folder that every executor reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import slices
from tillroll.sources.checkpoints import checkpoint_root, materialize

FILE_BYTES = 256 << 20
BLOCK_LINES = 3000
MAX_BLOCKS = 1 << 16
READ_BYTES = 16 << 20
RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


class CaptureIndex(NamedTuple):
    """``directory``: each block's first and last key and place, in order; at most about ``MAX_BLOCKS`` rows."""

    folder: str
    directory: list[tuple[str, str, str, int, int]]


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme, user and fragment."""
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or ""), (f":{parts.port}" if parts.port else "")
    except ValueError:
        return f"){url}"
    host = ",".join(reversed(host.split(".")))
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    body = RESPONSE_HEAD.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and full payload length of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and f"sha1:{_digest(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, payload, length


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files into ``folder``; return a line per capture.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is stored in full and the others refer to it. Rows that
    repeat the smallest page_id are all stored. A NULL page_id is larger than all
    others; pages that have only such copies are all stored. NULL html is an empty payload, a NULL
    url an empty key. Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("text")
    ).withColumn("copy", F.when(F.octet_length("text") >= least_bytes, F.sha1(F.col("text").cast("binary"))))
    first = rows.where("copy IS NOT NULL").groupBy("copy").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        stream, name = None, ""
        try:
            for batch in slices(batches):
                lines = []
                for page, url, text, low in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "text", "first"))):
                    if stream is None or stream.tell() >= FILE_BYTES:
                        if stream is not None:
                            stream.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        stream = files.open_output_stream(f"{base}/{name}", compression=None)
                    payload = text.encode("utf-8", "surrogatepass")
                    record = _record(page, url, payload, _digest(payload), None if low is None or low == page else low, date)
                    lines.append((url_key(url), name, stream.tell(), len(record)))
                    stream.write(record)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines)], ["key", "file", "offset", "length"])
        finally:
            if stream is not None:
                stream.close()

    joined = rows.join(first, "copy", "left").select("page_id", "url", "text", "first")
    return materialize(joined.mapInArrow(write, "key string, file string, offset long, length long"))


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort capture lines by key into compressed blocks and list their first and last keys.

    A frequent key fills blocks of several tasks. Of the blocks that begin with it, only
    the last goes on to later keys, so first and last key together give their order.
    Blocks grow with the number of captures, so that the directory stays small."""
    lines_per_block = max(BLOCK_LINES, captures.count() // MAX_BLOCKS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        name, entries = f"{uuid.uuid4().hex}.index.gz", []
        with files.open_output_stream(f"{base}/{name}", compression=None) as stream:
            for _, block in groupby(enumerate(rows), key=lambda row: row[0] // lines_per_block):
                lines = [json.dumps(row) for _, row in block]
                data = zlib.compress("\n".join(lines).encode())
                entries.append((json.loads(lines[0])[0], json.loads(lines[-1])[0], name, stream.tell(), len(data)))
                stream.write(data)
        if entries:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], ["key", "last", "file", "offset", "length"])

    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    blocks = materialize(ordered.mapInArrow(write, "key string, last string, file string, offset long, length long"))
    return CaptureIndex(folder, sorted(tuple(r) for r in blocks.collect()))


def lookup(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """The captures of each distinct URL of ``urls`` (column ``url``): key, file, offset, length.

    URLs that differ only in scheme or fragment share their captures. Keys are
    paired with the blocks that hold them, and the blocks are spread over all tasks.
    A task reads a block once for all of its keys and returns its lines before the
    next, so that a key may have any number of captures."""
    shared = urls.sparkSession.sparkContext.broadcast(index)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column(0).to_pylist()), pa.string())], ["key"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = shared.value.directory
        lasts = [entry[1] for entry in directory]
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                at = bisect_left(lasts, key)
                while at < len(directory) and directory[at][0] <= key:
                    found.append((key, at))
                    at += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, directory = shared.value
        files, base = fs.FileSystem.from_uri(folder)
        held: tuple[int, dict[str, list]] = (-1, {})
        for batch in batches:
            for at, rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("block", "key"))), key=lambda row: row[0]):
                if held[0] != at:
                    _, _, name, offset, length = directory[at]
                    with files.open_input_file(f"{base}/{name}") as file:
                        lines = map(json.loads, zlib.decompress(file.read_at(length, offset)).decode().split("\n"))
                        held = at, {k: list(same) for k, same in groupby(lines, key=lambda line: line[0])}
                found = [line for _, key in rows for line in held[1].get(key, [])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "file", "offset", "length"])

    wanted = urls.select(F.col("url").cast("string")).mapInArrow(keys, "key string").distinct()
    placed = wanted.mapInArrow(places, "key string, block long").repartition("block").sortWithinPartitions("block")
    return placed.mapInArrow(search, "key string, file string, offset long, length long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's byte range: page_id, url, payload (NULL in revisits),
    payload_bytes, payload_digest, record_type and refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        name, file = "", None
        number = lambda field: int(field[10:-1]) if field and field != "<urn:page:>" else None
        kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            rows, held = [], 0
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if path != name:
                    if file:
                        file.close()
                    name, file = path, files.open_input_file(f"{base}/{path}")
                fields, payload, size = parse_record(file.read_at(length, offset))
                kind = fields["WARC-Type"]
                rows.append(
                    (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), payload if kind == "response" else None, size,
                     fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, number(fields.get("WARC-Refers-To")))
                )
                held += len(payload)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    # Captures are small, what they point to is not: tasks are dealt by the bytes to read.
    captures = materialize(captures)
    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    ordered = captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, look every URL up in the index and read the records back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    index = build_index(write_archives(pages, folder), folder)
    return read_records(lookup(pages, index), folder).drop("payload", "url")
