"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed WARC records, one archive per task.  The
index lists every capture under its reversed-host URL key, sorted, in
compressed blocks; a sparse directory holds each block's first key.  A lookup
searches the directory, unpacks the blocks that can hold the key, and reads
only the records found, by their place in the archive.

Archives and index lie in a folder that all executors share.  Files are
written under new names and count only once the table that names them is
stored, so a task that is run twice leaves no half-written archive in use.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package, shuffle_partitions

BLOCK_CAPTURES = 3000
READ_BYTES = 32 << 20  # payloads handed on at once, about
CAPTURE_SCHEMA = "url_key string, archive string, offset long, length long"
CAPTURE = pa.schema([("url_key", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that pages of one domain sort together; empty for null."""
    text = (url or "").strip()
    scheme, mark, rest = text.partition("://")
    if not mark:
        return text
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = rest[:end].rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest[end:].partition("#")[0] or "/")


def _shared(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path there."""
    if folder.startswith("file:"):
        folder = folder[5:]
        folder = "/" + folder.lstrip("/")
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _header(value: str) -> str:
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in value)


def encode_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One compressed WARC record; with an ``original``, a revisit that refers to it instead of holding the payload."""
    digest = b32encode(sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Date: {date}"]
    lines += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    lines += [f"WARC-Target-URI: {_header(url)}"] if url is not None else []
    lines += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {REVISIT_PROFILE}"] if original is not None else []
    block = http if original is not None else http + payload
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(record: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA``; a response's payload is measured and its digest checked against the header."""
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:page:"):-1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        size = len(payload)
        if b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    else:
        payload, size = None, int(http.rpartition(b"Content-Length: ")[2])
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload, size, digest, fields["WARC-Type"], number("WARC-Refers-To")


@dataclass(frozen=True)
class Archive:
    """A stored archive: one row of ``files`` for each index file, with its first and last key and its directory's place."""

    folder: str
    files: DataFrame


def _write_captures(pages: DataFrame, folder: str, date: str) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared(folder)
        name, out, place = f"pages-{uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, original in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    system.create_dir(path)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                record = encode_record(page_id, url, (html or "").encode(), original, date)
                out.write(record)
                rows.append((url_key(url), name, place, len(record)))
                place += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows)], schema=CAPTURE)
        if out is not None:
            out.close()

    return pages.mapInArrow(write, CAPTURE_SCHEMA)


def _write_index(captures: DataFrame, folder: str) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ("\t".join(map(str, row)) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        system, path = _shared(folder)
        name, directory, place, out, last = f"index-{uuid4().hex}", [], 0, None, ""
        while block := [line for _, line in zip(range(BLOCK_CAPTURES), lines)]:
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            packed = zlib.compress("\n".join(block).encode())
            out.write(packed)
            directory.append((block[0].split("\t")[0], place, len(packed)))
            place, last = place + len(packed), block[-1].split("\t")[0]
        if out is not None:
            packed = zlib.compress("\n".join("\t".join(map(str, entry)) for entry in directory).encode())
            out.write(packed)
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_key": [directory[0][0]], "last_key": [last],
                                              "offset": [place], "length": [len(packed)]})

    parts = captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    clean = captures.withColumn("url_key", F.regexp_replace("url_key", "[\\t\\n]", " "))
    ordered = clean.repartitionByRange(int(parts), "url_key", "archive", "offset").sortWithinPartitions("url_key", "archive", "offset")
    return ordered.mapInArrow(write, "file string, first_key string, last_key string, offset long, length long")


def write_archive(pages: DataFrame, folder: str, min_shared_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write ``page_id``, ``url`` and ``html`` of every page as WARC records in ``folder``, and index them.

    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the
    one with the largest ``page_id`` is stored in full and the others refer
    to it.  A null ``html`` is an empty payload.  Rows that repeat the
    largest id are all stored in full, as are pages without an id.
    """
    ship_package(pages.sparkSession)
    body = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html")
    shared = pages.filter(F.octet_length(body) >= min_shared_bytes).groupBy(F.sha1(body).alias("digest"))
    shared = shared.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").select("digest", "original")
    shared = materialize(shared, f"{folder}/shared")
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    marked = pages.join(shared, F.sha1(body) == F.col("digest"), "left").select("page_id", "url", "html", original)
    captures = materialize(_write_captures(marked, f"{folder}/archive", date), f"{folder}/captures")
    return Archive(folder, materialize(_write_index(captures, f"{folder}/archive"), f"{folder}/index_files"))


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """The captures of each distinct ``url``, looked up in the index.

    Every index file covers a range of keys.  The list of files is as long
    as the number of partitions that wrote them, so it is sent to all tasks.
    """
    files = sorted((row.first_key, row.last_key, row.file, row.offset, row.length) for row in archive.files.collect())
    folder = f"{archive.folder}/archive"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared(folder)
        keys = sorted({key for batch in batches for key in batch["url_key"].to_pylist()})
        for first, last, name, offset, length in files:
            wanted = keys[bisect_left(keys, first) : bisect_right(keys, last)]
            if not wanted:
                continue
            with system.open_input_file(f"{path}/{name}") as source:
                directory = [line.split("\t") for line in zlib.decompress(source.read_at(length, offset)).decode().split("\n")]
                starts = [entry[0] for entry in directory]
                blocks: set[int] = set()
                for key in wanted:  # a key's captures may begin in the block before the first that starts with it
                    blocks.update(range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)))
                known = set(wanted)
                for block in sorted(blocks):
                    packed = source.read_at(int(directory[block][2]), int(directory[block][1]))
                    rows = [line.split("\t") for line in zlib.decompress(packed).decode().split("\n")]
                    rows = [(row[0], row[1], int(row[2]), int(row[3])) for row in rows if row[0] in known]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows)], schema=CAPTURE)

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {url_key(url).replace("\t", " ").replace("\n", " ") for url in batch["url"].to_pylist()}
            yield pa.RecordBatch.from_pydict({"url_key": list(keys)})

    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = urls.select("url").mapInArrow(to_keys, "url_key string").distinct()
    return keys.repartitionByRange(parts, "url_key").mapInArrow(find, CAPTURE_SCHEMA)


def read_records(archive: Archive, captures: DataFrame) -> DataFrame:
    """The records at the given places, read in the order in which they lie in each archive.

    A revisit has no payload of its own; its size and digest are those of
    the payload that it refers to.
    """
    folder = f"{archive.folder}/archive"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _shared(folder)
        name, source = None, None
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [column.split(" ")[0] for column in RECORD_SCHEMA.split(", ")]
        payload = kinds.index(pa.binary())
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(zip(*rows), kinds)], names)
        for batch in batches:
            rows, size = [], 0
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if file != name:
                    name, source = file, system.open_input_file(f"{path}/{file}")
                rows.append(decode_record(source.read_at(length, offset)))
                size += len(rows[-1][payload] or b"")
                if size > READ_BYTES:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)

    # A set number of tasks, since the places are few bytes and would all end up in one.
    return captures.repartition(shuffle_partitions(captures.sparkSession), "archive").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA)
