"""Web archives: WARC records packaged in ZIP files, read by byte ranges without unpacking.

A package holds two stored (uncompressed) members: the records, each a gzip member of its own, and
an index with the byte range of every record. A reader finds both through the ZIP directory, cuts
the records into ranges of similar size and reads those in parallel, so one large package is shared
by many tasks.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm.scratch import Scratch

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PIECE_BYTES = 8_192
RANGE_BYTES = 8 << 20
TASK_BYTES = 64 << 20
LEAST_SHARED_BYTES = 100
CRLF = b"\r\n"


# Reading the ZIP directory


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name -> (first byte, length) of each stored member, from the directory at the end of a ZIP file.

    Packages beyond 4 GB or 65,535 members are described by ZIP64 records, which are followed where
    the plain ones say so. Only the directory and the members' own headers are read.
    """
    tail_at = max(0, size - 22 - 65_535)
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<H2L", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = _range(file, tail_at + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            record = _range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            count, length, start = struct.unpack_from("<3Q", record, 32)
    directory, at, members = _range(file, start, length), 0, {}
    for _ in range(count):
        method, packed, plain, name_n, extra_n, note_n, header = struct.unpack_from("<10xH8x2L3H8xL", directory, at)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        plain, packed, header = _wide(extra, plain, packed, header)
        if method == zipfile.ZIP_STORED:
            own_name_n, own_extra_n = struct.unpack("<2H", _range(file, header + 26, 4))
            members[name] = (header + 30 + own_name_n + own_extra_n, packed)
        at += 46 + name_n + extra_n + note_n
    return members


def _wide(extra: bytes, *sizes: int) -> list[int]:
    """Sizes and offsets that don't fit 32 bits, from the ZIP64 field, in its fixed order."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            wide = extra[at + 4 : at + 4 + n]
        at += 4 + n
    values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
    return [next(values) if size == 0xFFFFFFFF else size for size in sizes]


def _range(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


# Records


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed WARC record: a response with its payload, or a revisit that has only the header."""
    http = CRLF.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload), b"", b""])
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else f"urn:page:{name}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + block + CRLF * 2) + packer.flush()


def parsed(data: bytes) -> dict:
    """What a record says: ids, type, size and digest of the payload, and the payload of a response."""
    head, _, rest = data.partition(CRLF * 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(CRLF * 2)
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size = next(int(line[16:]) for line in http.split(CRLF) if line.startswith(b"Content-Length: "))
        payload, digest = None, fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload}


def gzip_members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member in a stretch of whole members.

    Members are fed in small pieces: what lies behind a member's end comes back as a copy.
    """
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, content = zlib.decompressobj(wbits=31), []
        while not unpacker.eof and at < len(view):
            content.append(unpacker.decompress(view[at : at + PIECE_BYTES]))
            at += PIECE_BYTES
        at = min(at, len(view)) - len(unpacker.unused_data)
        yield b"".join(content)


# Spark jobs


def first_captures(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages with ``digest`` and ``refers_to``: the smallest page id with the same payload, unless the
    page has that id itself or its payload is shorter than ``least_bytes``."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = pages.where(F.octet_length("html") >= least_bytes).groupBy(F.unhex("digest").alias("key")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.lower(F.hex("key")).alias("of_digest"), "first_id")
    return pages.join(first, pages.digest == first.of_digest, "left").select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write each page (page_id, url, html) as a record into packages under the new folder ``path``.

    One package is written per task, and ``path/manifest`` lists the complete ones, so files of
    failed or repeated tasks are never read. Null html is an empty payload. Of pages with equal
    payloads of 100 bytes or more, the one with the smallest id holds the payload and the others
    refer to it; rows that repeat that id hold it too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pafs.FileSystem.from_uri(path)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        data = record(page_id, url, html.encode(), digest, refers_to, date)
                        records.write(data)
                        index.append(f"{at} {len(data)}\n")
                        at += len(data)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"package": [name], "n_records": [len(index)]})

    first_captures(pages).mapInArrow(run, "package STRING, n_records BIGINT").write.parquet(f"{path}/manifest")


def ranges(lines: Iterable[bytes], most: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """(first byte, length) of runs of whole records of about ``most`` bytes, from the lines of an index."""
    start = length = 0
    for line in lines:
        at, n = map(int, line.split()[:2])
        if length and length + n > most:
            yield start, length
            start, length = at, 0
        length += n
    if length:
        yield start, length


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and payload (null for revisits). Sizes and digests of responses come from the payload."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pafs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_file(f"{folder}/{name}") as package:
                    members = stored_members(package, package.size())
                    found = [(name, members[RECORDS][0] + at, n) for at, n in ranges(_range(package, *members[INDEX]).splitlines())]
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], names=["package", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pafs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{folder}/{row['package']}") as package:
                    data = _range(package, row["start"], row["length"])
                rows, size = [], 0
                for member in gzip_members(data):
                    rows.append(parsed(member))
                    size += len(member)
                    if size > RANGE_BYTES:  # repetitive pages may be a thousand times their packed size
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    listed = spark.read.schema("package STRING, n_records BIGINT").parquet(f"{path}/manifest").select("package")
    found = Scratch(spark, "archive-ranges").stored(listed.mapInArrow(locate, "package STRING, start BIGINT, length BIGINT"), "ranges")
    # The number of tasks follows the bytes behind the ranges; Spark sees only the few bytes of their rows.
    tasks = max(spark.sparkContext.defaultParallelism, (found.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1)
    return found.repartition(tasks, "package", "start").mapInArrow(read, "page_id BIGINT, url STRING, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT, payload BINARY")


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
