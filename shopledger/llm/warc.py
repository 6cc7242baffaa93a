"""Web archives (WARC): written record by record, and read past damage.

Each page becomes one gzip member with one record, so a reader can start at any
of them. A page whose text stands in another record already becomes a revisit,
which only names that record. Every task writes files of its own under fresh
names, and the list of files, stored last, holds those of finished tasks only;
a lost executor leaves files behind that nobody reads.

The reader takes members and plain records. A record counts if its version line,
length, end and payload digest hold. Where one fails, the reader searches for the
next gzip head or version line behind which a whole valid record stands, goes on
there, and reports the bytes between as a gap. So one broken byte costs one record.

Folders may be local, shared or remote; Python opens them through Arrow.

Defined cases: a null payload is empty; null ids, addresses and references are left
out of the record; repeated ids give repeated records; an empty table gives no file;
a damaged record whose text quotes a whole record gives the quoted one; payloads of
any length are kept whole, one in memory at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.texts import located

# Bytes behind which a task starts its next file, and bytes read at once.
FILE_BYTES, CHUNK = 1 << 30, 1 << 20
HEAD_BYTES = 1 << 16  # the longest head of a plain record

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")

RECORD = ("file string, start long, stop long, gap string, type string, id string, refers_to string, uri string, digest string, "
          "size long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, page: str = "page_id", payload: str = "html", column: str = "refers_to", min_bytes: int = 0) -> DataFrame:
    """Add ``column``: the largest id of those with an equal payload of ``min_bytes`` or more, null for that page itself.

    Payloads are compared by their digests, and rows meet by id and digest, so a payload on very many pages stays spread.
    """
    digest = F.sha2(F.coalesce(F.col(payload).cast("binary"), F.lit(b"")), 256)
    long = F.coalesce(F.octet_length(payload), F.lit(0)) >= min_bytes
    keys = pages.select(F.col(page).alias("page"), digest.alias("same")).where(long)
    first = keys.groupBy("same").agg(F.max("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = keys.join(first, "same").where("page < first").distinct()
    joined = pages.join(later, (pages[page] == later["page"]) & (digest == later["same"]), "left")
    return joined.select(*[pages[c] for c in pages.columns], later["first"].alias(column))


def record(payload: bytes, record_id: str | None, uri: str | None, refers_to: str | None, date: str) -> bytes:
    """One record. A page that refers to another is written as a revisit without its payload."""
    block = HTTP_HEAD if refers_to else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id and f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\r\n]", " ", uri), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the columns id, uri, refers_to and payload as archives below ``folder``. ``date`` is the time of the crawl (ISO 8601)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, n = None, None, 0

        def close() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"file": name, "records": n, "bytes": size}])

        for batch in batches:
            for i in range(batch.num_rows):
                payload, record_id, uri, refers_to = (batch.column(c)[i].as_py() for c in ("payload", "id", "uri", "refers_to"))
                if out is None:
                    name, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    store, path = located(name)
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(gzip.compress(record(payload or b"", record_id, uri, refers_to, date), 6, mtime=0))
                n += 1
                if out.tell() >= file_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = pages.select("id", "uri", "refers_to", F.col("payload").cast("binary").alias("payload"))
    rows.mapInArrow(run, "file string, records long, bytes long").write.parquet(f"{folder}/files")


class _File:
    """Random reads from a file, a chunk at a time."""

    def __init__(self, path: str):
        store, place = located(path)
        self.file = store.open_input_file(place)
        self.size, self.at, self.chunk = self.file.size(), 0, b""

    def read(self, start: int, size: int = 0) -> bytes:
        """``size`` bytes from ``start`` if the file has them; without a size, those at hand."""
        if not self.at <= start <= start + max(size, 64) <= self.at + len(self.chunk):
            self.at, self.chunk = start, self.file.read_at(max(size, CHUNK), start)
        return self.chunk[start - self.at : start - self.at + size if size else None]

    def next_start(self, start: int) -> int:
        """The next place where a member or record may begin, or the end of the file."""
        while start < self.size:
            part = self.read(start)
            found = START.search(part)
            if found:
                return start + found.start()
            start += max(1, len(part) - 6)  # a mark may lie across two chunks
        return self.size


def _parse(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` and the place behind it. Raises ValueError if it is not whole and valid."""
    version = VERSION.match(data, start)
    head = data.find(b"\r\n\r\n", start)
    if not version or head < 0:
        raise ValueError("no record head")
    lines = data[version.end() : head].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no length")
    stop = head + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block, kind = data[head + 4 : stop], fields.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and digest != payload_digest(payload):
        raise ValueError("wrong payload digest")
    return {"type": kind, "id": fields.get("warc-record-id", "").strip("<>") or None, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "uri": fields.get("warc-target-uri"), "digest": digest or payload_digest(payload), "size": len(payload), "payload": payload}, stop + 4


def _member(file: _File, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and the place behind it."""
    unzip, parts, at = zlib.decompressobj(31), [], start
    while not unzip.eof:
        data = file.read(at)
        if not data:
            raise ValueError("cut gzip member")
        try:
            parts.append(unzip.decompress(data))
        except zlib.error as e:
            raise ValueError("broken gzip member") from e
        at += len(data)
    return b"".join(parts), at - len(unzip.unused_data)


def _records_at(file: _File, start: int) -> tuple[list[dict], int]:
    """The records of the member at ``start``, or the plain record there, and the place behind. Raises ValueError if one fails."""
    if file.read(start, 2) == b"\x1f\x8b":
        data, stop = _member(file, start)
        records, at = [], 0
        while at < len(data) or not records:
            found, at = _parse(data, at)
            records.append(found)
        return records, stop
    head = file.read(start, HEAD_BYTES)
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)\s*\r\n", head)
    end = head.find(b"\r\n\r\n")
    if not length or end < length.start():
        raise ValueError("no record head")
    size = end + 8 + int(length[1])
    if file.read(start + size - 4, 4) != b"\r\n\r\n":
        raise ValueError("wrong length")
    found, stop = _parse(file.read(start, size))
    return [found], start + stop


def salvage(path: str) -> Iterator[dict]:
    """All valid records of an archive, and a row with a ``gap`` for each stretch of bytes that belongs to none."""
    file = _File(path)
    at, lost, why = 0, None, None
    while at < file.size:
        try:
            records, stop = _records_at(file, at)
        except ValueError as e:
            lost, why = (at, str(e)) if lost is None else (lost, why)
            at = file.next_start(at + 1)
            continue
        if lost is not None:
            yield {"file": path, "start": lost, "stop": at, "gap": why}
            lost = None
        for found in records:
            yield {"file": path, "start": at, "stop": stop, **found}
        at = stop
    if lost is not None:
        yield {"file": path, "start": lost, "stop": file.size, "gap": why}


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives named in the column ``file``, and one per gap between records.

    ``start`` and ``stop`` are places in the file. ``gap`` says what failed first where bytes had to be given up, and is
    null for records. Payloads are left out on request.
    """
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("gap", pa.string()), ("type", pa.string()),
                        ("id", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()), ("digest", pa.string()), ("size", pa.int64()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                rows, size = [], 0
                for row in salvage(path):
                    size += row.get("size") or 0
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 1000 or size > 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = files.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(run, RECORD)


def written_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archives that :func:`write_warc` finished below ``folder``."""
    return spark.read.parquet(f"{folder}/files")
