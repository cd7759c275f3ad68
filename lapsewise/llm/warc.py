"""Web archives: pages written as WARC records and read back by splits.

Each record is a gzip member of its own, so a file can be read from any record. A
reading task gets a byte range. It looks for the first gzip magic in it that really
starts a record, which it tells by decoding the header, and then reads every record
that starts inside its range, running past the end for the last one. So each record
is read by exactly one task, and one large file keeps many tasks busy.

Of pages with equal payloads, the one with the largest id is stored in full as a
response; the others are revisit records that refer to it. Writing tasks return a
manifest of their finished files; files of failed attempts are in no manifest and are
never read.

Null payloads are empty ones and may be revisits too. Null addresses are left out.
Pages with a null id are stored in full.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.stored import new_folder, written
from lapsewise.llm.columns import text_or_empty

MAGIC = b"\x1f\x8b\x08"
FILE_BYTES, SPLIT_BYTES = 1 << 30, 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"
RECORD = "path string, offset long, record_type string, record_id string, target_uri string, refers_to string, " \
         "payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to=None, captured: str = CAPTURED) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured: str = CAPTURED, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all pages below ``folder`` and return the manifest: ``path``, ``bytes`` and ``records``."""
    folder = folder or new_folder(pages.sparkSession, "warc")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        text_or_empty(html_col).cast("binary").alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    marked = rows.where("id IS NOT NULL").select("id", "sha")
    kept = marked.groupBy("sha").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = marked.join(kept, "sha").where("id != kept").select("id", "sha", "kept").distinct()

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        out, name, size, count = None, "", 0, 0
        done = lambda: pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "bytes": size, "records": count}])
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "html", "kept"))):
                if out is None:
                    name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                member = record(*row, captured=captured)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    # By payload too: an id may repeat with another page.
    found = rows.join(revisits, ["id", "sha"], "left").drop("sha")
    return written(found.mapInArrow(stored, "path string, bytes long, records long"), "manifest")


def _inflated(file: io.BufferedReader, at: int, most: int | None = None) -> tuple[bytes, int]:
    """The member that starts at ``at`` and where it ends; only its first bytes if ``most`` is given."""
    file.seek(at)
    inflater, parts, end = zlib.decompressobj(31), [], at
    while not inflater.eof:
        piece = file.read(4096)
        if not piece:
            raise EOFError(f"the record at {at} is cut off")
        end += len(piece)
        parts.append(inflater.decompress(piece, most or 0))
        if most:
            return parts[0], end
    return b"".join(parts), end - len(inflater.unused_data)


def _first_record(file: io.BufferedReader, start: int, end: int) -> int | None:
    """Where the first record at or after ``start`` and before ``end`` begins."""
    at = start
    while at < end:
        file.seek(at)
        block = file.read(min(1 << 16, end - at) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        if found < 0:
            at += 1 << 16
            continue
        at += found
        try:
            if _inflated(file, at, 16)[0].startswith(b"WARC/1."):
                return at
        except (zlib.error, EOFError):
            pass  # these bytes only look like a member
        at += 1
    return None


def records_between(file: io.BufferedReader, size: int, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record that starts in ``[start, end)``."""
    at = _first_record(file, start, min(end, size))
    while at is not None and at < min(end, size):
        content, after = _inflated(file, at)
        yield at, content
        at = after


def _field(head: bytes, name: str) -> str | None:
    m = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)\r?$", head)
    return m and m[1].decode()


def parse(path: str, offset: int, content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    http, _, payload = block[: int(_field(head, "Content-Length"))].partition(b"\r\n\r\n")
    kind, sha = _field(head, "WARC-Type"), (_field(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
    if kind == "response" and sha and digest(payload) != sha:
        raise ValueError(f"the payload at {path}:{offset} doesn't fit its digest")
    bare = lambda name: (_field(head, name) or "").removeprefix("<urn:page:").removesuffix(">") or None
    return {
        "path": path, "offset": offset, "record_type": kind, "record_id": bare("WARC-Record-ID"),
        "target_uri": _field(head, "WARC-Target-URI"), "refers_to": bare("WARC-Refers-To"), "payload_digest": sha or None,
        "payload_bytes": int(_field(http, "Content-Length") or len(payload)), "payload": None if kind == "revisit" else payload,
    }


def read_archives(spark: SparkSession, manifest: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the files in ``manifest`` (``path`` and ``bytes``)."""
    count = manifest.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    # Splits are tiny rows with much work behind each, so their tasks are counted out, not left to row sizes.
    tasks = max(min(count, 2 * spark.sparkContext.defaultParallelism), count // 16)
    splits = manifest.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(split_bytes).cast("bigint"))).alias("start")
    ).repartition(tasks, "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                system, path = FileSystem.from_uri(split["path"])
                with system.open_input_file(path) as raw:
                    file, rows, held = io.BufferedReader(raw, 1 << 20), [], 0
                    for offset, content in records_between(file, split["bytes"], split["start"], split["start"] + split_bytes):
                        rows.append(parse(split["path"], offset, content))
                        held += len(content)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in RECORD.split(", "))])
    return splits.mapInArrow(read, RECORD)
