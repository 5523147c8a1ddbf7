"""WARC archives of web pages: written with revisits for repeated payloads, read by splits.

Every record is a gzip member of its own, so a large archive can be read from
any byte: a task looks for gzip magic in its range, accepts a place only if it
decodes to a WARC header, and reads on, record by record, while records start
inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.llm.shared import new_folder, open_folder, stored

#: Payloads of fewer bytes are always written out.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 8 << 20
#: Tasks at most; beyond that each one reads several splits.
MOST_TASKS = 50_000
_CHUNK = 64 << 10
_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1.1\r\n"
_DATE = "2026-01-01T00:00:00Z"
_WRITTEN = pa.schema([("file", pa.string()), ("bytes", pa.int64())])
_RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
_RECORD_DDL = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def _record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": re.sub(r"[\r\n]", " ", url) if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(_VERSION + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    name, out, size = f"{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        if out is None and len(batch):
            files.create_dir(root, recursive=True)
            out = files.open_output_stream(f"{root}/{name}", compression=None)
        for row in zip(*batch.columns):
            page, url, html, refers_to = (x.as_py() for x in row)
            size += out.write(_record(page, url, (html or "").encode(), refers_to))
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": name, "bytes": size}], _WRITTEN)


def write_archives(pages: DataFrame, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write a record for every page; returns the folder and its manifest (``file``, ``bytes``).

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with
    the largest ``page_id`` is written out and the others refer to it, also
    where pages share an id.  A null ``html`` is an empty payload, a null ``url`` gives no target, and an empty table no archive.
    Files outside the manifest are left from tasks that ran again.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1("html")))
    digests = stored(pages.where("digest is not null").select("page_id", "digest"), "warc-digests")
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(latest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return folder, stored(rows.mapInArrow(partial(_write, folder), "file string, bytes long"), "warc-manifest")


class _Members:
    """Gzip members of an archive from some byte on."""

    def __init__(self, source, size: int):
        self.source, self.size = source, size

    def at(self, start: int) -> tuple[bytes, int] | None:
        """(content, end) of the WARC record that starts at a byte, or None if none does."""
        unpacker, parts, at = zlib.decompressobj(31), [], start
        self.source.seek(start)
        while not unpacker.eof:
            data = self.source.read(_CHUNK)
            if not data:
                return None
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            at += len(data)
            if len(parts[0]) >= len(_VERSION) and not parts[0].startswith(b"WARC/1."):
                return None
        content = b"".join(parts)
        return (content, at - len(unpacker.unused_data)) if content.startswith(b"WARC/1.") else None

    def first(self, start: int, end: int) -> tuple[int, bytes, int] | None:
        """The first record that starts in a range."""
        at = start
        while at < end:
            self.source.seek(at)
            data = self.source.read(min(_CHUNK, end - at) + len(_MAGIC) - 1)
            found = data.find(_MAGIC)
            if found < 0:
                at += max(len(data) - len(_MAGIC) + 1, 1)
                continue
            if record := self.at(at + found):
                return at + found, *record
            at += found + 1
        return None


def _parse(content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    sent = re.search(rb"(?i)content-length: *(\d+)", http)
    page = re.compile(r"<urn:page:(-?\d+)>")
    refers_to = headers.get("WARC-Refers-To")
    return {
        "page_id": int(m[1]) if (m := page.fullmatch(headers["WARC-Record-ID"])) else None,
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(sent[1]) if sent else len(payload),
        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "refers_to": int(page.fullmatch(refers_to)[1]) if refers_to else None,
        "payload": None if refers_to else payload,
    }


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    for batch in batches:
        for file, size, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            with files.open_input_file(f"{root}/{file}") as source:
                members, rows = _Members(source, size), []
                found = members.first(start, end)
                while found:
                    _, content, after = found
                    rows.append(_parse(content))
                    if len(rows) >= 200:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows = []
                    found = members.first(after, end) if after < end else None
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_archives(folder: str, manifest: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives, each once, whatever the splits.

    ``payload`` is null for revisits, whose ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) are those of the page they repeat.
    """
    start = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")
    splits = manifest.where("bytes > 0").select("file", "bytes", start)
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "bytes"))
    # a fixed number of tasks: the table of splits is tiny, and adaptive execution would read them all in one
    tasks = min(max(splits.count(), 1), MOST_TASKS)
    return splits.repartition(tasks).mapInArrow(partial(_read, folder), _RECORD_DDL)
