"""Derive metadata and plain-text records from archived web responses (WARC 1.1).

Every response gives one ``metadata`` and one ``conversion`` record. Both name the
response they refer to, its address and date, and the digest of the payload they were made
from. The metadata lists the response's own headers. New record names follow from the
response's name, so that a repeated run gives the same records.

Chunked transfer and gzip or deflate encodings are undone first. Archives may undo them and
keep the header; a payload that does not begin like a chunk or gzip data is taken as it is.

A record that is NULL, cut short, no response or in another encoding gives nothing but a row of type ``error``,
so that no input is lost in silence. Repeated records are each converted.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.page_text import page_lines

END = b"\r\n\r\n"
GZIP = b"\x1f\x8b"
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
COLUMNS = ("record_id", "record_type", "refers_to", "target_uri", "payload_digest", "record")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record; its length and block digest are added to ``headers``."""
    lines = [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n" + block + END


def read_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order, and what follows them."""
    head, mark, rest = data.partition(END)
    if not mark:
        raise ValueError("headers do not end")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], rest


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and the block."""
    first, pairs, rest = read_headers(gzip.decompress(data) if data[:2] == GZIP else data)
    headers = {name.lower(): value for name, value in pairs}
    size = int(headers.get("content-length", -1))
    if not first.startswith("WARC/") or size < 0 or len(rest) < size:
        raise ValueError("not a whole WARC record")
    return headers, rest[:size]


def _unchunked(data: bytes) -> bytes:
    parts, at = [], 0
    while head := CHUNK.match(data, at):
        size = int(head[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(data[head.end():head.end() + size])
        at = head.end() + size + 2
        if data[at - 2:at] != b"\r\n":
            break
    if not parts:
        return data
    raise ValueError("chunks do not end")


def _inflated(data: bytes, bits: int) -> bytes:
    parts = []
    while data:
        stream = zlib.decompressobj(bits)
        parts.append(stream.decompress(data))
        if not stream.eof:
            raise ValueError("compressed data do not end")
        data = stream.unused_data if stream.unused_data[:2] == GZIP else b""
    return b"".join(parts)


def without_encodings(http: list[tuple[str, str]], header: str, data: bytes) -> bytes:
    """``data`` before the encodings that ``header`` lists were applied."""
    names = [name.strip().lower() for key, value in http if key.lower() == header for name in value.split(",")]
    for name in reversed(names):
        if not data or name in ("", "identity"):
            continue
        if name == "chunked":
            data = _unchunked(data)
        elif name in ("gzip", "x-gzip"):
            data = _inflated(data, 31) if data[:2] == GZIP else data
        elif name == "deflate":
            try:
                data = _inflated(data, 15)
            except zlib.error:  # many servers leave out the zlib header
                data = _inflated(data, -15)
        else:
            raise ValueError(f"unknown encoding {name}")
    return data


def derived(record: bytes) -> Iterator[tuple[str, str, str, str, str, bytes]]:
    """The ``COLUMNS`` of both records made from one response."""
    source, block = read_record(record)
    if source.get("warc-type") != "response":
        raise ValueError("not a response")
    status, http, payload = read_headers(block)
    payload = without_encodings(http, "transfer-encoding", payload)
    page = without_encodings(http, "content-encoding", payload)
    name, uri, date = source["warc-record-id"], source.get("warc-target-uri", ""), source.get("warc-date", "")
    found = source.get("warc-payload-digest") or digest(payload)
    kind = next((value for key, value in http if key.lower() == "content-type"), "")
    charset = kind.partition("charset=")[2].strip("\"' ;") or "utf-8"
    try:
        html = page.decode(charset, "replace")
    except LookupError:
        html = page.decode("utf-8", "replace")
    text = "\n".join(line for line, _ in page_lines(html))
    fields = [("http-status", status), *((f"http-header-{key.lower()}", value) for key, value in http),
              ("source-payload-digest", found), ("source-content-length", str(len(payload)))]
    for type_, content, body in (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode()),
        ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")),
    ):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {type_}')}>"
        headers = [("WARC-Type", type_), ("WARC-Record-ID", own), ("WARC-Refers-To", name), ("WARC-Target-URI", uri),
                   ("WARC-Date", date), ("WARC-Refers-To-Payload-Digest", found), ("Content-Type", content)]
        yield own, type_, name, uri, found, write_record(headers, body)


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """``key`` and ``COLUMNS`` for both records of every row of ``responses`` (``key, record``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                out = []
                for row in range(first, min(first + 200, len(batch))):
                    own = batch.column(0)[row].as_py()
                    try:
                        out += [(own, *found) for found in derived(batch.column(1)[row].as_py() or b"")]
                    except (ValueError, KeyError, OSError, EOFError, zlib.error):
                        out.append((own, None, "error", None, None, None, None))
                kinds = [batch.column(0).type, *[pa.string()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], [key, *COLUMNS])

    kind = responses.schema[key].dataType.simpleString()
    texts = ", ".join(f"{name} string" for name in COLUMNS[:-1])
    return responses.select(key, F.col("record").cast("binary").alias("record")).mapInArrow(rows, f"{key} {kind}, {texts}, record binary")
