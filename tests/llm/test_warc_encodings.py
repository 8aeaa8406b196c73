"""Archived responses in the encodings in which they were received."""

import gzip
import zlib

import pytest

from strata.llm import warc

PAGE = "<p>café</p><p>two</p>".encode()


def chunked(data):
    return b"".join(b"%x;own=1\r\n%s\r\n" % (len(data[i:i + 7]), data[i:i + 7]) for i in range(0, len(data), 7)) + b"0\r\n\r\n"


def response(headers, body):
    http = "HTTP/1.1 200 OK\r\n" + "".join(f"{h}\r\n" for h in headers) + "\r\n"
    return warc.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>")], http.encode() + body)


@pytest.mark.parametrize(("headers", "body"), [
    (["Transfer-Encoding: chunked"], chunked(PAGE)),
    (["Content-Encoding: gzip"], gzip.compress(PAGE[:9]) + gzip.compress(PAGE[9:])),
    (["content-encoding: GZIP", "transfer-encoding: chunked"], chunked(gzip.compress(PAGE))),
    (["Content-Encoding: deflate"], zlib.compress(PAGE)),
    (["Content-Encoding: deflate"], zlib.compress(PAGE, wbits=-15)),
    (["Content-Encoding: gzip", "Transfer-Encoding: chunked"], PAGE),
])
def test_encodings_are_undone(headers, body):
    _, conversion = warc.derived(response(headers, body))
    assert warc.read_record(conversion[-1])[1].decode() == "café\ntwo"


def test_other_encodings_give_an_error_row(spark):
    # The encoded bytes are made up for this test.
    rows = [(1, response(["Content-Encoding: br"], b"\x0b\x02")), (2, response(["Content-Encoding: gzip"], gzip.compress(PAGE)[:20])),
            (3, response(["Content-Encoding: deflate"], b"\xff\xff")), (4, response(["Transfer-Encoding: chunked"], chunked(PAGE)[:-9]))]
    found = warc.derive_records(spark.createDataFrame([(i, bytearray(r)) for i, r in rows], "page_id long, record binary"), "page_id").collect()
    assert sorted((r.page_id, r.record_type) for r in found) == [(i, "error") for i in range(1, 5)]
