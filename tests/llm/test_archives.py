"""ARC files converted to WARC, written and read back."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from stratum.llm import archives as a
from stratum.session import shared_dir

HEADERS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def arc(version, pages):
    """An ARC file of made-up pages: (id, url, payload)."""
    names = f"{version} 0 Example\n{HEADERS[version]}\n"
    out = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain {len(names)}\n{names}".encode()
    for number, url, payload in pages:
        known = f"X-Source-Id: {number}\r\n" if number is not None else ""
        content = f"HTTP/1.1 200 OK\r\n{known}Content-Length: {len(payload)}\r\n\r\n".encode() + payload
        more = "200 - - 0 x.arc " if version == 2 else ""
        out += f"\n{url} 192.0.2.1 20200102030405 text/html {more}{len(content)}\n".encode() + content
    return out


def test_round_trip(spark):
    long, other = b"<p>same</p>" * 200, "é\r\n\r\nWARC/1.1\r\n\0".encode() * 90
    pages = [(1, "http://a/ b", long), (2, "http://b", long), (3, "http://c", b""), (4, "http://c", b"short"), (5, "http://c", b"short"), (9, "http://d", long), (8, "http://e", other), (None, "http://f", other)]
    files = [(arc(1, pages[:3]), "x"), (arc(2, pages[3:]), "y"), (None, "z"), (b"", "z"), (arc(1, []), "z")]
    records = a.mark_revisits(a.convert_arc(spark.createDataFrame(files, "content binary, http string")))
    folder = f"{shared_dir(spark)}/test-warc-{os.urandom(4).hex()}"
    a.write_warc(records, folder)
    read = a.read_warc(spark, folder).collect()
    ids = {r.record_id: r.source_id for r in read}
    got = {r.source_id: (r.uri, r.payload_bytes, r.payload_digest, r.record_type, ids.get(r.refers_to_id), r.payload) for r in read}
    keeper = {1: 9, 2: 9, None: 8}
    assert len(read) == len(pages)
    for number, url, payload in pages:
        revisit = number in keeper
        assert got[number] == (
            url, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
            keeper.get(number), None if revisit else payload,
        )
    assert {r.date for r in read} == {"2020-01-02T03:04:05Z"}


def test_broken_lengths_are_refused():
    good = arc(1, [(1, "http://a", b"payload")])
    assert [x[1][-7:] for x in a.arc_records(good)] == [b"payload"]
    with pytest.raises(ValueError, match="declared length"):
        list(a.arc_records(good[:-1]))
    with pytest.raises(ValueError, match="version"):
        list(a.arc_records(good.replace(b"\n1 0 Example", b"\n7 0 Example")))


def test_gzipped_files_short_dates_and_other_records(spark):
    """Made-up records that are no HTTP responses keep their media type and address."""
    lookup = b"20200102030405\r\n\r\na.example 192.0.2.7"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + b"x" * 2000
    head = arc(1, [])
    records = [
        f"\n{url} 192.0.2.7 {date} {mime} {len(content)}\n".encode() + content
        for url, date, mime, content in (
            ("dns:a.example", "20200102", "text/dns", lookup), ("http://a", "202001020304", "text/html", chunked),
            ("http://b", "2020", "text/html", chunked),
        )
    ]
    files = [(gzip.compress(head) + b"".join(map(gzip.compress, records)),)]
    folder = f"{shared_dir(spark)}/test-warc-{os.urandom(4).hex()}"
    found = a.convert_arc(spark.createDataFrame(files, "content binary"))
    assert {(r.ip, r.mime) for r in found.collect()} == {("192.0.2.7", "text/dns"), ("192.0.2.7", "text/html")}
    a.write_warc(a.mark_revisits(found.withColumn("source_id", (found["uri"] == "http://a").cast("long"))), folder)
    got = {r.uri: (r.record_type, r.date, r.payload_bytes, r.payload) for r in a.read_warc(spark, folder).collect()}
    assert got == {
        "dns:a.example": ("resource", "2020-01-02T00:00:00Z", len(lookup), lookup),
        "http://a": ("response", "2020-01-02T03:04:00Z", 2000, b"x" * 2000),
        "http://b": ("revisit", "2020-01-01T00:00:00Z", 2000, None),
    }
