"""Legacy web archives converted to WARC: ARC records parsed, deduplicated and rewritten.

An ARC file starts with a version block that names the fields of its header lines; each
record then has one such line and as many bytes as the line declares. An HTTP response
becomes a WARC response and anything else a resource of its media type, with an identifier,
timestamp, address and digests made from what the ARC holds. Records with equal payloads become revisits of one response. Archives are written
as files of gzip members, one per record, and can be read back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Fields after the URL in the header lines of ARC versions 1 and 2.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
#: Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 1000
#: The header field that keeps the size of the whole payload, which a revisit leaves out.
PAYLOAD_BYTES = "X-Payload-Bytes"
#: An archive file is closed when its records exceed this size.
ARCHIVE_BYTES = 16 << 20

RECORDS = (
    "record_id string, uri string, date string, source_id long, payload_digest string, "
    "payload_bytes long, ip string, mime string, http binary, payload binary"
)
READ_BACK = (
    "record_id string, record_type string, uri string, date string, source_id long, "
    "payload_digest string, payload_bytes long, refers_to_id string, payload binary"
)


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content of each record of an ARC file, version block left out.

    The file may be gzipped, as a whole or record by record.
    """
    if archive.startswith(b"\x1f\x8b"):
        archive = gzip.decompress(archive)
    if not archive:
        return
    line_end = archive.index(b"\n")
    version_end = archive.index(b"\n", line_end + 1)
    version = archive[line_end + 1 : version_end].split()[0]
    if version not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {version!r}")
    fields = ARC_FIELDS[version]
    at = line_end + 1 + int(archive[:line_end].rsplit(b" ", 1)[1])
    while at < len(archive):
        if archive[at : at + 1] == b"\n":  # records are set apart by an empty line
            at += 1
            continue
        line_end = archive.index(b"\n", at)
        url, *values = archive[at:line_end].decode("utf-8", "replace").rsplit(" ", len(fields))
        header = dict(zip(fields, values), url=url)
        length = int(header["length"])
        content = archive[line_end + 1 : line_end + 1 + length]
        if len(content) < length:
            raise ValueError(f"the ARC record of {url} ends before its declared length")
        yield header, content
        at = line_end + 1 + length


def arc_time(date: str) -> str:
    """An ARC date as WARC writes it; parts that a short date lacks are the earliest ones."""
    full = date + "19700101000000"[len(date) :]
    return datetime.strptime(full, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """The header, with its empty line, and the payload of an HTTP response."""
    end = content.find(b"\r\n\r\n")
    return (content[: end + 4], content[end + 4 :]) if end >= 0 else (b"", content)


def http_field(http: bytes, name: str) -> str | None:
    """The value of a field of an HTTP or WARC header."""
    for line in http.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def _converted(batches: Iterator[pa.RecordBatch], id_field: str) -> Iterator[pa.RecordBatch]:
    """WARC fields of every record of the ARC files."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [*[pa.string()] * 3, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 2, *[pa.binary()] * 2]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for header, content in arc_records(archive.as_py() or b""):
                http, payload = http_parts(content) if content.startswith(b"HTTP/") else (b"", content)
                digest = hashlib.sha1(payload).hexdigest()
                source = http_field(http, id_field)
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {header['date']} {source} {digest}")
                rows.append((
                    f"<urn:uuid:{name}>", header["url"], arc_time(header["date"]),
                    _number(source), digest, len(payload), header["ip"], header["mime"], http, payload,
                ))
                size += len(content)
                if size >= ARCHIVE_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def convert_arc(archives: DataFrame, content_col: str = "content", id_field: str = "X-Source-Id") -> DataFrame:
    """The records of ARC files, one file's bytes per row, with their WARC fields.

    ``source_id`` is the number that an HTTP header field named ``id_field`` carries, or
    null. A null or empty file has no records; one that breaks its declared lengths or has
    an unknown version stops the job. Other columns are not read.
    """
    return archives.select(archives[content_col].alias("content")).mapInArrow(
        lambda b: _converted(b, id_field), RECORDS
    )


def mark_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to_id``: for a repeated payload the record that keeps it, else null.

    Of records with equal payloads of at least ``min_bytes`` the one with the largest
    ``source_id`` keeps it; rows that repeat this id keep theirs too. The payloads are
    compared by digest, counted before they are joined.
    """
    repeated = records.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.count("*").alias("copies"),
        F.max(F.struct(F.coalesce("source_id", F.lit(-1)).alias("source"), "record_id")).alias("keeper"),
    ).where("copies > 1")
    keeps = F.coalesce("source_id", F.lit(-1)) == F.col("keeper.source")
    return records.join(repeated, "payload_digest", "left").select(
        *[records[c] for c in records.columns],
        F.when(~keeps, F.col("keeper.record_id")).alias("refers_to_id"),
    )


def _warc_record(row: dict) -> bytes:
    """One WARC record as a gzip member."""
    revisit = row["refers_to_id"] is not None
    block = row["http"] + (b"" if revisit else row["payload"])
    base32 = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    kind = "revisit" if revisit else "response" if row["http"] else "resource"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {row['record_id']}",
        f"WARC-Date: {row['date']}",
        f"WARC-Target-URI: {row['uri']}",
        f"WARC-Payload-Digest: sha1:{base32}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        f"Content-Type: {'application/http;msgtype=response' if row['http'] else row['mime']}",
        f"Content-Length: {len(block)}",
        f"{PAYLOAD_BYTES}: {row['payload_bytes']}",
    ]
    if row["ip"] not in ("", "-", "0.0.0.0"):
        lines.append(f"WARC-IP-Address: {row['ip']}")
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {row['refers_to_id']}",
        ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole archive files of bounded size."""
    members: list[bytes] = []
    for batch in batches:
        for at in range(0, len(batch), 256):
            for row in batch.slice(at, 256).to_pylist():
                members.append(_warc_record(row))
            if sum(map(len, members)) >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["content"])
                members = []
    if members:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["content"])


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records with ``refers_to_id`` to WARC files in a new folder.

    Spark's text writer commits the files, so a lost task leaves no half archive. It ends
    each file with a zero byte, which gzip readers take as padding.
    """
    records.mapInArrow(_filled, "content binary").select(F.col("content").cast("string")).write.option(
        "lineSep", "\0"
    ).option("maxRecordsPerFile", 1).text(folder)


def _members(archive: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a WARC file, by the declared lengths."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as records:
        while first := records.readline():
            lines = [first]
            while lines[-1] != b"\r\n":
                lines.append(records.readline())
                if not lines[-1]:
                    raise ValueError("a WARC file ends inside a header")
            head = b"".join(lines)
            length = int(http_field(head, "Content-Length"))
            block = records.read(length)
            if len(block) < length or records.read(4) != b"\r\n\r\n":
                raise ValueError("a WARC record breaks its declared length")
            yield head, block


def _read(batches: Iterator[pa.RecordBatch], id_field: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in READ_BACK.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for head, block in _members(archive.as_py()):
                is_http = (http_field(head, "Content-Type") or "").startswith("application/http")
                http, payload = http_parts(block) if is_http else (b"", block)
                revisit = http_field(head, "WARC-Type") == "revisit"
                digest = base64.b32decode(http_field(head, "WARC-Payload-Digest").removeprefix("sha1:")).hex()
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError("a WARC payload does not match its digest")
                size = _number(http_field(head, PAYLOAD_BYTES)) if revisit else len(payload)
                rows.append((
                    http_field(head, "WARC-Record-ID"), http_field(head, "WARC-Type"),
                    http_field(head, "WARC-Target-URI"), http_field(head, "WARC-Date"),
                    _number(http_field(http, id_field)), digest, size,
                    http_field(head, "WARC-Refers-To"), payload if payloads and not revisit else None,
                ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_warc(
    spark: SparkSession, folder: str, id_field: str = "X-Source-Id", payloads: bool = True
) -> DataFrame:
    """The records of all WARC files of a folder, checked against their digests.

    ``payload_digest`` (lower-case hex SHA-1) and ``payload_bytes`` are those of the full
    payload for revisits as well; their ``payload`` is null and ``refers_to_id`` names the
    record that has it.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(lambda b: _read(b, id_field, payloads), READ_BACK)
