"""Conversion of ARC web archives, the older format, to WARC.

An ARC file begins with a version block that names the fields of all later header lines; the
last is the length of the record's content. Each record becomes a WARC record with an id made
from its place in the archive, an ISO timestamp, a type and a SHA-256 payload digest. Of
equal payloads one is stored; the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEADERS_END = re.compile(rb"\r?\n\r?\n")  # some archives have bare line feeds
LEAST_SHARED_BYTES = 100
FILE_RECORDS = 4000
_ZONE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space for URLs
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Field names in the version blocks of both ARC versions.
_URL, _DATE, _TYPE, _LENGTH = "URL", "Archive-date", "Content-type", "Archive-length"

RECORD = "record_id string, type string, uri string, date string, content_type string, headers string, payload binary, payload_bytes long, digest string"


def _timestamp(digits: str) -> str:
    """An ARC date of up to 14 digits as a WARC date; missing parts are the earliest."""
    digits += "00000101000000"[len(digits) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, version 1 or 2, by their declared lengths."""
    at, fields = 0, None
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        length = int(line.rsplit(" ", 1)[1])
        start, at = end + 1, end + 1 + length
        block = content[start:at]
        if len(block) < length:
            raise ValueError(f"{name}: a record of {length} bytes ends after {len(block)}")
        if fields is None:
            # filedesc record: a version line, then the names of the fields of later lines.
            fields = block.decode("utf-8", "replace").splitlines()[1].split(" ")
            continue
        # Only the URL, which comes first, may hold spaces.
        values = dict(zip(fields, line.rsplit(" ", len(fields) - 1), strict=True))
        http = block.startswith(b"HTTP/")
        headers, payload = [*_HEADERS_END.split(block, maxsplit=1), b""][:2] if http else (b"", block)
        yield {
            "record_id": uuid.uuid5(_ZONE, f"{name}#{start}").urn,
            "type": "response" if http else "resource",
            "uri": values[_URL],
            "date": _timestamp(values[_DATE]),
            "content_type": "application/http; msgtype=response" if http else values[_TYPE],
            "headers": headers.decode("latin-1"),
            "payload": payload,
            "payload_bytes": len(payload),
            "digest": hashlib.sha256(payload).hexdigest(),
        }


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as ``name`` and ``content``; an archive without records
    gives none, and one cut short fails the job."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                if records := list(parse_arc(name.as_py(), content.as_py() or b"")):
                    yield pa.RecordBatch.from_pylist(records)

    return archives.select("name", "content").mapInArrow(parse, RECORD)


def _warc(record: dict) -> bytes:
    """One WARC record without the two line ends that close it."""
    block = record["headers"].encode("latin-1") + b"\r\n\r\n" if record["headers"] else b""
    fields = {
        "WARC-Type": record["type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["uri"],
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "X-Payload-Length": record["payload_bytes"],
        "Content-Type": record["content_type"],
    }
    if record["refers_to"]:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{record['refers_to']}>"}
    else:
        block += record["payload"]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def write_warc(archives: DataFrame, folder: str, order: Column | None = None) -> None:
    """Converts ARC files to compressed WARC files in ``folder``.

    Of records with equal payloads of at least 100 bytes, the least by ``order`` (a column
    over the fields of ``arc_records``; by default the date) keeps the payload. The records of
    a repeated archive row are written as often as it comes, alike; NULL content has none, and
    other columns are ignored.
    """
    records = arc_records(archives)
    keys = records.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    keys = keys.select("digest", F.struct((F.col("date") if order is None else order).alias("rank"), "record_id").alias("key"))
    first = keys.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = keys.join(first, "digest").where("key.record_id <> first.record_id")
    again = again.select(F.col("key.record_id").alias("record_id"), F.col("first.record_id").alias("refers_to")).distinct()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                yield pa.RecordBatch.from_pydict({"value": pa.array([_warc(x) for x in rows.to_pylist()], pa.binary())})

    lines = records.join(again, "record_id", "left").mapInArrow(convert, "value binary")
    # The text writer passes bytes through and ends each row with the separator.
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": str(FILE_RECORDS)}
    lines.select(F.col("value").cast("string")).write.options(**options).text(folder)


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of a WARC file by their declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(fields["Content-Length"])
        block = content[end + 4 : at]
        http = block.startswith(b"HTTP/")
        headers, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "type": fields["WARC-Type"],
            "uri": fields["WARC-Target-URI"],
            "date": fields["WARC-Date"],
            "content_type": fields["Content-Type"],
            "headers": headers.decode("latin-1"),
            "payload": None if revisit else payload,
            "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        }
        at += 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder, with ``refers_to``; a revisit has no payload
    but its size and digest."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = list(parse_warc(gzip.decompress(content.as_buffer())))
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_pylist(rows[i : i + 500], schema=_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, f"{RECORD}, refers_to string")


_SCHEMA = pa.schema(
    [
        (name, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[kind])
        for name, kind in (field.split(" ") for field in f"{RECORD}, refers_to string".split(", "))
    ]
)
