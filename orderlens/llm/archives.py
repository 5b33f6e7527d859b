"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC record is a header line, whose last field declares the length, and that many bytes.
Version 1 lines have five fields, version 2 lines ten. Conversion gives each record what WARC asks
for: an identifier, a timestamp, a type and digests. Of records with equal payloads one is kept
whole and the others refer to it.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import small

# URL, IP address and date come first in both versions, the length last. A type may have parameters.
_arc_line = re.compile(
    rb"(?P<url>[^\s]+) (?P<ip>[0-9A-Fa-f.:]+) (?P<date>\d{8,14}) (?P<type>[^\s;]+(?:; ?[^\s;]+)*)"
    rb"(?P<version_2> (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file>\S+))? (?P<length>\d+)\r?\n"
)

# Records handed on together.
ROWS, BYTES = 500, 8_000_000


def digest(content: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    return b32encode(sha1(content).digest()).decode()


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file, with the fields that WARC headers need.

    Bytes between records that are no header line are skipped; a record that declares more bytes
    than are left has those that are left."""
    at = 0
    while line := _arc_line.search(content, at):
        start, length = line.end(), int(line["length"])
        block = content[start : start + length]
        at = start + length
        date = line["date"].decode().ljust(14, "0")
        head, blank, payload = block.partition(b"\r\n\r\n") if block[:5] == b"HTTP/" else (b"", b"", block)
        yield {
            "record_id": str(UUID(bytes=sha1(f"{name} {line.start()}".encode()).digest()[:16], version=5)),
            "warc_type": "warcinfo" if line["url"].startswith(b"filedesc:") else "response" if blank else "resource",
            "uri": line["url"].decode("utf-8", "replace"), "ip": line["ip"].decode(),
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "content_type": "application/http; msgtype=response" if blank else line["type"].decode("utf-8", "replace"),
            "http_header": (head + blank).decode("utf-8", "replace"), "payload_digest": digest(payload), "payload": payload,
        }


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one WARC file: header fields, HTTP header, and the payload that is there."""
    at = content.find(b"WARC/")
    while at >= 0 and (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {key.strip().lower(): value.strip() for key, _, value in (x.partition(":") for x in lines)}
        start, length = end + 4, int(fields.get("content-length", 0))
        block = content[start : start + length]
        http = "application/http" in fields.get("content-type", "")
        head, blank, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        yield {
            "record_id": fields.get("warc-record-id", "")[10:-1], "warc_type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "http_header": (head + blank).decode("utf-8", "replace"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "refers_to": fields["warc-refers-to"][10:-1] if "warc-refers-to" in fields else None, "payload": payload,
        }
        at = content.find(b"WARC/", start + length)


ARC_FIELDS = ("record_id", "warc_type", "uri", "ip", "date", "content_type", "http_header", "payload_digest")
WARC_FIELDS = ("record_id", "warc_type", "uri", "date", "http_header", "payload_digest", "refers_to")


def _read(spark: SparkSession, path: str, parse: Callable, fields: tuple[str, ...], payload: bool) -> DataFrame:
    """Records of all archives below a path, in batches of bounded size, with their payload length."""
    names = [*fields, "payload_bytes", *["payload"] * payload]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True):
                rows, size = [], 0
                for record in parse(name.rsplit("/", 1)[-1], unpacked(content)):
                    size += len(record["payload"]) if payload else 0
                    rows.append({"payload_bytes": len(record["payload"]), **record})
                    if not payload:
                        del rows[-1]["payload"]
                    if len(rows) >= ROWS or size > BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spelt = ", ".join(f"{n} {'binary' if n == 'payload' else 'long' if n == 'payload_bytes' else 'string'}" for n in names)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, spelt)


def read_arc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    return _read(spark, path, arc_records, ARC_FIELDS, payload)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    return _read(spark, path, warc_records, WARC_FIELDS, payload)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> None:
    """Write the records of all ARC archives below ``arc_path`` as gzipped WARC archives.

    Among responses with equal payloads, empty ones included, that of the greatest ``rank`` (a
    column over ``read_arc``; by default the date) is a ``response``; the others are ``revisit``
    records that name it and hold only their HTTP header. Ties go to the greater record id. A
    folder of empty archives gives archives without records."""
    order = F.struct((F.col("date") if rank is None else rank).alias("rank"), "record_id", "uri", "date")
    repeated = (
        read_arc(spark, arc_path, payload=False).where("warc_type = 'response'").groupBy("payload_digest")
        .agg(F.max(order).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    records = read_arc(spark, arc_path).join(small(repeated), "payload_digest", "left")
    revisit = F.coalesce((F.col("warc_type") == "response") & (F.col("original.record_id") != F.col("record_id")), F.lit(False))
    block = F.concat(F.col("http_header").cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    refers = F.when(revisit, F.concat(
        line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "original.record_id", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("original.uri")), line("WARC-Refers-To-Date", F.col("original.date")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    )).otherwise("")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("warc_type"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")), refers,
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"),
    )
    lines = records.withColumn("block", block).select(F.concat(header.cast("binary"), "block").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)
