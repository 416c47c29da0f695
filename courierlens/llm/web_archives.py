"""Convert legacy ARC web archives to WARC, and read WARC files.

An ARC file opens with a version block.  It says how many fields the header line of a
record has: ``URL IP date type length`` in version 1, five more in version 2.  The
length then tells where the record ends; URLs may hold spaces, so fields are taken from
the right.  What WARC asks for beyond that is made from the record: an identifier from
file name and offset (converting again gives the same), an ISO timestamp, the record
type, and SHA-1 digests.  Of equal payloads one capture is written in full and the
others as ``revisit`` records that refer to it.

Archives are read whole, one file per row, so keep them near the customary 100 MB; the
files written here hold about ``FILE_BYTES`` of text.  Records move through the tasks a
file at a time, and only identifiers and digests are compared across files.

A record that ends before its declared length is kept and marked as truncated.  An
empty payload is a payload like any other.  A header line that can't be read raises
ValueError with file and offset, since nothing behind it can be located.  An empty set
of records gives no files, and reading none gives no rows.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courierlens.llm.common import stored
from courierlens.operators.lookup import lookup_join

# Bytes of records in one written archive, and of rows sent between Spark and Python at a time.
FILE_BYTES = 32 * 1024 * 1024
BATCH_BYTES = 8 * 1024 * 1024
# Header fields after the URL, by ARC version.
TRAILING_FIELDS = {b"1": 4, b"2": 9}
# Revisits that are sent whole to every task; more of them are joined by a shuffle.
BROADCAST_REVISITS = 200_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

RECORD = pa.schema(
    {
        "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "date": pa.string(),
        "ip": pa.string(), "content_type": pa.string(), "truncated": pa.bool_(), "http_header": pa.binary(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary(),
    }
)


def _inflated(content: bytes) -> bytes:
    """The archive's bytes; gzip files may consist of many members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        parts += [member.decompress(content), member.flush()]
        content = member.unused_data
    return b"".join(parts) if parts else content


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP header with its empty line, and the payload; anything else is payload alone."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (None, block)


def _timestamp(date: str) -> str:
    """ISO 8601 in UTC from the digits of an ARC date; missing parts are the earliest."""
    digits = (date + "00000101000000"[len(date) :])[:14]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2)))


def read_arc_records(name: str, data: bytes) -> Iterator[dict]:
    """Records of one ARC file, with what WARC needs to know about them."""
    trailing, place = None, 0
    while place < len(data):
        end = data.find(b"\n", place)
        line = data[place : end if end >= 0 else len(data)]
        if not line.strip():
            place += len(line) + 1
            continue
        fields = line.rstrip(b"\r").rsplit(b" ", trailing or 4)
        if len(fields) != (trailing or 4) + 1 or not fields[-1].isdigit() or end < 0:
            raise ValueError(f"no ARC record header in {name} at byte {place}")
        length = int(fields[-1])
        block = data[end + 1 : end + 1 + length]
        if trailing is None:
            trailing = TRAILING_FIELDS.get(block.split(b" ", 1)[0])
            if not line.startswith(b"filedesc:") or not trailing:
                raise ValueError(f"no known ARC version in {name}")
        else:
            url, ip, date, kind = (field.decode("utf-8", "replace") for field in fields[:4])
            header, payload = _split_http(block)
            identifier = uuid.UUID(bytes=sha1(f"{name}:{place}".encode()).digest()[:16], version=5)
            yield {
                "record_id": f"<urn:uuid:{identifier}>", "record_type": "response" if header else "resource",
                "target_uri": url, "date": _timestamp(date), "ip": ip, "truncated": len(block) < length,
                "content_type": "application/http;msgtype=response" if header else kind,
                "http_header": header, "payload_bytes": len(payload), "payload_digest": _digest(payload), "payload": payload,
            }
        place = end + 1 + length


def read_warc_records(name: str, data: bytes) -> Iterator[dict]:
    """Records of one WARC file, except those that describe the file itself."""
    place = 0
    while place < len(data):
        end = data.find(b"\r\n\r\n", place)
        lines = data[place : max(end, place)].decode("utf-8", "replace").split("\r\n")
        named = {key.lower(): value.strip() for key, _, value in (line.partition(":") for line in lines[1:])}
        if not lines[0].startswith("WARC/") or not named.get("content-length", "").isdigit():
            raise ValueError(f"no WARC record header in {name} at byte {place}")
        block = data[end + 4 : end + 4 + int(named["content-length"])]
        place = end + 8 + int(named["content-length"])
        kind = named["warc-type"]
        if kind == "warcinfo":
            continue
        header, payload = _split_http(block)
        full = kind != "revisit"
        stated = named.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "record_id": named["warc-record-id"], "record_type": kind, "target_uri": named.get("warc-target-uri"),
            "date": named["warc-date"], "ip": named.get("warc-ip-address"), "content_type": named.get("content-type"),
            "truncated": "warc-truncated" in named, "http_header": header,
            "payload_bytes": len(payload) if full else None, "payload_digest": _digest(payload) if full else stated,
            "refers_to": named.get("warc-refers-to"), "payload": payload if full else None,
        }


def _read(spark: SparkSession, path: str, parse: Callable, payloads: bool) -> DataFrame:
    schema = RECORD if payloads else RECORD.remove(RECORD.get_field_index("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                found, size = [], 0
                for record in parse(file.as_py().rsplit("/", 1)[-1], _inflated(content.as_py())):
                    found.append(record)
                    size += 500 + (record["payload_bytes"] or 0 if payloads else 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, from_arrow_schema(schema))


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped."""
    return _read(spark, path, read_arc_records, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files in a folder; digests of full records are taken anew."""
    return _read(spark, path, read_warc_records, payloads)


def find_revisits(records: DataFrame, newest: Column, min_bytes: int = 0) -> DataFrame:
    """Records to write as revisits, and the equal one to refer to: the greatest by ``newest``.

    Payloads under ``min_bytes`` are all kept in full.
    """
    spark = records.sparkSession
    original = F.struct(newest.alias("newest"), "record_id", "target_uri", "date")
    facts = stored(spark, records.where(F.col("payload_bytes") >= min_bytes).select("payload_digest", original.alias("own")), "captures")
    groups = facts.groupBy("payload_digest").agg(F.max("own").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeated = lookup_join(facts, stored(spark, groups, "repeated_payloads"), "payload_digest", "inner", BROADCAST_REVISITS)
    return repeated.where("own.record_id != original.record_id").select(
        "own.record_id", F.col("original.record_id").alias("original_id"),
        F.col("original.target_uri").alias("original_uri"), F.col("original.date").alias("original_date"),
    )


def _warc_record(row: dict) -> bytes:
    """One record without the two line ends that close it."""
    revisit = row["original_id"] is not None
    header = row["http_header"] or b""
    block = header if revisit else header + row["payload"]
    lines = {
        "WARC-Type": "revisit" if revisit else row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": row["original_id"],
        "WARC-Refers-To-Target-URI": row["original_uri"],
        "WARC-Refers-To-Date": row["original_date"],
        "Content-Type": row["content_type"],
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return f"WARC/1.0\r\n{head}\r\n".encode() + block


def packed(records: Iterator[bytes], gap: bytes, opening: Callable[[int], bytes]) -> Iterator[bytes]:
    """Join records to archives of about ``FILE_BYTES``, each behind its opening record."""
    parts, size, number = [], 0, 0
    for record in records:
        parts.append(record)
        size += len(record)
        if size > FILE_BYTES:
            yield gap.join([opening(number), *parts])
            parts, size, number = [], 0, number + 1
    if parts:
        yield gap.join([opening(number), *parts])


def _info(number: int) -> bytes:
    text = b"software: courierlens\r\nformat: WARC File Format 1.0"
    head = "WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Date: {}\r\n"
    head += "Content-Type: application/warc-fields\r\nContent-Length: {}\r\n\r\n"
    return head.format(uuid.uuid5(uuid.NAMESPACE_URL, f"courierlens:{number}"), "1970-01-01T00:00:00Z", len(text)).encode() + text


def write_archives(archives: DataFrame, path: str, gap: str) -> None:
    """Write each row's bytes as one gzipped file that ends with ``gap``."""
    writer = archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
    # Pages take much longer to pack tightly than to pack at all.
    writer.option("lineSep", gap).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _pack_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
    for archive in packed(map(_warc_record, rows), b"\r\n\r\n", _info):
        yield pa.RecordBatch.from_pydict({"archive": pa.array([archive], pa.binary())})


def convert_arc(spark: SparkSession, source: str, target: str, newest: Column | None = None, min_bytes: int = 0) -> None:
    """Write the records of ARC files as WARC files to a new folder.

    ``newest`` orders captures with equal payloads by the columns of ``read_arc``; the
    greatest is kept in full.  The files are read twice, so that payloads aren't shuffled
    to find the equal ones.
    """
    newest = F.col("date") if newest is None else newest
    revisits = stored(spark, find_revisits(read_arc(spark, source, payloads=False), newest, min_bytes), "revisits")
    records = lookup_join(read_arc(spark, source), revisits, "record_id", "left", BROADCAST_REVISITS)
    write_archives(records.mapInArrow(_pack_warc, "archive binary"), target, "\r\n\r\n")
