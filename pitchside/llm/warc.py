"""WARC archives as a Spark data source, with revisit records for repeated payloads.

The writer puts each task's records into files of bounded size, every record
a gzip member of its own that begins with its length. The reader plans one task
per file, takes filters on the record type and other header fields, unpacks a
record's headers first and skips the payloads of records that the filters drop,
or of all records when ``payload`` is ``false``. It also reads plain archives
and compressed ones without lengths.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from pitchside.session import checkpoint_root

VERSION = b"WARC/1.1"
READABLE = (b"WARC/1.0", VERSION)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
SMALLEST_REVISIT = 100

# Column and header field of each record, in the order they are written.
FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "profile": "WARC-Profile",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload binary"
BATCH_BYTES = 8 << 20
HEADER_BYTES = 4096
# Start of a gzip member with one extra field, "sl": the member's packed and unpacked length.
MEMBER = struct.Struct("<10sH2sHII")
GZIP_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it; plain paths are local or mounted ones."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _clean(value: str) -> str:
    """A header value on one line: line ends are percent-encoded, all else stays."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(fields: dict[str, str | None], payload: bytes) -> bytes:
    """One record: version line, header fields that have a value, empty line, payload, two line ends."""
    lines = [VERSION] + [f"{FIELDS[name]}: {_clean(value)}".encode() for name, value in fields.items()
                         if value is not None]
    lines += [b"Content-Length: %d" % len(payload), b"", payload]
    return b"\r\n".join(lines) + b"\r\n\r\n"


def pack_record(record: bytes) -> bytes:
    """The record as a gzip member that tells its length."""
    packer = zlib.compressobj(1, wbits=-15)
    body = packer.compress(record) + packer.flush()
    size = len(record) & 0xFFFFFFFF
    start = MEMBER.pack(GZIP_START, 12, b"sl", 8, MEMBER.size + len(body) + 8, size)
    return start + body + struct.pack("<II", zlib.crc32(record), size)


def read_headers(stream: BinaryIO) -> tuple[dict[str, str | None], int] | None:
    """Header fields and payload length of the next record; nothing at the end."""
    columns = {header.lower(): name for name, header in FIELDS.items()}
    line = stream.readline()
    if not line:
        return None
    if line.strip() not in READABLE:
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    record, size = dict.fromkeys([*FIELDS, "payload"]), 0
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        if name.lower() == "content-length":
            size = int(value)
        elif name.lower() in columns:
            record[columns[name.lower()]] = value.strip()
    return record, size


def read_records(stream: BinaryIO, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """Records whose headers match ``wanted``; other payloads are passed over unread."""
    while found := read_headers(stream):
        record, size = found
        keep = all(record[name] in values for name, values in wanted.items())
        if keep and payloads:
            record["payload"] = stream.read(size)
            stream.seek(4, 1)
        else:
            stream.seek(size + 4, 1)
        if keep:
            yield record


def read_packed(stream: BinaryIO, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """As ``read_records``, from gzip members; other payloads are not unpacked."""
    place = 0
    while start := stream.read(MEMBER.size):
        stream.seek(place)
        fields = MEMBER.unpack(start) if len(start) == MEMBER.size else None
        if not fields or fields[0][3] != 4 or fields[1:4] != (12, b"sl", 8):
            # No length: everything from here on has to be unpacked.
            yield from read_records(gzip.GzipFile(fileobj=stream), wanted, payloads)
            return
        place += fields[4]
        unpacker, text = zlib.decompressobj(31), b""
        while b"\r\n\r\n" not in text:
            packed = unpacker.unconsumed_tail or stream.read(min(HEADER_BYTES, place - stream.tell()))
            more = unpacker.decompress(packed, HEADER_BYTES)
            if not packed and not more:
                raise ValueError("a WARC record ends within its headers")
            text += more
        headers = io.BytesIO(text)
        record, size = read_headers(headers)
        if all(record[name] in values for name, values in wanted.items()):
            if payloads:
                packed = unpacker.unconsumed_tail + stream.read(place - stream.tell())
                record["payload"] = (headers.read() + unpacker.decompress(packed))[:size]
            yield record
        stream.seek(place)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = str(options.get("payload", "true")).lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests on header fields; give back the rest."""
        for test in filters:
            values = {test.value} if isinstance(test, EqualTo) else set(test.value) if isinstance(test, In) else None
            if values is not None and len(test.attribute) == 1 and test.attribute[0] in FIELDS:
                name = test.attribute[0]
                self.wanted[name] = self.wanted[name] & values if name in self.wanted else values
            else:
                yield test

    def partitions(self) -> list[ArchiveFile]:
        system, root = _open(self.path)
        found = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return [ArchiveFile(entry.path) for entry in sorted(found, key=lambda e: e.path)
                if entry.path.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        schema = pa.schema([(name, pa.string()) for name in FIELDS] + [("payload", pa.binary())])
        rows, held = [], 0
        with io.BufferedReader(_open(self.path)[0].open_input_file(partition.path), 1 << 18) as stream:
            read = read_packed if partition.path.endswith(".gz") else read_records
            for record in read(stream, self.wanted, self.payloads):
                rows.append(record)
                held += len(record["payload"] or b"") + 200
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, root = _open(self.path)
        files: list[str] = []
        out, held = None, FILE_BYTES
        for batch in batches:
            for row in batch.to_pylist():
                if held >= FILE_BYTES:
                    if out:
                        out.close()
                    # An attempt that fails leaves a name that no commit lists.
                    files.append(f"{root}/{uuid.uuid4().hex}.warc.gz.part")
                    system.create_dir(root, recursive=True)
                    out, held = system.open_output_stream(files[-1], buffer_size=1 << 20), 0
                record = pack_record(record_bytes({name: row.get(name) for name in FIELDS},
                                                  row.get("payload") or b""))
                out.write(record)
                held += len(record)
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        """Give the files of successful tasks their final names."""
        system, _ = _open(self.path)
        for message in messages:
            for name in message.files if message else []:
                system.move(name, name.removesuffix(".part"))


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` on a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of web pages, with one response per distinct payload.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id holds the payload and the others refer to it. Null html is an
    empty payload. Of several rows with that smallest id, the one with the smallest
    url is the response; rows equal in every column are treated alike.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    pages = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha2("payload", 256),
                               "payload_bytes": F.octet_length("payload").cast("long")})
    first = (pages.filter(F.col("payload_bytes") >= SMALLEST_REVISIT).groupBy(F.col("payload_digest").alias("digest"))
             .agg(F.min(F.struct("page_id", "target_uri")).alias("first"), F.count("*").alias("pages"))
             .filter("pages > 1").drop("pages"))
    pages = pages.join(first, F.col("payload_digest") == F.col("digest"), "left")
    again = F.col("digest").isNotNull() & ~F.struct("page_id", "target_uri").eqNullSafe(F.col("first"))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))

    return pages.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        "target_uri",
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        F.when(again, name("first.page_id")).alias("refers_to"), F.when(again, SAME_PAYLOAD).alias("profile"),
        F.col("payload_bytes").cast("string").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages to WARC files and read them back: one row per record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    target_uri``. Sizes and digests of responses are taken from the payload as
    read back, those of revisits from their headers. Line ends within a url come
    back percent-encoded. ``path`` defaults to a new
    folder under the shared checkpoint folder.
    """
    spark = pages.sparkSession
    register(spark)
    path = path or f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    page_records(pages).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    response = F.col("record_type") == "response"
    page = [F.regexp_extract(c, r"^<urn:page:(.*)>$", 1) for c in ("record_id", "refers_to")]
    id_type = pages.schema["page_id"].dataType
    return records.select(
        page[0].try_cast(id_type).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes").cast("long"))
        .cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring("payload_digest", 8, 64))
        .alias("payload_digest"),
        "record_type", F.when(~response, page[1].try_cast(id_type)).alias("refers_to"), "target_uri")
