"""WARC archives as a Spark data source.

Reading plans one task for a few files, pushes filters on record headers into the
scan, parses each record's headers first, and inflates a payload only if the record
is wanted and the schema asks for payloads. Writing makes one compressed member for
each record and notes its length in the member's header ("sl"), so that readers can
jump over it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

from folio.llm.rows import utf8
from folio.session import fresh_dir
from folio.sources.tables import read_table

FIELDS = {  # column: record header
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join([*(f"{name} string" for name in FIELDS), "payload_bytes long", "payload binary"])
FILE_BYTES = 128 << 20
LEAD = 4096
END = b"\r\n\r\n"


def pack_member(data: bytes, level: int) -> bytes:
    """A gzip member with its own length, and that of the data, in the extra field ``sl``."""
    squeeze = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    head = struct.pack("<4sIBBH2sHII", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, len(body) + 32, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _skip_length(lead: bytes) -> int:
    """The member's length by its extra field ``sl``; 0 if it has none."""
    if not lead[3] & 4:
        return 0
    at, end = 12, 12 + int.from_bytes(lead[10:12], "little")
    while at + 4 <= end:
        size = int.from_bytes(lead[at + 2 : at + 4], "little")
        if lead[at : at + 2] == b"sl" and size == 8:
            return int.from_bytes(lead[at + 4 : at + 8], "little")
        at += 4 + size
    return 0


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(file, size: int, wanted):
    """Headers and content of the records of an open file for which ``wanted(headers)`` is true, compressed or not."""
    at = 0
    while at < size:
        file.seek(at)
        lead = file.read(LEAD)
        packed = lead[:2] == b"\x1f\x8b"
        inflate = zlib.decompressobj(31) if packed else None
        data = inflate.decompress(lead) if packed else lead
        while END not in data:
            more = file.read(LEAD)
            if not more:
                raise ValueError(f"a record at byte {at} has no end of headers")
            data += inflate.decompress(more) if packed else more
        head, _, body = data.partition(END)
        headers = _headers(head)
        length, take = int(headers.get("content-length", 0)), wanted(headers)
        if not packed:
            begin, at = at + len(head) + 4, at + len(head) + 4 + length + 4
            if take:
                file.seek(begin)
                yield headers, file.read(length)
            continue
        if not take and (skip := _skip_length(lead)):
            at += skip
            continue
        content = [body]
        while not inflate.eof:
            more = file.read(1 << 16)
            if not more:
                raise ValueError(f"the record at byte {at} is cut off")
            content.append(inflate.decompress(more))
        at = file.tell() - len(inflate.unused_data)
        if take:
            yield headers, b"".join(content)[:length]


def _row(headers: dict[str, str], content: bytes, columns: list[str]) -> dict:
    """The columns of a record; the payload of an HTTP message is what follows its own headers."""
    message = headers.get("content-type", "").startswith("application/http")
    http, _, payload = content.partition(END) if message else (b"", b"", content)
    row = {name: headers.get(header) for name, header in FIELDS.items() if name in columns}
    if "payload_bytes" in columns:
        row["payload_bytes"] = int(_headers(http).get("content-length", len(payload)))
    if "payload" in columns:
        row["payload"] = None if headers.get("warc-type") == "revisit" else payload
    return row


@dataclass
class Files(InputPartition):
    paths: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters):
        for test in filters:
            name = test.attribute[0] if getattr(test, "attribute", None) else None
            if name in FIELDS and isinstance(test, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.tests.append((FIELDS[name], type(test).__name__, getattr(test, "value", None)))
            else:
                yield test

    def wanted(self, headers: dict[str, str]) -> bool:
        for header, kind, value in self.tests:
            own = headers.get(header)
            if own is None or not {
                "EqualTo": lambda: own == value, "In": lambda: own in value,
                "StringStartsWith": lambda: own.startswith(value), "IsNotNull": lambda: True,
            }[kind]():
                return False
        return True

    def partitions(self):
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        files = sorted((x.path, x.size) for x in found if x.is_file and x.base_name.endswith((".warc", ".warc.gz")) and x.base_name[0] not in "._")
        groups, held = [[]], 0
        for name, size in files:
            if groups[-1] and held + size > FILE_BYTES // 8:
                groups.append([])
                held = 0
            groups[-1].append((name, size))
            held += size
        return [Files(group) for group in groups]

    def read(self, partition: Files):
        store, _ = fs.FileSystem.from_uri(self.path)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.columns])
        needs_content = {"payload", "payload_bytes"} & {*self.columns}
        rows, held = [], 0

        def headers_only(headers):
            if self.wanted(headers):
                rows.append(_row(headers, b"", self.columns))
            return False

        for path, size in partition.paths:
            with store.open_input_file(path) as file:
                for headers, content in read_records(file, size, self.wanted if needs_content else headers_only):
                    rows.append(_row(headers, content, self.columns))
                    held += len(content)
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows.clear()
                        held = 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own under a temporary name; the commit gives them their final names."""

    def __init__(self, path: str, level: int):
        self.path, self.level = path, level
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _record(self, row: dict) -> bytes:
        revisit, payload = row["record_type"] == "revisit", row["payload"] or b""
        http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        content = http if revisit else http + payload
        lines = ["WARC/1.1", f"WARC-Date: {row.get('date') or self.date}"]
        names = {"warc-type": "WARC-Type", "warc-record-id": "WARC-Record-ID", "warc-target-uri": "WARC-Target-URI",
                 "warc-refers-to": "WARC-Refers-To", "warc-payload-digest": "WARC-Payload-Digest"}
        for column, header in FIELDS.items():
            if header in names and row.get(column) is not None:
                lines.append(f"{names[header]}: {' '.join(str(row[column]).split())}")
        if revisit:
            lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
        return pack_member("\r\n".join(lines).encode() + END + content + END, self.level)

    def write(self, iterator):
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path, recursive=True)
        names, file, held = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or held > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    file, held = store.open_output_stream(f"{path}/_{names[-1]}", compression=None), 0
                data = self._record(row)
                file.write(data)
                held += len(data)
        if file:
            file.close()
        return Written(names)

    def commit(self, messages):
        store, path = fs.FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            store.move(f"{path}/_{name}", f"{path}/{name}")

    def abort(self, messages):
        store, path = fs.FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            store.delete_file(f"{path}/_{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc")``; give a schema with fewer columns to leave payloads packed."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to; choose mode append")
        return WarcWriter(self.options["path"], int(self.options.get("level", 3)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let filters reach Python data sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, least: int = 100) -> None:
    """Write a record for each page (page_id, url, html) into the folder ``path``.

    Of pages with the same payload of ``least`` bytes or more, that with the smallest
    page_id is a response and all others revisit it; shorter payloads are always
    stored. A null html is an empty payload. Pages without an id revisit, and are never
    revisited; rows that repeat the smallest id are responses too.
    """
    register(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").alias("target_uri"), utf8("html").alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    first = rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda column: F.format_string("<urn:page:%d>", column)
    (
        rows.join(first, "payload_digest", "left").select(
            F.when(F.col("page_id").isNotNull(), name(F.col("page_id"))).alias("record_id"),
            F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
            F.when(again, name(F.col("first"))).alias("refers_to"),
            F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"), "payload_bytes",
            F.when(~again, F.col("payload")).alias("payload"),
        ).write.format("warc").mode("append").save(path)
    )


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of all archives below ``path``; name fewer columns to leave payloads packed."""
    register(spark)
    return spark.read.format("warc").schema(columns).load(path)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold: sizes and digests are taken anew from stored payloads."""
    path = fresh_dir(spark, "archives")
    archive_pages(read_table(spark, root, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")
    stored = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
