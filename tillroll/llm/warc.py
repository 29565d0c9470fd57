"""WARC archives: written with Spark's text writer, read by a Python data source.

Archives are uncompressed and hold one HTTP response per page. Pages with equal
payloads share one response record; the others are revisit records that refer
to it and carry no payload.

The source plans whole files into partitions, so record boundaries never have to
be guessed. It reads each record's headers first, applies the filters that Spark
pushes down to them, and passes over the content of records that aren't wanted.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringStartsWith)

from .scratch import shared_folder

LINE = "\r\n"
#: Archive bytes that one partition reads, unless a single file has more.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
          "content_type string, payload_bytes long, payload binary")
#: Columns that the source can filter on, and the headers that hold them.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to",
           "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest", "content_type": "content-type"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, by five hexadecimal digits at a time."""
    digest = F.sha1(payload)
    quads = [F.lpad(F.upper(F.conv(F.substring(digest, i, 5), 16, 32)), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    A null html is an empty payload. Of equal payloads, the one with the largest
    page_id is stored; a null page_id counts as smallest. Repeated rows of that
    page are each stored. White space and control characters in a url are left
    out, because a header can't hold them.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    stored = (rows.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("digest", "stored_id"))
    rows = rows.join(stored, "digest", "left")
    again = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))

    http = F.concat(F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length("html").cast("string"), F.lit(LINE * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"), header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", page_urn(F.col("page_id"))), header("WARC-Date", F.lit(captured)),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")), F.lit("")),
        F.when(again, F.concat(header("WARC-Refers-To", page_urn(F.col("stored_id"))),
                               header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    # A record ends with two line breaks, which is what the writer puts after each row.
    rows.select(record.alias("value")).write.option("lineSep", LINE * 2).text(folder)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def read_headers(file: BinaryIO) -> dict[str, str] | None:
    """The headers of the record that begins here, by lower-case name; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    out, last = {}, ""
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in " \t" and last:  # a long value goes on
            out[last] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        last = name.strip().lower()
        out[last] = value.strip()
    return out


def split_http(content_type: str, block: bytes) -> tuple[bytes, int]:
    """The payload of a record block, and the payload's length as its HTTP headers give it or as it is."""
    if not content_type.startswith("application/http"):
        return block, len(block)
    head, _, payload = block.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return payload, int(value)
    return payload, len(payload)


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the conditions on single headers; the rest stays with Spark."""
        for condition in filters:
            column = ".".join(condition.attribute) if hasattr(condition, "attribute") else ""
            kind = {EqualTo: "in", In: "in", StringStartsWith: "starts", IsNotNull: "is"}.get(type(condition))
            if column in HEADERS and kind:
                value = getattr(condition, "value", None)
                self.wanted.append((column, kind, tuple(value) if isinstance(value, (list, tuple)) else (value,)))
            else:
                yield condition

    def accepts(self, headers: dict[str, str]) -> bool:
        for column, kind, values in self.wanted:
            value = headers.get(HEADERS[column])
            if value is None or kind == "in" and value not in values or kind == "starts" and not value.startswith(values[0]):
                return False
        return True

    def _files(self) -> tuple[fs.FileSystem, str]:
        if self.path.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.path.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path)

    def partitions(self) -> list[InputPartition]:
        store, path = self._files()
        found = [store.get_file_info(path)]
        if found[0].type == fs.FileType.Directory:
            found = store.get_file_info(fs.FileSelector(path))
        out, size = [], PARTITION_BYTES
        for info in sorted(found, key=lambda f: f.path):
            if info.type == fs.FileType.File and info.size and info.base_name[0] not in "._":
                if size + info.size > PARTITION_BYTES:
                    out.append(Files([]))
                    size = 0
                out[-1].paths.append(info.path)
                size += info.size
        return out or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = self._files()
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                file = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                while (headers := read_headers(file)) is not None:
                    length = int(headers.get("content-length", 0))
                    if not self.accepts(headers):
                        file.seek(length, 1)
                        continue
                    payload, full = split_http(headers.get("content-type", ""), file.read(length))
                    rows.append((*(headers.get(name) for name in HEADERS.values()), full, payload))
                    size += length + 500
                    if size > BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          [*HEADERS, "payload_bytes", "payload"])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``, once registered with the session."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, with the columns of SCHEMA.

    Plain files and .gz files are read. Conditions on record_type, record_id,
    refers_to, target_uri, payload_digest and content_type reach the source.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(folder)


def archive_report(spark: SparkSession, location: str) -> DataFrame:
    """Archive the pages in a folder of tables, and list the records as read back."""
    folder = shared_folder(spark)
    write_archives(spark.read.parquet(f"{location}/pages.parquet"), folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("payload_digest", "^sha1:", ""))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
