"""WARC files as a Spark data source, and a writer that stores repeated payloads once.

    spark.dataSource.register(WarcSource)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Files are planned into partitions by size. Filters on record_type, target_uri, payload_digest and record_id
are checked on a record's header; the content of records that fail, or whose payload column is not wanted
(option ``payload`` = ``false``), is passed over without being decoded.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

#: Header field behind each column that filters can be pushed to.
FIELDS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
PARTITION_BYTES = 64 << 20


def read_fields(source: BinaryIO) -> dict[str, str]:
    """The name: value lines up to the next empty line, with names in lower case."""
    fields: dict[str, str] = {}
    while (line := source.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def skip(source: BinaryIO, count: int) -> None:
    while count > 0 and (got := len(source.read(min(count, 1 << 20)))):
        count -= got


def read_records(source: BinaryIO, wanted: Iterable[tuple[str, str, Any]] = (), payload: bool = True) -> Iterator[tuple]:
    """Records whose header meets every (field, test, value); other records are not decoded.

    An HTTP header in front of a payload is taken off. A payload's length is what that header says of the
    full payload, so it is known for revisits too.
    """
    tests = {"is": lambda x, v: x == v, "in": lambda x, v: x in v, "starts": lambda x, v: x is not None and x.startswith(v)}
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = read_fields(source)
        length = int(header.get("content-length", 0))
        if not all(tests[test](header.get(field), value) for field, test, value in wanted):
            skip(source, length)
            continue
        size = length
        if header.get("content-type", "").startswith("application/http"):
            start = source.readline()
            body = _Counted(source)
            http = read_fields(body)
            length -= len(start) + body.count
            size = int(http.get("content-length", length))
        content = source.read(length) if payload else None
        if not payload:
            skip(source, length)
        yield (*(header.get(f) for f in FIELDS.values()), size, content if header.get("warc-type") != "revisit" else None)


class _Counted:
    """Counts the bytes read line by line."""

    def __init__(self, source: BinaryIO):
        self.source, self.count = source, 0

    def readline(self) -> bytes:
        line = self.source.readline()
        self.count += len(line)
        return line


class WarcFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, str, Any]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        kinds = {EqualTo: "is", In: "in", StringStartsWith: "starts"}
        for f in filters:
            if type(f) in kinds and f.attribute[0] in FIELDS:
                self.wanted.append((FIELDS[f.attribute[0]], kinds[type(f)], f.value))
            else:
                yield f

    def partitions(self) -> list[WarcFiles]:
        """Whole files, largest first, put together up to PARTITION_BYTES."""
        store, root = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        files = [info] if info.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: (-f.size, f.path))
        groups: list[list[str]] = []
        room = 0
        for f in files:
            if not groups or f.size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [WarcFiles(g) for g in groups] or [WarcFiles([])]

    def read(self, partition: WarcFiles) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                source = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from read_records(_Lines(source), self.wanted, self.payload)


class _Lines:
    """Lines and blocks of a stream that only hands out blocks."""

    def __init__(self, source: BinaryIO):
        self.source, self.held, self.at = source, b"", 0

    def fill(self) -> bool:
        more = self.source.read(1 << 20)
        self.held, self.at = self.held[self.at :] + more, 0
        return bool(more)

    def readline(self) -> bytes:
        while (end := self.held.find(b"\n", self.at)) < 0 and self.fill():
            pass
        return self.read(end + 1 - self.at if end >= 0 else len(self.held) - self.at)

    def read(self, count: int) -> bytes:
        if len(self.held) - self.at >= count:
            self.at += count
            return self.held[self.at - count : self.at]
        parts = [self.held[self.at :]]
        count -= len(parts[0])
        self.held, self.at = b"", 0
        while count > 0 and (more := self.source.read(count)):
            parts.append(more)
            count -= len(more)
        return b"".join(parts)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: Any) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below a path; see the module for the filters that are pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in upper-case base32, 40 bits of the digest at a time."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page into a new folder of WARC files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest key becomes a
    response and the others revisit it without storing the payload again. Smaller payloads are all
    responses. A null html is an empty payload. Keys become record ids ``<urn:page:KEY>``; rows that repeat
    a key and payload are responses each. Spark's text writer ends every record with two line ends, as the
    format asks.
    """
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy(F.col("digest").alias("same")).agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first, F.col("digest") == F.col("same"), "left")
    revisit = F.coalesce((F.col("key") != F.col("first")) & (F.octet_length("html") >= least_bytes), F.lit(False))
    line = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "), F.octet_length("html").cast("string"), F.lit(line * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "),
        F.when(revisit, F.concat(F.lit(f"revisit{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{line}WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")),
        F.lit(f">{line}WARC-Date: 1970-01-01T00:00:00Z{line}WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " "),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
    )
    record = F.concat(header, F.octet_length(block).cast("string"), F.lit(line * 2), block)
    rows.select(record.alias("value")).write.option("lineSep", line * 2).option("compression", "gzip").text(path)
