"""Writes web pages as WARC archives and reads archives as a table.

Archives are written by Spark's text writer, so they can go wherever the cluster stores its files: the blank
lines that end a record are the writer's line separator. They are read by a Python data source. It plans one
partition per archive, takes over predicates on the record type, the target URI and the record id, and parses the
header of each record first; the payload of a record that they reject is skipped, not decoded.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

from mintmark.llm.frames import stored

END = "\r\n\r\n"
# Of equal payloads of at least so many bytes, one is stored.
LEAST_SHARED = 1000
# Records in an archive, which one task reads.
MOST_RECORDS = 20_000
RECORD = ("record_id string, record_type string, target_uri string, date string, payload_digest string, payload_length long, "
          "refers_to string, payload binary")
HEADERS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri", "WARC-Date": "date",
           "WARC-Payload-Digest": "payload_digest", "WARC-Payload-Length": "payload_length", "WARC-Refers-To": "refers_to"}
PUSHED = ("record_id", "record_type", "target_uri")


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder of archives.

    A null ``html`` is an empty payload, a null ``url`` an empty target. Of records with equal payloads of at
    least LEAST_SHARED bytes, the one with the largest page_id is a response, and the others are revisits that refer to
    it and have no payload of their own. Rows that repeat a page_id all become records. An archive has MOST_RECORDS at most.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    shared = stored(pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("times")).where("times > 1").select("digest", "stored"), "shared-payloads")
    joined = pages.join(shared, "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("page_id"))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    # a line break would end the header
    target = F.regexp_replace("url", r"[\r\n]", "")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", uri("page_id")), field("WARC-Date", F.lit(date)), field("WARC-Target-URI", target),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), field("WARC-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, F.concat(field("WARC-Refers-To", uri("stored")),
                                 field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))), F.lit("\r\n"))
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    record = F.concat(header.cast("binary"), body).cast("string")
    joined.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).option("maxRecordsPerFile", MOST_RECORDS).text(path)


def page_id_of(record_id: str) -> Column:
    """The page id in a record id that ``write_warc`` made."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


class Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 else None
            if column in PUSHED:
                self.tests.append((column, "starts", f.value) if isinstance(f, StringStartsWith) else
                                  (column, "in", frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        files, root = pa.fs.FileSystem.from_uri(self.path)
        scheme = self.path.partition("://")[0] + "://" + self.path.partition("://")[2].partition("/")[0] if "://" in self.path else "file://"
        found = files.get_file_info(pa.fs.FileSelector(root, recursive=True))
        return [Archive(f"{scheme}{x.path if x.path.startswith('/') else '/' + x.path}") for x in found
                if x.is_file and x.size and not x.base_name.startswith(("_", "."))]

    def _wanted(self, record: dict) -> bool:
        return all((record[c] or "").startswith(v) if how == "starts" else record[c] in v for c, how, v in self.tests)

    def read(self, archive: Archive) -> Iterator[pa.RecordBatch]:
        files, path = pa.fs.FileSystem.from_uri(archive.path)
        rows, size = [], 0
        with files.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
            stream = gzip.open(raw) if path.endswith(".gz") else raw
            for record in records(stream, self._wanted):
                rows.append(record)
                size += len(record["payload"] or b"")
                if size > 8 << 20 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                    ("payload_digest", pa.string()), ("payload_length", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])


def records(stream, wanted=lambda record: True) -> Iterator[dict]:
    """The records of an open archive that pass ``wanted``, which sees their headers."""
    buffer, ended = bytearray(), False

    def fill(size: int) -> None:
        nonlocal ended
        while len(buffer) < size and not ended:
            more = stream.read(max(1 << 20, size - len(buffer)))
            ended = not more
            buffer.extend(more)

    while True:
        fill(2)
        while buffer[:2] == b"\r\n":
            del buffer[:2]
            fill(2)
        if not buffer:
            return
        end, seen = -1, 0
        while end < 0:
            end = buffer.find(b"\r\n\r\n", max(0, seen - 3))
            seen = len(buffer)
            if end < 0:
                if ended:
                    raise ValueError("an archive ends inside a record's header")
                fill(seen + 1)
        lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
        del buffer[:end + 4]
        record, length = dict.fromkeys(HEADERS.values()), 0
        for line in lines[1:]:
            name, _, value = line.partition(":")
            if name == "Content-Length":
                length = int(value)
            elif name in HEADERS:
                record[HEADERS[name]] = value.strip()
        record["payload_length"] = length if record["payload_length"] is None else int(record["payload_length"])
        fill(length)
        if len(buffer) < length:
            raise ValueError("an archive ends inside a record's payload")
        if wanted(record):
            yield record | {"payload": bytes(buffer[:length])}
        del buffer[:length]


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record, see RECORD."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; filters on its headers are applied while reading."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)
