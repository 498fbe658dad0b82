"""Web archives (WARC 1.1): a writer, and a Spark data source that reads headers first.

The reader plans one partition per archive file. Filters on the record type
and on other header columns are applied to the headers alone; payloads that no
row needs are skipped over, not decoded.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

# Header fields that the reader returns as columns, with the lower-case name each has in a record.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", payload_bytes long, payload binary"
RECORD_END = b"\r\n\r\n"
ID_PREFIX = "<urn:page:"


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                max_records: int = 20_000) -> None:
    """Write one record per page to archive files in the new folder ``path``, each record compressed on its own.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, a null url leaves its header out, and line breaks in a url are
    percent-encoded. Among pages of equal payload of at least
    ``min_revisit_bytes`` bytes, the smallest page_id is a ``response``; the
    others are ``revisit`` records that refer to it and hold no payload.
    Rows without a page_id are left out. Repeated rows are written each time.

    Only ids and digests are grouped by payload; the pages themselves are
    joined to the outcome by id, so a payload that a third of all pages share
    does not gather them in one task.
    """
    rows = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    narrow = rows.select("page_id", "digest").distinct()
    originals = narrow.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = narrow.join(originals, "digest").filter("page_id <> original")
    decided = rows.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left")
    decided = decided.withColumn("original", F.when(F.octet_length("html") >= min_revisit_bytes, F.col("original")))
    store, root = fs.FileSystem.from_uri(path)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    store.create_dir(root)
    decided.select(_record(date).cast("binary").alias("record")).mapInArrow(_write(path, max_records), "records long") \
        .write.format("noop").mode("overwrite").save()


def _write(path: str, max_records: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a task's records, each as a gzip member, to files named by the task's place in the job.

    A file gets its name when it is complete, so a task that is repeated
    replaces the files of the one that was lost.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        records = (record.as_buffer() for batch in batches for record in batch.column("record"))
        for number in count():
            first = next(records, None)
            if first is None:
                return
            unfinished, written = f"{root}/_{uuid.uuid4().hex}", 0
            with store.open_output_stream(unfinished) as stream:
                for record in chain([first], islice(records, max_records - 1)):
                    stream.write(gzip.compress(record.to_pybytes() + RECORD_END, 6, mtime=0))
                    written += 1
            store.move(unfinished, f"{root}/pages-{TaskContext.get().partitionId():05}-{number:05}.warc.gz")
            yield pa.record_batch({"records": [written]})

    return run


def payload_digest(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base 32: each five hexadecimal digits give four."""
    digits = F.sha1(text.cast("binary"))
    quads = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(date: str) -> Column:
    """Headers, blank line, and an HTTP response whose body a revisit leaves out."""
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit(f"WARC-Record-ID: {ID_PREFIX}"), F.col("page_id").cast("string"), F.lit(">")),
             F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
             F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: {ID_PREFIX}"), F.col("original").cast("string"),
                                      F.lit(">"))),
             F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archive files under ``path``; with ``payload=False`` that column is null and nothing is decoded."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``.

    A record with an unreadable length ends the read with an error, as nothing
    after it can be found. A revisit's ``payload_bytes`` is the length its HTTP
    header states; its payload is null.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")


class ArchiveFile(InputPartition):
    """One archive file."""

    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Plans a partition per file and applies header filters before payloads are read."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep equality and membership tests on header columns; hand the others back to Spark."""
        for test in filters:
            if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 and test.attribute[0] in HEADER_COLUMNS:
                values = test.value if isinstance(test, In) else [test.value]
                self.wanted.append((test.attribute[0], frozenset(values)))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path)
                if f.type == fs.FileType.File and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's way to read a source without partitions
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[tuple] = []
        held = 0
        with store.open_input_stream(partition.path, compression="detect") as raw:
            for row in self._records(raw):
                rows.append(row)
                held += len(row[-1] or b"")
                if len(rows) == 5000 or held > 8 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
        yield _batch(rows)

    def _records(self, stream) -> Iterator[tuple]:
        lines = _Lines(stream)
        while (first := lines.next()) is not None:
            if not first.startswith(b"WARC/"):
                if first:
                    raise ValueError(f"not a WARC record: {first[:80]!r}")
                continue
            headers = _headers(lines)
            size = int(headers["content-length"])
            values = {c: headers.get(h) for c, h in HEADER_COLUMNS.items()}
            if any(values[c] not in allowed for c, allowed in self.wanted):
                lines.skip(size)
                continue
            used = lines.position
            http = _headers(lines) if headers.get("content-type", "").startswith("application/http") else {}
            rest = size - (lines.position - used)
            full = values["record_type"] != "revisit"
            body = lines.take(rest) if self.payload and full else lines.skip(rest)
            yield (*values.values(), rest if full else int(http.get("content-length", 0)), body)


class _Lines:
    """Lines and stretches of bytes from a stream, with the position."""

    def __init__(self, stream):
        self.stream, self.held, self.at, self.position = stream, b"", 0, 0

    def _more(self) -> bool:
        new = self.stream.read(1 << 20)
        self.held, self.at = self.held[self.at:] + new, 0
        return bool(new)

    def next(self) -> bytes | None:
        """The next line without its end, or None after the last."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._more():
                return None
        line = self.held[self.at:end]
        self.position += end + 1 - self.at
        self.at = end + 1
        return line.rstrip(b"\r")

    def take(self, size: int) -> bytes:
        parts = []
        self.position += size
        while size > (here := len(self.held) - self.at):
            parts.append(self.held[self.at:])
            size -= here
            self.held, self.at = self.stream.read(1 << 20), 0
            if not self.held:
                raise ValueError("the archive ends inside a record")
        parts.append(self.held[self.at:self.at + size])
        self.at += size
        return b"".join(parts)

    def skip(self, size: int) -> None:
        self.position += size
        while size > (here := len(self.held) - self.at):
            size -= here
            self.held, self.at = self.stream.read(1 << 20), 0
            if not self.held:
                raise ValueError("the archive ends inside a record")
        self.at += size


def _headers(lines: _Lines) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case; the HTTP status line has no field."""
    out = {}
    while line := lines.next():
        name, colon, value = line.partition(b":")
        if colon:
            out[name.strip().lower().decode()] = value.strip().decode(errors="replace")
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(HEADER_COLUMNS) + 2)
    payloads = pa.array(columns[-1], pa.binary())
    return pa.record_batch([*(pa.array(c, pa.string()) for c in columns[:-2]), pa.array(columns[-2], pa.int64()),
                            payloads], names=[*HEADER_COLUMNS, "payload_bytes", "payload"])
