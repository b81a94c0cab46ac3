"""WARC archives of web captures: records written to archives, and put together again.

A capture is archived as a transaction of three records: the response, the request
behind it and metadata about both, each of which names the response's record in its
`WARC-Concurrent-To` field.  A page whose payload another one already holds becomes a
`revisit` of it and stores no payload of its own.

Reading takes archives apart by the records' stated lengths, so a payload may hold
anything, even text that looks like a record.  The records that name each other then
come together as one nested row per capture, whatever archives and order they are in.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.graph import components
from sensorium.llm.tables import staged
from sensorium.plans.storage import bounded_broadcast, work_dir

# Payloads below this size are stored each time; a revisit record would be as long.
MIN_REVISIT_BYTES = 100
# Size at which an archive file is complete; only a longer record makes a longer file.
ARCHIVE_BYTES = 1 << 26
_END = b"\r\n\r\n"

RECORDS = ("record_id string, record_type string, url string, date string, concurrent_to array<string>, refers_to string, "
           "content map<string,string>, status int, payload_bytes long, payload_digest string, payload binary")


def _record(kind: str, record_id: str, fields: dict[str, str | None], content_type: str, block: bytes) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **fields,
             "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def _transaction(capture: str, url: str | None, first: str | None, digest: str, payload: bytes, date: str) -> list[bytes]:
    """The records of one capture; with `first`, a revisit of that capture's payload."""
    name = lambda key, kind: f"urn:capture:{quote(key, safe='')}:{kind}"
    target = quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None
    shared = {"WARC-Target-URI": target, "WARC-Date": date}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = {"WARC-Refers-To": f"<{name(first, 'response')}>",
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if first else {}
    response = name(capture, "response")
    beside = {**shared, "WARC-Concurrent-To": f"<{response}>"}
    return [
        _record("revisit" if first else "response", response, {**shared, **revisit, "WARC-Payload-Digest": f"sha256:{digest}"},
                "application/http;msgtype=response", http if first else http + payload),
        _record("request", name(capture, "request"), beside, "application/http;msgtype=request",
                f"GET {target or '/'} HTTP/1.1\r\n\r\n".encode()),
        _record("metadata", name(capture, "metadata"), beside, "application/warc-fields",
                f"capture: {quote(capture, safe='')}\r\n".encode()),
    ]


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive every row of `pages(page_id, url, html)` in uncompressed WARC files under `path`.

    The payload is the html in UTF-8; a null one is empty.  Of pages with equal
    payloads of at least `MIN_REVISIT_BYTES`, the one with the smallest page_id is the
    response and the others revisit it.  Rows that repeat a page_id, or have none,
    become one capture when read back.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    # Only payloads that occur more than once need a look-up, so pages move only if those are very many.
    repeated = staged(known.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated-payloads")
    known = known.join(bounded_broadcast(repeated), "digest", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("capture"), "url",
        F.when(F.col("page_id") != F.col("first"), F.col("first").cast("string")).alias("first"), "digest", "payload")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        done = lambda: pa.record_batch([pa.array([_END.join(held)], pa.binary())], ["archive"])
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                records = _transaction(*row, date)
                held += records
                size += sum(map(len, records))
                if size >= archive_bytes:
                    yield done()
                    held, size = [], 0
        if held:
            yield done()

    # The mark that ends a record also ends a row of the text writer, so each row is a whole archive.
    known.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string")).write.option(
        "lineSep", _END.decode()).option("maxRecordsPerFile", 1).text(path)


def _fields(lines: Iterator[bytes]) -> Iterator[tuple[str, str]]:
    """Name in lower case and value of each header line."""
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            yield name.strip().lower(), value.strip()


def _records(archive: bytes, name: str) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Header fields and block of each record of an archive, compressed or not."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} has no record where one should begin")
        fields = list(_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        size = int(dict(fields).get("content-length", 0))
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{name} ends inside a record")
        yield fields, block


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def _row(fields: list[tuple[str, str]], block: bytes, payloads: bool) -> tuple:
    """One record as a row of `RECORDS`; length and digest are those of the full payload."""
    named = dict(fields)
    kind, http = named.get("warc-type"), "application/http" in named.get("content-type", "")
    content, status, payload = {}, None, block
    if http:
        head, _, payload = block.partition(_END)
        first, *rest = head.split(b"\r\n")
        content = dict(_fields(rest))
        code = re.match(rb"HTTP/\S+ (\d{3})", first)
        status = int(code[1]) if code else None
    elif kind in ("metadata", "warcinfo"):
        content = dict(_fields(block.splitlines()))
    if kind == "revisit":
        size = int(content["content-length"]) if content.get("content-length", "").isdigit() else None
        digest = named.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (_bare(named.get("warc-record-id")), kind, named.get("warc-target-uri"), named.get("warc-date"),
            [_bare(value) for name, value in fields if name == "warc-concurrent-to"], _bare(named.get("warc-refers-to")),
            list(content.items()), status, size, digest, payload if payloads else None)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`, plain or gzipped, with the columns `RECORDS`.

    A damaged archive raises an error.  Without `payloads`, only their lengths and
    digests leave the readers.  Each archive is read as one value, so it must fit in a
    task's memory.
    """
    types = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.map_(pa.string(), pa.string()), pa.int32(), pa.int64(),
                                 pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, archive in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                batch_of = lambda: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                for fields, block in _records(archive.as_py(), name.as_py()):
                    rows.append(_row(fields, block, payloads))
                    size += len(block) if payloads else 500
                    if size >= 1 << 22:
                        yield batch_of()
                        rows, size = [], 0
                if rows:
                    yield batch_of()

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path", "content").mapInArrow(read, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture in `records`: `capture_id, url, date, request, response, metadata`.

    Records belong together if one names the other in `WARC-Concurrent-To`, also over
    several steps.  Mostly they all name one record, which then identifies the
    capture; else their connected groups are found first.  A part that the archives
    lack is null.  Records equal in id count once.
    """
    own = records.where("record_type in ('response', 'revisit', 'resource', 'request', 'metadata', 'conversion')")
    links = staged(own.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b")).where("b is not null"), "concurrent-records")
    several = links.groupBy("a").agg(F.countDistinct("b").alias("n")).where("n > 1")
    onward = links.join(links.select(F.col("b").alias("a")), "a", "left_semi")
    if several.isEmpty() and onward.isEmpty():
        own = own.withColumn("capture_id", F.coalesce(F.get("concurrent_to", F.lit(0)), "record_id"))
    else:
        groups = components(links).toDF("record_id", "capture_id")
        own = own.join(groups, "record_id", "left").withColumn("capture_id", F.coalesce("capture_id", "record_id"))

    def part(kinds: list[str], *names) -> Column:
        ours = F.col("record_type").isin(kinds)
        return F.max_by(F.when(ours, F.struct(*names)), F.when(ours, F.struct("record_id", "payload_digest")))

    return own.groupBy("capture_id").agg(
        F.max("url").alias("url"), F.min("date").alias("date"),
        part(["request"], "record_id", F.col("content").alias("headers"), "payload").alias("request"),
        part(["response", "revisit", "resource", "conversion"], "record_id", "record_type", "status", F.col("content").alias("headers"),
             "refers_to", "payload_bytes", "payload_digest", "payload").alias("response"),
        part(["metadata"], "record_id", F.col("content").alias("fields")).alias("metadata"))


def archived_pages_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archive the `pages` table at `target`, read the archives back and describe each page's payload."""
    path = target or work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    found = captures(read_records(spark, path, payloads=False))
    return found.select(
        F.col("metadata.fields")["capture"].try_cast("long").alias("page_id"), "url",
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^urn:capture:([^:]*):", 1).try_cast("long").alias("refers_to"))
