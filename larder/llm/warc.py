"""Writing web captures as WARC archives and assembling them again from their records."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures in one archive file: the unit that is read at once.
CAPTURES = 2000
#: Payload bytes that a reading task hands over at a time.
HANDED = 8 << 20
GAP = "\r\n\r\n"
DATE = "2026-01-01T00:00:00Z"

_FIELDS = ("record_id", "record_type", "concurrent_to", "target_uri", "payload_digest", "refers_to_uri")
_HEADERS = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-target-uri", "warc-payload-digest", "warc-refers-to-target-uri")
RECORD = ", ".join(f"{f} string" for f in _FIELDS) + ", head string, body binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base32 characters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record without the blank lines behind it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind, F.lit(f"\r\nWARC-Date: {DATE}\r\nWARC-Record-ID: "), record_id, F.lit("\r\n"),
        *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(GAP), block,
    )


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of `pages` under `path`.

    The payload is the html in UTF-8, a null being empty. Of the pages with equal payloads of at least
    `least_bytes`, the one with the smallest page_id is a response and the others are revisits,
    which hold no payload. A page without an id is a response. Rows that repeat the first page's id are
    responses like it. A null url has no target header; blanks and control characters in one are
    percent-encoded. Other columns are ignored.

    Spark's text writer makes the files, so they can go to any storage that Spark writes to.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    address = F.regexp_replace(F.col(url), r"[\x00-\x20]", "%20")
    rows = pages.select(F.col(page_id).cast("long").alias("page"), address.alias("uri"), payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    # ids and digests alone decide who refers to whom
    ids = rows.where(F.octet_length("payload") >= least_bytes).select("page", "uri", "digest")
    firsts = ids.where("page is not null").groupBy("digest").agg(F.min("page").alias("first"), F.min_by("uri", "page").alias("first_uri"), F.count("*").alias("pages")).where("pages > 1")
    copies = ids.join(firsts, "digest").where("page > first").select("page", "digest", "first", "first_uri").distinct()
    rows = rows.withColumn("row", F.monotonically_increasing_id()).join(copies, ["page", "digest"], "left")

    name = lambda kind: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws(" ", F.lit(kind), "row", "page", "digest")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))
    revisit = F.col("first").isNotNull()
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(GAP))
    target = ("WARC-Target-URI", F.col("uri"))
    link = ("WARC-Concurrent-To", name("response"))
    capture = F.concat_ws(
        GAP,
        _record("request", name("request"), [link, target, ("Content-Type", F.lit("application/http; msgtype=request"))], F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + GAP))),
        _record(
            F.when(revisit, "revisit").otherwise("response"), name("response"),
            [target, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first_uri"))),
             ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), ("Content-Type", F.lit("application/http; msgtype=response"))],
            F.concat(head, F.when(revisit, "").otherwise(F.col("payload")))),
        _record("metadata", name("metadata"), [link, target, ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.coalesce(F.concat(F.lit("page: "), F.col("page").cast("string"), F.lit("\r\n")), F.lit("")), F.coalesce(F.concat(F.lit("refers-to-page: "), F.col("first").cast("string"), F.lit("\r\n")), F.lit("")))),
    )
    rows.select(capture.alias("value")).write.option("lineSep", GAP).option("maxRecordsPerFile", CAPTURES).option("compression", "gzip").text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed archive as RECORD has them, one held at a time; content that isn't HTTP has no head.

    Lines between records that don't start one are skipped.
    """
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block, head = archive.read(int(headers.get("content-length", 0))), None
        if headers.get("content-type", "").startswith("application/http") and b"\r\n\r\n" in block:
            raw, _, block = block.partition(b"\r\n\r\n")
            head = raw.decode("utf-8", "replace")
        yield *(headers.get(h) for h in _HEADERS), head, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under `path`: *.gz, gzipped whole or record by record, and plain *.warc."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((f, pa.string()) for f in _FIELDS), ("head", pa.string()), ("body", pa.binary())])

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for files in batches:
            for content in files["content"]:
                rows, size = [], 0
                for row in parse_records(_unpacked(content.as_buffer())):
                    rows.append(row)
                    size += len(row[-1])
                    if size > HANDED:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(path).select("content").mapInArrow(records, RECORD)


def _unpacked(archive: pa.Buffer) -> BinaryIO:
    """The archive as a stream, unpacked as it is read."""
    raw = pa.BufferReader(archive)
    packed = archive.size > 1 and archive[:2].to_pybytes() == b"\x1f\x8b"
    return gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata that name it.

    Returns (record_id, target_uri, response, request, metadata); body_bytes and body_sha1 (base32) of
    a response are those of its body as read, whatever its headers say. Records meet through
    their concurrent-to identifiers, wherever in the archives they lie. A capture without a request or
    metadata record has a null there; such records without a response are left out. Records that repeat an
    identifier count once; a response without one is a capture of its own.
    """
    main, kind = F.col("record_type").isin("response", "revisit"), F.col("record_type")
    own = F.coalesce("record_id", F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")))
    # measured before the shuffle, so that a job which needs no more of the bodies doesn't move them
    measured = F.octet_length("body").cast("long").alias("body_bytes"), base32_sha1(F.col("body")).alias("body_sha1")
    capture = F.when(main, own).when(kind.isin("request", "metadata"), F.col("concurrent_to")).alias("capture")
    of_response = ("record_id", "target_uri", "record_type", "payload_digest", "refers_to_uri", "head", "body", "body_bytes", "body_sha1")
    known = records.select("*", capture, *measured).where("capture is not null")
    pick = lambda column, on, name: F.first(F.when(on, F.col(column)), ignorenulls=True).alias(name)
    joined = known.groupBy("capture").agg(
        *[pick(c, main, c) for c in of_response],
        F.max(kind == "request").alias("requested"), pick("head", kind == "request", "request_head"), pick("body", kind == "metadata", "fields"),
    )
    fields = F.str_to_map(F.rtrim(F.col("fields").cast("string")), F.lit("\r\n"), F.lit(": "))
    return joined.where("record_type is not null").select(
        "record_id", "target_uri", F.struct(*of_response[2:]).alias("response"),
        F.when(F.col("requested"), F.struct(F.col("request_head").alias("head"))).alias("request"), fields.alias("metadata"))
