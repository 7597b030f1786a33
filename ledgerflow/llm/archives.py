"""Web archives (WARC 1.1) in which equal payloads are stored once.

Records are matched by the digest of their payload.  The first record of each
payload keeps it as a ``response``; the others become ``revisit`` records, which
hold only headers and name that response.  All other records (requests,
metadata, ...) are carried along unchanged.

Every record is a gzip member of its own, as archive readers expect, and a file
is closed by its size, so it fits in a task's memory when it is read back.  Files
are written by Spark's text writer, so a lost task leaves no half archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir

# Compressed bytes after which a run of records is closed, and such runs in a file.
RUN_BYTES = 4 << 20
RUNS_PER_FILE = 16
# Payload bytes after which read records are handed on.
BATCH_BYTES = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
# Spark ends every written row with a separator that may not be empty; a gzip member without content adds nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
HTTP_RECORDS = ("response", "revisit")
# WARC headers that are written anew; all others are kept as they are.
FRESH = {"warc-type", "warc-record-id", "warc-date", "warc-target-uri", "warc-payload-digest", "warc-profile", "warc-refers-to",
         "warc-refers-to-target-uri", "warc-refers-to-date", "page-id", "refers-to-page-id", "content-length"}
RECORD = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("more_headers", pa.string()),
    ("http_headers", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("refers_to_record", pa.string()),
])
RECORD_TYPE = ("record_id string, page_id long, url string, date string, more_headers string, http_headers binary, payload binary, "
               "payload_bytes long, payload_digest string, record_type string, refers_to long, refers_to_record string")


def _base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four base32 digits."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of ``pages(page_id, url, html)``: the payload is the HTML in UTF-8, empty for NULL.

    A record's id follows from its page id and payload.  Dates are in UTC,
    whatever the session's time zone is.
    """
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    h = F.md5(F.concat_ws(" ", "payload_digest", F.col("page_id").cast("string")))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("payload_bytes"), _base32_sha1(F.col("payload")).alias("payload_digest"))
    return plain.select(
        F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"), "page_id", "url",
        F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.lit("Content-Type: application/http; msgtype=response").alias("more_headers"), http.cast("binary").alias("http_headers"),
        "payload", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("refers_to_record"),
    )


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide ``record_type``, ``refers_to`` and ``refers_to_record`` of records as ``page_records`` returns them.

    Of the responses with one payload of at least ``min_bytes``, that with the
    smallest ``page_id`` stays a response and the others revisit it; records
    without a page id come last, by record id.  Rows that repeat the record id of
    the response are responses, too.  Records that arrive as revisits are pointed
    at the response with their digest; if there is none, they keep what they
    named.  Other record types are returned as they are.

    Only headers are shuffled to find the originals.  Their table holds repeated
    payloads alone and is stored first, so its real size decides how it is joined.
    """
    spark = records.sparkSession
    http, whole = F.col("record_type").isin(*HTTP_RECORDS), F.col("record_type") == "response"
    first = F.min(F.when(whole, F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "record_id")))
    path = new_run_dir(spark, "originals")
    (
        records.where(http & (~whole | (F.col("payload_bytes") >= min_bytes))).groupBy("payload_digest")
        .agg(first.alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
        .select("payload_digest", "original").write.parquet(path)
    )
    joined = records.join(spark.read.parquet(path), "payload_digest", "left")
    moved = http & F.col("original").isNotNull() & (~whole | (
        (F.col("payload_bytes") >= min_bytes) & (F.col("record_id") != F.col("original.record_id"))))
    decided = {
        "payload": F.when(~moved, F.col("payload")),
        "record_type": F.when(moved, "revisit").otherwise(F.col("record_type")),
        "refers_to": F.when(moved, F.col("original.page_id")).otherwise(F.col("refers_to")),
        "refers_to_record": F.when(moved, F.col("original.record_id")).otherwise(F.col("refers_to_record")),
    }
    return joined.select(*(decided.get(c, F.col(c)).alias(c) for c in RECORD.names))


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records as gzip WARC files with fresh headers into the new folder ``path``.

    A file holds about ``RUN_BYTES * RUNS_PER_FILE`` compressed bytes, and more only where one record is larger.
    Spark names the files ``part-*.txt``; their content is that of a ``.warc.gz`` file.
    """

    def header(key: str, value: Column) -> Column:
        return F.concat(F.lit(f"{key}: "), value.cast("string"))

    revisit = F.col("record_type") == "revisit"
    nothing = F.lit("").cast("binary")
    http = F.coalesce(F.concat("http_headers", F.lit("\r\n\r\n").cast("binary")), nothing)
    block = F.concat(http, F.coalesce("payload", nothing))
    # Headers without a value are NULL, and concat_ws leaves them out.
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", F.col("record_type")), header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Date", F.col("date")), header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, header("WARC-Profile", F.lit(SAME_PAYLOAD))), header("WARC-Refers-To", F.col("refers_to_record")),
        header("Page-Id", F.col("page_id")), header("Refers-To-Page-Id", F.col("refers_to")),
        F.col("more_headers"), header("Content-Length", F.length(block)),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for head, body in zip(batch.column("head"), batch.column("block"), strict=True):
                members.append(gzip.compress(b"".join((head.as_py(), END, body.as_py(), END)), 6, mtime=0))
                size += len(members[-1])
                if size >= RUN_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["value"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["value"])

    runs = records.select(headers.cast("binary").alias("head"), block.alias("block")).mapInArrow(run, "value binary")
    runs.select(F.col("value").cast("string").alias("value")).write.option("encoding", "ISO-8859-1") \
        .option("lineSep", EMPTY_MEMBER).option("maxRecordsPerFile", RUNS_PER_FILE).text(path)


def _parse(archive: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers and block of every record, one at a time, however the archive is compressed."""
    plain = io.BytesIO(archive)
    file = gzip.GzipFile(fileobj=plain) if archive[:2] == b"\x1f\x8b" else plain
    while line := file.readline():
        if not line.strip():
            continue
        headers = []
        while line := file.readline().strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers.append((key, value.strip()))
        size = next(int(value) for key, value in headers if key.lower() == "content-length")
        yield headers, file.read(size)


def _record(headers: list[tuple[str, str]], block: bytes, payloads: bool) -> dict:
    """The row of one record.  Responses that are not HTTP, such as name lookups, have no HTTP headers to cut off."""
    named = {key.lower(): value for key, value in headers}
    kind, stated, digest = named["warc-type"], None, named.get("warc-payload-digest")
    http, payload = None, block
    if named.get("content-type", "").startswith("application/http") and kind in HTTP_RECORDS:
        http, _, payload = block.partition(END)
        stated = {k.lower(): v for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")[1:])}.get(b"content-length", b"")
    size = len(payload)
    if kind == "revisit":
        size, payload = int(stated) if stated and stated.strip().isdigit() else None, None
    elif kind == "response" and digest is None:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # A response that turns into a revisit has another block.
    dropped = FRESH | {"warc-block-digest"} if kind in HTTP_RECORDS else FRESH
    page, other = named.get("page-id"), named.get("refers-to-page-id")
    return {
        "record_id": named.get("warc-record-id"), "page_id": page and int(page), "url": named.get("warc-target-uri"),
        "date": named.get("warc-date"), "more_headers": "\r\n".join(f"{k}: {v}" for k, v in headers if k.lower() not in dropped) or None,
        "http_headers": http, "payload": payload if payloads else None, "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"), "record_type": kind,
        "refers_to": other and int(other), "refers_to_record": named.get("warc-refers-to"),
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, with the columns of ``page_records``.

    ``payload`` is NULL for revisits, and for all records when ``payloads`` is
    false; records other than responses have their whole block there.
    ``payload_bytes`` is measured, but for revisits it is what their HTTP headers
    state, or NULL.  An archive must fit in a task's memory in compressed form,
    and each record as it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in _parse(content.as_py()):
                    rows.append(_record(headers, block, payloads))
                    size += len(block) if payloads else 1_000
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_TYPE)


def deduplicate_archives(spark: SparkSession, source: str, target: str, min_bytes: int = 0) -> None:
    """Rewrite the archives in ``source`` into the new folder ``target`` with every payload stored once.

    Record ids, capture dates, HTTP headers and records of other types stay as they are.
    """
    write_archives(resolve_revisits(read_archives(spark, source), min_bytes), target)
