"""Read and write deduplicated web archives (WARC 1.1), storing duplicate payloads as revisit records."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from morrowatt.llm.arrays import make_table
from morrowatt.llm.corpus import MEGABYTE
from morrowatt.runtime import run_concurrently, materialize
from morrowatt.sources.storage import Storage

# The profile that the WARC standard defines for a revisit of an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 1
WRITE_BATCH_SIZE = 256
READ_BATCH_BYTES = 8 * MEGABYTE

RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = 128 * MEGABYTE,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response and the rest as revisits; ties are broken by URL. Only headers are shuffled by digest, after map-side
    aggregation, so a very frequent payload does not cause skew. Each record gets a new id, date and digests, and is
    compressed as a separate gzip member. Records per file are capped at ``file_bytes`` over the average payload size.

    Null ``html`` is treated as an empty payload, long payloads are not truncated, and a missing URL defaults to
    ``urn:page:<id>``. Invalid URL characters are percent-encoded. Duplicate rows are written once, rows with a null id
    are dropped, and other columns are ignored. Empty input produces a directory with no records.
    """
    captures_df = _with_record_ids(pages_df)
    headers_df = materialize(
        captures_df.drop("payload").where(F.col("size") >= min_revisit_bytes),
        "warc-headers",
    )
    first_capture = F.min(F.struct("page_id", "url", "record_id")).alias("original")
    originals_df = (
        headers_df.groupBy("digest")
        .agg(first_capture, F.count("*").alias("captures"))
        .where(F.col("captures") > 1)
    )
    revisits_df = headers_df.join(materialize(originals_df, "warc-originals"), "digest")
    revisits_df = revisits_df.where(
        F.col("record_id") != F.col("original.record_id")
    ).select("record_id", "original")
    records_df = (
        captures_df.repartition("record_id")
        .dropDuplicates(["record_id"])
        .join(revisits_df, "record_id", "left")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members_df = records_df.mapInArrow(
        partial(_compress_records, date), "member binary"
    )
    records_per_file = math.ceil(
        file_bytes / (headers_df.agg(F.avg("size")).first()[0] or 1)
    )
    # Spark's text writer commits files safely on any store. The line separator supplies each gzip member's last byte.
    writer = members_df.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    storage = Storage(pages_df.sparkSession, output_dir)
    stems = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in storage.names(output_dir, "part-*.txt")
    ]
    run_concurrently(
        pages_df.sparkSession,
        [partial(storage.move, f"{stem}.txt", f"{stem}.warc.gz") for stem in stems],
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a directory.

    Returns ``page_id`` (null for archives written by other tools), ``url``, ``date``, ``record_id``, ``record_type``,
    ``original_id`` (the record a revisit refers to) and ``payload`` (null for revisits). Each task holds one file in
    memory at a time. Truncated or invalid files raise an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(RECORDS_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the headers from :func:`read_records`, with each revisit joined to its original response.

    Adds ``payload_bytes`` and ``payload_digest`` (hex SHA-256), both computed from the response's stored payload, and,
    for revisits, ``refers_to`` (the response's ``page_id``). All three are null if a revisit's response is missing.
    """
    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    headers_df = materialize(
        records_df.withColumns(payload_stats).drop("payload"), "warc-records"
    )
    responses_df = headers_df.where(F.col("record_type") == "response")
    originals_df = responses_df.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_stats
    )
    revisits_df = (
        headers_df.where(F.col("record_type") == "revisit")
        .drop(*payload_stats)
        .join(originals_df, "original_id", "left")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from :func:`read_records`; revisits use their response's payload."""
    responses_df = records_df.where(F.col("record_type") == "response")
    payloads_df = responses_df.select(
        F.col("record_id").alias("source"),
        F.col("payload").cast("string").alias("html"),
    )
    pages_df = records_df.select(
        "page_id", "url", F.coalesce("original_id", "record_id").alias("source")
    )
    return pages_df.join(payloads_df, "source", "left").drop("source")


def _with_record_ids(pages_df: DataFrame) -> DataFrame:
    """Add a deterministic record id to each page, so that task retries write identical records."""
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")),
        F.concat(F.lit("urn:page:"), F.col("page_id")),
    )
    captures_df = pages_df.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        url.cast("binary").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    captures_df = captures_df.withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)}
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", "digest", "url"))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures_df.withColumn("record_id", uuid)


def _compress_records(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member and strip its trailing zero byte.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of 16 MB or
    more, so an empty member is appended to provide the zero.
    """
    compress = partial(gzip.compress, compresslevel=GZIP_LEVEL, mtime=0)
    for batch in batches:
        for offset in range(0, len(batch), WRITE_BATCH_SIZE):
            members = (
                compress(_serialize_record(date, capture))
                for capture in batch.slice(offset, WRITE_BATCH_SIZE).to_pylist()
            )
            members = [
                (member + compress(b"") if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialize_record(date: str, capture: dict) -> bytes:
    original = capture["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % capture["size"]
    )
    block += BLANK_LINE + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], URI_SAFE_CHARACTERS),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": quote(original["url"], URI_SAFE_CHARACTERS),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for fields, block in _parse_file(path.as_py(), content.as_py()):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= READ_BATCH_BYTES:
                    yield from make_table(RECORDS_SCHEMA, *zip(*rows)).to_batches()
                    rows, buffered_bytes = [], 0
    if rows:
        yield from make_table(RECORDS_SCHEMA, *zip(*rows)).to_batches()


def _parse_file(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for version in filter(bytes.strip, stream):
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"{path} has a record without a valid header")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"{path} ends inside a record")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    page_id = fields.get(PAGE_ID_FIELD.lower())
    is_revisit = fields["warc-type"] == "revisit"
    payload = (
        block.partition(BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    return (
        int(page_id) if page_id else None,
        *map(
            fields.get, ("warc-target-uri", "warc-date", "warc-record-id", "warc-type")
        ),
        fields.get("warc-refers-to") if is_revisit else None,
        None if is_revisit else payload,
    )
