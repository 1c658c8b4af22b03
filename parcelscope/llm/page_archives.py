"""Write crawled pages to WARC archives with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.warc import CHUNK_BYTES, write_archives
from parcelscope.operators.joins import lookup
from parcelscope.workspace import scratch

PAGE_ID_HEADER = "Page-ID"
# Standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabet produced by Spark's `conv`, and the standard RFC 4648 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) and return the archive listing.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest ID is stored as the response
    record, and the others become revisit records. Rows that match on all three columns count as one
    page. A null ID sorts lowest, and a null URL is written as 'about:blank'. Large payloads are
    split into chunks, empty input produces no archives, and other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(
        "page_id", F.col("url").cast("string"), payload.alias("payload")
    )
    pages = pages.withColumns(
        {"sha1": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    pages = pages.withColumn(
        "record_id", _make_record_id(F.struct("page_id", "url", "sha1"))
    )
    chunk_numbers = F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("size") / chunk_bytes) - 1, F.lit(0))
    )
    chunks = pages.withColumn("chunk_number", F.explode(chunk_numbers))
    chunk_start = (F.col("chunk_number") * chunk_bytes + 1).cast("int")
    chunks = chunks.withColumn("data", F.substring("payload", chunk_start, chunk_bytes))

    with scratch(pages.sparkSession) as materializer:
        digests = materializer(pages.drop("payload"))
        original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
        duplicates = digests.filter(F.col("size") >= min_revisit_bytes).groupBy("sha1")
        duplicates = materializer(
            duplicates.agg(original, F.count("*").alias("n")).filter("n > 1")
        )
        joined = lookup(
            digests, duplicates, ["sha1"], spread_by="record_id", how="left"
        )
        records = _build_warc_records(joined, captured_at or datetime.now(timezone.utc))
        return write_archives(records, chunks, output_dir)


def _build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
    }
    return pages.select(
        "record_id",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, "size")
        .cast("binary")
        .alias("http_head"),
        F.when(is_revisit, 0).otherwise(F.col("size")).alias("payload_bytes"),
    )


def _make_record_id(record_key: Column) -> Column:
    """Derive a deterministic version 8 UUID from a struct, so retries produce the same ID."""
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(F.to_json(record_key), 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: str) -> Column:
    """Convert a hex SHA-1 column to base 32, mapping every ten hex digits to eight characters."""
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
