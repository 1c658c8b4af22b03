"""Tests for chunked WARC reads and writes: lossless round trips and format compatibility."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import datetime, timezone

import pytest

from parcelscope.llm.page_archives import archive_pages
from parcelscope.llm.queries import archived_pages
from parcelscope.llm.warc import (
    build_archive_index,
    list_archives,
    read_archives,
    write_archives,
)
from parcelscope.llm.warc_format import read_chunks, write_record
from tests.llm.support import with_conflicting_columns
from tests.support import disable_broadcast_and_coalescing, frame, rows, unordered

# Synthetic test data, as are all URLs in this file.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nNote: one\r\n two\r\nNote: 3\r\n"
    b"content-length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <lost>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_pages_df(spark, data):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", data)
    )


def test_deduplicates_payloads_keeping_largest_page_id(spark, tmp_path):
    long_html = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    data = [(n, f"http://example.org/{n}", long_html) for n in range(1, 30)]
    data += [(40, None, None), (41, "x\r\nWARC-Type: y", ""), (None, "u", "")]
    data += [(50, "u", "a")] * 2
    create_pages_df(spark, data).write.parquet(str(tmp_path / "pages.parquet"))
    with disable_broadcast_and_coalescing(spark):
        actual = rows(archived_pages(spark, str(tmp_path), str(tmp_path / "a földer")))
    payload = long_html.encode()
    assert unordered(actual) == [
        (None, 0, digest(b""), "revisit", 41),
        *((n, len(payload), digest(payload), "revisit", 29) for n in range(1, 29)),
        (29, len(payload), digest(payload), "response", None),
        (40, 0, digest(b""), "revisit", 41),
        (41, 0, digest(b""), "response", None),
        (50, 1, digest(b"a"), "response", None),
    ]
    contents = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "a földer").iterdir()
    ]
    assert b"".join(contents).count(payload) == 1


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    pages_df = create_pages_df(spark, [(7, "http://example.org/", "é"), (8, None, "é")])
    archive_pages(pages_df, str(tmp_path), datetime(2026, 3, 2, tzinfo=timezone.utc), 3)
    warc_text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    ).decode()
    assert (
        warc_text.startswith("WARC/1.1\r\nWARC-Record-ID: <urn:uuid:")
        and "revisit" not in warc_text
    )
    assert (
        ">\r\nWARC-Type: response\r\nWARC-Date: 2026-03-02T00:00:00Z\r\n"
        "WARC-Target-URI: http://example.org/\r\n"
        f"WARC-Payload-Digest: sha1:{digest('é'.encode())}\r\n"
        "Content-Type: application/http; msgtype=response\r\nPage-ID: 7\r\n"
        "Content-Length: 80\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
        "é\r\n\r\n"
    ) in warc_text


def test_chunks_round_trip_with_running_digests(spark, tmp_path):
    payload = ("0123456789é" * 9).encode()
    pages_df = create_pages_df(spark, [(1, "u", payload.decode()), (2, "v", "")])
    chunks_df = read_archives(
        archive_pages(pages_df, str(tmp_path / "a"), chunk_bytes=7), chunk_bytes=11
    )
    copies_df = write_archives(
        chunks_df.filter("is_last"), chunks_df, str(tmp_path / "b"), max_file_bytes=1
    )
    assert rows(copies_df, "records") == [(1,), (1,)]
    round_trip_df = read_archives(
        list_archives(spark, str(tmp_path / "b")), chunk_bytes=36
    )
    columns = ("chunk_number", "data", "running_digest", "is_last")
    assert sorted(rows(round_trip_df.filter("payload_bytes > 0"), *columns)) == [
        (n, payload[36 * n : 36 * n + 36], digest(payload[: 36 * n + 36]), n == 2)
        for n in range(3)
    ]


def test_reads_third_party_archives_and_flags_corrupt_files(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(THIRD_PARTY_WARC)
    # These three files are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:110])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:30])
    (tmp_path / "other.warc").write_bytes(b"no archive")
    chunks_df = read_archives(list_archives(spark, str(tmp_path)))
    assert chunks_df.filter("error IS NOT NULL").count() == 3
    index_rows = rows(
        build_archive_index(chunks_df), "record_id", "payload_digest", "headers.Note"
    )
    resource_row = ("<a>", digest(b"WARC/1.0\r\n\r\n"), "one two, 3")
    assert sorted(index_rows) == [resource_row, ("<b>", None, None)]


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk_data = random.Random(0).randbytes(1 << 10) * 64
    num_chunks = 1_000
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as file:
        write_record(
            file,
            {},
            b"",
            num_chunks * len(chunk_data),
            (chunk_data for _ in range(num_chunks)),
        )
    with open(tmp_path / "large.warc.gz", "rb") as file:
        assert (
            sum(
                chunk["data"] == chunk_data
                for chunk in read_chunks(file, len(chunk_data))
            )
            == num_chunks
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < num_chunks * len(chunk_data) / 16


def test_write_record_raises_on_missing_chunks():
    with pytest.raises(ValueError, match="do not add up"):
        write_record(io.BytesIO(), {}, b"", 5, [b"abc"])


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = archive_pages(create_pages_df(spark, []), str(tmp_path))
    assert (
        rows(archives_df) == rows(build_archive_index(read_archives(archives_df))) == []
    )
