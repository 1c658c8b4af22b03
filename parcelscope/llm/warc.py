"""Read and write WARC archives as a table of chunks, keyed by record ID and chunk number.

Records are never fully loaded into memory: the reader emits each payload in chunks with a running
SHA-1, and the writer compresses sorted chunks as a stream, so a multi-gigabyte payload only adds
rows. Tasks open files with PyArrow, so any file system that both PyArrow and Spark can access works.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from parcelscope.llm.warc_format import read_chunks, write_record
from parcelscope.operators.joins import lookup
from parcelscope.session import get_output_partitions
from parcelscope.sources.files import HadoopPath
from parcelscope.workspace import materialize, scratch

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "running_digest": pa.string(),
        "is_last": pa.bool_(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_ROWS_PER_SLICE = 64


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list `.warc` and `.warc.gz` files, returning their URIs in column `archive`."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files_df = reader.option("recursiveFileLookup", True).load(input_dir)
    return files_df.select(F.col("_metadata.file_path").alias("archive"))


def read_archives(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files listed in column `archive` into a chunk table; see `CHUNK_SCHEMA`.

    The payload is a record's content block without any HTTP headers. An empty payload produces one
    empty chunk. `running_digest` is the base32 SHA-1 of the payload up to and including the chunk.
    The last chunk also carries the headers, so filtering on `is_last` gives one row per complete
    record. A corrupt archive yields the chunks before the corruption, followed by a row with
    `error` set. Null URIs are skipped.
    """
    uris_df = archives_df.select("archive").dropna()
    partitioned_df = uris_df.repartition(
        get_output_partitions(archives_df.sparkSession)
    )
    return partitioned_df.mapInArrow(
        partial(_read_files, chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def build_archive_index(chunks_df: DataFrame) -> DataFrame:
    """Return one row per complete record, resolving revisit records against their originals.

    A revisit takes `payload_bytes`, `payload_digest` and `original_headers` from the record it
    refers to. All three are null if that record is not in `chunks_df`.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    with scratch(chunks_df.sparkSession) as materialize_temp:
        records_df = materialize_temp(
            chunks_df.where("is_last").drop("data", "http_head")
        )
        metadata = F.struct("payload_bytes", "running_digest", "headers")
        originals = records_df.where(~is_revisit).groupBy(
            F.col("record_id").alias("refers_to")
        )
        originals = originals.agg(
            F.max_by(metadata, "running_digest").alias("original")
        )
        revisits_df = lookup(
            records_df.where(is_revisit), originals, ["refers_to"], "record_id", "left"
        )
        resolved_df = revisits_df.unionByName(
            records_df.where(~is_revisit), allowMissingColumns=True
        )
        payload = F.when(is_revisit, F.col("original")).otherwise(metadata)
        return materialize(
            resolved_df.select(
                *("archive", "record_id", "record_type", "url", "refers_to", "headers"),
                payload["payload_bytes"].alias("payload_bytes"),
                payload["running_digest"].alias("payload_digest"),
                (F.col("chunk_number") + 1).alias("n_chunks"),
                F.col("original.headers").alias("original_headers"),
            )
        )


def write_archives(
    records_df: DataFrame,
    chunks_df: DataFrame,
    output_dir: str,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write gzipped archives and return a manifest with `archive`, `records` and `bytes`.

    File names are unique to each run, and files become visible only once complete; a retried task
    overwrites the same files. Duplicate rows are written once. Rows with a null record ID, orphaned
    chunks, and chunks of records with no payload are skipped.

    Args:
        records_df: `record_id`, a map of `headers`, the binary `http_head` and `payload_bytes`.
        chunks_df: `record_id`, `chunk_number` and `data`, whose sizes must sum to `payload_bytes`.
        max_file_bytes: Roll over to a new file after the record that reaches this size.
    """
    headers_df = records_df.select("record_id", "headers", "http_head", "payload_bytes")
    payloads_df = chunks_df.select("record_id", "chunk_number", "data").dropna()
    combined_df = headers_df.unionByName(payloads_df, allowMissingColumns=True)
    sorted_df = combined_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )
    output_path = HadoopPath(records_df.sparkSession, output_dir)
    uri = (
        output_path.file_system.makeQualified(output_path.path).toUri().toASCIIString()
    )
    write_fn = partial(
        _write_partition, uri.rstrip("/"), uuid.uuid4().hex, max_file_bytes
    )
    return materialize(
        sorted_df.mapInArrow(write_fn, "archive string, records long, bytes long")
    )


def _write_partition(
    uri: str, run: str, max_file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition, sorted so that each record's header row precedes its chunks."""
    fs, output_dir = FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    records = (
        group for _, group in groupby(_iter_rows(batches), itemgetter("record_id"))
    )
    for file_index, first_record in enumerate(records):
        file_name = f"{run}-{task_context.partitionId():05d}-{file_index:04d}.warc.gz"
        temp_path = f"{output_dir}/.{file_name}.{task_context.taskAttemptId()}"
        record_count = 0
        fs.create_dir(output_dir)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                record_count += _write_record_rows(file, record)
                if (file_bytes := file.tell()) >= max_file_bytes:
                    break
        fs.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.record_batch(
            {
                "archive": [f"{uri}/{file_name}"],
                "records": [record_count],
                "bytes": [file_bytes],
            }
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(offset, _ROWS_PER_SLICE).to_pylist()


def _write_record_rows(file: pa.NativeFile, rows: Iterator[dict[str, Any]]) -> bool:
    """Write one record from its sorted rows. Return False if its ID or header row is missing."""
    unique_rows = (
        next(duplicates) for _, duplicates in groupby(rows, itemgetter("chunk_number"))
    )
    header_row = next(unique_rows)
    if header_row["record_id"] is None or header_row["chunk_number"] is not None:
        return False
    headers = {"WARC-Record-ID": header_row["record_id"]}
    headers |= {
        k: v for k, v in header_row["headers"] or () if k.lower() != "warc-record-id"
    }
    payload_bytes = header_row["payload_bytes"] or 0
    chunks = (row["data"] for row in unique_rows) if payload_bytes else ()
    write_record(file, headers, header_row["http_head"] or b"", payload_bytes, chunks)
    return True


def _read_files(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive_uri in (
        uri for batch in batches for uri in batch["archive"].to_pylist()
    ):
        fs, path = FileSystem.from_uri(archive_uri)
        with fs.open_input_stream(path, compression=None) as file:
            for chunk in read_chunks(file, chunk_bytes):
                rows.append({"archive": archive_uri, **chunk})
                buffered_bytes += _ROW_BYTES + len(chunk.get("data", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
