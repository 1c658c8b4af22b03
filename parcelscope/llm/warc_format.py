"""The WARC 1.1 file format (ISO 28500), written and read as streams of bounded pieces."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

_LINE_END = b"\r\n"
_RECORD_END = 2 * _LINE_END
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
# A record's header, or the head of its HTTP message, that is longer than this is taken as damage.
_MAX_HEAD_BYTES = 1 << 24
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")


def write_record(
    file: BinaryIO,
    headers: Mapping[str, str | None],
    http_head: bytes,
    payload_bytes: int,
    pieces: Iterable[bytes],
) -> None:
    """Append one record as a gzip member of its own, compressing its payload piece by piece.

    Null header values are left out, and control characters in the others are percent-encoded.

    Raises:
        ValueError: if the pieces do not add up to `payload_bytes`.
    """
    fields = {
        name: value
        for name, value in headers.items()
        if name.lower() != "content-length"
    }
    fields["Content-Length"] = str(len(http_head) + payload_bytes)
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        _CONTROL_CHARACTERS.sub(lambda found: quote(found[0]), line) for line in lines
    ]
    member = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    file.write(
        member.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head)
    )
    for piece in pieces:
        payload_bytes -= len(piece)
        file.write(member.compress(piece))
    if payload_bytes:
        raise ValueError(
            f"The chunks of a record do not add up to its length: {fields}"
        )
    file.write(member.compress(_RECORD_END) + member.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """The records of a plain or gzipped archive, as rows with at most `chunk_bytes` of payload.

    Damage ends the archive with one row that has only an `error`. Failures of the storage itself
    are raised, so that the task is tried again.
    """
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while line := stream.readline(_MAX_HEAD_BYTES):
            if line.startswith(b"WARC/"):
                yield from _iter_record_chunks(stream, chunk_bytes)
            elif line.strip():
                raise ValueError(f"Expected a record, found {line[:40]!r}")
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as damage:
        yield {"error": str(damage)}


def _iter_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    headers = _parse_header_fields(_read_header_block(stream, _MAX_HEAD_BYTES + 1))
    known = {name.lower(): value for name, value in headers.items()}
    if not known.get("content-length", "").isdigit():
        raise ValueError("A record has no valid Content-Length")
    length = int(known["content-length"])
    is_http = known.get("content-type", "").lower().startswith("application/http")
    http_head = _read_header_block(stream, length) if is_http else b""
    length -= len(http_head)

    record = {
        "record_id": known.get("warc-record-id"),
        "record_type": known.get("warc-type"),
        "payload_bytes": length,
    }
    digest = hashlib.sha1()
    for number, offset in enumerate(range(0, max(length, 1), chunk_bytes)):
        wanted = min(chunk_bytes, length - offset)
        data = stream.read(wanted)
        if len(data) < wanted:
            raise EOFError(f"Record {record['record_id']} is cut short")
        digest.update(data)
        chunk = dict(
            record, chunk_number=number, data=data, is_last=offset + wanted == length
        )
        chunk["running_digest"] = base64.b32encode(digest.digest()).decode()
        if chunk["is_last"]:
            chunk |= dict(headers=headers, http_head=http_head)
            chunk |= dict(
                url=known.get("warc-target-uri"), refers_to=known.get("warc-refers-to")
            )
        yield chunk


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read through the first empty line, or `limit` bytes if that comes first."""
    head = bytearray()
    while len(head) < limit:
        line = stream.readline(min(limit - len(head), _MAX_HEAD_BYTES))
        head += line
        if not line or len(head) > _MAX_HEAD_BYTES:
            raise ValueError("A header does not end")
        if line in (_LINE_END, b"\n"):
            break
    return bytes(head)


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Folded lines are joined, and so are the values of a repeated field, with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        name, value = name.strip(), value.strip(" \t\r")
        if colon:
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
