"""Read and write WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from marquee.llm.archive_files import map_archives, open_archive, read_up_to

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 31
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "http_head string, payload_bytes long, payload_digest string, intact boolean"
)


def digest(content: bytes) -> str:
    """Compute the ``sha1:``-prefixed base32 digest used in WARC headers."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the terminating blank line) and its payload."""
    end = match.end() if (match := _HEADER_TERMINATOR.search(block)) else len(block)
    return block[:end], block[end:]


def serialise_record(
    headers: dict[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a separate gzip member so that readers can seek to it. Null headers are omitted."""
    headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def read_warc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives listed in the ``path`` column of ``files``, returning one row per record.

    Each row has the main WARC headers, the ``http_head``, the ``payload`` and its size in
    ``payload_bytes``. ``intact`` indicates whether the digests match the data read. A revisit record
    has an empty payload and the ``payload_digest`` of the record it ``refers_to``. Null paths are
    ignored and duplicate paths are read once. Fails if a file is not in WARC format.
    """
    paths = files.select("path").dropna().distinct()
    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payload else _RECORD_SCHEMA
    return map_archives(paths, partial(_iter_rows, with_payload=with_payload), schema)


def _iter_rows(path: str, with_payload: bool) -> Iterator[dict]:
    with open_archive(path) as stream:
        for headers, block in _iter_records(stream, path):
            is_http = headers.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            to_verify = {"warc-block-digest": block}
            if headers.get("warc-type") != "revisit":
                to_verify["warc-payload-digest"] = payload
            digest_checks = (
                headers[name] == digest(content)
                for name, content in to_verify.items()
                if name in headers
            )
            yield {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "target_uri": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "http_head": head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": headers.get("warc-payload-digest"),
                "intact": len(block) == int(headers["content-length"])
                and all(digest_checks),
                "payload": payload if with_payload else None,
            }


def _iter_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lower-case name, and its content block."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {line[:40]!r} where a WARC record should begin"
            )
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip():
            if field[0] in " \t":
                headers[name] += " " + field.lstrip()
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.lstrip()
        yield headers, read_up_to(stream, int(headers["content-length"]))
