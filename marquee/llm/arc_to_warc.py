"""Convert legacy ARC archives to WARC, deduplicating payloads.

Conversion takes two passes. The first hashes every payload, and Spark uses the resulting metadata
rows to select the original capture for each digest. The second rewrites every archive, storing
duplicates as revisit records. Fields missing from ARC are derived from the input alone, so a retried
task writes identical bytes:

- record IDs are name-based UUIDs of the archive path and offset;
- dates come from the 14-digit timestamps, which are in GMT;
- the version block becomes ``warcinfo``, HTTP and DNS responses ``response``, the rest ``resource``;
- block and payload digests are SHA-1.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arc import ArcRecord, CorruptRange, read_arc
from marquee.llm.archive_files import create_archive, map_archives, open_archive
from marquee.llm.warc import digest, serialise_record, split_http
from marquee.plans.keyed import lookup_join
from marquee.plans.workspace import materialize
from marquee.sources.files import list_names, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_UNKNOWN_ADDRESSES = ("-", "0", "0.0.0.0")
_CAPTURE_SCHEMA = (
    "path string, offset long, target_uri string, date string, http_head string, "
    "payload_bytes long, payload_digest string"
)
_REPORT_SCHEMA = "source string, path string, n_records long, n_revisits long, n_damaged long, first_damage string"


def convert(
    files_df: DataFrame,
    output: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ARC file in the ``path`` column of ``files_df`` to a ``.warc.gz`` in the new directory ``output``.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the
    lowest ``precedence`` keeps the payload and the rest become revisit records. ``precedence`` may reference
    ``target_uri``, ``date`` (the default) and ``http_head``. Nulls sort last; ties are broken by path and offset.

    Returns one row per archive: ``source``, the output ``path``, ``n_records``, ``n_revisits``, ``n_damaged``
    (the number of corrupt ranges skipped) and ``first_damage``. Null paths and other columns are ignored,
    and duplicate paths are converted once. Empty payloads get no special handling, and empty input returns no rows.
    Each task holds one record (of any size) in memory at a time, plus the revisit list for one archive.
    """
    spark, path = files_df.sparkSession, F.col("path")
    if list_names(spark, output):
        raise FileExistsError(output)
    # Tasks would resolve a path with no scheme against local disk, whereas Spark uses the default file system.
    output = qualify_path(spark, output)
    root = qualify_path(spark, "/").removesuffix("/")
    qualified_path = F.when(
        path.startswith("/"), F.concat(F.lit(root), path)
    ).otherwise(path)
    paths_df = materialize(
        files_df.select(qualified_path.alias("path")).dropna().distinct()
    )
    precedence = F.col("date") if precedence is None else precedence
    capture = F.struct(
        precedence.isNull(),
        precedence.alias("precedence"),
        "path",
        "offset",
        "target_uri",
        "date",
    )
    captures_df = materialize(
        map_archives(paths_df, _read_captures, _CAPTURE_SCHEMA)
        .filter(F.col("payload_bytes") >= min_revisit_bytes)
        .select("payload_digest", capture.alias("capture"))
    )
    originals_df = captures_df.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("n")
    )
    revisits_df = (
        lookup_join(captures_df, originals_df.filter("n > 1"), ["payload_digest"])
        .filter(F.col("capture") != F.col("original"))
        .groupBy("capture.path")
        .agg(F.collect_list(F.struct("capture.offset", "original")).alias("revisits"))
    )
    convert_fn = partial(
        _convert_archive, output=output, compression_level=compression_level
    )
    return materialize(
        map_archives(
            paths_df.join(revisits_df, "path", "left"), convert_fn, _REPORT_SCHEMA
        )
    )


def _read_captures(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record in read_arc(stream):
            if isinstance(record, ArcRecord) and _is_http(record):
                http_head, payload = split_http(record.block)
                yield {
                    "path": path,
                    "offset": record.offset,
                    "target_uri": _encode_target_uri(record),
                    "date": _format_warc_date(record),
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": digest(payload),
                }


def _convert_archive(
    path: str, revisits: list[dict] | None, output: str, compression_level: int
) -> Iterator[dict]:
    originals = {revisit["offset"]: revisit["original"] for revisit in revisits or []}
    # Append a hash of the path, since archives in different directories may share a file name.
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", path.rpartition("/")[2])
    file_name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12]}.warc.gz"
    report = {
        "source": path,
        "path": f"{output}/{file_name}",
        "n_records": 0,
        "n_revisits": len(originals),
        "n_damaged": 0,
    }
    with open_archive(path) as source, create_archive(report["path"]) as target:
        for record in read_arc(source):
            if isinstance(record, CorruptRange):
                report["n_damaged"] += 1
                report.setdefault(
                    "first_damage", f"at byte {record.offset}: {record.reason}"
                )
                continue
            headers, block = (
                _build_warcinfo_record(record, file_name)
                if record.describes_file
                else _build_capture_record(record, originals)
            )
            headers |= {
                "WARC-Record-ID": _make_record_id(path, record.offset),
                "WARC-Date": _format_warc_date(record),
            }
            target.write(serialise_record(headers, block, compression_level))
            report["n_records"] += 1
    yield report


def _build_warcinfo_record(record: ArcRecord, file_name: str) -> tuple[dict, bytes]:
    fields = [
        b"format: WARC File Format 1.1",
        b"description: converted from %s, ARC version %d"
        % (record.url, record.version),
        *(b"arc-version-block: " + line for line in record.block.splitlines() if line),
    ]
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return headers, b"".join(field + b"\r\n" for field in fields)


def _build_capture_record(
    record: ArcRecord, originals: dict[int, dict]
) -> tuple[dict, bytes]:
    http_head, payload = (
        split_http(record.block) if _is_http(record) else (b"", record.block)
    )
    headers = {
        "WARC-Type": (
            "response" if http_head or record.url.startswith(b"dns:") else "resource"
        ),
        "WARC-Target-URI": _encode_target_uri(record),
        "WARC-IP-Address": None if record.ip in _UNKNOWN_ADDRESSES else record.ip,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http; msgtype=response"
            if http_head
            else _get_media_type(record)
        ),
    }
    if (original := originals.get(record.offset)) is None:
        return headers, record.block
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_head


def _is_http(record: ArcRecord) -> bool:
    return record.url[:4].lower() == b"http" and record.block.startswith(b"HTTP/")


def _get_media_type(record: ArcRecord) -> str:
    """Return the media type, or ``application/octet-stream`` if it is unknown (``no-type`` or ``unk`` in ARC)."""
    return (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )


def _make_record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _encode_target_uri(record: ArcRecord) -> str:
    return quote(record.url, _URI_SAFE_CHARS)


def _format_warc_date(record: ArcRecord) -> str:
    return record.captured_at.isoformat() + "Z"
