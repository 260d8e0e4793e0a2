"""Reader for ARC, the web archive format that preceded WARC (Burner and Kahle, "ARC File Format", 1996).

A record consists of a header line, the number of bytes declared in that line, and a line feed. The
first record, ``filedesc://``, specifies the format version, which determines the header fields.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

from marquee.llm.archive_files import read_up_to

# Old crawlers left spaces in URLs and content types, so match fields by pattern instead of splitting on spaces.
_COMMON_FIELDS = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>(?:\d\d){4,7})"
    rb" (?P<content_type>\S++(?:(?<=;) \S++)*)"
)
_VERSION_2_FIELDS = rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_FILEDESC_PREFIX = b"filedesc:"


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is in uncompressed bytes, and ``block`` is the raw server response."""

    offset: int
    version: int
    url: bytes
    ip: str
    captured_at: datetime
    content_type: str
    block: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this record is the version block rather than a capture."""
        return self.url.startswith(_FILEDESC_PREFIX)


@dataclass(frozen=True)
class CorruptRange:
    """An unreadable byte range in an archive, from ``offset`` to the next record."""

    offset: int
    reason: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRange]:
    """Yield the records and corrupt ranges of an uncompressed archive. Header lines may be any length.

    After corrupt data, parsing resumes at the next header line, even one that an incorrect length overran.
    A version block in mid-stream, as in concatenated files, switches the version. Before the first
    version block, header lines of either version are accepted.
    """
    source = _PushbackStream(stream)
    versions = list(_HEADER_PATTERNS)
    recovering = False
    while line := source.read_line():
        if line.isspace():
            continue
        offset = source.position - len(line)
        header = _parse_header(line, versions)
        if header is None:
            if not recovering:
                yield CorruptRange(offset, "unreadable header line")
            recovering = True
            continue

        version, fields, captured_at = header
        block, content_type = read_up_to(source, int(fields["length"])), fields[
            "content_type"
        ].decode("latin-1")
        record = ArcRecord(
            offset,
            version,
            fields["url"],
            fields["ip"].decode(),
            captured_at,
            content_type,
            block,
        )
        if record.describes_file:
            versions = [
                candidate
                for candidate in _HEADER_PATTERNS
                if block.startswith(b"%d " % candidate)
            ] or [version]
        recovering = len(block) < int(fields["length"]) or not _is_record_boundary(
            record, source, versions
        )
        if not recovering:
            yield record
        elif not source.is_broken or _contains_header(block, versions):
            source.put_back(block)
            yield CorruptRange(offset, "the record does not have its declared length")
    if source.is_broken:
        yield CorruptRange(source.position, "broken compression")


class _PushbackStream:
    """A stream with pushback support. A decompression error ends it early and sets ``is_broken``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._streams = [stream]
        self.position, self.is_broken = 0, False

    def read(self, size: int) -> bytes:
        return self._next(lambda stream: stream.read(size))

    def read_line(self) -> bytes:
        line = b""
        while not line.endswith(b"\n") and (
            chunk := self._next(lambda stream: stream.readline())
        ):
            line += chunk
        return line

    def put_back(self, data: bytes) -> None:
        self._streams.append(io.BytesIO(data))
        self.position -= len(data)

    def _next(self, read_fn: Callable[[BinaryIO], bytes]) -> bytes:
        while self._streams:
            try:
                if data := read_fn(self._streams[-1]):
                    self.position += len(data)
                    return data
            except (EOFError, BadGzipFile, zlib.error):
                self.is_broken = True
            self._streams.pop()
        return b""


def _is_record_boundary(
    record: ArcRecord, source: _PushbackStream, versions: list[int]
) -> bool:
    """Return whether the bytes after a record are consistent with its declared length."""
    lookahead = [source.read_line()]
    while lookahead[-1].isspace():
        lookahead.append(source.read_line())
    source.put_back(b"".join(lookahead))
    # Writers differ on whether the length of the version block includes its trailing line feed.
    if lookahead[0][:1] not in (b"", b"\r", b"\n") and not record.describes_file:
        return False
    # An overstated length may happen to end at a line feed inside a later record.
    return (
        not lookahead[-1]
        or _parse_header(lookahead[-1], versions) is not None
        or not _contains_header(record.block, versions)
    )


def _contains_header(block: bytes, versions: list[int]) -> bool:
    return any(_parse_header(line, versions) for line in io.BytesIO(block + b"\n"))


def _parse_header(
    line: bytes, versions: list[int]
) -> tuple[int, re.Match, datetime] | None:
    for version in _HEADER_PATTERNS if line.startswith(_FILEDESC_PREFIX) else versions:
        if fields := _HEADER_PATTERNS[version].fullmatch(line):
            # Early archives omit the seconds, or the time of day entirely.
            digits = fields["date"].decode().ljust(14, "0")
            try:
                return (
                    version,
                    fields,
                    datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}"),
                )
            except ValueError:
                return None
    return None
