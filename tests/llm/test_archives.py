"""Test ARC parsing and WARC conversion on hand-written files. All addresses and contents are synthetic."""

import gzip
import io
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.llm.arc import ArcRecord, CorruptRange, read_arc
from marquee.llm.arc_to_warc import convert
from marquee.llm.archive_files import list_archives
from marquee.llm.warc import digest, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a record terminator followed by WARC and ARC record headers.
FAKE_RECORD_HEADERS = b"\r\n\r\nWARC/1.1\r\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\n\xff\x00\n"


def build_record(
    version: int,
    url: bytes,
    block: bytes,
    date=b"19961104142103",
    content_type=b"text/html",
) -> bytes:
    v2_fields = b" 200 - - 0 old.arc" if version == 2 else b""
    return b"%s 192.0.2.1 %s %s%s %d\n%s\n" % (
        url,
        date,
        content_type,
        v2_fields,
        len(block),
        block,
    )


def description(version: int) -> bytes:
    block = b"%d 0 Example\nURL IP-address\n" % version
    return build_record(
        version, b"filedesc://old.arc", block, content_type=b"text/plain"
    )


def parse_archive(content: bytes) -> list:
    items = read_arc(io.BufferedReader(io.BytesIO(content)))
    return [
        (
            item.reason
            if isinstance(item, CorruptRange)
            else (item.version, item.url, item.block)
        )
        for item in items
    ]


def local(path: str) -> Path:
    assert path.startswith("file:")
    return Path(path.removeprefix("file:"))


@pytest.fixture
def archives(spark, tmp_path):
    """Write and list three ARC files: uncompressed version 1, multi-member gzip version 2, and empty."""
    v1_records = [
        description(1),
        build_record(
            1,
            b"http://a.example/caf\xe9 menu",
            HTTP_HEADER + FAKE_RECORD_HEADERS,
            b"199701020304",
        ),
        build_record(1, b"http://a.example/empty", HTTP_HEADER),
        build_record(
            1,
            b"dns:a.example",
            b"a.example. 60 IN A 192.0.2.1",
            content_type=b"text/dns",
        ),
        b"not a header line\n",
        build_record(
            1, b"ftp://a.example/large", b"x" * 3_000_000, content_type=b"no-type"
        ),
    ]
    v2_records = [
        description(2),
        build_record(
            2,
            b"http://b.example/",
            HTTP_HEADER + FAKE_RECORD_HEADERS,
            content_type=b"text/html; charset=x",
        ),
        build_record(2, b"http://b.example/empty", HTTP_HEADER),
    ]
    (arc_dir := tmp_path / "arc").mkdir()
    (arc_dir / "first.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "second.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (arc_dir / "third.arc.gz").write_bytes(gzip.compress(b""))
    return list_archives(spark, str(arc_dir))


def test_version_block_determines_header_format_in_concatenated_files():
    content = b"".join(
        description(version)
        + build_record(version, b"http://a.example/x y", FAKE_RECORD_HEADERS)
        for version in (2, 1)
    )
    assert parse_archive(content)[1::2] == [
        (version, b"http://a.example/x y", FAKE_RECORD_HEADERS) for version in (2, 1)
    ]
    assert parse_archive(description(2) + build_record(1, b"http://a.example/", b"a"))[
        1:
    ] == ["unreadable header line"]


def test_reader_recovers_after_corrupt_records():
    valid_record = build_record(1, b"http://a.example/", b"fine")
    understated_length = b"http://b.example/ 192.0.2.1 19961104142103 text/html 2\nlonger\nthan declared\n"
    invalid_date = build_record(1, b"http://c.example/", b"a", date=b"19961399000000")
    truncated = (
        b"http://d.example/ 192.0.2.1 19961104142103 text/html 999999999999999\nthe end"
    )
    length_error = "the record does not have its declared length"
    parsed_record = (1, b"http://a.example/", b"fine")
    expected = [
        length_error,
        parsed_record,
        "unreadable header line",
        parsed_record,
        length_error,
    ]
    assert (
        parse_archive(
            understated_length + valid_record + invalid_date + valid_record + truncated
        )
        == expected
    )


def test_length_mismatch_skips_only_the_corrupt_record():
    valid_records = [
        build_record(1, b"http://a.example/%d" % i, b"one line\nand another")
        for i in range(49)
    ]
    undetectable_deltas = {0, *accumulate(map(len, valid_records[1:]))}
    for length_delta in {*range(-3, 400), 10**15} - undetectable_deltas:
        corrupt_record = (
            b"http://b.example/ 192.0.2.1 19961104142103 text/html %d\nfine\n"
            % (4 + length_delta)
        )
        content = b"".join([valid_records[0], corrupt_record, *valid_records[1:]])
        first, corrupt_range, *rest = read_arc(io.BytesIO(content))
        assert corrupt_range == CorruptRange(
            len(valid_records[0]), "the record does not have its declared length"
        )
        assert [item.offset for item in (first, *rest)] == list(
            map(content.index, valid_records)
        )


def test_parses_very_long_header_lines():
    url = b"http://a.example/" + b"x" * 3_000_000
    assert parse_archive(build_record(1, url, b"fine") * 2) == [(1, url, b"fine")] * 2


def test_truncated_gzip_preserves_earlier_records():
    members = (
        gzip.compress(description(1))
        + gzip.compress(build_record(1, b"http://a.example/", bytes(range(256))))[:-40]
    )
    assert [type(item) for item in read_arc(gzip.open(io.BytesIO(members)))] == [
        ArcRecord,
        CorruptRange,
    ]


def test_conversion_synthesises_types_dates_digests_and_references(archives, tmp_path):
    report_df = convert(archives, f"{tmp_path}/warc")
    counts = [
        (row.n_records, row.n_revisits, row.n_damaged)
        for row in report_df.orderBy("source").collect()
    ]
    assert counts == [(5, 1, 1), (3, 1, 0), (0, 0, 0)]

    records = read_warc(report_df).collect()
    assert (
        all(row.intact for row in records)
        and len({row.record_id for row in records}) == 8
    )
    uri_by_record_id = {row.record_id: row.target_uri for row in records}
    actual = {
        row.target_uri: (
            row.record_type,
            row.payload,
            uri_by_record_id.get(row.refers_to),
        )
        for row in records
    }
    assert actual.pop(None)[0] == "warcinfo"
    assert actual == {
        "http://a.example/caf%E9%20menu": ("revisit", b"", "http://b.example/"),
        "http://a.example/empty": ("response", b"", None),
        "dns:a.example": ("response", b"a.example. 60 IN A 192.0.2.1", None),
        "ftp://a.example/large": ("resource", b"x" * 3_000_000, None),
        "http://b.example/": ("response", FAKE_RECORD_HEADERS, None),
        "http://b.example/empty": ("revisit", b"", "http://a.example/empty"),
    }
    revisits = {
        row.date: row.payload_digest for row in records if row.record_type == "revisit"
    }
    assert revisits == {
        "1997-01-02T03:04:00Z": digest(FAKE_RECORD_HEADERS),
        "1996-11-04T14:21:03Z": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
    }


def test_precedence_and_minimum_size_determine_revisits(archives, tmp_path):
    report_df = convert(
        archives,
        f"{tmp_path}/warc",
        precedence=F.col("target_uri"),
        min_revisit_bytes=1,
    )
    revisits_df = read_warc(report_df, with_payload=False).filter(
        "record_type = 'revisit'"
    )
    assert [row.target_uri for row in revisits_df.collect()] == ["http://b.example/"]


def test_conversion_is_deterministic_and_never_overwrites(archives, tmp_path):
    edge_case_df = (
        archives.union(archives)
        .union(archives.select(F.lit(None)))
        .withColumn("revisits", F.lit("clash"))
    )
    reports = [
        convert(archives, f"{tmp_path}/one"),
        convert(edge_case_df, f"{tmp_path}/other"),
    ]
    first_output, second_output = (
        [local(row.path).read_bytes() for row in df.orderBy("source").collect()]
        for df in reports
    )
    assert first_output == second_output
    with pytest.raises(FileExistsError):
        convert(archives, f"{tmp_path}/one")


def test_detects_modified_payload(spark, archives, tmp_path):
    warc_path = local(
        convert(archives, f"{tmp_path}/warc").orderBy("source").first().path
    )
    (tmp_path / "changed.warc").write_bytes(
        gzip.decompress(warc_path.read_bytes()).replace(b"60 IN A", b"61 IN A")
    )
    records_df = read_warc(list_archives(spark, f"{tmp_path}/*.warc"))
    assert [row.target_uri for row in records_df.filter("NOT intact").collect()] == [
        "dns:a.example"
    ]


def test_handles_empty_input(archives, tmp_path):
    assert read_warc(convert(archives.limit(0), f"{tmp_path}/warc")).collect() == []
