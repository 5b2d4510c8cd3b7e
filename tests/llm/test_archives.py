"""Tests for ARC and WARC handling. All archives are synthetic, including the corrupt ones."""

import gzip
import re
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path
from random import Random
from uuid import UUID

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows
from tidemart.llm.arc import convert_arc, read_arc
from tidemart.llm.gzip_members import StoredFile
from tidemart.llm.warc import mark_revisits, read_warc, sha1_digest, write_warc
from tidemart.session import configured

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    version: int, url: str, block: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        version, "filedesc://old.arc", f"{version} 0 Example\nURL IP-address\n".encode()
    )


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def converted(spark, base_dir: Path, *archives: bytes):
    (base_dir / "arc").mkdir()
    for i, content in enumerate(archives):
        (base_dir / "arc" / f"{i}.arc").write_bytes(content)
    convert_arc(spark, f"{base_dir}/arc", f"{base_dir}/warc")
    return read_warc(spark, f"{base_dir}/warc")


@pytest.mark.parametrize(("version", "store"), [(1, bytes), (2, gzip.compress)])
def test_splits_records_by_declared_length(spark, tmp_path, version, store):
    payloads = [
        b"",
        b"\xff\0\r\n\r\nWARC/1.1\r\n",
        b"\n" + make_arc_record(version, "http://inner.example/", b"no record"),
    ]
    captures = [
        make_arc_record(version, f"http://example.org/a b/{n}", HTTP_HEADERS + body)
        for n, body in enumerate(payloads)
    ]
    records_df = converted(
        spark, tmp_path, b"".join(map(store, [make_version_block(version), *captures]))
    )
    actual = collect_sorted_rows(
        records_df.filter("record_type = 'response'"),
        "target_uri",
        "payload",
        "payload_digest",
        "block_digest",
    )
    assert actual == [
        (
            f"http://example.org/a%20b/{n}",
            body,
            digest(body),
            digest(HTTP_HEADERS + body),
        )
        for n, body in enumerate(payloads)
    ]
    assert (
        collect_sorted_rows(read_arc(spark, f"{tmp_path}/arc"), "version", "problem")
        == [(version, None)] * 4
    )


def test_derives_record_types_utc_dates_and_deterministic_ids(spark, tmp_path):
    archive = make_version_block(1) + make_arc_record(
        1, "dns:example.org", b"an answer", "199611041421"
    )
    archive += make_arc_record(1, "ftp://example.org/file", b"a file", "19961399000000")
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        records_df = converted(spark, tmp_path, archive)
        assert collect_sorted_rows(records_df, "record_type", "date") == [
            ("resource", datetime(1970, 1, 1, tzinfo=UTC)),
            ("response", datetime(1996, 11, 4, 14, 21, tzinfo=UTC)),
            ("warcinfo", datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)),
        ]
    record_ids = collect_sorted_rows(records_df, "record_id")
    assert [
        UUID(record_id.strip("<>")).version for (record_id,) in set(record_ids)
    ] == [3, 3, 3]
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/again")
    assert (
        collect_sorted_rows(read_warc(spark, f"{tmp_path}/again"), "record_id")
        == record_ids
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture_across_archives(
    spark, tmp_path
):
    newer = (
        make_version_block(2)
        + make_arc_record(
            2, "http://example.org/new", HTTP_HEADERS + b"same", "20010101000000"
        )
        * 2
    )
    older = make_version_block(1) + make_arc_record(
        1, "http://example.org/old", HTTP_HEADERS + b"same"
    )
    records_df = converted(spark, tmp_path, newer, older).filter(
        "record_type <> 'warcinfo'"
    )
    original_id = (
        records_df.filter("target_uri = 'http://example.org/old'").first().record_id
    )
    assert collect_sorted_rows(
        records_df,
        "record_type",
        "refers_to",
        "http_headers",
        "payload",
        "payload_digest",
    ) == [
        ("response", None, HTTP_HEADERS, b"same", digest(b"same")),
        *[("revisit", original_id, HTTP_HEADERS, b"", digest(b"same"))] * 2,
    ]


def test_writes_each_record_as_gzip_member_in_warc_format(spark, tmp_path):
    converted(
        spark,
        tmp_path,
        make_version_block(1)
        + make_arc_record(1, "http://example.org/", HTTP_HEADERS + b"x" * (17 << 20)),
    )
    [warc_path] = (tmp_path / "warc").glob("[!.]*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [bool(member) for member in members] == [True, True, False]
    for member in members[:2]:
        header, _, block = member.partition(b"\r\n\r\n")
        assert re.fullmatch(rb"WARC/1\.1(\r\n[\w-]+: [^\r\n]+)+", header)
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")


def test_preserves_and_flags_corrupt_records(spark, tmp_path):
    valid_record = make_arc_record(1, "http://example.org/", HTTP_HEADERS + b"whole")
    truncated_record = make_arc_record(
        1, "http://example.org/cut", HTTP_HEADERS + b"whole and more"
    )[:-10]
    corrupt_archive = (
        gzip.compress(
            make_arc_record(1, "http://example.org/before", HTTP_HEADERS + b"before")
        )
        + b"no gzip member"
    )
    records_df = converted(
        spark,
        tmp_path,
        b"stray bytes\n" + valid_record + truncated_record,
        corrupt_archive,
    )
    assert collect_sorted_rows(
        records_df, "record_type", "payload", "truncated", "problem"
    ) == [
        ("metadata", b"", "unspecified", None),
        ("metadata", b"stray bytes\n", None, None),
        ("response", b"before", None, None),
        ("response", b"whole", "unspecified", None),
        ("response", b"whole", None, None),
    ]


def test_conversion_resumes_after_corrupt_gzip_members(spark, tmp_path):
    payloads = [Random(n).randbytes(40_000) for n in range(7)]
    members = [
        gzip.compress(
            make_arc_record(2, f"http://example.org/{n}", HTTP_HEADERS + body)
        )
        for n, body in enumerate(payloads)
    ]
    members[1] = members[1][:-20] + bytes(12) + members[1][-8:]
    members[3] = members[3][:5]
    members[5] = b"??" + members[5][2:]
    records_df = converted(
        spark, tmp_path, b"".join([gzip.compress(make_version_block(2)), *members])
    )
    valid_df = records_df.filter("record_type = 'response' AND truncated IS NULL")
    assert collect_sorted_rows(valid_df, "target_uri", "payload") == [
        (f"http://example.org/{n}", payloads[n]) for n in (0, 2, 4, 6)
    ]
    assert records_df.select("record_id").distinct().count() == records_df.count()
    assert (
        read_arc(spark, f"{tmp_path}/arc").filter("problem = 'unreadable'").count() == 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 50_000), st.integers(0, 3)), min_size=1, max_size=5
    )
)
def test_reads_valid_padded_gzip_members_as_one_stream(sizes):
    content = b"".join(
        gzip.compress(Random(size).randbytes(size)) + bytes(padding)
        for size, padding in sizes
    )
    file = StoredFile(memoryview(content))
    assert [stream.read() for stream in file.stretches()] == [gzip.decompress(content)]
    assert not file.is_damaged


@settings(deadline=None, database=None)
@given(st.integers(0, 10_000), st.integers(1, 255))
def test_corrupt_byte_does_not_affect_other_gzip_members(offset, xor_mask):
    middle = bytearray(gzip.compress(b"middle " * 9, mtime=0))
    middle[offset % len(middle)] ^= xor_mask
    file = StoredFile(
        memoryview(
            gzip.compress(b"first ", mtime=0) + middle + gzip.compress(b"last", mtime=0)
        )
    )
    content = b"".join(stream.read() for stream in file.stretches())
    assert content.startswith(b"first ") and content.endswith(b"last")
    assert file.is_damaged or content == b"first " + b"middle " * 9 + b"last"


def test_read_warc_reports_corrupt_records(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nWARC-Block-Digest: %b\r\ncontent-length: 4\r\n\r\n"
        % digest(b"good").encode()
    )
    (tmp_path / "a.warc").write_bytes(
        header + b"good\r\n\r\n" + header + b"evil\r\n\r\nstray\n" + header + b"go"
    )
    expected = [
        (b"evil", "digest"),
        (b"go", "truncated"),
        (b"good", None),
        (b"stray\n", "unparsed"),
    ]
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path)), "payload", "problem")
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        ("<a>", "x\r\nWARC-Type: forged", b"1"),
        ("<b>", None, b"1"),
        ("<c>", None, None),
        ("<c>", None, None),
    ]
    records_df = spark.createDataFrame(
        rows, "record_id STRING, target_uri STRING, payload BINARY"
    ).withColumns(
        {"record_type": lit("response"), "payload_digest": sha1_digest(col("payload"))}
    )
    write_warc(
        mark_revisits(with_conflicting_columns(records_df), min_bytes=2),
        f"{tmp_path}/warc",
    )
    assert collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/warc"),
        "record_id",
        "record_type",
        "target_uri",
        "payload",
    ) == [
        ("<a>", "response", "x  WARC-Type: forged", b"1"),
        ("<b>", "response", None, b"1"),
        *[("<c>", "response", None, b"")] * 2,
    ]


def test_empty_archive_yields_no_records(spark, tmp_path):
    assert converted(spark, tmp_path, b"").collect() == []
