"""Read ARC files, the web archive format that preceded WARC, and convert their records to WARC records."""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    regexp_replace,
    rpad,
    timestamp_seconds,
    when,
)

from tidemart.llm.archives import (
    iter_lines,
    read_archives,
    read_up_to,
    split_http_response,
)
from tidemart.llm.warc import mark_revisits, sha1_digest, write_warc

# Record header patterns by ARC version. Old crawlers left spaces in URLs, so the URL matches whatever the other fields do not.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>\S+) "
)
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + rb"(?P<length>\d{1,15})\s*"),
    2: re.compile(
        _COMMON_FIELDS_PATTERN
        + rb"(?P<status>\S+) (?P<checksum>\S+) \S+ \d+ \S+ (?P<length>\d{1,15})\s*"
    ),
}
_VERSION_BLOCK_PREFIX = b"filedesc://"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        "length": pa.int64(),
    }
    | dict.fromkeys(
        ["url", "ip", "date", "content_type", "status", "checksum", "problem"],
        pa.string(),
    )
    | {"http_headers": pa.binary(), "payload": pa.binary()}
)


def convert_arc(
    spark: SparkSession, source: str, target: str, precedence: Column | None = None
) -> None:
    """Convert the ARC files under ``source`` to WARC files in the new directory ``target``.

    Responses are deduplicated by payload: the first by ``precedence`` (default: the date) keeps its
    payload and the rest become revisit records. See ``read_arc`` for how corrupt files are handled.
    A source with no records produces no files.
    """
    write_warc(
        mark_revisits(to_warc_records(read_arc(spark, source)), precedence), target
    )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under ``path`` (version 1 or 2, plain or gzipped) into one row per record.

    Record boundaries follow the length declared in the header, regardless of content. All readable data
    is recovered from corrupt files: ``problem`` is ``truncated`` for a record that ends early, and
    ``unparsed`` for bytes up to the next valid header line. A file with corrupt gzip members gets one
    ``unreadable`` row, and all records in its other members are still read.
    """
    return read_archives(spark, path, _parse_records, _RECORD_SCHEMA)


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert each ARC record to a WARC record in the schema that ``write_warc`` expects.

    The record ID is a name-based UUID of the archive and offset, so it is stable across reruns.
    A version block becomes ``warcinfo``, an HTTP or DNS response ``response``, any other capture
    ``resource``, and corrupt bytes ``metadata``. Invalid dates default to the Unix epoch.
    """
    is_http = F.length("http_headers") > 0
    record_type = (
        when(col("url").isNull(), "metadata")
        .when(col("url").startswith(_VERSION_BLOCK_PREFIX.decode()), "warcinfo")
        .when(is_http | col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    id_hash = md5(concat_ws("#", "archive", "offset"))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    iso_timestamp = regexp_replace(
        rpad("date", 14, "0"), "(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    is_capture = record_type.isin("response", "resource")
    content_type = expr(
        "IF(contains(content_type, '/'), content_type, 'application/octet-stream')"
    )
    return arc_records.select(
        record_type.alias("record_type"),
        uuid.alias("record_id"),
        coalesce(iso_timestamp.try_cast("timestamp"), timestamp_seconds(lit(0))).alias(
            "date"
        ),
        when(is_capture, regexp_replace("url", " ", "%20")).alias("target_uri"),
        when(is_capture & ~col("ip").isin("0.0.0.0", "-"), col("ip")).alias(
            "ip_address"
        ),
        when(is_http, "application/http; msgtype=response")
        .otherwise(content_type)
        .alias("content_type"),
        when(is_capture, sha1_digest(col("payload"))).alias("payload_digest"),
        when(col("problem").isin("truncated", "unreadable"), "unspecified").alias(
            "truncated"
        ),
        "http_headers",
        "payload",
    )


def _parse_records(streams: Iterable[BinaryIO]) -> Iterator[dict]:
    version, offset, unparsed = 1, 0, bytearray()
    for stream, line in iter_lines(streams):
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if line.startswith(_VERSION_BLOCK_PREFIX):
            header = _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[
                1
            ].fullmatch(line)
        if header is None:
            unparsed += line
            offset += len(line)
            continue
        yield from _emit_unparsed_record(unparsed, offset)
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
        }
        length = int(header["length"])
        block = read_up_to(stream, length)
        if line.startswith(_VERSION_BLOCK_PREFIX):
            version = 2 if block.startswith(b"2 ") else 1
        problem = "truncated" if len(block) < length else None
        yield fields | split_http_response(block) | {
            "offset": offset,
            "version": version,
            "length": length,
            "problem": problem,
        }
        offset += len(line) + len(block)
        unparsed = bytearray()
    yield from _emit_unparsed_record(unparsed, offset)


def _emit_unparsed_record(unparsed: bytearray, end_offset: int) -> Iterator[dict]:
    if unparsed.strip():
        yield {
            "offset": end_offset - len(unparsed),
            "problem": "unparsed",
            "http_headers": b"",
            "payload": bytes(unparsed),
        }
