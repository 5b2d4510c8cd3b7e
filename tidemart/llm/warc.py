"""Read and write WARC 1.1 files (ISO 28500), and deduplicate payloads with revisit records.

Each record is a row with the ``HEADERS`` columns and its content block split into ``http_headers`` and ``payload``.
"""

import re
from collections.abc import Iterable, Iterator
from string import ascii_uppercase, digits
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tidemart.llm.archives import (
    iter_lines,
    read_archives,
    read_up_to,
    split_http_response,
    write_archives,
)
from tidemart.operators.joins import skew_join
from tidemart.session import measured

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
# Standard profile URI for a revisit whose payload digest matches an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["archive", "problem", *HEADERS], pa.string())
    | {"http_headers": pa.binary(), "payload": pa.binary()}
)
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")


def sha1_digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, prefixed with ``sha1:``. Every ten hex digits map to eight characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(
            concat(*groups), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
        )

    return concat(lit("sha1:"), transform(array(sha1(content)), hex_to_base32)[0])


def mark_revisits(
    records: DataFrame, precedence: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate responses by payload, converting each duplicate to a ``revisit`` of the original.

    Only untruncated responses with a payload of at least ``min_bytes`` are eligible. The original is
    the one with the lowest ``precedence`` value (default: the date), with nulls last and ties broken
    by record id. Only digests are aggregated, and only duplicated digests are joined back.
    """
    sort_key = col("date") if precedence is None else precedence
    is_eligible = expr(
        f"record_type = 'response' AND truncated IS NULL AND length(payload) >= {min_bytes}"
    )
    with_digest = _conform_to_schema(records).withColumn(
        "digest", when(is_eligible, col("payload_digest"))
    )
    originals = measured(
        with_digest.groupBy("digest")
        .agg(
            F.min(struct(sort_key.isNull(), sort_key, "record_id"))["record_id"].alias(
                "original"
            ),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = col("original") != col("record_id")
    revisit_values = {
        "record_type": "revisit",
        "payload": b"",
        "refers_to": col("original"),
        "profile": IDENTICAL_PAYLOAD_PROFILE,
    }
    updated_columns = {
        name: when(is_revisit, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    return _conform_to_schema(
        skew_join(with_digest, originals, ["digest"], "left").withColumns(
            updated_columns
        )
    )


def write_warc(records: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write ``.warc.gz`` files to the new directory ``path``, without a shuffle.

    Content length and block digest are computed. Headers whose column is null or missing are omitted,
    and control characters in header values are replaced with spaces. A null ``http_headers`` or
    ``payload`` is treated as empty. Duplicate rows are all written, and other columns are ignored.
    """
    block = concat("http_headers", "payload")
    utc_timestamp = expr(
        "string(timestampadd(SECOND, unix_seconds(date), TIMESTAMP_NTZ '1970-01-01'))"
    )
    header_values = {header: col(name) for name, header in HEADERS.items()} | {
        "WARC-Date": regexp_replace(utc_timestamp, " (.*)", "T$1Z"),
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": length(block).cast("string"),
    }
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, r"\p{Cntrl}", " "))
        for name, value in header_values.items()
    )
    record_header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast(
        "binary"
    )
    serialised = _conform_to_schema(records).select(
        concat(record_header, block, lit(b"\r\n\r\n"))
    )
    write_archives(serialised, path, ".warc.gz", records_per_file)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path``, returning one row per record with its source ``archive``.

    ``problem`` is null for a valid record, ``truncated`` for an incomplete one, ``digest`` if the block
    does not match its declared SHA-1, and ``unparsed`` for a line outside any record. A file with
    corrupt gzip members produces one ``unreadable`` row, and its intact members are still read.
    A directory without records returns no rows.
    """
    declared_digest = when(
        col("block_digest").rlike("^sha1:[A-Z2-7]{32}$"), col("block_digest")
    )
    mismatch = when(
        declared_digest != sha1_digest(concat("http_headers", "payload")), "digest"
    )
    updated_columns = {
        "date": col("date").try_cast("timestamp"),
        "problem": coalesce("problem", mismatch),
    }
    return read_archives(spark, path, _parse_records, _RECORD_SCHEMA).withColumns(
        updated_columns
    )


def get_http_header(name: str) -> Column:
    """Return the value of the record's first HTTP header named ``name``, or an empty string if absent."""
    return regexp_extract(
        col("http_headers").cast("string"),
        rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)",
        1,
    )


def _conform_to_schema(records: DataFrame) -> DataFrame:
    """Select and cast the WARC record columns, adding any that are missing."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in records.columns else lit(None)).cast(data_type)

    return records.select(
        *(
            column_or_null(name, "timestamp" if name == "date" else "string").alias(
                name
            )
            for name in HEADERS
        ),
        *(
            coalesce(column_or_null(name, "binary"), lit(b"")).alias(name)
            for name in ("http_headers", "payload")
        ),
    )


def _parse_records(streams: Iterable[BinaryIO]) -> Iterator[dict]:
    for stream, line in iter_lines(streams):
        if not _VERSION_LINE.fullmatch(line):
            if line.strip():
                yield {"problem": "unparsed", "http_headers": b"", "payload": line}
            continue
        fields = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        content_length = fields.get("content-length", "")
        block = read_up_to(
            stream, int(content_length) if content_length.isdecimal() else 0
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield {
            **{
                column: fields.get(header.lower()) for column, header in HEADERS.items()
            },
            **(
                split_http_response(block)
                if is_http
                else {"http_headers": b"", "payload": block}
            ),
            "problem": (
                None
                if content_length.isdecimal() and len(block) == int(content_length)
                else "truncated"
            ),
        }
