"""Shared I/O for ARC and WARC files, which both store length-prefixed records, one per gzip member."""

import gzip
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tidemart.llm.arrays import to_record_batches
from tidemart.llm.corpus import ship_package_to_workers
from tidemart.llm.gzip_members import StoredFile
from tidemart.storage import Location

Parser = Callable[[Iterable[BinaryIO]], Iterator[dict]]

_HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_READ_CHUNK_BYTES = 1 << 20


def read_archives(
    spark: SparkSession, path: str, parser: Parser, schema: pa.Schema
) -> DataFrame:
    """Parse each file under ``path`` into rows. A task holds one raw file in memory and decompresses it as a stream.

    ``parser`` receives a stream for each readable segment of a file: after a corrupt gzip member, reading
    resumes at the next one. A corrupt file also gets one row whose ``problem`` is ``unreadable``.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file = StoredFile(memoryview(content.as_buffer()).cast("B"))
                for record in parser(file.stretches()):
                    yield record | {"archive": file_path}
                if file.is_damaged:
                    yield {
                        "archive": file_path,
                        "problem": "unreadable",
                        "http_headers": b"",
                        "payload": b"",
                    }

    ship_package_to_workers(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return files_df.mapInArrow(
        lambda batches: to_record_batches(parse_files(batches), schema, "payload"),
        from_arrow_schema(schema),
    )


def write_archives(
    records: DataFrame, path: str, suffix: str, records_per_file: int
) -> None:
    """Write a single binary column to files in a new directory, one gzip member per value.

    Uses Spark's text writer, so any file system is supported and failed tasks leave no partial output.
    The writer always appends a line separator, so each member's trailing zero byte is written as that separator.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "member": pa.array(
                        (_to_gzip_member(row.as_py())[:-1] for row in batch[0]),
                        pa.binary(),
                    )
                }
            )

    ship_package_to_workers(records.sparkSession)
    members_df = (
        records.toDF("record")
        .mapInArrow(compress_batches, "member BINARY")
        .select(col("member").cast("string"))
    )
    members_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    output_dir = Location(records.sparkSession, path)
    for name in output_dir.names():
        (output_dir / name).move_to(output_dir / (name.removesuffix(".txt") + suffix))


def iter_lines(streams: Iterable[BinaryIO]) -> Iterator[tuple[BinaryIO, bytes]]:
    """Yield ``(stream, line)`` pairs. The caller may read from the stream between lines."""
    return ((stream, line) for stream in streams for line in iter(stream.readline, b""))


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks so that a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> dict[str, bytes]:
    """Split a response into ``http_headers`` (including the blank line) and ``payload``. Non-HTTP blocks are all payload."""
    header_end = match.end() if (match := _HTTP_HEADERS.match(block)) else 0
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


def _to_gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size. For records of 16 MiB or
    more that byte is non-zero, so an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
