"""Streaming readers for topics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.payloads import decode, parse_payloads
from tidemart.schemas import RECORD_FIELDS, TABLE_SCHEMAS, TOPIC_COLUMNS, TOPIC_SCHEMA
from tidemart.sinks.topics import KAFKA_SCHEME, open_topics
from tidemart.sources.tables import create_empty_df, table_path
from tidemart.storage import Location

Source = str | DataFrame | Callable[[], DataFrame]

# Session config key for the maximum on-disk bytes a micro-batch reads from a source, and its per-core default.
BATCH_BYTES_SETTING = "spark.tidemart.batchBytes"
BATCH_BYTES_PER_CORE = 64 << 20


def get_batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


def open_stream(
    spark: SparkSession,
    source: Source,
    table: str,
    checkpoint: str | None = None,
    start_positions: Mapping[int, int] | None = None,
) -> DataFrame:
    """Open a stream with the declared schema of topic table ``table``. Backlogs are read in bounded batches.

    ``source`` is one of:

    * a folder or glob pattern to watch for Parquet files with that schema;
    * ``<folder>#<topic>`` for a topic written by a router;
    * ``kafka://<servers>#<topic>``;
    * a streaming DataFrame, or a function returning one, for other connectors or reader options.

    JSON messages are decoded if ``table`` has typed columns. With ``start_positions``, Kafka sources
    start at the given offset for each shard, and every message includes a ``position`` column.
    A router's folder-based topic retains its batches while the job using ``checkpoint`` is stopped.
    """
    if not isinstance(source, str):
        stream_df = source if isinstance(source, DataFrame) else source()
    elif "#" in source:
        location, _, topic = source.rpartition("#")
        stream_df = open_topics(spark, location).stream(
            topic, get_batch_bytes(spark), start_positions, checkpoint
        )
    else:
        stream_df = open_file_stream(
            spark, source, table, maxBytesPerTrigger=get_batch_bytes(spark)
        )
    if start_positions is None:
        stream_df = stream_df.drop("position")
    elif "position" not in stream_df.columns:
        stream_df = stream_df.selectExpr("*", "msg_offset AS position")
    return (
        decode_messages(stream_df, table)
        if table in RECORD_FIELDS and "payload" in stream_df.columns
        else stream_df
    )


def open_file_stream(
    spark: SparkSession, folder: str, table: str, **options
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``. By default, each micro-batch reads all new files."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


def read_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``shard`` and ``position`` for the messages currently in a folder source.

    Other sources manage their own starting offsets and return an empty DataFrame.
    """
    messages_df = create_empty_df(spark, TOPIC_SCHEMA)
    if isinstance(source, str) and not source.startswith(KAFKA_SCHEME):
        location, is_topic, topic = source.rpartition("#")
        path_glob = open_topics(spark, location).files(topic) if is_topic else source
        if Location(spark, path_glob).matches():
            messages_df = (
                spark.read.schema(TOPIC_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(path_glob)
            )
    return messages_df.selectExpr("shard", "msg_offset AS position")


def stored_topic_glob(data_dir: str, table: str) -> str:
    """Return a glob pattern for a stored table, since file streams reject a path to a single file."""
    return table_path(data_dir, f"{{{table}}}")


def decode_messages(messages_df: DataFrame, table: str) -> DataFrame:
    """Decode a routed topic's JSON messages into the typed columns of ``table``."""
    metadata_columns = [
        column
        for column in (*TOPIC_COLUMNS, "position")
        if column in messages_df.columns
    ]
    return parse_payloads(messages_df, RECORD_FIELDS[table].values()).selectExpr(
        *metadata_columns, *decode(RECORD_FIELDS[table])
    )
