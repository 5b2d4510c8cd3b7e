"""Append-only sinks: micro-batch logs and topics backed by a folder or Kafka.

A topic record has the columns ``topic``, ``msg_offset``, ``shard``, ``arrived_at``, ``item_no``,
``subject``, ``msg_key``, ``ts`` and ``payload``. The offset and arrival time come from the source
message, so downstream jobs see the original arrival order. ``subject`` identifies the device or row
that the record describes. Records without a key can go to any shard, which avoids hot partitions.
"""

import json
from collections.abc import Mapping
from functools import reduce
from time import gmtime, strftime, time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.schemas import TOPIC_SCHEMA
from tidemart.sinks.readers import TopicReaderRegistry
from tidemart.sources.tables import create_empty_df
from tidemart.storage import Location

DEAD_LETTER_TOPIC = "DEAD_LETTER"
RECORD_SCHEMA = f"{TOPIC_SCHEMA}, item_no INT, subject STRING, msg_key STRING, ts BIGINT, payload STRING"

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_SHARDS = 1024
# How long a batch remains visible to streams. Matches Kafka's default retention.
RETENTION_SECONDS = 7 * 24 * 3600

_OFFSETS_PER_MS = 8192
# 2020-01-01 UTC. Offsets derived from milliseconds since this epoch fit in 64 bits until 2054.
_OFFSET_EPOCH_MS = 1_577_836_800_000
_BYTES_PER_MESSAGE = 256


class BatchLog:
    """An append-only log that writes each batch exactly once.

    Each batch is written to a staging folder and then renamed to ``batch=<id>``. If the target already
    exists, the batch is a replay after a restart and is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, batch_id: str, *partition_columns: str) -> None:
        target_dir = self.root / f"batch={batch_id}"
        if target_dir.exists():
            return
        staging_dir = self.root / f"_drafts/{uuid4().hex}"
        df.write.partitionBy(*partition_columns).parquet(staging_dir.path)
        staging_dir.move_to(target_dir)

    def is_empty(self) -> bool:
        return not self.root.names()

    def read(self) -> DataFrame:
        if self.is_empty():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root.path).drop("batch")


class FolderTopics:
    """Topics stored as Parquet files. All topics in a batch are published in a single, exactly-once write.

    Streams list the batch folders on every trigger, so batches older than ``retention_seconds`` are moved
    to ``_archive/<day>``. Archived batches are still included in ``read`` and can be streamed by path.
    Batches are retained while a reader of their topic is stopped, so downtime never causes data loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.retention_seconds = retention_seconds
        self._log = BatchLog(spark, path, f"{RECORD_SCHEMA}, topic STRING")
        self._archive = self._log.root / "_archive"
        self._readers = TopicReaderRegistry(self._log.root / "_readers")
        self._next_sweep = 0.0

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        self._log.append(records_df, batch_id, "topic")
        if time() >= self._next_sweep:
            self._archive_all_but(f"batch={batch_id}")
            self._next_sweep = time() + self.retention_seconds / 10

    def read(self) -> DataFrame:
        archived_logs = (
            BatchLog(self.spark, (self._archive / day).path, self._log.schema)
            for day in self._archive.names()
        )
        return reduce(
            DataFrame.union, (log.read() for log in archived_logs), self._log.read()
        )

    def files(self, topic: str) -> str:
        return f"{self._log.root.path}/batch=*/topic={topic}"

    def stream(
        self,
        topic: str,
        batch_bytes: int,
        positions: Mapping[int, int] | None = None,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream all retained records. File sources cannot seek, so the caller must drop records before ``positions``."""
        if checkpoint:
            self._readers.add(topic, checkpoint)
        reader = self.spark.readStream.schema(RECORD_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self.files(topic))

    def _archive_all_but(self, latest_batch: str) -> None:
        """Archive expired batches. The latest batch is always kept because its folder is used to detect replays."""
        reader_activity = self._readers.clocks()
        for name in set(self._log.root.names()) - {latest_batch}:
            folder = self._log.root / name
            written_at = folder.modified()
            expires_at = written_at + self.retention_seconds
            needed_by_readers = (
                (folder / f"topic={topic}").exists()
                for topic, last_active_at in reader_activity
                if last_active_at <= expires_at
            )
            if expires_at < time() and not any(needed_by_readers):
                folder.move_to(
                    self._archive / f"{strftime('%Y-%m-%d', gmtime(written_at))}/{name}"
                )


class KafkaTopics:
    """Topics backed by Kafka. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: replayed batches are resent and deduplicated by downstream keyed tables.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self.spark = spark
        self._brokers = {"kafka.bootstrap.servers": bootstrap_servers}

    def write_options(self) -> dict[str, str]:
        return {
            **self._brokers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def read_options(
        self, topic: str, positions: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Build Kafka source options. New queries start at ``positions``, or at the latest offset for unlisted shards."""
        offsets = (
            {shard: positions.get(shard, -1) for shard in range(max(positions) + 1)}
            if positions
            else None
        )
        starting_offsets = json.dumps({topic: offsets}) if offsets else "latest"
        return {
            **self._brokers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        self.to_kafka(records_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def stream(
        self,
        topic: str,
        batch_bytes: int,
        positions: Mapping[int, int] | None = None,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream a topic. Kafka retention ignores ``checkpoint``; the connector fails if unread messages have expired."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(topic, positions)
        )
        return self.from_kafka(
            reader.option(
                "maxOffsetsPerTrigger", batch_bytes // _BYTES_PER_MESSAGE + 1
            ).load()
        )

    @staticmethod
    def to_kafka(records_df: DataFrame) -> DataFrame:
        """Convert records to the Kafka sink schema, storing the original offset and arrival time in headers."""
        header_exprs = {
            "msg_offset": "msg_offset",
            "arrived_at": "unix_micros(arrived_at)",
        }
        headers = (
            f"struct('{name}' AS key, binary(string({value})) AS value)"
            for name, value in header_exprs.items()
        )
        return records_df.selectExpr(
            "topic",
            "msg_key AS key",
            "payload AS value",
            f"array({', '.join(headers)}) headers",
        )

    @staticmethod
    def from_kafka(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, restoring the original offset and arrival time from headers.

        ``position`` is the Kafka offset, which is only ordered within a partition. Messages without headers
        therefore get a synthetic ``msg_offset`` ordered by broker timestamp, then shard, then the low
        13 bits of ``position``.
        """

        def header_expr(name: str) -> str:
            return f"try_cast(string(get(filter(headers, header -> header.key = '{name}'), 0).value) AS BIGINT)"

        shard_expr = f"if(partition < {MAX_KAFKA_SHARDS}, partition, raise_error('more than {MAX_KAFKA_SHARDS} shards'))"
        time_shard_expr = f"(unix_millis(timestamp) - {_OFFSET_EPOCH_MS}) * {MAX_KAFKA_SHARDS} + {shard_expr}"
        synthetic_offset_expr = (
            f"({time_shard_expr}) * {_OFFSETS_PER_MS} + offset % {_OFFSETS_PER_MS}"
        )
        return records_df.selectExpr(
            f"coalesce({header_expr('msg_offset')}, {synthetic_offset_expr}) AS msg_offset",
            "partition AS shard",
            f"coalesce(timestamp_micros({header_expr('arrived_at')}), timestamp) AS arrived_at",
            "CAST(value AS STRING) AS payload",
            "offset AS position",
        )


def open_topics(
    spark: SparkSession, location: str, retention_seconds: float = RETENTION_SECONDS
) -> FolderTopics | KafkaTopics:
    """Open the topics at ``location``, either ``kafka://host:port,...`` or a folder path."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderTopics(spark, location, retention_seconds)
