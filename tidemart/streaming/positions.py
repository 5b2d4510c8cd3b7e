"""Consumer offsets stored outside the checkpoint, so that one job can resume where another stopped."""

import json
from collections.abc import Callable, Mapping
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tidemart.schemas import TABLE_SCHEMAS
from tidemart.sinks.tables import Table
from tidemart.sources.streams import Source, read_backlog, open_stream
from tidemart.sources.tables import create_literal_df
from tidemart.storage import Location
from tidemart.streaming.runner import Batch, BatchWriter, start_stream

POSITION_SCHEMA = f"{TABLE_SCHEMAS['consumer_offsets']}, messages BIGINT"


class ConsumerPositionStore:
    """A consumer group's committed offsets per topic and shard. Offsets never decrease.

    Each group has its own directory under ``path``, so jobs never overwrite each other's offsets.
    Without a ``path``, nothing is persisted and only the checkpoint tracks progress. A shard with messages
    but no committed offset starts at its end offset, unless ``from_start`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        group_id: str,
        from_start: bool = False,
    ):
        self.spark = spark
        self.group_id = group_id
        self.from_start = from_start
        self.are_saved = path is not None
        self._table = (
            Table(spark, f"{path}/group={quote(group_id, safe='')}") if path else None
        )

    @classmethod
    def of(cls, spark: SparkSession, positions: "Positions", group_id: str) -> Self:
        """Build a store from ``<folder>`` (using ``group_id``) or ``<folder>#<group>``, or return an existing one."""
        if isinstance(positions, cls):
            return positions
        path, _, group_override = (positions or "").partition("#")
        return cls(spark, path or None, group_override or group_id)

    def take_over(self, offsets_df: DataFrame) -> None:
        """Import this group's offsets from a table with the ``consumer_offsets`` schema."""
        by_shard = offsets_df.filter(col("group_id") == self.group_id).groupBy(
            "topic", "shard"
        )
        self._advance(by_shard.agg(F.max("next_offset"), lit(0)).collect())

    def open(self, source: Source, topic: str, checkpoint: str) -> DataFrame:
        """Stream a topic table from the committed offsets, including each message's ``position``.

        The starting offsets are stored in the checkpoint, so a retried batch contains the same rows.
        """
        if not self.are_saved:
            return open_stream(self.spark, source, topic, checkpoint, {})
        offsets_file = Location(
            self.spark, f"{checkpoint}/first-positions/{topic}.json"
        )
        if not offsets_file.exists():
            self._skip_unsaved_shards(source, topic)
            offsets_file.create_text(json.dumps(self._next_offsets(topic)))
        offsets = {
            int(shard): offset
            for shard, offset in json.loads(offsets_file.read_text()).items()
        }
        return open_stream(self.spark, source, topic, checkpoint, offsets).filter(
            ~is_consumed(offsets, "position")
        )

    def start(
        self,
        source: Source,
        topic: str,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: BatchWriter,
        checkpoint: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Start a stateless query that transforms and writes each batch, then commits its offsets."""
        messages_df = self.open(source, topic, checkpoint)
        if not self.are_saved:
            return start_stream(
                transform(messages_df), write_batch, checkpoint, interval
            )

        def write_and_commit(batch_df: DataFrame, batch: Batch) -> None:
            write_batch(transform(batch_df), batch)
            self.save(batch, **{topic: batch_df})

        return start_stream(messages_df, write_and_commit, checkpoint, interval)

    def save(self, batch: Batch, **topic_dfs: DataFrame) -> None:
        """Commit a batch's offsets and message counts for each topic. Call this after writing the batch's output."""
        if self.are_saved and self._table.notes.get("batch") != batch.name:
            end_offsets = [
                end
                for topic, df in topic_dfs.items()
                for end in _collect_end_positions(df, topic, count_distinct("position"))
            ]
            self._advance(end_offsets, batch=batch.name)

    def rows(self) -> list[tuple]:
        """Return the committed offsets as tuples matching ``POSITION_SCHEMA``."""
        return [
            (topic, self.group_id, *values)
            for topic, *values in self._table.notes.get("shards", [])
        ]

    def _next_offsets(self, topic: str) -> dict[int, int]:
        return {
            shard: next_offset
            for name, _, shard, next_offset, _ in self.rows()
            if name == topic
        }

    def _skip_unsaved_shards(self, source: Source, topic: str) -> None:
        """Seek shards without an offset to their end, once per topic, so later shards are read from the start."""
        opened_topics = self._table.notes.get("opened", [])
        if not self.from_start and topic not in opened_topics:
            skipped_df = read_backlog(self.spark, source).filter(
                ~col("shard").isin(list(self._next_offsets(topic)))
            )
            self._advance(
                _collect_end_positions(skipped_df, topic, lit(0)),
                opened=[*opened_topics, topic],
            )

    def _advance(self, end_offsets: list[tuple], **metadata) -> None:
        shards = {
            (topic, shard): progress for topic, _, shard, *progress in self.rows()
        }
        for topic, shard, end_offset, count in end_offsets:
            next_offset, message_count = shards.get((topic, shard), (end_offset, 0))
            shards[topic, shard] = max(next_offset, end_offset), message_count + count
        self._table.note(
            {
                **metadata,
                "shards": [[*key, *progress] for key, progress in shards.items()],
            }
        )


Positions = str | ConsumerPositionStore | None


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the offsets of all consumer groups at ``path``, with the number of ``messages`` processed."""
    group_ids = (
        unquote(name.removeprefix("group=")) for name in Location(spark, path).names()
    )
    rows = [
        row
        for group_id in group_ids
        for row in ConsumerPositionStore(spark, path, group_id).rows()
    ]
    return create_literal_df(spark, rows, POSITION_SCHEMA)


def get_saved_positions(
    offsets_df: DataFrame, topic: str, group_id: str
) -> dict[int, int]:
    """Return the next offset per shard for a topic and consumer group."""
    group_offsets_df = offsets_df.filter(
        (col("topic") == topic) & (col("group_id") == group_id)
    )
    return dict(group_offsets_df.groupBy("shard").max("next_offset").collect())


def is_consumed(positions: Mapping[int, int], offset_col: str = "msg_offset") -> Column:
    """Return whether a message precedes its shard's committed offset; false for shards without one."""
    cases = " ".join(
        f"WHEN {int(shard)} THEN {offset_col} < {int(position)}"
        for shard, position in positions.items()
    )
    return expr(f"CASE shard {cases} ELSE false END") if positions else lit(False)


def _collect_end_positions(
    messages_df: DataFrame, topic: str, count_expr: Column
) -> list[tuple]:
    return [
        (topic, *row)
        for row in messages_df.groupBy("shard")
        .agg(F.max("position") + 1, count_expr)
        .collect()
    ]
