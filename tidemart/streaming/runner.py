"""Helpers for starting and stopping streaming queries.

Spark commits a batch's offsets only after its output is written, and retries the batch under
the same name if the job fails in between. All sinks here are idempotent under such retries.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.session import (
    computed,
    configured,
    is_local,
    get_shuffle_settings,
    filter_unset_settings,
)
from tidemart.storage import Location

BATCH_INTERVAL = "5 seconds"

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Lets AQE coalesce a small cached batch into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Pinned to Spark's defaults, because late data handling depends on them.
_WATERMARK_RULES = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}


class Batch(NamedTuple):
    """A micro-batch identifier. ``run`` is the checkpoint's query ID and ``number`` is the zero-based batch ID."""

    run: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.run}-{self.number:010d}"


BatchWriter = Callable[[DataFrame, Batch], None]


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on a micro-batch every ``interval``; without one, process the available data and stop."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            Batch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with configured(spark, _build_stream_settings(spark, checkpoint, mode)):
        return writer.option("checkpointLocation", checkpoint).start()


def start_stateful_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Like ``start_stream``, but for a stream with aggregation or deduplication state.

    Each batch is fully materialized once, since state is only committed on evaluation. Spark disables
    adaptive query execution (AQE) for stateful queries; it is restored for the writer, so that shuffles
    are balanced and the partition count fits the batch.
    """
    key = "spark.sql.adaptive.enabled"
    aqe_settings = {key: stream_df.sparkSession.conf.get(key)}

    def materialize_and_write(batch_df: DataFrame, batch: Batch) -> None:
        with computed(batch_df) as row_count, configured(
            batch_df.sparkSession, aqe_settings
        ):
            if row_count:
                with configured(
                    batch_df.sparkSession,
                    get_shuffle_settings(batch_df.sparkSession, row_count),
                ):
                    write_batch(batch_df, batch)

    return start_stream(stream_df, materialize_and_write, checkpoint, interval, mode)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, each in its own struct column, so that they share micro-batches and a checkpoint."""
    struct_dfs = (
        stream_df.selectExpr(f"struct(*) AS `{name}`")
        for name, stream_df in streams.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def side(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one input stream's rows from a batch produced by ``union_streams``."""
    return batch_df.filter(f"`{stream_name}` IS NOT NULL").select(f"{stream_name}.*")


def read_watermark_ms(spark: SparkSession, checkpoint: str, batch: Batch) -> int:
    """Return the previous batch's watermark, which stateful operators use to drop late rows in this batch.

    It is read from the checkpoint, because query progress does not survive a restart.
    """
    if batch.number == 0:
        return 0
    _, metadata, *_ = (
        Location(spark, f"{checkpoint}/offsets/{batch.number - 1}")
        .read_text()
        .splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"]


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[tuple[StreamingQuery, ...]]:
    """Stop the queries when the ``with`` block exits, even on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def finish(query: StreamingQuery) -> None:
    """Await termination of a query that was started without an interval."""
    with running(query):
        query.awaitTermination()


def _build_stream_settings(
    spark: SparkSession, checkpoint: str, mode: str
) -> dict[str, str]:
    defaults = dict(_STREAM_SETTINGS)
    if mode == "update":
        # A no-data batch would only evict expired state, which the next batch with data does anyway.
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if Location(spark, checkpoint).is_local():
        # The default manager spawns several shell commands per rename on a local filesystem.
        manager_class = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    settings = filter_unset_settings(spark, defaults) | _WATERMARK_RULES
    if is_local(spark):
        # Each partition has its own state stores, so more than one partition per core is wasteful in local mode.
        key = "spark.sql.shuffle.partitions"
        settings[key] = str(
            min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)
        )
    return settings
