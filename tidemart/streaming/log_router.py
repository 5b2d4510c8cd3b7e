"""Streaming job that routes raw app log messages to five topics and a dead-letter topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.plans.app_log import routed_records
from tidemart.sinks.topics import RETENTION_SECONDS, FolderTopics, open_topics
from tidemart.sources.streams import Source
from tidemart.streaming.positions import Positions, ConsumerPositionStore
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch


@service
def start_log_router(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    positions: Positions = None,
    keyed: bool = False,
    retention_seconds: float = RETENTION_SECONDS,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Split app messages into the error, page, display, action and start topics at ``output``.

    Records are keyed by device if ``keyed`` is set and have no key otherwise. With ``positions``, the job
    starts from the offsets of consumer group 'log_router' and commits offsets after each batch.
    """
    topics = open_topics(spark, output, retention_seconds)
    position_store = ConsumerPositionStore.of(spark, positions, "log_router")

    def write_batch(records: DataFrame, batch: Batch) -> None:
        topics.publish(records, batch.name)

    return position_store.start(
        source,
        "app_log",
        partial(routed_records, keyed=keyed),
        write_batch,
        checkpoint,
        interval,
    )


@job
def log_router_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored app log through the router, with a restart, and return every record written."""
    replay = Replay(spark, data_dir, folder)
    topics_path = replay.path("topics")
    replay.run(
        partial(start_log_router, spark, replay.in_place("app_log"), topics_path)
    )
    return (
        FolderTopics(spark, topics_path)
        .read()
        .selectExpr("topic", "msg_offset", "item_no", "subject AS mid", "ts")
    )
