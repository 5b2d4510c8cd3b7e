"""Jobs that resume from the committed offsets of stopped jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.defaults import AGE_DATE
from tidemart.functions.payloads import may_contain_word
from tidemart.plans.active_devices import open_dau_table
from tidemart.plans.app_log import parse_messages
from tidemart.plans.orders import wide_table
from tidemart.schemas import TABLE_SCHEMAS
from tidemart.session import new_scratch_path
from tidemart.sinks.topics import BatchLog, FolderTopics
from tidemart.sources.streams import Source, stored_topic_glob
from tidemart.sources.tables import load, table_path
from tidemart.streaming.active_devices import start_active_devices
from tidemart.streaming.change_router import read_routed_rows, start_change_router
from tidemart.streaming.log_router import start_log_router
from tidemart.streaming.order_wide import start_order_wide
from tidemart.streaming.positions import (
    ConsumerPositionStore,
    read_positions,
    get_saved_positions,
)
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch, finish

# Topics read by each core job's consumer group.
GROUP_TOPICS = {
    "log_router": ("app_log",),
    "change_router": ("db_changes",),
    "dau": ("page_log",),
    "order_wide": ("order_info", "order_detail"),
}

_POSITION_KEY = ["group_id", "topic", "shard"]


@service
def start_takeover(
    spark: SparkSession,
    source: Source,
    positions: str,
    output: str,
    checkpoint: str,
    topic: str = "app_log",
    group_id: str = "log_router",
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Forward a topic's messages to ``output``, resuming from and committing to the group's offsets at ``positions``.

    A shard with messages but no committed offset starts at its end offset. Any job can use ``output`` as its source.
    """
    position_store = ConsumerPositionStore(spark, positions, group_id)
    sink = BatchLog(spark, output, TABLE_SCHEMAS[topic])

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        sink.append(batch_df, batch.name)

    return position_store.start(
        source, topic, lambda df: df.drop("position"), write_batch, checkpoint, interval
    )


@job
def log_resume_from_saved_offsets(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group_id: str = "log_router",
) -> DataFrame:
    """Resume the app log from a stopped job's offsets, and return counts and offsets per shard.

    The job is then rerun with a fresh checkpoint; the newly committed offsets make that run a no-op.
    """
    replay = Replay(spark, data_dir, folder)
    source = stored_topic_glob(data_dir, "app_log")
    positions = replay.path("positions")
    output = replay.path("log")
    initial_offsets_df = load(spark, data_dir, "consumer_offsets").filter(
        "topic = 'app_log'"
    )
    ConsumerPositionStore(spark, positions, group_id).take_over(initial_offsets_df)
    for run_number in range(2):
        checkpoint = replay.checkpoint(run_number)
        finish(
            start_takeover(
                spark,
                source,
                positions,
                output,
                checkpoint,
                group_id=group_id,
                interval=None,
            )
        )

    messages_df = BatchLog(spark, output, TABLE_SCHEMAS["app_log"]).read()
    shard_stats_df = (
        parse_messages(
            messages_df.withColumn(
                "payload", when(may_contain_word("err"), col("payload"))
            )
        )
        .groupBy("shard")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(is_error) AS errors"),
            expr("min(msg_offset) AS first_offset"),
        )
    )
    return (
        _compare_positions(initial_offsets_df, positions)
        .drop("messages")
        .join(shard_stats_df, "shard", "left")
        .fillna(0, ["messages", "errors"])
        .select(
            "shard",
            "start_offset",
            "messages",
            "errors",
            "first_offset",
            "committed_offset",
        )
    )


@job
def warehouse_takeover(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resume all four core jobs from their committed offsets, and return counts and offsets per input shard.

    Each job is stopped midway and resumed. It is then rerun with a fresh checkpoint, and its
    committed offsets make that run a no-op.
    """
    root = folder or new_scratch_path(spark, "takeover")
    positions, logs_path, facts_path, store_path, devices_path, orders_path = (
        f"{root}/{name}"
        for name in (
            "positions",
            "log-topics",
            "fact-topics",
            "dimensions",
            "devices",
            "orders",
        )
    )
    initial_offsets_df = load(spark, data_dir, "consumer_offsets")
    routes = table_path(data_dir, "table_routes")
    lookup_options = {"dimensions": data_dir, "age_date": AGE_DATE}
    services = {
        "log_router": partial(start_log_router, output=logs_path),
        "change_router": partial(
            start_change_router, routes=routes, output=facts_path, store=store_path
        ),
        "dau": partial(start_active_devices, output=devices_path, **lookup_options),
        "order_wide": partial(start_order_wide, output=orders_path, **lookup_options),
    }

    def resume_group(group_id: str) -> None:
        replay = Replay(spark, data_dir, f"{root}/{group_id}")
        sources = []
        offsets_df = initial_offsets_df.filter(
            col("topic").isin(*GROUP_TOPICS[group_id])
        )
        ConsumerPositionStore(spark, positions, group_id).take_over(offsets_df)
        for topic in GROUP_TOPICS[group_id]:
            # Messages in shards without a committed offset are backlog from before the takeover.
            has_offset = col("shard").isin(
                list(get_saved_positions(offsets_df, topic, group_id))
            )
            sources.append(
                replay.feed(
                    topic, when(has_offset, replay.by_offset(topic)).otherwise(0)
                )
            )
        start_job = partial(services[group_id], spark, *sources, positions=positions)
        replay.run(start_job)
        finish(start_job(checkpoint=replay.checkpoint(1), interval=None))

    for group_id in GROUP_TOPICS:
        resume_group(group_id)

    source_offsets = {
        "app_log": FolderTopics(spark, logs_path).read().select("msg_offset"),
        "db_changes": read_routed_rows(spark, facts_path, store_path).select(
            "msg_offset"
        ),
        "page_log": open_dau_table(spark, devices_path).read().select("msg_offset"),
        "order_info": wide_table(spark, orders_path)
        .read()
        .selectExpr("order_offset AS msg_offset"),
        "order_detail": wide_table(spark, orders_path)
        .read()
        .selectExpr("detail_offset AS msg_offset"),
    }
    count_dfs = (
        _count_records_by_shard(df, load(spark, data_dir, topic), topic)
        for topic, df in source_offsets.items()
    )
    return (
        _compare_positions(initial_offsets_df, positions)
        .join(reduce(DataFrame.union, count_dfs), ["topic", "shard"], "left")
        .selectExpr(
            *_POSITION_KEY,
            "start_offset",
            "messages",
            "coalesce(records, 0) AS records",
            "committed_offset",
        )
    )


def _count_records_by_shard(
    source_offsets_df: DataFrame, messages_df: DataFrame, topic: str
) -> DataFrame:
    shards_df = messages_df.groupBy("msg_offset").agg(F.min("shard").alias("shard"))
    counts_df = (
        source_offsets_df.groupBy("msg_offset").count().join(shards_df, "msg_offset")
    )
    return counts_df.groupBy(lit(topic).alias("topic"), "shard").agg(
        F.sum("count").alias("records")
    )


def _compare_positions(initial_offsets_df: DataFrame, positions: str) -> DataFrame:
    before_df = initial_offsets_df.groupBy(*_POSITION_KEY).agg(
        F.max("next_offset").alias("start_offset")
    )
    after_df = read_positions(
        initial_offsets_df.sparkSession, positions
    ).withColumnRenamed("next_offset", "committed_offset")
    return after_df.join(before_df, _POSITION_KEY, "left")
