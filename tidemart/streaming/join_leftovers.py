"""Streaming job that records messages left unmatched by the 24-hour order join, so they are not silently dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.plans.orders import JOIN_WINDOW_MICROS, union_join_sides, flag_paired
from tidemart.session import cached
from tidemart.sinks.topics import BatchLog
from tidemart.sources.streams import Source, open_stream
from tidemart.streaming.held_messages import NEVER, MessageBuffer
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch, start_stream

UNMATCHED_SCHEMA = "side STRING, msg_offset BIGINT, id BIGINT, order_id BIGINT, amount DOUBLE, arrival BIGINT, withdrawn BOOLEAN"


@service
def start_join_leftovers(
    spark: SparkSession,
    orders: Source,
    lines: Source,
    output: str,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Write to ``output`` every order and line message whose join window expired without a match.

    A message is evaluated once both streams are a day past it. Its match may be another day older, so
    rows are buffered for two days. If the broker clock moves backwards and a match arrives after all,
    the message is written again as a retraction, with ``withdrawn`` set.
    """
    buffer = MessageBuffer(spark, f"{checkpoint}/held", 2 * JOIN_WINDOW_MICROS)
    unmatched_log = BatchLog(spark, output, UNMATCHED_SCHEMA)

    def write_batch(messages: DataFrame, batch: Batch) -> None:
        if buffer.has_taken(batch.name):
            return
        with cached(messages):
            arrival_stats = buffer.intake(messages)
            previous_watermark = buffer.table.notes.get("judged", NEVER)
            watermark = max(
                buffer.clock(arrival_stats) - JOIN_WINDOW_MICROS, previous_watermark
            )
            expired = messages.filter(f"arrival < {watermark}")
            expired = (
                expired
                if buffer.table.is_empty()
                else expired.unionByName(buffer.rows(previous_watermark, watermark))
            )
            log_records = _find_unmatched(
                expired, messages.unionByName(buffer.partners(expired))
            ).selectExpr("*", "false AS withdrawn")
            if any(
                stats.first_arrival < previous_watermark + JOIN_WINDOW_MICROS
                for stats in arrival_stats
            ):
                late_matches = flag_paired(
                    buffer.partners(messages).filter(f"arrival < {previous_watermark}"),
                    messages,
                ).filter("paired")
                log_records = log_records.unionByName(
                    late_matches.withColumnRenamed("paired", "withdrawn")
                )
            unmatched_log.append(log_records, batch.name)
            buffer.hold(messages, arrival_stats, batch.name, judged=watermark)

    messages = union_join_sides(
        open_stream(spark, orders, "order_info", checkpoint),
        open_stream(spark, lines, "order_detail", checkpoint),
    )
    return start_stream(messages, write_batch, checkpoint, interval)


def leftovers(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Return the job's currently unmatched messages, with a ``state`` of 'expired' or 'waiting'."""
    buffer = MessageBuffer(spark, f"{checkpoint}/held")
    output_columns = ["side", "msg_offset", "id", "order_id"]
    match_status = (
        BatchLog(spark, output, UNMATCHED_SCHEMA)
        .read()
        .groupBy(*output_columns)
        .agg(expr("max(withdrawn) AS paired"))
    )
    expired = match_status.filter("NOT paired").selectExpr(
        *output_columns, "'expired' AS state"
    )
    if buffer.table.is_empty():
        return expired
    return expired.union(
        _find_unmatched(
            buffer.rows(buffer.table.notes["judged"]), buffer.rows()
        ).selectExpr(*output_columns, "'waiting'")
    )


def _find_unmatched(messages: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        flag_paired(messages, candidates).filter("NOT paired").drop("paired").distinct()
    )


@job
def stream_join_leftovers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored orders and lines, with a restart, and return the unmatched messages."""
    replay = Replay(spark, data_dir, folder)
    orders = replay.in_place("order_info")
    lines = replay.in_place("order_detail")
    output = replay.path("leftovers")
    replay.run(partial(start_join_leftovers, spark, orders, lines, output))
    return leftovers(spark, output, replay.checkpoint())
