"""Streaming job that joins the order and order line streams into the order wide table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.defaults import AGE_DATE
from tidemart.operators.joins import with_max_in_range, skew_join
from tidemart.operators.versions import deduplicate_by_offset
from tidemart.plans.orders import (
    JOIN_WINDOW_MICROS,
    WIDE_COLUMNS,
    prepare_line_side,
    prepare_order_side,
    build_wide_rows,
    wide_table,
)
from tidemart.schemas import TOPIC_COLUMNS
from tidemart.session import cached, computed
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sources.dimensions import open_dimensions
from tidemart.sources.streams import Source, open_stream
from tidemart.sources.tables import load
from tidemart.streaming.held_messages import MessageBuffer
from tidemart.streaming.positions import (
    Positions,
    ConsumerPositionStore,
    is_consumed,
    get_saved_positions,
)
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import (
    BATCH_INTERVAL,
    Batch,
    finish,
    side,
    union_streams,
    start_stream,
)

# Hot-key threshold: for orders with at most this many messages, every message is joined with every line.
_PAIRS_PER_LINE = 8


def start_order_join(
    orders: DataFrame,
    lines: DataFrame,
    write_pairs: Callable[[DataFrame], None],
    checkpoint: str,
    position_store: ConsumerPositionStore | None = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Join each line with the latest message for its order that arrived within 24 hours before or after it.

    A line may also be joined with older messages for its order, so ``write_pairs`` should keep the
    highest ``detail_offset`` and ``order_offset``. Buffered rows are stored in the checkpoint directory.
    """
    buffer = MessageBuffer(orders.sparkSession, f"{checkpoint}/held")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            rows_by_topic = {topic: side(batch_df, topic) for topic in batch_df.columns}
            messages = _build_join_input(**rows_by_topic)
            if not buffer.has_taken(batch.name) and (
                arrival_stats := buffer.intake(messages)
            ):
                with cached(buffer.partners(messages)) as candidates, _pairs(
                    messages.unionByName(candidates)
                ) as pairs:
                    write_pairs(pairs)
                buffer.hold(messages, arrival_stats, batch.name)
            if position_store:
                position_store.save(batch, **rows_by_topic)

    return start_stream(
        union_streams(order_info=orders, order_detail=lines),
        write_batch,
        checkpoint,
        interval,
    )


def _build_join_input(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    def pack_join_side(df: DataFrame, side_name: str) -> DataFrame:
        return df.drop("position").selectExpr(
            f"'{side_name}' AS side",
            "order_id",
            f"{side_name}_offset AS msg_offset",
            f"unix_micros({side_name}_arrived_at) AS arrival",
            f"struct({side_name}_offset, * EXCEPT ({side_name}_offset, order_id)) AS {side_name}_row",
        )

    orders = prepare_order_side(order_info)
    lines = prepare_line_side(order_detail.filter("id IS NOT NULL"))
    messages = pack_join_side(orders, "order").unionByName(
        pack_join_side(lines, "detail"), allowMissingColumns=True
    )
    return messages.filter("order_id IS NOT NULL")


@contextmanager
def _pairs(messages: DataFrame) -> Iterator[DataFrame]:
    """Join lines with their orders, using an equi-join for most orders and a time-range lookup for hot keys.

    The range lookup has dozens of stages, which add overhead even on empty input, so it is planned only if hot keys exist.
    """
    join_key = ["order_id"]
    lines = messages.filter("side = 'detail'").select(
        *join_key, "msg_offset", "arrival", "detail_row"
    )
    orders = messages.filter("side = 'order'").select(
        *join_key, "msg_offset", "arrival", "order_row"
    )
    hot_keys = (
        orders.groupBy(*join_key)
        .count()
        .filter(col("count") > _PAIRS_PER_LINE)
        .select(*join_key)
    )
    with computed(hot_keys) as has_hot_keys:
        regular_orders = skew_join(orders, hot_keys, join_key, "anti").selectExpr(
            *join_key, "arrival AS order_arrival", "order_row"
        )
        joined = skew_join(lines, regular_orders, join_key).filter(
            f"abs(arrival - order_arrival) <= {JOIN_WINDOW_MICROS}"
        )
        pairs = joined.drop("order_arrival")
        if has_hot_keys:
            hot_lines, hot_orders = (
                deduplicate_by_offset(skew_join(df, hot_keys, join_key, "semi"))
                for df in (lines, orders)
            )
            hot_pairs = with_max_in_range(
                hot_lines,
                hot_orders,
                join_key,
                "arrival",
                JOIN_WINDOW_MICROS,
                "order_row",
            )
            pairs = pairs.unionByName(hot_pairs.filter("order_row IS NOT NULL"))
        yield pairs.select(*join_key, "detail_row.*", "order_row.*")


@service
def start_order_wide(
    spark: SparkSession,
    orders: Source,
    lines: Source,
    dimensions: str,
    output: str,
    checkpoint: str,
    age_date: str | None = None,
    positions: Positions = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain the order wide table at ``output``: each line enriched with its order, buyer and province.

    Ages are computed as of ``age_date``, defaulting to the order's arrival date. With ``positions``, the
    job starts from the offsets of consumer group 'order_wide' and commits offsets after each batch.
    """
    table = wide_table(spark, output)
    lookups = open_dimensions(spark, dimensions)
    position_store = ConsumerPositionStore.of(spark, positions, "order_wide")

    def write_pairs(pairs: DataFrame) -> None:
        with computed(pairs) if lookups.by_key else nullcontext():
            table.upsert(build_wide_rows(pairs, lookups, age_date))

    streams = position_store.open(
        orders, "order_info", checkpoint
    ), position_store.open(lines, "order_detail", checkpoint)
    return start_order_join(*streams, write_pairs, checkpoint, position_store, interval)


@job
def order_wide_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Replay the stored orders and lines through the order job, with a restart, and return its table."""
    replay = Replay(spark, data_dir, folder)
    orders = replay.in_place("order_info")
    lines = replay.in_place("order_detail")
    output = replay.path("order-wide")
    replay.run(
        partial(
            start_order_wide, spark, orders, lines, data_dir, output, age_date=age_date
        )
    )
    return wide_table(spark, output).read().select(*WIDE_COLUMNS)


@job
def order_join_restart(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group_id: str = "order_wide",
) -> DataFrame:
    """Stop the order join at each input's committed offsets, resume it, and report which side was buffered.

    Rows are tagged with the run that read them, so ``state`` shows which were actually retained across the restart.
    """
    replay = Replay(spark, data_dir, folder)
    offsets = load(spark, data_dir, "consumer_offsets")
    sources = {
        topic: replay.feed(
            topic, ~is_consumed(get_saved_positions(offsets, topic, group_id))
        )
        for topic in ("order_info", "order_detail")
    }
    schema = (
        "detail_id BIGINT, order_id BIGINT, order_info_run INT, order_detail_run INT"
    )
    layout = TableLayout(
        key=("detail_id",), version=("detail_offset", "order_offset"), schema=schema
    )
    table = KeyedTable(spark, replay.path("pairs"), layout)
    for run in replay.parts():
        orders, lines = (
            open_stream(spark, sources[topic], topic).selectExpr(
                *TOPIC_COLUMNS, *id_columns, f"{run} AS {topic}_run"
            )
            for topic, id_columns in (
                ("order_info", ["id"]),
                ("order_detail", ["id", "order_id"]),
            )
        )
        finish(
            start_order_join(
                orders, lines, table.upsert, replay.checkpoint(), interval=None
            )
        )
    state_expr = """CASE
        WHEN order_info_run < order_detail_run THEN 'order_waited'
        WHEN order_info_run > order_detail_run THEN 'detail_waited'
        WHEN order_info_run = 0 THEN 'before'
        ELSE 'after'
    END AS state"""
    return table.read().selectExpr("detail_id", "order_id", state_expr)
