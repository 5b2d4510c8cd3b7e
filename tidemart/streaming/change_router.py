"""Streaming job that routes database change events (CDC) to fact topics and a dimension store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, unix_millis, upper, when
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.defaults import ROUTE_CHANGE_DAY, ROUTES_ADDED, ROUTES_REMOVED
from tidemart.functions.payloads import extract_raw_json_object
from tidemart.functions.times import day_start_ms
from tidemart.plans.changes import (
    RouteList,
    offset_range_aggs,
    parse_changes,
    with_routes,
)
from tidemart.schemas import TOPIC_COLUMNS
from tidemart.session import cached
from tidemart.sinks.topics import (
    DEAD_LETTER_TOPIC,
    RETENTION_SECONDS,
    FolderTopics,
    open_topics,
)
from tidemart.sources.dimensions import DIMENSION_NAME_FORMAT, DimensionStore
from tidemart.sources.streams import Source
from tidemart.sources.tables import load, table_path
from tidemart.streaming.positions import Positions, ConsumerPositionStore
from tidemart.streaming.replay import LIVE_INTERVAL, Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch, running

# Topic name template, filled with the upper-case table name and the operation. Shared by producers and consumers.
FACT_TOPIC_FORMAT = "DWD_%s_%s_1018"


@service
def start_change_router(
    spark: SparkSession,
    source: Source,
    routes: str,
    output: str,
    store: str,
    checkpoint: str,
    history: bool = False,
    positions: Positions = None,
    keyed: bool = False,
    retention_seconds: float = RETENTION_SECONDS,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Publish facts to one topic per table and operation at ``output``, and upsert dimension rows into ``store``.

    The routing lists at ``routes`` are reloaded for every batch. With ``history``, the store also retains
    earlier versions. Malformed payloads go to the dead-letter topic. Records are keyed by row id if
    ``keyed`` is set and have no key otherwise. With ``positions``, the job starts from the offsets of
    consumer group 'change_router' and commits offsets after each batch.
    """
    route_list = RouteList(spark, routes)
    topics = open_topics(spark, output, retention_seconds)
    position_store = ConsumerPositionStore.of(spark, positions, "change_router")
    dimension_store = DimensionStore(spark, store, history)

    def write_batch(changes: DataFrame, batch: Batch) -> None:
        with cached(
            with_routes(changes, route_list.read()).filter(
                "is_fact OR is_dim OR unreadable"
            )
        ) as routed_changes:
            # Write dimensions first, so no fact is visible before the rows it references.
            dimension_store.upsert(_build_dimension_rows(routed_changes), batch.name)
            topics.publish(_build_fact_records(routed_changes, keyed), batch.name)

    return position_store.start(
        source, "db_changes", _parse_routable_changes, write_batch, checkpoint, interval
    )


def _parse_routable_changes(db_changes: DataFrame) -> DataFrame:
    """Return row-change events with the row's raw JSON, and malformed events with their full payload."""
    return (
        parse_changes(db_changes)
        .filter("doc IS NULL OR op IS NOT NULL AND has_data")
        .withColumn(
            "data",
            when(col("doc").isNull(), col("payload")).otherwise(
                extract_raw_json_object("data")
            ),
        )
        .selectExpr(
            *TOPIC_COLUMNS,
            "doc IS NULL AS unreadable",
            "table_name",
            "op",
            "row_id",
            "ts",
            "data",
        )
    )


def _build_dimension_rows(routed_changes: DataFrame) -> DataFrame:
    dimension = format_string(DIMENSION_NAME_FORMAT, upper("table_name"))
    return routed_changes.filter("is_dim AND row_id IS NOT NULL").withColumn(
        "dimension", dimension
    )


def _build_fact_records(routed_changes: DataFrame, keyed: bool) -> DataFrame:
    topic_expr = f"if(unreadable, '{DEAD_LETTER_TOPIC}', format_string('{FACT_TOPIC_FORMAT}', upper(table_name), op))"
    return routed_changes.filter("is_fact OR unreadable").selectExpr(
        f"{topic_expr} AS topic",
        *TOPIC_COLUMNS,
        "0 AS item_no",
        "row_id AS subject",
        f"if({keyed}, row_id, NULL) AS msg_key",
        "try_multiply(ts, 1000) AS ts",
        "data AS payload",
    )


def read_routed_rows(spark: SparkSession, topics_path: str, store: str) -> DataFrame:
    """Read all fact records and dimension rows written by a router."""
    op_expr = f"regexp_extract(topic, '^{FACT_TOPIC_FORMAT % ('(?s:.*)', '(.)')}$')"
    facts = (
        FolderTopics(spark, topics_path)
        .read()
        .filter(col("topic") != DEAD_LETTER_TOPIC)
    )
    dimension_rows = DimensionStore.open(spark, store).table.read()
    return dimension_rows.selectExpr(
        "'dim' AS kind",
        "dimension AS target",
        "msg_offset",
        "arrived_at",
        "op",
        "row_id",
        "data",
    ).union(
        facts.selectExpr(
            "'fact'", "topic", "msg_offset", "arrived_at", op_expr, "subject", "payload"
        )
    )


@job
def change_router_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored change events through the router, with a restart, and return its output."""
    replay = Replay(spark, data_dir, folder)
    routes = table_path(data_dir, "table_routes")
    topics_path = replay.path("topics")
    store = replay.path("store")
    replay.run(
        partial(
            start_change_router,
            spark,
            replay.in_place("db_changes"),
            routes,
            topics_path,
            store,
        )
    )
    target_expr = "if(kind = 'dim', target || ':' || row_id, target) AS target"
    return read_routed_rows(spark, topics_path, store).selectExpr(
        "kind", target_expr, "msg_offset", "op", "row_id", "data"
    )


@job
def change_router_live_routes(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    edit_day: str = ROUTE_CHANGE_DAY,
    add: Sequence[tuple[str, str]] = ROUTES_ADDED,
    remove: Sequence[tuple[str, str]] = ROUTES_REMOVED,
) -> DataFrame:
    """Edit the routing lists of a running router, and count each target's messages before and after.

    The edit is applied once all messages that arrived before ``edit_day`` have been routed.
    """
    replay = Replay(spark, data_dir, folder)
    routes = replay.path("routes")
    topics_path = replay.path("topics")
    store = replay.path("store")
    route_list = RouteList(spark, routes)
    route_list.replace(load(spark, data_dir, "table_routes"))
    is_after_edit = unix_millis("arrived_at") >= day_start_ms(edit_day)
    source = replay.feed("db_changes", is_after_edit)
    query = start_change_router(
        spark,
        source,
        routes,
        topics_path,
        store,
        replay.checkpoint(),
        history=True,
        interval=LIVE_INTERVAL,
    )
    with running(query):
        replay.deliver(0)
        query.processAllAvailable()
        route_list.edit(add, remove)
        replay.deliver(1)
        query.processAllAvailable()
    phase = when(is_after_edit, "after").otherwise("before").alias("phase")
    return (
        read_routed_rows(spark, topics_path, store)
        .groupBy("target", phase)
        .agg(*offset_range_aggs())
    )
