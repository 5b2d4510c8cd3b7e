"""Idempotent daily load of order lines into a keyed table."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tidemart.catalog import job
from tidemart.functions.numbers import floor_div
from tidemart.functions.times import DAY_MS, parse_day
from tidemart.session import new_scratch_path
from tidemart.sinks.key_spans import KeySpan
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.tables import Table
from tidemart.sources.tables import load

# Partitioned by the line's creation date, so a correction may move a line to another partition.
LINE_LAYOUT = TableLayout(
    key=("detail_id",),
    partition="dt",
    version=("msg_offset",),
    movable=True,
    ranged="detail_id",
    schema="detail_id BIGINT, dt STRING, msg_offset BIGINT, order_id BIGINT, sku_num BIGINT, split_total_amount DOUBLE",
)


@job
def keyed_sink_replay_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert order lines in batches by arrival day, replay the first and last batches, and compact the table.

    The source is looked up in the target table and partitioned by day once, so each upsert reads only its own day.
    """
    table = KeyedTable(
        spark, output or new_scratch_path(spark, "order-lines"), LINE_LAYOUT
    )
    lines = (
        load(spark, data_dir, "order_detail")
        .withColumn("day", floor_div("unix_millis(arrived_at)", DAY_MS))
        .withColumn("dt", coalesce(parse_day("create_time"), lit("unknown")))
        .selectExpr(
            "day",
            "id AS detail_id",
            "dt",
            "msg_offset",
            "order_id",
            "sku_num",
            "split_total_amount",
        )
    )
    batches = Table(spark, new_scratch_path(spark, "line-batches"), "day")
    batches.replace(table.prepare_load(lines, "day"))
    spans_by_day = defaultdict(list)
    for day, *span in (
        batches.read()
        .groupBy("day", "dt")
        .agg(F.min("detail_id"), F.max("detail_id"))
        .collect()
    ):
        spans_by_day[day].append(KeySpan(*span))
    days = sorted(spans_by_day)
    for day in days + days[:1] + days[-1:]:
        table.upsert_prepared(batches.read([str(day)]).drop("day"), spans_by_day[day])
    table.compact()
    return table.read()
