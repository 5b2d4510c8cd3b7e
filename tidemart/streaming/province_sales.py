"""Running order counts and sales per day and province."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.functions.numbers import cents
from tidemart.functions.times import parse_day
from tidemart.plans.orders import get_latest_records
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sources.streams import Source, open_stream
from tidemart.sources.tables import load
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch, start_stream

TOTALS_LAYOUT = TableLayout(key=("create_date", "province_id"))

_COUNTED_LAYOUT = TableLayout(key=("id",), version=("msg_offset",), ranged="id")


@service
def start_province_sales(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain running totals at ``output``. A new version of an order retracts its previous contribution.

    Each order's contribution is stored in the checkpoint directory for the lifetime of the job.
    """
    totals_table = KeyedTable(spark, output, TOTALS_LAYOUT)
    state_table = KeyedTable(spark, f"{checkpoint}/counted", _COUNTED_LAYOUT)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with state_table.changes(
            get_latest_records(batch_df), *batch_df.columns
        ) as changes_df:
            delta_exprs = ["sign AS order_count", "sign * cents AS amount_cents"]
            totals_table.accumulate(
                changes_df.selectExpr(*TOTALS_LAYOUT.key, *delta_exprs), batch.name
            )
            # Update the state last, so a batch that fails before this point computes the same changes on retry.
            state_table.upsert(changes_df.filter("sign = 1").drop("sign"))

    orders_df = open_stream(spark, source, "order_info", checkpoint).select(
        "id",
        "msg_offset",
        parse_day("create_time").alias("create_date"),
        "province_id",
        cents("total_amount").alias("cents"),
    )
    return start_stream(orders_df, write_batch, checkpoint, interval)


@job
def stream_province_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored orders with a restart, and return order counts and sales per day and province."""
    replay = Replay(spark, data_dir, folder)
    output = replay.path("province-sales")
    replay.run(
        partial(start_province_sales, spark, replay.in_place("order_info"), output)
    )
    provinces_df = load(spark, data_dir, "base_province").selectExpr(
        "id AS province_id", "name AS province_name"
    )
    return (
        KeyedTable(spark, output, TOTALS_LAYOUT)
        .read()
        .filter("order_count > 0")
        .join(provinces_df, "province_id", "left")
        .select(
            "create_date", "province_id", "province_name", "order_count", "amount_cents"
        )
    )
