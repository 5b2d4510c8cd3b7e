"""Current order state and milestone timestamps, derived from CDC events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidemart.catalog import job
from tidemart.plans.changes import extract_table_changes
from tidemart.plans.orders import get_latest_records
from tidemart.session import new_scratch_path
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sources.tables import load, load_for_parsing

# Versioned by commit order. A deleted order is kept as a tombstone so an older change cannot restore it.
STATE_LAYOUT = TableLayout(key=("id",), version=("changed", "changed_ts", "msg_offset"))
STATE_COLUMNS = (
    "id",
    "user_id",
    "order_status",
    "total_amount",
    "create_time",
    "operate_time",
)
MILESTONES = ("paid", "shipped", "finished", "cancelled", "refunded")


def merge_order_changes(orders: KeyedTable, db_changes: DataFrame) -> None:
    """Upsert a batch of change events; batches may arrive out of order or be replayed."""
    orders.upsert(
        extract_table_changes(db_changes, "order_info").selectExpr(
            *STATE_COLUMNS,
            "true AS changed",
            "ts AS changed_ts",
            "msg_offset",
            "op = 'D' AS deleted",
        )
    )


@job
def order_current_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the order table in commit order."""
    orders = KeyedTable(
        spark, output or new_scratch_path(spark, "order-state"), STATE_LAYOUT
    )
    if orders.is_empty():
        cdc_defaults = [
            "false AS changed",
            "CAST(NULL AS BIGINT) AS changed_ts",
            "msg_offset",
            "false AS deleted",
        ]
        orders.replace(
            get_latest_records(load(spark, data_dir, "order_info")).selectExpr(
                *STATE_COLUMNS, *cdc_defaults
            )
        )
    merge_order_changes(orders, load_for_parsing(spark, data_dir, "db_changes"))
    return orders.read().filter("NOT deleted").select(*STATE_COLUMNS, "changed_ts")


@job
def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each order was first created, paid, shipped and closed, with the seconds taken to pay and ship."""
    events = extract_table_changes(
        load_for_parsing(spark, data_dir, "db_changes"), "order_info"
    )
    milestone_aggs = (
        expr(
            f"min(ts) FILTER (WHERE change_type = 'update' AND order_status = '{status}') AS {status}_ts"
        )
        for status in MILESTONES
    )
    return (
        events.filter("change_type IN ('insert', 'update') AND ts IS NOT NULL")
        .groupBy(col("id").alias("order_id"))
        .agg(
            expr("min(ts) FILTER (WHERE change_type = 'insert') AS created_ts"),
            *milestone_aggs,
        )
        .selectExpr(
            "*",
            "try_subtract(paid_ts, created_ts) AS pay_seconds",
            "try_subtract(shipped_ts, paid_ts) AS ship_seconds",
        )
    )
