"""Join orders to their lines and build the wide table, with one row per order line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemart.catalog import job
from tidemart.defaults import AGE_DATE
from tidemart.functions.times import (
    DAY_MS,
    UTC,
    to_epoch_day,
    parse_day,
    parse_hour,
    parse_epoch_ms,
    ts_local_date,
)
from tidemart.operators.joins import flag_events_in_range, skew_join
from tidemart.operators.versions import latest
from tidemart.plans.attributes import BY_OFFSET, with_dimension_attributes
from tidemart.session import new_scratch_path
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.tables import day_range_filter
from tidemart.sources.dimensions import Dimensions, StoredDimensions
from tidemart.sources.tables import load

# Maximum arrival gap between an order and its line for the streaming join to match them.
JOIN_WINDOW_MICROS = DAY_MS * 1000
OTHER_SIDE_SQL = "if(side = 'order', 'detail', 'order')"

WIDE_COLUMNS = {
    "detail_id": "BIGINT",
    "order_id": "BIGINT",
    "sku_id": "BIGINT",
    "order_price": "DOUBLE",
    "sku_num": "BIGINT",
    "sku_name": "STRING",
    "split_total_amount": "DOUBLE",
    "split_activity_amount": "DOUBLE",
    "split_coupon_amount": "DOUBLE",
    "province_id": "BIGINT",
    "order_status": "STRING",
    "user_id": "BIGINT",
    "total_amount": "DOUBLE",
    "activity_reduce_amount": "DOUBLE",
    "coupon_reduce_amount": "DOUBLE",
    "original_total_amount": "DOUBLE",
    "feight_fee": "DOUBLE",
    "feight_fee_reduce": "DOUBLE",
    "expire_time": "STRING",
    "refundable_time": "STRING",
    "create_time": "STRING",
    "operate_time": "STRING",
    "create_date": "STRING",
    "create_hour": "STRING",
    "province_name": "STRING",
    "province_area_code": "STRING",
    "province_3166_2_code": "STRING",
    "province_iso_code": "STRING",
    "user_age": "INT",
    "user_gender": "STRING",
}
VERSION_COLUMNS = {"detail_offset": "BIGINT", "order_offset": "BIGINT"}
WIDE_LAYOUT = TableLayout(
    key=("detail_id",),
    partition="create_date",
    version=tuple(VERSION_COLUMNS),
    movable=True,
    ranged="detail_id",
    schema=", ".join(
        f"{name} {dtype}" for name, dtype in (WIDE_COLUMNS | VERSION_COLUMNS).items()
    ),
)


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest order or line record for each id, by message offset."""
    return latest(df, ["id"])


def prepare_order_side(order_info: DataFrame) -> DataFrame:
    """Rename order columns so that only the join key ``order_id`` is shared with lines."""
    column_mapping = {
        "id": "order_id",
        "msg_offset": "order_offset",
        "arrived_at": "order_arrived_at",
        "create_time": "order_time",
    }
    return order_info.drop("shard").withColumnsRenamed(column_mapping)


def prepare_line_side(order_detail: DataFrame) -> DataFrame:
    """Rename line columns so that only the join key ``order_id`` is shared with orders."""
    column_mapping = {
        "id": "detail_id",
        "msg_offset": "detail_offset",
        "arrived_at": "detail_arrived_at",
    }
    return order_detail.drop("shard").withColumnsRenamed(column_mapping)


def union_join_sides(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Union order and line messages, adding their join ``side`` and ``arrival`` in epoch microseconds."""
    arrival_expr = "unix_micros(arrived_at) AS arrival"
    orders = order_info.selectExpr(
        "'order' AS side",
        "msg_offset",
        "id",
        "id AS order_id",
        "total_amount AS amount",
        arrival_expr,
    )
    lines = order_detail.selectExpr(
        "'detail'", "msg_offset", "id", "order_id", "split_total_amount", arrival_expr
    )
    return orders.union(lines)


def flag_paired(messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``paired``: whether ``candidates`` contains the other side of a message's order within the join window."""
    other_side = candidates.selectExpr(
        f"{OTHER_SIDE_SQL} AS side", "order_id", "arrival"
    )
    window_bounds = (-JOIN_WINDOW_MICROS, JOIN_WINDOW_MICROS)
    return flag_events_in_range(
        messages, other_side, ["side", "order_id"], "arrival", window_bounds, "paired"
    )


def get_placed_orders(order_info: DataFrame) -> DataFrame:
    """Return current orders with ``create_date`` and ``create_ms``, which are null for invalid timestamps."""
    time_columns = {
        "create_date": parse_day("order_time"),
        "create_ms": parse_epoch_ms("order_time"),
    }
    return prepare_order_side(get_latest_records(order_info)).withColumns(time_columns)


def join_order_lines(orders: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Join the latest version of each line to the given placed orders."""
    return skew_join(
        prepare_line_side(get_latest_records(order_detail)), orders, ["order_id"]
    )


def load_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current lines joined to their orders, excluding orders with an invalid creation time."""
    orders = get_placed_orders(load(spark, data_dir, "order_info")).filter(
        "create_date IS NOT NULL"
    )
    return join_order_lines(orders, load(spark, data_dir, "order_detail"))


def build_wide_rows(
    joined_lines: DataFrame,
    dimensions: Dimensions,
    age_date: str | None,
    *extra_columns: str,
) -> DataFrame:
    """Build wide-table rows from joined lines and orders. Null monetary amounts default to 0.

    ``create_time`` comes from the line, while ``create_date`` and ``create_hour`` come from the order.
    Without an ``age_date``, buyer age is computed as of the order's arrival date.
    """
    amount_columns = {
        name: expr(f"coalesce({name}, 0)")
        for name, dtype in WIDE_COLUMNS.items()
        if dtype == "DOUBLE"
    }
    as_of_date = age_date or ts_local_date("unix_millis(order_arrived_at)", UTC)
    return (
        with_dimension_attributes(
            joined_lines, dimensions, as_of_date, "order_offset", BY_OFFSET
        )
        .withColumnRenamed("province_3166_2", "province_3166_2_code")
        .withColumns(
            {
                **amount_columns,
                "create_date": parse_day("order_time"),
                "create_hour": parse_hour("order_time"),
            }
        )
        .select(*WIDE_COLUMNS, *VERSION_COLUMNS, *extra_columns)
    )


def wide_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the order wide table shared by the stream, the backfill and the item reports."""
    return KeyedTable(spark, path, WIDE_LAYOUT)


def rebuild_wide_table(
    table: KeyedTable,
    data_dir: str,
    first_day: str | None,
    last_day: str | None,
    age_date: str,
) -> None:
    """Overwrite a date range from current orders and lines. With no bounds, rows with a null date are included."""
    spark = table.spark
    orders = get_placed_orders(load(spark, data_dir, "order_info"))
    order_epoch_day = expr("unix_date(date(create_date))")
    if first_day:
        orders = orders.filter(order_epoch_day >= to_epoch_day(first_day))
    if last_day:
        orders = orders.filter(order_epoch_day <= to_epoch_day(last_day))
    joined_lines = join_order_lines(orders, load(spark, data_dir, "order_detail"))
    table.replace(
        build_wide_rows(joined_lines, StoredDimensions(spark, data_dir), age_date),
        day_range_filter(first_day, last_day),
    )


@job
def order_wide_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Backfill days of the order wide table, including records that arrived outside the streaming join window."""
    table = wide_table(spark, output or new_scratch_path(spark, "order-wide"))
    rebuild_wide_table(table, data_dir, first_day, last_day, age_date)
    return table.read().select(*WIDE_COLUMNS)
