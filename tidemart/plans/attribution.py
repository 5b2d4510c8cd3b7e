"""Order attribution: last-touch channel and product view-to-order conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemart.catalog import job
from tidemart.functions.numbers import parse_id
from tidemart.functions.times import DAY_MS, is_valid_ts
from tidemart.operators.joins import as_of_join, flag_events_in_range
from tidemart.operators.sequences import TIME_SLICE_MS, slice_hot_keys
from tidemart.operators.versions import earliest
from tidemart.plans.orders import get_placed_orders, load_sold_lines
from tidemart.plans.views import get_product_views
from tidemart.sources.tables import load


@job
def order_channel_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Attribute each order to the channel of the buyer's most recent app entry, on any device."""
    entries = (
        load(spark, data_dir, "page_log")
        .filter("last_page_id IS NULL")
        .filter(is_valid_ts())
        .withColumn("user_id", parse_id("user_id"))
        .filter("user_id IS NOT NULL")
    )
    order_info = load(spark, data_dir, "order_info")
    user_ids = entries.select("user_id").union(order_info.select("user_id"))
    slicing = slice_hot_keys(user_ids, ["user_id"], "ts", TIME_SLICE_MS)
    entries = earliest(entries, ["user_id", "ts"]).select(
        "user_id", "ts", "channel", "mid", "page_id"
    )
    orders = (
        get_placed_orders(order_info)
        .filter("create_date IS NOT NULL")
        .selectExpr("order_id", "user_id", "create_ms AS ts", "total_amount")
    )
    return (
        as_of_join(orders, entries, ["user_id"], "ts", slicing, "entry")
        .withColumn(
            "entry",
            expr(f"if(ts - entry.ts <= {int(lookback_days) * DAY_MS}, entry, NULL)"),
        )
        .selectExpr(
            "order_id",
            "entry IS NOT NULL AS attributed",
            "entry.channel",
            "entry.mid",
            "entry.page_id AS entry_page",
            "ts - entry.ts AS lag_ms",
            "coalesce(total_amount, 0) AS total_amount",
        )
    )


@job
def product_view_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's signed-in viewers and how many ordered it within a day of viewing it."""
    page_log = (
        load(spark, data_dir, "page_log")
        .filter("user_id IS NOT NULL")
        .filter(is_valid_ts())
    )
    views = get_product_views(page_log, load(spark, data_dir, "sku_info"))
    purchases = load_sold_lines(spark, data_dir).selectExpr(
        "sku_id", "string(user_id) AS user_id", "create_ms AS ts"
    )
    return (
        flag_events_in_range(
            views, purchases, ["sku_id", "user_id"], "ts", (0, DAY_MS), "ordered"
        )
        .groupBy("sku_id", "user_id")
        .agg(expr("bool_or(ordered) AS ordered"))
        .groupBy("sku_id")
        .agg(expr("count(*) AS viewers"), expr("count_if(ordered) AS converted"))
        .selectExpr("*", "converted / viewers AS rate")
    )
