"""Daily product metrics: impressions, views, user actions and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tidemart.catalog import job
from tidemart.functions.numbers import parse_id, total
from tidemart.functions.times import parse_day, ts_day
from tidemart.operators.versions import latest
from tidemart.plans.app_log import parse_messages
from tidemart.plans.changes import extract_table_changes
from tidemart.plans.views import deduplicate_views
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load, load_for_parsing

# Maps each metric column to the event type it counts.
_ENGAGEMENT_EVENTS = {
    "displays": "display",
    "views": "page",
    "favorites": "action favor_add",
    "cart_adds": "action cart_add",
}


def count_product_engagement(app_log: DataFrame) -> DataFrame:
    """Count engagement events in page messages per day and product, deduplicating redelivered messages."""
    events_expr = """filter(
        concat(
            array(array('page', page_item, page_item_type)),
            coalesce(transform(displays, shown -> array('display', shown.item, shown.item_type)), array()),
            coalesce(transform(actions, tap -> array('action ' || tap.action_id, tap.item, tap.item_type)), array())),
        mention -> mention[2] = 'sku_id')"""
    pages = (
        parse_messages(app_log, "displays", "actions")
        .filter("is_page")
        .withColumn("mentions", expr(events_expr))
    )
    return (
        deduplicate_views(pages, "mentions")
        .selectExpr("ts", "explode(mentions) AS mention")
        .groupBy(ts_day().alias("dt"), parse_id("mention[1]").alias("sku_id"))
        .agg(
            *(
                expr(f"count_if(mention[0] = '{event_type}') AS {name}")
                for name, event_type in _ENGAGEMENT_EVENTS.items()
            )
        )
    )


def sales(db_changes: DataFrame) -> DataFrame:
    """Aggregate sales per day and product from the latest insert event of each order line."""
    lines = latest(
        extract_table_changes(db_changes, "order_detail").filter("op = 'I'"), ["id"]
    )
    return lines.groupBy(parse_day("create_time").alias("dt"), "sku_id").agg(
        count("*").alias("lines"),
        total("sku_num").alias("units"),
        total("split_total_amount").alias("amount"),
    )


@job
def product_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per day and known product with its impressions, views, favourites, cart adds and sales."""
    app_log, db_changes = (
        load_for_parsing(spark, data_dir, topic) for topic in ("app_log", "db_changes")
    )
    summary = (
        count_product_engagement(app_log)
        .join(sales(db_changes), ["dt", "sku_id"], "full")
        .join(
            load(spark, data_dir, "sku_info").selectExpr("id AS sku_id"),
            "sku_id",
            "semi",
        )
        .fillna(0)
        .filter(
            f"dt IS NOT NULL AND greatest(lines, {', '.join(_ENGAGEMENT_EVENTS)}) > 0"
        )
        .select("dt", "sku_id", *_ENGAGEMENT_EVENTS, "lines", "units", "amount")
    )
    return publish(summary, "product-days", output, partition="dt")
