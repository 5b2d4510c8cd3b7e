"""Definitions of page views, entry views and active devices, shared by all traffic jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.functions.numbers import parse_id
from tidemart.functions.times import UTC, is_valid_ts, ts_local_date, ts_local_hour
from tidemart.operators.joins import skew_join
from tidemart.operators.versions import earliest

# The timestamp comes first because it is the fastest column to sort on.
VIEW_KEY = ("ts", "mid", "page_id")


def filter_valid_views(page_log: DataFrame) -> DataFrame:
    """Keep rows that have a device ID and a valid timestamp."""
    return page_log.filter("mid IS NOT NULL").filter(is_valid_ts())


def deduplicate_views(page_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by device, timestamp and page, keeping ``msg_offset`` and ``columns`` from the lowest offset.

    The columns are packed into one struct so that all branches of a query can reuse this shuffle.
    """
    first_record = expr(
        f"min_by(struct({', '.join(('msg_offset', *columns))}), msg_offset) AS first"
    )
    return (
        filter_valid_views(page_log)
        .groupBy(*VIEW_KEY)
        .agg(first_record)
        .select(*VIEW_KEY, "first.*")
    )


def get_entry_views(page_log: DataFrame, zone: str = UTC) -> DataFrame:
    """Return valid views that have no previous page, adding the local date as ``dt``."""
    entry_views = (
        filter_valid_views(page_log).filter("last_page_id IS NULL").drop("last_page_id")
    )
    return entry_views.withColumn("dt", ts_local_date("ts", zone).cast("string"))


def first_visits(page_log: DataFrame, zone: str = UTC) -> DataFrame:
    """Return one row per active device and day: the first entry view to arrive, with its local hour."""
    return earliest(get_entry_views(page_log, zone), ["dt", "mid"]).withColumn(
        "hr", ts_local_hour("ts", zone)
    )


def get_product_views(page_log: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Return detail page views of known products, enriched with ``sku_id`` and the product category."""
    detail_views = page_log.filter("page_id = 'detail'").withColumn(
        "sku_id", parse_id("page_item")
    )
    return skew_join(
        detail_views, sku_info.selectExpr("id AS sku_id", "category_name"), ["sku_id"]
    )
