"""Product affinity: market basket analysis and browsing transitions between products."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tidemart.catalog import job
from tidemart.operators.baskets import find_frequent_itemsets, find_top_cooccurrences
from tidemart.operators.graphs import page_rank
from tidemart.operators.joins import skew_join
from tidemart.operators.sequences import carry_forward
from tidemart.operators.visits import IDLE_GAP_MS, slice_hot_devices
from tidemart.plans.orders import get_latest_records
from tidemart.plans.views import get_product_views, filter_valid_views
from tidemart.session import materialize
from tidemart.sources.tables import load

# Co-occurrence in a single order is not enough to indicate a pattern.
MIN_SUPPORT_COUNT = 2


def _load_basket_items(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return each order's distinct products and the number of non-empty baskets."""
    lines = get_latest_records(load(spark, data_dir, "order_detail")).selectExpr(
        "order_id AS basket", "sku_id AS item"
    )
    items = materialize(lines.dropna().distinct())
    return items, items.select("basket").distinct().count()


@job
def products_bought_together(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top co-purchased products for each product, with confidence and lift."""
    items, basket_count = _load_basket_items(spark, data_dir)
    item_counts = items.groupBy("item").count()
    cooccurrences = find_top_cooccurrences(items, places, MIN_SUPPORT_COUNT).join(
        item_counts, "item"
    )
    return skew_join(
        cooccurrences, item_counts.toDF("other", "other_count"), ["other"]
    ).selectExpr(
        "item AS sku_id",
        "position",
        "other AS other_sku_id",
        "together",
        "together / count AS confidence",
        f"together / count * {basket_count} / other_count AS lift",
    )


@job
def frequent_product_sets(
    spark: SparkSession, data_dir: str, one_in: int = 2000, largest: int = 4
) -> DataFrame:
    """Find frequent itemsets with support of at least ``1 / one_in``, as candidates for product bundles."""
    items, basket_count = _load_basket_items(spark, data_dir)
    return find_frequent_itemsets(
        items, max(MIN_SUPPORT_COUNT, ceil(basket_count / one_in)), largest
    ).selectExpr(
        "array_join(members, ',') AS sku_ids",
        "size(members) AS set_size",
        "baskets",
        f"try_divide(baskets, {basket_count}) AS support",
    )


@job
def product_browse_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank over the transitions between a device's consecutive product views."""
    sku_info = load(spark, data_dir, "sku_info")
    page_log = filter_valid_views(load(spark, data_dir, "page_log"))
    views = get_product_views(page_log, sku_info).select("mid", "ts", "sku_id")
    order_by = ["ts", "sku_id"]
    transitions = materialize(
        carry_forward(
            views.distinct(),
            ["mid"],
            order_by,
            slice_hot_devices(page_log),
            struct(*order_by),
            "before",
        )
        .filter(f"before.sku_id <> sku_id AND ts - before.ts <= {IDLE_GAP_MS}")
        .groupBy(expr("before.sku_id AS source"), expr("sku_id AS target"))
        .agg(expr("count(*) AS weight"))
    )
    inbound_counts = transitions.groupBy(expr("target AS node")).agg(
        expr("sum(weight) AS moves_in")
    )
    return (
        page_rank(sku_info.selectExpr("id AS node"), transitions, damping)
        .join(inbound_counts, "node", "left")
        .selectExpr("node AS sku_id", "coalesce(moves_in, 0) AS moves_in", "score")
    )
