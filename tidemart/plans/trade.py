"""Trade and user dashboard metrics: orders, provinces, best sellers and buyers.

Jobs report on each period of ``days`` days ending on ``last_day``. Each order is deduplicated to its
latest version and attributed to its creation date, regardless of status.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from tidemart.catalog import job
from tidemart.defaults import PERIOD_DAYS, REPORT_DAY
from tidemart.functions.numbers import parse_id, total
from tidemart.functions.times import parse_day, ts_date
from tidemart.operators.joins import skew_join
from tidemart.operators.periods import Periods, explode_literals, build_report_grid
from tidemart.operators.ranking import top_k
from tidemart.plans.orders import get_placed_orders, load_sold_lines
from tidemart.session import materialize
from tidemart.sources.tables import load

RANKING_TOP_K = 7
OTHER_CATEGORIES_LABEL = "其他"


def _load_period_orders(
    periods: Periods, spark: SparkSession, data_dir: str
) -> DataFrame:
    return periods.assign(
        get_placed_orders(load(spark, data_dir, "order_info")), col("create_date")
    )


def _load_period_lines(
    periods: Periods, spark: SparkSession, data_dir: str, attribute: str
) -> DataFrame:
    """Load each period's order lines, enriched with one product attribute (null for unknown products)."""
    products = load(spark, data_dir, "sku_info").selectExpr("id AS sku_id", attribute)
    lines = load_sold_lines(spark, data_dir).filter(
        col("create_date").between(periods.first_day, periods.last_day)
    )
    return periods.assign(
        skew_join(lines, products, ["sku_id"], "left"), col("create_date")
    )


@job
def order_totals(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compute the order count, order amount and distinct buyer count for each period."""
    periods = Periods(last_day, days)
    return periods.zero_filled(
        _load_period_orders(periods, spark, data_dir)
        .groupBy("days")
        .agg(
            expr("count(*) AS order_count"),
            total("total_amount").alias("order_amount"),
            expr("count(DISTINCT user_id) AS order_users"),
        )
    )


@job
def orders_by_province(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Aggregate orders and sales for every province, with one null-province row per period for unmatched orders."""
    periods = Periods(last_day, days)
    sales = (
        _load_period_orders(periods, spark, data_dir)
        .groupBy("days", col("province_id").alias("id"))
        .agg(expr("count(*) AS orders"), total("total_amount").alias("amount"))
    )
    provinces = load(spark, data_dir, "base_province").withColumn(
        "days", explode_literals(periods.lengths)
    )
    return (
        provinces.selectExpr(
            "days", "id", "id AS province_id", "name AS province_name", "iso_3166_2"
        )
        .join(sales, ["days", "id"], "full")
        .groupBy("days", "province_id", "province_name", "iso_3166_2")
        .agg(
            total("orders").alias("order_count"), total("amount").alias("order_amount")
        )
    )


@job
def top_products(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
    places: int = RANKING_TOP_K,
) -> DataFrame:
    """Return the top products (SPUs) by order count, with units sold and sales amount."""
    spu_sales = (
        _load_period_lines(Periods(last_day, days), spark, data_dir, "spu_id")
        .filter("spu_id IS NOT NULL")
        .groupBy("days", "spu_id")
        .agg(
            expr("count(DISTINCT order_id) AS order_count"),
            total("sku_num").alias("units"),
            total("split_total_amount").alias("amount"),
        )
    )
    spu_names = (
        load(spark, data_dir, "sku_info")
        .groupBy("spu_id")
        .agg(expr("min(spu_name) AS spu_name"))
    )
    return (
        top_k(spu_sales, ["days"], [desc("order_count"), "spu_id"], places)
        .join(spu_names, "spu_id")
        .select(
            "days", "position", "spu_id", "spu_name", "order_count", "units", "amount"
        )
    )


@job
def top_brands(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
    places: int = RANKING_TOP_K,
) -> DataFrame:
    """Return the top brands by order count, with buyer and repeat buyer counts."""
    brand_sales = (
        _load_period_lines(Periods(last_day, days), spark, data_dir, "tm_name")
        .filter("tm_name IS NOT NULL")
        .groupBy("days", "tm_name", "user_id")
        .agg(
            expr("count(DISTINCT order_id) AS orders"),
            total("split_total_amount").alias("amount"),
        )
        .groupBy("days", "tm_name")
        .agg(
            expr("sum(orders) AS order_count"),
            expr("count(user_id) AS buyers"),
            expr("count(user_id) FILTER (WHERE orders >= 2) AS repeat_buyers"),
            expr("sum(amount) AS amount"),
        )
    )
    return top_k(
        brand_sales, ["days"], [desc("order_count"), "tm_name"], places
    ).select(
        "days",
        "position",
        "tm_name",
        "order_count",
        "buyers",
        "repeat_buyers",
        "amount",
    )


@job
def category_share(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
    places: int = RANKING_TOP_K,
) -> DataFrame:
    """Compute each top category's share of order lines, grouping the rest into a final "other" bucket."""
    category_sales = materialize(
        _load_period_lines(Periods(last_day, days), spark, data_dir, "category_name")
        .groupBy("days", "category_name")
        .agg(expr("count(*) AS lines"), total("split_total_amount").alias("amount"))
    )
    categorized = category_sales.filter("category_name IS NOT NULL")
    top_categories = top_k(
        categorized, ["days"], [desc("lines"), "category_name"], places
    ).drop("lines", "amount")
    return (
        category_sales.join(top_categories, ["days", "category_name"], "left")
        .groupBy(
            "days",
            coalesce("position", lit(places + 1)).alias("position"),
            expr(
                f"if(position IS NULL, '{OTHER_CATEGORIES_LABEL}', category_name) AS category_name"
            ),
        )
        .agg(expr("sum(lines) AS lines"), expr("sum(amount) AS amount"))
        .selectExpr("*", "lines / sum(lines) OVER (PARTITION BY days) AS share")
    )


@job
def user_totals(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compute cumulative and new counts of registered users and buyers, and spend per buyer, for each period."""
    periods = Periods(last_day, days)
    users = (
        load(spark, data_dir, "user_info")
        .select(periods.days_back(parse_day("create_time")).alias("back"))
        .filter("back IS NULL OR back >= 0")
        .withColumn("days", explode_literals(periods.lengths))
        .groupBy("days")
        .agg(expr("count(*) AS user_total"), expr("count_if(back < days) AS new_users"))
    )
    buyers = (
        get_placed_orders(load(spark, data_dir, "order_info"))
        .withColumn("back", periods.days_back(col("create_date")))
        .filter("user_id IS NOT NULL AND back >= 0")
        .withColumn("days", explode_literals(periods.lengths))
        .groupBy("days", "user_id")
        .agg(
            expr("max(back) < days AS is_new"),
            expr("sum(coalesce(total_amount, 0)) FILTER (WHERE back < days) AS spent"),
        )
        .groupBy("days")
        .agg(
            expr("count(*) AS buyer_total"),
            expr("count_if(is_new) AS new_buyers"),
            expr("avg(spent) AS amount_per_buyer"),
        )
    )
    metrics = (
        build_report_grid(spark, days=periods.lengths)
        .join(users, "days", "left")
        .join(buyers, "days", "left")
    )
    return metrics.fillna(0, ["user_total", "new_users", "buyer_total", "new_buyers"])


@job
def paying_user_share(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Segment each period's registered visitors by whether they placed an order in that period.

    All periods end on the same day, so only each user's latest visit and latest order are needed.
    """
    periods = Periods(last_day, days)
    visitors = (
        load(spark, data_dir, "page_log")
        .filter(periods.hold())
        .groupBy("user_id")
        .agg(expr("max(ts) AS ts"))
        .select(parse_id("user_id").alias("id"), "ts")
        .join(load(spark, data_dir, "user_info"), "id", "semi")
    )
    buyers = (
        get_placed_orders(load(spark, data_dir, "order_info"))
        .select(
            col("user_id").alias("id"),
            periods.days_back(col("create_date")).alias("back"),
        )
        .filter("back >= 0")
        .groupBy("id")
        .agg(expr("min(back) AS back"))
    )
    counts = (
        periods.assign(visitors.join(buyers, "id", "left"), ts_date())
        .groupBy("days", expr("if(back < days, 'paying', 'not_paying') AS user_type"))
        .agg(expr("count(*) AS users"))
    )
    return periods.zero_filled(counts, user_type=["paying", "not_paying"]).selectExpr(
        "*", "try_divide(users, sum(users) OVER (PARTITION BY days)) AS share"
    )
