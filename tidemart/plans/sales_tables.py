"""Pre-aggregated sales tables that let dashboards avoid scanning the order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, expr

from tidemart.catalog import job
from tidemart.defaults import AGE_DATE
from tidemart.functions.numbers import total
from tidemart.functions.people import AGE_BAND_CODES, age_band, age_on
from tidemart.functions.text import tokens
from tidemart.operators.joins import skew_join
from tidemart.plans.orders import get_latest_records, get_placed_orders, load_sold_lines
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load

CUBE_DIMENSIONS = ("create_date", "province_id", "gender", "age_band")


@job
def sales_cube(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Write a sales cube over day, province, gender and age band, including all subtotals.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively).
    """
    line_totals = (
        get_latest_records(load(spark, data_dir, "order_detail"))
        .groupBy("order_id")
        .agg(expr("count(*) AS lines"), total("split_total_amount").alias("amount"))
    )
    orders = get_placed_orders(load(spark, data_dir, "order_info")).join(
        line_totals, "order_id"
    )
    users = (
        load(spark, data_dir, "user_info")
        .withColumn("age", age_on(age_date))
        .select(
            col("id").alias("user_id"),
            "gender",
            age_band("age", AGE_BAND_CODES).alias("age_band"),
        )
    )
    cube = (
        skew_join(orders, users, ["user_id"], "left")
        .cube(*CUBE_DIMENSIONS)
        .agg(
            expr("int(grouping_id()) AS rolled_up"),
            expr("sum(lines) AS lines"),
            expr("count(*) AS orders"),
            expr("count(DISTINCT user_id) AS buyers"),
            expr("sum(amount) AS amount"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "lines", "orders", "buyers", "amount")
    )
    return publish(cube, "sales-cube", output)


@job
def keyword_sales_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sales metrics per day and product title token, for single-keyword reports."""
    keyword_index = (
        load_sold_lines(spark, data_dir)
        .withColumn("token", explode(array_distinct(tokens(col("sku_name")))))
        .groupBy("create_date", "token", "user_id")
        .agg(
            expr("count(*) AS lines"),
            expr("count(DISTINCT order_id) AS orders"),
            total("split_total_amount").alias("amount"),
        )
        .groupBy("create_date", "token")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(orders) AS orders"),
            expr("count(user_id) AS buyers"),
            expr("sum(amount) AS amount"),
        )
    )
    return publish(keyword_index, "keyword-sales", output, partition="create_date")
