"""Data quality checks on wide-table inputs: unmatched records, delays, amount mismatches and failed lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidemart.catalog import job
from tidemart.functions.numbers import cents, total
from tidemart.functions.times import is_valid_date_string, parse_day
from tidemart.operators.joins import with_max_in_range, skew_join
from tidemart.operators.versions import earliest, latest, deduplicate_by_offset
from tidemart.plans.orders import (
    JOIN_WINDOW_MICROS,
    OTHER_SIDE_SQL,
    union_join_sides,
    get_latest_records,
    flag_paired,
    prepare_line_side,
    prepare_order_side,
    get_placed_orders,
    join_order_lines,
)
from tidemart.sources.tables import load

DELAY_BUCKET_SECONDS = {"5s": 5, "1m": 60, "1h": 3600, "24h": 86400}


@job
def order_unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and lines left unmatched by the 24-hour streaming join, with the reason."""
    messages = union_join_sides(
        load(spark, data_dir, "order_info"), load(spark, data_dir, "order_detail")
    )
    match_keys = messages.selectExpr(
        f"{OTHER_SIDE_SQL} AS side", "order_id", "true AS has_partner"
    ).distinct()
    return (
        skew_join(
            flag_paired(messages, messages), match_keys, ["side", "order_id"], "left"
        )
        .groupBy("side", "id")
        .agg(
            expr("bool_or(paired) AS paired"),
            expr("max_by(order_id, msg_offset) AS order_id"),
            expr("if(bool_or(has_partner), 'too_late', 'no_partner') AS reason"),
            expr("max_by(amount, msg_offset) AS amount"),
        )
        .filter("NOT paired")
        .drop("paired")
    )


@job
def order_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the stream misses or leaves stale per order date, to find the days to backfill."""
    order_info, order_detail = (
        load(spark, data_dir, table) for table in ("order_info", "order_detail")
    )
    arrival_expr = "unix_micros(arrived_at) AS arrival"
    orders = order_info.selectExpr(
        "id AS order_id", arrival_expr, "msg_offset AS streamed_order"
    )
    lines = order_detail.selectExpr(
        "order_id", arrival_expr, "id AS detail_id", "msg_offset AS streamed_line"
    ).distinct()
    joined = with_max_in_range(
        lines, orders, ["order_id"], "arrival", JOIN_WINDOW_MICROS, "streamed_order"
    )
    streamed = latest(
        joined.filter("streamed_order IS NOT NULL").drop("order_id"),
        ["detail_id"],
        "streamed_line",
    )
    return (
        join_order_lines(get_placed_orders(order_info), order_detail)
        .join(streamed, "detail_id", "left")
        .groupBy("create_date")
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(streamed_line IS NULL) AS missing"),
            expr(
                "count_if(streamed_line <> detail_offset OR streamed_order <> order_offset) AS outdated"
            ),
            total("if(streamed_line IS NULL, split_total_amount, 0)").alias(
                "missing_amount"
            ),
        )
    )


@job
def order_join_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between the first arrivals of orders and their lines, to help size the join window."""
    orders = prepare_order_side(earliest(load(spark, data_dir, "order_info"), ["id"]))
    lines = prepare_line_side(earliest(load(spark, data_dir, "order_detail"), ["id"]))
    bucket_cases = " ".join(
        f"WHEN gap <= {seconds * 1_000_000} THEN '{name}'"
        for name, seconds in DELAY_BUCKET_SECONDS.items()
    )
    return (
        skew_join(
            lines,
            orders.withColumn("create_date", parse_day("order_time")),
            ["order_id"],
        )
        .withColumn(
            "gap",
            expr("abs(unix_micros(detail_arrived_at) - unix_micros(order_arrived_at))"),
        )
        .groupBy(
            "create_date",
            expr(
                "if(detail_arrived_at < order_arrived_at, 'detail', 'order') AS first_side"
            ),
            expr(f"CASE {bucket_cases} ELSE 'over_24h' END AS bucket"),
        )
        .agg(
            expr("count(*) AS lines"),
            total("split_total_amount").alias("amount"),
            expr("max(gap) DIV 1000 AS max_gap_ms"),
        )
    )


@job
def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose total differs from the sum of their lines plus freight by a cent or more."""
    line_sums = (
        get_latest_records(load(spark, data_dir, "order_detail"))
        .groupBy("order_id")
        .agg(
            expr("count(*) AS lines"),
            F.sum(cents("split_total_amount")).alias("line_cents"),
        )
    )
    orders = get_latest_records(load(spark, data_dir, "order_info")).select(
        col("id").alias("order_id"),
        cents("total_amount").alias("total_cents"),
        (cents("feight_fee") - cents("feight_fee_reduce")).alias("freight_cents"),
    )
    return (
        orders.join(line_sums, "order_id")
        .selectExpr(
            "order_id",
            "lines",
            "total_cents",
            "line_cents + freight_cents AS expected_cents",
        )
        .selectExpr("*", "total_cents - expected_cents AS difference_cents")
        .filter("difference_cents <> 0")
    )


@job
def dimension_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and province keys whose dimension lookups fail, with the number of affected fact rows."""
    entry_views = deduplicate_by_offset(
        load(spark, data_dir, "page_log").filter("last_page_id IS NULL")
    )
    orders = get_latest_records(load(spark, data_dir, "order_info"))
    unpivot_expr = "stack(2, 'user_info', string(user_id), 'base_province', string(province_id)) AS (dimension, lookup_key)"
    fact_keys = (
        entry_views.selectExpr("'page_log' AS source", unpivot_expr)
        .union(orders.selectExpr("'order_info' AS source", unpivot_expr))
        .groupBy("source", "dimension", "lookup_key")
        .agg(expr("count(*) AS facts"))
    )
    users = load(spark, data_dir, "user_info").withColumn(
        "sound", is_valid_date_string("birthday")
    )
    dimension_keys = users.selectExpr(
        "'user_info' AS dimension", "string(id) AS lookup_key", "sound"
    ).union(
        load(spark, data_dir, "base_province").selectExpr(
            "'base_province'", "string(id)", "true"
        )
    )
    problem_expr = """CASE
        WHEN lookup_key IS NULL THEN 'null_key'
        WHEN sound IS NULL THEN 'not_found'
        WHEN NOT sound THEN 'bad_birthday'
    END AS problem"""
    return (
        fact_keys.join(dimension_keys, ["dimension", "lookup_key"], "left")
        .selectExpr("source", "dimension", "lookup_key", problem_expr, "facts")
        .filter("problem IS NOT NULL")
    )
