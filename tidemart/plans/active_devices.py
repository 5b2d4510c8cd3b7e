"""The daily active devices (DAU) table and the reports built on it.

A device is active on a UTC day if it has an app entry on that day, based on the device's event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, min_by, struct

from tidemart.catalog import job
from tidemart.defaults import AGE_DATE, REPORT_DAY
from tidemart.functions.numbers import parse_id, total
from tidemart.functions.times import (
    HOURS,
    UTC,
    add_days,
    ts_hour,
    within_days,
    ts_local_date,
)
from tidemart.operators.joins import skew_join
from tidemart.operators.periods import explode_literals, build_report_grid
from tidemart.plans.attributes import BY_ARRIVAL, with_dimension_attributes
from tidemart.plans.orders import get_placed_orders
from tidemart.plans.views import get_entry_views, first_visits
from tidemart.schemas import DEVICE_FIELDS
from tidemart.session import new_scratch_path
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.tables import day_range_filter
from tidemart.sources.dimensions import Dimensions, StoredDimensions
from tidemart.sources.tables import load

DAU_COLUMNS = {
    **dict.fromkeys(DEVICE_FIELDS, "STRING"),
    "page_id": "STRING",
    "page_item": "STRING",
    "page_item_type": "STRING",
    "source_type": "STRING",
    "during_time": "BIGINT",
    "user_gender": "STRING",
    "user_age": "STRING",
    "province_name": "STRING",
    "province_iso_code": "STRING",
    "province_3166_2": "STRING",
    "province_area_code": "STRING",
    "dt": "STRING",
    "hr": "STRING",
    "ts": "BIGINT",
}
# Row lineage: the source message, the streaming run that wrote the row, and any backfill corrections.
LINEAGE_COLUMNS = {
    "msg_offset": "BIGINT",
    "arrived_at": "TIMESTAMP",
    "run_no": "INT",
    "streamed_hr": "STRING",
    "corrected": "BOOLEAN",
}
# Backfills are written as run 0, so later streaming runs cannot overwrite them.
DAU_LAYOUT = TableLayout(
    key=("dt", "mid"),
    partition="dt",
    version=("run_no", "msg_offset"),
    first_wins=True,
    schema=", ".join(
        f"{name} {dtype}" for name, dtype in (DAU_COLUMNS | LINEAGE_COLUMNS).items()
    ),
)
BREAKDOWN_ATTRIBUTES = (
    "channel",
    "province_id",
    "version_code",
    "is_new",
    "user_gender",
)


def open_dau_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the DAU table shared by the streaming job, the backfill and the reports."""
    return KeyedTable(spark, path, DAU_LAYOUT)


def build_dau_rows(
    visits: DataFrame,
    dimensions: Dimensions | None = None,
    age_date: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Build DAU rows from deduplicated visits. Columns missing from both the visits and dimensions are null.

    If ``age_date`` is not set, user age is computed as of the visit's arrival date.
    """
    as_of_date = age_date or ts_local_date("unix_millis(arrived_at)", zone)
    enriched = (
        with_dimension_attributes(
            visits, dimensions, as_of_date, "unix_micros(arrived_at)", BY_ARRIVAL
        )
        if dimensions
        else visits
    )
    available = set(enriched.columns)
    columns = (DAU_COLUMNS | LINEAGE_COLUMNS).items()
    return enriched.selectExpr(
        *(
            f"{dtype}({name if name in available else 'NULL'}) AS {name}"
            for name, dtype in columns
        )
    )


def build_realtime_report(table: KeyedTable, day: str) -> DataFrame:
    """Return the day's total (``dauTotal``) and hourly counts for it (``dauTd``) and the previous day (``dauYd``)."""
    previous_day = add_days(day, -1)
    series_expr = f"if(dt = '{day}', 'dauTd', 'dauYd') AS series"
    active_devices = table.read([day, previous_day]).selectExpr(
        series_expr, "hr", "1L AS devices"
    )
    zero_rows = build_report_grid(
        table.spark, series=["dauTd", "dauYd"], hr=HOURS
    ).selectExpr("*", "0L AS devices")
    return (
        active_devices.union(zero_rows)
        .groupingSets([["series", "hr"], ["series"]], "series", "hr")
        .agg(expr("sum(devices) AS devices"))
        .filter("hr IS NOT NULL OR series = 'dauTd'")
        .selectExpr(
            "if(hr IS NULL, 'dauTotal', series) AS series",
            "coalesce(hr, 'all') AS hr",
            "devices",
        )
    )


@job
def dau_realtime_report(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, table: str | None = None
) -> DataFrame:
    """Report a day's total and hourly active devices, along with the previous day's hourly counts.

    Reads two daily partitions of ``table``. If no table is given, first writes those days' visits to a scratch table.
    """
    dau_table = open_dau_table(
        spark, table or new_scratch_path(spark, "active-devices")
    )
    if table is None:
        page_log = load(spark, data_dir, "page_log").filter(
            within_days(add_days(day, -1), day)
        )
        dau_table.insert(build_dau_rows(first_visits(page_log)))
    return build_realtime_report(dau_table, day)


@job
def dau_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Rebuild daily partitions of the DAU table from each device's earliest entry by event time.

    The streaming job keeps the first entry to arrive; ``corrected`` flags rows where the two differ.
    """
    entries = get_entry_views(
        load(spark, data_dir, "page_log").filter(within_days(first_day, last_day))
    )
    visits = (
        entries.groupBy("dt", "mid")
        .agg(
            min_by(
                struct(*entries.drop("dt", "mid").columns), struct("ts", "msg_offset")
            ).alias("visit"),
            expr("min(struct(msg_offset, ts)) AS streamed"),
        )
        .select("dt", "mid", "visit.*", "streamed")
        .withColumns({"hr": ts_hour(), "streamed_hr": ts_hour("streamed.ts")})
        .selectExpr(
            "*", "msg_offset <> streamed.msg_offset AS corrected", "0 AS run_no"
        )
    )
    table = open_dau_table(spark, output or new_scratch_path(spark, "active-devices"))
    table.replace(
        build_dau_rows(visits, StoredDimensions(spark, data_dir), age_date),
        day_range_filter(first_day, last_day),
    )
    visit_columns = ["dt", "mid", "hr", "msg_offset", "ts", "channel", "page_id"]
    return table.read().select(
        *visit_columns, "user_gender", "province_name", "streamed_hr", "corrected"
    )


@job
def dau_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily visits a backfill would correct or move to another hour, to help choose days to backfill."""
    return (
        get_entry_views(load(spark, data_dir, "page_log"))
        .groupBy("dt", "mid")
        .agg(expr("min(ts) AS earliest"), expr("min_by(ts, msg_offset) AS streamed"))
        .groupBy("dt")
        .agg(
            expr("count(*) AS visits"),
            expr("count_if(streamed <> earliest) AS corrected"),
            count_if(ts_hour("streamed") != ts_hour("earliest")).alias("hour_changed"),
        )
    )


@job
def dau_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's hourly and cumulative active device counts with the previous day's."""
    hourly_counts = (
        first_visits(load(spark, data_dir, "page_log"))
        .groupBy("dt", col("hr").alias("seen"))
        .count()
    )
    return (
        hourly_counts.selectExpr("*", "unix_date(date(dt)) AS number")
        .selectExpr(
            "seen",
            "stack(2, number, count, 0L, number + 1, 0L, count) AS (day, today, yesterday)",
        )
        .withColumn("hr", explode_literals(HOURS))
        .groupBy("day", "hr")
        .agg(
            expr("sum(today) > 0 AS has_visits"),
            expr("sum(if(seen = hr, today, 0)) AS devices"),
            expr("sum(if(seen <= hr, today, 0)) AS devices_so_far"),
            expr("sum(if(seen = hr, yesterday, 0)) AS yesterday_devices"),
            expr("sum(if(seen <= hr, yesterday, 0)) AS yesterday_so_far"),
        )
        .filter("has_visits")
        .selectExpr(
            "string(date_from_unix_date(day)) AS dt", "* EXCEPT (day, has_visits)"
        )
    )


@job
def dau_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active device counts and shares by channel, province, app version, ``is_new`` and gender."""
    visits = first_visits(load(spark, data_dir, "page_log")).withColumn(
        "id", parse_id("user_id")
    )
    genders = load(spark, data_dir, "user_info").selectExpr(
        "id", "gender AS user_gender"
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in BREAKDOWN_ATTRIBUTES)
    counts = (
        skew_join(visits, genders, ["id"], "left")
        .selectExpr(
            "dt",
            f"stack({len(BREAKDOWN_ATTRIBUTES)}, {stack_args}) AS (attribute, attribute_value)",
        )
        .groupBy("dt", "attribute", "attribute_value")
        .agg(expr("count(*) AS devices"))
    )
    daily_totals = counts.groupBy("dt", "attribute").agg(expr("sum(devices) AS active"))
    return counts.join(daily_totals, ["dt", "attribute"]).selectExpr(
        "* EXCEPT (active)", "devices / active AS share"
    )


@job
def dau_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active devices, active users, same-day converted users and orders by day and province."""
    provinces = load(spark, data_dir, "base_province").selectExpr(
        "string(id) AS place", "id AS province_id"
    )
    orders = get_placed_orders(load(spark, data_dir, "order_info")).filter(
        "create_date IS NOT NULL"
    )
    activity = (
        first_visits(load(spark, data_dir, "page_log"))
        .selectExpr(
            "dt", "province_id AS place", "user_id", "false AS is_order", "0D AS amount"
        )
        .union(
            orders.selectExpr(
                "create_date",
                "string(province_id)",
                "string(user_id)",
                "true",
                "total_amount",
            )
        )
    )
    # After this aggregation a user has at most one row per province and day.
    per_user = (
        skew_join(activity, provinces, ["place"], "left")
        .groupBy("dt", "province_id", "user_id")
        .agg(
            expr("count_if(NOT is_order) AS visits"),
            expr("count_if(is_order) AS placed"),
            total("amount").alias("amount"),
        )
        .selectExpr("*", "max(placed) OVER (PARTITION BY dt, user_id) > 0 AS converted")
    )
    return per_user.groupBy("dt", "province_id").agg(
        expr("sum(visits) AS devices"),
        expr("count(user_id) FILTER (WHERE visits > 0) AS users"),
        expr(
            "count(user_id) FILTER (WHERE visits > 0 AND converted) AS converted_users"
        ),
        expr("sum(placed) AS orders"),
        expr("sum(amount) AS order_amount"),
    )
