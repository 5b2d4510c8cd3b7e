"""Approximate traffic metrics computed from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hll_sketch_agg, theta_sketch_agg, xxhash64

from tidemart.catalog import job
from tidemart.defaults import FIRST_DAY, PERIOD_DAYS, REPORT_DAY
from tidemart.functions.times import ts_day, within_days
from tidemart.operators.periods import Periods, explode_literals
from tidemart.plans.views import deduplicate_views, get_entry_views, get_product_views
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load

# Both sizes give a standard error under 1%.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 14
# Gives a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def device_sketches(page_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of devices with an entry view, per day and channel."""
    # Hash device ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("mid"), HLL_LOG_SIZE)
    return (
        get_entry_views(page_log).groupBy("dt", "channel").agg(sketch.alias("sketch"))
    )


def estimate_rolling_devices(sketches: DataFrame, periods: Periods) -> DataFrame:
    """Estimate distinct devices per channel and overall, for each rolling window length and end day."""
    last_window_end = f"least(date_add(date(dt), days - 1), DATE'{periods.last_day}')"
    return (
        sketches.filter(col("dt") <= periods.last_day)
        .withColumn("days", explode_literals(periods.lengths))
        .selectExpr(
            "days",
            "channel",
            "sketch",
            f"explode(sequence(date(dt), {last_window_end})) AS end",
        )
        .withColumn("dt", expr("string(end)"))
        .groupingSets(
            [["dt", "days", "channel"], ["dt", "days"]], "dt", "days", "channel"
        )
        .agg(
            expr("grouping(channel) = 1 AS all_channels"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS devices"),
        )
        .select("dt", "days", "all_channels", "channel", "devices")
    )


def estimate_audience_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate union and intersection sizes for each pair of categories from their theta sketches.

    The input has one row per catalogue category. Each row is exploded to the row numbers before it,
    so an equi-join produces each pair exactly once.
    """
    numbered = sketches.selectExpr(
        "category_name", "row_number() OVER (ORDER BY category_name) AS number"
    ).join(sketches, "category_name")
    left = numbered.selectExpr("category_name AS category_a", "sketch AS a", "number")
    right = numbered.filter("number > 1").selectExpr(
        "category_name AS category_b",
        "sketch AS b",
        "explode(sequence(1, number - 1)) AS number",
    )
    return left.join(right, "number").selectExpr(
        "category_a",
        "category_b",
        f"theta_sketch_estimate(theta_union(a, b, {THETA_LOG_SIZE})) AS devices_either",
        "theta_sketch_estimate(theta_intersection(a, b)) AS devices_both",
    )


@job
def approx_active_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str = FIRST_DAY,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Write daily device sketches and estimate daily, weekly and monthly active devices from them alone."""
    page_log = load(spark, data_dir, "page_log").filter(
        within_days(first_day, last_day)
    )
    stored_sketches = publish(device_sketches(page_log), "device-sketches", output)
    return estimate_rolling_devices(stored_sketches, Periods(last_day, days))


@job
def approx_category_audience_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of each category's viewers and estimate the audience overlap of each category pair."""
    sketches = (
        get_product_views(
            load(spark, data_dir, "page_log"), load(spark, data_dir, "sku_info")
        )
        .filter("mid IS NOT NULL AND category_name IS NOT NULL")
        .groupBy("category_name")
        .agg(theta_sketch_agg(xxhash64("mid"), THETA_LOG_SIZE).alias("sketch"))
    )
    return estimate_audience_overlaps(publish(sketches, "audience-sketches", output))


@job
def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page using a KLL sketch."""
    return (
        deduplicate_views(load(spark, data_dir, "page_log"), "during_time")
        .filter("during_time >= 0")
        .groupBy(ts_day().alias("dt"), "page_id")
        .agg(
            expr("count(*) AS views"),
            expr(
                f"kll_sketch_agg_bigint(during_time, {QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
        )
        .selectExpr(
            "*",
            "kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D)) AS ms",
        )
        .selectExpr(
            "dt",
            "page_id",
            "views",
            "ms[0] AS p50_ms",
            "ms[1] AS p90_ms",
            "ms[2] AS p99_ms",
        )
    )


@job
def approx_top_search_terms(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the terms that account for at least ``share`` of all searches using a frequent-items sketch.

    The sketch error is far below ``share / 4`` and the reporting threshold is ``0.75 * share``,
    so every term that reaches ``share`` is returned and no term below ``share / 2`` is.
    """
    term_expr = "btrim(regexp_replace(lower(page_item), ' +', ' '), ' ') AS term"
    max_reported = int(2 / share)
    max_tracked = int(100 / share)
    return (
        load(spark, data_dir, "page_log")
        .filter("page_item_type = 'keyword' AND page_item RLIKE '[^ ]'")
        .select("msg_offset", "page_item")
        .distinct()
        .selectExpr(term_expr)
        .selectExpr(
            f"approx_top_k(term, {max_reported}, {max_tracked}) AS leaders",
            "count(*) AS total",
        )
        .selectExpr("inline(leaders) AS (term, searches)", "total")
        .filter(col("searches") >= 0.75 * share * col("total"))
    )
