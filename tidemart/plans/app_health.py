"""App health metrics from the raw app log: errors, startup latency and display click-through rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, expr

from tidemart.catalog import job
from tidemart.functions.payloads import decode, may_contain_word
from tidemart.functions.times import MINUTE_MS, is_valid_ts, ts_day
from tidemart.operators.joins import flag_events_in_range, skew_join
from tidemart.operators.sequences import running_total, slice_hot_keys
from tidemart.plans.app_log import parse_messages
from tidemart.plans.views import deduplicate_views
from tidemart.schemas import DISPLAY_FIELDS
from tidemart.session import materialize
from tidemart.sources.tables import load_for_parsing

CLICK_WINDOW_MS = 30 * MINUTE_MS
PERCENTILES = (50, 90, 99)


def _deduplicate_by_payload(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate resent messages, shuffling a SHA-256 digest instead of the full payload."""
    return (
        messages.selectExpr("unhex(sha2(payload, 256)) AS digest", *columns)
        .distinct()
        .drop("digest")
    )


@job
def app_errors_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily error rate, affected devices and most frequent error code for each app version."""
    messages = parse_messages(load_for_parsing(spark, data_dir, "app_log")).filter(
        col("has_common") & is_valid_ts()
    )
    group_keys = ["dt", "version_code"]
    # Compute the per-device and per-error-code counts in a single aggregation.
    counts = (
        _deduplicate_by_payload(
            messages.withColumn("dt", ts_day()),
            *group_keys,
            "mid",
            "is_error",
            "error_code",
        )
        .selectExpr(
            *group_keys,
            "is_error",
            "stack(2, true, mid, false, error_code) AS (is_device, name)",
        )
        .filter("is_device OR name IS NOT NULL")
        .groupBy(*group_keys, "is_device", "name")
        .agg(expr("count(*) AS sent"), expr("count_if(is_error) AS failed"))
    )
    return counts.groupBy(*group_keys).agg(
        expr("sum(sent) FILTER (WHERE is_device) AS messages"),
        expr("sum(failed) FILTER (WHERE is_device) AS errors"),
        expr(
            "sum(failed) FILTER (WHERE is_device) / sum(sent) FILTER (WHERE is_device) AS error_rate"
        ),
        expr("count(name) FILTER (WHERE is_device) AS devices"),
        expr("count(name) FILTER (WHERE is_device AND failed > 0) AS error_devices"),
        expr(
            "min_by(name, struct(-sent, name)) FILTER (WHERE NOT is_device) AS top_error_code"
        ),
    )


@job
def app_start_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact load time percentiles and splash ad skips by app version and operating system.

    Percentiles come from a cumulative histogram of load times, which avoids collecting each group's values.
    """
    app_log = load_for_parsing(spark, data_dir, "app_log").filter(
        may_contain_word("start")
    )
    starts = _deduplicate_by_payload(
        parse_messages(app_log).filter("is_start"),
        "struct(version_code, operate_system) AS app",
        "if(loading_time_ms >= 0, loading_time_ms, NULL) AS ms",
        "open_ad_id IS NOT NULL AS has_ad",
        "open_ad_skip_ms > 0 AS skipped",
    )
    histogram = materialize(
        starts.groupBy("app", "ms").agg(
            expr("count(*) AS starts"),
            expr("count(ms) AS timed"),
            expr("count_if(has_ad) AS ad_starts"),
            expr("count_if(has_ad AND skipped) AS ad_skips"),
        )
    )
    slicing = slice_hot_keys(histogram, ["app"], "ms", MINUTE_MS)
    cumulative = running_total(
        histogram, ["app"], ["ms"], slicing, col("timed"), "at_or_below"
    )
    return (
        skew_join(
            cumulative,
            histogram.groupBy("app").agg(expr("sum(timed) AS all_timed")),
            ["app"],
        )
        .groupBy("app.version_code", "app.operate_system")
        .agg(
            expr("sum(starts) AS starts"),
            expr("sum(timed) AS timed"),
            *(
                expr(
                    f"min(ms) FILTER (WHERE 100 * at_or_below >= {p} * all_timed) AS p{p}_ms"
                )
                for p in PERCENTILES
            ),
            expr("sum(ad_starts) AS ad_starts"),
            expr("sum(ad_skips) AS ad_skips"),
        )
    )


@job
def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate by placement. A click is a same-device view of the product within 30 minutes."""
    messages = parse_messages(
        load_for_parsing(spark, data_dir, "app_log"), "displays"
    ).filter("is_page")
    pages = deduplicate_views(messages, "page_item", "displays")
    impressions = (
        pages.select("mid", "ts", "page_id", explode_outer("displays").alias("element"))
        .selectExpr("mid", "ts", "page_id", *decode(DISPLAY_FIELDS, "element"))
        .filter("display_item_type = 'sku_id' AND display_item IS NOT NULL")
    )
    # Drop non-detail pages by nulling their item: a filter on page_id would be pushed below the
    # deduplication, and the two branches would no longer share one parse and one shuffle.
    detail_views = pages.selectExpr(
        "mid", "ts", "if(page_id = 'detail', page_item, NULL) AS display_item"
    ).filter("display_item IS NOT NULL")
    return (
        flag_events_in_range(
            impressions,
            detail_views,
            ["mid", "display_item"],
            "ts",
            (1, CLICK_WINDOW_MS),
            "opened",
        )
        .groupBy("page_id", "display_type", col("display_pos_id").alias("pos_id"))
        .agg(expr("count(*) AS impressions"), expr("count_if(opened) AS clicked"))
        .selectExpr("*", "clicked / impressions AS click_rate")
    )
