"""Traffic dashboard metrics: page views, visitors, visits, page flow and the conversion funnel.

Jobs that take ``last_day`` and ``days`` report on each period of ``days`` days ending on ``last_day``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, lit

from tidemart.catalog import job
from tidemart.defaults import PERIOD_DAYS, REPORT_DAY
from tidemart.functions.numbers import total
from tidemart.functions.times import MINUTE_MS, day_start_ms, ts_date, ts_day
from tidemart.operators.joins import skew_join
from tidemart.operators.periods import Periods
from tidemart.operators.sequences import trailing_total
from tidemart.operators.visits import IDLE_GAP_MS, slice_hot_devices, split_into_visits
from tidemart.plans.views import deduplicate_views, filter_valid_views
from tidemart.session import measured
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load

FUNNEL_PAGES = ("home", "detail", "cart", "checkout", "payment")
CRAWLER_VIEWS_PER_MINUTE = 60

_IS_ENTRY_SQL = "last_page_id IS NULL AS is_entry"
_DWELL_TIME_SQL = "greatest(during_time, 0)"


def visits(page_log: DataFrame) -> DataFrame:
    """Sessionize page views into one row per visit, taking the channel and new-device flag from its first view."""
    views = deduplicate_views(
        page_log, _IS_ENTRY_SQL, "channel", "user_id", "is_new", "during_time"
    )
    return (
        split_into_visits(views, slice_hot_devices(page_log))
        .groupBy("mid", "session_no")
        .agg(
            expr("min(ts) AS start_ts"),
            expr("max(ts) AS end_ts"),
            expr("min_by(page_id, view_no) AS entry_page"),
            expr("max_by(page_id, view_no) AS exit_page"),
            expr("min_by(channel, view_no) AS channel"),
            expr("min_by(user_id, if(user_id IS NULL, NULL, view_no)) AS user_id"),
            expr("count(*) AS views"),
            total(_DWELL_TIME_SQL).alias("dwell_ms"),
            expr("min_by(is_new <=> '1', view_no) AS is_new"),
        )
    )


def _filter_with_lookback(periods: Periods, page_log: DataFrame) -> DataFrame:
    """Keep rows from one idle gap before the earliest period onward, enough to detect where visits start."""
    return page_log.filter(f"ts >= {day_start_ms(periods.first_day) - IDLE_GAP_MS}")


def _get_period_visits(periods: Periods, page_log: DataFrame) -> DataFrame:
    return periods.assign(
        visits(_filter_with_lookback(periods, page_log)), ts_date("start_ts")
    )


@job
def visit_totals(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Count page views, unique visitors and new visitors for each period."""
    periods = Periods(last_day, days)
    views = deduplicate_views(
        load(spark, data_dir, "page_log").filter(periods.hold()),
        "is_new = '1' AS is_new",
    )
    return periods.zero_filled(
        periods.assign(views, ts_date())
        .groupBy("days", "mid")
        .agg(expr("count(*) AS views"), expr("bool_or(is_new) AS is_new"))
        .groupBy("days")
        .agg(
            expr("sum(views) AS page_views"),
            expr("count(*) AS visitors"),
            expr("count_if(is_new) AS new_visitors"),
        )
    )


@job
def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily page views, unique visitors, signed-in users and total dwell time."""
    return (
        deduplicate_views(load(spark, data_dir, "page_log"), "user_id", "during_time")
        .groupBy(ts_day().alias("dt"), "mid", "user_id")
        .agg(
            expr("count(*) AS views"),
            expr(f"sum(CAST({_DWELL_TIME_SQL} AS DECIMAL(20))) AS dwell_ms"),
        )
        .groupBy("dt")
        .agg(
            expr("sum(views) AS page_views"),
            expr("count(DISTINCT mid) AS visitors"),
            expr("count(DISTINCT user_id) AS users"),
            expr("try_cast(sum(dwell_ms) AS BIGINT) AS dwell_ms"),
        )
    )


@job
def visit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the visits table. A new visit starts at an entry view or after 30 minutes of inactivity."""
    return publish(
        visits(load(spark, data_dir, "page_log")).drop("is_new"), "visits", output
    )


@job
def new_vs_returning_visits(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compare new and returning visitors by page views, bounce rate, and dwell time and pages per visit."""
    return (
        _get_period_visits(Periods(last_day, days), load(spark, data_dir, "page_log"))
        .groupBy("days", expr("if(is_new, 'new', 'old') AS visitor_type"))
        .agg(
            expr("count(*) AS sessions"),
            expr("sum(views) AS page_views"),
            expr("count(DISTINCT mid) AS visitors"),
            expr("100 * count_if(views = 1) / count(*) AS bounce_pct"),
            expr("avg(dwell_ms) / 1000 AS avg_seconds"),
            expr("avg(views) AS avg_pages"),
        )
    )


@job
def channel_traffic_bounce(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compute visits, page views, bounces and bounce rate for each channel."""
    return (
        _get_period_visits(Periods(last_day, days), load(spark, data_dir, "page_log"))
        .groupBy("days", "channel")
        .agg(
            expr("count(*) AS sessions"),
            expr("sum(views) AS page_views"),
            expr("count_if(views = 1) AS bounces"),
        )
        .selectExpr("*", "100 * bounces / sessions AS bounce_pct")
    )


@job
def page_flow(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Count page-to-page transitions at each step of a visit, for the flow diagram."""
    periods = Periods(last_day, days)
    page_log = _filter_with_lookback(periods, load(spark, data_dir, "page_log"))
    views = split_into_visits(
        deduplicate_views(page_log, _IS_ENTRY_SQL), slice_hot_devices(page_log)
    )
    return (
        periods.assign(views, ts_date("visit_start_ts"))
        .groupBy(
            "days",
            "step",
            expr("coalesce(page_id, '(unknown)') AS source_page"),
            expr(
                "if(is_exit, '(exit)', coalesce(next_page_id, '(unknown)')) AS target_page"
            ),
        )
        .agg(expr("count(*) AS moves"))
    )


@job
def conversion_funnel(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORT_DAY,
    days: int | Sequence[int] = PERIOD_DAYS,
    pages: Sequence[str] = FUNNEL_PAGES,
) -> DataFrame:
    """Count the users who reach each funnel stage in order, along with all viewers of its page.

    A user reaches a stage on their first view of its page after reaching the previous stage. This takes
    one min aggregation per stage and avoids collecting or sorting each user's views.
    """
    periods = Periods(last_day, days)
    page_log = (
        load(spark, data_dir, "page_log")
        .filter("user_id IS NOT NULL")
        .filter(periods.hold())
    )
    views = periods.assign(page_log.select("user_id", "page_id", "ts"), ts_date())
    keys = ["days", "user_id"]
    reached = funnel = None
    for stage, page in enumerate(pages, start=1):
        stage_views = views.filter(col("page_id") == page)
        if reached is not None:
            stage_views = skew_join(stage_views, reached, keys, "left").withColumn(
                "ts", expr("if(ts > at, ts, NULL)")
            )
        reached = stage_views.groupBy(*keys).agg(expr("min(ts) AS at"))
        stage_users = reached.selectExpr("days", f"{stage} AS stage", "at")
        funnel = stage_users if funnel is None else funnel.union(stage_users)
    counts = funnel.groupBy("days", "stage").agg(
        expr("count(at) AS users"), expr("count(*) AS viewers")
    )
    return periods.zero_filled(counts, stage=range(1, len(pages) + 1)).select(
        "days",
        "stage",
        element_at(lit(list(pages)), col("stage")).alias("page_id"),
        "users",
        "viewers",
        expr(
            "try_divide(users, lag(users) OVER (PARTITION BY days ORDER BY stage)) AS rate"
        ),
    )


@job
def crawler_devices(
    spark: SparkSession, data_dir: str, views_per_minute: int = CRAWLER_VIEWS_PER_MINUTE
) -> DataFrame:
    """Detect likely crawlers by page view rate, and report each one's daily peak and user count.

    Any 60-second window spans at most two clock minutes, so only devices that reach half the threshold
    within one clock minute need the sliding-window check.
    """
    page_log = filter_valid_views(load(spark, data_dir, "page_log"))
    minute_counts = page_log.groupBy("mid", expr(f"ts DIV {MINUTE_MS}")).count()
    candidates = measured(
        minute_counts.filter(2 * col("count") >= views_per_minute)
        .select("mid")
        .distinct()
    )
    views = deduplicate_views(
        skew_join(page_log, candidates, ["mid"], "semi"), "user_id"
    )
    daily_peaks = (
        trailing_total(
            views, ["mid"], "ts", MINUTE_MS, "int(msg_offset IS NOT NULL)", "burst"
        )
        .filter(col("burst") >= views_per_minute)
        .groupBy("mid", ts_day().alias("dt"))
        .agg(
            expr("max(burst) AS peak_burst"),
            expr("max_by(ts, struct(burst, -ts)) AS peak_ts"),
        )
    )
    return (
        skew_join(views.withColumn("dt", ts_day()), daily_peaks, ["mid", "dt"])
        .groupBy("mid", "dt", "peak_burst", "peak_ts")
        .agg(expr("count(*) AS views"), expr("count(DISTINCT user_id) AS users"))
    )
