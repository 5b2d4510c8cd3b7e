"""Device retention and activity metrics: new, returning and lapsed devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array, when

from tidemart.catalog import job
from tidemart.defaults import FIRST_DAY, REPORT_DAY
from tidemart.functions.times import date_range, ts_date, ts_day, within_days
from tidemart.operators.joins import skew_join
from tidemart.operators.periods import build_report_grid
from tidemart.operators.versions import deduplicate_by_offset
from tidemart.plans.views import get_entry_views, filter_valid_views
from tidemart.session import configured, get_shuffle_settings
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load

WEEK, MONTH = 7, 30


def collect_active_days(
    page_log: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Collect each device's active dates into a sorted array, whose size is bounded by the date range."""
    entry_views = get_entry_views(page_log.filter(within_days(first_day, last_day)))
    return entry_views.groupBy("mid").agg(
        sort_array(collect_set(ts_date())).alias("dates")
    )


@job
def device_retention_cohorts(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_DAY,
    last_day: str = REPORT_DAY,
) -> DataFrame:
    """Compute day-N retention for each cohort of devices first seen on the same day."""
    cohorts = (
        collect_active_days(load(spark, data_dir, "page_log"), first_day, last_day)
        .selectExpr("dates[0] AS cohort", "explode(dates) AS active")
        .groupBy("cohort", expr("datediff(active, cohort) AS day_no"))
        .count()
        .groupBy("cohort")
        .agg(expr("map_from_entries(collect_list(struct(day_no, count))) AS by_day"))
    )
    return (
        cohorts.selectExpr(
            "*", f"explode(sequence(0, datediff(DATE'{last_day}', cohort))) AS day_no"
        )
        .selectExpr(
            "string(cohort) AS cohort_dt",
            "day_no",
            "by_day[0] AS cohort_size",
            "coalesce(try_element_at(by_day, day_no), 0) AS retained",
        )
        .selectExpr("*", "retained / cohort_size AS rate")
    )


@job
def rolling_active_devices(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_DAY,
    last_day: str = REPORT_DAY,
) -> DataFrame:
    """Compute exact device-level DAU, WAU and MAU, plus new, returning and lapsed device counts.

    For each report date, a device is counted only under its most recent active day. This reduces the
    rolling distinct counts to sums over a small histogram of the gaps between active days.
    """
    gap_histogram = (
        collect_active_days(load(spark, data_dir, "page_log"), first_day, last_day)
        .selectExpr("dates", "posexplode(dates) AS (index, active)")
        .groupBy(
            "active",
            expr("index = 0 AS is_first"),
            expr(f"datediff(active, get(dates, index - 1)) > {WEEK} AS is_back"),
            expr(
                f"least(datediff(get(dates, index + 1), active), {MONTH}) AS most_recent_for"
            ),
        )
        .count()
    )
    predicates = {
        "dau": "since = 0",
        "wau": f"since < {WEEK}",
        "mau": f"since < {MONTH}",
        "first_seen": "since = 0 AND is_first",
        "came_back": "since = 0 AND is_back",
        "lapsed": f"since = {WEEK}",
    }
    metrics = (
        gap_histogram.selectExpr(
            "*", "explode(sequence(0, most_recent_for - 1)) AS since"
        )
        .groupBy(expr("string(date_add(active, since)) AS dt"))
        .agg(
            *(
                expr(f"sum(if({predicate}, count, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
    )
    return (
        build_report_grid(spark, dt=date_range(first_day, last_day))
        .join(metrics, "dt", "left")
        .fillna(0)
    )


@job
def new_device_flag_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write page views with a corrected new-device flag, cleared after each device's first day.

    The app sets the flag again after a reinstall, which would count existing devices as new.
    """
    page_log = load(spark, data_dir, "page_log")
    views = filter_valid_views(page_log)
    first_seen = (
        views.groupBy("mid")
        .agg(F.min("ts").alias("ts"))
        .select("mid", ts_day().alias("first_dt"))
    )
    is_new_device = (col("is_new") == "1") & (ts_day() == col("first_dt"))
    repaired = skew_join(deduplicate_by_offset(views), first_seen, ["mid"]).withColumn(
        "is_new_fixed", when(is_new_device, "1").otherwise("0")
    )
    with configured(spark, get_shuffle_settings(spark, page_log.count())):
        published = publish(repaired, "repaired-pages", output)
    return published.select("msg_offset", "mid", "is_new", "is_new_fixed", "first_dt")
