"""Forecast hourly active devices, for display alongside the live counts.

Hourly counts per province are small, so last week's count is mostly noise. The forecast is therefore
the product of three factors, each estimated from many hours: the shop's daily total, the province's
share of devices, and the hour's share.
"""

from statistics import median

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode

from tidemart.catalog import job
from tidemart.defaults import FORECAST_START
from tidemart.functions.numbers import parse_id
from tidemart.functions.times import (
    HOURS,
    add_days,
    to_epoch_day,
    date_range,
    within_days,
)
from tidemart.models.evaluation import record
from tidemart.operators.periods import explode_literals
from tidemart.plans.views import first_visits
from tidemart.session import materialize
from tidemart.sources.tables import load

HORIZON_DAYS = 7
# Half-lives in days for exponentially weighting the full history: short for the level, long for patterns.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 4, 28


def forecast_daily_totals(totals: dict[str, int], days: list[str]) -> dict[str, float]:
    """Forecast the device count for each of ``days`` from historical daily totals.

    Weighted medians make the forecast robust to outliers on sale days. Each weekday's seasonal factor
    is the weighted median of its ratios to the centred 7-day median. The level is the weighted median
    of the seasonally adjusted totals.
    """
    if not totals:
        return dict.fromkeys(days, 0.0)
    history = {to_epoch_day(day): devices for day, devices in totals.items()}
    latest_day = max(history)

    def weighted_median(observations: list[tuple[int, float]], half_life: int) -> float:
        dates, values = np.array(observations).T
        return float(
            np.quantile(
                values,
                0.5,
                weights=0.5 ** ((latest_day - dates) / half_life),
                method="inverted_cdf",
            )
        )

    ratios = [
        (
            day,
            devices
            / median(
                history[window_day]
                for window_day in range(day - 3, day + 4)
                if window_day in history
            ),
        )
        for day, devices in history.items()
    ]
    neutral_prior = (latest_day - PATTERN_HALF_LIFE, 1.0)
    weekday_factors = [
        weighted_median(
            [neutral_prior, *(ratio for ratio in ratios if ratio[0] % 7 == weekday)],
            PATTERN_HALF_LIFE,
        )
        for weekday in range(7)
    ]
    level = weighted_median(
        [(day, devices / weekday_factors[day % 7]) for day, devices in history.items()],
        LEVEL_HALF_LIFE,
    )
    return {day: level * weekday_factors[to_epoch_day(day) % 7] for day in days}


def forecast(history: DataFrame, provinces: DataFrame, days: list[str]) -> DataFrame:
    """Return a ``forecast`` for every province and hour of ``days``, based on historical hourly counts."""
    daily_totals = dict(history.groupBy("dt").sum("devices").collect())
    age_days = (
        f"{to_epoch_day(max(daily_totals, default=days[0]))} - unix_date(date(dt))"
    )
    history = history.withColumn(
        "devices", expr(f"devices * pow(0.5, ({age_days}) / {PATTERN_HALF_LIFE})")
    )
    hourly_totals = dict(history.groupBy("hr").sum("devices").collect())
    weighted_total = sum(hourly_totals.values()) or 1
    daily_forecasts = lit(list(forecast_daily_totals(daily_totals, days).values()))
    hour_shares = lit([hourly_totals.get(hour, 0) / weighted_total for hour in HOURS])
    province_share = coalesce("devices", lit(0)) / weighted_total
    return (
        provinces.join(
            history.groupBy("province_id").agg(expr("sum(devices) AS devices")),
            "province_id",
            "left",
        )
        .select("*", posexplode(lit(days)).alias("day_no", "dt"))
        .withColumn("hr", explode_literals(HOURS))
        .withColumn(
            "forecast",
            daily_forecasts[col("day_no")]
            * province_share
            * hour_shares[col("hr").cast("int")],
        )
        .select("province_id", "dt", "hr", "forecast")
    )


@job
def hourly_dau_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FORECAST_START,
    metrics: str | None = None,
) -> DataFrame:
    """Forecast a week of hourly active devices per province from all prior days, and return it with the actuals."""
    days = date_range(first_day, add_days(first_day, HORIZON_DAYS - 1))
    page_log = load(spark, data_dir, "page_log").filter(within_days(None, days[-1]))
    provinces = load(spark, data_dir, "base_province").selectExpr("id AS province_id")
    key_columns = ["province_id", "dt", "hr"]
    counts = materialize(
        first_visits(page_log)
        .withColumn("province_id", parse_id("province_id"))
        .groupBy(*key_columns)
        .agg(expr("count(*) AS devices"))
        .join(provinces, "province_id", "semi")
    )
    prior_week_baseline = counts.selectExpr(
        "province_id",
        "string(date_add(date(dt), 7)) AS dt",
        "hr",
        "devices AS week_before",
    )
    result = (
        forecast(counts.filter(col("dt") < first_day), provinces, days)
        .join(counts.withColumnRenamed("devices", "actual"), key_columns, "left")
        .join(prior_week_baseline, key_columns, "left")
        .fillna(0, ["actual", "week_before"])
    )
    rmse_exprs = (
        f"sqrt(avg(pow({column} - actual, 2))) AS {column}_rmse"
        for column in ("forecast", "week_before")
    )
    record(result.selectExpr(*rmse_exprs), "forecast", metrics)
    return result.select(*key_columns, "actual", "forecast")
