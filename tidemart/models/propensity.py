"""Propensity models for the coming week: which users will order, and which devices will return.

Each model starts from a prior that favours recent and frequent activity, and is trained on earlier
weeks. A training example pairs point-in-time features at the start of a week with that week's
outcome. Features and training labels use only rows that arrived before the cutoff.
"""

from collections.abc import Mapping
from itertools import product
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    unix_millis,
    when,
)

from tidemart.catalog import job
from tidemart.defaults import TRAINING_CUTOFF
from tidemart.functions.numbers import parse_id
from tidemart.functions.times import DAY_MS, day_start_ms, parse_epoch_ms
from tidemart.models.evaluation import compute_classification_metrics, record
from tidemart.operators.periods import explode_literals
from tidemart.plans.views import get_entry_views
from tidemart.session import materialize
from tidemart.sources.tables import load

TRAINING_WEEKS = 2


class Feature(NamedTuple):
    """A model feature. ``sql`` aggregates daily rows per event kind, with an ``events`` count and ``age`` in days."""

    sql: str
    prior_weight: float


def _decayed_sum_sql(count_sql: str, decay_days: int) -> str:
    """Return SQL for an exponentially decayed sum, normalized to be comparable across history lengths."""
    return f"sum({count_sql} * exp(-age / {decay_days})) / (1 - exp(-max(observed_days) / {decay_days}))"


PURCHASE_FEATURES = {
    "recent_entries": Feature(
        _decayed_sum_sql("if(kind = 'entry', events, 0)", 14), 0.3
    ),
    "recent_carts": Feature(_decayed_sum_sql("if(kind = 'cart', events, 0)", 14), 0.2),
    "recent_orders": Feature(
        _decayed_sum_sql("if(kind = 'order', events, 0)", 14), 0.5
    ),
    "idle_days": Feature("min(age)", -0.3),
}
RETURN_FEATURES = {
    "recent_days": Feature(_decayed_sum_sql("1", 14), 0.7),
    "latest_days": Feature(_decayed_sum_sql("1", 3), 0.3),
    "idle_days": Feature("min(age)", -0.3),
    "signed_in": Feature("max(int(kind = 'user' AND age IS NOT NULL))", 0.0),
}

_WEEK_MS = 7 * DAY_MS
_PRIOR_INTERCEPT = -1.5
_PRIOR_VARIANCE, _INTERCEPT_VARIANCE = 0.25, 25.0
_MAX_ITERATIONS = 50
_MIN_SCORE = 1e-6


def build_feature_snapshots(
    events: DataFrame,
    key: str,
    cutoff: str,
    features: Mapping[str, Feature],
    training_weeks: int,
) -> DataFrame:
    """Return start-of-week features and the ``acted`` label per ``key`` and ``week`` before the cutoff.

    Events have ``kind`` and ``arrived_at``; target events also have the event time ``acted_ms``.
    A key is included from its first page view onwards; an order alone is not enough. A training week
    is capped at half the history. The odds of acting are assumed to scale with its length, so
    ``exposure`` is the log of that length in seven-day weeks.
    """
    cutoff_ms = day_start_ms(cutoff)
    past_events = events.withColumn(
        "days_back", (cutoff_ms - unix_millis("arrived_at")) / DAY_MS
    ).filter("days_back > 0")
    # Use the 99th percentile so that a few old outliers do not inflate the history length.
    (history_days,) = past_events.selectExpr(
        "coalesce(percentile(ceil(days_back), 0.99), 1)"
    ).first()
    period_days = min(7, history_days / 2)
    daily_counts = (
        past_events.withColumn(
            "acted_week",
            expr(f"-floor((acted_ms - {cutoff_ms}) / {period_days * DAY_MS}D)"),
        )
        .groupBy(
            key,
            "kind",
            "acted_week",
            ceil("days_back"),
            ceil(col("days_back") / period_days),
        )
        .agg(expr("count(*) AS events"), expr("min(days_back) AS days_back"))
    )
    return (
        daily_counts.withColumn("week", explode_literals(range(training_weeks + 1)))
        .selectExpr(
            "*",
            f"if(days_back > {period_days}D * week, days_back - {period_days}D * week, NULL) AS age",
            f"greatest({history_days}D - {period_days}D * week, {period_days}D) AS observed_days",
        )
        .groupBy(key, "week")
        .agg(
            expr("bool_or(age IS NOT NULL AND kind <> 'order') AS is_known"),
            expr("bool_or(acted_week <=> week) AS acted"),
            *(
                expr(f"ln(1 + {feature.sql}) AS {name}")
                for name, feature in features.items()
            ),
        )
        .filter("is_known")
        .withColumn(
            "exposure", when(col("week") > 0, log(period_days / 7)).otherwise(0.0)
        )
    )


def fit_and_score(snapshots: DataFrame, features: Mapping[str, Feature]) -> DataFrame:
    """Fit a logistic regression on earlier weeks' snapshots and return the week 0 snapshots with a ``score``.

    Newton's method finds the maximum a posteriori (MAP) weights under a Gaussian prior, with one
    aggregation per iteration. With fewer examples, the weights stay closer to the prior.
    """
    snapshots = materialize(snapshots)
    inputs = ["1", *features]
    prior = np.array(
        [_PRIOR_INTERCEPT, *(feature.prior_weight for feature in features.values())]
    )
    precision = np.diag(
        [1 / _INTERCEPT_VARIANCE, *[1 / _PRIOR_VARIANCE] * len(features)]
    )
    gradient_sql = ", ".join(
        f"coalesce(sum((double(acted) - p) * {x}), 0)" for x in inputs
    )
    hessian_sql = ", ".join(
        f"coalesce(sum(p * (1 - p) * {x} * {y}), 0)" for x, y in product(inputs, inputs)
    )

    def predict_probability(weights: np.ndarray) -> Column:
        log_odds = " + ".join(
            f"{weight!r}D * {x}" for weight, x in zip(weights.tolist(), inputs)
        )
        return expr(f"1 / (1 + exp(-(exposure + {log_odds})))")

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        train_df = snapshots.filter("week > 0").withColumn(
            "p", predict_probability(weights)
        )
        gradient, hessian = map(
            np.array,
            train_df.selectExpr(
                f"array({gradient_sql})", f"array({hessian_sql})"
            ).first(),
        )
        step = np.linalg.solve(
            hessian.reshape(precision.shape) + precision,
            gradient - precision @ (weights - prior),
        )
        weights = weights + step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    clipped_score = least(
        greatest(predict_probability(weights), lit(_MIN_SCORE)), lit(1 - _MIN_SCORE)
    )
    return snapshots.filter("week = 0").withColumn("score", F.round(clipped_score, 9))


def _evaluate_on_holdout(
    scores: DataFrame,
    actions: DataFrame,
    key: str,
    cutoff: str,
    label: str,
    metrics: str | None,
) -> DataFrame:
    """Label each score with the holdout week's outcome and record classification metrics."""
    cutoff_ms = day_start_ms(cutoff)
    holdout_actions = actions.filter(
        col("acted_ms").between(cutoff_ms, cutoff_ms + _WEEK_MS - 1)
    )
    outcomes = scores.join(
        holdout_actions.selectExpr(key, "true AS happened").distinct(), key, "left"
    )
    result = materialize(
        outcomes.selectExpr(key, f"happened IS TRUE AS {label}", "score")
    )
    record(compute_classification_metrics(result, label), f"{label}-model", metrics)
    return result


@job
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    metrics: str | None = None,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict the probability that each registered user seen before the cutoff orders in the following week.

    Labels come from the last ``training_weeks`` before the cutoff; features use all earlier rows.
    """
    orders = load(spark, data_dir, "order_info").withColumn(
        "acted_ms", parse_epoch_ms("create_time")
    )
    placed_orders = orders.groupBy("user_id", "id", "acted_ms").agg(
        expr("min(arrived_at) AS arrived_at")
    )
    kind_sql = "CASE WHEN last_page_id IS NULL THEN 'entry' WHEN page_id = 'cart' THEN 'cart' ELSE 'view' END AS kind"
    views = load(spark, data_dir, "page_log").select(
        parse_id("user_id").alias("user_id"), expr(kind_sql), "arrived_at"
    )
    events = views.unionByName(
        placed_orders.selectExpr("* EXCEPT (id)", "'order' AS kind"),
        allowMissingColumns=True,
    )
    users = load(spark, data_dir, "user_info").selectExpr("id AS user_id")
    snapshots = build_feature_snapshots(
        events, "user_id", cutoff, PURCHASE_FEATURES, training_weeks
    ).join(users, "user_id", "semi")
    return _evaluate_on_holdout(
        fit_and_score(snapshots, PURCHASE_FEATURES),
        orders,
        "user_id",
        cutoff,
        "ordered",
        metrics,
    )


@job
def device_return_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    metrics: str | None = None,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict the probability that each device seen before the cutoff enters the app in the following week.

    Labels come from the last ``training_weeks`` before the cutoff; features use all earlier rows.
    """
    entries = get_entry_views(load(spark, data_dir, "page_log")).selectExpr(
        "mid",
        "if(user_id IS NULL, 'guest', 'user') AS kind",
        "arrived_at",
        "ts AS acted_ms",
    )
    snapshots = build_feature_snapshots(
        entries, "mid", cutoff, RETURN_FEATURES, training_weeks
    )
    return _evaluate_on_holdout(
        fit_and_score(snapshots, RETURN_FEATURES),
        entries,
        "mid",
        cutoff,
        "returned",
        metrics,
    )
