"""Model evaluation on held-out data. Each evaluation returns a single row of metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemart.operators.ranking import with_range_slices
from tidemart.operators.sequences import running_total
from tidemart.sinks.tables import publish

_log = logging.getLogger(__name__)


def compute_classification_metrics(
    predictions: DataFrame, label_column: str
) -> DataFrame:
    """Compute the log loss of ``score``, the log loss of the best constant baseline, and the exact ROC AUC."""
    stats_by_score = predictions.groupBy("score").agg(
        expr(f"double(count_if({label_column})) AS yes"),
        expr(f"double(count_if(NOT {label_column})) AS no"),
        expr(f"sum(-ln(if({label_column}, score, 1 - score))) AS loss"),
    )
    baseline_loss = " + ".join(
        f"coalesce(-{column} * ln(try_divide({column}, yes + no)), 0)"
        for column in ("yes", "no")
    )
    return (
        running_total(
            with_range_slices(stats_by_score, "score", "part"),
            [],
            ["score"],
            col("part"),
            col("no"),
            "up_to",
        )
        .selectExpr(
            "sum(yes) AS yes",
            "sum(no) AS no",
            "sum(loss) AS loss",
            "sum(yes * (up_to - no / 2)) AS wins",
        )
        .selectExpr(
            "bigint(yes + no) AS rows",
            "try_divide(loss, yes + no) AS log_loss",
            f"try_divide({baseline_loss}, yes + no) AS constant_log_loss",
            "try_divide(wins, yes * no) AS roc_auc",
        )
    )


def record(metrics_df: DataFrame, model_name: str, metrics: str | None) -> None:
    """Log a model's metrics and, if the ``metrics`` path is set, publish them to that table."""
    if metrics:
        metrics_df = publish(metrics_df, model_name, metrics)
    _log.info("%s on held-out data: %s", model_name, metrics_df.collect()[0].asDict())
