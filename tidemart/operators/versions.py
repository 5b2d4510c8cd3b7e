"""Deduplicate versioned or repeated records to one row per key.

Spark also applies the row number filter in each task before the shuffle, so even a heavily duplicated
key shuffles only one row per task. Rows of a key that tie on ``order`` must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def latest(
    rows: DataFrame, keys: Sequence[str], order: str = "msg_offset"
) -> DataFrame:
    """Return the row with the highest value of the SQL expression ``order`` for each key."""
    return _keep_first_per_key(rows, keys, f"{order} DESC")


def earliest(
    rows: DataFrame, keys: Sequence[str], order: str = "msg_offset"
) -> DataFrame:
    """Return the row with the lowest value of the SQL expression ``order`` for each key."""
    return _keep_first_per_key(rows, keys, order)


def deduplicate_by_offset(messages: DataFrame) -> DataFrame:
    """Return one row per offset. Messages resent under a later offset are kept."""
    return earliest(messages, ["msg_offset"])


def _keep_first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _number"
    return rows.selectExpr("*", row_number_sql).filter("_number = 1").drop("_number")
