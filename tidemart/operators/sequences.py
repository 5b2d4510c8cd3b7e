"""Skew-tolerant window operations that spread hot keys across tasks.

A plain window sorts all rows of a key in one partition. Here the caller also passes a ``slicing`` from
``slice_hot_keys``, which splits each hot key's rows into consecutive slices. Rows are sorted only
within a slice. Values from earlier slices come from a summary with one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidemart.functions.numbers import floor_div
from tidemart.functions.times import MINUTE_MS

TIME_SLICE_MS = 10 * MINUTE_MS

# Config key and default for the hot key threshold: the number of rows one task can easily sort.
HOT_KEY_SETTING = "spark.tidemart.hotKeyRows"
HOT_KEY_ROWS = 100_000

_NUM_KEY_BUCKETS = 1 << 16
_NUM_EVEN_SLICES = 1 << 14
_FIRST_SLICE = -(2**63)


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_col: str, width: int | None = None
) -> Column | None:
    """Return a slice id expression that splits hot keys by ``order_col``, or None if no key is hot.

    The expression is null for other keys. A key is hot if it exceeds the configured threshold and a
    task's fair share of ``rows``. Keys are counted in a fixed number of hash buckets. Slicing affects
    only performance, so ``rows`` may be any table that is cheap to scan and has a similar key
    distribution. Without a ``width``, the range of ``order_col`` is split evenly.
    """
    conf = rows.sparkSession.conf
    bucket = pmod(xxhash64(*keys), lit(_NUM_KEY_BUCKETS))
    counts = rows.groupBy(bucket).count()
    large_buckets = dict(
        counts.filter(
            col("count") > int(conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        ).collect()
    )
    rows_per_partition = sum(large_buckets.values()) / int(
        conf.get("spark.sql.shuffle.partitions")
    )
    hot_buckets = [
        bucket_id
        for bucket_id, count in large_buckets.items()
        if count >= rows_per_partition
    ]
    if not hot_buckets:
        return None
    if width is None:
        low, high = rows.selectExpr(f"min({order_col})", f"max({order_col})").collect()[
            0
        ]
        width = (high - low) // _NUM_EVEN_SLICES + 1
    return when(
        bucket.isin(hot_buckets),
        coalesce(floor_div(order_col, width), lit(_FIRST_SLICE)),
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slicing: Column | None,
    weight: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the cumulative sum of ``weight`` per key, including the current row."""
    sliced = with_slices(rows, slicing)
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = sliced.withColumn(name, F.sum(weight).over(running_window))
    if slicing is not None:
        summary = _aggregate_prior_slices(
            sliced, keys, F.sum(weight), F.sum("_carried")
        )
        totals = join_slice_summary(totals, summary, keys).withColumn(
            name, expr(f"{name} + coalesce(_carried, 0)")
        )
    return totals.drop("_slice", "_carried")


def carry_forward(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slicing: Column | None,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` in the key's preceding rows, excluding the current row."""
    sliced = with_slices(rows, slicing)
    filled = sliced.withColumn(
        name,
        last(value, ignorenulls=True).over(
            _preceding_rows_window([*keys, "_slice"], order)
        ),
    )
    if slicing is not None:
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*order)))
        summary = _aggregate_prior_slices(
            sliced, keys, last_in_slice, last("_carried", ignorenulls=True)
        )
        filled = join_slice_summary(filled, summary, keys).withColumn(
            name, coalesce(name, "_carried")
        )
    return filled.drop("_slice", "_carried")


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slicing: Column | None,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the maximum ``value`` in the key's preceding rows, excluding the current row."""
    sliced = with_slices(rows, slicing)
    maxima = sliced.withColumn(
        name, F.max(value).over(_preceding_rows_window([*keys, "_slice"], order))
    )
    if slicing is not None:
        summary = _aggregate_prior_slices(sliced, keys, F.max(value), F.max("_carried"))
        maxima = join_slice_summary(maxima, summary, keys).withColumn(
            name, greatest(name, "_carried")
        )
    return maxima.drop("_slice", "_carried")


def trailing_total(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: int,
    weight: str,
    name: str,
) -> DataFrame:
    """Return one row per key and time, with the rolling sum of ``weight`` over (time - duration, time].

    Each row adds its weight at its own time and subtracts it ``duration`` later, so one running sum
    covers all rows regardless of density. A row whose window extends into the next slice is replicated
    there. This makes the slices independent, so all keys are sliced and no summary is needed.
    """
    width = max(TIME_SLICE_MS, duration)
    slices = sequence(
        floor_div(time_col, width), floor_div(f"{time_col} + {duration - 1}", width)
    )
    deltas = (
        rows.select(
            *keys,
            time_col,
            expr(weight).alias("_weight"),
            explode(slices).alias("_slice"),
        )
        .selectExpr(
            *keys,
            "_slice",
            f"stack(2, {time_col}, _weight, true, {time_col} + {duration}, -_weight, false) AS (_at, _step, _real)",
        )
        .withColumn(
            name,
            F.sum("_step").over(Window.partitionBy(*keys, "_slice").orderBy("_at")),
        )
    )
    return (
        deltas.filter(col("_real") & (floor_div("_at", width) == col("_slice")))
        .groupBy(*keys, "_slice", col("_at").alias(time_col))
        .agg(F.max(name).alias(name))
        .drop("_slice")
    )


def with_slices(rows: DataFrame, slicing: Column | None) -> DataFrame:
    return rows.withColumn(
        "_slice", expr("CAST(NULL AS BIGINT)") if slicing is None else slicing
    )


def join_slice_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``summary`` to ``rows`` on key and slice, using null-safe equality."""
    aliases = {key: f"_summary_{key}" for key in (*keys, "_slice")}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def _aggregate_prior_slices(
    sliced: DataFrame, keys: Sequence[str], slice_agg: Column, merge_agg: Column
) -> DataFrame:
    """Compute ``slice_agg`` per slice, then apply ``merge_agg`` over each key's earlier slices as ``_carried``."""
    summary = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(slice_agg.alias("_carried"))
    )
    return summary.withColumn(
        "_carried", merge_agg.over(_preceding_rows_window(keys, ["_slice"]))
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
