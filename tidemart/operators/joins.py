"""Skew-tolerant joins, including as-of and range joins that avoid a Cartesian product per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tidemart.functions.numbers import floor_div
from tidemart.operators.sequences import carry_forward, join_slice_summary, running_max

_SLICES_PER_BUCKET = 4096


def skew_join(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, tolerating heavily skewed keys in ``facts``.

    No broadcast is forced: Spark broadcasts ``other`` if it is below the size threshold. Otherwise it
    shuffles both sides and adaptive query execution (AQE) splits skewed partitions of ``facts`` across
    tasks. AQE only splits a join that reads directly from two shuffles, which is not the case after
    an aggregation by the same keys. The extra hash join key forces a new shuffle on both sides.
    """
    fact_types = dict(facts.dtypes)
    other_types = dict(other.dtypes)
    key_hash = F.hash(*keys)
    if any(fact_types[key] != other_types[key] for key in keys):
        # Cast to a common type, because equal values of different types have different hashes.
        common_schema = facts.select(*keys).union(other.select(*keys)).schema
        key_hash = F.hash(
            *(col(field.name).cast(field.dataType) for field in common_schema)
        )
    joined = facts.withColumn("_lane", key_hash).join(
        other.withColumn("_lane", key_hash), [*keys, "_lane"], how
    )
    return joined.drop("_lane")


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slicing: Column | None,
    output_col: str,
    version: str | None = None,
) -> DataFrame:
    """Add the struct ``output_col``: the key's latest row of ``states`` at or before the fact's ``time_col``.

    The latest row is the one with the highest ``version``. Without a version, ``states`` must have at
    most one row per key and time. Unmatched facts get null. Both sides are unioned into one timeline
    per key, which ``slicing`` splits for hot keys.
    """
    fields = sorted(
        (column for column in states.columns if column not in keys),
        key=lambda column: column != version,
    )
    state_rows = states.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, struct(*fields).alias("_state"), lit(False).alias("_is_fact")
    )
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        state_rows, allowMissingColumns=True
    )
    fill_state = running_max if version else carry_forward
    filled = fill_state(
        timeline, keys, [time_col, "_is_fact"], slicing, col("_state"), output_col
    )
    return filled.filter("_is_fact").drop("_is_fact", "_state")


def flag_events_in_range(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bounds: tuple[int, int],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: whether the key has an event whose time offset from the fact is within ``bounds``.

    Both bounds are inclusive. Time is bucketed by the width of the range, so the search interval
    covers the end of one bucket and the start of the next. Only the last event of the former and the
    first event of the latter matter, so each fact joins to a single summary row.
    """
    low, high = bounds
    width = high - low + 1
    bucket_summary = (
        events.select(*keys, time_col, floor_div(time_col, width).alias("_own"))
        .selectExpr(
            *keys,
            f"stack(2, _own, {time_col}, NULL, _own - 1, NULL, {time_col}) AS (_bucket, _last, _next)",
        )
        .groupBy(*keys, "_bucket")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    bucketed_facts = facts.withColumn(
        "_bucket", floor_div(f"{time_col} + {low}", width)
    )
    return (
        skew_join(bucketed_facts, bucket_summary, [*keys, "_bucket"], "left")
        .withColumn(
            output_col,
            expr(
                f"coalesce(_last >= {time_col} + {low} OR _next <= {time_col} + {high}, false)"
            ),
        )
        .drop("_bucket", "_last", "_next")
    )


def with_max_in_range(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` of the key's events within ``tolerance`` of the fact's time, or null if none.

    As in ``flag_events_in_range``, the search interval covers the end of one bucket and the start of
    the next, and both parts are bounded at the same offset within their bucket. The next bucket's
    events are therefore shifted onto the current one, and running maxima in both directions give the
    result. Buckets are split into slices to spread the sort of a hot key across tasks.
    """
    width = 2 * tolerance + 1
    event_rows = events.selectExpr(
        *keys,
        f"stack(2, {time_col}, {value_col}, NULL, {time_col} - {width}, NULL, {value_col}) AS (_at, _own, _next)",
    )
    timeline = (
        facts.selectExpr("*", f"{time_col} - {tolerance} AS _at", "true AS _is_fact")
        .unionByName(event_rows.dropna(subset=list(keys)), allowMissingColumns=True)
        .withColumn("_bucket", floor_div("_at", width))
        .withColumn(
            "_slice", expr(f"pmod(_at, {width}) DIV {width // _SLICES_PER_BUCKET + 1}")
        )
    )
    partition_by = f"PARTITION BY {', '.join(keys)}, _bucket"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    in_slice_max = timeline.selectExpr(
        "*",
        f"max(_next) OVER ({partition_by}, _slice ORDER BY _at, _is_fact NULLS LAST {frame}) AS _near_next",
        f"max(_own) OVER ({partition_by}, _slice ORDER BY _at DESC, _is_fact NULLS FIRST {frame}) AS _near_own",
    )
    slice_keys = [*keys, "_bucket", "_slice"]
    cross_slice_max = (
        timeline.groupBy(*slice_keys)
        .agg(
            expr("max(_next) AS _next"),
            expr("max(_own) AS _own"),
            expr("max(_is_fact) AS _has_facts"),
        )
        .selectExpr(
            *slice_keys,
            "_has_facts",
            f"max(_next) OVER ({partition_by} ORDER BY _slice {frame}) AS _far_next",
            f"max(_own) OVER ({partition_by} ORDER BY _slice DESC {frame}) AS _far_own",
        )
    )
    return join_slice_summary(
        in_slice_max.filter("_is_fact"),
        cross_slice_max.filter("_has_facts"),
        [*keys, "_bucket"],
    ).selectExpr(
        *facts.columns,
        f"greatest(_near_own, _near_next, _far_own, _far_next) AS {value_col}",
    )
