"""Data skipping by integer key range, so that a batch reads only the relevant table parts and row groups."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidemart.sinks.tables import TablePart

_CELL_BITS = 10
_MAX_FILTER_RANGES = 32


class KeySpan(NamedTuple):
    """An inclusive key range covering some of a partition's rows. ``low`` and ``high`` are None if unknown."""

    partition: str | None
    low: int | None
    high: int | None


def compute_key_spans(
    df: DataFrame, partition: str | None, key: str | None, parts: Sequence[TablePart]
) -> list[KeySpan]:
    """Compute key spans that cover ``df``, treating null keys as 0.

    The key range of the existing ``parts`` is split into about a thousand buckets, each with its own
    span. This stops one old key in a batch of new keys from forcing a scan of the whole range between them.
    """
    key_expr = f"coalesce({key}, 0)" if key else "bigint(NULL)"
    bucket_expr = "bigint(NULL)"
    if known_ranges := _merge_spans([part for part in parts if part.low is not None]):
        low = known_ranges[0][0]
        high = known_ranges[-1][1]
        shift = max(0, (high - low).bit_length() - _CELL_BITS)
        bucket_expr = (
            f"shiftright(least(greatest({key_expr}, {low}L), {high}L), {shift})"
        )
    keys = df.selectExpr(
        f"string({partition or 'NULL'}) AS part",
        f"{bucket_expr} AS cell",
        f"{key_expr} AS value",
    )
    bucket_bounds = (
        keys.groupBy("part", "cell").agg(F.min("value"), F.max("value")).collect()
    )
    return [
        KeySpan(partition_value, low, high)
        for partition_value, _, low, high in bucket_bounds
    ]


def prune_parts_by_spans(
    parts: Sequence[TablePart], spans: Sequence[KeySpan | TablePart]
) -> list[TablePart]:
    """Return the table parts whose key range overlaps any span or is unknown."""
    if any(span.low is None for span in spans):
        return list(parts)
    ranges = _merge_spans(spans)

    def overlaps_any_span(part: TablePart) -> bool:
        index = bisect_left(ranges, part.low, key=lambda bounds: bounds[1])
        return index < len(ranges) and ranges[index][0] <= part.high

    return [
        part
        for part in parts
        if ranges and (part.low is None or overlaps_any_span(part))
    ]


def build_span_predicate(key: str | None, spans: Sequence[KeySpan]) -> Column:
    """Build a predicate that matches all keys in the spans and is small enough to push down to the file scan."""
    if not (key and spans):
        return lit(True)
    ranges = _merge_spans(spans)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_FILTER_RANGES - 1]), len(ranges)]
    predicates = (
        f"{key} >= {ranges[start][0]}L AND {key} <= {ranges[end - 1][1]}L"
        for start, end in pairwise(splits)
    )
    return expr(" OR ".join([f"{key} IS NULL", *predicates]))


def assign_key_ranges(
    parts: Sequence[TablePart], spans: Sequence[KeySpan | TablePart]
) -> list[TablePart]:
    """Set each part's key range from its partition's spans. With no spans at all, the parts are empty and dropped."""
    partition_bounds = defaultdict(list)
    for span in spans:
        partition_bounds[span.partition] += [span.low, span.high]
    part_bounds = (
        (part, partition_bounds.get(part.partition, [None])) for part in parts if spans
    )
    return [
        part if None in bounds else part._replace(low=min(bounds), high=max(bounds))
        for part, bounds in part_bounds
    ]


def _merge_spans(spans: Sequence[KeySpan | TablePart]) -> list[list[int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint ranges."""
    ranges = []
    for low, high in sorted((span.low, span.high) for span in spans):
        if ranges and low <= ranges[-1][1] + 1:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    return ranges
