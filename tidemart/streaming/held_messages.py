"""Buffer for order and order line messages whose join matches may still arrive.

Messages are buffered in a table instead of stream-stream join state. A stream-stream join would put
all rows of an order in one task and match every redelivery of the order with every line. With a table,
each batch runs a regular join that splits hot keys and finds one match per row.
"""

from collections.abc import Sequence
from time import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemart.functions.numbers import floor_div
from tidemart.functions.times import DAY_MS
from tidemart.plans.orders import JOIN_WINDOW_MICROS, OTHER_SIDE_SQL
from tidemart.sinks.key_spans import KeySpan
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.topics import BatchLog

LATE_MESSAGE_SCHEMA = "side STRING, order_id BIGINT, msg_offset BIGINT, arrival BIGINT"
NEVER = -(2**62)

_DAY_MICROS = DAY_MS * 1000
_LAYOUT = TableLayout(
    key=("order_id", "side", "msg_offset"), partition="day", ranged="order_id"
)


class ArrivalStats(NamedTuple):
    """A batch's statistics for one join side and arrival day. Arrival times are epoch microseconds."""

    side: str
    first_arrival: int
    last_arrival: int
    orders: KeySpan


class MessageBuffer:
    """A buffer of rows with ``side``, ``order_id``, ``msg_offset`` and ``arrival``, partitioned by arrival day.

    A partition is evicted once both streams are ``hold_micros`` past it and its last row has also been
    buffered that long in processing time, so neither downtime nor a broker clock jump evicts it early.
    Messages that arrive even later are joined with the remaining rows and logged to ``stragglers``.
    """

    def __init__(
        self, spark: SparkSession, path: str, hold_micros: int = JOIN_WINDOW_MICROS
    ):
        self.table = KeyedTable(spark, path, _LAYOUT)
        self.stragglers = BatchLog(spark, f"{path}-stragglers", LATE_MESSAGE_SCHEMA)
        self.hold_micros = hold_micros

    def rows(self, start_micros: int = NEVER, end_micros: int = -NEVER) -> DataFrame:
        """Return the buffered rows with an arrival time in ``[start_micros, end_micros)``."""
        days = (
            day
            for day in self.table.partitions()
            if start_micros // _DAY_MICROS <= int(day) <= end_micros // _DAY_MICROS
        )
        return (
            self.table.read(days)
            .filter(f"arrival >= {start_micros} AND arrival < {end_micros}")
            .drop("day")
        )

    def has_taken(self, batch_name: str) -> bool:
        """Return whether the batch is committed. ``hold`` runs last, so this implies all its output is written."""
        return self.table.notes.get("batch") == batch_name

    @staticmethod
    def intake(messages: DataFrame) -> list[ArrivalStats]:
        order_id = expr("coalesce(order_id, 0)")
        grouped = messages.groupBy(
            "side", floor_div("arrival", _DAY_MICROS).cast("string")
        )
        bounds = grouped.agg(
            F.min("arrival"), F.max("arrival"), F.min(order_id), F.max(order_id)
        )
        return [
            ArrivalStats(side, first, last, KeySpan(day, *id_range))
            for side, day, first, last, *id_range in bounds.collect()
        ]

    def clock(self, arrival_stats: Sequence[ArrivalStats] = ()) -> int:
        """Return the latest arrival time both sides have reached. A stalled side keeps the other's rows buffered."""
        return min(self._latest(arrival_stats).values())

    def partners(self, messages: DataFrame) -> DataFrame:
        """Return the buffered rows from the opposite join side that share an order id with ``messages``."""
        if self.table.is_empty():
            return messages.limit(0)
        return self.table.lookup(
            messages.selectExpr(f"{OTHER_SIDE_SQL} AS side", "order_id")
        ).drop("day")

    def hold(
        self,
        messages: DataFrame,
        arrival_stats: Sequence[ArrivalStats],
        batch_name: str,
        **metadata,
    ) -> None:
        """Buffer a batch and evict expired partitions in a single commit."""
        previous_metadata = self.table.notes
        evicted_until = previous_metadata.get("released", NEVER)
        if any(
            stats.first_arrival < evicted_until + JOIN_WINDOW_MICROS
            for stats in arrival_stats
        ):
            late_messages = messages.filter(
                f"arrival < {evicted_until + JOIN_WINDOW_MICROS}"
            )
            self.stragglers.append(
                late_messages.select("side", "order_id", "msg_offset", "arrival"),
                batch_name,
            )
            metadata["stragglers"] = (
                previous_metadata.get("stragglers", 0) + late_messages.count()
            )
        now_micros = time() * 1_000_000
        last_write_by_day = previous_metadata.get("taken", {}) | {
            stats.orders.partition: now_micros for stats in arrival_stats
        }
        cutoff_day = (self.clock(arrival_stats) - self.hold_micros) // _DAY_MICROS
        expired_days = {
            day
            for day, written_at in last_write_by_day.items()
            if int(day) < cutoff_day and now_micros - written_at > self.hold_micros
        }
        metadata |= {
            "batch": batch_name,
            "latest": self._latest(arrival_stats),
            "taken": {
                day: written_at
                for day, written_at in last_write_by_day.items()
                if day not in expired_days
            },
            "released": max(
                [evicted_until, *((int(day) + 1) * _DAY_MICROS for day in expired_days)]
            ),
        }
        rows = messages.withColumn("day", floor_div("arrival", _DAY_MICROS))
        self.table.insert(
            rows,
            metadata,
            lambda day: day in expired_days,
            [stats.orders for stats in arrival_stats],
        )

    def _latest(self, arrival_stats: Sequence[ArrivalStats]) -> dict[str, int]:
        latest_by_side = dict.fromkeys(
            ("order", "detail"), NEVER
        ) | self.table.notes.get("latest", {})
        for stats in arrival_stats:
            latest_by_side[stats.side] = max(
                latest_by_side[stats.side], stats.last_arrival
            )
        return latest_by_side
