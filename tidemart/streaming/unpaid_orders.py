"""Alerts for orders that are neither paid nor cancelled in time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.plans.changes import extract_table_changes
from tidemart.session import cached
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.topics import BatchLog
from tidemart.sources.streams import Source, open_stream
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch, start_stream
from tidemart.streaming.time_bounds import time_fault

PAYMENT_TIMEOUT_SECONDS = 30 * 60

# An order's state is 'waiting', 'overdue', 'settled', or 'unplaced' if its insert event has not arrived yet.
ALERT_LAYOUT = TableLayout(
    key=("order_id",), partition="state", movable=True, ranged="order_id"
)


@service
def start_unpaid_orders(
    spark: SparkSession,
    source: Source,
    output: str,
    rejected: str,
    checkpoint: str,
    pay_within_seconds: int = PAYMENT_TIMEOUT_SECONDS,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain each order's payment state at ``output``; the 'overdue' partition holds the alerts.

    An alert is raised when broker time passes the deadline, and retracted if an on-time payment
    arrives late. Events with a missing or implausible timestamp are written to ``rejected``.
    """
    table = KeyedTable(spark, output, ALERT_LAYOUT)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        (max_arrival_micros,) = batch_df.selectExpr(
            "max(unix_micros(arrived_at))"
        ).collect()[0]
        clock_micros = max(table.notes.get("clock", 0), max_arrival_micros or 0)
        reject_reason = when(col("ts").isNull(), "invalid").otherwise(
            time_fault("ts", 1_000_000)
        )
        with cached(
            extract_table_changes(batch_df, "order_info").withColumn(
                "verdict", reject_reason
            )
        ) as events_df:
            BatchLog(spark, rejected, events_df.schema).append(
                events_df.filter("verdict IS NOT NULL"), batch.name
            )
            facts_df = _extract_payment_facts(events_df.filter("verdict IS NULL"))
            if not table.is_empty():
                timed_out_df = table.read(["waiting"]).filter(
                    f"deadline_ts * 1000000 < {clock_micros}"
                )
                facts_df = facts_df.union(
                    table.lookup(facts_df).union(timed_out_df).select(*facts_df.columns)
                )
            table.upsert(
                _compute_payment_states(facts_df, pay_within_seconds, clock_micros),
                {"clock": clock_micros},
            )

    return start_stream(
        open_stream(spark, source, "db_changes", checkpoint),
        write_batch,
        checkpoint,
        interval,
    )


def _extract_payment_facts(events_df: DataFrame) -> DataFrame:
    """Select order creation and settlement (payment, cancellation or deletion) events."""
    is_settlement = "op = 'D' OR op = 'U' AND order_status IN ('paid', 'cancelled')"
    return events_df.filter(f"change_type = 'insert' OR {is_settlement}").selectExpr(
        "id AS order_id",
        "if(op = 'I', struct(ts, msg_offset, user_id), NULL) AS placed",
        "if(op = 'I', NULL, ts) AS settled_ts",
    )


def _compute_payment_states(
    facts_df: DataFrame, pay_within_seconds: int, clock_micros: int
) -> DataFrame:
    state_expr = f"""CASE
        WHEN placed IS NULL THEN 'unplaced'
        WHEN settled_ts <= deadline_ts THEN 'settled'
        WHEN deadline_ts * 1000000 < {clock_micros} THEN 'overdue'
        ELSE 'waiting'
    END AS state"""
    return (
        facts_df.groupBy("order_id")
        .agg(expr("min(placed) AS placed"), expr("min(settled_ts) AS settled_ts"))
        .selectExpr("*", f"placed.ts + {int(pay_within_seconds)} AS deadline_ts")
        .selectExpr("*", state_expr)
    )


@job
def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored change events with a restart, and return the orders still unpaid after 30 minutes.

    Orders whose deadline has not passed as of the last message are returned as 'waiting'.
    """
    replay = Replay(spark, data_dir, folder)
    output = replay.path("payment-states")
    replay.run(
        partial(
            start_unpaid_orders,
            spark,
            replay.in_place("db_changes"),
            output,
            replay.path("rejected"),
        )
    )
    unpaid_df = KeyedTable(spark, output, ALERT_LAYOUT).read(["overdue", "waiting"])
    return unpaid_df.selectExpr(
        "order_id", "placed.user_id", "placed.ts AS created_ts", "deadline_ts", "state"
    )
