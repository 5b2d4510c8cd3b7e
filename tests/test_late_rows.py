"""Test that services with default settings lose no late rows after broker timestamps jump days ahead."""

from functools import partial

from tests.support import DAY, NOON, line, ms, order, send, collect_sorted_rows, view
from tidemart.plans.active_devices import open_dau_table
from tidemart.plans.orders import wide_table
from tidemart.streaming.active_devices import start_active_devices
from tidemart.streaming.held_messages import MessageBuffer
from tidemart.streaming.join_leftovers import leftovers, start_join_leftovers
from tidemart.streaming.order_wide import start_order_wide
from tidemart.streaming.runner import Batch, read_watermark_ms

FUTURE_TIME = NOON + 9 * DAY


def replay_batches(
    tmp_path, job, initial_rows: list[dict], late_rows: list[dict]
) -> None:
    """Run the job on the initial rows, two future-dated batches, and then the late rows.

    Two batches are needed because Spark applies a watermark to late rows one batch after it advances.
    """
    future_batches = [
        [view(offset, "z", FUTURE_TIME, page_id="detail", page_item="z")]
        for offset in (50, 51)
    ]
    for batch in (initial_rows, *future_batches, late_rows):
        job(send(tmp_path / "in", "page_log", *batch))


def test_late_entry_events_count_each_device_once(spark, tmp_path, at, run):
    initial_rows = [view(1, "a"), view(9, "b")]
    late_rows = [view(60, "a"), view(8, "b"), view(61, "c")]
    replay_batches(
        tmp_path,
        lambda source: run(start_active_devices, source, at("table")),
        initial_rows,
        late_rows,
    )
    assert read_watermark_ms(spark, at("checkpoint"), Batch("", 3)) > ms(NOON)
    dau_df = open_dau_table(spark, at("table")).read(["2025-02-28"])
    assert collect_sorted_rows(dau_df, "mid", "msg_offset") == [
        ("a", 1),
        ("b", 8),
        ("c", 61),
    ]


def test_order_buffer_retention_starts_at_processing_time(
    spark, tmp_path, at, run, empty, days_pass
):
    send_orders = partial(send, tmp_path / "orders", "order_info")
    send_lines = partial(send, tmp_path / "lines", "order_detail")
    run_join = partial(
        run,
        start_order_wide,
        send_orders(order(1, 1, FUTURE_TIME)),
        send_lines(line(1, 10, 1, FUTURE_TIME)),
        empty,
        at("wide"),
    )
    send_orders(order(2, 2))
    run_join()
    send_lines(line(2, 20, 2))
    run_join()
    assert collect_sorted_rows(wide_table(spark, at("wide")).read(), "detail_id") == [
        (10,),
        (20,),
    ]

    days_pass(2)
    for late_line in (line(3, 11, 1, FUTURE_TIME), line(4, 21, 2)):
        send_lines(late_line)
        run_join()
    buffer = MessageBuffer(spark, at("checkpoint/held"))
    assert collect_sorted_rows(buffer.stragglers.read(), "side", "msg_offset") == [
        ("detail", 4)
    ]
    assert buffer.table.notes["stragglers"] == 1


def test_expired_unmatched_row_is_retracted_when_late_match_arrives(
    spark, tmp_path, at, run
):
    orders_dir = send(
        tmp_path / "orders",
        "order_info",
        order(1, 1),
        order(2, 2),
        order(3, 3, FUTURE_TIME),
    )
    lines_dir = send(tmp_path / "lines", "order_detail", line(1, 30, 3, FUTURE_TIME))
    run(start_join_leftovers, orders_dir, lines_dir, at("out"))
    send(tmp_path / "lines", "order_detail", line(2, 10, 1), line(3, 40, 4))
    run(start_join_leftovers, orders_dir, lines_dir, at("out"))
    assert collect_sorted_rows(
        leftovers(spark, at("out"), at("checkpoint")), "id", "state"
    ) == [(2, "expired"), (40, "expired")]
