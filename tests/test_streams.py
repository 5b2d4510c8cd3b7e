"""Tests for streaming-specific behavior: crash recovery, checkpoint loss, late data and dimension updates."""

import json
from functools import partial

import pytest

from tests.support import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    change,
    crash_after,
    line,
    message,
    order,
    send,
    collect_sorted_rows,
    view,
    write_tables,
)
from tidemart.plans.active_devices import dau_backfill, open_dau_table
from tidemart.plans.app_log import (
    ACTION_TOPIC,
    DISPLAY_TOPIC,
    ERROR_TOPIC,
    PAGE_TOPIC,
    START_TOPIC,
)
from tidemart.plans.orders import wide_table
from tidemart.sinks.keyed import KeyedTable
from tidemart.sinks.topics import DEAD_LETTER_TOPIC, BatchLog, FolderTopics
from tidemart.sources.dimensions import DimensionStore
from tidemart.streaming.active_devices import (
    open_counter_table,
    open_stage_log,
    start_active_devices,
)
from tidemart.streaming.change_router import start_change_router
from tidemart.streaming.held_messages import MessageBuffer
from tidemart.streaming.join_leftovers import (
    UNMATCHED_SCHEMA,
    leftovers,
    start_join_leftovers,
)
from tidemart.streaming.log_router import start_log_router
from tidemart.streaming.order_wide import start_order_wide
from tidemart.streaming.province_sales import TOTALS_LAYOUT, start_province_sales
from tidemart.streaming.unpaid_orders import ALERT_LAYOUT, start_unpaid_orders


def test_log_router_writes_flattened_records_exactly_once_after_crash(
    spark, tmp_path, at, run
):
    full_event = {
        "common": {"mid": "m", "uid": None},
        "page": {"page_id": "home", "source_type": "ad"},
        "displays": [{"item": 7}],
        "actions": [{"ts": "4"}],
        "start": {"loading_time": 9},
        "ts": 5,
    }
    error_payload = '{"err": {},  "page": {}}'
    payloads = [json.dumps(full_event), error_payload, "{cut"]
    source = send(
        tmp_path / "in",
        "app_log",
        *(message(n, payload=payload) for n, payload in enumerate(payloads)),
    )
    with crash_after(FolderTopics, "publish"):
        run(start_log_router, source, at("topics"))
    run(start_log_router, source, at("topics"))

    published_rows = collect_sorted_rows(
        FolderTopics(spark, at("topics")).read(), "topic", "payload"
    )
    payload_by_topic = dict(published_rows)
    assert len(published_rows) == 6
    assert (
        payload_by_topic.pop(ERROR_TOPIC),
        payload_by_topic.pop(DEAD_LETTER_TOPIC),
    ) == (error_payload, "{cut")
    expected_page = {"mid": "m", "page_id": "home", "sourceType": "ad", "ts": 5}
    assert {
        topic: json.loads(payload) for topic, payload in payload_by_topic.items()
    } == {
        PAGE_TOPIC: expected_page,
        DISPLAY_TOPIC: expected_page | {"display_item": "7"},
        ACTION_TOPIC: expected_page | {"action_ts": 4},
        START_TOPIC: {"mid": "m", "loading_time_ms": 9, "ts": 5},
    }


@pytest.mark.parametrize("history", [False, True])
def test_change_router_recovers_from_crash_between_sink_writes(
    spark, tmp_path, at, run, history
):
    routes = [{"table_name": "coupon_use", "kind": kind} for kind in ("fact", "dim")]
    routes_path = (
        f"{write_tables(tmp_path / 'data', table_routes=routes)}/table_routes.parquet"
    )
    events = (
        change(1, "coupon_use", "insert", id=7),
        change(2, "coupon_use", "delete", id="7"),
        message(3, payload="?"),
    )
    source = send(tmp_path / "in", "db_changes", *events)
    run_router = partial(
        run, start_change_router, source, routes_path, at("topics"), at("store")
    )
    with crash_after(DimensionStore, "upsert"):
        run_router(history=history)
    run_router(history=history)
    assert collect_sorted_rows(
        FolderTopics(spark, at("topics")).read(), "msg_offset", "topic"
    ) == [
        (1, "DWD_COUPON_USE_I_1018"),
        (2, "DWD_COUPON_USE_D_1018"),
        (3, DEAD_LETTER_TOPIC),
    ]
    stored_rows = collect_sorted_rows(
        DimensionStore.open(spark, at("store")).table.read(), "msg_offset", "op"
    )
    assert stored_rows == ([(1, "I"), (2, "D")] if history else [(2, "D")])


@pytest.mark.parametrize(
    "last_write",
    [(BatchLog, "append"), (KeyedTable, "accumulate"), (KeyedTable, "insert")],
)
def test_dau_table_counters_and_stage_metrics_stay_consistent(
    spark, tmp_path, at, run, last_write
):
    """The second file contains a page view with a lower offset, which replaces the one already counted."""
    source = send(
        tmp_path / "in",
        "page_log",
        view(5, "a"),
        view(6, "b"),
        view(7, "b", last_page_id=""),
    )
    run_dau = partial(
        run,
        start_active_devices,
        source,
        at("table"),
        metrics=at("stages"),
        counters=at("counters"),
    )
    with crash_after(*last_write):
        run_dau()
    run_dau()
    send(
        tmp_path / "in",
        "page_log",
        view(1, "a", NOON + HOUR),
        view(8, "b", NOON - HOUR),
    )
    run_dau()
    assert collect_sorted_rows(
        open_dau_table(spark, at("table")).read(), "mid", "hr"
    ) == [("a", "13"), ("b", "12")]
    assert collect_sorted_rows(
        open_counter_table(spark, at("counters")).read(), "hr", "devices"
    ) == [("12", 1), ("13", 1)]
    stage_totals_df = (
        open_stage_log(spark, at("stages"))
        .read()
        .groupBy()
        .sum("rows_in", "entry_rows", "first_visits")
    )
    assert collect_sorted_rows(stage_totals_df) == [(5, 4, 2)]


@pytest.mark.parametrize("small_bytes", [0, 1 << 30])
def test_each_batch_reads_current_dimension_snapshot(
    spark, tmp_path, at, run, monkeypatch, small_bytes
):
    monkeypatch.setattr(
        "tidemart.sources.dimensions.SMALL_DIMENSION_BYTES", small_bytes
    )
    for offset, gender in enumerate("FM"):
        dimensions_dir = write_tables(
            tmp_path / "data", user_info=[{"id": 7, "gender": gender}]
        )
        source = send(
            tmp_path / "in", "page_log", view(offset, f"device {offset}", user_id="7")
        )
        run(start_active_devices, source, at("table"), dimensions=dimensions_dir)
        orders = send(
            tmp_path / "orders", "order_info", order(offset, offset, user_id=7)
        )
        lines = send(tmp_path / "lines", "order_detail", line(offset, offset, offset))
        run(
            start_order_wide,
            orders,
            lines,
            dimensions_dir,
            at("wide"),
            checkpoint="order job",
        )
    assert collect_sorted_rows(
        wide_table(spark, at("wide")).read(), "detail_id", "user_gender"
    ) == [(0, "F"), (1, "M")]
    assert collect_sorted_rows(
        open_dau_table(spark, at("table")).read(), "mid", "user_gender"
    ) == [("device 0", "F"), ("device 1", "M")]


def test_replay_after_checkpoint_loss_preserves_backfill(spark, tmp_path, at, run):
    views = [
        view(1, "a"),
        view(2, "a", NOON - HOUR),
        view(3, "a", NOON - DAY),
        view(4, "a", NOON - DAY - HOUR),
    ]
    source = send(tmp_path / "in", "page_log", *views)
    run(start_active_devices, source, at("table"))
    dau_backfill(
        spark,
        write_tables(tmp_path / "data", page_log=views),
        at("table"),
        "2025-02-28",
        "2025-02-28",
    )
    run(start_active_devices, source, at("table"), checkpoint="another")
    dau_df = open_dau_table(spark, at("table")).read()
    assert collect_sorted_rows(dau_df, "dt", "hr", "corrected") == [
        ("2025-02-27", "12", False),
        ("2025-02-28", "11", True),
    ]


@pytest.mark.parametrize(
    "last_write", [(KeyedTable, "upsert"), (MessageBuffer, "hold")]
)
def test_orders_and_lines_join_within_one_day_window(
    spark, tmp_path, at, run, empty, last_write
):
    orders = send(tmp_path / "orders", "order_info", order(1, 1), order(2, 3))
    lines = send(tmp_path / "lines", "order_detail", line(1, 20, 2), line(2, 30, 3))
    run_join = partial(run, start_order_wide, orders, lines, empty, at("wide"))
    run_join()
    send(
        tmp_path / "orders",
        "order_info",
        order(3, 2, NOON + DAY),
        order(4, 3, NOON + DAY),
    )
    send(
        tmp_path / "lines",
        "order_detail",
        line(3, 10, 1, NOON + DAY),
        line(4, 11, 1, NOON + DAY + MICROSECOND),
    )
    with crash_after(*last_write):
        run_join()
    run_join()
    table = wide_table(spark, at("wide"))
    assert collect_sorted_rows(table.read(["2025-02-28"]), "detail_id") == [(10,)]
    assert collect_sorted_rows(table.read(["2025-03-01"]), "detail_id") == [
        (20,),
        (30,),
    ]


def test_join_handles_frequently_resent_order_alongside_regular_orders(
    spark, tmp_path, at, run, empty
):
    daily_versions = [
        order(day, 1, NOON + day * DAY, total_amount=float(day)) for day in range(12)
    ]
    orders = send(
        tmp_path / "orders",
        "order_info",
        *daily_versions,
        order(20, 2, total_amount=99.0),
    )
    hot_order_lines = [
        line(1, 10, 1),
        line(2, 11, 1, NOON + 5 * DAY - MICROSECOND),
        line(3, 12, 1, NOON + 20 * DAY),
    ]
    lines = send(tmp_path / "lines", "order_detail", *hot_order_lines, line(4, 20, 2))
    run(start_order_wide, orders, lines, empty, at("wide"))
    wide_df = wide_table(spark, at("wide")).read()
    assert collect_sorted_rows(wide_df, "detail_id", "total_amount") == [
        (10, 1.0),
        (11, 5.0),
        (20, 99.0),
    ]


def test_unmatched_rows_expire_only_after_both_streams_advance(
    spark, tmp_path, at, run, days_pass
):
    orders = send(
        tmp_path / "orders",
        "order_info",
        order(1, 1),
        order(2, 2),
        order(3, 3, NOON + 5 * DAY),
    )
    lines = send(tmp_path / "lines", "order_detail", line(1, 20, 2))
    expired_log = BatchLog(spark, at("out"), UNMATCHED_SCHEMA)
    run(start_join_leftovers, orders, lines, at("out"))
    assert collect_sorted_rows(expired_log.read()) == []
    days_pass(5)
    send(tmp_path / "lines", "order_detail", line(2, 40, None, NOON + 5 * DAY))
    with crash_after(BatchLog, "append"):
        run(start_join_leftovers, orders, lines, at("out"))
    run(start_join_leftovers, orders, lines, at("out"))
    assert collect_sorted_rows(expired_log.read(), "id") == [(1,)]
    unmatched_df = leftovers(spark, at("out"), at("checkpoint"))
    assert collect_sorted_rows(unmatched_df, "id", "state") == [
        (1, "expired"),
        (3, "waiting"),
        (40, "waiting"),
    ]
    assert collect_sorted_rows(
        MessageBuffer(spark, at("checkpoint/held")).rows(), "id"
    ) == [(3,), (40,)]


def test_resent_order_moves_sales_to_new_province_exactly_once(
    spark, tmp_path, at, run
):
    source = send(
        tmp_path / "in", "order_info", order(2, 1, province_id=1, total_amount=1.15)
    )
    run(start_province_sales, source, at("out"))
    send(
        tmp_path / "in",
        "order_info",
        order(3, 1, province_id=2, total_amount=2.0),
        order(1, 1, province_id=9),
    )
    with crash_after(KeyedTable, "accumulate"):
        run(start_province_sales, source, at("out"))
    run(start_province_sales, source, at("out"))
    totals_df = KeyedTable(spark, at("out"), TOTALS_LAYOUT).read()
    assert collect_sorted_rows(
        totals_df, "province_id", "order_count", "amount_cents"
    ) == [(1, 0, 0), (2, 1, 200)]


def test_unpaid_alert_fires_on_timeout_and_is_retracted_by_late_payment(
    spark, tmp_path, at, run
):
    payment = change(
        4, "order_info", "update", NOON + MINUTE, id=1, order_status="paid"
    )
    steps = [
        (
            change(1, "order_info", "insert", id=1)
            | {"arrived_at": NOON + 30 * MINUTE},
            "waiting",
        ),
        (message(3, NOON + 30 * MINUTE + MICROSECOND), "overdue"),
        (payment | {"arrived_at": NOON + HOUR}, "settled"),
    ]
    for event, expected_state in steps:
        run(
            start_unpaid_orders,
            send(tmp_path / "in", "db_changes", event),
            at("out"),
            at("rejected"),
        )
        assert collect_sorted_rows(
            KeyedTable(spark, at("out"), ALERT_LAYOUT).read(), "order_id", "state"
        ) == [(1, expected_state)]
