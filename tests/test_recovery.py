"""Test job restart, takeover, CDC and repair on synthetic rows with hand-computed expected results."""

from datetime import UTC, datetime
from functools import partial

from tests.support import (
    DAY,
    HOUR,
    MICROSECOND,
    NOON,
    app_message,
    change,
    crash_after,
    line,
    order,
    make_saved_offset,
    send,
    format_timestamp,
    collect_sorted_rows,
    view,
    write_tables,
)
from tidemart.plans.active_devices import dau_backfill_gaps, open_dau_table
from tidemart.plans.dimension_repair import late_dimension_repair
from tidemart.plans.orders import wide_table
from tidemart.sinks.topics import BatchLog, FolderTopics
from tidemart.streaming import order_wide
from tidemart.streaming.active_devices import dau_restart_from_sink
from tidemart.streaming.change_router import change_router_live_routes
from tidemart.streaming.order_changes import OrderMirror, start_order_mirror
from tidemart.streaming.runner import finish
from tidemart.streaming.takeover import (
    log_resume_from_saved_offsets,
    warehouse_takeover,
)
from tidemart.streaming.warehouse import dau_live_dimensions

OTHER_SHARD = {"shard": 1}


def routes(**kind_by_table: str) -> list[dict]:
    return [
        {"table_name": table, "kind": kind} for table, kind in kind_by_table.items()
    ]


def test_log_resumes_from_saved_offsets_and_restart_emits_nothing(spark, tmp_path, at):
    data_dir = write_tables(
        tmp_path / "data",
        app_log=[
            app_message(1),
            app_message(3, err={}),
            app_message(5),
            app_message(7) | OTHER_SHARD,
        ],
        consumer_offsets=[
            make_saved_offset("app_log", *row)
            for row in [("log_router", 3), ("log_router", 9, 2), ("other", 0)]
        ],
    )
    shard_stats = collect_sorted_rows(
        log_resume_from_saved_offsets(spark, data_dir, at("run"))
    )
    assert shard_stats == [
        (0, 3, 2, 1, 3, 6),
        (1, None, 0, 0, None, 8),
        (2, 9, 0, 0, None, 9),
    ]
    assert (tmp_path / "run/checkpoints/1/commits/0").exists()
    assert collect_sorted_rows(
        BatchLog(spark, at("run/log"), "msg_offset BIGINT").read()
    ) == [(3,), (5,)]


def test_order_join_resumes_without_reprocessing_rows(spark, tmp_path, monkeypatch):
    input_row_counts = []

    def finish_and_count(query) -> None:
        finish(query)
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )

    monkeypatch.setattr(order_wide, "finish", finish_and_count)
    late_line = line(13, 12, 1, NOON + 2 * DAY)
    data_dir = write_tables(
        tmp_path,
        order_info=[order(1, 1), order(11, 2)],
        order_detail=[
            line(1, 10, 1),
            line(2, 20, 2),
            line(11, 11, 1),
            line(12, 21, 2),
            late_line,
        ],
        consumer_offsets=[
            make_saved_offset(topic, "order_wide", 10)
            for topic in ("order_info", "order_detail")
        ],
    )
    states = collect_sorted_rows(
        order_wide.order_join_restart(spark, data_dir), "detail_id", "state"
    )
    assert states == [
        (10, "before"),
        (11, "order_waited"),
        (20, "detail_waited"),
        (21, "after"),
    ]
    assert input_row_counts == [3, 4]


def test_restart_without_state_preserves_existing_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        page_log=[
            view(1, "a", NOON - HOUR) | OTHER_SHARD,
            view(2, "a"),
            view(6, "b"),
            view(5, "b", NOON + HOUR),
        ],
        consumer_offsets=[make_saved_offset("page_log", "dau", 3)],
    )
    dau_rows = collect_sorted_rows(dau_restart_from_sink(spark, data_dir))
    assert dau_rows == [
        ("2025-02-28", "a", "12", 2, 1),
        ("2025-02-28", "b", "13", 5, 2),
    ]
    assert collect_sorted_rows(dau_backfill_gaps(spark, data_dir)) == [
        ("2025-02-28", 2, 1, 1)
    ]


def test_route_update_applies_from_its_effective_time(spark, tmp_path):
    updated_at = datetime(2025, 3, 4, tzinfo=UTC)
    events = [
        (table, ts)
        for ts in (updated_at - MICROSECOND, updated_at)
        for table in ("coupon_use", "payment_info")
    ]
    changes = [
        change(n, table, "insert", ts, id=n) for n, (table, ts) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path, db_changes=changes, table_routes=routes(coupon_use="fact")
    )
    assert collect_sorted_rows(change_router_live_routes(spark, data_dir)) == [
        ("DWD_COUPON_USE_I_1018", "before", 1, 0, 0),
        ("DWD_PAYMENT_INFO_I_1018", "after", 1, 3, 3),
    ]


def test_all_four_jobs_resume_from_saved_offsets_and_commit_new_ones(
    spark, tmp_path, at
):
    group_by_topic = {
        "app_log": "log_router",
        "db_changes": "change_router",
        "page_log": "dau",
    }
    group_by_topic |= dict.fromkeys(["order_info", "order_detail"], "order_wide")
    data_dir = write_tables(
        tmp_path / "data",
        app_log=[
            app_message(1, page={}),
            app_message(2, page={}, displays=[{}]),
            app_message(9, err={}) | OTHER_SHARD,
        ],
        db_changes=[change(offset, "user_info", "update", id=7) for offset in (2, 9)],
        page_log=[
            view(1, "a"),
            view(2, "a"),
            view(2, "a"),
            view(9, "a", last_page_id="home"),
        ],
        order_info=[order(1, 1), order(9, 2)],
        order_detail=[line(2, 20, 2), line(3, 21, 2), line(9, 10, 1)],
        table_routes=routes(user_info="dim"),
        consumer_offsets=[
            make_saved_offset(topic, group_id, 2)
            for topic, group_id in [*group_by_topic.items(), ("app_log", "dau")]
        ],
    )
    assert collect_sorted_rows(warehouse_takeover(spark, data_dir, at("run"))) == [
        ("change_router", "db_changes", 0, 2, 2, 1, 10),
        ("dau", "page_log", 0, 2, 2, 1, 10),
        ("log_router", "app_log", 0, 2, 1, 2, 3),
        ("log_router", "app_log", 1, None, 0, 0, 10),
        ("order_wide", "order_detail", 0, 2, 3, 2, 10),
        ("order_wide", "order_info", 0, 2, 1, 2, 10),
    ]
    assert (
        collect_sorted_rows(FolderTopics(spark, at("run/log-topics")).read(), "msg_key")
        == [(None,)] * 2
    )


def test_visit_uses_latest_dimension_change_that_arrived_strictly_before_it(
    spark, tmp_path
):
    event_times = [NOON, NOON + MICROSECOND, NOON + 4 * HOUR]
    data_dir = write_tables(
        tmp_path,
        app_log=[
            app_message(n, ts, common={"mid": f"{n}", "uid": 7}, page={})
            for n, ts in enumerate(event_times)
        ],
        db_changes=[
            change(2, "user_info", "update", id=7, gender="M", birthday="2000-03-01"),
            change(1, "user_info", "update", NOON + HOUR, id=7, gender="U"),
        ],
        table_routes=routes(user_info="dim"),
        user_info=[{"id": 7, "gender": "F"}],
    )
    assert collect_sorted_rows(
        dau_live_dimensions(spark, data_dir), "dt", "hr", "user_gender", "user_age"
    ) == [
        ("2025-02-28", "20", "F", None),
        ("2025-02-28", "20", "M", "24"),
        ("2025-03-01", "00", "M", "25"),
    ]


def test_wide_table_handles_delete_stale_update_and_reinsert(spark, tmp_path, at, run):
    initial_tables = {
        "order_info": [order(1, 1), order(2, 2)],
        "order_detail": [line(1, 10, 1), line(2, 20, 2)],
    }
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    run_mirror = partial(run, start_order_mirror, at("in"), data_dir, at("wide"))

    def collect_order_lines() -> list[tuple]:
        return collect_sorted_rows(
            wide_table(spark, at("wide")).read(),
            "detail_id",
            "create_date",
            "order_status",
        )

    deletes = change(1, "order_info", "delete", id=1), change(
        2, "order_detail", "delete", id=20
    )
    send(tmp_path / "in", "db_changes", *deletes)
    with crash_after(OrderMirror, "apply"):
        run_mirror()
    assert collect_order_lines() == []
    tomorrow = NOON + DAY
    reinsert = change(
        3,
        "order_info",
        "insert",
        tomorrow,
        id=1,
        order_status="paid",
        create_time=format_timestamp(tomorrow),
    )
    send(
        tmp_path / "in",
        "db_changes",
        reinsert,
        change(4, "order_detail", "update", NOON - HOUR, id=20, order_id=2),
    )
    run_mirror()
    assert collect_order_lines() == [(10, "2025-03-01", "paid")]


def test_repair_backfills_only_late_arriving_dimensions(spark, tmp_path, at):
    data_dir = write_tables(
        tmp_path / "data",
        page_log=[
            view(1, "a", user_id="8", province_id="35"),
            view(2, "a", NOON - DAY, user_id="7"),
        ],
        order_info=[order(1, 1, user_id=7, province_id=35)],
        order_detail=[line(1, 10, 1)],
        user_info=[{"id": 7}],
        db_changes=[
            *(
                change(
                    user,
                    "user_info",
                    "insert",
                    id=user,
                    gender="M",
                    birthday="2000-01-01",
                )
                for user in (7, 8)
            ),
            change(
                9, "base_province", "insert", id="35", name="New", iso_3166_2="XX-1"
            ),
        ],
    )
    expected = [
        ("dau", "2025-02-27", "a", None, None, 0),
        ("dau", "2025-02-28", "a", "M", "New", 2),
        ("order", "2025-02-28", "10", None, "New", 1),
    ]
    assert (
        collect_sorted_rows(late_dimension_repair(spark, data_dir, at("tables")))
        == expected
    )
    assert collect_sorted_rows(
        open_dau_table(spark, at("tables/active-devices")).read(["2025-02-28"]),
        "user_age",
    ) == [("25",)]
    assert collect_sorted_rows(
        wide_table(spark, at("tables/order-wide")).read(), "province_3166_2_code"
    ) == [("XX-1",)]
    files = set((tmp_path / "tables").rglob("*"))
    assert sum(file.name == "dt=2025-02-27" for file in files) == 1
    assert (
        collect_sorted_rows(late_dimension_repair(spark, data_dir, at("tables")))
        == expected
    )
    assert set((tmp_path / "tables").rglob("*")) == files
