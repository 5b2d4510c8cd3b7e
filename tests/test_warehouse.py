"""End-to-end test of the four core jobs running concurrently. All payloads, including malformed ones, are synthetic."""

import json
from datetime import datetime

from tests.support import (
    DAY,
    HOUR,
    NOON,
    change,
    message,
    ms,
    format_timestamp,
    collect_sorted_rows,
    write_tables,
)
from tidemart.plans.consumers import consumer_lag
from tidemart.streaming.warehouse import warehouse_live_run


def entry(offset: int, device_id: str | None, hours_after_noon: int) -> dict:
    event_time = NOON + hours_after_noon * HOUR
    return message(
        offset,
        event_time,
        payload=json.dumps(
            {"common": {"mid": device_id}, "page": {}, "ts": ms(event_time)}
        ),
    )


def make_order_changes(
    offset: int, order_id: int, amount: float, event_time: datetime = NOON
) -> list[dict]:
    line_fields = {
        "sku_name": "Green tea",
        "split_total_amount": amount,
        "order_price": amount,
    }
    return [
        change(
            offset,
            "order_detail",
            "insert",
            event_time,
            id=order_id,
            order_id=order_id,
            **line_fields,
        ),
        change(
            offset + 1,
            "order_info",
            "insert",
            event_time,
            id=order_id,
            user_id=7,
            create_time=format_timestamp(event_time),
        ),
    ]


def test_reports_update_incrementally_across_dimension_change(spark, tmp_path):
    """Order 2 arrives on the second day, before its buyer is updated. The last messages are backdated by a day."""
    early_line = make_order_changes(3, 2, 20.0)[0]
    late_order = make_order_changes(90, 2, 20.0, NOON + DAY)[1]
    routes = {"order_info": "fact", "order_detail": "fact", "user_info": "dim"}
    data_dir = write_tables(
        tmp_path / "data",
        app_log=[
            entry(1, "a", 0),
            entry(2, None, 0),
            message(3, payload="{"),
            entry(98, "a", 23),
            entry(99, "b", 0),
        ],
        db_changes=[
            *make_order_changes(1, 1, 10.0),
            early_line,
            late_order,
            change(92, "user_info", "update", NOON + DAY, id="7", gender="M"),
            *make_order_changes(93, 3, 40.0, NOON + DAY),
            message(99, payload=None),
        ],
        table_routes=[
            {"table_name": table, "kind": kind} for table, kind in routes.items()
        ],
        user_info=[{"id": 7, "gender": "F", "birthday": "1990-01-01"}],
    )
    reports_df = warehouse_live_run(
        spark, data_dir, f"{tmp_path}/run", keyword="tea", days_per_step=1
    ).filter("value > 0")
    assert not spark.streams.active
    assert set(collect_sorted_rows(reports_df, "step", "day")) == {
        (0, "2025-02-28"),
        (1, "2025-03-01"),
    }
    assert collect_sorted_rows(reports_df, "step", "report", "name", "value") == [
        (0, "dauTd", "12", 1),
        (0, "dauTotal", "all", 1),
        (0, "first_page", "1", 10),
        (0, "sales_by_age", "30岁以上", 10),
        (0, "sales_by_gender", "女", 10),
        (1, "dauTd", "11", 1),
        (1, "dauTotal", "all", 1),
        (1, "dauYd", "12", 2),
        (1, "first_page", "2", 20),
        (1, "first_page", "3", 40),
        (1, "sales_by_age", "30岁以上", 20),
        (1, "sales_by_gender", "女", 20),
        (1, "sales_by_gender", "男", 40),
    ]
    lag_df = consumer_lag(spark, data_dir, f"{tmp_path}/run/warehouse/positions")
    assert collect_sorted_rows(
        lag_df, "group_id", "topic", "next_offset", "unread_rows"
    ) == [
        ("change_router", "db_changes", 100, 0),
        ("dau", "page_log", 100, 0),
        ("log_router", "app_log", 100, 0),
        ("order_wide", "order_detail", 94, 0),
        ("order_wide", "order_info", 95, 0),
    ]
