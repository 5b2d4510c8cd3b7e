"""Tests that run batch jobs on small synthetic datasets and compare the output with hand-computed results."""

import json
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NOON,
    SECOND,
    app_message,
    change,
    line,
    message,
    ms,
    order,
    format_timestamp,
    collect_sorted_rows,
    view,
    write_tables,
)
from tidemart.catalog import get_jobs

TODAY, T = "2025-02-28", ms(NOON)
BUYER = {"user_id": "1", "channel": "web", "province_id": "1", "is_new": "1"}
PHONE_VIEW_FIELDS = {"page_item": "10", "during_time": 4000}

# Device a has three sessions: eight days ago, home to cart today, and checkout after a timeout. Device b bounces.
SHOP_TABLES = {
    "page_log": [
        view(1, "a", NOON - 8 * DAY, **BUYER),
        view(2, "a", **BUYER, during_time=-5),
        view(
            3,
            "a",
            NOON + MINUTE,
            **BUYER,
            **PHONE_VIEW_FIELDS,
            page_id="detail",
            last_page_id="home",
        ),
        view(
            4, "a", NOON + 31 * MINUTE, **BUYER, page_id="cart", last_page_id="detail"
        ),
        view(
            5, "a", NOON + 62 * MINUTE, **BUYER, page_id="checkout", last_page_id="cart"
        ),
        view(6, "b", user_id="2", channel="Web", province_id="007", page_id="cart"),
        view(7, "a", **BUYER),
        view(8, None, user_id="2", province_id="1", page_id="promo"),
    ],
    "order_info": [
        order(1, 1, NOON + HOUR, user_id=1, province_id=1, total_amount=99.0),
        order(
            2,
            1,
            NOON + HOUR,
            user_id=1,
            province_id=1,
            total_amount=35.0,
            feight_fee=5.0,
        ),
        order(3, 2, NOON - 2 * DAY, user_id=1, province_id=9, total_amount=7.01),
        order(4, 3, user_id=3, province_id=1),
    ],
    "order_detail": [
        line(
            1,
            1,
            1,
            NOON + HOUR - 5 * SECOND,
            sku_id=10,
            sku_name="ZUVANO 手机",
            split_total_amount=20.0,
        ),
        line(
            2,
            2,
            1,
            NOON + HOUR,
            sku_id=11,
            sku_name="zuvanox 手机",
            split_total_amount=10.0,
        ),
        line(3, 3, 2, sku_id=10, split_total_amount=7.0),
        line(4, 4, 2, NOON - DAY, sku_id=11),
        line(5, 5, None, split_total_amount=1.0),
    ],
    "user_info": [
        {
            "id": 1,
            "gender": "F",
            "birthday": "2005-02-28",
            "create_time": "2025-02-27 00:00:00",
        },
        {"id": 2, "gender": "M", "birthday": "2005-02-30"},
    ],
    "base_province": [{"id": 1, "name": "North"}, {"id": 2, "name": "South"}],
    "sku_info": [
        {"id": 10, "tm_name": "Zuvano", "category_name": "phones"},
        {"id": 11},
    ],
    "report_requests": [
        {
            "request_id": n,
            "endpoint": "statsByItem",
            "report_date": TODAY,
            "item_name": "机 手",
            "group_field": field,
        }
        for n, field in enumerate(["gender", "height"])
    ],
}

PHONE_ITEM = {"item": 10, "item_type": "sku_id"}
DISPLAY_PAYLOAD = {
    "page": {"page_id": "home"},
    "displays": [PHONE_ITEM | {"pos_id": 1}, {"item": "11", "item_type": "sku_id"}, 5],
}
RAW_TABLES = {
    "app_log": [
        app_message(1, **DISPLAY_PAYLOAD),
        app_message(2, **DISPLAY_PAYLOAD),
        app_message(
            3,
            NOON + MINUTE,
            page=PHONE_ITEM | {"page_id": "detail"},
            actions=[PHONE_ITEM | {"action_id": "cart_add"}],
        ),
        message(
            4,
            payload=f'{{"common":{{"vc":2.10}},"start":{{"loading_time":"70","open_ad_id":3}},"ts":{T}}}',
        ),
        message(
            5,
            payload=f'{{"common":{{"vc":2.1}},"page":{{}},"err":{{"error_code":0.0001}},"ts":{T}}}',
        ),
        message(6, payload=" \n"),
        message(
            7,
            payload=json.dumps({"common": {}, "page": {}}) + ',{"_end":""}]} any text',
        ),
        app_message(8, common=None, page={}),
        app_message(9, err=None, displays=[{}]),
    ],
    "db_changes": [
        change(1, "order_info", "update", NOON + MINUTE, id="1", order_status="paid"),
        change(2, "order_info", "insert", id=1, user_id=1),
        change(3, "user_info", "update", NOON + SECOND, id=1, gender="M"),
        change(4, "order_info", "insert", NOON + SECOND, id=2, user_id=1),
        change(5, "user_info", "insert"),
        change(
            6,
            "order_detail",
            "insert",
            id=1,
            sku_id=10,
            sku_num=9,
            create_time=format_timestamp(NOON),
        ),
        change(
            7,
            "order_detail",
            "insert",
            id=1,
            sku_id=10,
            sku_num=2,
            create_time=format_timestamp(NOON),
        ),
        change(8, "order_info", "table-alter"),
        message(9, payload="[]"),
    ],
    "table_routes": [
        {"table_name": "order_info", "kind": "fact"},
        {"table_name": "user_info", "kind": "dim"},
    ],
    "user_info": SHOP_TABLES["user_info"],
    "sku_info": SHOP_TABLES["sku_info"],
}

# Device x logs 61 page views in one minute. It is shared by two users, one of whom also uses device y.
BURST_VIEWS = [
    view(n, "x", NOON + n * SECOND, user_id=f"{1 + n % 2}") for n in range(61)
]
DEVICE_TABLES = {
    "page_log": [*BURST_VIEWS, view(99, "y", user_id="2")],
    "user_info": SHOP_TABLES["user_info"],
}
INPUTS = {"shop": SHOP_TABLES, "raw": RAW_TABLES, "devices": DEVICE_TABLES}


class Example(NamedTuple):
    tables: str
    columns: str
    rows: list[tuple]
    where: str = "true"


EXAMPLES = {
    "visit_sessions": Example(
        "shop",
        "mid session_no start_ts entry_page exit_page views dwell_ms",
        [
            ("a", 1, ms(NOON - 8 * DAY), "home", "home", 1, 0),
            ("a", 2, T, "home", "cart", 3, 4000),
            ("a", 3, ms(NOON + 62 * MINUTE), "checkout", "checkout", 1, 0),
            ("b", 1, T, "cart", "cart", 1, 0),
        ],
    ),
    "page_flow": Example(
        "shop",
        "step source_page target_page moves",
        [
            (1, "cart", "(exit)", 1),
            (1, "checkout", "(exit)", 1),
            (1, "home", "detail", 1),
            (2, "detail", "cart", 1),
            (3, "cart", "(exit)", 1),
        ],
        "days = 7",
    ),
    "conversion_funnel": Example(
        "shop",
        "stage users viewers rate",
        [(1, 1, 1, None), (2, 1, 1, 1), (3, 1, 2, 1), (4, 1, 1, 1), (5, 0, 0, 0)],
        "days = 1",
    ),
    "daily_pv_uv": Example(
        "shop",
        "dt page_views visitors users",
        [("2025-02-20", 1, 1, 1), (TODAY, 5, 2, 2)],
    ),
    "new_vs_returning_visits": Example(
        "shop",
        "visitor_type sessions bounce_pct avg_seconds",
        [("new", 2, 50, 2), ("old", 1, 100, 0)],
        "days = 1",
    ),
    "channel_traffic_bounce": Example(
        "shop",
        "channel sessions page_views bounces",
        [("Web", 1, 1, 1), ("web", 3, 5, 2)],
        "days = 30",
    ),
    "dau_breakdown": Example(
        "shop",
        "attribute_value share",
        [("F", 0.5), ("F", 1), ("M", 0.5)],
        "attribute = 'user_gender'",
    ),
    "device_retention_cohorts": Example(
        "shop",
        "cohort_dt day_no rate",
        [("2025-02-20", 0, 1), ("2025-02-20", 8, 1), (TODAY, 0, 1)],
        "retained > 0",
    ),
    "rolling_active_devices": Example(
        "shop",
        "dau wau mau first_seen came_back lapsed",
        [(0, 0, 1, 0, 0, 1), (2, 2, 2, 1, 1, 0)],
        "dt > '2025-02-26'",
    ),
    "new_device_flag_repair": Example(
        "shop", "msg_offset first_dt", [(1, "2025-02-20")], "is_new_fixed = '1'"
    ),
    "dau_order_conversion": Example(
        "shop",
        "province_id devices converted_users orders order_amount",
        [(1, 1, 1, 2, 35), (None, 1, 0, 0, 0)],
        f"dt = '{TODAY}'",
    ),
    "order_channel_attribution": Example(
        "shop",
        "order_id channel lag_ms",
        [(1, "web", 3_600_000), (2, "web", 6 * 86_400_000), (3, None, None)],
    ),
    "product_view_to_order": Example("shop", "sku_id viewers converted", [(10, 1, 1)]),
    "order_unmatched_audit": Example(
        "shop",
        "side id reason",
        [
            ("detail", 3, "too_late"),
            ("detail", 5, "no_partner"),
            ("order", 3, "no_partner"),
        ],
    ),
    "order_join_delay_profile": Example(
        "shop",
        "first_side bucket amount max_gap_ms",
        [
            ("detail", "5s", 20, 5000),
            ("order", "24h", 0, 86_400_000),
            ("order", "5s", 10, 0),
            ("order", "over_24h", 7, 172_800_000),
        ],
    ),
    "order_amount_reconciliation": Example(
        "shop", "order_id lines expected_cents difference_cents", [(2, 2, 700, 1)]
    ),
    "order_backfill_gaps": Example(
        "shop",
        "create_date lines missing outdated missing_amount",
        [("2025-02-26", 2, 1, 0, 7), (TODAY, 2, 0, 0, 0)],
    ),
    "dimension_miss_audit": Example(
        "shop",
        "source lookup_key problem facts",
        [
            ("order_info", "3", "not_found", 1),
            ("order_info", "9", "not_found", 1),
            ("page_log", "007", "not_found", 1),
            ("page_log", "2", "bad_birthday", 2),
        ],
    ),
    "sales_cube": Example(
        "shop",
        "rolled_up province_id age_band lines orders buyers amount",
        [
            (10, 1, "20_to_29", 2, 1, 1, 30),
            (10, 9, "20_to_29", 2, 1, 1, 7),
            (15, None, None, 4, 2, 1, 37),
        ],
        "rolled_up IN (10, 15)",
    ),
    "orders_by_province": Example(
        "shop",
        "province_name order_count order_amount",
        [("North", 2, 35), ("South", 0, 0), (None, 1, 7.01)],
        "days = 7",
    ),
    "top_brands": Example(
        "shop",
        "days order_count repeat_buyers amount",
        [(1, 1, 0, 20), (7, 2, 1, 27), (30, 2, 1, 27)],
    ),
    "category_share": Example(
        "shop",
        "position category_name share",
        [(1, "phones", 0.5), (8, "其他", 0.5)],
        "days = 7",
    ),
    "user_totals": Example(
        "shop",
        "days user_total new_users buyer_total new_buyers",
        [(1, 2, 0, 2, 1), (7, 2, 1, 2, 2), (30, 2, 1, 2, 2)],
    ),
    "paying_user_share": Example(
        "shop", "user_type share", [("not_paying", 0.5), ("paying", 0.5)], "days = 1"
    ),
    "item_stats_by_gender": Example("shop", "name value", [("女", 20)]),
    "item_stats_by_age_band": Example(
        "shop", "name value", [("20到29岁", 20), ("20岁以下", 0), ("30岁以上", 0)]
    ),
    "item_detail_page": Example(
        "shop",
        "sku_name total_amount total",
        [("<em>ZUVANO</em> <em>手</em><em>机</em>", 35, 1)],
    ),
    "bulk_stats_requests": Example("shop", "request_id name value", [(0, "女", 30)]),
    "keyword_sales_index": Example(
        "shop",
        "token lines orders",
        [("zuvano", 1, 1), ("zuvanox", 1, 1), ("手", 2, 1), ("机", 2, 1)],
    ),
    "products_bought_together": Example(
        "shop", "sku_id other_sku_id together lift", [(10, 11, 2, 1), (11, 10, 2, 1)]
    ),
    "frequent_product_sets": Example(
        "shop", "sku_ids baskets support", [("10,11", 2, 1)]
    ),
    "crawler_devices": Example(
        "devices", "mid peak_burst peak_ts views users", [("x", 60, T + 59_000, 61, 2)]
    ),
    "device_user_identities": Example(
        "devices", "node_id identity_id devices users", [(n, 1, 2, 2) for n in "12xy"]
    ),
    "log_page_rows": Example(
        "raw",
        "msg_offset page_item ts",
        [(1, None, T), (2, None, T), (3, "10", T + 60_000)],
    ),
    "log_display_rows": Example(
        "raw",
        "item_no display_item display_pos_id",
        [(1, "10", "1"), (2, "11", None), (3, None, None)],
        "msg_offset > 1",
    ),
    "log_action_rows": Example(
        "raw",
        "msg_offset action_id action_item action_ts",
        [(3, "cart_add", "10", None)],
    ),
    "log_start_rows": Example(
        "raw",
        "version_code loading_time_ms open_ad_id open_ad_ms",
        [("2.10", 70, "3", None)],
    ),
    "log_error_rows": Example(
        "raw", "error_code payload", [("0.0001", RAW_TABLES["app_log"][4]["payload"])]
    ),
    "log_dead_letters": Example(
        "raw",
        "msg_offset reason",
        [(6, "empty"), (7, "not_object"), (8, "no_common"), (9, "no_content")],
    ),
    "app_errors_by_version": Example(
        "raw",
        "version_code messages errors",
        [("2.1", 1, 1), ("2.10", 1, 0), (None, 3, 0)],
    ),
    "app_start_latency": Example(
        "raw", "version_code starts p99_ms ad_starts ad_skips", [("2.10", 1, 70, 1, 0)]
    ),
    "display_click_through": Example(
        "raw", "pos_id impressions clicked", [("1", 1, 1), (None, 1, 0)]
    ),
    "product_daily_summary": Example(
        "raw",
        "sku_id displays views cart_adds lines units amount",
        [(10, 1, 1, 1, 1, 2, 0), (11, 1, 0, 0, 0, 0, 0)],
    ),
    "change_unrouted_audit": Example(
        "raw",
        "outcome messages",
        [("ignored_type", 1), ("no_id", 1), ("unlisted_table", 2), ("unreadable", 1)],
        "outcome <> 'routed'",
    ),
    "order_user_as_of": Example(
        "raw", "gender origin stale", [("F", "stored", True), ("M", "change", False)]
    ),
    "order_milestones": Example(
        "raw", "order_id pay_seconds ship_seconds", [(1, 60, None), (2, None, None)]
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in INPUTS.items()
    }

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = get_jobs()[name](spark.newSession(), data_dirs[example.tables])
        return collect_sorted_rows(
            result_df.filter(example.where), *example.columns.split()
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_example, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].rows
