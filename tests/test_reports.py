"""Tests for reports served from stored tables and for batch job options."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    NOON,
    assert_same_table,
    line,
    order,
    run_sql,
    collect_sorted_rows,
    view,
    write_tables,
)
from tidemart.catalog import get_jobs
from tidemart.definitions import load_sql_definitions
from tidemart.operators.sequences import HOT_KEY_SETTING
from tidemart.plans import item_reports
from tidemart.plans.active_devices import dau_backfill, dau_realtime_report
from tidemart.plans.bulk_requests import bulk_detail_requests
from tidemart.plans.item_reports import detail_by_item, stats_by_item
from tidemart.plans.orders import order_wide_backfill, wide_table
from tidemart.plans.page_messages import page_messages_keyed
from tidemart.plans.trade import order_totals
from tidemart.schemas import RECORD_FIELDS
from tidemart.session import configured
from tidemart.sinks.tables import Table
from tidemart.sources.streams import BATCH_BYTES_SETTING

TODAY = "2025-02-28"
TITLES = ["Tea cup set", "tea", "Green TEA", "teapot", "Tea, tea cup", None, "ΟΔΟΣ.Α"]


@pytest.fixture(scope="module")
def tea_shop(tmp_path_factory) -> str:
    request = {"endpoint": "detailByItem", "report_date": TODAY, "item_name": "tea"}
    overrides = [
        {},
        {"report_date": "today"},
        {"item_name": "?!"},
        {"page_no": 0},
        {"page_size": 0},
    ]
    return write_tables(
        tmp_path_factory.mktemp("tea"),
        order_info=[
            order(1, 1, user_id=1),
            order(2, 2, NOON - DAY),
            order(3, 3, create_time=None),
        ],
        order_detail=[
            line(n, n, 1, sku_name=title, split_total_amount=2.0)
            for n, title in enumerate(TITLES)
        ]
        + [line(8, 8, 2, sku_name="tea"), line(9, 9, 3, sku_name="tea")],
        user_info=[{"id": 1, "gender": "F", "birthday": "2005-03-01"}],
        page_log=[view(day, "a", NOON - day * DAY) for day in range(4)],
        report_requests=[
            request | override | {"request_id": n}
            for n, override in enumerate(overrides)
        ],
    )


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory, tea_shop):
    path = str(tmp_path_factory.mktemp("wide"))
    order_wide_backfill(spark, tea_shop, path, age_date="2025-03-01")
    return wide_table(spark, path)


def get_scanned_days(report_df) -> set[str]:
    return {Path(file).parent.name.partition("=")[2] for file in report_df.inputFiles()}


def test_reports_prune_date_partitions(spark, tmp_path, tea_shop, wide):
    dau_backfill(spark, tea_shop, str(tmp_path))
    assert get_scanned_days(
        dau_realtime_report(spark, tea_shop, TODAY, str(tmp_path))
    ) == {TODAY, "2025-02-27"}
    assert get_scanned_days(stats_by_item(wide, TODAY, "tea", "gender")) == {TODAY}
    assert (
        collect_sorted_rows(
            dau_realtime_report(spark, tea_shop, "2020-01-01", str(tmp_path)), "devices"
        )
        == [(0,)] * 49
    )


def test_sales_by_gender_and_age_band(wide):
    assert collect_sorted_rows(stats_by_item(wide, TODAY, "TEA", "gender")) == [
        ("F", "女", 8.0)
    ]
    assert dict(collect_sorted_rows(stats_by_item(wide, TODAY, "cup tea", "age"))) == {
        "20岁以下": 0,
        "20到29岁": 4,
        "30岁以上": 0,
    }
    assert collect_sorted_rows(stats_by_item(wide, TODAY, "ΟΔΟΣ", "gender")) == [
        ("F", "女", 2.0)
    ]
    assert collect_sorted_rows(stats_by_item(wide, TODAY, "coffee", "age")) == []
    with pytest.raises(ValueError):
        stats_by_item(wide, TODAY, "tea", "height")


@pytest.mark.parametrize("shallow_hits", [0, 100])
def test_deep_and_shallow_pagination_return_same_rows(wide, monkeypatch, shallow_hits):
    monkeypatch.setattr(item_reports, "SHALLOW_HITS", shallow_hits)
    assert collect_sorted_rows(
        detail_by_item(wide, TODAY, "tea", 2, 2), "hit_no", "sku_name", "total"
    ) == [
        (3, "Green <em>TEA</em>", 4),
        (4, "<em>Tea</em> cup set", 4),
    ]


@pytest.mark.parametrize(
    "asked",
    [
        ("2020-01-01", "tea", 1),
        (TODAY, "tea", 2),
        (TODAY, "'; --", 1),
        (TODAY, None, 1),
    ],
)
def test_empty_pages(wide, asked):
    assert collect_sorted_rows(detail_by_item(wide, *asked)) == []


def test_invalid_requests_are_quarantined_with_reason(spark, tmp_path, tea_shop):
    assert set(
        collect_sorted_rows(
            bulk_detail_requests(spark, tea_shop, str(tmp_path)), "request_id"
        )
    ) == {(0,)}
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            Table(spark, tmp_path).read(), "request_id", "reason"
        )
    ]
    assert reasons == [
        "invalid_date",
        "invalid_keyword",
        "invalid_page_no",
        "invalid_page_size",
    ]


def test_single_day_backfill_preserves_other_days_and_null_dates(
    spark, tmp_path, tea_shop, empty
):
    order_wide_backfill(spark, tea_shop, str(tmp_path))
    backfilled_df = order_wide_backfill(spark, empty, str(tmp_path), TODAY, TODAY)
    assert collect_sorted_rows(backfilled_df, "detail_id", "create_date") == [
        (8, "2025-02-27"),
        (9, None),
    ]


def test_backfill_removes_moved_order_line_from_old_partition(spark, tmp_path):
    for offset, order_time in enumerate([NOON - DAY, NOON]):
        data_dir = write_tables(
            tmp_path / "data",
            order_info=[order(offset, 1, order_time)],
            order_detail=[line(1, 1, 1)],
        )
        day = str(order_time.date())
        assert collect_sorted_rows(
            order_wide_backfill(spark, data_dir, str(tmp_path / "wide"), day, day),
            "create_date",
        ) == [(day,)]


def test_reporting_periods_are_configurable(spark, tea_shop):
    assert collect_sorted_rows(
        order_totals(spark, tea_shop, "2025-03-01", [1, 2]), "days", "order_count"
    ) == [(1, 0), (2, 1)]
    with pytest.raises(ValueError):
        order_totals(spark, tea_shop, days=0)


@pytest.mark.parametrize(
    "name",
    [
        "dau_backfill",
        "order_wide_backfill",
        "user_dim_upsert",
        "user_dim_history",
        "order_current_state",
    ],
)
def test_job_is_idempotent(spark, tmp_path, awkward, name):
    assert_same_table(
        *(
            get_jobs()[name](spark, awkward, output=str(tmp_path)).toArrow()
            for _ in range(2)
        )
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_join_leftovers", "order_detail"),
    ],
)
def test_out_of_order_batches_do_not_change_result(
    spark, tmp_path, stored_data, name, table
):
    """Split the input table into four files, written so that the latest rows arrive first."""
    data_dir = stored_data / "sf0.01"
    for other_path in set(data_dir.iterdir()) - {data_dir / f"{table}.parquet"}:
        (tmp_path / other_path.name).symlink_to(other_path)
    rows = pq.read_table(data_dir / f"{table}.parquet").sort_by("msg_offset")
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    rows_per_file = len(rows) // 4 + 1
    for file_index in reversed(range(4)):
        pq.write_table(
            rows.slice(file_index * rows_per_file, rows_per_file),
            table_dir / f"{file_index}.parquet",
        )
    with configured(
        spark,
        {
            BATCH_BYTES_SETTING: str(
                max(file.stat().st_size for file in table_dir.iterdir())
            )
        },
    ):
        result = get_jobs()[name](spark, str(tmp_path)).toArrow()
    assert_same_table(result, run_sql(str(data_dir), load_sql_definitions()[name]))


def test_page_messages_round_trip_and_preserve_order(spark, tmp_path, awkward):
    with configured(
        spark,
        {
            HOT_KEY_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        messages = collect_sorted_rows(
            page_messages_keyed(spark, awkward, str(tmp_path))
        )
    source_rows = run_sql(
        awkward, "SELECT DISTINCT * FROM page_log ORDER BY msg_offset"
    ).to_pylist()
    shard_by_key, count_by_key = {}, {}
    for (offset, key, payload, field_count, shard, seq_no), row in zip(
        messages, source_rows, strict=True
    ):
        record = {
            field.path: row[name]
            for name, field in RECORD_FIELDS["page_log"].items()
            if row[name] is not None
        }
        count_by_key[key] = count_by_key.get(key, 0) + 1
        assert (offset, key, json.loads(payload), field_count) == (
            row["msg_offset"],
            row["mid"],
            record,
            len(record),
        )
        assert shard in range(4)
        assert (
            seq_no is None
            if key is None
            else (shard, seq_no)
            == (shard_by_key.setdefault(key, shard), count_by_key[key])
        )
    for shard in range(4):
        files = sorted(tmp_path.glob(f"*/out_shard={shard}/*.parquet"))
        offsets = [
            offset
            for file in files
            for offset in pq.ParquetFile(file).read()["msg_offset"].to_pylist()
        ]
        assert offsets and offsets == sorted(offsets)
