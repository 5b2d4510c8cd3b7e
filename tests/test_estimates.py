"""Test the sketch-based jobs against exact counts, with enough rows to put the sketches in estimation mode."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import combinations
from random import Random

import pytest

from tests.support import DAY, NOON, SECOND, collect_sorted_rows, view, write_tables
from tidemart.plans.estimates import (
    approx_active_devices,
    approx_category_audience_overlap,
    approx_dwell_quantiles,
    approx_top_search_terms,
)

CATEGORIES = {"1": "phones", "2": "Phones", "3": "茶", "4": None, "5": "rare"}


@pytest.fixture(scope="module")
def views() -> list[dict]:
    rng = Random(4)
    rows = []
    for offset in range(150_000):
        search_term = rng.choice(
            [f"term {int(rng.paretovariate(0.6))}", f"rare {offset}", " TERM  2 ", "  "]
        )
        item_type, item = rng.choice(
            [("keyword", search_term), *[("sku_id", rng.choice("1112234"))] * 3]
        )
        columns = {
            "channel": rng.choice(["web"] * 8 + ["Web", None]),
            "page_id": rng.choice(["detail"] * 9 + [None]),
            "last_page_id": rng.choice([None, None, ""]),
            "during_time": rng.choice(
                [int(rng.expovariate(1e-4))] * 50 + [-1, 2**62 + 1, None]
            ),
        }
        mid = rng.choice(
            [f"device {rng.randrange(80_000)}"] * 20 + ["shared"] * 8 + ["", None]
        )
        timestamp = (
            NOON - rng.choice([0, 0, 0, 1, 8, 40]) * DAY + rng.randrange(3000) * SECOND
        )
        rows.append(
            view(
                offset,
                mid,
                timestamp,
                page_item=item,
                page_item_type=item_type,
                **columns,
            )
        )
    rows += [
        view(-1, "", page_id="detail", page_item="5", channel="alone"),
        view(-2, "clockless", ts=None),
    ]
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, views) -> str:
    products = [
        {"id": int(sku), "category_name": name} for sku, name in CATEGORIES.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("traffic"),
        page_log=views + views[:20_000],
        sku_info=products,
    )


def iter_valid_views(views: list[dict]):
    for row in sorted(views, key=lambda row: row["msg_offset"]):
        if row["mid"] is not None and row["ts"] is not None:
            yield datetime.fromtimestamp(row["ts"] / 1000, UTC).date(), row


def test_active_devices(spark, views, data_dir):
    daily_devices = defaultdict(set)
    for day, row in iter_valid_views(views):
        if row.get("last_page_id") is None and day >= date(2025, 1, 25):
            daily_devices[day, row["channel"]].add(row["mid"])
    exact = defaultdict(set)
    for (day, channel), devices in daily_devices.items():
        for days in (1, 7, 30):
            for window_end in (
                day + offset * DAY
                for offset in range(days)
                if day + offset * DAY <= NOON.date()
            ):
                exact[str(window_end), days, False, channel] |= devices
                exact[str(window_end), days, True, None] |= devices
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_active_devices(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {key: len(devices) for key, devices in exact.items()}, rel=0.05
    )


def test_audience_overlap(spark, views, data_dir):
    audiences = defaultdict(set)
    for row in views:
        if (
            row["page_id"] == "detail"
            and row["mid"] is not None
            and CATEGORIES.get(row["page_item"])
        ):
            audiences[CATEGORIES[row["page_item"]]].add(row["mid"])
    estimates = collect_sorted_rows(approx_category_audience_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, *sizes in estimates:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert sizes == pytest.approx(
            [union_size, intersection_size], abs=0.05 * union_size
        )


def test_dwell_quantiles(spark, views, data_dir):
    first_dwell_by_view = {}
    for day, row in iter_valid_views(views):
        first_dwell_by_view.setdefault(
            (str(day), row["page_id"], row["mid"], row["ts"]), row.get("during_time")
        )
    groups = defaultdict(list)
    for key, dwell in first_dwell_by_view.items():
        if dwell is not None and dwell >= 0:
            groups[key[:2]].append(dwell)
    estimates = collect_sorted_rows(approx_dwell_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for day, page, size, *quantiles in estimates:
        values, tolerance = sorted(groups[day, page]), 0.01 * size + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_top_search_terms(spark, views, data_dir):
    searches = (
        row["page_item"] for row in views if row.get("page_item_type") == "keyword"
    )
    exact = Counter(" ".join(text.lower().split()) for text in searches if text.strip())
    estimates = collect_sorted_rows(approx_top_search_terms(spark, data_dir))
    size = exact.total()
    assert {term for term, count in exact.items() if count >= 0.01 * size} <= {
        row[0] for row in estimates
    }
    for term, count, total in estimates:
        assert (
            total == size
            and exact[term] >= 0.005 * size
            and abs(count - exact[term]) <= 0.0025 * size
        )
