"""Small edge-case tables. All data is synthetic, including the corrupt payloads.

Values are drawn from short lists so that ties, duplicates and time boundaries are common. The data
is skewed: one device, one user and one order each account for about a third of their table. Broker
timestamps are out of order.
"""

import json
from datetime import datetime
from random import Random

from tests.support import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    SECOND,
    ms,
    format_timestamp,
)

DEVICES = ["hot"] * 6 + ["a", "A", "b", "c", "d", "e", "f", "", " ", "设备", None]
USER_IDS = [1] * 5 + [2, 3, 4, 5, 6, 7, 8, -3, 99, None]
TEXT_IDS = [None if user_id is None else str(user_id) for user_id in USER_IDS] + [
    "007",
    " 7",
    "+7",
    "7.0",
    "",
    "x",
]
CHANNELS = ["web", "Web", "web ", "", "社群", None]
PAGES = [
    "home",
    "detail",
    "detail",
    "detail",
    "cart",
    "checkout",
    "payment",
    "(exit)",
    "",
    None,
]
ITEMS = [
    "1",
    "1",
    "2",
    "3",
    "4",
    "5",
    "01",
    "404",
    "",
    " Red  Phone ",
    "red phone",
    "\U0001f381",
    "Ｐ",
    None,
]
GENDERS = ["F", "M", "f", "U", "", None]
BIRTHDAYS = [
    "2005-02-28",
    "2005-03-01",
    "1995-03-01",
    "1995-02-28",
    "2004-02-29",
    "2027-02-27",
    "2026-02-28",
]
INVALID_DATES = [
    "2025-02-30",
    "2025-2-28",
    "0000-01-01",
    "2025-02-28\n",
    "２０２５-02-28",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-28 24:00:00",
    "2025-02-28T10:00:00",
    "2025-02-28 10:00:60",
    "2025-02-29 10:00:00",
    "",
    None,
]
EXTREME_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "1969-12-31 23:59:59",
    "9999-12-31 23:59:59",
]
EDGE_CASE_TIMESTAMPS_MS = [
    None,
    -1,
    0,
    253402300799999,
    253402300800000,
    2**63 - 1,
    -(2**63),
]
AMOUNTS = [0.0, 0.07, 1.15, 19.99, 250.5, -5.25, 12345678.91, None]
STATUSES = [
    "unpaid",
    "paid",
    "PAID",
    "cancelled",
    "shipped",
    "finished",
    "refunded",
    None,
]
TITLES = [
    "Zuvano 手机",
    "ZUVANO手机 zuvano  Pro",
    "机 zuvano, 手 (a+b) 🎁",
    "zuvanox 手机",
    "Zuvano 耳机 Café ＰＬＵＳ",
    "<em>zuvano</em> 手机 $1 \\",
    "...",
    "",
    None,
]
KEYWORDS = [
    "zuvano 手机",
    "手机  ZUVANO zuvano",
    "a+b",
    "café",
    "em",
    "机",
    "nothing",
    ".*",
    "",
    None,
]
ARRIVAL_DELAYS = [SECOND] * 12 + [
    DAY,
    DAY + MICROSECOND,
    -10 * MINUTE,
    -10 * MINUTE - MICROSECOND,
    3 * DAY,
]
MISTYPED_JSON_VALUES = [
    None,
    {},
    {"a": [1]},
    [],
    [1, "x"],
    True,
    7,
    "7",
    "",
    "{}",
    '["x"]',
    "a\n[b",
    'say "hi" \\',
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    topic_groups = {
        "page_log": "dau",
        "app_log": "log_router",
        "order_info": "order_wide",
        "order_detail": "order_wide",
    }
    return {
        "page_log": gen.topic(
            [gen.page_view() for _ in range(900)] + gen.crawler(), copies=True
        ),
        "order_info": gen.topic(
            [gen.order() | {"arrived_at": gen.arrival()} for _ in range(90)],
            copies=True,
        ),
        "order_detail": gen.topic(
            [gen.line() | {"arrived_at": gen.arrival()} for _ in range(400)],
            copies=True,
        ),
        "app_log": gen.topic(
            [gen.raw(gen.app_message(), gen.arrival()) for _ in range(500)]
        ),
        "db_changes": gen.topic([gen.change() for _ in range(700)]),
        "user_info": [
            gen.user() | {"id": user_id} for user_id in (-3, *range(1, 8), 20)
        ],
        "base_province": [
            gen.province() | {"id": province_id} for province_id in (1, 2, 7, 30)
        ],
        "sku_info": [gen.product(sku_id) for sku_id in range(1, 25)],
        "table_routes": [
            {"table_name": table, "kind": kind}
            for kind, tables in {
                "fact": ("order_info", "order_detail", "coupon_use", "odd name/%"),
                "dim": ("user_info", "base_province", "coupon_use", "odd name/%"),
            }.items()
            for table in tables
        ],
        "consumer_offsets": [
            {
                "topic": topic,
                "group_id": group_id,
                "shard": shard,
                "next_offset": gen.randrange(300) << 20,
            }
            for topic, consumer_group in topic_groups.items()
            for group_id in (consumer_group, "other")
            for shard in (0, 1, 2, 11)
        ],
        "report_requests": [gen.request(request_id) for request_id in range(200)],
    }


class _RowGenerator(Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def moment(self) -> datetime:
        day_offset = self.choice(
            [0] * 8 + [-1, -1, -1, 1, -6, -7, -8, -15, -29, -30, -34, -35]
        )
        time_offset = self.choice(
            [
                -12 * HOUR,
                -30 * MINUTE,
                0 * HOUR,
                10 * MINUTE,
                30 * MINUTE,
                HOUR,
                12 * HOUR,
            ]
        )
        return (
            NOON
            + day_offset * DAY
            + time_offset
            + self.choice([0, 0, 0, 1, -1]) * SECOND / 1000
        )

    def arrival(self) -> datetime:
        jitter = self.choice([0 * SECOND, MICROSECOND, 5 * SECOND, MINUTE, HOUR])
        return NOON + self.choice([-9, -5, -2, -1, -1, 0, 0, 1]) * DAY + jitter

    def time_text(self) -> str | None:
        return self.rarely(
            INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS,
            format_timestamp(self.moment()),
            0.15,
        )

    def topic(self, rows: list[dict], copies: bool = False) -> list[dict]:
        """Assign offsets and shards, resend some rows at later offsets, and optionally add exact duplicates."""
        messages = [
            row
            | {"msg_offset": (i << 20) + self.randrange(2), "shard": self.randrange(4)}
            for i, row in enumerate(rows + self.sample(rows, len(rows) // 10))
        ]
        messages += self.choices(messages, k=len(messages) // 10 if copies else 0)
        return self.sample(messages, len(messages))

    def page_view(self) -> dict:
        event_time = self.moment()
        return {
            "arrived_at": event_time + self.choice(ARRIVAL_DELAYS),
            "ts": self.rarely(EDGE_CASE_TIMESTAMPS_MS, ms(event_time)),
            "mid": self.choice(DEVICES),
            "user_id": self.choice(TEXT_IDS),
            "province_id": self.choice(TEXT_IDS),
            "channel": self.choice(CHANNELS),
            "is_new": self.choice(["0", "1", "1 ", None]),
            "version_code": self.choice(["v1", "v2", None]),
            "model": self.choice(['"quoted"\n', "{}", "[", None]),
            "page_id": self.choice(PAGES),
            "last_page_id": self.choice([None, "home", ""]),
            "page_item": self.choice(ITEMS),
            "page_item_type": self.choice(["sku_id", "keyword", None]),
            "during_time": self.choice([0, 1500, -4, 10**15, None]),
        }

    def crawler(self) -> list[dict]:
        """Generate one page view per second across midnight, exactly at the per-minute crawler threshold."""
        event_times = [NOON - 12 * HOUR + second * SECOND for second in range(-40, 30)]
        return [
            self.page_view() | {"mid": "fast", "ts": ms(ts), "arrived_at": ts}
            for ts in event_times
        ]

    def order_id(self) -> int:
        return self.rarely([1], self.randrange(2, 50), 1 / 3)

    def order(self) -> dict:
        return {
            "id": self.order_id(),
            "user_id": self.choice(USER_IDS),
            "province_id": self.choice([1, 2, 7, 35, None]),
            "order_status": self.choice(STATUSES),
            "create_time": self.time_text(),
            **{
                column: self.choice(AMOUNTS)
                for column in ("total_amount", "feight_fee", "feight_fee_reduce")
            },
        }

    def line(self) -> dict:
        return {
            "id": self.randrange(-5, 600),
            "order_id": self.rarely([None, 404], self.order_id()),
            "sku_id": self.rarely(
                [None, 404], min(self.randrange(1, 25), self.randrange(1, 25))
            ),
            "sku_name": self.choice(TITLES),
            "sku_num": self.choice([1, 3, -1, None]),
            "create_time": self.time_text(),
            **{
                column: self.choice(AMOUNTS)
                for column in ("order_price", "split_total_amount")
            },
        }

    def user(self) -> dict:
        return {
            "id": self.choice(USER_IDS),
            "gender": self.choice(GENDERS),
            "birthday": self.rarely(INVALID_DATES, self.choice(BIRTHDAYS), 0.2),
            "create_time": self.time_text(),
        }

    def province(self) -> dict:
        return {
            "id": self.choice([1, 2, 35]),
            "name": self.choice(["北省", "South", None]),
            "iso_3166_2": "XX-1",
        }

    def product(self, sku_id: int) -> dict:
        names = [*"abcdefghB", "", "\U0001f381", "Ｐ", None]
        name_fields = {
            column: self.choice(names)
            for column in ("spu_name", "tm_name", "category_name")
        }
        return {"id": sku_id, "spu_id": self.choice([*range(10), None]), **name_fields}

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "endpoint": self.rarely(
                ["other"], self.choice(["statsByItem", "detailByItem"])
            ),
            "report_date": self.rarely(
                INVALID_DATES, self.choice(["2025-02-28", "2025-02-28", "2025-02-27"])
            ),
            "item_name": self.choice(KEYWORDS),
            "group_field": self.choice(["gender", "age", "Age", None]),
            "page_no": self.choice([None, 1, 2, 3, 0, 2**31 - 1]),
            "page_size": self.choice([None, 1, 4, 0, -1, 2**31 - 1]),
        }

    def app_message(self) -> dict:
        view = self.page_view()
        displays = [
            {
                "item": self.choice(ITEMS),
                "item_type": "sku_id",
                "pos_id": n % 2,
                "order": n,
            }
            for n in range(4)
        ]
        optional_sections = {
            "page": {name: view[name] for name in ("page_id", "last_page_id")}
            | {"item": view["page_item"]},
            "displays": displays[: self.randrange(5)],
            "actions": [
                {"action_id": "cart_add", "ts": self.choice([5, "6", "x", None])}
            ],
            "start": {
                "loading_time": self.randrange(-2, 9) * 30_000,
                "open_ad_id": 3,
                "open_ad_skip_ms": "1",
            },
        }
        return {
            "common": {
                "mid": view["mid"],
                "uid": view["user_id"],
                "vc": view["version_code"],
                "os": "os",
            },
            "ts": self.rarely([str(view["ts"])], view["ts"]),
            "err": self.rarely(
                [{}, {"error_code": 7, "msg": "{oops}"}, {"error_code": "10"}],
                None,
                0.15,
            ),
            **{
                name: section
                for name, section in optional_sections.items()
                if self.random() < 0.8
            },
        }

    def change(self) -> dict:
        row_factories = {
            "order_info": self.order,
            "order_detail": self.line,
            "user_info": self.user,
        }
        table = self.rarely(
            ["base_province", "coupon_use", "payment_info", "USER_INFO", "odd name/%"],
            None,
            0.2,
        )
        table = table or self.choice(list(row_factories))
        row = row_factories.get(table, self.province)()
        commit_time = (
            NOON
            + self.choice([1, 2, 3, 3.5, 4, 6]) * DAY
            + self.choice([0, 1, 1800, 1801]) * SECOND
        )
        event = {
            "table": table,
            "type": self.choice(
                ["insert"] * 6
                + ["update"] * 3
                + ["bootstrap-insert", "delete", "table-alter"]
            ),
            "ts": self.rarely(EDGE_CASE_TIMESTAMPS_MS[:5], ms(commit_time) // 1000),
            "data": row | {"id": self.rarely([str(row["id"]), "007"], row["id"])},
        }
        return self.raw(event, commit_time + self.choice(ARRIVAL_DELAYS[:-1]))

    def raw(self, document: dict, arrived_at: datetime) -> dict:
        text = json.dumps(
            self.damaged(document),
            ensure_ascii=self.random() < 0.5,
            indent=self.rarely([1], None),
        )
        escaped = text.replace('"err"', '"\\u0065rr"').replace("order_", "order\\u005f")
        edge_cases = [
            None,
            "",
            " \t\r\n",
            "null",
            "words",
            text[:-1],
            f"{text} x",
            text * 2,
            f"[{text}]",
            escaped,
        ]
        return {"arrived_at": arrived_at, "payload": self.rarely(edge_cases, text)}

    def damaged(self, value):
        """Return the value with a few nested fields or elements replaced by mistyped JSON values."""
        if isinstance(value, dict):
            return {
                key: self.rarely(MISTYPED_JSON_VALUES, self.damaged(child), 0.03)
                for key, child in value.items()
            }
        if isinstance(value, list):
            return [
                self.rarely(MISTYPED_JSON_VALUES, self.damaged(child))
                for child in value
            ]
        return value
