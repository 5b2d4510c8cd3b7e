"""Schemas of the warehouse's input tables and field mappings for the two raw JSON topics."""

from collections.abc import Mapping

from tidemart.functions.payloads import ID, INTEGER, MONEY, TEXT, Field

TOPIC_COLUMNS = ("msg_offset", "shard", "arrived_at")
TOPIC_SCHEMA = "msg_offset BIGINT, shard INT, arrived_at TIMESTAMP"
RAW_TOPIC_SCHEMA = f"{TOPIC_SCHEMA}, payload STRING"


def _build_fields(**field_types: str) -> dict[str, Field]:
    return {name: Field(name, field_type) for name, field_type in field_types.items()}


def to_spark_schema(fields: Mapping[str, Field]) -> str:
    """Build the Spark DDL schema string for the columns parsed from ``fields``."""
    return ", ".join(f"{name} {field.sql_type}" for name, field in fields.items())


# App message sections, each mapping output column names to JSON paths.
DEVICE_FIELDS = {
    "mid": Field("common.mid"),
    "user_id": Field("common.uid"),
    "province_id": Field("common.ar"),
    "channel": Field("common.ch"),
    "is_new": Field("common.is_new"),
    "model": Field("common.md"),
    "operate_system": Field("common.os"),
    "version_code": Field("common.vc"),
    "brand": Field("common.ba"),
}
PAGE_FIELDS = {
    "page_id": Field("page.page_id"),
    "last_page_id": Field("page.last_page_id"),
    "page_item": Field("page.item"),
    "page_item_type": Field("page.item_type"),
    "during_time": Field("page.during_time", INTEGER),
    "source_type": Field("page.source_type"),
}
START_FIELDS = {
    "entry": Field("start.entry"),
    "open_ad_id": Field("start.open_ad_id"),
    "loading_time_ms": Field("start.loading_time", INTEGER),
    "open_ad_ms": Field("start.open_ad_ms", INTEGER),
    "open_ad_skip_ms": Field("start.open_ad_skip_ms", INTEGER),
}
ERROR_FIELDS = {"error_code": Field("err.error_code"), "msg": Field("err.msg")}
TIME_FIELD = {"ts": Field("ts", INTEGER)}

# Fields of the array elements in an app message.
DISPLAY_FIELDS = {
    "display_type": Field("display_type"),
    "display_item": Field("item"),
    "display_item_type": Field("item_type"),
    "display_order": Field("order"),
    "display_pos_id": Field("pos_id"),
}
ACTION_FIELDS = {
    "action_id": Field("action_id"),
    "action_item": Field("item"),
    "action_item_type": Field("item_type"),
    "action_ts": Field("ts", INTEGER),
}

# Field name overrides for columns that are named differently in routed topic messages.
MESSAGE_FIELD_NAMES = {"source_type": "sourceType"}

# Typed fields of each table, as they appear in a routed message or a CDC event's data.
RECORD_FIELDS = {
    "page_log": {
        name: Field(MESSAGE_FIELD_NAMES.get(name, name), field.kind)
        for name, field in (DEVICE_FIELDS | PAGE_FIELDS | TIME_FIELD).items()
    },
    "order_info": _build_fields(
        id=ID,
        province_id=ID,
        order_status=TEXT,
        user_id=ID,
        total_amount=MONEY,
        activity_reduce_amount=MONEY,
        coupon_reduce_amount=MONEY,
        original_total_amount=MONEY,
        feight_fee=MONEY,
        feight_fee_reduce=MONEY,
        expire_time=TEXT,
        refundable_time=TEXT,
        create_time=TEXT,
        operate_time=TEXT,
    ),
    "order_detail": _build_fields(
        id=ID,
        order_id=ID,
        sku_id=ID,
        order_price=MONEY,
        sku_num=INTEGER,
        sku_name=TEXT,
        create_time=TEXT,
        split_total_amount=MONEY,
        split_activity_amount=MONEY,
        split_coupon_amount=MONEY,
    ),
    "user_info": _build_fields(
        id=ID,
        login_name=TEXT,
        gender=TEXT,
        birthday=TEXT,
        user_level=TEXT,
        create_time=TEXT,
    ),
    "base_province": _build_fields(
        id=ID, name=TEXT, area_code=TEXT, iso_code=TEXT, iso_3166_2=TEXT
    ),
    "sku_info": _build_fields(
        id=ID,
        spu_id=ID,
        spu_name=TEXT,
        sku_name=TEXT,
        tm_name=TEXT,
        category_name=TEXT,
        price=MONEY,
    ),
}

TABLE_SCHEMAS = {
    "app_log": RAW_TOPIC_SCHEMA,
    "db_changes": RAW_TOPIC_SCHEMA,
    "page_log": f"{TOPIC_SCHEMA}, {to_spark_schema(RECORD_FIELDS['page_log'])}",
    "order_info": f"{TOPIC_SCHEMA}, {to_spark_schema(RECORD_FIELDS['order_info'])}",
    "order_detail": f"{TOPIC_SCHEMA}, {to_spark_schema(RECORD_FIELDS['order_detail'])}",
    "user_info": to_spark_schema(RECORD_FIELDS["user_info"]),
    "base_province": to_spark_schema(RECORD_FIELDS["base_province"]),
    "sku_info": to_spark_schema(RECORD_FIELDS["sku_info"]),
    "table_routes": "table_name STRING, kind STRING",
    "consumer_offsets": "topic STRING, group_id STRING, shard INT, next_offset BIGINT",
    "report_requests": (
        "request_id BIGINT, endpoint STRING, report_date STRING, item_name STRING, "
        "group_field STRING, page_no INT, page_size INT"
    ),
}
