"""Split raw app messages into page views, displays, actions, app starts, errors and dead letters.

A message with an ``err`` section is routed only as an error. All other messages require a ``common``
section and may contain a page view, an app start or both. Displays and actions belong to a page view.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tidemart.catalog import job
from tidemart.functions.payloads import (
    Field,
    decode,
    may_contain_word,
    parse_payloads,
    to_json_message,
    nest_fields,
)
from tidemart.schemas import (
    ACTION_FIELDS,
    DEVICE_FIELDS,
    DISPLAY_FIELDS,
    ERROR_FIELDS,
    MESSAGE_FIELD_NAMES,
    PAGE_FIELDS,
    START_FIELDS,
    TIME_FIELD,
    TOPIC_COLUMNS,
)
from tidemart.sinks.tables import publish
from tidemart.sinks.topics import DEAD_LETTER_TOPIC
from tidemart.sources.tables import load_for_parsing

ERROR_TOPIC = "DWD_ERROR_LOG_TOPIC"
PAGE_TOPIC = "DWD_PAGE_LOG_TOPIC"
DISPLAY_TOPIC = "DWD_PAGE_DISPLAY_TOPIC"
ACTION_TOPIC = "DWD_PAGE_ACTION_TOPIC"
START_TOPIC = "DWD_START_LOG_TOPIC"

_FIELDS = DEVICE_FIELDS | PAGE_FIELDS | START_FIELDS | ERROR_FIELDS | TIME_FIELD
_ARRAYS = {"displays": DISPLAY_FIELDS, "actions": ACTION_FIELDS}


def parse_messages(app_log: DataFrame, *array_names: str) -> DataFrame:
    """Parse messages and add their fields, the requested arrays, and ``is_error``, ``is_page`` and ``is_start``."""
    element_fields = (
        field
        for name in array_names
        for field in nest_fields(f"{name}[]", _ARRAYS[name])
    )
    is_routable = "doc.common IS NOT NULL AND doc.err IS NULL"
    return parse_payloads(app_log, [*_FIELDS.values(), *element_fields]).selectExpr(
        "*",
        *decode(_FIELDS),
        *(f"doc.{name}" for name in array_names),
        "doc.common IS NOT NULL AS has_common",
        "doc.err IS NOT NULL AS is_error",
        f"doc.page IS NOT NULL AND {is_routable} AS is_page",
        f"doc.start IS NOT NULL AND {is_routable} AS is_start",
    )


def extract_pages(app_log: DataFrame) -> DataFrame:
    return (
        parse_messages(app_log)
        .filter("is_page")
        .select("msg_offset", *DEVICE_FIELDS, *PAGE_FIELDS, "ts")
    )


def extract_displays(app_log: DataFrame) -> DataFrame:
    return _explode_page_array(app_log, "displays")


def extract_actions(app_log: DataFrame) -> DataFrame:
    return _explode_page_array(app_log, "actions")


def extract_starts(app_log: DataFrame) -> DataFrame:
    starts = parse_messages(app_log.filter(may_contain_word("start"))).filter(
        "is_start"
    )
    return starts.select("msg_offset", *DEVICE_FIELDS, *START_FIELDS, "ts")


def extract_errors(app_log: DataFrame) -> DataFrame:
    errors = parse_messages(app_log.filter(may_contain_word("err"))).filter("is_error")
    return errors.select(
        "msg_offset", *ERROR_FIELDS, "mid", "version_code", "page_id", "ts", "payload"
    )


def routed_records(app_log: DataFrame, keyed: bool = False) -> DataFrame:
    """Build the records for all five topics and the dead-letter topic, with a single parse and no shuffle."""
    # Topic -> (filter condition, optional array to explode into one record per element, output payload).
    routes = {
        ERROR_TOPIC: ("is_error", None, col("payload")),
        DEAD_LETTER_TOPIC: ("NOT is_error AND NOT has_common", None, col("payload")),
        PAGE_TOPIC: ("is_page", None, _build_message(PAGE_FIELDS)),
        DISPLAY_TOPIC: (
            "is_page AND size(displays) > 0",
            "displays",
            _build_message(PAGE_FIELDS, "displays"),
        ),
        ACTION_TOPIC: (
            "is_page AND size(actions) > 0",
            "actions",
            _build_message(PAGE_FIELDS, "actions"),
        ),
        START_TOPIC: ("is_start", None, _build_message(START_FIELDS)),
    }
    stack_args = ", ".join(
        f"'{topic}', if({condition}, {f'sequence(1, size({array_name}))' if array_name else 'array(0)'}, NULL)"
        for topic, (condition, array_name, _) in routes.items()
    )
    payload = coalesce(
        *(
            when(col("topic") == topic, record)
            for topic, (_, _, record) in routes.items()
        )
    )
    return (
        parse_messages(app_log, *_ARRAYS)
        .selectExpr("*", f"stack({len(routes)}, {stack_args}) AS (topic, numbers)")
        .selectExpr("*", "explode(numbers) AS item_no")
        .select(
            "topic",
            *TOPIC_COLUMNS,
            "item_no",
            expr("mid AS subject"),
            expr(f"if({keyed}, mid, NULL) AS msg_key"),
            expr(f"if(topic = '{DEAD_LETTER_TOPIC}', NULL, ts) AS ts"),
            payload.alias("payload"),
        )
    )


def _build_message(
    section_fields: Mapping[str, Field], array_name: str | None = None
) -> Column:
    context_exprs = [
        f"{name} AS {MESSAGE_FIELD_NAMES.get(name, name)}"
        for name in (*DEVICE_FIELDS, *section_fields)
    ]
    element_exprs = (
        decode(_ARRAYS[array_name], f"get({array_name}, item_no - 1)")
        if array_name
        else []
    )
    return to_json_message(
        expr(f"struct({', '.join((*context_exprs, *element_exprs, 'ts'))})")
    )


def _explode_page_array(app_log: DataFrame, array_name: str) -> DataFrame:
    context_columns = [*DEVICE_FIELDS, *PAGE_FIELDS]
    return (
        parse_messages(app_log.filter(may_contain_word(array_name)), array_name)
        .filter("is_page")
        .selectExpr(
            "msg_offset",
            *context_columns,
            "ts",
            f"posexplode({array_name}) AS (index, element)",
        )
        .selectExpr(
            "msg_offset",
            "index + 1 AS item_no",
            *context_columns,
            *decode(_ARRAYS[array_name], "element"),
            "ts",
        )
    )


@job
def log_page_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed table of page views, one row per message."""
    return publish(
        extract_pages(load_for_parsing(spark, data_dir, "app_log")), "pages", output
    )


@job
def log_display_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per item displayed on a page, with the page and device fields."""
    return publish(
        extract_displays(load_for_parsing(spark, data_dir, "app_log")),
        "displays",
        output,
    )


@job
def log_action_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per user action on a page, with the page and device fields."""
    return publish(
        extract_actions(load_for_parsing(spark, data_dir, "app_log")), "actions", output
    )


@job
def log_start_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed table of app starts; a missing duration stays null."""
    return publish(
        extract_starts(load_for_parsing(spark, data_dir, "app_log")), "starts", output
    )


@job
def log_error_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each error message's raw payload along with searchable parsed fields."""
    return publish(
        extract_errors(load_for_parsing(spark, data_dir, "app_log")), "errors", output
    )


@job
def log_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that yield no error, page view or app start, recording the rejection reason.

    The job fails unless the quarantined and routed counts add up to the input count.
    """
    reason_expr = r"""CASE
        WHEN payload IS NULL OR payload RLIKE r'\A[ \t\r\n]*\z' THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT has_common THEN 'no_common'
        ELSE 'no_content'
    END AS reason"""
    observation = Observation()
    rejected = (
        parse_messages(load_for_parsing(spark, data_dir, "app_log"))
        .selectExpr(
            "msg_offset",
            "shard",
            reason_expr,
            "payload",
            "is_error OR is_page OR is_start AS routed",
        )
        .observe(
            observation,
            expr("count(*) AS messages"),
            expr("count_if(routed) AS routed"),
        )
        .filter("NOT routed")
        .drop("routed")
    )
    quarantine = publish(rejected, "dead-letters", output)
    missing_count = (
        observation.get["messages"] - observation.get["routed"] - quarantine.count()
    )
    if missing_count:
        raise RuntimeError(
            f"{missing_count} app messages are neither routed nor quarantined"
        )
    return quarantine
