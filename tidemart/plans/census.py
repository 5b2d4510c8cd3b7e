"""Schema profiling of the field paths and JSON types observed in the raw topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_prepend,
    coalesce,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    when,
    zip_with,
)

from tidemart.catalog import job
from tidemart.functions.payloads import (
    JSON_STRING_PATTERN,
    NEXT_NUMBER_PATTERN,
    parse_payloads,
)
from tidemart.sources.tables import load_for_parsing

_NEXT_STRING_VALUE = (
    rf'\G((?:[^"]++|{JSON_STRING_PATTERN}(?=\s*+:))*+){JSON_STRING_PATTERN}'
)
# Matches a token in a masked payload: an optional key, then a bracket or the first character of a value.
_TOKEN = rf'(?:({JSON_STRING_PATTERN})\s*+:\s*+)?([\[\]{{}}0tfn"])(?:(?<=")")?'
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first offset for each ``topic``, field path and JSON type.

    Payloads vary far more in their values than in their structure, so strings and numbers are masked and
    identical structures are grouped. Only distinct structures are traversed, in one pass at any nesting depth.
    """
    masked = regexp_replace(
        regexp_replace("payload", _NEXT_STRING_VALUE, '$1""'),
        NEXT_NUMBER_PATTERN,
        "$1 0",
    )
    return (
        parse_payloads(messages, [])
        .filter("doc IS NOT NULL")
        .groupBy("topic", masked.alias("shape"))
        .agg(expr("count(*) AS messages"), expr("min(msg_offset) AS first_offset"))
        .select("*", inline(_extract_paths_and_types("shape")))
        .groupBy("topic", "path", "json_type")
        .agg(
            expr("sum(messages) AS messages"), expr("min(first_offset) AS first_offset")
        )
    )


def _extract_paths_and_types(shape_column: str) -> Column:
    """Fold the tokens into distinct (path, type) pairs, using ``open`` as a stack of enclosing container paths."""

    def parse_token(key: Column, symbol: Column) -> Column:
        name = from_json(concat(lit("["), key, lit("]")), "ARRAY<STRING>")[0]
        return struct(
            when(key == "", "[]").otherwise(concat(lit("."), name)).alias("step"),
            symbol.alias("mark"),
        )

    def consume_token(state: Column, token: Column) -> Column:
        stack, fields = state["open"], state["found"]
        path = concat(stack[0], token["step"])
        json_type = coalesce(
            *(
                when(token["mark"] == symbol, name)
                for symbol, name in _JSON_TYPES.items()
            )
        )
        field = struct(substr(path, lit(2)).alias("path"), json_type.alias("json_type"))
        state_after_value = struct(
            when(token["mark"].isin("{", "["), array_prepend(stack, path))
            .otherwise(stack)
            .alias("open"),
            when(array_contains(fields, field), fields)
            .otherwise(array_append(fields, field))
            .alias("found"),
        )
        state_after_close = state.withField("open", F.slice(stack, 2, size(stack)))
        return when(token["mark"].isin("}", "]"), state_after_close).otherwise(
            state_after_value
        )

    tokens = zip_with(
        *(regexp_extract_all(shape_column, lit(_TOKEN), group) for group in (1, 2)),
        parse_token,
    )
    initial_state = expr(
        "struct(array('') AS open, CAST(array() AS ARRAY<STRUCT<path STRING, json_type STRING>>) AS found)"
    )
    return aggregate(
        F.filter(tokens, lambda _, index: index > 0), initial_state, consume_token
    )["found"]


@job
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all field paths and JSON types in both raw topics to catch schema drift before it affects routing."""
    app_log, db_changes = (
        load_for_parsing(spark, data_dir, topic).withColumn("topic", lit(topic))
        for topic in ("app_log", "db_changes")
    )
    return profile_json_fields(app_log.union(db_changes))
