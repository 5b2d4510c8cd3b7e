"""Strict, typed parsing of JSON payloads against their declared fields.

``from_json`` is fast, but it accepts trailing content, coerces nested objects to strings, reformats
decimals, and misparses what follows a type mismatch. Its result is therefore used only when none of
these occurred. The few remaining payloads fall back to level-by-level parsing with their numbers
quoted, using a ``VARIANT`` to determine each value's JSON type. Strings are never read from the
variant, which decodes them with the JVM's default charset.
"""

from collections.abc import Iterable, Mapping
from secrets import token_hex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    regexp_extract,
    regexp_replace,
    to_json,
    transform,
    when,
)

from tidemart.functions.numbers import parse_id_sql

TEXT = "text"
INTEGER = "integer"
ID = "id"
MONEY = "money"

# A recursive schema: a dict of shapes (object), a single-element list (array) or a field kind (scalar).
Shape = dict | list | str

JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Captures the text before the next number, then the number. Skips whole strings so their digits never match.
NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN})*+)([-\d][-+.eE\d]*+)'

# Unknown to producers, so a payload cannot forge a marker built from it.
_RANDOM_SENTINEL = token_hex(16)
_TYPICAL_NESTING_DEPTH = 8

_SQL_TYPES = {TEXT: "STRING", INTEGER: "BIGINT", ID: "BIGINT", MONEY: "DOUBLE"}
_NUMBER_PATTERNS = {
    INTEGER: r"\A-?[0-9]+\z",
    MONEY: r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?\z",
}
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_fault')"


class Field(NamedTuple):
    """The path and expected type of a payload field.

    The path is dot-separated; ``[]`` after a key denotes the elements of an array.
    """

    path: str
    kind: str = TEXT

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES[self.kind]

    def sql(self, document: str) -> str:
        """Return SQL that extracts and casts this field.

        Numbers and booleans are accepted as text, and numeric strings as numbers; other mismatches yield null.
        """
        value_sql = f"{document}.{self.path}"
        if self.kind in _NUMBER_PATTERNS:
            return f"if({value_sql} RLIKE r'{_NUMBER_PATTERNS[self.kind]}', try_cast({value_sql} AS {self.sql_type}), NULL)"
        return parse_id_sql(value_sql) if self.kind == ID else value_sql


def parse_payloads(
    messages: DataFrame, fields: Iterable[Field], column: str = "payload"
) -> DataFrame:
    """Add a ``doc`` struct with the fields as strings, or null unless the payload is exactly one JSON object.

    An object, array or field that is missing or has the wrong JSON type is null.
    """
    # Keep the last value of a duplicate key. The variant parser only exposes this as a session config.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = [*fields, Field("_end")]
    shape = [_build_shape(fields)]
    # Parsers stop after the first value. The sentinel is the second element only if there is no trailing content.
    wrapped_sql = f"""concat('[', {column}, ',{{"_end":"{_RANDOM_SENTINEL}"}}]')"""
    fast_path_sql = f"""from_json(concat('{{"_all":', {wrapped_sql}, '}}'), '_all {_shape_to_ddl(shape)}, _fault STRING', {_STRICT_JSON_OPTIONS})"""
    text_fields = ", ".join(
        f"_all[0].{field.path.replace('[]', '')}"
        for field in fields
        if field.kind == TEXT
    )
    has_nested_or_decimal = rf"""concat_ws('\n', '', {text_fields}) RLIKE r'(?m)\n(?:[{{\[]|-?\d++\.[-E\d]++$|"-?Inf)'"""
    has_negative_zero = rf"{column} RLIKE r'-0[\s,}}]'"
    use_fast_path = f"_fault IS NULL AND size(_all) > 0 AND NOT {has_nested_or_decimal} AND NOT {has_negative_zero}"
    quoted_sql = (
        f"""regexp_replace({wrapped_sql}, r'{NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )
    fallback_sql = f"transform(array(try_parse_json({wrapped_sql})), typed -> {_exact_value_sql(shape, quoted_sql, 'typed')})[0]"
    # Exploding a single-element array stops the optimizer from duplicating the parse in downstream filters.
    return (
        messages.selectExpr("*", f"inline(array({fast_path_sql}))")
        .selectExpr(
            "*", f"explode(array(if({use_fast_path}, _all, {fallback_sql}))) AS _read"
        )
        .selectExpr(
            *messages.columns,
            f"explode(array(if(get(_read, 1)._end = '{_RANDOM_SENTINEL}', _read[0], NULL))) AS doc",
        )
    )


def extract_raw_json_object(key: str, column: str = "payload") -> Column:
    """Extract the JSON text of the object under the ASCII ``key`` of a valid payload, preserving every digit.

    A regex extracts the text without parsing. It can only match brackets to a fixed depth, so deeply
    nested payloads fall back to parsing, with their numbers temporarily encoded as strings.
    """
    flat_pattern = rf'[^"{{}}\[\]]++|{JSON_STRING_PATTERN}'
    nested_pattern = "(?!)"
    for _ in range(_TYPICAL_NESTING_DEPTH):
        nested_pattern = rf"[{{\[](?:{flat_pattern}|{nested_pattern})*+[}}\]]"
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    extracted = regexp_extract(
        column,
        rf'\A\s*+\{{(?:"{key_pattern}"\s*+:\s*+({nested_pattern})|{flat_pattern}|{nested_pattern})*+\}}',
        1,
    )
    quoted = regexp_replace(column, NEXT_NUMBER_PATTERN, f'$1"{_RANDOM_SENTINEL}$2"')
    parsed = regexp_replace(
        from_json(quoted, f"`{key}` STRING")[key], f'"{_RANDOM_SENTINEL}([^"]*+)"', "$1"
    )
    return transform(
        array(extracted), lambda text: when(text != "", text).otherwise(parsed)
    )[0]


def nest_fields(parent_path: str, fields: Mapping[str, Field]) -> list[Field]:
    """Return the fields with their paths prefixed by ``parent_path``."""
    return [
        field._replace(path=f"{parent_path}.{field.path}") for field in fields.values()
    ]


def decode(fields: Mapping[str, Field], document: str = "doc") -> list[str]:
    """Return a typed, aliased SQL select expression for each field."""
    return [f"{field.sql(document)} AS `{name}`" for name, field in fields.items()]


def to_json_message(record: Column) -> Column:
    """Serialise a struct to JSON, omitting null fields."""
    return to_json(record, {"ignoreNullFields": "true"})


def may_contain_word(word: str, column: str = "payload") -> Column:
    """Return a cheap pre-parse filter that is false only if no JSON string in the payload can equal ``word``.

    ``word`` must be a plain ASCII name, whose only alternative JSON encodings use Unicode escapes.
    """
    return col(column).contains(f'"{word}"') | col(column).contains("\\u00")


def _build_shape(fields: Iterable[Field]) -> dict:
    shape: dict = {}
    for field in fields:
        *parent_keys, name = field.path.split(".")
        node = shape
        for key in parent_keys:
            node = (
                node.setdefault(key[:-2], [{}])[0]
                if key.endswith("[]")
                else node.setdefault(key, {})
            )
        node[name] = field.kind
    return shape


def _shape_to_ddl(shape: Shape) -> str:
    if isinstance(shape, dict):
        return f"STRUCT<{', '.join(f'`{name}`: {_shape_to_ddl(child)}' for name, child in shape.items())}>"
    return f"ARRAY<{_shape_to_ddl(shape[0])}>" if isinstance(shape, list) else "STRING"


def _exact_value_sql(shape: Shape, text: str, variant: str) -> str:
    """Build SQL that parses ``text`` into ``shape``, checking JSON types against the same value's ``variant``."""
    if isinstance(shape, dict):
        fields_sql = ", ".join(
            f"'{name}', "
            + _exact_value_sql(
                child, f"member.`{name}`", f"try_variant_get({variant}, '$.{name}')"
            )
            for name, child in shape.items()
        )
        shallow_parse_sql = (
            f"from_json({text}, '{_shape_to_ddl(dict.fromkeys(shape, TEXT))}')"
        )
        is_object = f"try_cast({variant} AS STRUCT<_: INT>) IS NOT NULL"
        return f"if({is_object}, transform(array({shallow_parse_sql}), member -> named_struct({fields_sql}))[0], NULL)"
    if isinstance(shape, list):
        arrays_sql = (
            f"try_cast({variant} AS ARRAY<VARIANT>), from_json({text}, 'ARRAY<STRING>')"
        )
        return f"zip_with({arrays_sql}, (typed, element) -> {_exact_value_sql(shape[0], 'element', 'typed')})"
    return f"if(schema_of_variant({variant}) RLIKE '^(OBJECT|ARRAY)', NULL, {text})"
