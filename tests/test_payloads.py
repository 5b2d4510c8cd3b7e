"""Test payload decoding against Python's strict JSON parser. All payloads are synthetic and many are malformed."""

import json
import re
from collections import Counter
from random import Random

import pytest

from tests.support import collect_sorted_rows
from tidemart.functions.payloads import (
    ID,
    INTEGER,
    MONEY,
    Field,
    decode,
    may_contain_word,
    parse_payloads,
    extract_raw_json_object,
)
from tidemart.plans.census import profile_json_fields

VALID_PAYLOAD = '{"a":{"x":"one","n":"12"},"skipped":[{"k":"v\\n"},-1.5e3],"list":[{"x":true},{"x":7}],"top":"t"}'
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    " {}\n",
    "{} {}",
    "{},{}",
    "{}]",
    "{}]}",
    '{}],"list":[{}',
    "[{}]",
    "null",
    '"{}"',
    "{'top':'t'}",
    '{"top":NaN}',
    '{"top":01}',
    '{"top":"t",}',
    '{"top":"tab\there"}',
    '{"top":"t"} // note',
    '{"top":"first","top":"last"}',
    '{"top":"first","a":1,"top":"last"}',
    '{"top":{}}',
    '{"top":"{}"}',
    '{"top":"\\u005b]"}',
    '{"\\u0074op":"escaped key"}',
    '{"a":5,"top":"手机 🎁","名字":[[{"é":null}]]}',
    '{"a":5,"top":100.0}',
    '{"top":-0,"list":[{"x":1E2},{"x":"1.50"}]}',
    '{"top":"t"},{"_end":""}]} any text',
    '{"TOP":"other case"}',
    '{"a":"","top":"t"}',
    '{"a":[{"x":"in array"}],"top":"t"}',
    '{"a":{"x":["nested"],"n":1.5},"top":"t"}',
    '{"a":{"n":99999999999999999999}}',
    '{"list":{"x":"no array"},"top":"t"}',
    '{"list":[1,null,"{\\"x\\":1}",[{"x":2}],{"x":3}],"top":"t"}',
]


class RawJsonNumber(str):
    """A JSON number stored as its original literal text."""


def generate_mutated_payloads(count: int) -> list[str]:
    rng = Random(5)
    payloads = []
    for _ in range(count):
        payload = VALID_PAYLOAD
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(payload))
            payload = (
                payload[:index]
                + rng.choice(["", *'{}[]",:\\ 1x'])
                + payload[index + rng.choice([0, 1, 1, 5]) :]
            )
        payloads.append(payload)
    return payloads


def parse_strict_json_object(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            payload or "",
            parse_constant=reject_constant,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_field_text(section, name: str) -> str | None:
    value = section.get(name) if isinstance(section, dict) else None
    if value is None or isinstance(value, dict | list):
        return None
    return value if isinstance(value, str) else json.dumps(value)


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(
        [
            (payload,)
            for payload in [
                VALID_PAYLOAD,
                *EDGE_CASE_PAYLOADS,
                *generate_mutated_payloads(4000),
            ]
        ],
        "payload STRING",
    )


def test_declared_fields_match_strict_parser(messages):
    fields = {"x": Field("a.x"), "n": Field("a.n", INTEGER), "top": Field("top")}
    parsed_df = parse_payloads(messages, [*fields.values(), Field("list[].x")])
    decoded_df = parsed_df.selectExpr(
        "payload", "doc IS NOT NULL", "doc.a IS NOT NULL", *decode(fields), "doc.list.x"
    )
    for payload, *actual in decoded_df.collect():
        document = parse_strict_json_object(payload)
        section, elements = ((document or {}).get(name) for name in ("a", "list"))
        integer_match = re.fullmatch(
            r"-?[0-9]{1,18}", get_field_text(section, "n") or ""
        )
        assert actual == [
            document is not None,
            isinstance(section, dict),
            get_field_text(section, "x"),
            int(integer_match[0]) if integer_match else None,
            get_field_text(document, "top"),
            (
                [get_field_text(element, "x") for element in elements]
                if isinstance(elements, list)
                else None
            ),
        ], payload


def test_field_profile_matches_strict_parser_paths(messages):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        RawJsonNumber: "number",
    }

    def walk(path: str, value):
        yield path[1:], json_types.get(type(value), "null")
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(f"{path}.{name}", child)
        for child in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", child)

    documents = (parse_strict_json_object(payload) for (payload,) in messages.collect())
    expected = Counter(
        path_and_type
        for document in documents
        for path_and_type in set(list(walk("", document))[1:])
    )
    input_df = messages.selectExpr(
        "*", "'any' AS topic", "xxhash64(payload) AS msg_offset"
    )
    profile_rows = collect_sorted_rows(
        profile_json_fields(input_df), "path", "json_type", "messages"
    )
    assert {row[:2]: row[2] for row in profile_rows} == expected


def test_may_contain_word_has_no_false_negatives(messages):
    for (payload,) in messages.filter(~may_contain_word("top")).collect():
        assert "top" not in (parse_strict_json_object(payload) or {})


def test_text_field_preserves_numeric_literals(spark):
    literals = [
        "2.10",
        "12345678.5",
        "0.0001",
        "1e999",
        "-1e999",
        "1E2",
        "-0",
        "-0.0",
        "12345678901234567890123",
    ]
    payloads_df = spark.createDataFrame(
        [(text, f'{{"vc": {text}}}') for text in literals],
        "text STRING, payload STRING",
    )
    assert collect_sorted_rows(
        parse_payloads(payloads_df, [Field("vc")]).select("text", "doc.vc")
    ) == sorted(zip(literals, literals))


def test_extract_raw_json_object_preserves_original_text(spark):
    raw_json = '{"id":1,"big":12345678901234567.89,"huge":1e999,"text":"}] \\" 2.10","data":{"x":[0.10]}}'
    nested_json = '{"a":' * 40 + raw_json + "}" * 40
    cases = [
        (
            f'{{"old":{{"data":{{}}}},"note":"\\"data\\":{{}}","data" : {raw_json} ,"ts":1.0}}',
            raw_json,
        ),
        (f'{{"data":{{"first":1}},"\\u0064ata":{raw_json}}}', raw_json),
        (f'{{"data":{nested_json}}}', nested_json),
        (f'{{"old":{nested_json},"data":{raw_json}}}', raw_json),
    ]
    payloads_df = spark.createDataFrame(cases, "payload STRING, expected STRING")
    assert collect_sorted_rows(
        payloads_df.select("payload", extract_raw_json_object("data"))
    ) == sorted(cases)


def test_profiling_deeply_nested_payload_does_not_run_one_job_per_level(spark):
    jobs_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    payload = '{"a":' * 200 + "[1]" + "}" * 200
    profile_df = profile_json_fields(
        spark.createDataFrame(
            [("any", 1, payload)], "topic STRING, msg_offset LONG, payload STRING"
        )
    )
    expected = [
        (".".join("a" * depth), "object" if depth < 200 else "array")
        for depth in range(1, 201)
    ]
    assert collect_sorted_rows(profile_df, "path", "json_type") == [
        *expected,
        (expected[-1][0] + "[]", "number"),
    ]
    assert (
        len(set(spark.sparkContext.statusTracker().getJobIdsForGroup()) - jobs_before)
        <= 4
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("7", (7, 7, 7.0)),
        ('"-7"', (-7, -7, -7.0)),
        ('"007"', (None, 7, 7.0)),
        ('" 7"', (None, None, None)),
        ("12345678.91", (None, None, 12345678.91)),
        ('"NaN"', (None, None, None)),
        ("true", (None, None, None)),
    ],
)
def test_decodes_numeric_field_types(spark, value, expected):
    fields = {field_type: Field("v", field_type) for field_type in (ID, INTEGER, MONEY)}
    parsed_df = parse_payloads(
        spark.createDataFrame([(f'{{"v":{value}}}',)], "payload STRING"),
        fields.values(),
    )
    assert collect_sorted_rows(parsed_df.selectExpr(*decode(fields))) == [expected]
