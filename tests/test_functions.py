import pytest
from pyspark.sql.functions import col, concat, lit

from tidemart.functions.numbers import cents, floor_div, parse_id
from tidemart.functions.people import AGE_BAND_CODES, age_band, age_on, gender_label
from tidemart.functions.text import highlight, contains_all_terms, search_terms, tokens
from tidemart.functions.times import (
    to_epoch_day,
    format_epoch_hour,
    parse_epoch_ms,
    ts_day,
    ts_hour,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``expected`` to its value."""

    def assert_expression(dtype: str, expression, expected: dict) -> None:
        df = spark.createDataFrame([(value,) for value in expected], f"x {dtype}")
        assert dict(df.select("x", expression).collect()) == expected

    return assert_expression


def test_parse_id_accepts_only_canonical_integers(check):
    invalid = ["007", " 7", "+7", "7.0", "-0", "７", "", "9" * 20, None]
    check("STRING", parse_id("x"), {"7": 7, "0": 0, "-7": -7, **dict.fromkeys(invalid)})


def test_cents_rounds_to_nearest(check):
    check("DOUBLE", cents("x"), {1.15: 115, 0.07: 7, -19.99: -1999, None: 0})


def test_floor_div_rounds_down(check):
    check(
        "BIGINT",
        floor_div("x", 10),
        {value: value // 10 for value in (0, 9, 10, -1, -10, -11, -(2**63))},
    )


def test_age_truncates_to_whole_years(check):
    ages = {
        "2004-02-28": 1,
        "2004-02-29": 0,
        "2005-03-01": 0,
        "2006-02-27": 0,
        "2006-02-28": -1,
    }
    check(
        "STRING",
        age_on("2005-02-28", "x"),
        ages | dict.fromkeys(["2003-02-29", "2004-2-1", "0000-01-01", None]),
    )
    check("STRING", age_on("2005-03-01", "x"), {"2004-02-29": 1})


def test_age_band_and_gender_labels(check):
    bands = {
        -1: "under_20",
        19: "under_20",
        20: "20_to_29",
        29: "20_to_29",
        30: "30_up",
        None: None,
    }
    check("INT", age_band("x", AGE_BAND_CODES), bands)
    check("STRING", gender_label("x"), {"F": "女", "M": "男", "f": "f", None: None})


def test_device_timestamps_are_valid_from_1970_to_9999(check):
    max_ts = 253402300799999
    hours = {
        0: "1970-01-01 00",
        max_ts: "9999-12-31 23",
        -1: None,
        max_ts + 1: None,
        None: None,
    }
    check("BIGINT", concat(ts_day("x"), lit(" "), ts_hour("x")), hours)
    check("BIGINT", format_epoch_hour("x"), {25: "1970-01-02 01", -1: "1969-12-31 23"})


def test_parse_epoch_ms_requires_exact_format(check):
    invalid = [
        "1970-01-02",
        "1970-01-02T00:00:01",
        "1970-01-02 24:00:00",
        "1970-01-02 00:00:01\n",
        "",
        None,
    ]
    check(
        "STRING",
        parse_epoch_ms("x"),
        {"1970-01-02 00:00:01": 86_401_000, **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize("day", ["20250228", "2025-2-28", "2025-02-30", "' OR true"])
def test_to_epoch_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        to_epoch_day(day)


def test_tokens(check):
    expected = {
        "Zuvano手机 X19  Pro": ["zuvano", "手", "机", "x19", "pro"],
        "Café ＰＬＵＳ a+b_c": ["café", "ｐｌｕｓ", "a", "b", "c"],
        "𠀀〇かな🎁²": ["𠀀", "〇", "かな", "²"],
        "...": [],
        None: None,
    }
    check("STRING", tokens(col("x")), expected)


def test_match_requires_all_terms_and_non_empty_query(check):
    matches = contains_all_terms(tokens(lit("Zuvano 手机 Pro")), search_terms(col("x")))
    check(
        "STRING",
        matches,
        {
            "机手  ZUVANO": True,
            "pro pro": True,
            "zuva": False,
            "pro max": False,
            ".*": False,
        },
    )


def test_highlight_only_modifies_whole_tokens(check):
    expected = {
        "A+b ab $1 手机": "<em>A</em>+<em>b</em> ab $1 <em>手</em>机",
        "\\ 🎁\n": "\\ 🎁\n",
        "": "",
    }
    check("STRING", highlight(col("x"), search_terms(lit("a+b 手"))), expected)
