"""User demographics: age, age bands and gender labels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, month, when, year

from tidemart.functions.times import is_valid_date_string

# Dashboard labels for genders and for the age bands under 20, 20 to 29, and 30 and over.
GENDER_LABELS = {"F": "女", "M": "男"}
AGE_BAND_LABELS = ("20岁以下", "20到29岁", "30岁以上")
AGE_BAND_CODES = ("under_20", "20_to_29", "30_up")


def age_on(day: str | Column, birthday: str = "birthday") -> Column:
    """Return the age in years as of ``day``, truncated towards zero; null if the birthday string is invalid.

    Dates are subtracted as yyyyMMdd integers, so a 29 February birthday falls on 1 March in non-leap years.
    """
    day = (
        lit(date.fromisoformat(day).isoformat()).cast("date")
        if isinstance(day, str)
        else day
    )
    as_of_ymd = year(day) * 10000 + month(day) * 100 + F.day(day)
    birth_ymd = expr(f"try_cast(replace({birthday}, '-') AS BIGINT)")
    return when(
        is_valid_date_string(birthday),
        ((as_of_ymd - birth_ymd) / 10000).try_cast("int"),
    )


def age_band(age: str, labels: Sequence[str] = AGE_BAND_LABELS) -> Column:
    young_label, middle_label, older_label = labels
    years = expr(age)
    return (
        when(years < 20, young_label)
        .when(years < 30, middle_label)
        .when(years >= 30, older_label)
    )


def gender_label(gender: str) -> Column:
    """Map a gender code to its dashboard label, leaving unmapped values unchanged."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in GENDER_LABELS.items()
    )
    return expr(f"CASE {gender} {cases} ELSE {gender} END")
