"""UTC date and hour helpers for device timestamps (epoch milliseconds) and database timestamp strings."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

from tidemart.functions.numbers import floor_div

UTC = "UTC"
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOURS = tuple(f"{hour:02d}" for hour in range(24))

_EPOCH = date(1970, 1, 1)
_MAX_EPOCH_MS = ((date.max - _EPOCH).days + 1) * DAY_MS - 1
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def to_epoch_day(day: str) -> int:
    """Convert a ``yyyy-MM-dd`` string to days since 1970-01-01; raise ``ValueError`` for any other string."""
    parsed = date.fromisoformat(day)
    if parsed.isoformat() != day:
        raise ValueError(f"not a yyyy-MM-dd day: {day!r}")
    return (parsed - _EPOCH).days


def day_start_ms(day: str) -> int:
    return to_epoch_day(day) * DAY_MS


def add_days(day: str, days: int) -> str:
    return (_EPOCH + timedelta(days=to_epoch_day(day) + days)).isoformat()


def date_range(first_day: str, last_day: str) -> list[str]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    return [
        add_days(first_day, n)
        for n in range(to_epoch_day(last_day) - to_epoch_day(first_day) + 1)
    ]


def is_valid_ts(ts: str = "ts") -> Column:
    """Check whether a device timestamp is in the years 1970 to 9999; other values are treated as missing."""
    return expr(f"{ts} IS NOT NULL AND {ts} >= 0 AND {ts} <= {_MAX_EPOCH_MS}")


def within_days(first_day: str | None, last_day: str | None, ts: str = "ts") -> Column:
    """Return an inclusive date-range predicate on a device timestamp that can be pushed down to the file scan."""
    min_ms = max(day_start_ms(first_day), 0) if first_day else 0
    max_ms = day_start_ms(last_day) + DAY_MS - 1 if last_day else _MAX_EPOCH_MS
    return expr(f"{ts} >= {min_ms} AND {ts} <= {max_ms}")


def ts_date(ts: str = "ts") -> Column:
    is_valid = f"{ts} >= 0 AND {ts} <= {_MAX_EPOCH_MS}"
    return expr(
        f"if({is_valid}, date_from_unix_date(try_cast({ts} DIV {DAY_MS} AS INT)), NULL)"
    )


def ts_day(ts: str = "ts") -> Column:
    """Format a device timestamp as ``yyyy-MM-dd``."""
    return ts_date(ts).cast("string")


def ts_hour(ts: str = "ts") -> Column:
    """Return the two-digit hour of a device timestamp."""
    hour_sql = f"lpad(CAST({ts} DIV {HOUR_MS} % 24 AS STRING), 2, '0')"
    return expr(f"if({ts} >= 0 AND {ts} <= {_MAX_EPOCH_MS}, {hour_sql}, NULL)")


def _shift_to_timezone_sql(ts: str, zone: str) -> str:
    """Build SQL that shifts epoch milliseconds so their UTC date and hour are those in ``zone``, e.g. "+08:00"."""
    if not re.fullmatch(r"[\w/:+-]+", zone):
        raise ValueError(f"not a time zone: {zone!r}")
    timestamp_sql = f"timestamp_millis(if({ts} BETWEEN {-_MAX_EPOCH_MS} AND {_MAX_EPOCH_MS}, {ts}, NULL))"
    return (
        ts
        if zone == UTC
        else f"unix_millis(from_utc_timestamp({timestamp_sql}, '{zone}'))"
    )


def ts_local_date(ts: str, zone: str) -> Column:
    """Return the local date of a valid timestamp in ``zone``."""
    return date_from_unix_date(
        floor_div(_shift_to_timezone_sql(ts, zone), DAY_MS).try_cast("int")
    )


def ts_local_hour(ts: str, zone: str) -> Column:
    """Return the two-digit local hour of a valid timestamp in ``zone``."""
    return expr(
        f"lpad(string(pmod({_shift_to_timezone_sql(ts, zone)}, {DAY_MS}) DIV {HOUR_MS}), 2, '0')"
    )


def format_epoch_hour(epoch_hour: str) -> Column:
    """Format hours since the Unix epoch as ``yyyy-MM-dd HH``."""
    date_sql = (
        f"date_from_unix_date(int(({epoch_hour} - pmod({epoch_hour}, 24)) DIV 24))"
    )
    return expr(
        f"string({date_sql}) || ' ' || lpad(string(pmod({epoch_hour}, 24)), 2, '0')"
    )


def is_valid_date_string(text: str) -> Column:
    """Check whether a string is a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return expr(
        rf"try_cast({text} AS DATE) IS NOT NULL AND {text} RLIKE r'\A{_DATE_PATTERN}\z'"
    )


def parse_day(text: str) -> Column:
    """Extract the date part of a ``yyyy-MM-dd HH:mm:ss`` string; null for any other input."""
    return _if_valid_timestamp_string(text, f"substring({text}, 1, 10)")


def parse_hour(text: str) -> Column:
    return _if_valid_timestamp_string(text, f"substring({text}, 12, 2)")


def parse_epoch_ms(text: str) -> Column:
    """Parse a timestamp string to epoch milliseconds; null if it is invalid."""
    date_ms = f"unix_date(try_cast(substring({text}, 1, 10) AS DATE)) * {DAY_MS}L"
    time_parts_ms = (
        f"try_cast(substring({text}, {position}, 2) AS BIGINT) * {unit_ms}"
        for position, unit_ms in ((12, HOUR_MS), (15, MINUTE_MS), (18, SECOND_MS))
    )
    return _if_valid_timestamp_string(text, " + ".join((date_ms, *time_parts_ms)))


def _if_valid_timestamp_string(text: str, value: str) -> Column:
    is_valid_date = f"try_cast(substring({text}, 1, 10) AS DATE) IS NOT NULL"
    return expr(
        rf"if({text} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z' AND {is_valid_date}, {value}, NULL)"
    )
