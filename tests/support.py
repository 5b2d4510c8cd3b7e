"""Test helpers for building small input tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tidemart.schemas import TABLE_SCHEMAS
from tidemart.sinks.tables import Table

NOON = datetime(2025, 2, 28, 12, tzinfo=UTC)
MICROSECOND, SECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1})
    for unit in ("microseconds", "seconds", "minutes", "hours", "days")
)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def ms(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def message(offset: int, timestamp: datetime = NOON, **columns) -> dict:
    return {"msg_offset": offset, "shard": 0, "arrived_at": timestamp, **columns}


def view(offset: int, mid: str | None, timestamp: datetime = NOON, **columns) -> dict:
    return (
        message(offset, timestamp, mid=mid, ts=ms(timestamp), page_id="home") | columns
    )


def order(offset: int, order_id: int, timestamp: datetime = NOON, **columns) -> dict:
    return (
        message(offset, timestamp, id=order_id, create_time=format_timestamp(timestamp))
        | columns
    )


def line(
    offset: int,
    line_id: int,
    order_id: int | None,
    timestamp: datetime = NOON,
    **columns,
) -> dict:
    return (
        message(
            offset,
            timestamp,
            id=line_id,
            order_id=order_id,
            create_time=format_timestamp(timestamp),
        )
        | columns
    )


def change(
    offset: int, table: str, change_type: str, timestamp: datetime = NOON, **data
) -> dict:
    event = {
        "table": table,
        "type": change_type,
        "ts": ms(timestamp) // 1000,
        "data": data,
    }
    return message(offset, timestamp, payload=json.dumps(event))


def app_message(offset: int, timestamp: datetime = NOON, **sections) -> dict:
    return message(
        offset,
        timestamp,
        payload=json.dumps({"common": {"mid": "a"}, "ts": ms(timestamp)} | sections),
    )


def make_saved_offset(
    topic: str, group_id: str, next_offset: int, shard: int = 0
) -> dict:
    return {
        "topic": topic,
        "group_id": group_id,
        "shard": shard,
        "next_offset": next_offset,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to a directory and return its path. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        _write(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def send(folder: Path, table: str, *rows: dict) -> str:
    """Write messages to a new Parquet file in a streaming source directory."""
    folder.mkdir(exist_ok=True)
    _write(folder / f"{uuid4().hex}.parquet", table, list(rows))
    return str(folder)


@contextmanager
def crash_after(owner: type, method: str):
    """Make the job fail right after the given write method runs, before its micro-batch is committed."""
    original_write = getattr(owner, method)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(owner, method, write_then_fail)
        yield


@contextmanager
def folders_opened():
    """Yield a list that records the directories scanned by any table within the context."""
    original_scan, scanned_dirs = Table._scan, []

    def record_and_scan(table, commit, parts):
        scanned_dirs.extend(f"{table.root.path}/{part.folder}" for part in parts)
        return original_scan(table, commit, parts)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_scan", record_and_scan)
        yield scanned_dirs


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def collect_sorted_rows(rows, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls last."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    values = zip(
        *(table[column].to_pylist() for column in columns or table.column_names)
    )
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding errors in sums of doubles."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_columns = [
        field.name
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} is not {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _write(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
        ),
        path,
    )
