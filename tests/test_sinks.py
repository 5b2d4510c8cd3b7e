from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import folders_opened, collect_sorted_rows
from tidemart.session import measured
from tidemart.sinks.keyed import FOLDERS_PER_COMPACTION, KeyedTable, TableLayout
from tidemart.sinks.tables import Table, day_range_filter
from tidemart.sinks.topics import BatchLog
from tidemart.storage import Location

SCHEMA = "id BIGINT, day STRING, version BIGINT"
MOVABLE_LAYOUT = TableLayout(
    key=("id",),
    partition="day",
    version=("version",),
    movable=True,
    ranged="id",
    schema=SCHEMA,
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def count_stored_rows(table_dir: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def test_replace_overwrites_only_selected_partitions(spark, tmp_path, rows):
    table = Table(spark, tmp_path, "day")
    table.replace(rows((1, "01", 1), (2, "02", 1), (3, "03", 1), (4, None, 1)))
    table.replace(rows((5, "02", 2)), day_range_filter("02", "03"))
    assert collect_sorted_rows(table.read()) == [
        (1, "01", 1),
        (4, None, 1),
        (5, "02", 2),
    ]
    with pytest.raises(ValueError):
        table.replace(rows((6, "09", 1)), day_range_filter("02", "03"))


def test_missing_table_or_partition_reads_as_empty(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path / "new", MOVABLE_LAYOUT)
    assert collect_sorted_rows(table.read()) == []
    table.upsert(rows((1, "01", 1)))
    assert table.read(["02"]).columns == ["id", "day", "version"]
    assert collect_sorted_rows(table.read(["02"])) == []


def test_old_partition_excludes_moved_row_without_scanning_other_partitions(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    for batch_df in (
        rows((1, "01", 1), (2, "01", 1)),
        rows((1, "02", 2)),
        rows((1, "01", 1)),
    ):
        table.upsert(batch_df)
    assert collect_sorted_rows(table.read(["01"])) == [(2, "01", 1)]
    assert all("day=01" in file for file in table.read(["01"]).inputFiles())


def test_latest_versions_survive_reordering_replays_merges_and_compaction(
    spark, tmp_path, rows
):
    rng = Random(3)
    versions = [
        (rng.randrange(12), rng.choice(["01", "02", None]), version)
        for version in range(80)
    ]
    expected = sorted({row[0]: row for row in versions}.values())
    rng.shuffle(versions)
    batches = [
        versions[start :: FOLDERS_PER_COMPACTION + 4]
        for start in range(FOLDERS_PER_COMPACTION + 4)
    ]
    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    for batch in batches + batches[:2]:
        table.upsert(rows(*batch))
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert (
        collect_sorted_rows(KeyedTable(spark, tmp_path, MOVABLE_LAYOUT).read())
        == expected
    )
    assert count_stored_rows(tmp_path) == len(expected)


def test_failed_writes_leave_table_unchanged(spark, tmp_path, rows, monkeypatch):
    def raise_io_error(*_):
        raise OSError("made-up failure")

    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    table.upsert(rows((1, "01", 1)))
    table.upsert(rows((1, "01", 2)))
    with pytest.raises(PySparkException):
        table.upsert(
            rows((1, "02", 3)).selectExpr("id", "day", "version DIV 0 AS version")
        )
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", raise_io_error)
        for write in (table.compact, lambda: table.upsert(rows((1, "02", 3)))):
            with pytest.raises(OSError):
                write()
    assert collect_sorted_rows(KeyedTable(spark, tmp_path, MOVABLE_LAYOUT).read()) == [
        (1, "01", 2)
    ]


def test_unused_files_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, rows
):
    KeyedTable(spark, tmp_path, MOVABLE_LAYOUT).upsert(rows((1, "01", 1)))
    previous_paths = set(tmp_path.rglob("*"))
    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    table.upsert(rows((1, "01", 2)))
    table.compact()
    assert previous_paths <= set(tmp_path.rglob("*"))
    assert [Path(folder) in previous_paths for folder in table.unused_folders()] == [
        True
    ]


def test_reader_sees_each_new_write(spark, tmp_path, rows):
    writer = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    reader = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    for version in range(3):
        writer.upsert(rows((1, "01", version)))
        writer.compact()
        assert collect_sorted_rows(reader.read()) == [(1, "01", version)]


def test_changes_returns_additions_and_retractions(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, TableLayout(key=("id",), version=("version",)))
    table.upsert(rows((1, "01", 5), (2, "01", 5), (3, "01", 5)))
    with table.changes(
        rows((1, "02", 6), (2, "02", 4), (3, "01", 5), (4, "02", 1)), "day"
    ) as changes_df:
        assert collect_sorted_rows(changes_df) == [
            (1, "01", 5, -1),
            (1, "02", 6, 1),
            (4, "02", 1, 1),
        ]


def test_accumulate_and_append_are_idempotent_per_batch(spark, tmp_path, rows):
    totals = KeyedTable(spark, tmp_path / "totals", TableLayout(key=("id", "day")))
    log = BatchLog(spark, tmp_path / "log", SCHEMA)
    for batch_id in ("first", "second", "second"):
        totals.accumulate(rows((1, None, 2), (1, None, 3)), batch_id)
        log.append(rows((1, batch_id, 1)), batch_id)
    assert collect_sorted_rows(totals.read()) == [(1, None, 10)]
    assert collect_sorted_rows(log.read()) == [(1, "first", 1), (1, "second", 1)]


@pytest.mark.parametrize("days", [2, 200])
def test_small_upsert_scans_only_folders_containing_its_keys(
    spark, tmp_path, rows, days
):
    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    table.upsert(
        spark.range(50 * days).selectExpr(
            "id", "string(id DIV 50) AS day", "1L AS version"
        )
    )
    with folders_opened() as update_scans:
        table.upsert(rows((3, "1", 2)))
    with folders_opened() as update_and_insert_scans:
        table.upsert(rows((99, "1", 2), (10**6, "new", 1)))
    assert (len(update_scans), len(update_and_insert_scans)) == (1, 1)
    assert collect_sorted_rows(table.lookup(rows((3, None, 0)))) == [(3, "1", 2)]
    assert [table.read([day]).count() for day in "01"] == [49, 51]


def test_prepared_batches_can_be_upserted_in_any_order(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    table.upsert(rows((1, "01", 1), (2, "01", 9)))
    updates_df = rows((1, "02", 2), (1, "03", 3), (2, "02", 2)).selectExpr(
        "*", "version AS batch"
    )
    prepared_df = measured(table.prepare_load(updates_df, "batch"))
    for batch_id in (3, 2, 3):
        table.upsert_prepared(prepared_df.filter(f"batch = {batch_id}").drop("batch"))
        assert collect_sorted_rows(table.read()) == [(1, "03", 3), (2, "01", 9)]


def test_upsert_matches_null_and_boundary_keys_and_applies_deletes(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, tmp_path, MOVABLE_LAYOUT)
    keys = [None, -(2**63), 2**63 - 1]
    for key in keys:
        table.upsert(rows((key, "01", 1)))
    table.upsert(
        rows(*((key, "02", 2) for key in keys)).selectExpr(
            "*", "id > 0 IS TRUE AS gone"
        ),
        removed="gone",
    )
    assert collect_sorted_rows(table.read()) == [(-(2**63), "02", 2), (None, "02", 2)]
