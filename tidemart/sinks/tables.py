"""Parquet tables with atomic writes.

Each write goes to a new folder, ``segment=<id>/<partition column>=<value>/``. A manifest in
``_commits`` then lists the folders that make up the table. Readers use the latest manifest, so
they never see partial writes and open only the folders of the partitions they request.
A table supports one writer at a time and any number of readers.
"""

import json
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.session import configured, new_scratch_path, filter_unset_settings
from tidemart.sources.tables import create_empty_df
from tidemart.storage import Location

READER_GRACE_SECONDS = 3600

PartitionFilter = Callable[[str | None], bool]

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# File open overhead dominates small writes, so avoid coalescing all small partitions into one task.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}
# On a local filesystem, listing hundreds of folders is faster than launching a parallel listing job.
_FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}


class TablePart(NamedTuple):
    """A folder containing the data that one write added to one partition.

    ``overrides`` indicates that its keys may also appear in other folders. ``merges`` counts how many
    times its rows have been compacted. ``low`` and ``high`` bound its key range, if known.
    """

    folder: str
    partition: str | None
    overrides: bool = False
    merges: int = 0
    low: int | None = None
    high: int | None = None


class Commit(NamedTuple):
    number: int
    schema: dict | None
    parts: list[TablePart]
    notes: dict


class Table:
    """A table, optionally partitioned by one string column, that supports full and partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        schema: str = "",
    ):
        """``schema`` defines the table's columns until the first write."""
        self.spark = spark
        self.root = Location(spark, path)
        self.partition = partition
        self._empty_schema = schema
        self._seen = Commit(0, None, [], {})
        self._own: set[str] = set()
        self._unused_since: dict[str, float] = {}

    @property
    def notes(self) -> dict:
        """Writer-defined metadata stored in the latest commit."""
        return self._newest().notes

    def note(self, notes: Mapping) -> None:
        """Save ``notes`` in a metadata-only commit."""
        commit = self._newest()
        self._commit(commit, commit.schema, commit.parts, notes)

    def is_empty(self) -> bool:
        return not self._newest().parts

    def partitions(self) -> set[str | None]:
        return {part.partition for part in self._newest().parts}

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions``. Missing partitions yield no rows."""
        commit = self._newest()
        return self._scan(commit, filter_parts_by_partition(commit.parts, partitions))

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions matching ``partition_filter`` (all by default) with ``df``.

        If ``arranged`` is true, ``df`` is written with its existing partitioning and sort order.
        The ``rebuilt_at`` note is updated so that a stream can detect that its output was overwritten.
        """
        commit = self._newest()
        retained_parts = [
            part
            for part in commit.parts
            if partition_filter and not partition_filter(part.partition)
        ]
        new_parts = self._write(df, arranged=arranged)
        unexpected_partitions = {
            part.partition
            for part in new_parts
            if partition_filter and not partition_filter(part.partition)
        }
        if unexpected_partitions:
            raise ValueError(
                f"rows lie outside the rebuilt partitions: {unexpected_partitions}"
            )
        parts = (
            retained_parts
            + new_parts
            + self._displace(commit, retained_parts, new_parts)
        )
        self._commit(
            commit, df.schema.jsonValue(), parts, {"rebuilt_at": commit.number + 1}
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders. Those from earlier runs are left to the storage retention policy."""
        referenced = {part.folder for part in self._newest().parts}
        all_folders = (
            part.folder
            for segment in self.root.names()
            for part in self._parts_of(segment)
        )
        return [
            f"{self.root.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _displace(
        self,
        commit: Commit,
        retained_parts: Sequence[TablePart],
        new_parts: Sequence[TablePart],
    ) -> list[TablePart]:
        """Hook for adding parts to the retained partitions after a partial overwrite. Adds none by default."""
        return []

    def _newest(self) -> Commit:
        """Return the latest commit, listing ``_commits`` only if the cached commit is stale."""
        number = self._seen.number
        if (self.root / _commit_path(number + 1)).exists() or not (
            self.root / _commit_path(number)
        ).exists():
            for name in (self.root / "_commits").names()[-1:]:
                commit = Commit(
                    **json.loads((self.root / f"_commits/{name}").read_text())
                )
                self._seen = commit._replace(
                    parts=[TablePart(*part) for part in commit.parts]
                )
        return self._seen

    def _scan(self, commit: Commit, parts: Sequence[TablePart]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema) if commit.schema else self._empty_schema
        )
        if not parts:
            return create_empty_df(self.spark, schema or StructType())
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        with configured(
            self.spark,
            filter_unset_settings(
                self.spark, _FILE_LISTING_SETTINGS if self.root.is_local() else {}
            ),
        ):
            return reader.parquet(
                *(f"{self.root.path}/{part.folder}" for part in parts)
            ).selectExpr(*schema.names)

    def _write(
        self, df: DataFrame, order: Sequence[str] = (), arranged=False, **part_fields
    ) -> list[TablePart]:
        segment = f"segment=s{uuid4().hex}"
        partition_columns = [self.partition] if self.partition else []
        if partition_columns and not arranged:
            # Rebalance so small partitions produce few files while large ones are still written in parallel.
            df = df.hint("rebalance", self.partition)
        if order:
            df = df.sortWithinPartitions(*partition_columns, *order)
        with configured(
            df.sparkSession,
            filter_unset_settings(
                df.sparkSession,
                _PARTITIONED_WRITE_SETTINGS if partition_columns else {},
            ),
        ):
            df.write.partitionBy(*partition_columns).parquet(
                f"{self.root.path}/{segment}"
            )
        parts = [part._replace(**part_fields) for part in self._parts_of(segment)]
        self._own.update([segment], (part.folder for part in parts))
        return parts

    def _parts_of(self, segment: str) -> list[TablePart]:
        if not self.partition:
            return [TablePart(segment, None)]
        partition_values = {
            name: unquote(name.partition("=")[2])
            for name in (self.root / segment).names()
        }
        return [
            TablePart(
                f"{segment}/{name}", None if value == _NULL_PARTITION_NAME else value
            )
            for name, value in partition_values.items()
        ]

    def _commit(
        self,
        parent: Commit,
        schema: dict | None,
        parts: list[TablePart],
        notes: Mapping | None = None,
    ) -> None:
        commit = Commit(
            parent.number + 1, schema, parts, {**parent.notes, **(notes or {})}
        )
        manifest_path = _commit_path(commit.number)
        (self.root / manifest_path).create_text(json.dumps(commit._asdict()))
        self._seen = commit
        self._own.add(manifest_path)
        referenced = {
            manifest_path,
            *(part.folder for part in parts),
            *(part.folder.split("/")[0] for part in parts),
        }
        for unused_path in self._own - referenced:
            self._unused_since.setdefault(unused_path, time.monotonic())
        self._remove_unused(READER_GRACE_SECONDS)

    def _remove_unused(self, grace_seconds: float) -> None:
        """Delete unreferenced files written by this instance once the reader grace period has elapsed."""
        for path, unused_since in list(self._unused_since.items()):
            if time.monotonic() - unused_since >= grace_seconds:
                (self.root / path).remove()
                self._own.discard(path)
                del self._unused_since[path]


def publish(
    df: DataFrame,
    name: str,
    output: str | None = None,
    partition: str | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Overwrite the table at ``output`` with ``df`` and return a DataFrame that reads it back.

    If ``output`` is omitted, create a new table called ``name`` in the shared scratch folder.
    """
    spark = df.sparkSession
    table = Table(spark, output or new_scratch_path(spark, name), partition)
    table.replace(df, arranged=arranged)
    return table.read()


def day_range_filter(first_day: str | None, last_day: str | None) -> PartitionFilter:
    """Build a partition filter for an inclusive date range. The null partition matches only if neither bound is set."""
    if first_day is None and last_day is None:
        return lambda day: True
    return lambda day: day is not None and (first_day or day) <= day <= (
        last_day or day
    )


def filter_parts_by_partition(
    parts: Sequence[TablePart], partitions: Iterable[str | None] | None
) -> list[TablePart]:
    requested = None if partitions is None else set(partitions)
    return [part for part in parts if requested is None or part.partition in requested]


def _commit_path(number: int) -> str:
    return f"_commits/{number:012d}.json"
