"""Replay stored topics through the streaming jobs, to backfill history or test a change."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.numbers import floor_div
from tidemart.functions.times import DAY_MS
from tidemart.schemas import TABLE_SCHEMAS
from tidemart.session import configured, new_scratch_path, filter_unset_settings
from tidemart.sources.streams import (
    get_batch_bytes,
    open_file_stream,
    stored_topic_glob,
)
from tidemart.sources.tables import (
    load,
    load_for_parsing,
    repartition_for_parsing,
    table_path,
    get_task_bytes,
)
from tidemart.storage import Location
from tidemart.streaming.runner import finish

# Sentinel number for the single part of an empty table.
EMPTY_PART = -(2**31)
# Trigger interval for jobs that run continuously during a replay.
LIVE_INTERVAL = "100 milliseconds"


class Replay:
    """Delivers stored topic tables to streaming queries one part at a time.

    Inputs, outputs and checkpoints are stored under ``folder``, by default a new shared scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = Location(spark, folder or new_scratch_path(spark, "replay"))
        self._staged: dict[int, list[str]] = defaultdict(list)
        self._tables: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root.path}/{name}"

    def in_place(self, table: str) -> Callable[[], DataFrame]:
        """Return a source that reads a table in place: the lower half of its offsets, then the rest after a restart.

        No data is copied. Batches follow file order, which may differ from offset order.
        """
        min_offset, max_offset = self._offset_range(table)
        is_first_half = col("msg_offset") <= (min_offset + max_offset) // 2
        path_glob = stored_topic_glob(self.data_dir, table)
        self._tables.add(table)
        for part in range(2):
            self._staged.setdefault(part, [])

        def read_half(part: int) -> DataFrame:
            glob_filter = "no file yet" if part in self._staged else "*"
            options = {
                "pathGlobFilter": glob_filter,
                "maxBytesPerTrigger": get_batch_bytes(self.spark),
            }
            return open_file_stream(self.spark, path_glob, table, **options).filter(
                ~is_first_half if part else is_first_half
            )

        def build_stream() -> DataFrame:
            union_df = read_half(0).union(read_half(1))
            return (
                repartition_for_parsing(union_df, self.data_dir, table)
                if "payload" in union_df.columns
                else union_df
            )

        return build_stream

    def feed(self, table: str, part_expr: Column | None = None) -> str:
        """Stage a table in numbered parts (``by_offset`` by default) and return the directory they are delivered to."""
        part_number = (self.by_offset(table) if part_expr is None else part_expr).cast(
            "int"
        )
        load_table = load_for_parsing if "payload" in TABLE_SCHEMAS[table] else load
        messages_df = load_table(self.spark, self.data_dir, table)
        self._tables.add(table)
        staging_dir = self.root / f"staged/{table}"
        # A row group is the smallest unit that a task can read.
        writer = messages_df.withColumn("part", part_number).write.option(
            "parquet.block.size", get_task_bytes(self.spark)
        )
        writer.partitionBy("part").parquet(staging_dir.path)
        if not staging_dir.names():
            messages_df.write.parquet(f"{staging_dir.path}/part={EMPTY_PART}")
        for name in staging_dir.names():
            self._staged[int(name.removeprefix("part="))].append(table)
        input_dir = self.root / f"input/{table}"
        input_dir.make_folder()
        return input_dir.path

    def feed_in_order(self, table: str, part_expr: Column | None = None) -> DataFrame:
        """Like ``feed``, but return a stream that reads one part per batch, so batches are in offset order."""
        return open_file_stream(self.spark, self.feed(table, part_expr), table)

    def by_offset(self, table: str) -> Column:
        """Return a part number expression with two offset ranges, or more if the batch size limit requires it."""
        num_parts = max(2, ceil(self._size(table) / get_batch_bytes(self.spark)))
        low, high = self._offset_range(table)
        return expr(
            f"least(floor((double(msg_offset) - {low}) / {(high - low + 1) / num_parts}), {num_parts - 1})"
        )

    def by_days(self, tables: Sequence[str], days_per_part: int) -> dict[str, Column]:
        """Return a part number expression per table, with offset ranges of ``days_per_part`` arrival days.

        Each day starts at its lowest offset. A part is numbered by its last day, in days since the Unix epoch.
        """
        arrival_day = floor_div("unix_millis(arrived_at)", DAY_MS)
        by_day = {
            name: load(self.spark, self.data_dir, name).groupBy(arrival_day)
            for name in tables
        }
        start_offsets = {
            name: grouped.min("msg_offset").collect()
            for name, grouped in by_day.items()
        }
        days = sorted(
            {day for day_offsets in start_offsets.values() for day, _ in day_offsets}
        )
        part_by_day = {
            day: part[-1] for part in batched(days, days_per_part) for day in part
        }

        def build_part_expr(day_offsets: list) -> Column:
            cases = (
                when(col("msg_offset") >= offset, part_by_day[day])
                for day, offset in sorted(day_offsets)[::-1]
            )
            return coalesce(*cases, lit(EMPTY_PART))

        return {
            name: build_part_expr(day_offsets)
            for name, day_offsets in start_offsets.items()
        }

    def deliver(self, last_part: int) -> None:
        """Move each table's staged parts, up to and including ``last_part``, to its input directory."""
        for part in sorted(number for number in self._staged if number <= last_part):
            for table in self._staged.pop(part):
                (self.root / f"staged/{table}/part={part}").move_to(
                    self.root / f"input/{table}/{part}"
                )

    def parts(self) -> Iterator[int]:
        """Deliver one part per iteration and yield its number."""
        for part in sorted(self._staged):
            self.deliver(part)
            yield part

    def run(self, *jobs: Callable[..., StreamingQuery]) -> None:
        """For each part, run the jobs sequentially from their checkpoints until all available data is processed.

        A job is a ``start_*`` function with all arguments bound except ``checkpoint`` and ``interval``.
        """
        with configured(self.spark, self._small_scans()):
            for _ in self.parts():
                for job_number, start_job in enumerate(jobs):
                    finish(
                        start_job(checkpoint=self.checkpoint(job_number), interval=None)
                    )

    def checkpoint(self, job_number: int = 0) -> str:
        return self.path(f"checkpoints/{job_number}")

    def _small_scans(self) -> dict[str, str]:
        """Return settings that scale scan tasks with batch size; by default Spark creates one split per core."""
        max_batch_bytes = min(
            max(map(self._size, self._tables), default=0), get_batch_bytes(self.spark)
        )
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            ceil(max_batch_bytes / get_task_bytes(self.spark)),
        )
        return filter_unset_settings(
            self.spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}
        )

    def _size(self, table: str) -> int:
        return Location(self.spark, table_path(self.data_dir, table)).size()

    def _offset_range(self, table: str) -> list[int]:
        bounds_df = load(self.spark, self.data_dir, table).selectExpr(
            "min(msg_offset)", "max(msg_offset)"
        )
        return [offset or 0 for offset in bounds_df.collect()[0]]
