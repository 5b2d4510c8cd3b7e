"""Streaming job that deduplicates page views into one row per active device and day.

The state store tracks the devices already counted on recent days, so a typical batch reads no rows
from the table. Lookups are needed only for days behind the watermark and days written by an earlier
run or a backfill. Arbitrarily late views are therefore counted, and losing the checkpoint loses no data.
"""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.defaults import AGE_DATE
from tidemart.functions.numbers import floor_div
from tidemart.functions.times import (
    DAY_MS,
    HOUR_MS,
    UTC,
    format_epoch_hour,
    is_valid_ts,
    ts_local_date,
    ts_local_hour,
)
from tidemart.operators.versions import earliest
from tidemart.plans.active_devices import DAU_COLUMNS, build_dau_rows, open_dau_table
from tidemart.plans.views import get_entry_views
from tidemart.schemas import RECORD_FIELDS
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.topics import BatchLog
from tidemart.sources.dimensions import open_dimensions
from tidemart.sources.streams import Source, open_stream, stored_topic_glob
from tidemart.sources.tables import load
from tidemart.streaming.positions import (
    Positions,
    ConsumerPositionStore,
    is_consumed,
    get_saved_positions,
)
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import (
    BATCH_INTERVAL,
    Batch,
    finish,
    side,
    union_streams,
    start_stateful_stream,
    read_watermark_ms,
)

STAGES = ("rows_in", "entry_rows", "unusable_rows", "first_visits", "late_first_visits")
COUNTER_LAYOUT = TableLayout(
    key=("dt", "hr"),
    schema="dt STRING, hr STRING, devices BIGINT, new_devices BIGINT, guests BIGINT",
)

# How long a day stays in state, measured from its start. Affects state size only, never results.
_STATE_RETENTION = "4 days"


def open_stage_log(spark: SparkSession, path: str) -> BatchLog:
    """Open the log of row counts at each stage of the job, per batch and arrival hour."""
    return BatchLog(
        spark,
        path,
        ", ".join(["arrival_hour STRING", *(f"{stage} BIGINT" for stage in STAGES)]),
    )


def open_counter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of active-device counts per day and hour, with new-device and guest subtotals."""
    return KeyedTable(spark, path, COUNTER_LAYOUT)


@service
def start_active_devices(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    dimensions: str | None = None,
    age_date: str | None = None,
    zone: str = UTC,
    metrics: str | None = None,
    counters: str | None = None,
    positions: Positions = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain the active-device table at ``output``: each device's first entry view per day in ``zone``.

    If ``dimensions`` is given, rows are enriched with user and province attributes. Ages are computed
    as of ``age_date``, defaulting to the view's arrival date. ``metrics`` and ``counters`` are the paths
    of the stage log and the hourly counters. With ``positions``, the job starts from the offsets of
    consumer group 'dau' and commits offsets after each batch. Starting with a new checkpoint begins a
    new run, which leaves rows from earlier runs unchanged.
    """
    table = open_dau_table(spark, output)
    lookups = open_dimensions(spark, dimensions) if dimensions else None
    stage_log = open_stage_log(spark, metrics) if metrics else None
    counter_table = open_counter_table(spark, counters) if counters else None
    position_store = ConsumerPositionStore.of(spark, positions, "dau")
    retraction_columns = [
        *(("arrived_at", "ts") if stage_log else ()),
        *(("hr", "is_new", "user_id") if counter_table else ()),
    ]

    def write_first_visits(
        views: DataFrame, first_views: DataFrame, batch: Batch
    ) -> None:
        run_metadata = _build_run_metadata(table, batch)
        extra_columns = {
            "hr": ts_local_hour("ts", zone),
            "run_no": lit(run_metadata["run_no"]),
        }
        is_known_new = col("is_new_device") & ~col("dt").isin(
            run_metadata["foreign_days"]
        )
        new_visits, candidates = (
            first_views.filter(condition)
            .drop("is_new_device")
            .withColumns(extra_columns)
            for condition in (is_known_new, ~is_known_new)
        )
        late_views = get_entry_views(views, zone).filter(
            _day_start_ms(zone) <= read_watermark_ms(spark, checkpoint, batch)
        )
        candidates = candidates.unionByName(
            earliest(late_views, ["dt", "mid"]).withColumns(extra_columns)
        )
        with (
            nullcontext()
            if candidates.isEmpty()
            else table.changes(candidates, *retraction_columns)
        ) as candidate_changes:
            changes = new_visits.selectExpr("*", "1 AS sign")
            changes = (
                changes
                if candidate_changes is None
                else changes.unionByName(candidate_changes)
            )
            # Write the table last, so a batch retried before that write computes the same changes.
            if stage_log:
                stage_log.append(_count_rows_by_stage(views, changes), batch.name)
            if counter_table:
                counter_table.accumulate(_compute_counter_deltas(changes), batch.name)
            first_visits = changes.filter("sign = 1").selectExpr(
                "*", "hr AS streamed_hr", "false AS corrected"
            )
            is_insert_only = (
                candidate_changes is None
                or candidate_changes.filter("sign = -1").isEmpty()
            )
            (table.insert if is_insert_only else table.upsert)(
                build_dau_rows(first_visits, lookups, age_date, zone), run_metadata
            )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.notes.get("batch") != batch.name:
            write_first_visits(side(batch_df, "view"), side(batch_df, "leading"), batch)
        position_store.save(batch, page_log=side(batch_df, "view"))

    views = position_store.open(source, "page_log", checkpoint)
    passthrough_views = (
        _strip_non_entry_views(views)
        if stage_log or position_store.are_saved
        else views.filter("last_page_id IS NULL")
    )
    # Spark uses the minimum of all watermarks, so the arrival-time watermark guards against device clock skew.
    stream = union_streams(
        view=passthrough_views.withWatermark("arrived_at", _STATE_RETENTION),
        leading=_get_first_entry_views(views, zone),
    )
    return start_stateful_stream(stream, write_batch, checkpoint, interval)


def _strip_non_entry_views(views: DataFrame) -> DataFrame:
    """Null out the payload of non-entry views, which are only counted, to keep batches small."""
    payload_columns = (
        name for name in RECORD_FIELDS["page_log"] if name != "last_page_id"
    )
    return views.withColumns(
        {
            name: expr(f"if(last_page_id IS NULL, {name}, NULL)")
            for name in payload_columns
        }
    )


def _day_start_ms(zone: str) -> Column:
    return unix_date(ts_local_date("ts", zone)).cast("long") * DAY_MS


def _get_first_entry_views(views: DataFrame, zone: str) -> DataFrame:
    """Return each batch's entry views that have the lowest offset so far for their device and day."""
    entry_views = get_entry_views(views, zone)
    return (
        entry_views.select(
            struct("*").alias("view"),
            "mid",
            "msg_offset",
            timestamp_millis(_day_start_ms(zone)).alias("day"),
        )
        .withWatermark("day", _STATE_RETENTION)
        .withColumn("batch_time", current_timestamp())
        .groupBy("day", "mid")
        .agg(
            expr("min(struct(msg_offset, batch_time, view)) AS leading"),
            expr("min(batch_time) AS first_batch"),
            expr("max(batch_time) AS last_batch"),
        )
        .filter("leading.batch_time = last_batch")
        .selectExpr("leading.view.*", "first_batch = last_batch AS is_new_device")
    )


def _build_run_metadata(table: KeyedTable, batch: Batch) -> dict:
    """Build the table's writer metadata. ``foreign_days`` may contain devices missing from this run's state."""
    previous = table.notes
    is_new_run = previous.get("run") != batch.run
    is_rebuilt = previous.get("rebuilt_at") != previous.get("rebuild_seen")
    return {
        "batch": batch.name,
        "run": batch.run,
        "run_no": previous.get("run_no", 0) + is_new_run,
        "rebuild_seen": previous.get("rebuilt_at"),
        "foreign_days": (
            sorted(table.partitions())
            if is_new_run or is_rebuilt
            else previous["foreign_days"]
        ),
    }


def _count_rows_by_stage(views: DataFrame, changes: DataFrame) -> DataFrame:
    hour = floor_div("unix_millis(arrived_at)", HOUR_MS)
    input_metrics = views.withColumns(
        {"hour": hour, "timed": is_valid_ts()}
    ).selectExpr(
        "hour",
        "1 AS rows_in",
        "int(last_page_id IS NULL) AS entry_rows",
        "int(last_page_id IS NULL AND (mid IS NULL OR NOT timed)) AS unusable_rows",
    )
    visit_metrics = changes.withColumn("hour", hour).selectExpr(
        "hour",
        "sign AS first_visits",
        f"if(ts < (hour - pmod(hour, 24)) * {HOUR_MS}, sign, 0) AS late_first_visits",
    )
    return (
        input_metrics.unionByName(visit_metrics, allowMissingColumns=True)
        .groupBy("hour")
        .agg(*(expr(f"coalesce(sum({stage}), 0) AS {stage}") for stage in STAGES))
        .select(format_epoch_hour("hour").alias("arrival_hour"), *STAGES)
    )


def _compute_counter_deltas(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "dt",
        "hr",
        "sign AS devices",
        "if(is_new = '1', sign, 0) AS new_devices",
        "if(user_id IS NULL, sign, 0) AS guests",
    )


@job
def dau_wide_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Replay the stored page log through the active-device job, with a restart, and return its table."""
    replay = Replay(spark, data_dir, folder)
    output = replay.path("active-devices")
    options = {
        "dimensions": data_dir,
        "age_date": age_date,
        "metrics": replay.path("stages"),
    }
    replay.run(
        partial(
            start_active_devices, spark, replay.in_place("page_log"), output, **options
        )
    )
    return open_dau_table(spark, output).read().select(*DAU_COLUMNS)


@job
def dau_stage_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the rows that enter the active-device job and pass each of its stages, per arrival hour."""
    replay = Replay(spark, data_dir, folder)
    output = replay.path("active-devices")
    metrics = replay.path("stages")
    replay.run(
        partial(
            start_active_devices,
            spark,
            replay.in_place("page_log"),
            output,
            metrics=metrics,
        )
    )
    sums = (F.sum(stage).alias(stage) for stage in STAGES)
    return open_stage_log(spark, metrics).read().groupBy("arrival_hour").agg(*sums)


@job
def stream_dau_live_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update hourly active-device counts incrementally from the stream, without recomputing any day."""
    replay = Replay(spark, data_dir, folder)
    output = replay.path("active-devices")
    counters = replay.path("counters")
    replay.run(
        partial(
            start_active_devices,
            spark,
            replay.in_place("page_log"),
            output,
            counters=counters,
        )
    )
    return open_counter_table(spark, counters).read().filter("devices > 0")


@job
def dau_restart_from_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None, group_id: str = "dau"
) -> DataFrame:
    """Run the active-device job up to its committed offsets, then over the whole log with a new checkpoint.

    ``run_no`` identifies the run that counted a device. The second run adds only devices the first missed.
    """
    replay = Replay(spark, data_dir, folder)
    output = replay.path("active-devices")
    page_log = open_stream(spark, stored_topic_glob(data_dir, "page_log"), "page_log")
    saved_positions = get_saved_positions(
        load(spark, data_dir, "consumer_offsets"), "page_log", group_id
    )
    for run, source in enumerate(
        (page_log.filter(is_consumed(saved_positions)), page_log)
    ):
        finish(
            start_active_devices(
                spark, source, output, replay.checkpoint(run), interval=None
            )
        )
    return (
        open_dau_table(spark, output)
        .read()
        .select("dt", "mid", "hr", "msg_offset", "run_no")
    )
