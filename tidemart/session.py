"""Spark session configuration, the shared scratch directory, and checkpointing and caching helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from tempfile import mkdtemp
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemart.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Config key and default for the target number of rows per shuffle partition.
TASK_ROWS_SETTING = "spark.tidemart.taskRows"
TASK_ROWS = 200_000


def build_session(
    name: str = "tidemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master, memory and the shared directory come from ``spark-submit``."""
    config = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Every micro-batch runs the same few hundred generated classes; the default cache holds 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Split skewed join partitions even if that adds a shuffle after the join.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        **(settings or {}),
    }
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_settings(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return settings that bound the work per task for a shuffle with the given row count.

    AQE coalesces small partitions but never adds any. It splits a skewed join partition only if it
    is several times the median size, which cannot happen when there are only a few partitions.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = int(
        spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    skew_settings = filter_unset_settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m"}
    )
    return {key: str(max(current_partitions, required_partitions)), **skew_settings}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = mkdtemp(prefix="tidemart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return f"{get_shared_dir(spark)}/tidemart/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that Spark has accurate size statistics and can broadcast small results.

    The output directory is unique to this run and is deleted on exit.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    Location(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[int]:
    """Eagerly cache ``rows`` so that later joins have accurate size statistics, and yield the row count."""
    with cached(rows):
        yield rows.count()
