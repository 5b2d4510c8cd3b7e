"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tidemart.schemas import TABLE_SCHEMAS
from tidemart.storage import Location

# Session config key for the target on-disk bytes of topic data per task, and its default.
# Full rows take over ten times their on-disk size when cached.
TASK_BYTES_SETTING = "spark.tidemart.taskBytes"
TASK_BYTES = 4 << 20

_MIN_BYTES_PER_TASK = 256 << 10
_BYTES_PER_ROW_GROUP = 128 << 20


def get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a raw topic table with enough partitions to parse it on all cores."""
    return repartition_for_parsing(load(spark, data_dir, table), data_dir, table)


def repartition_for_parsing(
    messages_df: DataFrame, data_dir: str, table: str
) -> DataFrame:
    """Repartition messages if the table is too small for the scan to provide enough parallelism.

    JSON compresses so well that a single row group can take minutes to parse. Large tables already
    get one task per row group and are not shuffled. Mid-sized tables may get several tasks per core.
    """
    spark = messages_df.sparkSession
    size_bytes = Location(spark, table_path(data_dir, table)).size()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if num_tasks < 2 * (1 + size_bytes // _BYTES_PER_ROW_GROUP):
        return messages_df
    return messages_df.repartition(
        max(num_tasks, size_bytes // get_task_bytes(spark)), "msg_offset"
    )


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` would start."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"ARRAY<STRUCT<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
