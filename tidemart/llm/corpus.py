"""Corpus table schemas, and the loading and column helpers shared by the operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from tidemart.sources.tables import table_path
from tidemart.storage import Location

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
}

_MIN_BYTES_PER_TASK = 1 << 20
_BYTES_PER_ROW_GROUP = 128 << 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a full table, repartitioning across cores if it is a single file that one task would scan."""
    path = table_path(data_dir, table)
    df = spark.read.schema(TABLES[table]).parquet(path)
    if (
        len(df.inputFiles()) == 1
        and (size_bytes := Location(spark, path).size()) < _BYTES_PER_ROW_GROUP
    ):
        num_partitions = min(
            spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
        )
        return (
            df.repartition(num_partitions, df.columns[0]) if num_partitions > 1 else df
        )
    return df


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a key that identifies rows even when IDs are null or reused. Duplicate rows share a key."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``."""
    # Casting to string gives the join key the same type on both sides, so the window and join share one shuffle.
    keyed = docs.select(row_key().cast("string").alias("key"), struct("*").alias("row"))
    rank = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = keyed.withColumn("rank", rank).filter("rank = 1")
    return deduplicated.join(keys.selectExpr("string(row_key) AS key"), "key").select(
        "row.*"
    )


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' path in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
