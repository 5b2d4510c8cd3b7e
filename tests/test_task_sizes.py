"""Tests that task count, not task size, grows with the input, and that batches cache only the data a job needs."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, input_file_name, spark_partition_id

from tests.support import NOON, SECOND, message, send, collect_sorted_rows, view
from tidemart.plans.retention import new_device_flag_repair
from tidemart.session import computed, configured
from tidemart.sources.tables import load_for_parsing

SMALL_SHUFFLE_SETTINGS = {
    "spark.tidemart.taskRows": "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def held(monkeypatch) -> list[list[str]]:
    """Capture the messages cached by each task of each micro-batch as JSON strings."""
    messages_per_task = []

    def capture_and_compute(df):
        messages_df = df.persist().selectExpr(
            "spark_partition_id() AS task", f"to_json({df.columns[0]}) AS text"
        )
        messages_per_task.extend(
            messages
            for _, messages in messages_df.groupBy("task")
            .agg(collect_list("text"))
            .collect()
        )
        return computed(df)

    monkeypatch.setattr("tidemart.streaming.runner.computed", capture_and_compute)
    return messages_per_task


def make_detail_views(offsets: range) -> list[dict]:
    return [
        view(n, f"device {n}", NOON + n % 60 * SECOND, page_id="detail", page_item="x")
        for n in offsets
    ]


def max_rows_per_file(df) -> int:
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


def test_flag_repair_distributes_hot_device_across_tasks(spark, tmp_path):
    views = [
        view(n, "shared" if n % 2 else f"device {n}", NOON + n * SECOND, is_new="1")
        for n in range(6000)
    ]
    send(tmp_path / "page_log.parquet", "page_log", *views)
    with configured(spark, SMALL_SHUFFLE_SETTINGS):
        repaired_df = new_device_flag_repair(spark, str(tmp_path))
    assert collect_sorted_rows(repaired_df, "msg_offset", "is_new_fixed") == [
        (n, "1") for n in range(6000)
    ]
    assert max_rows_per_file(repaired_df) < 600


def test_large_raw_topic_is_split_into_more_partitions(spark, tmp_path):
    # Use random payloads so that compression does not shrink the input.
    messages = [
        message(n, payload=Random(n).randbytes(1000).hex()) for n in range(1000)
    ]
    send(tmp_path / "app_log.parquet", "app_log", *messages)
    with configured(spark, {"spark.tidemart.taskBytes": "50000"}):
        partition_counts_df = (
            load_for_parsing(spark, str(tmp_path), "app_log")
            .groupBy(spark_partition_id())
            .count()
        )
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_partition_rows < 80 and total_rows == 1000
