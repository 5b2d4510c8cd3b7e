"""Consumer lag reporting for the jobs that read from topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemart.catalog import job
from tidemart.operators.joins import skew_join
from tidemart.sources.tables import load
from tidemart.streaming.positions import read_positions

TOPICS = ("app_log", "db_changes", "page_log", "order_info", "order_detail")


@job
def consumer_lag(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Report the number of unread rows and their arrival time span for each saved consumer offset.

    Reads the offsets the services wrote to the ``saved`` directory if given, otherwise the ``consumer_offsets`` table.
    """
    offsets = (
        read_positions(spark, saved)
        if saved
        else load(spark, data_dir, "consumer_offsets")
    )
    offsets = offsets.drop("messages").distinct()
    columns = ["shard", "msg_offset", "unix_millis(arrived_at) AS arrival"]
    topic_dfs = (
        load(spark, data_dir, topic).selectExpr(f"'{topic}' AS topic", *columns)
        for topic in TOPICS
    )
    backlogs = (
        skew_join(reduce(DataFrame.union, topic_dfs), offsets, ["topic", "shard"])
        .filter("msg_offset >= next_offset")
        .groupBy(*offsets.columns)
        .agg(
            expr("count(*) AS unread_rows"),
            expr("max(arrival) - min(arrival) AS backlog_ms"),
        )
    )
    return offsets.join(backlogs, offsets.columns, "left").fillna(0)
