"""Console sink for inspecting the messages in a topic."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import service
from tidemart.session import new_scratch_path
from tidemart.sources.streams import Source, open_stream
from tidemart.streaming.runner import BATCH_INTERVAL, start_stream


@service
def start_console(
    spark: SparkSession,
    source: Source,
    table: str = "app_log",
    rows: int = 1000,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Print the first ``rows`` messages of every batch, using the schema of the topic table ``table``."""
    messages = open_stream(spark, source, table)
    checkpoint = new_scratch_path(spark, "console")
    return start_stream(
        messages,
        lambda batch_df, _: batch_df.show(rows, truncate=False),
        checkpoint,
        interval,
    )
