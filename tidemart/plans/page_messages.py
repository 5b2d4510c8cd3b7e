"""Page views published as JSON messages keyed by device."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from tidemart.catalog import job
from tidemart.functions.payloads import decode, parse_payloads, to_json_message
from tidemart.operators.sequences import running_total, slice_hot_keys
from tidemart.operators.versions import deduplicate_by_offset
from tidemart.schemas import RECORD_FIELDS
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load

_FIELDS = RECORD_FIELDS["page_log"]


def build_keyed_messages(page_log: DataFrame, shards: int) -> DataFrame:
    """Build one message per offset, sorted by shard and offset.

    Messages are hash-partitioned by device id; those with a null id are spread across all shards.
    """
    slicing = slice_hot_keys(page_log, ["mid"], "msg_offset")
    record = expr(
        f"struct({', '.join(f'{name} AS {field.path}' for name, field in _FIELDS.items())})"
    )
    messages = page_log.select(
        "msg_offset",
        "mid",
        to_json_message(record).alias("message"),
        expr(" + ".join(f"int({name} IS NOT NULL)" for name in _FIELDS)).alias(
            "fields"
        ),
        _checksum().alias("checksum"),
    )
    numbered = running_total(
        deduplicate_by_offset(messages),
        ["mid"],
        ["msg_offset"],
        slicing,
        lit(1),
        "number",
    )
    sharded = numbered.selectExpr(
        "msg_offset",
        "mid AS msg_key",
        "message",
        "fields",
        f"pmod(hash(coalesce(mid, string(msg_offset))), {int(shards)}) AS out_shard",
        "if(mid IS NULL, NULL, number) AS key_seq",
        "checksum",
    )
    return sharded.repartitionByRange("out_shard", "msg_offset").sortWithinPartitions(
        "out_shard", "msg_offset"
    )


def _checksum() -> Column:
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in _FIELDS)})")


@job
def page_messages_keyed(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 4
) -> DataFrame:
    """Write page views as messages keyed by device and verify the round trip with a checksum.

    Each shard is written by multiple tasks, with file names that sort in offset order.
    """
    messages = build_keyed_messages(load(spark, data_dir, "page_log"), shards)
    stored = publish(
        messages, "page-messages", output, partition="out_shard", arranged=True
    )
    decoded = parse_payloads(stored, _FIELDS.values(), "message").selectExpr(
        "checksum", *decode(_FIELDS)
    )
    mismatch_count = decoded.agg(count_if(col("checksum") != _checksum())).first()[0]
    if mismatch_count:
        raise RuntimeError(
            f"{mismatch_count} page messages do not read back as the rows they were made from"
        )
    return stored.drop("checksum")
