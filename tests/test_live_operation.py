"""Tests for long-running streaming jobs: bounded batches, saved offsets, age calculation, and Kafka support."""

import json
import os
from functools import partial
from time import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    app_message,
    change,
    crash_after,
    folders_opened,
    line,
    ms,
    order,
    make_saved_offset,
    send,
    collect_sorted_rows,
    view,
    write_tables,
)
from tidemart.plans.active_devices import dau_backfill, open_dau_table
from tidemart.plans.app_log import PAGE_TOPIC, routed_records
from tidemart.plans.attributes import BY_OFFSET, with_dimension_attributes
from tidemart.plans.orders import wide_table
from tidemart.session import configured
from tidemart.sinks.topics import FolderTopics, KafkaTopics, open_topics
from tidemart.sources.dimensions import STORE_SCHEMA, DimensionStore
from tidemart.sources.streams import BATCH_BYTES_SETTING, decode_messages
from tidemart.sources.tables import load
from tidemart.streaming.active_devices import start_active_devices
from tidemart.streaming.change_router import start_change_router
from tidemart.streaming.log_router import start_log_router
from tidemart.streaming.order_wide import start_order_wide
from tidemart.streaming.positions import ConsumerPositionStore, read_positions
from tidemart.streaming.runner import finish, start_stream

# Placeholder address; no test connects to a broker.
BROKER = "kafka://broker.invalid:9092"
KAFKA_RECORD_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, headers ARRAY<STRUCT<key STRING, value BINARY>>"


def test_known_and_new_devices_do_not_trigger_partition_scan(spark, tmp_path, at, run):
    """One device's clock is years ahead, which must not evict the current day from the state."""
    batches = [
        [view(1, "a"), view(2, "z", ts=ms(NOON + 3000 * DAY))],
        [view(3, "a")],
        [view(4, "a"), view(5, "b")],
    ]
    with folders_opened() as opened_folders:
        for batch in batches:
            run(
                start_active_devices,
                send(tmp_path / "in", "page_log", *batch),
                at("table"),
            )
    assert opened_folders == []
    assert collect_sorted_rows(
        open_dau_table(spark, at("table")).read(), "mid", "msg_offset"
    ) == [("a", 1), ("b", 5), ("z", 2)]


def test_backfilled_device_is_not_double_counted(spark, tmp_path, at, run):
    run(
        start_active_devices,
        send(tmp_path / "in", "page_log", view(1, "a")),
        at("table"),
    )
    dau_backfill(
        spark,
        write_tables(tmp_path / "data", page_log=[view(1, "a"), view(2, "b")]),
        at("table"),
    )
    run(
        start_active_devices,
        send(tmp_path / "in", "page_log", view(2, "b"), view(3, "c")),
        at("table"),
    )
    assert collect_sorted_rows(
        open_dau_table(spark, at("table")).read(), "mid", "run_no"
    ) == [("a", 0), ("b", 0), ("c", 1)]


def test_backlog_is_split_into_bounded_batches_and_old_batches_leave_listing(
    spark, tmp_path, at, run, days_pass
):
    for offset in range(3):
        source = send(tmp_path / "in", "app_log", app_message(offset, page={}))
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        run(start_log_router, source, at("topics"))
    assert len(list((tmp_path / "topics").glob("batch=*"))) == 3
    days_pass(8)
    run(
        start_log_router,
        send(tmp_path / "in", "app_log", app_message(3, page={})),
        at("topics"),
    )
    assert len(list((tmp_path / "topics").glob("batch=*"))) == 1
    assert collect_sorted_rows(
        FolderTopics(spark, at("topics")).read(), "msg_offset", "msg_key"
    ) == [(n, None) for n in range(4)]


def test_consumer_stopped_beyond_retention_loses_no_messages(
    spark, tmp_path, at, run, days_pass
):
    offsets = []

    def route_message(offset: int) -> None:
        run(
            start_log_router,
            send(tmp_path / "in", "app_log", app_message(offset, page={})),
            at("topics"),
        )

    def consume_messages() -> None:
        views_df = ConsumerPositionStore(spark, None, "test").open(
            f"{at('topics')}#{PAGE_TOPIC}", "page_log", at("reader")
        )
        finish(
            start_stream(
                views_df,
                lambda batch_df, _: offsets.extend(
                    collect_sorted_rows(batch_df, "msg_offset")
                ),
                at("reader"),
                None,
            )
        )

    route_message(0)
    consume_messages()
    route_message(1)
    days_pass(8)
    route_message(2)
    consume_messages()
    assert offsets == [(0,), (1,), (2,)]

    # The consumer commits again eight days later, and a consumer without a checkpoint does not block cleanup.
    os.utime(tmp_path / "reader/commits/1", (time() + 8 * 86_400,) * 2)
    FolderTopics(spark, at("topics")).stream(PAGE_TOPIC, 1, checkpoint=at("retired"))
    route_message(3)
    assert len(list((tmp_path / "topics").glob("batch=*"))) == 1


def test_pruning_keeps_versions_needed_by_later_facts(spark, at):
    store = DimensionStore(spark, at("store"), history=True)
    versions = [
        ("DIM:X", row_id, n, NOON + n * DAY, "U", "{}")
        for row_id, n in zip("1112", [-2, -1, 0, -9])
    ]
    store.upsert(spark.createDataFrame(versions, STORE_SCHEMA), "only batch")
    store.prune("2025-02-28")
    assert collect_sorted_rows(store.table.read(), "row_id", "msg_offset") == [
        ("1", -1),
        ("1", 0),
        ("2", -9),
    ]


def test_streaming_jobs_compute_user_age_as_of_event_date(spark, tmp_path, at, run):
    dimensions_dir = write_tables(
        tmp_path / "data", user_info=[{"id": 7, "birthday": "2004-02-29"}]
    )
    event_times = list(enumerate([NOON, NOON + 4 * HOUR, NOON + DAY]))
    views_source = send(
        tmp_path / "in",
        "page_log",
        *(view(n, f"device {n}", ts, user_id="7") for n, ts in event_times),
    )
    run(
        start_active_devices,
        views_source,
        at("table"),
        dimensions=dimensions_dir,
        zone="Asia/Shanghai",
    )
    assert collect_sorted_rows(
        open_dau_table(spark, at("table")).read(), "dt", "hr", "user_age"
    ) == [
        ("2025-02-28", "20", "20"),
        ("2025-03-01", "00", "21"),
        ("2025-03-01", "20", "21"),
    ]
    orders_source = send(
        tmp_path / "orders",
        "order_info",
        *(order(n, n, ts, user_id=7) for n, ts in event_times),
    )
    lines_source = send(
        tmp_path / "lines",
        "order_detail",
        *(line(n, n, n, ts) for n, ts in event_times),
    )
    run(
        start_order_wide,
        orders_source,
        lines_source,
        dimensions_dir,
        at("wide"),
        checkpoint="order job",
    )
    assert collect_sorted_rows(
        wide_table(spark, at("wide")).read(), "detail_id", "user_age"
    ) == [(0, 20), (1, 20), (2, 21)]


def test_offsets_commit_after_output_without_affecting_other_groups(
    spark, tmp_path, at, run
):
    offsets = [
        make_saved_offset("app_log", "log_router", 2),
        make_saved_offset("app_log", "other", 1),
    ]
    saved_offsets_df = load(
        spark,
        write_tables(tmp_path / "data", consumer_offsets=offsets),
        "consumer_offsets",
    )
    for group_id in ("log_router", "other"):
        ConsumerPositionStore(spark, at("positions"), group_id).take_over(
            saved_offsets_df
        )
    messages = (
        app_message(1, page={}),
        app_message(2, page={}),
        app_message(3),
        app_message(4, page={}) | {"shard": 1},
    )
    run_router = partial(
        run, start_log_router, send(tmp_path / "in", "app_log", *messages), at("topics")
    )

    def collect_positions() -> list[tuple]:
        return collect_sorted_rows(
            read_positions(spark, at("positions")),
            "group_id",
            "shard",
            "next_offset",
            "messages",
        )

    with crash_after(FolderTopics, "publish"):
        run_router(positions=at("positions"))
    assert collect_positions() == [
        ("log_router", 0, 2, 0),
        ("log_router", 1, 5, 0),
        ("other", 0, 1, 0),
    ]
    with crash_after(ConsumerPositionStore, "save"):
        run_router(positions=at("positions"))
    for checkpoint in ("checkpoint", "a new one"):
        run_router(positions=at("positions"), checkpoint=checkpoint)
    assert collect_positions() == [
        ("log_router", 0, 4, 2),
        ("log_router", 1, 5, 0),
        ("other", 0, 1, 0),
    ]
    assert collect_sorted_rows(
        FolderTopics(spark, at("topics")).read(), "msg_offset"
    ) == [(2,)]


def test_kafka_source_resumes_from_and_saves_native_offsets(
    spark, tmp_path, at, run, monkeypatch
):
    """Stub the broker with a Parquet folder that uses the Kafka connector's schema."""
    payload = app_message(0, page={})["payload"].encode()
    requested_offsets = []
    spark.createDataFrame(
        [(2, 41, NOON, payload, None)], KAFKA_RECORD_SCHEMA
    ).write.parquet(at("records"))

    def fake_stream(
        topics: KafkaTopics,
        topic: str,
        batch_bytes: int,
        positions: dict,
        checkpoint: str,
    ):
        requested_offsets.append(
            json.loads(topics.read_options(topic, positions)["startingOffsets"])
        )
        return topics.from_kafka(
            spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(at("records"))
        )

    monkeypatch.setattr(KafkaTopics, "stream", fake_stream)
    data_dir = write_tables(
        tmp_path / "data",
        consumer_offsets=[make_saved_offset("app_log", "own", 40, shard=2)],
    )
    ConsumerPositionStore(spark, at("positions"), "own").take_over(
        load(spark, data_dir, "consumer_offsets")
    )
    run(start_log_router, f"{BROKER}#raw", at("topics"), positions=at("positions#own"))
    assert requested_offsets == [{"raw": {"0": -1, "1": -1, "2": 40}}]
    assert collect_sorted_rows(read_positions(spark, at("positions"))) == [
        ("app_log", "own", 2, 42, 1)
    ]


def test_kafka_options_and_message_keys(spark, tmp_path):
    topics = open_topics(spark, BROKER)
    assert topics.write_options()["kafka.enable.idempotence"] == "true"
    assert topics.read_options("pages")["startingOffsets"] == "latest"
    app_log_df = load(
        spark, write_tables(tmp_path, app_log=[app_message(1, page={})]), "app_log"
    )
    for keyed, expected_key in ((False, None), (True, "a")):
        assert collect_sorted_rows(
            topics.to_kafka(routed_records(app_log_df, keyed)), "topic", "key"
        ) == [(PAGE_TOPIC, expected_key)]
    with pytest.raises(PySparkException, match="shards"):
        topics.from_kafka(
            spark.createDataFrame([(5000, 0, NOON, b"", None)], KAFKA_RECORD_SCHEMA)
        ).collect()


def test_change_order_is_preserved_across_skewed_partitions_and_kafka_round_trip(
    spark, tmp_path, at, run
):
    events = [
        (0, 10**9, change(0, "user_info", "update", id=7, gender="F")),
        (1, 5, change(0, "user_info", "update", id=7, gender="M")),
        (0, 10**9 + 1, change(0, "order_info", "insert", id=1, user_id=7)),
        (2, 0, change(0, "user_info", "update", id=7, gender="U")),
    ]
    rows = [
        (*position, NOON + n * SECOND, event["payload"].encode(), None)
        for n, (*position, event) in enumerate(events)
    ]
    KafkaTopics.from_kafka(
        spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    ).write.parquet(at("in"))
    routes = [
        {"table_name": "user_info", "kind": "dim"},
        {"table_name": "order_info", "kind": "fact"},
    ]
    routes_path = (
        f"{write_tables(tmp_path / 'data', table_routes=routes)}/table_routes.parquet"
    )
    run(
        start_change_router,
        at("in"),
        routes_path,
        at("topics"),
        at("store"),
        history=True,
    )

    produced_df = KafkaTopics.to_kafka(FolderTopics(spark, at("topics")).read())
    consumed_df = produced_df.withColumns(
        {"partition": lit(3), "offset": lit(0), "timestamp": lit(NOON + HOUR)}
    )
    orders_df = decode_messages(KafkaTopics.from_kafka(consumed_df), "order_info")
    enriched_df = with_dimension_attributes(
        orders_df,
        DimensionStore.open(spark, at("store")),
        "2025-02-28",
        "msg_offset",
        BY_OFFSET,
    )
    assert collect_sorted_rows(enriched_df, "id", "arrived_at", "user_gender") == [
        (1, NOON + 2 * SECOND, "M")
    ]
