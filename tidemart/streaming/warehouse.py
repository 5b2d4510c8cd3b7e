"""End-to-end pipeline of the four core jobs, from raw topics to wide tables and reports."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.defaults import AGE_DATE, KEYWORD, SHOP_TIMEZONE
from tidemart.functions.numbers import parse_id
from tidemart.functions.times import UTC, add_days
from tidemart.operators.joins import skew_join
from tidemart.plans.active_devices import open_dau_table, build_realtime_report
from tidemart.plans.app_log import PAGE_TOPIC
from tidemart.plans.item_reports import GROUPINGS, detail_by_item, stats_by_item
from tidemart.plans.orders import wide_table
from tidemart.sinks.topics import BatchLog
from tidemart.sources.dimensions import DimensionStore
from tidemart.sources.streams import Source
from tidemart.sources.tables import load, table_path
from tidemart.streaming.active_devices import start_active_devices
from tidemart.streaming.change_router import FACT_TOPIC_FORMAT, start_change_router
from tidemart.streaming.log_router import start_log_router
from tidemart.streaming.order_wide import start_order_wide
from tidemart.streaming.positions import ConsumerPositionStore
from tidemart.streaming.replay import EMPTY_PART, LIVE_INTERVAL, Replay
from tidemart.streaming.runner import BATCH_INTERVAL, running

SERVED_REPORT_SCHEMA = "step INT, day STRING, report STRING, name STRING, value DOUBLE"


class Warehouse:
    """A warehouse deployment: the topic and table paths under ``root``, and each job's inputs.

    ``data_dir`` holds the routing config and the dimension tables used to seed the store.
    """

    def __init__(
        self, spark: SparkSession, root: str, data_dir: str, age_date: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.data_dir = data_dir
        self.age_date = age_date
        self.store = f"{root}/dimensions"
        self.active_devices = open_dau_table(spark, f"{root}/active-devices")
        self.order_wide = wide_table(spark, f"{root}/order-wide")

    def seed_dimensions(self) -> None:
        DimensionStore(self.spark, self.store, history=True).seed(self.data_dir)

    def route_logs(self, app_log: Source, **kwargs) -> StreamingQuery:
        return start_log_router(
            self.spark, app_log, f"{self.root}/log-topics", **kwargs
        )

    def route_changes(
        self, db_changes: Source, routes: str | None = None, **kwargs
    ) -> StreamingQuery:
        routes = routes or table_path(self.data_dir, "table_routes")
        topics_path = f"{self.root}/fact-topics"
        return start_change_router(
            self.spark,
            db_changes,
            routes,
            topics_path,
            self.store,
            history=True,
            **kwargs,
        )

    def count_devices(self, dimensions: str, **kwargs) -> StreamingQuery:
        source, output = (
            f"{self.root}/log-topics#{PAGE_TOPIC}",
            self.active_devices.root.path,
        )
        return start_active_devices(
            self.spark,
            source,
            output,
            dimensions=dimensions,
            age_date=self.age_date,
            **kwargs,
        )

    def join_orders(self, **kwargs) -> StreamingQuery:
        insert_topics = (
            f"{self.root}/fact-topics#{FACT_TOPIC_FORMAT % (table, 'I')}"
            for table in ("ORDER_INFO", "ORDER_DETAIL")
        )
        output = self.order_wide.root.path
        return start_order_wide(
            self.spark,
            *insert_topics,
            self.store,
            output,
            age_date=self.age_date,
            **kwargs,
        )

    def dashboard(self, day: str, keyword: str) -> DataFrame:
        """Return the metrics of the three reports from the current state of the wide tables."""
        metrics_df = build_realtime_report(self.active_devices, day).selectExpr(
            "series AS report", "hr AS name", "double(devices) AS value"
        )
        for grouping in GROUPINGS:
            sales_df = stats_by_item(self.order_wide, day, keyword, grouping)
            metrics_df = metrics_df.union(
                sales_df.selectExpr(f"'sales_by_{grouping}'", "name", "value")
            )
        first_page_df = detail_by_item(self.order_wide, day, keyword)
        return metrics_df.union(
            first_page_df.selectExpr("'first_page'", "string(detail_id)", "order_price")
        )


@service
def start_warehouse(
    spark: SparkSession,
    app_log: Source,
    db_changes: Source,
    data_dir: str,
    root: str,
    routes: str | None = None,
    age_date: str | None = None,
    zone: str = UTC,
    interval: str = BATCH_INTERVAL,
) -> list[StreamingQuery]:
    """Run both routers and both wide-table jobs concurrently, each with a checkpoint under ``root``.

    Each job commits its offsets to ``<root>/positions``. Ages are computed as of arrival unless
    ``age_date`` is given, and active devices are counted per calendar day in ``zone``.
    """
    if not interval:
        raise ValueError(
            "the jobs feed each other while they run, so they need an interval"
        )
    warehouse = Warehouse(spark, root, data_dir, age_date)
    warehouse.seed_dimensions()
    jobs = {
        "log_router": partial(warehouse.route_logs, app_log),
        "change_router": partial(warehouse.route_changes, db_changes, routes),
        "dau": partial(warehouse.count_devices, warehouse.store, zone=zone),
        "order_wide": warehouse.join_orders,
    }
    queries = []
    with ExitStack() as on_failure:
        for group_id, start_job in jobs.items():
            positions = ConsumerPositionStore(
                spark, f"{root}/positions", group_id, from_start=True
            )
            queries.append(
                start_job(
                    checkpoint=f"{root}/checkpoints/{group_id}",
                    positions=positions,
                    interval=interval,
                )
            )
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


@job
def raw_log_to_hourly_dau(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the log pipeline end to end: raw messages, page topic, active-device table, hourly counts."""
    replay = Replay(spark, data_dir, folder)
    warehouse = Warehouse(spark, replay.path("warehouse"), data_dir, AGE_DATE)
    replay.run(
        partial(warehouse.route_logs, replay.in_place("app_log")),
        partial(warehouse.count_devices, data_dir),
    )
    devices_df = warehouse.active_devices.read().select(
        "dt", "hr", parse_id("user_id").alias("id")
    )
    users_df = load(spark, data_dir, "user_info").selectExpr("id", "true AS known")
    return (
        skew_join(devices_df, users_df, ["id"], "left")
        .groupBy("dt", "hr")
        .agg(expr("count(*) AS devices"), expr("count(known) AS known_users"))
        .selectExpr("*", "sum(devices) OVER (PARTITION BY dt) AS day_total")
    )


@job
def dau_live_dimensions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    zone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Run the active-device job downstream of both routers, with dates in the shop's time zone.

    Each visit is enriched with its user and province as of its arrival time, and the user's age on that
    day. Both topics are paused at the same broker timestamp and then resumed.
    """
    replay = Replay(spark, data_dir, folder)
    warehouse = Warehouse(spark, replay.path("warehouse"), data_dir)
    warehouse.seed_dimensions()
    arrival_micros = unix_micros("arrived_at")
    (cutoff_micros,) = (
        load(spark, data_dir, "app_log")
        .agg(coalesce(avg(arrival_micros), lit(0)))
        .first()
    )
    replay.run(
        partial(
            warehouse.route_changes,
            replay.feed("db_changes", arrival_micros >= cutoff_micros),
        ),
        partial(
            warehouse.route_logs,
            replay.feed("app_log", arrival_micros >= cutoff_micros),
        ),
        partial(warehouse.count_devices, warehouse.store, zone=zone),
    )
    visits_df = warehouse.active_devices.read()
    return visits_df.select(
        "dt", "mid", "hr", "msg_offset", "user_gender", "user_age", "province_name"
    )


@job
def raw_changes_to_order_wide(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the order pipeline end to end: change events, fact topics and dimension store, order wide table.

    Each order line is enriched with its buyer and province as of the time its order event was sent.
    """
    replay = Replay(spark, data_dir, folder)
    warehouse = Warehouse(spark, replay.path("warehouse"), data_dir, AGE_DATE)
    warehouse.seed_dimensions()
    replay.run(
        partial(warehouse.route_changes, replay.in_place("db_changes")),
        warehouse.join_orders,
    )
    return warehouse.order_wide.read().select(
        "detail_id",
        "order_id",
        "create_date",
        "sku_name",
        "split_total_amount",
        "user_gender",
        "province_name",
    )


@job
def warehouse_live_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    keyword: str = KEYWORD,
    days_per_step: int = 4,
) -> DataFrame:
    """Replay the stored raw topics through the whole warehouse, serving reports while it runs.

    Each ``step`` delivers ``days_per_step`` days of messages, then queries the reports for the last of
    those days from the live output tables. Return every metric that was served.
    """
    replay = Replay(spark, data_dir, folder)
    root = replay.path("warehouse")
    sources = [
        replay.feed_in_order(*split)
        for split in replay.by_days(["app_log", "db_changes"], days_per_step).items()
    ]
    report_log = BatchLog(spark, replay.path("served"), SERVED_REPORT_SCHEMA)
    warehouse = Warehouse(spark, root, data_dir)
    queries = start_warehouse(
        spark, *sources, data_dir, root, age_date=AGE_DATE, interval=LIVE_INTERVAL
    )
    with running(*queries):
        for step, epoch_day in enumerate(
            part for part in replay.parts() if part != EMPTY_PART
        ):
            for query in queries:
                query.processAllAvailable()
            day = add_days("1970-01-01", epoch_day)
            metrics_df = warehouse.dashboard(day, keyword).withColumns(
                {"step": lit(step), "day": lit(day)}
            )
            report_log.append(metrics_df, f"step-{step}")
    return report_log.read()
