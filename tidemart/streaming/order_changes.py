"""CDC-driven order wide table. Unlike the insert-only order job, it also applies updates and deletes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.catalog import job, service
from tidemart.defaults import AGE_DATE
from tidemart.operators.joins import skew_join
from tidemart.plans.changes import extract_table_changes
from tidemart.plans.orders import (
    VERSION_COLUMNS,
    get_latest_records,
    prepare_line_side,
    prepare_order_side,
    build_wide_rows,
    wide_table,
)
from tidemart.schemas import RECORD_FIELDS
from tidemart.session import cached
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sources.dimensions import Dimensions, StoredDimensions, open_dimensions
from tidemart.sources.streams import Source, open_stream
from tidemart.sources.tables import load
from tidemart.streaming.replay import Replay
from tidemart.streaming.runner import BATCH_INTERVAL, Batch, start_stream

# Versions follow commit order. Deleted rows are kept as tombstones, so an older change cannot restore them.
_STATE_LAYOUT = TableLayout(
    key=("id",), version=("changed", "ts", "msg_offset"), ranged="id"
)
# Links each line to every order it has ever belonged to.
_LINK_LAYOUT = TableLayout(key=("order_id", "id"), ranged="order_id")


class OrderMirror:
    """Maintains the current orders and lines at ``state_path`` and the wide table that joins them at ``output``."""

    def __init__(
        self, spark: SparkSession, output: str, state_path: str, age_date: str | None
    ):
        self.wide = wide_table(spark, output)
        self.orders, self.lines = (
            KeyedTable(spark, f"{state_path}/{name}", _STATE_LAYOUT)
            for name in ("orders", "lines")
        )
        self.links = KeyedTable(spark, f"{state_path}/links", _LINK_LAYOUT)
        self.age_date = age_date

    def seed(self, data_dir: str) -> None:
        """Load the initial snapshot from the stored orders and lines, unless already seeded."""
        if self.links.notes.get("seeded"):
            return
        spark = self.wide.spark
        for table_name, state_table in (
            ("order_info", self.orders),
            ("order_detail", self.lines),
        ):
            snapshot = get_latest_records(load(spark, data_dir, table_name)).selectExpr(
                "*", "bigint(NULL) AS ts", "string(NULL) AS op"
            )
            state_table.replace(_build_state_rows(snapshot, table_name))
        lines = self.lines.read()
        wide_rows = self._wide_rows(
            lines, self.orders.read(), StoredDimensions(spark, data_dir)
        )
        self.wide.replace(wide_rows.filter("NOT gone").drop("gone"))
        self.links.insert(lines.select("order_id", "id").dropna(), {"seeded": True})

    def apply(self, db_changes: DataFrame, dimensions: Dimensions) -> None:
        """Merge a batch of change events and rewrite the wide row of every affected line. Idempotent."""
        orders, lines = (
            _build_state_rows(extract_table_changes(db_changes, table_name), table_name)
            for table_name in ("order_info", "order_detail")
        )
        with cached(orders), cached(lines):
            self.orders.upsert(orders)
            self.lines.upsert(lines)
            self.links.insert(lines.select("order_id", "id").dropna().distinct())
            affected_line_ids = (
                self.links.lookup(orders.selectExpr("id AS order_id"))
                .select("id")
                .union(lines.select("id"))
            )
            with cached(affected_line_ids), cached(
                self.lines.lookup(affected_line_ids)
            ) as affected_lines:
                parent_orders = self.orders.lookup(
                    affected_lines.selectExpr("order_id AS id")
                )
                self.wide.upsert(
                    self._wide_rows(affected_lines, parent_orders, dimensions),
                    removed="gone",
                )

    def _wide_rows(
        self, lines: DataFrame, orders: DataFrame, dimensions: Dimensions
    ) -> DataFrame:
        """Build each line's wide row, flagging deletes as ``gone``. All rows share one version, so the last write wins."""
        active_orders = prepare_order_side(
            orders.filter("NOT deleted").drop("changed", "ts", "deleted")
        )
        pairs = skew_join(
            prepare_line_side(lines), active_orders, ["order_id"], "left"
        ).selectExpr(
            f"* EXCEPT ({', '.join(VERSION_COLUMNS)})",
            "deleted OR order_offset IS NULL AS gone",
            *(f"{2**63 - 1} AS {name}" for name in VERSION_COLUMNS),
        )
        return build_wide_rows(pairs, dimensions, self.age_date, "gone")


def _build_state_rows(df: DataFrame, table_name: str) -> DataFrame:
    flag_exprs = ["op IS NOT NULL AS changed", "op <=> 'D' AS deleted"]
    return df.selectExpr(
        *RECORD_FIELDS[table_name], "ts", "msg_offset", "arrived_at", *flag_exprs
    )


@service
def start_order_mirror(
    spark: SparkSession,
    source: Source,
    data_dir: str,
    output: str,
    checkpoint: str,
    age_date: str | None = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Keep an order wide table at ``output`` in sync with every insert, update and delete of orders and lines.

    The table is seeded from ``data_dir``. A line is included while both it and its order exist,
    regardless of arrival time, so restoring an order also restores its lines.
    """
    mirror = OrderMirror(spark, output, f"{checkpoint}/mirror", age_date)
    mirror.seed(data_dir)
    dimensions = open_dimensions(spark, data_dir)

    def write_batch(messages: DataFrame, batch: Batch) -> None:
        mirror.apply(messages, dimensions)

    return start_stream(
        open_stream(spark, source, "db_changes", checkpoint),
        write_batch,
        checkpoint,
        interval,
    )


@job
def order_wide_follow_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored change events over the stored orders and lines, with a restart, and return the wide table."""
    replay = Replay(spark, data_dir, folder)
    output = replay.path("order-wide")
    replay.run(
        partial(
            start_order_mirror,
            spark,
            replay.in_place("db_changes"),
            data_dir,
            output,
            age_date=AGE_DATE,
        )
    )
    order_columns = ["order_id", "create_date", "order_status", "total_amount"]
    wide_rows = wide_table(spark, output).read()
    return wide_rows.select(
        "detail_id",
        *order_columns,
        "sku_name",
        "split_total_amount",
        "user_gender",
        "province_name",
    )
