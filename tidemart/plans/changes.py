"""Change data capture (CDC) events from the shop's database, and their per-table routing configuration."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tidemart.catalog import job
from tidemart.functions.payloads import (
    INTEGER,
    Field,
    decode,
    may_contain_word,
    parse_payloads,
    nest_fields,
)
from tidemart.schemas import RECORD_FIELDS, TABLE_SCHEMAS, TOPIC_COLUMNS
from tidemart.session import materialize
from tidemart.sinks.tables import Table, publish
from tidemart.sources.tables import load, load_for_parsing

# Maps each change type that contains row data to its operation code.
OPERATIONS = {"insert": "I", "bootstrap-insert": "I", "update": "U", "delete": "D"}

_ENVELOPE_FIELDS = {
    "table_name": Field("table"),
    "change_type": Field("type"),
    "ts": Field("ts", INTEGER),
}


def _with_envelope(db_changes: DataFrame, data_fields: Iterable[Field]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{change_type}' THEN '{op}'" for change_type, op in OPERATIONS.items()
    )
    events = parse_payloads(db_changes, [*_ENVELOPE_FIELDS.values(), *data_fields])
    return events.selectExpr(
        "*", *decode(_ENVELOPE_FIELDS), f"CASE doc.type {when_clauses} END AS op"
    )


def parse_changes(db_changes: DataFrame) -> DataFrame:
    """Parse all tables' events into envelope fields, ``op`` (null for unmapped types), ``has_data`` and ``row_id``."""
    events = _with_envelope(db_changes, [Field("data.id")])
    return events.selectExpr(
        "*", "doc.data IS NOT NULL AS has_data", "doc.data.id AS row_id"
    )


def extract_table_changes(db_changes: DataFrame, table: str) -> DataFrame:
    """Extract one table's inserts, updates and deletes that have an integer id, and decode the row's columns.

    ``ts`` is the commit time in epoch seconds.
    """
    return (
        _with_envelope(
            db_changes.filter(may_contain_word(table)),
            nest_fields("data", RECORD_FIELDS[table]),
        )
        .filter(f"table_name = '{table}' AND op IS NOT NULL")
        .selectExpr(
            *TOPIC_COLUMNS,
            "change_type",
            "op",
            "ts",
            *decode(RECORD_FIELDS[table], "doc.data"),
        )
        .filter("id IS NOT NULL")
    )


def with_routes(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``is_fact`` and ``is_dim``. A table may be routed as a fact, a dimension, both or neither."""
    route_flags = routes.groupBy("table_name").agg(
        expr("bool_or(kind = 'fact') AS is_fact"),
        expr("bool_or(kind = 'dim') AS is_dim"),
    )
    return changes.join(route_flags, "table_name", "left").fillna(
        False, ["is_fact", "is_dim"]
    )


class RouteList:
    """Routing configuration that lists the fact and dimension tables.

    ``path`` is a plain Parquet table, or the location of a routing table that can be updated while the router runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def read(self) -> DataFrame:
        if self._table.is_empty():
            return self._table.spark.read.schema(TABLE_SCHEMAS["table_routes"]).parquet(
                self._table.root.path
            )
        return self._table.read()

    def replace(self, routes: DataFrame) -> None:
        self._table.replace(routes.select("table_name", "kind").distinct())

    def edit(
        self,
        add: Iterable[tuple[str, str]] = (),
        remove: Iterable[tuple[str, str]] = (),
    ) -> None:
        """Add and remove ``(table_name, kind)`` entries in a single write."""
        routes = self.read()
        for table_name, kind in remove:
            routes = routes.filter(
                (col("table_name") != table_name) | (col("kind") != kind)
            )
        for table_name, kind in add:
            if kind not in ("fact", "dim"):
                raise ValueError(f"a table is listed as 'fact' or 'dim', not {kind!r}")
            routes = routes.union(
                self._table.spark.range(1).select(lit(table_name), lit(kind))
            )
        self.replace(routes)


@job
def change_unrouted_audit(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count all change events by routing outcome, table and change type, and quarantine unrouted events."""
    changes = parse_changes(load_for_parsing(spark, data_dir, "db_changes"))
    outcome_expr = """CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN op IS NULL THEN 'ignored_type'
        WHEN NOT is_fact AND NOT is_dim THEN 'unlisted_table'
        WHEN NOT has_data THEN 'no_data'
        WHEN is_dim AND row_id IS NULL THEN 'no_id'
        ELSE 'routed'
    END"""
    group_keys = ["outcome", "table_name", "change_type"]
    classified = materialize(
        with_routes(changes, load(spark, data_dir, "table_routes"))
        .withColumn("outcome", expr(outcome_expr))
        .selectExpr(
            *TOPIC_COLUMNS,
            *group_keys,
            "if(outcome = 'routed', NULL, payload) AS payload",
        )
    )
    publish(classified.filter("outcome <> 'routed'"), "unrouted-changes", quarantine)
    return classified.groupBy(*group_keys).agg(*offset_range_aggs())


def offset_range_aggs() -> list:
    """Return aggregate expressions for a group's message count and its first and last offsets."""
    return [
        expr("count(*) AS messages"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) AS last_offset"),
    ]
