"""User and province dimension lookups, backed by stored tables or the CDC router's dimension store."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct, unix_millis

from tidemart.functions.payloads import decode, parse_payloads, to_json_message
from tidemart.functions.times import day_start_ms
from tidemart.operators.versions import latest
from tidemart.schemas import RECORD_FIELDS
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.tables import Table
from tidemart.sources.tables import load, table_path
from tidemart.storage import Location

# Format of a dimension's name in the store, given its upper-case table name.
DIMENSION_NAME_FORMAT = "DIM:%s"
STORE_SCHEMA = "dimension STRING, row_id STRING, msg_offset BIGINT, arrived_at TIMESTAMP, op STRING, data STRING"
STORE_COLUMNS = ("dimension", "row_id", "msg_offset", "arrived_at", "op", "data")

# Sentinel offset for rows in the initial snapshot.
BEFORE_ALL_CHANGES = -(2**63)
# Up to this size, streams join each micro-batch against the full user table.
SMALL_DIMENSION_BYTES = 10 << 20


class StoredDimensions:
    """Dimension tables in a folder, reloaded on every lookup.

    With ``by_key``, the table is first filtered to the requested IDs. For a small, cached batch of
    facts, this lets a large table be scanned without a shuffle.
    """

    history = False

    def __init__(self, spark: SparkSession, data_dir: str, by_key: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.by_key = by_key

    def rows(self, table: str, ids_df: DataFrame) -> DataFrame:
        stored_df = load(self.spark, self.data_dir, table)
        return (
            stored_df.join(ids_df.distinct(), "id", "semi")
            if self.by_key
            else stored_df
        )


class DimensionStore:
    """Stores dimension rows as JSON, keyed by table and ID. The row with the highest offset wins.

    With ``history``, earlier versions are retained for point-in-time joins: each fact gets the version
    that was current at its offset in the CDC topic, regardless of processing time.
    """

    by_key = True

    def __init__(self, spark: SparkSession, path: str, history: bool = False):
        self.history = history
        key = (
            ("dimension", "row_id", "msg_offset")
            if history
            else ("dimension", "row_id")
        )
        self.table = KeyedTable(
            spark,
            path,
            TableLayout(key, "dimension", ("msg_offset",), schema=STORE_SCHEMA),
        )
        if self.table.notes.get("history", history) != history:
            raise ValueError(
                f"the store at {path} was written with history={not history}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DimensionStore":
        """Open the existing store at ``path`` with the ``history`` setting it was written with."""
        notes = Table(spark, path).notes
        if "history" not in notes:
            raise FileNotFoundError(f"no dimensions at {path}")
        return cls(spark, path, notes["history"])

    def seed(
        self, data_dir: str, tables: Sequence[str] = ("user_info", "base_province")
    ) -> None:
        """Load stored tables as the initial snapshot, unless the store is already seeded."""
        if self.table.notes.get("seeded"):
            return
        snapshot_dfs = (
            load(self.table.spark, data_dir, table).select(
                lit(DIMENSION_NAME_FORMAT % table.upper()).alias("dimension"),
                expr("CAST(id AS STRING) AS row_id"),
                lit(BEFORE_ALL_CHANGES).alias("msg_offset"),
                expr("CAST(NULL AS TIMESTAMP) AS arrived_at"),
                expr("CAST(NULL AS STRING) AS op"),
                to_json_message(struct("*")).alias("data"),
            )
            for table in tables
        )
        self._write(reduce(DataFrame.union, snapshot_dfs), seeded=True)

    def upsert(self, changes_df: DataFrame, batch_id: str) -> None:
        """Upsert a batch of changed rows. A replay of the last batch is skipped."""
        if self.table.notes.get("batch") != batch_id:
            self._write(changes_df.select(*STORE_COLUMNS), batch=batch_id)

    def prune(self, cutoff_day: str) -> None:
        """Drop versions superseded before ``cutoff_day``. Lookups for facts from that day onward are unaffected."""
        is_old = coalesce(
            unix_millis("arrived_at") < day_start_ms(cutoff_day), lit(True)
        )
        stored_df = self.table.read()
        self.table.replace(
            latest(stored_df.filter(is_old), ["dimension", "row_id"]).union(
                stored_df.filter(~is_old)
            )
        )

    def rows(self, table: str, ids_df: DataFrame) -> DataFrame:
        """Return typed rows matching ``ids_df.id``, each with the offset and arrival time of its change event."""
        keys_df = ids_df.distinct().selectExpr("string(id) AS row_id")
        stored_df = self.table.lookup(keys_df, [DIMENSION_NAME_FORMAT % table.upper()])
        fields = {
            name: field for name, field in RECORD_FIELDS[table].items() if name != "id"
        }
        parsed_df = parse_payloads(stored_df, fields.values(), "data")
        return parsed_df.selectExpr(
            "msg_offset",
            "arrived_at",
            "try_cast(row_id AS BIGINT) AS id",
            *decode(fields),
        )

    def _write(self, df: DataFrame, **notes) -> None:
        write = self.table.insert if self.history else self.table.upsert
        write(df, {**notes, "history": self.history})


Dimensions = StoredDimensions | DimensionStore


def open_dimensions(spark: SparkSession, location: str) -> Dimensions:
    """Open a stream's dimensions at ``location``: stored tables if present, otherwise a dimension store."""
    users_location = Location(spark, table_path(location, "user_info"))
    if users_location.exists():
        return StoredDimensions(
            spark, location, by_key=users_location.size() > SMALL_DIMENSION_BYTES
        )
    return DimensionStore.open(spark, location)
