"""CDC processing for the user dimension: current state, SCD Type 2 history and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tidemart.catalog import job
from tidemart.operators.joins import as_of_join, skew_join
from tidemart.operators.sequences import carry_forward, running_total, slice_hot_keys
from tidemart.operators.versions import earliest, latest
from tidemart.plans.changes import extract_table_changes
from tidemart.schemas import RECORD_FIELDS
from tidemart.session import materialize, new_scratch_path
from tidemart.sinks.keyed import KeyedTable, TableLayout
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load, load_for_parsing

USER_LAYOUT = TableLayout(key=("id",), version=("last_offset",))

_SLICE_SECONDS = 600


def merge_user_changes(user_table: KeyedTable, db_changes: DataFrame) -> None:
    """Upsert a batch of CDC events, keeping the highest offset per user. Deletes are upserted as soft deletes."""
    changes = extract_table_changes(db_changes, "user_info")
    user_table.upsert(
        changes.selectExpr(
            *RECORD_FIELDS["user_info"], "op AS last_op", "msg_offset AS last_offset"
        )
    )


def build_user_history(db_changes: DataFrame) -> DataFrame:
    """Return each user's latest gender, birthday and ``deleted`` flag for every second (``ts``) with a change."""
    changes = extract_table_changes(db_changes, "user_info").filter("ts IS NOT NULL")
    return latest(changes, ["id", "ts"]).selectExpr(
        "id", "ts", "gender", "birthday", "op = 'D' AS deleted"
    )


@job
def user_dim_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge CDC events into the user table, bootstrapping it from the dimension snapshot if it is empty."""
    user_table = KeyedTable(
        spark, output or new_scratch_path(spark, "users"), USER_LAYOUT
    )
    if user_table.is_empty():
        null_cdc_columns = [
            "CAST(NULL AS STRING) AS last_op",
            "CAST(NULL AS BIGINT) AS last_offset",
        ]
        user_table.replace(
            load(spark, data_dir, "user_info").selectExpr("*", *null_cdc_columns)
        )
    merge_user_changes(user_table, load_for_parsing(spark, data_dir, "db_changes"))
    return user_table.read()


@job
def user_dim_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's gender and birthday, with validity bounds in epoch seconds."""
    snapshot = load(spark, data_dir, "user_info").selectExpr(
        "id", "CAST(NULL AS BIGINT) AS ts", "gender", "birthday", "false AS deleted"
    )
    states = materialize(
        snapshot.unionByName(
            build_user_history(load_for_parsing(spark, data_dir, "db_changes"))
        )
    )
    tracked_attributes = struct("gender", "birthday", "deleted")
    slicing = slice_hot_keys(states, ["id"], "ts", _SLICE_SECONDS)
    changes = carry_forward(
        states, ["id"], ["ts"], slicing, tracked_attributes, "before"
    ).filter(~tracked_attributes.eqNullSafe(col("before")))
    versions = materialize(
        running_total(changes.drop("before"), ["id"], ["ts"], slicing, lit(1), "number")
    )
    end_times = versions.selectExpr("id", "number - 1 AS number", "ts AS valid_to")
    history = versions.join(end_times, ["id", "number"], "left").selectExpr(
        "id",
        "int(number) AS version",
        "gender",
        "birthday",
        "deleted",
        "ts AS valid_from",
        "valid_to",
    )
    return publish(history, "user-history", output)


@job
def order_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order to its buyer's attributes as of commit time, flagging those that are now stale."""
    db_changes = load_for_parsing(spark, data_dir, "db_changes")
    inserts = extract_table_changes(db_changes, "order_info").filter(
        "change_type = 'insert' AND ts IS NOT NULL"
    )
    orders = materialize(
        earliest(inserts, ["id"]).selectExpr("id AS order_id", "user_id", "ts")
    )
    states = materialize(
        build_user_history(db_changes).selectExpr(
            "id AS user_id", "ts", "gender", "birthday"
        )
    )
    latest_states = latest(states, ["user_id"], "ts").selectExpr(
        "user_id", "struct(ts, gender, birthday) AS newest"
    )
    snapshot = load(spark, data_dir, "user_info").selectExpr(
        "id AS user_id", "struct(gender, birthday) AS stored"
    )

    user_ids = orders.select("user_id").union(states.select("user_id"))
    slicing = slice_hot_keys(user_ids, ["user_id"], "ts", _SLICE_SECONDS)
    enriched = as_of_join(orders, states, ["user_id"], "ts", slicing, "changed")
    enriched = skew_join(
        skew_join(enriched, snapshot, ["user_id"], "left"),
        latest_states,
        ["user_id"],
        "left",
    )
    differs_from_latest = (
        "NOT (newest.gender <=> gender AND newest.birthday <=> birthday)"
    )
    return enriched.selectExpr(
        "*",
        "if(changed IS NULL, stored.gender, changed.gender) AS gender",
        "if(changed IS NULL, stored.birthday, changed.birthday) AS birthday",
    ).selectExpr(
        "order_id",
        "user_id",
        "gender",
        "birthday",
        "CASE WHEN changed IS NOT NULL THEN 'change' WHEN stored IS NOT NULL THEN 'stored' "
        "ELSE 'missing' END AS origin",
        f"coalesce(newest.ts > ts AND {differs_from_latest}, false) AS stale",
    )
