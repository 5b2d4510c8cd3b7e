"""Repair wide table rows whose user or province dimension record arrived after the original lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tidemart.catalog import job
from tidemart.defaults import AGE_DATE
from tidemart.functions.people import age_on
from tidemart.operators.joins import skew_join
from tidemart.operators.versions import latest
from tidemart.plans.active_devices import build_dau_rows, open_dau_table
from tidemart.plans.attributes import LOOKUPS, lookup_key
from tidemart.plans.changes import extract_table_changes
from tidemart.plans.orders import rebuild_wide_table, wide_table
from tidemart.plans.views import first_visits
from tidemart.session import measured, new_scratch_path
from tidemart.sinks.keyed import KeyedTable
from tidemart.sources.dimensions import StoredDimensions
from tidemart.sources.tables import load, load_for_parsing


def find_late_dimension_rows(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """For each dimension, return the latest change event for every id missing from its stored table."""
    changes = load_for_parsing(spark, data_dir, "db_changes")
    return {
        table: measured(
            latest(extract_table_changes(changes, table), ["id"]).join(
                load(spark, data_dir, table), "id", "anti"
            )
        )
        for table in LOOKUPS
    }


def repair(
    table: KeyedTable, late_dimensions: dict[str, DataFrame], age_date: str
) -> None:
    """Backfill attributes from ``late_dimensions`` and record each row's repaired lookup count in ``repaired``.

    Only daily partitions with changed rows are rewritten, so a rerun writes nothing.
    """
    changed_rows = _repair_rows(table.read(), late_dimensions, age_date).filter(
        "is_changed"
    )
    days = {day for (day,) in changed_rows.select(table.partition).distinct().collect()}
    if days:
        table.replace(
            _repair_rows(table.read(days), late_dimensions, age_date).drop(
                "is_changed"
            ),
            lambda day: day in days,
        )


def _repair_rows(
    df: DataFrame, late_dimensions: dict[str, DataFrame], age_date: str
) -> DataFrame:
    joined = df = _with_repair_count(df)
    dtypes, attributes = dict(df.dtypes), {}
    for dimension, (key_column, column_map) in LOOKUPS.items():
        late_rows = late_dimensions[dimension].select(
            col("id").alias("_id"), struct(*column_map.values()).alias(dimension)
        )
        joined = skew_join(
            joined.withColumn("_id", lookup_key(df, key_column)),
            late_rows,
            ["_id"],
            "left",
        ).drop("_id")
        attributes |= {
            name: (dimension, col(f"{dimension}.{source}"))
            for name, source in column_map.items()
        }
    attributes["user_age"] = "user_info", age_on(age_date, "user_info.birthday")
    attributes["province_3166_2_code"] = attributes["province_3166_2"]
    updates = {
        name: when(col(dimension).isNull(), col(name)).otherwise(
            value.cast(dtypes[name])
        )
        for name, (dimension, value) in attributes.items()
        if name in dtypes
    }
    updates["repaired"] = sum(
        col(dimension).isNotNull().cast("int") for dimension in LOOKUPS
    )
    is_changed = struct(*updates) != struct(
        *(value.alias(name) for name, value in updates.items())
    )
    return (
        joined.withColumn("is_changed", is_changed)
        .withColumns(updates)
        .select(*df.columns, "is_changed")
    )


def _with_repair_count(df: DataFrame) -> DataFrame:
    return (
        df.fillna(0, "repaired")
        if "repaired" in df.columns
        else df.withColumn("repaired", lit(0))
    )


@job
def late_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Repair both wide tables under ``folder`` from the change events and return their rows.

    A table that does not exist yet is first built from the stored facts and dimensions.
    """
    root = folder or new_scratch_path(spark, "repair")
    dau_table = open_dau_table(spark, f"{root}/active-devices")
    order_table = wide_table(spark, f"{root}/order-wide")
    if dau_table.is_empty():
        visits = first_visits(load(spark, data_dir, "page_log"))
        dau_table.insert(
            build_dau_rows(visits, StoredDimensions(spark, data_dir), age_date)
        )
    if order_table.is_empty():
        rebuild_wide_table(order_table, data_dir, None, None, age_date)
    late_dimensions = find_late_dimension_rows(spark, data_dir)
    for table in (dau_table, order_table):
        repair(table, late_dimensions, age_date)
    output_columns = ["user_gender", "province_name", "repaired"]
    visits = _with_repair_count(dau_table.read()).selectExpr(
        "'dau' AS wide_table", "dt", "mid AS row_key", *output_columns
    )
    return visits.union(
        _with_repair_count(order_table.read()).selectExpr(
            "'order'", "create_date", "string(detail_id)", *output_columns
        )
    )
