"""User and province dimension lookups shared by both wide tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tidemart.functions.numbers import parse_id
from tidemart.functions.people import age_on
from tidemart.operators.joins import as_of_join, skew_join
from tidemart.operators.sequences import slice_hot_keys
from tidemart.sources.dimensions import BEFORE_ALL_CHANGES, Dimensions

# Dimension table -> (foreign key column in the fact table, {output column: dimension column}).
LOOKUPS = {
    "user_info": ("user_id", {"user_gender": "gender", "_birthday": "birthday"}),
    "base_province": (
        "province_id",
        {
            "province_name": "name",
            "province_area_code": "area_code",
            "province_iso_code": "iso_code",
            "province_3166_2": "iso_3166_2",
        },
    ),
}
# Valid-from expressions: a dimension version takes effect at its offset, or just after its arrival time.
BY_OFFSET = "msg_offset"
BY_ARRIVAL = f"coalesce(unix_micros(arrived_at) + 1, {BEFORE_ALL_CHANGES})"


def lookup_key(facts: DataFrame, key_column: str) -> Column:
    """Return a fact column as an integer join key, parsing it if it is a string."""
    return (
        parse_id(key_column)
        if dict(facts.dtypes)[key_column] == "string"
        else col(key_column)
    )


def with_dimension_attributes(
    facts: DataFrame,
    dimensions: Dimensions,
    age_date: str | Column,
    as_of_expr: str,
    valid_from_expr: str,
) -> DataFrame:
    """Add gender, age as of ``age_date``, and the province name and codes. Unmatched keys yield nulls.

    Dimensions with history use a point-in-time join: each fact gets the latest version valid at ``as_of_expr``,
    regardless of processing time. ``as_of_expr`` and ``valid_from_expr`` are SQL expressions in the same units.
    """
    enriched = facts
    for table, (key_column, column_map) in LOOKUPS.items():
        join_key = lookup_key(facts, key_column)
        dimension_rows = dimensions.rows(table, facts.select(join_key.alias("id")))
        attribute_exprs = [f"{source} AS {name}" for name, source in column_map.items()]
        enriched = enriched.withColumn("_id", join_key)
        if dimensions.history:
            versions = dimension_rows.selectExpr(
                "id AS _id", f"{valid_from_expr} AS _at", "msg_offset", *attribute_exprs
            )
            timeline = versions.select("_id", "_at").union(
                facts.select(join_key, expr(as_of_expr))
            )
            slicing = slice_hot_keys(
                timeline.filter(col("_at") > BEFORE_ALL_CHANGES), ["_id"], "_at"
            )
            as_of_facts = enriched.withColumn("_at", expr(as_of_expr))
            joined = as_of_join(
                as_of_facts,
                versions,
                ["_id"],
                "_at",
                slicing,
                "_version",
                version="msg_offset",
            )
            enriched = joined.selectExpr(
                "* EXCEPT (_version, _at)", *(f"_version.{name}" for name in column_map)
            )
        else:
            enriched = skew_join(
                enriched,
                dimension_rows.selectExpr("id AS _id", *attribute_exprs),
                ["_id"],
                "left",
            )
    return enriched.withColumn("user_age", age_on(age_date, "_birthday")).drop(
        "_id", "_birthday"
    )
