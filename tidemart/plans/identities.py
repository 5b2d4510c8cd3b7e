"""Identity resolution: group linked devices and accounts into people and households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidemart.catalog import job
from tidemart.functions.numbers import parse_id
from tidemart.operators.graphs import connected_components
from tidemart.operators.joins import skew_join
from tidemart.session import materialize
from tidemart.sources.tables import load


@job
def device_user_identities(
    spark: SparkSession, data_dir: str, most_users: int = 20
) -> DataFrame:
    """Group devices and accounts transitively linked by sign-ins, keyed by each group's minimum user id.

    Devices with more than ``most_users`` accounts are assumed to be shared by unrelated users and are excluded.
    """
    sign_ins = (
        load(spark, data_dir, "page_log")
        .select("mid", parse_id("user_id").alias("id"))
        .filter("mid IS NOT NULL AND id IS NOT NULL")
        .distinct()
    )
    links = materialize(
        skew_join(sign_ins, load(spark, data_dir, "user_info"), ["id"], "semi")
    )
    devices = (
        links.groupBy("mid")
        .agg(expr("min(id) AS node"), expr("count(*) AS users"))
        .filter(col("users") <= most_users)
    )
    # Represent each device as edges from its minimum user id to each of its users.
    users = connected_components(
        skew_join(links, devices, ["mid"]).selectExpr("node AS a", "id AS b")
    )
    members = users.selectExpr(
        "'user' AS node_type", "string(node) AS node_id", "node", "component"
    ).union(
        skew_join(devices, users, ["node"]).selectExpr(
            "'device'", "mid", "node", "component"
        )
    )
    identities = members.groupBy("component").agg(
        expr("min(node) AS identity_id"),
        expr("count_if(node_type = 'device') AS devices"),
        expr("count_if(node_type = 'user') AS users"),
    )
    return skew_join(members, identities, ["component"]).drop("node", "component")
