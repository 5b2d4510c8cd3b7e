"""Tests for query plan properties that let jobs scale to large and skewed tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, ms
from tidemart import session
from tidemart.operators.joins import with_max_in_range, skew_join
from tidemart.operators.sequences import HOT_KEY_SETTING, slice_hot_keys
from tidemart.plans.active_devices import dau_hourly_history
from tidemart.plans.app_log import routed_records
from tidemart.plans.trade import top_products
from tidemart.plans.traffic import visit_totals
from tidemart.session import computed, configured, materialize, new_scratch_path
from tidemart.sources.dimensions import StoredDimensions
from tidemart.sources.tables import load


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS at"
    )


def test_log_router_parses_once_without_shuffle(spark, awkward, plan):
    physical_plan = plan(routed_records(load(spark, awkward, "app_log")))
    fast_parse_count = physical_plan.count('{"_all":')
    fallback_count = physical_plan.count("parseJson")
    assert (fast_parse_count, fallback_count) == (1, 1)
    assert "Exchange" not in physical_plan and "Python" not in physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, plan):
    physical_plan = plan(visit_totals(spark, awkward, days=1), "formatted")
    assert f"GreaterThanOrEqual(ts,{ms(NOON.replace(hour=0))})" in physical_plan
    assert (
        "ReadSchema: struct<msg_offset:bigint,mid:string,is_new:string,page_id:string,ts:bigint>"
        in physical_plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan):
    assert "row_number(), 7, Partial" in plan(top_products(spark, awkward))


def test_versions_are_partially_deduplicated_before_shuffle(spark, awkward, plan):
    assert plan(top_products(spark, awkward)).count("row_number(), 1, Partial") == 2
    assert "row_number(), 1, Partial" in plan(dau_hourly_history(spark, awkward))


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, skewed, plan):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, settings):
        joined_df = skew_join(
            skewed, skewed.groupBy("key").count(), ["key"], "left"
        ).selectExpr("max(at + count)")
        joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_small_batch_does_not_shuffle_large_dimension(spark, stored_data, plan):
    batch_df = spark.range(5).selectExpr("id + 100001 AS id")
    with computed(batch_df), configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        physical_plan = plan(
            StoredDimensions(spark, str(stored_data / "sf0.1"), by_key=True).rows(
                "user_info", batch_df
            )
        )
    assert (
        "LeftSemi, BuildRight" in physical_plan and "SortMergeJoin" not in physical_plan
    )


def test_only_hot_keys_are_sliced(spark, skewed):
    with configured(spark, {HOT_KEY_SETTING: "1000"}):
        slice_counts_df = skewed.groupBy(
            slice_hot_keys(skewed, ["key"], "at").alias("slice")
        ).count()
        assert slice_hot_keys(skewed.filter("key > 0"), ["key"], "at") is None
    assert slice_counts_df.filter("slice IS NULL").first()["count"] > 199_000
    assert (
        slice_counts_df.filter("slice IS NOT NULL").agg(F.max("count")).first()[0] < 100
    )


def test_hot_key_on_both_sides_avoids_join_explosion(skewed):
    """A naive join would produce ten billion row pairs for the hot key, too many for a test to finish."""
    result_df = with_max_in_range(
        skewed, skewed.selectExpr("*", "at AS value"), ["key"], "at", 90_000, "value"
    )
    assert (
        result_df.filter(
            "NOT value <=> if(key = 0, least(at + 90000, 299997), at)"
        ).count()
        == 0
    )


def test_intermediate_results_use_shared_storage(spark, monkeypatch):
    shared_dir = spark.conf.get(session.SHARED_FOLDER_SETTING)
    materialize(spark.range(3))
    assert (
        new_scratch_path(spark, "any").startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )

    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.tidemart.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        new_scratch_path(spark, "any")
