"""Batch processing of keyword report requests, with one job for stats and one for details."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidemart.catalog import job
from tidemart.defaults import AGE_DATE
from tidemart.functions.text import highlight, search_terms
from tidemart.functions.times import is_valid_date_string
from tidemart.operators.joins import skew_join
from tidemart.operators.search import SEARCH_KEY, TITLE_KEY, match_titles, paginate_hits
from tidemart.plans.item_reports import (
    GROUPINGS,
    PAGE_SIZE,
    aggregate_by_demographics,
    with_chart_labels,
    get_top_groups,
    with_buyer_demographics,
)
from tidemart.plans.orders import get_placed_orders, join_order_lines
from tidemart.session import materialize
from tidemart.sinks.tables import publish
from tidemart.sources.tables import load


def validate_requests(
    requests: DataFrame, endpoint: str, checks: Mapping[str, str], rejected: str | None
) -> DataFrame:
    """Return an endpoint's valid requests as search queries, and write invalid ones with their first failed check.

    ``checks`` maps rejection reasons to conditions that must hold, in addition to the date and keyword checks.
    """
    checks = {
        "invalid_date": "has_date",
        "invalid_keyword": "array_size(terms) > 0",
        **checks,
    }
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{reason}'"
        for reason, check in checks.items()
    )
    validated = materialize(
        requests.filter(col("endpoint") == endpoint)
        .withColumns(
            {
                "terms": search_terms(col("item_name")),
                "has_date": is_valid_date_string("report_date"),
            }
        )
        .withColumn("reason", expr(f"CASE {when_clauses} END"))
    )
    publish(
        validated.filter("reason IS NOT NULL").select(*requests.columns, "reason"),
        "bad-requests",
        rejected,
    )
    return validated.filter("reason IS NULL").withColumnRenamed(
        "report_date", "create_date"
    )


def _load_requested_lines(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    days = requests.select("create_date").distinct()
    orders = skew_join(
        get_placed_orders(load(spark, data_dir, "order_info")),
        days,
        ["create_date"],
        "semi",
    )
    return join_order_lines(orders, load(spark, data_dir, "order_detail"))


@job
def bulk_stats_requests(
    spark: SparkSession,
    data_dir: str,
    rejected: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Process all requests for a keyword's sales by gender or age band, quarantining invalid requests."""
    checks = {"invalid_group_field": f"group_field IN {GROUPINGS}"}
    requests = validate_requests(
        load(spark, data_dir, "report_requests"), "statsByItem", checks, rejected
    )
    lines = with_buyer_demographics(
        _load_requested_lines(spark, data_dir, requests),
        load(spark, data_dir, "user_info"),
        age_date,
    )
    title_sales = materialize(aggregate_by_demographics(lines, TITLE_KEY))
    report_keys = [*SEARCH_KEY, "group_field"]
    groups = (
        skew_join(match_titles(requests, title_sales), title_sales, TITLE_KEY)
        .groupBy(*report_keys, "gender", "age")
        .agg(expr("sum(lines) AS lines"), expr("sum(amount) AS amount"))
    )
    results = (
        with_chart_labels(get_top_groups(groups, SEARCH_KEY))
        .groupBy(*report_keys, "name")
        .agg(expr("sum(value) AS value"))
    )
    return skew_join(requests, results, report_keys).select(
        "request_id", "name", "value"
    )


@job
def bulk_detail_requests(
    spark: SparkSession, data_dir: str, rejected: str | None = None
) -> DataFrame:
    """Process all requests for a page of order lines matching a keyword, quarantining invalid requests."""
    checks = {"invalid_page_no": "page_no >= 1", "invalid_page_size": "page_size >= 1"}
    raw_requests = load(spark, data_dir, "report_requests").fillna(
        {"page_no": 1, "page_size": PAGE_SIZE}
    )
    requests = validate_requests(
        raw_requests, "detailByItem", checks, rejected
    ).withColumn("page_no", expr("bigint(page_no)"))
    lines = _load_requested_lines(spark, data_dir, requests).select(
        *TITLE_KEY, "detail_id"
    )
    hits = paginate_hits(requests, lines).withColumn(
        "sku_name", highlight(col("sku_name"), col("terms"))
    )
    return skew_join(requests, hits, [*SEARCH_KEY, "page_no", "page_size"]).select(
        "request_id", "hit_no", "detail_id", "sku_name", "total"
    )
