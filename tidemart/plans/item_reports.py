"""Reports on order lines whose product title contains every token of a search keyword."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    when,
)

from tidemart.catalog import job
from tidemart.defaults import AGE_DATE, KEYWORD, REPORT_DAY
from tidemart.functions.numbers import total
from tidemart.functions.people import AGE_BAND_LABELS, age_band, age_on, gender_label
from tidemart.functions.text import (
    highlight,
    contains_all_terms,
    relevance,
    search_terms,
    tokens,
)
from tidemart.operators.joins import skew_join
from tidemart.operators.periods import build_report_grid
from tidemart.operators.ranking import top_k
from tidemart.operators.search import paginate_hits
from tidemart.plans.orders import rebuild_wide_table, load_sold_lines, wide_table
from tidemart.session import materialize, new_scratch_path
from tidemart.sinks.keyed import KeyedTable
from tidemart.sources.tables import load

GROUPINGS = ("gender", "age")
MAX_REPORTED_GROUPS = 100
PAGE_SIZE = 20
DETAIL_COLUMNS = (
    "create_time",
    "order_price",
    "province_name",
    "sku_name",
    "sku_num",
    "total_amount",
    "user_age",
    "user_gender",
)
BM25_K1, BM25_B = 1.2, 0.75

# Pages that end within this many hits use a per-task top-k, which avoids a shuffle.
SHALLOW_HITS = 10_000


def tokenize_keyword(spark: SparkSession, keyword: str | None) -> list[str]:
    """Tokenize a keyword with the same rules as product titles, once rather than per row."""
    terms = search_terms(lit(keyword or ""))
    return spark.sql("SELECT 1").select(terms).first()[0]


def with_buyer_demographics(
    lines: DataFrame, user_info: DataFrame, age_date: str
) -> DataFrame:
    """Add ``user_gender`` and ``user_age``."""
    buyers = user_info.select(
        col("id").alias("user_id"),
        col("gender").alias("user_gender"),
        age_on(age_date).alias("user_age"),
    )
    return skew_join(lines, buyers, ["user_id"], "left")


def aggregate_by_demographics(lines: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Aggregate line count and amount within ``scope``, separately by non-null ``gender`` and ``age``."""
    unpivot_expr = "stack(2, 'gender', user_gender, NULL, 'age', NULL, user_age) AS (group_field, gender, age)"
    return (
        lines.selectExpr(*scope, "split_total_amount", unpivot_expr)
        .filter("gender IS NOT NULL OR age IS NOT NULL")
        .groupBy(*scope, "group_field", "gender", "age")
        .agg(expr("count(*) AS lines"), total("split_total_amount").alias("amount"))
    )


def get_top_groups(groups: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the top groups by line count for each ``scope`` and grouping field."""
    return top_k(
        groups,
        [*scope, "group_field"],
        [desc("lines"), "gender", "age"],
        MAX_REPORTED_GROUPS,
    )


def with_chart_labels(groups: DataFrame) -> DataFrame:
    """Add the chart's ``name`` and ``value``. Each age explodes to one row per band, with 0 for non-matching bands."""
    labels = when(col("age").isNull(), array(gender_label("gender"))).otherwise(
        lit(list(AGE_BAND_LABELS))
    )
    value = when(col("name") != age_band("age"), 0.0).otherwise(col("amount"))
    return groups.withColumn("name", explode(labels)).withColumn("value", value)


def stats_by_item(
    table: KeyedTable, day: str, keyword: str, grouping: str
) -> DataFrame:
    """Aggregate a day's sales for a keyword by buyer ``gender`` or ``age`` band, from the wide table."""
    if grouping not in GROUPINGS:
        raise ValueError(f"sales are grouped by one of {GROUPINGS}, not {grouping!r}")
    hits = _hits(table.read([day]), tokenize_keyword(table.spark, keyword))
    groups = get_top_groups(
        aggregate_by_demographics(hits, []).filter(col("group_field") == grouping), []
    )
    group_keys = ["gender", "name"] if grouping == "gender" else ["name"]
    return (
        with_chart_labels(groups).groupBy(*group_keys).agg(expr("sum(value) AS value"))
    )


def detail_by_item(
    table: KeyedTable,
    day: str,
    keyword: str,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a day's keyword matches from the wide table, ranked by relevance and highlighted."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page number and page size start at 1")
    terms = tokenize_keyword(table.spark, keyword)
    terms_col = _terms_literal(terms)
    hits = _hits(table.read([day]), terms).select(
        "create_date", "detail_id", *DETAIL_COLUMNS
    )
    hit_count = hits.count()
    offset = min((page_no - 1) * page_size, hit_count)
    end = min(offset + page_size, hit_count) if offset < hit_count else 0
    if end <= SHALLOW_HITS:
        page = (
            hits.withColumn("relevance", relevance(tokens(col("sku_name")), terms_col))
            .orderBy(desc("relevance"), "detail_id")
            .limit(end)
            .selectExpr(
                "*",
                "bigint(row_number() OVER (PARTITION BY create_date ORDER BY relevance DESC, detail_id)) AS hit_no",
                f"{hit_count}L AS total",
            )
            .filter(f"hit_no > {offset}")
        )
    else:
        page_request = build_report_grid(
            table.spark, create_date=[day], page_no=[page_no], page_size=[page_size]
        )
        page = paginate_hits(page_request.withColumn("terms", terms_col), hits)
    highlighted = page.withColumn("sku_name", highlight(col("sku_name"), terms_col))
    return highlighted.select("hit_no", "detail_id", *DETAIL_COLUMNS, "total")


def _terms_literal(terms: Sequence[str]) -> Column:
    return lit(list(terms)).cast("array<string>")


def _hits(lines: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the lines whose title contains all terms.

    A substring prefilter avoids tokenizing most titles. It is skipped if the term contains Greek sigma,
    whose lowercase form depends on context.
    """
    title = col("sku_name")
    for term in sorted(terms, key=len)[-1:]:
        if not {"σ", "ς"} & set(term):
            lines = lines.filter(lower(title).contains(term))
    return lines.filter(contains_all_terms(tokens(title), _terms_literal(terms)))


def _get_or_build_wide_table(
    spark: SparkSession, data_dir: str, path: str | None, day: str, age_date: str
) -> KeyedTable:
    """Return the wide table at ``path``, or build a scratch table for just ``day`` if no path is given."""
    table = wide_table(spark, path or new_scratch_path(spark, "order-wide"))
    if path is None:
        rebuild_wide_table(table, data_dir, day, day, age_date)
    return table


def item_stats(
    spark: SparkSession,
    data_dir: str,
    day: str,
    keyword: str,
    grouping: str,
    table: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Run ``stats_by_item`` on the wide table at ``table``, building the day on demand if no path is given."""
    return stats_by_item(
        _get_or_build_wide_table(spark, data_dir, table, day, age_date),
        day,
        keyword,
        grouping,
    )


@job
def item_stats_by_gender(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Aggregate a day's sales for a keyword by buyer gender, from that day's partition of the wide ``table``."""
    return item_stats(spark, data_dir, day, keyword, "gender", table)


@job
def item_stats_by_age_band(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    keyword: str = KEYWORD,
    table: str | None = None,
    age_date: str = AGE_DATE,
) -> DataFrame:
    """Aggregate a day's sales for a keyword into three age bands, from that day's partition of the wide ``table``.

    An existing table already contains ages; ``age_date`` only applies when the day is built on demand.
    """
    return item_stats(spark, data_dir, day, keyword, "age", table, age_date)


@job
def item_detail_page(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    keyword: str = KEYWORD,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    table: str | None = None,
) -> DataFrame:
    """Return one highlighted page of a day's lines matching a keyword, with the total hit count."""
    order_wide = _get_or_build_wide_table(spark, data_dir, table, day, AGE_DATE)
    return detail_by_item(order_wide, day, keyword, page_no, page_size)


@job
def item_stats_by_exact_age(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, age_date: str = AGE_DATE
) -> DataFrame:
    """Aggregate daily sales for a keyword by exact buyer age, before bucketing into age bands."""
    hits = _hits(load_sold_lines(spark, data_dir), tokenize_keyword(spark, keyword))
    lines = with_buyer_demographics(hits, load(spark, data_dir, "user_info"), age_date)
    age_groups = aggregate_by_demographics(lines, ["create_date"]).filter(
        "group_field = 'age'"
    )
    return get_top_groups(age_groups, ["create_date"]).selectExpr(
        "create_date", "age AS user_age", "position", "lines", "amount"
    )


@job
def item_search_scores(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Compute the BM25 score of every line matching a keyword, treating each day's lines as one corpus."""
    terms = tokenize_keyword(spark, keyword)
    term_indices = range(len(terms))
    term_frequencies = (
        (array_size("tokens") - array_size(array_remove("tokens", term))).alias(f"f{i}")
        for i, term in enumerate(terms)
    )
    lines = materialize(
        load_sold_lines(spark, data_dir)
        .withColumn("tokens", tokens(col("sku_name")))
        .select(
            "detail_id",
            "create_date",
            array_size("tokens").alias("length"),
            *term_frequencies,
        )
    ).filter("length > 0")
    corpus_stats = lines.groupBy("create_date").agg(
        expr("count(*) AS size"),
        expr("avg(length) AS mean_length"),
        *(expr(f"count_if(f{i} > 0) AS n{i}") for i in term_indices),
    )
    length_norm = f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / mean_length)"
    term_scores = [
        f"ln(1 + (size - n{i} + 0.5D) / (n{i} + 0.5D)) * (1 + {BM25_K1}D) * f{i} / (f{i} + {length_norm})"
        for i in term_indices
    ]
    hits = lines.filter(" AND ".join(f"f{i} > 0" for i in term_indices) or "false")
    return skew_join(hits, corpus_stats, ["create_date"]).selectExpr(
        "detail_id", "create_date", f"{' + '.join(term_scores) or '0D'} AS score"
    )
