"""Batch keyword search over order lines, implemented as joins on title tokens.

A search is identified by ``create_date`` and ``terms``. Equivalent requests are computed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr

from tidemart.functions.text import contains_all_terms, relevance, tokens
from tidemart.operators.joins import skew_join
from tidemart.operators.ranking import with_range_slices
from tidemart.session import materialize

SEARCH_KEY = ["create_date", "terms"]
TITLE_KEY = ["create_date", "sku_name"]


def match_titles(searches: DataFrame, order_lines: DataFrame) -> DataFrame:
    """For each distinct search, return that day's distinct titles containing all terms, with ``relevance``.

    Each search is joined only to the titles that contain its rarest term.
    """
    token_key = ["create_date", "token"]
    titles = materialize(
        order_lines.select(*TITLE_KEY)
        .distinct()
        .withColumn("tokens", tokens(col("sku_name")))
    )
    postings = titles.withColumn("token", explode(array_distinct("tokens")))
    rarest_terms = (
        skew_join(
            searches.select(*SEARCH_KEY)
            .distinct()
            .withColumn("token", explode("terms")),
            postings.groupBy(*token_key).count(),
            token_key,
        )
        .groupBy(*SEARCH_KEY)
        .agg(expr("min_by(token, struct(count, token)) AS token"))
    )
    title_tokens = col("tokens")
    terms = col("terms")
    return (
        skew_join(postings, rarest_terms, token_key)
        .filter(contains_all_terms(title_tokens, terms))
        .select(
            *SEARCH_KEY, "sku_name", relevance(title_tokens, terms).alias("relevance")
        )
    )


def paginate_hits(pages: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the lines on each distinct page (search, ``page_no``, ``page_size``), with ``hit_no`` and ``total``.

    Hits are ranked by relevance, then by ``detail_id``. They are first counted in blocks of equal
    relevance and adjacent ids, which gives each block's rank range. Only blocks that overlap a
    requested page are fetched and sorted, regardless of page depth or keyword frequency.
    """
    order_lines = with_range_slices(materialize(order_lines), "detail_id", "slice")
    pages = pages.select(*SEARCH_KEY, "page_no", "page_size").distinct()
    block_key = [*SEARCH_KEY, "relevance", "slice"]
    title_blocks = materialize(
        skew_join(
            match_titles(pages, order_lines),
            order_lines.groupBy(*TITLE_KEY, "slice").count(),
            TITLE_KEY,
        )
    )
    partition_by = f"PARTITION BY {', '.join(SEARCH_KEY)}"
    requested_blocks = (
        title_blocks.groupBy(*block_key)
        .agg(expr("sum(count) AS hits"))
        .selectExpr(
            "*",
            f"sum(hits) OVER ({partition_by} ORDER BY relevance DESC, slice) - hits AS before",
            f"sum(hits) OVER ({partition_by}) AS total",
        )
        .transform(skew_join, pages, SEARCH_KEY)
        .filter(
            "page_no - 1 BETWEEN before DIV page_size AND (before + hits - 1) DIV page_size"
        )
        .select(*block_key, "page_size", "before", "total")
        .distinct()
        .join(title_blocks.drop("count"), block_key)
    )
    rank_in_block = f"row_number() OVER (PARTITION BY {', '.join(block_key)}, page_size ORDER BY detail_id)"
    return (
        skew_join(order_lines, requested_blocks, [*TITLE_KEY, "slice"])
        .withColumn("hit_no", expr(f"before + {rank_in_block}"))
        .withColumn("page_no", expr("(hit_no - 1) DIV page_size + 1"))
        .join(pages, [*SEARCH_KEY, "page_no", "page_size"], "semi")
        .drop("slice", "before", "relevance")
    )
