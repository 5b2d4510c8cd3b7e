"""Next-purchase product recommendations for each buyer.

A buyer is modelled as first choosing a category, based on their history smoothed with global
popularity, and then a product by its share of that category. ``score`` is the joint probability.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tidemart.catalog import job
from tidemart.defaults import TRAINING_CUTOFF
from tidemart.models.evaluation import record
from tidemart.operators.joins import skew_join
from tidemart.operators.ranking import top_k
from tidemart.plans.orders import load_sold_lines
from tidemart.session import materialize
from tidemart.sources.tables import load

# Weight of the global popularity prior, as an equivalent number of the buyer's own purchases.
PRIOR_PURCHASES = 4
# Additive smoothing for each product's buyer count, so that unsold products keep a small share.
UNSOLD_BUYER_PSEUDOCOUNT = 1 / 16


def recommend(purchases: DataFrame, sku_info: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` unpurchased products for each user in ``purchases``.

    ``purchases`` must contain distinct (``user_id``, ``sku_id``) rows. Scores follow popularity within
    a category, and across all categories new to a user. Candidates can therefore be limited to the top
    products overall and in the user's own categories, with one extra per product already purchased.
    This avoids scoring every user against the whole catalogue.
    """
    products = materialize(_rank_products(purchases, sku_info))
    category_counts = (
        skew_join(purchases, products, ["sku_id"])
        .groupBy("user_id", "category")
        .agg(expr("count(*) AS owned"))
    )
    user_totals = purchases.groupBy("user_id").agg(expr("count(*) AS total"))
    category_ranks = category_counts.selectExpr(
        "*", f"explode(sequence(1, owned + {int(places)})) AS category_rank"
    )
    global_ranks = user_totals.selectExpr(
        "*", f"explode(sequence(1, total + {int(places)})) AS rank"
    )
    weight_sql = f"coalesce(owned, 0) * category_share + {PRIOR_PURCHASES} * share"
    candidates = (
        skew_join(category_ranks, products, ["category", "category_rank"])
        .unionByName(
            skew_join(global_ranks, products, ["rank"]), allowMissingColumns=True
        )
        .groupBy("user_id", "sku_id")
        .agg(expr(f"max({weight_sql}) AS weight"), expr("max(total) AS total"))
        .join(purchases, ["user_id", "sku_id"], "anti")
        .selectExpr(
            "*",
            f"weight / (max(total) OVER (PARTITION BY user_id) + {PRIOR_PURCHASES}) AS score",
        )
    )
    top_candidates = top_k(candidates, ["user_id"], [desc("score"), "sku_id"], places)
    return top_candidates.select("user_id", "position", "sku_id", "score")


def _rank_products(purchases: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Rank products by buyer count. Global windows are safe because the catalogue does not grow with traffic."""
    order_by = "ORDER BY buyers DESC, sku_id"
    return (
        sku_info.selectExpr("id AS sku_id", "coalesce(category_name, '') AS category")
        .join(purchases.groupBy("sku_id").count(), "sku_id", "left")
        .selectExpr(
            "sku_id",
            "category",
            f"coalesce(count, 0) + {UNSOLD_BUYER_PSEUDOCOUNT}D AS buyers",
        )
        .selectExpr(
            "sku_id",
            "category",
            "buyers / sum(buyers) OVER () AS share",
            f"bigint(row_number() OVER ({order_by})) AS rank",
            "buyers / sum(buyers) OVER (PARTITION BY category) AS category_share",
            f"bigint(row_number() OVER (PARTITION BY category {order_by})) AS category_rank",
        )
    )


def hit_rate(recommendations: DataFrame, new_purchases: DataFrame) -> DataFrame:
    """Compute the share of users who bought a recommended product, among those with recommendations and new purchases."""
    recommended_skus = recommendations.groupBy("user_id").agg(
        expr("collect_list(sku_id) AS offered")
    )
    return (
        new_purchases.join(recommended_skus, "user_id")
        .groupBy("user_id")
        .agg(expr("bool_or(array_contains(offered, sku_id)) AS hit"))
        .selectExpr("count(*) AS test_users", "avg(int(hit)) AS hit_rate")
    )


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    places: int = 10,
    metrics: str | None = None,
) -> DataFrame:
    """Recommend the highest-scoring unpurchased products to each user who bought before the cutoff."""
    sku_info = load(spark, data_dir, "sku_info")
    order_lines = load_sold_lines(spark, data_dir).filter("user_id IS NOT NULL")
    purchases = materialize(
        skew_join(order_lines, sku_info.selectExpr("id AS sku_id"), ["sku_id"], "semi")
        .groupBy("user_id", "sku_id")
        .agg((F.min("create_date") < cutoff).alias("is_known"))
    )
    recommendations = materialize(
        recommend(purchases.filter("is_known").drop("is_known"), sku_info, places)
    )
    record(
        hit_rate(recommendations, purchases.filter("NOT is_known")),
        "recommendations",
        metrics,
    )
    return recommendations
