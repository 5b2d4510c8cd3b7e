"""Exact item co-occurrence counts. The input has one row per ``basket`` and ``item``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tidemart.operators.joins import skew_join
from tidemart.operators.ranking import top_k
from tidemart.session import materialize, measured

# Baskets up to this size are counted by enumerating pairs. Larger ones use item equivalence classes.
SMALL_BASKET_THRESHOLD = 256


def find_top_cooccurrences(
    items: DataFrame,
    k: int,
    min_count: int,
    size_threshold: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each ``item``'s top ``k`` ``other`` items by co-occurrence count (``together``).

    Pairs must occur at least ``min_count`` times, so rarer items are dropped first. Baskets of every
    size are counted in full. Large baskets are counted by item equivalence class, which is linear when
    they are similar or disjoint. When they overlap at random, each item is its own class and the exact
    answer is quadratic in basket size.
    """
    items = _filter_frequent_items(items, min_count)
    basket_sizes = items.groupBy("basket").count()
    large_baskets = measured(
        basket_sizes.filter(col("count") > size_threshold).select("basket")
    )
    pairs = (
        _group_identical_baskets(skew_join(items, large_baskets, ["basket"], "anti"))
        .selectExpr("items", "baskets", "posexplode(items) AS (index, item)")
        .selectExpr("item", "baskets", "explode(slice(items, 1, index)) AS other")
        .groupBy("item", "other")
        .agg(expr("sum(baskets) AS together"))
        .selectExpr("stack(2, item, other, other, item) AS (item, other)", "together")
    )
    if not large_baskets.isEmpty():
        pairs = _add_large_basket_counts(
            pairs, skew_join(items, large_baskets, ["basket"], "semi"), k
        )
    return top_k(
        pairs.filter(col("together") >= min_count),
        ["item"],
        [desc("together"), "other"],
        k,
    )


def _add_large_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, k: int
) -> DataFrame:
    """Add large-basket counts to ``pairs``, including new pairs that could reach the top ``k``.

    Items in exactly the same large baskets form an equivalence class, counted through one
    representative. An item that shares no small basket with another can reach its top ``k`` only by
    ranking among the highest on class-level count, with ties broken by lowest id.
    """
    hash_exprs = (f"bit_xor(xxhash64({seed}, basket))" for seed in range(2))
    classes = materialize(
        large_basket_items.groupBy("item").agg(
            expr(f"array({', '.join(hash_exprs)}) AS class")
        )
    )
    top_members = top_k(classes, ["class"], ["item"], k + 1)
    basket_classes = skew_join(
        large_basket_items, top_members.filter("position = 1"), ["item"]
    ).select("basket", "class")
    class_pair_counts = materialize(
        skew_join(
            basket_classes,
            basket_classes.withColumnRenamed("class", "other_class"),
            ["basket"],
        )
        .groupBy("class", "other_class")
        .agg(expr("count(*) AS shared"))
    )
    other_aliases = ["item AS other", "class AS other_class"]
    class_candidates = skew_join(
        class_pair_counts, top_members.selectExpr(*other_aliases), ["other_class"]
    )
    top_per_class = top_k(class_candidates, ["class"], [desc("shared"), "other"], k + 1)
    candidates = (
        pairs.union(
            skew_join(classes, top_per_class, ["class"])
            .filter("item <> other")
            .selectExpr("item", "other", "0")
        )
        .groupBy("item", "other")
        .agg(expr("sum(together) AS together"))
    )
    with_classes = skew_join(candidates, classes, ["item"], "left")
    with_classes = skew_join(
        with_classes, classes.selectExpr(*other_aliases), ["other"], "left"
    )
    return skew_join(
        with_classes, class_pair_counts, ["class", "other_class"], "left"
    ).selectExpr("item", "other", "together + coalesce(shared, 0) AS together")


def find_frequent_itemsets(
    items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets (``members``) of 2 to ``max_size`` items found in at least ``min_count`` ``baskets``.

    Itemsets grow one item at a time, and within a basket only by items that are frequent with the
    previous prefix. Infrequent items are dropped first, which bounds basket size by
    rows / ``min_count``. While the frequent itemsets are small enough to broadcast, only partial
    counts are shuffled, not the baskets. MLlib's FP-growth has no maximum itemset size and would
    enumerate every subset of two identical wholesale baskets.
    """
    if max_size < 2:
        raise ValueError(f"a set has at least two items, not {max_size}")
    baskets = materialize(
        _group_identical_baskets(_filter_frequent_items(items, min_count))
    )
    prefixes = baskets.selectExpr(
        "slice(items, 1, 0) AS members", "items AS rest", "baskets"
    )
    itemsets = None
    for _ in range(1, max_size):
        prefixes = prefixes.selectExpr(
            "*", "posexplode(rest) AS (index, item)"
        ).selectExpr(
            "array_append(members, item) AS members",
            "slice(rest, index + 2, size(rest)) AS rest",
            "baskets",
        )
        level_itemsets = measured(
            prefixes.selectExpr("members", "explode(rest) AS item", "baskets")
            .groupBy("members", "item")
            .agg(expr("sum(baskets) AS baskets"))
            .filter(col("baskets") >= min_count)
        )
        itemsets = (
            level_itemsets if itemsets is None else itemsets.union(level_itemsets)
        )
        extensions = level_itemsets.groupBy("members").agg(
            expr("sort_array(collect_list(item)) AS frequent")
        )
        prefixes = skew_join(prefixes, extensions, ["members"]).selectExpr(
            "members", "array_intersect(frequent, rest) AS rest", "baskets"
        )
    return itemsets.selectExpr("array_append(members, item) AS members", "baskets")


def _filter_frequent_items(items: DataFrame, min_count: int) -> DataFrame:
    frequent_items = measured(
        items.groupBy("item").count().filter(col("count") >= min_count).select("item")
    )
    return skew_join(items, frequent_items, ["item"], "semi")


def _group_identical_baskets(items: DataFrame) -> DataFrame:
    """Count the ``baskets`` for each distinct sorted array of two or more ``items``."""
    return (
        items.groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .agg(expr("count(*) AS baskets"))
    )
