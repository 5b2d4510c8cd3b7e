"""Test the operators against brute-force implementations on small random datasets."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, expr, sort_array

from tests.support import collect_sorted_rows
from tidemart.operators.baskets import find_frequent_itemsets, find_top_cooccurrences
from tidemart.operators.graphs import connected_components
from tidemart.operators.joins import (
    as_of_join,
    flag_events_in_range,
    with_max_in_range,
    skew_join,
)
from tidemart.operators.sequences import carry_forward, running_total, trailing_total

EVENT_SCHEMA = "key STRING, at BIGINT, value BIGINT"


def generate_events(seed: int, count: int = 120) -> list[tuple]:
    """Generate rows with distinct (key, timestamp) pairs, including null keys and negative timestamps."""
    rng = Random(seed)
    key_ts_pairs = {
        (rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(-100, 100))
        for _ in range(count)
    }
    return [(key, ts, rng.randrange(1000)) for key, ts in sorted(key_ts_pairs, key=str)]


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, spark):
    return (
        expr("if(key = 'hot' OR key IS NULL, floor(at / 7), NULL)")
        if request.param == "sliced keys"
        else None
    )


def test_running_total(spark, slicing):
    rows = generate_events(1)
    totals_df = running_total(
        spark.createDataFrame(rows, EVENT_SCHEMA),
        ["key"],
        ["at"],
        slicing,
        col("value"),
        "sum",
    )
    assert set(collect_sorted_rows(totals_df)) == {
        (*row, sum(v for k, t, v in rows if k == row[0] and t <= row[1]))
        for row in rows
    }


def test_carry_forward_skips_nulls_and_current_row(spark, slicing):
    rows = [
        (key, ts, value if value % 5 == 0 else None)
        for key, ts, value in generate_events(2)
    ]
    filled_df = carry_forward(
        spark.createDataFrame(rows, EVENT_SCHEMA),
        ["key"],
        ["at"],
        slicing,
        col("value"),
        "last",
    )
    last_value_by_key, expected = {}, set()
    for key, ts, value in sorted(rows, key=lambda row: row[1]):
        expected.add((key, ts, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    assert set(collect_sorted_rows(filled_df)) == expected


def test_as_of_join(spark, slicing):
    facts = generate_events(3)
    states = generate_events(4, 60)
    input_dfs = (spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (facts, states))
    joined_rows = as_of_join(*input_dfs, ["key"], "at", slicing, "state").collect()
    assert len(joined_rows) == len(facts)
    for key, ts, _, state in joined_rows:
        assert state == max(
            ((t, v) for k, t, v in states if key is not None and k == key and t <= ts),
            default=None,
        )


def test_as_of_join_by_version_ignores_late_arriving_older_version(spark, slicing):
    states_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 4), ("a", 40, 3), ("a", 80, 6)],
        "key STRING, at LONG, v INT",
    )
    facts_df = spark.createDataFrame(
        [("a", ts) for ts in (0, 1, 79, 80)], "key STRING, at LONG"
    )
    joined_df = as_of_join(
        facts_df, states_df, ["key"], "at", slicing, "state", version="v"
    )
    assert collect_sorted_rows(joined_df.select("at", "state.v")) == [
        (0, None),
        (1, 5),
        (79, 5),
        (80, 6),
    ]


@pytest.mark.parametrize("kind", ["INT", "DOUBLE", "DECIMAL(20, 2)"])
def test_skew_join_matches_keys_of_different_types(spark, kind):
    assert (
        skew_join(
            spark.range(100).selectExpr(f"CAST(id AS {kind}) AS id"),
            spark.range(200),
            ["id"],
        ).count()
        == 100
    )


def test_trailing_total_spans_slice_boundaries(spark):
    rows = [
        (key, ts * 10_000, value)
        for key, ts, value in generate_events(5, 400) + generate_events(6)
    ]
    totals_df = trailing_total(
        spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], "at", 60_000, "value", "sum"
    )
    expected = {
        (key, ts, sum(v for k, t, v in rows if k == key and 0 <= ts - t < 60_000))
        for key, ts, _ in rows
    }
    assert Counter(collect_sorted_rows(totals_df)) == Counter(expected)


@pytest.mark.parametrize("reach", [(0, 0), (1, 5), (-4, 4)])
def test_flag_events_in_range(spark, reach):
    facts = generate_events(7)
    events = generate_events(8)
    input_dfs = (spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (facts, events))
    flagged_rows = (
        flag_events_in_range(*input_dfs, ["key"], "at", reach, "near")
        .select("key", "at", "near")
        .collect()
    )
    assert len(flagged_rows) == len(facts)
    for key, ts, has_match in flagged_rows:
        assert has_match == any(
            key is not None and k == key and reach[0] <= t - ts <= reach[1]
            for k, t, _ in events
        )


@pytest.mark.parametrize("reach", [0, 6, 100_000])
def test_with_max_in_range(spark, reach):
    """With the largest range, facts are about `reach` away from the events, so the range bounds fall inside slices."""
    events = generate_events(9, 200) + generate_events(10)
    facts = [
        (key, ts + direction * reach, value)
        for key, ts, value in generate_events(11)
        for direction in (-1, 0, 1)
    ]
    facts_df = spark.createDataFrame(facts, EVENT_SCHEMA).drop("value")
    result_rows = with_max_in_range(
        facts_df,
        spark.createDataFrame(events, EVENT_SCHEMA),
        ["key"],
        "at",
        reach,
        "value",
    ).collect()
    assert len(result_rows) == len(facts)
    for key, ts, value in result_rows:
        values_in_range = [
            v
            for k, t, v in events
            if key is not None and k == key and abs(t - ts) <= reach
        ]
        assert value == max(values_in_range, default=None)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(20_000), 20_000)
    edges = [
        *zip(chain, chain[1:]),
        *((30_000, leaf) for leaf in range(30_001, 30_100)),
        (50_000, 50_000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "nodes") == [
        (list(range(20_000)),),
        (list(range(30_000, 30_100)),),
        ([50_000],),
    ]


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = Random(2)
    return [sorted(rng.sample(range(30), size)) for size in [1, 2, 3, 3, 5, 12, 25] * 4]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket BIGINT, item BIGINT")


@pytest.mark.parametrize("small_basket", [0, 4, 20, 100])
def test_top_cooccurrences_are_independent_of_basket_size_threshold(
    spark, baskets, small_basket
):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(30):
        ranked = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == item and count >= 2
        )
        expected += [
            (item, rank, other, -count)
            for rank, (count, other) in enumerate(ranked[:3], 1)
        ]
    cooccurrences_df = find_top_cooccurrences(
        make_basket_items_df(spark, baskets), 3, 2, small_basket
    )
    assert (
        collect_sorted_rows(cooccurrences_df, "item", "position", "other", "together")
        == expected
    )


def test_huge_baskets_are_not_truncated(spark):
    """Enumerating all 1.8 billion pairs would be too slow for this test to finish."""
    items_df = spark.range(60_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    cooccurrences_df = find_top_cooccurrences(items_df, 2, 2).filter(
        "item IN (0, 29999)"
    )
    assert collect_sorted_rows(cooccurrences_df, "item", "other", "together") == [
        (0, 1, 2),
        (0, 2, 2),
        (29999, 0, 2),
        (29999, 1, 2),
    ]


def test_large_distinct_baskets_are_counted_exactly(spark):
    """Most items here appear in only one basket, so no pairs are generated for them."""
    rng = Random(9)
    baskets = [
        rng.sample(range(400), 270) + list(range(10_000 * n, 10_000 * n + 5000))
        for n in range(1, 7)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket[:270], 2)
    )
    top_by_item = {
        a: (b, count)
        for (a, b), count in sorted(
            pair_counts.items(), key=lambda entry: (entry[1], -entry[0][1])
        )
    }
    expected = sorted(
        (a, b, count) for a, (b, count) in top_by_item.items() if count >= 2
    )
    assert (
        collect_sorted_rows(
            find_top_cooccurrences(make_basket_items_df(spark, baskets), 1, 2),
            "item",
            "other",
            "together",
        )
        == expected
    )


def test_find_frequent_itemsets(spark, baskets):
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    )
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(make_basket_items_df(spark, baskets), 5, 4)
        )
        == expected
    )
