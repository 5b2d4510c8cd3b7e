"""Test URL filtering. All URLs in this module are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows
from tidemart.llm.boosting import BoostingParams, fit_trees
from tidemart.llm.queries import URL_RULES
from tidemart.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_by_rules,
    assign_weak_labels,
)

# URL, host, path, rule and verdict.
RULE_MATCH_CASES = [
    (
        "https://A.Example.ORG/es/1?x=/y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://É.example.com/de/\n", "É.example.com", "/de/\n", "com/de/", "block"),
    ("://com/fr/?to=http://example.org/es/", "com", "/fr/", "com/fr/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows: list[tuple]):
    return table(spark, rows, "page_id", "url")


def make_synthetic_url(seed: int) -> str:
    """Generate a URL. Odd seeds give spam URLs with a random host, many query parameters, or a suspicious TLD."""
    rng = Random(seed)
    host = f"{generate_text(seed, 1)}.example"
    path = "/".join(generate_text(seed + 0.5, rng.randint(1, 4)).split())
    query = f"?page={rng.randrange(9)}" * rng.randrange(2)
    if seed % 6 == 1:
        host = f"{rng.getrandbits(80):x}.example"
    elif seed % 6 == 3:
        query = "?" + "&".join(
            f"{letter}=a" for letter in "pqrstu"[: rng.randint(4, 6)]
        )
    elif seed % 6 == 5:
        host = host.replace(".example", ".invalid")
    return f"https://{host}/{path}{query}"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(label_by_rules(pages(spark, []), URL_RULES))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    verdicts_df = classify_urls(
        pages(spark, [(n, case[0]) for n, case in enumerate(RULE_MATCH_CASES)]),
        URL_RULES,
        untrained,
    )
    assert collect_sorted_rows(verdicts_df) == [
        (n, *case[1:], 0.5) for n, case in enumerate(RULE_MATCH_CASES)
    ]


def test_classifies_held_out_urls_accurately(spark):
    urls_df = pages(
        spark,
        [(n, make_synthetic_url(n)) for n in range(1800)]
        + [(0, None), (None, "http://example.net/")],
    )
    train_df = with_conflicting_columns(
        urls_df.filter("page_id < 1200 OR page_id IS NULL")
    )
    model = fit_url_model(
        train_df.withColumn("blocked", expr("page_id % 2 = 1")),
        900,
        BoostingParams(trees=4),
    )
    verdicts = collect_sorted_rows(
        classify_urls(urls_df.filter("page_id >= 1200"), [], model),
        "page_id",
        "verdict",
    )
    assert (
        sum((verdict == "block") == (n % 2 == 1) for n, verdict in verdicts)
        >= 0.97 * 600
    )


def test_weak_labels_apply_host_rules_before_whole_word_host_matches(spark):
    expected = {
        "http://casino.example.org/": False,
        "http://example.com/de/": False,
        "http://Best-CASINO24.example/": True,
        "http://roads.example/casino": False,
        "": False,
    }
    urls_df = with_conflicting_columns(
        pages(spark, [*enumerate(expected), (None, None)])
    )
    assert dict(assign_weak_labels(urls_df, URL_RULES).collect()) == expected
    assert assign_weak_labels(urls_df, [], []).filter("blocked").isEmpty()


def test_weak_labels_generalize_to_unlisted_spam_without_false_positives(spark):
    def make_url(n: int, spam_word: str) -> str:
        host = (
            f"{generate_text(n, 1)}-{spam_word}-{n}"
            if n % 11 == 0
            else generate_text(n, 1)
        )
        return f"https://{host}.example.{['com', 'net', 'org'][n % 3]}/{['en', 'de', 'fr', 'es'][n % 4]}/{n}"

    train_df = pages(spark, [(n, make_url(n, "casino")) for n in range(1000)])
    model = fit_url_model(
        assign_weak_labels(train_df, URL_RULES), boosting=BoostingParams(trees=5)
    )
    verdicts_df = classify_urls(
        pages(spark, [(n, make_url(n, "lotto")) for n in range(2000, 2400)]),
        URL_RULES,
        model,
    )
    verdicts = collect_sorted_rows(
        verdicts_df.filter("rule IS NULL"), "page_id", "verdict"
    )
    assert verdicts and verdicts == [
        (n, "allow" if n % 11 else "block") for n, _ in verdicts
    ]


def test_additional_trees_reduce_training_error(spark):
    points_df = spark.range(400).selectExpr(
        "id % 20 AS x", "id DIV 20 AS y", "id % 20 + id DIV 20 > 19 AS label"
    )
    model = fit_trees(points_df, ["x", "y"], "label", BoostingParams(trees=6, depth=2))

    def count_errors() -> int:
        return points_df.filter((model.probability() > 0.5) != col("label")).count()

    ensemble_errors = count_errors()
    del model.trees[1:]
    assert ensemble_errors < 0.6 * count_errors()


def test_handles_edge_case_rows_and_conflicting_columns(spark, untrained):
    rows = [
        (1, "http://example.com/de/"),
        (1, "http://example.com/de/"),
        (None, "http://a.org/" + "é😀x/" * 50_000),
    ]
    verdicts_df = classify_urls(
        with_conflicting_columns(pages(spark, rows)), URL_RULES, untrained
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (1, "block"),
        (1, "block"),
        (None, "allow"),
    ]
    assert classify_urls(pages(spark, []), URL_RULES, untrained).collect() == []


def test_model_trained_on_single_class_predicts_that_class(spark):
    urls_df = pages(spark, [(1, "http://example.com/de/"), (2, "http://example.net/")])
    model = fit_url_model(label_by_rules(urls_df, URL_RULES))
    assert collect_sorted_rows(
        classify_urls(urls_df, URL_RULES, model), "rule", "verdict"
    ) == [("com/de/", "block"), (None, "block")]
