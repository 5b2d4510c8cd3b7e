"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical URL features.

Training and inference use only DataFrame functions. Inference needs no shuffle, so hot hosts cause no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tidemart.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from tidemart.session import measured

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": """aggregate(
        transform(
            array_distinct(regexp_extract_all(url, '(?s).', 0)),
            letter -> 1 - length(replace(url, letter, '')) / length(url)),
        0D, (bits, share) -> bits - share * log2(share))""",
    "parameter_count": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}

# URL components that are target-encoded as the fraction of blocked examples.
AFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "file_suffix": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$'))",
    "section": "regexp_extract(path, '^/([^/]*)/')",
}

# Words in the host names of advertising, adult, gambling, drug and abusive sites.
SPAM_WORDS = (
    *("ads", "adserver", "popunder"),
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker", "slots"),
    *("pills", "viagra"),
    *("phishing", "spam", "warez"),
)

# Target-encoding rarer affixes would leak the labels of their few examples to the model.
_MIN_AFFIX_EXAMPLES = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    ``affix_shares`` stores a hash and a block rate per affix, and has no more rows than the training set.
    """

    trees: BoostedTrees
    affix_shares: DataFrame
    blocked_share: float


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    threshold: float = 0.5,
    id_column: str = "page_id",
) -> DataFrame:
    """Return one row per page with its id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, the page is
    blocked when its score exceeds ``threshold``. Null URLs and URLs without ``://`` have an empty host
    and path; these and very long URLs are scored as usual. Duplicate rows and rows with null ids are
    classified independently. Other columns are ignored, and empty input returns no rows.
    """
    scored = _build_features(
        _parse_urls(pages, col(id_column).alias("id")),
        model.affix_shares,
        model.blocked_share,
    ).select(
        "id",
        "host",
        "path",
        _match_longest_rule(rules).alias("fit"),
        model.trees.probability().alias("block_score"),
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select(
        col("id").alias(id_column), "host", "path", "fit.rule", verdict, "block_score"
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label URLs that match a rule, as training examples for generalising the rules to other URLs."""
    return (
        _parse_urls(pages)
        .select(
            "url", (_match_longest_rule(rules)["verdict"] == "block").alias("blocked")
        )
        .dropna()
    )


def assign_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Assign a weak label to every URL in an unlabelled crawl.

    Host-level rules determine the label. Path-level rules are ignored because they do not generalise
    to other sites. Remaining URLs are ``blocked`` if a word in the host is in ``spam_words``, and
    allowed otherwise. The words are not features, so the model also blocks lexically similar hosts.
    """
    host_rule = _match_longest_rule([rule for rule in rules if rule.path == "/"])
    is_spam = arrays_overlap(split("host", "[^a-z]+"), array(*map(lit, spam_words)))
    blocked = coalesce(host_rule["verdict"] == "block", is_spam)
    return _parse_urls(pages).select("url", blocked.alias("blocked"))


def fit_url_model(
    examples: DataFrame,
    max_examples: int = 200_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train a classifier on ``url`` and the boolean label ``blocked``.

    Duplicate and unlabelled examples are dropped. If more than ``max_examples`` remain, that many are
    sampled by hash. A model trained on no examples scores every URL 0.5.
    """
    labelled = examples.selectExpr(
        "string(url) AS url", "boolean(blocked) AS blocked"
    ).dropna(subset="blocked")
    sample = measured(
        _parse_urls(
            labelled.distinct().orderBy(xxhash64("url", "blocked")).limit(max_examples),
            "blocked",
        )
    )
    blocked_share = sample.selectExpr("coalesce(avg(int(blocked)), 0.5D)").first()[0]
    affix_shares = measured(
        sample.select(
            explode(array(*map(_hash_affix, AFFIXES))).alias("affix"), "blocked"
        )
        .groupBy("affix")
        .agg(
            expr(
                f"IF(count(*) >= {_MIN_AFFIX_EXAMPLES}, avg(int(blocked)), NULL) AS share"
            )
        )
        .dropna()
    )
    features = measured(_build_features(sample, affix_shares, blocked_share))
    trees = fit_trees(features, [*LEXICAL_FEATURES, *AFFIXES], "blocked", boosting)
    return UrlModel(trees, affix_shares, blocked_share)


def _parse_urls(df: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return df.select(
        *passthrough_columns, url.alias("url"), host.alias("host"), path.alias("path")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        match_exprs.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *match_exprs, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def _hash_affix(name: str) -> Column:
    return xxhash64(lit(name), expr(AFFIXES[name]))


def _build_features(
    urls: DataFrame, affix_shares: DataFrame, blocked_share: float
) -> DataFrame:
    for name in AFFIXES:
        shares = broadcast(affix_shares.withColumnRenamed("share", name))
        urls = (
            urls.withColumn("affix", _hash_affix(name))
            .join(shares, "affix", "left")
            .drop("affix")
        )
    lexical_features = {name: expr(sql) for name, sql in LEXICAL_FEATURES.items()}
    return urls.fillna(blocked_share, list(AFFIXES)).withColumns(lexical_features)
