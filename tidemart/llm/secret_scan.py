"""Detect credentials and distinguish live secrets from copied examples by their distinct owner count.

A key that appears under many owners came from documentation or a template. A key with a single owner,
in any number of repositories, is probably real. Only DataFrame functions are used, and the scan
outputs only hashes of the candidates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tidemart.llm.corpus import doc_id, text_or_empty
from tidemart.operators.joins import skew_join
from tidemart.session import measured


class Detector(NamedTuple):
    """A regex detector: the full match is the span and capture ``group`` is the candidate.

    Candidates shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int
    min_length: int


_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, 2, 12),
    Detector("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Detector("hex", "[0-9a-f]{16,}", 0, 16),
)
# Matches any long token. The pattern alone is not evidence, so only matches classified as live are reported.
OWNED_TOKEN_DETECTOR = Detector("owned", "[A-Za-z0-9+_-]{20,}", 0, 20)

_DETECTORS = (*BASE_DETECTORS, OWNED_TOKEN_DETECTOR)
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|1234567|abcdefg"
_MIN_DISTINCT_CHARS = 7


def scan_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``secrets``, sorted by start offset and then detector.

    Each secret has a ``kind``, ``start`` and ``end`` (code points, end exclusive), the SHA-256 of its
    text as ``candidate``, corpus-wide ``owners`` and ``repositories`` counts, and a ``verdict``:
    ``example`` if it has at least ``min_example_owners`` owners, otherwise ``live`` if it looks
    generated, otherwise ``placeholder``. Base detector matches are reported regardless of verdict.
    An assignment's span starts at its keyword, but its candidate is only the value, so a key has the
    same hash under any variable name.

    Null or empty texts have no secrets, and long texts are scanned in full. Null counts as a distinct
    owner or repository. Duplicate rows and rows with null ids are preserved, and duplicates do not
    affect the counts. Other columns are ignored, and empty input returns no rows.
    """
    scanned = measured(
        docs.select(
            doc_id(),
            text_or_empty(),
            col(owner_column).alias("owner"),
            col(repository_column).alias("repository"),
        ).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col("owner").cast("string"),
            col("repository").cast("string"),
            concat(
                *(
                    _find_matches(rank, detector)
                    for rank, detector in enumerate(_DETECTORS)
                )
            ).alias("matches"),
        )
    )
    candidates = _locate_candidates(scanned)
    verdict = when(col("owners") >= min_example_owners, "example").when(
        col("looks_generated"), "live"
    )
    kind = lit([detector.kind for detector in _DETECTORS])[col("rank")].alias("kind")
    secret = struct(
        kind, "start", "end", "candidate", "owners", "repositories", "verdict"
    ).alias("secret")
    secrets_by_row = (
        skew_join(candidates, count_owners_and_repositories(candidates), ["candidate"])
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .filter("is_base OR verdict = 'live'")
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("start", "rank", secret)))["secret"].alias(
                "secrets"
            )
        )
    )
    return scanned.join(secrets_by_row, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``candidate``, aggregating in stages to avoid hot-key skew."""
    per_owner = (
        candidates.select("candidate", "owner", "repository")
        .distinct()
        .groupBy("candidate", "owner")
        .count()
    )
    return per_owner.groupBy("candidate").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _find_matches(rank: int, detector: Detector) -> Column:
    """Return the detector's matches in order. ``step`` is the distance between consecutive match end offsets."""

    def build_match_struct(match: Column, segment: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        has_enough_distinct_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
        )
        is_mixed_alphanumeric = value.rlike("[0-9][A-Za-z]") & value.rlike(
            "[A-Za-z][0-9]"
        )
        return struct(
            lit(rank).alias("rank"),
            length(segment).alias("step"),
            length(match).alias("length"),
            when(length(value) >= detector.min_length, sha2(value, 256)).alias(
                "candidate"
            ),
            (
                is_mixed_alphanumeric
                & ~value.rlike(_PLACEHOLDER_PATTERN)
                & has_enough_distinct_chars
            ).alias("looks_generated"),
        )

    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    segments = regexp_extract_all("text", lit(rf"\G(?s:.*?){detector.pattern}"), 0)
    return when(
        col("text").rlike(detector.pattern),
        zip_with(matches, segments, build_match_struct),
    ).otherwise(array())


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate with its offsets, excluding generic tokens contained in a base detector's span."""
    doc_window = Window.partitionBy("row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_base_end = F.max(expr("IF(is_base, end, 0)")).over(
        doc_window.orderBy("start", "rank")
    )
    return (
        scanned.select(
            "row", "owner", "repository", posexplode("matches").alias("turn", "match")
        )
        .select("row", "owner", "repository", "turn", "match.*")
        .repartition("row")
        .withColumn(
            "end",
            F.sum("step").over(doc_window.partitionBy("row", "rank").orderBy("turn")),
        )
        .filter("candidate IS NOT NULL")
        .withColumns(
            {
                "start": expr("end - length"),
                "is_base": col("rank") < len(BASE_DETECTORS),
            }
        )
        .withColumn("base_reach", max_base_end)
        .filter("is_base OR end > base_reach")
    )
