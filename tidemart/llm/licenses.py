"""Detect licences by sentence matching, in a single pass of DataFrame functions without a shuffle.

Based on German, Manabe and Inoue: A sentence-matching method for automatic license
identification of source code files, 2010.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tidemart.llm.corpus import doc_id, text_or_empty
from tidemart.llm.license_rules import (
    ABBREVIATION_PATTERN,
    FILLER_PATTERNS,
    LEGAL_KEYWORDS,
    OPENING_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"

_LINE_START = r"\n[ \t\r/*#;%-]*+"
_SENTENCE_BREAK = "|".join(
    [
        r"[.!?](?<!\b[vV]\.)[\"')]*+\s",
        r":(?<!Identifier:|Licen[sc]e:)\s",
        rf"{_LINE_START}(?=\n|(?:{'|'.join(OPENING_WORDS)})\b)",
    ]
)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``licenses``, ``terms`` and ``sentence_ids``.

    ``sentence_ids`` lists the ids of the legal sentences in order. An unrecognised one is labelled ``unknown``
    and breaks a rule match, so a licence with an added clause is not mistaken for the original. Text without
    legal keywords collapses to one ``unknown`` between two sentences of a rule, and is ignored elsewhere.
    ``licenses`` lists the distinct matched licences in order. ``terms`` is the category of the most
    restrictive one, or null if none match. Reserved rights are reported only if no licence is granted.

    Null or empty text yields empty lists, and long text is scanned in full. Duplicate rows and null ids
    each produce a row, other columns are ignored, and empty input returns no rows.
    """
    # The keyword prefilter only covers the built-in patterns, so custom patterns must run on every sentence.
    custom_patterns = {
        name: pattern
        for name, pattern in patterns.items()
        if pattern not in SENTENCE_PATTERNS.values()
    }

    def label_sentence(sentence: Column, previous: Column) -> Column:
        """Return the sentence id, an empty string for non-legal text, or null for filler and sentence fragments."""
        is_filler = sentence.rlike(
            f"^(?:{'|'.join(FILLER_PATTERNS)})"
        ) | previous.rlike(f" {ABBREVIATION_PATTERN}")
        legal_label = _classify_sentence(sentence, patterns, lit(UNKNOWN))
        fallback_label = _classify_sentence(
            sentence, custom_patterns, when(~is_filler, "")
        )
        return when(_contains_legal_keyword(sentence), legal_label).otherwise(
            fallback_label
        )

    def to_finding(rule_match: Column) -> Column:
        return coalesce(
            *(
                when(
                    rule_match.rlike(f"^{_build_rule_pattern(rule)}$"),
                    _build_finding_struct(rule),
                )
                for rule in rules
            )
        )

    should_scan = (
        lit(True) if custom_patterns else _may_contain_legal_keyword(col("text"))
    )
    raw_sentences = when(should_scan, split("text", _SENTENCE_BREAK)).otherwise(array())
    labels = zip_with("pieces", array_prepend("pieces", ""), label_sentence)
    encoded_labels = regexp_replace(
        _encode_sequence(labels), _build_gap_pattern(rules), f"<{UNKNOWN}>"
    )
    rule_matches = regexp_extract_all(
        _encode_sequence(col("sentence_ids")),
        lit("|".join(map(_build_rule_pattern, rules))),
        0,
    )
    granted_licenses = F.filter("found", lambda finding: finding["terms"] != "reserved")
    return (
        docs.select(doc_id(), text_or_empty())
        .select("doc_id", transform(raw_sentences, _normalise_sentence).alias("pieces"))
        .select(
            "doc_id",
            regexp_extract_all(encoded_labels, lit("<([^>]+)>")).alias("sentence_ids"),
        )
        .withColumn(
            "found", array_distinct(transform(array_distinct(rule_matches), to_finding))
        )
        .withColumn(
            "found",
            when(size(granted_licenses) > 0, granted_licenses).otherwise(col("found")),
        )
        .selectExpr(
            "doc_id",
            "found.license AS licenses",
            "array_max(found).terms AS terms",
            "sentence_ids",
        )
    )


def _may_contain_legal_keyword(text: Column) -> Column:
    """Check whether raw text contains every word of any legal keyword phrase, not necessarily adjacent."""

    def matches_any_phrase(lower_text: Column) -> Column:
        return reduce(
            or_,
            (
                reduce(and_, map(lower_text.contains, phrase.split()))
                for phrase in LEGAL_KEYWORDS
            ),
        )

    return exists(array(lower(text)), matches_any_phrase)


def _contains_legal_keyword(sentence: Column) -> Column:
    return reduce(or_, map(sentence.contains, LEGAL_KEYWORDS))


def _classify_sentence(
    sentence: Column, patterns: Mapping[str, str], default: Column
) -> Column:
    matches = (
        when(sentence.rlike(f"(?<![^ ]){pattern}(?![^ ])"), name)
        for name, pattern in patterns.items()
    )
    return coalesce(*matches, default)


def _normalise_sentence(sentence: Column) -> Column:
    us_spelling = regexp_replace(lower(sentence), "licence", "license")
    without_dots = regexp_replace(us_spelling, r"(?<![0-9])\.|\.(?![0-9])", " ")
    return trim(regexp_replace(without_dots, r"[^\p{L}0-9.]+", " "))


def _encode_sequence(sentence_ids: Column) -> Column:
    return concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))


def _parse_rule_steps(rule: LicenseRule) -> list[tuple[str, bool]]:
    """Return ``(pattern, is_optional)`` for each sentence id in the rule, for matching an encoded sequence."""
    return [
        (f"<{re.escape(step.removesuffix('?'))}>", step.endswith("?"))
        for step in rule.sequence.split()
    ]


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Build the regex for a rule. An optional sentence cannot be skipped if it appears after unknown sentences."""
    return "".join(
        f"(?:{step}|(?!(?:<{UNKNOWN}>)++{step}))" if is_optional else step
        for step, is_optional in _parse_rule_steps(rule)
    )


def _build_gap_pattern(rules: Sequence[LicenseRule]) -> str:
    """Build a regex that matches consecutive unlabelled sentences between two sentences of the same rule."""
    step_pairs = {
        (before, after)
        for rule in rules
        for (before, _), (after, _) in combinations(_parse_rule_steps(rule), 2)
    }
    alternatives = "|".join(
        f"(?<={before})(?:<>)++(?={after})" for before, after in sorted(step_pairs)
    )
    return f"(?=<>)(?:{alternatives or '(?!)'})"


def _build_finding_struct(rule: LicenseRule) -> Column:
    fields = {
        "strictness": LICENSE_CATEGORIES.index(rule.terms),
        "terms": rule.terms,
        "license": rule.license,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
