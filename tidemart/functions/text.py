"""Keyword matching over product titles in Chinese and Latin script.

Keywords are user input, so these functions take columns rather than SQL strings to prevent SQL injection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    try_divide,
    when,
)

# The redundant explicit ranges let the most common characters skip the slow Unicode script lookup.
_TOKEN_PATTERN = r"[一-龥]|[a-zA-Z0-9[[\p{L}\p{N}]&&[^\p{IsHan}]]]+|\p{IsHan}"
_SEPARATOR_PATTERN = r"[^\p{IsHan}\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Tokenise text into single Han characters and runs of other letters and digits, lower-cased and in order."""
    return transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: lower(token)
    )


def search_terms(keyword: Column) -> Column:
    """Return a keyword's sorted distinct tokens, so that equivalent searches have identical terms."""
    return sort_array(array_distinct(tokens(keyword)))


def contains_all_terms(title_tokens: Column, terms: Column) -> Column:
    """Check whether a title contains every term. An empty term list matches nothing."""
    return (array_size(terms) > 0) & (
        array_size(array_except(terms, title_tokens)) == 0
    )


def relevance(title_tokens: Column, terms: Column) -> Column:
    """Return the fraction of a title's tokens, including duplicates, that match a search term."""
    matched = F.filter(title_tokens, lambda token: array_contains(terms, token))
    return try_divide(array_size(matched), array_size(title_tokens))


def highlight(title: Column, terms: Column) -> Column:
    """Wrap each token that matches a search term in ``<em>``, leaving the rest of the title unchanged."""

    def highlight_segment(segment: Column) -> Column:
        wrapped = concat(lit("<em>"), segment, lit("</em>"))
        return when(array_contains(terms, lower(segment)), wrapped).otherwise(segment)

    segments = regexp_extract_all(
        title, lit(f"{_TOKEN_PATTERN}|{_SEPARATOR_PATTERN}"), 0
    )
    return array_join(transform(segments, highlight_segment), "")
