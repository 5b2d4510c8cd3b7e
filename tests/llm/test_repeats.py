from math import inf
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.repeats import remove_repeats
from tidemart.llm.suffix_array import build_suffix_array


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's document ID, byte count, start offsets of removed spans, and deduplicated bytes."""
    texts = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, text in sorted(texts, key=lambda row: -row[1]):
        min_ranks.update(
            (text[start : start + window], rank)
            for start in range(len(text) - window + 1)
        )
    results = []
    for doc_id, rank, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if min_ranks[text[start : start + window]] < rank:
                removed[start : start + window] = True
        starts = np.flatnonzero(np.diff(removed.astype(int), prepend=0) == 1).tolist()
        results.append(
            (
                doc_id,
                len(text),
                starts,
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return sort_rows(results)


def run_remove_repeats(docs_df, **options) -> list[tuple]:
    return collect_sorted_rows(
        remove_repeats(docs_df, **options).select(
            "doc_id", "n_bytes", "removed.start", "kept"
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes), st.integers(1, 130)
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(data, depth):
    suffix_array, pointers = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert pointers.tolist() == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]


def test_removes_only_cross_document_repeats_of_at_least_50_bytes(spark):
    passage = generate_text(1)[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage})"),
        (3, f"[{passage[:49]}]"),
        (4, generate_text(2) * 2),
    ]
    deduplicated = dict(
        collect_sorted_rows(remove_repeats(documents(spark, rows)), "doc_id", "kept")
    )
    assert deduplicated == {doc_id: text.encode() for doc_id, text in rows} | {2: b"()"}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 3000},
        {"block_bytes": 5000, "hot_segments": 3},
        {"min_bytes": 9, "hot_segments": 10},
    ],
    ids=["one block", "many blocks", "hot anchors", "short strings"],
)
def test_remove_repeats_matches_brute_force(spark, options):
    rng = Random(1)
    passages = [generate_text(seed, 25, "de") for seed in range(6)] + [
        "a" * 200,
        "ab" * 90,
        "abcdefg " * 30,
        "\0" * 70,
    ]

    def make_fragment() -> str:
        excerpt = rng.choice(passages)[rng.randrange(40) :][: rng.randrange(30, 220)]
        return excerpt + generate_text(rng.random(), rng.randrange(4))

    rows = [
        (n, "".join(make_fragment() for _ in range(rng.randrange(6))))
        for n in rng.sample(range(999), 150)
    ]
    assert run_remove_repeats(
        documents(spark, rows), **options
    ) == brute_force_remove_repeats(rows, options.get("min_bytes", 50))


def test_single_anchor_groups_match_brute_force(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {generate_text(n % 7, 8, 'de')} {generate_text(-n, 3)}",
        )
        for n in range(1, 200)
    ]
    assert run_remove_repeats(
        documents(spark, rows), block_bytes=100
    ) == brute_force_remove_repeats(rows, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(3)[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text)]
    assert run_remove_repeats(
        documents(spark, rows, parts=1).sortWithinPartitions("doc_id")
    ) == brute_force_remove_repeats(rows, 50)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [(9, "before " + generate_text(8, 30_000))]
    assert run_remove_repeats(
        with_conflicting_columns(documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_corpus_with_no_full_window(spark, rows):
    assert run_remove_repeats(documents(spark, rows)) == brute_force_remove_repeats(
        rows, 50
    )
