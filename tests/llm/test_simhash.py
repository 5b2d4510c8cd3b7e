import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.components import connected_components
from tidemart.llm.simhash import (
    ALL_BITS,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def components_from_edges(nodes: set[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_components(
    fingerprints: set[int], radius: int = 3
) -> dict[int, frozenset[int]]:
    return components_from_edges(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ),
    )


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components({value for _, value in fingerprints})
    min_doc_ids = {
        components[value]: doc_id for doc_id, value in reversed(sort_rows(fingerprints))
    }
    return sort_rows(
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(ALL_BITS, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    for positions in combinations(range(64), radius):
        differing_bits = sum(1 << position for position in positions)
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [1024, 16])
def test_spanning_edges_preserve_components_even_with_skewed_buckets(
    spark, bucket_size
):
    rng = Random(2)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 19)]
    bit_flips = (rng.sample(variable_bits, rng.randrange(9)) for _ in range(900))
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints |= {to_signed_int64(rng.getrandbits(64)) for _ in range(100)}
    edges = collect_sorted_rows(
        find_spanning_edges(
            table(spark, [(value,) for value in fingerprints], "fingerprint"),
            3,
            bucket_size,
        )
    )
    assert components_from_edges(fingerprints, edges) == brute_force_components(
        fingerprints
    )
    assert len(edges) < 10 * len(fingerprints)


def test_finds_connected_components_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(-60, 60)]
        + [(1000, n) for n in range(1001, 1040)]
        + [(2**63 - 1, -(2**63))]
    )
    actual = collect_sorted_rows(
        connected_components(
            spark.createDataFrame(edges, "a LONG, b LONG").repartition(8),
            links_per_task=15,
        )
    )
    expected = components_from_edges({node for edge in edges for node in edge}, edges)
    assert {
        node: frozenset(other for other, other_label in actual if other_label == label)
        for node, label in actual
    } == expected


def test_transitive_near_duplicates_form_one_component(spark):
    words, rows = generate_text(1, 600).split(), []
    for step in range(40):
        words[step * 7] = "changed"
        rows.append((100 - step, " ".join(words)))
    rows += [
        (1, "One  TWO"),
        (2, "one\ttwo\n"),
        (3, "É"),
        (4, "é"),
        (5, "one\xa0two"),
        (6, generate_text(2)),
    ]
    expected = brute_force_near_duplicates(rows)
    assert collect_sorted_rows(find_near_duplicates(documents(spark, rows))) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert collect_sorted_rows(
        find_near_duplicates(docs_df)
    ) == brute_force_near_duplicates(make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (-8,),
        (1,),
        (4,),
        (5,),
        (5,),
        (None,),
    ]


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
