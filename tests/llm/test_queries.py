"""Test the report queries on the stored tables against SQL and pure Python reference implementations."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import test_repeats, test_simhash
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_secret_scan import find_base_spans
from tests.support import assert_same_table, collect_sorted_rows
from tidemart.llm import queries


@pytest.fixture(scope="module")
def data_dir(stored_data) -> str:
    return str(stored_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )


def test_exact_duplicate_groups(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL))
    assert_same_table(
        queries.exact_duplicate_groups(spark, data_dir).toArrow(), expected
    )


def test_near_duplicate_components(spark, data_dir, texts):
    expected = [
        (n, f"{fingerprint % 2**64:016x}", min_doc_id)
        for n, fingerprint, min_doc_id in test_simhash.brute_force_near_duplicates(
            list(texts.items())
        )
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_components(spark, data_dir))
        == expected
    )


def test_repeated_passages(spark, data_dir, texts):
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(starts),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, starts, deduplicated in test_repeats.brute_force_remove_repeats(
            list(texts.items()), 50
        )
    ]


def test_secret_findings(spark, data_dir, texts):
    def build_expected_row(doc_id: int) -> tuple:
        spans = find_base_spans(texts[doc_id])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest(),
        )

    assert [
        row[:5] for row in collect_sorted_rows(queries.secret_findings(spark, data_dir))
    ] == list(map(build_expected_row, texts))


def test_document_languages(spark, data_dir):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    predictions = collect_sorted_rows(queries.document_languages(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (n, crc32(str(n).encode()) % 3 == 1) for n in labels
    ]
    assert (
        np.mean([lang == labels[n] for n, held_out, lang, _ in predictions if held_out])
        > 0.98
    )


def test_document_licenses(spark, data_dir, texts):
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
    }
    licenses = dict(
        collect_sorted_rows(
            queries.document_licenses(spark, data_dir), "doc_id", "licenses"
        )
    )
    for name, notice in notices.items():
        assert {n for n in texts if name in licenses[n]} == {
            n for n in texts if notice.lower() in texts[n].lower()
        }


def test_packed_pieces(spark, data_dir, texts):
    token_ids = {
        n: np.array([*ids, 1], "<u4")
        for n, ids in zip(texts, reference_token_ids(list(texts.values())))
    }
    token_counts = defaultdict(int)
    sequence_ids = set()
    for n, start, length, checksum, doc_tokens, sequence_id, _ in collect_sorted_rows(
        queries.packed_pieces(spark, data_dir)
    ):
        assert (start, checksum, doc_tokens) == (
            token_counts[n],
            crc32(token_ids[n][start : start + length]),
            len(token_ids[n]),
        )
        token_counts[n] += length
        sequence_ids.add(sequence_id)
    assert token_counts == {n: len(ids) for n, ids in token_ids.items()}
    assert sum(token_counts.values()) > 0.98 * 2048 * len(sequence_ids)


def test_contaminated_documents(spark, data_dir, texts):
    benchmark_items = [
        item.lower()
        for item in pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    exact_match_ids = {
        n
        for n, text in texts.items()
        if any(item in text.lower() for item in benchmark_items)
    }
    flagged_ids = {
        n
        for n, contaminated, *_ in collect_sorted_rows(
            queries.contaminated_documents(spark, data_dir)
        )
        if contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
