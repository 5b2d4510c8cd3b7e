from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.corpus import select_rows_by_key, row_key
from tidemart.llm.cuckoo import SLOTS_PER_BUCKET, CuckooIndex, Entry
from tidemart.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tidemart.session import configured, measured


def entry(doc_id: int, digest: bytes | None = None) -> Entry:
    content = str(doc_id).encode()
    return Entry(digest or sha256(content).digest(), content, 1, doc_id)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=300))
def test_cuckoo_index_matches_dict_semantics(operations):
    index, expected = CuckooIndex(buckets=1), {}
    for is_insert, doc_id in operations:
        if is_insert:
            assert index.insert(entry(doc_id)) == (doc_id not in expected)
            expected[doc_id] = expected.get(doc_id, 0) + 1
        else:
            index.delete(entry(doc_id))
            expected.pop(doc_id, None)
    assert {stored.keep_id: stored.copies for _, stored in index} == expected


def test_cuckoo_index_resizes_without_losing_keys():
    index = CuckooIndex(buckets=2)
    entries = [entry(doc_id) for doc_id in range(7000)]
    for new_entry in entries:
        index.insert(new_entry)
    assert index.buckets * SLOTS_PER_BUCKET == 8192
    assert all(
        index.find(stored.digest, stored.content) is stored for stored in entries
    )


def test_cuckoo_index_resolves_hash_collisions_by_content():
    index = CuckooIndex()
    digest = sha256(b"one digest for two contents").digest()
    index.insert(entry(1, digest))
    index.insert(entry(2, digest))
    index.delete(entry(1, digest))
    assert [(stored.content, stored.copies) for _, stored in index] == [(b"2", 1)]


def test_materialized_digest_index_supports_insert_and_delete(spark):
    index = DigestIndex.empty(spark, shards=2).insert(
        documents(spark, [(n, f"text {n}") for n in range(500)])
    )
    index = DigestIndex(measured(index.entries), index.shards)
    index = index.delete(documents(spark, [(0, f"TEXT {n}") for n in range(2, 600)]))
    index = index.insert(documents(spark, [(700, "Text 1"), (701, "text 2")]))
    expected = [(b"text 0", 1, 0), (b"text 1", 2, 700), (b"text 2", 1, 701)]
    assert (
        collect_sorted_rows(index.entries, "content", "copies", "keep_id") == expected
    )


def test_ignores_only_ascii_case_and_keeps_max_id(spark):
    rows = [
        (1, "Été"),
        (2, "été"),
        (3, "éTé"),
        (4, "été "),
        *((n, generate_text(1)) for n in range(10, 2000)),
    ]
    actual = collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), shard_bytes=999),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual[:4] == [
        (1, 1, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
    ]
    assert actual[4:] == [(n, 1999, 1990, n == 1999) for n in range(10, 2000)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (-8, -8, 1, True),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (5, 5, 2, True),
        (None, 2, 3, False),
        (None, 5, 2, False),
        (None, None, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (-8,),
        (2,),
        (3,),
        (4,),
        (5,),
        (5,),
        (None,),
    ]


@pytest.mark.parametrize(("parts", "shard_bytes"), [(1, 1 << 20), (5, 4000)])
def test_dedup_keeps_max_id_across_batches_and_shards(spark, parts, shard_bytes):
    rng = Random(1)
    case_transforms = [str.lower, str.upper, str.title]
    texts = [generate_text(0)] * 200 + [
        generate_text(rng.randrange(150)) for _ in range(400)
    ]
    rows = [
        (n, rng.choice(case_transforms)(text))
        for n, text in zip(rng.sample(range(-500, 500), 600), texts)
    ]
    expected = {text.lower(): (n, text) for n, text in sorted(rows)}
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduped_df = drop_exact_duplicates(documents(spark, rows, parts), shard_bytes)
        assert collect_sorted_rows(deduped_df, "doc_id", "text") == sorted(
            expected.values()
        )


def test_dedup_breaks_ties_deterministically_and_preserves_extra_columns(spark):
    rows = [
        (7, text, None, f"source {n}")
        for n, text in enumerate(["same", "Same", "SAME"] * 3)
    ]
    extra_columns = [
        "map(source, array(1.50, NULL)) AS `a.b`",
        "TIMESTAMP '2020-01-02 03:04:05' AS tie",
        "X'FF' AS column_0",
    ]
    multi_partition_df, single_partition_df = (
        documents(spark, rows, parts).selectExpr("*", *extra_columns)
        for parts in (4, 1)
    )
    [retained_row] = drop_exact_duplicates(multi_partition_df).collect()
    assert [retained_row] == drop_exact_duplicates(single_partition_df).collect()
    assert retained_row in single_partition_df.collect()


def test_dedup_plan_has_one_shuffle_and_no_joins(spark, capsys):
    drop_exact_duplicates(measured(documents(spark, make_edge_case_rows()))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_select_rows_by_key_shuffles_documents_once(spark, capsys):
    docs_df = measured(documents(spark, make_edge_case_rows()))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        select_rows_by_key(docs_df, measured(docs_df.select(row_key()))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
