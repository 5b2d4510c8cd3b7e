from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.cgk import find_best_alignments
from tidemart.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)


def min_substring_edit_distance(item: list, text: list) -> int:
    """Return the minimum edit distance between the item and any substring of the text."""
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[pos : pos + removed] = [f"x{rng.randrange(10**6)}"] * added
    return " ".join(words)


def benchmark(spark, rows: list[tuple]):
    return table(spark, rows, "item_id", "text")


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(1, 3), min_size=1, max_size=12)] * 2)
def test_alignment_returns_exact_edit_distance(item, text):
    (distance,), (start,), (end,) = find_best_alignments(
        np.array(item), np.array([text])
    )
    assert (
        distance
        == min_substring_edit_distance(item, text)
        == min_substring_edit_distance(item, text[start:end])
    )


@pytest.mark.parametrize("words", [5, 15, 35, 59, 150])
def test_recall_meets_target_at_max_edit_distance(words):
    rng, config = Random(words), MatchConfig()
    items = [generate_text(seed, words) for seed in range(300)]
    edited_items = [
        apply_random_edits(item, config.allowed_edits(words), rng) for item in items
    ]
    texts = [
        f"{generate_text(-n - 0.5, n % 9)} {edited} {generate_text(n + 0.5, n % 7)}"
        for n, edited in enumerate(edited_items)
    ]
    leaks = (
        BenchmarkIndex(list(range(300)), pa.array(items), config)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert sum(map(bool, leaks)) >= config.recall * len(items)
    for n in range(0, 300, 5):
        expected = (n, min_substring_edit_distance(items[n].split(), texts[n].split()))
        assert [(leak["item_id"], leak["edits"]) for leak in leaks[n]] in (
            [],
            [expected],
        )


@pytest.mark.parametrize("words", [5, 15, 35, 50, 64, 150])
@pytest.mark.parametrize(
    "removed, added", [(1, 0), (0, 1), (1, 1)], ids=["left out", "put in", "replaced"]
)
def test_detects_leaks_with_max_contiguous_edits_at_any_position(words, removed, added):
    max_edits = MatchConfig().allowed_edits(words)
    items = [generate_text(seed, words) for seed in range(300)]
    texts = []
    for n, item in enumerate(items):
        # Build a synthetic near-duplicate of the item.
        tokens = item.split()
        pos = n % (words - removed * max_edits + 1)
        tokens[pos : pos + removed * max_edits] = [
            f"x{i}" for i in range(added * max_edits)
        ]
        texts.append(
            f"{generate_text(-n - 0.5, n % 9)} {' '.join(tokens)} {generate_text(n + 0.5, n % 7)}"
        )
    leaks = (
        BenchmarkIndex(list(range(300)), pa.array(items), MatchConfig())
        .search(pa.array(texts))
        .to_pylist()
    )
    assert sum(
        n in [leak["item_id"] for leak in doc_leaks]
        for n, doc_leaks in enumerate(leaks)
    ) == len(items)


@pytest.mark.parametrize("edit_share", [0, 0.2, 0.3])
def test_search_matches_brute_force(edit_share):
    rng = Random(1)
    config = MatchConfig(edit_share=edit_share)
    for seed in range(200):
        item = generate_text(seed, rng.choice([4, 5, 9, 19, 50, 65, 131]))
        # Build a synthetic near-duplicate; odd seeds apply one more edit than allowed.
        tokens = item.split()
        max_edits = config.allowed_edits(len(item.split()))
        edit_ops = rng.sample([(1, 0), (1, 1), (0, 1)], rng.randint(1, 3))
        for i in range(max_edits + seed % 2):
            pos, (removed, added) = rng.randrange(len(tokens)), rng.choice(edit_ops)
            tokens[pos : pos + removed] = [f"x{i}"] * added
        text = f"{generate_text(-seed - 0.5, seed % 3)} {' '.join(tokens)} {generate_text(seed + 0.5, seed % 5)}"
        (leaks,) = (
            BenchmarkIndex([1], pa.array([item]), config)
            .search(pa.array([text]))
            .to_pylist()
        )
        min_distance = min_substring_edit_distance(item.split(), text.split())
        assert [leak["edits"] for leak in leaks] == (
            [min_distance] if min_distance <= max_edits else []
        )


def test_drops_documents_matching_item_with_deleted_span(spark):
    tokens = generate_text(1, 50).split()
    # Each synthetic near-duplicate omits a 10-word span of the item.
    rows = [(pos, " ".join(tokens[:pos] + tokens[pos + 10 :])) for pos in range(41)] + [
        (99, generate_text(2, 50))
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, " ".join(tokens))])
    )
    assert collect_sorted_rows(clean_df.select("doc_id")) == [(99,)]


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(block_bytes=200)],
    ids=["one block", "several blocks"],
)
def test_reports_leak_offsets_without_flagging_clean_documents(spark, matching):
    en_item = generate_text(1, 20)
    ru_item = generate_text(2, 30, "ru")
    zh_item = "今天的天气怎么样呢"
    rows = [
        (1, f"😀 İ {en_item} and more"),
        (2, f"{ru_item.upper().replace(' ', ' — ')}. {en_item}"),
        (3, f"请问{zh_item}朋友"),
        (4, " ".join(en_item.split()[:14])),
        (5, " ".join(en_item.split()[14:])),
        (6, " ".join(reversed(en_item.split()))),
    ]
    items_df = benchmark(spark, [(10, en_item), (20, ru_item), (30, zh_item)])
    leaks_by_doc = dict(
        find_leaks(
            documents(spark, rows, parts=1).sortWithinPartitions("doc_id"),
            items_df,
            matching,
        ).collect()
    )
    assert leaks_by_doc[1] == [(0, 10, 4, 4 + len(en_item))]
    assert [leak.item_id for leak in leaks_by_doc[2]] == [10, 20]
    assert leaks_by_doc[3] == [(0, 30, 2, 11)]
    assert leaks_by_doc[4] == leaks_by_doc[5] == leaks_by_doc[6] == []


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(block_bytes=400)],
    ids=["one block", "several blocks"],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, matching):
    long_text_suffix = " ".join(generate_text(8, 60_000).split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "the"),
        (4, generate_text(4)),
        (4, generate_text(4)),
        (None, generate_text(7)),
        (8, long_text_suffix),
    ]
    items = with_conflicting_columns(benchmark(spark, items))
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    actual = collect_sorted_rows(
        find_leaks(docs_df, items, matching).select("doc_id", "leaks.item_id")
    )
    assert len(actual) == len(make_edge_case_rows())
    assert [row for row in actual if row[1]] == [
        (-8, [8]),
        (4, [4]),
        (4, [4]),
        (None, [None]),
    ]
    clean_df = drop_contaminated(docs_df, items, matching)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (5,),
        (5,),
        (None,),
        (None,),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, generate_text(1))])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        find_leaks(
            documents(spark, [(1, None)]), benchmark(spark, [(1, generate_text(1))])
        )
    ) == [(1, [])]
    assert collect_sorted_rows(
        find_leaks(documents(spark, [(1, generate_text(1))]), benchmark(spark, []))
    ) == [(1, [])]
