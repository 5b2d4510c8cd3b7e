import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.packing import (
    Piece,
    pack_harmonic_bins,
    pack_documents,
    explode_pieces,
)
from tidemart.llm.queries import default_tokenizer
from tidemart.llm.tokens import TOKEN_ID_DTYPE, Encoder


def reference_token_ids(
    texts: list[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(1)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0   　﻿\0.<é漢😀7",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)
        ]
        texts += ["a" * 20_000, " \n" * 10_000, generate_text(1, 2000, "de")]
        assert list(
            map(numbers, encoder.encode(pa.array(texts)[1:]))
        ) == reference_token_ids(texts[1:], tokenizer_path)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), max_size=200),
    st.sampled_from([1, 7, 128]),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_bins_respect_max_padding_and_contain_each_token_once(
    lengths, capacity, max_padding
):
    bins = list(
        pack_harmonic_bins(
            (Piece(n, b"", 0, length) for n, length in enumerate(lengths)),
            capacity,
            max_padding,
        )
    )
    sizes = [sum(piece.length for piece in pieces) for pieces in bins]
    assert all(0 < size <= capacity for size in sizes)
    assert all(capacity - size <= max_padding * capacity for size in sizes[:-1])
    tokens = [
        (piece.doc_id, piece.start + i)
        for pieces in bins
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(tokens) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]


def test_class_k_bin_holds_k_documents():
    lengths = [70, 40, 30, 34, 26, 33, 51]
    bins = pack_harmonic_bins(
        (Piece(n, b"", 0, length) for n, length in enumerate(lengths)),
        100,
        max_padding=1,
    )
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [70],
        [40, 34],
        [30, 26, 33],
        [51],
    ]


def test_packed_documents_can_be_reconstructed(spark):
    rows = [(n, generate_text(n, Random(n).randrange(900))) for n in range(300)]
    sequences_df = pack_documents(documents(spark, rows), default_tokenizer())
    reconstructed = defaultdict(list)
    token_counts = defaultdict(int)
    for doc_id, start, ids in collect_sorted_rows(
        explode_pieces(sequences_df), "doc_id", "start", "ids"
    ):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += numbers(ids)
    assert list(reconstructed.values()) == [
        [*ids, 1] for ids in reference_token_ids([text for _, text in rows])
    ]
    for sequence_id, offset, length in collect_sorted_rows(
        explode_pieces(sequences_df), "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    sizes = collect_sorted_rows(sequences_df, "sequence_id", "n_tokens", "padding")
    assert sizes == [
        (n, size, 0 if size.bit_count() == 1 else 2048 - size)
        for n, size in token_counts.items()
    ]
    assert sum(padding for _, _, padding in sizes) < 0.03 * sum(token_counts.values())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    expected = defaultdict(int)
    for (doc_id, _), ids in zip(
        make_edge_case_rows(),
        reference_token_ids([text for _, text in make_edge_case_rows()]),
    ):
        expected[doc_id] += len(ids) + 1
    sequences_df = pack_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        default_tokenizer(),
    )
    assert (
        dict(explode_pieces(sequences_df).groupBy("doc_id").sum("length").collect())
        == expected
    )
    sequence_ids = collect_sorted_rows(sequences_df.coalesce(1), "sequence_id")
    assert len(sequence_ids) == len(set(sequence_ids))


def test_handles_empty_corpus(spark):
    assert pack_documents(documents(spark, []), default_tokenizer()).collect() == []
