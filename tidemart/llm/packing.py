"""Harmonic bin packing of tokenised documents into training sequences.

A piece longer than 1/(k + 1) and at most 1/k of the capacity belongs to size class k, and a sequence holds
exactly k pieces of one class (Lee and Lee: A simple on-line bin-packing algorithm, 1985). This requires
no search or coordination between workers: each task packs its own partition without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tidemart.llm.arrays import to_record_batches, slice_texts_by_bytes
from tidemart.llm.corpus import doc_id, ship_package_to_workers, text_or_empty
from tidemart.llm.tokens import TOKEN_ID_DTYPE, encoder_for

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "n_tokens": pa.int64(),
        "padding": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_BATCH_BYTES = 4 << 20
_SEQUENCES_PER_TASK = 1 << 32


class Piece(NamedTuple):
    """A slice of ``length`` tokens beginning at ``start``. ``token_ids`` holds the ids of the whole document."""

    doc_id: int | None
    token_ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split into a piece of at most ``length`` tokens and the remainder."""
        length = min(length, self.length)
        remainder = Piece(
            self.doc_id, self.token_ids, self.start + length, self.length - length
        )
        return Piece(self.doc_id, self.token_ids, self.start, length), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_padding: float = 0.02,
) -> DataFrame:
    """Return one row per packed sequence with ``sequence_id``, ``ids``, ``n_tokens``, ``padding`` and ``pieces``.

    ``ids`` holds the token ids as little-endian uint32. ``padding`` is the number of tokens a data loader adds
    to reach ``capacity``, or zero if the sequence length is a power of two. Each piece records its ``doc_id``,
    its ``start`` in the document, the document's token count (``doc_tokens``), its ``length``, and its ``offset``
    in the sequence. Every document ends with ``eos_token_id``, and each token belongs to exactly one piece.

    ``max_padding`` caps the padding ratio of every sequence except a task's last; a higher value means fewer
    splits. Sequence ids are unique but not contiguous, and the output is deterministic across task retries.
    Null or empty text yields only the EOS token, and long text spans multiple sequences. Duplicate rows and
    null ids are packed as separate documents, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    ship_package_to_workers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            encoder = encoder_for(tokenizer_broadcast.value)
            for chunk in slice_texts_by_bytes(batch["text"], _BATCH_BYTES):
                for document_id, ids in zip(
                    batch["doc_id"][chunk].to_pylist(),
                    encoder.encode(batch["text"][chunk]),
                ):
                    yield Piece(
                        document_id,
                        ids + eos_bytes,
                        0,
                        len(ids) // TOKEN_ID_DTYPE.itemsize + 1,
                    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["task"][0].as_py()
        ):
            bins = enumerate(
                pack_harmonic_bins(
                    tokenise_batches(partition_batches), capacity, max_padding
                ),
                partition_id * _SEQUENCES_PER_TASK,
            )
            yield from to_record_batches(
                (_build_sequence_row(*indexed_bin, capacity) for indexed_bin in bins),
                _SEQUENCE_SCHEMA,
                "ids",
            )

    sorted_docs = docs.select(doc_id(), text_or_empty()).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.withColumn("task", spark_partition_id()).mapInArrow(
        pack_batches, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    token_size = TOKEN_ID_DTYPE.itemsize
    piece_token_ids = expr(
        f"substring(ids, int({token_size} * offset + 1), int({token_size} * length))"
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_token_ids
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Split documents into lengths that satisfy ``max_padding`` and pack them, with one open bin per size class.

    Bins still open at the end of the input are merged, splitting pieces wherever a bin reaches capacity.
    """
    valid_lengths = (
        length if capacity % length <= max_padding * capacity else 0
        for length in range(1, capacity + 1)
    )
    max_valid_lengths = list(accumulate(valid_lengths, max, initial=0))
    open_bins = defaultdict(list)
    for remainder in documents:
        while remainder.length:
            piece, remainder = remainder.cut(
                max_valid_lengths[min(remainder.length, capacity)]
            )
            pieces_per_bin = capacity // piece.length
            open_bins[pieces_per_bin].append(piece)
            if len(open_bins[pieces_per_bin]) == pieces_per_bin:
                yield open_bins.pop(pieces_per_bin)
    merged_bin, remaining_capacity = [], capacity
    for remainder in chain.from_iterable(open_bins.values()):
        while remainder.length:
            piece, remainder = remainder.cut(remaining_capacity)
            merged_bin.append(piece)
            remaining_capacity -= piece.length
            if not remaining_capacity:
                yield merged_bin
                merged_bin, remaining_capacity = [], capacity
    if merged_bin:
        yield merged_bin


def _build_sequence_row(sequence_id: int, pieces: list[Piece], capacity: int) -> dict:
    token_size = TOKEN_ID_DTYPE.itemsize
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(
            ids[start * token_size : (start + length) * token_size]
            for _, ids, start, length in pieces
        ),
        "n_tokens": n_tokens,
        "padding": 0 if n_tokens.bit_count() == 1 else capacity - n_tokens,
        "pieces": [
            (
                piece.doc_id,
                piece.start,
                piece.length,
                len(piece.token_ids) // token_size,
                offset,
            )
            for piece, offset in zip(pieces, offsets)
        ],
    }
