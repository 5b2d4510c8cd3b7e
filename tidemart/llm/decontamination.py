"""Find benchmark items in a corpus, allowing for word substitutions, insertions and deletions.

An item-sized window slides over every word of every document. Each window is embedded with random
walks (see ``cgk``), its sampled keys are looked up in the item index, and every hit is verified by exact
edit distance. Walks rarely realign after a clause is deleted or inserted, so each item window that
allows k edits is also split into k + 1 pieces. By the pigeonhole principle, at least one piece is
unchanged and can be found by exact lookup. Before either lookup, a lossless prefilter skips windows that
share too few word bigrams with the items to be within the edit distance. The search needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidemart.llm.arrays import concat_ranges, slice_by_size, slice_texts_by_bytes
from tidemart.llm.cgk import find_best_alignments, calibrated_walks
from tidemart.llm.corpus import doc_id, row_key, ship_package_to_workers, text_or_empty
from tidemart.llm.words import Words
from tidemart.operators.joins import skew_join
from tidemart.session import measured

_LEAKS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("edits", "item_id", "start", "end")])
)
_MAX_WINDOW_WORDS = 64
_BATCH_BYTES = 2 << 20
_BATCH_CELLS = 1 << 17
_PAIR_MULTIPLIER = np.uint32(0x85EBCA6B)
_PIECE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A passage matches an n-word item within a word edit distance of ``edit_share`` * n.

    Case and punctuation are ignored. Every match is found regardless of edit positions; ``recall`` is the
    fraction of matches with scattered edits that the random walks alone find. Items shorter than
    ``min_words`` are skipped because they would match by chance. Each broadcast index covers at most about
    ``block_bytes`` of items; a larger benchmark needs one corpus scan per block and one join to merge results.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 4
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "edit_share must be from 0 to below 0.5, recall between 0 and 1, and min_words positive"
            )

    def allowed_edits(self, num_words: int) -> int:
        return int(self.edit_share * num_words + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``leaks``, sorted by ascending edit distance.

    A leak is the best-matching passage for one item: ``edits``, ``item_id``, and ``start`` and ``end``
    offsets in code points. Ties go to the earliest passage. Documents and items with null or empty text
    match nothing, and long texts are searched in full. Duplicate documents and null IDs each get a row,
    while duplicate items count once. Other columns are ignored. An empty corpus returns no rows, and an
    empty benchmark produces no leaks.
    """
    return _with_leaks(docs, doc_id(), benchmark, config).select(
        col("kept").alias("doc_id"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows, unchanged, for which ``find_leaks`` reports no leaks."""
    return (
        _with_leaks(docs, struct("*"), benchmark, config)
        .where("size(leaks) = 0")
        .select("kept.*")
    )


class _ItemWindow(NamedTuple):
    """A window that starts ``offset`` words into a benchmark item."""

    item: int
    offset: int
    edits: int


class _KeyTable:
    """Key index of ``size``-word windows at ``offsets`` in ``items``. ``key_fn`` returns a key column per window."""

    def __init__(
        self,
        words: Words,
        items: np.ndarray,
        offsets: np.ndarray,
        size: int,
        key_fn: Callable,
    ):
        self.items = items
        self.offsets = offsets
        self.size = size
        self.keys_of = key_fn
        keys = key_fn(words.windows(items, words.bounds[items] + offsets, size))
        self.keys_each = len(keys)
        order = np.argsort(keys, axis=None)
        self.keys = keys.take(order)
        self.parts = (order % len(items)).astype(np.int32)

    def hits(self, words: Words, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (item, text, implied item start) arrays for windows at ``starts`` that share a key with an item."""
        for chunk in slice_by_size(
            np.full(len(starts), self.size + self.keys_each), _BATCH_CELLS
        ):
            text_indices = words.texts_of(starts[chunk])
            keys = self.keys_of(
                words.windows(text_indices, starts[chunk], self.size)
            ).T.ravel()
            lower_bounds = np.searchsorted(self.keys, keys)
            matched = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == keys)
            counts = (
                np.searchsorted(self.keys, keys[matched], "right")
                - lower_bounds[matched]
            )
            for batch in slice_by_size(counts, _BATCH_CELLS):
                windows = np.repeat(matched[batch] // self.keys_each, counts[batch])
                pairs = np.unique(
                    windows * len(self.items)
                    + self.parts[
                        concat_ranges(lower_bounds[matched[batch]], counts[batch])
                    ]
                )
                windows, parts = np.divmod(pairs, len(self.items))
                yield np.stack(
                    [
                        self.items[parts],
                        text_indices[windows],
                        starts[chunk][windows] - self.offsets[parts],
                    ]
                )


class _WindowTable:
    """All item windows of one size, indexed by random-walk keys and by piece hashes."""

    def __init__(
        self, items: Words, size: int, parts: list[_ItemWindow], recall: float
    ):
        item_indices, offsets, edits = np.array(parts).T
        self.size, self.edits = size, int(edits.max())
        # Each edit affects at most two word bigrams and at most one piece.
        self.fewest_pairs = size - 1 - 2 * self.edits
        num_pieces = self.edits + 1
        piece_offsets = (
            offsets[:, None] + np.arange(num_pieces) * size // num_pieces
        ).ravel()
        self.windows = items.windows(
            item_indices, items.bounds[item_indices] + offsets, size
        )
        self.walks = _KeyTable(
            items,
            item_indices,
            offsets,
            size,
            calibrated_walks(size, self.edits, recall).keys,
        )
        self.pieces = _KeyTable(
            items,
            np.repeat(item_indices, num_pieces),
            piece_offsets,
            size // num_pieces,
            _hash_pieces,
        )

    def hits(self, words: Words, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield hits for the windows at ``starts`` (sorted ascending) and for every piece they may contain."""
        yield from self.walks.hits(words, starts)
        # Insertions can shift the unchanged piece past the end of the window.
        scan_length = self.size + self.edits - self.pieces.size + 1
        piece_starts = concat_ranges(
            starts, np.minimum(np.diff(starts, append=len(words.hashes)), scan_length)
        )
        for hits in self.pieces.hits(words, piece_starts):
            yield np.unique(hits, axis=1)


class BenchmarkIndex:
    """Search index over one block of benchmark items. Long items are indexed as multiple windows."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, config: MatchConfig
    ):
        self.item_ids = item_ids
        self.items = Words.of(texts)
        self.matching = config
        windows_by_size = defaultdict(list)
        for item, length in enumerate(np.diff(self.items.bounds).tolist()):
            if length >= config.min_words:
                num_windows = -(-length // _MAX_WINDOW_WORDS)
                stride, edits = (
                    length // num_windows,
                    config.allowed_edits(length) // num_windows,
                )
                windows_by_size[_window_size(stride)] += [
                    _ItemWindow(item, i * stride, edits) for i in range(num_windows)
                ]
        self.tables = [
            _WindowTable(self.items, size, windows, config.recall)
            for size, windows in sorted(windows_by_size.items())
        ]
        # Map each word bigram hash to a bitmask of the tables that contain it.
        self.pair_bits = min(24, 5 + len(self.items.hashes).bit_length())
        self.pair_tables = np.zeros(1 << self.pair_bits, np.uint32)
        for bit, table in enumerate(self.tables):
            self.pair_tables[self._pairs(table.windows)] |= np.uint32(1 << bit)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks found in each text."""
        leaks = [{} for _ in range(len(texts))]
        for chunk in slice_texts_by_bytes(texts, _BATCH_BYTES):
            words = Words.of(texts[chunk])
            for hits in self._hits(words):
                for item, text_index, leak in self._verified(words, hits):
                    best_by_item = leaks[chunk.start + text_index]
                    best_by_item[item] = min(best_by_item.get(item, leak), leak)
        rows = (
            [
                (edits, self.item_ids[item], *span)
                for item, (edits, *span) in text_leaks.items()
            ]
            for text_leaks in leaks
        )
        return pa.array(rows, _LEAKS_TYPE)

    def _pairs(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes[..., :-1] * _PAIR_MULTIPLIER + hashes[..., 1:]) >> (
            32 - self.pair_bits
        )

    def _hits(self, words: Words) -> Iterator[np.ndarray]:
        num_words = len(words.hashes)
        table_masks = self.pair_tables[
            self._pairs(np.pad(words.hashes, (1, _MAX_WINDOW_WORDS)))
        ]
        for bit, table in enumerate(self.tables):
            # The uint8 prefix sums can overflow, but differences up to the window size stay correct.
            prefix_sums = np.cumsum(
                (table_masks >> bit & 1).astype(np.uint8), dtype=np.uint8
            )
            starts = np.flatnonzero(
                prefix_sums[table.size - 1 :][:num_words] - prefix_sums[:num_words]
                >= table.fewest_pairs
            )
            ends = (
                np.minimum(
                    starts + table.size, words.bounds[words.texts_of(starts) + 1]
                )
                - 1
            )
            yield from table.hits(
                words,
                starts[prefix_sums[ends] - prefix_sums[starts] >= table.fewest_pairs],
            )

    def _verified(
        self, words: Words, hits: np.ndarray
    ) -> Iterator[tuple[int, int, tuple[int, int, int]]]:
        for item in np.unique(hits[0]).tolist():
            pattern = self.items.hashes[
                self.items.bounds[item] : self.items.bounds[item + 1]
            ]
            max_edits = self.matching.allowed_edits(len(pattern))
            item_hits = hits[1:, hits[0] == item]
            width = len(pattern) + 3 * max_edits
            for chunk in slice_by_size(
                np.full(item_hits.shape[1], width), _BATCH_CELLS
            ):
                text_indices = item_hits[0, chunk]
                window_starts = item_hits[1, chunk] - max_edits
                edits, starts, ends = find_best_alignments(
                    pattern, words.windows(text_indices, window_starts, width)
                )
                starts = np.maximum(window_starts + starts, words.bounds[text_indices])
                ends = np.minimum(window_starts + ends, words.bounds[text_indices + 1])
                for i in np.flatnonzero(edits <= max_edits):
                    span = (
                        np.array([words.starts[starts[i]], words.ends[ends[i] - 1]])
                        - words.origins[text_indices[i]]
                    )
                    yield item, text_indices[i], (edits[i], *span)


def _hash_pieces(pieces: np.ndarray) -> np.ndarray:
    """Hash the words of each piece and return the hashes as a single-row matrix."""
    return (pieces @ np.cumprod(np.full(pieces.shape[1], _PIECE_MULTIPLIER)))[None]


def _window_size(num_words: int) -> int:
    """Round a length down to its four most significant bits, so there are at most 32 window sizes."""
    shift = max(0, num_words.bit_length() - 4)
    return num_words >> shift << shift


def _with_leaks(
    docs: DataFrame, passthrough: Column, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``passthrough`` (as ``kept``) and ``leaks`` per row. Blocks after the first materialize only matches."""
    ship_package_to_workers(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    num_blocks = (
        items.selectExpr("coalesce(sum(octet_length(text) + 16L), 0)").first()[0]
        // config.block_bytes
        + 1
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    first_block, *extra_blocks = (items.where(block_id == i) for i in range(num_blocks))
    texts = docs.select(passthrough.alias("kept"), row_key(), text_or_empty())
    result = texts.select(
        "kept", "row_key", _build_leaks_column(first_block, config).alias("leaks")
    )
    if extra_blocks:
        block_matches = (
            texts.select(
                "row_key", explode(_build_leaks_column(block, config)).alias("leak")
            )
            for block in extra_blocks
        )
        matches = reduce(DataFrame.union, map(measured, block_matches))
        extra_leaks = measured(
            matches.groupBy("row_key").agg(collect_set("leak").alias("more"))
        )
        result = skew_join(result, extra_leaks, ["row_key"], "left")
        result = result.withColumn("leaks", concat("leaks", coalesce("more", array())))
    return result.select("kept", sort_array(array_distinct("leaks")).alias("leaks"))


def _build_leaks_column(items: DataFrame, config: MatchConfig) -> Column:
    block = items.toArrow()
    index = BenchmarkIndex(
        block["item_id"].to_pylist(), block["text"].combine_chunks(), config
    )
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.search(texts)

    return search("text")
