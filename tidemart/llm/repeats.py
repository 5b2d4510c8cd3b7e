"""Exact substring deduplication across documents, using a partitioned suffix array.

A *window* is a substring of the minimum length within one document. Its *anchor* is its minimizer: the
minimum hash among its substrings of half that length. Equal windows have equal anchors, so suffixes can be
hash-partitioned by anchor and each partition (the ``lane`` column) sorted independently. Adjacent windows
usually share an anchor and are shuffled together as one *segment*. The corpus is stored in compressed
*blocks*, and there are two shuffle round trips between blocks and partitions:

1. Blocks send their anchor hashes, and partitions report which occur more than once. A unique anchor
   cannot be part of a duplicate, so most of the text is never sent to a partition.
2. Blocks send the segments of the non-unique anchors. Partitions sort their suffixes by bucket-pointer
   refinement and return the windows whose bucket also contains a smaller document id.

Each block deduplicates its segments before sending them, and the windows of a hot anchor are repartitioned
by their own hashes to limit skew. A partition therefore receives a common passage once per block,
regardless of how often it occurs in the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from zstandard import ZstdCompressor, ZstdDecompressor

from tidemart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    slice_texts_by_bytes,
)
from tidemart.llm.corpus import doc_id, ship_package_to_workers, text_or_empty
from tidemart.llm.suffix_array import pack_uint64_windows, build_suffix_array
from tidemart.session import measured

_UNIQUE, _SHARED, _HOT = range(3)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17
# Payloads below this size would only grow if compressed, and in a large corpus most are below it.
_COMPRESSION_THRESHOLD = 48

# A finding covers ``count`` windows from block offset ``start``. They are duplicates if ``source`` is
# ``_REPEAT_MARKER``; otherwise they inherit the duplicate status of the windows at offset ``source``.
_FINDING_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("source", "<i4")])
_REPEAT_MARKER = -1

_SHUFFLE_MESSAGE_SCHEMA = pa.schema(
    {"lane": pa.int64(), "block": pa.int64()}
    | dict.fromkeys(["starts", "counts", "owners", "data", "findings"], pa.binary())
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    hot_segments: int = 20_000,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in
    a document with a smaller id. Substrings are matched against the original input and never cross document
    boundaries. Spans are maximal and end-exclusive, and may split a multi-byte character.

    An anchor is hot if it has more than ``hot_segments`` segments; neither that threshold nor ``block_bytes``
    affects the result. A task needs memory of about twenty times the size of a block or of the longest text.
    Each block sends one payload to every partition it has an anchor for, so payloads shrink as the corpus
    grows, down to one uncompressed row per anchor. Larger blocks batch more anchors into each payload.

    Null text is treated as empty. Rows with the same id each produce a row and are not deduplicated against
    each other; a null id sorts last. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"], block_bytes):
                data, offsets = get_bytes_and_offsets(batch["text"][chunk])
                doc_ids = pa.ListArray.from_arrays(
                    [0, len(offsets) - 1], batch["doc_id"][chunk]
                )
                yield pa.record_batch(
                    {
                        "ids": doc_ids,
                        "bounds": [offsets],
                        "data": _serialize_payloads(data, offsets[[0, -1]]),
                    }
                )

    ship_package_to_workers(docs.sparkSession)
    blocks = measured(
        docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
        .mapInArrow(
            build_blocks, "ids ARRAY<BIGINT>, bounds ARRAY<BIGINT>, data BINARY"
        )
        .withColumn("block", monotonically_increasing_id())
    )
    total_bytes = blocks.selectExpr("coalesce(sum(element_at(bounds, -1)), 0)").first()[
        0
    ]
    search = _RepeatSearch(min_bytes, total_bytes // block_bytes + 1, hot_segments)
    grouped_blocks = blocks.groupBy("block")
    anchors = blocks.mapInArrow(
        search.send_anchors, "lane BIGINT, block BIGINT, tags BINARY, counts BINARY"
    )
    anchor_states = anchors.groupBy("lane").applyInArrow(
        lambda partition: search.rate_anchors(partition),
        "lane BIGINT, block BIGINT, states BINARY",
    )
    segments = grouped_blocks.cogroup(anchor_states.groupBy("block")).applyInArrow(
        lambda block_row, responses: search.send_segments(block_row, responses),
        from_arrow_schema(_SHUFFLE_MESSAGE_SCHEMA),
    )
    findings = segments.groupBy("lane").applyInArrow(
        lambda partition: search.find_repeats(partition),
        "block BIGINT, findings BINARY",
    )
    return grouped_blocks.cogroup(findings.groupBy("block")).applyInArrow(
        lambda block_row, responses: search.cut_repeats(block_row, responses),
        from_arrow_schema(_RESULT_SCHEMA),
    )


class _Block(NamedTuple):
    number: int
    ids: pa.Array
    bounds: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Self:
        data, _ = _deserialize_payloads(row["data"], np.uint8)
        return cls(
            row["block"][0].as_py(),
            row["ids"][0].values,
            row["bounds"][0].values.to_numpy(),
            data,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            np.searchsorted(self.bounds, positions, "right") - 1
        ]


class _Segments(NamedTuple):
    """Runs of ``counts`` consecutive windows beginning at ``starts``.

    Each route packs the partition id into its upper 32 bits and a hash tag into its lower 32 bits.
    """

    routes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return _Segments(*(column[indexer] for column in self))


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the duplicate search, defined in execution order."""

    window: int
    lanes: int
    hot_segments: int

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block.of(batch[row : row + 1])
            for batch in batches
            for row in range(len(batch))
        ):
            routes, counts = np.unique(self._segments(block).routes, return_counts=True)
            shuffle_keys, offsets = _partition_routes(block, routes)
            columns = {
                "tags": routes.astype(np.uint32),
                "counts": counts.astype(np.int32),
            }
            yield pa.record_batch(
                shuffle_keys
                | {
                    name: _serialize_payloads(values, offsets)
                    for name, values in columns.items()
                }
            )

    def rate_anchors(self, partition: pa.Table) -> pa.Table:
        tags, offsets = _deserialize_payloads(partition["tags"], np.uint32)
        anchor_indices = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(
            anchor_indices, _deserialize_payloads(partition["counts"], np.int32)[0]
        )
        states = np.select(
            [totals == 1, totals <= self.hot_segments], [_UNIQUE, _SHARED], _HOT
        ).astype(np.uint8)
        return partition.select(["lane", "block"]).append_column(
            "states", _serialize_payloads(states[anchor_indices], offsets)
        )

    def send_segments(self, block_row: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return _SHUFFLE_MESSAGE_SCHEMA.empty_table()
        block = _Block.of(block_row)
        segments = self._segments(block)
        states, _ = _deserialize_payloads(responses.sort_by("lane")["states"], np.uint8)
        states = states[np.unique(segments.routes, return_inverse=True)[1]]
        distinct_shared, shared_findings = self._distinct(
            block, segments.take(states == _SHARED)
        )
        distinct_hot, hot_findings = self._distinct(
            block, segments.take(states == _HOT)
        )
        distinct_windows, window_findings = self._distinct(
            block, self._single_windows(block, distinct_hot)
        )
        outgoing = _Segments(
            *map(np.concatenate, zip(distinct_shared, distinct_windows))
        )
        outgoing = outgoing.take(np.argsort(outgoing.routes >> 32, kind="stable"))
        shuffle_keys, offsets = _partition_routes(block, outgoing.routes)
        data, data_offsets = self._contents(block, outgoing)
        columns = shuffle_keys | {
            "starts": _serialize_payloads(outgoing.starts.astype(np.int32), offsets),
            "counts": _serialize_payloads(outgoing.counts.astype(np.int32), offsets),
            "owners": _serialize_payloads(block.owners(outgoing.starts), offsets),
            "data": _serialize_payloads(data, data_offsets[offsets]),
        }
        # Pass the block-local findings through the shuffle, spread evenly across the outgoing messages.
        local_findings = np.concatenate(
            [shared_findings, hot_findings, window_findings]
        )
        columns["findings"] = _serialize_payloads(
            local_findings,
            np.linspace(0, len(local_findings), len(offsets)).astype(np.int64),
        )
        return pa.table(columns, _SHUFFLE_MESSAGE_SCHEMA)

    def find_repeats(self, partition: pa.Table) -> pa.Table:
        starts, payload_offsets = _deserialize_payloads(partition["starts"], np.int32)
        counts = _deserialize_payloads(partition["counts"], np.int32)[0]
        doc_ids = _deserialize_payloads(partition["owners"], np.int64)[0]
        contents = to_binary_array(
            _deserialize_payloads(partition["data"], np.uint8)[0],
            sizes_to_offsets(counts + self.window - 1),
        )
        segment_indices, offsets, lengths = self._repeated_runs(
            contents.dictionary_encode(), counts, doc_ids
        )
        findings = _make_findings(
            starts[segment_indices] + offsets, lengths, _REPEAT_MARKER
        )
        responses = _serialize_payloads(
            findings, np.searchsorted(segment_indices, payload_offsets)
        )
        local_findings = partition.select(["block", "findings"])
        return pa.concat_tables(
            [local_findings, local_findings.set_column(1, "findings", responses)]
        )

    def cut_repeats(self, block_row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.of(block_row)
        findings, _ = _deserialize_payloads(responses["findings"], _FINDING_DTYPE)
        duplicates, references = (
            findings[(findings["source"] == _REPEAT_MARKER) == has_marker]
            for has_marker in (True, False)
        )
        is_duplicate = np.zeros(len(block.data), bool)
        is_duplicate[concat_ranges(duplicates["start"], duplicates["count"])] = True
        targets, sources = (
            concat_ranges(references[field], references["count"])
            for field in ("start", "source")
        )
        # Two passes are needed: a copy of a hot segment references windows that may themselves be references.
        for _ in range(2):
            is_duplicate[targets] = is_duplicate[sources]
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        return _remove_spans(block, starts, ends + self.window - 1)

    def _segments(self, block: _Block) -> _Segments:
        """Group consecutive windows with the same anchor, excluding windows that cross a document boundary."""
        window_ends = np.maximum(block.bounds[1:] - self.window + 1, block.bounds[:-1])
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[block.bounds] = is_boundary[window_ends] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(block.data), _HASH_BATCH_SIZE):
            chunk_anchors = self._anchors(
                block.data[start : start + _HASH_BATCH_SIZE + self.window]
            )[:_HASH_BATCH_SIZE]
            chunk_mask = is_boundary[start : start + len(chunk_anchors)]
            chunk_mask |= run_start_mask(chunk_anchors)
            anchors.append(chunk_anchors[np.flatnonzero(chunk_mask)])
        boundaries = np.flatnonzero(is_boundary)
        segments = _Segments(
            self._routes(np.concatenate(anchors)), boundaries[:-1], np.diff(boundaries)
        )
        return segments.take(
            segments.starts
            < np.repeat(window_ends, np.diff(np.searchsorted(boundaries, block.bounds)))
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of the window starting at each position."""
        ngram_size = (self.window + 1) // 2
        min_hashes = _hash_windows(data, ngram_size)
        width = 1
        target_width = self.window - ngram_size + 1
        while step := min(width, target_width - width):
            min_hashes = np.concatenate(
                [np.minimum(min_hashes[:-step], min_hashes[step:]), min_hashes[-step:]]
            )
            width += step
        return min_hashes

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        return (_mix_hash(hashes) % np.uint64(self.lanes << 32)).astype(np.int64)

    def _single_windows(self, block: _Block, segments: _Segments) -> _Segments:
        data, offsets = self._contents(block, segments)
        routes = self._routes(
            _hash_windows(data, self.window)[
                concat_ranges(offsets[:-1], segments.counts)
            ]
        )
        return _Segments(
            routes,
            concat_ranges(segments.starts, segments.counts),
            np.ones(len(routes), np.int64),
        )

    def _contents(
        self, block: _Block, segments: _Segments
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = segments.counts + self.window - 1
        offsets = sizes_to_offsets(sizes)
        data = np.empty(offsets[-1], np.uint8)
        for chunk in slice_by_size(sizes, _HASH_BATCH_SIZE):
            data[offsets[chunk.start] : offsets[chunk.stop]] = block.data[
                concat_ranges(segments.starts[chunk], sizes[chunk])
            ]
        return data, offsets

    def _distinct(
        self, block: _Block, segments: _Segments
    ) -> tuple[_Segments, np.ndarray]:
        """Deduplicate segments by content, keeping the smallest document id, and return findings for the rest."""
        segments = segments.take(
            np.argsort(block.owners(segments.starts), kind="stable")
        )
        content_ids = (
            to_binary_array(*self._contents(block, segments))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = run_start_mask(np.maximum.accumulate(content_ids))
        distinct_segments = segments.take(is_first)
        duplicates = segments.take(~is_first)
        sources = distinct_segments.starts[content_ids[~is_first]]
        sources[block.owners(sources) < block.owners(duplicates.starts)] = (
            _REPEAT_MARKER
        )
        return distinct_segments, _make_findings(
            duplicates.starts, duplicates.counts, sources
        )

    def _repeated_runs(
        self, contents: pa.DictionaryArray, counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Find runs of windows that also occur in a document with a smaller id.

        Return the segment index, offset and length of each run, ordered by segment.
        """
        content_ids = contents.indices.to_numpy()
        segment_min_ids = np.full(len(contents.dictionary), _NULL_ID_SENTINEL)
        np.minimum.at(segment_min_ids, content_ids, doc_ids)
        window_min_ids, window_offsets = self._earliest_owners(
            contents.dictionary, segment_min_ids
        )
        runs = []
        for chunk in slice_by_size(counts, _SORT_BATCH_SIZE):
            segment_indices = np.repeat(
                np.arange(chunk.start, chunk.stop), counts[chunk]
            )
            offsets = concat_ranges(0, counts[chunk])
            is_duplicate = (
                window_min_ids[window_offsets[content_ids[segment_indices]] + offsets]
                < doc_ids[segment_indices]
            )
            run_starts = np.flatnonzero(run_start_mask(is_duplicate) | (offsets == 0))
            chunk_runs = np.stack(
                [
                    segment_indices[run_starts],
                    offsets[run_starts],
                    np.diff(run_starts, append=len(offsets)),
                ]
            )
            runs.append(chunk_runs[:, is_duplicate[run_starts]])
        return np.hstack(runs)

    def _earliest_owners(
        self, contents: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum document id in each window's bucket, and the window offsets of the distinct segments.

        Segments are sorted in chunks sized to fit the CPU cache; segments that share an anchor stay in one chunk.
        """
        sizes = pc.binary_length(contents).to_numpy()
        counts = sizes - self.window + 1
        window_offsets = sizes_to_offsets(counts)
        window_min_ids = np.empty(window_offsets[-1], np.int64)
        buffers = (
            get_bytes_and_offsets(contents[chunk])
            for chunk in slice_by_size(sizes, _HASH_BATCH_SIZE)
        )
        anchors = np.concatenate(
            [self._anchors(data)[offsets[:-1]] for data, offsets in buffers]
        )
        order = np.argsort(anchors)
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(anchors[order])), len(order)
        )
        for group_slice in slice_by_size(
            np.add.reduceat(sizes[order], group_offsets[:-1], dtype=np.int64),
            _SORT_BATCH_SIZE,
        ):
            indices = order[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            data, offsets = get_bytes_and_offsets(contents.take(indices))
            buckets = build_suffix_array(data, self.window)[1][
                concat_ranges(offsets[:-1], counts[indices])
            ]
            bucket_min_ids = np.full(len(data) + 1, _NULL_ID_SENTINEL)
            np.minimum.at(
                bucket_min_ids, buckets, np.repeat(doc_ids[indices], counts[indices])
            )
            window_min_ids[concat_ranges(window_offsets[indices], counts[indices])] = (
                bucket_min_ids[buckets]
            )
        return window_min_ids, window_offsets


def _remove_spans(block: _Block, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Remove sorted spans from the block's documents, merging adjacent or overlapping spans within a document."""
    doc_indices = np.searchsorted(block.bounds, starts, "right") - 1
    is_first = run_start_mask(doc_indices)
    is_first[1:] |= starts[1:] > ends[:-1]
    doc_indices, starts, ends = (
        doc_indices[is_first],
        starts[is_first],
        ends[np.roll(is_first, -1)],
    )
    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(block.data)
    )
    retained_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block.bounds)))
    spans = pa.StructArray.from_arrays(
        [positions - block.bounds[doc_indices] for positions in (starts, ends)],
        type=_SPAN_TYPE,
    )
    removed_spans = pa.ListArray.from_arrays(span_offsets, spans)
    retained_offsets = block.bounds - sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        [
            block.ids,
            np.diff(block.bounds),
            removed_spans,
            to_binary_array(retained_bytes, retained_offsets),
        ],
        schema=_RESULT_SCHEMA,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    words = pack_uint64_windows(np.concatenate([data, np.zeros(length, np.uint8)]))
    hashes = np.zeros(len(data), np.uint64)
    for offset in range(0, length, 8):
        excess_bits = 8 * max(0, offset + 8 - length)
        hashes = _mix_hash(hashes ^ words[offset : offset + len(data)] << excess_bits)
    return hashes


def _make_findings(
    starts: np.ndarray, counts: np.ndarray, sources: np.ndarray | int
) -> np.ndarray:
    findings = np.empty(len(starts), _FINDING_DTYPE)
    findings["start"], findings["count"], findings["source"] = starts, counts, sources
    return findings


def _partition_routes(
    block: _Block, routes: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the shuffle keys and offsets of one payload per partition. ``routes`` must be sorted by partition."""
    partition_ids = routes >> 32
    run_starts = np.flatnonzero(run_start_mask(partition_ids))
    return {
        "lane": partition_ids[run_starts],
        "block": np.full(len(run_starts), block.number),
    }, np.append(run_starts, len(partition_ids))


def _serialize_payloads(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of ``values`` into a binary payload, compressing the large ones.

    Compressed payloads are padded to at least ``_COMPRESSION_THRESHOLD`` bytes so they can be identified by size.
    """
    compress = ZstdCompressor(level=1).compress
    payloads = to_binary_array(np.ascontiguousarray(values), offsets)
    return _transform_large_payloads(
        payloads, lambda payload: compress(payload).ljust(_COMPRESSION_THRESHOLD, b"\0")
    )


def _deserialize_payloads(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the payloads into a single array and return it with the payload offsets."""
    combined = (
        payloads.combine_chunks() if isinstance(payloads, pa.ChunkedArray) else payloads
    )
    data, offsets = get_bytes_and_offsets(
        _transform_large_payloads(combined, ZstdDecompressor().decompress)
    )
    values = data.view(dtype)
    return values, offsets // values.itemsize


def _transform_large_payloads(
    payloads: pa.Array, transform: Callable[[bytes], bytes]
) -> pa.Array:
    is_large = pc.greater_equal(pc.binary_length(payloads), _COMPRESSION_THRESHOLD)
    transformed = pa.array(
        map(transform, payloads.filter(is_large).to_pylist()), payloads.type
    )
    return pc.replace_with_mask(payloads, is_large, transformed)
