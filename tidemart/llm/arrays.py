"""Small helpers for working on Arrow batches with numpy, inside a task."""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

_OUTPUT_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 64
_CODE_POINTS_IN_USE = 0x34000


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to at most ``limit``. A larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of texts that are not null, of about ``limit`` bytes each."""
    return slice_by_size(
        np.diff(get_bytes_and_offsets(texts)[1]) + _BYTES_PER_ROW, limit
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and have ``counts`` members, in one array."""
    bounds = sizes_to_offsets(counts)
    numbers = np.repeat(starts - bounds[:-1], counts)
    numbers += np.arange(bounds[-1])
    return numbers


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal values."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without copying them, and the bounds of its values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, bulky: str
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size, as measured by their ``bulky`` column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[bulky]) + _BYTES_PER_ROW * len(schema)
        if size >= _OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def to_normalised_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case code points of all texts, each text followed by a space, and the bounds of the texts.

    Characters outside the Unicode ``categories``, such as "LN" for letters and numbers, become spaces.
    """
    strings = texts.to_pylist()
    codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return _build_normalisation_table(categories).take(
        codes, mode="clip"
    ), sizes_to_offsets([len(text) + 1 for text in strings])


@cache
def _build_normalisation_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_CODE_POINTS_IN_USE))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
