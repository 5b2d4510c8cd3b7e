"""Suffix sorting by bucket-pointer refinement, for a single task's partition of the corpus.

See Schürmann and Stoye: An incomplex algorithm for fast suffix array construction, 2007.
"""

import numpy as np

from tidemart.llm.arrays import run_start_mask

# Each 64-bit sort key packs seven bytes plus their length excluding end-of-data padding.
_NGRAM_LENGTH = 7


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket is a range of suffixes that share the prefix compared so far, and its pointer is its
    1-based start position. Initial buckets are formed by n-gram. A bucket with a common prefix of d
    bytes is refined by sorting on the pointers at offset d. Those are already refined, so each
    iteration doubles d, and singleton buckets are skipped. On completion, two pointers are equal if
    and only if their suffixes share the first ``depth`` bytes.
    """
    size = len(data)
    prefix_length = min(_NGRAM_LENGTH, depth)
    lengths = np.arange(size, 0, -1).clip(max=prefix_length).astype(np.uint64)
    keys = pack_uint64_windows(data, ">u8") >> (64 - 8 * prefix_length) << 8 | lengths
    suffix_array = np.empty(size, np.int64)
    pointers = np.zeros(size + 1, np.int64)
    suffixes = positions = np.arange(size)
    while len(positions):
        order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start) + 1
        if prefix_length == depth:
            break
        tied_indices = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes[tied_indices]
        positions = positions[tied_indices]
        offset = min(prefix_length, depth - prefix_length)
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        prefix_length += offset
    return suffix_array, pointers[:size]


def pack_uint64_windows(data: np.ndarray, byte_order: str = "<u8") -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), byte_order, padded, strides=(1,)).astype(np.uint64)
