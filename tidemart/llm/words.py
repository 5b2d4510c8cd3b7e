"""Tokenize a batch of texts into a flat array of word hashes."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tidemart.llm.arrays import SPACE, to_normalised_code_points, slice_by_size

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_CHARS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """Case-insensitive, non-zero hashes of words, where a word is a run of letters, marks and digits.

    The words of text i are at indices ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are
    code point offsets into the concatenated texts, where text i starts at ``origins[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        code_points, text_offsets = to_normalised_code_points(texts, "LMN")
        in_word = code_points != SPACE
        in_non_cjk_word = in_word & (
            code_points - np.uint32(_CJK_CODE_POINTS.start) >= len(_CJK_CODE_POINTS)
        )
        word_continues = in_non_cjk_word & np.roll(in_non_cjk_word, -1)
        starts = np.flatnonzero(in_word & ~np.roll(word_continues, 1))
        ends = np.flatnonzero(in_word & ~word_continues) + 1
        sizes = np.diff(starts, append=len(code_points))
        hashes = np.empty(len(starts), np.uint32)
        for chunk in slice_by_size(sizes, _CHARS_PER_CHUNK):
            hashes[chunk] = _hash_words(
                code_points[starts[chunk.start] :],
                starts[chunk] - starts[chunk.start],
                sizes[chunk],
            )
        return cls(
            hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def windows(
        self, text_indices: np.ndarray, window_starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return a row of ``size`` hashes from each word index in ``window_starts``, zero-padded outside its text."""
        positions = window_starts[:, None] + np.arange(size)
        in_bounds = (positions >= self.bounds[text_indices, None]) & (
            positions < self.bounds[text_indices + 1, None]
        )
        return self.hashes.take(positions, mode="clip") * in_bounds


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its (character, position) pairs, ignoring trailing spaces."""
    positions = np.arange(sizes.sum(), dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), sizes
    )
    code_points = code_points[: len(positions)]
    char_hashes = (code_points + (positions << 18)) * _HASH_MULTIPLIER
    char_hashes = (char_hashes ^ char_hashes >> 15) * _HASH_MULTIPLIER
    return np.maximum(
        np.add.reduceat(
            (char_hashes ^ char_hashes >> 15) * (code_points != SPACE),
            starts,
            dtype=np.uint32,
        ),
        1,
    )
