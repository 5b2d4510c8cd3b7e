"""Locality-sensitive hashing (LSH) for edit distance: the CGK embedding, sampled at a few coordinates.

The embedding is from Chakraborty, Goldenberg and Koucký: Streaming algorithms for embedding and
computing edit distance in the low distance regime, 2016; the sampling scheme follows Zhang and
Zhang: EmbedJoin, 2017. Symbols are 32-bit word hashes, and 0 is the padding symbol.
"""

from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

_SAMPLED_COORDINATES = 3
_TRIALS = 1000
_MAX_REPETITIONS = 4096


@dataclass(frozen=True)
class RandomWalks:
    """Independent random walks over fixed-size windows. Both arrays have shape (steps, walks).

    At each step a walk emits the current symbol, then advances or stays according to a hash bit of the
    step and symbol. Walks over two strings with a small edit distance quickly resynchronise after
    each edit, so their outputs are close in Hamming distance. A walk's LSH key is a weighted sum of
    its output, with non-zero weights only at the sampled steps.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, size: int, num_walks: int, rng: np.random.Generator) -> Self:
        num_steps = 2 * size
        coins = rng.integers(1 << 32, size=(num_steps, num_walks), dtype=np.uint32) | 1
        weights = np.zeros((num_steps, num_walks), np.uint64)
        for stratum in np.array_split(
            np.arange(num_steps), min(_SAMPLED_COORDINATES, num_steps)
        ):
            sampled_steps = rng.choice(stratum, num_walks)
            weights[sampled_steps, np.arange(num_walks)] = (
                rng.integers(1 << 64, size=num_walks, dtype=np.uint64) | 1
            )
        return cls(coins, weights)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute LSH keys of shape (walks, windows) from a matrix with one window per row."""
        (num_steps, num_walks), (num_windows, size) = self.coins.shape, windows.shape
        symbols = np.pad(windows, [(0, 0), (0, num_steps - size)]).ravel()
        positions = np.tile(np.arange(num_windows) * num_steps, (num_walks, 1))
        keys = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            emitted = symbols[positions]
            sampled_walks = np.flatnonzero(weights)
            keys[sampled_walks] += emitted[sampled_walks] * weights[sampled_walks, None]
            positions += emitted * coins[:, None] >> 31
        return keys


@cache
def calibrated_walks(size: int, edits: int, recall: float) -> RandomWalks:
    """Return enough walks for a ``recall`` fraction of windows to retain a key after ``edits`` random edits.

    Recall is estimated on simulated windows and must meet the target with a margin of two standard errors.
    """
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(1, 1 << 32, size=(_TRIALS, size), dtype=np.uint32)
    edited = originals
    for _ in range(edits):
        edited = _apply_random_edit(edited, rng)
    required_recall = min(1.0, recall + 2 * np.sqrt(recall * (1 - recall) / _TRIALS))
    num_walks = 64
    while num_walks <= _MAX_REPETITIONS:
        walks = RandomWalks.draw(size, num_walks, rng)
        cumulative_recall = np.logical_or.accumulate(
            walks.keys(originals) == walks.keys(edited)
        ).mean(axis=1)
        if cumulative_recall[-1] >= required_recall:
            min_walks = np.searchsorted(cumulative_recall, required_recall) + 1
            return RandomWalks(
                walks.coins[:, :min_walks].copy(), walks.weights[:, :min_walks].copy()
            )
        num_walks *= 2
    raise ValueError(
        f"{_MAX_REPETITIONS} walks do not reach a recall of {recall} at {edits} edits in {size} words"
    )


def find_best_alignments(
    pattern: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exact edit distance, start and end of the substring closest to ``pattern`` in each row of ``regions``."""
    # Each DP cell packs the distance in the high bits and the alignment start in the low bits, so one minimum selects both.
    edit_cost = 1 << 32
    columns = np.arange(regions.shape[1] + 1)
    dp = np.tile(columns, (len(regions), 1))
    for symbol in pattern:
        diagonal = dp[:, :-1] + edit_cost * (regions != symbol)
        dp += edit_cost
        np.minimum(dp[:, 1:], diagonal, out=dp[:, 1:])
        dp = (
            np.minimum.accumulate(dp - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
    return *np.divmod(dp.min(axis=1), edit_cost), dp.argmin(axis=1)


def _apply_random_edit(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply one random insertion, substitution or deletion to each window, truncating or padding to keep its size."""
    num_windows, size = windows.shape
    columns = np.arange(size)
    position = rng.integers(size, size=(num_windows, 1))
    shift = rng.integers(-1, 2, size=(num_windows, 1))
    source_indices = np.where(
        (columns == position) & (shift < 1),
        size,
        columns + shift * (columns >= position),
    )
    new_symbols = rng.integers(1, 1 << 32, size=(num_windows, 1), dtype=np.uint32)
    return np.take_along_axis(np.hstack([windows, new_symbols]), source_indices, axis=1)
