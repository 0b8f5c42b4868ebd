"""Vectorized 64-bit hash functions that are deterministic across processes and runs."""

from collections.abc import Sequence

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection with full avalanche."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return a combined hash of the words at the given ``offsets`` from each position.

    Words past the end are treated as 0. Different ``offsets`` produce unrelated hashes.
    """
    multipliers = splitmix64(np.asarray(offsets)) | np.uint64(1)
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset, multiplier in zip(offsets, multipliers):
        shifted = word_hashes[offset:]
        hashes[: len(shifted)] += shifted * multiplier
    return hashes
