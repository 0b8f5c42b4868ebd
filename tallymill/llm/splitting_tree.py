"""Assignment of exact block quotas to shards, equivalent to a global shuffle of all blocks.

The shard range is bisected recursively. At each node, a multivariate hypergeometric sample sets how
many blocks of each source go to the left child. The seed depends only on the node, so any task can
compute any shard by traversing from the root, and all tasks agree without coordination.
"""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.support.hashing import splitmix64
from tallymill.llm.support.ragged import concat_ranges

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SplittingTree:
    """Splits per-source block counts (``quotas``) into shards that differ by at most one block."""

    quotas: np.ndarray
    shards: int
    seed: int

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source index and block index of each block in a shard, in shuffled order."""
        offsets, counts = self.share(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        keys = splitmix64(splitmix64(sources) + np.uint64(self.seed))
        blocks = permute(concat_ranges(offsets, counts), self.quotas[sources], keys)
        order = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(blocks)
        )
        return sources[order], blocks[order]

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards combined and for this shard."""
        total = int(self.quotas.sum())
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        start, end = 0, self.shards
        while end - start > 1:
            mid = (start + end) // 2
            capacity = mid * total // self.shards - start * total // self.shards
            left_counts = sample_hypergeometric(
                counts, capacity, np.random.default_rng([self.seed, start, end])
            )
            if shard < mid:
                counts, end = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                start = mid
        return offsets, counts


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This takes a Bernoulli sample and then corrects
    the small surplus or shortfall by uniform sampling, which is exact at any size.
    """
    sampled_counts = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    shortfall = sample_size - int(sampled_counts.sum())
    pool = counts - sampled_counts if shortfall > 0 else sampled_counts
    items = rng.choice(int(pool.sum()), abs(shortfall), replace=False)
    categories = np.searchsorted(np.cumsum(pool), items, side="right")
    return sampled_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(counts)
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Evaluate a keyed permutation of ``range(size)`` at each index without materializing it.

    Uses a Feistel network with cycle walking: it is reapplied until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            left, right, key = (
                right,
                left ^ (splitmix64(right ^ key) & mask),
                splitmix64(key),
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
