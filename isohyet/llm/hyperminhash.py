"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. A 16-bit register encodes the minimum hash of each bucket like a floating
point number: its count of leading zeros plus one, followed by the ten bits after its leading one. An empty bucket's
register is 0.
"""

import math
from itertools import pairwise

import numpy as np

from isohyet.llm.arrays import chain, mix64

BUCKETS = 256
MANTISSA_BITS = 10
# Number of hash bits that are compared, limited to what a double can represent exactly.
_VALUE_BITS = 53


def compute_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes."""
    set_count = len(bounds) - 1
    flat_indices = np.repeat(np.arange(set_count) * BUCKETS, np.diff(bounds)) + (
        hashes & (BUCKETS - 1)
    ).view(np.int64)
    min_hashes = np.full(set_count * BUCKETS, 2**_VALUE_BITS, np.uint64)
    np.minimum.at(min_hashes, flat_indices, hashes >> (64 - _VALUE_BITS))
    fraction, bit_length = np.frexp(np.maximum(min_hashes, 1))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    exponent = (_VALUE_BITS + 1 - bit_length).astype(np.uint16)
    return (exponent << MANTISSA_BITS | mantissa).reshape(set_count, BUCKETS)


class Banding:
    """Locality-sensitive hashing (LSH) bands for sketches.

    Two sets of the given similarity share no band key with a probability of at most about ``miss_rate``. Bands are
    as wide as that bound allows, which minimizes false positives.
    """

    def __init__(self, similarity: float, miss_rate: float):
        valid_widths = (
            width
            for width in range(1, 17)
            if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
        )
        self.width = max(valid_widths, default=1)
        self.count = BUCKETS // self.width
        random_keys = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            BUCKETS, BUCKETS
        )
        self._lenders = np.argsort(random_keys, axis=0).astype(np.uint8)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each sketch."""
        bands = self._densified(registers)[:, : self.count * self.width].reshape(
            -1, self.count, self.width
        )
        keys = np.arange(1, self.count + 1, dtype=np.uint64)
        for column in range(self.width):
            keys = chain(keys, bands[:, :, column])
        return keys.view(np.int64)

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first non-empty one in its fixed probe sequence (Shrivastava, 2017).

        Without densification, all short texts would collide on bands of empty registers. Each value is tagged with
        the index of its source bucket.
        """
        tagged = registers.astype(np.uint64) | np.arange(BUCKETS, dtype=np.uint64) << 16
        rows, buckets = np.nonzero(
            (registers == 0) & registers.any(axis=1, keepdims=True)
        )
        for probes in self._lenders:
            if not len(rows):
                break
            source_buckets = probes[buckets]
            found = registers[rows, source_buckets] > 0
            tagged[rows[found], buckets[found]] = tagged[
                rows[found], source_buckets[found]
            ]
            rows, buckets = rows[~found], buckets[~found]
        return tagged


class JaccardEstimator:
    """Estimates Jaccard similarity and rejects pairs whose estimate is too low to be explained by sampling error.

    A pair that does have the given similarity is rejected with a probability of at most ``miss_rate``.
    """

    def __init__(self, similarity: float, miss_rate: float):
        self._floors = np.array(
            [
                _min_match_fraction(used, similarity, miss_rate)
                for used in range(1, BUCKETS + 1)
            ]
        )
        self._loads = np.geomspace(1 / BUCKETS, 2**30, 400)
        # A bucket's minimum hash is approximately exponentially distributed. Between two powers of two, a register
        # distinguishes 2**MANTISSA_BITS equal intervals, and two independent minima collide if they share one.
        self._collision_rates = self._loads * sum(
            low
            / 2**MANTISSA_BITS
            * (np.exp(-self._loads * low) - np.exp(-self._loads * high))
            for high, low in pairwise(0.5 ** np.arange(_VALUE_BITS))
        )

    def expected_collisions(self, size: int, sizes: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets of the given sizes."""
        total = size + sizes
        rate = np.interp(total / BUCKETS, self._loads, self._collision_rates)
        return BUCKETS * (size / total) * (sizes / total) * rate

    def estimate(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a non-empty query set's estimated similarity to each candidate, and the number of buckets used."""
        is_filled = query > 0
        is_equal = candidates == query
        matches = (is_equal & is_filled).sum(axis=1, dtype=np.int16)
        used_buckets = BUCKETS - (is_equal & ~is_filled).sum(axis=1, dtype=np.int16)
        return (
            matches - self.expected_collisions(size, sizes)
        ) / used_buckets, used_buckets

    def may_reach(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that may reach the similarity threshold and need an exact comparison."""
        similarities, used_buckets = self.estimate(query, size, candidates, sizes)
        return similarities >= self._floors[used_buckets - 1]


def _min_match_fraction(trials: int, probability: float, miss_rate: float) -> float:
    """Return the fraction of successes just below the ``miss_rate`` quantile of a binomial distribution."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * probability**successes
            * (1 - probability) ** (trials - successes)
        )
        if cdf > miss_rate:
            return (successes - 0.5) / trials
    return (trials - 0.5) / trials
