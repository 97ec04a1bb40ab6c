"""Vectorized word shingling for batches of texts.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width
produces a single shingle containing all its words, and a text without words produces none.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from isohyet.llm.arrays import (
    WHITESPACE,
    Words,
    counts_to_bounds,
    chain,
    build_normalization_table,
    concat_ranges,
    segment_sums,
)

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, encoded as integers."""

    values: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of one set with each of the others. Requires sets from ``encode_shingles``."""
        shingles = self.values[self.bounds[index] : self.bounds[index + 1]]
        sizes = self.sizes[other_indices]
        self._marks[shingles] = True
        shared_counts = segment_sums(
            self._marks[self.values[concat_ranges(self.bounds[other_indices], sizes)]],
            counts_to_bounds(sizes),
        )
        self._marks[shingles] = False
        return shared_counts

    def shared_between(self, indices: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Count each given set's shingles that also occur in another group. Requires sets from ``encode_shingles``."""
        sizes = self.sizes[indices]
        shingles = self.values[concat_ranges(self.bounds[indices], sizes)]
        shingle_groups = np.repeat(group_ids, sizes)
        self._any_holder[shingles] = shingle_groups
        self._marks[shingles[self._any_holder[shingles] != shingle_groups]] = True
        shared_counts = segment_sums(self._marks[shingles], counts_to_bounds(sizes))
        self._marks[shingles] = False
        return shared_counts

    @cached_property
    def _marks(self) -> np.ndarray:
        return np.zeros(self.values.max(initial=0) + 1, bool)

    @cached_property
    def _any_holder(self) -> np.ndarray:
        return np.zeros(len(self._marks), np.int64)


def split_words(texts: pa.Array) -> Words:
    """Split texts into normalized words for shingling."""
    return Words.of(texts, _NORMALIZATION_TABLE)


def hash_shingles(words: Words, width: int) -> ShingleSets:
    """Return shingles as 64-bit hashes that are consistent across tasks."""
    return _build_shingle_sets(words.hashes(), words.bounds, width, chain)


def encode_shingles(words: Words, width: int) -> ShingleSets:
    """Dictionary-encode shingles as small, collision-free ids that are valid only within this batch."""
    word_ids = _dictionary_encode(pa.array(words.data.split(), pa.large_binary())) + 1
    base = len(word_ids) + 1
    return _build_shingle_sets(
        word_ids,
        words.bounds,
        width,
        lambda prefix_ids, next_ids: _dictionary_encode(
            pa.array(prefix_ids * base + next_ids)
        ),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_shingle_sets(
    words: np.ndarray,
    word_bounds: np.ndarray,
    width: int,
    combine: Callable[..., np.ndarray],
) -> ShingleSets:
    word_counts = np.diff(word_bounds)
    # Zero-pad short texts to the shingle width.
    padded_bounds = counts_to_bounds(np.maximum(word_counts, width))
    padded = np.zeros(padded_bounds[-1] + width, words.dtype)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = words
    shingles = padded[: padded_bounds[-1]]
    for offset in range(1, width):
        shingles = combine(shingles, padded[offset : offset + padded_bounds[-1]])

    counts = np.where(word_counts > 0, np.diff(padded_bounds) - width + 1, 0)
    shingles = shingles[concat_ranges(padded_bounds[:-1], counts)]
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[bounds[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[is_first], counts_to_bounds(segment_sums(is_first, bounds))
    )
