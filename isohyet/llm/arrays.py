"""Vectorized word and character n-gram extraction for batches of texts, using flat NumPy arrays.

Each flat array is paired with ``bounds`` offsets: the values of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_bounds(counts: Collection[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges with the given starts, element counts and step into one array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = bounds[1:] > bounds[:-1]
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * 0x9E3779B97F4A7C15 + second)


def build_normalization_table(
    separators: Iterable[int], lower_case: bool = True
) -> bytes:
    """Build a byte translation table that optionally lowercases A-Z, then maps separators to spaces."""
    separators, all_bytes = set(separators), bytes(range(256))
    return bytes(
        _SPACE if byte in separators else byte
        for byte in (all_bytes.lower() if lower_case else all_bytes)
    )


@dataclass(frozen=True)
class Words:
    """Word offsets into ``data``, the concatenated normalized texts. Text ``i`` starts at ``origins[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> "Words":
        """Split non-null texts on the bytes that the table maps to a space, which must include all whitespace."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).translate(normalization_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[0::2].copy()
        text_offsets = counts_to_bounds([len(text) + 1 for text in encoded]) + 1
        return cls(
            data,
            starts,
            edges[1::2],
            np.searchsorted(starts, text_offsets),
            text_offsets,
        )

    def between(self, first: int, end: int) -> list[bytes]:
        """Return the words from index ``first`` (inclusive) to ``end`` (exclusive)."""
        return self.data[self.starts[first] : self.ends[end - 1]].split()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        starts = concat_ranges(self.starts[long_words] + 8, extra_chunks, 8)
        np.add.at(hashes, word_idx, hash_chunks(starts, self.ends[word_idx] - starts))
        return hashes


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of non-null texts, each padded with a space on both sides."""
    padded = [f" {text} " for text in texts.to_pylist()]
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), counts_to_bounds(
        [len(text) for text in padded]
    )


def ngram_buckets(
    points: np.ndarray, bounds: np.ndarray, orders: Collection[int], bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each character.

    N-grams that would run past the end of their text go to the sentinel bucket ``2**bits``.
    """
    state = np.zeros(len(points), np.uint32)
    for order in range(1, max(orders) + 1):
        next_points = points[order - 1 :]
        state ^= state >> 15
        state[: len(next_points)] += next_points
        state *= 0x9E3779B1
        if order in orders:
            buckets = (state >> (32 - bits)).astype(np.intp)
            buckets[np.maximum(bounds[1:, None] - np.arange(1, order), 0)] = 2**bits
            yield buckets
