"""Detect and remove benchmark contamination in training text.

Benchmark items are indexed in a generalized suffix automaton, which is broadcast so that documents can be scanned
without a shuffle. Each automaton holds at most ``block_words`` words. A larger benchmark needs one document scan
per block; only the matches from earlier scans are materialized and joined into the final scan.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import Words, chain, build_normalization_table
from isohyet.llm.frames import with_arrow_columns, text_or_empty, temp_column_name
from isohyet.llm.suffix_automaton import Item, SuffixAutomaton
from isohyet.operators.frames import union_by_name
from isohyet.sources.scratch import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
_NORMALIZATION_TABLE = build_normalization_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
# Placeholder for a removed span. It counts as a word, so the surrounding words cannot form a new match.
ELLIPSIS = "…"
_LEAK_SCHEMA = (
    "n_words long, n_hit long, longest_match long, spans array<struct<start: long, end: long>>, "
    "item_ids array<string>, clean_text string"
)


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it has at least ``min_words`` words or covers at least ``item_coverage`` of its item."""

    min_words: int = 10
    item_coverage: float = 1.0
    block_words: int = 1_000_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_words <= self.block_words and 0 < self.item_coverage <= 1
        ):
            raise ValueError(
                "min_words must be from 1 to block_words, and item_coverage above 0 and at most 1."
            )

    def window(self, item_words: int) -> int:
        """Return the minimum match length, in words, that counts as a leak for an item of this size."""
        return min(
            self.min_words, math.ceil(Fraction(str(self.item_coverage)) * item_words)
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``items``, a table of ``item_id`` and ``text``.

    ``spans`` holds the leaked word index ranges ``[start, end)``, ``n_hit`` the leaked word count and ``n_words``
    the total word count. ``longest_match`` is the length of the longest single-item match ending in a leak,
    ``item_ids`` the leaked item ids as sorted strings, and ``clean_text`` the text with spans replaced by ellipses.

    Null texts have no words and stay null, and texts are never truncated. Rows are evaluated independently, so
    duplicate rows get identical results. Items without words are ignored, items with a null id are matched but not
    listed, and duplicate ids are listed once. Either table may be empty. Existing output columns are overwritten.
    """
    sc = documents.sparkSession.sparkContext
    # Include the id in the digest so that duplicate texts do not skew the join.
    digest = F.sha2(F.concat_ws(" ", F.xxhash64(key), text_or_empty(text)), 256)
    blocks = _blocks(items, thresholds)
    block, prior_dfs = next(blocks), []
    for next_block in blocks:
        index = sc.broadcast(_build_index(block))
        leaks_df = _scan_documents(
            documents.select(F.col(text).alias("text"), digest.alias("digest")),
            index,
            "text",
            F.lit(None),
        )
        leaks_df = leaks_df.filter(F.col("n_hit") > 0).select(
            "digest", "longest_match", "spans", "item_ids"
        )
        prior_dfs.append(materialize(leaks_df.dropDuplicates(["digest"]), "leaks"))
        index.destroy()
        block = next_block
    index = sc.broadcast(_build_index(block))
    if not prior_dfs:
        return _scan_documents(documents, index, text, F.lit(None))

    join_key = temp_column_name()
    leaks_col = temp_column_name()
    by_digest = union_by_name(prior_dfs).groupBy(F.col("digest").alias(join_key))
    prior_leaks_df = by_digest.agg(
        F.collect_list(F.struct("longest_match", "spans", "item_ids")).alias(leaks_col)
    )
    return _scan_documents(
        documents.join(prior_leaks_df, digest == F.col(join_key), "left"),
        index,
        text,
        F.col(leaks_col),
    ).drop(join_key, leaks_col)


def remove_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_leaked_fraction: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_leaks``, and drop rows with more than ``max_leaked_fraction`` of words leaked.

    Rows without leaks, including null and empty texts, and all other columns are left unchanged.
    """
    packed_df = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    retained_df = find_leaks(packed_df, items, thresholds, f"row.{key}").filter(
        F.col("n_hit") <= max_leaked_fraction * F.col("n_words")
    )
    return retained_df.select(
        F.col("row").withField(text, F.col("clean_text")).alias("row")
    ).select("row.*")


def _blocks(items: DataFrame, thresholds: LeakThresholds) -> Iterator[list[Item]]:
    """Yield at least one block of items. Oversized items are split into chunks overlapping by ``window - 1`` words."""
    block = []
    remaining_capacity = thresholds.block_words
    for item_id, text in items.select(
        F.col("item_id").cast("string"), text_or_empty("text")
    ).toLocalIterator():
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        window = thresholds.window(len(words))
        for start in range(
            0, len(words) - max(window, 1) + 1, thresholds.block_words - window + 1
        ):
            chunk = words[start : start + thresholds.block_words]
            if len(chunk) > remaining_capacity:
                yield block
                block = []
                remaining_capacity = thresholds.block_words
            block.append(Item(item_id, chunk, window))
            remaining_capacity -= len(chunk)
    yield block


def _build_index(block: Sequence[Item]) -> tuple[dict, dict]:
    """Build the automaton and prefilter as plain dicts, which workers can deserialize without this package."""
    return vars(SuffixAutomaton.of(block)), vars(_Sieve.of(block))


@dataclass(frozen=True)
class _Sieve:
    """A vectorized, hash-based prefilter that skips text where no match can reach the minimum length.

    A match cannot span a bigram that appears in no item. Hash collisions can cause false positives, but never
    false negatives.
    """

    adjacent: np.ndarray
    shortest_window: np.ndarray

    @classmethod
    def of(cls, items: Sequence[Item]) -> "_Sieve":
        words = Words.of(
            pa.array([b" ".join(item.words) for item in items], pa.large_binary()),
            _NORMALIZATION_TABLE,
        )
        hashes = words.hashes()
        size = 2 ** (8 * len(hashes)).bit_length()
        prefilter = cls(np.zeros(size, bool), np.full(size, 255, np.uint8))
        prefilter.adjacent[prefilter._cells(chain(hashes[:-1], hashes[1:]))] = True
        windows = np.array([min(item.window, 255) for item in items], np.uint8)
        np.minimum.at(
            prefilter.shortest_window,
            prefilter._cells(hashes),
            np.repeat(windows, np.diff(words.bounds)),
        )
        return prefilter

    def stretches(self, words: Words) -> Iterable[tuple[int, int, int]]:
        """Return the text index and the start and end word indices of each span that may contain a leak."""
        hashes = words.hashes()
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[self._cells(chain(hashes[:-1], hashes[1:]))]
        is_boundary[words.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        is_candidate = np.diff(offsets) >= np.minimum.reduceat(
            self.shortest_window[self._cells(hashes)], offsets[:-1]
        )
        starts = offsets[:-1][is_candidate]
        ends = offsets[1:][is_candidate]
        return zip(
            (np.searchsorted(words.bounds, starts, "right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self.adjacent) - 1)).view(np.int64)


@dataclass
class _LeakAccumulator:
    """Accumulates the leaks found in one document."""

    longest_match: int = 0
    windows: list[tuple[int, int]] = field(default_factory=list)
    names: set[str | None] = field(default_factory=set)

    def add(
        self,
        match_length: int,
        windows: Iterable[tuple[int, int]],
        item_ids: Iterable[str | None],
    ) -> None:
        self.longest_match = max(self.longest_match, match_length)
        self.windows.extend(windows)
        self.names.update(item_ids)

    def spans(self) -> list[tuple[int, int]]:
        merged = []
        for start, end in sorted(self.windows):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged


def _scan_documents(
    documents: DataFrame, index: Broadcast, text: str, known: Column
) -> DataFrame:
    original_col = temp_column_name()
    scanned_df = documents.withColumn(original_col, F.col(text))
    scanned_df = with_arrow_columns(
        scanned_df,
        partial(_find_batch_leaks, index),
        _LEAK_SCHEMA,
        text_or_empty(text),
        known,
    )
    return scanned_df.withColumn(
        "clean_text", F.coalesce("clean_text", original_col)
    ).drop(original_col)


def _find_batch_leaks(index: Broadcast, texts: pa.Array, known: pa.Array) -> tuple:
    automaton = SuffixAutomaton(**index.value[0])
    prefilter = _Sieve(**index.value[1])
    words = Words.of(texts, _NORMALIZATION_TABLE)
    accumulators = [_LeakAccumulator() for _ in range(len(texts))]
    for acc, prior_leaks in zip(accumulators, known.to_pylist()):
        for leak in prior_leaks or ():
            acc.add(
                leak["longest_match"],
                ((span["start"], span["end"]) for span in leak["spans"]),
                leak["item_ids"],
            )
    for row, start, end in prefilter.stretches(words):
        offset = start - words.bounds[row].item()
        for hit in automaton.occurrences(words.between(start, end)):
            accumulators[row].add(
                hit.match_length,
                [(offset + hit.end - hit.window, offset + hit.end)],
                hit.names,
            )
    spans = [acc.spans() for acc in accumulators]
    return (
        np.diff(words.bounds),
        [sum(end - start for start, end in row_spans) for row_spans in spans],
        [acc.longest_match for acc in accumulators],
        spans,
        [sorted(acc.names - {None}) for acc in accumulators],
        [
            (
                _remove_spans(row_spans, texts[row].as_py().encode(), words, row)
                if row_spans
                else None
            )
            for row, row_spans in enumerate(spans)
        ],
    )


def _remove_spans(
    spans: Sequence[tuple[int, int]], text: bytes, words: Words, row: int
) -> str:
    starts, ends = (np.array(spans) + words.bounds[row]).T
    byte_ends = words.ends[ends - 1] - words.origins[row]
    byte_starts = words.starts[starts] - words.origins[row]
    return ELLIPSIS.join(
        text[start:stop].decode()
        for start, stop in zip([0, *byte_ends], [*byte_starts, len(text)])
    )
