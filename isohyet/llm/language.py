"""Language identification with support for multilingual documents.

Each text is split into short segments, which are scored under every language's character n-gram model.
Expectation-maximization finds the maximum likelihood mixture of languages over the segments, and a language
stays in the mixture only if it raises the likelihood by more than a penalty (after Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", 2014).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import (
    counts_to_bounds,
    code_points,
    ngram_buckets,
    concat_ranges,
    segment_sums,
)
from isohyet.llm.frames import with_arrow_columns, slices, text_or_empty

UNDETERMINED = "und"
# The model takes 1 MiB per language, regardless of corpus size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 18
_ORDERS = (1, 2, 4)
_SMOOTHING = 0.02

_SEGMENT_CHARS = 32
# Each character is part of several n-grams, so their sum overstates the evidence by about this factor.
_OVERLAP = 4.0
_EM_STEPS = 12
_EPSILON = 1e-30
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language codes and the log probability of every n-gram bucket for each language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def fit_languages(
    documents: DataFrame, language_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Fit an n-gram model on labeled rows that contain a letter. The model is empty if there are no such rows.

    Each task emits one partial sum per language and bucket, so a dominant language does not cause skew.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labeled_df = documents.select(
        text_or_empty(text_col).alias("text"),
        F.col(language_col).cast("string").alias("lang"),
    )
    labeled_df = labeled_df.filter(F.isnotnull("lang"))
    languages = sorted(
        row.lang
        for row in labeled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_col} holds more than {MAX_LANGUAGES} languages."
        )
    partial_counts = labeled_df.filter(F.col("text").rlike(r"\p{L}")).mapInArrow(
        partial(_count_ngrams, languages, _build_letter_table()),
        "language int, bucket int, uses long",
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "uses"
    ].to_numpy()

    has_ngrams = counts.any(axis=1)
    frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / 2**_BUCKET_BITS
    )
    # The extra bucket holds n-grams truncated by the end of a text, and scores the same for every language.
    return LanguageModel(
        [lang for lang, observed in zip(languages, has_ngrams) if observed],
        np.pad(log_probabilities, ((0, 0), (0, 1))),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 8.0,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's ``languages`` with their shares in descending order, and the top language as ``lang_pred``.

    Each additional language must raise the log likelihood by ``penalty`` plus half the log of the segment count.
    ``score`` is the top language's share times the probability that this share is labeled correctly.
    Ties go to the language code that sorts first. Null texts, texts without letters, and all texts under an empty model
    get ``und`` with score 0. Texts are never truncated, and rows are scored independently, so duplicate rows get
    the same result and empty input returns no rows. Existing columns with the output names are overwritten.
    """
    tables = documents.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, _build_letter_table())
    )
    output_schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    identify = partial(_identify_batch, list(model.languages), tables, penalty)
    return with_arrow_columns(
        documents, identify, output_schema, text_or_empty(text_col)
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Map each code point in the first three Unicode planes to lowercase if it is a letter or mark, else to a space."""
    characters = map(chr, range(0x30000))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return np.fromiter(map(ord, normalized), np.uint32)


def _extract_ngrams(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram buckets and per-text bounds, after collapsing runs of non-letters to a single space."""
    points, bounds = code_points(texts)
    points = letter_table.take(points, mode="clip")
    keep_mask = points != _SPACE
    keep_mask[1:] |= points[:-1] != _SPACE
    keep_mask[bounds[:-1]] = True
    bounds = counts_to_bounds(segment_sums(keep_mask, bounds))
    return list(ngram_buckets(points[keep_mask], bounds, _ORDERS, _BUCKET_BITS)), bounds


def _count_ngrams(
    languages: Sequence[str],
    letter_table: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts_by_language = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_language.setdefault(
                languages.index(lang), np.zeros(2**_BUCKET_BITS + 1, np.int64)
            )
            for chunk in slices(texts):
                for buckets in _extract_ngrams(texts[chunk], letter_table)[0]:
                    np.add.at(counts, buckets, 1)
    for lang_index, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts[:-1]).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(nonzero, lang_index),
                "bucket": nonzero,
                "uses": counts[nonzero],
            }
        )


def _identify_batch(
    languages: Sequence[str], tables: Broadcast, penalty: float, texts: pa.Array
) -> tuple[list, ...]:
    predictions = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    mixtures = [[]] * len(texts)
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    )
    if languages and len(rows):
        log_likelihoods, counts = _segment_likelihoods(texts.take(rows), *tables.value)
        shares = _select_mixtures(
            np.maximum(np.exp(log_likelihoods), _EPSILON), counts, penalty
        )
        for row, row_shares, confidence in zip(
            rows, shares.T.tolist(), _confidence_scores(log_likelihoods, counts, shares)
        ):
            mixtures[row] = sorted(
                (pair for pair in zip(languages, row_shares) if pair[1]),
                key=lambda pair: -pair[1],
            )
            predictions[row], scores[row] = mixtures[row][0][0], min(
                mixtures[row][0][1] * confidence, 1.0
            )
    return predictions, scores, mixtures


def _segment_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log likelihoods by language and segment, relative to the segment maximum, and per-text segment counts."""
    ngrams, bounds = _extract_ngrams(texts, letter_table)
    counts = np.maximum(np.diff(bounds) // _SEGMENT_CHARS, 1)
    starts = concat_ranges(bounds[:-1], counts, _SEGMENT_CHARS)
    totals = [
        np.add.reduceat(sum(table.take(buckets) for buckets in ngrams), starts)
        for table in log_probabilities
    ]
    totals = np.array(totals, np.float64) / _OVERLAP
    return totals - totals.max(axis=0), counts


def _select_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the shares by language and text that maximize the penalized likelihood.

    Candidates are the top k languages of the unconstrained mixture, for increasing k. That mixture's likelihood is an
    upper bound, so the search stops early for a text once the bound cannot offset the penalty for another language.
    """
    unconstrained_shares, upper_bound = _fit_mixtures(
        likelihoods, counts, np.ones((len(likelihoods), len(counts)), bool)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    cost = penalty + np.log(counts) / 2
    shares, best_scores = _fit_mixtures(likelihoods, counts, ranks == 0, steps=1)
    for extra_count in range(1, len(likelihoods)):
        can_improve = upper_bound - extra_count * cost > best_scores
        if not can_improve.any():
            break
        segments = likelihoods[:, np.repeat(can_improve, counts)]
        candidate_shares, scores = _fit_mixtures(
            segments, counts[can_improve], ranks[:, can_improve] <= extra_count
        )
        scores -= extra_count * cost[can_improve]
        shares[:, can_improve] = np.where(
            scores > best_scores[can_improve], candidate_shares, shares[:, can_improve]
        )
        best_scores[can_improve] = np.maximum(scores, best_scores[can_improve])
    return shares


def _fit_mixtures(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    allowed: np.ndarray,
    steps: int = _EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized expectation-maximization, returning each text's allowed language shares and log likelihood."""
    starts = counts_to_bounds(counts)[:-1]
    shares = allowed / allowed.sum(axis=0)
    for _ in range(steps):
        joint = likelihoods * np.repeat(shares, counts, axis=1)
        evidence = joint.sum(axis=0)
        shares = (
            np.maximum(
                np.add.reduceat(joint / evidence, starts, axis=1) / counts, _EPSILON
            )
            * allowed
        )
    return shares, np.add.reduceat(np.log(evidence), starts)


def _confidence_scores(
    log_likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> list[float]:
    """Return the posterior probability of each text's top language, given the segments attributed to it."""
    top_lang = shares.argmax(axis=0)
    joint = np.maximum(np.exp(log_likelihoods), _EPSILON) * np.repeat(
        shares, counts, axis=1
    )
    responsibilities = joint[
        np.repeat(top_lang, counts), np.arange(joint.shape[1])
    ] / joint.sum(axis=0)
    totals = np.add.reduceat(
        log_likelihoods * responsibilities, counts_to_bounds(counts)[:-1], axis=1
    )
    odds = np.exp(totals - totals.max(axis=0))
    return (odds[top_lang, np.arange(len(top_lang))] / odds.sum(axis=0)).tolist()
