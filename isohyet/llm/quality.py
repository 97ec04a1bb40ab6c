"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., "Bag of tricks", 2016).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. Each document's embeddings are
averaged and passed to a softmax layer. Case and punctuation are preserved because they are strong quality signals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from isohyet.llm.arrays import (
    WHITESPACE,
    Words,
    chain,
    code_points,
    build_normalization_table,
    ngram_buckets,
    segment_sums,
)
from isohyet.llm.frames import with_arrow_columns, slices, text_or_empty
from isohyet.llm.samples import labelled_sample

_BUCKET_BITS = 18
# Two reserved buckets follow the hash buckets: one for end of text, and one shared by all repeated-word bigrams.
_END = 2**_BUCKET_BITS
_REPEAT = 2**_BUCKET_BITS + 1
_CHAR_ORDERS = (2, 4)
_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE, lower_case=False)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    The sample is capped at ``max_rows`` distinct texts and ``max_bytes`` in total. Training runs for ``epochs``
    epochs, or more if needed to reach ``min_steps`` steps.
    """

    max_rows: int = 10_000
    max_bytes: int = 16 * 2**20
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings, plus the softmax layer's weights (dimensions x classes) and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train by stochastic gradient descent on a bounded ``labelled_sample``. Without labels, all scores are 0.5."""
    sample = labelled_sample(
        documents, labels, label, config.max_rows, config.max_bytes, key, text
    )
    sample = sample.toArrow().sort_by("draw")
    texts = sample["text"].combine_chunks()
    bags = [
        bag
        for batch_slice in slices(texts)
        for bag in _iter_feature_bags(texts[batch_slice])
    ]
    return _train_sgd(bags, sample["label"].to_pylist(), config)


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Null text is treated as empty, and texts are never truncated. Rows are scored independently, so duplicate rows
    get the same score and empty input returns no rows.
    """
    # Averaging and the output layer are both linear, so precompute and broadcast the per-bucket logits (2 MiB).
    logits = documents.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray((model.embeddings @ model.output).T)
    )
    return with_arrow_columns(
        documents,
        partial(_score_batch, logits, model.bias),
        "score double",
        text_or_empty(text),
    )


def _extract_features(
    texts: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the bucket ids, per-text bounds and per-text averaging weights for each feature group.

    Groups are weighted equally so that the more numerous character n-grams do not dominate the word features.
    """
    words = Words.of(texts, _NORMALIZATION_TABLE)
    hashes = words.hashes()
    next_hashes = np.roll(hashes, -1)
    bigrams = np.where(
        hashes == next_hashes, _REPEAT, _hashes_to_buckets(chain(hashes, next_hashes))
    )
    bigrams[words.bounds[words.bounds > 0] - 1] = _END
    chars, char_bounds = code_points(texts)
    groups = [(_hashes_to_buckets(hashes), words.bounds), (bigrams, words.bounds)]
    groups += [
        (buckets, char_bounds)
        for buckets in ngram_buckets(chars, char_bounds, _CHAR_ORDERS, _BUCKET_BITS)
    ]
    return [
        (buckets, bounds, 1 / (len(groups) * np.maximum(np.diff(bounds), 1)))
        for buckets, bounds in groups
    ]


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _score_batch(
    logits: Broadcast, bias: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray]:
    doc_logits = np.repeat(bias[:, None].astype(np.float64), len(texts), axis=1)
    for buckets, bounds, weights in _extract_features(texts):
        doc_logits += [
            segment_sums(class_logits.take(buckets), bounds) * weights
            for class_logits in logits.value
        ]
    return (_softmax(doc_logits)[1],)


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their averaging weights."""
    groups = _extract_features(texts)
    for row in range(len(texts)):
        row_buckets = [
            buckets[bounds[row] : bounds[row + 1]] for buckets, bounds, _ in groups
        ]
        weights = np.repeat(
            [weights[row] for _, _, weights in groups],
            [len(buckets) for buckets in row_buckets],
        )
        unique_buckets, inverse = np.unique(
            np.concatenate(row_buckets).astype(np.int32), return_inverse=True
        )
        yield unique_buckets, np.bincount(inverse, weights).astype(np.float32)


def _train_sgd(
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    config: TrainingConfig,
) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    # Zero-initialize the embeddings so that features unseen in training contribute nothing.
    embeddings = np.zeros((_REPEAT + 1, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    epochs = max(config.epochs, -(-config.min_steps // max(len(bags), 1)))
    order = [row for _ in range(epochs) for row in rng.permutation(len(bags)).tolist()]
    for step, row in enumerate(order):
        learning_rate = config.learning_rate * (1 - step / len(order))
        buckets, weights = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        error = _softmax(doc_embedding @ output + bias)
        error[labels[row]] -= 1
        # Normalize the update so that the document embedding moves equally far for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            weights, learning_rate / (weights @ weights) * (output @ error)
        )
        output -= (
            learning_rate
            / (1 + doc_embedding @ doc_embedding)
            * np.outer(doc_embedding, error)
        )
        bias -= learning_rate * error
    return QualityModel(embeddings, output, bias)
