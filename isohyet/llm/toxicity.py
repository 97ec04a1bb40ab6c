"""Toxicity scoring based on clauses accepted by a weighted finite-state grammar.

The weights on a clause's path sum to the log odds that it is abusive, and a document's score is the probability
that any of its clauses is (noisy-OR). Training on labelled documents adds insults missing from the seed lexicon,
in any language, and fits all weights using their defaults as a prior.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from isohyet.llm.abuse_grammar import (
    INSULT,
    LEXICON,
    WEIGHTS,
    ClauseMatcher,
    normalize_text,
    tokenize,
)
from isohyet.llm.frames import with_arrow_columns, text_or_empty
from isohyet.llm.samples import labelled_sample
from isohyet.sources.scratch import staged

# Baseline log odds applied to every document, to account for toxicity that the grammar does not detect.
_BACKGROUND = "background"
_DEFAULT_WEIGHTS = {**WEIGHTS, _BACKGROUND: -4.0}

_STEM_LENGTHS = range(3, 9)
_MAX_CANDIDATES = 20_000
# Approximate precision and minimum log-likelihood gain required of a learned insult.
_TERM_PRECISION = 0.9
_MIN_EVIDENCE = 5.0
# Strength of the L2 regularization toward the default weights, and the AdaGrad step count and learning rate.
_PRIOR_STRENGTH = 0.5
_FIT_STEPS, _FIT_RATE = 400, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Maps lexicon entries to word classes and weight names to log odds. The defaults work without training."""

    lexicon: Mapping[str, str] = field(default_factory=LEXICON.copy)
    weights: Mapping[str, float] = field(default_factory=_DEFAULT_WEIGHTS.copy)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 64 * 2**20,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on at most ``max_rows`` distinct labelled texts and ``max_bytes`` in total (see ``labelled_sample``).

    Returns the default model unless the sample contains both toxic and clean texts.
    """
    with staged(
        labelled_sample(documents, labels, label, max_rows, max_bytes, key, text),
        "sample",
    ) as sample:
        toxic_rate = sample.agg(F.avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return ToxicityModel()
        lexicon = dict.fromkeys(_learn_insults(sample, toxic_rate), INSULT) | LEXICON
        match_clauses = partial(_clause_weights, ClauseMatcher(lexicon))
        examples = with_arrow_columns(
            sample, match_clauses, "clauses array<array<string>>", F.col("text")
        )
        return ToxicityModel(
            lexicon,
            _fit_weights(sorted(examples.select("draw", "label", "clauses").collect())),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel | None = None, text: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1), ``matched_clauses`` (a count) and ``worst_clause`` (lowercased).

    Texts with no match, including null and empty ones, get the model's small background score and a null clause.
    Ties for the highest-scoring clause go to the first. Texts are never truncated. Rows are scored independently,
    so duplicate rows get the same result and empty input returns no rows.
    """
    model = model or ToxicityModel()
    score_fn = partial(
        _score_batch,
        ClauseMatcher(model.lexicon),
        _DEFAULT_WEIGHTS | dict(model.weights),
    )
    return with_arrow_columns(
        documents,
        score_fn,
        "score double, matched_clauses int, worst_clause string",
        text_or_empty(text),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with their original columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_toxicity(packed, model).filter(F.col("score") < threshold).select("row.*")
    )


def _score_batch(
    matcher: ClauseMatcher, weights: Mapping[str, float], texts: pa.Array
) -> tuple[list, list, list]:
    scores, match_counts, worst_clauses = [], [], []
    for text in texts.to_pylist():
        matches = list(matcher.matches(text))
        log_odds = [
            sum(weights.get(name, 0.0) for name in names) for _, names in matches
        ]
        scores.append(
            -math.expm1(-np.logaddexp(0, [weights[_BACKGROUND], *log_odds]).sum())
        )
        match_counts.append(len(matches))
        worst_clauses.append(matches[np.argmax(log_odds)][0] if matches else None)
    return scores, match_counts, worst_clauses


def _clause_weights(matcher: ClauseMatcher, texts: pa.Array) -> tuple[list]:
    return (
        [
            [(_BACKGROUND,), *(names for _, names in matcher.matches(text))]
            for text in texts.to_pylist()
        ],
    )


def _learn_insults(sample: DataFrame, toxic_rate: float) -> list[str]:
    """Greedily select the words and stems that best predict the toxic label.

    Each selection halves the weight of the toxic texts it covers. This excludes rare words that merely co-occur
    with an insult, such as those in a toxic text with many near-duplicates. Covered texts have zero weight for a
    shorter or longer form of the same word, so stems are no more general than the data supports.
    """
    precision = toxic_rate + _TERM_PRECISION * (1 - toxic_rate)
    reward = math.log(precision / toxic_rate)
    penalty = math.log((1 - toxic_rate) / (1 - precision))
    candidates = (
        sample.mapInArrow(_count_entries, "entry string, clean long, toxic array<long>")
        .repartition("entry")
        .groupBy("entry")
        .agg(
            F.sum("clean").alias("clean"),
            F.flatten(F.collect_list("toxic")).alias("toxic"),
        )
        .withColumn("evidence", reward * F.size("toxic") - penalty * F.col("clean"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "entry")
        .limit(_MAX_CANDIDATES)
    )
    # Break ties by preferring whole words over stems, then longer entries over shorter ones.
    heap = [
        (-row.evidence, row.entry.endswith("*"), -len(row.entry), row)
        for row in candidates.collect()
    ]
    heapq.heapify(heap)
    covered_by, selected = defaultdict(list), []
    while heap:
        _, *tiebreakers, row = heapq.heappop(heap)
        stem = row.entry.removesuffix("*")
        variants = {
            entry
            for entry in selected
            if entry.startswith(stem) or stem.startswith(entry.removesuffix("*"))
        }
        support = math.fsum(
            0.5 ** len(covered_by[text_hash])
            for text_hash in row.toxic
            if variants.isdisjoint(covered_by[text_hash])
        )
        evidence = reward * support - penalty * row.clean
        if evidence < _MIN_EVIDENCE:
            continue
        if heap and (-evidence, *tiebreakers, row) > heap[0]:
            heapq.heappush(heap, (-evidence, *tiebreakers, row))
        else:
            selected.append(row.entry)
            for text_hash in row.toxic:
                covered_by[text_hash].append(row.entry)
    return selected


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and stem in a batch, yield the count of clean texts and the hashes of toxic texts containing it."""
    schema = pa.schema(
        {"entry": pa.string(), "clean": pa.int64(), "toxic": pa.list_(pa.int64())}
    )
    for batch in batches:
        clean_counts, toxic_hashes = Counter(), defaultdict(list)
        for row in batch.to_pylist():
            words = set(tokenize(normalize_text(row["text"])))
            entries = words | {
                word[:length] + "*"
                for length in _STEM_LENGTHS
                for word in words
                if len(word) >= length
            }
            if row["label"]:
                for entry in entries:
                    toxic_hashes[entry].append(row["draw"])
            else:
                clean_counts.update(entries)
        seen = list(clean_counts.keys() | toxic_hashes.keys())
        yield pa.record_batch(
            [
                seen,
                [clean_counts[entry] for entry in seen],
                list(map(toxic_hashes.get, seen)),
            ],
            schema=schema,
        )


def _fit_weights(examples: Sequence[Row]) -> dict[str, float]:
    """Fit MAP weights with AdaGrad under a noisy-OR model: a text is toxic if and only if any of its clauses is."""
    clauses = [clause for example in examples for clause in example.clauses]
    names, weight_indices = np.unique(
        np.array([name for clause in clauses for name in clause], object),
        return_inverse=True,
    )
    clause_indices = np.repeat(
        np.arange(len(clauses)), [len(clause) for clause in clauses]
    )
    text_indices = np.repeat(
        np.arange(len(examples)), [len(example.clauses) for example in examples]
    )
    is_toxic = np.array([example.label == 1 for example in examples])

    defaults = np.array([_DEFAULT_WEIGHTS.get(name, 0.0) for name in names])
    weights = defaults.copy()
    squared_grad_sums = np.full(len(names), 1e-2)
    for _ in range(_FIT_STEPS):
        clause_hazards = np.logaddexp(
            0, np.bincount(clause_indices, weights[weight_indices])
        )
        text_hazards = np.clip(np.bincount(text_indices, clause_hazards), 1e-9, 50)
        clause_grads = np.where(is_toxic, -1 / np.expm1(text_hazards), 1)[
            text_indices
        ] * -np.expm1(-clause_hazards)
        gradient = np.bincount(
            weight_indices, clause_grads[clause_indices]
        ) + _PRIOR_STRENGTH * (weights - defaults)
        squared_grad_sums += gradient**2
        weights -= _FIT_RATE * gradient / np.sqrt(squared_grad_sums)
    return _DEFAULT_WEIGHTS | dict(zip(names, weights.tolist()))
