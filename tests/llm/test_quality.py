"""Tests for the quality classifier, using synthetic low-quality text and held-out documents."""

import random

import pytest

from isohyet.llm import queries
from isohyet.llm.quality import fit_quality, score_quality
from tests.comparison import to_tuples
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    make_documents_df,
    get_holdout_predictions,
    make_documents_from_texts,
    make_random_words,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_example_texts(seed: int, num_pairs: int) -> list[str]:
    """Return clean texts at even indices and low-quality texts (all-caps or repetitive) at odd indices."""
    rng, texts = random.Random(seed), []
    for _ in range(num_pairs):
        low_quality_words = rng.choice(
            [
                [f"{word.upper()}!!" for word in make_random_words(rng, 60)],
                sorted(make_random_words(rng, 6) * 10),
            ]
        )
        texts += [" ".join(make_random_words(rng, 60)), " ".join(low_quality_words)]
    return texts


@pytest.fixture(scope="module")
def model(spark):
    labels_df = table(
        [*((doc_id, 1 - doc_id % 2) for doc_id in range(121)), (121, None), (None, 0)],
        LABEL_SCHEMA,
    )
    return fit_quality(
        with_conflicting_columns(
            make_documents_from_texts([*make_example_texts(1, 60), None, ""])
        ),
        labels_df,
    )


def test_detects_unseen_low_quality_text(model):
    assert [
        score >= 0.7
        for score in collect_ordered_by_id(
            score_quality(make_documents_from_texts(make_example_texts(2, 30)), model),
            "score",
        )
    ] == [1, 0] * 30


def test_score_depends_only_on_full_text(model):
    clean_text, low_quality_text = make_example_texts(3, 1)
    mixed_text = " ".join([clean_text] * 100 + [low_quality_text] * 5000)
    documents_df = with_conflicting_columns(
        make_documents_df(
            [(20, clean_text), *EDGE_CASE_ROWS, (21, clean_text), (22, mixed_text)]
        )
    )
    scored_rows = to_tuples(score_quality(documents_df, model).select("text", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 3 and len(set(scored_rows)) == len(
        scores
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] and scores[mixed_text] < 0.5 < scores[clean_text]


def test_handles_empty_input(model):
    assert score_quality(make_documents_df(), model).isEmpty()
    assert collect_ordered_by_id(
        score_quality(
            make_documents_from_texts(["a"]),
            fit_quality(make_documents_df(), table([], LABEL_SCHEMA)),
        ),
        "score",
    ) == [0.5]


def test_query_is_accurate_on_holdout_set(spark, sample_dir):
    predictions = get_holdout_predictions(
        queries.quality_scores(spark, sample_dir), sample_dir, "quality"
    )
    assert sum(label == predicted for label, predicted in predictions) >= 0.97 * len(
        predictions
    )
