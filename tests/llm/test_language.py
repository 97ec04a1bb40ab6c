"""Tests for language identification, using synthetic languages mixed in known proportions."""

import random

import pytest
from pyspark.sql import functions as F

from isohyet.llm import queries
from isohyet.llm.language import MAX_LANGUAGES, fit_languages, identify_languages
from tests.comparison import to_tuples
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    make_documents_df,
    make_documents_from_texts,
    table,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka ta ma lo ni su".split(),
    "bb": "sch ung ei ter ka lö".split(),
    "cc": "да не то ка".split(),
}
SCHEMA = "text string, lang string"


def make_language_text(language: str, num_chars: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_chars // 6)
    )[:num_chars]


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (make_language_text(language, 3000, seed), language)
        for language in SYLLABLES
        for seed in (1, 2)
    ]
    return fit_languages(
        with_conflicting_columns(
            table([*training_rows, (None, "aa"), ("123", "zz"), ("abc", None)], SCHEMA)
        )
    )


def test_estimates_proportions_and_omits_absent_languages(model):
    bilingual_text = f"{make_language_text('aa', 900)} {make_language_text('bb', 2100)}"
    text_with_foreign_word = (
        f"{make_language_text('aa', 1500)} schung {make_language_text('aa', 1500)}"
    )
    text_with_dominant_suffix = f"{make_language_text('aa', 100_000)} {make_language_text('bb', 200_000)} {make_language_text('cc', 700_000).upper()}"
    mixtures = collect_ordered_by_id(
        identify_languages(
            make_documents_from_texts(
                [bilingual_text, text_with_foreign_word, text_with_dominant_suffix]
            ),
            model,
        ),
        "languages",
    )
    expected = [{"bb": 0.7, "aa": 0.3}, {"aa": 1.0}, {"cc": 0.7, "bb": 0.2, "aa": 0.1}]
    for mixture, expected_shares in zip(mixtures, expected, strict=True):
        assert [component["lang"] for component in mixture] == list(expected_shares)
        assert [component["share"] for component in mixture] == pytest.approx(
            list(expected_shares.values()), abs=0.02
        )


def test_handles_edge_case_rows(model):
    assert model.languages == list(SYLLABLES)
    docs_df = with_conflicting_columns(
        make_documents_df([*EDGE_CASE_ROWS, (7, "12 ½ ?! 😀"), (8, "a")])
    )
    predictions = to_tuples(
        identify_languages(docs_df, model).select("text", "lang_pred", "score")
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and len(set(predictions)) == len(
        {text for text, *_ in predictions}
    )
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_breaks_ties_alphabetically_by_language_code(spark):
    tied_model = fit_languages(
        table([("same words", "b"), ("same words", "a")], SCHEMA)
    )
    assert to_tuples(
        identify_languages(make_documents_from_texts(["words"]), tied_model).select(
            "lang_pred", "score"
        )
    ) == [("a", 0.5)]


def test_handles_empty_inputs(model):
    assert identify_languages(make_documents_df(), model).isEmpty()
    assert collect_ordered_by_id(
        identify_languages(
            make_documents_from_texts(["words"]), fit_languages(table([], SCHEMA))
        ),
        "lang_pred",
    ) == ["und"]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_languages(table((("a", str(i)) for i in range(MAX_LANGUAGES + 1)), SCHEMA))


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.99
    )
