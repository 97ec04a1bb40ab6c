"""Tests for the abuse grammar and toxicity model training. All insults and threats are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from isohyet.llm import queries
from isohyet.llm.abuse_grammar import LEXICON, ClauseMatcher
from isohyet.llm.samples import in_fold
from isohyet.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from isohyet.llm.transducers import Arc, Transducer
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    make_documents_df,
    get_holdout_predictions,
    make_documents_from_texts,
    make_random_words,
    table,
    with_conflicting_columns,
    write_input_tables,
)


def test_composed_transducer_applies_components_in_sequence():
    doubler = Transducer.from_rules(
        "ab", 0, lambda _, symbol: Arc(0, ("a", symbol), (symbol,))
    )
    parity_checker = Transducer.from_rules(
        "ab",
        False,
        lambda is_odd, symbol: Arc(is_odd != (symbol == "a"), ()),
        lambda is_odd: None if is_odd else ("even",),
    )
    composed = doubler.compose(parity_checker)
    assert (composed.weigh("abb"), composed.weigh("ab")) == (
        ("a", "b", "b", "even"),
        None,
    )


@pytest.mark.parametrize(
    "text, weights",
    [
        ("Take out the trash", {"insult"}),
        ("You utter MORONS", {"insult", "boosted", "targeted"}),
        ("Idiot, that is what you are", {"insult", "targeted"}),
        ("You aren’t stupid", {"insult", "targeted", "negated"}),
        ("No, you are stupid", {"insult", "targeted"}),
        ("It isn't that you're not stupid", {"insult", "targeted"}),
        ("A caller said you were a fool", {"insult", "targeted", "reported"}),
        ('The word "scum" is rude', {"insult", "reported"}),
        ('He wrote "Go home." You are an idiot', {"insult", "targeted"}),
        ('It ended there.\n"You fool" was all', {"insult", "targeted", "reported"}),
        ("I told you that you are an idiot", {"insult", "targeted"}),
        ("She claims I called you a fool", {"insult", "targeted", "reported"}),
        ("I'll hurt you", {"threat", "intended", "targeted"}),
        ("I would never hurt you", {"threat", "targeted", "negated"}),
        ("We will kill the stuck process for you", None),
        ("Your skill is foolproof", None),
    ],
)
def test_clause_matcher_emits_expected_path_weights(text, weights):
    paths = [set(path) for _, path in ClauseMatcher(LEXICON).matches(text)]
    assert [
        {name for name in path if name[0] != "="} - {"clause"} for path in paths
    ] == ([weights] if weights else [])


def test_score_depends_on_clauses_not_isolated_words(spark):
    toxic = ["Nice day. You are an idiot!", "I am going to kill you"]
    non_toxic = [
        "You are not an idiot",
        "She told me you are an idiot",
        "You are kind. The trash goes out today.",
    ]
    scores = collect_ordered_by_id(
        score_toxicity(make_documents_from_texts(toxic + non_toxic)), "score"
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        non_toxic
    )


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark):
    documents_df = with_conflicting_columns(
        make_documents_df([*EDGE_CASE_ROWS, (9, f"{LONG_TEXT}. You fool! You jerk!")])
    )
    scored_df = score_toxicity(documents_df)
    assert to_tuples(
        scored_df.filter("score >= 0.05").select("matched_clauses", "worst_clause")
    ) == [(2, "you fool!")]
    assert_same_rows(
        drop_toxic(documents_df),
        with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS)),
    )


def test_learns_unknown_insults_and_stems(spark):
    rng = random.Random(1)
    texts = [make_random_words(rng, 40, 300) for _ in range(300)]
    for words in texts[::6]:
        words[7], words[30] = f"blorg{rng.randrange(1000)}", "zqx"
    documents_df = with_conflicting_columns(
        make_documents_from_texts([*map(" ".join, texts), None, ""])
    )
    model = fit_toxicity(
        documents_df, documents_df.withColumn("toxic", F.col("doc_id") % 6 == 0)
    )
    scores = collect_ordered_by_id(
        score_toxicity(
            make_documents_from_texts(
                ["w1 blorgish w2 zqx", " ".join(make_random_words(rng, 900, 300))]
            ),
            model,
        ),
        "score",
    )
    assert scores[0] > 0.5 > scores[1]
    assert model.lexicon.keys() - LEXICON.keys() == {"blorg*", "zqx"}


def test_fit_returns_default_model_when_a_class_is_missing(spark):
    labels_df = table([(0, 1), (1, None), (None, 0)], "doc_id long, toxic int")
    assert (
        fit_toxicity(make_documents_from_texts(["a", "b"]), labels_df)
        == fit_toxicity(make_documents_df(), labels_df)
        == ToxicityModel()
    )
    assert score_toxicity(make_documents_df()).isEmpty()


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    predictions = get_holdout_predictions(scored_df, sample_dir, "toxic")
    assert sum(label == predicted for label, predicted in predictions) >= 0.95 * len(
        predictions
    )
    assert predictions.count((1, 1)) > predictions.count((1, 0))

    documents_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_label = F.when(
        in_fold(*queries.TOXICITY_FOLD), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df = labels_df.withColumn("toxic", flipped_label)
    input_dir = write_input_tables(
        tmp_path, documents=documents_df.select("doc_id", "text"), labels=labels_df
    )
    assert_same_rows(queries.toxicity_scores(spark, input_dir), scored_df)
