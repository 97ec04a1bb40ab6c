"""Tests for benchmark decontamination against brute-force search and SQL. Benchmark items are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isohyet.llm import queries, sql
from isohyet.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from isohyet.llm.suffix_automaton import Item, SuffixAutomaton
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_ordered_by_id,
    make_documents_df,
    make_documents_from_texts,
    make_random_words,
    table,
    with_conflicting_columns,
    write_input_tables,
)


def items(rows=()):
    return table(rows, "item_id long, text string")


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 4),
)
def test_automaton_matches_brute_force_search(item_texts, document, window_size):
    def tokenize(text):
        return [letter.encode() for letter in text]

    automaton = SuffixAutomaton.of(
        [Item(text, tokenize(text), min(window_size, len(text))) for text in item_texts]
    )
    end_offsets = range(1, len(document) + 1)
    matches = [
        (end, size, text)
        for end in end_offsets
        for size in range(1, end + 1)
        for text in item_texts
    ]
    matches = [
        (end, size, text)
        for end, size, text in matches
        if document[end - size : end] in text
    ]
    max_match_lengths = [
        max((size for match_end, size, _ in matches if match_end == end), default=0)
        for end in end_offsets
    ]
    assert [
        length for _, length in automaton.matches(tokenize(document))
    ] == max_match_lengths
    occurrences = {
        (hit.end, hit.window, name)
        for hit in automaton.occurrences(tokenize(document))
        for name in hit.names
    }
    assert occurrences == {
        (end, size, text)
        for end, size, text in matches
        if size == min(window_size, len(text))
    }


def test_edge_case_documents_and_items_match_sql(spark, tmp_path):
    twelve_words = "a b c d e f g h i j k l"
    benchmark_rows = [
        (10, twelve_words),
        (9, twelve_words),
        (9, "Short text"),
        (None, "without"),
        (3, None),
        (4, "?!"),
        (5, "É"),
    ]
    texts = [
        "x A,b c-d e_f g h\ni J!",
        "a b c d e f g h i",
        "j k l",
        "short texts",
        "é",
    ]
    texts += [f"{twelve_words} {twelve_words} short text"]
    docs_df = with_conflicting_columns(
        make_documents_df([*EDGE_CASE_ROWS, *enumerate(texts, 10)])
    )
    data_dir = write_input_tables(
        tmp_path,
        documents=docs_df,
        benchmark=items([*benchmark_rows, (6, LONG_TEXT[-150:])]),
    )
    result_df = queries.benchmark_leaks(spark, data_dir)
    assert_matches_sql(result_df, sql.BENCHMARK_LEAKS, data_dir)
    assert collect_ordered_by_id(
        result_df.filter("doc_id BETWEEN 10 AND 20"), "n_hit"
    ) == [10, 0, 0, 0, 0, 26]


def test_splitting_benchmark_into_blocks_finds_same_leaks(spark):
    rng = random.Random(2)
    benchmark_df = items(
        enumerate(
            " ".join(make_random_words(rng, length, 5)) for length in (2, 3, 20, 50)
        )
    )
    docs_df = make_documents_from_texts(
        [" ".join(make_random_words(rng, 40, 6)) for _ in range(60)] * 2 + [None]
    )
    single_block_df, multi_block_df = (
        find_leaks(docs_df, benchmark_df, LeakThresholds(4, block_words=size))
        for size in (100, 30)
    )
    assert_same_rows(
        multi_block_df.drop("longest_match"), single_block_df.drop("longest_match")
    )


def test_duplicate_texts_do_not_skew_block_join(spark, spark_setting):
    spark_setting("spark.sql.adaptive.enabled", "false")
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned_df = remove_leaks(
        make_documents_from_texts(["a b x y z"] * 400),
        items([(1, "a b"), (2, "c d")]),
        LeakThresholds(2, block_words=2),
    )
    partition_counts = to_tuples(
        cleaned_df.groupBy(F.spark_partition_id(), "text").count()
    )
    assert {text for _, text, _ in partition_counts} == {"… x y z"}
    assert (
        sum(count for *_, count in partition_counts) == 400
        and max(count for *_, count in partition_counts) < 100
    )


def test_flags_spans_by_length_or_item_coverage(spark):
    benchmark_df = items(
        [(1, "a b c d e f g h i j k l m n o p q r s t"), (2, "u v w x y z")]
    )
    leaks_df = find_leaks(
        make_documents_from_texts(["é: C d e, f g h! u v w; a b c d, x y"]),
        benchmark_df,
        LeakThresholds(5, item_coverage=0.5),
    )
    expected_spans = [{"start": 1, "end": 10}]
    assert to_tuples(leaks_df.drop("doc_id", "text")) == [
        (16, 9, 6, expected_spans, ["1", "2"], "é: …; a b c d, x y")
    ]


def test_removes_leaked_spans_and_drops_mostly_contaminated_rows(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Nothing  here."),
        (3, "Nothing  here."),
        (None, "secret"),
    ]
    docs_df = make_documents_df(
        [
            *clean_rows,
            (4, "the secret SECRET ANSWER answer, ¿no?"),
            (5, "A secret answer"),
        ]
    )
    expected_df = make_documents_df([*clean_rows, (4, "the secret … answer, ¿no?")])
    cleaned_df = remove_leaks(
        with_conflicting_columns(docs_df), items([(1, "secret answer")])
    )
    assert_same_rows(cleaned_df, with_conflicting_columns(expected_df))


def test_handles_empty_inputs(spark):
    assert find_leaks(make_documents_df(), items([(1, "a")])).isEmpty()
    assert collect_ordered_by_id(
        find_leaks(make_documents_from_texts(["a", None]), items()), "n_hit"
    ) == [0, 0]


def test_rejects_invalid_thresholds():
    with pytest.raises(ValueError, match="min_words"):
        LeakThresholds(min_words=0)


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_leaks(spark, sample_dir), sql.BENCHMARK_LEAKS, sample_dir
    )
