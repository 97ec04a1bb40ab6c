"""End-to-end pipeline tests on a corpus with injected defects. The toxic text and benchmark item are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    make_documents_df,
    apply_random_edits,
    make_random_words,
    table,
    with_conflicting_columns,
    write_input_tables,
)

BENCHMARK_ITEM = (
    "which planet of the solar system has the largest number of known moons"
)


def make_corpus_df(rows):
    return with_conflicting_columns(
        make_documents_df(rows).withColumn("n_chars", F.length("text").cast("long"))
    )


@pytest.fixture
def lookups(spark):
    benchmark_df = table([(1, BENCHMARK_ITEM)], "item_id long, text string")
    return {"labels": table([], "doc_id long, toxic int"), "benchmark": benchmark_df}


def test_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path, lookups
):
    rng = random.Random(1)
    word_lists = [make_random_words(rng, 200) for _ in range(22)]
    leak_base_text = " ".join(word_lists.pop())
    toxic_base_text = " ".join(word_lists.pop())
    clean_rows = [
        *enumerate(map(" ".join, word_lists)),
        (30, None),
        (31, LONG_TEXT),
        (None, "No id"),
        (90, toxic_base_text),
    ]
    defective_rows = [
        # This toxic row must be removed before deduplication drops its near duplicate, 90, or both would be lost.
        (40, f"{toxic_base_text}. You are a worthless idiot."),
        (41, "\n".join(word_lists[0])),
        (42, ""),
        clean_rows[1],
        (43, " ".join(apply_random_edits(rng, word_lists[2], 2))),
        (44, f"{leak_base_text} {BENCHMARK_ITEM.title()}? The end"),
        (45, BENCHMARK_ITEM),
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            tmp_path, documents=make_corpus_df(clean_rows + defective_rows), **lookups
        ),
    )
    assert_same_rows(
        result_df.drop("token_ids", "n_tokens", "round_trip"),
        make_corpus_df([*clean_rows, (44, f"{leak_base_text} …? The end")]),
    )
    assert result_df.filter(
        ~F.col("round_trip") | (F.col("n_tokens") != F.size("token_ids"))
    ).isEmpty()


def test_empty_input_preserves_schema_between_stages(spark, tmp_path, lookups):
    data_dir = write_input_tables(tmp_path, documents=make_corpus_df([]), **lookups)
    docs_df = make_corpus_df([])
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == make_corpus_df([]).dtypes
        docs_df = stage(spark, docs_df, data_dir)
    assert docs_df.isEmpty()
