"""Tests for the array, join and sampling helpers shared by the text operators."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isohyet.llm import frames
from isohyet.llm.arrays import (
    WHITESPACE,
    Words,
    code_points,
    build_normalization_table,
    ngram_buckets,
)
from isohyet.llm.frames import KeySet, join_skewed_groups
from isohyet.llm.samples import labelled_sample
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import make_documents_df, make_documents_from_texts, table


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAb\x00é \n", max_size=60), max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(
        pa.array(texts, pa.string()), build_normalization_table(WHITESPACE)
    )
    expected_words = [word for text in texts for word in text.encode().lower().split()]
    word_hash_pairs = set(zip(expected_words, words.hashes().tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(expected_words))
        == len(set(words.hashes().tolist()))
    )


def test_ngrams_do_not_depend_on_neighboring_texts():
    def get_middle_buckets(*texts):
        points, offsets = code_points(pa.array(texts))
        return [
            buckets[offsets[1] : offsets[2]].tolist()
            for buckets in ngram_buckets(points, offsets, (1, 4), 10)
        ]

    assert get_middle_buckets("", "middle", "") == get_middle_buckets(
        "before", "middle", "after"
    )


def test_skewed_join_spreads_hot_key_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.enabled", "false")
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    groups_df = (
        skewed_df.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(F.col("key") % 5 == 0)
    )
    joined_df = join_skewed_groups(skewed_df, groups_df, "key", "size")
    assert_same_rows(
        joined_df, skewed_df.join(groups_df, "key", "left").select("id", "key", "size")
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 9000 / 6
    )


@pytest.mark.parametrize(
    "broadcast_rows", [0, 8, 1000], ids=["shuffled", "sifted", "broadcast"]
)
def test_key_set_splits_rows_exactly_with_each_join_strategy(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    ids = [None, 0, 1, *range(3000)]
    docs_df = make_documents_df((key, "a") for key in ids)
    key_set = KeySet(spark.range(0, 3000, 3).toDF("doc_id"))
    assert_same_rows(
        key_set.within(docs_df),
        [(key, "a") for key in ids if key is not None and key % 3 == 0],
    )
    assert_same_rows(
        key_set.outside(docs_df), [(key, "a") for key in ids if key is None or key % 3]
    )


def test_key_set_prefilter_has_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    assert (
        1000
        <= KeySet(spark.range(1000))._sifted(spark.range(100_000), passing=True).count()
        < 1500
    )


@pytest.mark.usefixtures("spark")
def test_sample_deduplicates_texts_and_uses_majority_label():
    docs_df = make_documents_df(
        [(1, "a"), (2, "a"), (3, "a"), (4, None), (5, "b"), (6, "c"), (None, "d")]
    )
    labels_df = table(
        [(1, 0), (2, 0), (3, 1), (4, 0), (4, 1), (5, None), (None, 1), (9, 1)],
        "doc_id long, good int",
    )
    sample_df = labelled_sample(docs_df, labels_df, "good", 10, 100, "doc_id", "text")
    assert_same_rows(sample_df.select("text", "label"), [("a", 0), ("", 1)])


@pytest.mark.parametrize("max_rows, max_bytes", [(7, 1000), (50, 21)])
def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(
    spark, max_rows, max_bytes
):
    docs_df = make_documents_from_texts(f"{i:03d}" for i in range(40))
    labels_df = docs_df.withColumn("good", F.lit(1))
    original_sample, repartitioned_sample = (
        sorted(
            to_tuples(
                labelled_sample(
                    df, labels_df, "good", max_rows, max_bytes, "doc_id", "text"
                )
            )
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert len(original_sample) == 7 and original_sample == repartitioned_sample


def test_small_sample_of_large_input_selects_smallest_hashes(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    sample_df = labelled_sample(
        docs_df,
        docs_df.withColumn("good", F.lit(1)),
        "good",
        50,
        1000,
        "doc_id",
        "text",
    )
    assert_same_rows(
        sample_df.select("text"),
        docs_df.select("text").orderBy(F.xxhash64("text")).limit(50),
    )
