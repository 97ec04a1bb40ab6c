"""Tests for HyperMinHash sketches and near-duplicate clustering, against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm import frames, near_dedup, queries, sql
from isohyet.llm.arrays import counts_to_bounds
from isohyet.llm.hyperminhash import Banding, JaccardEstimator, compute_sketches
from isohyet.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from isohyet.llm.shingles import hash_shingles, encode_shingles, split_words
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_ordered_by_id,
    make_documents_df,
    apply_random_edits,
    make_documents_from_texts,
    make_random_words,
    with_conflicting_columns,
    write_input_tables,
)


def shingle_set(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(texts: list[str], width: int, threshold: str) -> list[int]:
    sets, labels = [shingle_set(text, width) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= Fraction(threshold) * len(
            sets[i] | sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_signature_pairs(
    num_pairs: int, num_shared: int, num_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    bounds = counts_to_bounds([num_shared + num_unique] * num_pairs)
    return compute_sketches(hashes[:, num_unique:].ravel(), bounds), compute_sketches(
        hashes[:, : num_shared + num_unique].ravel(), bounds
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aAé \n", max_size=30), min_size=1, max_size=6), st.integers(1, 5)
)
def test_shingle_counts_and_overlaps_match_reference(texts, width):
    words = split_words(pa.array(texts))
    expected = [shingle_set(text, width) for text in texts]
    encoded = encode_shingles(words, width)
    assert (
        hash_shingles(words, width).sizes.tolist()
        == encoded.sizes.tolist()
        == list(map(len, expected))
    )
    assert encoded.overlaps(0, np.arange(len(texts))).tolist() == [
        len(expected[0] & other) for other in expected
    ]
    members = np.arange(len(texts))
    cross_group_overlaps = [
        len(shingles & set().union(*expected[1 - row % 2 :: 2]))
        for row, shingles in enumerate(expected)
    ]
    assert encoded.shared_between(members, members % 2).tolist() == cross_group_overlaps


def test_register_encodes_leading_zeros_and_mantissa():
    three_leading_zeros = 0b0001_1010101010 << 50
    no_leading_zeros = 1 << 63
    (registers,) = compute_sketches(
        np.array(
            [three_leading_zeros + 7, no_leading_zeros + 7, no_leading_zeros + 9],
            np.uint64,
        ),
        counts_to_bounds([3]),
    )
    assert (registers[7], registers[9], np.count_nonzero(registers)) == (
        4 << 10 | 0b1010101010,
        1 << 10,
        2,
    )


@pytest.mark.parametrize("shared, own", [(8, 1), (160, 20), (4000, 500)])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(shared, own):
    left_sketches, right_sketches = make_signature_pairs(500, shared, own)
    banding = Banding(0.8, 5e-6)
    estimator = JaccardEstimator(0.8, 5e-6)
    sizes = np.array([shared + own])
    assert (
        (banding.keys(left_sketches) == banding.keys(right_sketches)).any(axis=1).all()
    )
    assert not (banding.keys(left_sketches) == banding.keys(right_sketches[::-1])).any()
    pairs = [
        (left, shared + own, right[None], sizes)
        for left, right in zip(left_sketches, right_sketches)
    ]
    assert all(estimator.may_reach(*pair) for pair in pairs)
    assert np.mean([estimator.estimate(*pair)[0] for pair in pairs]) == pytest.approx(
        0.8, abs=0.005
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left_sketches, right_sketches = make_signature_pairs(300, 0, 3000)
    observed = np.mean([(right_sketches == left).sum(axis=1) for left in left_sketches])
    assert JaccardEstimator(0.8, 5e-6).expected_collisions(3000, np.array([3000]))[
        0
    ] == pytest.approx(observed, rel=0.1)


def test_buckets_split_across_blocks_preserve_connected_components(spark):
    rng = random.Random(4)
    base = make_random_words(rng, 120)
    chain = [make_random_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)]
    near_duplicates = [apply_random_edits(rng, words, 1) for words in variants[:40]]
    texts = [
        " ".join(words)
        for words in [*chain, *variants, *near_duplicates, *variants[:5] * 4]
    ]
    rng.shuffle(texts)
    expected = reference_components(texts, 5, "0.8")
    assert 10 < len(set(expected)) < 120
    assert (
        collect_ordered_by_id(
            find_near_duplicates(
                make_documents_from_texts(texts), SimilarityConfig(block_shingles=2500)
            ),
            "component_id",
        )
        == expected
    )


def test_texts_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    def record_compared_nodes(
        buckets_df, config, original_fn=near_dedup._seats_across_blocks
    ):
        compared_nodes.update(row.node for row in buckets_df.collect())
        return original_fn(buckets_df, config)

    monkeypatch.setattr(near_dedup, "_seats_across_blocks", record_compared_nodes)
    rng, compared_nodes = random.Random(5), set()
    boilerplate = make_random_words(rng, 84)
    # The boilerplate has 80 shingles, so adding 20 words just meets the similarity threshold, while adding 21 does not.
    suffix_lengths = [21] * 150 + [20] * 6 + [0]
    texts = [
        " ".join(boilerplate + [f"{row}-{word}" for word in range(length)])
        for row, length in enumerate(suffix_lengths)
    ]
    actual = collect_ordered_by_id(
        find_near_duplicates(
            make_documents_from_texts(texts), SimilarityConfig(block_shingles=1500)
        ),
        "component_id",
    )
    assert actual == [*range(150), *[150] * 7] and compared_nodes == set(
        range(150, 157)
    )


@pytest.mark.parametrize(
    "families, family_words, with_bare_passage, groups",
    [(160, 14, False, 160), (160, 14, True, 1), (80, 24, False, 80), (2, 14, False, 2)],
    ids=[
        "narrow misses",
        "narrow misses joined by their passage",
        "twins",
        "two floods",
    ],
)
def test_clusters_sharing_boilerplate_require_linear_work(
    spark, monkeypatch, families, family_words, with_bare_passage, groups
):
    def check_assignment_count(
        buckets_df, config, original_fn=near_dedup._seats_across_blocks
    ):
        assignments_df = original_fn(buckets_df, config)
        assert assignments_df.count() <= 2 * buckets_df.count()
        return assignments_df

    monkeypatch.setattr(near_dedup, "_seats_across_blocks", check_assignment_count)
    boilerplate = make_random_words(random.Random(6), 84)
    suffixes = [
        [*(f"{row % families}-{word}" for word in range(family_words)), f"row{row}"]
        for row in range(160)
    ]
    texts = [
        " ".join(boilerplate + suffix) for suffix in suffixes + [[]] * with_bare_passage
    ]
    actual = collect_ordered_by_id(
        find_near_duplicates(
            make_documents_from_texts(texts), SimilarityConfig(block_shingles=1500)
        ),
        "component_id",
    )
    assert (
        actual == reference_components(texts, 5, "0.8") and len(set(actual)) == groups
    )


def test_finds_pairs_at_threshold_in_oversized_bucket(spark):
    boilerplate = make_random_words(random.Random(7), 84)
    # Two texts sharing 80 shingles match with at most 20 unshared shingles in total: 10 + 10, but not 10 + 11.
    suffix_lengths = [11] * 150 + [10] * 3
    texts = [
        " ".join(boilerplate + [f"{row}-{word}" for word in range(length)])
        for row, length in enumerate(suffix_lengths)
    ]
    actual = collect_ordered_by_id(
        find_near_duplicates(
            make_documents_from_texts(texts), SimilarityConfig(block_shingles=1500)
        ),
        "component_id",
    )
    assert actual == [*range(150), 150, 150, 150]


def test_edge_case_rows_and_threshold_boundary_match_sql(spark, tmp_path):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    # A Jaccard similarity of 17/20 just meets the threshold, while 16/19 does not.
    texts = [
        make_text(17, "a"),
        make_text(20, "a"),
        make_text(16, "b"),
        make_text(19, "b"),
        "É",
        "é",
        "x",
        "X",
        LONG_TEXT + " more",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df([*EDGE_CASE_ROWS, *enumerate(texts, 10)])
    )
    input_dir = write_input_tables(tmp_path, documents=documents_df)
    result_df = queries.near_duplicates(spark, input_dir)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATES, input_dir)
    assert collect_ordered_by_id(result_df.filter("NOT kept"), "doc_id") == [
        4,
        4,
        11,
        17,
        2**62,
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keeps_one_complete_row_per_cluster(
    spark, spark_setting, monkeypatch, broadcast_rows
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    expected = [(1, "Same words"), (2, None), (3, ""), (None, "same words")]
    documents_df = with_conflicting_columns(
        make_documents_df([*expected, (1, "Same words"), (9, "same  WORDS")])
    )
    assert_same_rows(
        drop_near_duplicates(documents_df),
        with_conflicting_columns(make_documents_df(expected)),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df()).isEmpty()


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), sql.NEAR_DUPLICATES, sample_dir
    )
