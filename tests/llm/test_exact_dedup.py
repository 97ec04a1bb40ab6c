"""Tests for exact deduplication against dictionary-based and SQL reference implementations."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm import frames, queries, sql
from isohyet.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from isohyet.llm.patricia import DedupEntry, PatriciaTrie
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    with_conflicting_columns,
    write_input_tables,
)

ENTRIES_STRATEGY = st.lists(
    st.tuples(
        st.text("ab\x00", max_size=6).map(str.encode), st.none() | st.integers(-5, 5)
    )
)


def merged(entries) -> list[DedupEntry]:
    doc_ids_by_key = defaultdict(list)
    for key, doc_id in entries:
        doc_ids_by_key[key].append(doc_id)
    return sorted(
        DedupEntry(key, min(set(ids) - {None}, default=None), len(ids))
        for key, ids in doc_ids_by_key.items()
    )


@settings(database=None, deadline=None)
@given(ENTRIES_STRATEGY)
def test_trie_merges_only_identical_keys(entries):
    trie = PatriciaTrie()
    for entry in entries:
        trie.insert(DedupEntry(*entry, 1))
    assert sorted(entry for subtree in trie.spill() for entry in subtree) == merged(
        entries
    )


@settings(database=None, deadline=None)
@given(ENTRIES_STRATEGY, st.integers(0, 3000))
def test_sorted_keys_are_deduplicated_at_any_spill_threshold(entries, spill_threshold):
    trie, spilled = PatriciaTrie(), []
    for key, doc_id in sorted(entries, key=lambda entry: entry[0]):
        trie.insert(DedupEntry(key, doc_id, 1))
        if trie.size > spill_threshold:
            spilled += trie.spill(keep=key)
    assert sorted(
        entry for subtree in [*spilled, *trie.spill()] for entry in subtree
    ) == merged(entries)


@pytest.mark.parametrize("trie_bytes", [2000, 2**25])
def test_edge_case_rows_and_heavy_duplication_match_sql(spark, tmp_path, trie_bytes):
    text_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "a\x1cb",
        LONG_TEXT + "!",
    ]
    duplicate_texts = [f"text {i % 50 if i % 3 else 0}" for i in range(3000)]
    docs_df = make_documents_df(
        [
            *EDGE_CASE_ROWS,
            *enumerate([*text_variants, LONG_TEXT, *duplicate_texts], 10),
            (None, "a b"),
        ]
    )
    data_dir = write_input_tables(tmp_path, documents=docs_df)
    assert_matches_sql(
        find_exact_duplicates(with_conflicting_columns(docs_df), trie_bytes=trie_bytes),
        sql.EXACT_DUPLICATES,
        data_dir,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keeps_exactly_one_full_row_per_text(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    unique_rows = [(1, "a  b"), (2, "other text"), (3, None), (None, "no id")]
    docs_df = make_documents_df(
        [*unique_rows, *unique_rows, (2, "a b"), (4, ""), (None, "a b")]
    )
    assert_same_rows(
        drop_exact_duplicates(with_conflicting_columns(docs_df)),
        with_conflicting_columns(make_documents_df(unique_rows)),
    )


def test_keeps_one_row_when_duplicates_tie_on_id(spark):
    assert (
        drop_exact_duplicates(
            make_documents_df([(1, "a b"), (1, "a  b"), (None, None), (None, "")])
        ).count()
        == 2
    )


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_documents_df()).isEmpty()
        and drop_exact_duplicates(make_documents_df()).isEmpty()
    )


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir), sql.EXACT_DUPLICATES, sample_dir
    )
