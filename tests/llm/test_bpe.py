"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
import tiktoken

from isohyet.llm import bpe, queries
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    make_documents_df,
    make_documents_from_texts,
    table,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    fragments = [
        *"aeht s'01.=\n\t\r\x00\x1c\x85\u00a0\u2003\u0301é½▁Ġ日😀",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<s>",
    ]
    fragments += ["\u0558", "\U00011de0", "\u3000", "р", " "]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        "=" * 30_001,
        " " * 3000 + "x",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    model = bpe.load_model(str(path))
    tiktoken_encoding = load_tiktoken_encoding(path)
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(make_documents_df(rows)), model), model
    )
    reference_rows = [
        (doc_id, tiktoken_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, token_ids, len(token_ids), text_bytes)
        for doc_id, token_ids, text_bytes in reference_rows
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
    )


@pytest.mark.parametrize("members", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(members):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    tiktoken_encoding = tiktoken.Encoding(
        "bytes", pat_str=members, mergeable_ranks=ranks, special_tokens={}
    )
    assert set(bpe.PreTokenizer(members)(text)) == set(
        tiktoken_encoding.decode(tiktoken_encoding.encode_ordinary(text))
    )


def test_pieces_are_scored_by_negative_rank():
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=bpe.serialize_model([*SINGLE_BYTES, b"ab"])
    )
    assert [processor.get_score(rank) for rank in (0, 97, 256)] == [0, -97, -256]


def test_merges_lowest_rank_then_leftmost_and_preserves_whole_tokens(spark):
    model = bpe.serialize_model([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    assert collect_ordered_by_id(
        bpe.encode(make_documents_from_texts(["abc", "aaa", "xyz"]), model), "token_ids"
    ) == [[97, 256], [258, 97], [259]]


def test_custom_pattern_can_merge_across_spaces_and_drop_unmatched_text(spark):
    encoded_df = bpe.encode(
        make_documents_from_texts(["a b,a", ","]),
        bpe.serialize_model([*SINGLE_BYTES, b"a "]),
        pattern="[^,]+",
    )
    assert collect_ordered_by_id(encoded_df, "token_ids") == [[256, 98, 97], []]


@pytest.mark.parametrize(
    "texts, pattern", [([None, ""], bpe.SPLIT_PATTERN), (["a"], "b")]
)
def test_handles_input_without_pre_tokens(spark, texts, pattern):
    decoded_df = bpe.round_trip(
        make_documents_from_texts(texts), bpe.serialize_model(SINGLE_BYTES), pattern
    )
    assert to_tuples(decoded_df.select("token_ids", "n_tokens", "decoded")) == [
        ([], 0, b"")
    ] * len(texts)


def test_decodes_unknown_ids_to_null_and_partial_characters_to_bytes(spark):
    token_ids_df = table(
        enumerate([[0xC3], [], None, [97, None], [256], [-1], [98]]),
        "doc_id long, token_ids array<int>",
    )
    decoded_df = bpe.decode(token_ids_df, bpe.serialize_model(SINGLE_BYTES))
    assert collect_ordered_by_id(decoded_df, "decoded") == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
        b"b",
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.serialize_model(SINGLE_BYTES[1:])


def test_handles_empty_input(spark):
    assert bpe.encode(make_documents_df(), bpe.serialize_model(SINGLE_BYTES)).isEmpty()


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir):
    tiktoken_encoding = load_tiktoken_encoding(
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS)
    )
    expected = []
    for doc_id, text in to_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    ):
        token_ids = tiktoken_encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)
